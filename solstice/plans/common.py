"""Inputs shared by the jobs: the fleet, current forecasts, hourly labels, graded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from solstice.operators import baselines, evaluation, features, live, registry
from solstice.session import ensure_checkpoint_dir
from solstice.sources import estimates, ingest
from solstice.sources.tables import (
    Tables, current_forecasts, current_readings, current_weather, plant_regions,
)


def fleet(t: Tables, strict: bool = True) -> DataFrame:
    """Plants of each region's own authority with their zone; fails on an unmapped county."""
    return registry.fleet_zones(t.plants, t.regions, t.county_zones, strict=strict)


def weather(t: Tables) -> DataFrame:
    """Current weather of registry plants, NaN as null, with each row's region."""
    return current_weather(t.weather, t.plants)


def timed_weather(t: Tables) -> DataFrame:
    """Current weather with a valid lead and time; measures may be null, so that a plant without one is known
    to be missing from sums over plants."""
    return timed(weather(t))


def timed(rows: DataFrame) -> DataFrame:
    """Rows with a lead of 1 to 48 hours whose valid time is that long after the run."""
    return rows.filter(ingest.weather_validity(rows, measures=()).isNull())


def plant_estimates(t: Tables, fleet_plants: DataFrame, store: str | None = None) -> DataFrame:
    """Estimates of fleet plants at every forecast instant: from the estimate store at ``store``, which is
    brought up to date first, or else computed anew."""
    if store:
        return timed(estimates.refresh(t.weather, fleet_plants, t.plants, store).table)
    return features.fleet_estimates(timed_weather(t), fleet_plants, t.plants)


def presence(t: Tables) -> DataFrame:
    """(region_id, run_time, plant_id) of every landed weather key: which plants each run holds."""
    return t.weather.select("run_time", "plant_id").distinct().join(plant_regions(t.plants), "plant_id")


def presence_by_hour(t: Tables) -> DataFrame:
    """(region_id, run_time, valid_time) of landed weather: which hours each run holds, repeats possible."""
    return t.weather.select("plant_id", "run_time", "valid_time").join(plant_regions(t.plants), "plant_id").drop("plant_id")


def labels(t: Tables) -> DataFrame:
    """Hourly labels from the current five-minute readings, empty hours filled in."""
    return features.actuals_hourly(current_readings(t.grid_readings))


def forecasts(t: Tables) -> DataFrame:
    """Current forecasts: the latest issue of each (region, run, hour)."""
    return current_forecasts(t.issued_forecasts)


def scores(t: Tables) -> DataFrame:
    """Graded forecasts (complete label hours only)."""
    return live.forecast_grade(forecasts(t), labels(t))


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder (shared on a cluster).

    Used for small derived tables that a plan reads several times (hourly labels, current
    forecasts, the feature table): each is then computed once, and its lineage back to the large
    inputs is cut, so a lost executor recomputes from the checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_baselines(t: Tables) -> DataFrame:
    """Current forecasts with both persistence baselines, built from their own ceiling and the labels."""
    return baselines.attach_baselines(materialised(forecasts(t)), materialised(labels(t)), t.regions)


def graded(t: Tables) -> DataFrame:
    """Rows every predictor is scored on: label, both baselines and a bright ceiling."""
    lab = materialised(labels(t))
    return evaluation.graded_rows(baselines.attach_baselines(materialised(forecasts(t)), lab, t.regions), lab)
