"""Grading, accuracy and the published documents, for all runs at once.

Documents are rows: one per region or run, with arrays parallel to ``valid_times`` built by an
ordered ``collect_list`` of structs (which keeps nulls inside the struct). A document's arrays are
bounded by the hours of one run or the days of the record, never by the size of the fact tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solstice import config
from solstice.functions import timecols as tc
from solstice.operators import features, power
from solstice.sources.tables import bounded_broadcast

SCORE_COLS = [
    "region_id", "run_time", "valid_time", "lead_hours", "p10_mw", "p50_mw", "p90_mw",
    "solar_mw", "error_mw", "inside_band", "fleet_clear_mw",
]


def mw(c: str | Column) -> Column:
    """Megawatts as published: 1 decimal, ties to even.

    The value is first rounded to 6 decimals so that summation-order noise (an hour mean landing
    on -7.149999999999 instead of -7.15) cannot flip a tie.
    """
    return F.bround(F.round(F.col(c) if isinstance(c, str) else c, 6), 1)


def forecast_grade(forecasts: DataFrame, hourly: DataFrame, min_intervals: int = config.MIN_INTERVALS) -> DataFrame:
    """Forecasts joined to complete label hours: error = p50 - actual, inclusive band test."""
    return graded_forecasts(forecasts, hourly.filter(F.col("n_intervals") >= min_intervals).select("region_id", "valid_time", "solar_mw"))


def graded_forecasts(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Verdicts of the forecasts that ``observed`` has a label (``solar_mw``) for, joined on its other columns."""
    return forecasts.join(observed, [c for c in observed.columns if c != "solar_mw"]).select(
        "region_id", "run_time", "valid_time", "lead_hours", "p10_mw", "p50_mw", "p90_mw", "solar_mw",
        (F.col("p50_mw") - F.col("solar_mw")).alias("error_mw"),
        ((F.col("p10_mw") <= F.col("solar_mw")) & (F.col("solar_mw") <= F.col("p90_mw"))).alias("inside_band"),
        "fleet_clear_mw",
    )


def recent_window(scores: DataFrame, days: int = config.ROLLING_DAYS) -> DataFrame:
    """Scores newer than (each region's newest graded hour - days), with that newest hour."""
    newest = scores.groupBy("region_id").agg(F.max("valid_time").alias("_newest"))
    return scores.join(bounded_broadcast(newest), "region_id").filter(
        F.col("valid_time") > F.col("_newest") - F.make_dt_interval(F.lit(days))
    )


def _accuracy_aggs(prefix: str = "") -> list[Column]:
    e = F.col("error_mw")
    return [
        F.count("*").alias(f"{prefix}n"),
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"),
        F.avg(e).alias(f"{prefix}bias"),
        F.avg(F.col("inside_band").cast("double")).alias(f"{prefix}coverage"),
        F.max(F.abs(e)).alias(f"{prefix}max_error"),
        F.min("valid_time").alias(f"{prefix}first"),
        F.max("valid_time").alias(f"{prefix}last"),
    ]


def rolling_accuracy(scores: DataFrame, days: int = config.ROLLING_DAYS,
                     daylight_mw: float = config.BRIGHT_CEILING_MW) -> DataFrame:
    """Accuracy over the last ``days`` of graded daylight hours (p90 above ``daylight_mw``)."""
    regions = scores.select("region_id").distinct()
    recent = recent_window(scores, days).filter(F.col("p90_mw") > daylight_mw)
    agg = recent.groupBy("region_id").agg(*_accuracy_aggs())
    return regions.join(agg, "region_id", "left").select(
        "region_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "first", "last",
        "mae", "rmse", "bias", "coverage", "max_error",
    )


def daily_scoreboard(scores: DataFrame, days: int = config.ROLLING_DAYS,
                     daylight_mw: float = config.BRIGHT_CEILING_MW) -> DataFrame:
    """Rolling accuracy plus per-UTC-day MAE, coverage and count, as parallel arrays."""
    recent = rolling_accuracy(scores, days, daylight_mw).select(
        "region_id", F.col("n").alias("recent_n"), F.col("mae").alias("recent_mae"),
        F.col("coverage").alias("recent_coverage"),
    )
    bright = scores.filter(F.col("p90_mw") > daylight_mw)
    per_day = bright.groupBy("region_id", F.to_date("valid_time").alias("day")).agg(
        F.avg(F.abs("error_mw")).alias("mae"), F.avg(F.col("inside_band").cast("double")).alias("coverage"),
        F.count("*").alias("n"),
    )
    arrays = per_day.groupBy("region_id").agg(F.sort_array(F.collect_list(F.struct("day", "mae", "coverage", "n"))).alias("_d"))
    return recent.join(arrays, "region_id", "left").select(
        "region_id", "recent_n", "recent_mae", "recent_coverage",
        F.coalesce(F.col("_d.day"), F.array().cast("array<date>")).alias("days"),
        F.coalesce(F.col("_d.mae"), F.array().cast("array<double>")).alias("day_mae"),
        F.coalesce(F.col("_d.coverage"), F.array().cast("array<double>")).alias("day_coverage"),
        F.coalesce(F.col("_d.n"), F.array().cast("array<bigint>")).alias("day_n"),
    )


def peak(frame: DataFrame, keys: list[str]) -> DataFrame:
    """The hour of greatest p50 per key, earliest on ties: (keys, peak_time, peak_mw)."""
    best = frame.groupBy(*keys).agg(
        F.max(F.struct(F.col("p50_mw"), F.negative(F.unix_micros("valid_time")).alias("_t"), F.col("valid_time"))).alias("_p")
    )
    return best.select(*keys, F.col("_p.valid_time").alias("peak_time"), F.col("_p.p50_mw").alias("peak_mw"))


def forecast_document(forecasts: DataFrame, regions: DataFrame, accuracy: DataFrame, generated_at: str) -> DataFrame:
    """The newest run of each region as a document with hourly arrays, peak and recent accuracy."""
    newest = forecasts.groupBy("region_id").agg(F.max("run_time").alias("run_time"))
    run = forecasts.join(newest, ["region_id", "run_time"], "left_semi")
    arrays = run.groupBy("region_id", "run_time").agg(
        F.sort_array(F.collect_list(F.struct(
            "valid_time", "lead_hours", mw("p10_mw").alias("p10"), mw("p50_mw").alias("p50"), mw("p90_mw").alias("p90"),
            mw("fleet_ac_mw").alias("phys"), mw("fleet_clear_mw").alias("clear"),
        ))).alias("_h"),
    )
    pk = peak(run, ["region_id", "run_time"])
    acc = accuracy.select(
        "region_id",
        F.when(F.col("n") > 0, F.col("n")).alias("accuracy_n"),
        F.when(F.col("n") > 0, F.col("mae")).alias("accuracy_mae"),
        F.when(F.col("n") > 0, F.col("coverage")).alias("accuracy_coverage"),
    )
    reg = bounded_broadcast(regions.select("region_id", "region_name", "timezone"))
    doc = arrays.join(pk, ["region_id", "run_time"]).join(reg, "region_id", "left").join(acc, "region_id", "left")
    return doc.select(
        "region_id", "region_name", "timezone", "run_time",
        F.to_timestamp(F.lit(generated_at)).alias("generated_at"),
        F.col("_h.valid_time").alias("valid_times"), F.col("_h.lead_hours").alias("lead_hours"),
        F.col("_h.p10").alias("p10_mw"), F.col("_h.p50").alias("p50_mw"), F.col("_h.p90").alias("p90_mw"),
        F.col("_h.phys").alias("physical_mw"), F.col("_h.clear").alias("clear_sky_mw"),
        "peak_time", F.col("peak_mw").alias("peak_mw"),
        "accuracy_n", "accuracy_mae", "accuracy_coverage",
    )


def _run_metrics(scores: DataFrame, daylight_mw: float) -> DataFrame:
    bright = F.col("p90_mw") > daylight_mw
    return scores.groupBy("region_id", "run_time").agg(
        F.count("*").alias("graded"),
        F.avg(F.when(bright, F.abs("error_mw"))).alias("mae"),
        F.avg(F.when(bright, F.col("error_mw"))).alias("bias"),
        F.avg(F.when(bright, F.col("inside_band").cast("double"))).alias("coverage"),
    )


def graded_run_curve(forecasts: DataFrame, scores: DataFrame, daylight_mw: float = config.BRIGHT_CEILING_MW) -> DataFrame:
    """Every run's curve with observed values where graded and the run's own accuracy."""
    obs = scores.select("region_id", "run_time", "valid_time", F.col("solar_mw").alias("observed"))
    rows = forecasts.join(obs, ["region_id", "run_time", "valid_time"], "left")
    curves = rows.groupBy("region_id", "run_time").agg(
        F.sort_array(F.collect_list(F.struct(
            "valid_time", mw("p10_mw").alias("p10"), mw("p50_mw").alias("p50"), mw("p90_mw").alias("p90"),
            mw("fleet_ac_mw").alias("phys"), mw("observed").alias("obs"),
        ))).alias("_h")
    )
    metrics = _run_metrics(scores, daylight_mw)
    return curves.join(metrics, ["region_id", "run_time"], "left").select(
        "region_id", "run_time", F.col("_h.valid_time").alias("valid_times"),
        F.col("_h.p10").alias("p10_mw"), F.col("_h.p50").alias("p50_mw"), F.col("_h.p90").alias("p90_mw"),
        F.col("_h.phys").alias("physical_mw"), F.col("_h.obs").alias("observed_mw"),
        F.coalesce("graded", F.lit(0)).cast("bigint").alias("graded"), "mae", "bias", "coverage",
    )


def sealing_hours(forecasts: DataFrame, grid_readings: DataFrame, min_intervals: int = config.MIN_INTERVALS,
                  seal_hours: int = config.SEAL_HOURS, seal_days: int = config.SEAL_DAYS) -> DataFrame:
    """The graded hours of every run with the instant at which the run was sealed.

    ``grid_readings`` holds every publication. An hour grades from the moment its ``min_intervals``-th slot is
    first published; a run is sealed once ``seal_hours`` of its hours grade, or ``seal_days`` after it was issued.
    """
    slots = grid_readings.groupBy("region_id", "interval_start").agg(
        F.min("published_at").alias("first"), F.max(F.struct("published_at", "solar_mw", "wind_mw")).alias("now"))
    hours = slots.groupBy("region_id", tc.hour_start("interval_start").alias("valid_time")).agg(
        F.get(F.sort_array(F.collect_list("first")), F.lit(min_intervals - 1)).alias("graded_at"),
        F.max("now.published_at").alias("last_published"), F.avg("now.solar_mw").alias("solar_mw"),
    ).filter("graded_at IS NOT NULL")
    rows = forecasts.select("region_id", "run_time", "valid_time", "p50_mw", "p90_mw").join(hours, ["region_id", "valid_time"])
    # A run has at most its forecast hours, so both the list and the second grouping stay small.
    runs = rows.groupBy("region_id", "run_time").agg(F.sort_array(F.collect_list("graded_at")).alias("_graded"))
    sealed = runs.select("region_id", "run_time", F.least(
        F.col("run_time") + F.make_dt_interval(F.lit(seal_days)), F.get("_graded", F.lit(seal_hours - 1))).alias("sealed_at"))
    return rows.join(sealed, ["region_id", "run_time"])


def sealed_run_changes(hours: DataFrame, grid_readings: DataFrame, min_intervals: int = config.MIN_INTERVALS,
                       daylight_mw: float = config.BRIGHT_CEILING_MW) -> DataFrame:
    """Runs with an hour whose observations changed after the run was sealed, and their error before and after.

    ``hours`` comes from ``sealing_hours``. An hour has changed if one of its slots was absent at sealing or has
    another value now; the same value published again changes nothing. Only hours with a publication after
    sealing are looked at slot by slot.
    """
    keys = ["region_id", "run_time", "valid_time"]
    late = hours.filter("last_published > sealed_at").select(*keys, "sealed_at")
    version = F.struct("published_at", "solar_mw", "wind_mw")
    slots = grid_readings.withColumn("valid_time", tc.hour_start("interval_start")).join(late, ["region_id", "valid_time"]).groupBy(
        *keys, "interval_start").agg(F.max(F.when(F.col("published_at") <= F.col("sealed_at"), version)).alias("then"), F.max(version).alias("now"))
    before = slots.groupBy(*keys).agg(
        F.count("then").alias("_slots"), F.avg("then.solar_mw").alias("_then_mw"),
        F.count_if(~F.col("then.solar_mw").eqNullSafe(F.col("now.solar_mw"))).alias("_differ"))
    sealed_mw = F.when(F.col("_slots").isNull(), F.col("solar_mw")).when(F.col("_slots") >= min_intervals, F.col("_then_mw"))
    bright = F.col("p90_mw") > daylight_mw
    return hours.join(before, keys, "left").groupBy("region_id", "run_time", "sealed_at").agg(
        F.count_if(F.col("_differ") > 0).alias("changed_hours"),
        F.avg(F.when(bright, F.abs(F.col("p50_mw") - sealed_mw))).alias("sealed_mae"),
        F.avg(F.when(bright, F.abs(F.col("p50_mw") - F.col("solar_mw")))).alias("current_mae"),
    ).filter("changed_hours > 0")


def run_catalogue(forecasts: DataFrame, scores: DataFrame, now: str,
                  daylight_mw: float = config.BRIGHT_CEILING_MW,
                  seal_hours: int = config.SEAL_HOURS, seal_days: int = config.SEAL_DAYS) -> DataFrame:
    """Index of runs, newest first: path key, peak, nullable MAE and whether the run is sealed."""
    pk = peak(forecasts, ["region_id", "run_time"])
    metrics = _run_metrics(scores, daylight_mw)
    w = Window.partitionBy("region_id").orderBy(F.desc("run_time"))
    graded = F.coalesce("graded", F.lit(0)).cast("bigint")
    now_ts = F.to_timestamp(F.lit(now))
    return pk.join(metrics, ["region_id", "run_time"], "left").select(
        "region_id", "run_time", tc.run_key("run_time").alias("path"),
        F.row_number().over(w).alias("rank"), "peak_time", "peak_mw", graded.alias("graded"), "mae",
        ((graded >= seal_hours) | (F.col("run_time") <= now_ts - F.make_dt_interval(F.lit(seal_days)))).alias("sealed"),
    )


def plant_hour_means(estimates: DataFrame) -> DataFrame:
    """Per fleet plant: hour-mean AC and clear-sky megawatts (zenith averaged too) and clearness."""
    aligned = features.hour_means(estimates, ["zenith", "ac_mw", "clear_mw"], within=["region_id", "plant_id"])
    return power.clearness_index(aligned)


def plant_series(aligned: DataFrame) -> DataFrame:
    """Per plant and run: hour-mean megawatts and clearness arrays in time order."""
    rows = aligned.groupBy("region_id", "run_time", "plant_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "valid_time", mw("ac_mw").alias("mw"), F.bround("clearness", 3).alias("clearness")
        ))).alias("_h")
    )
    return rows.select(
        "region_id", "run_time", "plant_id", F.col("_h.valid_time").alias("valid_times"),
        F.col("_h.mw").alias("mw"), F.col("_h.clearness").alias("clearness"),
    )


def level_totals(estimates: DataFrame, fleet: DataFrame) -> DataFrame:
    """Hour-mean megawatts summed to region, zone and county; rounded after summing.

    Counties use the lookup spelling (trimmed, lower case). Only the region total is ``validated``: zones and
    counties are estimates. ``plants`` counts the plants with an estimate; where that is fewer than
    ``plants_expected`` the megawatts are null.
    """
    places = fleet.select("region_id", "plant_id", "zone", F.lower(F.trim("county")).alias("county"))
    rows = estimates.join(bounded_broadcast(places.drop("region_id")), "plant_id")
    keys = ["region_id", "run_time", "valid_time", "lead_hours"]
    sums, counts = ["ac_mw", "clear_mw"], ["plants", "clear_plants"]
    # A county lies in one zone, so plant rows are first summed to counties (combined map-side). Hour means are
    # linear: they and the three levels, as grouping sets, need the much smaller county rows only.
    counties = features.hour_means(rows.groupBy(*keys, "zone", "county").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums],
        F.count("ac_mw").alias("plants"), F.count("clear_mw").alias("clear_plants"),
    ), sums, within=["region_id", "zone", "county"], counts=counts)
    agg = counties.groupingSets(
        [keys, [*keys, "zone"], [*keys, "county"]], *keys, "zone", "county"
    ).agg(*[F.sum(c).alias(c) for c in [*sums, *counts]], (F.grouping("zone") * 2 + F.grouping("county")).alias("_g"))
    level = F.when(F.col("_g") == 3, "region").when(F.col("_g") == 1, "zone").otherwise("county")
    name = F.when(F.col("_g") == 3, F.col("region_id")).when(F.col("_g") == 1, F.col("zone")).otherwise(F.col("county"))
    named = agg.select(*keys, level.alias("level"), name.alias("name"), *sums, *counts)
    expected = places.select("region_id", F.inline(F.array(
        F.struct(F.lit("region").alias("level"), F.col("region_id").alias("name")),
        F.struct(F.lit("zone").alias("level"), F.col("zone").alias("name")),
        F.struct(F.lit("county").alias("level"), F.col("county").alias("name")),
    ))).groupBy("region_id", "level", "name").agg(F.count(F.lit(1)).alias("plants_expected"))
    return named.join(bounded_broadcast(expected), ["region_id", "level", "name"]).select(
        *keys, "level", "name",
        F.when(F.col("plants") == F.col("plants_expected"), mw("ac_mw")).alias("mw"),
        F.when(F.col("clear_plants") == F.col("plants_expected"), mw("clear_mw")).alias("clear_mw"),
        (F.col("level") == "region").alias("validated"), "plants", "plants_expected",
    )
