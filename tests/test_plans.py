"""Plan shape: no Python on the data path, the weather scanned as few times as needed, pruned
columns and pushed filters at the scan, the plant dimension broadcast."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from solstice.operators import features, power
from solstice.plans import common
from solstice.sources import ingest
from solstice.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def weather_scans(text: str) -> list[str]:
    return [line for line in text.split("\n") if "FileScan parquet" in line and "weather" in line.split("Location")[-1]]


def test_physics_has_no_python_and_broadcasts_plants(spark, small):
    t = Tables(spark, small)
    text = plan_text(power.plant_estimate(common.weather(t), t.plants))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", text)
    assert "BroadcastHashJoin" in text
    assert len(weather_scans(text)) == 1


def test_zone_features_scan_weather_once_in_full_and_once_for_keys(spark, small):
    t = Tables(spark, small)
    wide = features.zone_features_wide(common.weather(t), common.fleet(t), t.plants, presence=common.presence(t))
    scans = weather_scans(plan_text(wide))
    full = [s for s in scans if "dswrf" in s]
    keys = [s for s in scans if "dswrf" not in s]
    assert len(full) == 1
    assert all("ReadSchema: struct<run_time:timestamp,plant_id:bigint>" in s for s in keys)


def test_run_filter_reaches_the_scan(spark, small):
    t = Tables(spark, small)
    text = plan_text(ingest.weather_scan(t.weather, t.plants, ["2025-12-28 06:00:00"]))
    assert any("PushedFilters" in s and "run_time" in s.split("PushedFilters")[1] for s in weather_scans(text))


class Adds:
    """Stands in for a fitted pipeline: adds one constant column."""

    def __init__(self, name: str):
        self.name = name

    def transform(self, df):
        return df.withColumn(self.name, F.lit(1.0))


def test_zone_power_reads_the_weather_once_for_zones_and_fleet(spark, small):
    t = Tables(spark, small)
    fleet = common.fleet(t)
    scans = weather_scans(plan_text(features.zone_power(common.plant_estimates(t, fleet), fleet)))
    assert len([s for s in scans if "dswrf" in s]) == 1


def shuffled_columns(node) -> list[list[str]]:
    """The column names of every shuffle of a physical plan."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    own = [[node.output().apply(i).name() for i in range(node.output().size())]] if node.getClass().getSimpleName() == "ShuffleExchangeExec" else []
    return own + [columns for child in children for columns in shuffled_columns(child)]
