"""Laws the jobs must keep: zones add up to the whole, no baseline sees the future, and results do
not depend on row order or partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solstice import config
from solstice.operators import baselines, evaluation, features, live
from solstice.plans import common
from solstice.sources.tables import Tables, current_forecasts, current_readings


def test_zones_add_up_to_the_fleet(spark, odd):
    t = Tables(spark, odd)
    wide = features.zone_features_wide(common.weather(t), common.fleet(t), t.plants, presence=common.presence(t))
    for p in ("ac_mw", "clear_mw"):
        total = sum((F.col(f"{z}_{p}") for z in config.ZONES), F.lit(0.0))
        worst = wide.agg(F.max(F.abs(total - F.col(f"fleet_{p}")))).first()[0]
        assert worst < 1e-6


def test_future_labels_never_change_a_runs_reference_day(spark, odd):
    t = Tables(spark, odd)
    fc = current_forecasts(t.issued_forecasts)
    runs = fc.select("region_id", "run_time").distinct()
    cut = runs.orderBy("run_time").collect()[len(runs.collect()) // 2]["run_time"]

    def refs(readings):
        labels = features.actuals_hourly(current_readings(readings))
        history = baselines.label_history(fc, labels, t.regions)
        return {(r["region_id"], r["run_time"]): (r["ref_date"], r["ratio"])
                for r in baselines.reference_day(runs, baselines.daily_ratio(history)).collect()}

    before = refs(t.grid_readings)
    scrambled = t.grid_readings.withColumn(
        "solar_mw", F.when(F.col("interval_start") >= F.lit(cut), F.col("solar_mw") * 3 + 50).otherwise(F.col("solar_mw")))
    after = refs(scrambled)
    for key, value in before.items():
        if key[1] <= cut:
            assert after[key] == value


@pytest.mark.parametrize("parts", [1, 7])
def test_scores_ignore_row_order_and_partitioning(spark, odd, parts):
    t = Tables(spark, odd)
    graded = common.graded(t)
    base = sorted(map(tuple, evaluation.predictor_scores(graded).collect()))
    shuffled = graded.repartition(parts).orderBy(F.rand(seed=parts))
    again = sorted(map(tuple, evaluation.predictor_scores(shuffled).collect()))
    assert len(base) == len(again)
    for a, b in zip(base, again):
        assert a[:2] == b[:2] and a[5] == b[5]
        assert all(abs(x - y) < 1e-9 * max(1.0, abs(x)) for x, y in zip(a[2:5], b[2:5]))


def test_grading_keeps_inverted_bands_as_stored(spark):
    fc = spark.createDataFrame([("r", dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 1, 12), 6, 90.0, 50.0, 10.0, 0.0, 100.0)],
                               "region_id string, run_time timestamp, valid_time timestamp, lead_hours int, p10_mw double, "
                               "p50_mw double, p90_mw double, fleet_ac_mw double, fleet_clear_mw double")
    hourly = spark.createDataFrame([("r", dt.datetime(2025, 1, 1, 12), 50.0, 12)],
                                   "region_id string, valid_time timestamp, solar_mw double, n_intervals int")
    row = live.forecast_grade(fc, hourly).first()
    assert row["error_mw"] == 0.0 and row["inside_band"] is False
