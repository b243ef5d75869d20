"""Stores survive unreadable files and failed writes; runs that land in pieces stay whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from solstice import config
from solstice.operators import registry
from solstice.sources import ingest, stores


def test_an_unreadable_store_is_an_error_and_stays_untouched(spark, scratch):
    store = f"{scratch}/store"
    os.makedirs(store)
    with open(f"{store}/part-0.parquet", "w") as file:  # deliberately corrupted, made up for this test
        file.write("not parquet")
    batch = spark.createDataFrame([(1, 1, 2.0)], "k int, at int, v double")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        stores.upsert(batch, store, ["k"], "at", ["v"])
    assert os.listdir(store) == ["part-0.parquet"]


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    assert stores.replace_table(spark.range(3), path).count() == 3
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("no"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="no"):
        stores.replace_table(broken, path)
    assert spark.read.parquet(path).count() == 3
    assert stores.replace_table(spark.read.parquet(path).filter("id > 0"), path).count() == 2


def test_ranges_that_end_before_they_start_are_empty(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    regions = read("regions")
    got = ingest.pending_runs(regions, read("weather"), read("plants"), read("run_log"), start="2031-01-05", end="2031-01-02")
    assert got.count() == 0
    readings = read("grid_readings").withColumnRenamed("interval_start", "utc_time")
    assert ingest.pending_days(regions, readings, start="2031-01-02", end="2031-01-02").count() == 0
    assert ingest.pending_days(regions, readings, start="2031-01-02", end="2031-01-03").count() == regions.count()


def test_an_unmapped_county_fails_even_a_count(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    with pytest.raises(Exception, match="county without a zone"):
        registry.fleet_zones(read("plants"), read("regions"), read("county_zones").limit(0)).count()


def test_a_generation_sheet_without_a_month_is_refused(spark, small):
    sheet = spark.read.parquet(f"{small}/generation_sheet.parquet").drop("netgen_may")
    with pytest.raises(stores.TableCheckError, match="may"):
        ingest.monthly_generation(sheet)


def test_rejected_rows_share_a_folder_per_run_and_a_replay_replaces_its_own(spark, scratch):
    store = f"{scratch}/rejected"

    def reject(*rows):
        stores.quarantine_write(spark.createDataFrame(rows, "region_id string, run_key string, plant_id long, reason string"), store)

    def kept():
        return sorted(tuple(r) for r in spark.read.parquet(store).select("region_id", "run_key", "plant_id").collect())

    reject(("a", "r1", 1, "x"), ("b", "r1", 2, "x"), (None, "r2", 3, "x"))
    assert sorted(f for f in os.listdir(store) if "=" in f) == ["run_key=r1", "run_key=r2"]
    reject(("a", "r1", 4, "x"))
    assert kept() == [("a", "r1", 4), ("b", "r1", 2), ("unknown", "r2", 3)]
    reject(("a", "r1", 4, "x"))
    assert kept() == [("a", "r1", 4), ("b", "r1", 2), ("unknown", "r2", 3)]


def test_a_store_by_run_holds_all_regions_of_a_run_in_one_partition(spark, scratch):
    """Two made-up plants in two regions: the number of partitions must not grow with the regions."""
    plants = spark.createDataFrame([(1, "a"), (2, "b")], "plant_id long, region_id string")
    run = "timestamp'2025-06-01 06:00:00'"
    weather = spark.range(1, 3).selectExpr(
        "id AS plant_id", f"{run} AS run_time", f"{run} + INTERVAL 1 HOUR AS valid_time", "1 AS lead_hours", f"{run} AS landed_at",
        *[f"1D AS {m}" for m in config.MEASURES])
    ingest.land_weather(weather, plants, f"{scratch}/runs", partition_cols=("run_key",))
    assert len([f for f in os.listdir(f"{scratch}/runs") if "=" in f]) == 1
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/runs").select("region_id", "plant_id").collect()) == [("a", 1), ("b", 2)]
