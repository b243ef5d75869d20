"""The estimate store: every fleet plant's power per run and hour, computed once and kept.

Totals, plant series and training all start from the same physics over the largest table. The store holds
its result, one partition per region and run. A refresh first compares what has landed for each run with what
had landed when it was last computed, by one checksum per run, and takes only runs that differ through the
physics. Of those, only runs whose estimates really changed are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.functions import timecols as tc
from solstice.operators import features, power
from solstice.sources.stores import path_exists, read_table, replace_table, write_run_partitions
from solstice.sources.tables import bounded_broadcast, current_weather

# Part of every checksum. Raise it when the physics changes, so that all runs are computed again.
PHYSICS_VERSION = 1


@dataclass
class KeptEstimates:
    """The store's rows (``features.ESTIMATE_COLS``), and how many runs were computed and written for them."""

    table: DataFrame
    computed: int
    written: int


def landed_runs(weather: DataFrame, fleet: DataFrame) -> DataFrame:
    """(region_id, run_time, rows, checksum) of everything landed for fleet plants and of their registry rows.

    Sums of row hashes are combined where the rows are read, so no weather row is shuffled.
    """
    registry = fleet.select("plant_id", "region_id", F.xxhash64(F.lit(PHYSICS_VERSION), *power.PLANT_GEOMETRY).alias("_plant"))
    row = F.xxhash64("valid_time", "plant_id", "lead_hours", "landed_at", *power.FORECAST_INPUTS, "_plant")
    return weather.join(bounded_broadcast(registry), "plant_id").groupBy("region_id", "run_time").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("checksum"))


def refresh(weather: DataFrame, fleet: DataFrame, plants: DataFrame, store: str) -> KeptEstimates:
    """Bring the store up to date with landed ``weather`` and read it.

    A run whose weather landed again unchanged is not written again; a later landing with other values, or a
    changed registry row, replaces the run's estimates. ``{store}-landed`` keeps the checksums. It is written
    last, so after a crash the runs in question are only compared once more.
    """
    spark = weather.sparkSession
    log = f"{store}-landed"
    landed = landed_runs(weather, fleet).checkpoint()
    due = landed
    if path_exists(spark, store) and path_exists(spark, log):
        due = landed.join(read_table(spark, log), ["region_id", "run_time", "rows", "checksum"], "left_anti")
    due = due.select("region_id", "run_time").checkpoint()
    computed, written = due.count(), 0
    if computed:
        own = bounded_broadcast(fleet.select("plant_id", F.col("region_id").alias("_region")).join(
            due.withColumnRenamed("region_id", "_region"), "_region").select("plant_id", "run_time"))
        rows = current_weather(weather.join(own, ["plant_id", "run_time"], "left_semi"), plants)
        estimates = features.fleet_estimates(rows, fleet, plants).withColumn("run_key", tc.run_key("run_time"))
        written = write_run_partitions(estimates, store, changed_only=True)
        replace_table(landed, log)
    kept = spark.read.schema(", ".join(f"{c} {t}" for c, t in STORE_SCHEMA)).parquet(store)
    own = bounded_broadcast(fleet.select("plant_id", "region_id"))
    return KeptEstimates(kept.join(own, ["plant_id", "region_id"], "left_semi").select(*features.ESTIMATE_COLS), computed, written)


STORE_SCHEMA = [
    ("run_time", "timestamp"), ("valid_time", "timestamp"), ("lead_hours", "int"), ("plant_id", "bigint"),
    ("zenith", "double"), ("ac_mw", "double"), ("clear_mw", "double"), ("region_id", "string"), ("run_key", "string"),
]
