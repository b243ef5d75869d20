"""Reading the landed tables and choosing their current rows.

Several tables land more than once: weather rows arrive late or again, grid readings are revised
and forecasts reissued. Each has a "current" row per key, the latest landing. Those are picked with
one grouped ``max`` over a struct that leads with the landing time: it is an ordinary aggregate,
so Spark combines copies map-side before the shuffle. That matters because one weather run can
hold a large share of all rows as repeated copies; the partial aggregate collapses them in the
task that read them instead of shipping them to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.config import MEASURES
from solstice.session import JIT_ALL_METHODS

TABLES = [
    "regions", "county_zones", "plants", "weather", "grid_readings", "curtailment_reports",
    "generators", "pv_schedule", "generation_sheet", "issued_forecasts", "run_log",
    "plant_turbidity", "zone_meters", "grid_cells", "grid_fields",
]

# Largest dimension we ship to every task. A fleet registry is a few megabytes; anything whose
# planned size exceeds this is joined by shuffle instead.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00"}


def pin_utc(spark: SparkSession) -> None:
    """Every job computes in UTC (local time only through explicit zone conversions)."""
    if spark.conf.get("spark.sql.session.timeZone") not in UTC_ZONES:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# The JVM leaves methods of more than this many bytes uncompiled, unless launched with ``JIT_ALL_METHODS``.
JIT_METHOD_BYTES = 8000


def keep_methods_compiled(spark: SparkSession) -> None:
    """Let Spark generate no method that the JVM would only interpret, as it does for the physics.

    A limit that the session sets itself stays, and so does Spark's own where the JVM compiles methods of any size.
    """
    limit, options = "spark.sql.codegen.hugeMethodLimit", spark.conf.get("spark.executor.extraJavaOptions", "")
    if spark.conf.get(limit) == "65535" and JIT_ALL_METHODS not in options:
        spark.conf.set(limit, str(JIT_METHOD_BYTES))


class Tables:
    """Lazy access to the tables of one folder, ``{root}/{name}.parquet``.

    Opening a folder pins the session time zone to UTC, which every job relies on, and keeps generated code small
    enough to be compiled.
    """

    def __init__(self, spark: SparkSession, root: str):
        pin_utc(spark)
        keep_methods_compiled(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)


def planned_size_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file metadata, no job is run).

    For scans it is the files' size scaled to the selected columns; operators above propagate an
    upper estimate, so a frame estimated small is small.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a dimension for broadcast only when its planned size is within ``max_bytes``.

    Beyond that the frame is returned unmarked and the planner (with AQE) picks a shuffled join,
    or a broadcast only if the runtime size turns out small.
    """
    return F.broadcast(df) if planned_size_bytes(df) <= max_bytes else df


def null_nan(c: str | Column) -> Column:
    """NaN as null: Spark orders NaN above every number and averages it, pandas skips it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def latest_per_key(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key; identical repeats count once.

    Ties on ``order`` with different values resolve to the greatest values, so the result does not
    depend on row order or partitioning.
    """
    picked = df.groupBy(*keys).agg(F.max(F.struct(order, *values)).alias("_cur"))
    return picked.select(*keys, *[F.col(f"_cur.{c}").alias(c) for c in [order, *values]])


def plant_regions(plants: DataFrame) -> DataFrame:
    """plant_id to region_id, as a checked broadcast dimension."""
    return bounded_broadcast(plants.select("plant_id", "region_id"))


def current_weather(weather: DataFrame, plants: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Current weather: latest landing per (run_time, valid_time, plant_id), NaN as null.

    Rows of plants missing from the registry are dropped; each row carries its plant's region.
    """
    clean = weather.select(
        "run_time", "valid_time", "plant_id", "lead_hours", "landed_at",
        *[null_nan(m).alias(m) for m in MEASURES],
    ).join(plant_regions(plants), "plant_id")
    cur = latest_per_key(
        clean, ["region_id", "run_time", "valid_time", "plant_id"], "landed_at", ["lead_hours", *MEASURES]
    )
    cols = ["region_id", "run_time", "valid_time", "lead_hours", "plant_id", *MEASURES]
    return cur.select(*cols, "landed_at") if keep_landed else cur.select(*cols)


def current_readings(grid_readings: DataFrame) -> DataFrame:
    """Current five-minute readings: latest publication per (region_id, interval_start)."""
    cur = latest_per_key(grid_readings, ["region_id", "interval_start"], "published_at", ["solar_mw", "wind_mw"])
    return cur.select("region_id", F.col("interval_start").alias("utc_time"), "solar_mw", "wind_mw", "published_at")


FORECAST_VALUES = ["lead_hours", "p10_mw", "p50_mw", "p90_mw", "fleet_ac_mw", "fleet_clear_mw"]


def current_forecasts(issued: DataFrame) -> DataFrame:
    """Current forecasts: latest issue per (region_id, run_time, valid_time)."""
    cur = latest_per_key(issued, ["region_id", "run_time", "valid_time"], "issued_at", FORECAST_VALUES)
    return cur.select("region_id", "run_time", "valid_time", *FORECAST_VALUES, "issued_at")


def current_weather_rows(weather: DataFrame) -> DataFrame:
    """Current weather without the registry: latest landing per (run_time, valid_time, plant_id)."""
    clean = weather.select(
        "run_time", "valid_time", "plant_id", "lead_hours", "landed_at",
        *[null_nan(m).alias(m) for m in MEASURES],
    )
    cur = latest_per_key(clean, ["run_time", "valid_time", "plant_id"], "landed_at", ["lead_hours", *MEASURES])
    return cur.select("run_time", "valid_time", "lead_hours", "plant_id", *MEASURES)


def current_zone_meters(zone_meters: DataFrame) -> DataFrame:
    """Current metered energy: latest publication per (region_id, zone, hour), NaN as null."""
    rows = zone_meters.withColumn("energy_mwh", null_nan("energy_mwh"))
    cur = latest_per_key(rows, ["region_id", "zone", "interval_start"], "published_at", ["energy_mwh"])
    return cur.select("region_id", "zone", F.col("interval_start").alias("valid_time"), "energy_mwh")
