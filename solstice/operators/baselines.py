"""Persistence baselines that use only what was known when a run was issued.

The reference day of a run is found with an as-of join: days and runs are unioned on one time
axis per region and the last qualifying day at or before each run is carried forward by a window.
No pairs of runs and days are formed, so the work is linear in the number of days and runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solstice import config
from solstice.operators.features import local_calendar


def label_history(forecasts: DataFrame, labels: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per labelled forecast hour: label, ceiling averaged across runs, local date and hour.

    ``forecasts`` carries (region_id, run_time, valid_time, fleet_clear_mw); ``labels`` is the
    hourly label table (region_id, valid_time, solar_mw). Incomplete hours are included.
    """
    ceiling = forecasts.groupBy("region_id", "valid_time").agg(F.avg("fleet_clear_mw").alias("clear_mw"))
    lab = labels.filter(F.col("solar_mw").isNotNull()).select("region_id", "valid_time", "solar_mw")
    joined = ceiling.join(lab, ["region_id", "valid_time"])
    return local_calendar(joined, regions).select(
        "region_id", "valid_time", "solar_mw", "clear_mw", "local_date", "local_hour"
    )


def daily_ratio(history: DataFrame, bright_mw: float = config.BRIGHT_CEILING_MW,
                min_hours: int = config.MIN_BRIGHT_HOURS) -> DataFrame:
    """Per local day, observed over clear-sky energy on bright hours; days with enough of them."""
    bright = history.filter(F.col("clear_mw") > bright_mw)
    days = bright.groupBy("region_id", "local_date").agg(
        F.try_divide(F.sum("solar_mw"), F.sum("clear_mw")).alias("ratio"),
        F.count("*").alias("hours"),
        F.max("valid_time").alias("last_hour"),
    )
    return days.filter(F.col("hours") >= min_hours)


def reference_day(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """As-of join: for each run the newest day whose last hour is strictly before the run.

    ``runs`` has (region_id, run_time). On equal times the run sorts before the day, so a day
    ending exactly at the run time does not qualify. No age limit; null when none.
    """
    r = runs.select("region_id", F.col("run_time").alias("t"), F.lit(0).alias("kind"),
                    F.col("run_time"), F.lit(None).cast("struct<ref_date:date,ratio:double>").alias("day"))
    d = daily.select("region_id", F.col("last_hour").alias("t"), F.lit(1).alias("kind"),
                     F.lit(None).cast("timestamp").alias("run_time"),
                     F.struct(F.col("local_date").alias("ref_date"), F.col("ratio").alias("ratio")).alias("day"))
    w = Window.partitionBy("region_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = r.unionByName(d).withColumn("_ref", F.last("day", ignorenulls=True).over(w))
    return carried.filter(F.col("kind") == 0).select(
        "region_id", "run_time", F.col("_ref.ref_date").alias("ref_date"), F.col("_ref.ratio").alias("ratio")
    )


def baseline_clear_sky(forecasts: DataFrame, refs: DataFrame) -> DataFrame:
    """Each hour's ceiling times its run's reference-day ratio (null without a reference day)."""
    return forecasts.join(refs.select("region_id", "run_time", "ratio"), ["region_id", "run_time"], "left").withColumn(
        "baseline_clear_sky_mw", F.col("fleet_clear_mw") * F.col("ratio")
    ).drop("ratio")


def smart_table(history: DataFrame, days: int = config.SMART_DAYS) -> DataFrame:
    """Per (region, local hour, local date D): mean label over D-days+1..D and how many dates had one."""
    hourly = history.groupBy("region_id", "local_date", "local_hour").agg(F.avg("solar_mw").alias("label"))
    w = Window.partitionBy("region_id", "local_hour").orderBy(F.unix_date("local_date")).rangeBetween(-(days - 1), 0)
    return hourly.select(
        "region_id", "local_hour", F.col("local_date").alias("ref_date"),
        F.avg("label").over(w).alias("smart_mean"), F.count("label").over(w).alias("smart_days"),
    )


def baseline_smart(forecasts: DataFrame, refs: DataFrame, history: DataFrame, regions: DataFrame,
                   days: int = config.SMART_DAYS) -> DataFrame:
    """Mean label at the row's local hour over the ``days`` dates ending on the reference day.

    Null unless every one of those dates has a label at that hour, or without a reference day.
    """
    rows = local_calendar(
        forecasts.join(refs.select("region_id", "run_time", "ref_date"), ["region_id", "run_time"], "left"), regions
    )
    table = smart_table(history, days)
    joined = rows.join(table, ["region_id", "ref_date", "local_hour"], "left")
    return joined.withColumn(
        "baseline_smart_mw", F.when(F.col("smart_days") == days, F.col("smart_mean"))
    ).drop("smart_mean", "smart_days")


def attach_baselines(forecasts: DataFrame, labels: DataFrame, regions: DataFrame) -> DataFrame:
    """Both baselines for every forecast row, from that frame's own ceiling and the labels."""
    history = label_history(forecasts, labels, regions)
    refs = reference_day(forecasts.select("region_id", "run_time").distinct(), daily_ratio(history))
    with_clear = baseline_clear_sky(forecasts, refs)
    smart = baseline_smart(
        forecasts.select("region_id", "run_time", "valid_time"), refs, history, regions
    ).select("region_id", "run_time", "valid_time", "baseline_smart_mw")
    return with_clear.join(smart, ["region_id", "run_time", "valid_time"], "left")
