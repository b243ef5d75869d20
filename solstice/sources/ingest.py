"""Ingestion: landing raw rows into stores and finding what is still missing.

Every operator is a declarative scan, aggregate or join. The "what is missing" questions (pending
runs, pending days, uncovered plants) are anti joins of a target spine against what is stored, so
they scale with the number of targets, never with a loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice import config
from solstice.functions import timecols as tc
from solstice.sources.stores import TableCheckError, quarantine_write, remove_staged, staged, upsert, write_run_partitions
from solstice.sources.tables import (
    FORECAST_VALUES, bounded_broadcast, current_weather, latest_per_key, null_nan, plant_regions,
)

WEATHER_REQUIRED = ["run_time", "valid_time", "lead_hours", "plant_id", *config.MEASURES]
WEATHER_STORE_COLS = [
    "region_id", "run_key", "run_time", "valid_time", "lead_hours", "plant_id", *config.MEASURES, "landed_at",
]


class EmptyResultError(ValueError):
    """A scan matched no row at all."""


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise TableCheckError(f"{what}: missing required columns {missing}")


# ---------------------------------------------------------------- weather store


def weather_validity(df: DataFrame, max_lead: int = 48, measures: tuple[str, ...] = tuple(config.MEASURES)) -> Column:
    """Null when the row is valid, else the first reason it is rejected. ``measures`` must not be null."""
    measures_null = [F.when(F.col(m).isNull(), F.lit(f"null {m}")) for m in measures]
    return F.coalesce(
        F.when(F.col("region_id").isNull(), F.lit("unknown plant")),
        F.when(~F.col("lead_hours").between(1, max_lead), F.lit("lead out of range")),
        F.when(F.col("valid_time") != tc.plus_hours("run_time", F.col("lead_hours")), F.lit("valid_time != run_time + lead")),
        *measures_null,
    )


def weather_landing(weather: DataFrame, plants: DataFrame) -> DataFrame:
    """Current landing per (run_time, valid_time, plant_id) with a rejection ``reason`` (null = valid).

    Rows of unknown plants are kept here (region null) so that they can be quarantined.
    """
    require_columns(weather, [*WEATHER_REQUIRED, "landed_at"], "weather")
    clean = weather.select(
        "run_time", "valid_time", "plant_id", "lead_hours", "landed_at", *[null_nan(m).alias(m) for m in config.MEASURES]
    )
    cur = latest_per_key(clean, ["run_time", "valid_time", "plant_id"], "landed_at", ["lead_hours", *config.MEASURES])
    tagged = cur.join(plant_regions(plants), "plant_id", "left")
    return tagged.withColumn("run_key", tc.run_key("run_time")).withColumn("reason", weather_validity(tagged))


def weather_ingest(weather: DataFrame, plants: DataFrame, store: str, quarantine: str | None = None) -> DataFrame:
    """Land weather into a run store partitioned by region and run; returns the stored rows.

    Only the (region, run) partitions present in the batch are rewritten (dynamic overwrite), and a
    partition whose content would not change is not rewritten at all. Rejected rows go to
    ``quarantine`` with their reason when a path is given.
    """
    land_weather(weather, plants, store, quarantine)
    return weather.sparkSession.read.parquet(store).select(*WEATHER_STORE_COLS)


def land_weather(weather: DataFrame, plants: DataFrame, store: str, quarantine: str | None = None,
                 partition_cols: tuple[str, ...] = ("region_id", "run_key")) -> None:
    """Write what ``weather_ingest`` returns. A store with the only partition column ``run_key`` has far fewer files where there
    are many regions, but ``weather`` must then hold its runs with every region's rows."""
    # Stored once: rejected and valid rows are both taken from it.
    landed, stage = staged(weather_landing(weather, plants), "landed")
    if quarantine:
        quarantine_write(landed.filter(F.col("reason").isNotNull()), quarantine)
    good = landed.filter(F.col("reason").isNull()).select(*WEATHER_STORE_COLS)
    write_run_partitions(good, store, partition_cols, changed_only=True, stored_apart=True)
    remove_staged(good.sparkSession, stage)


def weather_scan(weather: DataFrame, plants: DataFrame, run_times: list[str] | None = None) -> DataFrame:
    """Current weather of all or the listed runs, as one table; absent runs are skipped.

    Fails when a required column is missing or when no row at all matches.
    """
    require_columns(weather, WEATHER_REQUIRED, "weather")
    src = weather
    if run_times is not None:
        src = src.filter(F.col("run_time").isin([F.to_timestamp(F.lit(t)) for t in run_times]))
    cur = current_weather(src, plants)
    if cur.isEmpty():
        raise EmptyResultError("no weather rows match the requested runs")
    return cur


# ---------------------------------------------------------------- run bookkeeping


def run_manifest(weather: DataFrame, plants: DataFrame, run_log: DataFrame, full_leads: int = 48) -> DataFrame:
    """Per attempted (region, run): distinct leads, rows and status ok / partial / missing / failed."""
    attempts = run_log.groupBy("region_id", "run_time").agg(
        F.max(F.struct("logged_at", "status")).alias("_last")
    )
    cur = current_weather(weather, plants).groupBy("region_id", "run_time").agg(
        F.countDistinct("lead_hours").cast("int").alias("fhours"), F.count("*").alias("rows")
    )
    j = attempts.join(cur, ["region_id", "run_time"], "left")
    fh, rows = F.coalesce("fhours", F.lit(0)), F.coalesce("rows", F.lit(0)).cast("bigint")
    status = (
        F.when((F.col("_last.status") == "failed") & (rows == 0), "failed")
        .when(fh >= full_leads, "ok").when(fh >= 1, "partial").otherwise("missing")
    )
    return j.select("region_id", "run_time", status.alias("status"), fh.alias("fhours"), rows.alias("rows"))


def pending_runs(regions: DataFrame, weather: DataFrame, plants: DataFrame, run_log: DataFrame,
                 start: str | None = None, end: str | None = None, hours: tuple[int, ...] = (config.RUN_HOUR,)) -> DataFrame:
    """Targets (region x date x run hour) not stored and never logged missing."""
    span = run_log.groupBy("region_id").agg(F.min(F.to_date("run_time")).alias("_lo"), F.max(F.to_date("run_time")).alias("_hi"))
    reg = regions.select("region_id").join(span, "region_id", "left")
    lo = F.to_date(F.lit(start)) if start else F.col("_lo")
    hi = F.to_date(F.lit(end)) if end else F.col("_hi")
    days = reg.filter(lo <= hi).select("region_id", F.explode(F.sequence(lo, hi)).alias("day"))
    targets = days.select(
        "region_id",
        F.explode(F.array(*[F.lit(h) for h in hours])).alias("_h"), "day",
    ).select("region_id", F.timestamp_seconds(F.unix_seconds(F.to_timestamp("day")) + F.col("_h") * 3600).alias("run_time"))
    stored = weather.select("plant_id", "run_time").join(plant_regions(plants), "plant_id").select("region_id", "run_time").distinct()
    missing = run_log.filter(F.col("status") == "missing").select("region_id", "run_time").distinct()
    return (
        targets.join(stored, ["region_id", "run_time"], "left_anti")
        .join(missing, ["region_id", "run_time"], "left_anti")
    )


def uncovered_plants(plants: DataFrame, weather: DataFrame) -> DataFrame:
    """Registry plants without any row in their region's newest stored run."""
    rows = weather.select("plant_id", "run_time").join(plant_regions(plants), "plant_id")
    newest = rows.groupBy("region_id").agg(F.max("run_time").alias("run_time"))
    present = rows.join(bounded_broadcast(newest), ["region_id", "run_time"], "left_semi").select("region_id", "plant_id").distinct()
    return plants.select("region_id", "plant_id", "plant_name").join(present, ["region_id", "plant_id"], "left_anti")


def due_run(now: str, offset_hours: int = config.DUE_OFFSET_HOURS, run_hour: int = config.RUN_HOUR) -> Column:
    """The run due at ``now``: 06:00 UTC of the date of (now - 8 hours)."""
    shifted = F.to_timestamp(F.lit(now)) - F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return F.to_timestamp(F.to_date(shifted)) + F.make_dt_interval(F.lit(0), F.lit(run_hour))


def run_list(weather: DataFrame, plants: DataFrame, now: str) -> DataFrame:
    """Stored runs per region, newest first, with ``is_latest`` and ``is_due``."""
    from pyspark.sql import Window

    runs = weather.select("plant_id", "run_time").join(plant_regions(plants), "plant_id").select("region_id", "run_time").distinct()
    w = Window.partitionBy("region_id").orderBy(F.desc("run_time"))
    ranked = runs.withColumn("rank", F.row_number().over(w))
    return ranked.select(
        "region_id", "run_time", "rank", (F.col("rank") == 1).alias("is_latest"), (F.col("run_time") == due_run(now)).alias("is_due"),
    )


# ---------------------------------------------------------------- actuals


def actuals_normalize(raw: DataFrame, time_col: str = "Interval Start", solar_col: str = "Solar") -> DataFrame:
    """A wide fuel-mix feed to five-minute actuals: (region_id, utc_time, solar_mw).

    The interval start carries its UTC offset (ISO 8601, e.g. ``2025-06-01T07:00:00-07:00``) and is
    kept as the UTC instant; the solar column is parsed as a number, negatives kept. Other fuel
    columns are ignored; rows whose time does not parse are dropped.
    """
    ts = F.try_to_timestamp(F.col(f"`{time_col}`"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    rows = raw.select("region_id", ts.alias("utc_time"), parse_amount(f"`{solar_col}`").alias("solar_mw"))
    return rows.filter(F.col("utc_time").isNotNull())


def current_slots(grid_readings: DataFrame) -> DataFrame:
    """Current value per (region_id, utc_time): the latest publication."""
    cur = latest_per_key(grid_readings.withColumnRenamed("interval_start", "utc_time"),
                         ["region_id", "utc_time"], "published_at", ["solar_mw"])
    return cur.select("region_id", "utc_time", "solar_mw", "published_at")


def actuals_ingest(grid_readings: DataFrame, store: str):
    """Upsert readings into the actuals store (latest publication wins); returns the upsert result."""
    batch = grid_readings.select("region_id", F.col("interval_start").alias("utc_time"), "solar_mw", "published_at")
    return upsert(batch, store, ["region_id", "utc_time"], "published_at", ["solar_mw"], day_of="utc_time")


def pending_days(regions: DataFrame, readings: DataFrame, start: str | None = None, end: str | None = None,
                 done_slots: int = config.DONE_DAY_SLOTS) -> DataFrame:
    """Local days in [start, end) whose current slots number fewer than ``done_slots``.

    The newest day with any reading is never done. Defaults: each region's first local date of
    readings and the day after its last.
    """
    tz = bounded_broadcast(regions.select("region_id", "timezone"))
    per_day = (
        readings.select("region_id", "utc_time").distinct().join(tz, "region_id")
        .groupBy("region_id", tc.local_date("utc_time").alias("local_date")).agg(F.count("*").alias("slots"))
    )
    span = per_day.groupBy("region_id").agg(F.min("local_date").alias("_first"), F.max("local_date").alias("_newest"))
    reg = regions.select("region_id").join(span, "region_id", "left")
    lo = F.to_date(F.lit(start)) if start else F.col("_first")
    hi = F.date_sub(F.to_date(F.lit(end)), 1) if end else F.col("_newest")
    days = reg.filter(lo <= hi).select("region_id", "_newest", F.explode(F.sequence(lo, hi)).alias("local_date"))
    done = per_day.join(span, "region_id").filter(
        (F.col("slots") >= done_slots) & (F.col("local_date") < F.col("_newest"))
    ).select("region_id", "local_date")
    return days.filter(F.col("local_date").isNotNull()).join(done, ["region_id", "local_date"], "left_anti").select(
        "region_id", "local_date"
    )


def pending_curtailment_days(regions: DataFrame, hours: DataFrame, span: DataFrame,
                             start: str | None = None, end: str | None = None) -> DataFrame:
    """UTC dates in [start, end] (inclusive) without any stored curtailment hour: still to fetch.

    ``hours`` is the hourly curtailment store; ``span`` gives each region's default range as
    (region_id, first, last) dates. Any stored row marks its UTC date done.
    """
    reg = regions.select("region_id").join(span, "region_id", "left")
    lo = F.to_date(F.lit(start)) if start else F.col("first")
    hi = F.to_date(F.lit(end)) if end else F.col("last")
    days = reg.filter(lo <= hi).select("region_id", F.explode(F.sequence(lo, hi)).alias("utc_date"))
    stored = hours.select("region_id", F.to_date("utc_time").alias("utc_date")).distinct()
    return days.filter(F.col("utc_date").isNotNull()).join(stored, ["region_id", "utc_date"], "left_anti")


# ---------------------------------------------------------------- curtailment and census sheets


def parse_amount(c: str) -> Column:
    """Text as filed to a number: trimmed; blank, 'n/a' or unparseable as null."""
    return F.expr(f"try_cast(trim({c}) as double)")


def curtailment_hourly(reports: DataFrame, fuel: str = "Solar") -> DataFrame:
    """Hourly solar curtailment per region: the MWh amounts of all types and reasons summed.

    The amount column is the first whose name contains ``mwh`` (any case), so both report layouts
    read alike; unparseable text counts as 0. Hours without solar rows do not appear.
    """
    amount = next(c for c in reports.columns if "mwh" in c.lower())
    solar = reports.filter(F.col("fuel_type") == fuel)
    return solar.groupBy("region_id", F.date_trunc("hour", "interval_start").alias("utc_time")).agg(
        F.sum(F.coalesce(parse_amount(amount), F.lit(0.0))).alias("curtailed_mw")
    )


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def generation_cells(sheet: DataFrame, fuel: str = "SUN") -> DataFrame:
    """Parsed solar plant-month cells of the wide sheet, one per cell, before repeated rows are summed.

    Month columns are matched by name ignoring case and surrounding text, so wrapped headers work.
    """
    cols = {c.lower().strip(): c for c in sheet.columns}
    month_cols = []
    for i, m in enumerate(MONTHS, start=1):
        name = next((orig for low, orig in cols.items() if low.endswith(m)), None)
        if name is None:
            raise TableCheckError(f"generation sheet: no column for {m}")
        month_cols.append((i, name))
    solar = sheet.filter(F.upper(F.trim(F.col("fuel_code"))) == fuel)
    cells = F.array(*[F.struct(F.lit(i).alias("m"), parse_amount(f"`{c}`").alias("v")) for i, c in month_cols])
    melted = solar.select("plant_id", "report_year", F.inline(cells))
    return melted.filter(F.col("v").isNotNull()).select(
        "plant_id",
        F.make_timestamp(F.col("report_year"), F.col("m"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("month"),
        F.col("v").alias("net_generation_mwh"),
    )


def monthly_generation(sheet: DataFrame, fuel: str = "SUN") -> DataFrame:
    """Solar net generation per plant and month; repeated plant-months summed, years stacked."""
    return generation_cells(sheet, fuel).groupBy("plant_id", "month").agg(
        F.sum("net_generation_mwh").alias("net_generation_mwh")
    )


# ---------------------------------------------------------------- forecasts


def forecast_store_upsert(issued: DataFrame, store: str):
    """Upsert issued forecasts into the forecast store: the latest issue of each hour wins."""
    return upsert(issued, store, ["region_id", "run_time", "valid_time"], "issued_at", FORECAST_VALUES, day_of="run_time")


# ---------------------------------------------------------------- raw grid fields


RAW_FIELDS = {"sdswrf": "dswrf", "vbdsf": "dni", "vddsf": "dhi", "tcc": "tcdc", "t2m": "t2m"}


def weather_finalize(raw: DataFrame) -> DataFrame:
    """Sampled raw grid fields to stored weather rows.

    ``raw`` has (run_time, lead_hours, plant_id, sdswrf, vbdsf, vddsf, tcc, t2m, u10, v10). Fields
    are renamed, wind speed is the length of (u10, v10) and valid_time = run_time + lead. A lead for
    which some field has no value at any plant is left out, as the grid lacked that field; a single
    plant's missing value stays null and costs no other row.
    """
    fields = [*RAW_FIELDS, "u10", "v10"]
    clean = raw.withColumns({f: null_nan(f) for f in fields})
    present = [F.max(F.col(f).isNotNull()).alias(f) for f in fields]
    leads = clean.groupBy("run_time", "lead_hours").agg(*present).filter(" AND ".join(fields)).select("run_time", "lead_hours")
    kept = clean.join(leads, ["run_time", "lead_hours"], "left_semi")
    return kept.select(
        "run_time", tc.plus_hours("run_time", F.col("lead_hours")).alias("valid_time"), "lead_hours", "plant_id",
        *[F.col(src).alias(dst) for src, dst in RAW_FIELDS.items() if dst not in ("tcdc", "t2m")],
        F.col("tcc").alias("tcdc"), "t2m", F.hypot("u10", "v10").alias("w10m"),
    )
