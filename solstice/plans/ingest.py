"""Ingestion and store jobs, and the audits of the landed tables.

Jobs that maintain a store take its path; without one they use a fresh folder under the
session's checkpoint folder (shared on a cluster), so a run never writes into its inputs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.operators import audits
from solstice.plans import common
from solstice.plans.sqlparts import CURRENT_WEATHER, HOURLY_LABELS, MEASURES, PUBLICATION_ORDER, landing_order, with_
from solstice.sources import ingest
from solstice.sources.stores import staging_path, write_checked
from solstice.sources.tables import Tables, current_readings

log = logging.getLogger(__name__)


def weather_ingest(spark: SparkSession, root: str, store: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Land the weather table into a run store (one partition per region and run) and read it back."""
    t = Tables(spark, root)
    target = store or staging_path(spark, "weather-store")
    q = quarantine or f"{target}-quarantine"
    return ingest.weather_ingest(t.weather, t.plants, target, q)


WEATHER_INGEST_SQL = """
WITH cw AS (
  SELECT p.region_id, w.run_time, w.valid_time, w.lead_hours, w.plant_id, """ + ", ".join(
    f"CASE WHEN isnan(w.{m}) THEN NULL ELSE w.{m} END AS {m}" for m in MEASURES) + """, w.landed_at
  FROM weather w JOIN plants p ON p.plant_id = w.plant_id
  QUALIFY row_number() OVER (PARTITION BY w.run_time, w.valid_time, w.plant_id ORDER BY """ + landing_order("w.") + """) = 1
)
SELECT region_id, strftime(timezone('UTC', run_time), '%Y%m%dT%Hz') AS run_key, run_time, valid_time, lead_hours,
       plant_id, """ + ", ".join(MEASURES) + """, landed_at
FROM cw
WHERE lead_hours BETWEEN 1 AND 48 AND valid_time = run_time + lead_hours * INTERVAL 1 HOUR
  AND """ + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES) + "\n"


def weather_scan(spark: SparkSession, root: str, run_times: list[str] | None = None) -> DataFrame:
    """Current weather of all (or the listed) runs as one table; fails when nothing matches."""
    t = Tables(spark, root)
    return ingest.weather_scan(t.weather, t.plants, run_times)


WEATHER_SCAN_SQL = with_(CURRENT_WEATHER) + """
SELECT region_id, run_time, valid_time, lead_hours, plant_id, """ + ", ".join(MEASURES) + " FROM cw"


def run_manifest(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Per attempted run: distinct leads, rows and status (ok, partial, missing, failed).

    The rows are appended to the manifest log at ``log_path`` with the instant they were recorded.
    """
    t = Tables(spark, root)
    manifest = common.materialised(ingest.run_manifest(t.weather, t.plants, t.run_log))
    manifest.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(
        log_path or staging_path(spark, "manifest-log"))
    return manifest


RUN_MANIFEST_SQL = with_(CURRENT_WEATHER) + """,
att AS (SELECT region_id, run_time, arg_max(status, logged_at) AS last_status FROM run_log GROUP BY 1, 2),
c AS (SELECT region_id, run_time, count(DISTINCT lead_hours) AS fhours, count(*) AS rows FROM cw GROUP BY 1, 2)
SELECT a.region_id, a.run_time,
       CASE WHEN a.last_status = 'failed' AND coalesce(c.rows, 0) = 0 THEN 'failed'
            WHEN coalesce(c.fhours, 0) >= 48 THEN 'ok' WHEN coalesce(c.fhours, 0) >= 1 THEN 'partial'
            ELSE 'missing' END AS status,
       CAST(coalesce(c.fhours, 0) AS INTEGER) AS fhours, coalesce(c.rows, 0) AS rows
FROM att a LEFT JOIN c ON c.region_id = a.region_id AND c.run_time = a.run_time
"""


def pending_runs(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                 hours: tuple[int, ...] = (6,)) -> DataFrame:
    """Daily runs of a date range not stored and never logged missing."""
    t = Tables(spark, root)
    return ingest.pending_runs(t.regions, t.weather, t.plants, t.run_log, start, end, hours)


PENDING_RUNS_SQL = """
WITH span AS (
  SELECT region_id, CAST(min(timezone('UTC', run_time)) AS DATE) AS lo, CAST(max(timezone('UTC', run_time)) AS DATE) AS hi
  FROM run_log GROUP BY 1
), targets AS (
  SELECT r.region_id, timezone('UTC', CAST(unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS TIMESTAMP)
                                     + INTERVAL 6 HOUR) AS run_time
  FROM regions r JOIN span s ON s.region_id = r.region_id
), stored AS (
  SELECT DISTINCT p.region_id, w.run_time FROM weather w JOIN plants p ON p.plant_id = w.plant_id
), missing AS (
  SELECT DISTINCT region_id, run_time FROM run_log WHERE status = 'missing'
)
SELECT t.region_id, t.run_time FROM targets t
ANTI JOIN stored s ON s.region_id = t.region_id AND s.run_time = t.run_time
ANTI JOIN missing m ON m.region_id = t.region_id AND m.run_time = t.run_time
"""


def actuals_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the readings into the actuals store (latest publication wins); returns the store."""
    target = store or staging_path(spark, "actuals-store")
    result = ingest.actuals_ingest(Tables(spark, root).grid_readings, target)
    log.info("actuals store %s: %d rows gained, written=%s", target, result.gained, result.written)
    return result.table.select("region_id", "utc_time", "solar_mw")


ACTUALS_INGEST_SQL = """
SELECT region_id, interval_start AS utc_time, solar_mw FROM grid_readings
QUALIFY row_number() OVER (PARTITION BY region_id, interval_start ORDER BY """ + PUBLICATION_ORDER + """) = 1
"""


def pending_days(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Local days whose five-minute actuals are still incomplete."""
    t = Tables(spark, root)
    return ingest.pending_days(t.regions, current_readings(t.grid_readings), start, end)


PENDING_DAYS_SQL = """
WITH slots AS (
  SELECT DISTINCT g.region_id, CAST(timezone(r.timezone, g.interval_start) AS DATE) AS local_date, g.interval_start
  FROM grid_readings g JOIN regions r ON r.region_id = g.region_id
), per_day AS (
  SELECT region_id, local_date, count(*) AS slots FROM slots GROUP BY 1, 2
), span AS (
  SELECT region_id, min(local_date) AS first, max(local_date) AS newest FROM per_day GROUP BY 1
), days AS (
  SELECT region_id, CAST(unnest(generate_series(first, newest, INTERVAL 1 DAY)) AS DATE) AS local_date FROM span
)
SELECT d.region_id, d.local_date FROM days d
ANTI JOIN (SELECT p.region_id, p.local_date FROM per_day p JOIN span s ON s.region_id = p.region_id
           WHERE p.slots >= 276 AND p.local_date < s.newest) done
  ON done.region_id = d.region_id AND done.local_date = d.local_date
"""


def uncovered_plants(spark: SparkSession, root: str) -> DataFrame:
    """Registry plants absent from their region's newest stored run."""
    t = Tables(spark, root)
    return ingest.uncovered_plants(t.plants, t.weather)


UNCOVERED_PLANTS_SQL = """
WITH rows AS (SELECT p.region_id, w.plant_id, w.run_time FROM weather w JOIN plants p ON p.plant_id = w.plant_id),
newest AS (SELECT region_id, max(run_time) AS run_time FROM rows GROUP BY 1),
present AS (SELECT DISTINCT r.region_id, r.plant_id FROM rows r JOIN newest n
            ON n.region_id = r.region_id AND n.run_time = r.run_time)
SELECT p.region_id, p.plant_id, p.plant_name FROM plants p
ANTI JOIN present x ON x.region_id = p.region_id AND x.plant_id = p.plant_id
"""


def run_list(spark: SparkSession, root: str, now: str = "2026-01-01 00:00:00") -> DataFrame:
    """Stored runs per region, newest first, flagging the newest and the run due at ``now``."""
    t = Tables(spark, root)
    return ingest.run_list(t.weather, t.plants, now)


RUN_LIST_SQL = """
WITH runs AS (SELECT DISTINCT p.region_id, w.run_time FROM weather w JOIN plants p ON p.plant_id = w.plant_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY region_id ORDER BY run_time DESC) AS INTEGER) AS rank FROM runs)
SELECT region_id, run_time, rank, rank = 1 AS is_latest,
       run_time = timezone('UTC', CAST(CAST(TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 8 HOUR AS DATE) AS TIMESTAMP)
                                   + INTERVAL 6 HOUR) AS is_due
FROM ranked
"""


def curtailment_hourly(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Hourly solar curtailment per region from the raw reports; written as the curtailment store."""
    hours = ingest.curtailment_hourly(Tables(spark, root).curtailment_reports)
    target = store or staging_path(spark, "curtailment-store")
    return write_checked(hours, target, [("region_id", "string"), ("utc_time", "timestamp"), ("curtailed_mw", "double")])


CURTAILMENT_HOURLY_SQL = """
SELECT region_id, timezone('UTC', date_trunc('hour', timezone('UTC', interval_start))) AS utc_time,
       sum(coalesce(TRY_CAST(trim(curtailment_mwh) AS DOUBLE), 0.0)) AS curtailed_mw
FROM curtailment_reports WHERE fuel_type = 'Solar' GROUP BY 1, 2
"""


def pending_curtailment_days(spark: SparkSession, root: str, start: str | None = None,
                             end: str | None = None) -> DataFrame:
    """UTC dates with no stored curtailment hour, over each region's span of readings by default."""
    t = Tables(spark, root)
    span = t.grid_readings.groupBy("region_id").agg(
        F.min(F.to_date("interval_start")).alias("first"), F.max(F.to_date("interval_start")).alias("last"))
    hours = ingest.curtailment_hourly(t.curtailment_reports)
    return ingest.pending_curtailment_days(t.regions, hours, span, start, end)


PENDING_CURTAILMENT_DAYS_SQL = """
WITH span AS (
  SELECT region_id, CAST(min(timezone('UTC', interval_start)) AS DATE) AS first,
         CAST(max(timezone('UTC', interval_start)) AS DATE) AS last
  FROM grid_readings GROUP BY 1
), days AS (
  SELECT r.region_id, CAST(unnest(generate_series(s.first, s.last, INTERVAL 1 DAY)) AS DATE) AS utc_date
  FROM regions r JOIN span s ON s.region_id = r.region_id
), stored AS (
  SELECT DISTINCT region_id, CAST(timezone('UTC', interval_start) AS DATE) AS utc_date
  FROM curtailment_reports WHERE fuel_type = 'Solar'
)
SELECT d.region_id, d.utc_date FROM days d
ANTI JOIN stored s ON s.region_id = d.region_id AND s.utc_date = d.utc_date
"""


def monthly_generation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Solar net generation per plant and month from the wide sheet; written as a store."""
    monthly = ingest.monthly_generation(Tables(spark, root).generation_sheet)
    target = store or staging_path(spark, "monthly-store")
    return write_checked(monthly, target, [("plant_id", "bigint"), ("month", "timestamp"), ("net_generation_mwh", "double")])


_MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
                "october", "november", "december"]
MONTHLY_GENERATION_SQL = """
WITH cells AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT plant_id, make_timestamptz(report_year, {i}, 1, 0, 0, 0, 'UTC') AS month, "
    f"TRY_CAST(trim(netgen_{m}) AS DOUBLE) AS v FROM generation_sheet WHERE upper(trim(fuel_code)) = 'SUN'"
    for i, m in enumerate(_MONTH_NAMES, start=1)
) + """
)
SELECT plant_id, month, sum(v) AS net_generation_mwh FROM cells WHERE v IS NOT NULL GROUP BY 1, 2
"""


def forecast_store_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the issued forecasts into the forecast store (latest issue wins); returns the store."""
    target = store or staging_path(spark, "forecast-store")
    result = ingest.forecast_store_upsert(Tables(spark, root).issued_forecasts, target)
    log.info("forecast store %s: %d rows gained, written=%s", target, result.gained, result.written)
    return result.table.select(
        "region_id", "run_time", "valid_time", "lead_hours", "p10_mw", "p50_mw", "p90_mw",
        "fleet_ac_mw", "fleet_clear_mw", "issued_at",
    )


FORECAST_STORE_UPSERT_SQL = """
SELECT region_id, run_time, valid_time, lead_hours, p10_mw, p50_mw, p90_mw, fleet_ac_mw, fleet_clear_mw, issued_at
FROM issued_forecasts
QUALIFY row_number() OVER (PARTITION BY region_id, run_time, valid_time ORDER BY issued_at DESC) = 1
"""


# ---------------------------------------------------------------- audits of landed tables


def audit_weather_store(spark: SparkSession, root: str) -> DataFrame:
    """Per stored run: distinct leads, distinct plants, rows and rows with a null measure."""
    return audits.audit_weather_store(common.weather(Tables(spark, root)))


AUDIT_WEATHER_STORE_SQL = with_(CURRENT_WEATHER) + """
SELECT region_id, run_time, count(DISTINCT lead_hours) AS leads, count(DISTINCT plant_id) AS plants, count(*) AS rows,
       count(*) FILTER (WHERE """ + " OR ".join(f"{m} IS NULL" for m in MEASURES) + """) AS null_rows
FROM cw GROUP BY 1, 2
"""


def audit_missing_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute slots with no row at all between each region's first and last reading."""
    return audits.audit_missing_intervals(Tables(spark, root).grid_readings)


AUDIT_MISSING_INTERVALS_SQL = """
WITH present AS (SELECT DISTINCT region_id, interval_start AS utc_time FROM grid_readings),
span AS (SELECT region_id, min(utc_time) AS lo, max(utc_time) AS hi FROM present GROUP BY 1),
slots AS (SELECT region_id, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS utc_time FROM span)
SELECT s.region_id, s.utc_time FROM slots s
ANTI JOIN present p ON p.region_id = s.region_id AND p.utc_time = s.utc_time
"""


def audit_odd_days(spark: SparkSession, root: str) -> DataFrame:
    """Local days whose count of current five-minute slots is not 288."""
    t = Tables(spark, root)
    return audits.audit_odd_days(current_readings(t.grid_readings), t.regions)


AUDIT_ODD_DAYS_SQL = """
WITH slots AS (SELECT DISTINCT g.region_id, g.interval_start, r.timezone FROM grid_readings g
               JOIN regions r ON r.region_id = g.region_id)
SELECT region_id, CAST(timezone(timezone, interval_start) AS DATE) AS local_date, count(*) AS slots
FROM slots GROUP BY 1, 2 HAVING count(*) <> 288
"""


def audit_frozen_runs(spark: SparkSession, root: str) -> DataFrame:
    """Readings inside runs of 12 or more consecutive rows repeating one positive value."""
    return audits.audit_frozen_runs(current_readings(Tables(spark, root).grid_readings))


AUDIT_FROZEN_RUNS_SQL = with_(HOURLY_LABELS) + """,
s AS (SELECT *, CASE WHEN lag(solar_mw) OVER (PARTITION BY region_id ORDER BY utc_time) IS NOT DISTINCT FROM solar_mw
                     THEN 0 ELSE 1 END AS new FROM cr),
i AS (SELECT *, sum(new) OVER (PARTITION BY region_id ORDER BY utc_time ROWS UNBOUNDED PRECEDING) AS run FROM s),
r AS (SELECT *, min(utc_time) OVER (PARTITION BY region_id, run) AS run_start,
             count(*) OVER (PARTITION BY region_id, run) AS run_length FROM i)
SELECT region_id, utc_time, solar_mw, run_start, run_length FROM r WHERE run_length >= 12 AND solar_mw > 0
"""


def audit_large_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Count and span of readings below -100 MW per region."""
    return audits.audit_large_negatives(current_readings(Tables(spark, root).grid_readings))


AUDIT_LARGE_NEGATIVES_SQL = with_(HOURLY_LABELS) + """
SELECT region_id, count(*) FILTER (WHERE solar_mw < -100) AS n,
       min(utc_time) FILTER (WHERE solar_mw < -100) AS first, max(utc_time) FILTER (WHERE solar_mw < -100) AS last,
       min(solar_mw) FILTER (WHERE solar_mw < -100) AS lowest
FROM cr GROUP BY 1
"""


def audit_curtailment(spark: SparkSession, root: str) -> DataFrame:
    """Curtailment checks per region and year, with a total row."""
    return audits.audit_curtailment(ingest.curtailment_hourly(Tables(spark, root).curtailment_reports))


AUDIT_CURTAILMENT_SQL = """
WITH h AS (
  SELECT region_id, timezone('UTC', date_trunc('hour', timezone('UTC', interval_start))) AS utc_time,
         sum(coalesce(TRY_CAST(trim(curtailment_mwh) AS DOUBLE), 0.0)) AS mw
  FROM curtailment_reports WHERE fuel_type = 'Solar' GROUP BY 1, 2
), hd AS (SELECT *, CAST(timezone('UTC', utc_time) AS DATE) AS day FROM h),
span AS (SELECT region_id, min(day) AS lo, max(day) AS hi FROM hd GROUP BY 1),
alld AS (SELECT region_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
miss AS (SELECT a.region_id, a.day FROM alld a ANTI JOIN (SELECT DISTINCT region_id, day FROM hd) p
         ON p.region_id = a.region_id AND p.day = a.day),
per_year AS (
  SELECT region_id, CAST(year(day) AS INTEGER) AS year, count(*) AS hours, count(*) FILTER (WHERE mw < 0) AS negative_hours,
         count(*) FILTER (WHERE mw > 30000) AS high_hours, sum(mw) / 1000.0 AS gwh
  FROM hd GROUP BY 1, 2
), miss_year AS (SELECT region_id, CAST(year(day) AS INTEGER) AS year, count(*) AS missing_days FROM miss GROUP BY 1, 2)
SELECT p.region_id, p.year, p.hours, p.negative_hours, p.high_hours, coalesce(m.missing_days, 0) AS missing_days, p.gwh,
       CAST(NULL AS DOUBLE) AS mean_gwh_per_year
FROM per_year p LEFT JOIN miss_year m ON m.region_id = p.region_id AND m.year = p.year
UNION ALL
SELECT t.region_id, CAST(NULL AS INTEGER) AS year, t.hours, t.negative_hours, t.high_hours,
       coalesce(m.missing_days, 0) AS missing_days, t.gwh, t.gwh / t.years AS mean_gwh_per_year
FROM (SELECT region_id, sum(hours) AS hours, sum(negative_hours) AS negative_hours, sum(high_hours) AS high_hours,
             sum(gwh) AS gwh, count(*) AS years FROM per_year GROUP BY 1) t
LEFT JOIN (SELECT region_id, count(*) AS missing_days FROM miss GROUP BY 1) m ON m.region_id = t.region_id
"""


def audit_monthly_generation(spark: SparkSession, root: str) -> DataFrame:
    """One summary row of the monthly generation and its registry coverage."""
    t = Tables(spark, root)
    cells = ingest.generation_cells(t.generation_sheet)
    return audits.audit_monthly_generation(ingest.monthly_generation(t.generation_sheet), cells, t.plants)


AUDIT_MONTHLY_GENERATION_SQL = """
WITH cells AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT plant_id, make_timestamptz(report_year, {i}, 1, 0, 0, 0, 'UTC') AS month, "
    f"TRY_CAST(trim(netgen_{m}) AS DOUBLE) AS v FROM generation_sheet WHERE upper(trim(fuel_code)) = 'SUN'"
    for i, m in enumerate(_MONTH_NAMES, start=1)
) + """
), m AS (
  SELECT plant_id, month, sum(v) AS v FROM cells WHERE v IS NOT NULL GROUP BY 1, 2
)
SELECT (SELECT count(*) FROM m) AS rows, (SELECT count(DISTINCT plant_id) FROM m) AS plants,
       (SELECT min(month) FROM m) AS first, (SELECT max(month) FROM m) AS last,
       (SELECT count(*) FROM m WHERE v < 0) AS negative_months,
       (SELECT count(*) FROM cells WHERE v IS NOT NULL) - (SELECT count(*) FROM m) AS surplus,
       (SELECT sum(v) FROM m) / 1e6 AS twh,
       (SELECT count(*) FROM plants WHERE plant_id IN (SELECT plant_id FROM m)) AS matched,
       (SELECT coalesce(sum(capacity_mw_ac) FILTER (WHERE plant_id IN (SELECT plant_id FROM m)), 0) / sum(capacity_mw_ac)
        FROM plants) AS matched_share
"""
