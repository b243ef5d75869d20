"""Grading, calibration and publishing jobs over the stored forecasts and the actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import logging

from pyspark.sql import functions as F

from solstice.operators import audits, calibration, live
from solstice.plans import common
from solstice.plans.sqlparts import CURRENT_FORECASTS, HOURLY_LABELS, SCORES, with_
from solstice.sources.documents import write_json_documents
from solstice.sources.stores import TableCheckError, staging_path, write_checked
from solstice.sources.tables import Tables

log = logging.getLogger(__name__)

# Declared columns of the scores store.
SCORE_SCHEMA = [
    ("region_id", "string"), ("run_time", "timestamp"), ("valid_time", "timestamp"), ("lead_hours", "int"),
    ("p10_mw", "double"), ("p50_mw", "double"), ("p90_mw", "double"), ("solar_mw", "double"),
    ("error_mw", "double"), ("inside_band", "boolean"), ("fleet_clear_mw", "double"),
]
DOCUMENT_ARRAYS = ["lead_hours", "p10_mw", "p50_mw", "p90_mw", "physical_mw", "clear_sky_mw"]

# A fixed publication instant keeps the published documents reproducible; callers pass their own.
DEFAULT_NOW = "2026-01-01 00:00:00"

_SCORED = with_(CURRENT_FORECASTS, HOURLY_LABELS, SCORES)


def forecast_grade(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Current forecasts graded against complete label hours, written as the scores store.

    The store holds one verdict per (region, run, hour); a write that would hold two is refused.
    Returns the store as read back.
    """
    scores = common.materialised(common.scores(Tables(spark, root)).select(*live.SCORE_COLS))
    keys = ["region_id", "run_time", "valid_time"]
    dupes = scores.groupBy(*keys).count().filter(F.col("count") > 1)
    if not dupes.isEmpty():
        raise TableCheckError("more than one verdict for some forecast hours")
    return write_checked(scores, store or staging_path(spark, "scores"), SCORE_SCHEMA)


FORECAST_GRADE_SQL = _SCORED + " SELECT * FROM scores"


def rolling_accuracy(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Accuracy over the last ``days`` of graded daylight hours."""
    return live.rolling_accuracy(common.scores(Tables(spark, root)), days)


_RECENT = """
recent AS (
  SELECT s.* FROM scores s JOIN (SELECT region_id, max(valid_time) AS newest FROM scores GROUP BY 1) m
    ON m.region_id = s.region_id
  WHERE s.valid_time > m.newest - INTERVAL 30 DAY
)"""

ROLLING_ACCURACY_SQL = _SCORED + "," + _RECENT + """
SELECT g.region_id, coalesce(a.n, 0) AS n, a.first, a.last, a.mae, a.rmse, a.bias, a.coverage, a.max_error
FROM (SELECT DISTINCT region_id FROM scores) g LEFT JOIN (
  SELECT region_id, count(*) AS n, min(valid_time) AS first, max(valid_time) AS last, avg(abs(error_mw)) AS mae,
         sqrt(avg(error_mw * error_mw)) AS rmse, avg(error_mw) AS bias,
         avg(CASE WHEN inside_band THEN 1.0 ELSE 0.0 END) AS coverage, max(abs(error_mw)) AS max_error
  FROM recent WHERE p90_mw > 100 GROUP BY 1
) a ON a.region_id = g.region_id
"""


def daily_scoreboard(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Rolling accuracy plus per-UTC-day MAE, coverage and count as parallel arrays.

    Each region's scoreboard is also written as a JSON document under ``path``.
    """
    board = common.materialised(live.daily_scoreboard(common.scores(Tables(spark, root))))
    write_json_documents(board, path or staging_path(spark, "scoreboard"), partition_cols=("region_id",))
    return board


DAILY_SCOREBOARD_SQL = _SCORED + "," + _RECENT + """,
acc AS (
  SELECT g.region_id, coalesce(a.n, 0) AS recent_n, a.mae AS recent_mae, a.coverage AS recent_coverage
  FROM (SELECT DISTINCT region_id FROM scores) g LEFT JOIN (
    SELECT region_id, count(*) AS n, avg(abs(error_mw)) AS mae,
           avg(CASE WHEN inside_band THEN 1.0 ELSE 0.0 END) AS coverage
    FROM recent WHERE p90_mw > 100 GROUP BY 1) a ON a.region_id = g.region_id
),
per_day AS (
  SELECT region_id, CAST(timezone('UTC', valid_time) AS DATE) AS day, avg(abs(error_mw)) AS mae,
         avg(CASE WHEN inside_band THEN 1.0 ELSE 0.0 END) AS coverage, count(*) AS n
  FROM scores WHERE p90_mw > 100 GROUP BY 1, 2
),
arr AS (
  SELECT region_id, list(day ORDER BY day) AS days, list(mae ORDER BY day) AS day_mae,
         list(coverage ORDER BY day) AS day_coverage, list(n ORDER BY day) AS day_n
  FROM per_day GROUP BY 1
)
SELECT acc.region_id, recent_n, recent_mae, recent_coverage,
       coalesce(days, []::DATE[]) AS days, coalesce(day_mae, []::DOUBLE[]) AS day_mae,
       coalesce(day_coverage, []::DOUBLE[]) AS day_coverage, coalesce(day_n, []::BIGINT[]) AS day_n
FROM acc LEFT JOIN arr ON arr.region_id = acc.region_id
"""


def forecast_document(spark: SparkSession, root: str, generated_at: str = DEFAULT_NOW, path: str | None = None) -> DataFrame:
    """The newest run of each region as a document: hourly arrays, peak and recent accuracy.

    The documents are written as JSON under ``path`` with null fields kept; the write is refused
    when an array is not as long as ``valid_times``.
    """
    t = Tables(spark, root)
    doc = common.materialised(
        live.forecast_document(common.forecasts(t), t.regions, live.rolling_accuracy(common.scores(t)), generated_at))
    write_json_documents(doc, path or staging_path(spark, "forecast-document"), partition_cols=("region_id",),
                         arrays=DOCUMENT_ARRAYS)
    return doc


def _mw_list(c: str, alias: str) -> str:
    return f"list(round_even(round({c}, 6), 1) ORDER BY valid_time) AS {alias}"


FORECAST_DOCUMENT_SQL = _SCORED + "," + _RECENT + """,
acc AS (
  SELECT region_id, count(*) AS n, avg(abs(error_mw)) AS mae, avg(CASE WHEN inside_band THEN 1.0 ELSE 0.0 END) AS coverage
  FROM recent WHERE p90_mw > 100 GROUP BY 1
),
newest AS (SELECT region_id, max(run_time) AS run_time FROM cf GROUP BY 1),
run AS (SELECT f.* FROM cf f JOIN newest n ON n.region_id = f.region_id AND n.run_time = f.run_time),
arr AS (
  SELECT region_id, run_time, list(valid_time ORDER BY valid_time) AS valid_times,
         list(lead_hours ORDER BY valid_time) AS lead_hours, """ + ", ".join([
    _mw_list("p10_mw", "p10_mw"), _mw_list("p50_mw", "p50_mw"), _mw_list("p90_mw", "p90_mw"),
    _mw_list("fleet_ac_mw", "physical_mw"), _mw_list("fleet_clear_mw", "clear_sky_mw")]) + """,
         arg_max(valid_time, (p50_mw, -epoch(valid_time))) AS peak_time, max(p50_mw) AS peak_mw
  FROM run GROUP BY 1, 2
)
SELECT a.region_id, r.region_name, r.timezone, a.run_time, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS generated_at,
       valid_times, lead_hours, p10_mw, p50_mw, p90_mw, physical_mw, clear_sky_mw, peak_time, peak_mw,
       acc.n AS accuracy_n, acc.mae AS accuracy_mae, acc.coverage AS accuracy_coverage
FROM arr a LEFT JOIN regions r ON r.region_id = a.region_id LEFT JOIN acc ON acc.region_id = a.region_id
"""


def graded_run_curve(spark: SparkSession, root: str) -> DataFrame:
    """Every run's curve with observed values where graded and its own accuracy."""
    t = Tables(spark, root)
    return live.graded_run_curve(common.forecasts(t), common.scores(t))


GRADED_RUN_CURVE_SQL = _SCORED + """,
rows AS (
  SELECT f.*, s.solar_mw AS observed FROM cf f LEFT JOIN scores s
    ON s.region_id = f.region_id AND s.run_time = f.run_time AND s.valid_time = f.valid_time
),
curves AS (
  SELECT region_id, run_time, list(valid_time ORDER BY valid_time) AS valid_times,
         list(round_even(round(p10_mw, 6), 1) ORDER BY valid_time) AS p10_mw,
         list(round_even(round(p50_mw, 6), 1) ORDER BY valid_time) AS p50_mw,
         list(round_even(round(p90_mw, 6), 1) ORDER BY valid_time) AS p90_mw,
         list(round_even(round(fleet_ac_mw, 6), 1) ORDER BY valid_time) AS physical_mw,
         list(round_even(round(observed, 6), 1) ORDER BY valid_time) AS observed_mw
  FROM rows GROUP BY 1, 2
),
m AS (
  SELECT region_id, run_time, count(*) AS graded,
         avg(abs(error_mw)) FILTER (WHERE p90_mw > 100) AS mae,
         avg(error_mw) FILTER (WHERE p90_mw > 100) AS bias,
         avg(CASE WHEN inside_band THEN 1.0 ELSE 0.0 END) FILTER (WHERE p90_mw > 100) AS coverage
  FROM scores GROUP BY 1, 2
)
SELECT c.region_id, c.run_time, valid_times, p10_mw, p50_mw, p90_mw, physical_mw, observed_mw,
       coalesce(m.graded, 0) AS graded, m.mae, m.bias, m.coverage
FROM curves c LEFT JOIN m ON m.region_id = c.region_id AND m.run_time = c.run_time
"""


def run_catalogue(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Index of all runs, newest first: path key, peak, nullable MAE and whether sealed."""
    t = Tables(spark, root)
    return live.run_catalogue(common.forecasts(t), common.scores(t), now)


RUN_CATALOGUE_SQL = _SCORED + """,
pk AS (
  SELECT region_id, run_time, arg_max(valid_time, (p50_mw, -epoch(valid_time))) AS peak_time, max(p50_mw) AS peak_mw
  FROM cf GROUP BY 1, 2
),
m AS (
  SELECT region_id, run_time, count(*) AS graded, avg(abs(error_mw)) FILTER (WHERE p90_mw > 100) AS mae
  FROM scores GROUP BY 1, 2
)
SELECT pk.region_id, pk.run_time, strftime(timezone('UTC', pk.run_time), '%Y%m%dT%Hz') AS path,
       CAST(row_number() OVER (PARTITION BY pk.region_id ORDER BY pk.run_time DESC) AS INTEGER) AS rank,
       peak_time, peak_mw, coalesce(m.graded, 0) AS graded, m.mae,
       (coalesce(m.graded, 0) >= 47 OR pk.run_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 4 DAY) AS sealed
FROM pk LEFT JOIN m ON m.region_id = pk.region_id AND m.run_time = pk.run_time
"""


def band_offsets(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Low and high quantiles of the ceiling-scaled miss over the most recent graded days."""
    return calibration.band_offsets(common.scores(Tables(spark, root)), days)


BAND_OFFSETS_SQL = _SCORED + "," + _RECENT + """
SELECT g.region_id, coalesce(q.n, 0) AS n,
       CASE WHEN q.n >= 150 THEN q.lo END AS low_offset, CASE WHEN q.n >= 150 THEN q.hi END AS high_offset
FROM (SELECT DISTINCT region_id FROM scores) g LEFT JOIN (
  SELECT region_id, count(*) AS n,
         quantile_cont(-error_mw / fleet_clear_mw, 0.1) AS lo, quantile_cont(-error_mw / fleet_clear_mw, 0.9) AS hi
  FROM recent WHERE fleet_clear_mw > 0 GROUP BY 1
) q ON q.region_id = g.region_id
"""


def _offsets(t: Tables) -> DataFrame:
    return calibration.band_offsets(common.scores(t))


def band_recalibrate(spark: SparkSession, root: str) -> DataFrame:
    """Stored bands recalibrated with each region's recent offsets (p50 may move)."""
    t = Tables(spark, root)
    return calibration.band_recalibrate(common.forecasts(t), _offsets(t)).select(
        "region_id", "run_time", "valid_time", "p10_mw", "p50_mw", "p90_mw"
    )


_OFFSETS = """
offs AS (
  SELECT region_id, CASE WHEN count(*) >= 150 THEN quantile_cont(-error_mw / fleet_clear_mw, 0.1) END AS lo,
         CASE WHEN count(*) >= 150 THEN quantile_cont(-error_mw / fleet_clear_mw, 0.9) END AS hi
  FROM recent WHERE fleet_clear_mw > 0 GROUP BY 1
), after AS (
  SELECT f.region_id, f.run_time, f.valid_time, f.p10_mw AS b10, f.p50_mw AS b50, f.p90_mw AS b90,
         CASE WHEN o.lo IS NOT NULL AND o.hi IS NOT NULL AND f.fleet_clear_mw > 0
              THEN list_sort([f.p50_mw + o.lo * f.fleet_clear_mw, f.p50_mw, f.p50_mw + o.hi * f.fleet_clear_mw]) END AS t
  FROM cf f LEFT JOIN offs o ON o.region_id = f.region_id
), rec AS (
  SELECT region_id, run_time, valid_time, b10, b50, b90,
         CASE WHEN t IS NULL THEN b10 ELSE greatest(t[1], 0.0) END AS p10_mw,
         CASE WHEN t IS NULL THEN b50 ELSE greatest(t[2], 0.0) END AS p50_mw,
         CASE WHEN t IS NULL THEN b90 ELSE greatest(t[3], 0.0) END AS p90_mw
  FROM after
)"""

BAND_RECALIBRATE_SQL = _SCORED + "," + _RECENT + "," + _OFFSETS + """
SELECT region_id, run_time, valid_time, p10_mw, p50_mw, p90_mw FROM rec
"""


def audit_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Offsets, mean band width before and after recalibration, and whether any p50 moved."""
    t = Tables(spark, root)
    return calibration.audit_calibration(common.forecasts(t), _offsets(t))


AUDIT_CALIBRATION_SQL = _SCORED + "," + _RECENT + "," + _OFFSETS + """
SELECT r.region_id, o.lo AS low_offset, o.hi AS high_offset, avg(b90 - b10) AS width_before,
       avg(p90_mw - p10_mw) AS width_after, bool_or(p50_mw IS DISTINCT FROM b50) AS p50_moved
FROM rec r LEFT JOIN offs o ON o.region_id = r.region_id GROUP BY 1, 2, 3
"""


def walk_forward_calibration(spark: SparkSession, root: str, windows: tuple[int, ...] = (14, 30, 60)) -> DataFrame:
    """Each UTC day recalibrated from the previous 14, 30 or 60 days: coverage, tails and width."""
    return calibration.walk_forward_calibration(common.scores(Tables(spark, root)), windows)


WALK_FORWARD_CALIBRATION_SQL = _SCORED + """,
sd AS (SELECT *, CAST(timezone('UTC', valid_time) AS DATE) AS day FROM scores),
w AS (SELECT unnest([14, 30, 60]) AS "window"),
days AS (SELECT DISTINCT region_id, day FROM sd),
offs AS (
  SELECT d.region_id, w."window", d.day, count(*) AS m,
         quantile_cont(-s.error_mw / s.fleet_clear_mw, 0.1) AS lo, quantile_cont(-s.error_mw / s.fleet_clear_mw, 0.9) AS hi
  FROM days d CROSS JOIN w JOIN sd s ON s.region_id = d.region_id AND s.fleet_clear_mw > 0
    AND s.day >= d.day - w."window" AND s.day <= d.day - 1
  GROUP BY 1, 2, 3 HAVING count(*) >= 150
),
j AS (
  SELECT o.region_id, o."window", s.day, s.solar_mw,
         list_sort([s.p50_mw + o.lo * s.fleet_clear_mw, s.p50_mw, s.p50_mw + o.hi * s.fleet_clear_mw]) AS t
  FROM offs o JOIN sd s ON s.region_id = o.region_id AND s.day = o.day AND s.fleet_clear_mw > 100
),
n AS (SELECT region_id, "window", day, solar_mw, greatest(t[1], 0.0) AS lo, greatest(t[3], 0.0) AS hi FROM j)
SELECT region_id, "window" AS "window", count(DISTINCT day) AS days, count(*) AS n,
       avg(CASE WHEN lo <= solar_mw AND solar_mw <= hi THEN 1.0 ELSE 0.0 END) AS inside,
       avg(CASE WHEN solar_mw < lo THEN 1.0 ELSE 0.0 END) AS below,
       avg(CASE WHEN solar_mw > hi THEN 1.0 ELSE 0.0 END) AS above,
       avg(hi - lo) AS width
FROM n GROUP BY 1, 2
"""


def audit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sanity checks of the stored forecasts per region."""
    return audits.audit_forecast(common.forecasts(Tables(spark, root)))


AUDIT_FORECAST_SQL = with_(CURRENT_FORECASTS) + """
SELECT region_id, count(*) AS rows,
       count(*) FILTER (WHERE p10_mw > p50_mw OR p50_mw > p90_mw) AS inverted,
       count(*) FILTER (WHERE p10_mw < 0 OR p50_mw < 0 OR p90_mw < 0) AS negative,
       count(*) FILTER (WHERE fleet_clear_mw <= 0 AND p90_mw > 0) AS night,
       count(*) FILTER (WHERE valid_time <= run_time) AS past,
       stddev_samp(p50_mw) AS p50_sd, avg(p50_mw) AS p50_mean, max(p50_mw) AS p50_max,
       avg(p90_mw - p10_mw) AS width
FROM cf GROUP BY 1
"""


def audit_scores(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the verdicts of every stored issue, reissues included."""
    t = Tables(spark, root)
    verdicts = live.forecast_grade(t.issued_forecasts, common.labels(t))
    return audits.audit_scores(verdicts)


AUDIT_SCORES_SQL = with_(HOURLY_LABELS) + """
SELECT f.region_id, count(*) AS rows, count(*) - count(DISTINCT (f.run_time, f.valid_time)) AS duplicates,
       count(*) FILTER (WHERE f.p50_mw - l.solar_mw = 0) AS zero_errors,
       avg(CASE WHEN f.p10_mw <= l.solar_mw AND l.solar_mw <= f.p90_mw THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(abs(f.p50_mw - l.solar_mw)) AS mae
FROM issued_forecasts f JOIN labels l ON l.region_id = f.region_id AND l.valid_time = f.valid_time
WHERE l.n_intervals >= 12
GROUP BY 1
"""
