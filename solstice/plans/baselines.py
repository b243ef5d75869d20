"""Label and persistence-baseline jobs, and the time splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solstice.operators import baselines, features, splits
from solstice.plans import common
from solstice.plans.sqlparts import BASELINES, CURRENT_FORECASTS, HOURLY_LABELS, with_
from solstice.sources.tables import Tables


def actuals_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean output and interval count from the current readings, empty hours filled in."""
    return common.labels(Tables(spark, root))


ACTUALS_HOURLY_SQL = with_(HOURLY_LABELS) + " SELECT region_id, valid_time, solar_mw, n_intervals FROM labels"


def _history(t: Tables) -> DataFrame:
    return baselines.label_history(common.forecasts(t), common.labels(t), t.regions)


def label_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per labelled forecast hour: label, ceiling averaged over runs, local date and hour."""
    return _history(Tables(spark, root))


LABEL_HISTORY_SQL = with_(CURRENT_FORECASTS, HOURLY_LABELS, BASELINES) + """
SELECT region_id, valid_time, solar_mw, clear_mw, local_date, CAST(local_hour AS INTEGER) AS local_hour FROM lh
"""


def daily_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per local day, observed over clear-sky energy on bright hours (days with at least 6)."""
    return baselines.daily_ratio(_history(Tables(spark, root)))


DAILY_RATIO_SQL = with_(CURRENT_FORECASTS, HOURLY_LABELS, BASELINES) + """
SELECT region_id, local_date, ratio, hours, last_hour FROM dr
"""


def _refs(t: Tables, fc: DataFrame) -> DataFrame:
    history = baselines.label_history(fc, common.labels(t), t.regions)
    return baselines.reference_day(fc.select("region_id", "run_time").distinct(), baselines.daily_ratio(history))


def reference_day(spark: SparkSession, root: str) -> DataFrame:
    """As-of join: each run's newest qualifying day that ended strictly before the run."""
    t = Tables(spark, root)
    return _refs(t, common.forecasts(t))


REFERENCE_DAY_SQL = with_(CURRENT_FORECASTS, HOURLY_LABELS, BASELINES) + """
SELECT region_id, run_time, ref_date, ratio FROM refs
"""


def baseline_clear_sky(spark: SparkSession, root: str) -> DataFrame:
    """Clear-sky persistence: each hour's ceiling times its run's reference-day ratio."""
    t = Tables(spark, root)
    fc = common.forecasts(t)
    return baselines.baseline_clear_sky(fc, _refs(t, fc)).select(
        "region_id", "run_time", "valid_time", "baseline_clear_sky_mw"
    )


BASELINE_CLEAR_SKY_SQL = with_(CURRENT_FORECASTS, HOURLY_LABELS, BASELINES) + """
SELECT region_id, run_time, valid_time, baseline_clear_sky_mw FROM based
"""


def baseline_smart(spark: SparkSession, root: str) -> DataFrame:
    """Smart persistence: mean label at the same local hour over the 7 days ending on the reference day."""
    t = Tables(spark, root)
    fc = common.forecasts(t)
    history = baselines.label_history(fc, common.labels(t), t.regions)
    refs = baselines.reference_day(fc.select("region_id", "run_time").distinct(), baselines.daily_ratio(history))
    return baselines.baseline_smart(fc, refs, history, t.regions).select(
        "region_id", "run_time", "valid_time", "baseline_smart_mw"
    )


BASELINE_SMART_SQL = with_(CURRENT_FORECASTS, HOURLY_LABELS, BASELINES) + """
SELECT region_id, run_time, valid_time, baseline_smart_mw FROM based
"""


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Train, validate and test by fixed UTC cut dates; rows straddling a cut are dropped."""
    t = Tables(spark, root)
    return splits.time_split(common.forecasts(t), t.regions).select("region_id", "run_time", "valid_time", "period")


TIME_SPLIT_SQL = with_(CURRENT_FORECASTS) + """
SELECT region_id, run_time, valid_time, period FROM (
  SELECT region_id, run_time, valid_time,
         CASE WHEN run_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'train'
              WHEN run_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'validate' ELSE 'test' END AS period,
         CASE WHEN valid_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'train'
              WHEN valid_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'validate' ELSE 'test' END AS vperiod
  FROM cf
) WHERE period = vperiod
"""


def trailing_split(spark: SparkSession, root: str, train_months: int = 12, validate_months: int = 3,
                   test_months: int = 3) -> DataFrame:
    """Train, validate and test stepped back in calendar months from each region's newest hour."""
    fc = common.forecasts(Tables(spark, root))
    return splits.trailing_split(fc, train_months, validate_months, test_months).select(
        "region_id", "run_time", "valid_time", "period"
    )


TRAILING_SPLIT_SQL = with_(CURRENT_FORECASTS) + """,
edges AS (
  SELECT region_id, m, greatest(m - INTERVAL 18 MONTH, oldest) AS t0, m - INTERVAL 6 MONTH AS t1,
         m - INTERVAL 3 MONTH AS t2
  FROM (SELECT region_id, timezone('UTC', max(valid_time)) AS m, timezone('UTC', min(valid_time)) AS oldest
        FROM cf GROUP BY 1)
), tagged AS (
  SELECT f.region_id, f.run_time, f.valid_time,
         CASE WHEN u >= t0 AND u < t1 THEN 'train' WHEN u >= t1 AND u < t2 THEN 'validate'
              WHEN u >= t2 AND u <= m THEN 'test' END AS period,
         CASE WHEN v >= t0 AND v < t1 THEN 'train' WHEN v >= t1 AND v < t2 THEN 'validate'
              WHEN v >= t2 AND v <= m THEN 'test' END AS vperiod
  FROM (SELECT *, timezone('UTC', run_time) AS u, timezone('UTC', valid_time) AS v FROM cf) f
  JOIN edges e ON e.region_id = f.region_id
)
SELECT region_id, run_time, valid_time, period FROM tagged WHERE period IS NOT NULL AND period = vperiod
"""


def audit_split(spark: SparkSession, root: str) -> DataFrame:
    """Size, span and overlap per period, ordering, and test labels above the training maximum."""
    t = Tables(spark, root)
    rows = features.label_join(splits.time_split(common.forecasts(t), t.regions), common.labels(t))
    return splits.audit_split(rows, common.graded(t))


AUDIT_SPLIT_SQL = with_(CURRENT_FORECASTS, HOURLY_LABELS, BASELINES) + """,
sp AS (
  SELECT region_id, run_time, valid_time, period FROM (
    SELECT region_id, run_time, valid_time,
           CASE WHEN run_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'train'
                WHEN run_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'validate' ELSE 'test' END AS period,
           CASE WHEN valid_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'train'
                WHEN valid_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'validate' ELSE 'test' END AS vperiod
    FROM cf) WHERE period = vperiod
), j AS (
  SELECT s.*, l.solar_mw, g.region_id IS NOT NULL AS is_graded
  FROM sp s LEFT JOIN graded g ON g.region_id = s.region_id AND g.run_time = s.run_time AND g.valid_time = s.valid_time
  LEFT JOIN labels l ON l.region_id = s.region_id AND l.valid_time = s.valid_time
), per AS (
  SELECT region_id, period, CASE period WHEN 'train' THEN 0 WHEN 'validate' THEN 1 ELSE 2 END AS ord,
         count(*) AS rows, count(*) FILTER (WHERE is_graded) AS graded, min(valid_time) AS first, max(valid_time) AS last,
         max(solar_mw) AS label_max
  FROM j GROUP BY 1, 2
), hours AS (SELECT DISTINCT region_id, period, valid_time FROM sp),
shared AS (
  SELECT h.region_id, h.period, count(*) AS shared FROM hours h
  WHERE EXISTS (SELECT 1 FROM hours o WHERE o.region_id = h.region_id AND o.valid_time = h.valid_time AND o.period <> h.period)
  GROUP BY 1, 2
), above AS (
  SELECT j.region_id, count(*) FILTER (WHERE j.solar_mw > t.label_max) AS n
  FROM j JOIN per t ON t.region_id = j.region_id AND t.period = 'train'
  WHERE j.period = 'test' GROUP BY 1
)
SELECT p.region_id, p.period, p.rows, p.graded, p.first, p.last, coalesce(s.shared, 0) AS shared,
       CASE WHEN p.period = 'train' THEN NULL ELSE p.first > q.last END AS after_previous,
       CASE WHEN p.period = 'test' THEN coalesce(a.n, 0) END AS above_train_max
FROM per p
LEFT JOIN per q ON q.region_id = p.region_id AND q.ord = p.ord - 1
LEFT JOIN shared s ON s.region_id = p.region_id AND s.period = p.period
LEFT JOIN above a ON a.region_id = p.region_id
"""


def graded_with_period(t: Tables) -> DataFrame:
    return splits.time_split(common.graded(t), t.regions)

