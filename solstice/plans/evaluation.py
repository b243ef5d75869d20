"""Evaluation jobs: the model, the physics and both baselines scored on the same graded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solstice.operators import evaluation
from solstice.plans import common
from solstice.plans.baselines import graded_with_period
from solstice.plans.sqlparts import BASELINES, CURRENT_FORECASTS, HOURLY_LABELS, LONG_ERRORS, with_
from solstice.sources.tables import Tables

_GRADED = with_(CURRENT_FORECASTS, HOURLY_LABELS, BASELINES)
_LONG = with_(CURRENT_FORECASTS, HOURLY_LABELS, BASELINES, LONG_ERRORS)


def predictor_scores(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, bias and count per predictor (model, physics, both baselines, zero)."""
    return evaluation.predictor_scores(common.graded(Tables(spark, root)))


PREDICTOR_SCORES_SQL = _LONG + """
SELECT region_id, predictor, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
       count(*) AS n
FROM long GROUP BY 1, 2
"""


def skill_scores(spark: SparkSession, root: str) -> DataFrame:
    """Skill of each predictor against clear-sky persistence, for MAE and RMSE."""
    return evaluation.skill_scores(predictor_scores(spark, root))


SKILL_SCORES_SQL = _LONG + """,
s AS (SELECT region_id, predictor, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse FROM long GROUP BY 1, 2)
SELECT s.region_id, s.predictor,
       CASE WHEN r.mae <> 0 THEN 1 - s.mae / r.mae END AS skill_mae,
       CASE WHEN r.rmse <> 0 THEN 1 - s.rmse / r.rmse END AS skill_rmse
FROM s JOIN s r ON r.region_id = s.region_id AND r.predictor = 'baseline_clear_sky_mw'
"""


def error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and count per predictor in six-hour lead buckets."""
    return evaluation.error_by_lead(common.graded(Tables(spark, root)))


ERROR_BY_LEAD_SQL = _LONG + """
SELECT region_id, predictor, CAST(ceil(lead_hours / 6.0) AS INTEGER) AS bucket,
       '(' || CAST((CAST(ceil(lead_hours / 6.0) AS INTEGER) - 1) * 6 AS VARCHAR) || ','
           || CAST(CAST(ceil(lead_hours / 6.0) AS INTEGER) * 6 AS VARCHAR) || ']' AS label,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, count(*) AS n
FROM long GROUP BY 1, 2, 3, 4
"""


def error_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and count per predictor and local hour of day."""
    t = Tables(spark, root)
    return evaluation.error_by_hour(common.graded(t), t.regions)


ERROR_BY_HOUR_SQL = _LONG + """
SELECT l.region_id, predictor, CAST(hour(timezone(r.timezone, valid_time)) AS INTEGER) AS local_hour,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, count(*) AS n
FROM long l JOIN regions r ON r.region_id = l.region_id GROUP BY 1, 2, 3
"""


def band_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Shares inside, below and above the band, and its mean width, against a nominal 80%."""
    return evaluation.band_coverage(common.graded(Tables(spark, root)))


BAND_COVERAGE_SQL = _GRADED + """
SELECT region_id,
       avg(CASE WHEN p10_mw <= solar_mw AND solar_mw <= p90_mw THEN 1.0 ELSE 0.0 END) AS inside,
       avg(CASE WHEN solar_mw < p10_mw THEN 1.0 ELSE 0.0 END) AS below,
       avg(CASE WHEN solar_mw > p90_mw THEN 1.0 ELSE 0.0 END) AS above,
       avg(p90_mw - p10_mw) AS width, 0.8 AS nominal, count(*) AS n
FROM graded GROUP BY 1
"""


def exit_criterion(spark: SparkSession, root: str) -> DataFrame:
    """Pass when the model beats clear-sky persistence overall and in every lead bucket (leads >= 4)."""
    return evaluation.exit_criterion(common.graded(Tables(spark, root)))


EXIT_CRITERION_SQL = _GRADED + """,
rows AS (SELECT region_id, CAST(ceil(lead_hours / 6.0) AS INTEGER) AS bucket,
                abs(p50_mw - solar_mw) AS m, abs(baseline_clear_sky_mw - solar_mw) AS r
         FROM graded WHERE lead_hours >= 4),
b AS (SELECT region_id, bucket, avg(m) AS m, avg(r) AS r FROM rows GROUP BY 1, 2),
lost AS (SELECT region_id, coalesce(list_sort(list(bucket) FILTER (WHERE NOT (m < r))), []::INTEGER[]) AS lost_buckets
         FROM b GROUP BY 1),
o AS (SELECT region_id, avg(m) AS model_mae, avg(r) AS reference_mae FROM rows GROUP BY 1)
SELECT o.region_id, model_mae, reference_mae,
       CASE WHEN reference_mae <> 0 THEN 1 - model_mae / reference_mae END AS skill,
       lost_buckets, (model_mae < reference_mae AND len(lost_buckets) = 0) AS passed
FROM o JOIN lost ON lost.region_id = o.region_id
"""


def lead_confounding(spark: SparkSession, root: str) -> DataFrame:
    """How many local hours each lead reaches and the reverse; confounded if no lead reaches more than 2."""
    t = Tables(spark, root)
    return evaluation.lead_confounding(common.graded(t), t.regions)


LEAD_CONFOUNDING_SQL = _GRADED + """,
pairs AS (SELECT DISTINCT g.region_id, lead_hours, hour(timezone(r.timezone, valid_time)) AS local_hour
          FROM graded g JOIN regions r ON r.region_id = g.region_id),
a AS (SELECT region_id, avg(h) AS hours_per_lead, max(h) AS mh
      FROM (SELECT region_id, lead_hours, count(*) AS h FROM pairs GROUP BY 1, 2) GROUP BY 1),
b AS (SELECT region_id, avg(l) AS leads_per_hour
      FROM (SELECT region_id, local_hour, count(*) AS l FROM pairs GROUP BY 1, 2) GROUP BY 1),
c AS (SELECT region_id, list_sort(list(DISTINCT CAST(hour(timezone('UTC', run_time)) AS INTEGER))) AS run_hours
      FROM graded GROUP BY 1)
SELECT a.region_id, hours_per_lead, leads_per_hour, run_hours, mh <= 2 AS confounded
FROM a JOIN b ON b.region_id = a.region_id JOIN c ON c.region_id = a.region_id
"""


def drift_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per split period, label against ceiling and physics on hours with physics above 500 MW."""
    return evaluation.drift_by_period(graded_with_period(Tables(spark, root)))


_PERIOD = """
gp AS (
  SELECT *, CASE WHEN run_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'train'
                 WHEN run_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'validate' ELSE 'test' END AS period
  FROM graded
  WHERE (CASE WHEN run_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 0
              WHEN run_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END)
      = (CASE WHEN valid_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 0
              WHEN valid_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END)
)"""

DRIFT_BY_PERIOD_SQL = _GRADED + "," + _PERIOD + """
SELECT region_id, period, min(valid_time) AS first, max(valid_time) AS last,
       avg(solar_mw / fleet_clear_mw) FILTER (WHERE fleet_ac_mw > 500) AS label_over_clear,
       avg(solar_mw / fleet_ac_mw) FILTER (WHERE fleet_ac_mw > 500) AS label_over_physics,
       median(solar_mw / fleet_ac_mw) FILTER (WHERE fleet_ac_mw > 500) AS median_over_physics,
       count(*) FILTER (WHERE fleet_ac_mw > 500) AS n
FROM gp GROUP BY 1, 2
"""


def drift_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Median label over physics per UTC quarter on hours with physics above 500 MW."""
    return evaluation.drift_by_quarter(common.graded(Tables(spark, root)))


DRIFT_BY_QUARTER_SQL = _GRADED + """
SELECT region_id, timezone('UTC', date_trunc('quarter', timezone('UTC', valid_time))) AS quarter,
       median(solar_mw / fleet_ac_mw) AS median_over_physics, count(*) AS n
FROM graded WHERE fleet_ac_mw > 500 GROUP BY 1, 2
"""


def _ranking(t: Tables) -> DataFrame:
    return evaluation.day_ranking(common.graded(t), t.regions)


def day_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Model MAE per local day, best first, over days with close to the full number of graded hours."""
    return _ranking(Tables(spark, root))


DAY_RANKING_SQL = _GRADED + """,
d AS (SELECT g.region_id, CAST(timezone(r.timezone, valid_time) AS DATE) AS local_date,
             avg(abs(p50_mw - solar_mw)) AS mae, count(*) AS n
      FROM graded g JOIN regions r ON r.region_id = g.region_id GROUP BY 1, 2),
k AS (SELECT *, max(n) OVER (PARTITION BY region_id) AS most FROM d)
SELECT region_id, local_date, mae, n,
       CAST(row_number() OVER (PARTITION BY region_id ORDER BY mae, local_date) AS INTEGER) AS rank
FROM k WHERE n >= most - 1
"""


def extreme_day_curves(spark: SparkSession, root: str) -> DataFrame:
    """Curves of the best and worst day from the run holding that day's shortest lead."""
    t = Tables(spark, root)
    graded = common.graded(t)
    return evaluation.extreme_day_curves(graded, evaluation.day_ranking(graded, t.regions), t.regions)


EXTREME_DAY_CURVES_SQL = _GRADED + """,
gl AS (SELECT g.*, CAST(timezone(r.timezone, valid_time) AS DATE) AS local_date
       FROM graded g JOIN regions r ON r.region_id = g.region_id),
d AS (SELECT region_id, local_date, avg(abs(p50_mw - solar_mw)) AS mae, count(*) AS n FROM gl GROUP BY 1, 2),
k AS (SELECT *, max(n) OVER (PARTITION BY region_id) AS most FROM d),
ranked AS (SELECT region_id, local_date, mae,
                  row_number() OVER (PARTITION BY region_id ORDER BY mae, local_date) AS rank
           FROM k WHERE n >= most - 1),
picks AS (
  SELECT region_id, local_date, mae, 'best' AS kind FROM ranked WHERE rank = 1
  UNION ALL
  SELECT region_id, local_date, mae, 'worst' AS kind FROM ranked
  QUALIFY rank = max(rank) OVER (PARTITION BY region_id)
),
picked AS (
  SELECT p.region_id, p.kind, p.local_date, p.mae,
         arg_min(gl.run_time, (gl.lead_hours, epoch(gl.run_time))) AS run_time
  FROM picks p JOIN gl ON gl.region_id = p.region_id AND gl.local_date = p.local_date
  GROUP BY 1, 2, 3, 4
)
SELECT u.region_id, u.kind, u.local_date, u.mae AS day_mae, gl.run_time, gl.valid_time, gl.lead_hours,
       gl.p50_mw, gl.solar_mw
FROM picked u JOIN gl ON gl.region_id = u.region_id AND gl.local_date = u.local_date AND gl.run_time = u.run_time
"""
