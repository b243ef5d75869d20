"""Diagnostic analyses of the physics against the label, curtailment and metered energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solstice.operators import analyses, power, registry
from solstice.plans import common
from solstice.plans.ingest import CURTAILMENT_HOURLY_SQL, MONTHLY_GENERATION_SQL
from solstice.plans.physics import ZONE_WEATHER_SQL, fleet_cloud
from solstice.plans.sqlparts import CURRENT_FORECASTS, HOURLY_LABELS, with_
from solstice.sources import ingest
from solstice.sources.tables import Tables


def curtailment_residual(spark: SparkSession, root: str) -> DataFrame:
    """Per year: label over physics with and without curtailment added back, and the curtailed share."""
    t = Tables(spark, root)
    return analyses.curtailment_residual(
        common.forecasts(t), common.labels(t), ingest.curtailment_hourly(t.curtailment_reports)
    )


CURTAILMENT_RESIDUAL_SQL = with_(CURRENT_FORECASTS, HOURLY_LABELS) + """,
cur AS (
  SELECT region_id, timezone('UTC', date_trunc('hour', timezone('UTC', interval_start))) AS valid_time,
         sum(coalesce(TRY_CAST(trim(curtailment_mwh) AS DOUBLE), 0.0)) AS c
  FROM curtailment_reports WHERE fuel_type = 'Solar' GROUP BY 1, 2
), rows AS (
  SELECT f.region_id, f.valid_time, f.fleet_ac_mw, l.solar_mw, coalesce(c.c, 0.0) AS c
  FROM cf f JOIN labels l ON l.region_id = f.region_id AND l.valid_time = f.valid_time AND l.solar_mw IS NOT NULL
  LEFT JOIN cur c ON c.region_id = f.region_id AND c.valid_time = f.valid_time
  WHERE f.fleet_ac_mw > 500
)
SELECT region_id, CAST(year(timezone('UTC', valid_time)) AS INTEGER) AS year,
       median(solar_mw / fleet_ac_mw) AS median_ratio, median((solar_mw + c) / fleet_ac_mw) AS median_ratio_with_curtailment,
       sum(c) / sum(solar_mw + c) AS curtailed_share, count(*) AS n
FROM rows GROUP BY 1, 2
"""


def _midday(t: Tables) -> DataFrame:
    return analyses.midday_rows(common.forecasts(t), common.labels(t), fleet_cloud(t), t.regions)


def physics_bias_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Relative physics bias by local calendar month on clear midday hours."""
    return analyses.physics_bias_by_month(_midday(Tables(spark, root)))


_MIDDAY = """,
fc AS (SELECT region_id, run_time, valid_time, tcdc FROM zwr WHERE zone = 'fleet' AND tcdc IS NOT NULL),
mid AS (
  SELECT f.region_id, f.fleet_ac_mw, l.solar_mw, c.tcdc, timezone(r.timezone, f.valid_time) AS lt
  FROM cf f JOIN labels l ON l.region_id = f.region_id AND l.valid_time = f.valid_time AND l.solar_mw IS NOT NULL
  JOIN fc c ON c.region_id = f.region_id AND c.run_time = f.run_time AND c.valid_time = f.valid_time
  JOIN regions r ON r.region_id = f.region_id
  WHERE f.fleet_clear_mw > 100 AND hour(timezone(r.timezone, f.valid_time)) BETWEEN 10 AND 14
)"""


def _with_zone_weather() -> str:
    body = ZONE_WEATHER_SQL.strip()
    assert body.startswith("WITH ")
    select_at = body.rindex("SELECT region_id, run_time, valid_time, CAST(")
    return body[:select_at].rstrip() + ",\nzwr AS (" + body[select_at:] + ")," + with_(
        CURRENT_FORECASTS, HOURLY_LABELS)[len("WITH "):]


PHYSICS_BIAS_BY_MONTH_SQL = _with_zone_weather() + _MIDDAY + """
SELECT region_id, CAST(month(lt) AS INTEGER) AS month, (sum(fleet_ac_mw) - sum(solar_mw)) / sum(solar_mw) AS bias,
       count(*) AS n
FROM mid WHERE tcdc < 5 GROUP BY 1, 2
"""


def cloud_error_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Physics error on midday hours by forecast cloud-cover bucket."""
    return analyses.cloud_error_buckets(_midday(Tables(spark, root)))


CLOUD_ERROR_BUCKETS_SQL = _with_zone_weather() + _MIDDAY + """,
b AS (SELECT *, CASE WHEN tcdc >= 0 AND tcdc < 5 THEN 'clear' WHEN tcdc >= 5 AND tcdc < 25 THEN 'few'
                     WHEN tcdc >= 25 AND tcdc < 50 THEN 'scattered' WHEN tcdc >= 50 AND tcdc < 87.5 THEN 'broken'
                     WHEN tcdc >= 87.5 AND tcdc <= 100 THEN 'overcast' END AS bucket FROM mid)
SELECT region_id, bucket, avg(abs(fleet_ac_mw - solar_mw)) AS mae,
       avg(abs(fleet_ac_mw - solar_mw)) / avg(solar_mw) AS error_share, count(*) AS n
FROM b WHERE bucket IS NOT NULL GROUP BY 1, 2
"""


def vintage_residual(spark: SparkSession, root: str) -> DataFrame:
    """Metered over modelled monthly energy per plant-month, by commissioning year."""
    t = Tables(spark, root)
    estimates = power.plant_estimate(common.timed_weather(t), t.plants)
    return analyses.vintage_residual(estimates, ingest.monthly_generation(t.generation_sheet), t.plants)


def monthly_energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly grid energy and curtailment of each region beside the metered generation of its fleet's plants."""
    t = Tables(spark, root)
    return analyses.monthly_energy_balance(
        common.labels(t), ingest.curtailment_hourly(t.curtailment_reports), ingest.monthly_generation(t.generation_sheet),
        registry.own_plants(t.plants, t.regions))


MONTHLY_ENERGY_BALANCE_SQL = with_(HOURLY_LABELS) + """,
own AS (
  SELECT p.region_id, p.plant_id, p.capacity_mw_ac AS mw FROM plants p
  JOIN regions r ON r.region_id = p.region_id AND r.balancing_authority = p.balancing_authority
), g AS (
  SELECT region_id, timezone('UTC', date_trunc('month', timezone('UTC', valid_time))) AS month, count(*) AS hours, sum(solar_mw) AS grid_mwh
  FROM labels WHERE solar_mw IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT region_id, timezone('UTC', date_trunc('month', timezone('UTC', utc_time))) AS month, sum(curtailed_mw) AS mwh
  FROM (""" + CURTAILMENT_HOURLY_SQL + """) GROUP BY 1, 2
), m AS (
  SELECT o.region_id, n.month, count(*) AS plants, sum(n.net_generation_mwh) AS mwh, sum(o.mw) AS mw
  FROM (""" + MONTHLY_GENERATION_SQL + """) n JOIN own o ON o.plant_id = n.plant_id GROUP BY 1, 2
)
SELECT k.region_id, k.month, coalesce(g.hours, 0) AS hours, g.grid_mwh, coalesce(c.mwh, 0) AS curtailed_mwh,
       coalesce(m.plants, 0) AS plants, m.mwh AS metered_mwh, coalesce(m.mw, 0) / f.mw AS capacity_share
FROM (SELECT region_id, month FROM g UNION SELECT region_id, month FROM m) k
LEFT JOIN g ON g.region_id = k.region_id AND g.month = k.month
LEFT JOIN c ON c.region_id = k.region_id AND c.month = k.month
LEFT JOIN m ON m.region_id = k.region_id AND m.month = k.month
LEFT JOIN (SELECT region_id, sum(mw) AS mw FROM own GROUP BY 1) f ON f.region_id = k.region_id
"""
