"""Common table expressions shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states, independently of the Spark plans, what a job returns; the tests run it
over the same tables and compare. Timestamps are instants; UTC calendar fields are taken after
``timezone('UTC', ...)`` so that the SQL session's own zone never matters.
"""

from __future__ import annotations

MEASURES = ["dswrf", "dni", "dhi", "tcdc", "t2m", "w10m"]
ZONES = ["central_valley", "coastal", "imperial", "kern", "mojave", "sonoran"]


def _nan_null(m: str) -> str:
    return f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}"


def landing_order(prefix: str = "") -> str:
    """The latest landing first; equal landings broken by greater values, a null (or NaN) losing."""
    values = ", ".join(f"CASE WHEN isnan({prefix}{m}) THEN NULL ELSE {prefix}{m} END DESC NULLS LAST" for m in MEASURES)
    return f"{prefix}landed_at DESC, {prefix}lead_hours DESC, {values}"


# The latest publication first; equal publications broken by the greater value.
PUBLICATION_ORDER = "published_at DESC, solar_mw DESC, wind_mw DESC"


# Current weather of registry plants: the latest landing per (run_time, valid_time, plant_id).
CURRENT_WEATHER = f"""
cw AS (
  SELECT p.region_id, w.run_time, w.valid_time, w.lead_hours, w.plant_id,
         {", ".join(_nan_null("w." + m).replace("AS w.", "AS ") for m in MEASURES)}
  FROM weather w JOIN plants p ON p.plant_id = w.plant_id
  QUALIFY row_number() OVER (PARTITION BY w.run_time, w.valid_time, w.plant_id ORDER BY {landing_order("w.")}) = 1
)"""

# The fleet: plants of their region's authority, with the zone of their trimmed lower-case county.
FLEET = """
fleet AS (
  SELECT p.plant_id, p.region_id, p.capacity_mw_ac, z.zone
  FROM plants p
  JOIN regions r ON r.region_id = p.region_id AND r.balancing_authority = p.balancing_authority
  JOIN (SELECT DISTINCT region_id, lower(trim(county)) AS ck, zone FROM county_zones) z
    ON z.region_id = p.region_id AND z.ck = lower(trim(p.county))
)"""

# Current forecasts: the latest issue per (region_id, run_time, valid_time).
CURRENT_FORECASTS = """
cf AS (
  SELECT region_id, run_time, valid_time, lead_hours, p10_mw, p50_mw, p90_mw, fleet_ac_mw, fleet_clear_mw, issued_at
  FROM issued_forecasts
  QUALIFY row_number() OVER (PARTITION BY region_id, run_time, valid_time ORDER BY issued_at DESC) = 1
)"""

# Current readings (latest publication per slot) and the hourly labels with empty hours filled in.
HOURLY_LABELS = """
cr AS (
  SELECT region_id, interval_start AS utc_time, solar_mw
  FROM grid_readings
  QUALIFY row_number() OVER (PARTITION BY region_id, interval_start ORDER BY """ + PUBLICATION_ORDER + """) = 1
), hr AS (
  SELECT region_id, timezone('UTC', date_trunc('hour', timezone('UTC', utc_time))) AS valid_time,
         avg(solar_mw) AS solar_mw, count(*) AS n
  FROM cr GROUP BY 1, 2
), spine AS (
  SELECT region_id, unnest(generate_series(min(valid_time), max(valid_time), INTERVAL 1 HOUR)) AS valid_time
  FROM hr GROUP BY region_id
), labels AS (
  SELECT s.region_id, s.valid_time, h.solar_mw, CAST(coalesce(h.n, 0) AS INTEGER) AS n_intervals
  FROM spine s LEFT JOIN hr h ON h.region_id = s.region_id AND h.valid_time = s.valid_time
)"""

# Graded forecasts: current forecasts on complete label hours (at least 12 readings).
SCORES = """
scores AS (
  SELECT f.region_id, f.run_time, f.valid_time, f.lead_hours, f.p10_mw, f.p50_mw, f.p90_mw, l.solar_mw,
         f.p50_mw - l.solar_mw AS error_mw,
         (f.p10_mw <= l.solar_mw AND l.solar_mw <= f.p90_mw) AS inside_band, f.fleet_clear_mw
  FROM cf f JOIN labels l ON l.region_id = f.region_id AND l.valid_time = f.valid_time
  WHERE l.n_intervals >= 12
)"""

# Label history, daily ratios, reference days and both baselines for every current forecast.
BASELINES = """
lh AS (
  SELECT c.region_id, c.valid_time, l.solar_mw, c.clear_mw,
         CAST(timezone(r.timezone, c.valid_time) AS DATE) AS local_date,
         hour(timezone(r.timezone, c.valid_time)) AS local_hour
  FROM (SELECT region_id, valid_time, avg(fleet_clear_mw) AS clear_mw FROM cf GROUP BY 1, 2) c
  JOIN labels l ON l.region_id = c.region_id AND l.valid_time = c.valid_time AND l.solar_mw IS NOT NULL
  JOIN regions r ON r.region_id = c.region_id
), dr AS (
  SELECT region_id, local_date, sum(solar_mw) / sum(clear_mw) AS ratio, count(*) AS hours, max(valid_time) AS last_hour
  FROM lh WHERE clear_mw > 100 GROUP BY 1, 2 HAVING count(*) >= 6
), runs AS (
  SELECT DISTINCT region_id, run_time FROM cf
), refs AS (
  SELECT u.region_id, u.run_time, d.local_date AS ref_date, d.ratio
  FROM runs u LEFT JOIN dr d ON d.region_id = u.region_id AND d.last_hour < u.run_time
  QUALIFY row_number() OVER (PARTITION BY u.region_id, u.run_time ORDER BY d.local_date DESC NULLS LAST) = 1
), hl AS (
  SELECT region_id, local_date, local_hour, avg(solar_mw) AS label FROM lh GROUP BY 1, 2, 3
), fc AS (
  SELECT f.*, x.ref_date, x.ratio,
         hour(timezone(r.timezone, f.valid_time)) AS row_local_hour
  FROM cf f JOIN refs x ON x.region_id = f.region_id AND x.run_time = f.run_time
  JOIN regions r ON r.region_id = f.region_id
), smart AS (
  SELECT f.region_id, f.run_time, f.valid_time,
         CASE WHEN count(h.label) = 7 THEN avg(h.label) END AS baseline_smart_mw
  FROM fc f LEFT JOIN hl h ON h.region_id = f.region_id AND h.local_hour = f.row_local_hour
    AND h.local_date BETWEEN f.ref_date - 6 AND f.ref_date
  GROUP BY 1, 2, 3
), based AS (
  SELECT f.region_id, f.run_time, f.valid_time, f.lead_hours, f.p10_mw, f.p50_mw, f.p90_mw, f.fleet_ac_mw,
         f.fleet_clear_mw, f.fleet_clear_mw * f.ratio AS baseline_clear_sky_mw, s.baseline_smart_mw
  FROM fc f JOIN smart s ON s.region_id = f.region_id AND s.run_time = f.run_time AND s.valid_time = f.valid_time
), graded AS (
  SELECT b.*, l.solar_mw FROM based b
  JOIN labels l ON l.region_id = b.region_id AND l.valid_time = b.valid_time AND l.solar_mw IS NOT NULL
  WHERE b.baseline_clear_sky_mw IS NOT NULL AND b.baseline_smart_mw IS NOT NULL AND b.fleet_clear_mw > 100
)"""

# One row per graded row and predictor, error = prediction - label.
LONG_ERRORS = """
long AS (
  SELECT region_id, run_time, valid_time, lead_hours, solar_mw, predictor, pred - solar_mw AS error
  FROM (
    SELECT *, unnest(['p50_mw', 'fleet_ac_mw', 'baseline_clear_sky_mw', 'baseline_smart_mw', 'zero']) AS predictor,
           unnest([p50_mw, fleet_ac_mw, baseline_clear_sky_mw, baseline_smart_mw, 0.0]) AS pred
    FROM graded
  )
)"""


def with_(*parts: str) -> str:
    return "WITH " + ",".join(parts)
