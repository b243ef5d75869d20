"""Registry jobs: from raw census sheets to the plant registry, the fleet and its zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solstice.operators import registry
from solstice.plans import common
from solstice.sources.stores import staging_path, write_checked
from solstice.sources.tables import Tables

# Declared registry columns and types, in order (the checked table's schema).
REGISTRY_SCHEMA = [
    ("plant_id", "bigint"), ("plant_name", "string"), ("latitude", "double"), ("longitude", "double"),
    ("capacity_mw_ac", "double"), ("dc_capacity_mw", "double"), ("tracking", "string"), ("tilt", "double"),
    ("azimuth", "double"), ("county", "string"), ("balancing_authority", "string"), ("operating_date", "timestamp"),
]


def fleet_zones(spark: SparkSession, root: str) -> DataFrame:
    """The fleet of each region with each plant's zone; fails on an unmapped county."""
    t = Tables(spark, root)
    return common.fleet(t).select("plant_id", "region_id", "county", "zone", "capacity_mw_ac")


FLEET_ZONES_SQL = """
SELECT p.plant_id, p.region_id, p.county, z.zone, p.capacity_mw_ac
FROM plants p
JOIN regions r ON r.region_id = p.region_id AND r.balancing_authority = p.balancing_authority
LEFT JOIN (SELECT DISTINCT region_id, lower(trim(county)) AS ck, zone FROM county_zones) z
  ON z.region_id = p.region_id AND z.ck = lower(trim(p.county))
"""


def plant_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Published catalogue of fleet plants: identity, place, capacities, county and zone."""
    return registry.plant_catalog(common.fleet(Tables(spark, root)))


PLANT_CATALOG_SQL = """
SELECT p.region_id, p.plant_id, p.plant_name, p.latitude, p.longitude, p.capacity_mw_ac, p.dc_capacity_mw,
       trim(p.county) AS county, z.zone
FROM plants p
JOIN regions r ON r.region_id = p.region_id AND r.balancing_authority = p.balancing_authority
LEFT JOIN (SELECT DISTINCT region_id, lower(trim(county)) AS ck, zone FROM county_zones) z
  ON z.region_id = p.region_id AND z.ck = lower(trim(p.county))
"""


def fleet_profile(spark: SparkSession, root: str) -> DataFrame:
    """Plants and capacity by authority, tracking and county, with a region total."""
    return registry.fleet_profile(Tables(spark, root).plants)


FLEET_PROFILE_SQL = """
SELECT region_id,
       CASE WHEN grouping(balancing_authority) = 0 THEN 'authority'
            WHEN grouping(tracking) = 0 THEN 'tracking'
            WHEN grouping(county) = 0 THEN 'county' ELSE 'total' END AS level,
       balancing_authority, tracking, county,
       count(*) AS plants, sum(capacity_mw_ac) AS capacity_mw, median(capacity_mw_ac) AS median_mw
FROM (SELECT region_id, balancing_authority, tracking, lower(trim(county)) AS county, capacity_mw_ac FROM plants)
GROUP BY GROUPING SETS ((region_id, balancing_authority), (region_id, tracking), (region_id, county), (region_id))
"""


def audit_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry summary per region; reports only."""
    t = Tables(spark, root)
    return registry.audit_registry(t.plants, t.regions, t.county_zones)


AUDIT_REGISTRY_SQL = """
SELECT p.region_id, count(*) AS plants, sum(p.capacity_mw_ac) / 1000.0 AS gw,
       count(*) FILTER (WHERE p.balancing_authority <> r.balancing_authority) AS "foreign",
       count(*) FILTER (WHERE p.tracking = 'unknown') AS unknown_tracking,
       coalesce(list_sort(list_distinct(list(lower(trim(p.county))) FILTER (WHERE z.zone IS NULL))), []::VARCHAR[]) AS unmapped,
       max(p.operating_date) AS newest,
       count(*) FILTER (WHERE p.latitude IS NULL OR p.longitude IS NULL) AS no_coordinates
FROM plants p
LEFT JOIN regions r ON r.region_id = p.region_id
LEFT JOIN (SELECT DISTINCT region_id, lower(trim(county)) AS ck, zone FROM county_zones) z
  ON z.region_id = p.region_id AND z.ck = lower(trim(p.county))
GROUP BY p.region_id
"""


def generator_filter(spark: SparkSession, root: str) -> DataFrame:
    """Operating solar generators of each region's authority, blank DC filled from AC."""
    t = Tables(spark, root)
    return registry.generator_filter(t.generators, t.regions)


GENERATOR_FILTER_SQL = """
SELECT r.region_id, g.plant_id, g.generator_id, g.plant_name, g.county, g.latitude, g.longitude,
       g.nameplate_mw AS ac_mw,
       coalesce(TRY_CAST(trim(g.dc_net_mw) AS DOUBLE), g.nameplate_mw * 1.275) AS dc_mw,
       g.operating_year, g.operating_month
FROM generators g JOIN regions r ON r.balancing_authority = g.balancing_authority
WHERE g.plant_id IS NOT NULL AND g.technology = 'Solar Photovoltaic' AND starts_with(g.status, '(OP)')
"""


def plant_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Kept generators rolled up to plants: capacities, first month online, name and place."""
    t = Tables(spark, root)
    return registry.plant_rollup(registry.generator_filter(t.generators, t.regions))


_KEPT = """
kept AS (
  SELECT r.region_id, g.plant_id, g.generator_id, g.plant_name, g.county, g.latitude, g.longitude,
         g.nameplate_mw AS ac_mw, coalesce(TRY_CAST(trim(g.dc_net_mw) AS DOUBLE), g.nameplate_mw * 1.275) AS dc_mw,
         g.operating_year, g.operating_month
  FROM generators g JOIN regions r ON r.balancing_authority = g.balancing_authority
  WHERE g.plant_id IS NOT NULL AND g.technology = 'Solar Photovoltaic' AND starts_with(g.status, '(OP)')
), rollup AS (
  SELECT a.region_id, a.plant_id, i.plant_name, i.county, i.latitude, i.longitude, a.capacity_mw_ac, a.dc_capacity_mw,
         a.operating_date
  FROM (SELECT region_id, plant_id, sum(ac_mw) AS capacity_mw_ac, sum(dc_mw) AS dc_capacity_mw,
               min(CASE WHEN operating_month BETWEEN 1 AND 12 AND operating_year IS NOT NULL
                        THEN make_timestamptz(operating_year, operating_month, 1, 0, 0, 0, 'UTC') END) AS operating_date
        FROM kept GROUP BY 1, 2) a
  JOIN (SELECT region_id, plant_id, plant_name, county, latitude, longitude FROM kept
        QUALIFY row_number() OVER (PARTITION BY region_id, plant_id ORDER BY coalesce(generator_id, ''),
                plant_name NULLS FIRST, county NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) = 1) i
    ON i.region_id = a.region_id AND i.plant_id = a.plant_id
), typed AS (
  SELECT plant_code, generator_id, nameplate_mw, tilt_angle, azimuth_angle,
         CASE WHEN upper(trim(single_axis)) = 'Y' THEN 'single_axis'
              WHEN upper(trim(dual_axis)) = 'Y' THEN 'dual_axis'
              WHEN upper(trim(fixed_tilt)) = 'Y' THEN 'fixed' ELSE 'unknown' END AS tracking
  FROM pv_schedule WHERE trim(status) = 'OP' AND plant_code IN (SELECT plant_id FROM kept)
), dominant AS (
  SELECT plant_code, tracking FROM (SELECT plant_code, tracking, sum(nameplate_mw) AS mw FROM typed GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY mw DESC, tracking) = 1
), layout AS (
  SELECT t.plant_code AS plant_id, t.tracking, t.tilt_angle AS tilt, t.azimuth_angle AS azimuth
  FROM typed t JOIN dominant d ON d.plant_code = t.plant_code AND d.tracking = t.tracking
  QUALIFY row_number() OVER (PARTITION BY t.plant_code ORDER BY t.nameplate_mw DESC, t.generator_id) = 1
)"""

# Which row names a plant, and which generator gives a layout, is open when several tie; these
# take the smallest generator id, as the jobs do.
PLANT_ROLLUP_SQL = "WITH " + _KEPT.strip() + """
SELECT region_id, plant_id, plant_name, county, latitude, longitude, capacity_mw_ac, dc_capacity_mw, operating_date
FROM rollup
"""

PLANT_LAYOUT_SQL = "WITH " + _KEPT.strip() + " SELECT plant_id, tracking, tilt, azimuth FROM layout"

PLANT_REGISTRY_SQL = "WITH " + _KEPT.strip() + """
SELECT u.plant_id, u.region_id, u.plant_name, u.latitude, u.longitude, u.capacity_mw_ac, u.dc_capacity_mw,
       coalesce(l.tracking, 'unknown') AS tracking,
       coalesce(l.tilt, CASE WHEN coalesce(l.tracking, 'unknown') = 'fixed' THEN 22.0 ELSE 0.0 END) AS tilt,
       coalesce(l.azimuth, 180.0) AS azimuth,
       CASE WHEN trim(coalesce(u.county, '')) = '' THEN 'UNKNOWN' ELSE u.county END AS county,
       r.balancing_authority, u.operating_date
FROM rollup u LEFT JOIN layout l ON l.plant_id = u.plant_id JOIN regions r ON r.region_id = u.region_id
WHERE u.latitude IS NOT NULL AND u.longitude IS NOT NULL
"""


def _typed_schedule(t: Tables) -> DataFrame:
    kept = registry.generator_filter(t.generators, t.regions)
    return registry.typed_schedule(t.pv_schedule, kept.select("plant_id"))


def dominant_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet plant, the mount type holding most capacity in the annual schedule."""
    return registry.dominant_tracking(_typed_schedule(Tables(spark, root)))


DOMINANT_TRACKING_SQL = """
WITH fleet AS (
  SELECT DISTINCT g.plant_id FROM generators g JOIN regions r ON r.balancing_authority = g.balancing_authority
  WHERE g.plant_id IS NOT NULL AND g.technology = 'Solar Photovoltaic' AND starts_with(g.status, '(OP)')
), typed AS (
  SELECT plant_code, nameplate_mw,
         CASE WHEN upper(trim(single_axis)) = 'Y' THEN 'single_axis'
              WHEN upper(trim(dual_axis)) = 'Y' THEN 'dual_axis'
              WHEN upper(trim(fixed_tilt)) = 'Y' THEN 'fixed' ELSE 'unknown' END AS tracking
  FROM pv_schedule WHERE trim(status) = 'OP' AND plant_code IN (SELECT plant_id FROM fleet)
), by_type AS (
  SELECT plant_code, tracking, sum(nameplate_mw) AS tracking_mw FROM typed GROUP BY plant_code, tracking
)
SELECT plant_code AS plant_id, tracking, tracking_mw FROM by_type
QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY tracking_mw DESC, tracking) = 1
"""


def plant_layout(spark: SparkSession, root: str) -> DataFrame:
    """Tilt and azimuth of each fleet plant from its largest generator of the dominant type."""
    typed = _typed_schedule(Tables(spark, root))
    return registry.plant_layout(typed, registry.dominant_tracking(typed))


def build_registry(t: Tables) -> DataFrame:
    kept = registry.generator_filter(t.generators, t.regions)
    typed = registry.typed_schedule(t.pv_schedule, kept.select("plant_id"))
    layout = registry.plant_layout(typed, registry.dominant_tracking(typed))
    return registry.plant_registry(registry.plant_rollup(kept), layout, t.regions)


def plant_registry(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the registry from the census sheets and write it as a checked table at ``path``.

    The write is refused when a required column holds a null. ``operating_date`` may be null (a
    plant none of whose generators reports a valid month), so it is declared optional. Without a
    path the table goes to a fresh folder under the session's checkpoint folder.
    """
    reg = build_registry(Tables(spark, root))
    target = path or staging_path(spark, "registry")
    required = [c for c, _ in REGISTRY_SCHEMA if c != "operating_date"]
    declared = [REGISTRY_SCHEMA[0], ("region_id", "string"), *REGISTRY_SCHEMA[1:]]
    return write_checked(reg, target, declared, required=["region_id", *required])


def checked_table_io(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the stored registry as a checked table (declared columns, no nulls) and read it back."""
    target = path or staging_path(spark, "checked")
    return write_checked(Tables(spark, root).plants, target, REGISTRY_SCHEMA)


CHECKED_TABLE_IO_SQL = """
SELECT plant_id, plant_name, latitude, longitude, capacity_mw_ac, dc_capacity_mw, tracking, tilt, azimuth,
       county, balancing_authority, operating_date
FROM plants
"""


def fleet_growth(spark: SparkSession, root: str) -> DataFrame:
    """Capacity online per region over time, by each generator's own start and by whole plants."""
    t = Tables(spark, root)
    return registry.fleet_growth(registry.generator_filter(t.generators, t.regions))


FLEET_GROWTH_SQL = """
WITH g AS (
  SELECT region_id, plant_id, coalesce(ac_mw, 0) AS mw,
         CASE WHEN operating_year BETWEEN 1 AND 9999 AND operating_month BETWEEN 1 AND 12
              THEN timezone('UTC', make_timestamp(operating_year, operating_month, 1, 0, 0, 0)) END AS own
  FROM (""" + GENERATOR_FILTER_SQL + """)
), s AS (
  SELECT *, min(own) OVER (PARTITION BY region_id, plant_id) AS first FROM g
), started AS (SELECT *, coalesce(own, first) AS start FROM s WHERE first IS NOT NULL)
SELECT m.region_id, m.month,
       (SELECT sum(mw) FROM started x WHERE x.region_id = m.region_id AND x.start <= m.month) AS phased_mw,
       (SELECT sum(mw) FROM started x WHERE x.region_id = m.region_id AND x.first <= m.month) AS whole_plant_mw,
       (SELECT count(DISTINCT plant_id) FROM started x WHERE x.region_id = m.region_id AND x.first <= m.month) AS plants
FROM (SELECT DISTINCT region_id, start AS month FROM started) m
"""


def registry_refresh_impact(spark: SparkSession, root: str) -> DataFrame:
    """Before a newer census replaces the registry: plants that join, leave or stay, and their stored weather."""
    t = Tables(spark, root)
    census = registry.plant_rollup(registry.generator_filter(t.generators, t.regions))
    return registry.refresh_impact(registry.own_plants(t.plants, t.regions), census, t.weather)


REGISTRY_REFRESH_IMPACT_SQL = """
WITH stored AS (
  SELECT p.region_id, p.plant_id, p.capacity_mw_ac AS mw FROM plants p
  JOIN regions r ON r.region_id = p.region_id AND r.balancing_authority = p.balancing_authority
), census AS (
  SELECT region_id, plant_id, coalesce(sum(ac_mw), 0) AS mw FROM (""" + GENERATOR_FILTER_SQL + """) GROUP BY 1, 2
)
SELECT coalesce(s.region_id, c.region_id) AS region_id, coalesce(s.plant_id, c.plant_id) AS plant_id,
       CASE WHEN s.plant_id IS NULL THEN 'added' WHEN c.plant_id IS NULL THEN 'removed' ELSE 'kept' END AS status,
       s.mw AS stored_mw, c.mw AS census_mw, coalesce(w.n, 0) AS weather_runs
FROM stored s FULL JOIN census c ON c.region_id = s.region_id AND c.plant_id = s.plant_id
LEFT JOIN (SELECT plant_id, count(DISTINCT run_time) AS n FROM weather GROUP BY 1) w ON w.plant_id = coalesce(s.plant_id, c.plant_id)
"""
