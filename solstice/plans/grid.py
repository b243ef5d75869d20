"""Backfilling weather from the raw forecast grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.functions import timecols as tc
from solstice.operators import grid
from solstice.plans import common
from solstice.sources.stores import path_exists, read_table, replace_table, staging_path, write_run_partitions
from solstice.sources.tables import Tables, bounded_broadcast

COLUMNS = ["region_id", "run_time", "valid_time", "lead_hours", "plant_id", "dswrf", "dni", "dhi", "tcdc", "t2m", "w10m"]


def weather_from_grid(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Sample every run of the forecast grid at every plant and store it; returns the stored weather.

    Each region and run is one partition of the store, replaced when the run is sampled again with another
    result. ``{store}-log`` tells for each region and run whether it came whole (ok), in part (partial), not at
    all (missing), or could not be sampled because a plant lies too far from the grid (failed). Such a region
    keeps no other from being stored.
    """
    t = Tables(spark, root)
    target = store or staging_path(spark, "grid-weather")
    nearest = common.materialised(grid.nearest_cells(t.grid_cells, t.plants))
    regions = grid.sampled_regions(nearest)
    leads = common.materialised(grid.region_leads(t.grid_fields, t.grid_cells))
    rows = grid.sample_weather(t.grid_fields, leads, nearest, regions).withColumn("run_key", tc.run_key("run_time"))
    write_run_partitions(rows, target, changed_only=True)

    new = grid.run_status(t.plants, leads, regions, t.grid_fields)
    log = f"{target}-log"
    if path_exists(spark, log):
        new = new.unionByName(read_table(spark, log).join(new.select("region_id", "run_time"), ["region_id", "run_time"], "left_anti"))
    log = replace_table(new, log)
    if not path_exists(spark, target):
        return rows.select(*COLUMNS)
    # A run that no longer gives any row has no partition to replace the old one; the log rules it out.
    live = log.filter(F.col("status").isin("ok", "partial")).select("region_id", "run_time")
    stored = spark.read.schema(rows.schema).parquet(target)
    return stored.join(bounded_broadcast(live), ["region_id", "run_time"], "left_semi").select(*COLUMNS)


WEATHER_FROM_GRID_SQL = """
WITH near AS (
  SELECT p.region_id, p.plant_id, c.cell_id,
         2 * 6371 * asin(sqrt(power(sin(radians(c.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(c.latitude)) * power(sin(radians(c.longitude - p.longitude) / 2), 2))) AS km
  FROM plants p LEFT JOIN grid_cells c ON c.region_id = p.region_id
  QUALIFY row_number() OVER (PARTITION BY p.region_id, p.plant_id ORDER BY km NULLS LAST, c.cell_id) = 1
), good AS (
  SELECT region_id FROM near GROUP BY 1 HAVING bool_and(coalesce(km, 1e9) <= 5)
), f AS (
  SELECT DISTINCT run_time, lead_hours, cell_id, """ + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in grid.FIELDS) + """
  FROM grid_fields WHERE lead_hours BETWEEN 1 AND 48
), leads AS (
  SELECT c.region_id, f.run_time, f.lead_hours FROM f JOIN grid_cells c ON c.cell_id = f.cell_id
  GROUP BY ALL HAVING """ + " AND ".join(f"count({c}) > 0" for c in grid.FIELDS) + """
)
SELECT n.region_id, f.run_time, f.run_time + f.lead_hours * INTERVAL 1 HOUR AS valid_time, f.lead_hours, n.plant_id,
       f.sdswrf AS dswrf, f.vbdsf AS dni, f.vddsf AS dhi, f.tcc AS tcdc, f.t2m, sqrt(f.u10 * f.u10 + f.v10 * f.v10) AS w10m
FROM f JOIN near n ON n.cell_id = f.cell_id
JOIN good g ON g.region_id = n.region_id
JOIN leads l ON l.region_id = n.region_id AND l.run_time = f.run_time AND l.lead_hours = f.lead_hours
"""
