"""From a raw forecast grid to weather at plants.

The grid is by far the larger side, so it is read once: a small map from plants to their nearest cells meets
it by broadcast, and whether a field is absent from a region's lead is an aggregate combined where the rows
are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice import config
from solstice.functions import solar
from solstice.functions import timecols as tc
from solstice.sources.ingest import RAW_FIELDS
from solstice.sources.tables import bounded_broadcast, null_nan

FIELDS = [*RAW_FIELDS, "u10", "v10"]
# Size in degrees of the boxes in which cells are looked up. The wide side keeps the neighbouring boxes farther
# away than the sampling limit up to 80 degrees of latitude, where degrees of longitude are short.
BOX_LAT, BOX_LON = 0.1, 0.3
FULL_RUN = 48


def nearest_cells(cells: DataFrame, plants: DataFrame, max_km: float = config.MAX_SAMPLE_KM) -> DataFrame:
    """(region_id, plant_id, cell_id, distance_km): each plant's nearest cell of its own region.

    Both null if no cell lies in the plant's box or next to it, which means farther than ``max_km``. Of cells
    equally near, the one with the smallest id. Plants meet cells by box, so no plant is paired with far cells.
    """
    if max_km > 5.5:
        raise ValueError("boxes are made for distances up to 5.5 km")
    around = int(360 / BOX_LON)

    def boxes(lat: str, lon: str):
        return F.floor(F.col(lat) / BOX_LAT), F.floor((F.col(lon) + 180) / BOX_LON)

    by, bx = boxes("latitude", "longitude")
    placed = cells.select("region_id", "cell_id", F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon"),
                          by.alias("_by"), F.pmod(bx, F.lit(around)).alias("_bx"))
    steps = F.array(*[F.struct(F.lit(i).alias("_dy"), F.lit(j).alias("_dx")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probes = plants.select("region_id", "plant_id", "latitude", "longitude", F.inline(steps)).withColumns({
        "_by": by + F.col("_dy"), "_bx": F.pmod(bx + F.col("_dx"), F.lit(around))}).drop("_dy", "_dx")
    km = solar.haversine_km(F.col("latitude"), F.col("longitude"), F.col("_clat"), F.col("_clon"))
    near = F.min(F.when(F.col("cell_id").isNotNull(), F.struct(km.alias("km"), "cell_id")))
    return probes.join(placed, ["region_id", "_by", "_bx"], "left").groupBy("region_id", "plant_id").agg(near.alias("_n")).select(
        "region_id", "plant_id", F.col("_n.cell_id").alias("cell_id"), F.col("_n.km").alias("distance_km"))


def region_leads(fields: DataFrame, cells: DataFrame) -> DataFrame:
    """(region_id, run_time, lead_hours, complete): whether every field has a value somewhere in the region.

    Leads outside 1 to 48 are left out.
    """
    rows = fields.filter(F.col("lead_hours").between(1, FULL_RUN)).join(bounded_broadcast(cells.select("region_id", "cell_id")), "cell_id")
    seen = rows.groupBy("region_id", "run_time", "lead_hours").agg(*[F.max(null_nan(f).isNotNull()).alias(f) for f in FIELDS])
    complete = F.lit(True)
    for f in FIELDS:
        complete = complete & F.col(f)
    return seen.select("region_id", "run_time", "lead_hours", complete.alias("complete"))


def sampled_regions(nearest: DataFrame, max_km: float = config.MAX_SAMPLE_KM) -> DataFrame:
    """(region_id) of the regions whose plants all have a cell within ``max_km``."""
    return nearest.groupBy("region_id").agg(F.max(F.coalesce("distance_km", F.lit(float("inf")))).alias("_km")).filter(
        F.col("_km") <= max_km).select("region_id")


def sample_weather(fields: DataFrame, leads: DataFrame, nearest: DataFrame, regions: DataFrame) -> DataFrame:
    """Plant weather from the nearest cells: one row per run, lead and plant whose cell has a row there.

    ``leads`` tells the leads at which a field is absent from the whole region; those are left out, for that
    region alone. ``regions`` are those that can be sampled. A value missing from one cell stays null at its
    plants; wind speed is null without both components.
    """
    wanted = nearest.join(regions, "region_id", "left_semi").select("region_id", "plant_id", "cell_id")
    at_plants = fields.filter(F.col("lead_hours").between(1, FULL_RUN)).join(bounded_broadcast(wanted), "cell_id").select(
        "region_id", "run_time", F.col("lead_hours").cast("int").alias("lead_hours"), "plant_id", *[null_nan(f).alias(f) for f in FIELDS])
    kept = at_plants.join(bounded_broadcast(leads.filter("complete").drop("complete")), ["region_id", "run_time", "lead_hours"], "left_semi")
    # A cell delivered twice counts once.
    once = kept.groupBy("region_id", "run_time", "lead_hours", "plant_id").agg(F.max(F.struct(*FIELDS)).alias("_f"))
    return once.select(
        "region_id", "run_time", tc.plus_hours("run_time", F.col("lead_hours")).alias("valid_time"), "lead_hours", "plant_id",
        *[F.col(f"_f.{raw}").alias(name) for raw, name in RAW_FIELDS.items()], F.hypot("_f.u10", "_f.v10").alias("w10m"))


def run_status(regions: DataFrame, leads: DataFrame, sampled: DataFrame, fields: DataFrame) -> DataFrame:
    """(region_id, run_time, status, leads) for every region and run of the grid.

    ok with 48 leads, partial with fewer, missing with none, and failed for every run of a region that
    cannot be sampled.
    """
    runs = fields.agg(F.collect_set("run_time").alias("runs")).scalar()
    every = regions.select("region_id").distinct().select("region_id", F.explode(runs).alias("run_time"))
    counts = leads.filter("complete").groupBy("region_id", "run_time").agg(F.count(F.lit(1)).cast("int").alias("leads"))
    ok = sampled.withColumn("_sampled", F.lit(True))
    joined = every.join(counts, ["region_id", "run_time"], "left").join(bounded_broadcast(ok), "region_id", "left")
    n = F.when(F.col("_sampled"), F.coalesce("leads", F.lit(0))).otherwise(0)
    status = (F.when(F.col("_sampled").isNull(), "failed").when(n >= FULL_RUN, "ok").when(n > 0, "partial").otherwise("missing"))
    return joined.select("region_id", "run_time", status.alias("status"), n.alias("leads"))
