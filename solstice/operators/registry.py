"""Plant registry: from the raw generator census to the fleet and its zones.

The census sheets are small (one row per generator), but every step is still a declarative
filter, aggregate or join so the same code serves a national census and many regions at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solstice import config
from solstice.sources.tables import bounded_broadcast


def _num(c: str):
    """Text as filed to a number: trimmed, blank or unparseable as null."""
    return F.expr(f"try_cast(trim({c}) as double)")


def authorities(regions: DataFrame) -> DataFrame:
    return bounded_broadcast(regions.select("region_id", F.col("balancing_authority").alias("region_authority")))


def generator_filter(generators: DataFrame, regions: DataFrame, dc_ratio: float = config.DC_AC_RATIO,
                     technology: str = config.SOLAR_TECHNOLOGY, status_prefix: str = config.OPERATING_PREFIX) -> DataFrame:
    """Operating solar generators of each region's authority; blank DC is AC times ``dc_ratio``."""
    kept = (
        generators.filter(F.col("plant_id").isNotNull())
        .filter((F.col("technology") == technology) & F.col("status").startswith(status_prefix))
        .join(authorities(regions), F.col("balancing_authority") == F.col("region_authority"))
    )
    return kept.select(
        "region_id", "plant_id", "generator_id", "plant_name", "county", "latitude", "longitude",
        F.col("nameplate_mw").alias("ac_mw"),
        F.coalesce(_num("dc_net_mw"), F.col("nameplate_mw") * dc_ratio).alias("dc_mw"),
        "operating_year", "operating_month",
    )


def plant_rollup(kept: DataFrame) -> DataFrame:
    """Per plant: summed AC and DC, earliest valid operating month, name and place of one row.

    The identifying row is the one with the smallest generator id, so the pick is repeatable.
    """
    valid_month = F.col("operating_month").between(1, 12) & F.col("operating_year").isNotNull()
    first_online = F.when(
        valid_month, F.make_timestamp(F.col("operating_year"), F.col("operating_month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    )
    ident = F.struct(
        F.coalesce(F.col("generator_id"), F.lit("")).alias("gid"),
        "plant_name", "county", "latitude", "longitude",
    )
    agg = kept.groupBy("region_id", "plant_id").agg(
        F.sum("ac_mw").alias("capacity_mw_ac"),
        F.sum("dc_mw").alias("dc_capacity_mw"),
        F.min(first_online).alias("operating_date"),
        F.min(ident).alias("_id"),
    )
    return agg.select(
        "region_id", "plant_id", "_id.plant_name", "_id.county", "_id.latitude", "_id.longitude",
        "capacity_mw_ac", "dc_capacity_mw", "operating_date",
    )


def fleet_growth(kept: DataFrame) -> DataFrame:
    """Capacity online per region and month, counted by generator and by whole plant.

    ``kept`` are the rows of ``generator_filter``. A generator starts in its operating month; without a valid one
    it starts with the earliest generator of its plant, and a plant without any is left out. ``phased_mw`` adds up
    the generators started so far, ``whole_plant_mw`` all generators of the plants started so far. One row per
    month in which a generator starts. Months are few, so running totals over them are cheap.
    """
    valid = F.col("operating_year").between(1, 9999) & F.col("operating_month").between(1, 12)
    own = F.when(valid, F.make_timestamp(F.col("operating_year"), F.col("operating_month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    by_start = kept.groupBy("region_id", "plant_id", own.alias("start")).agg(F.coalesce(F.sum("ac_mw"), F.lit(0.0)).alias("mw"))
    plants = by_start.groupBy("region_id", "plant_id").agg(F.min("start").alias("first"), F.sum("mw").alias("plant_mw")).filter("first IS NOT NULL")
    generators = by_start.join(plants, ["region_id", "plant_id"]).groupBy("region_id", F.coalesce("start", "first").alias("month")).agg(F.sum("mw").alias("mw"))
    whole = plants.groupBy("region_id", F.col("first").alias("month")).agg(F.sum("plant_mw").alias("plant_mw"), F.count(F.lit(1)).alias("plants"))
    so_far = Window.partitionBy("region_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return generators.join(whole, ["region_id", "month"], "left").select(
        "region_id", "month", F.sum("mw").over(so_far).alias("phased_mw"),
        F.coalesce(F.sum("plant_mw").over(so_far), F.lit(0.0)).alias("whole_plant_mw"),
        F.coalesce(F.sum("plants").over(so_far), F.lit(0)).cast("bigint").alias("plants"))


def refresh_impact(stored: DataFrame, census: DataFrame, weather: DataFrame) -> DataFrame:
    """What replacing the stored registry by a newer census changes: plants added, removed or kept.

    ``stored`` are the fleet's registry rows, ``census`` those of ``plant_rollup``. ``weather_runs`` counts the
    runs that hold weather of the plant, so that a plant without any can be backfilled first.
    """
    old = stored.select("region_id", "plant_id", F.col("capacity_mw_ac").alias("stored_mw"), F.lit(True).alias("_old"))
    new = census.select("region_id", "plant_id", F.coalesce("capacity_mw_ac", F.lit(0.0)).alias("census_mw"), F.lit(True).alias("_new"))
    runs = weather.select("plant_id", "run_time").distinct().groupBy("plant_id").agg(F.count(F.lit(1)).alias("weather_runs"))
    both = old.join(new, ["region_id", "plant_id"], "full").join(runs, "plant_id", "left")
    status = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("kept")
    return both.select("region_id", "plant_id", status.alias("status"), "stored_mw", "census_mw",
                       F.coalesce("weather_runs", F.lit(0)).cast("bigint").alias("weather_runs"))


def mount_type(single: str = "single_axis", dual: str = "dual_axis", fixed: str = "fixed_tilt"):
    """Flag priority: single-axis, dual-axis, fixed, else unknown (null flags are not Y)."""
    def yes(c):
        return F.upper(F.trim(F.col(c))) == "Y"

    return (
        F.when(yes(single), "single_axis").when(yes(dual), "dual_axis").when(yes(fixed), "fixed").otherwise("unknown")
    )


def typed_schedule(pv_schedule: DataFrame, fleet_plants: DataFrame) -> DataFrame:
    """Operating rows of the annual schedule for fleet plants, with their mount type."""
    return (
        pv_schedule.filter(F.trim(F.col("status")) == "OP")
        .join(fleet_plants.select(F.col("plant_id").alias("plant_code")).distinct(), "plant_code", "left_semi")
        .withColumn("tracking", mount_type())
    )


def dominant_tracking(typed: DataFrame) -> DataFrame:
    """Per plant, the mount type holding most capacity; ties go to the alphabetically first."""
    by_type = typed.groupBy("plant_code", "tracking").agg(F.sum("nameplate_mw").alias("tracking_mw"))
    # Greatest capacity first; among equal capacities the alphabetically first type.
    w = Window.partitionBy("plant_code").orderBy(F.desc("tracking_mw"), F.asc("tracking"))
    ranked = by_type.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return ranked.select(F.col("plant_code").alias("plant_id"), "tracking", "tracking_mw")


def plant_layout(typed: DataFrame, dominant: DataFrame) -> DataFrame:
    """Tilt and azimuth of each plant's largest generator of its dominant type; never averaged."""
    rows = typed.join(
        dominant.select(F.col("plant_id").alias("plant_code"), "tracking"), ["plant_code", "tracking"]
    )
    w = Window.partitionBy("plant_code").orderBy(F.desc("nameplate_mw"), F.asc("generator_id"))
    top = rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return top.select(
        F.col("plant_code").alias("plant_id"), "tracking",
        F.col("tilt_angle").alias("tilt"), F.col("azimuth_angle").alias("azimuth"),
    )


def plant_registry(rollup: DataFrame, layout: DataFrame, regions: DataFrame) -> DataFrame:
    """Rollup plus geometry with defaults; plants without coordinates are dropped."""
    tracking = F.coalesce(F.col("tracking"), F.lit("unknown"))
    county = F.when(F.trim(F.coalesce(F.col("county"), F.lit(""))) == "", F.lit(config.UNKNOWN_COUNTY)).otherwise(F.col("county"))
    joined = rollup.join(layout, "plant_id", "left").join(authorities(regions), "region_id")
    return joined.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "plant_id", "region_id", "plant_name", "latitude", "longitude", "capacity_mw_ac", "dc_capacity_mw",
        tracking.alias("tracking"),
        F.coalesce(F.col("tilt"), F.when(tracking == "fixed", F.lit(config.DEFAULT_FIXED_TILT)).otherwise(F.lit(0.0))).alias("tilt"),
        F.coalesce(F.col("azimuth"), F.lit(config.DEFAULT_AZIMUTH)).alias("azimuth"),
        county.alias("county"),
        F.col("region_authority").alias("balancing_authority"),
        "operating_date",
    )


def county_key(c: str = "county"):
    return F.lower(F.trim(F.col(c)))


def zone_lookup(county_zones: DataFrame) -> DataFrame:
    """(region_id, county key) to zone; repeated rows are copies, so one per key."""
    return bounded_broadcast(
        county_zones.select("region_id", F.lower(F.trim("county")).alias("county_key"), "zone").dropDuplicates(
            ["region_id", "county_key"]
        )
    )


def own_plants(plants: DataFrame, regions: DataFrame) -> DataFrame:
    """The registry rows of plants whose balancing authority is their region's."""
    return plants.join(authorities(regions), "region_id").filter(
        F.col("balancing_authority") == F.col("region_authority")
    ).drop("region_authority")


def fleet_with_zones(plants: DataFrame, regions: DataFrame, county_zones: DataFrame) -> DataFrame:
    """Plants of their region's own authority with their zone; zone is null when unmapped."""
    return own_plants(plants, regions).withColumn("county_key", county_key()).join(zone_lookup(county_zones), ["region_id", "county_key"], "left")


def fleet_zones(plants: DataFrame, regions: DataFrame, county_zones: DataFrame, strict: bool = True) -> DataFrame:
    """The fleet: plants of their region's authority, each with its zone.

    With ``strict`` an unmapped county fails the query: the check is a filter, which runs whatever
    columns are read.
    """
    fleet = fleet_with_zones(plants, regions, county_zones)
    if strict:
        unmapped = F.concat(F.lit("county without a zone: "), F.coalesce(F.col("county"), F.lit("null")))
        fleet = fleet.filter(F.when(F.col("zone").isNull(), F.raise_error(unmapped).cast("boolean")).otherwise(True))
    return fleet.select(
        "plant_id", "region_id", "county", "zone", "capacity_mw_ac",
        "plant_name", "latitude", "longitude", "dc_capacity_mw", "tracking", "tilt", "azimuth",
        "operating_date", "balancing_authority",
    )


def plant_catalog(fleet: DataFrame) -> DataFrame:
    """Published catalogue of fleet plants: identity, place, capacities, county and zone."""
    return fleet.select(
        "region_id", "plant_id", "plant_name", "latitude", "longitude", "capacity_mw_ac", "dc_capacity_mw",
        F.trim("county").alias("county"), "zone",
    )


def fleet_profile(plants: DataFrame) -> DataFrame:
    """Plants, capacity and median size by authority, tracking and county, with a region total."""
    base = plants.select(
        "region_id", "balancing_authority", "tracking", county_key().alias("county"), "capacity_mw_ac"
    )
    agg = base.groupingSets(
        [["region_id", "balancing_authority"], ["region_id", "tracking"], ["region_id", "county"], ["region_id"]],
        "region_id", "balancing_authority", "tracking", "county",
    ).agg(
        F.count("*").alias("plants"),
        F.sum("capacity_mw_ac").alias("capacity_mw"),
        F.median("capacity_mw_ac").alias("median_mw"),
        F.grouping_id().alias("_g"),
    )
    # grouping_id bits, left to right: region_id, balancing_authority, tracking, county.
    level = (
        F.when(F.col("_g") == 3, "authority").when(F.col("_g") == 5, "tracking")
        .when(F.col("_g") == 6, "county").otherwise("total")
    )
    return agg.select(
        "region_id", level.alias("level"), "balancing_authority", "tracking", "county",
        "plants", "capacity_mw", F.col("median_mw").cast("double").alias("median_mw"),
    )


def audit_registry(plants: DataFrame, regions: DataFrame, county_zones: DataFrame) -> DataFrame:
    """Registry summary per region; reports only, never fails."""
    zones = zone_lookup(county_zones)
    df = (
        plants.join(authorities(regions), "region_id", "left")
        .withColumn("county_key", county_key())
        .join(zones, ["region_id", "county_key"], "left")
    )
    return df.groupBy("region_id").agg(
        F.count("*").alias("plants"),
        (F.sum("capacity_mw_ac") / 1000.0).alias("gw"),
        F.count_if(F.col("balancing_authority") != F.col("region_authority")).alias("foreign"),
        F.count_if(F.col("tracking") == "unknown").alias("unknown_tracking"),
        F.sort_array(F.collect_set(F.when(F.col("zone").isNull(), F.col("county_key")))).alias("unmapped"),
        F.max("operating_date").alias("newest"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("no_coordinates"),
    )
