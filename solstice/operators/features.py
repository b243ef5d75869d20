"""Time-series features: zone roll-ups, hour means, local calendar and labels.

Weather is an instant and the label is an hour mean, so forecasts are aligned by averaging each
hour with the next (``hour_means``). Zone sums are linear, so the training table sums to zones
before aligning: one aggregation over plant rows instead of a window over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solstice import config
from solstice.functions import solar
from solstice.functions import timecols as tc
from solstice.operators import power
from solstice.sources.tables import bounded_broadcast

KEYS = ["region_id", "run_time", "valid_time"]


def fleet_dimension(fleet: DataFrame) -> DataFrame:
    return bounded_broadcast(fleet.select("plant_id", "region_id", "zone", "capacity_mw_ac"))


def fleet_weather(weather: DataFrame, fleet: DataFrame) -> DataFrame:
    """Current weather restricted to fleet plants, with each plant's zone and AC capacity."""
    return weather.join(fleet_dimension(fleet), ["plant_id", "region_id"])


def expected_plants(fleet: DataFrame) -> DataFrame:
    """(region_id, zone, plants_expected) of every zone and of the whole fleet: what a full sum holds."""
    zones = fleet.groupBy("region_id", "zone").agg(F.count(F.lit(1)).alias("plants_expected"))
    whole = zones.groupBy("region_id").agg(F.sum("plants_expected").alias("plants_expected"))
    return zones.unionByName(whole.withColumn("zone", F.lit(config.FLEET)))


def runs_missing_plants(presence: DataFrame, fleet: DataFrame) -> DataFrame:
    """Runs in which some fleet plant has no row at all: (region_id, run_time, present, expected).

    ``presence`` holds (region_id, run_time, plant_id) rows, repeats allowed: the landed weather's
    keys are enough, since choosing the current landing never removes a key. The check is per run:
    a plant present in other runs does not cover a run it is absent from.
    """
    present = (
        presence.select("region_id", "run_time", "plant_id").distinct()
        .join(fleet_dimension(fleet).select("plant_id", "region_id"), ["plant_id", "region_id"])
        .groupBy("region_id", "run_time").agg(F.count("*").alias("present"))
    )
    expected = fleet.groupBy("region_id").agg(F.count("*").alias("expected"))
    return present.join(bounded_broadcast(expected), "region_id").filter(F.col("present") < F.col("expected"))


def complete_runs(rows: DataFrame, fleet: DataFrame, presence: DataFrame) -> DataFrame:
    """``rows`` (with region_id and run_time) of the runs in which every fleet plant has at least one row.

    Meant for rows already summed over plants: there are far fewer of them than plant rows.
    """
    bad = runs_missing_plants(presence, fleet).select("region_id", "run_time")
    return rows.join(bad, ["region_id", "run_time"], "left_anti")


def _weighted(value: str, weight: Column) -> tuple[Column, Column]:
    v = F.col(value)
    return F.sum(v * weight), F.sum(F.when(v.isNotNull(), weight))


def zone_weather(weather: DataFrame, fleet: DataFrame, presence: DataFrame | None = None) -> DataFrame:
    """Capacity-weighted weather means per zone and for the fleet, per region, run and hour.

    Means are renormalised over plants with a value that hour; plants not yet operating still
    weigh. Runs missing a fleet plant are left out (see ``runs_missing_plants``).
    """
    rows = fleet_weather(weather, fleet)
    cap = F.col("capacity_mw_ac")
    aggs = []
    for m in config.ZONE_MEASURES:
        num, den = _weighted(m, cap)
        aggs += [num.alias(f"{m}_num"), den.alias(f"{m}_den")]
    by_zone = complete_runs(rows.groupBy(*KEYS, "zone").agg(*aggs), fleet, weather if presence is None else presence)
    fleet_rows = by_zone.groupBy(*KEYS).agg(
        *[F.sum(f"{m}_{p}").alias(f"{m}_{p}") for m in config.ZONE_MEASURES for p in ("num", "den")]
    ).withColumn("zone", F.lit(config.FLEET))
    both = by_zone.unionByName(fleet_rows)
    return both.select(
        *KEYS, tc.hours_between("run_time", "valid_time").alias("lead_hours"), "zone",
        *[F.try_divide(F.col(f"{m}_num"), F.col(f"{m}_den")).alias(m) for m in config.ZONE_MEASURES],
    )


def zone_pivot(zone_long: DataFrame, zones: list[str] = config.ZONES) -> DataFrame:
    """Long zone rows to one wide row per (region, run, hour) with ``{zone}_{variable}`` columns."""
    names = [*zones, config.FLEET]
    wide = zone_long.groupBy(*KEYS, "lead_hours").pivot("zone", names).agg(
        *[F.first(m).alias(m) for m in config.ZONE_MEASURES]
    )
    return wide.select(*KEYS, "lead_hours", *[F.col(f"{z}_{m}") for z in names for m in config.ZONE_MEASURES])


# A plant's estimate at one instant, as computed from weather or kept in the estimate store.
ESTIMATE_COLS = ["region_id", "run_time", "valid_time", "lead_hours", "plant_id", "zenith", "ac_mw", "clear_mw"]


def fleet_estimates(weather: DataFrame, fleet: DataFrame, plants: DataFrame) -> DataFrame:
    """The estimates of fleet plants (``ESTIMATE_COLS``), one row per row of current weather."""
    own = weather.join(bounded_broadcast(fleet.select("plant_id", "region_id")), ["plant_id", "region_id"])
    return power.plant_estimate(own, plants).select(*ESTIMATE_COLS)


def zone_power(estimates: DataFrame, fleet: DataFrame) -> DataFrame:
    """Physical and clear-sky megawatts per zone and fleet, with capacity-weighted cos(zenith).

    ``plants`` counts the plants with an estimate. Where that is fewer than ``plants_expected`` the
    megawatts are null, since a partial sum would pass for a dip in output; the ceiling has a count of its own.
    """
    rows = estimates.join(fleet_dimension(fleet), ["plant_id", "region_id"])
    sums = ["ac_mw", "clear_mw", "cz_num", "cz_den", "plants", "clear_plants"]
    by_zone = rows.groupBy(*KEYS, "zone").agg(
        F.sum("ac_mw").alias("ac_mw"), F.sum("clear_mw").alias("clear_mw"),
        F.sum(solar.cos_zenith("zenith") * F.col("capacity_mw_ac")).alias("cz_num"), F.sum("capacity_mw_ac").alias("cz_den"),
        F.count("ac_mw").alias("plants"), F.count("clear_mw").alias("clear_plants"),
    )
    # Each zone's sums count for the zone and for the fleet. A union of the two would run the physics once for each.
    counted = by_zone.withColumn("zone", F.explode(F.array("zone", F.lit(config.FLEET))))
    both = counted.groupBy(*KEYS, "zone").agg(*[F.sum(c).alias(c) for c in sums]).join(
        bounded_broadcast(expected_plants(fleet)), ["region_id", "zone"])
    return both.select(
        *KEYS, tc.hours_between("run_time", "valid_time").alias("lead_hours"), "zone",
        F.when(F.col("plants") == F.col("plants_expected"), F.col("ac_mw")).alias("ac_mw"),
        F.when(F.col("clear_plants") == F.col("plants_expected"), F.col("clear_mw")).alias("clear_mw"),
        F.try_divide(F.col("cz_num"), F.col("cz_den")).alias("cos_zenith"), "plants", "plants_expected",
    )


def measured_hours(weather: DataFrame, members: DataFrame, plants: DataFrame, by: list[str] = ()) -> DataFrame:
    """Summed hour-mean estimates (``ac_mw``, ``clear_mw``) where every member's weather is known in full.

    ``members`` are the plants to add up (plant_id, region_id and the columns ``by`` to add them up to). An hour
    of a run counts only if each of them has irradiance, air temperature and wind at its start and at its end,
    whether or not the sun is up: what is compared with a meter must not depend on which plants happened to
    report. ``weather`` is current weather.
    """
    groups = ["region_id", *by]
    own = bounded_broadcast(members.select("plant_id", *groups))
    expected = members.groupBy(*groups).agg(F.count(F.lit(1)).alias("_expected"))
    known = F.lit(True)
    for measure in power.FORECAST_INPUTS:
        known = known & F.col(measure).isNotNull()
    est = power.plant_estimate(weather.join(own.select("plant_id", "region_id"), ["plant_id", "region_id"], "left_semi"), plants,
                               keep=tuple(power.FORECAST_INPUTS))
    sums = est.join(own, ["plant_id", "region_id"]).groupBy(*KEYS, *by).agg(
        F.sum("ac_mw").alias("ac_mw"), F.sum("clear_mw").alias("clear_mw"), F.count_if(known).alias("_known"))
    full = sums.join(bounded_broadcast(expected), groups).filter(F.col("_known") == F.col("_expected"))
    return hour_means(full.drop("_known", "_expected"), ["ac_mw", "clear_mw"], within=groups)


def _zone_sums(names: list[str]) -> tuple[list[Column], list[Column]]:
    """Conditional sums over plant rows into ``{zone}_{var}`` columns: those of the weather and those of power."""
    cap = F.col("capacity_mw_ac")
    weather, watts = [], []
    for z in names:
        inz = F.lit(True) if z == config.FLEET else (F.col("zone") == z)
        for m in config.ZONE_MEASURES:
            v = F.when(inz, F.col(m))
            weather += [F.sum(v * cap).alias(f"_{z}_{m}_n"), F.sum(F.when(v.isNotNull(), cap)).alias(f"_{z}_{m}_d")]
        for p in ("ac_mw", "clear_mw"):
            v = F.when(inz, F.col(p))
            watts += [F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{z}_{p}"), F.count(v).alias(f"_{z}_{p}_plants")]
    watts += [F.sum(solar.cos_zenith("zenith") * cap).alias("_cz_n"), F.sum(cap).alias("_cz_d")]
    return weather, watts


def zone_features_wide(weather: DataFrame, fleet: DataFrame, plants: DataFrame, zones: list[str] = config.ZONES,
                       presence: DataFrame | None = None, estimates: DataFrame | None = None, whole_runs: bool = True) -> DataFrame:
    """Zone weather and zone power as one wide row per (region, run, hour).

    Plant rows go through the physics and are summed straight into ``{zone}_{var}`` columns with
    conditional sums. They are first brought together by region and run, which serves the sums and the hour means after
    them: a plant row is far smaller than a partial sum of every column. With
    ``estimates`` (kept ones, ``ESTIMATE_COLS``) no physics runs: they are summed on their own and meet the
    weather's sums as region-run-hour rows. Weather means of an empty zone are null, its power 0. Power is
    null where a plant's estimate is missing. With ``whole_runs``, runs in which a fleet plant has no row at all
    are left out.
    """
    names = [*zones, config.FLEET]
    of_weather, of_power = _zone_sums(names)
    if estimates is None:
        own = weather.join(fleet_dimension(fleet).select("plant_id", "region_id"), ["plant_id", "region_id"]).repartition("region_id", "run_time")
        rows = power.plant_estimate(own, plants, keep=tuple(config.ZONE_MEASURES)).join(fleet_dimension(fleet), ["plant_id", "region_id"])
        sums = rows.groupBy(*KEYS).agg(*of_weather, *of_power)
    else:
        watts = estimates.join(fleet_dimension(fleet), ["plant_id", "region_id"]).groupBy(*KEYS).agg(*of_power)
        sums = fleet_weather(weather, fleet).groupBy(*KEYS).agg(*of_weather).join(watts, KEYS)
    expected = expected_plants(fleet).groupBy("region_id").agg(
        *[F.coalesce(F.max(F.when(F.col("zone") == z, F.col("plants_expected"))), F.lit(0)).alias(f"_{z}_expected") for z in names])
    if whole_runs:
        sums = complete_runs(sums, fleet, weather if presence is None else presence)
    wide = sums.join(bounded_broadcast(expected), "region_id")
    return wide.select(
        *KEYS, tc.hours_between("run_time", "valid_time").alias("lead_hours"),
        *[F.try_divide(F.col(f"_{z}_{m}_n"), F.col(f"_{z}_{m}_d")).alias(f"{z}_{m}") for z in names for m in config.ZONE_MEASURES],
        *[F.when(F.col(f"_{z}_{p}_plants") == F.col(f"_{z}_expected"), F.col(f"{z}_{p}")).alias(f"{z}_{p}")
          for z in names for p in ("ac_mw", "clear_mw")],
        F.try_divide(F.col("_cz_n"), F.col("_cz_d")).alias("fleet_cos_zenith"),
    )


def hour_means(frame: DataFrame, values: list[str], within: list[str] = ("region_id",),
               time_col: str = "valid_time", counts: list[str] = ()) -> DataFrame:
    """Each value becomes the mean of itself and the next row of the same run (and ``within``), each of
    ``counts`` the lesser of the two.

    A row survives only if that next row is exactly one hour later: 48 leads give 47 rows, and a
    missing lead also removes the hour before it. A null on either side gives null.
    """
    w = Window.partitionBy("run_time", *within).orderBy(time_col)
    nxt = F.lead(time_col).over(w)
    df = frame.withColumn("_next_t", nxt)
    for v in values:
        df = df.withColumn(v, (F.col(v) + F.lead(v).over(w)) / 2.0)
    for c in counts:
        df = df.withColumn(c, F.least(F.col(c), F.lead(c).over(w)))
    return df.filter(
        F.col("_next_t").isNotNull()
        & (F.unix_seconds(F.col("_next_t")) - F.unix_seconds(F.col(time_col)) == 3600)
    ).drop("_next_t")


def local_calendar(frame: DataFrame, regions: DataFrame, time_col: str = "valid_time") -> DataFrame:
    """Adds ``local_date``, ``local_hour`` and ``day_of_year`` in each region's zone."""
    tz = bounded_broadcast(regions.select("region_id", "timezone"))
    lt = tc.local_time(time_col, "timezone")
    return frame.join(tz, "region_id").withColumns({
        "local_date": F.to_date(lt), "local_hour": F.hour(lt), "day_of_year": F.dayofyear(lt),
    }).drop("timezone")


def actuals_hourly(readings: DataFrame) -> DataFrame:
    """Hourly mean and interval count of current readings, with empty hours inside the span.

    ``readings`` are current readings (``region_id, utc_time, solar_mw``). The hour spine runs from
    each region's first to last reading hour; hours without readings have count 0 and null mean.
    """
    hourly = hourly_means(readings)
    span = hourly.groupBy("region_id").agg(F.min("valid_time").alias("lo"), F.max("valid_time").alias("hi"))
    # Day by day, then the 24 hours of each day: no generated array holds a region's whole span.
    days = span.select("region_id", "lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("_day"))
    hours = days.select("region_id", "lo", "hi", "_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")).select(
        "region_id", "lo", "hi",
        F.timestamp_seconds(F.unix_seconds(F.to_timestamp("_day")) + F.col("_h") * 3600).alias("valid_time"),
    )
    spine = hours.filter(F.col("valid_time").between(F.col("lo"), F.col("hi"))).select("region_id", "valid_time")
    return spine.join(hourly, ["region_id", "valid_time"], "left").select(
        "region_id", "valid_time", "solar_mw", F.coalesce("n_intervals", F.lit(0)).alias("n_intervals")
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Hourly mean and count of current readings, for hours with at least one reading."""
    return readings.groupBy("region_id", tc.hour_start("utc_time").alias("valid_time")).agg(
        F.avg("solar_mw").alias("solar_mw"), F.count("*").cast("int").alias("n_intervals")
    )


def label_join(frame: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the hourly label on (region_id, valid_time); unlabelled rows survive."""
    return frame.join(labels.select("region_id", "valid_time", "solar_mw", "n_intervals"),
                      ["region_id", "valid_time"], "left")
