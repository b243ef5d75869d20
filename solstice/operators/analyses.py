"""Diagnostic analyses of the physics and the label: bias, cloud, curtailment, vintage, clear-sky scale.

Each is a grouped aggregate over graded hours or plant-hours; medians are exact
(``percentile_approx`` is not used, so results do not depend on partitioning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solstice import config
from solstice.functions import solar
from solstice.operators import power
from solstice.operators.features import KEYS, hour_means, local_calendar
from solstice.sources.tables import bounded_broadcast

PHYSICS_MW = config.DRIFT_PHYSICS_MW
MIDDAY_HOURS = (10, 14)
CLEAR_TCDC = 5.0
# Cloud-cover buckets of the fleet mean (percent): name and upper edge (exclusive; the last inclusive).
CLOUD_BUCKETS = [("clear", 5.0), ("few", 25.0), ("scattered", 50.0), ("broken", 87.5), ("overcast", 100.0)]


def _median(c: Column) -> Column:
    return F.median(c).cast("double")


def labelled_forecasts(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Current forecasts with a non-null hourly label (any interval count)."""
    lab = labels.filter(F.col("solar_mw").isNotNull()).select("region_id", "valid_time", "solar_mw")
    return forecasts.join(lab, ["region_id", "valid_time"])


def curtailment_residual(forecasts: DataFrame, labels: DataFrame, curtailment: DataFrame,
                         physics_mw: float = PHYSICS_MW) -> DataFrame:
    """Per region and UTC year: label/physics medians with and without curtailment added back."""
    rows = labelled_forecasts(forecasts, labels).filter(F.col("fleet_ac_mw") > physics_mw)
    cur = curtailment.select("region_id", F.col("utc_time").alias("valid_time"), "curtailed_mw")
    j = rows.join(cur, ["region_id", "valid_time"], "left").withColumn("_c", F.coalesce("curtailed_mw", F.lit(0.0)))
    y, ac = F.col("solar_mw"), F.col("fleet_ac_mw")
    return j.groupBy("region_id", F.year("valid_time").alias("year")).agg(
        _median(y / ac).alias("median_ratio"),
        _median((y + F.col("_c")) / ac).alias("median_ratio_with_curtailment"),
        F.try_divide(F.sum("_c"), F.sum(y + F.col("_c"))).alias("curtailed_share"),
        F.count("*").alias("n"),
    )


def midday_rows(forecasts: DataFrame, labels: DataFrame, fleet_cloud: DataFrame, regions: DataFrame,
                bright_mw: float = config.BRIGHT_CEILING_MW, hours: tuple[int, int] = MIDDAY_HOURS) -> DataFrame:
    """Labelled bright forecasts at local midday with the fleet's forecast cloud cover (``tcdc``)."""
    rows = labelled_forecasts(forecasts, labels).filter(F.col("fleet_clear_mw") > bright_mw)
    cloud = fleet_cloud.select("region_id", "run_time", "valid_time", "tcdc").filter(F.col("tcdc").isNotNull())
    j = local_calendar(rows.join(cloud, ["region_id", "run_time", "valid_time"]), regions)
    return j.filter(F.col("local_hour").between(*hours))


def physics_bias_by_month(midday: DataFrame, clear_tcdc: float = CLEAR_TCDC) -> DataFrame:
    """Relative physics bias by local calendar month on clear midday hours."""
    rows = midday.filter(F.col("tcdc") < clear_tcdc)
    return rows.groupBy("region_id", F.month("local_date").alias("month")).agg(
        F.try_divide(F.sum("fleet_ac_mw") - F.sum("solar_mw"), F.sum("solar_mw")).alias("bias"),
        F.count("*").alias("n"),
    )


def cloud_bucket(tcdc: Column) -> Column:
    out = None
    lower = 0.0
    for i, (name, upper) in enumerate(CLOUD_BUCKETS):
        last = i == len(CLOUD_BUCKETS) - 1
        cond = (tcdc >= lower) & ((tcdc <= upper) if last else (tcdc < upper))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
        lower = upper
    return out


def cloud_error_buckets(midday: DataFrame) -> DataFrame:
    """Physics MAE and its share of the mean label per forecast cloud-cover bucket."""
    rows = midday.withColumn("bucket", cloud_bucket(F.col("tcdc"))).filter(F.col("bucket").isNotNull())
    g = rows.groupBy("region_id", "bucket").agg(
        F.avg(F.abs(F.col("fleet_ac_mw") - F.col("solar_mw"))).alias("mae"),
        F.avg("solar_mw").alias("_mean"),
        F.count("*").alias("n"),
    )
    return g.select("region_id", "bucket", "mae", F.try_divide(F.col("mae"), F.col("_mean")).alias("error_share"), "n")


def modelled_monthly_energy(estimates: DataFrame) -> DataFrame:
    """Per plant and UTC month: modelled MWh from the shortest-lead known estimate of each plant-hour.

    Each hour of the day counts with its mean over the days that have an estimate, so that a missing hour does
    not pass for an hour without output. ``hours`` says how many estimates there are."""
    # Unknown estimates are left out inside the aggregate: a filter before it would be pushed below the physics,
    # with every expression of the physics copied into it.
    hourly = estimates.groupBy("region_id", "plant_id", "valid_time").agg(
        F.min_by("ac_mw", F.when(F.col("ac_mw").isNotNull(), F.col("lead_hours"))).alias("ac_mw")
    ).filter(F.col("ac_mw").isNotNull())
    by_hour = hourly.groupBy("region_id", "plant_id", F.date_trunc("month", "valid_time").alias("month"),
                             F.hour("valid_time").alias("hour")).agg(F.avg("ac_mw").alias("mean_mw"), F.count("*").alias("hours"))
    days = F.dayofmonth(F.last_day("month"))
    return by_hour.groupBy("region_id", "plant_id", "month").agg(
        (F.sum("mean_mw") * F.first(days)).alias("modelled_mwh"), F.sum("hours").alias("hours"))


def vintage_residual(estimates: DataFrame, monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Metered over modelled monthly energy per plant-month, summarised by commissioning year."""
    modelled = modelled_monthly_energy(estimates)
    metered = monthly.select("plant_id", "month", F.col("net_generation_mwh").alias("metered_mwh"))
    vintage = bounded_broadcast(plants.select("plant_id", F.year("operating_date").alias("operating_year")))
    j = modelled.join(metered, ["plant_id", "month"]).join(vintage, "plant_id").filter(F.col("modelled_mwh") > 0)
    return j.groupBy("region_id", "operating_year").agg(
        F.countDistinct("plant_id").alias("plants"),
        F.count("*").alias("plant_months"),
        F.sum("metered_mwh").alias("metered_mwh"),
        F.sum("modelled_mwh").alias("modelled_mwh"),
        F.try_divide(F.sum("metered_mwh"), F.sum("modelled_mwh")).alias("ratio"),
        _median(F.col("metered_mwh") / F.col("modelled_mwh")).alias("median_ratio"),
    )


def month_start(ts: str) -> Column:
    """First instant of the UTC month of ``ts``."""
    return F.date_trunc("month", F.col(ts))


def monthly_energy_balance(labels: DataFrame, curtailment: DataFrame, generation: DataFrame, fleet: DataFrame) -> DataFrame:
    """Each region's monthly grid energy and curtailment beside the metered generation of its fleet's plants.

    ``labels`` are hourly means (a mean megawatt over an hour is a megawatt-hour), ``generation`` monthly values
    per plant. ``hours`` and ``capacity_share`` tell how much of the month and of the fleet each side covers;
    nothing is filled in for the rest, and a side without any value is null.
    """
    grid = labels.filter(F.col("solar_mw").isNotNull()).groupBy("region_id", month_start("valid_time").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("solar_mw").alias("grid_mwh"))
    cut = curtailment.groupBy("region_id", month_start("utc_time").alias("month")).agg(F.sum("curtailed_mw").alias("curtailed_mwh"))
    whole = fleet.groupBy("region_id").agg(F.sum("capacity_mw_ac").alias("_fleet_mw"))
    own = bounded_broadcast(fleet.select("plant_id", "region_id", "capacity_mw_ac"))
    metered = generation.join(own, "plant_id").groupBy("region_id", "month").agg(
        F.count(F.lit(1)).alias("plants"), F.sum("net_generation_mwh").alias("metered_mwh"), F.sum("capacity_mw_ac").alias("_mw"))
    both = grid.join(metered, ["region_id", "month"], "full").join(cut, ["region_id", "month"], "left")
    share = F.when(F.col("_fleet_mw") > 0, F.coalesce("_mw", F.lit(0.0)) / F.col("_fleet_mw"))
    return both.join(bounded_broadcast(whole), "region_id", "left").select(
        "region_id", "month", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"), "grid_mwh",
        F.coalesce("curtailed_mwh", F.lit(0.0)).alias("curtailed_mwh"),
        F.coalesce("plants", F.lit(0)).cast("bigint").alias("plants"), "metered_mwh", share.alias("capacity_share"))


# Hours (UTC) at which the weather model issues a run.
ISSUE_HOURS = (0, 6, 12, 18)


def comparable_days(hours: DataFrame, issue_hours: tuple[int, ...] = ISSUE_HOURS) -> DataFrame:
    """(region_id, day) of the UTC days with an hour that runs of every issue time reach, and of the days after them.

    ``hours`` has (region_id, run_time, valid_time). Only these days can count in ``lead_error_growth``; an hour's mean also
    needs the next instant, which may lie on the next day.
    """
    reached = hours.groupBy("region_id", "valid_time").agg(
        *[F.max(F.hour("run_time") == h).alias(f"_{h}") for h in issue_hours]).filter(" AND ".join(f"_{h}" for h in issue_hours))
    day = F.to_date("valid_time")
    return reached.select("region_id", F.explode(F.array(day, F.date_add(day, 1))).alias("day")).distinct()


def on_days(weather: DataFrame, plants: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``weather`` valid on the given days of their plant's region; ``days`` has a row per region and day at most."""
    rows = weather.join(bounded_broadcast(plants.select("plant_id", "region_id")), "plant_id").withColumn("day", F.to_date("valid_time"))
    return rows.join(F.broadcast(days), ["region_id", "day"], "left_semi").select(*weather.columns)


def lead_error_growth(hours: DataFrame, labels: DataFrame, regions: DataFrame, issue_hours: tuple[int, ...] = ISSUE_HOURS,
                      bucket_hours: int = config.LEAD_BUCKET_HOURS) -> DataFrame:
    """Physics error by lead at the same time of day, from hours that runs of every issue time forecast.

    ``hours`` are the fleet's ``measured_hours``. Runs of one issue time reach an hour of the day only at certain
    leads, so they cannot tell the effect of the lead from that of the sun.
    """
    lab = labels.filter(F.col("solar_mw").isNotNull()).select("region_id", "valid_time", "solar_mw")
    rows = hours.select("region_id", "run_time", "valid_time", "ac_mw").join(lab, ["region_id", "valid_time"])
    issued = rows.filter(F.hour("run_time").isin(*issue_hours)).groupBy("region_id", "valid_time").agg(
        F.countDistinct(F.hour("run_time")).alias("_issues")).filter(F.col("_issues") == len(issue_hours))
    local = local_calendar(rows.join(issued.drop("_issues"), ["region_id", "valid_time"], "left_semi"), regions)
    lead = (F.unix_seconds("valid_time") - F.unix_seconds("run_time")) / 3600
    error = F.col("ac_mw") - F.col("solar_mw")
    return local.groupBy("region_id", "local_hour", F.ceil(lead / bucket_hours).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("solar_mw").alias("mean_label_mw"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))


def registry_refresh_backtest(weather: DataFrame, stored: DataFrame, new: DataFrame, labels: DataFrame,
                              bright_mw: float = config.BRIGHT_CEILING_MW) -> DataFrame:
    """The fleet's past output modelled with the stored and with a newly built registry, month by month.

    ``weather`` is current weather without regions; the registries hold fleet plants. Only plants with weather
    count, and only hours in which every such plant of either registry has irradiance, temperature and wind at
    both ends, so that the two are compared on the same hours.
    """
    covered = weather.select("plant_id").distinct()
    registries = {"stored": stored.join(covered, "plant_id", "left_semi"), "new": new.join(covered, "plant_id", "left_semi")}
    either = registries["stored"].select("region_id", "plant_id").union(registries["new"].select("region_id", "plant_id")).distinct()
    known = F.lit(True)
    for measure in power.FORECAST_INPUTS:
        known = known & F.col(measure).isNotNull()
    sums = weather.filter(known).join(bounded_broadcast(either), "plant_id").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_known"))
    expected = either.groupBy("region_id").agg(F.count(F.lit(1)).alias("_expected"))
    full = sums.join(bounded_broadcast(expected), "region_id").filter("_known = _expected").select(*KEYS)
    for name, plants in registries.items():
        rows = weather.join(bounded_broadcast(plants.select("plant_id", "region_id")), "plant_id")
        total = power.plant_estimate(rows, plants).groupBy(*KEYS).agg(F.sum("ac_mw").alias(f"{name}_mw"), F.sum("clear_mw").alias(f"{name}_clear_mw"))
        full = full.join(total, KEYS, "left").fillna(0.0, subset=[f"{name}_mw", f"{name}_clear_mw"])
    hours = hour_means(full, ["stored_mw", "new_mw", "stored_clear_mw"])
    lab = labels.filter(F.col("solar_mw").isNotNull()).select("region_id", "valid_time", "solar_mw")
    bright = F.col("stored_clear_mw") > bright_mw
    errors = {name: F.when(bright, F.col(f"{name}_mw") - F.col("solar_mw")) for name in registries}
    return hours.join(lab, ["region_id", "valid_time"]).groupBy("region_id", month_start("valid_time").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("solar_mw").alias("metered_mwh"),
        *[F.avg(F.abs(e)).alias(f"{name}_mae") for name, e in errors.items()], *[F.avg(e).alias(f"{name}_bias") for name, e in errors.items()])


def clear_sky_scale_fit(weather: DataFrame, plants: DataFrame, max_tcdc: float = CLEAR_TCDC,
                        min_clear_ghi: float = 50.0,
                        turbidity: float = solar.DEFAULT_LINKE_TURBIDITY) -> DataFrame:
    """Median of forecast global irradiance over the unscaled clear sky on nearly cloudless hours."""
    cloudless = weather.filter((F.col("tcdc") < max_tcdc) & F.col("dswrf").isNotNull())
    pos = power.sun_position(cloudless, plants).withColumn("e0", solar.extraterrestrial("valid_time"))
    pos = pos.withColumn("_air_mass", solar.air_mass("zenith"))
    sky = solar.clear_sky("zenith", "e0", turbidity, scale=1.0, air_mass_col="_air_mass")
    # The clear-sky cut is applied inside the aggregate, not as a filter: a filter would be pushed
    # below the projection with the whole sun-position expression inlined into it.
    rows = pos.withColumn("_clear", sky["dswrf"])
    r = F.when(F.col("_clear") > min_clear_ghi, F.col("dswrf") / F.col("_clear"))
    return rows.groupBy("region_id").agg(
        F.count(r).alias("n"),
        _median(r).alias("scale"),
        F.percentile(r, 0.25).alias("p25"),
        F.percentile(r, 0.75).alias("p75"),
    )


def grid_sample(grid: DataFrame, plants: DataFrame, max_km: float = config.MAX_SAMPLE_KM,
                bucket_deg: float = 0.1) -> DataFrame:
    """Nearest grid cell of every plant, and every field of that cell for each run and lead.

    ``grid`` is long: (run_time, lead_hours, cell_id, latitude, longitude, fields...). The plant
    to cell map is computed once from the distinct cells: cells are bucketed on a ``bucket_deg``
    lattice, each plant probes its 3x3 neighbouring buckets (an equi-join, no pairs beyond the
    neighbourhood), and the nearest candidate wins. A plant farther than ``max_km`` from every cell
    fails the query. The small map is then joined to the grid on ``cell_id``.
    """
    cells = grid.select("cell_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")).distinct()
    b = F.lit(bucket_deg)
    cells_b = cells.withColumns({"bx": F.floor(F.col("c_lat") / b), "by": F.floor(F.col("c_lon") / b)})
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probes = plants.select("plant_id", "latitude", "longitude").select(
        "plant_id", "latitude", "longitude", F.inline(offsets)
    ).select(
        "plant_id", "latitude", "longitude",
        (F.floor(F.col("latitude") / b) + F.col("dx")).alias("bx"),
        (F.floor(F.col("longitude") / b) + F.col("dy")).alias("by"),
    )
    cand = probes.join(cells_b, ["bx", "by"], "left").withColumn(
        "km", solar.haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"))
    )
    nearest = cand.groupBy("plant_id").agg(F.min(F.struct("km", "cell_id")).alias("_n"))
    checked = nearest.select(
        "plant_id",
        F.when(F.col("_n.km").isNull() | (F.col("_n.km") > max_km), F.raise_error(
            F.concat(F.lit("plant farther than the sampling limit from any grid cell: "), F.col("plant_id").cast("string"))
        ).cast(grid.schema["cell_id"].dataType)).otherwise(F.col("_n.cell_id")).alias("cell_id"),
        F.col("_n.km").alias("distance_km"),
    )
    fields = [c for c in grid.columns if c not in ("cell_id", "latitude", "longitude")]
    return grid.select("cell_id", *fields).join(bounded_broadcast(checked), "cell_id").select(
        "plant_id", "cell_id", "distance_km", *fields
    )
