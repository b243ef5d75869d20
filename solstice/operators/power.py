"""Fleet power estimation: weather at plants to AC megawatts and a clear-sky ceiling.

One Spark job over the weather fact table joined once to the (broadcast) plant dimension. The
stages are staged projections: sun position and panel orientation are computed once and shared by
the forecast sky and the clear sky, then each sky goes through plane irradiance, cell temperature,
DC and inverter. Nothing shuffles; all of it runs in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.functions import solar
from solstice.sources.tables import bounded_broadcast, null_nan

PLANT_GEOMETRY = [
    "plant_id", "latitude", "longitude", "capacity_mw_ac", "dc_capacity_mw",
    "tracking", "tilt", "azimuth", "operating_date",
]

# What each sky's estimate needs to know: the clear sky brings its own irradiance.
FORECAST_INPUTS = ["dswrf", "dni", "dhi", "t2m", "w10m"]
CLEAR_INPUTS = ["t2m", "w10m"]


def plant_dimension(plants: DataFrame) -> DataFrame:
    """The plant columns the physics needs, as a checked broadcast dimension."""
    return bounded_broadcast(plants.select(*PLANT_GEOMETRY))


def staged(df: DataFrame, stages: list[dict]) -> DataFrame:
    """Apply column stages in order; each stage only refers to columns of earlier ones."""
    for stage in stages:
        df = df.withColumns(stage)
    return df


def sun_position(weather: DataFrame, plants: DataFrame) -> DataFrame:
    """Adds plant geometry, refracted ``zenith``, ``solar_azimuth`` and ``cos_zenith``."""
    joined = weather.join(plant_dimension(plants), "plant_id")
    df = staged(joined, solar.sun_stages("valid_time", "latitude", "longitude"))
    df = df.drop(*[c for c in df.columns if c.startswith("_sun_")])
    return df.withColumn("cos_zenith", solar.cos_zenith("zenith"))


def panel_orientation(positioned: DataFrame) -> DataFrame:
    """Adds ``surface_tilt``, ``surface_azimuth``, the shared incidence geometry and ``e0``."""
    df = staged(positioned, solar.orientation_stages("tracking", "tilt", "azimuth"))
    df = df.drop(*[c for c in df.columns if c.startswith("_trk_")])
    return df.withColumns(solar.incidence_stage()).withColumn("e0", solar.extraterrestrial("valid_time"))


def _sky_power(df: DataFrame, ghi: str, dni: str, dhi: str, prefix: str, inputs: list[str]) -> DataFrame:
    """Plane irradiance, cell temperature, DC and AC for one sky, as ``{prefix}...`` columns.

    A dark hour and a plant not yet running (or without a start date) make 0 whatever the weather; any other
    hour in which one of ``inputs`` is null has no power.
    """
    poa = f"{prefix}poa"
    cell = f"{prefix}cell_c"
    dc = f"{prefix}dc_mw"
    df = df.withColumn(poa, solar.plane_irradiance(ghi, dni, dhi, "zenith", "e0"))
    df = df.withColumn(cell, solar.cell_temperature(poa, "t2m", "w10m"))
    known = F.lit(True)
    for measure in inputs:
        known = known & F.col(measure).isNotNull()
    df = df.withColumn(dc, F.when(F.col("_idle"), F.lit(0.0)).when(known, solar.dc_power("dc_capacity_mw", poa, cell)))
    return df.withColumn(f"{prefix}ac_mw", solar.ac_power(dc, "capacity_mw_ac"))


def plane_irradiance(oriented: DataFrame) -> DataFrame:
    return oriented.withColumn("poa", solar.plane_irradiance("dswrf", "dni", "dhi", "zenith", "e0"))


def local_turbidity(frame: DataFrame, lookup: DataFrame, default: float = solar.DEFAULT_LINKE_TURBIDITY) -> DataFrame:
    """Adds ``turbidity``, the haze of the air at the plant in the month of ``valid_time`` (UTC).

    ``lookup`` has plant_id, month (1 to 12) and linke_turbidity; ``default`` stands in where it has no value.
    """
    known = lookup.groupBy(F.col("plant_id"), F.col("month").alias("_month")).agg(F.max(null_nan("linke_turbidity")).alias("_tl"))
    return frame.withColumn("_month", F.month("valid_time")).join(bounded_broadcast(known), ["plant_id", "_month"], "left").withColumn(
        "turbidity", F.coalesce("_tl", F.lit(default))).drop("_month", "_tl")


def clear_sky_irradiance(positioned: DataFrame, turbidity: float | str = solar.DEFAULT_LINKE_TURBIDITY,
                         scale: float = solar.CLEAR_SKY_SCALE) -> DataFrame:
    """Adds ``clear_dswrf``, ``clear_dni``, ``clear_dhi``: the scaled clear sky at each plant-hour.

    ``positioned`` has the sun's ``zenith`` and ``e0``; ``turbidity`` is a number or the name of a column.
    """
    df = positioned.withColumn("_air_mass", solar.air_mass("zenith"))
    sky = solar.clear_sky("zenith", "e0", turbidity, scale, air_mass_col="_air_mass")
    return df.withColumns({f"clear_{k}": v for k, v in sky.items()}).drop("_air_mass")


def clear_sky_hours(hours: DataFrame, plants: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clear-sky irradiance of each (plant_id, valid_time) in ``hours``, once however often it occurs there."""
    df = sun_position(hours.select("plant_id", "valid_time").distinct(), plants).withColumn("e0", solar.extraterrestrial("valid_time"))
    sky = clear_sky_irradiance(local_turbidity(df, lookup), "turbidity")
    return sky.select("plant_id", "valid_time", "turbidity", *[F.col(f"clear_{c}").alias(c) for c in ("dswrf", "dni", "dhi")])


def plant_estimate(weather: DataFrame, plants: DataFrame, turbidity: float | DataFrame = solar.DEFAULT_LINKE_TURBIDITY,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """AC megawatts under the forecast sky (``ac_mw``) and under a clear sky (``clear_mw``).

    ``weather`` is current weather with ``region_id, run_time, valid_time, lead_hours, plant_id``
    and the six measures. Output: one row per input row with the geometry that later stages need. Both
    estimates are 0 in the dark and before a plant's start. Otherwise ``ac_mw`` is null where irradiance, air
    temperature or wind is, and ``clear_mw`` where temperature or wind is; cloud cover is not used.
    ``turbidity`` is one number for everywhere, or a lookup by plant and month (see ``local_turbidity``).
    """
    df = panel_orientation(sun_position(weather, plants))
    if isinstance(turbidity, DataFrame):
        df, turbidity = local_turbidity(df, turbidity), "turbidity"
    df = clear_sky_irradiance(df, turbidity)
    running = F.coalesce(F.col("valid_time") >= F.col("operating_date"), F.lit(False))
    df = df.withColumn("_idle", (F.col("zenith") >= solar.DARK_ZENITH) | ~running)
    df = _sky_power(df, "dswrf", "dni", "dhi", "", FORECAST_INPUTS)
    df = _sky_power(df, "clear_dswrf", "clear_dni", "clear_dhi", "clear_", CLEAR_INPUTS)
    cols = [
        "region_id", "run_time", "valid_time", "lead_hours", "plant_id", "zenith", "solar_azimuth", "cos_zenith",
        "surface_tilt", "surface_azimuth", "poa", "cell_c", "dc_mw", "ac_mw",
        F.col("clear_ac_mw").alias("clear_mw"), *keep,
    ]
    return df.select(*cols)


def clearness_index(estimated: DataFrame) -> DataFrame:
    """Adds ``clearness`` = ac_mw / clear_mw, null at low sun or a non-positive ceiling."""
    return estimated.withColumn("clearness", solar.clearness("ac_mw", "clear_mw", "zenith"))
