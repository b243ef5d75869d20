"""Solar geometry and photovoltaic models as Spark column expressions.

Everything here is built from native functions (``sin``, ``atan2``, ``exp`` ...), so the physics
runs inside whole-stage code generation with no Python on the data path. Angles are degrees.

Models, each from the published literature:

* sun position: Michalsky (1988) low-precision ephemeris; refraction after Reda & Andreas (2004)
  at 1013.25 hPa and 12 C
* single-axis tracking: Marion & Dobos (2013), backtracking per Anderson & Mikofski (2020)
* top-of-atmosphere irradiance: Spencer (1971)
* plane-of-array irradiance: Hay & Davies (1980) sky diffuse plus isotropic ground reflection
* cell temperature: King, Boyson & Kratochvil (2004), open rack, glass/glass
* DC: PVWatts linear temperature coefficient; AC: PVWatts inverter curve (Dobos 2014)
* clear sky: Ineichen & Perez (2002) at sea level with Kasten & Young (1989) air mass
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model constants (the parameters a PVWatts-style fleet model is run with).
DARK_ZENITH = 89.0  # cos(zenith) is taken as 0 from here on: "dark"
CLEARNESS_MAX_ZENITH = 75.0
GROUND_COVER_RATIO = 0.33
TRACKER_LIMIT = 60.0
TRACKER_AXIS_TILT_MAX = 30.0  # a reported tilt above this is a rotation limit on a flat axis
ALBEDO = 0.25
SANDIA_A, SANDIA_B, SANDIA_DT = -3.47, -0.0594, 3.0
GAMMA_PDC = -0.0035
DC_LOSS_FACTOR = 0.86
INVERTER_NOMINAL_EFF, INVERTER_REF_EFF = 0.96, 0.9637
CLEAR_SKY_SCALE = 1.089
DEFAULT_LINKE_TURBIDITY = 3.0
PRESSURE_HPA, AIR_TEMP_C = 1013.25, 12.0


def _c(x: str | Column | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def sind(x: Column) -> Column:
    return F.sin(F.radians(x))


def cosd(x: Column) -> Column:
    return F.cos(F.radians(x))


def tand(x: Column) -> Column:
    return F.tan(F.radians(x))


def asind(x: Column) -> Column:
    return F.degrees(F.asin(F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0))))


def acosd(x: Column) -> Column:
    return F.degrees(F.acos(F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0))))


def atan2d(y: Column, x: Column) -> Column:
    return F.degrees(F.atan2(y, x))


def day_number(ts: str | Column) -> Column:
    """Days since 2000-01-01 12:00 UTC (J2000), fractional."""
    return F.unix_seconds(_c(ts)) / 86400.0 - 10957.5


def refraction(elev: Column) -> Column:
    """Atmospheric refraction (degrees) at the standard pressure and temperature; 0 below the horizon."""
    return F.when(
        elev >= -0.8334,
        (PRESSURE_HPA / 1010.0) * (283.0 / (273.0 + AIR_TEMP_C)) * 1.02 / (60.0 * tand(elev + 10.3 / (elev + 5.11))),
    ).otherwise(F.lit(0.0))


def sun_stages(ts: str | Column, lat: str, lon: str) -> list[dict[str, Column]]:
    """Refracted ``zenith`` and ``solar_azimuth`` (degrees from north, eastward), as staged columns.

    Each stage only refers to columns of earlier stages, so every intermediate angle is computed
    once per row and the generated code stays small. Helper columns start with ``_sun``.
    """
    n, la, lo = F.col("_sun_n"), F.col(lat), F.col(lon)
    m = 357.528 + 0.9856003 * n
    lam, eps = F.col("_sun_lam"), F.col("_sun_eps")
    dec, ha, elev = F.col("_sun_dec"), F.col("_sun_ha"), F.col("_sun_elev")
    return [
        {"_sun_n": day_number(ts)},
        {"_sun_lam": 280.460 + 0.9856474 * n + 1.915 * sind(m) + 0.020 * sind(2 * m), "_sun_eps": 23.439 - 4e-7 * n},
        {"_sun_ra": atan2d(cosd(eps) * sind(lam), cosd(lam)), "_sun_dec": asind(sind(eps) * sind(lam))},
        {"_sun_ha": 280.46061837 + 360.98564736629 * n + lo - F.col("_sun_ra")},
        {
            "_sun_elev": asind(sind(la) * sind(dec) + cosd(la) * cosd(dec) * cosd(ha)),
            "solar_azimuth": F.pmod(180.0 + atan2d(sind(ha), cosd(ha) * sind(la) - tand(dec) * cosd(la)), F.lit(360.0)),
        },
        {"zenith": 90.0 - elev - refraction(elev)},
    ]


def sun_angles(ts: str | Column, lat: str | Column, lon: str | Column) -> dict[str, Column]:
    """Refracted zenith and azimuth as single expressions (for one-off use on small frames)."""
    n = day_number(ts)
    la, lo = _c(lat), _c(lon)
    m = 357.528 + 0.9856003 * n
    lam = 280.460 + 0.9856474 * n + 1.915 * sind(m) + 0.020 * sind(2 * m)
    eps = 23.439 - 4e-7 * n
    ra = atan2d(cosd(eps) * sind(lam), cosd(lam))
    dec = asind(sind(eps) * sind(lam))
    ha = 280.46061837 + 360.98564736629 * n + lo - ra
    elev = asind(sind(la) * sind(dec) + cosd(la) * cosd(dec) * cosd(ha))
    az = F.pmod(180.0 + atan2d(sind(ha), cosd(ha) * sind(la) - tand(dec) * cosd(la)), F.lit(360.0))
    return {"zenith": 90.0 - elev - refraction(elev), "solar_azimuth": az}


def cos_zenith(zenith: str | Column) -> Column:
    z = _c(zenith)
    return F.when(z < DARK_ZENITH, cosd(z)).otherwise(F.lit(0.0))


def orientation_stages(
    tracking: str, tilt: str, azimuth: str, zenith: str = "zenith", solar_azimuth: str = "solar_azimuth",
    gcr: float = GROUND_COVER_RATIO, limit: float = TRACKER_LIMIT, axis_tilt_max: float = TRACKER_AXIS_TILT_MAX,
) -> list[dict[str, Column]]:
    """Panel ``surface_tilt`` and ``surface_azimuth`` by mount type, as staged columns.

    Fixed mounts use the registry angles, dual-axis trackers face the sun, single-axis and unknown
    mounts track on a north-south axis with backtracking (Marion & Dobos; Anderson & Mikofski). A
    reported tilt up to ``axis_tilt_max`` is the axis tilt; above it, the axis is flat and the tilt
    is the rotation limit. A dark hour rests flat facing south. Another mount type fails the query.
    """
    trk, tl, az, z, sa = F.col(tracking), F.col(tilt), F.col(azimuth), F.col(zenith), F.col(solar_azimuth)
    axis, lim, ideal, rot = F.col("_trk_axis"), F.col("_trk_limit"), F.col("_trk_ideal"), F.col("_trk_rot")
    k = F.abs(cosd(ideal)) / gcr
    backtracked = F.when(k < 1.0, ideal - F.signum(ideal) * acosd(k)).otherwise(ideal)
    dark = z >= DARK_ZENITH
    single = trk.isin("single_axis", "unknown")
    bad = F.raise_error(F.concat(F.lit("unsupported tracking type: "), F.coalesce(trk, F.lit("null")))).cast("double")
    return [
        {
            "_trk_axis": F.when(tl <= axis_tilt_max, tl).otherwise(F.lit(0.0)),
            "_trk_limit": F.when(tl <= axis_tilt_max, F.lit(limit)).otherwise(tl),
        },
        {"_trk_ideal": atan2d(sind(z) * sind(sa - 180.0), sind(z) * cosd(sa - 180.0) * sind(axis) + cosd(z) * cosd(axis))},
        {"_trk_rot": F.least(F.greatest(backtracked, -lim), lim)},
        {
            "surface_tilt": F.when(dark, F.lit(0.0)).when(trk == "fixed", tl).when(trk == "dual_axis", z)
            .when(single, acosd(cosd(rot) * cosd(axis))).otherwise(bad),
            "surface_azimuth": F.when(dark, F.lit(180.0)).when(trk == "fixed", az).when(trk == "dual_axis", sa)
            .when(single, F.pmod(180.0 + atan2d(sind(rot), cosd(rot) * sind(axis)), F.lit(360.0))).otherwise(bad),
        },
    ]


def incidence_stage(zenith: str = "zenith", solar_azimuth: str = "solar_azimuth", surface_tilt: str = "surface_tilt",
                    surface_azimuth: str = "surface_azimuth") -> dict[str, Column]:
    """Geometry shared by every sky: cos(zenith), cos(angle of incidence) floored at 0, cos(tilt)."""
    z, sa, st, saz = F.col(zenith), F.col(solar_azimuth), F.col(surface_tilt), F.col(surface_azimuth)
    return {
        "_cos_z": cosd(z),
        "_cos_aoi": F.greatest(cosd(z) * cosd(st) + sind(z) * sind(st) * cosd(sa - saz), F.lit(0.0)),
        "_cos_tilt": cosd(st),
    }


def extraterrestrial(ts: str | Column) -> Column:
    """Normal irradiance at the top of the atmosphere (W/m2) on the UTC day of year."""
    b = 360.0 * (F.dayofyear(_c(ts)) - 1) / 365.0
    return 1366.1 * (
        1.00011 + 0.034221 * cosd(b) + 0.00128 * sind(b) + 0.000719 * cosd(2 * b) + 0.000077 * sind(2 * b)
    )


def _floor0(x: Column) -> Column:
    return F.greatest(F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0)), F.lit(0.0))


def plane_irradiance(
    ghi: str | Column, dni: str | Column, dhi: str | Column, zenith: str | Column, e0: str | Column,
    cos_z: str = "_cos_z", cos_aoi: str = "_cos_aoi", cos_tilt: str = "_cos_tilt", albedo: float = ALBEDO,
) -> Column:
    """Plane-of-array irradiance (Hay-Davies sky diffuse). Dark, null or NaN input gives 0.

    Uses the shared geometry of ``incidence_stage``.
    """
    g, b_, d = _floor0(_c(ghi)), _floor0(_c(dni)), _floor0(_c(dhi))
    z, e, cz, ca, ct = _c(zenith), _c(e0), F.col(cos_z), F.col(cos_aoi), F.col(cos_tilt)
    ai = b_ / e
    beam = b_ * ca
    iso = F.greatest(d * (1.0 - ai) * (1.0 + ct) / 2.0, F.lit(0.0))
    circum = d * ai * ca / F.greatest(cz, F.lit(0.01745))
    ground = albedo * g * (1.0 - ct) / 2.0
    return F.when(z < DARK_ZENITH, beam + iso + circum + ground).otherwise(F.lit(0.0))


def cell_temperature(poa: str | Column, t2m_kelvin: str | Column, wind: str | Column) -> Column:
    """Cell temperature (C) from plane irradiance, 2 m air temperature (K) and 10 m wind."""
    p = _c(poa)
    air = _c(t2m_kelvin) - 273.15
    return air + p * F.exp(SANDIA_A + SANDIA_B * _c(wind)) + SANDIA_DT * p / 1000.0


def dc_power(dc_capacity: str | Column, poa: str | Column, cell: str | Column) -> Column:
    """DC megawatts, not clipped."""
    return _c(dc_capacity) * _c(poa) / 1000.0 * (1.0 + GAMMA_PDC * (_c(cell) - 25.0))


def ac_power(dc_mw: str | Column, ac_capacity: str | Column) -> Column:
    """AC megawatts after system losses and a load-dependent inverter, clipped to nameplate."""
    p = DC_LOSS_FACTOR * _c(dc_mw)
    cap = _c(ac_capacity)
    load = p / (cap / INVERTER_NOMINAL_EFF)
    eff = (INVERTER_NOMINAL_EFF / INVERTER_REF_EFF) * (0.9858 - 0.0162 * load - 0.0059 / load)
    ac = F.least(F.greatest(p * F.greatest(eff, F.lit(0.0)), F.lit(0.0)), cap)
    return F.when(p > 0, ac).otherwise(F.when(p.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0)))


def air_mass(zenith: str | Column) -> Column:
    """Kasten & Young relative air mass, with the zenith capped at the dark limit."""
    zz = F.least(_c(zenith), F.lit(DARK_ZENITH))
    return 1.0 / (cosd(zz) + 0.50572 * F.pow(96.07995 - zz, F.lit(-1.6364)))


def clear_sky(zenith: str | Column, e0: str | Column, turbidity: str | Column | float = DEFAULT_LINKE_TURBIDITY,
              scale: float = CLEAR_SKY_SCALE, air_mass_col: str | None = None) -> dict[str, Column]:
    """Scaled Ineichen-Perez clear-sky global, beam and diffuse irradiance; 0 when dark.

    With ``air_mass_col`` the air mass is read from that (staged) column instead of recomputed.
    """
    z, e, tl = _c(zenith), _c(e0), _c(turbidity)
    cz = cos_zenith(z)
    dark = z >= DARK_ZENITH
    am = F.col(air_mass_col) if air_mass_col else air_mass(z)
    ghi = 0.868 * e * cz * F.exp(-0.0387 * am * tl)
    dni = F.least(
        0.827 * e * F.exp(-0.09 * am * (tl - 1.0)),
        ghi * (1.0 - (0.1 - 0.2 * F.exp(-tl)) / 0.982) / F.greatest(cz, F.lit(1e-9)),
    )
    dhi = ghi - dni * cz
    zero = F.lit(0.0)
    return {
        "dswrf": F.when(dark, zero).otherwise(ghi * scale),
        "dni": F.when(dark, zero).otherwise(dni * scale),
        "dhi": F.when(dark, zero).otherwise(dhi * scale),
    }


def clearness(ac_mw: str | Column, clear_mw: str | Column, zenith: str | Column,
              max_zenith: float = CLEARNESS_MAX_ZENITH) -> Column:
    """ac/clear; null when the ceiling is not positive or the sun is low. Not capped at 1."""
    ac, cl, z = _c(ac_mw), _c(clear_mw), _c(zenith)
    return F.when((z < max_zenith) & (cl > 0), ac / cl)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a 6371 km sphere."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return 2 * 6371.0 * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
