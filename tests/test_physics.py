"""Physical bounds of the power model over hand-built plants and days.

The reference SQL shares our equations and cannot catch a wrong one, so these bounds, taken from
published values for a clear summer day at 35 N, 118.5 W, are the independent check.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solstice.functions import solar
from solstice.operators import power

PLANT_COLS = ("plant_id bigint, region_id string, latitude double, longitude double, capacity_mw_ac double, "
              "dc_capacity_mw double, tracking string, tilt double, azimuth double, operating_date timestamp")
WEATHER_COLS = ("region_id string, run_time timestamp, valid_time timestamp, lead_hours int, plant_id bigint, "
                "dswrf double, dni double, dhi double, tcdc double, t2m double, w10m double")
RUN = dt.datetime(2024, 6, 21, 6, 0)
BUILT = dt.datetime(2020, 1, 1)


def plant(pid, tracking="single_axis", tilt=0.0, ac=100.0, built=BUILT):
    return (pid, "r1", 35.0, -118.5, ac, ac * 1.275, tracking, tilt, 180.0, built)


def day_weather(pids, t2m=300.0, dswrf=500.0, dni=700.0, dhi=90.0):
    rows = []
    for pid in pids:
        for lead in range(1, 49):
            rows.append(("r1", RUN, RUN + dt.timedelta(hours=lead), lead, pid, dswrf, dni, dhi, 10.0, t2m, 3.0))
    return rows


def estimate(spark, plants, weather, turbidity=3.0):
    return power.plant_estimate(
        spark.createDataFrame(weather, WEATHER_COLS), spark.createDataFrame(plants, PLANT_COLS), turbidity
    )


def test_sun_position_at_solar_noon(spark):
    est = estimate(spark, [plant(1)], day_weather([1]))
    row = est.filter(F.col("valid_time") == dt.datetime(2024, 6, 21, 20, 0)).first()
    assert row["zenith"] < 15
    assert 150 < row["solar_azimuth"] < 210


def test_night_is_dark_and_zero(spark):
    est = estimate(spark, [plant(1)], day_weather([1]))
    night = est.filter(F.col("valid_time") == dt.datetime(2024, 6, 22, 10, 0)).first()
    assert night["cos_zenith"] == 0.0 and night["ac_mw"] == 0.0 and night["clear_mw"] == 0.0


@pytest.mark.parametrize("limit", [45.0, 60.0])
def test_tracker_reaches_its_limit(spark, limit):
    rows = spark.createDataFrame([(float(h),) for h in range(0, 24)], "h double").select(
        (F.lit(dt.datetime(2024, 6, 21)).cast("timestamp") + F.make_dt_interval(F.lit(0), F.col("h").cast("int"))).alias("t"),
        F.lit(35.0).alias("lat"), F.lit(-118.5).alias("lon"), F.lit("single_axis").alias("trk"),
        F.lit(limit + 0.0 if limit > 30 else 0.0).alias("tilt"), F.lit(180.0).alias("az"),
    )
    df = power.staged(rows, solar.sun_stages("t", "lat", "lon"))
    df = power.staged(df, solar.orientation_stages("trk", "tilt", "az", limit=limit))
    assert df.agg(F.max("surface_tilt")).first()[0] == pytest.approx(limit, abs=1e-6)


def test_axis_tilt_at_noon(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 21, 20, 0), 35.0, -118.5, "single_axis", 20.0, 180.0)],
                               "t timestamp, lat double, lon double, trk string, tilt double, az double")
    df = power.staged(power.staged(df, solar.sun_stages("t", "lat", "lon")), solar.orientation_stages("trk", "tilt", "az"))
    assert df.first()["surface_tilt"] == pytest.approx(20.0, abs=2.0)


def test_clear_noon_irradiance(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 21, 20, 0), 35.0, -118.5)], "t timestamp, lat double, lon double")
    df = power.staged(df, solar.sun_stages("t", "lat", "lon")).withColumn("e0", solar.extraterrestrial("t"))
    sky = solar.clear_sky("zenith", "e0", 3.0)
    row = df.select(sky["dswrf"].alias("ghi"), sky["dni"].alias("dni")).first()
    assert 900 < row["ghi"] < 1100
    assert row["dni"] > 800


def test_ceiling_clips_in_mild_air_and_not_in_heat(spark):
    mild = estimate(spark, [plant(1)], day_weather([1], t2m=303.15)).agg(F.max("clear_mw")).first()[0]
    hot = estimate(spark, [plant(1)], day_weather([1], t2m=318.15)).agg(F.max("clear_mw")).first()[0]
    assert mild == pytest.approx(100.0, abs=1e-6)
    assert hot < 100.0


def test_no_plant_exceeds_nameplate_and_unbuilt_plants_make_nothing(spark):
    late = dt.datetime(2030, 1, 1)
    est = estimate(spark, [plant(1, ac=50.0), plant(2, "fixed", 22.0), plant(3, "dual_axis"), plant(4, built=late)],
                   day_weather([1, 2, 3, 4], dswrf=1200.0, dni=1100.0, dhi=150.0))
    caps = {1: 50.0, 2: 100.0, 3: 100.0, 4: 100.0}
    for r in est.groupBy("plant_id").agg(F.max("ac_mw").alias("m"), F.min("ac_mw").alias("lo")).collect():
        assert r["m"] <= caps[r["plant_id"]] + 1e-9 and r["lo"] >= 0.0
    assert est.filter("plant_id = 4").agg(F.max("ac_mw")).first()[0] == 0.0


def test_unknown_mount_type_fails(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    with pytest.raises((PySparkException, Py4JJavaError)):
        estimate(spark, [plant(1, tracking="carousel")], day_weather([1])).agg(F.sum("ac_mw")).collect()


def test_missing_weather_leaves_power_unknown_by_day_only(spark):
    rows = [(*r[:5], None, None, None, *r[8:]) for r in day_weather([1])]  # no irradiance at all
    rows += [(*r[:9], None, None) for r in day_weather([2])]  # no temperature and no wind
    rows += [(*r[:5], None, None, None, None, None, None) for r in day_weather([3])]
    est = estimate(spark, [plant(1), plant(2), plant(3, built=dt.datetime(2030, 1, 1))], rows)
    got = {(r["plant_id"], r["lead_hours"]): (r["ac_mw"], r["clear_mw"]) for r in est.filter("lead_hours IN (13, 28)").collect()}
    assert got[1, 13][0] is None and got[1, 13][1] > 50  # the clear sky brings its own irradiance
    assert got[2, 13] == (None, None)
    assert got[1, 28] == got[2, 28] == (0.0, 0.0)  # 10:00 UTC is night there
    assert got[3, 13] == got[3, 28] == (0.0, 0.0)  # not built yet


def test_a_plant_without_a_start_date_makes_nothing(spark):
    est = estimate(spark, [plant(1, built=None)], day_weather([1]))
    assert est.agg(F.max("ac_mw"), F.max("clear_mw")).first() == (0.0, 0.0)


def test_clearness_is_null_at_low_sun(spark):
    est = power.clearness_index(estimate(spark, [plant(1)], day_weather([1])))
    low = est.filter(F.col("zenith") >= 75).select("clearness").distinct().collect()
    assert all(r["clearness"] is None for r in low)
