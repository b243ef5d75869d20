"""Operators on small hand-built frames with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from solstice.operators import analyses, baselines, features
from solstice.sources import ingest
from solstice.sources.stores import TableCheckError, changed_partitions, upsert, write_checked, write_run_partitions

T0 = dt.datetime(2025, 6, 1, 6, 0)


def test_hour_means_drop_the_last_lead_and_the_hour_before_a_hole(spark):
    rows = [(T0, T0 + dt.timedelta(hours=k), k, 1, float(k)) for k in range(1, 49) if k != 10]
    df = spark.createDataFrame(rows, "run_time timestamp, valid_time timestamp, lead_hours int, plant_id bigint, v double")
    out = features.hour_means(df, ["v"], within=["plant_id"])
    leads = sorted(r["lead_hours"] for r in out.collect())
    assert len(leads) == 48 - 1 - 1 - 1  # 47 rows; the hole and the hour before it are gone
    assert 9 not in leads and 10 not in leads and 48 not in leads
    assert out.filter("lead_hours = 3").first()["v"] == 3.5


def test_hour_means_null_on_either_side_gives_null(spark):
    rows = [(T0, T0 + dt.timedelta(hours=1), 1, 1, 1.0), (T0, T0 + dt.timedelta(hours=2), 2, 1, None),
            (T0, T0 + dt.timedelta(hours=3), 3, 1, 3.0)]
    df = spark.createDataFrame(rows, "run_time timestamp, valid_time timestamp, lead_hours int, plant_id bigint, v double")
    out = {r["lead_hours"]: r["v"] for r in features.hour_means(df, ["v"], within=["plant_id"]).collect()}
    assert out == {1: None, 2: None}


def test_reference_day_is_strictly_before_the_run(spark):
    runs = spark.createDataFrame([("r", dt.datetime(2025, 6, 3, 6)), ("r", dt.datetime(2025, 6, 4, 6)),
                                  ("r", dt.datetime(2025, 6, 1, 6))], "region_id string, run_time timestamp")
    daily = spark.createDataFrame(
        [("r", dt.date(2025, 6, 1), 0.5, 8, dt.datetime(2025, 6, 2, 3)),
         ("r", dt.date(2025, 6, 2), 0.7, 8, dt.datetime(2025, 6, 3, 6))],  # ends exactly at a run time
        "region_id string, local_date date, ratio double, hours bigint, last_hour timestamp")
    got = {r["run_time"]: (r["ref_date"], r["ratio"]) for r in baselines.reference_day(runs, daily).collect()}
    assert got[dt.datetime(2025, 6, 1, 6)] == (None, None)
    assert got[dt.datetime(2025, 6, 3, 6)] == (dt.date(2025, 6, 1), 0.5)
    assert got[dt.datetime(2025, 6, 4, 6)] == (dt.date(2025, 6, 2), 0.7)


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    schema = "region_id string, utc_time timestamp, solar_mw double, published_at timestamp"
    a = [("r", T0, 1.0, dt.datetime(2025, 6, 2)), ("r", T0 + dt.timedelta(minutes=5), 2.0, dt.datetime(2025, 6, 2))]
    b = [("r", T0, 9.0, dt.datetime(2025, 6, 3))]  # a later revision of the first slot
    keys, vals = ["region_id", "utc_time"], ["solar_mw"]
    one = upsert(spark.createDataFrame(a, schema), f"{scratch}/x", keys, "published_at", vals)
    assert one.gained == 2 and one.written
    two = upsert(spark.createDataFrame(b, schema), f"{scratch}/x", keys, "published_at", vals)
    assert two.gained == 0 and two.written
    again = upsert(spark.createDataFrame(b, schema), f"{scratch}/x", keys, "published_at", vals)
    assert not again.written
    other = upsert(spark.createDataFrame(b, schema), f"{scratch}/y", keys, "published_at", vals)
    upsert(spark.createDataFrame(a, schema), f"{scratch}/y", keys, "published_at", vals)
    first = sorted(r["solar_mw"] for r in spark.read.parquet(f"{scratch}/x").collect())
    second = sorted(r["solar_mw"] for r in spark.read.parquet(f"{scratch}/y").collect())
    assert first == second == [2.0, 9.0] and other.gained == 1


def test_checked_write_refuses_nulls_and_missing_columns_and_keeps_the_old_table(spark, scratch):
    schema = [("id", "bigint"), ("name", "string")]
    path = f"{scratch}/t"
    write_checked(spark.createDataFrame([(1, "a", 7)], "id bigint, name string, extra int"), path, schema)
    with pytest.raises(TableCheckError):
        write_checked(spark.createDataFrame([(2, None)], "id bigint, name string"), path, schema)
    with pytest.raises(TableCheckError):
        write_checked(spark.createDataFrame([(2,)], "id bigint"), path, schema)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]
    assert spark.read.parquet(path).columns == ["id", "name"]


def test_run_partitions_are_replaced_and_replays_write_nothing(spark, scratch):
    schema = "region_id string, run_key string, v double"
    root = f"{scratch}/runs"
    write_run_partitions(spark.createDataFrame([("r", "a", 1.0), ("r", "b", 2.0)], schema), root, changed_only=True)
    n = write_run_partitions(spark.createDataFrame([("r", "b", 3.0)], schema), root, changed_only=True)
    assert n == 1
    assert sorted((r["run_key"], r["v"]) for r in spark.read.parquet(root).collect()) == [("a", 1.0), ("b", 3.0)]
    replay = spark.createDataFrame([("r", "b", 3.0)], schema)
    assert changed_partitions(replay, root, ["region_id", "run_key"]).count() == 0
    assert write_run_partitions(replay, root, changed_only=True) == 0


def test_curtailment_text_amounts(spark):
    rows = [("r", T0, "Solar", "Local", "reason a", " 10.5 ", "1", "old"),
            ("r", T0 + dt.timedelta(minutes=30), "Solar", "System", "reason b", "n/a", "1", "new"),
            ("r", T0, "Solar", "System", "reason c", "   ", "1", "new"),
            ("r", T0, "Wind", "System", "reason d", "100", "1", "new"),
            ("r", T0 + dt.timedelta(hours=1), "Solar", "Local", "reason e", "4", "1", "old"),
            ("r", T0 + dt.timedelta(hours=1), "Solar", "Local", "reason e", "4", "1", "old")]
    df = spark.createDataFrame(rows, "region_id string, interval_start timestamp, fuel_type string, curtailment_type string, "
                                     "curtailment_reason string, curtailment_mwh string, curtailment_mw string, report_layout string")
    got = {r["utc_time"]: r["curtailed_mw"] for r in ingest.curtailment_hourly(df).collect()}
    assert got == {T0: 10.5, T0 + dt.timedelta(hours=1): 8.0}


def test_monthly_generation_melts_sums_and_skips_unreported(spark):
    months = ingest.MONTHS
    row1 = (1, "PV", "sun", 2024, *(["."] * 11 + ["-5"]))
    row2 = (1, "PV", "SUN ", 2024, *(["10"] + ["."] * 11))
    row3 = (1, "PV", "SUN", 2024, *(["2.5"] + [" "] * 11))
    gas = (2, "CT", "NG", 2024, *(["99"] * 12))
    schema = "plant_id bigint, prime_mover string, fuel_code string, report_year int, " + ", ".join(
        f"netgen_{m} string" for m in months)
    df = spark.createDataFrame([row1, row2, row3, gas], schema)
    got = {r["month"]: r["net_generation_mwh"] for r in ingest.monthly_generation(df).collect()}
    assert got == {dt.datetime(2024, 1, 1): 12.5, dt.datetime(2024, 12, 1): -5.0}


def test_local_calendar_follows_daylight_saving(spark):
    regions = spark.createDataFrame([("r", "America/Los_Angeles")], "region_id string, timezone string")
    fall_back = [dt.datetime(2025, 11, 2, 8), dt.datetime(2025, 11, 2, 9), dt.datetime(2025, 11, 2, 10)]
    df = spark.createDataFrame([("r", t) for t in fall_back], "region_id string, valid_time timestamp")
    got = [r["local_hour"] for r in features.local_calendar(df, regions).orderBy("valid_time").collect()]
    assert got == [1, 1, 2]


def test_weather_finalize_drops_leads_lacking_a_field(spark):
    rows = [(T0, 1, 1, 100.0, 50.0, 20.0, 5.0, 290.0, 3.0, 4.0), (T0, 1, 2, 100.0, 50.0, 20.0, 5.0, 290.0, 3.0, 4.0),
            (T0, 2, 1, 100.0, None, 20.0, 5.0, 290.0, 3.0, 4.0), (T0, 2, 2, 100.0, float("nan"), 20.0, 5.0, 290.0, 3.0, 4.0),
            (T0, 3, 1, 100.0, None, 20.0, 5.0, 290.0, 3.0, 4.0), (T0, 3, 2, 100.0, 50.0, 20.0, 5.0, 290.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "run_time timestamp, lead_hours int, plant_id bigint, sdswrf double, vbdsf double, "
                                     "vddsf double, tcc double, t2m double, u10 double, v10 double")
    out = ingest.weather_finalize(df).orderBy("lead_hours", "plant_id").collect()
    assert [(r["lead_hours"], r["plant_id"], r["dni"]) for r in out] == [(1, 1, 50.0), (1, 2, 50.0), (3, 1, None), (3, 2, 50.0)]
    assert out[0]["w10m"] == 5.0 and out[0]["valid_time"] == T0 + dt.timedelta(hours=1)


def test_actuals_normalize_keeps_utc_instants_and_negatives(spark):
    rows = [("r", "2025-11-02T01:30:00-07:00", "12.5", "3"), ("r", "2025-11-02T01:30:00-08:00", "-4.25", "3"),
            ("r", "not a time", "1", "1"), ("r", "2025-06-01T12:00:00+00:00", " n/a ", "2")]
    df = spark.createDataFrame(rows, "region_id string, `Interval Start` string, Solar string, Wind string")
    got = sorted((r["utc_time"], r["solar_mw"]) for r in ingest.actuals_normalize(df).collect())
    assert got == [(dt.datetime(2025, 6, 1, 12, 0), None), (dt.datetime(2025, 11, 2, 8, 30), 12.5),
                   (dt.datetime(2025, 11, 2, 9, 30), -4.25)]


def test_due_run_switches_at_eight_utc(spark):
    df = spark.range(1)
    before = df.select(ingest.due_run("2025-12-31 07:59:00").alias("d")).first()["d"]
    after = df.select(ingest.due_run("2025-12-31 08:00:00").alias("d")).first()["d"]
    assert before == dt.datetime(2025, 12, 30, 6) and after == dt.datetime(2025, 12, 31, 6)


def test_pending_runs_skip_stored_and_logged_missing(spark):
    regions = spark.createDataFrame([("r",)], "region_id string")
    plants = spark.createDataFrame([(1, "r")], "plant_id bigint, region_id string")
    weather = spark.createDataFrame([(dt.datetime(2025, 6, 2, 6), 1)], "run_time timestamp, plant_id bigint")
    log = spark.createDataFrame([("r", dt.datetime(2025, 6, 3, 6), "missing"), ("r", dt.datetime(2025, 6, 4, 6), "failed")],
                                "region_id string, run_time timestamp, status string")
    got = ingest.pending_runs(regions, weather, plants, log, "2025-06-01", "2025-06-04", (6, 18))
    assert sorted(r["run_time"] for r in got.collect()) == [
        dt.datetime(2025, 6, 1, 6), dt.datetime(2025, 6, 1, 18), dt.datetime(2025, 6, 2, 18),
        dt.datetime(2025, 6, 3, 18), dt.datetime(2025, 6, 4, 6), dt.datetime(2025, 6, 4, 18)]


def test_run_manifest_statuses(spark):
    plants = spark.createDataFrame([(1, "r")], "plant_id bigint, region_id string")
    r_ok, r_part, r_none, r_fail = (dt.datetime(2025, 6, d, 6) for d in (1, 2, 3, 4))
    rows = [(r_ok, r_ok + dt.timedelta(hours=k), k, 1, dt.datetime(2025, 6, 5)) for k in range(1, 49)]
    rows += [(r_part, r_part + dt.timedelta(hours=k), k, 1, dt.datetime(2025, 6, 5)) for k in range(1, 11)]
    rows += [rows[-1]]  # landed twice identically: still one row
    measures = ", ".join(f"{m} double" for m in ("dswrf", "dni", "dhi", "tcdc", "t2m", "w10m"))
    weather = spark.createDataFrame([(*r, *(None,) * 6) for r in rows],
                                    f"run_time timestamp, valid_time timestamp, lead_hours int, plant_id bigint, landed_at timestamp, {measures}")
    log = spark.createDataFrame(
        [("r", r, s, dt.datetime(2025, 6, 5, h)) for r, s, h in
         [(r_ok, "ok", 1), (r_part, "partial", 1), (r_none, "missing", 1), (r_fail, "ok", 1), (r_fail, "failed", 2)]],
        "region_id string, run_time timestamp, status string, logged_at timestamp")
    got = {r["run_time"]: (r["status"], r["fhours"], r["rows"]) for r in ingest.run_manifest(weather, plants, log).collect()}
    assert got == {r_ok: ("ok", 48, 48), r_part: ("partial", 10, 10), r_none: ("missing", 0, 0), r_fail: ("failed", 0, 0)}


def test_uncovered_plants_use_each_regions_newest_run(spark):
    plants = spark.createDataFrame([(1, "a", "p1"), (2, "a", "p2"), (3, "b", "p3")],
                                   "plant_id bigint, region_id string, plant_name string")
    weather = spark.createDataFrame([(dt.datetime(2025, 6, 1, 6), 1), (dt.datetime(2025, 6, 1, 6), 2),
                                     (dt.datetime(2025, 6, 2, 6), 1)], "run_time timestamp, plant_id bigint")
    got = sorted(r["plant_id"] for r in ingest.uncovered_plants(plants, weather).collect())
    assert got == [2, 3]  # plant 2 missed region a's newest run; region b has no weather at all


def test_pending_days_keep_the_newest_and_short_days(spark):
    regions = spark.createDataFrame([("r", "UTC")], "region_id string, timezone string")
    full = [dt.datetime(2025, 6, 1) + dt.timedelta(minutes=5 * i) for i in range(288)]
    short = [dt.datetime(2025, 6, 3) + dt.timedelta(minutes=5 * i) for i in range(100)]
    newest = [dt.datetime(2025, 6, 4) + dt.timedelta(minutes=5 * i) for i in range(288)]
    readings = spark.createDataFrame([("r", t) for t in full + short + newest], "region_id string, utc_time timestamp")
    got = sorted(r["local_date"] for r in ingest.pending_days(regions, readings).collect())
    # June 2 has no reading, June 3 is short, June 4 is the newest day and never counts as done.
    assert got == [dt.date(2025, 6, 2), dt.date(2025, 6, 3), dt.date(2025, 6, 4)]


def test_only_days_that_every_issue_time_reaches_go_through_the_physics(spark):
    """Made-up runs: region a has all four issue times on 2 June, region b the 06:00 run alone."""
    at = lambda day, hour: dt.datetime(2025, 6, day, hour)
    hours = [("a", at(1, h), at(2, 12)) for h in (0, 6, 12, 18)] + [("a", at(4, 6), at(5, 12)), ("b", at(1, 6), at(2, 12))]
    days = analyses.comparable_days(spark.createDataFrame(hours, "region_id string, run_time timestamp, valid_time timestamp"))
    assert sorted(tuple(r) for r in days.collect()) == [("a", dt.date(2025, 6, 2)), ("a", dt.date(2025, 6, 3))]
    plants = spark.createDataFrame([(1, "a"), (2, "b")], "plant_id long, region_id string")
    weather = spark.createDataFrame([(p, at(d, 12)) for p in (1, 2) for d in (2, 3, 5)], "plant_id long, valid_time timestamp")
    kept = analyses.on_days(weather, plants, days)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, at(2, 12)), (1, at(3, 12))]
