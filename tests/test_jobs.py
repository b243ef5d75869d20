"""Jobs that keep stores, forecast daily or start from the grid: laws and hand-made cases."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from solstice.operators import grid, registry
from solstice.plans import model
from solstice.sources import estimates, stores
from solstice.sources.ingest import EmptyResultError
from solstice.sources.tables import Tables

RUN = dt.datetime(2025, 6, 1, 6)


def files(store):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{store}/**/*.parquet", recursive=True)}


def test_estimates_are_computed_once_and_replaced_by_later_weather(spark, small, scratch):
    t, store = Tables(spark, small), f"{scratch}/estimates"
    fleet = registry.own_plants(t.plants, t.regions)
    first = estimates.refresh(t.weather, fleet, t.plants, store)
    runs = first.table.select("region_id", "run_time").distinct().count()
    assert first.computed == first.written == runs > 1
    before = files(store)
    assert estimates.refresh(t.weather, fleet, t.plants, store).computed == 0
    # The same values landing again: the run is looked at and not written.
    run = t.weather.agg(F.min("run_time")).first()[0]
    again = t.weather.filter(F.col("run_time") == run).withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 9 DAYS"))
    same = estimates.refresh(t.weather.unionByName(again), fleet, t.plants, store)
    assert (same.computed, same.written) == (1, 0) and files(store) == before
    # Hotter air: only that run is replaced.
    hot = again.withColumns({"t2m": F.lit(320.0), "w10m": F.lit(1.0)}).withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 9 DAYS"))
    later = estimates.refresh(t.weather.unionByName(hot), fleet, t.plants, store)
    assert (later.computed, later.written) == (1, 1)
    assert sum(before.get(f) == m for f, m in files(store).items()) >= runs - 1


def test_upserts_by_day_touch_only_their_days_and_survive_a_crash(spark, scratch):
    schema, path = "k string, t timestamp, at int, v double", f"{scratch}/store"
    day = lambda d, at, v: ("a", dt.datetime(2025, 6, d, 12), at, v)
    put = lambda rows: stores.upsert(spark.createDataFrame(rows, schema), path, ["k", "t"], "at", ["v"], day_of="t")
    assert put([day(1, 1, 1.0), day(2, 1, 2.0), day(3, 1, 3.0)]).gained == 3
    before = files(path)
    assert not put([day(2, 1, 2.0)]).written and files(path) == before
    result = put([day(2, 2, 5.0), day(4, 1, 4.0)])
    assert result.gained == 1 and sorted(r["v"] for r in result.table.collect()) == [1.0, 3.0, 4.0, 5.0]
    assert {f for f in before if "day=2025-06-02" not in f} <= files(path).keys()
    with pytest.raises(Exception, match="broken"):
        broken = spark.createDataFrame([day(1, 9, 9.0)], schema).withColumn("v", F.raise_error(F.lit("broken")).cast("double"))
        stores.upsert(broken, path, ["k", "t"], "at", ["v"], day_of="t")
    assert result.table.count() == 4
    # A crash in the middle of the swap: the rows are written down, and a day is gone from the store.
    rows = spark.createDataFrame([day(3, 2, 7.0)], schema).withColumn("day", F.to_date("t"))
    rows.write.parquet(f"{path}/_pending-1-made-up")
    shutil.move(f"{path}/day=2025-06-03", f"{scratch}/lost")
    assert sorted(r["v"] for r in put([day(1, 1, 1.0)]).table.collect()) == [1.0, 4.0, 5.0, 7.0]


def test_a_table_lost_between_two_renames_comes_back(spark, scratch):
    path = f"{scratch}/table"
    stores.replace_table(spark.range(3), path)
    os.rename(path, f"{path}.former-1-made-up")
    assert stores.read_table(spark, path).count() == 3


def test_the_daily_job_forecasts_one_run_and_a_rerun_changes_nothing(spark, odd, scratch):
    model.quantile_fit(spark, odd, f"{scratch}/model", params={"max_iter": 2})
    first = model.daily_forecast(spark, odd, f"{scratch}/model", work=f"{scratch}/work").collect()
    before = files(f"{scratch}/work/forecasts")
    again = model.daily_forecast(spark, odd, f"{scratch}/model", work=f"{scratch}/work").collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and files(f"{scratch}/work/forecasts") == before
    assert 0 < len(first) <= 47 and len({(r["region_id"], r["run_time"]) for r in first}) == 1
    for r in first:
        assert (r["p50_mw"] is None) == (r["fleet_ac_mw"] is None or r["fleet_clear_mw"] is None)
        assert r["p50_mw"] is None or 0 <= r["p10_mw"] <= r["p50_mw"] <= r["p90_mw"]
        assert r["fleet_clear_mw"] != 0 or r["p90_mw"] == 0
    assert glob.glob(f"{scratch}/work/documents/region_id=*")
    with pytest.raises(EmptyResultError):
        model.daily_forecast(spark, odd, f"{scratch}/model", run_time="1999-01-01 06:00:00", work=f"{scratch}/work")


def test_grid_sampling_keeps_faults_local(spark):
    plants = spark.createDataFrame([("near", 1, 40.0, -100.0), ("near", 2, 40.02, -100.0), ("far", 3, 50.0, -100.0)],
                                   "region_id string, plant_id long, latitude double, longitude double")
    cells = spark.createDataFrame([("near", 11, 40.001, -100.0), ("near", 12, 40.019, -100.0), ("near", 10, 40.001, -100.0), ("far", 13, 50.2, -100.0)],
                                  "region_id string, cell_id long, latitude double, longitude double")
    rows = [(RUN, lead, cell, 1.0, 2.0, 3.0, 4.0, 5.0, 3.0, 4.0) for lead in (1, 2, 3, 49) for cell in (10, 11, 12, 13)]
    rows = [(*r[:3], None, *r[4:]) if r[1] == 2 and r[2] != 13 else r for r in rows]  # a field absent from a region's lead
    rows = [(*r[:8], float("nan"), r[9]) if r[1:3] == (3, 12) else r for r in rows]  # one value missing from one cell
    fields = spark.createDataFrame(rows, "run_time timestamp, lead_hours int, cell_id long, " + ", ".join(f"{f} double" for f in ("sdswrf", "vbdsf", "vddsf", "tcc", "t2m", "u10", "v10")))
    nearest = grid.nearest_cells(cells, plants)
    assert {r["plant_id"]: r["cell_id"] for r in nearest.collect()} | {3: None} == {1: 10, 2: 12, 3: None}
    leads, sampled = grid.region_leads(fields, cells), grid.sampled_regions(nearest)
    got = {(r["plant_id"], r["lead_hours"]): r["w10m"] for r in grid.sample_weather(fields, leads, nearest, sampled).collect()}
    assert got == {(1, 1): 5.0, (2, 1): 5.0, (1, 3): 5.0, (2, 3): None}
    status = {r["region_id"]: (r["status"], r["leads"]) for r in grid.run_status(plants, leads, sampled, fields).collect()}
    assert status == {"near": ("partial", 2), "far": ("failed", 0)}
