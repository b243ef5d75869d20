"""Jobs without reference SQL checked against brute-force pandas versions built from their inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from solstice.operators import features, power
from solstice.plans import analyses, common
from solstice.sources import ingest
from solstice.sources.tables import Tables


@pytest.fixture(scope="module")
def estimates(spark, odd):
    t = Tables(spark, odd)
    fleet = common.fleet(t)
    est = power.plant_estimate(common.timed_weather(t), t.plants).join(
        fleet.select("plant_id", "zone", "county"), "plant_id")
    return est.select("region_id", "run_time", "valid_time", "lead_hours", "plant_id", "zone", "county",
                      "zenith", "ac_mw", "clear_mw").toPandas()


def brute_hour_means(est: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in est.sort_values("valid_time").groupby(["run_time", "plant_id"]):
        nxt = g.shift(-1)
        ok = (nxt["valid_time"] - g["valid_time"]) == pd.Timedelta(hours=1)
        h = g[ok].copy()
        for c in ("ac_mw", "clear_mw", "zenith"):
            h[c] = (g[c][ok].to_numpy() + nxt[c][ok].to_numpy()) / 2
        out.append(h)
    return pd.concat(out)


def full_sums(est: pd.DataFrame, group: list[str], expected: pd.Series | int) -> pd.DataFrame:
    """Sums per group, each null where fewer plants than expected have that estimate."""
    g = est.groupby(group)
    out = g[["ac_mw", "clear_mw"]].sum()
    want = np.asarray(out.index.get_level_values(-1).map(expected) if isinstance(expected, pd.Series) else expected)
    for column in out.columns:
        out[column] = out[column].where(g[column].count().to_numpy() == want, np.nan)
    return out.reset_index()


def test_a_plant_without_a_measure_makes_totals_null_and_costs_no_row(spark, small):
    t = Tables(spark, small)
    fleet = common.fleet(t)
    run = t.weather.agg(F.min("run_time")).first()[0]
    measures = ["dswrf", "dni", "dhi", "tcdc", "t2m", "w10m"]
    weather = common.materialised(common.timed_weather(t).filter(F.col("run_time") == run).fillna(1.0, subset=measures))
    noon = weather.filter("lead_hours BETWEEN 12 AND 17").agg(F.min("lead_hours")).first()[0]  # the sun is up there then
    plant = weather.join(fleet, ["plant_id", "region_id"], "left_semi").agg(F.min("plant_id")).first()[0]
    hole = weather.withColumn("dni", F.when((F.col("plant_id") != plant) | (F.col("lead_hours") != noon), F.col("dni")))
    unused = weather.withColumn("tcdc", F.lit(None).cast("double"))

    def fleet_rows(w):
        rows = features.zone_power(features.fleet_estimates(w, fleet, t.plants), fleet).filter("zone = 'fleet'").collect()
        return {(r["region_id"], r["lead_hours"]): (r["ac_mw"], r["plants"], r["plants_expected"]) for r in rows}

    before, after = fleet_rows(weather), fleet_rows(hole)
    region = fleet.filter(F.col("plant_id") == plant).first()["region_id"]
    assert before.keys() == after.keys() and before[region, noon][0] is not None
    assert after[region, noon] == (None, before[region, noon][1] - 1, before[region, noon][2])
    assert {k: v[1:] for k, v in before.items() if k != (region, noon)} == {k: v[1:] for k, v in after.items() if k != (region, noon)}
    assert {k: v[1:] for k, v in fleet_rows(unused).items()} == {k: v[1:] for k, v in before.items()}


def test_vintage_residual_equals_brute_force(spark, odd):
    t = Tables(spark, odd)
    est = power.plant_estimate(common.timed_weather(t), t.plants).select(
        "region_id", "plant_id", "valid_time", "lead_hours", "ac_mw").toPandas().dropna(subset=["ac_mw"])
    hourly = est.sort_values("lead_hours").drop_duplicates(["plant_id", "valid_time"])
    hourly = hourly.assign(month=hourly["valid_time"].dt.to_period("M").dt.to_timestamp(), hour=hourly["valid_time"].dt.hour)
    by_hour = hourly.groupby(["region_id", "plant_id", "month", "hour"])["ac_mw"].mean()
    modelled = by_hour.groupby(level=[0, 1, 2]).sum().rename("modelled").reset_index()
    modelled["modelled"] *= modelled["month"].dt.days_in_month
    metered = ingest.monthly_generation(t.generation_sheet).toPandas()
    plants = t.plants.select("plant_id", F.year("operating_date").alias("operating_year")).toPandas()
    rows = modelled[modelled["modelled"] > 0].merge(metered, on=["plant_id", "month"]).merge(plants, on="plant_id")
    want = rows.groupby(["region_id", "operating_year"])[["modelled", "net_generation_mwh"]].sum()
    got = analyses.vintage_residual(spark, odd).toPandas().set_index(["region_id", "operating_year"]).sort_index()
    assert len(want) and list(got.index) == list(want.index)
    np.testing.assert_allclose(got["modelled_mwh"], want["modelled"])
    np.testing.assert_allclose(got["metered_mwh"], want["net_generation_mwh"])
