"""Model jobs: the training table, the design matrix, the quantile band model and the forecast.

The training table is materialised once per job (a reliable checkpoint in the session's shared
checkpoint folder) because fitting passes over it many times; its lineage back to the weather
scan is cut there, so a lost executor recomputes from the checkpoint, not from the raw weather.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solstice.operators import audits, calibration, evaluation, learning, live, splits, training
from solstice.plans import common
from solstice.plans.live import DEFAULT_NOW
from solstice.sources.documents import write_json_documents
from solstice.sources.ingest import EmptyResultError
from solstice.sources.stores import staging_path, upsert
from solstice.sources.tables import FORECAST_VALUES, Tables, bounded_broadcast, current_weather

# The model job's split: the newest month tests, the month before validates, up to a year before trains.
MODEL_SPLIT = {"train_months": 12, "validate_months": 1, "test_months": 1}


def build_training_table(t: Tables, estimate_store: str | None = None) -> DataFrame:
    """The training table; the feature rows are checkpointed once, since the baselines reuse them."""
    fleet = common.fleet(t)
    kept = common.plant_estimates(t, fleet, estimate_store) if estimate_store else None
    feats = training.feature_table(common.timed_weather(t), fleet, t.plants, t.regions, common.presence(t), kept)
    return training.training_table(common.materialised(feats), common.materialised(common.labels(t)), t.regions)


def training_table(spark: SparkSession, root: str, estimate_store: str | None = None) -> DataFrame:
    """The 52-column hourly training table over every stored run (plus ``region_id``).

    With ``estimate_store`` the plant estimates kept there are summed, and only new or changed runs computed."""
    return build_training_table(Tables(spark, root), estimate_store)


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The training table with zone and fleet clearness features and the ratio target."""
    return training.design_matrix(build_training_table(Tables(spark, root)))


def audit_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows predicting the past, short runs, days without a run, unlabelled rows, physics MAE and bias."""
    return audits.audit_training_table(build_training_table(Tables(spark, root)))


def _split(design: DataFrame, split: dict | None = None) -> DataFrame:
    s = {**MODEL_SPLIT, **(split or {})}
    return splits.trailing_split(design, s["train_months"], s["validate_months"], s["test_months"])


def _split_design(t: Tables, split: dict | None = None) -> DataFrame:
    return common.materialised(_split(training.design_matrix(build_training_table(t)), split))


def _model(t: Tables, model_path: str | None, params: dict | None, design: DataFrame | None = None) -> learning.BandModel:
    """The saved model, or else one fitted on the trailing split of all history."""
    if model_path:
        return learning.load_band_model(t.spark, model_path)
    return _fit(common.materialised(_split(design)) if design is not None else _split_design(t), params)


def _fit(split_rows: DataFrame, params: dict | None = None) -> learning.BandModel:
    graded = training.graded_training_rows(split_rows)
    features = training.feature_columns(split_rows.columns)
    train = graded.filter(F.col("period") == "train")
    validate = graded.filter(F.col("period") == "validate")
    model = learning.fit_band_model(train, validate, features, params)
    model.metadata.update({
        "train_rows": train.count(), "validate_rows": validate.count(),
        "split": "trailing", "edges": [
            (r["region_id"], r["period"], str(r["first"]), str(r["last"]))
            for r in split_rows.groupBy("region_id", "period").agg(
                F.min("valid_time").alias("first"), F.max("valid_time").alias("last")).collect()
        ],
    })
    return model


def quantile_fit(spark: SparkSession, root: str, path: str | None = None, params: dict | None = None,
                 split: dict | None = None) -> DataFrame:
    """Fit the p10/p50/p90 band on graded training rows, save it with provenance, return the record.

    ``split`` sets the months to train on, to validate on and to leave out (see ``MODEL_SPLIT``)."""
    t = Tables(spark, root)
    model = _fit(_split_design(t, split), params)
    target = path or staging_path(spark, "band-model")
    learning.save_band_model(model, target)
    meta = model.metadata
    return spark.createDataFrame(
        [(target, meta["train_rows"], meta["validate_rows"], len(model.features), json.dumps(meta["params"]),
          json.dumps(meta["edges"]))],
        "path string, train_rows bigint, validate_rows bigint, features int, params string, edges string",
    )


def band_predict(spark: SparkSession, root: str, params: dict | None = None, model_path: str | None = None) -> DataFrame:
    """Megawatt bands for every training-table hour, from a saved model or a freshly fitted one."""
    t = Tables(spark, root)
    rows = common.materialised(training.design_matrix(build_training_table(t)))
    model = _model(t, model_path, params, rows)
    ratios = learning.predict_ratios(model, rows)
    return learning.band_predict(ratios).select(
        "region_id", "run_time", "valid_time", "lead_hours", "fleet_clear_mw",
        "ratio_p10", "ratio_p50", "ratio_p90", "p10_mw", "p50_mw", "p90_mw",
    )


def feature_importance(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """The model's features ranked by their share of split gain."""
    model = _fit(_split_design(Tables(spark, root)), params)
    return learning.feature_importance(spark, model)


def model_training_job(spark: SparkSession, root: str, params: dict | None = None, path: str | None = None,
                       split: dict | None = None) -> DataFrame:
    """Build the table, split by time, fit, score every predictor on the test period, record the exit criterion.

    The model is saved at ``path``, if given, for the daily job."""
    rows = _split_design(Tables(spark, root), split)
    model = _fit(rows, params)
    if path:
        learning.save_band_model(model, path)
    test = training.graded_training_rows(rows.filter(F.col("period") == "test"))
    scored = learning.band_predict(learning.predict_ratios(model, test))
    scores = evaluation.predictor_scores(scored)
    skill = evaluation.skill_scores(scores)
    crit = evaluation.exit_criterion(scored).select(
        "region_id", F.col("skill").alias("exit_skill"), "lost_buckets", "passed"
    )
    return scores.join(skill, ["region_id", "predictor"]).join(crit, "region_id", "left")


def forecast_rows(model: learning.BandModel, features_rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Feature rows to stored forecast rows: predicted band, then recalibrated with the offsets."""
    banded = learning.band_predict(learning.predict_ratios(model, features_rows))
    base = banded.select(
        "region_id", "run_time", "valid_time", "lead_hours", "p10_mw", "p50_mw", "p90_mw", "fleet_ac_mw", "fleet_clear_mw",
    )
    return calibration.band_recalibrate(base, offsets)


def newest_whole_runs(t: Tables, fleet: DataFrame) -> DataFrame:
    """(region_id, run_time) of each region's newest run in which every fleet plant has a row."""
    seen = t.weather.select("plant_id", "run_time").distinct().join(bounded_broadcast(fleet.select("plant_id", "region_id")), "plant_id")
    expected = fleet.groupBy("region_id").agg(F.count(F.lit(1)).alias("_expected"))
    whole = seen.groupBy("region_id", "run_time").agg(F.count(F.lit(1)).alias("_present")).join(
        bounded_broadcast(expected), "region_id").filter("_present = _expected")
    return whole.groupBy("region_id").agg(F.max("run_time").alias("run_time"))


def run_features(t: Tables, fleet: DataFrame, runs: DataFrame) -> DataFrame:
    """The model's features of the given (region_id, run_time) alone, with ``issued_at``, their latest landing.

    The run times are named in the filter of the scan, so no other run's weather is read. Hours in which a plant's
    weather is incomplete keep their row, without megawatts.
    """
    times = [r["run_time"] for r in runs.select("run_time").distinct().collect()]  # at most one per region
    own = bounded_broadcast(fleet.select("plant_id", "region_id").join(bounded_broadcast(runs), "region_id").select("plant_id", "run_time"))
    weather = t.weather.filter(F.col("run_time").isin(times)).join(own, ["plant_id", "run_time"], "left_semi")
    current = common.materialised(common.timed(current_weather(weather, t.plants, keep_landed=True)))
    issued = current.groupBy("region_id", "run_time").agg(F.max("landed_at").alias("issued_at"))
    rows = training.feature_table(current.drop("landed_at"), fleet, t.plants, t.regions, whole_runs=False)
    return training.design_matrix(rows).join(bounded_broadcast(issued), ["region_id", "run_time"])


def _forecast(t: Tables, run_time: str | None, model: learning.BandModel) -> DataFrame:
    """Recalibrated forecast rows, with ``issued_at``, of one run (default: each region's newest whole one)."""
    fleet = common.fleet(t)
    if run_time is None:
        runs = newest_whole_runs(t, fleet)
    else:
        at = F.to_timestamp(F.lit(run_time))
        runs = t.weather.filter(F.col("run_time") == at).join(bounded_broadcast(fleet.select("plant_id", "region_id")), "plant_id").select(
            "region_id", "run_time").distinct()
    runs = common.materialised(runs)
    if runs.isEmpty():
        raise EmptyResultError(f"no weather run of {run_time or 'the whole fleet'}")
    rows = common.materialised(run_features(t, fleet, runs))
    # Only what was known when the run was issued may move its band.
    known = common.scores(t).join(bounded_broadcast(runs.select("region_id", F.col("run_time").alias("_issue"))), "region_id").filter(
        F.col("valid_time") < F.col("_issue")).drop("_issue")
    forecast = forecast_rows(model, rows, calibration.band_offsets(known))
    return forecast.join(bounded_broadcast(rows.select("region_id", "run_time", "issued_at").distinct()), ["region_id", "run_time"])


def run_forecast(spark: SparkSession, root: str, run_time: str | None = None, params: dict | None = None,
                 model_path: str | None = None) -> DataFrame:
    """One run's weather (default: each region's newest whole run) to recalibrated p10/p50/p90 forecast rows.

    The model is loaded from ``model_path``, or fitted anew without one. An unknown run is an error.
    """
    t = Tables(spark, root)
    return _forecast(t, run_time, _model(t, model_path, params)).drop("issued_at")


def daily_forecast(spark: SparkSession, root: str, model_path: str, run_time: str | None = None, work: str | None = None,
                   now: str = DEFAULT_NOW) -> DataFrame:
    """The daily job: forecast a run with the saved model, store the rows and publish the forecast document.

    Returns the stored rows of the run (default: each region's newest in which every fleet plant has a row). Only
    that run's weather goes through the physics, and nothing is fitted. The rows are issued at the run's latest
    landing, so a rerun adds and changes nothing, while weather that landed later replaces them. The store is
    ``{work}/forecasts``, the document ``{work}/documents``. A run that no region has is an error.
    """
    t = Tables(spark, root)
    target = work or staging_path(spark, "daily-forecast")
    rows = common.materialised(_forecast(t, run_time, learning.load_band_model(spark, model_path)))
    stored = upsert(rows, f"{target}/forecasts", ["region_id", "run_time", "valid_time"], "issued_at", FORECAST_VALUES, day_of="run_time").table
    runs = bounded_broadcast(rows.select("region_id", "run_time").distinct())
    stored = stored.join(runs, ["region_id", "run_time"], "left_semi")
    document = live.forecast_document(stored, t.regions, live.rolling_accuracy(common.scores(t)), now)
    write_json_documents(document, f"{target}/documents", partition_cols=("region_id",), arrays=["p10_mw", "p50_mw", "p90_mw"])
    return stored.select("region_id", "run_time", "valid_time", *FORECAST_VALUES)
