"""Scoring the model, the physics and the persistence baselines on the same graded rows.

Error is prediction minus actual. The predictors are unpivoted into one long column so that every
metric is one grouped aggregate over (region, predictor, ...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solstice import config
from solstice.operators import baselines
from solstice.operators.features import local_calendar


def graded_rows(forecasts: DataFrame, labels: DataFrame, bright_mw: float = config.BRIGHT_CEILING_MW) -> DataFrame:
    """Rows every predictor is scored on: a label, both baselines and a ceiling above ``bright_mw``.

    ``forecasts`` carries both baseline columns; ``labels`` is the hourly label table (any count).
    """
    lab = labels.filter(F.col("solar_mw").isNotNull()).select("region_id", "valid_time", "solar_mw")
    return forecasts.join(lab, ["region_id", "valid_time"]).filter(
        F.col("baseline_clear_sky_mw").isNotNull() & F.col("baseline_smart_mw").isNotNull()
        & (F.col("fleet_clear_mw") > bright_mw)
    )


def long_errors(graded: DataFrame, predictors: list[str] = config.PREDICTORS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per graded row and predictor with ``error`` = prediction - label."""
    pairs = [F.struct(F.lit(p).alias("predictor"), (F.lit(0.0) if p == "zero" else F.col(p)).alias("pred")) for p in predictors]
    exploded = graded.select(
        "region_id", "run_time", "valid_time", "lead_hours", "solar_mw", *keep, F.explode(F.array(*pairs)).alias("_p")
    )
    return exploded.select(
        "region_id", "run_time", "valid_time", "lead_hours", "solar_mw", *keep,
        F.col("_p.predictor").alias("predictor"), (F.col("_p.pred") - F.col("solar_mw")).alias("error"),
    )


def _err_aggs(with_bias: bool = True) -> list[Column]:
    e = F.col("error")
    aggs = [F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")]
    if with_bias:
        aggs.append(F.avg(e).alias("bias"))
    return [*aggs, F.count("*").alias("n")]


def predictor_scores(graded: DataFrame) -> DataFrame:
    """MAE, RMSE, bias and count per (region, predictor)."""
    return long_errors(graded).groupBy("region_id", "predictor").agg(*_err_aggs())


def skill_scores(scores: DataFrame, reference: str = config.REFERENCE_PREDICTOR) -> DataFrame:
    """1 - error / reference error for MAE and RMSE; null where the reference error is 0."""
    ref = scores.filter(F.col("predictor") == reference).select(
        "region_id", F.col("mae").alias("ref_mae"), F.col("rmse").alias("ref_rmse")
    )
    j = scores.join(ref, "region_id")

    def skill(err: str, ref_err: str) -> Column:
        return F.when(F.col(ref_err) != 0, 1.0 - F.col(err) / F.col(ref_err))

    return j.select("region_id", "predictor", skill("mae", "ref_mae").alias("skill_mae"), skill("rmse", "ref_rmse").alias("skill_rmse"))


def lead_bucket(lead: str = "lead_hours", width: int = config.LEAD_BUCKET_HOURS) -> Column:
    return F.ceil(F.col(lead) / width).cast("int")


def bucket_label(bucket: Column, width: int = config.LEAD_BUCKET_HOURS) -> Column:
    return F.format_string("(%d,%d]", (bucket - 1) * width, bucket * width)


def error_by_lead(graded: DataFrame) -> DataFrame:
    b = lead_bucket()
    long = long_errors(graded).withColumn("bucket", b)
    agg = long.groupBy("region_id", "predictor", "bucket").agg(*_err_aggs(with_bias=False))
    return agg.select("region_id", "predictor", "bucket", bucket_label(F.col("bucket")).alias("label"), "mae", "rmse", "n")


def error_by_hour(graded: DataFrame, regions: DataFrame) -> DataFrame:
    long = local_calendar(long_errors(graded), regions)
    return long.groupBy("region_id", "predictor", "local_hour").agg(*_err_aggs(with_bias=False))


def band_coverage(graded: DataFrame, nominal: float = config.NOMINAL_COVERAGE) -> DataFrame:
    y, lo, hi = F.col("solar_mw"), F.col("p10_mw"), F.col("p90_mw")
    return graded.groupBy("region_id").agg(
        F.avg(((lo <= y) & (y <= hi)).cast("double")).alias("inside"),
        F.avg((y < lo).cast("double")).alias("below"),
        F.avg((y > hi).cast("double")).alias("above"),
        F.avg(hi - lo).alias("width"),
        F.lit(nominal).alias("nominal"),
        F.count("*").alias("n"),
    )


def exit_criterion(graded: DataFrame, min_lead: int = config.EXIT_MIN_LEAD,
                   reference: str = config.REFERENCE_PREDICTOR) -> DataFrame:
    """Passes when the model's MAE is strictly lower than the reference overall and per bucket."""
    rows = graded.filter(F.col("lead_hours") >= min_lead).withColumns({
        "m_err": F.abs(F.col("p50_mw") - F.col("solar_mw")),
        "r_err": F.abs(F.col(reference) - F.col("solar_mw")),
        "bucket": lead_bucket(),
    })
    per_bucket = rows.groupBy("region_id", "bucket").agg(F.avg("m_err").alias("m"), F.avg("r_err").alias("r"))
    lost = per_bucket.groupBy("region_id").agg(
        F.sort_array(F.collect_list(F.when(~(F.col("m") < F.col("r")), F.col("bucket")))).alias("lost_buckets")
    )
    overall = rows.groupBy("region_id").agg(F.avg("m_err").alias("model_mae"), F.avg("r_err").alias("reference_mae"))
    j = overall.join(lost, "region_id")
    return j.select(
        "region_id", "model_mae", "reference_mae",
        F.when(F.col("reference_mae") != 0, 1.0 - F.col("model_mae") / F.col("reference_mae")).alias("skill"),
        "lost_buckets",
        ((F.col("model_mae") < F.col("reference_mae")) & (F.size("lost_buckets") == 0)).alias("passed"),
    )


def lead_confounding(graded: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct local hours per lead and leads per local hour; confounded if no lead reaches > 2 hours."""
    rows = local_calendar(graded.select("region_id", "run_time", "valid_time", "lead_hours"), regions)
    pairs = rows.select("region_id", "lead_hours", "local_hour").distinct()
    per_lead = pairs.groupBy("region_id", "lead_hours").agg(F.count("*").alias("h"))
    per_hour = pairs.groupBy("region_id", "local_hour").agg(F.count("*").alias("l"))
    a = per_lead.groupBy("region_id").agg(F.avg("h").alias("hours_per_lead"), F.max("h").alias("_max_h"))
    b = per_hour.groupBy("region_id").agg(F.avg("l").alias("leads_per_hour"))
    c = rows.groupBy("region_id").agg(F.sort_array(F.collect_set(F.hour("run_time"))).alias("run_hours"))
    return a.join(b, "region_id").join(c, "region_id").select(
        "region_id", "hours_per_lead", "leads_per_hour", "run_hours", (F.col("_max_h") <= 2).alias("confounded")
    )


def drift_by_period(graded_with_period: DataFrame, physics_mw: float = config.DRIFT_PHYSICS_MW) -> DataFrame:
    """Per period: span of graded rows, then label ratios on rows with physics above ``physics_mw``."""
    bright = F.col("fleet_ac_mw") > physics_mw
    y = F.col("solar_mw")
    return graded_with_period.groupBy("region_id", "period").agg(
        F.min("valid_time").alias("first"), F.max("valid_time").alias("last"),
        F.avg(F.when(bright, y / F.col("fleet_clear_mw"))).alias("label_over_clear"),
        F.avg(F.when(bright, y / F.col("fleet_ac_mw"))).alias("label_over_physics"),
        F.median(F.when(bright, y / F.col("fleet_ac_mw"))).cast("double").alias("median_over_physics"),
        F.count_if(bright).alias("n"),
    )


def drift_by_quarter(graded: DataFrame, physics_mw: float = config.DRIFT_PHYSICS_MW) -> DataFrame:
    rows = graded.filter(F.col("fleet_ac_mw") > physics_mw)
    return rows.groupBy("region_id", F.date_trunc("quarter", "valid_time").alias("quarter")).agg(
        F.median(F.col("solar_mw") / F.col("fleet_ac_mw")).cast("double").alias("median_over_physics"),
        F.count("*").alias("n"),
    )


def day_ranking(graded: DataFrame, regions: DataFrame, slack: int = 1) -> DataFrame:
    """Model MAE per local day, best first, over days with at least (most hours - slack) rows."""
    rows = local_calendar(graded, regions)
    days = rows.groupBy("region_id", "local_date").agg(
        F.avg(F.abs(F.col("p50_mw") - F.col("solar_mw"))).alias("mae"), F.count("*").alias("n")
    )
    most = Window.partitionBy("region_id")
    kept = days.withColumn("_most", F.max("n").over(most)).filter(F.col("n") >= F.col("_most") - slack)
    order = Window.partitionBy("region_id").orderBy("mae", "local_date")
    return kept.select("region_id", "local_date", "mae", "n", F.row_number().over(order).alias("rank"))


def extreme_day_curves(graded: DataFrame, ranking: DataFrame, regions: DataFrame) -> DataFrame:
    """For the best and worst day: the run holding that day's shortest lead, and its curve that day."""
    last = ranking.groupBy("region_id").agg(F.max("rank").alias("_worst"))
    picks = ranking.join(last, "region_id").select(
        "region_id", "local_date", F.col("mae").alias("day_mae"),
        F.explode(F.array(
            F.when(F.col("rank") == 1, F.lit("best")), F.when(F.col("rank") == F.col("_worst"), F.lit("worst"))
        )).alias("kind"),
    ).filter(F.col("kind").isNotNull())
    rows = local_calendar(graded, regions)
    day_rows = rows.join(picks, ["region_id", "local_date"])
    run = day_rows.groupBy("region_id", "kind", "local_date").agg(
        F.min(F.struct("lead_hours", "run_time")).alias("_r")
    ).select("region_id", "kind", "local_date", F.col("_r.run_time").alias("run_time"))
    return day_rows.join(run, ["region_id", "kind", "local_date", "run_time"]).select(
        "region_id", "kind", "local_date", "day_mae", "run_time", "valid_time", "lead_hours", "p50_mw", "solar_mw"
    )


def zone_skill(hours: DataFrame, meters: DataFrame, regions: DataFrame) -> DataFrame:
    """The physics estimate of each zone graded against the zone's own meter and clear-sky persistence.

    ``hours`` are ``measured_hours`` by zone (materialise them: they are read several times), ``meters`` hourly
    energy per zone. A zone is graded like a region of its own: its reference days come from its own ceiling and
    meter. ``skill`` compares both on the hours that have a persistence forecast. Errors are taken where the
    zone's ceiling is positive.
    """
    place = F.concat_ws("/", "region_id", "zone")
    labels = meters.filter(F.col("energy_mwh").isNotNull()).select(place.alias("region_id"), "valid_time", F.col("energy_mwh").alias("solar_mw"))
    rows = hours.select("region_id", "zone", "run_time", "valid_time", "ac_mw", F.col("clear_mw").alias("fleet_clear_mw")).withColumns(
        {"_region": F.col("region_id"), "region_id": place})
    zones = hours.select("region_id", "zone").distinct().join(regions.select("region_id", "timezone"), "region_id").select(place.alias("region_id"), "timezone")
    history = baselines.label_history(rows, labels, zones)
    refs = baselines.reference_day(rows.select("region_id", "run_time").distinct(), baselines.daily_ratio(history))
    matched = baselines.baseline_clear_sky(rows, refs).join(labels, ["region_id", "valid_time"])
    up = F.col("fleet_clear_mw") > 0
    error = F.when(up, F.col("ac_mw") - F.col("solar_mw"))
    persistence = F.when(up, F.abs(F.col("baseline_clear_sky_mw") - F.col("solar_mw")))
    both = F.avg(F.when(persistence.isNotNull(), F.abs(error)))
    return matched.groupBy(F.col("_region").alias("region_id"), "zone").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("solar_mw").alias("metered_mwh"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"), (1 - F.try_divide(both, F.avg(persistence))).alias("skill"))
