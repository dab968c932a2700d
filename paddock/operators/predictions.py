"""Logged model predictions: per-model clean-up, ensembles and within-race ranks.

The prediction log holds one row per model and runner per prediction run, with
repeats, nulls and NaN. ``model_predictions`` keeps the latest prediction per
model and runner; the ensembles combine the three models per runner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.operators.field import field_rank

MODELS = ["forest", "boost", "logistic"]

CONFIDENT_LABEL = "🎯 강력 추천"
"""Label of a runner above the confidence threshold ("strongly recommended")."""
HOLD_LABEL = "⚠️ 보류"
"""Label of every other runner ("hold")."""
NOVICE_LABEL = "🔰 신참"
"""Flag of a runner with few earlier starts ("novice")."""


def model_predictions(log: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Latest prediction per model and runner: greatest ``predicted_at``, then ``prediction_id``.

    Rows equal in ``prediction_id`` are copies, so taking a maximum over them is
    the same as de-duplicating first. NaN probabilities become null.
    """
    rows = log.where(F.col("model_name").isin(models or MODELS))
    p = F.col("win_probability")
    latest = rows.groupBy("model_name", *RUNNER_KEY).agg(F.max(F.struct(
        "predicted_at", "prediction_id", F.when(~F.isnan(p), p).alias("win_probability"), "entry_number",
    )).alias("_v"))
    return latest.select("model_name", *RUNNER_KEY, "_v.entry_number", "_v.win_probability", "_v.predicted_at",
                         "_v.prediction_id")


def prediction_rank(preds: DataFrame, model: str = "forest") -> DataFrame:
    """One model's predictions with their descending rank within the race (null probability, null rank)."""
    rows = preds.where(F.col("model_name") == model)
    return rows.select(*RUNNER_KEY, "entry_number", "win_probability",
                       field_rank(F.col("win_probability")).alias("prediction_rank"))


def top_picks(preds: DataFrame, model: str = "forest", k: int = 3) -> DataFrame:
    """The ``k`` most likely winners of each race; ties by gate, then horse."""
    rows = preds.where((F.col("model_name") == model) & F.col("win_probability").isNotNull())
    order = Window.partitionBy(*RK).orderBy(F.col("win_probability").desc(), "entry_number", "horse_id")
    rows = rows.withColumn("pick_order", F.row_number().over(order)).where(F.col("pick_order") <= k)
    return rows.select(*RK, F.col("pick_order").cast("int"), "horse_id", "entry_number", "win_probability")


def mean_ensemble(preds: DataFrame) -> DataFrame:
    """Unweighted mean of the models' probabilities per runner; positive above one half."""
    p = F.col("win_probability")
    out = preds.groupBy(*RUNNER_KEY).agg(
        F.avg(p).alias("mean_probability"),
        F.count(p).cast("int").alias("models_used"),
        F.min("entry_number").alias("entry_number"),
    )
    return out.withColumn("positive", F.when(F.col("mean_probability") > 0.5, 1).otherwise(0))


def truth(runners: DataFrame) -> DataFrame:
    """Winner and top-three labels of runners with a result."""
    r = F.col("final_rank")
    return runners.where(r.isNotNull()).select(
        *RUNNER_KEY, "final_rank",
        F.when(r == 1, 1).otherwise(0).alias("is_winner"),
        F.when(r <= 3, 1).otherwise(0).alias("is_top3"),
    )


def model_weights(preds: DataFrame, labels: DataFrame, start: str, end: str, cut: float = 0.5) -> DataFrame:
    """Weight per model from its winner precision on a validation period.

    Raw weight (precision / best precision) squared, 0.1 for a model with no
    precision, all equal when every precision is 0; normalised to sum to 1.
    The result has one row per model.
    """
    d = F.col("race_date")
    rows = (preds.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date"))
                        & F.col("win_probability").isNotNull())
            .join(labels, RUNNER_KEY, "inner"))
    positive = F.col("win_probability") > cut
    prec = rows.groupBy("model_name").agg(
        F.coalesce(F.try_divide(F.count_if(positive & (F.col("is_winner") == 1)), F.count_if(positive)),
                   F.lit(0.0)).alias("precision"))
    models = preds.select("model_name").distinct()
    prec = models.join(prec, "model_name", "left").withColumn("precision", F.coalesce("precision", F.lit(0.0)))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.max("precision").over(whole)
    raw = F.when(best == 0, F.lit(1.0)).when(F.col("precision") == 0, F.lit(0.1)) \
        .otherwise(F.pow(F.col("precision") / best, 2))
    prec = prec.withColumn("_raw", raw)
    return prec.select("model_name", "precision", (F.col("_raw") / F.sum("_raw").over(whole)).alias("weight"))


def weighted_ensemble(preds: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted mean of the non-null probabilities per runner, weights renormalised over them."""
    rows = preds.join(F.broadcast(weights.select("model_name", "weight")), "model_name", "inner")
    p = F.col("win_probability")
    w = F.when(p.isNotNull(), F.col("weight"))
    out = rows.groupBy(*RUNNER_KEY).agg(F.sum(w * p).alias("_wp"), F.sum(w).alias("_w"))
    return out.select(*RUNNER_KEY, F.try_divide(F.col("_wp"), F.col("_w")).alias("weighted_probability"))


def threshold_grid(low: int = 30, high: int = 90, step: int = 2) -> list[float]:
    """Probability thresholds in hundredths: 0.30, 0.32, ... 0.90 by default."""
    return [round(i / 100, 2) for i in range(low, high + 1, step)]


def threshold_search(scored: DataFrame, grid: list[float] | None = None, fallback: float = 0.5) -> DataFrame:
    """Lowest threshold with the highest winner precision of ``p > t``; ``fallback`` when all are 0.

    ``scored`` has ``p`` and ``is_winner``. Every threshold is counted in one
    aggregation pass; no row is repeated per threshold.
    """
    grid = grid or threshold_grid()
    p, win = F.col("p"), F.col("is_winner") == 1
    aggs = []
    for i, t in enumerate([*grid, fallback]):
        aggs += [F.count_if(p > t).alias(f"n{i}"), F.count_if((p > t) & win).alias(f"w{i}")]
    counts = scored.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(t).alias("t"),
                 F.coalesce(F.try_divide(F.col(f"w{i}"), F.col(f"n{i}")), F.lit(0.0)).alias("precision"),
                 F.col(f"n{i}").alias("n"))
        for i, t in enumerate([*grid, fallback])
    ])
    out = counts.select(entries.alias("_g"))
    best = F.array_max(F.transform(F.slice("_g", 1, len(grid)), lambda s: s["precision"]))
    chosen = F.filter(F.slice("_g", 1, len(grid)), lambda s: s["precision"] == best)[0]
    pick = F.when(best > 0, chosen).otherwise(F.element_at("_g", len(grid) + 1))
    return out.select(pick.alias("_p")).select(
        F.col("_p.t").alias("threshold"), F.col("_p.precision").alias("precision"),
        F.col("_p.n").alias("predicted_positive"))


def rank_ensemble(preds: DataFrame) -> DataFrame:
    """Within-race win share from each model's predicted rank.

    Mean of the models' ranks, s = 1 / (mean + 0.1), share = s / sum of s in the
    race. A race where no runner has a rank gives every runner 1 / n.
    """
    ranked = preds.withColumn(
        "_rank", field_rank_by_model(F.col("win_probability")))
    per_runner = ranked.groupBy(*RUNNER_KEY).agg(F.avg("_rank").alias("mean_rank"))
    field = Window.partitionBy(*RK)
    s = 1 / (F.col("mean_rank") + 0.1)
    total = F.sum(s).over(field)
    n = F.count(F.lit(1)).over(field)
    share = F.when(total.isNull(), 1 / n).otherwise(s / total)
    return per_runner.select(*RUNNER_KEY, "mean_rank", share.alias("win_share"))


def field_rank_by_model(value: Column) -> Column:
    """Descending rank within the race for one model; null values get no rank."""
    w = Window.partitionBy("model_name", *RK).orderBy(value.desc_nulls_last())
    return F.when(value.isNotNull(), F.rank().over(w))


def recommend(ensemble: DataFrame, prior_starts: DataFrame, threshold: float = 0.6,
              novice_starts: int = 5) -> DataFrame:
    """Confidence and experience flags per runner, and whether it is listed.

    Listed: confident, or a novice ranked in the top three of its race.
    """
    out = ensemble.join(prior_starts, RUNNER_KEY, "left")
    out = out.withColumn("prediction_rank", field_rank(F.col("mean_probability")))
    high = F.when(F.col("mean_probability") > threshold, 1).otherwise(0)
    novice = F.when(F.coalesce(F.col("prev_total_races"), F.lit(0)) <= novice_starts, 1).otherwise(0)
    out = out.withColumns({"high_confidence": high, "is_inexperienced": novice})
    return out.select(
        *RUNNER_KEY, "mean_probability", "prediction_rank", "high_confidence",
        F.when(F.col("high_confidence") == 1, CONFIDENT_LABEL).otherwise(HOLD_LABEL).alias("recommendation"),
        "is_inexperienced",
        F.when(F.col("is_inexperienced") == 1, NOVICE_LABEL).otherwise("").alias("experience_flag"),
        ((F.col("high_confidence") == 1)
         | ((F.col("is_inexperienced") == 1) & (F.coalesce(F.col("prediction_rank"), F.lit(99)) <= 3)))
        .alias("listed"),
    )
