"""Jobs over the prediction log and the bet ledger: ensembles, evaluation and pick analytics.

Each job takes a session and the folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import RUNNER_KEY
from paddock.operators import evaluate, history, picks, predictions
from paddock.session import new_output_dir
from paddock.sources.tables import latest_day, load_runners, read_table

SCORED_FROM = "2025-01-01"
VALIDATION = ("2024-07-01", "2024-12-31")


def _preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions.model_predictions(read_table(spark, tables_dir, "prediction_log"))


def _ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions.mean_ensemble(_preds(spark, tables_dir))


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions.truth(load_runners(spark, tables_dir))


def _scored_rows(spark: SparkSession, tables_dir: str, since: str = SCORED_FROM,
                 with_ensemble: bool = True) -> DataFrame:
    """(model_name, runner, p, labels) for predictions since a date whose runner has a result."""
    preds = _preds(spark, tables_dir)
    rows = preds.select("model_name", *RUNNER_KEY, F.col("win_probability").alias("p"))
    if with_ensemble:
        ens = predictions.mean_ensemble(preds).select(
            F.lit("mean_ensemble").alias("model_name"), *RUNNER_KEY, F.col("mean_probability").alias("p"))
        rows = rows.unionByName(ens)
    rows = rows.where((F.col("race_date") >= F.lit(since).cast("date")) & F.col("p").isNotNull())
    return rows.join(_labels(spark, tables_dir), RUNNER_KEY, "inner")


def mean_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the three models' latest probabilities per runner, positive above one half."""
    return _ensemble(spark, tables_dir).select(*RUNNER_KEY, "mean_probability", "models_used", "positive")


def prediction_rank(spark: SparkSession, tables_dir: str, model: str = "forest") -> DataFrame:
    """One model's probabilities ranked within each race."""
    return predictions.prediction_rank(_preds(spark, tables_dir), model)


def top_picks(spark: SparkSession, tables_dir: str, model: str = "forest", k: int = 3) -> DataFrame:
    """The k most likely winners of each race by one model."""
    return predictions.top_picks(_preds(spark, tables_dir), model, k)


def weighted_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities combined with weights tuned on the validation period, for scored races."""
    preds = _preds(spark, tables_dir)
    weights = predictions.model_weights(preds, _labels(spark, tables_dir), *VALIDATION)
    scored = preds.where(F.col("race_date") >= F.lit(SCORED_FROM).cast("date"))
    return predictions.weighted_ensemble(scored, weights)


def threshold_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability threshold with the best winner precision on the validation period."""
    ens = _ensemble(spark, tables_dir)
    lo, hi = VALIDATION
    d = F.col("race_date")
    rows = ens.where((d >= F.lit(lo).cast("date")) & (d <= F.lit(hi).cast("date"))
                     & F.col("mean_probability").isNotNull())
    rows = rows.join(_labels(spark, tables_dir), RUNNER_KEY, "inner").select(
        F.col("mean_probability").alias("p"), "is_winner")
    return predictions.threshold_search(rows)


def rank_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-race win share from the models' predicted ranks; shares sum to one per race."""
    return predictions.rank_ensemble(_preds(spark, tables_dir))


def recommend(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """Confident picks and novices ranked in the top three, with labels."""
    prior = history.prior_ranked_starts(load_runners(spark, tables_dir))
    return predictions.recommend(_ensemble(spark, tables_dir), prior, threshold)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner-class accuracy, precision, recall and F1 per model and for the mean ensemble."""
    rows = _scored_rows(spark, tables_dir)
    out = evaluate.confusion_metrics(rows, ["model_name"], F.col("p") > 0.5, F.col("is_winner") == 1)
    return out.select("model_name", "rows", "accuracy", "precision", "recall", "f1")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's probability against the winner label."""
    return evaluate.roc_auc(_scored_rows(spark, tables_dir), ["model_name"])


def roc_auc_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucketed ROC AUC for very large prediction tables; counts are exact."""
    return evaluate.roc_auc_approx(_scored_rows(spark, tables_dir), ["model_name"])


def rank_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared and absolute error of each model's within-race predicted rank."""
    preds = _preds(spark, tables_dir)
    ranked = preds.withColumn("predicted_rank", predictions.field_rank_by_model(F.col("win_probability")))
    rows = ranked.where((F.col("race_date") >= F.lit(SCORED_FROM).cast("date"))
                        & F.col("predicted_rank").isNotNull())
    rows = rows.join(_labels(spark, tables_dir), RUNNER_KEY, "inner")
    return evaluate.rank_errors(rows, ["model_name"], "predicted_rank").select("model_name", "rows", "mse", "mae")


def top3_sweep(spark: SparkSession, tables_dir: str, thresholds: tuple = (0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Top-three precision, recall and F1 of each model at four thresholds."""
    rows = _scored_rows(spark, tables_dir, with_ensemble=False)
    return evaluate.threshold_sweep(rows, ["model_name"], list(thresholds))


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ensemble(spark, tables_dir).select(*RUNNER_KEY, "entry_number", "mean_probability")


def select_picks(spark: SparkSession, tables_dir: str, start_date: str = "2025-01-01",
                 end_date: str = "2025-12-31", confidence_threshold: float = 0.3) -> DataFrame:
    """Each race's top runner in the range when its mean probability exceeds the threshold."""
    return picks.select_picks(_scores(spark, tables_dir), start_date, end_date, confidence_threshold)


def stake_tiers(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Picks with a stake from their probability tier."""
    return picks.stake_tiers(select_picks(spark, tables_dir, **kw))


def settle_picks(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Staked picks settled against race results."""
    return picks.settle_picks(stake_tiers(spark, tables_dir, **kw), load_runners(spark, tables_dir))


def settle_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bet ledger against stored results: what each bet should pay, and which were paid wrongly."""
    return picks.settle_bets(read_table(spark, tables_dir, "bet_ledger"), read_table(spark, tables_dir, "race_entries"))


def pick_summary(spark: SparkSession, tables_dir: str, bankroll: float = 100000.0, **kw) -> DataFrame:
    """Totals, rates, ROI and remaining bankroll of settled picks."""
    return picks.pick_summary(settle_picks(spark, tables_dir, **kw), bankroll)


def backtest(spark: SparkSession, tables_dir: str, start_date: str = "2025-01-01", end_date: str = "2025-12-31",
             confidence_threshold: float = 0.3, bankroll: float = 100000.0,
             output_dir: str | None = None) -> DataFrame:
    """Pick, stake and settle over a date range, write the settled picks, and summarise them."""
    settled = settle_picks(spark, tables_dir, start_date=start_date, end_date=end_date,
                           confidence_threshold=confidence_threshold)
    out = output_dir or new_output_dir(spark, "settled_picks")
    settled.write.mode("overwrite").parquet(out)
    return picks.pick_summary(spark.read.parquet(out), bankroll)


def probability_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-three hit rate of settled picks per probability band."""
    return picks.probability_bands(settle_picks(spark, tables_dir))


def risk_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest losing streak and Sharpe ratio of settled picks."""
    return picks.risk_metrics(settle_picks(spark, tables_dir))


def confident_picks(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Each race's top runner when its mean probability is at least the threshold."""
    return picks.select_picks(_scores(spark, tables_dir), None, None, threshold, inclusive=True)


def value_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race, the most likely runner whose probability beats the odds-implied one."""
    return picks.value_picks(_scores(spark, tables_dir), load_runners(spark, tables_dir))


def daily_picks(spark: SparkSession, tables_dir: str, card_date: str | None = None) -> DataFrame:
    """One day's recommended bets, labelled HIGH or MEDIUM; default: the latest day with logged predictions and runners."""
    if card_date is None:
        logged = read_table(spark, tables_dir, "prediction_log").select("race_date").distinct()
        card_date = latest_day(read_table(spark, tables_dir, "race_entries").join(logged, "race_date", "left_semi"))
    return picks.daily_picks(_scores(spark, tables_dir), load_runners(spark, tables_dir), card_date)


def period_review(spark: SparkSession, tables_dir: str, start_date: str = "2025-01-01",
                  end_date: str = "2025-12-31") -> DataFrame:
    """Weekly review of the bet ledger."""
    return picks.period_review(read_table(spark, tables_dir, "bet_ledger"), start_date, end_date)
