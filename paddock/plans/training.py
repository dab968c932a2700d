"""Training, tuning and scoring jobs on Spark ML.

Training rows are the analysis rows of a date range with a result and at
least three earlier starts, split by date (the boundary date goes wholly to
test). Category codes, medians and scaling are fitted on the training split
only and saved with the models, so scoring applies the same values.

Each job saves its bundle under the session's shared folder
(``<shared>/paddock/models/<tables key>/<name>``): Spark ML models, the fitted
tables and a JSON description with the feature list, threshold, weights,
metrics and the date the bundle is valid from.
"""

from __future__ import annotations

import hashlib
import json
from datetime import date, timedelta
from functools import partial, reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.operators import evaluate, field, history, models, picks, prepare, tuning
from paddock.operators.oversample import oversample as smote
from paddock.operators.predictions import CONFIDENT_LABEL, HOLD_LABEL, NOVICE_LABEL, threshold_search
from paddock.plans.features import _rated, card_scan, latest_card
from paddock.session import concurrently, new_output_dir, reuse, shared_dir
from paddock.sources.tables import load_runners, read_table

TRAIN_RANGE = ("2024-01-01", "2024-12-31")
WINNER_MODELS = ["forest", "boost", "logistic"]
MODEL_COLUMNS = ["model_name", "accuracy", "precision", "recall", "f1", "auc"]


def model_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/paddock/models/{key}/{name}"


def _write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta, default=str),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(path + "/meta")


def read_meta(spark: SparkSession, path: str) -> dict | None:
    """The saved description of a bundle, or None where no bundle was saved."""
    try:
        saved = spark.read.text(path + "/meta")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(saved.first()[0])


def tables_stamp(spark: SparkSession, tables_dir: str) -> str:
    """A value that changes when any file of the training tables does; reads no column."""
    files = reduce(DataFrame.unionByName, [
        read_table(spark, tables_dir, name).select("_metadata.file_path", "_metadata.file_size",
                                                   "_metadata.file_modification_time")
        for name in ("race_entries", "races", "horses", "jockeys", "trainers")])
    return str(files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])


def current_meta(spark: SparkSession, tables_dir: str, name: str) -> dict | None:
    """The description of a saved bundle that was trained on the tables as they are now, else None."""
    meta = read_meta(spark, model_dir(spark, tables_dir, name))
    return meta if meta and meta.get("trained_on") == tables_stamp(spark, tables_dir) else None


def model_rows(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Analysis rows (all, or one race day's) with smoothed rates, racing features, popularity and allowance code."""
    rows = _rated(spark, tables_dir)
    if day:
        rows = rows.where(F.col("race_date") == F.lit(day).cast("date"))
    rows = field.racing_features(rows)
    return rows.withColumn("popularity_score", prepare.popularity_score()) \
        .withColumn("budam_code", prepare.budam_code())


def training_split(spark: SparkSession, tables_dir: str, start: str, end: str,
                   rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Training rows of a date range with ``split`` and category codes fitted on the training split.

    Only what the range needs is written, so that the races of other years are not dealt out for field features.
    """
    rows = rows if rows is not None else model_rows(spark, tables_dir)
    scan = reuse(prepare.training_rows(rows, start, end, 3))
    split = prepare.time_split(scan)
    codes = prepare.fit_codes(split.where(F.col("split") == "train"))
    data = prepare.apply_codes(split, codes)
    return reuse(data), codes


def _long_scores(scored: DataFrame, names: list[str], label: str = "is_winner") -> DataFrame:
    parts = [scored.select(F.lit(n).alias("model_name"), F.col("p_" + n).alias("p"), label) for n in names]
    return reduce(DataFrame.unionByName, parts)


def binary_report(long: DataFrame, threshold: float = 0.5, label: str = "is_winner") -> DataFrame:
    """Accuracy, precision, recall and F1 at ``p > threshold`` and exact AUC per model."""
    metrics = evaluate.confusion_metrics(long, ["model_name"], F.col("p") > threshold, F.col(label) == 1)
    auc = evaluate.roc_auc(long, ["model_name"], "p", label).select("model_name", "auc")
    return metrics.join(auc, "model_name", "left").select(*MODEL_COLUMNS)


def _scaled(rows: DataFrame, scaler: DataFrame) -> DataFrame:
    out = prepare.apply_scaler(rows, scaler, "features", "scaled")
    return out.withColumn("scaled_v", array_to_vector("scaled"))


def _fit_basic(train: DataFrame, width: int):
    estimators, scaler = models.basic_estimators(), reuse(prepare.fit_scaler(train, width))
    weighted = train.withColumn("w", F.when(F.col("is_winner") == 1, 20.0).otherwise(1.0))
    scaled = models.balanced_weights(_scaled(train, scaler), "is_winner")
    return (*concurrently(train.sparkSession, [
        lambda: models.fit_forest(estimators["forest"], weighted),
        lambda: estimators["boost"].fit(train),
        lambda: models.fit_logistic(scaled, "is_winner", c=1.0, max_iter=1000),
    ]), scaler)


def _save_basic(spark: SparkSession, tables_dir: str, path: str, fitted: tuple, codes: DataFrame, train: DataFrame,
                meta: dict) -> None:
    """Write the basic models with the codes, scaling and medians of their own training rows."""
    *fits, scaler = fitted
    for name, model in zip(("forest", "boost", "logistic"), fits):
        model.write().overwrite().save(f"{path}/{name}")
    codes.write.mode("overwrite").parquet(path + "/codes")
    scaler.write.mode("overwrite").parquet(path + "/scaler")
    numeric = [c for c in prepare.BASIC_FEATURES if not c.endswith("_code")]
    prepare.fit_medians(train, numeric).write.mode("overwrite").parquet(path + "/medians")
    _write_meta(spark, path, {"features": prepare.BASIC_FEATURES, "threshold": 0.5,
                              "trained_on": tables_stamp(spark, tables_dir), **meta})


def _score_winners(rows: DataFrame, forest, boost, logistic, scaler: DataFrame,
                   weights: dict[str, float] | None = None) -> DataFrame:
    """Add each model's win probability and their weighted mean ``p_ensemble`` (equal weights by default)."""
    out = models.forest_mean(forest, rows, "p_forest").withColumn("p_forest", F.col("p_forest")[1])
    out = models.positive_probability(boost, out, "fv", "p_boost")
    out = models.positive_probability(logistic, _scaled(out, scaler), "scaled_v", "p_logistic")
    weights = weights or dict.fromkeys(WINNER_MODELS, 1 / 3)
    return out.withColumn("p_ensemble", reduce(add, [F.col("p_" + name) * w for name, w in weights.items()]))


FIT_ROWS = 20_000
"""Rows for which a task of a fit's short jobs is worth starting."""


def fit_frame(df: DataFrame) -> DataFrame:
    """``df`` cached in at most one partition per core, so each of a fit's many short jobs is one wave of tasks.

    Few rows take fewer partitions: with less to do than ``FIT_ROWS``, tasks take longer to start than to run.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(min(cores, df.count() // FIT_ROWS + 1)).persist()


def _basic_data(spark: SparkSession, tables_dir: str, start: str, end: str):
    data, codes = training_split(spark, tables_dir, start, end)
    return fit_frame(models.with_vector(data, prepare.BASIC_FEATURES)), codes


def train_basic(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1],
                bundle: str | None = None) -> DataFrame:
    """Forest, boosted trees and logistic regression on the basic features; test metrics; saved bundle."""
    data, codes = _basic_data(spark, tables_dir, start, end)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    fitted = _fit_basic(train, len(prepare.BASIC_FEATURES))
    scored = reuse(_score_winners(test, *fitted).select("is_winner", "p_forest", "p_boost", "p_logistic", "p_ensemble"))
    report = reuse(binary_report(_long_scores(scored, ["forest", "boost", "logistic", "ensemble"])))
    _save_basic(spark, tables_dir, bundle or model_dir(spark, tables_dir, "basic"), fitted, codes, train,
                {"saved_for": end, "metrics": [r.asDict() for r in report.collect()]})
    data.unpersist()
    return report


def feature_importance(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0],
                       end: str = TRAIN_RANGE[1]) -> DataFrame:
    """The basic forest's feature importances, largest first (trained first when no bundle fits the tables)."""
    if current_meta(spark, tables_dir, "basic") is None:
        train_basic(spark, tables_dir, start, end)
    values = models.forest_importances(PipelineModel.load(model_dir(spark, tables_dir, "basic") + "/forest"))
    rows = [(name, float(v)) for name, v in zip(prepare.BASIC_FEATURE_NAMES, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("position", F.row_number().over(order).cast("int"))


def _ranged(name: str, start: str, end: str) -> str:
    """Bundle name of ranking models: one bundle per range of training dates."""
    return f"{name}/{start}_{end}"


def _rank_data(data: DataFrame) -> DataFrame:
    """Training and test rows with the ranking features, cached for fitting."""
    data = models.with_vector(data, models.RANKING_FEATURES)
    data = data.withColumn("class_index", (prepare.rank_class(F.col("final_rank")) - 1).cast("double"))
    return fit_frame(data.withColumn("final_rank_d", F.col("final_rank").cast("double")))


def _auc_or_zero(long: DataFrame, group: list[str]) -> DataFrame:
    out = evaluate.roc_auc(long, group, "p", "is_winner")
    return out.withColumn("auc", F.coalesce("auc", F.lit(0.0)))


def _save_metrics(spark: SparkSession, tables_dir: str, name: str, report: DataFrame, **more) -> DataFrame:
    report = reuse(report)
    _write_meta(spark, model_dir(spark, tables_dir, name), {
        "trained_on": tables_stamp(spark, tables_dir), "metrics": [r.asDict() for r in report.collect()], **more})
    return report


def train_rank_regressors(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0],
                          end: str = TRAIN_RANGE[1]) -> DataFrame:
    """Forest and boosted regressors of finishing rank: test MSE, MAE and winner AUC of 1/(rank+0.5)."""
    data, codes = training_split(spark, tables_dir, start, end)
    data = _rank_data(data)
    report = _rank_regressors(spark, tables_dir, data, codes, start, end)
    data.unpersist()
    return report


def _rank_regressors(spark: SparkSession, tables_dir: str, data: DataFrame, codes: DataFrame, start: str,
                     end: str) -> DataFrame:
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    path = model_dir(spark, tables_dir, _ranged("rank_regressors", start, end))
    estimators = models.rank_regressors("final_rank_d")
    fitted = concurrently(spark, [lambda: models.fit_forest(estimators["rank_forest"], train),
                                  lambda: estimators["rank_boost"].fit(train)])
    parts = []
    for name, model in zip(estimators, fitted):
        model.write().overwrite().save(f"{path}/{name}")
        pred = models.add_prediction(model, test, "pred")
        parts.append(pred.select(F.lit(name).alias("model_name"), "final_rank", "is_winner", "pred",
                                 (1 / (F.col("pred") + 0.5)).alias("p")))
    codes.write.mode("overwrite").parquet(path + "/codes")
    long = reuse(reduce(DataFrame.unionByName, parts))
    errors = evaluate.rank_errors(long, ["model_name"], "pred")
    out = errors.join(_auc_or_zero(long, ["model_name"]).select("model_name", "auc"), "model_name", "left")
    return _save_metrics(spark, tables_dir, _ranged("rank_regressors", start, end), out.select("model_name", "mse", "mae", "auc"))


def _fit_classes(train: DataFrame):
    """A class forest, one logistic model per class present (by class index), and their scaling."""
    scaler = reuse(prepare.fit_scaler(train, len(models.RANKING_FEATURES)))
    scaled = _scaled(train, scaler)
    present = sorted(int(r[0]) for r in train.select("class_index").distinct().collect())

    def one_class(k: int):
        labelled = scaled.withColumn("_y", (F.col("class_index") == k).cast("double"))
        return models.fit_logistic(models.balanced_weights(labelled, "_y"), "_y", c=1.0, max_iter=2000)

    balanced = models.balanced_weights(train, "class_index")
    forest, *binaries = concurrently(train.sparkSession, [lambda: models.fit_forest(models.class_forest(), balanced),
                                                          *[partial(one_class, k) for k in present]])
    return forest, dict(zip(present, binaries)), scaler


def _class_probabilities(rows: DataFrame, forest, binaries: dict, scaler: DataFrame) -> DataFrame:
    """Forest and one-vs-rest logistic probabilities of the six rank classes."""
    out = models.forest_mean(forest, _scaled(rows, scaler), "p_class_forest").withColumn(
        "p_class_forest", F.slice(F.concat("p_class_forest", F.array_repeat(F.lit(0.0), 6)), 1, 6))
    for k, model in binaries.items():
        out = models.positive_probability(model, out, "scaled_v", f"_c{k}")
    raw = F.array(*[F.col(f"_c{k}") if k in binaries else F.lit(0.0) for k in range(6)])
    total = F.aggregate(raw, F.lit(0.0), lambda a, x: a + x)
    out = out.withColumn("p_class_logistic", F.when(total > 0, F.transform(raw, lambda x: x / total))
                         .otherwise(F.array_repeat(F.lit(1.0 / 6), 6)))
    return out.drop(*[f"_c{k}" for k in binaries])


def train_rank_classifiers(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0],
                           end: str = TRAIN_RANGE[1]) -> DataFrame:
    """Six-class rank classifiers: class accuracy and AUC of the class-1 probability for winners."""
    data, _ = training_split(spark, tables_dir, start, end)
    data = _rank_data(data)
    report = _rank_classifiers(spark, tables_dir, data, start, end)
    data.unpersist()
    return report


def _rank_classifiers(spark: SparkSession, tables_dir: str, data: DataFrame, start: str, end: str) -> DataFrame:
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    forest, binaries, scaler = _fit_classes(train)
    name = _ranged("rank_classifiers", start, end)
    path = model_dir(spark, tables_dir, name)
    forest.write().overwrite().save(path + "/forest")
    for k, model in binaries.items():
        model.write().overwrite().save(f"{path}/logistic_{k}")
    scaler.write.mode("overwrite").parquet(path + "/scaler")
    scored = _class_probabilities(test, forest, binaries, scaler)
    scored = reuse(scored.withColumn("actual_class", (F.col("class_index") + 1).cast("int")))
    parts = []
    for kind in ("class_forest", "class_logistic"):
        parts.append(scored.select(F.lit(kind).alias("model_name"), F.col("p_" + kind).alias("probs"),
                                   "actual_class", "is_winner", F.col("p_" + kind)[0].alias("p")))
    long = reduce(DataFrame.unionByName, parts)
    acc = evaluate.class_accuracy(long, "probs", "actual_class", ["model_name"])
    auc = _auc_or_zero(long, ["model_name"]).select("model_name", "auc")
    return _save_metrics(spark, tables_dir, name, acc.join(auc, "model_name", "left").select(
        "model_name", "class_accuracy", "auc"), classes=list(binaries))


def _precision_frame(spark: SparkSession, tables_dir: str, data: DataFrame) -> DataFrame:
    """Rows with the precision features; a horse's totals and rates count earlier days only."""
    year = history.prior_ranked_starts(load_runners(spark, tables_dir), 365, "year_starts")
    data = data.join(year, RUNNER_KEY, "left").withColumn("_row", F.xxhash64(*RUNNER_KEY))
    data = data.withColumns({name: F.coalesce(F.try_divide(part, whole), F.lit(0.0)) for name, part, whole in (
        ("career_win_rate", F.col("prev_wins"), F.col("prev_total_races")),
        ("career_top3_rate", F.col("prev_top3"), F.col("prev_total_races")),
        ("year_win_share", F.col("year_wins"), F.col("year_starts")),
        ("year_top3_share", F.col("year_top3"), F.col("year_starts")))})
    raw = F.array(*[F.col(c).cast("double") for c in models.PRECISION_FEATURES])
    complete = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x))
    return reuse(data.withColumn("_complete", complete))


def oversample(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1],
               ratio: float = 0.15) -> DataFrame:
    """Complete training rows of the precision features plus synthetic winners up to ``ratio`` of non-winners."""
    data = _precision_frame(spark, tables_dir, training_split(spark, tables_dir, start, end)[0])
    train = data.where((F.col("split") == "train") & F.col("_complete"))
    train = models.with_vector(train, models.PRECISION_FEATURES).select(*RUNNER_KEY, "_row", "is_winner",
                                                                        "features")
    out = smote(reuse(train), ratio=ratio)
    return out.select(*RUNNER_KEY, "is_winner", "synthetic", "features")


def train_precision(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1],
                    validation_share: float = 0.2) -> DataFrame:
    """The precision ensemble: complete rows only, oversampled winners, weights and threshold tuned on a
    validation slice of the training dates; test metrics per model and for the weighted ensemble."""
    data, codes = training_split(spark, tables_dir, start, end)
    return _train_precision(spark, tables_dir, data, codes, start, end, validation_share)


def _train_precision(spark: SparkSession, tables_dir: str, data: DataFrame, codes: DataFrame, start: str, end: str,
                     validation_share: float = 0.2) -> DataFrame:
    data = _precision_frame(spark, tables_dir, data)
    fit_rows = data.where((F.col("split") == "train") & F.col("_complete"))
    tune_cut = prepare.split_cutoff(fit_rows, validation_share)
    fit_rows = fit_rows.crossJoin(F.broadcast(tune_cut))
    fit_part = fit_rows.where(F.col("race_date") < F.col("_cutoff")).drop("_cutoff")
    valid_part = fit_rows.where(F.col("race_date") >= F.col("_cutoff")).drop("_cutoff")
    numeric = [c for c in models.PRECISION_FEATURES if not c.endswith("_code")]
    medians = prepare.fit_medians(fit_part, numeric)
    train = models.with_vector(fit_part, models.PRECISION_FEATURES).select(*RUNNER_KEY, "_row", "is_winner",
                                                                           "features")
    train = fit_frame(reuse(smote(reuse(train))).withColumn("fv", array_to_vector("features")))
    estimators = models.precision_estimators()
    scaler = reuse(prepare.fit_scaler(train, len(models.PRECISION_FEATURES)))

    def weighted(rows: DataFrame, winner: float) -> DataFrame:
        return rows.withColumn("w", F.when(F.col("is_winner") == 1, winner).otherwise(1.0))

    forest, boost, logistic = concurrently(spark, [
        lambda: models.fit_forest(estimators["forest"], weighted(train, 10.0)),
        lambda: estimators["boost"].fit(weighted(train, 8.0)),
        lambda: models.fit_logistic(weighted(_scaled(train, scaler), 15.0), "is_winner", c=0.05, max_iter=2000)])

    def score(rows: DataFrame) -> DataFrame:
        rows = models.with_vector(rows, models.PRECISION_FEATURES)
        out = _score_winners(rows, forest, boost, logistic, scaler)
        return reuse(out.select("is_winner", *["p_" + name for name in names]))

    names = WINNER_MODELS
    valid = score(valid_part)
    valid_long = _long_scores(valid, names)
    prec = evaluate.confusion_metrics(valid_long, ["model_name"], F.col("p") > 0.5, F.col("is_winner") == 1)
    by_model = {r["model_name"]: r["precision"] for r in prec.collect()}
    best = max([by_model.get(n, 0.0) for n in names] + [0.0])
    raw = {n: (1.0 if best == 0 else (0.1 if by_model.get(n, 0.0) == 0 else (by_model[n] / best) ** 2))
           for n in names}
    total = sum(raw.values())
    w = {n: raw[n] / total for n in names}
    ens = sum(F.col("p_" + n) * w[n] for n in names)
    tuned = _tune_threshold(valid.withColumn("p", ens).select("p", "is_winner"))
    test = data.where(F.col("split") == "test")
    test_scored = score(test).withColumn("p_weighted_ensemble", ens)
    long = _long_scores(test_scored, names + ["weighted_ensemble"])
    thresholds = F.when(F.col("model_name") == "weighted_ensemble", F.lit(tuned)).otherwise(F.lit(0.5))
    metrics = evaluate.confusion_metrics(long.withColumn("_t", thresholds), ["model_name"],
                                         F.col("p") > F.col("_t"), F.col("is_winner") == 1)
    auc = evaluate.roc_auc(long, ["model_name"], "p", "is_winner").select("model_name", "auc")
    report = reuse(metrics.join(auc, "model_name", "left").select(*MODEL_COLUMNS))
    path = model_dir(spark, tables_dir, _ranged("precision", start, end))
    for name, model in (("forest", forest), ("boost", boost), ("logistic", logistic)):
        model.write().overwrite().save(f"{path}/{name}")
    codes.write.mode("overwrite").parquet(path + "/codes")
    scaler.write.mode("overwrite").parquet(path + "/scaler")
    medians.write.mode("overwrite").parquet(path + "/medians")
    _write_meta(spark, path, {"features": models.PRECISION_FEATURES, "weights": w, "threshold": tuned,
                              "trained_on": tables_stamp(spark, tables_dir),
                              "saved_for": end, "metrics": [r.asDict() for r in report.collect()]})
    train.unpersist()
    return report


def _tune_threshold(rows: DataFrame) -> float:
    """The lowest grid threshold with the best winner precision on ``rows`` (0.5 when none is positive)."""
    return float(threshold_search(rows).first()["threshold"])


def tune_forest(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1],
                folds: int = 5, parallelism: int = 8) -> DataFrame:
    """Five-fold search of a 27-point forest grid with whole races per fold; the best model is refitted.

    One forest of the most trees and largest depth is fitted per fold and minimum
    node size; it scores its fold for every smaller setting too.
    """
    data, _ = _basic_data(spark, tables_dir, start, end)
    train = data.where(F.col("split") == "train").withColumn(
        "fold", (F.abs(F.xxhash64(*RK)) % folds).cast("int"))
    trees, depths, splits = [100, 200, 300], [8, 10, 12], [2, 5, 10]
    folder = new_output_dir(spark, "forest-search")

    def forest(n: int, depth: int, split: int) -> RandomForestClassifier:
        return RandomForestClassifier(labelCol="is_winner", featuresCol="fv", seed=models.SEED, numTrees=n,
                                      maxDepth=depth, minInstancesPerNode=split, **models.TREE_TUNING)

    def fold_scores(split: int, fold: int) -> DataFrame:
        model = forest(max(trees), max(depths), split).fit(train.where(F.col("fold") != fold))
        held_out = train.where(F.col("fold") == fold).select("fold", "is_winner", "fv")
        scored = tuning.setting_scores(spark, model, held_out, trees, depths, f"{folder}/{split}-{fold}")
        return scored.drop("fv").withColumn("min_split", F.lit(split))

    parts = concurrently(spark, [partial(fold_scores, m, k) for m in splits for k in range(folds)], parallelism)
    setting = ["num_trees", "max_depth", "min_split"]
    aucs = evaluate.roc_auc(reduce(DataFrame.unionByName, parts), [*setting, "fold"])
    found = {tuple(r[c] for c in setting): r["mean_auc"]
             for r in aucs.groupBy(*setting).agg(F.avg("auc").alias("mean_auc")).collect()}
    rows = [(n, d, m, found.get((n, d, m))) for n in trees for d in depths for m in splits]
    best = min(rows, key=lambda r: (-(r[3] or 0.0), *r[:3]))
    forest(*best[:3]).fit(train).write().overwrite().save(model_dir(spark, tables_dir, "tuned_forest"))
    data.unpersist()
    return spark.createDataFrame([(*r, r == best) for r in rows],
                                 "num_trees int, max_depth int, min_split int, mean_auc double, best boolean")


def rolling_retrain(spark: SparkSession, tables_dir: str, as_of: str = "2025-11-01", force: bool = False,
                    bundle_date: str | None = None, window_days: int = 180, max_age_days: int = 30,
                    min_auc: float = 0.6) -> DataFrame:
    """Retrain the winner ensemble on the last ``window_days`` when forced or stale; keep it if AUC > ``min_auc``.

    ``bundle_date`` defaults to the date that the saved bundle was made for.
    """
    day = date.fromisoformat(as_of)
    start, end = day - timedelta(days=window_days), day - timedelta(days=1)
    path = model_dir(spark, tables_dir, "basic")
    bundle_date = bundle_date or (read_meta(spark, path) or {}).get("saved_for")
    stale = bundle_date is None or (day - date.fromisoformat(bundle_date)).days > max_age_days
    retrain = force or stale
    rows, auc, saved = 0, None, False
    if retrain:
        data, codes = _basic_data(spark, tables_dir, start.isoformat(), end.isoformat())
        rows = data.count()
        train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
        winners = train.where(F.col("is_winner") == 1).limit(1).count()
        if rows and winners and train.where(F.col("is_winner") == 0).limit(1).count():
            fitted = _fit_basic(train, len(prepare.BASIC_FEATURES))
            scored = _score_winners(test, *fitted)
            auc_row = evaluate.roc_auc(scored.select(F.lit("ensemble").alias("m"), F.col("p_ensemble").alias("p"),
                                                     "is_winner"), ["m"]).first()
            auc = None if auc_row is None else auc_row["auc"]
            saved = auc is not None and auc > min_auc
            if saved:
                _save_basic(spark, tables_dir, path, fitted, codes, train, {"saved_for": as_of, "auc": auc})
        data.unpersist()
    schema = ("as_of date, retrained boolean, window_start date, window_end date, rows bigint, auc double, "
              "saved boolean")
    return spark.createDataFrame([(day, retrain, start, end, int(rows if retrain else 0), auc, saved)], schema)


def walk_forward(spark: SparkSession, tables_dir: str, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1],
                 folds: int = 5) -> DataFrame:
    """Test the winner ensemble on consecutive periods, each with a model of all earlier race days.

    The race days are cut into ``folds`` + 1 blocks of about equally many days.
    Fold k tests on block k and learns, codes and scales on the blocks before
    it alone. A fold without rows on either side is left out; one that lacks
    winners or losers on a side has no metrics.
    """
    rows = _rated(spark, tables_dir).withColumn("popularity_score", prepare.popularity_score())
    scan = reuse(prepare.training_rows(rows, start, end, 3))
    days = scan.groupBy("race_date").agg(F.count("*").alias("rows"), F.sum("is_winner").alias("winners")).orderBy("race_date").collect()
    blocks = [[day for i, day in enumerate(days) if (folds + 1) * i // len(days) == k] for k in range(folds + 1)]

    def run(k: int) -> tuple:
        train, test = [day for block in blocks[:k] for day in block], blocks[k]
        sides = [(sum(d["rows"] for d in side), sum(d["winners"] for d in side)) for side in (train, test)]
        metrics = (None, None)
        if all(0 < winners < n for n, winners in sides):
            metrics = _test_fold(scan, train[-1]["race_date"], test[-1]["race_date"])
        return k, train[0]["race_date"], train[-1]["race_date"], test[0]["race_date"], test[-1]["race_date"], sides[0][0], sides[1][0], *metrics

    tested = [k for k in range(1, folds + 1) if blocks[k] and any(blocks[:k])]
    return spark.createDataFrame(
        concurrently(spark, [partial(run, k) for k in tested]) if tested else [],
        "fold int, train_start date, train_end date, test_start date, test_end date, train_rows bigint, test_rows bigint, "
        "auc double, top_pick_win_rate double")


def ensemble_scores(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Win probability ``p`` of ``rows`` by a winner ensemble that learns, codes and scales on ``train`` alone."""
    codes = prepare.fit_codes(train)
    train, rows = (models.with_vector(prepare.apply_codes(side, codes), prepare.BASIC_FEATURES) for side in (train, rows))
    train = fit_frame(train)
    scored = _score_winners(rows, *_fit_basic(train, len(prepare.BASIC_FEATURES)))
    scored = reuse(scored.select(*RUNNER_KEY, "entry_number", "is_winner", F.col("p_ensemble").alias("p")))
    train.unpersist()
    return scored


def _test_fold(scan: DataFrame, train_end: date, test_end: date) -> tuple[float, float]:
    """AUC and the share of races won by their most probable runner, for a model of the rows up to ``train_end``."""
    day = F.col("race_date")
    scored = ensemble_scores(scan.where(day <= train_end), scan.where((day > train_end) & (day <= test_end)))
    auc = evaluate.roc_auc(scored.withColumn("m", F.lit("ensemble")), ["m"]).first()["auc"]
    return auc, picks.top_runner(scored, "p").agg(F.avg("is_winner")).first()[0]


def ranking_models(spark: SparkSession, tables_dir: str, start: str, end: str) -> tuple[dict, tuple, DataFrame]:
    """Saved regressors by name, class models with their scaling, and category codes.

    Models that are missing or older than the tables are trained first.
    """
    names = {train: _ranged(name, start, end) for name, train in (
        ("rank_regressors", _rank_regressors), ("rank_classifiers", _rank_classifiers))}
    missing = [train for train, name in names.items() if current_meta(spark, tables_dir, name) is None]
    if missing:
        data, codes = training_split(spark, tables_dir, start, end)
        ranked = _rank_data(data)
        given = {_rank_regressors: (codes,), _rank_classifiers: ()}
        concurrently(spark, [partial(train, spark, tables_dir, ranked, *given[train], start, end)
                             for train in missing])
        ranked.unpersist()
    by_rank, by_class = (model_dir(spark, tables_dir, name) for name in names.values())
    regressors = {"rank_forest": PipelineModel.load(by_rank + "/rank_forest"),
                  "rank_boost": GBTRegressionModel.load(by_rank + "/rank_boost")}
    binaries = {k: LogisticRegressionModel.load(f"{by_class}/logistic_{k}")
                for k in read_meta(spark, by_class)["classes"]}
    classes = (PipelineModel.load(by_class + "/forest"), binaries,
               spark.read.parquet(by_class + "/scaler"))
    return regressors, classes, spark.read.parquet(by_rank + "/codes")


def score_ranking(spark: SparkSession, tables_dir: str, card_date: str | None = None, meet_code: str | None = None,
                  race_no: int | None = None, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1]) -> DataFrame:
    """Score one race day, or one track or race of it, with the saved ranking models.

    The win score sums to one per race. The models learn from ``start`` to
    ``end``; for a card within or before that range, from the year before the
    card. ``card_date`` defaults to the latest day with stored runners. A day
    without runners returns no rows without fitting any model.
    """
    card_date = card_date or latest_card(spark, tables_dir)
    card_keys = card_scan(spark, tables_dir, card_date, meet_code, race_no).select(*RUNNER_KEY)
    if card_keys.isEmpty():
        schema = ("race_date date, meet_code string, race_id int, horse_id string, entry_number int, "
                  "win_score double, score_rank int")
        return spark.createDataFrame([], schema)
    start, end = training_range(card_date, start, end)
    regressors, classes, codes = ranking_models(spark, tables_dir, start, end)
    card = reuse(model_rows(spark, tables_dir, card_date)).join(card_keys, RUNNER_KEY, "left_semi")
    scored = models.with_vector(prepare.apply_codes(card, codes), models.RANKING_FEATURES)
    for name, model in regressors.items():
        scored = models.add_prediction(model, scored, "_rank").withColumn("r_" + name, 1 / (F.col("_rank") + 0.1)).drop("_rank")
    scored = _class_probabilities(scored, *classes)
    combined = (F.col("r_rank_forest") + F.col("r_rank_boost") + F.col("p_class_forest")[0]
                + F.col("p_class_logistic")[0]) / 4
    race = Window.partitionBy(*RK)
    out = scored.withColumn("_s", combined).withColumn("win_score", F.col("_s") / F.sum("_s").over(race))
    out = out.withColumn("score_rank", field.field_rank(F.col("win_score")))
    return out.select(*RUNNER_KEY, "entry_number", "win_score", F.col("score_rank").cast("int"))


def compare_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best AUC and precision of the precision and ranking families, and the AUC improvement in percent.

    Reads the metrics saved with each family's models. A family whose models are
    missing, or older than the tables, is trained first.
    """
    precision, regressors, classifiers = (
        _ranged(name, *TRAIN_RANGE) for name in ("precision", "rank_regressors", "rank_classifiers"))
    families = {precision: lambda: _train_precision(spark, tables_dir, data, codes, *TRAIN_RANGE),
                regressors: lambda: _rank_regressors(spark, tables_dir, ranked, codes, *TRAIN_RANGE),
                classifiers: lambda: _rank_classifiers(spark, tables_dir, ranked, *TRAIN_RANGE)}
    found = {name: current_meta(spark, tables_dir, name) for name in families}
    missing = [name for name, meta in found.items() if meta is None]
    if missing:
        data, codes = training_split(spark, tables_dir, *TRAIN_RANGE)
        ranked = _rank_data(data)
        concurrently(spark, [families[name] for name in missing])
        ranked.unpersist()
        found |= {name: current_meta(spark, tables_dir, name) for name in missing}
    precision = found[precision]["metrics"]
    ranking = found[regressors]["metrics"] + found[classifiers]["metrics"]
    best_p_auc = max((m.get("auc") or 0.0) for m in precision)
    best_p_prec = max((m.get("precision") or 0.0) for m in precision)
    best_r_auc = max((m.get("auc") or 0.0) for m in ranking)
    improvement = None if best_p_auc == 0 else 100.0 * (best_r_auc - best_p_auc) / best_p_auc
    schema = "method string, best_auc double, best_precision double, auc_improvement_pct double"
    return spark.createDataFrame([("precision", best_p_auc, best_p_prec, None),
                                  ("ranking", best_r_auc, None, improvement)], schema)


def class_accuracy(spark: SparkSession, tables_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Accuracy of the most probable rank class when each horse's class probabilities come from its own
    earlier finishes (smoothed class shares over strictly earlier days); first class wins ties."""
    runners = load_runners(spark, tables_dir)
    cls = prepare.rank_class(F.col("final_rank"))
    daily = runners.groupBy("horse_id", "race_date").agg(
        *[F.count_if(cls == k).alias(f"_n{k}") for k in range(1, 7)])
    before = Window.partitionBy("horse_id").orderBy(F.unix_date("race_date")).rangeBetween(
        Window.unboundedPreceding, -1)
    prior = daily.select("horse_id", "race_date", *[F.coalesce(F.sum(f"_n{k}").over(before), F.lit(0)).alias(f"_c{k}")
                                                   for k in range(1, 7)])
    rows = runners.where(F.col("final_rank").isNotNull()).join(prior, ["horse_id", "race_date"])
    counts = F.array(*[F.col(f"_c{k}") + smoothing for k in range(1, 7)])
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    rows = rows.withColumn("probs", F.transform(counts, lambda x: x / total)).withColumn("actual", cls)
    return evaluate.class_accuracy(rows, "probs", "actual").select(F.col("rows").cast("bigint"), "class_accuracy")


def training_range(card_date: str, start: str = TRAIN_RANGE[0], end: str = TRAIN_RANGE[1]) -> tuple[str, str]:
    """The training dates for a card: the given ones if they end before it, else the year before the card."""
    day = date.fromisoformat(card_date)
    if date.fromisoformat(end) < day:
        return start, end
    return (day - timedelta(days=365)).isoformat(), (day - timedelta(days=1)).isoformat()


def score_card(spark: SparkSession, tables_dir: str, card_date: str | None = None, meet_code: str | None = None,
               race_no: int | None = None) -> DataFrame:
    """Score one race day, or one track or race of it, with the saved basic bundle.

    ``card_date`` defaults to the latest race day with stored runners. Features
    come from the full history, so the card's fields are whole and only earlier
    days count. Returns each runner's ensemble win probability, its rank within
    the race, and the confidence and novice flags. A bundle that has learned
    only from earlier days is trained first when none fits the tables.
    """
    card_date = card_date or latest_card(spark, tables_dir)
    name, meta = "basic", current_meta(spark, tables_dir, "basic")
    if meta is None or meta["saved_for"] >= card_date:
        start, end = training_range(card_date)
        name = "basic" if (start, end) == TRAIN_RANGE else _ranged("basic", start, end)
        if current_meta(spark, tables_dir, name) is None:
            train_basic(spark, tables_dir, start, end, model_dir(spark, tables_dir, name))
    path = model_dir(spark, tables_dir, name)
    return _scored_card(_card(spark, tables_dir, path, card_date, meet_code, race_no), path)


def score_precision(spark: SparkSession, tables_dir: str, card_date: str | None = None,
                    meet_code: str | None = None, race_no: int | None = None) -> DataFrame:
    """As ``score_card``, with the precision ensemble, its saved medians for missing values, and its tuned weights and threshold."""
    card_date = card_date or latest_card(spark, tables_dir)
    start, end = training_range(card_date)
    path = model_dir(spark, tables_dir, _ranged("precision", start, end))
    if current_meta(spark, tables_dir, _ranged("precision", start, end)) is None:
        train_precision(spark, tables_dir, start, end)
    rows = _precision_frame(spark, tables_dir, _card(spark, tables_dir, path, card_date, meet_code, race_no))
    medians = spark.read.parquet(path + "/medians")
    return _scored_card(rows, path, medians)


def _card(spark: SparkSession, tables_dir: str, path: str, card_date: str, meet_code: str | None,
          race_no: int | None) -> DataFrame:
    """Model rows of a race day's runners with the category codes of the bundle in ``path``.

    The features see whole fields; the track and race filters apply after them.
    """
    rows = reuse(model_rows(spark, tables_dir, card_date))
    for column, wanted in (("meet_code", meet_code), ("race_id", race_no)):
        if wanted is not None:
            rows = rows.where(F.col(column) == wanted)
    return prepare.apply_codes(rows, spark.read.parquet(path + "/codes"))


def _scored_card(rows: DataFrame, path: str, medians: DataFrame | None = None) -> DataFrame:
    """Card rows scored with the winner models, weights and threshold saved in ``path``.

    ``medians`` fill missing features; the returned columns stay as stored.
    """
    spark = rows.sparkSession
    meta = read_meta(spark, path)
    shown = ["horse_age", "is_male", "prev_total_races"]
    rows = rows.withColumn("_shown", F.struct(*shown))
    if medians is not None:
        rows = prepare.apply_medians(rows, medians, medians.columns)
    rows = models.with_vector(rows, meta["features"]).withColumns({c: F.col(f"_shown.{c}") for c in shown})
    scored = _score_winners(rows, PipelineModel.load(path + "/forest"),
                            GBTClassificationModel.load(path + "/boost"),
                            LogisticRegressionModel.load(path + "/logistic"), spark.read.parquet(path + "/scaler"),
                            meta.get("weights"))
    out = scored.withColumn("win_probability", F.col("p_ensemble"))
    out = out.withColumn("prediction_rank", field.field_rank(F.col("win_probability")).cast("int"))
    high = F.when(F.col("win_probability") > meta["threshold"], 1).otherwise(0)
    novice = F.when(F.col("prev_total_races") <= 5, 1).otherwise(0)
    out = out.withColumns({"high_confidence": high, "is_inexperienced": novice})
    return out.select(
        *RUNNER_KEY, "entry_number", "horse_name", "horse_age", "horse_class", "is_male", "final_rank",
        "prev_total_races", "win_probability", "prediction_rank", "high_confidence",
        F.when(F.col("high_confidence") == 1, CONFIDENT_LABEL).otherwise(HOLD_LABEL).alias("recommendation"),
        "is_inexperienced",
        F.when(F.col("is_inexperienced") == 1, NOVICE_LABEL).otherwise("").alias("experience_flag"))
