"""Model inputs, estimators and scoring on Spark ML.

Feature vectors are built from named columns (nulls as 0.0) and handed to
Spark ML's tree ensembles and logistic regression. Class weighting is a weight
column; probabilities are read out of the probability vector as plain doubles,
so evaluation and ensembling stay DataFrame expressions.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import prepare
from paddock.session import concurrently

SEED = 42
TREE_TUNING = {"maxMemoryInMB": 1024, "cacheNodeIds": True}
"""Execution settings for tree learners: larger node batches mean fewer Spark jobs per tree level.
They change how training is scheduled, not the model's hyperparameters."""
FOREST_TUNING = {"maxMemoryInMB": 256, "cacheNodeIds": True}
"""The same for forests, of which ``fit_forest`` fits one part per core at a time: each task may hold this much."""
PART_TREES = 25
PART_ROWS = 250_000
"""Most trees of a forest's part, and about how many rows one of its tasks reads."""

CORE_FEATURES = [
    "horse_age", "is_male", "horse_class_code", "race_distance", "total_horses", "horse_weight",
    "race_grade_code", "track_condition_code", "weather_code", "prev_total_races", "prev_5_avg_rank",
    "prev_total_avg_rank",
]
RANKING_FEATURES = CORE_FEATURES + [
    "prev_wins", "prev_top3", "prev_top5", "jockey_total_races", "jockey_total_wins", "trainer_total_races",
    "trainer_total_wins", "avg_rank_at_distance", "races_at_distance", "relative_win_rate",
    "dominance_score", "consistency_score", "distance_fitness", "momentum", "championship_probability",
]
PRECISION_FEATURES = CORE_FEATURES + [
    "horse_race_days", "horse_weight_diff", "budam_code", "budam_weight", "horse_rating", "planned_horses",
    "weight_type",
    "prev_3_avg_speed_mps", "prev_5_avg_speed_mps", "speed_improvement_trend",
    "prev_3_avg_time_same_distance", "avg_rank_at_distance", "races_at_distance",
    "prev_top3", "prev_top5", "year_top3", "year_top5",
    "prev_wins", "career_win_rate", "career_top3_rate", "year_starts", "year_win_share", "year_top3_share",
    "jockey_total_races", "jockey_total_wins", "jockey_year_races", "jockey_year_wins",
    "trainer_total_races", "trainer_total_wins", "trainer_year_races", "trainer_year_wins",
    "horse_top3_rate", "experience_score", "recent_form", "championship_rank", "is_clear_favorite",
    "time_advantage_score",
    "dominance_score", "consistency_score", "distance_fitness", "jockey_horse_synergy", "momentum",
    "championship_probability", "distance_performance_score", "speed_competitiveness",
    "practical_racing_score", "relative_win_rate",
]


def with_vector(rows: DataFrame, columns: list[str], out: str = "fv") -> DataFrame:
    """Add ``features`` (array of doubles, nulls and NaN as 0.0) and its ML vector ``out``."""
    rows = rows.withColumn("features", prepare.feature_array(columns))
    return rows.withColumn(out, array_to_vector("features"))


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Rows weighted n / (classes * class count) for every class present."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = counts.crossJoin(F.broadcast(totals)).select(label, (F.col("_n") / (F.col("_k") * F.col("_c"))).alias("w"))
    return train.join(F.broadcast(w), label)


def logistic_reg_param(train: DataFrame, c: float, weight: str = "w") -> float:
    """Spark's L2 strength equivalent to inverse regularisation ``c`` over a weighted sample."""
    total = train.agg(F.sum(weight)).first()[0] or 1.0
    return 1.0 / (c * total)


def add_prediction(model, rows: DataFrame, name: str) -> DataFrame:
    """Add what a regressor predicts, be it a forest of ``fit_forest`` or a single model."""
    if isinstance(model, PipelineModel):
        return forest_mean(model, rows, name)
    return model.transform(rows).withColumnRenamed("prediction", name)


def positive_probability(model, rows: DataFrame, features: str = "fv", name: str = "p") -> DataFrame:
    """Score ``rows`` and keep the class-1 probability as a double column."""
    scored = model.setFeaturesCol(features).transform(rows)
    return scored.withColumn(name, vector_to_array("probability")[1]).drop("rawPrediction", "probability",
                                                                          "prediction")


def fit_forest(estimator, train: DataFrame) -> PipelineModel:
    """A random forest fitted as several smaller ones side by side, which are the stages of the result.

    At each level of its trees a fit gathers the statistics of all open nodes
    from every partition. Those of deep trees are far larger than the rows, so
    more partitions mean more work. Each part therefore reads few partitions,
    and the cores are shared out among the parts. ``train`` should be cached.
    """
    trees, cores = estimator.getNumTrees(), train.sparkSession.sparkContext.defaultParallelism
    train = train.coalesce(max(1, -(-train.count() // PART_ROWS)))
    n = -(-trees // PART_TREES)
    fits = []
    for i in range(n):
        own = {estimator.numTrees: trees * (i + 1) // n - trees * i // n, estimator.seed: estimator.getSeed() + i}
        if estimator.hasParam("probabilityCol"):
            own |= {estimator.probabilityCol: f"_part{i}", estimator.rawPredictionCol: "", estimator.predictionCol: ""}
        else:
            own[estimator.predictionCol] = f"_part{i}"
        fits.append(partial(estimator.copy(own).fit, train))
    return PipelineModel(concurrently(train.sparkSession, fits, cores))


def forest_mean(forest: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Add the mean over all trees of a forest: an array of class probabilities, or the predicted value."""
    total = sum(part.getNumTrees for part in forest.stages)
    columns = [f"_part{i}" for i in range(len(forest.stages))]
    shares = [part.getNumTrees / total for part in forest.stages]
    if forest.stages[0].hasParam("probabilityCol"):
        def add(total, part):
            column, share = part
            return F.zip_with(total, vector_to_array(column), lambda x, p: x + p * share)
        zeros = F.array_repeat(F.lit(0.0), forest.stages[0].numClasses)
        mean = reduce(add, zip(columns, shares), zeros)
    else:
        mean = reduce(lambda a, b: a + b, [F.col(c) * share for c, share in zip(columns, shares)])
    return forest.transform(rows).withColumn(name, mean).drop(*columns)


def forest_importances(forest: PipelineModel) -> list[float]:
    """Feature importances over all trees of a forest; they sum to one."""
    total = sum(part.featureImportances.toArray() * part.getNumTrees for part in forest.stages)
    return (total / (total.sum() or 1.0)).tolist()


def basic_estimators(label: str = "is_winner") -> dict:
    """The basic ensemble: forest (winner weight 20), boosted trees and balanced logistic regression."""
    return {
        "forest": RandomForestClassifier(labelCol=label, featuresCol="fv", weightCol="w", numTrees=500, maxDepth=15,
                                         minInstancesPerNode=2, featureSubsetStrategy="log2", seed=SEED,
                                         **FOREST_TUNING),
        "boost": GBTClassifier(labelCol=label, featuresCol="fv", maxIter=200, maxDepth=6, stepSize=0.1, seed=SEED,
                               **TREE_TUNING),
    }


def fit_logistic(train: DataFrame, label: str, c: float, max_iter: int, features: str = "scaled_v"):
    reg = logistic_reg_param(train, c)
    lr = LogisticRegression(labelCol=label, featuresCol=features, weightCol="w", maxIter=max_iter, regParam=reg,
                            elasticNetParam=0.0, standardization=False)
    return lr.fit(train)


def rank_regressors(label: str = "final_rank") -> dict:
    return {
        "rank_forest": RandomForestRegressor(labelCol=label, featuresCol="fv", numTrees=300, maxDepth=15,
                                             featureSubsetStrategy="all", seed=SEED, **FOREST_TUNING),
        "rank_boost": GBTRegressor(labelCol=label, featuresCol="fv", maxIter=200, maxDepth=6, stepSize=0.1,
                                   lossType="squared", seed=SEED, **TREE_TUNING),
    }


def class_forest(label: str = "class_index") -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, featuresCol="fv", weightCol="w", numTrees=300, maxDepth=12,
                                  seed=SEED, **FOREST_TUNING)


def precision_estimators(label: str = "is_winner") -> dict:
    return {
        "forest": RandomForestClassifier(labelCol=label, featuresCol="fv", weightCol="w", numTrees=300, maxDepth=10,
                                         minInstancesPerNode=10, featureSubsetStrategy="sqrt", seed=SEED,
                                         **FOREST_TUNING),
        "boost": GBTClassifier(labelCol=label, featuresCol="fv", weightCol="w", maxIter=200, maxDepth=4,
                               stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=SEED,
                               **TREE_TUNING),
    }
