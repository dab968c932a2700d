"""Forests fitted in parts, and how training rows are partitioned."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from paddock.operators import models
from paddock.plans import training


@pytest.fixture(scope="module")
def rows(spark):
    x, y = F.rand(1), F.rand(2)
    df = spark.range(600).select("id", x.alias("x"), y.alias("y"), (F.floor(x * 3)).cast("double").alias("label"))
    return df.withColumn("fv", array_to_vector(F.array("x", "y"))).repartition(6, "id").persist()


def test_a_forest_in_parts_has_all_trees_and_their_mean(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "PART_TREES", 4)
    fitted = models.fit_forest(RandomForestClassifier(featuresCol="fv", numTrees=10, maxDepth=4, seed=1), rows)
    fitted.write().overwrite().save(f"{tmp_path}/forest")
    forest = PipelineModel.load(f"{tmp_path}/forest")
    assert [part.getNumTrees for part in forest.stages] == [3, 3, 4]
    assert len({part.toDebugString.split("\n", 1)[1] for part in forest.stages}) == 3
    scored = models.forest_mean(forest, rows, "p")
    assert scored.columns == [*rows.columns, "p"]
    for i, part in enumerate(forest.stages):
        scored = part.transform(scored, {part.probabilityCol: f"v{i}"}).withColumn(f"v{i}", vector_to_array(f"v{i}"))
    for row in scored.limit(50).collect():
        for k in range(3):
            assert row["p"][k] == pytest.approx((3 * row["v0"][k] + 3 * row["v1"][k] + 4 * row["v2"][k]) / 10)
    right = scored.where(F.array_position("p", F.array_max("p")) == F.col("label") + 1).count()
    assert right > 570
    importances = models.forest_importances(forest)
    assert sum(importances) == pytest.approx(1.0) and importances[0] > importances[1]


def test_a_regression_forest_in_parts_predicts_the_mean(rows, monkeypatch):
    monkeypatch.setattr(models, "PART_TREES", 4)
    forest = models.fit_forest(RandomForestRegressor(featuresCol="fv", numTrees=6, maxDepth=5, seed=1), rows)
    assert [part.getNumTrees for part in forest.stages] == [3, 3]
    error = models.add_prediction(forest, rows, "p").agg(F.avg(F.abs(F.col("p") - F.col("label")))).first()[0]
    assert error < 0.1


def test_few_rows_are_fitted_in_few_partitions(spark, rows, monkeypatch):
    assert training.fit_frame(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(training, "FIT_ROWS", 200)
    assert training.fit_frame(rows).rdd.getNumPartitions() == min(4, spark.sparkContext.defaultParallelism)
