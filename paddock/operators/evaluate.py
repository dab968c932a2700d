"""Evaluation of scored rows: confusion-matrix metrics, ROC AUC and rank errors.

Inputs are tables of ``(group, p, label)`` rows, so the same code scores logged
predictions and freshly trained models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 1000


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def confusion_metrics(rows: DataFrame, group: list[str], predicted: Column, actual: Column) -> DataFrame:
    """Rows, accuracy, precision, recall and F1 per group; each ratio 0 on a zero denominator."""
    out = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(predicted & actual).alias("_tp"),
        F.count_if(predicted & ~actual).alias("_fp"),
        F.count_if(~predicted & actual).alias("_fn"),
        F.count_if(~predicted & ~actual).alias("_tn"),
    )
    precision = _safe_ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _safe_ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    out = out.withColumns({"accuracy": _safe_ratio(F.col("_tp") + F.col("_tn"), F.col("rows")),
                           "precision": precision, "recall": recall})
    out = out.withColumn("f1", _safe_ratio(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall")))
    return out.drop("_tp", "_fp", "_fn", "_tn")


def roc_auc(rows: DataFrame, group: list[str], score: str = "p", label: str = "is_winner",
            buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve per group; ties count one half; null with one class.

    Rows are first reduced to positives and negatives per distinct score. The
    running count of lower-scored negatives is then a two-level prefix sum: per
    score bucket (a small table) and within each bucket, so no single task has
    to walk every distinct score of a group.
    """
    s = F.col(score)
    per_score = rows.where(s.isNotNull()).groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    bucket = F.least(F.greatest(F.floor(s * buckets), F.lit(-1)), F.lit(buckets)).cast("int")
    per_score = per_score.withColumn("_b", bucket)
    per_bucket = per_score.groupBy(*group, "_b").agg(F.sum("_neg").alias("_bneg"))
    before_bucket = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_neg_before_bucket", F.coalesce(F.sum("_bneg").over(before_bucket), F.lit(0)))
    within = Window.partitionBy(*group, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_neg_before_in_bucket", F.coalesce(F.sum("_neg").over(within), F.lit(0)))
    joined = per_score.join(per_bucket.drop("_bneg"), [*group, "_b"], "inner")
    lower = F.col("_neg_before_bucket") + F.col("_neg_before_in_bucket")
    credit = F.col("_pos") * (lower + 0.5 * F.col("_neg"))
    out = joined.groupBy(*group).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                     F.sum(credit).alias("_credit"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_credit") / (F.col("positives") * F.col("negatives")))
    return out.select(*group, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def roc_auc_approx(rows: DataFrame, group: list[str], score: str = "p", label: str = "is_winner",
                   buckets: int = 10000) -> DataFrame:
    """AUC from scores grouped into ``buckets`` equal-width buckets on [0, 1].

    Pairs inside one bucket count one half, so the error is at most half the
    share of positive-negative pairs that share a bucket. Counts are exact.
    """
    s = F.col(score)
    b = F.least(F.greatest(F.floor(s * buckets), F.lit(0)), F.lit(buckets)).cast("int")
    per_bucket = rows.where(s.isNotNull()).groupBy(*group, b.alias("_b")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_lower", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    credit = F.col("_pos") * (F.col("_lower") + 0.5 * F.col("_neg"))
    out = per_bucket.groupBy(*group).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                                         F.sum(credit).alias("_credit"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_credit") / (F.col("positives") * F.col("negatives")))
    return out.select(*group, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def rank_errors(rows: DataFrame, group: list[str], predicted: str, actual: str = "final_rank") -> DataFrame:
    """Rows, mean squared and mean absolute error of a predicted rank per group."""
    d = F.col(predicted) - F.col(actual)
    return rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.avg(d * d).alias("mse"),
                                    F.avg(F.abs(d)).alias("mae"))


def threshold_sweep(rows: DataFrame, group: list[str], thresholds: list[float], score: str = "p",
                    label: str = "is_top3") -> DataFrame:
    """Precision, recall and F1 per group and threshold for ``score > threshold``.

    All thresholds are counted in one pass over the rows and then unpivoted.
    """
    s, y = F.col(score), F.col(label) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if((s > t) & y).alias(f"tp{i}"), F.count_if((s > t) & ~y).alias(f"fp{i}")]
    counts = rows.groupBy(*group).agg(F.count_if(y).alias("_p"), *aggs)
    per_t = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                               F.col(f"fp{i}").alias("fp")) for i, t in enumerate(thresholds)])
    out = counts.select(*group, "_p", F.explode(per_t).alias("_t")).select(*group, "_p", "_t.*")
    precision = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_ratio(F.col("tp"), F.col("_p"))
    out = out.select(*group, "threshold", precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", _safe_ratio(2 * F.col("precision") * F.col("recall"),
                                            F.col("precision") + F.col("recall")))


def class_accuracy(rows: DataFrame, probs: str, actual: str, group: list[str] | None = None) -> DataFrame:
    """Share of rows whose most probable class (1-based, first on ties) is the actual class."""
    predicted = F.array_position(F.col(probs), F.array_max(F.col(probs)))
    hit = F.when(predicted == F.col(actual), 1.0).otherwise(0.0)
    return rows.groupBy(*(group or [])).agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("class_accuracy"))
