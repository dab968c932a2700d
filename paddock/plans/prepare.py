"""Cleaning, labelling and model-input jobs over the analysis rows.

Jobs that read the analysis rows more than once (fit, then apply) cut the
lineage first with a reliable checkpoint in the session's shared folder, so
the history windows run once and a lost executor does not recompute them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import RUNNER_KEY
from paddock.operators import field, prepare
from paddock.operators.analysis import ANALYSIS_COLUMNS
from paddock.plans.features import analysis_rows, training_scan
from paddock.session import reuse, shared_dir, write_report
from paddock.sources.tables import load_runners, read_table


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner, top-three, rank-class and male flags for every runner."""
    horses = read_table(spark, tables_dir, "horses").select("horse_id", "gender")
    rows = load_runners(spark, tables_dir).join(horses, "horse_id", "left")
    r = F.col("final_rank")
    return rows.select(*RUNNER_KEY, F.when(r == 1, 1).otherwise(0).alias("is_winner"),
                       F.when(r <= 3, 1).otherwise(0).alias("is_top3"),
                       prepare.rank_class(r).cast("int").alias("rank_class"),
                       F.when(F.col("gender") == "수컷", 1).otherwise(0).alias("is_male"))


def cap_rank(spark: SparkSession, tables_dir: str, cap: int = prepare.RANK_CAP) -> DataFrame:
    """Finishing ranks capped at 16; nulls stay null."""
    rows = load_runners(spark, tables_dir)
    return rows.select(*RUNNER_KEY, "final_rank",
                       prepare.capped_rank(F.col("final_rank"), cap).cast("int").alias("final_rank_capped"))


def training_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows usable for training, with the capped rank."""
    return prepare.training_filter(analysis_rows(spark, tables_dir)).select(*ANALYSIS_COLUMNS)


def strict_filter(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Analysis rows with complete data, enough earlier starts and a plausible age.

    Appends rows in, rows kept and the share kept to the report table at
    ``report_dir`` (``<shared folder>/paddock/strict_filter_report`` by default).
    """
    rows = reuse(analysis_rows(spark, tables_dir))
    kept = prepare.strict_filter(rows).select(*ANALYSIS_COLUMNS)
    report = prepare.filter_report(rows, kept).first().asDict()
    report["share_kept"] = float(report["share_kept"] or 0.0)
    write_report(spark, report_dir or f"{shared_dir(spark)}/paddock/strict_filter_report", **report)
    return kept


def map_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight-allowance scheme of every runner as an integer code."""
    return load_runners(spark, tables_dir).select(*RUNNER_KEY, "budam",
                                                  prepare.budam_code().cast("int").alias("budam_code"))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows with every numeric null replaced by the column's exact median."""
    return prepare.impute_median(reuse(analysis_rows(spark, tables_dir)))


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows with numeric nulls replaced by an approximate median (rank error under 1%)."""
    return prepare.impute_median(reuse(analysis_rows(spark, tables_dir)), approx=True)


def encode_fit(spark: SparkSession, tables_dir: str, split_date: str = "2025-01-01") -> DataFrame:
    """Codes for the four category columns, fitted on rows before the split date."""
    rows = analysis_rows(spark, tables_dir)
    if split_date:
        rows = rows.where(F.col("race_date") < F.lit(split_date).cast("date"))
    return prepare.fit_codes(rows).select("column_name", "value", "code")


def encode_apply(spark: SparkSession, tables_dir: str, split_date: str = "2025-01-01") -> DataFrame:
    """Fitted codes applied to rows from the split date on; unseen values fall back."""
    rows = reuse(analysis_rows(spark, tables_dir, prepare.CATEGORY_COLUMNS).select(*RUNNER_KEY, *prepare.CATEGORY_COLUMNS))
    codes = prepare.fit_codes(rows.where(F.col("race_date") < F.lit(split_date).cast("date")))
    later = rows.where(F.col("race_date") >= F.lit(split_date).cast("date"))
    out = prepare.apply_codes(later, codes)
    return out.select(*RUNNER_KEY, *[c + "_code" for c in prepare.CATEGORY_COLUMNS])


def popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity score of every runner from its gate number."""
    return load_runners(spark, tables_dir).select(*RUNNER_KEY, "entry_number",
                                                  prepare.popularity_score().alias("popularity_score"))


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pace, weight per metre and form trend per analysis row."""
    return analysis_rows(spark, tables_dir).select(*RUNNER_KEY, *prepare.ratio_columns())


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, rank and basic features of all analysis rows, with category codes fitted on all of them."""
    rows = field.smoothed_rates(analysis_rows(spark, tables_dir))
    needed = {*RUNNER_KEY, "final_rank", "entry_number", *prepare.CATEGORY_COLUMNS, *prepare.BASIC_FEATURES}
    rows = reuse(rows.select(*[c for c in rows.columns if c in needed]))
    return prepare.model_rows(rows, prepare.fit_codes(rows))


def model_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic 19-feature vector per analysis row, nulls as 0."""
    rows = model_inputs(spark, tables_dir)
    return rows.select(*RUNNER_KEY, prepare.feature_array(prepare.BASIC_FEATURES).alias("features"))


def _split_training_rows(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Keys, rank and winner label of the training rows with their split."""
    rows = training_scan(spark, tables_dir, columns=["final_rank", "is_winner", "prev_total_races"])
    rows = reuse(rows.select(*RUNNER_KEY, "final_rank", "is_winner"))
    return prepare.time_split(rows, test_size)


def time_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Training rows split by date; the boundary date goes wholly to test."""
    return _split_training_rows(spark, tables_dir, test_size).select(*RUNNER_KEY, "split")


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, winners, winner share and most frequent ranks per split."""
    return prepare.label_balance(_split_training_rows(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic feature vectors scaled by training-row mean and population deviation."""
    inputs = model_inputs(spark, tables_dir).withColumn("features", prepare.feature_array(prepare.BASIC_FEATURES))
    rows = reuse(prepare.time_split(prepare.training_rows(inputs, "2024-01-01", "2024-12-31")
                                    .select(*RUNNER_KEY, "features")))
    scaler = prepare.fit_scaler(rows.where(F.col("split") == "train"), len(prepare.BASIC_FEATURES))
    return prepare.apply_scaler(rows, scaler).select(*RUNNER_KEY, "split", "scaled")


def class_weights(spark: SparkSession, tables_dir: str, mode: str | float = "balanced") -> DataFrame:
    """Per-class weights of the winner label over the training split."""
    train = _split_training_rows(spark, tables_dir).where(F.col("split") == "train")
    return prepare.class_weights(train, mode).select(F.col("is_winner").cast("int"), "rows", "weight")
