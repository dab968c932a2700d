"""Data-quality and summary reports over the stored tables.

Each job takes a session and the folder holding the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import RK
from paddock.operators import audit, field, profile
from paddock.plans.features import FIELD_INPUTS, analysis_rows, card_scan, stored_starts
from paddock.sources.tables import STORED_TABLES, load_races, load_runners, read_table

ENTRY_KEYS = ["race_date", "meet_code", "race_id", "horse_id", "updated_at"]
ENTRY_GROUPS = {
    # group name -> columns of the stored runners table
    "race": ["race_date", "meet_code", "race_id"],
    "people": ["jk_no", "trainer_id"],
    "horse": ["horse_id", "horse_race_days", "horse_weight", "horse_weight_diff", "horse_rating"],
    "start": ["entry_number", "budam", "budam_weight", "win_odds"],
    "result": ["final_rank", "finish_time", "race_time"],
}


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "race_entries")


def null_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing cells in the stored runners table, banded."""
    return profile.null_overview(_entries(spark, tables_dir))


def null_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count, share, type, distinct values and samples per column with gaps."""
    return profile.null_by_column(_entries(spark, tables_dir))


def null_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of missing cells per row."""
    return profile.null_by_row(_entries(spark, tables_dir))


def null_problem_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns at least half missing; those over half are drop candidates."""
    return profile.null_problem_columns(_entries(spark, tables_dir))


def null_worst_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the most missing cells."""
    return profile.null_worst_rows(_entries(spark, tables_dir), ENTRY_KEYS)


def null_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-cell patterns of the twenty most-missing columns for every tenth row."""
    return profile.null_matrix(_entries(spark, tables_dir), ENTRY_KEYS)


def null_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing share per feature group over analysis rows with racing features."""
    members = [c for group in profile.FEATURE_GROUPS.values() for c in group]
    rows = field.smoothed_rates(analysis_rows(spark, tables_dir, [*FIELD_INPUTS, *members]))
    rows = field.racing_features(rows, scaled=False, size=stored_starts(spark, tables_dir))  # no value is missing for want of scaling
    return profile.null_by_group(rows)


def null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole missing-data analysis of the runners table as one long table of sections.

    Sections: overview, column, group (of runner columns), problem, row and
    worst; each row holds its section name, a subject and the section's values
    as JSON text.
    """
    e = _entries(spark, tables_dir)
    parts = [
        ("overview", profile.null_overview(e), F.lit("table")),
        ("column", profile.null_by_column(e), F.col("column")),
        ("group", profile.null_by_group(e, ENTRY_GROUPS).where(F.col("column").isNull()), F.col("group_name")),
        ("problem", profile.null_problem_columns(e), F.col("column")),
        ("row", profile.null_by_row(e), F.col("nulls_per_row").cast("string")),
        ("worst", profile.null_worst_rows(e, ENTRY_KEYS), F.col("position").cast("string")),
    ]
    frames = [df.select(F.lit(name).alias("section"), subject.alias("subject"),
                        F.to_json(F.struct(*df.columns)).alias("values")) for name, df, subject in parts]
    return reduce(DataFrame.unionByName, frames)


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact missing counts and approximate distinct counts of the largest table."""
    return profile.approx_column_profile(_entries(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row counts of the six stored tables, repeats included."""
    frames = [read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in STORED_TABLES]
    return reduce(DataFrame.unionByName, frames)


def latest_entries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most recent stored runners by race date."""
    order = [F.col("race_date").desc(), F.col("meet_code").desc(), F.col("race_id").desc(),
             F.col("horse_id").asc(), F.col("updated_at").desc()]
    top = _entries(spark, tables_dir).select(*RK, "horse_id", "final_rank", "updated_at").orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", *RK, "horse_id", "final_rank", "updated_at")


def refetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed or skipped pages that must be fetched again."""
    return audit.refetch_pages(read_table(spark, tables_dir, "result_pages"), read_table(spark, tables_dir, "profile_pages"))


def data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults of the stored tables that would spoil training: nine checks with counts and shares."""
    return audit.data_quality(*[read_table(spark, tables_dir, t) for t in ("race_entries", "races", "horses", "jockeys", "trainers")])


def latest_masters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most recently updated horses, jockeys and trainers; rows that never were updated are left out."""
    parts = []
    for kind, table, key, name in (("horse", "horses", "horse_id", "name"), ("jockey", "jockeys", "jk_no", "name"),
                                   ("trainer", "trainers", "trainer_id", "trainer_name")):
        rows = read_table(spark, tables_dir, table).where(F.col("updated_at").isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(name).alias("name"), "updated_at")
        parts.append(rows.orderBy(F.desc("updated_at"), "id").limit(k))
    order = Window.partitionBy("kind").orderBy(F.desc("updated_at"), "id")
    return reduce(DataFrame.unionByName, parts).select(
        "kind", F.row_number().over(order).cast("int").alias("position"), "id", "name", "updated_at")


def card_summary(spark: SparkSession, tables_dir: str, card_date: str | None = None) -> DataFrame:
    """Rows, distinct races and distinct horses on one race day's card (default: the latest day's)."""
    card = card_scan(spark, tables_dir, card_date)
    return card.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*RK).alias("races"),
                    F.count_distinct("horse_id").alias("horses"))


def entry_summary(spark: SparkSession, tables_dir: str, since: str = "2025-01-01") -> DataFrame:
    """Since a date: runner count, distinct horses and runner-weighted mean field size."""
    runners = load_runners(spark, tables_dir).where(F.col("race_date") >= F.lit(since).cast("date"))
    rows = runners.join(load_races(spark, tables_dir).select(*RK, "total_horses"), RK, "left")
    return rows.agg(F.count(F.lit(1)).alias("total_races"), F.count_distinct("horse_id").alias("distinct_horses"),
                    F.avg("total_horses").alias("avg_field_size"))


def top_jockeys_by_wins(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Jockeys with the most career wins and their win percentage."""
    j = read_table(spark, tables_dir, "jockeys").where(F.col("total_wins").isNotNull())
    j = j.withColumn("win_rate_pct", 100 * F.col("total_wins")
                     / F.greatest(F.coalesce(F.col("total_races"), F.lit(1)), F.lit(1)))
    order = [F.col("total_wins").desc(), F.col("jk_no").asc()]
    top = j.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "jk_no", "name", "total_wins", "total_races", "win_rate_pct")


def top_jockeys_by_rate(spark: SparkSession, tables_dir: str, k: int = 10, min_starts: int = 100) -> DataFrame:
    """Jockeys with the best career win percentage among those with enough starts."""
    j = read_table(spark, tables_dir, "jockeys").where(
        (F.col("total_races") >= min_starts) & F.col("total_wins").isNotNull())
    j = j.withColumn("win_rate_pct", 100 * F.col("total_wins") / F.col("total_races"))
    order = [F.col("win_rate_pct").desc(), F.col("jk_no").asc()]
    top = j.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "jk_no", "name", "total_wins", "total_races", "win_rate_pct")
