"""Stored tables and their standard clean reads.

The stored fact tables carry exact repeats and later corrections, so most jobs
start from ``latest_runners`` (one row per runner, newest version) and
``race_rows`` (one row per race key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.session import deal

STORED_TABLES = ["races", "race_entries", "horses", "jockeys", "trainers", "owners"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def nan_to_null(column: str):
    """A double column with NaN turned into null (NaN compares above every number in Spark)."""
    c = F.col(column)
    return F.when(~F.isnan(c), c)


def latest_runners(entries: DataFrame) -> DataFrame:
    """One row per runner key, the version with the greatest ``updated_at``.

    Exact repeats collapse. Equal timestamps with different values are broken by
    the remaining columns so the choice never depends on file order. A
    ``final_rank`` below 1 means no result and becomes null.

    Rows are dealt out by race before they are compared: no task sorts a whole
    input file, and a join or window by race that follows finds them in place.
    """
    rest = [c for c in entries.columns if c not in RUNNER_KEY and c != "updated_at"]
    newest = deal(entries, entries.count(), *RK).groupBy(*RUNNER_KEY).agg(F.max(F.struct("updated_at", *rest)).alias("_v"))
    out = newest.select(*RUNNER_KEY, *[F.col("_v." + c).alias(c) for c in ["updated_at", *rest]])
    out = out.withColumn("final_rank", F.when(F.col("final_rank") >= 1, F.col("final_rank")))
    return out.select(*[c for c in entries.columns])


def leading_columns(entries: DataFrame, wanted: list[str]) -> DataFrame:
    """Stored runners without the columns behind the last wanted one.

    ``latest_runners`` breaks ties by column order, so that these never decide
    about the columns before them and need not be moved.
    """
    last = max(i for i, c in enumerate(entries.columns) if c in wanted)
    return entries.select(*[c for i, c in enumerate(entries.columns) if i <= last or c in RUNNER_KEY or c == "updated_at"])


def race_rows(races: DataFrame) -> DataFrame:
    """One row per race key. Rows equal in the key are copies, so any one will do."""
    return races.dropDuplicates(RK)


def latest_day(rows: DataFrame) -> str | None:
    """The latest race date among ``rows`` as text; None if there are none."""
    day = rows.agg(F.max("race_date")).first()[0]
    return day.isoformat() if day else None


def load_runners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_runners(read_table(spark, tables_dir, "race_entries"))


def load_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_rows(read_table(spark, tables_dir, "races"))
