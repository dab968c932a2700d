"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "paddock", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (AQE on, UTC clock)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Taken from ``paddock.warehouse`` when set, else from ``spark.checkpoint.dir``.
    Both must name storage every executor can reach.
    """
    base = spark.conf.get("paddock.warehouse", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir (or paddock.warehouse) to a shared folder")
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/paddock/{name}-{uuid.uuid4().hex[:12]}"


def write_report(spark: SparkSession, path: str, **values: int | float | None) -> None:
    """Append one row of a job's figures, with the time, to the report table at ``path``."""
    columns = [F.lit(value).cast("double" if isinstance(value, float) else "bigint").alias(name)
               for name, value in values.items()]
    spark.range(1).select(F.current_timestamp().alias("reported_at"), *columns).write.mode("append").parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the files.

    Used where one intermediate feeds several branches of a plan: without it
    each branch would recompute the whole lineage. The files are compressed by
    column, a small part of the rows' size in memory, later steps open only the
    columns they need, and a lost executor does not force a recomputation.
    Partitions and their order are not kept.
    """
    path = new_output_dir(df.sparkSession, "kept")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


TASK_ROWS = 150_000
"""Runners that a task sorts in memory, with their history."""


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` for steps that sort all of a task's rows, such as windows and groups.

    ``rows`` is about how many there are. Left alone, Spark merges partitions
    until they are of a good size to read; compressed rows of that size no
    longer fit in memory once they are sorted several times, and go to disk.
    When there are more rows than one such task per core takes, their number
    of tasks therefore grows with them.
    """
    spark = df.sparkSession
    if rows <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(-(-rows // TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def row_index(df: DataFrame, name: str = "_index") -> DataFrame:
    """Number the rows 0..n-1 without moving them all to one task.

    Rows are numbered within their partition, and each partition is offset by
    the sizes of the partitions before it (a table with one row per partition).
    The partition numbers are written with the rows, so that they are stable.
    """
    df = reuse(df.withColumn("_pid", F.spark_partition_id()))
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*df.columns)) - 1)
    sizes = df.groupBy("_pid").count()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over every core when its input has fewer partitions than the cluster has cores.

    Landed pages are few, large rows; when a small landing table arrives as one
    file, its JSON parsing would otherwise run in one task. Larger inputs already
    split into enough partitions and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def concurrently(spark: SparkSession, tasks: list[Callable], width: int = 8) -> list:
    """Results of ``tasks`` in order, with up to ``width`` of them submitting Spark jobs at once.

    Model fits run many short jobs one after another; independent fits side by side keep the executors busy.
    """
    with ThreadPool(min(width, len(tasks))) as pool:
        return pool.map(lambda task: inheritable_thread_target(spark)(task)(), tasks, chunksize=1)
