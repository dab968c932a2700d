"""Written intermediates in the shared folder."""

from __future__ import annotations

import gc
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHIPPED: set[str] = set()
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """A fresh folder name for one run, on storage that all executors reach; also ships the package.

    ``spark.checkpoint.dir`` names that storage. Only a local session without
    the setting falls back to a temporary folder of this machine.
    """
    ship_package(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("paddock.warehouse", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="paddock-")
        spark.conf.set("paddock.warehouse", base)
    return f"{base.rstrip('/')}/llm-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors once, so that their Python workers can import it."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parents[1]
        if package.is_dir():
            stem = Path(tempfile.mkdtemp(prefix="paddock-")) / package.name
            context.addPyFile(shutil.make_archive(str(stem), "zip", package.parent, package.name))
        _SHIPPED.add(context.applicationId)


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and go on from the files.

    Several branches can then read it without repeating its work, partition
    numbers and random choices in it stay as they are, and a lost executor
    costs no recomputation.
    """
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Free the shuffle files of steps whose results are written.

    Executors delete them once nothing in the driver's JVM refers to them any
    more, which it only notices when it collects its garbage.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def n_words(text: Column) -> Column:
    """Words of a text as a long, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def crc_rest(doc_id: Column, divisor: int) -> Column:
    """Rest of the checksum of the id's decimal digits, which deals rows into fixed folds."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(0))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``kept`` (null matches null), with the columns of ``docs``."""
    ids = kept.select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")
