"""Drop lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import shared_folder, ship_package, shuffle_partitions, written

SHORTEST = 40
MOST_DOCUMENTS = 5
BATCHES = 8
FAN = 4
SPACES = " \t\n\x0b\x0c\r"
_LOWER = {c: c + 32 for c in range(65, 91)}


def line_key(line: str, shortest: int = SHORTEST) -> bytes | None:
    """Digest of a line without outer white space and with A-Z in lower case; none for short lines."""
    bare = line.strip(SPACES)
    return hashlib.md5(bare.translate(_LOWER).encode()).digest() if len(bare) >= shortest else None


def long_lines(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every long line of every document once: doc_id and key."""
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                own = {line_key(line, shortest) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, key binary")


class LineRuns:
    """Lines met so far and the document that holds each, as sorted runs in levels.

    A batch is joined against the runs bucket by bucket, keeps the lines that
    none of them has, and adds those as a run of its own. ``FAN`` runs of one
    level are merged into one of the next, so a line is rewritten only as
    often as there are levels. All runs have the same buckets, so only the
    batch is shuffled. Runs lie in ``folder``, on storage that all executors share.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.buckets = spark, folder, shuffle_partitions(spark)
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (doc_id, key); of a new line's documents, the largest doc_id holds it."""
        new = lines.groupBy("key").agg(F.max("doc_id").alias("holder"))
        for run in [r for level in self.levels for r in level]:
            new = new.join(self.spark.table(run), "key", "left_anti")
        self.levels[0].append(self._write(new))
        self._compact()

    def holders(self) -> DataFrame:
        """All lines met: key and holder."""
        return self.spark.read.schema("key binary, holder long").parquet(
            *[f"{self.folder}/{run}" for level in self.levels for run in level])

    def close(self) -> None:
        """Take the runs out of the session's catalogue; their files stay."""
        for run in [r for level in self.levels for r in level]:
            self.spark.sql(f"DROP TABLE {run}")

    def _compact(self) -> None:
        for turn, level in enumerate(self.levels):
            if len(level) >= FAN:
                if turn + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[turn + 1].append(self._write(reduce(DataFrame.unionByName, map(self.spark.table, level))))
                for run in level:
                    self.spark.sql(f"DROP TABLE {run}")
                self.levels[turn] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key").option(
            "path", f"{self.folder}/{name}").saveAsTable(name)
        return name


def drop_common_lines(docs: DataFrame, shortest: int = SHORTEST, documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Every document without the long lines that at least ``documents`` documents have.

    Lines are compared without outer white space and with A-Z in lower case.
    The document with the largest doc_id keeps the line, every time it has it.
    Documents are taken in batches from the largest doc_id down, so the first
    batch with a line names its holder. Null and empty texts are one empty
    line. Rows that share a doc_id count as documents of their own, but keep
    or lose a line together; rows without a doc_id come last.

    Returns doc_id, n_lines, n_dropped, kept (the lines left, joined by line ends).
    """
    spark = docs.sparkSession
    folder = shared_folder(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lines = written(long_lines(docs, shortest), folder, "lines")
    common = lines.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= documents)
    common = written(lines.join(common, "key", "left_semi"), folder, "common")

    runs = LineRuns(spark, folder)
    cuts = sorted(set(common.approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01)), reverse=True)
    place = F.lit(0)
    for cut in cuts:
        place = place + (F.coalesce(F.col("doc_id") < cut, F.lit(True))).cast("int")
    for batch in range(len(cuts) + 1):
        runs.add(common.where(place == batch))
    runs.close()

    lost = common.join(runs.holders(), "key").where(~F.col("doc_id").eqNullSafe(F.col("holder")))
    lost = lost.groupBy(F.col("doc_id").alias("_lost_id")).agg(F.collect_set("key").alias("lost"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, lost in zip(batch.column("text"), batch.column("lost"), strict=True):
                own = (text.as_py() or "").split("\n")
                gone = set(lost.as_py() or ())
                left = [line for line in own if line_key(line, shortest) not in gone] if gone else own
                n_lines.append(len(own))
                n_dropped.append(len(own) - len(left))
                kept.append("\n".join(left))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                              pa.array(kept, pa.string())], names=["doc_id", "n_lines", "n_dropped", "kept"])

    marked = docs.join(lost, F.col("doc_id").eqNullSafe(F.col("_lost_id")), "left").select("doc_id", "text", "lost")
    return marked.mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, kept string")
