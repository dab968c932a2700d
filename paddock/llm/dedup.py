"""Exact duplicates by merging sorted runs of text digests in a tree."""

from __future__ import annotations

from heapq import merge
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import shared_folder, shuffle_partitions, written

FAN = 8
_ENTRY = "segment long, run long, digest binary, bare_bytes long, shorter long, anonymous boolean, doc_id long, row long, copies long"


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when they are identical without their white space. The row
    with the most code points in its original text stays, then the one with the
    smallest doc_id (null last); of rows repeated in every column one stays. A
    null text counts as empty, and all empty texts are one group.

    Every input partition becomes a run: one entry per digest with the best row
    so far, sorted by digest. Rounds of eight runs merge into one, so copies
    collapse at each level and a group of any size is one entry per run. Runs
    are cut into digest segments, which keeps a merge within one task's memory.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    spark = docs.sparkSession
    folder, segments = shared_folder(spark), shuffle_partitions(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    rows = docs.select("doc_id", F.length(text).cast("long").alias("chars"), bare.alias("bare")).select(
        "doc_id", "chars", F.octet_length("bare").cast("long").alias("bare_bytes"),
        F.unhex(F.sha2(F.col("bare").cast("binary"), 256)).alias("digest"),
        F.spark_partition_id().cast("long").alias("run"), F.monotonically_increasing_id().alias("row"))
    rows = written(rows, folder, "digests")
    order = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("anonymous"), "doc_id", "row")
    leaves = rows.groupBy("run", "digest").agg(
        F.min(order).alias("best"), F.max("bare_bytes").alias("bare_bytes"), F.count("*").alias("copies"))
    leading = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    level = leaves.select(
        F.floor(leading * segments / 2**32).cast("long").alias("segment"), "run", "digest", "bare_bytes", "best.*", "copies")
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        level = level.withColumns({"part": F.col("run"), "run": F.floor(F.col("run") / FAN).cast("long")}).groupBy("segment", "run")
        level = level.applyInArrow(_merge_runs, _ENTRY)
        runs = -(-runs // FAN)
    best = level.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"),
                        F.col("copies").alias("group_size"))
    # By way of the leaves, rows of a very large group meet their answer run by run, not all in one place.
    answers = leaves.select("run", "digest").join(best, "digest")
    return rows.join(answers, ["run", "digest"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _merge_runs(table: pa.Table) -> pa.Table:
    """Merge up to eight sorted runs; entries with one digest become the best of them."""
    entries = zip(*(table.column(c).to_pylist() for c in (
        "digest", "shorter", "anonymous", "doc_id", "row", "bare_bytes", "copies", "part")), strict=True)
    def key(e: tuple) -> tuple:
        return e[0], e[1], e[2], e[3] or 0, e[4]

    runs: dict[int, list] = {}
    for entry in entries:
        runs.setdefault(entry[7], []).append(entry)
    for run in runs.values():
        run.sort(key=key)
    out = []
    for digest, same in groupby(merge(*runs.values(), key=key), key=itemgetter(0)):
        best, *others = same
        if any(e[5] != best[5] for e in others):
            raise ValueError(f"different texts share the digest {digest.hex()}")
        out.append((digest, best[5], best[1], best[2], best[3], best[4], best[6] + sum(e[6] for e in others)))
    first = {c: [table.column(c)[0].as_py()] * len(out) for c in ("segment", "run")}
    names = ["digest", "bare_bytes", "shorter", "anonymous", "doc_id", "row", "copies"]
    columns = first | dict(zip(names, map(list, zip(*out, strict=True)), strict=True))
    types = {"digest": pa.binary(), "anonymous": pa.bool_()}
    return pa.table({k: pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()})


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns; of rows repeated in doc_id and text one stays."""
    kept = exact_copies(docs).where("kept").select(_key(F.col("doc_id"), F.col("text_sha256")).alias("_kept_key")).distinct()
    bare = F.regexp_replace(F.coalesce(docs["text"], F.lit("")), r"[\x20\x09-\x0D]+", "")
    keyed = docs.withColumn("_kept_key", _key(docs["doc_id"], F.sha2(bare.cast("binary"), 256)))
    return keyed.join(kept, "_kept_key", "left_semi").dropDuplicates(["_kept_key"]).select(
        *(F.col(f"`{c}`") for c in docs.columns))


def _key(doc_id, digest):
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("none")), digest)
