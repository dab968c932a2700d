"""Near duplicates: documents whose sets of word shingles overlap by a given share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.exchange import PACKED, pack, unpack
from paddock.llm.tables import keep_documents, shared_folder, shuffle_partitions, written
from paddock.llm.text import mix, row_windows, slices, window_hashes, words

SHINGLE = 5
PERCENT = 80
COUNTERS = 1 << 22
_CHUNK = 1 << 14
_SHIFT = np.uint64(64 - 22)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every row, A-Z in lower case; a shorter text is one shingle, an empty one has none."""
    found = words(texts, lower=True)
    at, key = row_windows(found, size)
    edges = np.searchsorted(at, found.first)
    for a, b, first, last in zip(edges.tolist(), edges[1:].tolist(), found.first.tolist(), found.first[1:].tolist(), strict=False):
        if b > a:
            yield np.unique(key[a:b])
        elif last > first:
            yield mix(window_hashes(found.hash[first:last], last - first) + np.uint64(last - first))
        else:
            yield key[:0]


def shingle_counts(docs: DataFrame, size: int = SHINGLE) -> np.ndarray:
    """How common shingles are: 4 million counters over all texts, shared by the shingles that hash to them.

    The counters only order shingles from rare to common. Any one order gives
    the same links, so shared counters and counters that stop at 255 within a
    task cost speed at most. Their number is fixed: 8 MB go to the driver and
    to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount((row_windows(words(batch.column("text"), lower=True), size)[1] >> _SHIFT).astype(np.int64), minlength=COUNTERS)
        total = np.minimum(total, 255).astype(np.uint8).reshape(-1, _CHUNK)
        held = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array([total[h].tobytes() for h in held], pa.binary())], names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts"), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_py(), np.uint8).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(
            [np.minimum(t, 65535).astype(np.uint16).tobytes() for t in total.values()], pa.binary())], names=["chunk", "counts"])

    schema = "chunk long, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition(shuffle_partitions(docs.sparkSession), "chunk").mapInArrow(add, schema)
    out = np.zeros((COUNTERS // _CHUNK, _CHUNK), np.uint16)
    for row in summed.toLocalIterator():
        out[row["chunk"]] = np.frombuffer(row["counts"], np.uint16)
    return out.ravel()


def near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """One row per document: the size of its shingle set and the group of near duplicates it belongs to.

    Two documents link when the sets' intersection has at least ``percent`` %
    of their union; a group is all documents that links connect, named by its
    smallest doc_id. Null and empty texts have no shingles and link with
    nothing. Rows that share a doc_id get one row each.

    Shingles are ordered from rare to common. Linked sets must share one of
    their first few shingles (the prefix), and at places that leave enough
    shingles behind. So documents with the same prefix and set size collapse
    into one prefix group. Pairs of prefix groups that share a prefix shingle
    are filtered by size and place, and only those left are expanded to their
    distinct sets, which are compared in full.

    As only connected documents are asked for, the sets of each prefix group are
    first compared with one set of the most central group that shares a shingle
    with theirs, and with one of their own group. Only pairs that are still
    unconnected are then compared one by one, which keeps many near copies from
    growing into all their pairs; no link between two components can be missed.

    Returns doc_id, n_shingles, component_id.
    """
    spark = docs.sparkSession
    folder, buckets = shared_folder(spark), 2 * shuffle_partitions(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    common = spark.sparkContext.broadcast(shingle_counts(docs, size))

    def prefixes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """Set size, set, prefix, and the number of the group with this prefix and size."""
        counts = common.value
        for own in shingle_sets(batch.column("text"), size):
            rare = own[np.argsort(counts[(own >> _SHIFT).astype(np.int64)], kind="stable")]
            prefix = rare[: len(own) - -(-percent * len(own) // 100) + 1]
            yield len(own), own, prefix, _digest(prefix, len(own))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [(n, _digest(own, 1), _digest(own, 2), group) for n, own, _, group in prefixes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))],
                                             names=["doc_id", "n", "set_a", "set_b", "prefix_group"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            held = {group: prefix for n, _, prefix, group in prefixes(batch) if n}
            if held:
                sizes = np.array([len(p) for p in held.values()])
                yield pack(mix(np.concatenate(list(held.values()))), np.repeat(np.fromiter(held, np.int64), sizes),
                           np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes), buckets)

    def match(table: pa.Table) -> pa.Table:
        """Shingles of one bucket that the prefixes of several groups hold."""
        rows = [unpack(table, r) for r in range(table.num_rows)]
        key, group, place = (np.concatenate([r[i] for r in rows]) for i in range(3))
        order = np.lexsort((group, key))
        key, group, place = key[order], group[order], place[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
        key, group, place = key[new], group[new], place[new]
        same = key[1:] == key[:-1]
        several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        shared = key[several].astype(np.int64) + (table.column("bucket")[0].as_py() << 32)
        return pa.table({"shingle": shared, "prefix_group": group[several], "place": place[several].astype(np.int64)})

    signed = written(docs.mapInArrow(sign, "doc_id long, n long, set_a long, set_b long, prefix_group long"), folder, "signed")
    sets = written(signed.where("n > 0 and doc_id is not null").groupBy("n", "set_a", "set_b", "prefix_group").agg(
        F.min("doc_id").alias("id")), folder, "sets")
    groups = sets.groupBy("prefix_group").agg(F.first("n").alias("n"), F.min("id").alias("lead"))
    shared = docs.mapInArrow(entries, PACKED).groupBy("bucket").applyInArrow(match, "shingle long, prefix_group long, place long")
    lists = written(shared.join(groups, "prefix_group"), folder, "lists")

    centre = lists.groupBy("shingle").agg(F.min(F.struct("place", "lead", "n", "prefix_group")).alias("other"))
    near = lists.join(centre, "shingle").where(F.col("prefix_group") != F.col("other.prefix_group")).where(
        _can_link(F.col("n"), F.col("place"), F.col("other.n"), F.col("other.place"), percent))
    near = near.select("prefix_group", F.col("other.lead").alias("lead")).unionByName(groups.select("prefix_group", "lead")).distinct()
    near = near.join(sets.select("prefix_group", "id"), "prefix_group").where("id != lead")
    first = written(near.select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct(), folder, "central")
    texts = written(_texts_of(docs, first), folder, "texts")
    links = written(_linked(first, texts, percent, size), folder, "central-links")
    found = components(links, folder, "central")

    members = written(sets.select("prefix_group", "id").join(found, "id", "left").withColumn(
        "component", F.coalesce("component", "id")), folder, "members")
    spread = members.groupBy("prefix_group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    labelled = lists.join(spread, "prefix_group")
    open_lists = labelled.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least != most")
    labelled = written(labelled.join(open_lists.select("shingle"), "shingle"), folder, "open")
    a, b = (labelled.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("prefix_group", "n", "place", "low", "high"))) for side in "ab")
    pairs = a.join(b, (a["shingle"] == b["shingle"]) & (F.col("prefix_group_a") < F.col("prefix_group_b")) & (
        F.least("low_a", "low_b") != F.greatest("high_a", "high_b")) & _can_link(
        F.col("n_a"), F.col("place_a"), F.col("n_b"), F.col("place_b"), percent))
    within = spread.where("low != high").select(F.col("prefix_group").alias("prefix_group_a"), F.col("prefix_group").alias("prefix_group_b"))
    pairs = pairs.select("prefix_group_a", "prefix_group_b").distinct().unionByName(within)
    a, b = (members.select(*(F.col(c).alias(f"{c}_{side}") for c in members.columns)) for side in "ab")
    across = pairs.join(a, "prefix_group_a").join(b, "prefix_group_b").where("component_a != component_b")
    across = across.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
    across = written(across.join(first, ["a", "b"], "left_anti"), folder, "across")
    more = _linked(across, written(_texts_of(docs, across), folder, "more-texts"), percent, size)
    found = components(links.unionByName(more), folder, "all")

    named = sets.join(found, "id", "left").select("n", "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return signed.join(named, ["n", "set_a", "set_b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _digest(values: np.ndarray, salt: int) -> int:
    total = mix(values ^ np.uint64(salt * 0x9E3779B9)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(salt)]))[0].astype(np.int64))


def _can_link(n_a: Column, place_a: Column, n_b: Column, place_b: Column, percent: int) -> Column:
    """Whether enough shingles are left from these places on, if this is the first shingle that both sets have."""
    least = F.ceil(percent * (n_a + n_b) / (100 + percent) - 1e-9)
    return (n_a - place_a >= least) & (n_b - place_b >= least)


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("id")).select("id", "text")


def _linked(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs whose whole sets overlap enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", 4 << 20):
            keep = []
            for one, other in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with its own columns."""
    return keep_documents(docs, near_duplicates(docs, percent, size).where("component_id = doc_id or doc_id is null"))
