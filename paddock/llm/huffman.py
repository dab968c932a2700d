"""Token ids in compact files: canonical length-limited Huffman codes, decodable block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import release_shuffles, shared_folder, ship_package, shuffle_partitions, written
from paddock.llm.text import slices
from paddock.llm.tokens import encode_with_library, library_tokenizer, memo, text_ids, tokenizer_file

LONGEST = 16
BLOCK = 1024
SLICE = 8 << 20
_ROW = "part long, turn long, doc_ids array<long>, lengths array<long>, stream binary, offsets array<long>"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length per id (0 where the count is 0) of the best prefix code with no code over ``longest`` bits.

    Package-merge: each level joins the ids with pairs of the level below, in
    order of weight. Walking back from the 2n - 2 lightest entries counts how
    often each id was used, which is its length.
    """
    ids = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    longest = max(longest, int(len(ids) - 1).bit_length())
    ids = ids[np.argsort(counts[ids], kind="stable")]
    leaves, below, levels = counts[ids].astype(np.float64), np.zeros(0), []
    for _ in range(longest):
        pairs = below[: len(below) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(leaves))
        below = both[order]
    used = 2 * len(ids) - 2
    for leaf in reversed(levels):
        own = int(leaf[:used].sum())
        lengths[ids[:own]] += 1
        used = 2 * (used - own)
    return lengths


class Code:
    """Canonical codes: ids of one length have consecutive codes in id order, shorter codes come first."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.longest = lengths.astype(np.int64), max(int(lengths.max(initial=1)), 1)
        ids = np.flatnonzero(lengths)
        ids = ids[np.lexsort((ids, lengths[ids]))]
        span = 1 << (self.longest - self.lengths[ids])
        starts = np.cumsum(span) - span
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = starts >> (self.longest - self.lengths[ids])
        pad = (1 << self.longest) - int(span.sum())
        self.id_at = np.concatenate([np.repeat(ids, span), np.zeros(pad, np.int64)]).astype(np.uint32)
        self.length_at = np.concatenate([np.repeat(self.lengths[ids], span), np.ones(pad, np.int64)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream, and the bit offset of every ``BLOCK``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        length = self.lengths[ids]
        ends = np.cumsum(length)
        at = ends - length
        unit = at >> 5
        bits = self.codes[ids] << (64 - (at & 31) - length).astype(np.uint64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(unit)) + 1])
        sums, out = np.add.reduceat(bits, first), np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
        out[unit[first]] += sums >> np.uint64(32)
        out[unit[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], at[::BLOCK]

    def decode(self, stream: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """All ids of a stream: every block is read from its own offset, one table look-up per id, all blocks at once."""
        data = np.frombuffer(stream + bytes(BLOCK * self.longest // 8 + 8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, out = offsets.astype(np.int64), np.empty((min(BLOCK, count), len(offsets)), np.uint32)
        for ids in out:
            code = (window[at >> 3] >> (32 - self.longest - (at & 7)).astype(np.uint32)) & ((1 << self.longest) - 1)
            ids[:] = self.id_at[code]
            at += self.length_at[code]
        return out.T.ravel()[:count]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1) -> None:
    """Encode all texts and write their ids to ``folder`` in ascending order of doc_id (null first, ties by text).

    ``folder/codes`` holds the code length of every id that occurs, and
    ``folder/ids`` rows of about 8 MB of text each: the row's place, its
    documents and their lengths, the coded ids, and the bit offset of every
    block of 1,024 ids. ``end_id`` closes every document, so a null or empty
    text is that one id.

    Texts are put in order and encoded once. Their plain ids are kept in a
    written table while all ids are counted, as the codes depend on the counts.
    """
    spark = docs.sparkSession
    held = shared_folder(spark)
    definition = tokenizer_file(tokenizer_path)
    size = max(library_tokenizer(definition).get_vocab_size(with_added_tokens=True), end_id + 1)
    plain = "<u2" if size <= 1 << 16 else "<u4"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for turn, batch in enumerate(slices(batches, "text", SLICE)):
            ids, first = text_ids(batch.column("text"), memo(encode_with_library, definition))
            ids = np.insert(ids, first[1:], end_id).astype(plain)
            yield _row(part, turn, batch.column("doc_id").to_pylist(), (np.diff(first) + 1).tolist(), ids.tobytes(), [])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    rows = written(ordered.mapInArrow(tokenize, _ROW), held, "plain")
    release_shuffles(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for stream in batch.column("stream"):
                total += np.bincount(np.frombuffer(stream.as_py(), plain), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], names=["id", "n"])

    found = rows.select("stream").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    codes = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(codes, "id long, length int").coalesce(1).write.parquet(f"{folder}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                part, turn, doc_ids, sizes, ids = (batch.column(c)[row].as_py() for c in ("part", "turn", "doc_ids", "lengths", "stream"))
                stream, offsets = code.encode(np.frombuffer(ids, plain))
                yield _row(part, turn, doc_ids, sizes, stream, offsets.tolist())

    rows.mapInArrow(encode, _ROW).write.parquet(f"{folder}/ids")


def _row(part: int, turn: int, doc_ids: list, lengths: list[int], stream: bytes, offsets: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int64()), pa.array([turn], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
        pa.array([lengths], pa.list_(pa.int64())), pa.array([stream], pa.binary()), pa.array([offsets], pa.list_(pa.int64()))],
        names=["part", "turn", "doc_ids", "lengths", "stream", "offsets"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of written token files: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before this one; ``ids`` holds
    little-endian 32-bit integers. Only the rows' places and lengths pass
    through windows, first by part and then over one row per part.
    """
    ship_package(spark)
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max() + 1) if len(codes) else 1, np.uint8)
    lengths[codes["id"].to_numpy(np.int64)] = codes["length"]
    rows = spark.read.parquet(f"{folder}/ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                held = {c: batch.column(c)[row] for c in batch.schema.names}
                size = held["lengths"].values.to_numpy()
                ends = np.cumsum(size)
                ids = code.decode(held["stream"].as_py(), held["offsets"].values.to_numpy(), int(ends[-1])).astype("<u4")
                for a in range(0, len(size), 1024):
                    own = range(a, min(a + 1024, len(size)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([held["part"].as_py()] * len(own), pa.int64()), pa.array([held["turn"].as_py()] * len(own), pa.int64()),
                        held["doc_ids"].values.slice(a, len(own)), pa.array((ends - size)[own.start : own.stop]), pa.array(size[own.start : own.stop]),
                        pa.array([ids[ends[i] - size[i] : ends[i]].tobytes() for i in own], pa.binary())],
                        names=["part", "turn", "doc_id", "start", "n_tokens", "ids"])

    sizes = rows.select("part", "turn", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_parts"))
    earlier = Window.partitionBy("part").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.withColumn("_turns", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(parts, "part").drop("n")
    places = written(places, shared_folder(spark), "places")
    documents = rows.mapInArrow(decode, "part long, turn long, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(places, ["part", "turn"]).select(
        "doc_id", (F.col("start") + F.col("_parts") + F.col("_turns")).alias("start"), "n_tokens", "ids")
