"""Hard negatives: for an anchor and its nearest same-label vectors, other labels' vectors that come close, but not too close."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import shared_folder, ship_package, shuffle_partitions, written

BLOCK = 16
SHELF = 1 << 17
LEAST_SHELVES = 64
SAMPLE = 16
BITS = 3
CHUNK = 256
_NO_ROW = np.iinfo(np.int64).min
_BLOCKS = "label long, ids binary, vectors binary, low binary, high binary"
_ANSWER = "anchor long, turn int, hits array<struct<lower:long,id:long>>"
_TYPES = (pa.int64(), pa.int32(), pa.list_(pa.struct([("lower", pa.int64()), ("id", pa.int64())])))


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of small non-negative coordinates along a Hilbert curve, as rows of bytes that sort in its order.

    Neighbours on the curve are neighbours in space. The rows' coordinates are
    turned into the curve's own by undoing its rotations from the coarsest bit
    down, for all rows at once.
    """
    x = cells.astype(np.uint8).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in range(len(x)):
            set_here = x[axis] >> bit & 1 == 1
            swapped = np.where(set_here, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(set_here, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    x ^= turn
    planes = [x >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes), axis=0).T.copy()


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    held = b"".join(v.as_py() for v in column)
    return np.frombuffer(held, np.float64).reshape(-1, dims)


def candidate_blocks(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """Write ``rows`` (id, label, vector) along a Hilbert curve in small blocks; returns rows, blocks and number of dimensions.

    A block holds up to ``BLOCK`` neighbours of one label, and as its zone map
    the least and greatest value of every dimension. Shelves of neighbouring
    blocks are what a task holds at once. Shorter vectors are filled up with zeros.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shape = rows.agg(F.max(F.size("vector")), F.count("*"), F.avg(F.expr("aggregate(vector, 0D, (a, x) -> a + x * x) / greatest(size(vector), 1)"))).first()
    dims, count, spread = max(shape[0] or 1, 1), shape[1], max(shape[2] or 1.0, 1e-9) ** 0.5
    shelves = max(-(-count // SHELF), min(LEAST_SHELVES, -(-count // BLOCK)), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((batch.num_rows, dims))
            size = np.diff(batch.column("vector").offsets.to_numpy())
            vectors[np.arange(dims) < size[:, None]] = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            cells = np.clip((vectors / spread + 2) * (1 << BITS) / 4, 0, (1 << BITS) - 1).astype(np.uint8)
            keys = hilbert_keys(cells)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([k.tobytes() for k in keys], pa.binary()),
                                              pa.array([v.tobytes() for v in vectors], pa.binary())], names=["id", "label", "curve", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            vectors = _matrix(batch.column("vector"), dims)
            edges = np.flatnonzero(np.diff(label, prepend=label[:1] - 1))
            edges = [*(e for a, b in zip(edges, [*edges[1:], len(label)], strict=True) for e in range(a, b, BLOCK)), len(label)]
            own = [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]
            columns = [[int(label[s.start]) for s in own], [ids[s].tobytes() for s in own], [vectors[s].tobytes() for s in own],
                       [vectors[s].min(0).tobytes() for s in own], [vectors[s].max(0).tobytes() for s in own]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                             names=["label", "ids", "vectors", "low", "high"])

    placed = written(rows.mapInArrow(place, "id long, label long, curve binary, vector binary"), folder, "placed")
    ordered = placed.repartitionByRange(shelves, "label", "curve", "id").sortWithinPartitions("label", "curve", "id")
    blocks = ordered.mapInArrow(cut, _BLOCKS).select(F.spark_partition_id().alias("shelf"), "*")
    return placed, written(blocks, folder, "blocks"), dims


@dataclass
class Shelf:
    """Blocks held by a task, padded to one size; a padding row has no label and never counts."""

    label: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: list[dict], dims: int) -> Shelf:
        ids, vectors = np.full((len(rows), BLOCK), _NO_ROW), np.zeros((len(rows), BLOCK, dims))
        for turn, row in enumerate(rows):
            own = np.frombuffer(row["ids"], np.int64)
            ids[turn, : len(own)], vectors[turn, : len(own)] = own, np.frombuffer(row["vector"]).reshape(-1, dims)
        low, high = (np.stack([np.frombuffer(row[c]) for row in rows]) for c in ("low", "high"))
        return cls(np.array([row["label"] for row in rows]), ids, vectors, low, high)


def search(shelf: Shelf, anchors: np.ndarray, label: np.ndarray, vectors: np.ndarray, windows: np.ndarray, k: int, same: bool) -> Iterator[tuple]:
    """The first ``k`` rows of every anchor's score windows among one shelf's blocks.

    ``windows`` holds (lowest, highest) scores for each anchor and turn; ``same``
    asks for rows of the anchor's own label, else for those of others. From a
    block's zone map follow the highest and lowest scores that it can give an
    anchor. Blocks with the best outlook are read first. After that only those
    are read that can still beat the k-th row found so far.

    Yields anchor number, turn, scores and ids, best first (ties: smaller id).
    """
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    most, least = up @ shelf.high.T + down @ shelf.low.T, up @ shelf.low.T + down @ shelf.high.T
    label_fits, turns = (shelf.label == label[:, None]) == same, range(windows.shape[1])
    overlap = [label_fits & (most >= windows[:, t, :1]) & (least <= windows[:, t, 1:]) for t in turns]
    fits = np.logical_or.reduce(overlap)
    first = np.zeros_like(fits)
    np.put_along_axis(first, np.argpartition(np.where(fits, -most, np.inf), min(k, most.shape[1] - 1), axis=1)[:, : k + 1], True, axis=1)
    first &= fits
    found, rest = _read(shelf, anchors, vectors, first), np.zeros_like(fits)
    for t in turns:
        who, score, ids, rank = _best(*found, windows[:, t], k)
        floor, until, last = windows[:, t, 0].copy(), np.full(len(anchors), np.iinfo(np.int64).max), rank == k - 1
        floor[who[last]], until[who[last]] = score[last], ids[last]
        rest |= overlap[t] & ((most > floor[:, None]) | (most == floor[:, None]) & (shelf.ids.min(1, where=shelf.ids != _NO_ROW, initial=until.max()) <= until[:, None]))
    found = [np.concatenate(c) for c in zip(found, _read(shelf, anchors, vectors, rest & ~first), strict=True)]
    for t in turns:
        who, score, ids, _ = _best(*found, windows[:, t], k)
        edges = np.flatnonzero(np.diff(who, prepend=-1)).tolist()
        for a, b in zip(edges, [*edges[1:], len(who)], strict=False):
            yield who[a], t, score[a:b], ids[a:b]


def _read(shelf: Shelf, anchors: np.ndarray, vectors: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor number, score and id of all rows in the wanted blocks, without the anchor itself."""
    who, block = np.nonzero(wanted)
    parts = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    for at in range(0, len(who), 4096):
        w, b = who[at : at + 4096], block[at : at + 4096]
        score, ids = np.matmul(shelf.vectors[b], vectors[w][:, :, None])[:, :, 0], shelf.ids[b]
        use = (ids != _NO_ROW) & (ids != anchors[w][:, None])
        parts.append((np.repeat(w, use.sum(1)), score[use], ids[use]))
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True))


def _best(who: np.ndarray, score: np.ndarray, ids: np.ndarray, window: np.ndarray, k: int) -> tuple:
    """Per anchor the first ``k`` rows within its window, with their ranks from 0."""
    use = np.flatnonzero((score >= window[who, 0]) & (score <= window[who, 1]))
    use = use[np.lexsort((ids[use], -score[use], who[use]))]
    own = who[use]
    rank = np.arange(len(own)) - np.searchsorted(own, own, "left")
    keep = rank < k
    return own[keep], score[use][keep], ids[use][keep], rank[keep]


def nearest_in_windows(blocks: DataFrame, dims: int, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """For every anchor (id, label, vector, windows) and turn, the first ``k`` rows of each score window, best first.

    A few shelves are searched first. What they hold raises the windows' lower
    ends, so that the other shelves read few blocks and send few rows back.
    """
    sample = _pass_shelves(blocks, dims, anchors, k, same, step=SAMPLE)
    floors = sample.where(F.size("hits") == k).groupBy(F.col("anchor").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("turn", -F.element_at("hits", -1)["lower"]))).alias("floors"))
    raised = F.transform("windows", lambda w, turn: F.struct(F.greatest(w["low"], F.try_element_at("floors", turn).cast("double")).alias("low"), w["high"].alias("high")))
    return _pass_shelves(blocks, dims, anchors.join(floors, "id", "left").withColumn("windows", raised).drop("floors"), k, same, step=1)


def _pass_shelves(blocks: DataFrame, dims: int, anchors: DataFrame, k: int, same: bool, step: int) -> DataFrame:
    """Send the anchors to every ``step``-th shelf (for ``same``: that has their label), and merge what each finds for them."""
    blocks = blocks.where(F.col("shelf") % step == 0)
    if same:
        sent = anchors.join(blocks.select("shelf", "label").distinct(), "label")
    else:
        last = blocks.agg(F.max("shelf")).first()[0] or 0
        sent = anchors.withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(last), F.lit(step))))
    held = blocks.select("shelf", F.lit(0).alias("kind"), "label", F.col("vectors").alias("vector"), "ids", "low", "high")
    sent = sent.select("shelf", F.lit(1).alias("kind"), "label", "vector", "id", "windows")

    def pass_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shelf, blocks first; one shelf is held."""
        number, rows, shelf = None, [], None
        for batch in batches:
            at, kind = batch.column("shelf").to_numpy(), batch.column("kind").to_numpy()
            edges = [*np.flatnonzero(np.diff(at * 2 + kind, prepend=-1)).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:], strict=False):
                part = batch.slice(a, b - a)
                if at[a] != number:
                    number, rows, shelf = at[a], [], None
                if kind[a] == 0:
                    rows += part.select(["label", "ids", "low", "high", "vector"]).to_pylist()
                    continue
                shelf, rows = shelf or Shelf.of(rows, dims), []
                for start in range(0, part.num_rows, CHUNK):
                    own = part.slice(start, CHUNK)
                    ids, ends = own.column("id").to_numpy(), own.column("windows").flatten()
                    windows = np.stack([ends.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], 1).reshape(own.num_rows, -1, 2)
                    hits = [(ids[who], turn, [{"lower": -int(s), "id": int(i)} for s, i in zip(score, found, strict=True)])
                            for who, turn, score, found in search(shelf, ids, own.column("label").to_numpy(), _matrix(own.column("vector"), dims), windows, k, same)]
                    if hits:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*hits, strict=True), _TYPES, strict=True)], names=["anchor", "turn", "hits"])

    found = held.unionByName(sent, allowMissingColumns=True).repartition(shuffle_partitions(blocks.sparkSession), "shelf")
    found = found.sortWithinPartitions("shelf", "kind").mapInArrow(pass_by, _ANSWER)
    return found.groupBy("anchor", "turn").agg(F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k).alias("hits"))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Mine hard negatives for chosen anchors from all rows.

    ``rows`` has an id, a label and a vector of whole numbers; ``anchors`` has
    the ids to mine for. A row's score is its inner product with the anchor. An
    anchor's positives are its ``positives`` highest-scoring other rows of the
    same label. For each, the negatives are the first rows of other labels
    whose score lies from ``least`` to ``most`` percent of the positive's.
    Equal scores are ordered by id.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part. Shorter vectors count as filled up with zeros. Of anchor rows
    that share an id one is used; as candidates all count. Scores are exact up to 2**53.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    folder = shared_folder(rows.sparkSession)
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(
        "id is not null and label is not null and vector is not null").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    placed, blocks, dims = candidate_blocks(rows, folder)
    chosen = placed.join(anchors.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = written(chosen.select("id", "row.*"), folder, "anchors")

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = chosen.withColumn("windows", F.array(window(F.lit("-Infinity"), F.lit("Infinity"))))
    near = written(nearest_in_windows(blocks, dims, everything, positives, same=True).select(F.col("anchor").alias("id"), "hits"), folder, "positives")
    asked = F.transform("hits", lambda p: window(F.ceil(-p["lower"] * least / 100), F.floor(-p["lower"] * most / 100)))
    nothing = F.array_repeat(window(F.lit("Infinity"), F.lit("-Infinity")), positives - F.size("hits"))
    found = nearest_in_windows(blocks, dims, chosen.join(near, "id").select("id", "label", "vector", F.concat(asked, nothing).alias("windows")), negatives, same=False)
    pairs = near.select(F.col("id").alias("anchor"), F.posexplode("hits").alias("turn", "positive")).join(found, ["anchor", "turn"])
    return pairs.select(F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (-F.col("positive.lower")).alias("positive_score"),
                        F.posexplode("hits").alias("place", "hit")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("negative_id"), "positive_score", (-F.col("hit.lower")).alias("negative_score"))
