"""Remove long passages that an earlier document holds word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.exchange import PACKED, pack, unpack
from paddock.llm.tables import release_shuffles, shared_folder, ship_package, shuffle_partitions, written
from paddock.llm.text import row_windows, slices, words

SHORTEST = 50
_SPLIT = f"{PACKED}, doc_id long, text string, n_words long, spans array<int>"
_ANSWER = "doc_id long, n_words long, n_removed long, kept string"


def anchors(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Places of blocks that two documents share: doc_id and the block's first word.

    Every document is cut into blocks of ``shortest // 2`` words, and for each
    block the smallest doc_id that has it is indexed. Every rolling window of
    that length probes the index. A shared passage of ``shortest`` words covers
    a whole block of whichever document, so none is missed. Both sides of a hit
    are returned. Keys are shortened hashes: rare false hits cost a comparison
    later, and nothing else.
    """
    ship_package(docs.sparkSession)
    size, buckets = shortest // 2, 2 * shuffle_partitions(docs.sparkSession)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, ids = words(batch.column("text")), _ids(batch)
            at, key = row_windows(found, size)
            row = found.row[at]
            long = np.diff(found.first)[row] >= shortest
            at, key, row = at[long], key[long], row[long]
            place, owner = at - found.first[row], ids[row]
            block = np.flatnonzero(place % size == 0)
            block = block[np.lexsort((owner[block], key[block]))]
            block = block[np.flatnonzero(np.diff(key[block], prepend=~key[block[:1]]))]
            if len(at):
                yield pack(key[block], owner[block], place[block], buckets, kind=0)
                yield pack(key, owner, place, buckets, kind=1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by bucket, blocks first; only one bucket's distinct blocks are held."""
        bucket, held, index, shared = None, [], None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column("bucket")[row].as_py() != bucket:
                    bucket, held, index = batch.column("bucket")[row].as_py(), [], None
                entry = unpack(batch, row)
                if batch.column("kind")[row].as_py() == 0:
                    held.append(entry)
                    if len(held) >= 64:
                        held = [_smallest(held)]
                    continue
                if not held:
                    continue  # no block in this bucket, so no window of it is shared
                if index is None:
                    index = _smallest(held)
                    shared = np.zeros(len(index[0]), bool)
                key, owner, place = entry
                slot = np.minimum(np.searchsorted(index[0], key), len(index[0]) - 1)
                same, first = index[0][slot] == key, index[1][slot]
                new = np.unique(slot[same & (first < owner)])
                # A document that repeats its own block needs the hit at every place, as it may be the smallest holder.
                hit = np.flatnonzero(same & ((first < owner) | (first == owner) & (index[2][slot] != place)))
                new = new[~shared[new]]
                shared[new] = True
                if len(hit) or len(new):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([owner[hit], index[1][new]])), pa.array(
                        np.concatenate([place[hit], index[2][new]]).astype(np.int32))], names=["doc_id", "place"])

    packed = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(entries, PACKED)
    return packed.repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind").mapInArrow(probe, "doc_id long, place int")


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("doc_id"), np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _smallest(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, each with its smallest owner."""
    key, owner, place = (np.concatenate([h[i] for h in held]) for i in range(3))
    order = np.lexsort((owner, key))
    order = order[np.flatnonzero(np.diff(key[order].astype(np.int64), prepend=-1))]
    return key[order], owner[order], place[order]


def remove_repeats(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every document without the passages that a document of smaller doc_id holds too.

    A word goes if it lies in a window of ``shortest`` words that also starts
    in a document with a smaller doc_id. Windows are judged on the input, so
    the result doesn't depend on any order of removal. Repeats within one
    document stay. Null and empty texts have no words; rows without a doc_id
    are kept whole, and so is what rows with one doc_id share.

    Hits of ``anchors`` are extended by comparing all windows around them: the
    smallest doc_id of each window is found within a slice of texts first, and
    only that one travels, so a passage in very many documents stays small.
    Adjoining windows that lose make up the maximal repeat.

    Returns doc_id, n_words, n_removed, kept (the words left, joined by one space).
    """
    folder, buckets = shared_folder(docs.sparkSession), 2 * shuffle_partitions(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    hits = written(anchors(docs, shortest).groupBy(F.col("doc_id").alias("_hit_id")).agg(F.collect_set("place").alias("spans")), folder, "hits")
    release_shuffles(docs.sparkSession)
    marked = docs.join(hits, F.col("doc_id") == F.col("_hit_id"), "left").drop("_hit_id")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slices of documents with hits, and the windows around those hits that compete with other slices."""
        task = TaskContext.get()
        for turn, batch in enumerate(slices(batches, "text", 8 << 20)):
            part = f"{task.partitionId()}-{turn}"
            hit = pc.is_valid(batch.column("spans"))
            clean = batch.filter(pc.invert(hit))
            if clean.num_rows:
                yield _rows(clean, "", keep_spans=False)
            marked = batch.filter(hit)
            if marked.num_rows:
                yield _rows(marked, part, keep_spans=True)
                found, ids = words(marked.column("text")), _ids(marked)
                at, key, _ = _candidates(found, marked.column("spans"), shortest)
                owner = ids[found.row[at]]
                order = np.lexsort((owner, key))
                best = order[np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))]
                best.sort()
                sent = pack(key[best], owner[best], at[best], buckets, kind=1, part=part, wide=True)
                yield _widen(sent)

    def lose(table: pa.Table) -> pa.Table:
        """Of one bucket's windows, those that a smaller doc_id of another slice has too."""
        rows = [unpack(table, r, wide=True) for r in range(table.num_rows)]
        key, owner = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
        order = np.lexsort((owner, key))
        run = np.cumsum(np.diff(key[order], prepend=~key[order[:1]]) != 0) - 1
        first = np.flatnonzero(np.diff(run, prepend=-1))
        smallest = np.empty(len(key), np.int64)
        smallest[order] = owner[order][first][run]
        ends, out = np.cumsum([len(r[0]) for r in rows]), []
        for r, end in zip(rows, ends, strict=True):
            own = slice(end - len(r[0]), end)
            out.append((r[2].astype("<u4").tobytes(), smallest[own].astype("<i8").tobytes()))
        return pa.table({"slice": table.column("slice"), "places": pa.array([o[0] for o in out], pa.binary()),
                         "owners": pa.array([o[1] for o in out], pa.binary())})

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Remove covered words from the documents of one slice."""
        texts = texts.combine_chunks()
        batch = texts.to_batches()[0] if texts.num_rows else None
        if batch is None:
            return _answer([], [], [], [])
        batch = batch.take(pc.sort_indices(batch.column("bucket")))
        found, ids = words(batch.column("text")), _ids(batch)
        at, key, back = _candidates(found, batch.column("spans"), shortest)
        smallest = np.full(len(found.hash) + 1, np.iinfo(np.int64).max)
        for r in range(answers.num_rows):
            places = np.frombuffer(answers.column("places")[r].as_py(), "<u4")
            smallest[places] = np.frombuffer(answers.column("owners")[r].as_py(), "<i8")
        best = np.full(int(back.max(initial=-1)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(best, back, smallest[at])
        lost = at[best[back] < ids[found.row[at]]]
        cover = np.zeros(len(found.hash) + 1, np.int64)
        np.add.at(cover, lost, 1)
        np.add.at(cover, lost + shortest, -1)
        gone = np.cumsum(cover[:-1]) > 0
        raw, out = found.data.tobytes(), []
        for a, b in zip(found.first.tolist(), found.first[1:].tolist(), strict=False):
            left = a + np.flatnonzero(~gone[a:b])
            out.append(b" ".join([raw[s:e] for s, e in zip(found.start[left].tolist(), found.end[left].tolist(), strict=True)]))
        removed = np.concatenate([[0], np.cumsum(gone)])[found.first]
        return _answer(batch.column("doc_id"), np.diff(found.first), np.diff(removed), out)

    parts = written(marked.mapInArrow(split, _SPLIT), folder, "slices")
    release_shuffles(docs.sparkSession)
    clean = parts.where("kind = 0 and slice = ''").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("text").alias("kept"))
    answers = parts.where("kind = 1").select("bucket", "slice", "keys", "owners", "places").groupBy("bucket").applyInArrow(
        lose, "slice string, places binary, owners binary")
    repeated = parts.where("kind = 0 and slice != ''").select("slice", "bucket", "doc_id", "text", "spans").groupBy("slice").cogroup(
        answers.groupBy("slice")).applyInArrow(cut, _ANSWER)
    return clean.unionByName(repeated)


def _candidates(found, spans: pa.Array, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that contain a hit: first word, hash, and the hash's number among the distinct ones."""
    at, key = row_windows(found, shortest)
    counts = pc.list_value_length(spans).to_numpy(zero_copy_only=False).astype(np.int64)
    place = spans.flatten().to_numpy(zero_copy_only=False)
    # Rows that share a doc_id share their hits too; those beyond a shorter text's end are another row's.
    inside = place < np.repeat(np.diff(found.first), counts)
    hit = (np.repeat(found.first[:-1], counts) + place)[inside]
    # A window holds a hit of half its length that starts at its first word or up to shortest - shortest // 2 later.
    marks = np.zeros(len(found.hash) + 1, np.int64)
    marks[hit] = 1
    seen = np.concatenate([[0], np.cumsum(marks)])
    near = seen[np.minimum(at + shortest - shortest // 2 + 1, len(marks))] > seen[at]
    at, key = at[near], key[near]
    return at, key, np.unique(key, return_inverse=True)[1]


def _joined_words(texts: pa.Array) -> pa.Array:
    return pa.array([b" ".join(t.encode().split()).decode() if t else "" for t in texts.to_pylist()], pa.string())


def _rows(batch: pa.RecordBatch, part: str, keep_spans: bool) -> pa.RecordBatch:
    n = batch.num_rows
    texts = batch.column("text") if keep_spans else _joined_words(batch.column("text"))
    counts = np.diff(words(batch.column("text")).first)
    empty = pa.nulls(n, pa.binary())
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(n, dtype=np.int32)), pa.array(np.zeros(n, np.int32)), pa.array([part] * n, pa.string()), empty, empty, empty,
        batch.column("doc_id"), texts, pa.array(counts.astype(np.int64)),
        batch.column("spans").cast(pa.list_(pa.int32())) if keep_spans else pa.nulls(n, pa.list_(pa.int32()))], names=_NAMES)


def _widen(packed: pa.RecordBatch) -> pa.RecordBatch:
    n = packed.num_rows
    return pa.RecordBatch.from_arrays([*packed.columns, pa.nulls(n, pa.int64()), pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()),
                                       pa.nulls(n, pa.list_(pa.int32()))], names=_NAMES)


def _answer(doc_id, n_words, n_removed, kept) -> pa.Table:
    return pa.table({"doc_id": pa.array(doc_id, pa.int64()), "n_words": pa.array(n_words, pa.int64()),
                     "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


_NAMES = ["bucket", "kind", "slice", "keys", "owners", "places", "doc_id", "text", "n_words", "spans"]
