"""Byte-pair encoding of word pieces with an index of pair occurrences, and decoding."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from paddock.llm.tables import ship_package
from paddock.llm.text import slices
from paddock.llm.tokens import flatten, gather, memo, text_ids, tokenizer_file


class Merges:
    """Vocabulary and ranked merges of a byte-level BPE tokenizer with a word-end mark."""

    def __init__(self, definition: str):
        held = json.loads(definition)
        model = held["model"]
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.special = special
        self.size = max([*self.vocabulary.values(), *special.values()]) + 1
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.vocabulary[a] * self.size + self.vocabulary[b]] = (rank, self.vocabulary[a + b])
        self.by_rank = list(self.merges)
        pairs = np.array(self.by_rank, np.int64)
        self.sorted_ranks = np.argsort(pairs)
        self.sorted_pairs = pairs[self.sorted_ranks]
        spelled = {i: t for t, i in (self.vocabulary | special).items()}
        self.spelled = [spelled.get(i) for i in range(self.size)]


@lru_cache(maxsize=2)
def merges_of(definition: str) -> Merges:
    return Merges(definition)


def merge_pieces(pieces: list[str], table: Merges) -> list[list[int]]:
    """Token ids of every piece.

    All pieces lie in one row of symbols. The index maps each pair's rank to
    the positions where the pair stands. Ranks that occur are applied in
    ascending order, each at all its positions; every merge enters the two
    pairs it makes into the index. A merge can make a pair of a lower rank than
    the one being applied: the piece then goes on by itself, lowest rank first.
    """
    size, merges, vocabulary = table.size, table.merges, table.vocabulary
    symbol: list[int] = []
    starts = []
    for piece in pieces:
        symbol.append(-1)
        starts.append(len(symbol))
        symbol.extend(vocabulary[c] for c in piece[:-1])
        symbol.append(vocabulary[piece[-1] + table.end])
    symbol.append(-1)
    after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
    row = np.array(symbol, np.int64)
    pairs = np.where((row[:-1] >= 0) & (row[1:] >= 0), row[:-1] * size + row[1:], -1)
    slot = np.minimum(np.searchsorted(table.sorted_pairs, pairs), len(table.sorted_pairs) - 1)
    at = np.flatnonzero(table.sorted_pairs[slot] == pairs)
    ranks = table.sorted_ranks[slot[at]]
    order = np.argsort(ranks, kind="stable")
    held, first = np.unique(ranks[order], return_index=True)
    places = {r: p.tolist() for r, p in zip(held.tolist(), np.split(at[order], first[1:]), strict=bool(len(held)))}
    active, alone = list(places), set()
    heapq.heapify(active)
    while active:
        rank = heapq.heappop(active)
        pair = table.by_rank[rank]
        left, right = divmod(pair, size)
        made = merges[pair][1]
        for i in sorted(places.pop(rank)):
            j = after[i]
            if symbol[i] != left or symbol[j] != right:
                continue
            k, h = after[j], before[i]
            symbol[i], symbol[j], after[i], before[k] = made, -2, k, i
            for at, key in ((h, symbol[h] * size + made), (i, made * size + symbol[k])):
                if symbol[at] < 0 or at == i and symbol[k] < 0:
                    continue
                found = merges.get(key)
                if found:
                    if found[0] <= rank:
                        alone.add(i)
                    elif found[0] in places:
                        places[found[0]].append(at)
                    else:
                        places[found[0]] = [at]
                        heapq.heappush(active, found[0])
    out = []
    for start in starts:
        ids, i = [], start
        while symbol[i] >= 0:
            ids.append(symbol[i])
            i = after[i]
        out.append(ids)
    if alone:
        for n in {int(x) for x in np.searchsorted(starts, sorted(alone), "right") - 1}:
            out[n] = merge_one(pieces[n], table)
    return out


def merge_one(piece: str, table: Merges) -> list[int]:
    """One piece by the rule itself: merge the leftmost pair of the lowest rank until none is left."""
    ids = [table.vocabulary[c] for c in piece[:-1]] + [table.vocabulary[piece[-1] + table.end]]
    while True:
        ranked = [(table.merges.get(a * table.size + b, (table.size * 2, 0)), i) for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False))]
        (rank, made), i = min(ranked, default=((table.size * 2, 0), 0))
        if rank == table.size * 2:
            return ids
        ids[i : i + 2] = [made]


def encode_by_merging(definition: str, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each piece by the pair index, one after the other, and how many each has."""
    table = merges_of(definition)
    merged = iter(merge_pieces([p for p in pieces if p not in table.special], table))
    return flatten([[table.special[p]] if p in table.special else next(merged) for p in pieces])


class Spelling:
    """Decodes ids as a tokenizer without a decoder does: spelled tokens joined by a space, unknown ids left out."""

    def __init__(self, table: Merges):
        spelled = [b"" if t is None else t.encode() + b" " for t in table.spelled]
        self.size = np.array([len(t) for t in spelled], np.int64)
        self.first, self.flat = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(spelled), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.flat, self.first[ids], self.size[ids])[:-1].tobytes()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text and the text decoded from them, beside the columns of ``docs``.

    Adds ids (binary: little-endian 32-bit integers in a row) and decoded
    (string). A null text counts as empty, and an empty text has no ids.
    Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    definition = tokenizer_file(tokenizer_path)
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("ids", "decoded")))
    kept = docs.columns
    schema = StructType([*docs.schema.fields, StructField("ids", BinaryType()), StructField("decoded", StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, spelled = memo(encode_by_merging, definition), Spelling(merges_of(definition))
        for batch in slices(batches, "text", 4 << 20):
            ids, first = text_ids(batch.column("text"), known)
            edges = list(zip(first.tolist(), first[1:].tolist(), strict=False))
            ids = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([ids[a:b].tobytes() for a, b in edges], pa.binary()),
                 pa.array([spelled.decode(ids[a:b]) for a, b in edges], pa.string())], names=[*kept, "ids", "decoded"])

    return docs.mapInArrow(encode, schema)
