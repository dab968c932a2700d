"""Align the tokens of two tokenizers, and count how often each pair of tokens meets over a whole corpus."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import merge
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.exchange import from_planes, planes
from paddock.llm.tables import release_shuffles, shared_folder, ship_package, shuffle_partitions, written
from paddock.llm.text import slices
from paddock.llm.tokens import byte_alphabet, gather, library_tokenizer, tokenizer_file

SLICE = 4 << 20
MOST_BYTES = 32 << 20
_RUN = "part string, bucket int, pairs binary, spread binary, documents binary, links binary"
_DOCUMENT = "place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_GAP = re.compile(r"\s{5000}")


@dataclass
class Tokens:
    """A tokenizer: ids of a list of texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list]
    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, encode: Callable, spelled: list[bytes]) -> Tokens:
        return cls(encode, np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]))

    def __len__(self) -> int:
        return len(self.first) - 1


@lru_cache(maxsize=2)
def byte_level_tokens(definition: str) -> Tokens:
    """A byte-level tokenizer from its JSON; each text gets a leading space, and special tokens are plain text."""
    library = library_tokenizer(definition)
    library.encode_special_tokens = True
    held, byte = json.loads(definition), {c: b for b, c in byte_alphabet().items()}
    special = {t["content"] for t in held["added_tokens"]}
    spelled = [b""] * library.get_vocab_size()
    for token, i in library.get_vocab().items():
        spelled[i] = token.encode() if token in special else bytes(byte[c] for c in token)

    def by_library(text: str) -> list[int]:
        return library.encode(" " + text, add_special_tokens=False).ids

    # With tokens numbered in the order of their merges, the quicker library gives the same ids.
    pairs = [m.split(" ") if isinstance(m, str) else m for m in held["model"]["merges"]]
    order = [held["model"]["vocab"][a + b] for a, b in pairs]
    plain = held["normalizer"] is None and held["pre_tokenizer"] == {
        "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if not plain or order != sorted(order) or held["model"].get("ignore_merges"):
        return Tokens.of(lambda texts: [by_library(t) for t in texts], spelled)
    import tiktoken

    quick = tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL, special_tokens={}, mergeable_ranks={
        s: i for i, s in enumerate(spelled) if s and s.decode(errors="replace") not in special})
    # Its pattern matcher overflows on very long white space.
    return Tokens.of(lambda texts: [by_library(t) if _LONG_GAP.search(t) else quick.encode_to_numpy(" " + t) for t in texts], spelled)


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> Tokens:
    """A sentence-piece tokenizer from its model file's content; it adds the leading space itself."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()
               for i in range(len(library))]
    return Tokens.of(lambda texts: library.encode(texts, num_threads=1), spelled)


@dataclass
class Aligned:
    """Tokens of a batch of texts: ids, ends in bytes, and for every link its two tokens and its row."""

    a: np.ndarray
    b: np.ndarray
    end_a: np.ndarray
    end_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    row: np.ndarray
    group_ends: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray


def align(texts: list[str], one: Tokens, other: Tokens) -> Aligned:
    """Link the tokens of both sides whose bytes overlap.

    Texts that are empty, or whose tokens of either side don't spell a space
    and the text, get no tokens.
    """
    spelled = [b" " + t.encode() if t else b"" for t in texts]
    sizes = np.array([len(s) for s in spelled], np.int64)
    sides = []
    good = sizes > 0
    for side in (one, other):
        ids = [np.asarray(i, np.int64) for i in side.encode(texts)]
        count = np.array([len(i) for i in ids], np.int64)
        flat = np.concatenate([np.zeros(0, np.int64), *ids])
        width = np.diff(side.first)[flat]
        row = np.repeat(np.arange(len(texts)), count)
        same = np.bincount(row, width, len(texts)).astype(np.int64) == sizes
        use = same[row]
        joined = gather(side.data, side.first[flat[use]], width[use])
        given = np.frombuffer(b"".join([s for s, ok in zip(spelled, same, strict=True) if ok]), np.uint8)
        wrong = np.flatnonzero(joined != given)
        same[np.flatnonzero(same)[np.searchsorted(np.cumsum(sizes[same]), wrong, "right")]] = False
        good &= same
        sides.append((flat, width, row, count))
    (a, end_a, n_a), (b, end_b, n_b) = (
        (flat[good[row]], np.cumsum(width[good[row]]), np.where(good, count, 0)) for flat, width, row, count in sides)
    ends = np.cumsum(np.where(good, sizes, 0))
    is_a, is_b = np.zeros(ends[-1] + 1, bool), np.zeros(ends[-1] + 1, bool)
    is_a[end_a] = is_b[end_b] = True
    at = np.flatnonzero(is_a | is_b)  # between two neighbouring ends lie bytes of just one token of each side
    is_a, is_b = is_a[at], is_b[at]
    row, group = np.searchsorted(ends, at, "left"), is_a & is_b
    return Aligned(a, b, end_a, end_b, np.cumsum(is_a) - is_a, np.cumsum(is_b) - is_b, row, at[group], n_a, n_b,
                   np.bincount(row[group], minlength=len(texts)))


def _spell_numbers(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to ``most`` as rows of bytes with room for a mark, and how many digits each has."""
    width = len(str(most)) + 1
    spelled = np.frombuffer("".join(str(i).ljust(width, "\0") for i in range(most + 1)).encode(), np.uint8).reshape(-1, width)
    return spelled, (spelled > 0).sum(1)


def spell_groups(found: Aligned, digits: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Every row's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    group_a, group_b = (np.searchsorted(found.group_ends, end, "left") for end in (found.end_a, found.end_b))
    until_a, until_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=len(found.group_ends)))]) for g in (group_a, group_b))
    place_a = np.arange(len(found.a)) + until_b[group_a]
    place_b = np.arange(len(found.b)) + until_a[group_b + 1]
    ids, mark = np.empty(len(found.a) + len(found.b), np.int64), np.full(len(found.a) + len(found.b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = found.a, found.b
    mark[place_a[until_a[1:] - 1]] = ord("|")
    mark[place_b[until_b[1:] - 1]] = ord(";")
    last = np.cumsum(found.n_a + found.n_b)
    mark[np.unique(last[last > 0]) - 1] = 0
    spelled, size = digits[0][ids], digits[1][ids]
    spelled[np.arange(len(ids)), size] = mark
    edges = np.concatenate([[0], np.cumsum(size + (mark > 0))])[np.concatenate([[0], last])].tolist()
    joined = spelled[spelled > 0].tobytes()
    return [joined[a:b] for a, b in zip(edges, edges[1:], strict=False)]


def _shrink(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(planes(values))


def _grow(held: bytes, kind: type) -> np.ndarray:
    return from_planes(zstandard.ZstdDecompressor().decompress(held), kind)


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual those pairs are in the corpus.

    ``byte_level`` is the JSON file of side A, ``pieces`` the model file of side
    B. Two tokens link where their bytes overlap, and bytes at which tokens of
    both sides end cut them into groups. A pair's count is how many links of
    the corpus hold it. Null and empty texts, and those that a tokenizer does
    not spell back, have no tokens. Rows that share a doc_id stay rows of their own.

    Each slice of texts sorts its (B id, A id, document) records, deals them to
    buckets by B id and compresses each bucket's part: a run. Runs of a bucket
    are merged by a heap, so equal pairs arrive together and are counted, and
    all pairs of a B id follow each other, which gives its highest count. The
    runs are then read again in the same order, and what each record adds to
    its document goes back to the slice. A bucket with many runs, such as that
    of a very frequent token, is shared by several tasks, whose counts are added first.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups (the text), n_best
    (links whose pair has the highest count of its B id) and count_sum.
    """
    return _align_documents(docs, byte_level, pieces, digest=False)


def align_digests(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Like ``align_documents``, with the SHA-256 of ``groups`` in its place ('' without tokens)."""
    return _align_documents(docs, byte_level, pieces, digest=True)


def _align_documents(docs: DataFrame, byte_level: str, pieces: str, digest: bool) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    folder, buckets = shared_folder(spark), shuffle_partitions(spark)
    definition, model = tokenizer_file(byte_level), Path(pieces).read_bytes()
    wide = len(byte_level_tokens(definition))
    digits = _spell_numbers(max(wide, len(piece_tokens(model))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other, task = byte_level_tokens(definition), piece_tokens(model), TaskContext.get().partitionId()
        for turn, batch in enumerate(slices(batches, "text", SLICE)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found, part, n = align(texts, one, other), f"{task}-{turn}", len(texts)
            groups = spell_groups(found, digits)
            groups = [hashlib.sha256(g).hexdigest() if g else "" for g in groups] if digest else [g.decode() for g in groups]
            yield _batch(part=[part] * n, place=np.arange(n), doc_id=batch.column("doc_id"), n_a=found.n_a, n_b=found.n_b,
                         n_groups=found.n_groups, n_links=np.bincount(found.row, minlength=n), groups=groups)
            if len(found.row):
                yield from _runs(found, part, n)

    def _runs(found: Aligned, part: str, n: int) -> Iterator[pa.RecordBatch]:
        """Sorted records of one slice, one run per bucket."""
        b = found.b[found.link_b]
        rank = b % buckets * (len(digits[0]) // buckets + 1) + b // buckets  # ids of one bucket stand together
        records = (rank * wide + found.a[found.link_a]) * n + found.row
        records.sort()
        records, links = _counted(records)
        pairs, spread = _counted(records // n)
        bucket = pairs // wide // (len(digits[0]) // buckets + 1)
        held, first = np.unique(bucket, return_index=True)
        until = np.concatenate([[0], np.cumsum(spread)])
        for own, start, end in zip(held.tolist(), first.tolist(), [*first[1:].tolist(), len(pairs)], strict=True):
            inner = slice(until[start], until[end])
            yield _batch(part=[part], bucket=[own], pairs=[_shrink(np.diff(pairs[start:end], prepend=0))], spread=[_shrink(spread[start:end].astype(np.uint32))],
                         documents=[_shrink((records[inner] % n).astype(np.uint32))], links=[_shrink(links[inner].astype(np.uint32))])

    def count(table: pa.Table) -> pa.Table:
        """Merge the runs of one bucket and count each pair."""
        packed = []
        for row in table.to_pylist():
            pairs, spread = np.cumsum(_grow(row["pairs"], np.int64)), _grow(row["spread"], np.uint32)
            links = np.add.reduceat(_grow(row["links"], np.uint32).astype(np.int64), np.cumsum(spread, dtype=np.int64) - spread)
            packed.append(pairs << 24 | links)  # a slice has fewer than 2**24 links
        merged = np.fromiter(merge(*(iter(p.tolist()) for p in packed)), np.int64, sum(map(len, packed)))
        pairs, counts = _summed(merged >> 24, merged & 0xFFFFFF)
        return pa.table({"bucket": table.column("bucket")[:1], "pairs": [_shrink(pairs)], "counts": [_shrink(counts)]})

    def total(table: pa.Table) -> pa.Table:
        """Add up one bucket's counts, and find the highest of each B id among its neighbours."""
        pairs, counts = (np.concatenate([_grow(c.as_py(), np.int64) for c in table.column(name)]) for name in ("pairs", "counts"))
        order = np.argsort(pairs, kind="stable")
        pairs, counts = _summed(pairs[order], counts[order])
        _, size = _counted(pairs // wide)
        best = np.repeat(np.maximum.reduceat(counts, np.cumsum(size) - size), size)
        return pa.table({"bucket": table.column("bucket")[:1], "pairs": [_shrink(pairs)], "counts": [_shrink(counts)],
                         "best": [_shrink((counts == best).astype(np.uint8))]})

    def answer(runs: pa.Table, totals: pa.Table) -> pa.Table:
        """What each record of a bucket's runs adds to its document."""
        known, counts, best = (_grow(totals.column(c)[0].as_py(), k) for c, k in (("pairs", np.int64), ("counts", np.int64), ("best", np.uint8)))
        sums, bests = [], []
        for row in runs.to_pylist():
            slot = np.repeat(np.searchsorted(known, np.cumsum(_grow(row["pairs"], np.int64))), _grow(row["spread"], np.uint32))
            document, links = _grow(row["documents"], np.uint32), _grow(row["links"], np.uint32).astype(np.int64)
            own = np.zeros((2, int(document.max()) + 1), np.int64)
            np.add.at(own[0], document, counts[slot] * links)
            np.add.at(own[1], document, best[slot] * links)
            sums.append(_shrink(own[0]))
            bests.append(_shrink(own[1]))
        return pa.table({"part": runs.column("part"), "sums": pa.array(sums, pa.binary()), "bests": pa.array(bests, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        """Add up what all buckets say about the documents of one slice."""
        rows = [[_grow(c.as_py(), np.int64) for c in table.column(name)] for name in ("sums", "bests")]
        out = np.zeros((2, max(map(len, rows[0]))), np.int64)
        for line, held in zip(out, rows, strict=True):
            for own in held:
                line[: len(own)] += own
        n = out.shape[1]
        return pa.table({"part": [table.column("part")[0].as_py()] * n, "place": pa.array(np.arange(n), pa.int32()), "count_sum": out[0], "n_best": out[1]})

    encoded = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, f"{_RUN}, {_DOCUMENT}"), folder, "encoded")
    runs = encoded.where("bucket is not null").select(*(c.split()[0] for c in _RUN.split(", ")))
    held = runs.groupBy("bucket").agg(F.sum(F.length("documents") + F.length("pairs")).alias("bytes")).agg(F.max("bytes")).first()[0] or 0
    crews = held // MOST_BYTES + 1
    runs = runs.withColumn("crew", F.pmod(F.hash("part"), F.lit(crews)).cast("int"))
    counts = runs.groupBy("bucket", "crew").applyInArrow(count, "bucket int, pairs binary, counts binary")
    totals = written(counts.groupBy("bucket").applyInArrow(total, "bucket int, pairs binary, counts binary, best binary"), folder, "totals")
    release_shuffles(spark)
    totals = totals.withColumn("crew", F.explode(F.sequence(F.lit(0), F.lit(crews - 1).cast("int"))))
    answers = runs.groupBy("bucket", "crew").cogroup(totals.groupBy("bucket", "crew")).applyInArrow(_both(answer), "part string, sums binary, bests binary")
    sums = answers.groupBy("part").applyInArrow(add, "part string, place int, count_sum long, n_best long")
    documents = encoded.where("place is not null").select("part", *(c.split()[0] for c in _DOCUMENT.split(", ")))
    return documents.join(sums, ["part", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")))


def _both(answer: Callable) -> Callable:
    """Leave out groups that only one side has: a bucket may lack runs of some crew."""
    none = pa.schema([("part", pa.string()), ("sums", pa.binary()), ("bests", pa.binary())]).empty_table()
    return lambda runs, totals: answer(runs, totals) if runs.num_rows and totals.num_rows else none


def _counted(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct entries of a sorted array, and how often each occurs."""
    first = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1))
    return ordered[first], np.diff(first, append=len(ordered))


def _summed(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, size = _counted(ordered)
    return distinct, np.add.reduceat(values, np.cumsum(size) - size)


_TYPES = {name: {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind]
          for name, kind in (c.split() for c in chain(_RUN.split(", "), _DOCUMENT.split(", ")))}


def _batch(**columns) -> pa.RecordBatch:
    n = len(columns["part"])
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in _TYPES.items()], names=list(_TYPES))
