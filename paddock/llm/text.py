"""Words of whole Arrow text columns as NumPy arrays of positions and hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Hashes depend only on a word's bytes, so they agree
between tasks and runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
BLOCK = 1 << 16
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (an invertible map)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD6E8FEB86659FD93
_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER_CODE = _CODE.copy()
_LOWER_CODE[65:91] = _CODE[97:123]


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``; the words of row i
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows, and where each row starts; null rows are empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    texts = texts if pa.types.is_large_string(texts.type) else texts.cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]


def words(texts: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Find and hash the words of every row; ``lower`` hashes A-Z as a-z.

    With ``letters``, ASCII digits, marks and signs separate words too.
    """
    data, at = buffers(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not((_NOT_LETTER if letters else _IS_SPACE).take(data), out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    split = cuts[inside[cuts] & inside[cuts + 1]]  # rows that touch without white space between them
    begins[split] = ends[split] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, start, end, _hashes(data, start, end, _LOWER_CODE if lower else _CODE), np.searchsorted(start, at))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Polynomial hashes from running sums over blocks of whole words; words longer than a block get a digest."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        base = start[i]
        j = int(np.searchsorted(end, base + BLOCK, "right"))
        if j == i:
            coded = code[data[base : end[i]]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(coded, digest_size=8).digest(), "little")
            i += 1
            continue
        sums = np.zeros(end[j - 1] - base + 1, np.uint64)
        np.cumsum(code.take(data[base : end[j - 1]]) * _POWER[: len(sums) - 1], out=sums[1:])
        s = start[i:j] - base
        out[i:j] = (sums[end[i:j] - base] - sums[s]) * _INVERSE[s]
        i = j
    return mix(out)


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries, built from windows of 1, 2, 4, ... entries."""
    count = len(h) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, width, level = None, 0, 1, h
    while done < size:
        if size & width:
            part = level[done : done + count]
            out = part if out is None else mix(out * _ODD + part)
            done += width
        if done < size:
            level = mix(level[:-width] * _ODD + level[width:])
            width *= 2
    return out


def row_windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window that lies within one row."""
    hashes = window_hashes(found.hash, size)
    row = found.row
    inside = np.flatnonzero(row[: len(hashes)] == row[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return inside, hashes[inside]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``most`` bytes (always whole rows)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
