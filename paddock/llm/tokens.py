"""Token ids of whole text columns, with each distinct word encoded once per worker.

For tokenizers that never join text across white space, a text's ids are its
words' ids in a row. Words repeat far more often than texts, so a worker keeps
the ids of the words it has met.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from paddock.llm.text import Words, words

MOST_KEPT = 2_000_000


def tokenizer_file(path: str) -> str:
    """The tokenizer's JSON; it travels with the job, so executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def library_tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def byte_alphabet() -> dict[int, str]:
    """Byte-level tokenizers spell each byte as one printable character: itself, or the next one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _rules(definition: str) -> tuple[regex.Pattern | None, regex.Pattern | None, dict[str, int]]:
    """The split pattern if pieces are just its matches in bytes (else None), and the special tokens."""
    held = json.loads(definition)
    steps = (held["pre_tokenizer"] or {}).get("pretokenizers", [])
    simple = [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"] \
        and "Regex" in steps[0]["pattern"] and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    either = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    return regex.compile(steps[0]["pattern"]["Regex"]) if simple else None, either, special


def split_words(definition: str, found: list[str]) -> tuple[list[str], list[int]]:
    """Pieces of all words in the tokenizer's alphabet, one after the other, and how many each word has.

    A special token is a piece of its own, spelled as it is.
    """
    tokenizer = library_tokenizer(definition)
    pattern, either, special = _rules(definition)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    joined = " ".join(found)
    parts = normalize(joined).split(" ")
    if len(parts) != len(found) or either and either.search(joined):
        words_parts = [[p if p in special else normalize(p) for p in (either.split(w) if either else [w]) if p] for w in found]
    else:
        words_parts = [[p] for p in parts]

    def split(part: str) -> list[str]:
        if part in special:
            return [part]
        if pattern is None:
            return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        pieces = pattern.findall(part)
        return pieces if part.isascii() and part.isprintable() else [p.encode().decode("latin-1").translate(byte_alphabet()) for p in pieces]

    pieces, counts = [], []
    for word in words_parts:
        before = len(pieces)
        for part in word:
            pieces += split(part)
        counts.append(len(pieces) - before)
    return pieces, counts


def encode_with_library(definition: str, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each piece by the library's own model, one after the other, and how many each has."""
    tokenize, special = library_tokenizer(definition).model.tokenize, _rules(definition)[2]
    return flatten([[special[p]] if p in special else [t.id for t in tokenize(p)] for p in pieces])


def flatten(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([i for own in ids for i in own], np.uint32), np.array([len(own) for own in ids], np.int64)


def gather(flat: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``flat[first[i] : first[i] + count[i]]`` for every i, joined."""
    ends = np.cumsum(count)
    at = np.repeat(first - (ends - count), count)
    at += np.arange(len(at))
    return flat[at]


class WordMemo:
    """Ids of words by word hash; encodes only words it hasn't met, and starts anew beyond ``MOST_KEPT`` words."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], lower: bool = False):
        self.encode, self.lower = encode, lower
        self._clear()

    def _clear(self) -> None:
        self.keys, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def look_up(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """For every word, its number among the distinct words; for every distinct word, its place in the memo."""
        number, distinct = pd.factorize(found.hash)
        if len(self.keys) + len(distinct) > MOST_KEPT:
            self._clear()
        place = np.searchsorted(self.keys, distinct)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == distinct[known]
        if not known.all():
            where = np.empty(len(distinct), np.int64)
            where[number[::-1]] = np.arange(len(number) - 1, -1, -1)
            new = np.flatnonzero(~known)
            raw = found.data.tobytes() if len(new) else b""
            spelled = [raw[a:b].decode() for a, b in zip(found.start[where[new]].tolist(), found.end[where[new]].tolist(), strict=True)]
            ids, count = self.encode(spelled)
            keys = np.concatenate([self.keys, distinct[new]])
            order = np.argsort(keys, kind="stable")
            first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.keys, self.first = keys[order], first[order]
            self.count, self.ids = np.concatenate([self.count, count.astype(np.int32)])[order], np.concatenate([self.ids, ids])
            place = np.searchsorted(self.keys, distinct)
        return number, place


@lru_cache(maxsize=2)
def memo(encode: Callable, definition: str) -> WordMemo:
    """This worker's memo for one tokenizer and one way of encoding pieces.

    New words are often known pieces with another mark or case, so pieces have
    a memo of their own.
    """
    known = WordMemo(lambda pieces: encode(definition, pieces))

    def encode_words(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, counts = split_words(definition, found)
        number, place = known.look_up(words(pa.array([" ".join(pieces)], pa.string())))
        size, first = known.count[place][number], known.first[place][number]
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
        return gather(known.ids, first, size), np.diff(ends)

    return WordMemo(encode_words, lower=_lowers(definition))


def _lowers(definition: str) -> bool:
    normalizer = json.loads(definition)["normalizer"] or {}
    return any(n["type"] == "Lowercase" for n in normalizer.get("normalizers", [normalizer]) if n)


def text_ids(texts: pa.Array, known: WordMemo) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, one row after the other, and where each row starts."""
    found = words(texts, lower=known.lower)
    number, place = known.look_up(found)
    count, first = known.count[place][number], known.first[place][number]
    ends = np.concatenate([[0], np.cumsum(count)])
    return gather(known.ids, first, count), ends[found.first]
