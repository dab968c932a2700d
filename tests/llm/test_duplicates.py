"""Exact copies, near duplicates and repeated passages against direct computations."""

import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from corpus import SCHEMA, rows

from paddock.llm import dedup
from paddock.llm.dedup import drop_exact_copies, exact_copies
from paddock.llm.jaccard import drop_near_duplicates, near_duplicates
from paddock.llm.repeats import remove_repeats


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def test_exact_copies(docs):
    groups = {}
    for i, text, *_ in rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    got = exact_copies(docs).collect()
    assert len(got) == len(rows())
    by_digest = {sha256(t.encode()).hexdigest(): (min(g)[1], len(g)) for t, g in groups.items()}
    assert all(by_digest[r.text_sha256] == (r.keep_id, r.group_size) for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(list(by_digest))
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_near_duplicates(docs):
    sets, parent = {}, {}
    for i, text, *_ in rows():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root(i)) for i, s in sets.items()}
    assert len({root(i) for i in sets}) < len(sets) - 5
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {root(i) for i in sets}


def test_repeated_passages(docs):
    words = {i: (t or "").encode().split() for i, t, *_ in rows()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    wanted = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        wanted[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    got = remove_repeats(docs).collect()
    assert len(got) == len(rows()) and sum(r.n_removed for r in got) > 500
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == wanted


def test_empty_table(docs):
    none = docs.limit(0)
    for job in (exact_copies, near_duplicates, remove_repeats):
        assert job(none).count() == 0


def test_one_short_text_has_no_repeats(spark):
    text = " ".join(f"w{i}" for i in range(60))
    got = remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 60, 0, text)]


def test_repeated_passages_of_rows_that_share_an_id(spark):
    passage = [f"p{i}" for i in range(60)]
    texts = [(1, ["a", *passage]), (2, [f"x{i}" for i in range(450)] + passage), (2, ["b", *passage, "c"]), (2, ["short"])]
    got = remove_repeats(spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")).collect()
    wanted = [(i, len(t), 60 if i > 1 and "p0" in t else 0, " ".join(w for w in t if i == 1 or w not in passage)) for i, t in texts]
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_every_round_merges_few_runs(monkeypatch):
    widths, merge = [], dedup.merge
    monkeypatch.setattr(dedup, "merge", lambda *runs, key: widths.append(len(runs)) or merge(*runs, key=key))
    level = [(digest, run, run << 33) for digest in (b"a", b"b") for run in range(70)]
    while len({run for _, run, _ in level}) > 1:
        merged = []
        for group in {run // dedup.FAN for _, run, _ in level}:
            digest, part, row = map(list, zip(*[e for e in level if e[1] // dedup.FAN == group]))
            same = dict.fromkeys(("segment", "shorter", "bare_bytes", "copies"), [1] * len(row))
            table = pa.table({"run": [group] * len(row), "part": part, "digest": digest, "doc_id": row, "row": row, "anonymous": [False] * len(row), **same})
            merged += [(r["digest"], group, r["row"]) for r in dedup._merge_runs(table).to_pylist()]
        level = merged
    assert max(widths) == dedup.FAN and sorted(level) == [(b"a", 0, 0), (b"b", 0, 0)]
