"""Hard negatives against a search over all rows, on small made-up vectors."""

import random

import numpy as np
import pytest

from paddock.llm import negatives

NAN, INF = float("nan"), float("inf")


def _rows(n: int, dims: int) -> list[tuple]:
    rnd = random.Random(dims)
    rows = [(i, rnd.randint(0, 3), [float(rnd.randint(-9, 9)) for _ in range(dims)], "x") for i in range(n)]
    rows += [(n + i, i % 3, rows[7][2], "x") for i in range(60)]
    rows += [(900, None, rows[0][2], "x"), (901, 1, None, "x"), (902, 1, [NAN] * dims, "x"), (903, 1, [1.0, None], "x"),
             (904, 1, [INF], "x"), (905, 2, [3.0], "x"), (906, 2, [], "x"), (None, 1, [9.0] * dims, "x"), (907, 77, [9.0] * dims, "x")]
    return [*rows, (12, 1, [5.0] * dims, "x"), rows[12]]


def _expected(rows: list[tuple], every: int, dims: int) -> set[tuple]:
    kept = [(i, label, np.array([*v, *[0.0] * (dims - len(v))])) for i, label, v, _ in rows
            if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    anchors = {}
    for i, label, v in kept:
        if i % every == 0:
            anchors[i] = min(anchors.get(i, (label, tuple(v))), (label, tuple(v)))
    out = []
    for a, (label, v) in anchors.items():
        scored = sorted((-int(np.dot(v, w)), i, own) for i, own, w in kept if i != a)
        for lower, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, own in scored if own != label and 50 * -lower <= 100 * -n <= 95 * -lower][:3]
            out += [(a, p, rank, i, -lower, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("dims", [3, 12])
def test_hard_negatives(spark, monkeypatch, dims):
    monkeypatch.setattr(negatives, "CHUNK", 7)
    rows = _rows(400, dims)
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>, windows string").repartition(5)
    found = negatives.hard_negatives(table, table.where("id % 6 = 0"))
    got = sorted(tuple(r) for r in found.collect())
    assert got == _expected(rows, 6, dims) and len(got) > 300
    assert negatives.hard_negatives(table.limit(0), table).count() == 0


def test_neighbours_on_the_curve_touch():
    for dims in (2, 3):
        cells = np.stack(np.meshgrid(*[np.arange(8)] * dims), -1).reshape(-1, dims)
        keys = [k.tobytes() for k in negatives.hilbert_keys(cells, 3)]
        order = sorted(range(len(cells)), key=keys.__getitem__)
        assert len(set(keys)) == len(cells)
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()
