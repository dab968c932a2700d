"""Missing-data reports checked against a pandas brute force on small built rows."""

import json
import math
import os

import pandas as pd
import pytest
from conftest import data_dir

from paddock.operators import profile
from paddock.plans import prepare, reports

# Made-up rows: nulls in every type, NaN in the floating column, and ties in the
# number of missing cells per row.
ROWS = [
    (1, "a", 1.5, None, 10),
    (2, None, float("nan"), None, None),
    (3, "c", None, 7, 30),
    (4, None, 2.5, 8, None),
    (5, "e", 3.5, None, 50),
    (6, None, None, None, None),
    (7, "g", float("nan"), 9, 70),
    (8, "h", 4.5, 10, 80),
]
SCHEMA = "id int, name string, weight double, rating int, score int"
COLUMNS = ["id", "name", "weight", "rating", "score"]


def _frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _flags(row) -> list[int]:
    return [int(_missing(v)) for v in row]


def test_worst_rows_match_brute_force(spark):
    got = [r.asDict() for r in profile.null_worst_rows(_frame(spark), ["id"], k=3, names=2, values=2)
           .orderBy("position").collect()]
    ranked = sorted(ROWS, key=lambda r: (-sum(_flags(r)), r[0]))[:3]
    want = []
    for pos, r in enumerate(ranked, 1):
        flags = _flags(r)
        want.append({"position": pos, "id": r[0], "null_count": sum(flags),
                     "null_columns": [c for c, f in zip(COLUMNS, flags) if f][:2],
                     "present_values": [str(v) for v, f in zip(r, flags) if not f][:2]})
    assert got == want


def test_matrix_matches_brute_force(spark):
    got = [(r.row_position, r.pattern) for r in
           profile.null_matrix(_frame(spark), ["id"], max_cols=3, every=2, max_rows=3).orderBy("row_position")
           .collect()]
    counts = [sum(_flags(r)[i] for r in ROWS) for i in range(len(COLUMNS))]
    chosen = sorted(range(len(COLUMNS)), key=lambda i: (-counts[i], i))[:3]
    head = sorted(ROWS, key=lambda r: r[0])[:2 * (3 - 1) + 1]
    want = [(p, "".join(str(_flags(r)[i]) for i in chosen)) for p, r in enumerate(head) if p % 2 == 0]
    assert got == want


def test_groups_match_brute_force(spark):
    groups = {"form": ["weight", "rating", "not_a_column"], "labels": ["name"], "gone": ["nothing_here"]}
    got = {(r.group_name, r.column): (r.null_cells, r.total_cells, r.null_pct)
           for r in profile.null_by_group(_frame(spark), groups).collect()}
    pdf = pd.DataFrame(ROWS, columns=COLUMNS)
    want = {}
    for g, cols in groups.items():
        cols = [c for c in cols if c in COLUMNS]
        if not cols:
            continue
        per = {c: int(pdf[c].isna().sum()) for c in cols}
        total = sum(per.values())
        want[(g, None)] = (total, len(ROWS) * len(cols), 100 * total / (len(ROWS) * len(cols)))
        for c, n in per.items():
            want[(g, c)] = (n, len(ROWS), 100 * n / len(ROWS))
    assert got.keys() == want.keys()
    for key, (nulls, cells, pct) in want.items():
        assert got[key][:2] == (nulls, cells)
        assert math.isclose(got[key][2], pct)


def test_the_full_report_counts_column_groups(spark):
    found = reports.null_report(spark, data_dir("odd")).toPandas()
    assert set(found["section"]) - {"problem"} == {"overview", "column", "group", "row", "worst"}
    entries = pd.read_parquet(os.path.join(data_dir("odd"), "race_entries.parquet"))
    people = json.loads(found[(found["section"] == "group") & (found["subject"] == "people")]["values"].item())
    assert people["total_cells"] == 2 * len(entries)
    assert people["null_cells"] == entries[["jk_no", "trainer_id"]].isna().sum().sum()


def test_the_strict_filter_reports_its_share(spark, tmp_path):
    kept = prepare.strict_filter(spark, data_dir("odd"), str(tmp_path / "report")).count()
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.rows_kept == kept <= report.rows_in
    assert report.share_kept == pytest.approx(kept / report.rows_in)
