"""Common lines against a direct computation on small made-up documents."""

import random
from collections import defaultdict

import pytest

from paddock.llm.lines import FAN, LineRuns, drop_common_lines, long_lines
from paddock.llm.tables import shared_folder

SPACES = " \t\n\x0b\x0c\r"
NOTICE = "This notice about terms and use stands below EVERY page"


def _texts() -> list[str | None]:
    rnd = random.Random(3)
    shared = [f"{NOTICE} of part {i} é" for i in range(12)] + ["short line"]
    texts = ["\n".join(f"{' ' * rnd.randint(0, 2)}{rnd.choice((str, str.lower))(rnd.choice(shared))}{rnd.choice(('', chr(9), chr(160)))}"
                       for _ in range(rnd.randint(1, 9))) for _ in range(70)]
    return [*texts, None, "", "\n\n", NOTICE + "\n" + "z" * 200_000, "\n".join([NOTICE] * 500), texts[0]]


def _expected(rows: list[tuple]) -> list[tuple]:
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))

    holders = defaultdict(list)
    for doc_id, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    common = {k: max((h for h in held if h is not None), default=None) for k, held in holders.items() if len(k) >= 40 and len(held) >= 5}
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if common.get(key(line), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


@pytest.mark.parametrize("repeats", [[], [(4, NOTICE + " of part 1 é", 0, 0), (None, NOTICE + " of part 2 é", 0, 0)]])
def test_drop_common_lines(spark, repeats):
    rows = [(i * 7 % 101, t, 1, 2) for i, t in enumerate(_texts())] + repeats
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, holder int").repartition(5)
    got = [tuple(r) for r in drop_common_lines(docs).collect()]
    assert sorted(got, key=repr) == sorted(_expected(rows), key=repr)
    assert sum(r[2] for r in got) > 100


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_are_merged_and_keep_the_first_holder(spark):
    runs = LineRuns(spark, shared_folder(spark))
    for batch in range(FAN + 1):
        texts = [(100 - batch, f"{NOTICE}\n{NOTICE} {batch}"), (50 - batch, f"{NOTICE} {batch}")]
        runs.add(long_lines(spark.createDataFrame(texts, "doc_id long, text string")))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert sorted(r.holder for r in runs.holders().collect()) == [96, 97, 98, 99, 100, 100]
    runs.close()
