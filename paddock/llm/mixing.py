"""Mix sources towards target weights with balanced sampling by the cube method."""

from __future__ import annotations

from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import n_words, shared_folder, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK = 4096
_STATE = "source string, doc_id long, size long, mark long, share double, copies long, settled boolean"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words each source should give: a weighted share of all words, at most three times what it has.

    Sources in code-point order (null last) take the weights in turn. What a
    full source leaves over is shared among the others by weight. With sources
    ordered by how soon they fill up, the common level is the largest of the
    levels found when each source in turn is taken as the first that isn't full.
    The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * MOST_REPEATS
    sources = sources.withColumn("weight", weight)
    fills = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, on = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(on)
    sources = sources.withColumn("level", level)
    target = F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return sources.select("source", "source_size", "n_docs", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """One row per document: how many words the mix takes of it, repeats counted.

    A source whose target is r times its size gives every document floor(r)
    times, and once more with probability r - floor(r). The cube method settles
    these chances: it moves the chances of three documents at a time so that
    the expected number of documents and of words stays the same, until one of
    them is 0 or 1. Blocks of a source are settled side by side; the two or
    fewer documents that each block leaves open meet in the next round, and the
    last two are rounded to come closest to the target. Choices depend only on
    the rows and ``seed``, so reruns agree.

    A null text has size 0, a null source is a source, and a source without
    words gives nothing. Repeated rows count as documents of their own.
    Returns doc_id, size, source_size, target, taken, copies.
    """
    folder = shared_folder(docs.sparkSession)
    sizes = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"),
                                F.xxhash64("doc_id", "source", F.lit(seed)).alias("mark")), folder, "sizes")
    targets = written(source_targets(sizes, weights), folder, "targets")
    names = targets.select(F.col("source").alias("_source"), "source_size", "target", "n_docs")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = sizes.join(names, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "doc_id", "size", "mark", (ratio - F.floor(ratio)).alias("share"),
        F.floor(ratio).cast("long").alias("copies"), (ratio == F.floor(ratio)).alias("settled"), "n_docs")
    open_docs, done, most, turn = state.where("not settled"), [state.where("settled").drop("n_docs")], None, 0
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    while True:
        blocks = -(-most // BLOCK)
        part = F.lit(0) if blocks <= 1 else F.pmod(F.xxhash64("mark", F.lit(turn)), F.ceil(F.col("n_docs") / BLOCK))
        settle = _flight(seed, last=blocks <= 1)
        moved = open_docs.withColumn("block", part.cast("long")).groupBy("source", "block").applyInArrow(settle, _STATE)
        if blocks <= 1:
            done.append(moved)
            break
        moved = written(moved, folder, f"round-{turn}")
        done.append(moved.where("settled"))
        left = moved.where("not settled")
        counts = left.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("n_docs"))
        open_docs = left.join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        most, turn = counts.agg(F.max("n_docs")).first()[0] or 0, turn + 1
    chosen = done[0]
    for more in done[1:]:
        chosen = chosen.unionByName(more)
    names = names.drop("n_docs")
    return chosen.join(names, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def _flight(seed: int, last: bool):
    def settle(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("mark", "size", "doc_id", "share", "copies")), strict=True),
                      key=lambda r: (-r[1], r[0], r[2] or 0))  # long texts first: what stays open is short
        sizes, shares = [r[1] for r in rows], [r[3] for r in rows]
        left = fly(sizes, shares, Random(f"{seed}:{rows[0][0]}:{len(rows)}"))
        if last:
            land(sizes, shares, left)
            left = []
        still = set(left)
        return pa.table({
            "source": pa.array([table.column("source")[0].as_py()] * len(rows), pa.string()),
            "doc_id": pa.array([r[2] for r in rows], pa.int64()), "size": pa.array(sizes, pa.int64()),
            "mark": pa.array([r[0] for r in rows], pa.int64()), "share": pa.array(shares, pa.float64()),
            "copies": pa.array([r[4] + (i not in still and round(shares[i])) for i, r in enumerate(rows)], pa.int64()),
            "settled": pa.array([i not in still for i in range(len(rows))], pa.bool_())})

    return settle


def fly(sizes: list[int], shares: list[float], random: Random) -> list[int]:
    """Move ``shares`` to 0 or 1 in place, keeping their sum and their sum weighted by size; return what stays open.

    Three open documents always allow a step: sizes a, b, c and the direction
    (b - c, c - a, a - b) change neither sum. Both ways along it are taken with
    the odds that leave every expected share as it was.
    """
    near, active = 1e-9, []
    for new in range(len(shares)):
        if near < shares[new] < 1 - near:
            active.append(new)
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        step = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        ahead = min(((1 - shares[i]) / u if u > 0 else shares[i] / -u) for i, u in zip(active, step, strict=True) if u)
        back = min((shares[i] / u if u > 0 else (1 - shares[i]) / -u) for i, u in zip(active, step, strict=True) if u)
        move = ahead if random.random() * (ahead + back) < back else -back
        for i, u in zip(active, step, strict=True):
            shares[i] = min(1.0, max(0.0, shares[i] + move * u))
        active = [i for i in active if near < shares[i] < 1 - near]
    return active


def land(sizes: list[int], shares: list[float], left: list[int]) -> None:
    """Round the last open shares so that their words come closest to what was expected of them."""
    wanted = sum(sizes[i] * shares[i] for i in left)
    choice = min(product((0.0, 1.0), repeat=len(left)),
                 key=lambda c: (abs(sum(sizes[i] * x for i, x in zip(left, c, strict=True)) - wanted), c))
    for i, x in zip(left, choice, strict=True):
        shares[i] = x


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with its own columns.

    Rows that share a doc_id are taken as often as the most taken of them.
    """
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("_mix_id")).agg(F.max("copies").cast("int").alias("_mix_copies"))
    joined = docs.join(taken.where("_mix_copies > 0"), docs["doc_id"].eqNullSafe(taken["_mix_id"]))
    repeated = joined.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))
