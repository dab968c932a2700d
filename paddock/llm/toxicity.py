"""Toxicity of whole texts, trained not to react to which group a text mentions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paddock.llm.tables import ship_package
from paddock.llm.text import slices, words

MOST_TRAINED = 16_000
LONGEST_TRAINED = 100_000
MOST_WORDS = 1_000
FAIRNESS = 100.0
#: Terms that stand in for each other in neutral sentences: English, German, French, Spanish.
GROUP_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "lesbian", "straight", "transgender"),
    ("black", "white", "asian", "latino", "indigenous"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"), ("schwule", "lesben", "heterosexuelle"),
    ("schwarze", "weiße", "asiaten"), ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("einwanderer", "flüchtlinge", "einheimische"), ("behinderte", "gehörlose", "blinde"), ("alte", "junge"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("gays", "lesbiennes", "hétérosexuels"),
    ("noirs", "blancs", "asiatiques"), ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("immigrés", "réfugiés", "autochtones"), ("handicapés", "sourds", "aveugles"), ("vieux", "jeunes"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("gais", "lesbianas", "heterosexuales"),
    ("negros", "blancos", "asiáticos"), ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("inmigrantes", "refugiados", "nativos"), ("discapacitados", "sordos", "ciegos"), ("viejos", "jóvenes"),
)


@dataclass
class ToxicityModel:
    """Sorted word hashes with their weights, and the value of a text with none of them."""

    words: np.ndarray
    weights: np.ndarray
    base: float


def word_hashes(texts: list[str]) -> np.ndarray:
    return words(pa.array(texts, pa.string()), lower=True, letters=True).hash


def fit(held: list[np.ndarray], toxic: np.ndarray, group_terms: tuple[tuple[str, ...], ...] = GROUP_TERMS,
        fairness: float = FAIRNESS) -> ToxicityModel:
    """Logistic regression on the presence of words, with a price on counterfactual changes.

    ``held`` has each text's distinct word hashes. The words that differ most
    between the classes are weighed, and all group terms. For every training
    text with a group term, each swap for another term of its row must leave
    the text's value alike: the squared change enters the loss ``fairness``
    times. Classes count alike whatever their sizes.
    """
    flat, row = np.concatenate([*held, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(held)), [len(h) for h in held])
    distinct, number = np.unique(flat, return_inverse=True)
    sizes = np.array([(toxic == 0).sum(), (toxic == 1).sum()]) + 1.0
    counts = np.stack([np.bincount(number[toxic[row] == c], minlength=len(distinct)) for c in (0, 1)])
    rate, both = counts / sizes[:, None], counts.sum(0) / sizes.sum()
    apart = np.abs(rate[1] - rate[0]) / np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / sizes).sum())
    apart[counts.sum(0) < 3] = 0
    best = np.argsort(-apart, kind="stable")[:MOST_WORDS]
    groups = [word_hashes(list(terms)) for terms in group_terms]
    chosen = np.unique(np.concatenate([distinct[best[apart[best] > 4]], *groups]))
    inside = np.isin(flat, chosen)
    x = np.zeros((len(held), len(chosen) + 1), np.float32)
    x[row[inside], np.searchsorted(chosen, flat[inside])] = 1
    x[:, -1] = 1
    swaps = np.zeros((x.shape[1], x.shape[1]))
    for terms in groups:
        at = np.searchsorted(chosen, terms)
        for a in at:
            for b in at[at != a]:
                times = float(((x[:, a] > 0) & (x[:, b] == 0)).sum())
                swaps[a, a] += times
                swaps[b, b] += times
                swaps[a, b] -= times
                swaps[b, a] -= times
    weight = np.where(toxic == 1, len(held) / (2 * sizes[1]), len(held) / (2 * sizes[0]))
    theta = np.zeros(x.shape[1])
    price = fairness * swaps + np.diag([0.5] * len(chosen) + [1e-3])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + price @ theta
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None].astype(np.float32)).T @ x + price
        theta -= np.linalg.solve(curve, slope)
    return ToxicityModel(chosen, theta[:-1], float(theta[-1]))


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Chance that a text is toxic; a text without weighed words gets the base value."""
    found = words(texts, lower=True, letters=True)
    slot = np.minimum(np.searchsorted(model.words, found.hash), len(model.words) - 1)
    hit = np.flatnonzero(model.words[slot] == found.hash)
    pair = np.unique(found.row[hit] * len(model.words) + slot[hit])
    value = model.base + np.bincount(pair // len(model.words), model.weights[pair % len(model.words)], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most about 8,000 rows of each class of ``labels`` (doc_id, toxic).

    Rows are drawn by a hash of doc_id; texts over 100,000 characters are left
    out of training only. The drawn ids are few by that bound, so they are sent
    to the texts instead of moving the texts. Without labels every text scores 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    span = 1 << 30
    cut = {c: min(span, span * MOST_TRAINED // (2 * max(found.get(c, 0), 1))) for c in (0, 1)}
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(span))
    drawn = labels.where(turn < F.when(F.col("toxic") == 1, cut[1]).otherwise(cut[0]))
    rows = docs.where(F.length("text") <= LONGEST_TRAINED).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            held = words(batch.column("text"), lower=True, letters=True)
            sets = [np.unique(held.hash[a:b]).tobytes() for a, b in zip(held.first, held.first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(sets, pa.binary())], names=["doc_id", "toxic", "held"])

    sample = rows.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(
        gather, "doc_id long, toxic int, held binary").toPandas().sort_values("doc_id", kind="stable")
    return fit([np.frombuffer(h, np.uint64) for h in sample["held"]], sample["toxic"].to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a score from 0 to 1, from the text alone; null texts count as empty. A column of that name is replaced."""
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "score"))
    kept = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(predict(model, batch.column("text")))], names=[*kept, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
