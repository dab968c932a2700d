"""Language of whole texts by a string kernel on the n-grams that occur."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from paddock.llm.tables import ship_package
from paddock.llm.text import slices

MOST_TRAINED = 3000
LONGEST_TRAINED = 50_000
LANDMARKS = 160
COLUMNS_LOG2 = 18
RIDGE = 1e-2
UNKNOWN = "und"
_GRAMS = 1 << COLUMNS_LOG2


@dataclass
class KernelModel:
    """``code`` maps code points to lower-case letters (0: no letter), ``column`` hashed n-grams to columns of ``landmarks``."""

    languages: list[str]
    code: np.ndarray
    column: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def letter_codes() -> np.ndarray:
    """The lower-case form of every letter of every script; 0 for all other code points."""
    code = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if chr(i).isalpha():
            lower = chr(i).lower()
            code[i] = ord(lower) if len(lower) == 1 else i
    return code


def present_grams(texts: pa.Array, code: np.ndarray) -> Iterator[np.ndarray]:
    """Distinct hashes of the runs of 1, 2 and 3 letters or gaps of each row; none if a row has no letter."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    seen = np.zeros(_GRAMS, bool)
    for row, size in zip(texts, np.diff(ends, prepend=0), strict=True):
        letters = code.take(np.frombuffer(row.as_py().encode("utf-32-le"), np.uint32)) if size else np.zeros(0, np.uint32)
        if not letters.any():
            yield np.zeros(0, np.int64)
            continue
        letters = np.pad(letters, 1)
        singles = letters * np.uint32(0x9E3779B1)
        pairs = (singles[:-1] + letters[1:]) * np.uint32(0x85EBCA6B)
        triples = (pairs[:-1] + letters[2:]) * np.uint32(0xC2B2AE35)
        for runs in (singles, pairs, triples):
            seen[runs >> np.uint32(32 - COLUMNS_LOG2)] = True
        grams = np.flatnonzero(seen)
        seen[grams] = False
        yield grams


def fit(texts: list[str], languages: list[str]) -> KernelModel:
    """Kernel ridge regression, one language against the rest, on Nyström features.

    The kernel of two texts is the number of n-grams both have, divided by the
    root of the product of their own numbers. It is only ever taken against the
    landmarks, which are texts of all languages in turn.
    """
    code, names = letter_codes(), sorted(set(languages))
    grams = list(present_grams(pa.array(texts, pa.string()), code))
    place = pd.Series(languages).groupby(languages).cumcount().to_numpy()
    chosen = np.argsort(place, kind="stable")[:LANDMARKS]
    column = np.full(_GRAMS, -1, np.int32)
    held = np.unique(np.concatenate([grams[i] for i in chosen]))
    column[held] = np.arange(len(held))
    landmarks = _presence([grams[i] for i in chosen], column)
    landmarks /= np.sqrt(np.maximum(landmarks.sum(1, keepdims=True), 1))
    between, across = _kernel([grams[i] for i in chosen], column, landmarks), _kernel(grams, column, landmarks)
    values, vectors = np.linalg.eigh(between.astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = np.hstack([across @ root, np.ones((len(texts), 1))])
    wanted = np.array([[1.0 if own == name else -1.0 for name in names] for own in languages])
    solved = np.linalg.solve(features.T @ features + RIDGE * len(texts) / 100 * np.eye(features.shape[1]), features.T @ wanted)
    return KernelModel(names, code, column, landmarks, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32))


def _presence(grams: list[np.ndarray], column: np.ndarray) -> np.ndarray:
    out = np.zeros((len(grams), int(column.max()) + 1), np.float32)
    for row, own in zip(out, grams, strict=True):
        at = column[own]
        row[at[at >= 0]] = 1
    return out


def _kernel(grams: list[np.ndarray], column: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of texts and landmarks, 256 texts in one matrix product."""
    parts = [_presence(grams[i : i + 256], column) @ landmarks.T for i in range(0, len(grams), 256)]
    size = np.array([max(len(g), 1) for g in grams], np.float32)
    return np.vstack(parts) / np.sqrt(size)[:, None]


def predict(model: KernelModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language with the highest regression value, and that value moved from -1..1 to 0..1."""
    grams = list(present_grams(texts, model.code))
    values = np.hstack([_kernel(grams, model.column, model.landmarks), np.ones((len(grams), 1), np.float32)]) @ model.weights
    best = values.argmax(1)
    known = np.array([len(g) > 0 for g in grams])
    score = np.where(known, np.clip((values[np.arange(len(best)), best] + 1) / 2, 0, 1), 0.0)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], score.astype(np.float64)


def train(labelled: DataFrame) -> KernelModel | None:
    """Fit on about ``MOST_TRAINED`` texts of ``labelled`` (text, lang), as many of each language as there are.

    Texts are drawn by their hash, among those of at most 50,000 characters,
    and copies count once: the driver's share is bounded, and no language is
    missed because its rows are mostly copies. None without rows.
    """
    span = 1 << 30
    rows = labelled.where((F.length("text") <= LONGEST_TRAINED) & F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    rows = rows.select("lang", "text", F.xxhash64("text").alias("hash"))
    found = {r["lang"]: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not found:
        return None
    cuts = labelled.sparkSession.createDataFrame(
        [(lang, min(span, span * MOST_TRAINED // (len(found) * n) + 1)) for lang, n in found.items()], "lang string, cut long")
    drawn = rows.withColumn("turn", F.pmod("hash", F.lit(span))).join(F.broadcast(cuts), "lang").where("turn < cut")
    sample = drawn.dropDuplicates(["lang", "hash"]).select("turn", "text", "lang").toPandas().sort_values(["turn", "text", "lang"])
    return fit(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def identify_language(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """``docs`` with lang_pred and score, from the text alone.

    lang_pred is one of the languages learned, or ``und`` with score 0 for a
    null text, a text without a letter, or if nothing could be learned. Columns
    of these names are replaced; all rows stay, in place.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    kept, shared = docs.columns, spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            languages, scores = predict(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(languages, pa.string()), pa.array(scores)],
                                             names=[*kept, "lang_pred", "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def drop_unknown_language(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """``docs`` without the rows whose text has no letter; no other row goes, and all columns stay as they are.

    Texts in a language that was not learned stay, whatever their score: short
    texts in a learned language score as low, and a cutoff would drop them too.
    """
    aside = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    known = identify_language(docs.withColumnsRenamed(aside), model)
    known = known.where(F.col("lang_pred") != UNKNOWN) if model else known.where(F.col("text").rlike(r"\p{L}"))
    return known.drop("lang_pred", "score").withColumnsRenamed({v: k for k, v in aside.items()}).select(*(F.col(f"`{c}`") for c in docs.columns))
