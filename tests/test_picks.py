"""Ensembles, evaluation and pick analytics against worked examples and brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from paddock.operators import evaluate, predictions


def test_model_weights_worked_example(spark):
    # Validation predictions chosen so the three precisions are 0.4, 0.2 and 0.
    rows = []
    for model, wins, total in (("forest", 2, 5), ("boost", 1, 5), ("logistic", 0, 5)):
        for i in range(total):
            rows.append((model, f"{model}{i}", 0.9, 1 if i < wins else 0))
    df = spark.createDataFrame(rows, "model_name string, horse_id string, win_probability double, is_winner int")
    df = df.withColumns({"race_date": F.lit("2024-08-01").cast("date"), "meet_code": F.lit("1"),
                         "race_id": F.lit(1)})
    labels = df.select("race_date", "meet_code", "race_id", "horse_id", "is_winner").distinct()
    w = {r["model_name"]: r["weight"] for r in
         predictions.model_weights(df.drop("is_winner"), labels, "2024-07-01", "2024-12-31").collect()}
    assert w["forest"] == pytest.approx(0.740741, abs=1e-6)
    assert w["boost"] == pytest.approx(0.185185, abs=1e-6)
    assert w["logistic"] == pytest.approx(0.074074, abs=1e-6)


def test_threshold_grid_has_31_points():
    grid = predictions.threshold_grid()
    assert len(grid) == 31 and grid[0] == 0.3 and grid[-1] == 0.9


def test_exact_auc_matches_pair_count(spark):
    rng = random.Random(3)
    rows = [("m", round(rng.random(), 2), 1 if rng.random() < 0.3 else 0) for _ in range(300)]
    df = spark.createDataFrame(rows, "model_name string, p double, is_winner int")
    got = evaluate.roc_auc(df, ["model_name"], buckets=7).first()
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert got["auc"] == pytest.approx(want, abs=1e-12)
    approx = evaluate.roc_auc_approx(df, ["model_name"]).first()
    assert abs(approx["auc"] - want) <= 0.005


def test_rank_ensemble_shares_sum_to_one(spark):
    rows = [("forest", 1, "a", 0.5), ("forest", 1, "b", 0.2), ("boost", 1, "a", 0.1), ("boost", 1, "b", 0.3),
            ("forest", 2, "c", None), ("forest", 2, "d", None)]
    df = spark.createDataFrame(rows, "model_name string, race_id int, horse_id string, win_probability double")
    df = df.withColumns({"race_date": F.lit("2025-01-05").cast("date"), "meet_code": F.lit("1")})
    out = predictions.rank_ensemble(df).collect()
    by_race = {}
    for r in out:
        by_race.setdefault(r["race_id"], []).append(r["win_share"])
    assert sum(by_race[1]) == pytest.approx(1.0)
    assert by_race[2] == [0.5, 0.5]
