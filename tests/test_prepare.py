"""Cleaning and model-input helpers on small built tables."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock.operators import prepare
from paddock.operators.analysis import ANALYSIS_COLUMNS
from paddock.plans import prepare as plans
from paddock.session import reuse


def test_median_matches_pandas_and_all_null_stays_null(spark):
    rows = [(1, 1.0, None), (2, 2.0, None), (3, None, None), (4, 4.0, None), (5, 3.0, None)]
    df = spark.createDataFrame(rows, "race_id int, x double, y double")
    out = prepare.impute_median(df).orderBy("race_id").toPandas()
    assert out["x"].tolist() == [1.0, 2.0, pd.Series([1.0, 2.0, 4.0, 3.0]).median(), 4.0, 3.0]
    assert out["y"].isna().all()
    assert dict(prepare.impute_median(df).dtypes)["race_id"] == "int"


def test_exact_medians_match_pandas_over_many_tasks(spark):
    n = F.col("id")
    df = spark.range(0, 3001, numPartitions=5).select(
        (n * 7919 % 3001).alias("spread"), (n % 2).alias("two_values"), F.when(n % 3 == 0, -n / 8).alias("gaps"),
        F.when(n < 2, n).alias("pair"), F.lit(None).cast("double").alias("none"))
    got, want = prepare.fit_medians(df, df.columns).first(), df.toPandas().astype(float).median()
    assert got["none"] is None
    assert [got[c] for c in df.columns[:-1]] == want.tolist()[:-1]


def test_approximate_median_is_within_one_percent_of_rank(spark):
    df = spark.range(0, 10001).select(F.col("id").cast("int").alias("race_id"),
                                      F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id")).alias("x"))
    fill = prepare.fit_medians(df, ["x"], approx=True).first()["x"]
    values = sorted(r[0] for r in df.where("x is not null").select("x").collect())
    rank = values.index(fill)
    assert abs(rank - len(values) / 2) <= 0.01 * len(values)


def test_time_split_keeps_the_boundary_day_whole(spark):
    days = [dt.date(2024, 1, d) for d in (1, 1, 2, 2, 2, 3, 3, 4, 4, 4)]
    df = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "race_date date, i int")
    got = {r["i"]: r["split"] for r in prepare.time_split(df).collect()}
    # n = 10, c = 8: the row at position 8 is on 4 January, so that whole day is test.
    assert [got[i] for i in range(10)] == ["train"] * 7 + ["test"] * 3


def test_codes_sort_by_code_point_and_fall_back(spark):
    train = spark.createDataFrame([("b",), ("",), ("B",), ("unknown",), (None,)], "horse_class string")
    codes = prepare.fit_codes(train, ["horse_class"])
    got = {r["value"]: r["code"] for r in codes.collect()}
    assert got == {"": 0, "B": 1, "b": 2, "unknown": 3}
    later = spark.createDataFrame([("b",), ("zz",), (None,)], "horse_class string")
    applied = [r[0] for r in prepare.apply_codes(later, codes, ["horse_class"]).select("horse_class_code").collect()]
    assert sorted(applied) == [2, 3, 3]
    no_unknown = codes.where(F.col("value") != "unknown")
    applied = prepare.apply_codes(later, no_unknown, ["horse_class"]).select("horse_class_code")
    applied = [r[0] for r in applied.collect()]
    assert sorted(applied) == [0, 0, 2]


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],), ([4.0, 5.0],)], "features array<double>")
    scaler = prepare.fit_scaler(df, 2)
    out = [r[0] for r in prepare.apply_scaler(df, scaler).select("scaled").collect()]
    assert out[0][0] == pytest.approx((1 - 2.5) / 1.118033988749895)
    assert all(v[1] == 0.0 for v in out)


@pytest.mark.parametrize("job", ["encode_apply", "class_weights", "label_balance", "time_split", "model_matrix", "standardize"])
def test_jobs_keep_only_the_columns_they_read(spark, monkeypatch, job):
    kinds = {"race_date": "date", "race_id": "int", "final_rank": "int", "is_winner": "int"} | dict.fromkeys(
        ["meet_code", "horse_id", "horse_name", *prepare.CATEGORY_COLUMNS], "string")
    rows = spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in ANALYSIS_COLUMNS))
    kept = []

    def noting(df):
        kept.extend(df.columns)
        return reuse(df)
    monkeypatch.setattr(plans, "reuse", noting)
    for read in ("analysis_rows", "training_scan"):
        monkeypatch.setattr(plans, read, lambda *_, **__: rows)
    assert getattr(plans, job)(spark, "").count() == 0
    assert "race_date" in kept and not {"horse_name", "finish_time", "prev_3_avg_speed_mps"} & set(kept)


def test_class_weights_balanced_and_fixed(spark):
    train = spark.createDataFrame([(1,), (0,), (0,), (0,), (0,), (1,), (0,)], "is_winner int")
    balanced = {r.is_winner: (r.rows, r.weight) for r in prepare.class_weights(train).collect()}
    assert balanced == {1: (2, 7 / 4), 0: (5, 7 / 10)}
    fixed = {r.is_winner: (r.rows, r.weight) for r in prepare.class_weights(train, 4.0).collect()}
    assert fixed == {1: (2, 4.0), 0: (5, 1.0)}


def test_label_balance_matches_brute_force(spark):
    # Made-up split rows with a null rank and tied rank counts.
    rows = [("train", 1, 1), ("train", 2, 0), ("train", 2, 0), ("train", 3, 0), ("train", None, 0),
            ("test", 1, 1), ("test", 1, 1), ("test", 4, 0), ("test", 5, 0)]
    df = spark.createDataFrame(rows, "split string, final_rank int, is_winner int")
    got = {r.split: (r.rows, r.winners, r.winner_share, r.top_ranks)
           for r in prepare.label_balance(df, top=2).collect()}
    want = {}
    for split in ("train", "test"):
        part = [r for r in rows if r[0] == split]
        freq = {}
        for _, rank, _ in part:
            if rank is not None:
                freq[rank] = freq.get(rank, 0) + 1
        top = [k for k, _ in sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))][:2]
        winners = sum(1 for r in part if r[2] == 1)
        want[split] = (len(part), winners, winners / len(part), top)
    assert got == want
