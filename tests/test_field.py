"""Within-field features on small hand-built fields."""

import math

import pytest
from pyspark.sql import functions as F

from paddock.operators import field


def field_rows(spark):
    # One field of three runners, with their earlier-start summaries.
    rows = [
        # gate, starts, wins, last-5 mean, career mean, starts at distance, mean at distance, jockey rate
        (1, 9, 3, 2.0, 2.9, 3, 1.9, 0.20),
        (2, 4, 1, 4.0, 4.0, 1, 3.0, 0.10),
        (3, 5, 0, 6.0, 6.0, 2, 7.0, 0.05),
    ]
    df = spark.createDataFrame(rows, "entry_number int, prev_total_races long, prev_wins long, prev_5_avg_rank double, "
                                     "prev_total_avg_rank double, races_at_distance long, avg_rank_at_distance double, "
                                     "jockey_rate double")
    return df.select(
        F.lit("2024-01-06").cast("date").alias("race_date"), F.lit("1").alias("meet_code"),
        F.lit(1).alias("race_id"), F.col("entry_number").cast("string").alias("horse_id"), "entry_number",
        F.lit(3).alias("total_horses"), "prev_total_races", "prev_wins", F.lit(0).cast("long").alias("prev_top3"),
        "prev_5_avg_rank", "prev_total_avg_rank", "races_at_distance", "avg_rank_at_distance",
        F.col("jockey_rate").alias("jockey_win_rate"),
        (F.col("prev_wins") / (F.col("prev_total_races") + 1)).alias("horse_win_rate"),
        F.coalesce(6 - F.col("prev_5_avg_rank"), F.lit(0.0)).alias("recent_form"),
        F.lit(None).cast("double").alias("prev_3_avg_time_same_distance"),
        F.lit(None).cast("double").alias("prev_3_avg_speed_mps"),
    )


def test_composite_scores_match_worked_example(spark):
    out = {r["entry_number"]: r for r in field.racing_features(field_rows(spark)).collect()}
    want = {1: (0.744652, 0.333333, 0.5, 0.502496), 2: (-0.094459, 0.1, 0.5, 0.182718),
            3: (-0.850193, 0.163934, 0.140845, -0.118134)}
    for gate, (c1, c2, c3, c6) in want.items():
        r = out[gate]
        assert r["dominance_score"] == pytest.approx(c1, abs=1e-6)
        assert r["consistency_score"] == pytest.approx(c2, abs=1e-6)
        assert r["distance_fitness"] == pytest.approx(c3, abs=1e-6)
        assert r["championship_probability"] == pytest.approx(c6, abs=1e-6)
    assert [out[g]["championship_rank"] for g in (1, 2, 3)] == [1, 2, 3]
    assert [out[g]["is_clear_favorite"] for g in (1, 2, 3)] == [1, 0, 0]


def test_time_advantage_ties_and_nulls(spark):
    rows = spark.createDataFrame([(1, 72.0), (2, 72.0), (3, 73.5), (4, None)],
                                 "g int, prev_3_avg_time_same_distance double")
    rows = rows.withColumns({"race_date": F.lit("2024-01-06").cast("date"), "meet_code": F.lit("1"),
                             "race_id": F.lit(1)})
    got = {r["g"]: r["time_advantage_score"] for r in rows.select("g", field.time_advantage_column()).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 0.5, 4: None}


def test_lone_runner_has_no_zscore_and_ranks_skip_nulls(spark):
    rows = spark.createDataFrame(
        [(1, 1, 5, 0.2, 1.0), (2, 1, None, 0.1, 2.0), (2, 2, 3, 0.1, 2.0), (2, 3, 3, None, 1.0)],
        "race_id int, horse int, prev_total_races long, horse_win_rate double, recent_form double")
    rows = rows.withColumns({"race_date": F.lit("2024-01-06").cast("date"), "meet_code": F.lit("1")})
    out = rows.select("race_id", "horse", *field.zscore_columns(), *field.field_ranks_columns()).collect()
    got = {(r["race_id"], r["horse"]): r for r in out}
    assert got[(1, 1)]["relative_experience"] is None
    assert got[(2, 1)]["experience_rank_in_race"] is None
    assert got[(2, 2)]["experience_rank_in_race"] == 1 and got[(2, 3)]["experience_rank_in_race"] == 1
    assert got[(2, 3)]["win_rate_rank_in_race"] is None
    assert got[(2, 2)]["relative_experience"] == pytest.approx(0.0)
    assert not math.isnan(got[(2, 1)]["relative_win_rate"])
