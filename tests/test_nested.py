"""Embedding related rows as structs and flattening them back is a lossless round trip."""

from conftest import data_dir
from pyspark.sql import functions as F

from paddock import session
from paddock.operators import analysis
from paddock.plans import features
from paddock.sources.tables import latest_runners, race_rows, read_table


def test_flatten_round_trip(spark):
    tables = data_dir("odd")
    runners = latest_runners(read_table(spark, tables, "race_entries"))
    horses = read_table(spark, tables, "horses")
    related = {"horse": horses, "race": race_rows(read_table(spark, tables, "races")),
               "jockey": read_table(spark, tables, "jockeys"), "trainer": read_table(spark, tables, "trainers")}
    nested = analysis.nested_join(runners, related, "2016-01-01", "2025-12-31")
    finished = runners.where(F.col("final_rank").isNotNull())
    assert nested.count() == finished.count()
    flat = analysis.flatten_nested(nested)
    assert {"horse_name", "race_race_distance", "jockey_total_wins", "trainer_trainer_name"} <= set(flat.columns)
    back = flat.where(F.col("horse_horse_id").isNotNull()).select(
        *[F.col("horse_" + c).alias(c) for c in horses.columns]).distinct()
    assert back.exceptAll(horses).count() == 0
    missing = flat.join(horses, "horse_id", "left_anti").where(F.col("horse_horse_id").isNotNull()).count()
    assert missing == 0


def test_many_horses_bring_bounded_tasks_and_the_same_rows(spark, monkeypatch):
    tables = data_dir("sf0.001")
    found = {job: job(spark, tables).collect() for job in (features.star_join, features.flatten_nested)}
    monkeypatch.setattr(analysis, "BROADCAST_HORSES", 0)
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    for job, few in found.items():
        many = job(spark, tables)
        assert "hashpartitioning(horse_id" in many._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, many.collect())) == sorted(map(str, few))
