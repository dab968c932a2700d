"""Point-in-time history checked against a direct per-runner computation in pandas."""

import math
import os

import pandas as pd
import pytest
from conftest import data_dir

from paddock import RUNNER_KEY, session
from paddock.operators import analysis, history
from paddock.session import reuse
from paddock.sources.tables import latest_runners, leading_columns, race_rows, read_table


def brute_force(runners: pd.DataFrame) -> pd.DataFrame:
    """For every runner, scan the same horse's rows dated strictly earlier."""
    out = []
    for _, g in runners.groupby("horse_id"):
        g = g.sort_values(["race_date", "meet_code", "race_id"])
        recs = g.to_dict("records")
        for r in recs:
            d = r["race_date"]
            earlier = [x for x in recs if x["race_date"] < d]
            year = [x for x in earlier if (d - x["race_date"]).days <= 365]
            ranked = [x for x in earlier if not pd.isna(x["final_rank"])]
            ranks = [x["final_rank"] for x in ranked]
            last10 = ranked[-10:]
            dist = r["race_distance"]
            at = [x["final_rank"] for x in last10 if not pd.isna(dist) and x["race_distance"] == dist]
            timed = [x for x in earlier if not pd.isna(x["finish_time"]) and x["finish_time"] > 0
                     and not pd.isna(x["race_distance"])]
            speeds = [x["race_distance"] / x["finish_time"] for x in timed]
            same = [x["finish_time"] for x in timed if not pd.isna(dist) and x["race_distance"] == dist]
            p3 = sum(speeds[-3:]) / len(speeds[-3:]) if speeds else None
            p5 = sum(speeds[-5:]) / len(speeds[-5:]) if speeds else None

            def count(rows, limit):
                return sum(1 for x in rows if not pd.isna(x["final_rank"]) and x["final_rank"] <= limit)
            out.append({
                **{k: r[k] for k in RUNNER_KEY},
                "prev_total_races": len(ranks), "prev_wins": count(earlier, 1), "prev_top3": count(earlier, 3),
                "prev_top5": count(earlier, 5), "year_wins": count(year, 1), "year_top3": count(year, 3),
                "year_top5": count(year, 5),
                "prev_5_avg_rank": sum(ranks[-5:]) / len(ranks[-5:]) if ranks else 6.0,
                "prev_total_avg_rank": sum(ranks) / len(ranks) if ranks else 6.0,
                "races_at_distance": len(at), "avg_rank_at_distance": sum(at) / len(at) if at else 6.0,
                "prev_3_avg_speed_mps": p3, "prev_5_avg_speed_mps": p5,
                "speed_improvement_trend": None if p3 is None else p3 - p5,
                "prev_3_avg_time_same_distance": sum(same[-3:]) / len(same[-3:]) if same else None,
            })
    return pd.DataFrame(out)


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(float(a) - float(b)) < 1e-9


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_horse_history_matches_brute_force(spark, scale):
    tables = data_dir(scale)
    runners = latest_runners(read_table(spark, tables, "race_entries"))
    races = race_rows(read_table(spark, tables, "races")).select("race_date", "meet_code", "race_id",
                                                                  "race_distance")
    with_race = runners.join(races, ["race_date", "meet_code", "race_id"], "left")
    got = history.horse_history(with_race).select(*RUNNER_KEY, *history.HISTORY_COLUMNS).toPandas()
    src = with_race.select(*RUNNER_KEY, "final_rank", "finish_time", "race_distance").toPandas()
    want = brute_force(src)
    assert len(got) == len(want) == len(src)
    merged = want.merge(got, on=RUNNER_KEY, suffixes=("_w", "_g"))
    assert len(merged) == len(want)
    for c in history.HISTORY_COLUMNS:
        bad = [(w, g) for w, g in zip(merged[c + "_w"], merged[c + "_g"]) if not close(w, g)]
        assert not bad, (c, bad[:5])


def test_history_ignores_later_rows(spark):
    """Changing every row on or after a date leaves earlier runners' history unchanged."""
    tables = data_dir("odd")
    entries = read_table(spark, tables, "race_entries")
    cut = "2020-01-01"
    from pyspark.sql import functions as F
    changed = entries.withColumn(
        "final_rank", F.when(F.col("race_date") >= cut, F.lit(1)).otherwise(F.col("final_rank")))
    races = race_rows(read_table(spark, tables, "races")).select("race_date", "meet_code", "race_id",
                                                                  "race_distance")

    def hist(e):
        r = latest_runners(e).join(races, ["race_date", "meet_code", "race_id"], "left")
        return history.horse_history(r).where(F.col("race_date") < cut).select(*RUNNER_KEY, *history.HISTORY_COLUMNS)
    assert hist(entries).exceptAll(hist(changed)).count() == 0


def test_asof_matches_window_form(spark):
    """The one-day as-of aggregates equal the all-days history on that day."""
    tables = data_dir("sf0.01")
    runners = latest_runners(read_table(spark, tables, "race_entries"))
    races = race_rows(read_table(spark, tables, "races"))
    day = "2025-08-24"
    with_race = runners.join(races.select("race_date", "meet_code", "race_id", "race_distance"),
                             ["race_date", "meet_code", "race_id"], "left")
    from pyspark.sql import functions as F
    full = history.horse_history(with_race).where(F.col("race_date") == day)
    a = history.asof_history(runners, day)
    cols = ["prev_total_races", "prev_wins", "prev_top3", "prev_total_avg_rank", "prev_5_avg_rank"]
    assert a.count() > 0
    assert a.select(*RUNNER_KEY, *cols).exceptAll(full.select(*RUNNER_KEY, *cols)).count() == 0
    d = history.asof_distance(runners, races, day)
    cols = ["races_at_distance", "avg_rank_at_distance"]
    assert d.select(*RUNNER_KEY, *cols).exceptAll(full.select(*RUNNER_KEY, *cols)).count() == 0


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_starts_are_brought_together_once(spark):
    runners = spark.createDataFrame([], "race_date date, meet_code string, race_id int, horse_id string, race_distance int, "
                                        "final_rank int, finish_time double")
    assert exchanges(history.horse_history(runners)) == 1


def test_tasks_grow_with_the_starts_and_change_no_row(spark, monkeypatch):
    days = spark.range(200).selectExpr("date_add(date'2024-01-01', int(id div 20)) race_date", "string(id % 2) meet_code", "int(id % 3) race_id",
                                       "string(id % 20) horse_id", "'1' jk_no", "1200 race_distance", "int(1 + id % 7) final_rank",
                                       "70D + id % 5 finish_time", "timestamp'2025-01-01' updated_at")
    few = history.horse_history(latest_runners(days)).collect()
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    runners = latest_runners(days)
    many = history.horse_history(runners)
    assert runners.rdd.getNumPartitions() == many.rdd.getNumPartitions() == 100
    assert sorted(many.collect()) == sorted(few)


def test_newest_runners_lie_by_race(spark):
    entries = spark.createDataFrame([], "race_date date, meet_code string, race_id int, horse_id string, final_rank int, "
                                        "jk_no string, updated_at timestamp")
    assert exchanges(latest_runners(entries).groupBy("race_date", "meet_code", "race_id").count()) == 1


def test_only_named_columns_are_carried_through_history(spark):
    key = ["date_add(date'2024-01-01', int(id)) race_date", "'1' meet_code", "1 race_id"]

    def table(given, columns):
        known = [c.split()[-1] for c in given]
        return spark.range(6).selectExpr(*given, *[f"double(id) {c}" for c in columns if c not in known])
    runners = table([*key, "string(id % 2) horse_id", "string(id % 3) jk_no", "int(id % 3 + 1) final_rank"], analysis.ENTRY_COLUMNS)
    races = table([*key, "1000 race_distance"], analysis.RACE_COLUMNS)
    horses = table(["string(id) horse_id", "'수컷' gender"], ["age", "rank", "name", *analysis.HORSE_COLUMNS[4:]])
    few = analysis.analysis_rows(runners, races, horses, columns=["prev_wins", "weather", "is_winner", "jockey_total_wins"])
    assert few.columns == [*RUNNER_KEY, "weather", "jockey_total_wins", "is_winner", "prev_wins"]
    assert "budam" not in few._jdf.queryExecution().toString()
    whole = analysis.analysis_rows(runners, races, horses)
    assert whole.columns == analysis.ANALYSIS_COLUMNS
    assert few.count() == 6 and sorted(few.collect()) == sorted(whole.select(few.columns).collect())


def test_kept_rows_take_little_room(spark):
    rows = spark.range(100_000).selectExpr("id % 7 as a", "'the same text in each row' as b", "cast(null as double) as c")
    kept = reuse(rows)
    files = [f.removeprefix("file:") for f in kept.inputFiles()]
    assert sum(map(os.path.getsize, files)) < 500_000 and kept.dtypes == rows.dtypes
    assert kept.groupBy("a", "b", "c").count().count() == 7


def test_people_counts_move_rows_once_and_change_no_value(spark, monkeypatch):
    runners = reuse(spark.range(300).selectExpr(
        "date_add(date'2024-01-01', int(id div 10)) race_date", "'1' meet_code", "int(id % 3) race_id", "string(id) horse_id",
        "if(id % 11 = 0, null, string(id % 4)) jk_no", "if(id % 13 = 0, null, string(id % 5)) trainer_id", "int(1 + id % 3) final_rank"))
    few = history.people_form(runners).collect()
    monkeypatch.setattr(history, "BROADCAST_DAYS", 10)
    many = history.people_form(runners)
    assert exchanges(many) == 1
    assert sorted(many.collect()) == sorted(few) and len(few) == 300
    assert all(r["jockey_total_races"] == 0 for r, n in ((r, int(r["horse_id"])) for r in few) if n % 11 == 0)


def test_wide_rows_stay_with_their_horse(spark, monkeypatch):
    """Rows with history are moved for neither jockeys nor trainers, and not at all for people that no column names."""
    monkeypatch.setattr(history, "BROADCAST_DAYS", 10)
    tables = [read_table(spark, data_dir("sf0.001"), name) for name in ("race_entries", "races", "horses")]
    given = latest_runners(tables[0]), race_rows(tables[1]), tables[2]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # by race day, by horse, and the table of horses
        assert exchanges(analysis.analysis_rows(*given)) == 3
        assert exchanges(analysis.analysis_rows(*given, columns=["prev_total_races"])) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_columns_behind_the_wanted_ones_decide_nothing(spark):
    rows = spark.range(40).selectExpr("date'2024-01-01' race_date", "'1' meet_code", "1 race_id", "string(id % 4) horse_id", "int(id % 3) final_rank",
                                      "double(id % 5) finish_time", "double(-id) win_odds", "timestamp'2025-01-01' updated_at")
    wanted = [*RUNNER_KEY, "final_rank", "finish_time"]
    few = latest_runners(leading_columns(rows, wanted))
    assert few.columns == [*wanted, "updated_at"]
    assert sorted(few.select(wanted).collect()) == sorted(latest_runners(rows).select(wanted).collect())
