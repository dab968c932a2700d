"""Training and scoring jobs on the small tables, with models small enough for a test."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from paddock.plans import training
from paddock.session import reuse


pytestmark = pytest.mark.usefixtures("small_models")


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def card_day(spark, tables):
    """The 2025 race day with the most runners."""
    runners = training.load_runners(spark, tables).where(F.year("race_date") == 2025)
    return runners.groupBy("race_date").count().orderBy(F.desc("count"), "race_date").first()[0].isoformat()


def test_ranking_scores_sum_to_one_and_ignore_filters(spark, tables, card_day):
    card = training.score_ranking(spark, tables, card_day).toPandas()
    assert len(card) and set(card["race_date"]) == {dt.date.fromisoformat(card_day)}
    races = card.groupby(["meet_code", "race_id"])
    assert races["win_score"].sum().to_numpy() == pytest.approx(1.0)
    assert (races["score_rank"].min() == 1).all()
    meet, race = card["meet_code"][0], int(card["race_id"][0])
    one = training.score_ranking(spark, tables, card_day, meet, race).toPandas().set_index("horse_id")
    same = card[(card["meet_code"] == meet) & (card["race_id"] == race)].set_index("horse_id")
    assert one["win_score"].sort_index().to_numpy() == pytest.approx(same["win_score"].sort_index().to_numpy())


@pytest.mark.parametrize("score, bundle", [(training.score_card, "basic"), (training.score_precision, training._ranged("precision", *training.TRAIN_RANGE))])
def test_cards_use_the_saved_weights_and_threshold(spark, tables, card_day, score, bundle):
    card = score(spark, tables, card_day).toPandas()
    meta = training.current_meta(spark, tables, bundle)
    assert len(card) and card["win_probability"].between(0, 1).all()
    assert ((card["win_probability"] > meta["threshold"]) == (card["high_confidence"] == 1)).all()
    assert {m["model_name"] for m in meta["metrics"]} > {"forest", "boost", "logistic"}
    if score is training.score_precision:
        assert sum(meta["weights"].values()) == pytest.approx(1.0)


def test_retraining_waits_until_the_bundle_is_old(spark, tables):
    training.train_basic(spark, tables)
    assert not training.rolling_retrain(spark, tables, as_of="2025-01-15").first()["retrained"]
    later = training.rolling_retrain(spark, tables, as_of="2025-03-15", min_auc=1.1).first()
    assert later["retrained"] and not later["saved"]
    assert later["window_end"] == dt.date(2025, 3, 14)


def test_importances_sum_to_one(spark, tables):
    found = training.feature_importance(spark, tables).toPandas()
    assert found["importance"].sum() == pytest.approx(1.0) and found["importance"].is_monotonic_decreasing


def test_methods_are_compared_by_their_best_auc(spark, tables):
    precision, ranking = training.compare_methods(spark, tables).orderBy("method").collect()
    gain = 100 * (ranking["best_auc"] - precision["best_auc"]) / precision["best_auc"]
    assert ranking["auc_improvement_pct"] == pytest.approx(gain)


def test_a_card_within_the_training_dates_gets_a_model_of_earlier_days(spark, tables):
    day = training.load_runners(spark, tables).where(F.year("race_date") == 2024).agg(F.max("race_date")).first()[0]
    card = training.score_precision(spark, tables, day.isoformat())
    assert card.count()
    learned = training.read_meta(spark, training.model_dir(spark, tables, training._ranged(
        "precision", (day - dt.timedelta(days=365)).isoformat(), (day - dt.timedelta(days=1)).isoformat())))
    assert learned["saved_for"] < day.isoformat()


def test_later_results_leave_a_fold_s_training_rows_alone(spark, tables, tmp_path, monkeypatch):
    seen, fit = {}, training._fit_basic

    def noted(train, width):
        last = train.agg(F.max("race_date")).first()[0]
        seen[last] = train.agg(F.count("*"), F.bit_xor(F.xxhash64(*training.RUNNER_KEY, "features", "is_winner"))).first()
        return fit(train, width)
    monkeypatch.setattr(training, "_fit_basic", noted)
    folds = training.walk_forward(spark, tables).orderBy("fold").collect()
    assert [f.fold for f in folds] == [1, 2, 3, 4, 5]
    assert all(f.train_end < f.test_start <= f.test_end for f in folds)
    assert all(a.test_end < b.test_start and b.train_rows == a.train_rows + a.test_rows for a, b in zip(folds, folds[1:]))
    assert all(f.auc is None or 0 <= f.auc <= 1 and 0 <= f.top_pick_win_rate <= 1 for f in folds)

    before, change = dict(seen), folds[2].test_start
    seen.clear()
    for name in ("races", "horses", "jockeys", "trainers"):
        training.read_table(spark, tables, name).write.parquet(f"{tmp_path}/{name}.parquet")
    turned = F.when((F.col("race_date") >= change) & F.col("final_rank").isin(1, 2), 3 - F.col("final_rank")).otherwise(F.col("final_rank"))
    training.read_table(spark, tables, "race_entries").withColumn("final_rank", turned).write.parquet(f"{tmp_path}/race_entries.parquet")
    training.walk_forward(spark, str(tmp_path)).collect()
    assert seen.keys() == before.keys()
    same = {last for last in before if seen[last] == before[last]}
    assert same == {last for last in before if last < change} != set(before)


def test_only_rows_of_the_training_dates_are_written(spark, monkeypatch):
    written = []
    monkeypatch.setattr(training, "reuse", lambda rows: written.append(reuse(rows)) or written[-1])
    start, end = training.TRAIN_RANGE
    data, _ = training.training_split(spark, data_dir("sf0.001"), start, end)
    assert data.count() > 0
    for rows in written:
        assert rows.where(f"race_date < '{start}' or race_date > '{end}'").isEmpty()
