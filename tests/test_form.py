"""The stored form table against a new one, and against the history of the latest card."""

from conftest import data_dir
from pyspark.sql import functions as F

from paddock.operators import form
from paddock.plans import features
from paddock.plans import form as plans
from paddock.session import new_output_dir
from paddock.sources.tables import latest_day, load_runners, read_table


def rows(df):
    return sorted(map(tuple, df.select("horse_id", *form.STATE_COLUMNS).collect()), key=repr)


def test_updates_equal_a_new_state(spark):
    entries, races = (read_table(spark, data_dir("odd"), t) for t in ("race_entries", "races"))
    root = new_output_dir(spark, "state")
    early = entries.where("race_date <= '2025-06-30'")
    first = {r[0]: r for r in rows(plans.update_state(spark, early, races, root))}
    horses = sorted(first)
    corrected = entries.where(F.col("horse_id") != horses[0]).withColumn(
        "final_rank", F.when((F.col("horse_id") == horses[1]) & (F.col("final_rank") > 0), 2).otherwise(F.col("final_rank")))
    for stored in (entries, corrected):
        state = plans.update_state(spark, stored, races, root)
        assert rows(state) == rows(form.horse_form(form.ranked_starts(stored, races)))
        flags = {r.horse_id: r.changed for r in state.collect()}
        now = {r[0]: r for r in rows(state)}
        assert flags == {i: r != first.get(i) for i, r in now.items()} and len(set(flags.values())) == 2
        first = now
    assert horses[0] not in first
    assert not plans.update_state(spark, corrected, races, root).where("changed").count()


def test_a_later_card_is_scored_from_the_state(spark):
    tables, root = data_dir("sf0.01"), new_output_dir(spark, "state")
    entries = read_table(spark, tables, "race_entries")
    day = latest_day(entries)
    plans.update_state(spark, entries.where(F.col("race_date") < day), read_table(spark, tables, "races"), root)
    card = load_runners(spark, tables).where(F.col("race_date") == day)
    wanted = features.asof_history(spark, tables).join(features.asof_distance(spark, tables), features.RUNNER_KEY)
    found = plans.card_history(spark, tables, card, root).select(*wanted.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect())) and card.count()
