"""The stored form table of all horses, extended by each new race day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.operators import changes, form
from paddock.session import new_output_dir, reuse
from paddock.sources.tables import load_races, read_table
from paddock.sources.versions import MONTH, add_version, month_of, read_version

FIRST_STATE = "2025-06-30"


def update_state(spark: SparkSession, entries: DataFrame, races: DataFrame, root: str) -> DataFrame:
    """Bring the form table under ``root`` up to date with the stored results; returns it with ``changed`` per horse.

    Only months whose digests changed are compared start by start, and only
    horses with a start that is new, gone or corrected are summed up again.
    """
    digests = reuse(changes.month_digests({"race_entries": entries, "races": races}))
    now = {(r["table"], r["month"]): tuple(r) for r in digests.collect()}
    stored, held = read_version(spark, root, "digests"), read_version(spark, root, "state")
    before = {(r["table"], r["month"]): tuple(r) for r in stored.collect()} if stored is not None else {}
    months = sorted({month for table, month in now.keys() | before.keys() if now.get((table, month)) != before.get((table, month))})
    if held is not None and not months:
        return held.withColumn("changed", F.lit(False))
    touched = month_of().isin(months)
    starts = reuse(form.ranked_starts(entries.where(touched), races.where(touched)))
    if held is None:
        state = form.horse_form(starts).withColumn("changed", F.lit(True))
    else:
        horses = reuse(changes.changed_rows(read_version(spark, root, "starts", months=months), starts, RUNNER_KEY).select("horse_id").distinct())
        careers = read_version(spark, root, "starts", without=months).unionByName(starts).join(horses, "horse_id", "left_semi")
        old = held.select("horse_id", F.struct(*form.STATE_COLUMNS).alias("_old"))
        again = form.horse_form(careers).join(old, "horse_id", "left")
        again = again.withColumn("changed", ~F.struct(*form.STATE_COLUMNS).eqNullSafe(F.col("_old"))).drop("_old")
        state = again.unionByName(held.join(horses, "horse_id", "left_anti").withColumn("changed", F.lit(False)))
    state = reuse(state)
    add_version(spark, root, {"starts": starts.withColumn(MONTH, month_of()), "state": state.drop("changed").withColumn(MONTH, F.lit("all")),
                              "digests": digests.withColumn(MONTH, F.lit("all"))}, {"starts": months})
    return state


def horse_state(spark: SparkSession, tables_dir: str, previous: str | None = None) -> DataFrame:
    """Every horse's form after the stored results, and whether it changed since the state before.

    ``previous`` is the folder of an earlier state. By default one is made
    first from the starts up to the end of June 2025. ``card_history`` reads the written table.
    """
    entries, races = read_table(spark, tables_dir, "race_entries"), read_table(spark, tables_dir, "races")
    root = previous or new_output_dir(spark, "horse_state")
    if previous is None:
        update_state(spark, entries.where(F.col("race_date") <= F.lit(FIRST_STATE).cast("date")), races, root)
    return update_state(spark, entries, races, root)


def card_history(spark: SparkSession, tables_dir: str, card: DataFrame, state_dir: str) -> DataFrame:
    """History of the runners of a later card, from the written form table instead of all earlier starts."""
    distance = load_races(spark, tables_dir).select(*RK, "race_distance")
    return form.card_form(card.select(*RUNNER_KEY).join(distance, RK, "left"), read_version(spark, state_dir, "state"))
