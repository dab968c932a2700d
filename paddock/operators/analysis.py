"""The wide per-runner analysis row that training and scoring read.

``star_join`` joins runners to their race, horse and people snapshots.
``analysis_rows`` adds labels and point-in-time history, and replaces the
people snapshots (taken at collection time, so they leak the future) with
counts from earlier race days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.operators.history import HISTORY_COLUMNS, PEOPLE_COLUMNS, horse_history, with_people
from paddock.session import deal, reuse

ENTRY_COLUMNS = [
    "jk_no", "trainer_id", "entry_number", "horse_weight", "horse_weight_diff", "horse_race_days",
    "budam", "budam_weight", "horse_rating", "final_rank", "finish_time",
]
HORSE_COLUMNS = [
    "horse_age", "horse_class", "horse_name", "gender", "total_races", "total_win_rate", "total_place_rate",
    "year_races", "year_win_rate", "year_place_rate",
]
RACE_COLUMNS = [
    "race_distance", "total_horses", "planned_horses", "race_grade", "track_condition", "weather", "weight_type",
]
STAR_COLUMNS = RUNNER_KEY + ENTRY_COLUMNS + HORSE_COLUMNS + RACE_COLUMNS + PEOPLE_COLUMNS
LABEL_COLUMNS = ["is_winner", "is_top3", "is_male"]
ANALYSIS_COLUMNS = STAR_COLUMNS + LABEL_COLUMNS + HISTORY_COLUMNS
HISTORY_INPUTS = ["final_rank", "finish_time", "race_distance", "jk_no", "trainer_id"]
"""What history, labels and people counts are computed from."""

MALE = "수컷"
"""The gender text the feed uses for a male horse."""


def _horse_snapshot(horses: DataFrame) -> DataFrame:
    return horses.select(
        "horse_id",
        F.col("age").alias("horse_age"), F.col("rank").alias("horse_class"), F.col("name").alias("horse_name"),
        "gender", "total_races", "total_win_rate", "total_place_rate", "year_races", "year_win_rate",
        "year_place_rate",
    )


def _people_snapshot(jockeys: DataFrame, trainers: DataFrame) -> tuple[DataFrame, DataFrame]:
    j = jockeys.select(
        "jk_no",
        F.col("total_races").alias("jockey_total_races"), F.col("total_wins").alias("jockey_total_wins"),
        F.col("year_races").alias("jockey_year_races"), F.col("year_wins").alias("jockey_year_wins"),
    )
    t = trainers.select(
        "trainer_id",
        F.col("rc_cnt_t").alias("trainer_total_races"), F.col("ord1_cnt_t").alias("trainer_total_wins"),
        F.col("rc_cnt_y").alias("trainer_year_races"), F.col("ord1_cnt_y").alias("trainer_year_wins"),
    )
    return j, t


BROADCAST_HORSES = 200_000


def _by_horse(rows: DataFrame, horses: DataFrame, size: int) -> DataFrame:
    """``rows`` (about ``size``) as they are, or dealt out by horse if there are too many horses to send to all tasks."""
    return rows if horses.count() <= BROADCAST_HORSES else deal(rows, size, "horse_id")


def star_join(runners: DataFrame, races: DataFrame, horses: DataFrame, jockeys: DataFrame,
              trainers: DataFrame, start_date: str | None = None, end_date: str | None = None,
              size: int = 0) -> DataFrame:
    """Runners with their race, horse and people snapshots; inclusive date bounds.

    Inner joins to races (one row per race key) and horses; left joins to the
    people tables, whose missing counts become 0. Join strategies are left to
    adaptive execution, which broadcasts a side only after measuring it.
    ``size`` is about how many runners there are.
    """
    rows = runners
    if start_date:
        rows = rows.where(F.col("race_date") >= F.lit(start_date).cast("date"))
    if end_date:
        rows = rows.where(F.col("race_date") <= F.lit(end_date).cast("date"))
    j, t = _people_snapshot(jockeys, trainers)
    rows = _by_horse(rows.join(races.select(*RK, *RACE_COLUMNS), RK, "inner"), horses, size)
    out = (rows.join(_horse_snapshot(horses), "horse_id", "inner")
           .join(j, "jk_no", "left")
           .join(t, "trainer_id", "left"))
    return out.select(*RUNNER_KEY, *ENTRY_COLUMNS, *HORSE_COLUMNS, *RACE_COLUMNS,
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in PEOPLE_COLUMNS])


def label_columns(rank: str = "final_rank", gender: str = "gender") -> list:
    r = F.col(rank)
    return [
        F.when(r == 1, 1).otherwise(0).alias("is_winner"),
        F.when(r <= 3, 1).otherwise(0).alias("is_top3"),
        F.when(F.col(gender) == MALE, 1).otherwise(0).alias("is_male"),
    ]


def analysis_rows(runners: DataFrame, races: DataFrame, horses: DataFrame, wanted: Column | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """The analysis row of every runner (or of the ``wanted`` ones) that has a race row and a horse row.

    History is computed over all runners, including those whose race or horse
    row is missing, and only then restricted to star-join runners. With
    ``columns``, rows have their keys and these columns, and no others are moved.
    People counts come first, while rows are narrow: with their history they are
    several times as wide, and stay where their horse is.
    """
    columns = [c for c in ANALYSIS_COLUMNS if columns is None or c in columns or c in RUNNER_KEY]
    entry, race = ([c for c in side if c in columns or c in HISTORY_INPUTS] for side in (ENTRY_COLUMNS, RACE_COLUMNS))
    race_side = races.select(*RK, *race).withColumn("_has_race", F.lit(True))
    runners = reuse(runners.select(*RUNNER_KEY, *entry).join(race_side, RK, "left"))
    size = runners.count()
    rows = with_people(runners, runners, size, [c for c in PEOPLE_COLUMNS if c in columns])
    rows = rows.drop(*[c for c in ("jk_no", "trainer_id") if c not in columns])
    history = horse_history(rows, wanted, size).where(F.col("_has_race"))
    out = history.join(_horse_snapshot(horses), "horse_id", "inner")
    return out.select("*", *label_columns()).select(*columns)


def known_runners(entries: DataFrame, races: DataFrame, horses: DataFrame) -> DataFrame:
    """Runners whose race and horse are stored."""
    return entries.join(races.select(*RK), RK, "left_semi").join(horses.select("horse_id"), "horse_id", "left_semi")


def card_rows(star: DataFrame, card_date: str, meet_code: str | None = None,
              race_no: int | None = None) -> DataFrame:
    """One race day's star-join rows, optionally one track and one race number.

    Identical rows collapse, then one row per race key, horse and gate remains.
    """
    rows = star.where(F.col("race_date") == F.lit(card_date).cast("date"))
    if meet_code is not None:
        rows = rows.where(F.col("meet_code") == meet_code)
    if race_no is not None:
        rows = rows.where(F.col("race_id") == race_no)
    return rows.dropDuplicates().dropDuplicates(RUNNER_KEY + ["entry_number"])


NESTED = {
    # embedded column -> (table key, prefix its fields get when flattened)
    "horse": (["horse_id"], "horse_"),
    "race": (RK, "race_"),
    "jockey": (["jk_no"], "jockey_"),
    "trainer": (["trainer_id"], "trainer_"),
}


def nested_join(runners: DataFrame, tables: dict[str, DataFrame], start_date: str, end_date: str,
                size: int = 0) -> DataFrame:
    """Finished runners of a date range with their related rows embedded as struct columns.

    ``tables`` maps ``horse``, ``race``, ``jockey`` and ``trainer`` to their
    tables (each one row per key); a missing related row leaves its struct null.
    ``size`` is about how many runners there are.
    """
    d = F.col("race_date")
    out = runners.where((d >= F.lit(start_date).cast("date")) & (d <= F.lit(end_date).cast("date"))
                        & F.col("final_rank").isNotNull())
    for name in ("race", "horse", "jockey", "trainer"):  # runners lie by race already
        key, table = NESTED[name][0], tables[name]
        if name == "horse":
            out = _by_horse(out, table, size)
        embedded = table.select(*[F.col(k).alias("_k_" + k) for k in key],
                                F.struct(*[F.col(c) for c in table.columns]).alias(name))
        cond = [out[k] == embedded["_k_" + k] for k in key]
        out = out.join(embedded, cond, "left").drop(*["_k_" + k for k in key])
    return out.select(*runners.columns, *NESTED)


def flatten_nested(rows: DataFrame, prefixes: dict[str, str] | None = None) -> DataFrame:
    """Expand embedded struct columns into top-level columns named ``<prefix><field>``."""
    prefixes = prefixes or {name: prefix for name, (_, prefix) in NESTED.items()}
    cols = []
    for field in rows.schema.fields:
        if field.name in prefixes and hasattr(field.dataType, "fields"):
            cols += [F.col(f"{field.name}.{f.name}").alias(prefixes[field.name] + f.name)
                     for f in field.dataType.fields]
        else:
            cols.append(F.col(field.name))
    return rows.select(*cols)
