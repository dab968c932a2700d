"""Feature jobs: each takes a session and the folder holding the stored tables.

Parameters default to the values a daily run uses; pass others as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.operators import analysis, field, history, prepare
from paddock.plans import builds
from paddock.session import deal
from paddock.sources.tables import latest_day, latest_runners, leading_columns, load_races, load_runners, read_table


def _runners_with_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    races = load_races(spark, tables_dir).select(*RK, "race_distance")
    return load_runners(spark, tables_dir).join(races, RK, "left")


def _career(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return history.career_history(load_runners(spark, tables_dir), list(columns))


def career_counts(spark: SparkSession, tables_dir: str, min_starts: int = 3) -> DataFrame:
    """Earlier ranked starts, wins and top-three finishes of runners with enough earlier starts."""
    found = _career(spark, tables_dir, "prev_total_races", "prev_wins", "prev_top3")
    return found.where(F.col("prev_total_races") >= min_starts)


def recent_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rank over each runner's five latest earlier ranked starts."""
    return history.recent_rank(load_runners(spark, tables_dir))


def career_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rank over all of each runner's earlier ranked starts."""
    return _career(spark, tables_dir, "prev_total_avg_rank")


def speed_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent average speed over the latest three and five earlier timed starts."""
    return history.speed_form(_runners_with_race(spark, tables_dir))


def distance_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average time over the latest three earlier timed starts at the same distance."""
    return history.distance_form(_runners_with_race(spark, tables_dir))


def year_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier top-five finishes, and wins, top threes and top fives in the previous 365 days."""
    return _career(spark, tables_dir, "prev_top5", "year_wins", "year_top3", "year_top5")


def asof_history(spark: SparkSession, tables_dir: str, card_date: str | None = None) -> DataFrame:
    """History summary of one race day's runners (default: the latest stored day's) from ranked starts before that day."""
    card_date = card_date or latest_day(read_table(spark, tables_dir, "race_entries"))
    return history.asof_history(load_runners(spark, tables_dir), card_date)


def asof_distance(spark: SparkSession, tables_dir: str, card_date: str | None = None) -> DataFrame:
    """Form at the card's distance among each card horse's ten latest earlier ranked starts (default: the latest stored day)."""
    card_date = card_date or latest_day(read_table(spark, tables_dir, "race_entries"))
    return history.asof_distance(load_runners(spark, tables_dir), load_races(spark, tables_dir), card_date)


def people_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jockey and trainer starts and wins from earlier race days, career and 365 days."""
    return history.people_form(load_runners(spark, tables_dir))


def star_join(spark: SparkSession, tables_dir: str, start_date: str = "2016-01-01",
              end_date: str = "2025-12-31") -> DataFrame:
    """Runners joined to their race, horse, jockey and trainer snapshots."""
    return analysis.star_join(
        load_runners(spark, tables_dir), load_races(spark, tables_dir), read_table(spark, tables_dir, "horses"),
        read_table(spark, tables_dir, "jockeys"), read_table(spark, tables_dir, "trainers"), start_date, end_date,
        stored_starts(spark, tables_dir))


def analysis_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The analysis rows: those that ``analysis_table`` wrote, if the tables are still the same, else a lazy plan.

    A job that needs few columns names them beside the keys, so that no others are moved.
    """
    written = builds.fitting_build(spark, tables_dir)
    return written if written is not None else _computed_rows(spark, tables_dir, columns)


def _computed_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    entries = leading_columns(read_table(spark, tables_dir, "race_entries"), analysis.ENTRY_COLUMNS)
    return analysis.analysis_rows(latest_runners(entries), load_races(spark, tables_dir),
                                  read_table(spark, tables_dir, "horses"), columns=columns)


def analysis_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the analysis rows, write them by month of race date, and read them back.

    Later jobs on the same tables read these rows instead of computing them.
    """
    return builds.write_build(spark, tables_dir, _computed_rows(spark, tables_dir))


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field.smoothed_rates(analysis_rows(spark, tables_dir))


def stored_starts(spark: SparkSession, tables_dir: str) -> int:
    """Rows of the stored runners table, at least as many as there are runners."""
    return read_table(spark, tables_dir, "race_entries").count()


FIELD_INPUTS = [*history.HISTORY_COLUMNS, "jockey_total_races", "jockey_total_wins", "trainer_total_races", "trainer_total_wins",
                "entry_number", "total_horses"]
"""What the features within a field read."""


def _field_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with smoothed rates and what the features within a field read."""
    return field.smoothed_rates(analysis_rows(spark, tables_dir, FIELD_INPUTS))


def _whole_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows, the runners of a race together."""
    return deal(_field_rows(spark, tables_dir), stored_starts(spark, tables_dir), *RK)


def smoothed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed jockey, trainer and horse rates, experience and recent form per runner."""
    return _field_rows(spark, tables_dir).select(*RUNNER_KEY, *field.SMOOTHED_COLUMNS)


def racing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is strongest in each race on earlier results only: all within-field and composite features."""
    return field.racing_feature_table(_field_rows(spark, tables_dir), stored_starts(spark, tables_dir))


def field_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each runner's experience, win rate and recent form standardised within its field."""
    return _whole_fields(spark, tables_dir).select(*RUNNER_KEY, *field.zscore_columns())


def field_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-field ranks of experience, win rate and recent form, highest first."""
    return _whole_fields(spark, tables_dir).select(*RUNNER_KEY, *field.field_ranks_columns())


def time_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score from the within-field rank of the recent same-distance time."""
    return _whole_fields(spark, tables_dir).select(*RUNNER_KEY, field.time_advantage_column())


def composite_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominance, consistency, distance fitness, synergy, momentum and championship scores."""
    return field.racing_features(_field_rows(spark, tables_dir), scaled=False, size=stored_starts(spark, tables_dir)).select(
        *RUNNER_KEY, "dominance_score", "consistency_score", "distance_fitness", "jockey_horse_synergy",
        "momentum", "championship_probability")


def practical_racing_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance performance, speed competitiveness and the practical score."""
    return field.racing_features(_field_rows(spark, tables_dir), size=stored_starts(spark, tables_dir)).select(
        *RUNNER_KEY, "distance_performance_score", "speed_competitiveness", "practical_racing_score")


def championship_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-field rank of the championship score, with top-three and favourite flags."""
    return field.racing_features(_field_rows(spark, tables_dir), scaled=False, size=stored_starts(spark, tables_dir)).select(
        *RUNNER_KEY, "championship_rank", "is_top_candidate", "is_clear_favorite")


def speed_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past finishing times made comparable across tracks, distances and fast or slow days."""
    return field.speed_figures(read_table(spark, tables_dir, "race_entries"), read_table(spark, tables_dir, "races"))


def latest_card(spark: SparkSession, tables_dir: str) -> str | None:
    """The latest day with a runner whose race and horse are stored."""
    return latest_day(analysis.known_runners(*(read_table(spark, tables_dir, name) for name in ("race_entries", "races", "horses"))))


def card_scan(spark: SparkSession, tables_dir: str, card_date: str | None = None, meet_code: str | None = None,
              race_no: int | None = None) -> DataFrame:
    """One race day's runners (default: the latest day's) with snapshots; people counts default to zero."""
    card_date = card_date or latest_card(spark, tables_dir)
    if card_date is None:
        return star_join(spark, tables_dir).limit(0)
    star = star_join(spark, tables_dir, card_date, card_date)
    return analysis.card_rows(star, card_date, meet_code, race_no)


def training_scan(spark: SparkSession, tables_dir: str, start_date: str = "2024-01-01",
                  end_date: str = "2024-12-31", min_starts: int = 3, columns: list[str] | None = None) -> DataFrame:
    """Analysis rows of a date range with a result and enough earlier starts.

    The date bound applies after history is computed, so earlier starts count.
    """
    return prepare.training_rows(analysis_rows(spark, tables_dir, columns), start_date, end_date, min_starts)


def nested_join(spark: SparkSession, tables_dir: str, start_date: str = "2016-01-01",
                end_date: str = "2025-12-31") -> DataFrame:
    """Finished runners with their race, horse, jockey and trainer rows embedded as structs."""
    tables = {"horse": read_table(spark, tables_dir, "horses"), "race": load_races(spark, tables_dir),
              "jockey": read_table(spark, tables_dir, "jockeys"), "trainer": read_table(spark, tables_dir, "trainers")}
    return analysis.nested_join(load_runners(spark, tables_dir), tables, start_date, end_date, stored_starts(spark, tables_dir))


def flatten_nested(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The nested runner rows with every embedded field as a prefixed top-level column."""
    return analysis.flatten_nested(nested_join(spark, tables_dir, **kw))
