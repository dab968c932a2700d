"""The form of every horse after its latest start, as a table that a card is scored from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.operators.history import NO_RANK_MEAN
from paddock.sources.versions import month_of

LATEST = 10
STATE_COLUMNS = ["last_race_date", "total_races", "wins", "top3", "avg_rank", "avg_rank_5", "recent_starts"]


def ranked_starts(entries: DataFrame, races: DataFrame) -> DataFrame:
    """Every runner's newest stored result with a rank, and the distance of its race (null without a stored race).

    Of several rows with the greatest ``updated_at`` the best rank counts.
    """
    rank = F.when(F.col("final_rank") >= 1, -F.col("final_rank"))
    newest = entries.groupBy(*RUNNER_KEY).agg(F.max(F.struct("updated_at", rank.alias("behind"))).alias("_v"))
    starts = newest.where(F.col("_v.behind").isNotNull()).select(*RUNNER_KEY, (-F.col("_v.behind")).alias("final_rank"))
    distance = races.groupBy(*RK).agg(F.max("race_distance").alias("race_distance"))  # rows of one race are copies
    return starts.join(distance, RK, "left").select(*RUNNER_KEY, "final_rank", "race_distance")


def horse_form(starts: DataFrame) -> DataFrame:
    """One row per horse: totals, mean ranks and its latest starts, newest first.

    Starts are put together by month first and cut to the latest ten, so a long
    career is a few short lists.
    """
    rank = F.col("final_rank")

    def latest(lists):
        return F.slice(F.sort_array(lists, asc=False), 1, LATEST)
    months = starts.groupBy("horse_id", month_of().alias("_month")).agg(
        F.max("race_date").alias("last"), F.count("*").alias("n"), F.count_if(rank == 1).alias("w"), F.count_if(rank <= 3).alias("t"),
        F.sum(rank).alias("s"), latest(F.collect_list(F.struct("race_date", "meet_code", "race_id", "final_rank", "race_distance"))).alias("list"))
    horses = months.groupBy("horse_id").agg(
        F.max("last").alias("last_race_date"), F.sum("n").alias("total_races"), F.sum("w").alias("wins"), F.sum("t").alias("top3"),
        (F.sum("s") / F.sum("n")).alias("avg_rank"), latest(F.flatten(F.collect_list("list"))).alias("list"))
    five = F.slice("list", 1, 5)["final_rank"]
    mean = F.aggregate(five, F.lit(0.0), lambda total, x: total + x) / F.size(five)
    recent = F.transform("list", lambda s: F.struct(s["final_rank"].alias("final_rank"), s["race_distance"].alias("race_distance")))
    return horses.withColumns({"avg_rank_5": mean, "recent_starts": recent}).select("horse_id", *STATE_COLUMNS)


def card_form(card: DataFrame, state: DataFrame) -> DataFrame:
    """History of a card's runners (with ``race_distance``) from the state alone; the card must be later than all its starts."""
    rows = card.select(*RUNNER_KEY, F.col("race_distance").alias("_distance")).join(state, "horse_id", "left")
    same = F.filter("recent_starts", lambda s: s["race_distance"] == F.col("_distance"))["final_rank"]
    n_same = F.greatest(F.coalesce(F.size(same), F.lit(0)), F.lit(0))
    mean = F.when(n_same > 0, F.aggregate(same, F.lit(0.0), lambda total, x: total + x) / n_same)
    counts = {"prev_total_races": "total_races", "prev_wins": "wins", "prev_top3": "top3"}
    means = {"prev_total_avg_rank": F.col("avg_rank"), "prev_5_avg_rank": F.col("avg_rank_5"), "avg_rank_at_distance": mean}
    return rows.select(*RUNNER_KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()],
                       n_same.cast("bigint").alias("races_at_distance"),
                       *[F.coalesce(c, F.lit(NO_RANK_MEAN)).alias(name) for name, c in means.items()])
