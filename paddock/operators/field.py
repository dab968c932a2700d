"""Features that compare a runner with the rest of its field (all runners of one race key).

Every window here is partitioned by the race key, whose size is bounded by the
number of gates, so these all run after one shuffle by race key. Fields are
always whole: callers filter rows only after these columns exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.session import deal
from paddock.sources.tables import nan_to_null



def _field() -> Window:
    """All runners of one race key."""
    return Window.partitionBy(*RK)


ZSCORE_INPUTS = [
    # (input column, output column, constant added to the deviation)
    ("prev_total_races", "relative_experience", 1.0),
    ("horse_win_rate", "relative_win_rate", 0.01),
    ("recent_form", "relative_recent_form", 0.1),
]
RANK_INPUTS = [
    ("prev_total_races", "experience_rank_in_race"),
    ("horse_win_rate", "win_rate_rank_in_race"),
    ("recent_form", "recent_form_rank_in_race"),
]
SMOOTHED_COLUMNS = ["jockey_win_rate", "trainer_win_rate", "horse_win_rate", "horse_top3_rate",
                    "experience_score", "recent_form"]


def smoothed_rates(rows: DataFrame) -> DataFrame:
    """Add win rates smoothed by one extra start, experience and recent form."""
    return rows.withColumns({
        "jockey_win_rate": F.col("jockey_total_wins") / (F.col("jockey_total_races") + 1),
        "trainer_win_rate": F.col("trainer_total_wins") / (F.col("trainer_total_races") + 1),
        "horse_win_rate": F.col("prev_wins") / (F.col("prev_total_races") + 1),
        "horse_top3_rate": F.col("prev_top3") / (F.col("prev_total_races") + 1),
        "experience_score": F.log1p(F.col("prev_total_races").cast("double")),
        "recent_form": F.coalesce(6 - F.col("prev_5_avg_rank"), F.lit(0.0)),
    })


def field_rank(value: Column, ascending: bool = False) -> Column:
    """Rank within the field, ties sharing the lowest rank; a null value gets no rank."""
    order = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    return F.when(value.isNotNull(), F.rank().over(_field().orderBy(order)))


def zscore_columns() -> list[Column]:
    out = []
    for source, name, eps in ZSCORE_INPUTS:
        x = F.col(source).cast("double")
        mean, sd, n = F.avg(x).over(_field()), F.stddev_samp(x).over(_field()), F.count(x).over(_field())
        out.append(F.when(x.isNotNull() & (n >= 2), (x - mean) / (sd + eps)).alias(name))
    return out


def field_ranks_columns() -> list[Column]:
    return [field_rank(F.col(source)).alias(name) for source, name in RANK_INPUTS]


def time_advantage_column() -> Column:
    """(n + 1 - rank) / n of the recent same-distance time, fastest first; n counts the whole field."""
    rank = field_rank(F.col("prev_3_avg_time_same_distance"), ascending=True)
    n = F.count(F.lit(1)).over(_field())
    return ((n + 1 - rank) / n).alias("time_advantage_score")


def composite_columns() -> dict[str, Column]:
    """Dominance, consistency, distance fitness, synergy, momentum and championship scores."""
    dominance = (0.4 * F.col("relative_win_rate") + 0.3 * F.col("relative_recent_form")
                 + 0.2 * F.col("relative_experience")
                 - F.try_divide(0.1 * F.col("entry_number"), F.col("total_horses")))
    consistency = F.when(F.col("prev_total_races") >= 5,
                         1 / (F.coalesce(F.col("prev_total_avg_rank"), F.lit(6.0)) + 0.1)).otherwise(0.1)
    fitness = F.when(F.col("races_at_distance") >= 2,
                     1 / (F.coalesce(F.col("avg_rank_at_distance"), F.lit(6.0)) + 0.1)).otherwise(0.5)
    synergy = F.col("jockey_win_rate")
    momentum = F.coalesce((6 - F.col("prev_5_avg_rank")) / 2, F.lit(0.0))
    return {
        "dominance_score": dominance,
        "consistency_score": consistency,
        "distance_fitness": fitness,
        "jockey_horse_synergy": synergy,
        "momentum": momentum,
    }


def championship_probability() -> Column:
    return (0.25 * F.col("dominance_score") + 0.20 * F.col("consistency_score")
            + 0.15 * F.col("distance_fitness") + 0.15 * F.col("jockey_horse_synergy")
            + 0.10 * (F.col("momentum") / 3 + 0.33) + 0.15 * F.col("horse_win_rate"))


def practical_columns() -> dict[str, Column]:
    perf = F.when(F.col("races_at_distance") >= 2,
                  (6 - F.coalesce(F.col("avg_rank_at_distance"), F.lit(6.0))) / 5
                  * F.log1p(F.col("races_at_distance").cast("double"))).otherwise(0.1)
    return {"distance_performance_score": perf}


RACING_COLUMNS = [
    "relative_experience", "relative_win_rate", "relative_recent_form",
    "experience_rank_in_race", "win_rate_rank_in_race", "recent_form_rank_in_race",
    "time_advantage_score", "dominance_score", "consistency_score", "distance_fitness",
    "jockey_horse_synergy", "momentum", "championship_probability",
    "distance_performance_score", "speed_competitiveness", "practical_racing_score",
    "championship_rank", "is_top_candidate", "is_clear_favorite",
]


def racing_features(rows: DataFrame, scaled: bool = True, size: int = 0) -> DataFrame:
    """Add every within-field and composite racing column to analysis rows with smoothed rates.

    The field windows share one partitioning by race key. The practical score
    divides by the largest speed score of the whole input: a one-row global
    aggregate over row-level columns (so it needs no field window), joined
    back as a broadcast of that single row. Without ``scaled`` that aggregate,
    which plans the input a second time, is left out; jobs that don't return the score do so.
    ``size`` is about how many rows there are; many are dealt out to more tasks.
    """
    speed = F.col("prev_3_avg_speed_mps")
    rows = rows.withColumns(practical_columns())
    rows = rows.withColumn("speed_competitiveness",
                           F.when(speed > 0, speed * (1 + F.col("distance_performance_score"))).otherwise(0.0))
    out = deal(rows, size, *RK).select("*", *zscore_columns(), *field_ranks_columns(), time_advantage_column())
    out = out.withColumns(composite_columns())
    out = out.withColumn("championship_probability", championship_probability())
    if scaled:
        out = out.crossJoin(F.broadcast(rows.agg(F.max("speed_competitiveness").alias("_best_speed"))))
    else:
        out = out.withColumn("_best_speed", F.lit(1.0))
    out = out.withColumn(
        "practical_racing_score",
        F.when(F.col("time_advantage_score").isNotNull(),
               0.4 * F.col("distance_performance_score") + 0.3 * F.col("time_advantage_score")
               + 0.3 * F.col("speed_competitiveness") / (F.col("_best_speed") + 0.1)),
    ).drop("_best_speed")
    rank = field_rank(F.col("championship_probability"))
    out = out.withColumn("championship_rank", rank)
    out = out.withColumns({
        "is_top_candidate": F.when(F.col("championship_rank") <= 3, 1).otherwise(0),
        "is_clear_favorite": F.when(F.col("championship_rank") == 1, 1).otherwise(0),
    })
    return out


def speed_figures(entries: DataFrame, races: DataFrame) -> DataFrame:
    """Finishing times made comparable: 100 is an average run for the track, the distance and the day.

    A time is first set against the median of its track and distance, then
    against how slow that whole day was at the track. Medians are exact: times
    are counted by value before they are put in order, so a group is as large
    as its distinct values. Later races shape the medians, so these figures
    describe past runs and must not train a model.
    """
    time = F.when(F.col("finish_time") > 0, -nan_to_null("finish_time"))
    newest = entries.groupBy(*RUNNER_KEY).agg(F.max(F.struct("updated_at", time.alias("behind"))).alias("_v"))
    distance = races.groupBy(*RK).agg(F.max("race_distance").alias("race_distance"))
    runs = newest.select(*RUNNER_KEY, (-F.col("_v.behind")).alias("finish_time")).where("finish_time is not null") \
        .join(distance.where("race_distance > 0"), RK)

    def median(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
        counted = rows.groupBy(*keys, value).agg(F.count("*").alias("_n"))
        return counted.groupBy(*keys).agg(F.percentile(value, F.lit(0.5), F.col("_n")).alias(name))
    track = ["meet_code", "race_distance"]
    runs = runs.join(median(runs, track, "finish_time", "standard_time"), track)
    runs = runs.withColumn("_ratio", F.col("finish_time") / F.col("standard_time"))
    runs = runs.join(median(runs, ["race_date", "meet_code"], "_ratio", "going"), ["race_date", "meet_code"])
    figure = 100 * F.col("standard_time") * F.col("going") / F.col("finish_time")
    return runs.select(*RUNNER_KEY, "race_distance", "finish_time", "standard_time", "going", figure.alias("speed_figure"))


def racing_feature_table(rows: DataFrame, size: int = 0) -> DataFrame:
    """Key columns and the racing feature columns only."""
    return racing_features(rows, size=size).select(*RUNNER_KEY, *RACING_COLUMNS)
