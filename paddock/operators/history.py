"""Point-in-time form of horses, jockeys and trainers.

Every value for a runner dated D uses only starts dated strictly before D, so
two starts of one horse on the same day never see each other, and a result
entered later can never leak into an earlier race.

Starts are first reduced to one row per horse (or person) and day. Counts and
means over "all earlier days" or "the previous 365 days" are range frames over
the day number. "The latest k qualifying starts" are a bounded rolling list
taken from strictly earlier days. Windows therefore run over race days, not
over the starts that one horse, jockey or trainer holds, and nothing is
quadratic in a career.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import RK, RUNNER_KEY
from paddock.session import deal, reuse

NO_RANK_MEAN = 6.0
"""Mean rank assumed for a horse with no earlier ranked start."""

HISTORY_COLUMNS = [
    "prev_total_races", "prev_wins", "prev_top3", "prev_top5",
    "year_wins", "year_top3", "year_top5",
    "prev_5_avg_rank", "prev_total_avg_rank",
    "races_at_distance", "avg_rank_at_distance",
    "prev_3_avg_speed_mps", "prev_5_avg_speed_mps", "speed_improvement_trend",
    "prev_3_avg_time_same_distance",
]

_DAY = "_day"


def _last(items, k: int):
    """The last ``k`` elements of an array (all of them when it is shorter)."""
    return F.slice(items, F.greatest(F.size(items) - k + 1, F.lit(1)), k)


def _mean(items, field: str | None = None):
    """Mean of an array (or of one field of an array of structs); null when empty."""
    values = F.transform(items, lambda x: x[field]) if field else items
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def _rolling_days(days: DataFrame, partition: list[str], list_col: str, k: int, out: str) -> DataFrame:
    """Per partition and qualifying day, the last ``k`` list elements up to the end of that day.

    Every qualifying day adds at least one element, so the last ``k`` elements
    lie within the last ``k`` qualifying days: a bounded row frame.
    """
    qualifying = days.where(F.size(list_col) > 0)
    w = Window.partitionBy(*partition).orderBy(_DAY).rowsBetween(-(k - 1), 0)
    return qualifying.select(*partition, _DAY, _last(F.flatten(F.collect_list(list_col).over(w)), k).alias(out))


def _with_carried(days: DataFrame, states: dict[str, DataFrame], partition: list[str], aggregates: list) -> DataFrame:
    """Day rows with each state as of the latest strictly earlier qualifying day, in one window pass.

    ``states`` maps a column name to a table of (partition, day, state struct).
    The state rows are unioned with the day rows, so one shuffle and one sort
    serve both the carried states and the ``aggregates`` (expressions over the
    same strictly-earlier frame whose inputs are null on the state rows).
    """
    u = days.withColumn("_is_day", F.lit(True))
    for name, st in states.items():
        u = u.unionByName(st.withColumnRenamed("_state", name).withColumn("_is_day", F.lit(False)),
                          allowMissingColumns=True)
    before = Window.partitionBy(*partition).orderBy(_DAY).rangeBetween(Window.unboundedPreceding, -1)
    keep = [c for c in u.columns if c not in states]
    carried = [F.last(name, ignorenulls=True).over(before).alias(name) for name in states]
    extra = [expr.alias(alias) for alias, expr in aggregates]
    return u.select(*keep, *carried, *extra).where("_is_day").drop("_is_day")


def _state_rows(rolled: DataFrame, partition: list[str], cols: list[str]) -> DataFrame:
    return rolled.select(*partition, _DAY, F.struct(*cols).alias("_state"))


def _day_counts() -> list:
    """One day's ranked starts, wins, top-three and top-five finishes, and sum of ranks."""
    rank = F.col("final_rank")
    return [F.count(rank).alias("_n"), F.count_if(rank == 1).alias("_w"), F.count_if(rank <= 3).alias("_t3"),
            F.count_if(rank <= 5).alias("_t5"), F.sum(rank).alias("_sr")]


def _earlier(items: str, partition: list[str], k: int) -> Column:
    """The last ``k`` elements of a day list on strictly earlier days of the partition (one row per day).

    ``<items>_before`` counts the earlier days with elements, so the last ``k``
    of these days are a bounded range of it, however many empty days lie between.
    """
    latest = Window.partitionBy(*partition).orderBy(f"{items}_before").rangeBetween(-k, -1)
    return _last(F.flatten(F.collect_list(F.when(F.size(items) > 0, F.col(items))).over(latest)), k)


def _days_before(items: str, partition: list[str]) -> Column:
    """How many earlier days of the partition have elements in a day list."""
    earlier = Window.partitionBy(*partition).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    return F.count_if(F.size(items) > 0).over(earlier).alias(f"{items}_before")


def _running_counts() -> dict:
    """Totals of the day counts over all earlier days and over the previous 365."""
    by_day = Window.partitionBy("horse_id").orderBy(_DAY)
    past = by_day.rangeBetween(Window.unboundedPreceding, -1)
    year = by_day.rangeBetween(-365, -1)

    def total(c, w):
        return F.coalesce(F.sum(c).over(w), F.lit(0)).cast("bigint")
    return {
        "prev_total_races": total("_n", past), "prev_wins": total("_w", past),
        "prev_top3": total("_t3", past), "prev_top5": total("_t5", past),
        "year_wins": total("_w", year), "year_top3": total("_t3", year), "year_top5": total("_t5", year),
        "prev_total_avg_rank": F.coalesce(F.sum("_sr").over(past) / F.sum("_n").over(past), F.lit(NO_RANK_MEAN)),
    }


def _in_order(cond, *fields):
    """The qualifying starts of a group sorted by track and race number."""
    return F.sort_array(F.collect_list(F.when(cond, F.struct("meet_code", "race_id", *fields))))


def _latest_before(rows: DataFrame, partition: list[str], cond, k: int, *fields) -> DataFrame:
    """Per partition and day, ``_latest``: the last ``k`` qualifying starts of earlier days."""
    days = rows.groupBy(*partition, _DAY).agg(_in_order(cond, *fields).alias("_list"))
    state = _state_rows(_rolling_days(days, partition, "_list", k, "latest"), partition, ["latest"])
    carried = _with_carried(days.drop("_list"), {"_held": state}, partition, [])
    return carried.select(*partition, _DAY, F.col("_held.latest").alias("_latest"))


def _timed():
    """A start with a time and a known distance."""
    return (F.col("finish_time") > 0) & F.col("race_distance").isNotNull()


def _speed_columns(speeds) -> list:
    p3, p5 = _mean(_last(speeds, 3)), _mean(speeds)
    return [p3.alias("prev_3_avg_speed_mps"), p5.alias("prev_5_avg_speed_mps"), (p3 - p5).alias("speed_improvement_trend")]


def recent_rank(runners: DataFrame) -> DataFrame:
    """Mean rank over each runner's five latest ranked starts of earlier days; reads no races."""
    rows = runners.select(*RUNNER_KEY, "final_rank", F.unix_date("race_date").alias(_DAY))
    latest = _latest_before(rows, ["horse_id"], F.col("final_rank").isNotNull(), 5, "final_rank")
    mean = F.coalesce(_mean("_latest", "final_rank"), F.lit(NO_RANK_MEAN))
    return rows.join(latest, ["horse_id", _DAY], "left").select(*RUNNER_KEY, mean.alias("prev_5_avg_rank"))


def speed_form(runners: DataFrame) -> DataFrame:
    """Mean speed over each runner's latest three and five timed starts of earlier days, and their difference."""
    rows = runners.select(*RUNNER_KEY, "race_distance", "finish_time", F.unix_date("race_date").alias(_DAY))
    speed = (F.col("race_distance") / F.col("finish_time")).alias("speed")
    latest = _latest_before(rows, ["horse_id"], _timed(), 5, speed)
    return rows.join(latest, ["horse_id", _DAY], "left").select(*RUNNER_KEY, *_speed_columns(F.col("_latest")["speed"]))


def distance_form(runners: DataFrame) -> DataFrame:
    """Mean time of each runner's latest three timed starts of earlier days at its race's distance."""
    rows = runners.select(*RUNNER_KEY, "race_distance", "finish_time", F.unix_date("race_date").alias(_DAY))
    partition = ["horse_id", "race_distance"]
    latest = _latest_before(rows.where(F.col("race_distance").isNotNull()), partition, _timed(), 3, "finish_time")
    return rows.join(latest, [*partition, _DAY], "left").select(
        *RUNNER_KEY, _mean("_latest", "finish_time").alias("prev_3_avg_time_same_distance"))


def career_history(runners: DataFrame, columns: list[str]) -> DataFrame:
    """Runner keys with the wanted counts and mean rank of earlier days; needs no races and no lists of starts."""
    days = runners.groupBy("horse_id", F.unix_date("race_date").alias(_DAY)).agg(*_day_counts())
    running = _running_counts()
    days = days.select("horse_id", _DAY, *[running[c].alias(c) for c in columns])
    rows = runners.select(*RUNNER_KEY, F.unix_date("race_date").alias(_DAY))
    return rows.join(days, ["horse_id", _DAY], "left").select(*RUNNER_KEY, *columns)


def horse_history(runners: DataFrame, wanted: Column | None = None, size: int | None = None) -> DataFrame:
    """Add every horse history column of the analysis row to each runner, or only to the ``wanted`` ones.

    ``runners`` holds one row per runner key with ``final_rank`` (null when
    there is no result), ``finish_time`` and ``race_distance`` (null when the
    race has no stored row). Counts default to 0, mean ranks to 6.0, speeds and
    times to null. ``size`` is how many runners there are; without it they are counted.

    All starts of a horse are brought together once. They are grouped by
    distance and day, then by day, and every window runs over these groups;
    each group carries its own starts along, so that nothing is joined back.
    """
    rows = deal(runners, runners.count() if size is None else size, "horse_id")
    if wanted is not None:
        rows = rows.join(runners.where(wanted).select("horse_id").distinct(), "horse_id", "left_semi")
    rows = rows.withColumn(_DAY, F.unix_date("race_date"))

    at_distance = ["horse_id", "race_distance"]
    days = rows.groupBy(*at_distance, _DAY).agg(_in_order(_timed(), "finish_time").alias("_times"), _carried(rows, *at_distance, _DAY))
    days = days.select("*", _days_before("_times", at_distance)).withColumn("_times", _earlier("_times", at_distance, 3))
    rows = days.select(*at_distance, _DAY, _mean("_times", "finish_time").alias("prev_3_avg_time_same_distance"), F.inline("_starts"))

    days = rows.groupBy("horse_id", _DAY).agg(
        *_day_counts(),
        _in_order(F.col("final_rank").isNotNull(), "race_distance", "final_rank").alias("_ranked"),
        _in_order(_timed(), (F.col("race_distance") / F.col("finish_time")).alias("speed")).alias("_speeds"),
        _carried(rows, "horse_id", _DAY),
    )
    running = _running_counts()
    days = days.select("horse_id", _DAY, "_ranked", "_speeds", "_starts", *[c.alias(name) for name, c in running.items()],
                       *[_days_before(items, ["horse_id"]) for items in ("_ranked", "_speeds")])
    days = days.withColumn("_ranked", _earlier("_ranked", ["horse_id"], 10)).withColumn("_speeds", _earlier("_speeds", ["horse_id"], 5))
    out = days.select(
        "horse_id", *running,
        F.coalesce(_mean(_last(F.col("_ranked"), 5), "final_rank"), F.lit(NO_RANK_MEAN)).alias("prev_5_avg_rank"),
        F.col("_ranked").alias("_last10"),
        *_speed_columns(F.col("_speeds.speed")),
        F.inline("_starts"),
    )
    if wanted is not None:
        out = out.where(wanted)
    same_distance = F.filter("_last10", lambda s: s["race_distance"] == F.col("race_distance"))
    return out.withColumns({
        "races_at_distance": F.coalesce(F.size(same_distance), F.lit(0)).cast("bigint"),
        "avg_rank_at_distance": F.coalesce(_mean(same_distance, "final_rank"), F.lit(NO_RANK_MEAN)),
    }).select(*runners.columns, *HISTORY_COLUMNS)


def _carried(rows: DataFrame, *keys: str) -> Column:
    """The starts of a group themselves, without its keys."""
    return F.collect_list(F.struct(*[c for c in rows.columns if c not in keys])).alias("_starts")


def _ranked_before(runners: DataFrame, card_date: str, horses: DataFrame) -> DataFrame:
    """Ranked starts of the given horses dated before ``card_date``, newest first per horse."""
    past = runners.where((F.col("race_date") < F.lit(card_date).cast("date")) & F.col("final_rank").isNotNull())
    past = past.join(horses, "horse_id", "left_semi")
    newest = Window.partitionBy("horse_id").orderBy(*[F.col(c).desc() for c in RK])
    return past.withColumn("_recency", F.row_number().over(newest))


def asof_history(runners: DataFrame, card_date: str) -> DataFrame:
    """Career summary of each card runner's horse from ranked starts before ``card_date``.

    The card is one day, so the history is an aggregate of earlier starts per
    horse joined to the card: no window over the whole history is needed.
    """
    card = runners.where(F.col("race_date") == F.lit(card_date).cast("date")).select(*RUNNER_KEY)
    past = _ranked_before(runners, card_date, card.select("horse_id").distinct())
    r = F.col("final_rank")
    summary = past.groupBy("horse_id").agg(
        F.count(r).alias("prev_total_races"),
        F.count_if(r == 1).alias("prev_wins"),
        F.count_if(r <= 3).alias("prev_top3"),
        F.avg(r).alias("prev_total_avg_rank"),
        F.avg(F.when(F.col("_recency") <= 5, r)).alias("prev_5_avg_rank"),
    )
    out = card.join(summary, "horse_id", "left")
    return out.select(
        *RUNNER_KEY,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["prev_total_races", "prev_wins", "prev_top3"]],
        *[F.coalesce(c, F.lit(NO_RANK_MEAN)).alias(c) for c in ["prev_total_avg_rank", "prev_5_avg_rank"]],
    )


def asof_distance(runners: DataFrame, races: DataFrame, card_date: str, latest: int = 10) -> DataFrame:
    """Form at today's distance among each card horse's ``latest`` ranked starts before ``card_date``.

    The cap on starts applies before the distance match.
    """
    distance = races.select(*RK, "race_distance")
    card = (runners.where(F.col("race_date") == F.lit(card_date).cast("date"))
            .select(*RUNNER_KEY).join(distance, RK, "left"))
    past = _ranked_before(runners, card_date, card.select("horse_id").distinct())
    past = past.where(F.col("_recency") <= latest).join(distance, RK, "left")
    past = past.select(F.col("horse_id").alias("_past_horse"), F.col("race_distance").alias("_past_distance"),
                       "final_rank")
    matched = card.join(past, (F.col("horse_id") == F.col("_past_horse"))
                        & (F.col("race_distance") == F.col("_past_distance")), "left")
    out = matched.groupBy(*RUNNER_KEY).agg(
        F.count("final_rank").alias("races_at_distance"),
        F.avg("final_rank").alias("_mean"),
    )
    return out.select(*RUNNER_KEY, F.col("races_at_distance").cast("bigint"),
                      F.coalesce("_mean", F.lit(NO_RANK_MEAN)).alias("avg_rank_at_distance"))


PEOPLE_COLUMNS = [
    "jockey_total_races", "jockey_total_wins", "jockey_year_races", "jockey_year_wins",
    "trainer_total_races", "trainer_total_wins", "trainer_year_races", "trainer_year_wins",
]


def person_days(runners: DataFrame, key: str, role: str) -> DataFrame:
    """Career and 365-day ranked starts and wins of one kind of person, per person and race day.

    Starts are first reduced to one row per person and day (map-side combined),
    so a person holding a large share of all starts costs one row per day it
    rode, not one per start.
    """
    r = F.col("final_rank")
    daily = runners.groupBy(key, "race_date").agg(F.count(r).alias("_n"), F.count_if(r == 1).alias("_w"))
    by_day = Window.partitionBy(key).orderBy(F.unix_date("race_date"))
    past = by_day.rangeBetween(Window.unboundedPreceding, -1)
    year = by_day.rangeBetween(-365, -1)
    return daily.select(
        key, "race_date",
        F.coalesce(F.sum("_n").over(past), F.lit(0)).alias(f"{role}_total_races"),
        F.coalesce(F.sum("_w").over(past), F.lit(0)).alias(f"{role}_total_wins"),
        F.coalesce(F.sum("_n").over(year), F.lit(0)).alias(f"{role}_year_races"),
        F.coalesce(F.sum("_w").over(year), F.lit(0)).alias(f"{role}_year_wins"),
    )


BROADCAST_DAYS = 1_000_000


def with_people(rows: DataFrame, runners: DataFrame, size: int, columns: list[str] = PEOPLE_COLUMNS) -> DataFrame:
    """Add the starts and wins of each row's jockey and trainer on strictly earlier race days, or only ``columns`` of them.

    Counts come from all ``runners``. Up to ``BROADCAST_DAYS`` rows, the tables
    of persons and days are sent to the rows. There are nearly as many of these
    days as starts, so larger tables are laid among the rows instead and dealt
    out with them by race day: rows then move once for jockey and trainer.
    ``size`` is about how many rows there are.
    """
    tables = {}
    for key, role in (("jk_no", "jockey"), ("trainer_id", "trainer")):
        counts = [c for c in columns if c.startswith(role)]
        if counts:
            days = person_days(runners, key, role).where(F.col(key).isNotNull() & F.col("race_date").isNotNull())
            tables[key] = reuse(days.select(key, "race_date", F.struct(*counts).alias("_" + role)))
    if all(days.count() <= BROADCAST_DAYS for days in tables.values()):
        for key, days in tables.items():
            rows = rows.join(F.broadcast(days), [key, "race_date"], "left")
    else:
        rows = rows.withColumn("_of", F.lit("row"))
        for key, days in tables.items():
            rows = rows.unionByName(days.withColumn("_of", F.lit(key)), allowMissingColumns=True)
        rows = deal(rows, size, "race_date")
        for key, days in tables.items():
            held, same = days.columns[-1], Window.partitionBy("race_date", key)
            rows = rows.withColumn(held, F.max(held).over(same)).where(F.col("_of") != key)
        rows = rows.drop("_of")
    counted = {c: F.coalesce(F.col(f"_{c.split('_')[0]}.{c}"), F.lit(0)).cast("bigint") for c in columns}
    return rows.withColumns(counted).drop("_jockey", "_trainer")


def people_form(runners: DataFrame) -> DataFrame:
    """Each runner's jockey and trainer starts and wins from strictly earlier race days."""
    runners = reuse(runners.select(*RUNNER_KEY, "jk_no", "trainer_id", "final_rank"))
    return with_people(runners, runners, runners.count()).select(*RUNNER_KEY, *PEOPLE_COLUMNS)


def prior_ranked_starts(runners: DataFrame, days_back: int | None = None,
                        name: str = "prev_total_races") -> DataFrame:
    """``name`` alone: ranked starts of the horse on strictly earlier days, or on the last ``days_back`` of them.

    Counted per horse and day first, so the window runs over days, not starts.
    """
    days = runners.groupBy("horse_id", "race_date").agg(F.count("final_rank").alias("_n"))
    before = (Window.partitionBy("horse_id").orderBy(F.unix_date("race_date"))
              .rangeBetween(-days_back if days_back else Window.unboundedPreceding, -1))
    days = days.select("horse_id", "race_date",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias(name))
    return runners.select(*RUNNER_KEY).join(days, ["horse_id", "race_date"], "left").select(*RUNNER_KEY, name)
