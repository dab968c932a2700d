"""Cleaning, labels, encodings and model inputs.

Statistics that a model learns from (medians, category codes, scaling) are
fitted on training rows and returned as small tables so that scoring applies
exactly the same values later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import reuse

CATEGORY_COLUMNS = ["horse_class", "race_grade", "track_condition", "weather"]

BUDAM_CODES = {
    # weight-allowance scheme text -> code; anything else is 0
    "핸디캡": 0,
    "마령": 1,
    "별정a": 2,
    "별정b": 3,
    "별정c": 4,
    "별정d": 5,
}

BASIC_FEATURES = [
    "horse_age", "is_male", "horse_class_code", "race_distance", "total_horses", "horse_weight",
    "race_grade_code", "track_condition_code", "weather_code", "prev_total_races", "prev_5_avg_rank",
    "prev_total_avg_rank", "jockey_win_rate", "trainer_win_rate", "horse_win_rate", "horse_top3_rate",
    "experience_score", "recent_form", "popularity_score",
]
BASIC_FEATURE_NAMES = [c.replace("_code", "") if c.endswith("_code") else c for c in BASIC_FEATURES]

RANK_CAP = 16
BROADCAST_CODES = 100_000


def training_rows(rows: DataFrame, start_date: str, end_date: str, min_starts: int = 3) -> DataFrame:
    """Rows of an inclusive date range with a result and at least ``min_starts`` earlier starts."""
    d = F.col("race_date")
    return rows.where((d >= F.lit(start_date).cast("date")) & (d <= F.lit(end_date).cast("date"))
                      & F.col("final_rank").isNotNull() & (F.col("prev_total_races") >= min_starts))


def rank_class(rank: Column) -> Column:
    """Finishing rank as one of six classes: 1 to 5, and 6 for every later finish."""
    return F.when(rank <= 5, rank).when(rank > 5, 6)


def capped_rank(rank: Column, cap: int = RANK_CAP) -> Column:
    """Ranks above ``cap`` become ``cap``; a null stays null (``least`` would make it the cap)."""
    return F.when(rank > cap, F.lit(cap)).otherwise(rank)


def training_filter(rows: DataFrame, cap: int | None = RANK_CAP, max_rank: int = 20,
                    min_field: int = 5) -> DataFrame:
    """Rows usable for training: known categories, a (capped) rank of at most ``max_rank``, big fields."""
    rank = capped_rank(F.col("final_rank"), cap) if cap else F.col("final_rank")
    out = rows.withColumn("final_rank", rank)
    known = [F.col(c).isNotNull() for c in CATEGORY_COLUMNS]
    cond = known[0]
    for k in known[1:]:
        cond = cond & k
    return out.where(cond & F.col("final_rank").isNotNull() & (F.col("final_rank") <= max_rank)
                     & (F.col("total_horses") >= min_field))


def strict_filter(rows: DataFrame, min_starts: int = 3, min_age: int = 2, max_age: int = 10) -> DataFrame:
    """Rows with complete categories and counts, enough earlier starts and a plausible age."""
    needed = CATEGORY_COLUMNS + ["total_races", "jockey_total_races", "trainer_total_races"]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond & (F.col("prev_total_races") >= min_starts)
                      & F.col("horse_age").between(min_age, max_age))


def filter_report(rows_in: DataFrame, rows_kept: DataFrame) -> DataFrame:
    """One row: rows in, rows kept and the share kept."""
    a = rows_in.agg(F.count(F.lit(1)).alias("rows_in"))
    b = rows_kept.agg(F.count(F.lit(1)).alias("rows_kept"))
    return a.crossJoin(b).withColumn("share_kept", F.try_divide(F.col("rows_kept"), F.col("rows_in")))


def budam_code(column: str = "budam") -> Column:
    """Exact, case-sensitive lookup of the weight-allowance code; unknown or null gives 0."""
    lookup = F.create_map(*[x for k, v in BUDAM_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, F.col(column)), F.lit(0))


def numeric_columns(df: DataFrame, exclude: tuple = ("race_id",)) -> list[str]:
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def fit_medians(rows: DataFrame, columns: list[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """One-row table of per-column medians of the non-null values (null where a column has none).

    ``approx`` uses a fixed-size quantile sketch instead of counting every value.
    """
    if approx:
        return rows.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns])
    medians = exact_medians(rows, columns)
    return medians.agg(*[F.max(F.when(F.col("_column") == i, F.col("_median"))).alias(c)
                         for i, c in enumerate(columns)])


def exact_medians(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The median of each column's non-null values, as (_column: position in ``columns``, _median).

    Values are counted before they move. The distinct values are then sorted
    over all tasks, and each task's running count starts from the rows held by
    the tasks before it, so no task sees a whole column.
    """
    values = F.array(*[F.col(c).cast("double") for c in columns])
    counts = rows.select(F.posexplode(values).alias("_column", "_x")).where(F.col("_x").isNotNull()) \
        .groupBy("_column", "_x").count()
    counts = reuse(counts.repartitionByRange("_column", "_x").withColumn("_task", F.spark_partition_id()))
    held = counts.groupBy("_column", "_task").agg(F.sum("count").alias("_held"))
    tasks = Window.partitionBy("_column").orderBy("_task")
    held = held.select("_column", "_task", (F.sum("_held").over(tasks) - F.col("_held")).alias("_before"),
                       F.sum("_held").over(Window.partitionBy("_column")).alias("_total"))
    upto = F.sum("count").over(Window.partitionBy("_column", "_task").orderBy("_x"))
    placed = counts.withColumn("_upto", upto).join(F.broadcast(held), ["_column", "_task"])
    end = F.col("_before") + F.col("_upto")
    start = end - F.col("count")
    middle = [F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)]
    hits = [(start <= m) & (m < end) for m in middle]
    return placed.where(hits[0] | hits[1]).groupBy("_column").agg(
        ((F.max(F.when(hits[0], F.col("_x"))) + F.max(F.when(hits[1], F.col("_x")))) / 2).alias("_median"))


def apply_medians(rows: DataFrame, medians: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls from a one-row median table; filled columns become double."""
    m = medians.select(*[F.col(c).alias("_med_" + c) for c in columns])
    out = rows.crossJoin(F.broadcast(m))
    fills = {c: F.coalesce(F.col(c).cast("double"), F.col("_med_" + c)) for c in columns}
    return out.withColumns(fills).select(*rows.columns)


def impute_median(rows: DataFrame, approx: bool = False) -> DataFrame:
    cols = numeric_columns(rows)
    return apply_medians(rows, fit_medians(rows, cols, approx), cols)


def fit_codes(rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Codes 0..k-1 per column for its distinct non-null values, in code-point order."""
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_p")).select("_p.*").where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return long.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def apply_codes(rows: DataFrame, codes: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add ``<column>_code``: the fitted code, else the code of 'unknown' if fitted, else 0.

    The code table holds one row per category value. It is written once and
    counted: up to ``BROADCAST_CODES`` rows it is broadcast, so that rows are not
    shuffled by a column with a handful of values; a larger one is joined by key.
    """
    codes = reuse(codes)
    sent = F.broadcast if codes.count() <= BROADCAST_CODES else (lambda table: table)
    unknown = codes.where(F.col("value") == "unknown").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "code"))).alias("_unknown"))
    out = rows.crossJoin(F.broadcast(unknown))
    for c in columns:
        table = codes.where(F.col("column_name") == c).select(F.col("value").alias("_v"), F.col("code").alias("_c"))
        out = (out.join(sent(table), out[c] == table["_v"], "left")
               .withColumn(c + "_code",
                           F.coalesce("_c", F.try_element_at("_unknown", F.lit(c)), F.lit(0)).cast("int"))
               .drop("_v", "_c"))
    return out.drop("_unknown")


def popularity_score(entry_number: str = "entry_number") -> Column:
    return 1 / (F.col(entry_number) + 1)


def ratio_columns() -> list[Column]:
    return [
        F.try_divide(F.col("finish_time"), F.col("race_distance")).alias("pace_score"),
        F.try_divide(F.col("horse_weight"), F.col("race_distance")).alias("weight_ratio"),
        (F.col("prev_5_avg_rank") - F.col("prev_total_avg_rank")).alias("form_trend"),
    ]


def feature_array(columns: list[str]) -> Column:
    """Ordered double features, nulls (and NaN) as 0.0."""
    def clean(c):
        x = F.col(c).cast("double")
        return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)
    return F.array(*[clean(c) for c in columns])


def split_cutoff(rows: DataFrame, test_size: float = 0.2) -> DataFrame:
    """One-row table with the first test date.

    With n rows sorted by date and c = floor(n * (1 - test_size)), the cut-off
    is the date of the row at 0-based position c; that whole date goes to test
    so no race is cut in two. Only per-date counts are ordered (one row per day),
    never the rows themselves.
    """
    daily = rows.groupBy("race_date").count()
    running = Window.orderBy("race_date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    daily = daily.select("race_date", F.sum("count").over(running).alias("_cum"),
                         F.sum("count").over(whole).alias("_n"))
    c = F.floor(F.col("_n") * F.lit(1.0 - test_size))
    return daily.where(F.col("_cum") > c).agg(F.min("race_date").alias("_cutoff"))


def time_split(rows: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Add ``split``: 'train' before the cut-off date, 'test' from it on."""
    cut = split_cutoff(rows, test_size)
    out = rows.crossJoin(F.broadcast(cut))
    split = F.when(F.col("race_date") < F.col("_cutoff"), "train").otherwise("test")
    return out.withColumn("split", split).drop("_cutoff")


def label_balance(split_rows: DataFrame, top: int = 5) -> DataFrame:
    """Rows, winners and winner share per split, with the most frequent finishing ranks."""
    by_rank = split_rows.groupBy("split", "final_rank").count()
    top_ranks = by_rank.where(F.col("final_rank").isNotNull()).groupBy("split").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("n"), F.col("final_rank").alias("r"))))
        .alias("_freq"))
    top_ranks = top_ranks.select("split", F.slice(F.transform("_freq", lambda s: s["r"]), 1, top).alias("top_ranks"))
    sizes = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_winner") == 1).alias("winners"))
    out = sizes.join(top_ranks, "split", "left")
    return out.select("split", "rows", "winners", (F.col("winners") / F.col("rows")).alias("winner_share"),
                      F.coalesce("top_ranks", F.array().cast("array<int>")).alias("top_ranks"))


def fit_scaler(train: DataFrame, width: int, column: str = "features") -> DataFrame:
    """One-row table of per-position mean and population deviation (0 becomes 1)."""
    v = F.col(column)
    stats = train.agg(
        F.array(*[F.avg(v[j]) for j in range(width)]).alias("_mean"),
        F.array(*[F.stddev_pop(v[j]) for j in range(width)]).alias("_sd"),
    )
    return stats.withColumn("_sd", F.transform("_sd", lambda s: F.when((s == 0) | s.isNull(), 1.0).otherwise(s)))


def apply_scaler(rows: DataFrame, scaler: DataFrame, column: str = "features", out: str = "scaled") -> DataFrame:
    joined = rows.crossJoin(F.broadcast(scaler))
    scaled = F.zip_with(F.zip_with(column, "_mean", lambda x, m: x - m), "_sd", lambda d, s: d / s)
    return joined.withColumn(out, scaled).drop("_mean", "_sd")


def class_weights(train: DataFrame, mode: str | float = "balanced", label: str = "is_winner") -> DataFrame:
    """Rows and training weight per label value: balanced n / (2 * rows), or 1 and a fixed winner weight."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    if mode == "balanced":
        total = counts.agg(F.sum("rows").alias("_n"))
        return (counts.crossJoin(F.broadcast(total))
                .select(label, "rows", (F.col("_n") / (2 * F.col("rows"))).alias("weight")))
    return counts.select(label, "rows",
                         F.when(F.col(label) == 1, F.lit(float(mode))).otherwise(F.lit(1.0)).alias("weight"))


def model_rows(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows with smoothed rates, popularity and category codes: everything the basic features need."""
    out = apply_codes(rows, codes)
    return out.withColumn("popularity_score", popularity_score())
