"""Missing-data profiling of any table.

A cell is missing when it is null or, in a floating-point column, NaN. Every
report is built from one pass of per-column counts or per-row flag arrays;
only fixed-size results (a row per column, top-k rows) are ever ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_GROUPS = {
    # group name -> member columns, as the missing-data report groups them
    "api": ["recent_race_rating", "recent_horse_weight", "recent_burden_weight", "api_total_races",
            "api_total_wins", "api_total_places", "api_total_win_rate", "api_total_place_rate",
            "api_year_races", "api_year_wins", "api_year_win_rate", "api_year_place_rate"],
    "racing": ["championship_probability", "dominance_score", "consistency_score", "distance_fitness",
               "jockey_horse_synergy", "momentum", "championship_rank", "is_clear_favorite", "relative_win_rate"],
    "history": ["prev_total_races", "prev_5_avg_rank", "prev_total_avg_rank", "prev_wins", "prev_top3",
                "avg_rank_at_distance", "races_at_distance"],
    "people": ["jockey_total_races", "jockey_total_wins", "jockey_year_races", "jockey_year_wins",
               "trainer_total_races", "trainer_total_wins", "trainer_year_races", "trainer_year_wins"],
    "basic": ["horse_weight", "horse_age", "is_male", "horse_class", "race_distance", "total_horses",
              "race_grade", "track_condition", "weather"],
}


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The cell as text, null when missing."""
    return F.when(~missing(df, name), F.col(name).cast("string"))


def column_counts(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, column, dtype, missing count, and the row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"),
                                 F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                                 F.col(f"_m{i}").alias("nan_count")) for i, c in enumerate(df.columns)])
    return counts.select("_rows", F.inline(entries)).withColumnRenamed("_rows", "rows")


def null_overview(df: DataFrame) -> DataFrame:
    cols = len(df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    sum([F.count_if(missing(df, c)) for c in df.columns], F.lit(0)).alias("null_cells"))
    total = F.col("rows") * cols
    pct = F.coalesce(F.try_divide(100 * F.col("null_cells"), total), F.lit(0.0))
    band = (F.when(F.col("null_cells") == 0, "none").when(pct < 10, "low").when(pct < 30, "medium")
            .otherwise("high"))
    return counts.select("rows", F.lit(cols).alias("columns"), total.cast("bigint").alias("total_cells"),
                         "null_cells", pct.alias("null_pct"), band.alias("band"))


def _long_values(df: DataFrame) -> DataFrame:
    """(column, value as text) for every present cell."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), present_value(df, c).alias("value")) for c in df.columns])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def distinct_values(df: DataFrame) -> DataFrame:
    """(column, value) once per distinct present value."""
    return _long_values(df).distinct()


def samples(distinct: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` present values per column (the smallest as text).

    The per-column limit is applied inside each map task before the shuffle, so
    no task collects a whole column.
    """
    order = Window.partitionBy("column").orderBy("value")
    top = distinct.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
    return top.groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("sample_values"))


def null_by_column(df: DataFrame) -> DataFrame:
    counts = column_counts(df).where(F.col("nan_count") > 0)
    distinct = distinct_values(df)
    uniq = distinct.groupBy("column").agg(F.count(F.lit(1)).alias("unique_count"))
    out = counts.join(uniq, "column", "left").join(samples(distinct), "column", "left")
    return out.select(
        "column", F.col("nan_count").cast("bigint"),
        (100 * F.col("nan_count") / F.col("rows")).alias("nan_percentage"), "dtype",
        F.coalesce("unique_count", F.lit(0)).cast("bigint").alias("unique_count"),
        F.coalesce("sample_values", F.array().cast("array<string>")).alias("sample_values"))


def null_problem_columns(df: DataFrame, at_least: float = 50.0) -> DataFrame:
    pct = 100 * F.col("nan_count") / F.col("rows")
    out = column_counts(df).withColumn("nan_percentage", pct).where(F.col("nan_percentage") >= at_least)
    return out.select("column", "nan_percentage", (F.col("nan_percentage") > at_least).alias("drop_candidate"))


def _row_flags(df: DataFrame) -> Column:
    return F.array(*[missing(df, c).cast("int") for c in df.columns])


def null_by_row(df: DataFrame) -> DataFrame:
    n = len(df.columns)
    k = F.aggregate(_row_flags(df), F.lit(0), lambda a, x: a + x)
    out = df.select(k.alias("nulls_per_row")).groupBy("nulls_per_row").agg(F.count(F.lit(1)).alias("rows"))
    return out.select(F.col("nulls_per_row").cast("int"), "rows", (F.col("nulls_per_row") == n).alias("all_null"),
                      (F.col("nulls_per_row") > n / 2).alias("over_half"))


def null_worst_rows(df: DataFrame, keys: list[str], k: int = 5, names: int = 10, values: int = 3) -> DataFrame:
    """The ``k`` rows with the most missing cells; ties by ``keys`` ascending."""
    flags = _row_flags(df)
    cols = F.array(*[F.lit(c) for c in df.columns])
    texts = F.array(*[present_value(df, c) for c in df.columns])
    rows = df.select(*keys, flags.alias("_f"), cols.alias("_c"), texts.alias("_t"))
    rows = rows.withColumn("null_count", F.aggregate("_f", F.lit(0), lambda a, x: a + x))
    worst = rows.orderBy(F.col("null_count").desc(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)
    names_col = F.slice(F.filter(F.arrays_zip("_c", "_f"), lambda z: z["_f"] == 1), 1, names)
    out = worst.select(*keys, "null_count",
                       F.transform(names_col, lambda z: z["_c"]).alias("null_columns"),
                       F.slice(F.filter("_t", lambda v: v.isNotNull()), 1, values).alias("present_values"))
    order = Window.orderBy(F.col("null_count").desc(), *[F.col(c).asc_nulls_last() for c in keys])
    return out.withColumn("position", F.row_number().over(order).cast("int")).select(
        "position", *keys, F.col("null_count").cast("int"), "null_columns", "present_values")


def null_matrix(df: DataFrame, keys: list[str], max_cols: int = 20, every: int = 10, max_rows: int = 20) -> DataFrame:
    """Missing-cell pattern of the most-missing columns for every ``every``-th row, in key order."""
    counts = column_counts(df)
    chosen = counts.agg(F.sort_array(F.collect_list(F.struct((-F.col("nan_count")).alias("m"), "position")))
                        .alias("_rank"))
    chosen = chosen.select(F.slice(F.transform("_rank", lambda s: s["position"]), 1, max_cols).alias("_idx"))
    rest = [c for c in df.columns if c not in keys]
    order = [F.col(c).asc_nulls_last() for c in keys + rest]
    head = df.orderBy(*order).limit(every * (max_rows - 1) + 1)
    head = head.select(*keys, *rest, _row_flags(df).alias("_f"))
    head = head.withColumn("row_position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    head = head.where(F.col("row_position") % every == 0).crossJoin(F.broadcast(chosen))
    pattern = F.array_join(F.transform("_idx", lambda i: F.element_at("_f", i + 1).cast("string")), "")
    return head.select("row_position", pattern.alias("pattern"))


def null_by_group(df: DataFrame, groups: dict[str, list[str]] = FEATURE_GROUPS) -> DataFrame:
    """Missing share per named column group and per present member; absent columns are ignored."""
    present = {g: [c for c in cols if c in df.columns] for g, cols in groups.items()}
    present = {g: cols for g, cols in present.items() if cols}
    members = sorted({c for cols in present.values() for c in cols})
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(df, c)).alias(c) for c in members])
    parts = []
    for g, cols in present.items():
        parts.append(F.struct(F.lit(g).alias("group_name"), F.lit(None).cast("string").alias("column"),
                              sum([F.col(c) for c in cols], F.lit(0)).alias("null_cells"),
                              (F.col("_rows") * len(cols)).alias("total_cells")))
        for c in cols:
            parts.append(F.struct(F.lit(g).alias("group_name"), F.lit(c).alias("column"),
                                  F.col(c).alias("null_cells"), F.col("_rows").alias("total_cells")))
    out = counts.select(F.inline(F.array(*parts)))
    return out.select("group_name", "column", F.col("null_cells").cast("bigint"),
                      F.col("total_cells").cast("bigint"),
                      F.coalesce(F.try_divide(100 * F.col("null_cells"), F.col("total_cells")), F.lit(0.0))
                      .alias("null_pct"))


def approx_column_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """Exact missing counts and approximate distinct counts per column.

    Columns whose estimate is small get an exact distinct count in a second
    pass, so low-cardinality columns are exact. Only the per-column estimates
    (one number per column) reach the driver to choose those columns.
    """
    est = df.agg(*[F.approx_count_distinct(present_value(df, c), rsd).alias(c) for c in df.columns]).first()
    small = [c for c in df.columns if est[c] <= exact_below]
    est_rows = df.sparkSession.createDataFrame([(c, int(est[c])) for c in df.columns], "column string, est bigint")
    out = column_counts(df).join(F.broadcast(est_rows), "column")
    if small:
        exact = distinct_values(df.select(*small)).groupBy("column").agg(F.count(F.lit(1)).alias("exact"))
        out = out.join(exact, "column", "left")
        out = out.withColumn("exact", F.when(F.col("column").isin(small), F.coalesce("exact", F.lit(0))))
    else:
        out = out.withColumn("exact", F.lit(None).cast("bigint"))
    return out.select("column", F.col("nan_count").cast("bigint").alias("nulls"),
                      F.coalesce("exact", "est").cast("bigint").alias("approx_distinct"))
