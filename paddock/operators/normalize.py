"""Typed rows from landed feed items.

Result items come in two field dialects; ``valid_items`` resolves them (the
first truthy alias wins) and keeps only items that carry every required key.
Each item is parsed independently: one malformed field never costs the rest of
its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock import RK
from paddock.functions import values as V
from paddock.sources import feeds

PAGE_IDENTITY = ["feed", "meet_req", "month", "page", "fetched_at", "pos"]
ARRIVAL = ["fetched_at", "feed", "meet_req", "month", "page", "pos"]
"""Order in which result items were landed: the first-seen item sorts first."""

MISSING_WEIGHT = 469
"""Horse weight the loader records when the feed has none."""
DEFAULT_RATING = 31.0
"""Rating the loader records when the feed sends 0 or nothing."""
DEFAULT_BREED = "Thoroughbred"
STUB_PREFIX = {"horse": "Horse_", "jockey": "Jockey_", "trainer": "Trainer_", "owner": "Owner_"}


RESULT_FIELDS = [
    "rcDate", "meet", "rcNo", "hrno", "hrNo", "jkNo", "prtr", "trNo", "prow", "owNo", "rcChul", "chulNo",
    "rundayth", "ilsu", "wgHr", "budam", "wgBudam", "rating", "rcOrd", "ord", "rcTime", "winOdds", "rcDist",
    "rcGrade", "rcName", "rcAge", "ageCond", "rcSex", "sexCond", "rcCode", "rankKind", "rcFrflag", "name",
    "rcNrace", "track", "weath", "weather", "rcVtdusu", "rcPlansu", "rcBudam", "noracefl", "divide", "rc10dusu",
    "hrName", "jkName", "prtrName", "trName", "prowName", "owName",
]
_f = V.field


def result_items(pages: DataFrame) -> DataFrame:
    """Result pages unwrapped to items, with the kind and text of every result field extracted."""
    items = feeds.explode_items(pages.withColumnRenamed("meet", "meet_req"),
                                ["feed", "meet_req", "month", "page", "fetched_at"])
    return V.extract(feeds.item_fields(items), RESULT_FIELDS).drop("f")


def with_keys(items: DataFrame) -> DataFrame:
    """Items with their resolved keys and a ``_valid`` flag (all required keys truthy after trimming)."""
    extracted = [c for c in items.columns if c.startswith(("_k_", "_s_", "_t_", "_u_"))]
    out = items.select(
        *PAGE_IDENTITY, "item", *extracted,
        V.yyyymmdd(_f("rcDate")).alias("race_date"),
        V.text_or(_f("meet")).alias("meet_code"),
        V.int_or(_f("rcNo"), None).alias("race_id"),
        V.text_or(V.first_truthy(_f("hrno"), _f("hrNo"), trimmed=True)).alias("horse_id"),
        V.text_or(_f("jkNo")).alias("jk_no"),
        V.text_or(V.first_truthy(_f("prtr"), _f("trNo"), trimmed=True)).alias("trainer_id"),
        V.text_or(V.first_truthy(_f("prow"), _f("owNo"), trimmed=True)).alias("owner_id"),
    )
    valid = (F.col("race_date").isNotNull() & (F.col("meet_code") != "") & F.col("race_id").isNotNull()
             & (F.col("race_id") != 0) & (F.col("horse_id") != "") & (F.col("jk_no") != "")
             & (F.col("trainer_id") != "") & (F.col("owner_id") != ""))
    return out.withColumn("_valid", valid)


def valid_items(items: DataFrame) -> DataFrame:
    """Items carrying date, track, race number, horse, jockey, trainer and owner; keeps ``f``."""
    return with_keys(items).where("_valid").drop("_valid")


VALID_COLUMNS = PAGE_IDENTITY + RK + ["horse_id", "jk_no", "trainer_id", "owner_id"]


def weight_columns(raw: V.Value) -> tuple[Column, Column]:
    """(weight, change) from text like '480(+3)'.

    Missing, '' and '()' give the loader default (469, 0); 'W()' and 'W' give
    (W, 0); '(D)' gives (null, D).
    """
    s = V.strip(raw.text)
    empty = s.isNull() | (s == "") | (s == "()")
    weight = F.nullif(F.regexp_extract(s, r"^([0-9]+)", 1), F.lit("")).try_cast("int")
    change = F.nullif(F.regexp_extract(s, r"\(([+-]?[0-9]+)\)", 1), F.lit("")).try_cast("int")
    weight = F.when(empty, F.lit(MISSING_WEIGHT)).otherwise(weight)
    change = F.when(empty, F.lit(0)).otherwise(F.coalesce(change, F.lit(0)))
    return weight, change


ENTRY_COLUMNS = ["jk_no", "trainer_id", "entry_number", "horse_race_days", "horse_weight", "horse_weight_diff",
                 "budam", "budam_weight", "horse_rating", "final_rank", "finish_time", "win_odds"]


def entry_columns() -> list[Column]:
    """The typed runner columns of one item (beyond its keys)."""
    weight, change = weight_columns(_f("wgHr"))
    rank = V.int_or(V.first_truthy(_f("rcOrd"), _f("ord")), None)
    return [
        V.int_or(V.first_truthy(_f("rcChul"), _f("chulNo")), 0).alias("entry_number"),
        V.int_or(V.first_truthy(_f("rundayth"), _f("ilsu")), None).alias("horse_race_days"),
        weight.alias("horse_weight"), change.alias("horse_weight_diff"),
        _f("budam").text.alias("budam"),
        V.int_or(_f("wgBudam"), 0, strings=False).alias("budam_weight"),
        V.float_or(_f("rating"), DEFAULT_RATING).alias("horse_rating"),
        F.when(rank >= 1, rank).alias("final_rank"),
        V.number_or(_f("rcTime"), 0.0).alias("finish_time"),
        V.present_double(_f("winOdds")).alias("win_odds"),
    ]


def normalize_entries(valid: DataFrame) -> DataFrame:
    """One typed runner row per valid item, with its page identity."""
    if "entry_number" not in valid.columns:
        valid = valid.select("*", *entry_columns())
    return valid.select(*PAGE_IDENTITY, *RK, "horse_id", "jk_no", "trainer_id", *ENTRY_COLUMNS[2:])


RACE_COLUMNS = ["race_distance", "race_grade", "race_age", "race_sex", "race_type", "race_kind", "race_flag",
                "night_race", "track_condition", "weather", "total_horses", "planned_horses", "weight_type",
                "race_status", "is_divided", "race_days", "estimated_odds"]


def race_columns() -> list[Column]:
    """The 17 race columns of one item: first truthy alias, else the loader default."""
    def text(*names, default=""):
        return V.text_or(V.first_truthy(*[_f(n) for n in names], trimmed=True), default)

    def integer(*names, default=0):
        return V.int_or(V.first_truthy(*[_f(n) for n in names]), default)
    return [
        integer("rcDist").alias("race_distance"),
        text("rcGrade", "rcName").alias("race_grade"),
        text("rcAge", "ageCond").alias("race_age"),
        text("rcSex", "sexCond").alias("race_sex"),
        text("rcCode", "rcName").alias("race_type"),
        text("rankKind", default="0").alias("race_kind"),
        text("rcFrflag", "name").alias("race_flag"),
        text("rcNrace", default="일반").alias("night_race"),
        text("track").alias("track_condition"),
        text("weath", "weather").alias("weather"),
        integer("rcVtdusu", default=11).alias("total_horses"),
        integer("rcPlansu", default=11).alias("planned_horses"),
        integer("rcBudam", default=2).alias("weight_type"),
        text("noracefl", default="정상").alias("race_status"),
        integer("divide").alias("is_divided"),
        integer("rundayth", "ilsu", default=None).alias("race_days"),
        V.float_or(V.first_truthy(_f("rc10dusu"), _f("winOdds")), None).alias("estimated_odds"),
    ]


def first_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str], last: bool = False) -> DataFrame:
    """One row per key: the row that sorts first (or last) by ``order``.

    A grouped min/max of a struct, which combines map-side before the shuffle.
    """
    pick = F.max if last else F.min
    rest = [c for c in columns if c not in order]
    agg = df.groupBy(*keys).agg(pick(F.struct(*order, *rest)).alias("_v"))
    return agg.select(*keys, *[F.col("_v." + c).alias(c) for c in columns])


def normalize_races(valid: DataFrame) -> DataFrame:
    """One race row per race key, from the first-seen valid item of that race."""
    race = [*race_columns()] if "race_distance" not in valid.columns else RACE_COLUMNS
    rows = valid.select(*RK, *ARRIVAL, *race)
    return first_by(rows, RK, ARRIVAL, RACE_COLUMNS)


ID_COLUMNS = {"horse": "horse_id", "jockey": "jk_no", "trainer": "trainer_id", "owner": "owner_id"}
NAME_FIELDS = {"horse": ["hrName"], "jockey": ["jkName"], "trainer": ["prtrName", "trName"],
               "owner": ["prowName", "owName"]}


def name_columns() -> list[Column]:
    """Each item's horse, jockey, trainer and owner names (first truthy alias, trimmed, else '')."""
    return [V.text_or(V.first_truthy(*[_f(n) for n in fields], trimmed=True), "").alias(f"_name_{kind}")
            for kind, fields in NAME_FIELDS.items()]


def master_stubs(valid: DataFrame) -> DataFrame:
    """Each horse, jockey, trainer and owner id once, named from its first-seen item or a stub."""
    if "_name_horse" not in valid.columns:
        valid = valid.select("*", *name_columns())
    people = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(ID_COLUMNS[kind]).alias("id"),
                                F.col(f"_name_{kind}").alias("name")) for kind in NAME_FIELDS])
    rows = valid.select(*ARRIVAL, F.inline(people))
    first = first_by(rows, ["kind", "id"], ARRIVAL, ["name"])
    prefix = F.create_map(*[x for k, v in STUB_PREFIX.items() for x in (F.lit(k), F.lit(v))])
    stub = F.concat(F.element_at(prefix, F.col("kind")), F.col("id"))
    return first.select("kind", "id", F.when(F.col("name") == "", stub).otherwise(F.col("name")).alias("name"))


def typed_items(items: DataFrame) -> DataFrame:
    """Every result item reduced to typed columns: identity, keys, validity, runner, race and name columns.

    A compact form to materialise once when several tables are built from the
    same pages: the raw field columns are not kept.
    """
    keyed = with_keys(items)
    return keyed.select(*PAGE_IDENTITY, *RK, "horse_id", "jk_no", "trainer_id", "owner_id", "_valid",
                        *entry_columns(), *race_columns(), *name_columns())


KEPT_COLUMNS = ["jk_no", "trainer_id", "entry_number", "horse_weight", "horse_weight_diff", "budam", "budam_weight",
                "horse_rating", "final_rank", "finish_time", "win_odds"]


def keep_first(entries: DataFrame) -> DataFrame:
    """The earliest-landed row per runner key, with the number of other rows for that key."""
    key = RK + ["horse_id"]
    cols = KEPT_COLUMNS
    first = entries.groupBy(*key).agg(F.min(F.struct(*ARRIVAL, *cols)).alias("_v"),
                                      (F.count(F.lit(1)) - 1).alias("dropped"))
    return first.select(*key, *[F.col("_v." + c).alias(c) for c in cols],
                        F.col("_v.fetched_at").alias("fetched_at"), F.col("_v.page").alias("page"),
                        F.col("_v.pos").alias("pos"), "dropped")


# Profile pages: horses, horse statistics, jockeys and trainers.

def profile_items(pages: DataFrame, feed: str, fields: list[str]) -> DataFrame:
    rows = pages.where(F.col("feed") == feed)
    return V.extract(feeds.item_fields(feeds.explode_items(rows, ["fetched_at", "page"])), fields).drop("f")


def normalize_horses(pages: DataFrame, as_of: str) -> DataFrame:
    """Horse rows from 'horse' pages; age in completed years at ``as_of`` (0 for a bad birthday)."""
    items = profile_items(pages, "horse", ["hrNo", "hrName", "sex", "name", "rank", "birthday"])
    birth = V.yyyymmdd(_f("birthday"))

    def text(name, default=""):
        return F.coalesce(_f(name).text, F.lit(default))
    return items.select(
        "fetched_at", "page", "pos",
        text("hrNo", "0").alias("horse_id"), text("hrName").alias("name"), text("sex").alias("gender"),
        text("name", DEFAULT_BREED).alias("breed"), text("rank").alias("rank"),
        F.when(birth.isNotNull(), V.age_in_years(birth, as_of)).otherwise(0).cast("int").alias("age"),
    )


HORSE_STATS = ["total_races", "total_win_rate", "total_place_rate", "year_races", "year_win_rate", "year_place_rate"]


def normalize_horse_stats(pages: DataFrame) -> DataFrame:
    """Career and one-year statistics per horse from its latest 'horse_stats' page.

    The last item of a page wins; a page with no items gives zeros.
    """
    rows = pages.where((F.col("feed") == "horse_stats") & feeds.has_body(F.col("body")))
    items = F.from_json(feeds.item_list_text(F.col("body")), "array<string>")
    last = F.element_at(items, -1)
    rows = rows.select("horse_id", "fetched_at", "page",
                       F.from_json(F.when(F.size(items) > 0, last), "map<string,variant>").alias("f"))
    rows = V.extract(rows, ["rcCntT", "winRateT", "qnlRateT", "rcCntY", "winRateY", "qnlRateY"])
    stats = rows.select(
        "horse_id", "fetched_at", "page",
        V.count_or(_f("rcCntT"), 0, strings=False).alias("total_races"),
        V.float_or(_f("winRateT"), 0.0).alias("total_win_rate"),
        V.float_or(_f("qnlRateT"), 0.0).alias("total_place_rate"),
        V.count_or(_f("rcCntY"), 0, strings=False).alias("year_races"),
        V.float_or(_f("winRateY"), 0.0).alias("year_win_rate"),
        V.float_or(_f("qnlRateY"), 0.0).alias("year_place_rate"),
    )
    return first_by(stats, ["horse_id"], ["fetched_at", "page"], HORSE_STATS, last=True)


JOCKEY_COUNTS = [
    # (column, feed field)
    ("total_races", "rcCntT"), ("total_wins", "ord1CntT"), ("total_seconds", "ord2CntT"),
    ("total_thirds", "ord3CntT"), ("year_races", "rcCntY"), ("year_wins", "ord1CntY"),
    ("year_seconds", "ord2CntY"), ("year_thirds", "ord3CntY"),
]


def normalize_jockeys(pages: DataFrame, trim: bool = True) -> DataFrame:
    """Jockey rows from 'jockey' pages; counts are JSON integers, anything else 0."""
    items = profile_items(pages, "jockey", ["jkNo", "jkName", *[f for _, f in JOCKEY_COUNTS]])

    def text(name):
        s = F.coalesce(_f(name).text, F.lit(""))
        return V.strip(s) if trim else s
    return items.select(
        "fetched_at", "page", "pos", text("jkNo").alias("jk_no"), text("jkName").alias("name"),
        *[V.count_or(_f(field), 0, strings=False).alias(col) for col, field in JOCKEY_COUNTS],
    )


TRAINER_FIELDS = [
    # (column, feed field, kind)
    ("rc_cnt_t", "rcCntT", "int"), ("ord1_cnt_t", "ord1CntT", "int"), ("ord2_cnt_t", "ord2CntT", "int"),
    ("ord3_cnt_t", "ord3CntT", "int"), ("win_rate_t", "winRateT", "rate"), ("qnl_rate_t", "qnlRateT", "rate"),
    ("plc_rate_t", "plcRateT", "rate"),
    ("rc_cnt_y", "rcCntY", "int"), ("ord1_cnt_y", "ord1CntY", "int"), ("ord2_cnt_y", "ord2CntY", "int"),
    ("ord3_cnt_y", "ord3CntY", "int"), ("win_rate_y", "winRateY", "rate"), ("qnl_rate_y", "qnlRateY", "rate"),
    ("plc_rate_y", "plcRateY", "rate"),
]
TRAINER_COLUMNS = ["trainer_id", "trainer_name", "part", "debut_date", "age"] + [c for c, _, _ in TRAINER_FIELDS]


def normalize_trainers(pages: DataFrame) -> DataFrame:
    """Trainer rows from 'trainer' pages that carry both an id and a name."""
    items = profile_items(pages, "trainer", ["trNo", "trName", "part", "stDate", "age",
                                             *[f for _, f, _ in TRAINER_FIELDS]])
    age = V.strip(_f("age").text)

    def field(name, kind):
        v = _f(name)
        if kind == "int":
            return V.count_or(v, 0)
        return F.coalesce(V.float_or(v, 0.0), F.lit(0.0))
    out = items.where(V.truthy(_f("trNo"), True) & V.truthy(_f("trName"), True)).select(
        "fetched_at", "page", "pos",
        _f("trNo").text.alias("trainer_id"), _f("trName").text.alias("trainer_name"),
        F.coalesce(_f("part").text, F.lit("")).alias("part"),
        F.coalesce(_f("stDate").text, F.lit("")).alias("debut_date"),
        F.coalesce(F.when(age.rlike(r"^[0-9]+$"), age.try_cast("int")), F.lit(0)).alias("age"),
        *[field(name, kind).alias(col) for col, name, kind in TRAINER_FIELDS],
    )
    return out


def enrich_horses(pages: DataFrame, as_of: str) -> DataFrame:
    """First-seen horse rows with their statistics; horses without a statistics page keep nulls."""
    horses = normalize_horses(pages, as_of)
    first = first_by(horses, ["horse_id"], ["fetched_at", "page", "pos"], ["name", "gender", "breed", "rank", "age"])
    stats = normalize_horse_stats(pages)
    return first.join(stats, "horse_id", "left").select(
        "horse_id", "name", "gender", "breed", "rank", "age", *HORSE_STATS)
