"""Ingest jobs: landed feed pages to typed rows, and merges into the stored tables.

A warehouse folder holds races and runners as versions by month, and master
tables as plain tables. A load reads and writes only the months its pages
touch, and readers see all of it or nothing.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock import RK, RUNNER_KEY
from paddock.operators import ingest, normalize
from paddock.session import new_output_dir, reuse, write_report
from paddock.sources import feeds
from paddock.sources.tables import latest_day, latest_runners, race_rows, read_table, table_path
from paddock.sources.versions import MONTH, add_version, adopt_tables, month_of, read_version, versions

RUN_TIME = "2026-01-02 00:00:00"
AS_OF = "2026-01-01"
STORED_ENTRY_COLUMNS = ["jk_no", "trainer_id", "entry_number", "horse_race_days", "horse_weight",
                        "horse_weight_diff", "budam", "budam_weight", "horse_rating", "final_rank", "finish_time",
                        "race_time", "win_odds"]
ENTRY_SOURCE = StructType().add("fetched_at", "timestamp_ntz").add("page", "integer").add("pos", "integer")
RACE_SOURCE = (StructType().add("fetched_at", "timestamp_ntz").add("feed", "string").add("meet_req", "integer")
               .add("month", "string").add("page", "integer").add("pos", "integer"))


# Parsing jobs over landed pages.

def landed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_pages")


def _profile_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_pages")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.valid_items(normalize.result_items(landed_results(spark, tables_dir)))


def feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed result page unwrapped to one row per item."""
    return feeds.feed_items(landed_results(spark, tables_dir))


def feed_scan(spark: SparkSession, tables_dir: str, start_date: str = "2025-03-15", end_date: str = "2025-06-10",
              meets: list[int] | None = None, first_page: int = 1, max_pages: int = 1000) -> DataFrame:
    """Landed result pages for chosen tracks, whole months of a date range and a page range."""
    return feeds.feed_scan(landed_results(spark, tables_dir), start_date, end_date, meets, first_page, max_pages)


def valid_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result items with both field dialects resolved, keeping those with every required key."""
    return _valid(spark, tables_dir).select(*normalize.VALID_COLUMNS)


def normalize_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One race row per race key from its first-seen valid item."""
    return normalize.normalize_races(_valid(spark, tables_dir))


def normalize_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed runner row per valid result item."""
    return normalize.normalize_entries(_valid(spark, tables_dir))


def master_stubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every horse, jockey, trainer and owner id seen in valid items, with a name or stub name."""
    return normalize.master_stubs(_valid(spark, tables_dir))


def keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-landed runner row per key with the count of the others."""
    return normalize.keep_first(normalize.normalize_entries(_valid(spark, tables_dir)))


def normalize_horses(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Typed horse rows from landed horse pages."""
    return normalize.normalize_horses(_profile_pages(spark, tables_dir), as_of)


def normalize_horse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career and one-year statistics per horse from its latest statistics page."""
    return normalize.normalize_horse_stats(_profile_pages(spark, tables_dir))


def normalize_jockeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jockey rows from landed jockey pages."""
    return normalize.normalize_jockeys(_profile_pages(spark, tables_dir))


def normalize_trainers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trainer rows from landed trainer pages, dropping rows without id or name."""
    return normalize.normalize_trainers(_profile_pages(spark, tables_dir)).select(
        "fetched_at", "page", "pos", *normalize.TRAINER_COLUMNS)


def enrich_horses(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Parsed horses with their statistics attached."""
    return normalize.enrich_horses(_profile_pages(spark, tables_dir), as_of)


def _known_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = {n: read_table(spark, tables_dir, n) for n in ("horses", "jockeys", "trainers", "owners")}
    return ingest.stored_keys(t["horses"], t["jockeys"], t["trainers"], t["owners"])


def new_masters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids seen in result items that the master tables do not hold yet."""
    return ingest.new_masters(master_stubs(spark, tables_dir), _known_keys(spark, tables_dir))


def _first_profiles(spark: SparkSession, tables_dir: str, as_of: str = AS_OF):
    pages = _profile_pages(spark, tables_dir)
    order = ["fetched_at", "page", "pos"]
    jockeys = normalize.normalize_jockeys(pages)
    jockeys = normalize.first_by(jockeys, ["jk_no"], order, [c for c in jockeys.columns if c not in order + ["jk_no"]])
    trainers = normalize.normalize_trainers(pages)
    trainers = normalize.first_by(trainers, ["trainer_id"], order,
                                  [c for c in trainers.columns if c not in order + ["trainer_id"]])
    return normalize.enrich_horses(pages, as_of), jockeys, trainers


def backfill_masters(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Full profile records of new horses, jockeys and trainers; ids without a record are skipped."""
    horses, jockeys, trainers = _first_profiles(spark, tables_dir, as_of)
    jockeys = jockeys.select("jk_no", "name", *[c for c, _ in normalize.JOCKEY_COUNTS])
    trainers = trainers.select(*normalize.TRAINER_COLUMNS)
    return ingest.backfill_masters(new_masters(spark, tables_dir), horses, jockeys, trainers)


def reject_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Incoming runner rows marked accepted or rejected with a reason.

    A runner whose horse, jockey or trainer is neither stored nor among the
    landed profile records is rejected, as is all but the first row of a runner.

    Accepted runner rows and the rejected ones (with their reason) are written
    to ``output_dir`` (a fresh folder under the shared folder by default).
    """
    valid = _valid(spark, tables_dir)
    entries = normalize.normalize_entries(valid)
    known = _known_keys(spark, tables_dir).unionByName(backfill_masters(spark, tables_dir).select("kind", "id"))
    out = reuse(ingest.reject_rows(entries, known))
    target = output_dir or new_output_dir(spark, "reject_rows")
    keyed = entries.join(out.where("accepted").select(*normalize.PAGE_IDENTITY), normalize.PAGE_IDENTITY, "left_semi")
    keyed = keyed.dropDuplicates(normalize.PAGE_IDENTITY)  # a page stored twice has one accepted copy of each row
    keyed.write.mode("overwrite").parquet(target + "/accepted")
    out.where(~F.col("accepted")).write.mode("overwrite").parquet(target + "/quarantine")
    return out


# Warehouse tables.

def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def seed_warehouse(spark: SparkSession, tables_dir: str, warehouse: str) -> None:
    """Open a warehouse over the stored tables once: facts are read where they are, masters are copied to be added to."""
    if not versions(spark, warehouse):
        facts = {name: read_table(spark, tables_dir, name).schema.add(ingest.SOURCE, source)
                 for name, source in (("races", RACE_SOURCE), ("race_entries", ENTRY_SOURCE))}
        adopt_tables(spark, warehouse, {name: (table_path(tables_dir, name), schema) for name, schema in facts.items()})
    for name in ("horses", "jockeys", "trainers", "owners"):
        path = f"{warehouse}/{name}"
        if not _exists(spark, path):
            read_table(spark, tables_dir, name).write.parquet(path)


def _stub_rows(new: DataFrame, kind: str, template: DataFrame, key: str, name_col: str) -> DataFrame:
    rows = new.where(F.col("kind") == kind).select(F.col("id").alias(key), F.col("name").alias(name_col))
    defaults = {"gender": F.lit(""), "breed": F.lit(normalize.DEFAULT_BREED), "age": F.lit(0), "part": F.lit(""),
                "debut_date": F.lit("")}
    cols = []
    for f in template.schema.fields:
        if f.name in (key, name_col):
            cols.append(F.col(f.name).cast(f.dataType))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        elif f.name.startswith(("ord", "rc_cnt", "win_rate", "qnl_rate", "plc_rate")):
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def merge_facts(spark: SparkSession, valid: DataFrame, entries: DataFrame, warehouse: str, run_time: str) -> DataFrame:
    """Merge valid items into the races and runners as one new version; returns the runners brought.

    Only the months that the items touch are read and written, each once.
    """
    incoming = reuse(ingest.latest_incoming_entries(entries.withColumn("race_time", F.col("finish_time"))))
    races_in = reuse(ingest.first_incoming_races(valid.select(*RK, *normalize.ARRIVAL, *normalize.RACE_COLUMNS)))
    months = [r[0] for r in incoming.select(month_of()).union(races_in.select(month_of())).distinct().collect()]
    if months:
        races = ingest.upsert_races(read_version(spark, warehouse, "races", months=months), races_in, run_time)
        newest = ingest.newest_stored(read_version(spark, warehouse, "race_entries", months=months), RUNNER_KEY)
        runners = ingest.merge_rows(newest, incoming, RUNNER_KEY, STORED_ENTRY_COLUMNS, run_time)
        merged = {"races": races.withColumn(MONTH, month_of()), "race_entries": runners.withColumn(MONTH, month_of())}
        add_version(spark, warehouse, merged, dict.fromkeys(merged, months))
    return incoming


def load_result_pages(spark: SparkSession, pages: DataFrame, warehouse: str, run_time: str = RUN_TIME) -> None:
    """Merge one set of landed result pages into the warehouse tables.

    Writes the merged months of races and runners as a new version, appends unseen masters as
    stubs, and writes rejected items with a reason to a quarantine folder.
    """
    keyed = reuse(normalize.typed_items(normalize.result_items(pages)))
    valid = keyed.where("_valid").drop("_valid")
    entries = normalize.normalize_entries(valid)
    merge_facts(spark, valid, entries, warehouse, run_time)

    dims = {n: spark.read.parquet(f"{warehouse}/{n}") for n in ("horses", "jockeys", "trainers", "owners")}
    known = ingest.stored_keys(dims["horses"], dims["jockeys"], dims["trainers"], dims["owners"])
    new = reuse(ingest.new_masters(normalize.master_stubs(valid), known))
    for name, kind, key, name_col in (("horses", "horse", "horse_id", "name"), ("jockeys", "jockey", "jk_no", "name"),
                                      ("trainers", "trainer", "trainer_id", "trainer_name"),
                                      ("owners", "owner", "owner_id", "owner_name")):
        _stub_rows(new, kind, dims[name], key, name_col).write.mode("append").parquet(f"{warehouse}/{name}")

    held = known.unionByName(new.select("kind", "id"))  # unseen masters have just been added as stubs
    rejected = ingest.reject_rows(entries, held) \
        .where(~F.col("accepted")).drop("accepted")
    missing = keyed.where(~F.col("_valid")).select(
        *normalize.PAGE_IDENTITY, *RUNNER_KEY, F.lit("missing_key").alias("reason"))
    _quarantine(spark, f"{warehouse}/quarantine", rejected.unionByName(missing))


def _quarantine(spark: SparkSession, path: str, rejected: DataFrame) -> None:
    """Add rejected items that aren't in quarantine yet, so loading a page again adds nothing."""
    if _exists(spark, path):
        held = spark.read.parquet(path).select(*[F.col(c).alias("_" + c) for c in normalize.PAGE_IDENTITY])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col("_" + c)) for c in normalize.PAGE_IDENTITY])
        rejected = rejected.join(held, same, "left_anti")
    rejected.write.mode("append").parquet(path)


def merged_entries(spark: SparkSession, warehouse: str, version: int | None = None) -> DataFrame:
    """The warehouse runners table, one newest row per runner key, in the merged-table columns."""
    return latest_runners(read_version(spark, warehouse, "race_entries", version).drop(ingest.SOURCE)).select(*RUNNER_KEY, *ingest.ENTRY_OUT)


def ingest_results(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                   run_time: str = RUN_TIME) -> DataFrame:
    """Load every landed result page into the warehouse and return the merged runners.

    Running it again on the same pages leaves every table as it was.
    """
    wh = warehouse or new_output_dir(spark, "warehouse")
    seed_warehouse(spark, tables_dir, wh)
    load_result_pages(spark, landed_results(spark, tables_dir), wh, run_time)
    return merged_entries(spark, wh)


def upsert_races(spark: SparkSession, tables_dir: str, run_time: str = RUN_TIME,
                 warehouse: str | None = None) -> DataFrame:
    """Stored races merged with the races of the landed pages; writes only the touched months."""
    wh = warehouse or new_output_dir(spark, "warehouse")
    if not versions(spark, wh):
        schema = read_table(spark, tables_dir, "races").schema.add(ingest.SOURCE, RACE_SOURCE)
        adopt_tables(spark, wh, {"races": (table_path(tables_dir, "races"), schema)})
    valid = _valid(spark, tables_dir)
    races_in = reuse(ingest.first_incoming_races(
        valid.select(*RK, *normalize.ARRIVAL, *normalize.race_columns())))
    months = [r[0] for r in races_in.select(month_of()).distinct().collect()]
    if months:
        merged = ingest.upsert_races(read_version(spark, wh, "races", months=months), races_in, run_time)
        add_version(spark, wh, {"races": merged.withColumn(MONTH, month_of())}, {"races": months})
    out = race_rows(read_version(spark, wh, "races").drop(ingest.SOURCE))
    return out.select(*RK, *normalize.RACE_COLUMNS, "updated_at")


def load_versions(spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_time: str = RUN_TIME) -> DataFrame:
    """Load the landed pages year by year of their fetching, each as one version, and tell what each load did per month.

    Version 0 is the stored tables. Every version stays readable with
    ``merged_entries(spark, warehouse, version)``. A runner that a load brings
    counts as added, or as changed if it differs from all its newest stored rows, else as unchanged.
    """
    wh = warehouse or new_output_dir(spark, "warehouse")
    seed_warehouse(spark, tables_dir, wh)
    pages = landed_results(spark, tables_dir)
    items = normalize.typed_items(normalize.result_items(pages))
    items = reuse(items.where("_valid").drop("_valid"))
    reports = []
    for (year,) in pages.select(F.year("fetched_at").alias("year")).distinct().orderBy("year").collect():
        before = max(versions(spark, wh))
        valid = items.where(F.year("fetched_at") == year)
        brought = merge_facts(spark, valid, normalize.normalize_entries(valid), wh, run_time)
        months = [r[0] for r in brought.select(month_of()).distinct().collect()]
        if max(versions(spark, wh)) == before:
            add_version(spark, wh, {})  # a load without valid items is a version too
        if months:
            states = [read_version(spark, wh, "race_entries", version, months) for version in (before, None)]
            reports.append(reuse(ingest.load_report(*states, brought).select(F.lit(before + 1).alias("version"), "*")))
    schema = "version int, race_month date, added bigint, changed bigint, unchanged bigint, runners bigint"
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame([], schema)


def _refreshed(spark: SparkSession, warehouse: str | None, name: str, stored: DataFrame, rows: DataFrame,
               **counts: int) -> DataFrame:
    """Write a refreshed master table, with its row counts in ``<name>_report`` beside it, and read it back."""
    path = f"{warehouse or new_output_dir(spark, 'warehouse')}/{name}"
    rows.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    write_report(spark, f"{path}_report", rows_before=stored.count(), rows_after=written.count(), **counts)
    return written


def _chosen(rows: DataFrame, only: DataFrame | None, key: str) -> DataFrame:
    return rows if only is None else rows.join(only.select(F.col("id").alias(key)), key, "left_semi")


def _merged_horses(pages: DataFrame, stored: DataFrame, as_of: str, only: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Stored horses merged with the landed ones (or the chosen of them), and the landed rows.

    Statistics that were not sent again keep their stored values.
    """
    columns = ["name", "gender", "breed", "rank", "age"]
    basics = _chosen(normalize.normalize_horses(pages, as_of), only, "horse_id")
    basics = normalize.first_by(basics, ["horse_id"], ["fetched_at", "page", "pos"], columns)
    out = ingest.upsert_by_key(stored, basics, "horse_id", columns)
    # Statistics alone make no new horse, and change a chosen one only together with its record.
    with_record = out if only is None else basics
    stats = normalize.normalize_horse_stats(pages).join(with_record.select("horse_id"), "horse_id", "left_semi")
    out = ingest.upsert_by_key(out, stats, "horse_id", normalize.HORSE_STATS)
    return out.select("horse_id", *columns, *normalize.HORSE_STATS), basics


def _merged_jockeys(pages: DataFrame, stored: DataFrame, only: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    columns = ["name", *[c for c, _ in normalize.JOCKEY_COUNTS]]
    parsed = _chosen(normalize.normalize_jockeys(pages, trim=False), only, "jk_no")
    incoming = normalize.first_by(parsed, ["jk_no"], ["fetched_at", "page", "pos"], columns)
    return ingest.upsert_by_key(stored, incoming, "jk_no", columns).select("jk_no", *columns), incoming


def _merged_trainers(pages: DataFrame, stored: DataFrame, only: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    columns = normalize.TRAINER_COLUMNS[1:]
    parsed = _chosen(normalize.normalize_trainers(pages), only, "trainer_id")
    incoming = normalize.first_by(parsed, ["trainer_id"], ["fetched_at", "page", "pos"], columns)
    return ingest.upsert_by_key(stored, incoming, "trainer_id", columns).select(*normalize.TRAINER_COLUMNS), incoming


def refresh_horses(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                   warehouse: str | None = None) -> DataFrame:
    """Horse master refreshed from landed pages; statistics not re-sent keep their stored values."""
    stored = read_table(spark, tables_dir, "horses").drop("updated_at")
    return _refreshed(spark, warehouse, "horses", stored, _merged_horses(_profile_pages(spark, tables_dir), stored, as_of)[0])


def refresh_jockeys(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Jockey master refreshed from landed pages by jk_no; strings kept as sent."""
    pages = _profile_pages(spark, tables_dir)
    stored = read_table(spark, tables_dir, "jockeys").drop("updated_at")
    out, incoming = _merged_jockeys(pages, stored)
    return _refreshed(spark, warehouse, "jockeys", stored, out,
                      repeats_skipped=normalize.normalize_jockeys(pages, trim=False).count() - incoming.count())


def refresh_trainers(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Trainer master refreshed from landed pages by trainer_id; rows without id or name are dropped."""
    stored = read_table(spark, tables_dir, "trainers").drop("updated_at")
    return _refreshed(spark, warehouse, "trainers", stored, _merged_trainers(_profile_pages(spark, tables_dir), stored)[0])


def card_people(entries: DataFrame) -> DataFrame:
    """Everyone on the latest stored race day, as (kind, id)."""
    day = entries.where(F.col("race_date") == F.lit(latest_day(entries)).cast("date"))
    return reduce(DataFrame.unionByName, [day.select(F.lit(kind).alias("kind"), F.col(key).alias("id")) for kind, key in ingest.PEOPLE_KEYS])


def refresh_chosen(spark: SparkSession, tables_dir: str, chosen: DataFrame | None = None, masters: str | None = None,
                   as_of: str = AS_OF) -> DataFrame:
    """Refresh only chosen horses, jockeys and trainers, and tell what became of each.

    ``chosen`` has a kind ('horse', 'jockey' or 'trainer') and an id; by default
    it is everyone on the latest stored race day. The three tables are written
    as one new version under ``masters``, from where a later run goes on, so
    readers never see one table refreshed and another not. A record that was
    landed makes its id 'updated' or 'added'; ids without one are 'not_found'.
    """
    chosen = card_people(read_table(spark, tables_dir, "race_entries")) if chosen is None else chosen
    return refresh_masters(spark, tables_dir, chosen, masters or new_output_dir(spark, "masters"), as_of)


def refresh_masters(spark: SparkSession, tables_dir: str, chosen: DataFrame, root: str, as_of: str = AS_OF,
                    stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the masters with the ``chosen`` ones refreshed as the next version under ``root``; what became of each.

    ``stored`` are the masters so far; by default those of the newest version, or else of ``tables_dir``.
    """
    pages = _profile_pages(spark, tables_dir)
    chosen = reuse(chosen.select("kind", "id").where("id is not null").distinct())
    merges = {"horse": ("horses", "horse_id", "name", partial(_merged_horses, as_of=as_of)),
              "jockey": ("jockeys", "jk_no", "name", _merged_jockeys), "trainer": ("trainers", "trainer_id", "trainer_name", _merged_trainers)}
    written, report = {}, []
    for kind, (table, key, name, merge) in merges.items():
        held = stored[table] if stored else read_version(spark, root, table)
        held = read_table(spark, tables_dir, table).drop("updated_at") if held is None else held
        ids = chosen.where(F.col("kind") == kind)
        rows, incoming = merge(pages, held, only=ids)
        rows = reuse(rows)
        written[table] = rows.withColumn(MONTH, F.lit("all"))
        found = ids.join(incoming.select(F.col(key).alias("id"), F.lit(True).alias("_sent")), "id", "left") \
            .join(held.select(F.col(key).alias("id"), F.lit(True).alias("_held")), "id", "left") \
            .join(rows.select(F.col(key).alias("id"), F.col(name).alias("name")), "id", "left")
        status = F.when(F.col("_sent").isNull(), "not_found").when(F.col("_held"), "updated").otherwise("added")
        report.append(found.select("kind", "id", status.alias("status"), "name"))
    report = reuse(reduce(DataFrame.unionByName, report))
    add_version(spark, root, written)
    return report
