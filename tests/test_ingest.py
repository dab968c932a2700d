"""Merges of landed result pages: reruns and batch order leave the same tables."""

import json
import uuid

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from paddock.operators import normalize
from paddock.plans import ingest
from paddock.session import reuse, shared_dir
from paddock.sources.tables import read_table
from paddock.sources import versions as stored_versions
from paddock.sources.versions import read_version


def fresh_warehouse(spark):
    return f"{shared_dir(spark)}/paddock-test-warehouse-{uuid.uuid4().hex[:8]}"


def snapshot(spark, wh):
    """The merged tables as sorted lists of rows (read now, before the next load rewrites files)."""
    entries = ingest.merged_entries(spark, wh)
    races = read_version(spark, wh, "races").drop("_src")
    return sorted(map(tuple, entries.collect()), key=repr), sorted(map(tuple, races.collect()), key=repr)


def same(a, b):
    return a == b


def test_rerun_and_batch_order_do_not_change_tables(spark):
    tables = data_dir("odd")
    pages = read_table(spark, tables, "result_pages")
    first = pages.where(F.col("page") % 2 == 1)
    second = pages.where(F.col("page") % 2 == 0)

    wh1 = fresh_warehouse(spark)
    ingest.seed_warehouse(spark, tables, wh1)
    ingest.load_result_pages(spark, first, wh1)
    ingest.load_result_pages(spark, second, wh1)
    e1, r1 = snapshot(spark, wh1)

    wh2 = fresh_warehouse(spark)
    ingest.seed_warehouse(spark, tables, wh2)
    ingest.load_result_pages(spark, second, wh2)
    ingest.load_result_pages(spark, first, wh2)
    e2, r2 = snapshot(spark, wh2)
    assert same(e1, e2) and same(r1, r2)

    ingest.load_result_pages(spark, pages, wh1)
    e3, r3 = snapshot(spark, wh1)
    assert same(e1, e3) and same(r1, r3)
    assert len({r[:4] for r in e1}) == len(e1)


def test_loading_pages_again_adds_nothing_to_quarantine(spark):
    pages = read_table(spark, data_dir("sf0.001"), "result_pages")
    items = normalize.result_items(pages).select(*normalize.PAGE_IDENTITY).limit(50)
    rejected = reuse(items.withColumn("meet_req", F.when(F.col("pos") > 3, F.col("meet_req"))).withColumn("reason", F.lit("missing_key")))
    path = fresh_warehouse(spark) + "/quarantine"
    for _ in range(2):
        ingest._quarantine(spark, path, rejected)
        assert spark.read.parquet(path).count() == 50


def test_accepted_rows_are_written_once(spark):
    target = fresh_warehouse(spark)
    out = ingest.reject_rows(spark, data_dir("odd"), output_dir=target)
    assert spark.read.parquet(f"{target}/accepted").count() == out.where("accepted").count() > 0


def test_backfilled_records_have_every_column(spark):
    records = [json.loads(r.record) for r in ingest.backfill_masters(spark, data_dir("sf0.01")).where("kind = 'horse'").collect()]
    assert records and len({frozenset(r) for r in records}) == 1 and "total_races" in records[0]


def test_statistics_alone_make_no_new_horse(spark):
    tables = data_dir("odd")
    out = ingest.refresh_horses(spark, tables)
    basics = normalize.normalize_horses(ingest._profile_pages(spark, tables), "2026-01-01").select("horse_id")
    known = read_table(spark, tables, "horses").select("horse_id").union(basics)
    assert out.join(known, "horse_id", "left_anti").count() == 0


def test_a_stopped_load_leaves_the_version_before(spark, monkeypatch):
    tables, wh = data_dir("odd"), fresh_warehouse(spark)
    ingest.seed_warehouse(spark, tables, wh)
    before = snapshot(spark, wh)

    def stopped(*_):
        raise InterruptedError
    pages = read_table(spark, tables, "result_pages")
    with monkeypatch.context() as patched:
        patched.setattr(stored_versions, "_publish", stopped)
        with pytest.raises(InterruptedError):
            ingest.load_result_pages(spark, pages, wh)
    assert snapshot(spark, wh) == before


def test_refreshes_report_their_row_counts(spark):
    tables, wh = data_dir("odd"), fresh_warehouse(spark)
    for _ in range(2):
        out = ingest.refresh_jockeys(spark, tables, wh)
    reports = spark.read.parquet(f"{wh}/jockeys_report").collect()
    stored = read_table(spark, tables, "jockeys").count()
    assert [(r.rows_before, r.rows_after) for r in reports] == [(stored, out.count())] * 2


def test_only_chosen_masters_are_refreshed(spark):
    tables, root = data_dir("odd"), fresh_warehouse(spark)
    stored = {r.horse_id: r for r in read_table(spark, tables, "horses").drop("updated_at").collect()}
    whole = {r.horse_id: r for r in ingest.refresh_horses(spark, tables).collect()}
    changed = sorted(i for i in whole if i in stored and tuple(whole[i]) != tuple(stored[i][c] for c in whole[i].__fields__))
    new, old = sorted(whole.keys() - stored.keys())[:3], changed[:3]
    assert new and old
    ids = [("horse", i) for i in [*new, *old, *old, "nobody"]] + [("jockey", None)]
    chosen = spark.createDataFrame(ids, "kind string, id string")
    for run, status in enumerate(("added", "updated")):
        report = {r.id: (r.status, r.name) for r in ingest.refresh_chosen(spark, tables, chosen, root).collect()}
        assert report == {i: (status, whole[i].name) for i in new} | {i: ("updated", whole[i].name) for i in old} | {"nobody": ("not_found", None)}
        now = {r.horse_id: r for r in read_version(spark, root, "horses", run).collect()}
        assert now.keys() == stored.keys() | set(new)
        assert all(tuple(r) == tuple((whole if i in new + old else stored)[i][c] for c in r.__fields__) for i, r in now.items())
    assert read_version(spark, root, "jockeys").count() == read_table(spark, tables, "jockeys").count()
