"""Written builds of the analysis table against full computations."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from paddock.operators import analysis
from paddock.plans import builds, features, prepare
from paddock.session import new_output_dir, reuse
from paddock.sources.tables import latest_runners, race_rows, read_table
from paddock.sources.versions import add_version, month_of, read_version, versions


def _full(tables):
    return analysis.analysis_rows(latest_runners(tables["race_entries"]), race_rows(tables["races"]), tables["horses"])


def _difference(one, other):
    """Rows of either table that the other lacks."""
    one, other = reuse(one), reuse(other)
    return one.exceptAll(other).unionByName(other.exceptAll(one))


@pytest.fixture(scope="module")
def tables(spark):
    return {name: read_table(spark, data_dir("odd"), name).where("true") for name in ("race_entries", "races", "horses")}


def _corrected(tables):
    """A changed rank, a removed and an added runner, and a changed distance, all without a new updated_at."""
    entries, races, horses = (tables[n] for n in ("race_entries", "races", "horses"))
    busy = [r[0] for r in entries.where("final_rank > 0 and race_date between '2025-01-01' and '2025-06-30'").groupBy("horse_id")
            .count().orderBy(F.desc("count"), "horse_id").limit(3).collect()]
    corrected, removed, moved = busy
    of_period = F.col("race_date").between("2025-03-01", "2025-08-31")
    entries = entries.where(~((F.col("horse_id") == removed) & of_period))
    entries = entries.withColumn("final_rank", F.when((F.col("horse_id") == corrected) & of_period, 1).otherwise(F.col("final_rank")))
    new = entries.where(F.col("horse_id") == corrected).orderBy("race_date").limit(1).withColumn("horse_id", F.lit(moved))
    races = races.withColumn("race_distance", F.when(F.col("race_date").between("2025-07-01", "2025-07-31"), 999).otherwise(F.col("race_distance")))
    return {"race_entries": entries.unionByName(new), "races": races, "horses": horses}


def test_update_equals_a_full_build(spark, tables):
    root = new_output_dir(spark, "builds")
    assert builds.update_build(spark, tables, root)
    assert _difference(_full(tables), read_version(spark, root, "rows").select(*analysis.ANALYSIS_COLUMNS)).count() == 0
    assert builds.update_build(spark, tables, root) == []

    changed = _corrected(tables)
    rebuilt = builds.update_build(spark, changed, root)
    wanted, rows = _full(changed), read_version(spark, root, "rows").select(*analysis.ANALYSIS_COLUMNS)
    assert _difference(wanted, rows).count() == 0
    different = {r[0] for r in _difference(wanted, _full(tables)).select(month_of()).distinct().collect()}
    assert different and different <= set(rebuilt)
    stored = {r[0] for r in tables["race_entries"].select(month_of()).distinct().collect()}
    assert set(rebuilt) < stored

    horse = wanted.orderBy("horse_id").first()["horse_id"]
    aged = changed | {"horses": changed["horses"].withColumn("age", F.when(F.col("horse_id") == horse, 77).otherwise(F.col("age")))}
    months = builds.update_build(spark, aged, root)
    assert months == sorted(r[0] for r in aged["race_entries"].where(F.col("horse_id") == horse).select(month_of()).distinct().collect())
    assert _difference(_full(aged), read_version(spark, root, "rows").select(*analysis.ANALYSIS_COLUMNS)).count() == 0


def test_default_run_reports_the_rebuilt_months(spark, tables):
    out = builds.analysis_table_incremental(spark, data_dir("odd"))
    assert _difference(_full(tables), out.drop("rebuilt")).count() == 0
    flags = out.groupBy(month_of().alias("m")).agg(F.min("rebuilt").alias("low"), F.max("rebuilt").alias("high")).collect()
    assert all(r.low == r.high for r in flags) and {r.low for r in flags} == {True, False}


def test_jobs_read_the_written_table(spark):
    folder = data_dir("sf0.001")
    before = prepare.model_matrix(spark, folder)
    features.analysis_table(spark, folder)
    after = prepare.model_matrix(spark, folder)
    assert builds.fitting_build(spark, folder) is not None
    assert _difference(before, after).count() == 0


def test_versions_are_whole_and_stay_readable(spark):
    root = new_output_dir(spark, "versions")
    rows = spark.createDataFrame([("2025-01", 1), ("2025-02", 2)], "race_month string, n int")
    assert read_version(spark, root, "t") is None and versions(spark, root) == {}
    add_version(spark, root, {"t": rows, "u": rows})
    rows.write.parquet(f"{root}/versions/1-stopped/part")  # what a load that stopped halfway leaves
    assert add_version(spark, root, {"t": rows.where("n = 2").withColumn("n", F.lit(5))}, {"t": ["2025-01"]}) == 1
    assert [r.n for r in read_version(spark, root, "t").collect()] == [5]
    assert sorted(r.n for r in read_version(spark, root, "t", 0).collect()) == [1, 2]
    assert [r.n for r in read_version(spark, root, "u", months=["2025-02"]).collect()] == [2]
    assert read_version(spark, root, "u", without=["2025-01", "2025-02"]).count() == 0
