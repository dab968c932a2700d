"""Written builds of the analysis table, brought up to date month by month."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import RUNNER_KEY
from paddock.operators import analysis, changes
from paddock.session import new_output_dir, reuse, shared_dir
from paddock.sources.tables import latest_runners, leading_columns, race_rows, read_table
from paddock.sources.versions import MONTH, add_version, files_stamp, month_of, read_version, version_note

INPUTS = ["race_entries", "races", "horses", "jockeys", "trainers"]
PREVIOUS = "2025-07-01 00:00:00"


def build_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where jobs look for a written analysis table of these tables."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/paddock/analysis/{key}"


def fitting_build(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """The written analysis rows, if no file of their tables changed since."""
    root = build_dir(spark, tables_dir)
    note = version_note(spark, root)
    if note is None or note != files_stamp(spark, tables_dir, INPUTS):
        return None
    return read_version(spark, root, "rows").select(*analysis.ANALYSIS_COLUMNS)


def write_build(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Write analysis rows as a new build that later jobs read, and read them back."""
    root, stamp = build_dir(spark, tables_dir), files_stamp(spark, tables_dir, INPUTS)
    add_version(spark, root, {"rows": rows.withColumn(MONTH, month_of())}, note=stamp)
    return read_version(spark, root, "rows").select(*analysis.ANALYSIS_COLUMNS)


def update_build(spark: SparkSession, tables: dict[str, DataFrame], root: str, stamp: str = "") -> list[str]:
    """Bring the analysis rows under ``root`` up to date with ``tables``; returns the months written anew.

    Beside the rows a build keeps narrow fingerprints of its inputs. Months of
    equal digests are taken as unchanged without comparing rows. In the others
    runners are compared one by one, and each change is followed to the later
    months that its horse, jockey and trainer reach. Only these are computed
    and written. Without an earlier build every month is.
    """
    entries, races, horses = tables["race_entries"], tables["races"], tables["horses"]
    digests = reuse(changes.month_digests({"race_entries": entries, "races": races, "horses": horses}))
    now = {(r["table"], r["month"]): tuple(r) for r in digests.collect()}
    stored = read_version(spark, root, "digests")
    before = {(r["table"], r["month"]): tuple(r) for r in stored.collect()} if stored is not None else {}
    differing = {key for key in now.keys() | before.keys() if now.get(key) != before.get(key)}
    if stored is not None and not differing:
        return []
    months = sorted({month for table, month in differing if table != "horses"})
    runners, race_side = latest_runners(leading_columns(entries, analysis.ENTRY_COLUMNS)), race_rows(races)
    touched = month_of().isin(months)
    prints = reuse(changes.runner_prints(latest_runners(entries.where(touched)), race_rows(races.where(touched))))
    horse_prints = horses.select("horse_id", F.xxhash64(*[c for c in horses.columns if c != "updated_at"]).alias("print")).withColumn(MONTH, F.lit("all"))
    if stored is not None:
        old = read_version(spark, root, "runners", months=months).withColumn(MONTH, month_of())
        changed = reuse(changes.changed_rows(old, prints, RUNNER_KEY))
        new_horses = changes.changed_rows(read_version(spark, root, "horses"), horse_prints.drop(MONTH), ["horse_id"])
        others = read_version(spark, root, "runners", without=months).withColumn(MONTH, month_of())
        reached = changes.reached_months(changed, new_horses.select("horse_id").distinct(), others.unionByName(prints))
    else:
        reached = months
    written = {"runners": prints, "horses": horse_prints, "digests": digests.withColumn(MONTH, F.lit("all"))}
    replaced = {"runners": months}
    if reached or stored is None:
        rows = analysis.analysis_rows(runners, race_side, horses, month_of().isin(reached) if stored is not None else None)
        written["rows"], replaced["rows"] = rows.withColumn(MONTH, month_of()), reached
    add_version(spark, root, written, replaced, note=stamp)
    return reached


def analysis_table_incremental(spark: SparkSession, tables_dir: str, previous: str | None = None) -> DataFrame:
    """Update a written analysis table, rebuilding only the months that changed inputs reach.

    ``previous`` is the folder of an earlier build. By default one is made
    first from the runners and races written before July 2025, as a run on that
    day would have left it. The result tells for every row whether its month was rebuilt.
    """
    root = previous or new_output_dir(spark, "analysis_builds")
    tables = {name: read_table(spark, tables_dir, name) for name in ("race_entries", "races", "horses")}
    if previous is None:
        then = F.col("updated_at") <= F.lit(PREVIOUS).cast("timestamp_ntz")
        update_build(spark, {n: t if n == "horses" else t.where(then) for n, t in tables.items()}, root)
    rebuilt = update_build(spark, tables, root, files_stamp(spark, tables_dir, INPUTS))
    rows = read_version(spark, root, "rows").select(*analysis.ANALYSIS_COLUMNS)
    return rows.withColumn("rebuilt", month_of().isin(rebuilt) if rebuilt else F.lit(False))
