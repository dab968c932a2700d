"""Tables kept by month under numbered versions.

A version is a short list that names, for every table and month, the folder
with its rows. A load writes the months it changes to new folders and its list
last, so readers see all of a load or nothing of it, no month is written
twice, and earlier versions stay readable. One writer at a time may add versions to a folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONTH = "race_month"
REST = "*"
_LIST = "table string, month string, folder string, schema string, note string"
_ENTRY = Row("table", "month", "folder", "schema", "note")


def month_of(date_col: str = "race_date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of the shared storage; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Numbers of the complete versions under ``root``, each with its list's folder."""
    found = {}
    for name in _names(spark, f"{root}/versions"):
        if "_SUCCESS" in _names(spark, f"{root}/versions/{name}"):  # written when the list is whole
            number = int(name.split("-")[0])
            if number in found:
                raise ValueError(f"two loads wrote version {number} of {root}")
            found[number] = f"{root}/versions/{name}"
    return found


def _listed(spark: SparkSession, root: str, version: int | None) -> list:
    known = versions(spark, root)
    if not known and version is None:
        return []
    return spark.read.schema(_LIST).parquet(known[max(known) if version is None else version]).collect()


def version_note(spark: SparkSession, root: str, version: int | None = None) -> str | None:
    """What the writer noted with a version (the newest by default); None where there is none."""
    return next((row["note"] for row in _listed(spark, root, version)), None)


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None,
                 months: list[str] | None = None, without: list[str] | None = None) -> DataFrame | None:
    """A table as of a version (the newest by default); None if that version doesn't have it.

    ``months`` and ``without`` choose months, so that the others' folders are not opened.
    """
    rows = [r for r in _listed(spark, root, version) if r["table"] == table]
    if not rows:
        return None
    schema = StructType.fromJson(json.loads(rows[0]["schema"]))
    own = {r["month"]: r["folder"] for r in rows if r["month"] not in (None, REST)}
    wanted = [m for m in own if (months is None or m in months) and (without is None or m not in without)]
    folders = [own[m] for m in wanted if own[m]]
    found = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    for rest in (r["folder"] for r in rows if r["month"] == REST):
        month = F.coalesce(month_of(), F.lit(""))
        base = spark.read.schema(schema).parquet(rest).where(~month.isin([*own, *(without or [])]))
        if months is not None:
            # Bounds on the date itself reach the file reader, which skips other years' row groups.
            first, last = min(months, default="9999-12"), max(months, default="0001-01")
            base = base.where(month.isin(months) & (F.col("race_date") >= f"{first}-01") & (F.col("race_date") <= F.last_day(F.lit(f"{last}-01"))))
        found = found.unionByName(base) if folders else base
    return found


def adopt_tables(spark: SparkSession, root: str, tables: dict[str, tuple[str, StructType]]) -> int:
    """Make stored tables (path and schema) the next version without copying them.

    They are read where they are, but for the months that later versions
    replace, so their files must stay as they are. Columns that the files lack are null.
    """
    return _publish(spark, root, [_ENTRY(name, REST, path, schema.json(), "") for name, (path, schema) in tables.items()])


def add_version(spark: SparkSession, root: str, tables: dict[str, DataFrame], replaced: dict[str, list[str]] | None = None,
                note: str = "") -> int:
    """Write new rows (with their ``race_month``) and make them the next version; returns its number.

    Months in ``replaced`` and those that a table's rows have are taken from
    these rows, all others from the version before. A table not in
    ``replaced`` is replaced whole.
    """
    kept, load = _listed(spark, root, None), uuid.uuid4().hex[:12]
    for name, rows in tables.items():
        out = f"{root}/data/{load}/{name}"
        if "race_date" in rows.columns:
            rows = rows.repartitionByRange("race_date")  # a month spreads over as many tasks as its size needs
        rows.write.partitionBy(MONTH).parquet(out)
        months = {part.split("=")[1]: f"{out}/{part}" for part in _names(spark, out) if part.startswith(MONTH)}
        if replaced is not None and name in replaced:
            months = dict.fromkeys(replaced[name]) | months
            kept = [r for r in kept if r["table"] != name or r["month"] is not None and r["month"] not in months]
        else:
            kept = [r for r in kept if r["table"] != name]
        schema = rows.drop(MONTH).schema.json()
        kept += [_ENTRY(name, month, folder, schema, "") for month, folder in {None: None, **months}.items()]
    return _publish(spark, root, [_ENTRY(*tuple(r)[:4], note) for r in kept])


def _publish(spark: SparkSession, root: str, entries: list) -> int:
    number = max(versions(spark, root), default=-1) + 1
    spark.createDataFrame(entries, _LIST).coalesce(1).write.parquet(f"{root}/versions/{number}-{uuid.uuid4().hex[:8]}")
    return number


def files_stamp(spark: SparkSession, folder: str, tables: list[str]) -> str:
    """A value that changes when a file of the tables is added, removed or written anew; opens no file."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{table}/{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()
