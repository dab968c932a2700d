"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest
from conftest import data_dir

from paddock.plans import features, ingest, prepare, reports, scoring, training
from paddock.plans.sql import reference_sql

TABLES = ["races", "race_entries", "horses", "jockeys", "trainers", "owners", "result_pages", "profile_pages",
          "prediction_log", "bet_ledger"]
SQL = reference_sql()


def job(name):
    for module in (features, prepare, scoring, reports, ingest, training):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t + '.parquet')}')")
    want = con.execute(SQL[name]).fetchall()
    got_df = job(name)(spark, tables)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(want)
    assert rows_of(got) == rows_of(want)
