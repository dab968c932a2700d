"""The streaming load resumes from its checkpoint and ends where a batch load ends."""

import uuid

from conftest import data_dir
from pyspark.sql import functions as F

from paddock.plans import ingest
from paddock.session import shared_dir
from paddock.sources.tables import read_table
from paddock.streaming import results


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restart_picks_up_only_new_pages(spark):
    tables = data_dir("odd")
    pages = read_table(spark, tables, "result_pages")
    base = f"{shared_dir(spark)}/paddock-test-stream-{uuid.uuid4().hex[:8]}"
    landing, checkpoint = f"{base}/landing", f"{base}/checkpoint"

    stream_wh = f"{base}/stream"
    ingest.seed_warehouse(spark, tables, stream_wh)
    pages.where(F.col("page") % 2 == 0).write.parquet(f"{landing}/part=0")
    results.start_result_stream(spark, landing, stream_wh, checkpoint).awaitTermination()
    pages.where(F.col("page") % 2 == 1).write.parquet(f"{landing}/part=1")
    results.start_result_stream(spark, landing, stream_wh, checkpoint).awaitTermination()
    streamed = rows(ingest.merged_entries(spark, stream_wh))

    batch_wh = f"{base}/batch"
    ingest.seed_warehouse(spark, tables, batch_wh)
    ingest.load_result_pages(spark, pages, batch_wh)
    assert streamed == rows(ingest.merged_entries(spark, batch_wh))
