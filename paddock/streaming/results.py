"""Incremental loading of landed result pages with Structured Streaming.

New page files under the landing folder are picked up as they arrive; each
micro-batch is merged into the warehouse with the same order-independent merge
as the batch load, so the final tables do not depend on arrival order or batch
boundaries. There is no watermark: a correction of any age still applies. The
stream's checkpoint records which files were processed, and a re-executed
batch merges to the same rows, so a restart neither loses nor double-applies a
page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import ingest
from paddock.session import new_output_dir
from paddock.sources.tables import read_table

PAGE_SCHEMA = "feed string, meet int, month string, page int, body string, fetched_at timestamp_ntz"


def start_result_stream(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                        run_time: str = ingest.RUN_TIME, files_per_batch: int | None = None):
    """Start a stream that merges every newly landed result page file and stops when none are left."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(landing)

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest.load_result_pages(batch.sparkSession, batch, warehouse, run_time)

    return (pages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingest_results_stream(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                          run_time: str = ingest.RUN_TIME) -> DataFrame:
    """Load the landed result pages as a stream into a fresh warehouse and return the merged runners."""
    wh = warehouse or new_output_dir(spark, "warehouse")
    ingest.seed_warehouse(spark, tables_dir, wh)
    landing = f"{wh}/landing/result_pages"
    read_table(spark, tables_dir, "result_pages").write.mode("overwrite").parquet(landing)
    query = start_result_stream(spark, landing, wh, f"{wh}/_stream_checkpoint", run_time)
    query.awaitTermination()
    return ingest.merged_entries(spark, wh)
