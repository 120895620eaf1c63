"""Continuous extraction of listing records from stored pages as they arrive.

The page table is read as a file stream; each micro-batch selects listing
pages and extracts their records, and the parquet file sink records every
committed batch in its own log, so a restarted query neither loses nor
repeats records. Record numbers depend on every earlier page, including
pages that arrive late, so they are assigned when the output is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.listings import RAW_COLUMNS, number_records
from quarry.sources.pages import page_records, select_pages

PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, status int, html string"


def run_listing_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    n_pages: int = 34,
    files_per_batch: int = 1,
) -> None:
    """Process every page file that has arrived under ``source``, then stop.

    Appends (page_id, pos, fields) records to the parquet table at
    ``output``; progress is kept under ``checkpoint``.
    """
    pages = spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    chosen = select_pages(pages, n_pages).select("page_id", "html")
    records = page_records(chosen).drop("text")
    query = (
        records.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_listing_records(spark: SparkSession, output: str) -> DataFrame:
    """The extracted records with row ids, as ``listing_extract`` returns them."""
    return number_records(spark.read.parquet(output)).select(*RAW_COLUMNS)
