"""Each book's way through the repeated crawls of a bestseller listing.

A history holds what is needed to go on with it: earliest and latest sighting, best places, and the
days. Histories of any parts of the pages merge into that of all of them, in any order, so a new
crawl is added without reading old pages again, and pages stored late or twice change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.listings import read_pages
from quarry.sources.pages import page_records, select_pages

BOOK = ["listing", "title", "author"]


def book_history(pages: DataFrame) -> DataFrame:
    """One row per listing and book on ``pages``: first, last, best, latest, days.

    ``best`` is the best (page_no, pos) ever, ``latest`` the best of the last fetch. ``days`` lists
    the UTC days, as numbers, so it grows with the days of crawling only.
    """
    chosen = select_pages(pages)
    records = page_records(chosen.select("page_id", "html")).where("title is not null").select("page_id", "title", "author", "pos")
    seen = records.join(chosen.select("page_id", "listing", "page_no", "fetched_at"), "page_id")
    return seen.groupBy(*BOOK).agg(
        F.min("fetched_at").alias("first"),
        F.min(F.struct("page_no", "pos")).alias("best"),
        F.max(F.struct(F.col("fetched_at").alias("at"), (-F.col("page_no")).alias("page_no"), (-F.col("pos")).alias("pos"))).alias("latest"),
        F.collect_set(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")).alias("days"),
    )


def merged_histories(*histories: DataFrame) -> DataFrame:
    """The history of all pages behind ``histories``."""
    return reduce(DataFrame.unionByName, histories).groupBy(*BOOK).agg(
        F.min("first").alias("first"),
        F.min("best").alias("best"),
        F.max("latest").alias("latest"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
    )


def history_report(history: DataFrame) -> DataFrame:
    """When each book was listed, on how many days, and its best and latest place."""
    return history.select(
        *BOOK,
        F.col("first").alias("first_seen"),
        F.col("latest.at").alias("last_seen"),
        F.size("days").cast("bigint").alias("days"),
        F.col("best.page_no").alias("best_page"),
        F.col("best.pos").alias("best_pos"),
        (-F.col("latest.page_no")).alias("last_page"),
        (-F.col("latest.pos")).alias("last_pos"),
    )


def bestseller_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of every book in all stored bestseller pages."""
    return history_report(book_history(read_pages(spark, root)))
