"""Bestseller listings: stored pages -> raw records -> clean listings -> summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import price_from_text, year_from_text
from quarry.session import scratch_path
from quarry.sources.pages import LISTING_FIELDS, page_records, select_pages

RAW_COLUMNS = ["row_id", "page_id", "pos", *LISTING_FIELDS]
CLEAN_COLUMNS = [
    "row_id",
    "title",
    "author",
    "publication_year",
    "format",
    "current_price",
    "original_price",
]
# Pages per block when numbering records: running totals are taken over
# block totals (one small partition) and within blocks (one task per block).
PAGE_BLOCK = 1 << 16


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored pages table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/shop_pages.parquet")


def selected_pages(pages: DataFrame, n_pages: int = 34) -> DataFrame:
    """(page_id, listing, page_no, fetched_at) of pages 1 to n of every listing."""
    return select_pages(pages, n_pages).select("page_id", "listing", "page_no", "fetched_at")


def page_elements(pages: DataFrame) -> DataFrame:
    """(page_id, pos, text) of every record on every stored page, any status."""
    return page_records(pages).select("page_id", "pos", "text")


def number_records(records: DataFrame) -> DataFrame:
    """Add row_id: the record's position over pages by page_id, then pos.

    Computed as a running total of per-page record counts, in two levels so
    that no window spans all pages.
    """
    per_page = records.groupBy("page_id").agg(F.count("*").alias("_n")).withColumn(
        "_block", F.floor(F.col("page_id") / PAGE_BLOCK)
    )
    blocks = per_page.groupBy("_block").agg(F.sum("_n").alias("_bn"))
    block_start = blocks.withColumn(
        "_bstart", F.sum("_bn").over(Window.orderBy("_block")) - F.col("_bn")
    ).select("_block", "_bstart")
    page_start = (
        per_page.withColumn(
            "_pstart",
            F.sum("_n").over(Window.partitionBy("_block").orderBy("page_id")) - F.col("_n"),
        )
        .join(block_start, "_block")
        .select("page_id", (F.col("_bstart") + F.col("_pstart")).alias("_start"))
    )
    return records.join(page_start, "page_id").withColumn(
        "row_id", (F.col("_start") + F.col("pos")).cast("bigint")
    ).drop("_start")


def extract(pages: DataFrame, n_pages: int = 34, workdir: str | None = None) -> DataFrame:
    """Raw listing records of the selected pages, six nullable text fields each.

    Parsing is the costly step and numbering reads the records twice (counts,
    then rows), so the parsed records are written once as parquet under
    ``workdir`` (default: a fresh folder under the checkpoint directory) and
    both reads use that table.
    """
    spark = pages.sparkSession
    target = workdir or scratch_path(spark, "listing-records")
    chosen = select_pages(pages, n_pages).select("page_id", "html")
    page_records(chosen).drop("text").write.mode("overwrite").parquet(target)
    return number_records(spark.read.parquet(target)).select(*RAW_COLUMNS)


def clean(raw: DataFrame) -> DataFrame:
    """Year from the date, numeric prices, and rows with any NULL field dropped."""
    typed = raw.select(
        "row_id",
        "title",
        "author",
        year_from_text(F.col("publication_date")).alias("publication_year"),
        "format",
        price_from_text(F.col("current_price")).alias("current_price"),
        price_from_text(F.col("original_price")).alias("original_price"),
    )
    return typed.na.drop("any", subset=CLEAN_COLUMNS[1:])


def recent(clean_rows: DataFrame, since: int = 2022) -> DataFrame:
    """(row_id, title, author, current_price) of listings published in or after ``since``."""
    return clean_rows.where(F.col("publication_year") >= since).select(
        "row_id", "title", "author", "current_price"
    )


def mean_price_by_year(clean_rows: DataFrame) -> DataFrame:
    """Mean current price per publication year, in year order."""
    return (
        clean_rows.groupBy("publication_year")
        .agg(F.avg("current_price").alias("mean_price"))
        .orderBy("publication_year")
    )


def price_histogram(clean_rows: DataFrame, bins: int = 10, col: str = "current_price") -> DataFrame:
    """Equal-width histogram from min to max, the last bin closed; empty bins kept.

    When min equals max the range is widened by 0.5 on each side.
    """
    spark = clean_rows.sparkSession
    stats = clean_rows.agg(F.min(col).alias("_lo0"), F.max(col).alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # One aggregated row: broadcasting it is bounded by construction.
    s = F.broadcast(stats)
    x = F.col(col)
    guess = F.floor((x - F.col("_lo")) / F.col("_w")).cast("int")
    low_edge = F.col("_lo") + guess * F.col("_w")
    high_edge = F.col("_lo") + (guess + 1) * F.col("_w")
    exact = F.when(x < low_edge, guess - 1).when(x >= high_edge, guess + 1).otherwise(guess)
    counts = (
        clean_rows.select(col)
        .crossJoin(s)
        .select(F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1)).alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("n"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(s)
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo_edge"),
            (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi_edge"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .where(F.col("lo_edge").isNotNull())
    )


def price_scatter(clean_rows: DataFrame) -> DataFrame:
    """Distinct (current_price, original_price) points with their row counts."""
    return clean_rows.groupBy("current_price", "original_price").agg(F.count("*").alias("n"))


def price_quantiles(clean_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per format: exact count and approximate quartiles of current price.

    ``percentile_approx`` keeps a mergeable sketch per group, so a format
    holding most rows is summarised map-side; its rank error is at most
    n / accuracy.
    """
    q = F.percentile_approx("current_price", [0.25, 0.5, 0.75], accuracy)
    return (
        clean_rows.groupBy("format")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("format", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


def write_indexed_csv(df: DataFrame, path: str, index: str = "row_id") -> None:
    """CSV with a header whose first, unnamed column holds ``index``.

    Fields are quoted only where needed, quotes are doubled, and spaces are
    written as they are.
    """
    cols = [F.col(index).alias("")] + [F.col(c) for c in df.columns if c != index]
    (
        df.orderBy(index)
        .select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
