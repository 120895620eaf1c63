"""Listing jobs as entry points taking a session and the folder of stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import listings as L
from quarry.session import scratch_path


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return L.clean(L.extract(L.read_pages(spark, root)))


def listing_pages_select(spark: SparkSession, root: str) -> DataFrame:
    """Pages 1 to 34 of every listing with listing and page number."""
    return L.selected_pages(L.read_pages(spark, root))


def listing_page_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every record element of every stored page with its text."""
    return L.page_elements(L.read_pages(spark, root))


def listing_extract(spark: SparkSession, root: str, csv_dir: str | None = None) -> DataFrame:
    """Raw listing records of the selected pages, also written as indexed CSV."""
    raw = L.extract(L.read_pages(spark, root))
    target = csv_dir or scratch_path(spark, "listing-raw")
    L.write_indexed_csv(raw, target)
    return raw


def listing_clean(spark: SparkSession, root: str, csv_dir: str | None = None) -> DataFrame:
    """Clean listings, also written as indexed CSV."""
    rows = _clean(spark, root)
    L.write_indexed_csv(rows, csv_dir or scratch_path(spark, "listing-clean"))
    return rows


def recent_listings(spark: SparkSession, root: str, csv_dir: str | None = None) -> DataFrame:
    """Clean listings from 2022 on, also written as indexed CSV."""
    rows = L.recent(_clean(spark, root), 2022)
    L.write_indexed_csv(rows, csv_dir or scratch_path(spark, "listing-recent"))
    return rows


def mean_price_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean current price per publication year."""
    return L.mean_price_by_year(_clean(spark, root))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histogram of current prices."""
    return L.price_histogram(_clean(spark, root))


def price_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Current against original price as weighted points."""
    return L.price_scatter(_clean(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles per format."""
    return L.price_quantiles(_clean(spark, root))
