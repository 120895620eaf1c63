"""Scan of a whitespace-separated link list (one ``src dst`` pair per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip

# Two decimal integers separated by spaces or tabs, nothing else.
LINK_LINE = r"^([+-]?[0-9]+)[ \t]+([+-]?[0-9]+)$"


def link_scan(lines: DataFrame) -> DataFrame:
    """Typed links (file_name, line_no, src, dst) from the valid lines.

    Empty lines, lines with one field or a non-numeric field, and ``#``
    comments are ignored. Repeated links and self-links stay.
    """
    text = strip(F.col("line"))
    parsed = lines.select(
        "file_name",
        "line_no",
        F.regexp_extract(text, LINK_LINE, 1).try_cast("bigint").alias("src"),
        F.regexp_extract(text, LINK_LINE, 2).try_cast("bigint").alias("dst"),
    )
    return parsed.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def links(lines: DataFrame) -> DataFrame:
    """Just (src, dst) for each valid link line."""
    return link_scan(lines).select("src", "dst")
