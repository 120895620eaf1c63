"""Text files as line tables: (file_name, line_no, line).

Large files are read in blocks by many tasks. A line's number is its place in
its block plus the lines of the file's earlier blocks; only the block counts
are joined back, so no task sees a whole file.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored


# Line tables whose files are in Latin-1; their lines stay bytes.
LATIN1_TABLES = {"cast_lines"}
LINE_TABLES = ["person_lines", "movie_lines", "director_lines", "cast_lines", "direction_lines", "link_lines", "spam_rows"]


def _name_below(path: str) -> Column:
    """A file's path below ``path``, or its own name if ``path`` names it or is a pattern that does."""
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", re.split(r"[*?\[{]", path)[0])
    if folder != path and "*" in path:
        folder = folder.rpartition("/")[0]
    below = f"{folder.rstrip('/')}/"
    at = F.instr(file, below)
    return F.when(at > 0, F.substr(file, at + len(below))).otherwise(F.substring_index(file, "/", -1))


def text_lines(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Every line of the text files at ``path`` (a file, a folder or a pattern), numbered from 1.

    Only ``\\n`` ends a line. With ``binary`` a line is its raw bytes, for files
    that are not in UTF-8. ``file_name`` is the path below ``path``, so files of
    the same name in different folders stay apart.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    placed = lines.select(
        _name_below(path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("line"),
    )
    # written once: places hold only within one reading
    placed = stored(placed, "text-lines")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy("file_name", "block")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    return placed.join(blocks, ["file_name", "block"]).select(
        "file_name",
        (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"),
        F.col("line") if binary else F.col("line").cast("string").alias("line"),
    )


def read_line_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A line table under ``root``: stored as ``<table>.parquet``, or a folder ``<table>`` of text files."""
    place = f"{root.rstrip('/')}/{table}"
    try:
        return spark.read.parquet(f"{place}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return text_lines(spark, place, binary=table in LATIN1_TABLES)


def text_files_load(spark: SparkSession, root: str) -> DataFrame:
    """(tbl, file_name, line_no, line) of all text files in the folders of ``root`` that are named as line tables.

    Lines of Latin-1 files become text, each byte the character of its number.
    """
    parts = []
    for table in LINE_TABLES:
        latin1 = table in LATIN1_TABLES
        line = F.decode("line", "ISO-8859-1") if latin1 else F.col("line")
        lines = text_lines(spark, f"{root.rstrip('/')}/{table}", binary=latin1)
        parts.append(lines.select(F.lit(table).alias("tbl"), "file_name", "line_no", line.alias("line")))
    return reduce(DataFrame.unionByName, parts)
