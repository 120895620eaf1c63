"""Scans of the five film text files, kept one row per physical line.

A line table has ``file_name``, ``line_no`` (1-based) and ``line``; files are
read in file-name order and lines in line order, and every file opens with a
header line. Each scan strips the line of outer white space, splits it on
every comma with no quoting and casts fields by position. Parsing is plain
column arithmetic, so a scan is one narrow stage with the parquet reader's
filter and column pruning intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (
    is_decimal_integer,
    is_decimal_number,
    number_or_null,
    strip,
    to_bigint,
)
from quarry.sources.text_files import read_line_table

# The five film tables: name, their line table and the expected field count.
LINE_TABLES = {
    "person": "person_lines",
    "movie": "movie_lines",
    "director": "director_lines",
    "actsin": "cast_lines",
    "directs": "direction_lines",
}
MIN_FIELDS = {"person": 4, "movie": 4, "director": 3, "actsin": 3, "directs": 2}
# Load order of the document collection and of parents before children.
LOAD_ORDER = ["person", "movie", "director", "actsin", "directs"]


def read_film_lines(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five line tables, keyed by film table name."""
    return {name: read_line_table(spark, root, t) for name, t in LINE_TABLES.items()}


def data_lines(lines: DataFrame, latin1: bool = False) -> DataFrame:
    """Drop each file's header line and strip the text of outer white space.

    Latin-1 files are stored as bytes and decoded here.
    """
    text = F.decode(F.col("line"), "ISO-8859-1") if latin1 else F.col("line")
    return lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", strip(text).alias("text")
    )


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def person_fields(lines: DataFrame) -> DataFrame:
    """Person lines as raw text fields: id, fname, lname, gender."""
    f = _fields(F.col("text"))
    return data_lines(lines).select(
        "file_name",
        "line_no",
        F.size(f).alias("n_fields"),
        F.get(f, 0).alias("id_text"),
        F.get(f, 1).alias("fname"),
        F.get(f, 2).alias("lname"),
        F.get(f, 3).alias("gender"),
    )


def movie_fields(lines: DataFrame) -> DataFrame:
    """Movie lines as raw text fields.

    The id is the first field, year and rank the last two, and the title is
    everything between, rejoined with the commas it held.
    """
    f = _fields(F.col("text"))
    n = F.size(f)
    wide = n >= 4
    return data_lines(lines).select(
        "file_name",
        "line_no",
        n.alias("n_fields"),
        F.get(f, 0).alias("id_text"),
        F.when(wide, F.array_join(F.slice(f, 2, F.greatest(n - 3, F.lit(1))), ",")).alias(
            "name"
        ),
        F.when(wide, F.get(f, n - 2)).alias("year_text"),
        F.when(wide, F.get(f, n - 1)).alias("rank_text"),
        F.when(n > 4, F.slice(f, 2, F.greatest(n - 3, F.lit(1)))).alias("name_fragments"),
    )


def director_fields(lines: DataFrame) -> DataFrame:
    """Director lines as raw text fields: id, fname, lname."""
    f = _fields(F.col("text"))
    return data_lines(lines).select(
        "file_name",
        "line_no",
        F.size(f).alias("n_fields"),
        F.get(f, 0).alias("id_text"),
        F.get(f, 1).alias("fname"),
        F.get(f, 2).alias("lname"),
    )


def cast_fields(lines: DataFrame) -> DataFrame:
    """Latin-1 cast lines: two ids, then the rest of the line is the role."""
    head = F.split(F.col("text"), ",", 3)
    return data_lines(lines, latin1=True).select(
        "file_name",
        "line_no",
        F.size(head).alias("n_fields"),
        F.get(head, 0).alias("pid_text"),
        F.get(head, 1).alias("mid_text"),
        F.get(head, 2).alias("role_text"),
    )


def directs_fields(lines: DataFrame) -> DataFrame:
    """Directing lines as raw text fields: did, mid."""
    f = _fields(F.col("text"))
    return data_lines(lines).select(
        "file_name",
        "line_no",
        F.size(f).alias("n_fields"),
        F.get(f, 0).alias("did_text"),
        F.get(f, 1).alias("mid_text"),
    )


FIELD_READERS = {
    "person": person_fields,
    "movie": movie_fields,
    "director": director_fields,
    "actsin": cast_fields,
    "directs": directs_fields,
}

# Integer fields of each layout, which a parse check requires to be decimal.
ID_FIELDS = {
    "person": ["id_text"],
    "movie": ["id_text"],
    "director": ["id_text"],
    "actsin": ["pid_text", "mid_text"],
    "directs": ["did_text", "mid_text"],
}


def parse_ok(table: str) -> Column:
    """True for a line with all the fields of its layout, well formed."""
    cond = F.col("n_fields") >= MIN_FIELDS[table]
    for c in ID_FIELDS[table]:
        cond = cond & is_decimal_integer(F.col(c))
    if table == "movie":
        cond = (
            cond
            & is_decimal_integer(F.col("year_text"))
            & ((F.col("rank_text") == "") | is_decimal_number(F.col("rank_text")))
        )
    return cond


def person_scan(lines: DataFrame) -> DataFrame:
    """Typed person rows by position, no checks; a missing field is NULL."""
    return person_fields(lines).select(
        "file_name",
        "line_no",
        to_bigint(F.col("id_text")).alias("id"),
        "fname",
        "lname",
        "gender",
    )


def movie_scan(lines: DataFrame) -> DataFrame:
    """Typed movie rows; titles keep their commas exactly."""
    return movie_fields(lines).select(
        "file_name",
        "line_no",
        to_bigint(F.col("id_text")).alias("id"),
        "name",
        F.when(is_decimal_integer(F.col("year_text")), F.col("year_text").try_cast("int")).alias(
            "year"
        ),
        number_or_null(F.col("rank_text")).alias("rank"),
    )


def director_scan(lines: DataFrame) -> DataFrame:
    """Typed director rows by position, no checks."""
    return director_fields(lines).select(
        "file_name", "line_no", to_bigint(F.col("id_text")).alias("id"), "fname", "lname"
    )


def cast_scan(lines: DataFrame) -> DataFrame:
    """Typed cast rows; an empty role becomes one space, as it is part of the key."""
    return cast_fields(lines).select(
        "file_name",
        "line_no",
        to_bigint(F.col("pid_text")).alias("pid"),
        to_bigint(F.col("mid_text")).alias("mid"),
        F.when(F.col("role_text") == "", F.lit(" ")).otherwise(F.col("role_text")).alias("role"),
    )


def directs_scan(lines: DataFrame) -> DataFrame:
    """Typed directing rows by position, no checks."""
    return directs_fields(lines).select(
        "file_name",
        "line_no",
        to_bigint(F.col("did_text")).alias("did"),
        to_bigint(F.col("mid_text")).alias("mid"),
    )
