"""The key-checked film tables: person, movie, director, actsin and directs.

Each data line of the five film files is rejected for the first rule it
breaks, in this order:

* ``parse``: fewer fields than the layout, an id or year that is not a
  decimal integer, or a rank that is neither empty nor a number;
* ``range``: an id outside signed 32 bits;
* ``length``: fname or lname over 30 characters, or gender over 15, after
  cutting blanks beyond the limit (which is how the value is stored);
* ``orphan``: a cast or directing row whose person, film or director is not
  among the accepted parents;
* ``duplicate``: its primary key was already accepted from an earlier line.

Otherwise the line is accepted. A rejected line claims no key, so a later
valid line with the same key is accepted. Lines are ordered by file name,
then line number. Everything here is lazy; the loader in
``quarry.plans.film_store`` writes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import cut_trailing_spaces, in_int32, too_long
from quarry.operators.constraints import first_per_key, first_reason, missing_parents
from quarry.sources import film_files as ff

NAME_LIMIT = 30
GENDER_LIMIT = 15
KEYS = {
    "person": ["id"],
    "movie": ["id"],
    "director": ["id"],
    "actsin": ["pid", "mid", "role"],
    "directs": ["did", "mid"],
}
COLUMNS = {
    "person": ["id", "fname", "lname", "gender"],
    "movie": ["id", "name", "year", "rank"],
    "director": ["id", "fname", "lname"],
    "actsin": ["pid", "mid", "role"],
    "directs": ["did", "mid"],
}
# Typed schemas of the stored tables.
SCHEMAS = {
    "person": "id BIGINT, fname STRING, lname STRING, gender STRING",
    "movie": "id BIGINT, name STRING, year INT, rank DOUBLE",
    "director": "id BIGINT, fname STRING, lname STRING",
    "actsin": "pid BIGINT, mid BIGINT, role STRING",
    "directs": "did BIGINT, mid BIGINT",
}
REJECT_SCHEMA = "tbl STRING, file_name STRING, line_no BIGINT, reason STRING"
REASONS = ["parse", "range", "length", "orphan", "duplicate"]


def checked_lines(table: str, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of one film file with the first failing column rule.

    Columns: file_name, line_no, the table's columns, the raw text fields
    named by ``keep``, reason (parse, range, length or NULL).
    """
    raw = ff.FIELD_READERS[table](lines)
    fits = [in_int32(F.col(c)) for c in ff.ID_FIELDS[table]]
    rules = [("parse", ff.parse_ok(table)), ("range", reduce(lambda a, b: a & b, fits))]
    if table in ("person", "director"):
        long_ = too_long(F.col("fname"), NAME_LIMIT) | too_long(F.col("lname"), NAME_LIMIT)
        if table == "person":
            long_ = long_ | too_long(F.col("gender"), GENDER_LIMIT)
        rules.append(("length", ~long_))
    reason = first_reason(rules).alias("reason")

    if table == "person":
        cols = [
            F.col("id_text").try_cast("bigint").alias("id"),
            cut_trailing_spaces(F.col("fname"), NAME_LIMIT).alias("fname"),
            cut_trailing_spaces(F.col("lname"), NAME_LIMIT).alias("lname"),
            cut_trailing_spaces(F.col("gender"), GENDER_LIMIT).alias("gender"),
        ]
    elif table == "movie":
        cols = [
            F.col("id_text").try_cast("bigint").alias("id"),
            F.col("name"),
            F.col("year_text").try_cast("int").alias("year"),
            F.when(F.col("rank_text") != "", F.col("rank_text").try_cast("double")).alias("rank"),
        ]
    elif table == "director":
        cols = [
            F.col("id_text").try_cast("bigint").alias("id"),
            cut_trailing_spaces(F.col("fname"), NAME_LIMIT).alias("fname"),
            cut_trailing_spaces(F.col("lname"), NAME_LIMIT).alias("lname"),
        ]
    elif table == "actsin":
        cols = [
            F.col("pid_text").try_cast("bigint").alias("pid"),
            F.col("mid_text").try_cast("bigint").alias("mid"),
            F.when(F.col("role_text") == "", F.lit(" ")).otherwise(F.col("role_text")).alias("role"),
        ]
    else:
        cols = [
            F.col("did_text").try_cast("bigint").alias("did"),
            F.col("mid_text").try_cast("bigint").alias("mid"),
        ]
    return raw.select("file_name", "line_no", *cols, *keep, reason)


@dataclass
class FilmTables:
    """Accepted rows of the five tables and every rejected line with its reason.

    ``person`` .. ``directs`` carry file_name and line_no of the line each row
    came from; ``rejects`` has tbl, file_name, line_no, reason; ``lines``
    has tbl, file_name, line_no for every data line read; ``outcomes`` maps
    each table to all its lines with the table's columns and the final reason
    (NULL when accepted).
    """

    person: DataFrame
    movie: DataFrame
    director: DataFrame
    actsin: DataFrame
    directs: DataFrame
    rejects: DataFrame
    lines: DataFrame
    outcomes: dict[str, DataFrame]

    def table(self, name: str) -> DataFrame:
        """The accepted rows of one table, with only its own columns."""
        return getattr(self, name).select(*COLUMNS[name])


def _table_outcome(
    table: str,
    checked: DataFrame,
    parents: list[tuple[str, DataFrame, str, str]] | None,
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, every line with its final reason) for one table.

    All lines of a key share their parents, so the first line per key is found
    before the parents are joined, and a film with very many cast lines
    reaches these joins without its repeats.
    """
    invalid = checked.where(F.col("reason").isNotNull())
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    accepted = firsts = first_per_key(valid, KEYS[table])
    orphan = F.lit(False)
    if parents:
        accepted = missing_parents(firsts, parents).where(F.col("missing").isNull()).drop("missing")
        valid = missing_parents(valid, parents)
        orphan = F.col("missing").isNotNull()
    flags = firsts.select("file_name", "line_no", F.lit(True).alias("_first"))
    reason = F.when(orphan, "orphan").when(F.col("_first").isNull(), "duplicate")
    decided = valid.join(flags, ["file_name", "line_no"], "left").withColumn("reason", reason)
    return accepted, invalid.unionByName(decided.select(*invalid.columns))


# Cast lines meet their films first: the shuffle for the people that follows frees Spark to split
# a film with very many lines, which it can't do when a grouping reuses the film join's partitions.
BRIDGES = {
    "actsin": [("movie", "mid"), ("person", "pid")],
    "directs": [("director", "did"), ("movie", "mid")],
}


def table_outcome(
    table: str,
    checked: DataFrame,
    parent_ids: Callable[[str], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, every line with its final reason) of one film table's ``checked_lines``.

    ``parent_ids`` gives the ids of a parent table.
    """
    parents = [(p, parent_ids(p), col, "id") for p, col in BRIDGES[table]] if table in BRIDGES else None
    return _table_outcome(table, checked, parents)


def with_parents(table: str, checked: DataFrame, arrival: Column, parents: Callable[[str], DataFrame]) -> DataFrame:
    """``checked_lines`` with their arrival, and reason ``orphan`` where a parent is absent or arrives later.

    ``parents`` gives (id, since) of a parent table: its accepted ids and when they arrived.
    """
    rows = checked.withColumn("arrival", arrival)
    present = F.lit(True)
    for parent, col in BRIDGES.get(table, []):
        ids = parents(parent).groupBy(F.col("id").alias(col)).agg(F.min("since").alias(f"{parent}_since"))
        rows = rows.join(ids, col, "left")
        present = present & F.coalesce(F.col(f"{parent}_since") <= F.col("arrival"), F.lit(False))
    reason = F.coalesce("reason", F.when(~present, "orphan"))
    return rows.withColumn("reason", reason).select(*checked.columns, "arrival")


def without_repeats(table: str, rows: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """Every line of ``with_parents`` with its final reason: the first to arrive of those left takes the key.

    Keys in ``stored_keys`` count as taken. ``rows`` is read twice, so it should be a stored table.
    """
    free = rows.where("reason is null")
    if stored_keys is not None:
        free = free.join(stored_keys, KEYS[table], "left_anti")
    first = F.min(F.struct("arrival", "file_name", "line_no")).alias("first")
    firsts = free.groupBy(*KEYS[table]).agg(first).select("first.file_name", "first.line_no", F.lit(True).alias("_first"))
    reason = F.coalesce("reason", F.when(F.col("_first").isNull(), "duplicate"))
    return rows.join(firsts, ["file_name", "line_no"], "left").withColumn("reason", reason).drop("arrival", "_first")


def build_film_tables(lines: dict[str, DataFrame]) -> FilmTables:
    """Check and key the five film files, parents before children.

    ``lines`` maps table names to line tables. Accepted rows come straight
    from the key aggregate, the cheapest plan for a question over the tables.
    """
    accepted: dict[str, DataFrame] = {}
    outcomes: dict[str, DataFrame] = {}
    for table in ff.LOAD_ORDER:
        accepted[table], outcomes[table] = table_outcome(
            table, checked_lines(table, lines[table]), lambda name: accepted[name].select("id")
        )

    rejects = None
    seen = None
    for table in ff.LOAD_ORDER:
        o = outcomes[table]
        r = o.where(F.col("reason").isNotNull()).select(
            F.lit(table).alias("tbl"), "file_name", "line_no", "reason"
        )
        s_ = o.select(F.lit(table).alias("tbl"), "file_name", "line_no")
        rejects = r if rejects is None else rejects.unionByName(r)
        seen = s_ if seen is None else seen.unionByName(s_)
    return FilmTables(**accepted, rejects=rejects, lines=seen, outcomes=outcomes)


def film_tables(spark: SparkSession, root: str) -> FilmTables:
    """The accepted film tables from the line tables stored under ``root``."""
    return build_film_tables(ff.read_film_lines(spark, root))


def load_counts(tables: FilmTables) -> DataFrame:
    """Per table: lines read, accepted, and rejects by reason.

    Accepted plus all rejects equals the lines read.
    """
    reason = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    parts = [tables.outcomes[name].select(F.lit(name).alias("tbl"), reason) for name in ff.LOAD_ORDER]
    return counts_from_outcomes(reduce(DataFrame.unionByName, parts))


def counts_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Pivot (tbl, outcome) rows, one per line, into one count row per table."""
    names = ["accepted", *REASONS]
    counts = outcomes.groupBy("tbl").agg(
        F.count("*").alias("lines"), *[F.count(F.when(F.col("outcome") == n, 1)).alias(n) for n in names]
    )
    tbls = outcomes.sparkSession.createDataFrame([(t,) for t in ff.LOAD_ORDER], "tbl string")
    return tbls.join(counts, "tbl", "left").na.fill(0, ["lines", *names])
