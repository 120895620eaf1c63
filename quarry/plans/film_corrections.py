"""Later corrections in the film files: the last valid line of an id replaces its stored values.

A load keeps the first valid line of every person, film and director. Files often repeat an id later
with better values. This job compares the stored rows with each id's last line, lists every value
that changed, and stores the corrected tables as a new version. Ids stay, so cast and directing rows
need no change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.film_store import WRITTEN, FilmStore
from quarry.plans.films import COLUMNS, checked_lines
from quarry.session import scratch_path, stored
from quarry.sources import film_files as ff

CORRECTED = ["person", "movie", "director"]
# Fields that are compared as numbers and shown as written.
SHOWN_AS = {"year": "year_text", "rank": "rank_text"}


def last_lines(table: str, lines: DataFrame) -> DataFrame:
    """The last valid line of every id, typed. A maximum per key, so repeats shrink before the shuffle."""
    valid = checked_lines(table, lines, WRITTEN.get(table, [])).where("reason is null").drop("reason")
    rest = [c for c in valid.columns if c != "id"]
    return valid.groupBy("id").agg(F.max(F.struct(*rest)).alias("last")).select("id", "last.*")


def changed_values(table: str, both: DataFrame) -> DataFrame:
    """(tbl, id, field, old_value, new_value, file_name, line_no) of ``both``: rows of structs ``old`` and ``new``."""
    fields = []
    for name in COLUMNS[table][1:]:
        shown = SHOWN_AS.get(name, name)
        differs = ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
        value = F.struct(F.lit(name).alias("field"), F.col(f"old.{shown}").alias("old_value"), F.col(f"new.{shown}").alias("new_value"))
        fields.append(F.when(differs, value))
    return both.select("new.id", F.explode(F.array_compact(F.array(*fields))).alias("change"), "new.file_name", "new.line_no").select(
        F.lit(table).alias("tbl"), "id", "change.*", "file_name", "line_no"
    )


def apply_corrections(store: FilmStore, lines: dict[str, DataFrame]) -> DataFrame:
    """Bring the store's people, films and directors up to the last of their ``lines``; every changed value.

    Readers see all three tables change at once. A second run over the same lines finds nothing to
    change and stores nothing.
    """
    changes, tables = [], {}
    for table in CORRECTED:
        old = store.rows(table)
        new = last_lines(table, lines[table]).select(*old.columns)
        both = old.select("id", F.struct(*old.columns).alias("old")).join(new.select("id", F.struct(*new.columns).alias("new")), "id", "left")
        both = stored(both, f"both-{table}")
        changes.append(changed_values(table, both.where("new is not null")))
        tables[table] = both.select(F.coalesce("new", "old").alias("row")).select("row.*")
    found = stored(reduce(DataFrame.unionByName, changes), "film-corrections")
    if not found.isEmpty():
        store.replace(tables)
    return found


def film_corrections_apply(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load people, films and directors, then apply their files' later corrections; every changed value."""
    store = FilmStore(spark, store_root or scratch_path(spark, "film-store"))
    lines = {name: df for name, df in ff.read_film_lines(spark, root).items() if name in CORRECTED}
    store.load(lines, "all")
    return apply_corrections(store, lines)
