"""Durable, key-checked film tables that are loaded batch by batch.

Layout under the store's root folder:

* ``person``, ``movie``, ``director``, ``actsin``, ``directs``: every line of the table's files as a
  typed row with its line and reject reason, partitioned by ``batch`` and ``accepted``;
* ``_batches``: the manifest, one row per (batch, tbl, file_name) loaded;
* ``corrected``: whole corrected tables, one folder for each version, and ``_versions``, which lists
  the finished versions with the batches they hold.

A batch writes each table once, parents first, and children check their keys against what was
written. Its manifest rows come last, and readers see only batches in the manifest, so a batch that
stopped half-way is invisible; another attempt has a name of its own. Files already in the manifest
are skipped, so a rerun over loaded files adds nothing. A new version of the tables appears in the
same way, as a whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.films import (
    COLUMNS,
    KEYS,
    SCHEMAS,
    FilmTables,
    checked_lines,
    counts_from_outcomes,
    with_parents,
    without_repeats,
)
from quarry.session import spread, stored
from quarry.sources.film_files import LOAD_ORDER

MANIFEST_SCHEMA = "tbl STRING, file_name STRING"
VERSION_SCHEMA = "version STRING, place INT, batch STRING"
# Numbers as written in their line, which a report of changed values shows.
WRITTEN = {"movie": ["year_text", "rank_text"]}


class FilmStore:
    """The five film tables and their rejected lines under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ensure_tables()

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema(self, name: str) -> str:
        """Columns of a table's stored rows, without its partitions."""
        if name == "_batches":
            return MANIFEST_SCHEMA
        if name == "_versions":
            return VERSION_SCHEMA
        written = "".join(f", {c} STRING" for c in WRITTEN.get(name, []))
        return f"file_name STRING, line_no BIGINT, {SCHEMAS[name]}{written}"

    def ensure_tables(self) -> None:
        """Create the typed tables and the manifests if absent. The last one made tells that all are there."""
        names = [*LOAD_ORDER, "_batches", "_versions"]
        try:
            self.spark.read.schema(VERSION_SCHEMA).parquet(self._path(names[-1]))
        except AnalysisException:
            for name in names:
                self.spark.createDataFrame([], self._schema(name)).write.mode("ignore").parquet(self._path(name))

    def _raw(self, name: str) -> DataFrame:
        parts = ", batch STRING" if name == "_batches" else ", reason STRING, batch STRING, accepted BOOLEAN"
        return self.spark.read.schema(self._schema(name) + parts).parquet(self._path(name))

    def committed_batches(self) -> list[str]:
        """Batch ids in the manifest (one row per batch reaches the driver)."""
        return sorted(r[0] for r in self._raw("_batches").where("batch is not null").select("batch").distinct().collect())

    def lines(self, name: str, batches: Sequence[str] | None = None) -> DataFrame:
        """Every loaded line of one table: its typed row, file_name, line_no, reason and ``accepted``."""
        batches = self.committed_batches() if batches is None else list(batches)
        return self._raw(name).where(F.col("batch").isin(batches)).drop("batch")

    def _version(self) -> tuple[str | None, set[str]]:
        """The newest finished version of the corrected tables and the batches it holds."""
        listed = self.spark.read.schema(VERSION_SCHEMA).parquet(self._path("_versions"))
        place = listed.agg(F.max("place")).first()[0]
        rows = [] if place is None else listed.where(F.col("place") == place).collect()
        return (rows[0]["version"], {r["batch"] for r in rows}) if rows else (None, set())

    def rows(self, name: str, batches: Sequence[str] | None = None) -> DataFrame:
        """Accepted rows of one table as last corrected, each with the line that its values come from."""
        batches = self.committed_batches() if batches is None else list(batches)
        columns = ["file_name", "line_no", *COLUMNS[name], *WRITTEN.get(name, [])]
        version, held = self._version() if name in ("person", "movie", "director") else (None, set())
        found = self.lines(name, [b for b in batches if b not in held]).where("accepted").select(*columns)
        if version is None:
            return found
        corrected = self.spark.read.schema(self._schema(name)).parquet(f"{self.root}/corrected/{version}/{name}")
        return corrected.select(*columns).unionByName(found)

    def table(self, name: str, batches: Sequence[str] | None = None) -> DataFrame:
        """Accepted rows of one table, from committed batches only."""
        return self.rows(name, batches).select(*COLUMNS[name])

    def loaded_files(self) -> DataFrame:
        """(tbl, file_name) of every file already loaded."""
        return self._raw("_batches").select("tbl", "file_name")

    def register_views(self) -> None:
        """Make the loaded tables known to SQL under their own names; call again after a load."""
        batches = self.committed_batches()
        for name in LOAD_ORDER:
            self.table(name, batches).createOrReplaceTempView(name)

    def load(self, lines: dict[str, DataFrame], batch: str, arrival: Column | None = None) -> FilmTables:
        """Load the given line tables as one batch, skipping files already loaded.

        Keys stored by earlier batches count as taken and their parents as
        present, so the result equals one load over all files together when
        every parent arrives no later than its children. Tables may be left out.
        ``arrival``, a string made from ``file_name``, tells files apart that arrived one after the
        other: the result is that of loading them so, in its order.
        """
        arrival = F.lit("") if arrival is None else arrival
        committed = self.committed_batches()
        files = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("tbl"), "file_name").distinct() for name, df in lines.items()])
        if committed:
            files = files.join(self.loaded_files(), ["tbl", "file_name"], "left_anti")
        if files.isEmpty():
            return self.as_tables(committed)
        # What was loaded is decided by file alone; a name of its own keeps a rerun apart from earlier batches.
        batch = f"{batch}-{uuid.uuid4().hex}"
        for name in [n for n in LOAD_ORDER if n in lines]:
            fresh, keys = lines[name], None
            if committed:
                done = self.loaded_files().where(F.col("tbl") == name).select("file_name")
                fresh = fresh.join(done, "file_name", "left_anti")
                keys = self.table(name, committed).select(*KEYS[name])
            checked = checked_lines(name, spread(fresh), WRITTEN.get(name, []))
            # written once, as the key check looks at every line again
            checked = stored(with_parents(name, checked, arrival, lambda parent: self._ids(parent, committed, batch, arrival)), f"checked-{name}")
            outcome = without_repeats(name, checked, keys).withColumns({"batch": F.lit(batch), "accepted": F.col("reason").isNull()})
            outcome.write.mode("append").partitionBy("batch", "accepted").parquet(self._path(name))
        # every file counts as loaded, also one with nothing but a header
        files.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(self._path("_batches"))
        return self.as_tables([*committed, batch])

    def _ids(self, name: str, committed: list[str], batch: str, arrival: Column) -> DataFrame:
        """(id, since) of accepted rows: those of earlier batches were there before any line of ``batch`` arrived."""
        new = self.lines(name, [batch]).where("accepted").select("id", arrival.alias("since"))
        return self.table(name, committed).select("id", F.lit("").alias("since")).unionByName(new) if committed else new

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Store new values of all people, films and directors; readers switch to them as a whole.

        ``tables`` has rows as ``rows`` gives them, for each of the three.
        """
        version, batches = uuid.uuid4().hex, self.committed_batches()
        for name in ("person", "movie", "director"):
            tables[name].write.parquet(f"{self.root}/corrected/{version}/{name}")
        listed = self.spark.read.schema(VERSION_SCHEMA).parquet(self._path("_versions"))
        place = (listed.agg(F.max("place")).first()[0] or 0) + 1
        done = self.spark.createDataFrame([(version, place, b) for b in batches], VERSION_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(self._path("_versions"))

    def rejects(self, batches: Sequence[str] | None = None) -> DataFrame:
        """(tbl, file_name, line_no, reason) of every rejected line."""
        batches = self.committed_batches() if batches is None else list(batches)
        parts = [
            self.lines(name, batches).where("not accepted").select(F.lit(name).alias("tbl"), "file_name", "line_no", "reason")
            for name in LOAD_ORDER
        ]
        return reduce(DataFrame.unionByName, parts)

    def as_tables(self, batches: Sequence[str] | None = None) -> FilmTables:
        """The stored rows and lines for questions over the film tables."""
        batches = self.committed_batches() if batches is None else list(batches)
        lines = {name: self.lines(name, batches) for name in LOAD_ORDER}
        every = [df.select(F.lit(name).alias("tbl"), "file_name", "line_no") for name, df in lines.items()]
        tables = {name: self.rows(name, batches) for name in LOAD_ORDER}
        return FilmTables(**tables, rejects=self.rejects(batches), lines=reduce(DataFrame.unionByName, every), outcomes=lines)

    def counts(self) -> DataFrame:
        """Per table: lines loaded, accepted, and rejects by reason."""
        batches = self.committed_batches()
        reason = F.coalesce("reason", F.lit("accepted")).alias("outcome")
        parts = [self.lines(name, batches).select(F.lit(name).alias("tbl"), reason) for name in LOAD_ORDER]
        return counts_from_outcomes(reduce(DataFrame.unionByName, parts))
