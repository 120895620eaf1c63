"""Loading film files batch by batch as they arrive, resumable after a stop.

Files arrive in batches named by the number in their file name
(``people-00003.txt`` belongs to batch ``00003``). Batches are loaded in
order into a ``FilmStore``, each against the rows accepted so far; those that
have piled up are written together, with the same result. The store's
manifest records which files are loaded, so a restarted run goes on with the
others and reprocessing a loaded file adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.film_store import FilmStore
from quarry.session import scratch_path
from quarry.sources import film_files as ff


# Most batches written together. A stopped job loses only the ones being written.
BATCHES_TOGETHER = 64


def batch_of(file_name: Column) -> Column:
    """The batch a file belongs to: the last run of digits in its name."""
    return F.regexp_extract(file_name, r"([0-9]+)[^0-9]*$", 1)


def pending_batches(lines: dict[str, DataFrame], store: FilmStore) -> list[str]:
    """Batches with a file that the store has not loaded, in order.

    A file that arrives late for an old batch makes that batch pending again;
    files without a number form a batch of their own, named ''. Only batch
    names reach the driver.
    """
    names = None
    for table, df in lines.items():
        n = df.select(F.lit(table).alias("tbl"), "file_name").distinct()
        names = n if names is None else names.unionByName(n)
    fresh = names.join(store.loaded_files(), ["tbl", "file_name"], "left_anti")
    return sorted(r[0] for r in fresh.select(batch_of(F.col("file_name"))).distinct().collect())


def load_batches(
    lines: dict[str, DataFrame], store: FilmStore, max_batches: int | None = None
) -> list[str]:
    """Load pending batches in order, parents before children within each.

    ``max_batches`` stops early (as a stopped job would); the next call
    resumes with the batches still pending. Returns the batches loaded.
    """
    pending = pending_batches(lines, store)[:max_batches]
    batch = batch_of(F.col("file_name"))
    for at in range(0, len(pending), BATCHES_TOGETHER):
        names = pending[at : at + BATCHES_TOGETHER]
        store.load({name: df.where(batch.isin(names)) for name, df in lines.items()}, names[-1], batch)
    return pending


def film_incremental_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the film files batch by batch into a store; per-table counts."""
    store = FilmStore(spark, store_root or scratch_path(spark, "film-batches"))
    load_batches(ff.read_film_lines(spark, root), store)
    return store.counts()
