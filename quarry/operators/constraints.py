"""Integrity constraints as set-based data-quality jobs.

A database checks keys row by row as it inserts. Here each rule is a
DataFrame operation over a whole batch: column rules are expressions, key
uniqueness is an aggregate, and foreign keys are joins against the accepted
parent keys. All of them partition by key, so they scale with the data and
never route a whole table through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("file_name", "line_no")


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition fails, else NULL.

    ``rules`` pairs a reason with a condition that must hold.
    """
    expr = None
    for reason, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """Keep, for each key, the row that comes first in ``order``.

    ``order`` must identify a row. This is an aggregate rather than a window:
    the minimum is combined map-side, so a key that repeats across a third of
    the input still shrinks to one row per task before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, "_first.*").select(*df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str] = ORDER) -> DataFrame:
    """For each key, the ``value`` of the row that comes last in ``order``."""
    return df.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))["_v"].alias(value)
    )


def not_first(df: DataFrame, firsts: DataFrame, order: Sequence[str] = ORDER) -> DataFrame:
    """Rows of ``df`` that ``first_per_key`` did not keep.

    Joined on the row identity, not on the key, so a hot key does not land in
    a single task.
    """
    return df.join(firsts.select(*order), list(order), "left_anti")


def missing_parents(
    child: DataFrame, parents: Sequence[tuple[str, DataFrame, str, str]]
) -> DataFrame:
    """Add ``missing``: which parents of each child row are absent.

    ``parents`` holds ``(name, parent_df, child_column, parent_column)``. The
    result is NULL when every parent exists, the parent's name when one is
    absent, and their names joined by commas when several are; of two parents,
    ``both``. Parent keys are de-duplicated first, so
    the join never multiplies child rows; adaptive execution broadcasts the
    key set only when its measured size is small and otherwise splits the
    skewed child keys.
    """
    out = child
    flags = []
    for i, (name, parent, child_col, parent_col) in enumerate(parents):
        flag = f"_has_{i}"
        keys = parent.select(F.col(parent_col).alias(child_col)).distinct().withColumn(flag, F.lit(True))
        out = out.join(keys, child_col, "left")
        flags.append((name, F.col(flag).isNull()))
    names = F.concat_ws(",", *(F.when(absent, F.lit(name)) for name, absent in flags))
    missing = F.when(names != "", names)
    if len(flags) == 2:
        missing = F.when(flags[0][1] & flags[1][1], F.lit("both")).otherwise(missing)
    return out.withColumn("missing", missing).drop(*[f"_has_{i}" for i in range(len(parents))]).select(
        *child.columns, "missing"
    )


def restrict_delete(
    candidates: DataFrame, key: str, children: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Mark each candidate parent ``blocked`` when a child row still refers to it."""
    refs = None
    for child, col in children:
        r = child.select(F.col(col).alias(key)).distinct()
        refs = r if refs is None else refs.unionByName(r)
    refs = refs.distinct().withColumn("_ref", F.lit(True))
    return (
        candidates.join(refs, key, "left")
        .withColumn("blocked", F.coalesce(F.col("_ref"), F.lit(False)))
        .drop("_ref")
    )


def remap_keys(df: DataFrame, col: str, key_map: DataFrame) -> DataFrame:
    """Replace ``col`` by its new key where ``key_map(old, new)`` maps it.

    The map is joined without a hint: adaptive execution broadcasts it when
    its measured size is small and shuffles both sides otherwise.
    """
    m = key_map.select(F.col("old").alias(col), F.col("new").alias("_new"))
    return df.join(m, col, "left").withColumn(
        col, F.coalesce(F.col("_new"), F.col(col))
    ).drop("_new").select(*df.columns)
