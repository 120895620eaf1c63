"""Compare Spark results with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table under ``sf_dir`` registered as a view of its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows, places: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, sf_dir: str, sql: str, places: int = 7) -> tuple[bool, str]:
    """True when the Spark rows equal the DuckDB rows as bags, doubles rounded."""
    cols, expected = duckdb_rows(sf_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: {cols} vs {spark_df.columns}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, places), normalise(expected, places)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    return False, (
        f"{len(a)} vs {len(b)} rows; only in spark: {sorted(sa - sb, key=str)[:5]}; "
        f"only in duckdb: {sorted(sb - sa, key=str)[:5]}"
    )
