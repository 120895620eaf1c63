"""Arrow and NumPy helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.session import scratch_path, ship_package

#: Text bytes that one NumPy step looks at together; a single longer text is one step.
STEP_BYTES = 2 << 20


def map_batches(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]],
    schema: str,
    sized_by: str | None = None,
    step: int = STEP_BYTES,
) -> DataFrame:
    """Apply a function to the Arrow batches of ``df``.

    ``make`` is called once per task and returns the function. With
    ``sized_by`` (a string or binary column) batches are first cut so that
    this column holds about ``step`` bytes in each.
    """
    ship_package(df.sparkSession)

    def run(batches):
        apply = make()
        for batch in batches:
            for part in cut(batch, sized_by, step) if sized_by else [batch]:
                if part.num_rows:
                    yield from apply(part)

    return df.mapInArrow(run, schema)


def cut(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds at most ``limit`` bytes, one row at least."""
    size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def map_groups(
    df: DataFrame,
    keys: list[str],
    make: Callable[[], Callable[[pa.Table], Iterator[pa.RecordBatch]]],
    schema: str,
    order: list[str] | None = None,
) -> DataFrame:
    """Apply a function to every group of ``keys``, many small groups per task.

    Rows are hashed on the keys, sorted by keys and ``order``, and groups are cut from
    the stream, so a task holds one group and one batch at a time.
    """
    ship_package(df.sparkSession)
    names = list(keys)

    def run(batches):
        apply, held = make(), []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            change = np.zeros(batch.num_rows, bool)
            for k in names:
                column = batch[k].to_numpy(zero_copy_only=False)
                change[1:] |= column[1:] != column[:-1]
            edges = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                piece = table.slice(a, b - a)
                if a == 0 and held and any(held[-1][k][-1].as_py() != piece[k][0].as_py() for k in names):
                    yield from apply(pa.concat_tables(held))
                    held = []
                if a > 0 and held:
                    yield from apply(pa.concat_tables(held))
                    held = []
                held.append(piece)
        if held:
            yield from apply(pa.concat_tables(held))

    return (
        df.repartition(*names)
        .sortWithinPartitions(*names, *(order or []))
        .mapInArrow(run, schema)
    )


def total(df: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], size: int, dtype: type) -> np.ndarray:
    """The sum of ``term`` over all batches. Tasks add up their own; two more steps add the tasks' sums."""
    ship_package(df.sparkSession)

    def added(term):
        def run(batches):
            whole = np.zeros(size, dtype)
            for batch in batches:
                if batch.num_rows:
                    whole += term(batch)
            yield pa.RecordBatch.from_arrays([pa.array([whole.tobytes()], pa.binary())], ["part"])

        return run

    def again(batch):
        return sum(np.frombuffer(part.as_py(), dtype) for part in batch["part"])

    parts = df.mapInArrow(added(term), "part binary")
    for tasks in (max(1, isqrt(df.rdd.getNumPartitions())), 1):
        parts = parts.repartition(tasks).mapInArrow(added(again), "part binary")
    return np.frombuffer(parts.first()["part"], dtype)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column joined, and the n + 1 bounds of its texts. Null: empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_column(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column from joined bytes and n + 1 bounds."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def saved(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back: later steps don't repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
