"""Whitened principal components of embeddings.

Entries are put on a fixed grid of integers, so row counts, sums and squared distances are exact in
whatever order tasks finish. Spark adds up the covariance of all vectors; the driver holds this one
matrix. Its eigenvectors come from single precision and are corrected by matrix products in extended
precision (Ogita and Aishima's iteration). Eigenvalues too close to tell apart are solved again among
themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import map_batches, saved, total

#: Grid steps in a unit, and the grid's value of 0.
STEPS, ZERO = 1024, 100_000
#: Entries from here on do not fit the grid.
TOO_LARGE = 2.0**40
COMPONENTS = 8
#: Corrections double the number of right digits, so a few are enough.
MOST_CORRECTIONS = 20


class Whitening(NamedTuple):
    rows: int
    sums: np.ndarray  # int64 for each dimension
    directions: np.ndarray  # one unit eigenvector in each column
    variances: np.ndarray  # falling
    explained: np.ndarray  # share of the total variance; NaN if there is none


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, entry array<double>) of vectors whose entries are all present, finite and under ``TOO_LARGE``."""
    entries = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("entry"))
    return entries.where(F.forall("entry", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE)))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    flat = batch[column].flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def _on_grid(batch: pa.RecordBatch) -> np.ndarray:
    return np.floor(_matrix(batch, "entry") * STEPS).astype(np.int64) + ZERO


def covariance(df: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], mean: np.ndarray, rows: int) -> np.ndarray:
    """Covariance of the rows that ``values`` makes of each batch, centred before they are multiplied."""

    def term(batch):
        centred = values(batch) - mean
        return (centred.T @ centred).ravel()

    return total(df, term, len(mean) ** 2, np.float64).reshape(len(mean), -1) / rows


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max() or 1.0
    a = (matrix / scale).astype(np.longdouble)
    norm = np.linalg.norm(matrix / scale)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(MOST_CORRECTIONS):
        gram = np.eye(len(a)) - x.T @ x
        turned = x.T @ (a @ x)
        value = np.diag(turned) / (1 - np.diag(gram))
        apart = value[None, :] - value[:, None]
        doubt = 2 * (np.linalg.norm((turned - np.diag(value)).astype(float)) + norm * np.linalg.norm(gram.astype(float)))
        close = np.abs(apart) <= doubt
        step = np.where(close, gram / 2, (turned + value[None, :] * gram) / np.where(close, 1, apart))
        x = x + x @ step
        order = np.argsort(-value, kind="stable")
        x = x[:, order]
        # runs of neighbours that are too close: solved on their own, less their mean, which keeps their small differences
        ends = np.flatnonzero(-np.diff(value[order]) > doubt) + 1
        for low, high in zip([0, *ends], [*ends, len(a)]):
            if high - low > 1:
                own = x[:, low:high].T @ (a @ x[:, low:high])
                own -= np.eye(high - low) * np.diag(own).mean()
                own = (own + own.T) / 2
                width = np.abs(own).max()
                if width > 0:
                    x[:, low:high] = x[:, low:high] @ np.linalg.eigh((own / width).astype(float))[1][:, ::-1]
        if np.abs(step).max() < 1e-17 * len(a):
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    value = np.diag(x.T @ (a @ x))
    order = np.argsort(-value, kind="stable")
    return (value[order] * scale).astype(float), x[:, order].astype(float)


def fitted(entries: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, DataFrame]:
    """The whitening of ``usable`` vectors, and those that it is fitted on.

    Vectors of another length than most (among equally many: the longer) take no part. None if no
    vector is left.
    """
    length = F.size("entry").alias("length")
    most = (
        entries.where(F.size("entry") > 0)
        .groupBy(length)
        .agg(F.count("*").alias("rows"), F.max(F.array_max(F.transform("entry", F.abs))).alias("largest"))
        .orderBy(F.desc("rows"), F.desc("length"))
        .first()
    )
    if most is None:
        return None, entries.limit(0)
    rows, size = most["rows"], most["length"]
    if rows * (most["largest"] * STEPS + ZERO + 1) >= 2**62:
        raise OverflowError(f"{rows} vectors with entries up to {most['largest']} don't add up in 64 bits")
    entries = entries.where(F.size("entry") == size)
    sums = total(entries, lambda batch: _on_grid(batch).sum(0), size, np.int64)
    spread = covariance(entries, _on_grid, sums / rows, rows)
    variances, directions = eigenpairs(spread)
    whole = np.trace(spread)
    explained = variances / whole if whole > 0 else np.full(size, np.nan)
    k = min(components, size)
    return Whitening(rows, sums, directions[:, :k], variances[:k], explained[:k]), entries


def _squares(x: np.ndarray, model: Whitening) -> list[Decimal]:
    """For each row, the sum of (rows * x - sums) ** 2, exact."""
    reach = model.rows * float(np.abs(x).max()) + float(np.abs(model.sums).max())
    if reach < 2**62:
        far = model.rows * x - model.sums
        if len(model.sums) * float(np.abs(far).max()) ** 2 >= 2**62:
            far = far.astype(object)
    else:
        far = model.rows * x.astype(object) - model.sums
    return [Decimal(int(v)) for v in (far * far).sum(1)]


def whitened(entries: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, white) of vectors of the model's length.

    ``white`` has one value for each component, null where the component has no variance to divide
    by. ``deviation`` is the squared distance from the mean in grid steps times the squared row count.
    """
    flat = model.variances <= model.variances.max() * len(model.sums) * np.finfo(float).eps

    def make():
        weights = model.directions / np.sqrt(np.where(flat, 1, model.variances))

        def apply(batch):
            x = _on_grid(batch)
            white = (x - model.sums / model.rows) @ weights
            values = pa.array(white.ravel(), mask=np.tile(flat, len(x)))
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(flat))
            lists = pa.ListArray.from_arrays(ends, values)
            distance = pa.array(_squares(x, model), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], distance, lists], ["vec_id", "deviation", "white"])

        return apply

    kind = entries.schema["vec_id"].dataType.simpleString()
    return map_batches(entries, make, f"vec_id {kind}, deviation decimal(38, 0), white array<double>")


def identity_error(white: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of whitened vectors is from the identity, over components with variance."""
    some = white.select(F.filter("white", lambda c: c.isNotNull()).alias("white")).where(F.size("white") > 0)
    first = some.first()
    if first is None:
        return None
    size = len(first["white"])
    mean = total(some, lambda batch: _matrix(batch, "white").sum(0), size, np.float64) / model.rows
    spread = covariance(some, lambda batch: _matrix(batch, "white"), mean, model.rows)
    return float(np.abs(spread - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: its whitened value, and measures of the fit.

    ``vectors`` has vec_id and embedding; other columns are not looked at, and rows may repeat.
    Vectors that are null, empty, of an unusual length or with null or non-finite entries give no row.
    Without any variance ``whitened``, ``explained`` and ``identity_error`` are null. ``deviation``
    is null where it is beyond 64 bits; ``exact_deviation`` always has it.
    """
    model, entries = fitted(usable(vectors), components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error", "exact_deviation"]
    if model is None:
        types = [kind, "int", "long", "long", "double", "double", "double", "decimal(38, 0)"]
        return vectors.sparkSession.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(columns, types)))
    white = saved(whitened(entries, model), "whitened-vectors")
    error = identity_error(white, model)
    shares = F.array(*(F.lit(None if np.isnan(v) else float(v)).cast("double") for v in model.explained))
    return white.select("vec_id", F.col("deviation").alias("exact_deviation"), F.posexplode("white").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.col("exact_deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
        "exact_deviation",
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of all stored embeddings."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
