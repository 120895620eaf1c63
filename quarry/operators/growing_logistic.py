"""Logistic models of a growing past: for every period, one trained on all earlier periods.

All models are trained together. Each round of Newton's method reads the rows once and adds a row to
the sums of every later period's model. The sums have the size of the features, not of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

MOST_ROUNDS = 100


class PastModel(NamedTuple):
    """Trained on rows before ``period``; ``weights`` has the intercept last and is None without both labels."""

    period: int
    trained: int
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray | None


def scaled(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Features by their range, 0.5 where it is empty, and a last column of ones for the intercept."""
    width = np.where(high > low, high - low, 1)
    values = np.where(high > low, (x - low) / width, 0.5)
    return np.hstack([values, np.ones((len(x), 1))])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield batch["period"].to_numpy(), x, batch["label"].to_numpy()


def _starts(rows: DataFrame) -> list[PastModel]:
    """Row counts and feature ranges before every period, weights at zero."""
    size = rows.select(F.size("features")).first()
    if size is None:
        return []
    f = F.col("features")
    own = rows.groupBy("period").agg(
        F.count("*").alias("rows"),
        F.sum("label").alias("ones"),
        F.array(*[F.min(f[i]) for i in range(size[0])]).alias("low"),
        F.array(*[F.max(f[i]) for i in range(size[0])]).alias("high"),
    )
    models, trained, ones = [], 0, 0
    low, high = np.full(size[0], np.inf), np.full(size[0], -np.inf)
    for r in own.orderBy("period").collect():
        models.append(PastModel(r["period"], trained, low, high, np.zeros(size[0] + 1) if 0 < ones < trained else None))
        trained, ones = trained + r["rows"], ones + r["ones"]
        low, high = np.minimum(low, r["low"]), np.maximum(high, r["high"])
    return models


def _slopes(rows: DataFrame, models: list[PastModel]) -> dict[int, np.ndarray]:
    """For each period's model: the sum of its losses, their slopes and their curvature, in one array."""

    def run(batches):
        sums = {m.period: 0 for m in models}
        for period, x, label in _batches(batches):
            for m in models:
                past = period < m.period
                if past.any():
                    z, y = scaled(x[past], m.low, m.high), np.where(label[past] == 1, 1.0, -1.0)
                    margin = y * (z @ m.weights)
                    wrong = 0.5 * (1 - np.tanh(margin / 2))
                    curve = (z * (wrong * (1 - wrong))[:, None]).T @ z
                    sums[m.period] = sums[m.period] + np.concatenate([[np.logaddexp(0, -margin).sum()], -z.T @ (y * wrong), curve.ravel()])
        found = [(p, s) for p, s in sums.items() if not np.isscalar(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in found], pa.int32()), pa.array([s.tolist() for _, s in found], pa.list_(pa.float64()))], ["period", "sums"]
        )

    parts = rows.mapInArrow(run, "period int, sums array<double>").select("period", F.posexplode("sums").alias("place", "x"))
    total = parts.groupBy("period", "place").agg(F.sum("x").alias("x")).groupBy("period").agg(F.sort_array(F.collect_list(F.struct("place", "x")))["x"].alias("sums"))
    return {r["period"]: np.array(r["sums"]) for r in total.collect()}


def fit_past_models(rows: DataFrame, C: float = 1.0) -> list[PastModel]:
    """One model for every period of ``rows`` (period int, features array<double>, label 0 or 1).

    Each minimises half its squared weights plus C times its summed losses; the intercept is free.
    ``rows`` is read in every round, so it should be a stored table.
    """
    ship_package(rows.sparkSession)
    models = {m.period: m for m in _starts(rows)}
    todo = {p: (m.weights, np.inf, 1.0) for p, m in models.items() if m.weights is not None}  # last good weights, their loss, step
    steps: dict[int, np.ndarray] = {}
    for _ in range(MOST_ROUNDS):
        if not todo:
            return list(models.values())
        sums = _slopes(rows, [models[p] for p in todo])
        for p, (good, least, step) in list(todo.items()):
            own, size = sums[p], len(good)
            free = np.append(np.ones(size - 1), 0.0)
            w = models[p].weights
            loss = 0.5 * (free * w * w).sum() + C * own[0]
            if loss > least + 1e-12 * abs(least):  # too far: half the step
                step /= 2
            else:
                slope = free * w + C * own[1 : size + 1]
                curve = np.diag(free) + C * own[size + 1 :].reshape(size, size)
                move = -np.linalg.solve(curve, slope)
                if -slope @ move < 1e-10 * max(1.0, loss):
                    del todo[p]
                    continue
                good, least, step, steps[p] = w, loss, 1.0, move
            todo[p] = good, least, step
            models[p] = models[p]._replace(weights=good + step * steps[p])
    raise RuntimeError(f"models of the periods {sorted(todo)} did not settle in {MOST_ROUNDS} rounds")


def score_periods(rows: DataFrame, models: list[PastModel]) -> DataFrame:
    """(margin) added to the rows of every period that has a model: positive for label 1."""
    ship_package(rows.sparkSession)
    known = {m.period: m for m in models if m.weights is not None}

    def run(batches):
        for period, x, label in _batches(batches):
            for p in np.unique(period):
                if int(p) in known:
                    m, here = known[int(p)], period == p
                    margin = scaled(x[here], m.low, m.high) @ m.weights
                    yield pa.RecordBatch.from_arrays([pa.array(period[here]), pa.array(label[here]), pa.array(margin)], ["period", "label", "margin"])

    return rows.mapInArrow(run, "period int, label int, margin double")
