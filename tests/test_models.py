"""Splits, scaling, linear models and networks on the mail matrix and small sets."""

from __future__ import annotations

import os

import numpy as np
import pytest
from quarry.plans import mail


def _separable(spark, n=200, seed=0):
    rng = np.random.default_rng(seed)
    x0 = rng.normal(0.2, 0.05, size=(n, 3))
    x1 = rng.normal(0.8, 0.05, size=(n, 3))
    rows = [(x.tolist(), 0) for x in x0] + [(x.tolist(), 1) for x in x1]
    return spark.createDataFrame(rows, "scaled array<double>, label int")


def test_backtest_judges_each_month_by_earlier_mail(spark):
    # made-up mail; the last message arrives late in storage and is delivered twice
    days = [("2025-01-31 23:59:59", 0), ("2025-01-05 00:00:00", 1), ("2025-02-01 00:00:00", 1), ("2025-03-02 00:00:00", 0), ("2025-02-03 00:00:00", 0)]
    rows = [(i, f"{d}+00:00", "free money!!" if y else "the meeting", y) for i, (d, y) in enumerate(days)]
    rows += [rows[-1], (9, "2025-02-09 00:00:00+00:00", "free", None)]
    sent = spark.createDataFrame(rows, "msg_id long, at string, body string, is_spam int")
    found = mail.filter_backtest(mail.messages(sent.withColumn("received_at", sent.at.cast("timestamp")))).collect()
    found = {str(r.month): tuple(r)[1:] for r in found}
    assert found["2025-01-01"] == (0, 2, 1, None, None, None)
    assert found["2025-02-01"][:5] == (2, 2, 1, 1, 0) and found["2025-03-01"][:5] == (4, 1, 0, 0, 0)
    assert 0 < found["2025-03-01"][5] < 1
