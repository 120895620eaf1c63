"""Jobs without reference SQL, checked against brute force on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from oracle import duckdb_rows
from quarry.plans import film_reports as fr
from quarry.plans import film_sql as fs
from quarry.plans import mail as M

EXACT_DIRECTORS_SQL = fs.with_films("""
SELECT a.pid, count(DISTINCT r.did) AS n FROM actsin a JOIN directs r ON r.mid = a.mid GROUP BY a.pid""")


def test_director_estimates_are_within_tolerance(spark, sf001):
    exact = dict(duckdb_rows(sf001, EXACT_DIRECTORS_SQL)[1])
    est = {r.id: r.numdirectors_est for r in fr.approx_actors_with_many_directors(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - n) <= 0.05 * n + 1 for p, n in exact.items())


def test_spam_model_is_at_the_optimum(spark, sf001):
    feats = M.message_features(M.messages(M.read_mail(spark, sf001)))
    model = M.fit_spam_model(feats)
    pdf = feats.where(F.col("label").isNotNull()).select("features", "label").toPandas()
    x = np.array(pdf.features.tolist())
    lo, hi = np.array(model.lo), np.array(model.hi)
    span = np.where(hi == lo, 1.0, hi - lo)
    xs = np.where(hi == lo, 0.5, (x - lo) / span)
    y = np.where(pdf.label.values == 1, 1.0, -1.0)
    w = np.array(model.w)
    s = -y / (1.0 + np.exp(y * (xs @ w + model.b)))
    assert np.max(np.abs(w + xs.T @ s)) < 1e-3 and abs(s.sum()) < 1e-3
