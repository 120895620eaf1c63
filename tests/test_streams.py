"""Streaming jobs deliver every record once across stops and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans.mail import SpamModel
from quarry.streaming import listing_stream, mail_stream


def _pages(spark, ids):
    rows = []
    for i in ids:
        html = (
            f'<div class="item-info"><h3 class="title">Book {i}</h3><p class="author">A</p>'
            f'<p class="published">05 Mar 2023</p><p class="format">Paperback</p>'
            f'<span class="sale-price">US$1.00</span><span class="rrp">US$2.00</span></div>'
            f'<div class="item-info"><h3 class="title">Other {i}</h3></div>'
        )
        rows.append((i, f"https://www.s.example/bestsellers?page={i + 1}", dt.datetime(2025, 1, 1), 200, html))
    return spark.createDataFrame(rows, listing_stream.PAGE_SCHEMA)


def test_listing_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _pages(spark, [1, 2]).coalesce(1).write.mode("append").parquet(src)
    listing_stream.run_listing_stream(spark, src, out, ck)
    # A page with a smaller id arrives late, after the first run.
    _pages(spark, [5, 0, 3]).coalesce(1).write.mode("append").parquet(src)
    listing_stream.run_listing_stream(spark, src, out, ck)
    listing_stream.run_listing_stream(spark, src, out, ck)
    got = sorted((r.row_id, r.page_id, r.pos, r.title) for r in listing_stream.read_listing_records(spark, out).collect())
    expected = []
    for n, pid in enumerate([0, 1, 2, 3, 5]):
        expected += [(2 * n, pid, 0, f"Book {pid}"), (2 * n + 1, pid, 1, f"Other {pid}")]
    assert got == expected


def test_pages_of_one_arriving_file_are_parsed_by_several_tasks(spark, tmp_path):
    src, out = str(tmp_path / "src"), tmp_path / "out"
    _pages(spark, range(30)).coalesce(1).write.parquet(src)
    listing_stream.run_listing_stream(spark, src, str(out), str(tmp_path / "ck"))
    assert len(list(out.glob("*.parquet"))) > 1
    assert listing_stream.read_listing_records(spark, str(out)).count() == 60


def _mail(spark, rows):
    return spark.createDataFrame(rows, mail_stream.MAIL_SCHEMA)


def test_mail_stream_scores_each_message_once(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = dt.datetime(2025, 1, 1)
    # Invented messages for the test.
    first = [(1, t, "a@example.com", None, "FREE money!!!", 1), (2, t, "b@example.com", "hi", "see you", None)]
    again = [(2, t, "b@example.com", "hi", "see you", None), (3, t - dt.timedelta(days=9), "c@example.com", None, "late one", None)]
    _mail(spark, first).coalesce(1).write.mode("append").parquet(src)
    n = 19
    model = SpamModel([0.0] * n, [1.0] * n, [0.5] * n, -1.0)
    mail_stream.run_mail_stream(spark, src, model, out, ck)
    _mail(spark, again).coalesce(1).write.mode("append").parquet(src)
    mail_stream.run_mail_stream(spark, src, model, out, ck)
    mail_stream.run_mail_stream(spark, src, model, out, ck)
    scores = mail_stream.read_scores(spark, out)
    assert sorted(r.msg_id for r in scores.collect()) == [1, 2, 3]
    late = scores.where(F.col("msg_id") == 3).first()
    assert late.received_at == t - dt.timedelta(days=9)
    assert 0.0 < late.probability < 1.0
