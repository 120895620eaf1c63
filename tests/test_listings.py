"""Record extraction from hand-written HTML, cleaning, numbering and summaries."""

from __future__ import annotations

import glob

import pytest

from quarry.plans import listing_history as H
from quarry.plans import listings as L
from quarry.sources.pages import extract_records


def page(*records, extra=""):
    return f"<html><body>{extra}" + "".join(records) + "</body></html>"


def record(title="T", author="A", date="05 Mar 2023", fmt="Paperback", sale="US$12.50", rrp="US$15.00"):
    parts = [f'<div class="item-info"><h3 class="title">{title}</h3>']
    if author is not None:
        parts.append(f'<p class="author">{author}</p>')
    if date is not None:
        parts.append(f'<p class="published">{date}</p>')
    parts.append(f'<p class="format">{fmt}</p>')
    if sale is not None:
        parts.append(f'<span class="sale-price">{sale}</span>')
    if rrp is not None:
        parts.append(f'<span class="rrp">{rrp}</span>')
    parts.append("</div>")
    return "".join(parts)


def test_text_nodes_are_stripped_and_joined_without_space():
    html = '<div class="item-info"><h3 class="x title"> Salt <b>&amp; Sea</b></h3></div>'
    [(text, fields)] = extract_records(html)
    assert fields["title"] == "Salt& Sea"
    assert text == "Salt& Sea"


def test_a_stray_less_than_sign_does_not_cut_a_text_node():
    [(text, fields)] = extract_records('<div class="item-info"><h3 class="title">1 < 2 <!-- x --> or 3</h3></div>')
    assert (text, fields["title"]) == ("1 < 2or 3", "1 < 2or 3")


def test_text_after_a_self_closed_script_is_kept():
    [(_, fields)] = extract_records('<script src="a.js"/><div class="item-info"><h3 class="title">One</h3></div>')
    assert fields["title"] == "One"


def test_blank_and_missing_fields_are_null_and_first_match_wins():
    html = (
        '<div class="item-info"><h3 class="title">One</h3><h3 class="title">Two</h3>'
        '<p class="author">  </p><span class="sale-price">US$1.00</span></div>'
    )
    [(_, f)] = extract_records(html)
    assert (f["title"], f["author"], f["original_price"]) == ("One", None, None)


def test_unclosed_p_scripts_and_comments():
    html = (
        '<script>var s = "</p><div class=\\"item-info\\">";</script>'
        "<!-- <div class='item-info'><h3 class='title'>Ghost</h3></div> -->"
        '<div class="item-info"><p class="author">Ada<p class="format">Cloth'
        '<div class="price"><span class="rrp">US$2.00</span></div></div>'
        '<ul><li>Home<li>New</ul><div class="ad"><p>Sponsored</p></div>'
    )
    recs = extract_records(html)
    assert len(recs) == 1
    f = recs[0][1]
    assert (f["author"], f["format"], f["original_price"]) == ("Ada", "Cloth", "US$2.00")


def test_dates_and_prices_clean_with_fixed_offsets(spark):
    rows = [
        (0, 1, 0, "A", "x", "05 Mar 2023", "P", "US$12.50", "US$13.00"),
        (1, 1, 1, "B", "x", "5 Mar 2023", "P", "US$12.50", "US$13.00"),
        (2, 1, 2, "C", "x", None, "P", "US$12.50", "US$13.00"),
        (3, 1, 3, "D", "x", "05 Mar 2023", "P", "US$1,234.50", "US$13.00"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'row_id' or c == 'page_id' else 'int' if c == 'pos' else 'string'}" for c in L.RAW_COLUMNS))
    got = {r.row_id: (r.publication_year, r.current_price) for r in L.clean(raw).collect()}
    assert got == {0: (2023, 12.5), 1: (23, 12.5)}


def test_row_ids_run_over_pages_in_page_order_with_gaps_after_cleaning(spark):
    pages = spark.createDataFrame(
        [
            (5, "https://www.s.example/bestsellers?page=2", page(record(title="C", rrp=None))),
            (2, "https://www.s.example/bestsellers", page(record(title="A"), record(title="B"))),
            (9, "https://www.s.example/bestsellers?page=35", page(record(title="Z"))),
            (11, "https://www.s.example/bestsellers?page=x", page(record(title="Y"))),
        ],
        "page_id bigint, url string, html string",
    ).selectExpr("page_id", "url", "current_timestamp() AS fetched_at", "200 AS status", "html")
    raw = L.extract(pages)
    assert sorted((r.row_id, r.title) for r in raw.collect()) == [(0, "A"), (1, "B"), (2, "C")]
    assert sorted(r.row_id for r in L.clean(raw).collect()) == [0, 1]


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "current_price double")
    got = {r.bin: r.n for r in L.price_histogram(df).collect()}
    assert got == {i: (2 if i == 9 else 1) for i in range(10)}
    gap = spark.createDataFrame([(0.0,), (10.0,)], "current_price double")
    got = {r.bin: r.n for r in L.price_histogram(gap).collect()}
    assert sum(got.values()) == 2 and got[0] == 1 and got[9] == 1 and len(got) == 10
    flat = spark.createDataFrame([(3.0,), (3.0,)], "current_price double")
    rows = L.price_histogram(flat).orderBy("bin").collect()
    assert rows[0].lo_edge == pytest.approx(2.5) and rows[-1].hi_edge == pytest.approx(3.5)
    assert sum(r.n for r in rows) == 2


def test_quartiles_are_within_rank_tolerance(spark):
    vals = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([("P", v) for v in vals], "format string, current_price double")
    r = L.price_quantiles(df).first()
    for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert abs(vals.index(q) + 1 - round(p * 1000)) <= 10


def test_indexed_csv_has_an_unnamed_index_column(spark, tmp_path):
    df = spark.createDataFrame([(3, "A, B", " x")], "row_id bigint, title string, author string")
    L.write_indexed_csv(df, str(tmp_path / "out"))
    [f] = glob.glob(str(tmp_path / "out" / "*.csv"))
    assert open(f).read().splitlines() == [",title,author", '3,"A, B", x']


def test_book_histories_merge_in_any_order(spark):
    def stored(page_id, url, at, *titles):
        return (page_id, url, at, 200, page(*(record(title=t, author=a) for t, a in titles)))

    shop, day = "https://www.shop.example/bestsellers", "2025-03-0{} 23:30:00+00:00"
    first = [stored(1, shop, day.format(1), ("X", "A"), ("Y", None)), stored(2, f"{shop}?page=2", day.format(1), ("X", "A"), ("X", "B"))]
    later = [stored(3, f"{shop}?page=2", day.format(5), ("Y", None), ("X", "A")), stored(4, shop, day.format(3), ("", "A"), ("X", "A"))]
    late = [stored(9, *first[0][1:3], ("X", "A"), ("Y", None))]  # stored twice

    def history(rows):
        frame = spark.createDataFrame(rows, "page_id long, url string, at string, status int, html string")
        return H.book_history(frame.withColumn("fetched_at", frame.at.cast("timestamp")).drop("at"))

    def report(df):
        return {(r.title, r.author): tuple(r)[3:] for r in df.collect()}

    whole = report(H.history_report(history(first + later)))
    assert report(H.history_report(H.merged_histories(history(later), history(late), history(first)))) == whole
    assert whole["X", "A"][2:] == (3, 1, 0, 2, 1) and whole["Y", None][2:] == (2, 1, 1, 2, 0) and len(whole) == 3
