"""Text exports, page numbers and prices on hand-built rows."""

from pyspark.sql import functions as F

from quarry.functions.text import price_from_text
from quarry.operators.constraints import missing_parents
from quarry.operators.graph import rank_lines
from quarry.plans.film_reports import export_top_movies
from quarry.sources.pages import page_number


def test_top_movies_go_to_one_named_file(spark, tmp_path):
    top = spark.createDataFrame([(1, "A", 1999, None), (2, "B", 2000, 9.5)], "id int, name string, year int, rank double")
    path = export_top_movies(top, str(tmp_path), 1995, 2004, 20)
    assert path.endswith("/1995-2004top20.csv")
    assert open(path).read().splitlines()[0] == "2;B;2000;9.5"


def test_rank_lines_have_angle_brackets(spark):
    ranks = spark.createDataFrame([(0, 0.46)], "id long, rank double")
    assert [r.value for r in rank_lines(ranks).collect()] == ["0 <0.46>"]


def test_page_number_of_odd_urls(spark):
    urls = ["https://a/b", "https://a/b?page=40&ref=a b", "https://a/b?ref=x&page=2#t", "b?page=x", "b?mypage=3"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(page_number(F.col("url")).alias("n"))
    assert [r.n for r in rows.collect()] == [1, 40, 2, None, 1]


def test_prices_that_are_no_decimal_number_are_null(spark):
    texts = ["US$12.50", "US$NaN", "US$12.5f", "US$1,234.50"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(price_from_text(F.col("t")).alias("p"))
    assert [r.p for r in rows.collect()] == [12.5, None, None, None]


def test_three_missing_parents_are_all_named(spark):
    child = spark.createDataFrame([(1, 1, 1), (1, 2, 2)], "a int, b int, c int")
    one = spark.createDataFrame([(1,)], "id int")
    out = missing_parents(child, [("x", one, "a", "id"), ("y", one, "b", "id"), ("z", one, "c", "id")])
    assert sorted(str(r.missing) for r in out.collect()) == ["None", "y,z"]
