"""Key remapping and restricted deletes on hand-built accepted tables."""

from __future__ import annotations

import pytest
from conftest import line_table

from quarry.plans.film_reports import delete_films_restricted, remap_director_keys
from quarry.plans.films import build_film_tables


def film_tables(spark, movie, cast=(), directs=(), director=("101,A,B", "102,C,D", "5,E,F")):
    return build_film_tables(
        {
            "person": line_table(spark, ["1,P,Q,F"], "people-00000.txt", "id,fname,lname,gender"),
            "movie": line_table(spark, movie, "movies-00000.txt", "id,name,year,rank"),
            "director": line_table(spark, director, "directors-00000.txt", "id,fname,lname"),
            "actsin": line_table(spark, cast, "cast-00000.txt", "pid,mid,role", binary=True),
            "directs": line_table(spark, directs, "directing-00000.txt", "did,mid"),
        }
    )


def test_remap_carries_new_keys_into_directs(spark, tmp_path):
    t = film_tables(spark, ["7,F,1999,"], directs=["101,7", "5,7"])
    out = remap_director_keys(spark, t, {101: 900101}, str(tmp_path / "snap"))
    assert sorted(tuple(r) for r in out.collect()) == [(5, 7), (900101, 7)]
    directors = spark.read.parquet(str(tmp_path / "snap" / "director"))
    assert sorted(r.id for r in directors.collect()) == [5, 102, 900101]


def test_remap_collision_fails_without_writing(spark, tmp_path):
    t = film_tables(spark, ["7,F,1999,"], directs=["101,7"])
    target = tmp_path / "snap"
    with pytest.raises(ValueError):
        remap_director_keys(spark, t, {101: 5}, str(target))
    assert not target.exists()


def test_delete_is_all_or_nothing(spark, tmp_path):
    t = film_tables(spark, ["7,Old,1890,", "8,Older,1880,", "9,New,1990,"], cast=["1,7,x"])
    marked = delete_films_restricted(spark, t, 1900, str(tmp_path / "a"))
    assert sorted(tuple(r) for r in marked.collect()) == [(7, True), (8, False)]
    assert not (tmp_path / "a" / "movie").exists()

    t = film_tables(spark, ["7,Old,1890,", "8,Older,1880,", "9,New,1990,"], cast=["1,9,x"])
    marked = delete_films_restricted(spark, t, 1900, str(tmp_path / "b"))
    assert sorted(tuple(r) for r in marked.collect()) == [(7, False), (8, False)]
    remaining = spark.read.parquet(str(tmp_path / "b" / "movie"))
    assert [r.id for r in remaining.collect()] == [9]
