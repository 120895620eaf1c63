"""Questions over the accepted film tables.

Each function takes a ``FilmTables`` (or the stored tables read back) and
returns a lazy DataFrame. Plans follow three habits:

* aggregate a bridge before joining it to its entity table, so the join sees
  one row per key instead of one per cast line;
* write "entity linked to a matching film" as semi-joins, which never
  multiply rows, instead of a join under DISTINCT;
* keep every ``limit`` directly after its ``orderBy`` so Spark plans a
  per-partition top-k (``TakeOrderedAndProject``) rather than a full sort,
  with the id as the last sort key so ties are cut the same way every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.reach import steps_from
from quarry.plans.films import FilmTables
from quarry.session import stored


def actors_in_period(t: FilmTables, lo: int = 1850, hi: int = 1950, k: int = 10) -> DataFrame:
    """The k lowest-id people who acted in a film with lo <= year < hi."""
    films = t.movie.where((F.col("year") >= lo) & (F.col("year") < hi)).select(F.col("id").alias("mid"))
    actors = t.actsin.join(films, "mid", "left_semi").select(F.col("pid").alias("id"))
    return (
        t.table("person").join(actors, "id", "left_semi").orderBy("id").limit(k)
    )


def leap_year_directors(t: FilmTables, k: int = 10, gregorian: bool = False) -> DataFrame:
    """The k lowest-id directors of a film from a leap year.

    By default a leap year is any year divisible by four, so 1900 counts;
    ``gregorian=True`` applies the century rule as well.
    """
    year = F.col("year")
    leap = year % 4 == 0
    if gregorian:
        leap = leap & ((year % 100 != 0) | (year % 400 == 0))
    films = t.movie.where(leap).select(F.col("id").alias("mid"))
    directors = t.directs.join(films, "mid", "left_semi").select(F.col("did").alias("id"))
    return t.table("director").join(directors, "id", "left_semi").orderBy("id").limit(k)


def top_rated_in_year(t: FilmTables, year: int = 2001, above: float = 8.1, k: int = 10) -> DataFrame:
    """The k best-rated films of one year with rank strictly above a bound."""
    return (
        t.table("movie")
        .where((F.col("year") == year) & (F.col("rank") > above))
        .orderBy(F.desc("rank"), "id")
        .limit(k)
    )


def most_prolific_directors(t: FilmTables, k: int = 10) -> DataFrame:
    """The k directors with the most directing rows."""
    counts = t.directs.groupBy(F.col("did").alias("id")).agg(F.count("*").alias("numfilms"))
    return (
        t.table("director")
        .join(counts, "id")
        .select("id", "fname", "lname", "numfilms")
        .orderBy(F.desc("numfilms"), "id")
        .limit(k)
    )


def cast_sizes(t: FilmTables) -> DataFrame:
    """Films with at least one cast row and their number of cast rows (roles)."""
    counts = t.actsin.groupBy(F.col("mid").alias("id")).agg(F.count("*").alias("numactors"))
    return t.table("movie").join(counts, "id").select("id", "name", "year", "rank", "numactors")


def largest_casts(t: FilmTables, k: int = 10) -> DataFrame:
    """The k films with the most cast rows."""
    return cast_sizes(t).orderBy(F.desc("numactors"), "id").limit(k)


def smallest_casts(t: FilmTables, k: int = 10) -> DataFrame:
    """The k films with the fewest cast rows, among films with at least one."""
    return cast_sizes(t).orderBy(F.asc("numactors"), "id").limit(k)


def actor_director_links(t: FilmTables) -> DataFrame:
    """(pid, did, mid) for every actor and director who share a film.

    Both bridges are reduced to distinct (person, film) pairs first, so an
    actor with several roles in a film meets each of its directors once.
    """
    acts = t.actsin.select("pid", "mid").distinct()
    dirs = t.directs.select("did", "mid")
    return acts.join(dirs, "mid").select("pid", "did", "mid")


def actor_director_pairs(t: FilmTables) -> DataFrame:
    """For each actor and director pair, the number of films they share."""
    return actor_director_links(t).groupBy("pid", "did").agg(F.count("*").alias("films"))


def actors_with_many_directors(t: FilmTables, at_least: int = 10, k: int = 10) -> DataFrame:
    """The k actors who worked with the most distinct directors, at least ``at_least``."""
    counts = (
        actor_director_links(t)
        .select("pid", "did")
        .distinct()
        .groupBy(F.col("pid").alias("id"))
        .agg(F.count("*").alias("numdirectors"))
        .where(F.col("numdirectors") >= at_least)
    )
    return (
        t.table("person")
        .join(counts, "id")
        .select("id", "fname", "lname", "gender", "numdirectors")
        .orderBy(F.desc("numdirectors"), "id")
        .limit(k)
    )


def approx_actors_with_many_directors(t: FilmTables, log2_size: int = 14) -> DataFrame:
    """Every actor with an estimate of how many distinct directors they worked with.

    Sketches are merged map-side, so no exact de-duplication shuffle of
    (actor, director) pairs is needed. A sketch lists the few directors of most
    actors and only grows to ``2 ** log2_size`` registers (a relative standard
    deviation of 0.8 % by default) for actors with thousands.
    """
    est = (
        t.actsin.select("pid", "mid")
        .join(t.directs.select("did", "mid"), "mid")
        .groupBy(F.col("pid").alias("id"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("did", log2_size)).alias("numdirectors_est"))
    )
    return t.table("person").join(est, "id").select(
        "id", "fname", "lname", "gender", "numdirectors_est"
    )


def best_movies_in_years(t: FilmTables, k: int = 20, start: int = 1995, end: int = 2004) -> DataFrame:
    """The k best films with start <= year <= end, unrated films last."""
    return (
        t.table("movie")
        .where(F.col("year").between(start, end))
        .orderBy(F.desc_nulls_last("rank"), "id")
        .limit(k)
    )


def films_by_year_rank(t: FilmTables) -> DataFrame:
    """Film counts per (year, rank); unrated films form their own group."""
    return t.movie.groupBy("year", "rank").agg(F.count("*").alias("n"))


def movie_rank_summary(t: FilmTables) -> DataFrame:
    """The highest rank, the number of films and the number rated."""
    return t.movie.agg(
        F.max("rank").alias("max_rank"),
        F.count("*").alias("films"),
        F.count("rank").alias("rated"),
    )


def actor_distance(t: FilmTables, start: int) -> DataFrame:
    """Every actor with the fewest shared films that lead to them from the actor ``start``; NULL if none do.

    The search goes from people to films and back, so a film of n people costs n rows, not n * n.
    """
    roles = stored(t.actsin.select("pid", "mid").distinct(), "roles")
    person, film = F.col("pid") * 2, F.col("mid") * 2 + 1  # even and odd: ids of the two kinds may be equal
    there = roles.select(person.alias("src"), film.alias("dst"))
    links = stored(there.unionByName(roles.select(film.alias("src"), person.alias("dst"))), "roles-both-ways")
    steps = steps_from(roles.where(F.col("pid") == start).select(person.alias("id")), links)
    found = steps.where("id % 2 = 0").select(F.expr("id div 2").alias("pid"), F.expr("steps div 2").cast("int").alias("distance"))
    return roles.select("pid").distinct().join(found, "pid", "left")
