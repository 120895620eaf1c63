"""Reports over the stored film tables, asked in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.film_store import FilmStore
from quarry.session import scratch_path
from quarry.sources.film_files import read_film_lines

# A person's roles in one film count as one film, however many there are.
ACTOR_CAREERS = """
WITH appearances AS (
  SELECT pid, mid, count(*) AS roles FROM actsin GROUP BY pid, mid
), careers AS (
  SELECT a.pid, sum(a.roles) AS roles, count(*) AS films, min(m.year) AS first_year, max(m.year) AS last_year,
         avg(m.rank) AS mean_rank, max(CASE WHEN m.rank IS NOT NULL THEN struct(m.rank, -m.id AS id) END) AS best
  FROM appearances a JOIN movie m ON m.id = a.mid
  GROUP BY a.pid
)
SELECT p.id, p.fname, p.lname, c.roles, c.films, c.first_year, c.last_year, c.mean_rank, -c.best.id AS best_film
FROM careers c JOIN person p ON p.id = c.pid
"""


def careers(store: FilmStore) -> DataFrame:
    """Every actor's roles, films, years, mean rank and best film, from the stored tables."""
    store.register_views()
    return store.spark.sql(ACTOR_CAREERS)


def actor_careers(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the film files that the store doesn't have yet, then sum up every actor's career from the store."""
    store = FilmStore(spark, store_root or scratch_path(spark, "film-store"))
    store.load(read_film_lines(spark, root), "all")
    return careers(store)
