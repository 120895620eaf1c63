"""Film jobs as entry points: each takes a session and the folder of line tables.

Scans, checks and loads of the five film text files, and the questions asked
of the accepted tables. Jobs that store results write under a fresh folder of
the checkpoint directory unless given a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import legacy_rejoin, to_bigint
from quarry.operators.constraints import first_per_key, missing_parents, remap_keys, restrict_delete
from quarry.plans import film_queries as fq
from quarry.plans.film_store import FilmStore
from quarry.plans.films import FilmTables, checked_lines, film_tables
from quarry.session import scratch_path
from quarry.sources import film_files as ff

# Director keys changed by the key remap job: old key -> new key.
DIRECTOR_KEY_MAP = {101: 900101, 102: 900102, 103: 900103}


def _lines(spark: SparkSession, root: str, table: str) -> DataFrame:
    return ff.read_line_table(spark, root, ff.LINE_TABLES[table])


# -- scans


def person_scan(spark: SparkSession, root: str) -> DataFrame:
    """Person lines as typed rows by position, without checks."""
    return ff.person_scan(_lines(spark, root, "person"))


def movie_scan(spark: SparkSession, root: str) -> DataFrame:
    """Movie lines as typed rows; titles between the id and the last two fields."""
    return ff.movie_scan(_lines(spark, root, "movie"))


def cast_scan(spark: SparkSession, root: str) -> DataFrame:
    """Latin-1 cast lines as typed rows; the role is the rest of the line."""
    return ff.cast_scan(_lines(spark, root, "actsin"))


def legacy_title_rejoin(spark: SparkSession, root: str) -> DataFrame:
    """Comma-holding movie titles in the mangled form old exports printed."""
    fields = ff.movie_fields(_lines(spark, root, "movie"))
    return fields.where(F.col("n_fields") > 4).select(
        "file_name",
        "line_no",
        to_bigint(F.col("id_text")).alias("id"),
        legacy_rejoin(F.col("name_fragments")).alias("legacy_name"),
    )


# -- checks and loads


def film_column_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every film line that breaks a column rule, with the first rule it breaks."""
    out = None
    for table in ff.LOAD_ORDER:
        bad = checked_lines(table, _lines(spark, root, table)).where(F.col("reason").isNotNull())
        bad = bad.select(F.lit(table).alias("tbl"), "file_name", "line_no", "reason")
        out = bad if out is None else out.unionByName(bad)
    return out


def _valid_cast(spark: SparkSession, root: str) -> DataFrame:
    return checked_lines("actsin", _lines(spark, root, "actsin")).where(F.col("reason").isNull()).drop("reason")


def cast_key_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The first valid cast line of each (pid, mid, role) key."""
    return first_per_key(_valid_cast(spark, root), ["pid", "mid", "role"]).select(
        "pid", "mid", "role", "file_name", "line_no"
    )


def cast_foreign_key_filter(spark: SparkSession, root: str) -> DataFrame:
    """Valid cast lines marked with the parents they lack (person, movie or both)."""
    t = film_tables(spark, root)
    return missing_parents(
        _valid_cast(spark, root),
        [("person", t.person, "pid", "id"), ("movie", t.movie, "mid", "id")],
    )


def film_tables_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load all five film files into the key-checked store; per-table counts."""
    store = FilmStore(spark, store_root or scratch_path(spark, "film-store"))
    store.load(ff.read_film_lines(spark, root), batch="all")
    return store.counts()


def film_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected film line with its table and reason, as the store's load wrote it."""
    store = FilmStore(spark, scratch_path(spark, "film-store"))
    return store.load(ff.read_film_lines(spark, root), batch="all").rejects


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = scratch_path(spark, f"table-{name}")
    table = film_tables(spark, root).table(name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def person_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted person table and read it back."""
    return _stored(spark, root, "person")


def movie_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted movie table and read it back."""
    return _stored(spark, root, "movie")


def director_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted director table and read it back."""
    return _stored(spark, root, "director")


def actsin_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted cast bridge and read it back."""
    return _stored(spark, root, "actsin")


def directs_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted directing bridge and read it back."""
    return _stored(spark, root, "directs")


def remap_director_keys(
    spark: SparkSession, t: FilmTables, key_map: dict[int, int], snapshot_root: str
) -> DataFrame:
    """Change director keys, carry them into directs, and write both snapshots.

    Fails without writing when a new key already belongs to another
    director or two old keys map to one new key. The two snapshots are
    written side by side and a ``_COMMITTED`` marker is written last.
    """
    mapping = spark.createDataFrame(list(key_map.items()), "old bigint, new bigint")
    directors = t.table("director")
    others = directors.join(mapping.select(F.col("old").alias("id")), "id", "left_anti")
    taken = others.join(mapping.select(F.col("new").alias("id")), "id", "left_semi").count()
    if taken or len(set(key_map.values())) != len(key_map):
        raise ValueError("a new director key collides with an existing key")
    new_directors = remap_keys(directors, "id", mapping)
    new_directs = remap_keys(t.table("directs"), "did", mapping)
    new_directors.write.mode("overwrite").parquet(f"{snapshot_root}/director")
    new_directs.write.mode("overwrite").parquet(f"{snapshot_root}/directs")
    spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(
        f"{snapshot_root}/_COMMITTED"
    )
    return spark.read.parquet(f"{snapshot_root}/directs")


def director_key_remap(spark: SparkSession, root: str) -> DataFrame:
    """The directing bridge after remapping directors 101-103 to new keys."""
    return remap_director_keys(
        spark, film_tables(spark, root), DIRECTOR_KEY_MAP, scratch_path(spark, "director-remap")
    )


def delete_films_restricted(
    spark: SparkSession, t: FilmTables, before_year: int, snapshot_root: str
) -> DataFrame:
    """Delete films made before a year unless any bridge row refers to them.

    Returns (id, blocked) per candidate. If any candidate is blocked nothing
    is deleted; otherwise a new movie snapshot without the candidates is
    written, so no bridge row is ever left without its film.
    """
    candidates = t.movie.where(F.col("year") < before_year).select("id")
    marked = restrict_delete(candidates, "id", [(t.actsin, "mid"), (t.directs, "mid")])
    marked.write.mode("overwrite").parquet(f"{snapshot_root}/candidates")
    marked = spark.read.parquet(f"{snapshot_root}/candidates")
    if marked.where("blocked").limit(1).count() == 0:
        t.table("movie").join(marked.select("id"), "id", "left_anti").write.mode("overwrite").parquet(
            f"{snapshot_root}/movie"
        )
    return marked


def movie_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Candidates for deleting films made before 1900, each marked blocked or not."""
    return delete_films_restricted(spark, film_tables(spark, root), 1900, scratch_path(spark, "movie-delete"))


# -- questions over the accepted tables


def actors_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Ten lowest-id people who acted in a film from 1850 up to 1950."""
    return fq.actors_in_period(film_tables(spark, root))


def leap_year_directors(spark: SparkSession, root: str) -> DataFrame:
    """Ten lowest-id directors of a film from a year divisible by four."""
    return fq.leap_year_directors(film_tables(spark, root))


def top_rated_in_year(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-rated films of 2001 with rank above 8.1."""
    return fq.top_rated_in_year(film_tables(spark, root))


def most_prolific_directors(spark: SparkSession, root: str) -> DataFrame:
    """Ten directors with the most directing rows."""
    return fq.most_prolific_directors(film_tables(spark, root))


def largest_casts(spark: SparkSession, root: str) -> DataFrame:
    """Ten films with the most cast rows."""
    return fq.largest_casts(film_tables(spark, root))


def smallest_casts(spark: SparkSession, root: str) -> DataFrame:
    """Ten films with the fewest cast rows, at least one."""
    return fq.smallest_casts(film_tables(spark, root))


def actors_with_many_directors(spark: SparkSession, root: str) -> DataFrame:
    """Ten actors who worked with the most distinct directors, at least ten."""
    return fq.actors_with_many_directors(film_tables(spark, root))


def approx_actors_with_many_directors(spark: SparkSession, root: str) -> DataFrame:
    """Every actor with an estimate of their number of distinct directors."""
    return fq.approx_actors_with_many_directors(film_tables(spark, root))


def actor_director_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Films shared by each actor and director pair."""
    return fq.actor_director_pairs(film_tables(spark, root))


def best_movies_in_years(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    """Top twenty films of 1995-2004, unrated last, also exported as a ';' file."""
    top = fq.best_movies_in_years(film_tables(spark, root), 20, 1995, 2004)
    folder = export_dir or scratch_path(spark, "top-movies")
    export_top_movies(top, folder, 1995, 2004, 20)
    return top


def export_top_movies(top: DataFrame, folder: str, start: int, end: int, k: int) -> str:
    """Write ranked films in order, headerless and ';'-separated, as ``{start}-{end}top{k}.csv``.

    The rows are already limited to k, so they pass through the driver into one file.
    """
    path = f"{folder.rstrip('/')}/{start}-{end}top{k}.csv"
    options = {"sep": ";", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows = top.orderBy(F.desc_nulls_last("rank"), "id").select(F.to_csv(F.struct(*top.columns), options)).collect()
    spark = top.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    out.write("".join(f"{r[0]}\n" for r in rows).encode())
    out.close()
    return path


def films_by_year_rank(spark: SparkSession, root: str) -> DataFrame:
    """Film counts per year and rank."""
    return fq.films_by_year_rank(film_tables(spark, root))


def movie_rank_summary(spark: SparkSession, root: str) -> DataFrame:
    """Highest rank, film count and rated film count."""
    return fq.movie_rank_summary(film_tables(spark, root))


def actor_distance(spark: SparkSession, root: str) -> DataFrame:
    """Every actor with the number of shared films that separate them from person 501."""
    return fq.actor_distance(film_tables(spark, root), 501)


def film_load_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per table, file and reason, to show which files carry the dirt."""
    return film_load_rejects(spark, root).groupBy("tbl", "file_name", "reason").agg(F.count("*").alias("lines"))
