"""Scans, column checks and the key-checked load on hand-built film lines."""

from __future__ import annotations

from conftest import line_table
from pyspark.sql import functions as F

from quarry.functions.text import legacy_rejoin
from quarry.plans import film_reports
from quarry.plans.film_careers import careers
from quarry.plans.film_corrections import apply_corrections
from quarry.plans.film_queries import actor_distance
from quarry.plans.film_store import FilmStore
from quarry.plans.films import build_film_tables, load_counts
from quarry.sources import film_files as ff
from quarry.streaming.film_batches import load_batches

PERSON_HEADER = "id,fname,lname,gender"
MOVIE_HEADER = "id,name,year,rank"
DIRECTOR_HEADER = "id,fname,lname"
CAST_HEADER = "pid,mid,role"
DIRECTS_HEADER = "did,mid"


def tables(spark, person=(), movie=(), director=(), cast=(), directs=(), suffix="00000"):
    return {
        "person": line_table(spark, person, f"people-{suffix}.txt", PERSON_HEADER),
        "movie": line_table(spark, movie, f"movies-{suffix}.txt", MOVIE_HEADER),
        "director": line_table(spark, director, f"directors-{suffix}.txt", DIRECTOR_HEADER),
        "actsin": line_table(spark, cast, f"cast-{suffix}.txt", CAST_HEADER, binary=True),
        "directs": line_table(spark, directs, f"directing-{suffix}.txt", DIRECTS_HEADER),
    }


def test_movie_title_keeps_its_commas_and_empty_rank_is_null(spark):
    rows = ff.movie_scan(line_table(spark, ["7,Harbour, The (1999),1999,"], header=MOVIE_HEADER)).collect()
    assert [(r.id, r.name, r.year, r.rank) for r in rows] == [(7, "Harbour, The (1999)", 1999, None)]


def test_legacy_rejoin_adds_a_space_after_each_comma(spark):
    fields = ff.movie_fields(line_table(spark, ["7,Harbour, The (1999),1999,"], header=MOVIE_HEADER))
    got = fields.select(legacy_rejoin(F.col("name_fragments")).alias("n")).first().n
    assert got == "Harbour,  The (1999)"


def test_legacy_rejoin_quotes_fragments_with_apostrophes(spark):
    df = spark.createDataFrame([(["Bob's", " [Cut]", "x\"y'"],)], "f array<string>")
    assert df.select(legacy_rejoin(F.col("f"))).first()[0] == '"Bobs",  Cut, x"y'


def test_cast_roles_keep_commas_and_empty_role_is_one_space(spark):
    lines = line_table(spark, ["1,7,", "1,7,[Cook, older]", "2;7;x", "3,8"], header=CAST_HEADER, binary=True)
    rows = sorted(ff.cast_scan(lines).collect(), key=lambda r: r.line_no)
    assert [r.role for r in rows] == [" ", "[Cook, older]", None, None]
    assert rows[2].pid is None and rows[2].mid is None
    assert (rows[3].pid, rows[3].mid) == (3, 8)


def test_cast_lines_decode_latin1(spark):
    lines = line_table(spark, ["1,7,Chloé Fünf"], header=CAST_HEADER, binary=True)
    assert ff.cast_scan(lines).first().role == "Chloé Fünf"


def test_person_scan_strips_the_line_and_keeps_inner_spaces(spark):
    lines = line_table(spark, ["  5,Ann ,Lee,F\r", "x6,Bo,Li,M", "7,Al,Ng"], header=PERSON_HEADER)
    rows = sorted(ff.person_scan(lines).collect(), key=lambda r: r.line_no)
    assert (rows[0].id, rows[0].fname, rows[0].gender) == (5, "Ann ", "F")
    assert rows[1].id is None
    assert rows[2].gender is None


def test_first_valid_line_wins_and_rejects_claim_no_key(spark):
    long_name = "A" * 31
    t = build_film_tables(
        tables(
            spark,
            person=[f"1,{long_name},Lee,F", "1,Ann,Lee,F", "1,Ann,Other,F", "x,Bo,Li,M", "2147483648,Cy,Wu,M"],
            movie=["7,Film,2000,5.0"],
            cast=["1,7,Cook", "9,7,Cook", "1,7,Cook"],
        )
    )
    people = t.table("person").collect()
    assert [(p.id, p.lname) for p in people] == [(1, "Lee")]
    reasons = {(r.tbl, r.line_no): r.reason for r in t.rejects.collect()}
    assert reasons[("person", 2)] == "length"
    assert reasons[("person", 4)] == "duplicate"
    assert reasons[("person", 5)] == "parse"
    assert reasons[("person", 6)] == "range"
    assert reasons[("actsin", 3)] == "orphan"
    assert reasons[("actsin", 4)] == "duplicate"


def test_blank_excess_is_cut_not_rejected(spark):
    padded = "Ann" + " " * 40
    t = build_film_tables(tables(spark, person=[f"1,{padded},Lee,F"]))
    row = t.table("person").first()
    assert row.fname == "Ann" + " " * 27 and len(row.fname) == 30


def test_accepted_plus_rejects_equals_lines(spark):
    t = build_film_tables(
        tables(
            spark,
            person=["1,A,B,F", "1,A,B,F", "2,C,D"],
            movie=["7,F (1999),1999,", "8,G,19xx,", "9,H,2001,8.5"],
            director=["5,D,E", "5,D,E"],
            cast=["1,7,", "1,9,x", "3,7,y"],
            directs=["5,7", "5,7", "6,9"],
        )
    )
    for row in load_counts(t).collect():
        assert row.lines == row.accepted + row.parse + row.range + row.length + row.orphan + row.duplicate


def test_reload_adds_nothing(spark, tmp_path):
    lines = tables(spark, person=["1,A,B,F"], movie=["7,F,1999,"], cast=["1,7,x"])
    store = FilmStore(spark, str(tmp_path / "store"))
    store.load(lines, "b1")
    first = sorted(tuple(r) for r in store.counts().collect())
    store.load(lines, "b2")
    assert sorted(tuple(r) for r in store.counts().collect()) == first
    store.register_views()
    assert spark.sql("SELECT m.name FROM actsin a JOIN movie m ON m.id = a.mid").first().name == "F"


def test_batches_resume_and_equal_one_load(spark, tmp_path):
    b0 = tables(spark, person=["1,A,B,F", "2,C,D,M"], movie=["7,F,1999,"], cast=["1,7,x"], suffix="00000")
    b1 = tables(spark, person=["2,C,E,M", "3,G,H,F"], movie=["8,G,2000,1.0"], cast=["3,8,y", "1,7,x", "2,8,z"], suffix="00001")
    both = {k: b0[k].unionByName(b1[k]) for k in b0}
    store = FilmStore(spark, str(tmp_path / "batches"))
    assert load_batches(both, store, max_batches=1) == ["00000"]
    assert load_batches(both, store) == ["00001"]
    assert load_batches(both, store) == []
    whole = sorted(tuple(r) for r in load_counts(build_film_tables(both)).collect())
    assert sorted(tuple(r) for r in store.counts().collect()) == whole


def test_new_late_and_unnumbered_files_load_once(spark, tmp_path):
    old = tables(spark, person=["1,A,B,F"], suffix="00003")
    late = tables(spark, person=["2,C,D,M"], movie=["7,F,1999,"], suffix="00003")
    late = {k: df.withColumn("file_name", F.concat(F.lit("late-"), "file_name")) for k, df in late.items()}
    plain = {k: df.withColumn("file_name", F.lit("extra.txt")) for k, df in tables(spark, person=["3,E,F,F"]).items()}
    store = FilmStore(spark, str(tmp_path / "late"))
    seen = {k: old[k] for k in old}
    assert load_batches(seen, store) == ["00003"]
    seen = {k: old[k].unionByName(late[k]).unionByName(plain[k]) for k in old}
    assert load_batches(seen, store) == ["", "00003"]
    assert load_batches(seen, store) == []
    store.load(seen, "all")
    assert sorted(r.id for r in store.table("person").collect()) == [1, 2, 3]


def test_corrections_change_stored_tables_once(spark, tmp_path):
    lines = tables(
        spark,
        person=["1,Ann,Lee,F", "2,Bo,Li,M", "1,Anna,Lee,", "x,No,No,M", "1,Eve,Lee,F", "2,Bo,Li,M"],
        movie=["7,Film,1999,7.0", "7,Film,1999,7.00", "8,Other,2000,", "8,Other,2001,5"],
        director=["5,D,E"],
        cast=["1,7,x"],
    )
    store = FilmStore(spark, str(tmp_path / "corrected"))
    store.load(lines, "all")
    found = {tuple(r) for r in apply_corrections(store, lines).collect()}
    assert found == {
        ("person", 1, "fname", "Ann", "Eve", "people-00000.txt", 6),
        ("movie", 8, "year", "2000", "2001", "movies-00000.txt", 5),
        ("movie", 8, "rank", "", "5", "movies-00000.txt", 5),
    }
    assert sorted(r.fname for r in store.table("person").collect()) == ["Bo", "Eve"]
    assert {(r.id, r.year, r.rank) for r in store.table("movie").collect()} == {(7, 1999, 7.0), (8, 2001, 5.0)}
    assert apply_corrections(store, lines).count() == 0
    later = tables(spark, person=["3,Cy,Wu,M", "1,Again,Lee,F"], cast=["3,7,y"], suffix="00001")
    store.load(later, "later")  # goes on from the corrected tables
    assert sorted(r.fname for r in store.table("person").collect()) == ["Bo", "Cy", "Eve"]
    assert store.table("actsin").count() == 2
    assert {r.best_film for r in careers(store).collect()} == {7}


def test_distance_over_shared_films(spark):
    cast = [(1, 7), (1, 7), (2, 7), (2, 8), (3, 8), (4, 9), (5, 9), *((100 + i, 8) for i in range(300))]
    people = sorted({p for p, _ in cast})
    t = build_film_tables(
        tables(
            spark,
            person=[f"{p},A,B,F" for p in people],
            movie=[f"{m},F,1999," for m in (7, 8, 9)],
            cast=[f"{p},{m},role {i}" for i, (p, m) in enumerate(cast)],
        )
    )
    found = {r.pid: r.distance for r in actor_distance(t, 1).collect()}
    assert found == {p: 0 if p == 1 else 1 if p == 2 else None if p in (4, 5) else 2 for p in people}
    assert {r.distance for r in actor_distance(t, 999).collect()} == {None}


def test_batches_loaded_together_equal_one_after_the_other(spark, tmp_path):
    # the first line of 2,7,x arrives before person 2, so it claims no key
    b0 = tables(spark, person=["1,A,B,F"], movie=["7,F,1999,"], cast=["2,7,x", "1,7,x"], suffix="00000")
    b1 = tables(spark, person=["2,C,E,M", "1,A,B,F"], cast=["2,7,x", "1,7,x", "2,7,x", "3,7,x"], suffix="00001")
    both = {k: b0[k].unionByName(b1[k]) for k in b0}
    together, single = (FilmStore(spark, str(tmp_path / name)) for name in ("together", "single"))
    assert load_batches(both, together) == ["00000", "00001"]
    assert len(together.committed_batches()) == 1
    while load_batches(both, single, max_batches=1):
        pass
    found = [sorted(map(tuple, store.rejects().collect())) for store in (together, single)]
    assert found[0] == found[1] == [
        ("actsin", "cast-00000.txt", 2, "orphan"),
        ("actsin", "cast-00001.txt", 3, "duplicate"),
        ("actsin", "cast-00001.txt", 4, "duplicate"),
        ("actsin", "cast-00001.txt", 5, "orphan"),
        ("person", "people-00001.txt", 3, "duplicate"),
    ]


def test_rejects_are_read_from_a_load_that_parses_each_line_once(spark, sf001):
    plan = film_reports.film_load_reject_summary(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
