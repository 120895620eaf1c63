"""Reference SQL (DuckDB dialect) for the film jobs, used to test them.

Each constant reads the raw line tables as views named person_lines,
movie_lines, director_lines, cast_lines and direction_lines, and states
with window functions what the Spark jobs compute with aggregates and
joins.
"""

from __future__ import annotations

# Strip of outer white space, as in the scans.
_STRIP = r"regexp_replace({x}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
# Latin-1 bytes to text: each byte is its own code point.
_LATIN1 = (
    "array_to_string(list_transform(range(0, octet_length({x})), "
    "lambda i: chr(('0x' || substr(hex({x}), 2 * i + 1, 2))::INTEGER)), '')"
)
_INT = r"coalesce(regexp_full_match({x}, '[+-]?[0-9]+'), false)"
_NUM = r"coalesce(regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)"
_I32 = "coalesce(TRY_CAST({x} AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)"
_LONG = "coalesce(length(rtrim({x}, ' ')) > {n}, false)"
_CUT = "CASE WHEN length({x}) > {n} THEN substr({x}, 1, {n}) ELSE {x} END"


def _i(x: str) -> str:
    return _INT.format(x=x)


def _r(x: str) -> str:
    return _I32.format(x=x)


FILM_TABLES_CTE = f"""
p_raw AS (
  SELECT file_name, line_no, string_split({_STRIP.format(x='line')}, ',') AS f
  FROM person_lines WHERE line_no > 1),
p_chk AS (
  SELECT file_name, line_no, f[1] AS id_t, f[2] AS fname, f[3] AS lname, f[4] AS gender,
    CASE WHEN len(f) < 4 OR NOT {_i('f[1]')} THEN 'parse'
         WHEN NOT {_r('f[1]')} THEN 'range'
         WHEN {_LONG.format(x='f[2]', n=30)} OR {_LONG.format(x='f[3]', n=30)}
              OR {_LONG.format(x='f[4]', n=15)} THEN 'length' END AS reason
  FROM p_raw),
p_ok AS (
  SELECT file_name, line_no, CAST(id_t AS BIGINT) AS id,
    {_CUT.format(x='fname', n=30)} AS fname, {_CUT.format(x='lname', n=30)} AS lname,
    {_CUT.format(x='gender', n=15)} AS gender,
    row_number() OVER (PARTITION BY CAST(id_t AS BIGINT) ORDER BY file_name, line_no) AS rn
  FROM p_chk WHERE reason IS NULL),
person AS (SELECT id, fname, lname, gender FROM p_ok WHERE rn = 1),
m_raw AS (
  SELECT file_name, line_no, string_split({_STRIP.format(x='line')}, ',') AS f
  FROM movie_lines WHERE line_no > 1),
m_chk AS (
  SELECT file_name, line_no, f[1] AS id_t,
    CASE WHEN len(f) >= 4 THEN array_to_string(f[2:len(f) - 2], ',') END AS name,
    CASE WHEN len(f) >= 4 THEN f[len(f) - 1] END AS year_t,
    CASE WHEN len(f) >= 4 THEN f[len(f)] END AS rank_t,
    CASE WHEN len(f) < 4 OR NOT {_i('f[1]')} OR NOT {_i('f[len(f) - 1]')}
              OR NOT (f[len(f)] = '' OR {_NUM.format(x='f[len(f)]')}) THEN 'parse'
         WHEN NOT {_r('f[1]')} THEN 'range' END AS reason
  FROM m_raw),
m_ok AS (
  SELECT file_name, line_no, CAST(id_t AS BIGINT) AS id, name, CAST(year_t AS INTEGER) AS year,
    CASE WHEN rank_t <> '' THEN CAST(rank_t AS DOUBLE) END AS rank,
    row_number() OVER (PARTITION BY CAST(id_t AS BIGINT) ORDER BY file_name, line_no) AS rn
  FROM m_chk WHERE reason IS NULL),
movie AS (SELECT id, name, year, rank FROM m_ok WHERE rn = 1),
d_raw AS (
  SELECT file_name, line_no, string_split({_STRIP.format(x='line')}, ',') AS f
  FROM director_lines WHERE line_no > 1),
d_chk AS (
  SELECT file_name, line_no, f[1] AS id_t, f[2] AS fname, f[3] AS lname,
    CASE WHEN len(f) < 3 OR NOT {_i('f[1]')} THEN 'parse'
         WHEN NOT {_r('f[1]')} THEN 'range'
         WHEN {_LONG.format(x='f[2]', n=30)} OR {_LONG.format(x='f[3]', n=30)} THEN 'length' END AS reason
  FROM d_raw),
d_ok AS (
  SELECT file_name, line_no, CAST(id_t AS BIGINT) AS id,
    {_CUT.format(x='fname', n=30)} AS fname, {_CUT.format(x='lname', n=30)} AS lname,
    row_number() OVER (PARTITION BY CAST(id_t AS BIGINT) ORDER BY file_name, line_no) AS rn
  FROM d_chk WHERE reason IS NULL),
director AS (SELECT id, fname, lname FROM d_ok WHERE rn = 1),
a_txt AS (
  SELECT file_name, line_no, {_STRIP.format(x=_LATIN1.format(x='line'))} AS t
  FROM cast_lines WHERE line_no > 1),
a_chk AS (
  SELECT file_name, line_no, split_part(t, ',', 1) AS pid_t, split_part(t, ',', 2) AS mid_t,
    CASE WHEN regexp_matches(t, '^[^,]*,[^,]*,')
         THEN regexp_extract(t, '^[^,]*,[^,]*,(.*)$', 1) END AS role_t,
    CASE WHEN NOT regexp_matches(t, '^[^,]*,[^,]*,') OR NOT {_i("split_part(t, ',', 1)")}
              OR NOT {_i("split_part(t, ',', 2)")} THEN 'parse'
         WHEN NOT {_r("split_part(t, ',', 1)")} OR NOT {_r("split_part(t, ',', 2)")} THEN 'range'
    END AS reason
  FROM a_txt),
a_valid AS (
  SELECT file_name, line_no, CAST(pid_t AS BIGINT) AS pid, CAST(mid_t AS BIGINT) AS mid,
    CASE WHEN role_t = '' THEN ' ' ELSE role_t END AS role
  FROM a_chk WHERE reason IS NULL),
a_marked AS (
  SELECT a.*, CASE WHEN p.id IS NULL AND m.id IS NULL THEN 'both'
                   WHEN p.id IS NULL THEN 'person' WHEN m.id IS NULL THEN 'movie' END AS missing
  FROM a_valid a LEFT JOIN person p ON a.pid = p.id LEFT JOIN movie m ON a.mid = m.id),
a_ok AS (
  SELECT *, row_number() OVER (PARTITION BY pid, mid, role ORDER BY file_name, line_no) AS rn
  FROM a_marked WHERE missing IS NULL),
actsin AS (SELECT pid, mid, role FROM a_ok WHERE rn = 1),
r_raw AS (
  SELECT file_name, line_no, string_split({_STRIP.format(x='line')}, ',') AS f
  FROM direction_lines WHERE line_no > 1),
r_chk AS (
  SELECT file_name, line_no, f[1] AS did_t, f[2] AS mid_t,
    CASE WHEN len(f) < 2 OR NOT {_i('f[1]')} OR NOT {_i('f[2]')} THEN 'parse'
         WHEN NOT {_r('f[1]')} OR NOT {_r('f[2]')} THEN 'range' END AS reason
  FROM r_raw),
r_valid AS (
  SELECT file_name, line_no, CAST(did_t AS BIGINT) AS did, CAST(mid_t AS BIGINT) AS mid
  FROM r_chk WHERE reason IS NULL),
r_marked AS (
  SELECT r.*, (d.id IS NULL OR m.id IS NULL) AS orphan
  FROM r_valid r LEFT JOIN director d ON r.did = d.id LEFT JOIN movie m ON r.mid = m.id),
r_ok AS (
  SELECT *, row_number() OVER (PARTITION BY did, mid ORDER BY file_name, line_no) AS rn
  FROM r_marked WHERE NOT orphan),
directs AS (SELECT did, mid FROM r_ok WHERE rn = 1)
"""


def with_films(body: str) -> str:
    """A query over the accepted film tables person, movie, director, actsin, directs."""
    return f"WITH {FILM_TABLES_CTE}\n{body}"


FILM_LOAD_COUNTS_SQL = with_films("""
, outcomes AS (
  SELECT 'person' AS tbl, reason AS r FROM p_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'person', CASE WHEN rn = 1 THEN 'accepted' ELSE 'duplicate' END FROM p_ok
  UNION ALL SELECT 'movie', reason FROM m_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'movie', CASE WHEN rn = 1 THEN 'accepted' ELSE 'duplicate' END FROM m_ok
  UNION ALL SELECT 'director', reason FROM d_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'director', CASE WHEN rn = 1 THEN 'accepted' ELSE 'duplicate' END FROM d_ok
  UNION ALL SELECT 'actsin', reason FROM a_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'actsin', 'orphan' FROM a_marked WHERE missing IS NOT NULL
  UNION ALL SELECT 'actsin', CASE WHEN rn = 1 THEN 'accepted' ELSE 'duplicate' END FROM a_ok
  UNION ALL SELECT 'directs', reason FROM r_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'directs', 'orphan' FROM r_marked WHERE orphan
  UNION ALL SELECT 'directs', CASE WHEN rn = 1 THEN 'accepted' ELSE 'duplicate' END FROM r_ok)
SELECT tbl, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE r = 'accepted') AS BIGINT) AS accepted,
  CAST(count(*) FILTER (WHERE r = 'parse') AS BIGINT) AS parse,
  CAST(count(*) FILTER (WHERE r = 'range') AS BIGINT) AS range,
  CAST(count(*) FILTER (WHERE r = 'length') AS BIGINT) AS length,
  CAST(count(*) FILTER (WHERE r = 'orphan') AS BIGINT) AS orphan,
  CAST(count(*) FILTER (WHERE r = 'duplicate') AS BIGINT) AS duplicate
FROM outcomes GROUP BY tbl""")

FILM_LOAD_REJECTS_SQL = with_films("""
SELECT 'person' AS tbl, file_name, line_no, reason FROM p_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'person', file_name, line_no, 'duplicate' FROM p_ok WHERE rn > 1
UNION ALL SELECT 'movie', file_name, line_no, reason FROM m_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'movie', file_name, line_no, 'duplicate' FROM m_ok WHERE rn > 1
UNION ALL SELECT 'director', file_name, line_no, reason FROM d_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'director', file_name, line_no, 'duplicate' FROM d_ok WHERE rn > 1
UNION ALL SELECT 'actsin', file_name, line_no, reason FROM a_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'actsin', file_name, line_no, 'orphan' FROM a_marked WHERE missing IS NOT NULL
UNION ALL SELECT 'actsin', file_name, line_no, 'duplicate' FROM a_ok WHERE rn > 1
UNION ALL SELECT 'directs', file_name, line_no, reason FROM r_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'directs', file_name, line_no, 'orphan' FROM r_marked WHERE orphan
UNION ALL SELECT 'directs', file_name, line_no, 'duplicate' FROM r_ok WHERE rn > 1""")

FILM_COLUMN_CHECKS_SQL = with_films("""
SELECT 'person' AS tbl, file_name, line_no, reason FROM p_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'movie', file_name, line_no, reason FROM m_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'director', file_name, line_no, reason FROM d_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'actsin', file_name, line_no, reason FROM a_chk WHERE reason IS NOT NULL
UNION ALL SELECT 'directs', file_name, line_no, reason FROM r_chk WHERE reason IS NOT NULL""")

PERSON_LOAD_SQL = with_films("SELECT id, fname, lname, gender FROM person")
MOVIE_LOAD_SQL = with_films("SELECT id, name, year, rank FROM movie")
DIRECTOR_LOAD_SQL = with_films("SELECT id, fname, lname FROM director")
ACTSIN_LOAD_SQL = with_films("SELECT pid, mid, role FROM actsin")
DIRECTS_LOAD_SQL = with_films("SELECT did, mid FROM directs")

CAST_KEY_DEDUP_SQL = with_films("""
SELECT pid, mid, role, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY pid, mid, role ORDER BY file_name, line_no) AS k
  FROM a_valid) WHERE k = 1""")

CAST_FOREIGN_KEY_FILTER_SQL = with_films(
    "SELECT file_name, line_no, pid, mid, role, missing FROM a_marked"
)

PERSON_SCAN_SQL = f"""
SELECT file_name, line_no,
  CASE WHEN {_i('f[1]')} THEN TRY_CAST(f[1] AS BIGINT) END AS id,
  f[2] AS fname, f[3] AS lname, f[4] AS gender
FROM (SELECT file_name, line_no, string_split({_STRIP.format(x='line')}, ',') AS f
      FROM person_lines WHERE line_no > 1)"""

MOVIE_SCAN_SQL = f"""
SELECT file_name, line_no,
  CASE WHEN {_i('f[1]')} THEN TRY_CAST(f[1] AS BIGINT) END AS id,
  CASE WHEN len(f) >= 4 THEN array_to_string(f[2:len(f) - 2], ',') END AS name,
  CASE WHEN len(f) >= 4 AND {_i('f[len(f) - 1]')} THEN TRY_CAST(f[len(f) - 1] AS INTEGER) END AS year,
  CASE WHEN len(f) >= 4 AND {_NUM.format(x='f[len(f)]')} THEN TRY_CAST(f[len(f)] AS DOUBLE) END AS rank
FROM (SELECT file_name, line_no, string_split({_STRIP.format(x='line')}, ',') AS f
      FROM movie_lines WHERE line_no > 1)"""

LEGACY_TITLE_REJOIN_SQL = f"""
SELECT file_name, line_no,
  CASE WHEN {_i('f[1]')} THEN TRY_CAST(f[1] AS BIGINT) END AS id,
  translate(array_to_string(list_transform(f[2:len(f) - 2],
      lambda x: CASE WHEN contains(x, '''') AND NOT contains(x, '"') THEN '"' || x || '"' ELSE x END),
    ', '), '[]''', '') AS legacy_name
FROM (SELECT file_name, line_no, string_split({_STRIP.format(x='line')}, ',') AS f
      FROM movie_lines WHERE line_no > 1)
WHERE len(f) > 4"""

ACTORS_IN_PERIOD_SQL = with_films("""
SELECT id, fname, lname, gender FROM person
WHERE id IN (SELECT a.pid FROM actsin a JOIN movie m ON a.mid = m.id
             WHERE m.year >= 1850 AND m.year < 1950)
ORDER BY id LIMIT 10""")

LEAP_YEAR_DIRECTORS_SQL = with_films("""
SELECT id, fname, lname FROM director
WHERE id IN (SELECT r.did FROM directs r JOIN movie m ON r.mid = m.id WHERE m.year % 4 = 0)
ORDER BY id LIMIT 10""")

TOP_RATED_IN_YEAR_SQL = with_films("""
SELECT id, name, year, rank FROM movie WHERE year = 2001 AND rank > 8.1
ORDER BY rank DESC, id LIMIT 10""")

MOST_PROLIFIC_DIRECTORS_SQL = with_films("""
SELECT d.id, d.fname, d.lname, CAST(count(*) AS BIGINT) AS numfilms
FROM director d JOIN directs r ON r.did = d.id
GROUP BY d.id, d.fname, d.lname ORDER BY numfilms DESC, d.id LIMIT 10""")

LARGEST_CASTS_SQL = with_films("""
SELECT m.id, m.name, m.year, m.rank, CAST(count(*) AS BIGINT) AS numactors
FROM movie m JOIN actsin a ON a.mid = m.id
GROUP BY m.id, m.name, m.year, m.rank ORDER BY numactors DESC, m.id LIMIT 10""")

SMALLEST_CASTS_SQL = with_films("""
SELECT m.id, m.name, m.year, m.rank, CAST(count(*) AS BIGINT) AS numactors
FROM movie m JOIN actsin a ON a.mid = m.id
GROUP BY m.id, m.name, m.year, m.rank ORDER BY numactors ASC, m.id LIMIT 10""")

ACTORS_WITH_MANY_DIRECTORS_SQL = with_films("""
SELECT p.id, p.fname, p.lname, p.gender, CAST(count(DISTINCT r.did) AS BIGINT) AS numdirectors
FROM person p JOIN actsin a ON a.pid = p.id JOIN directs r ON r.mid = a.mid
GROUP BY p.id, p.fname, p.lname, p.gender HAVING count(DISTINCT r.did) >= 10
ORDER BY numdirectors DESC, p.id LIMIT 10""")

ACTOR_DIRECTOR_PAIRS_SQL = with_films("""
SELECT a.pid, r.did, CAST(count(DISTINCT a.mid) AS BIGINT) AS films
FROM actsin a JOIN directs r ON r.mid = a.mid GROUP BY a.pid, r.did""")

BEST_MOVIES_IN_YEARS_SQL = with_films("""
SELECT id, name, year, rank FROM movie WHERE year BETWEEN 1995 AND 2004
ORDER BY rank DESC NULLS LAST, id LIMIT 20""")

FILMS_BY_YEAR_RANK_SQL = with_films(
    "SELECT year, rank, CAST(count(*) AS BIGINT) AS n FROM movie GROUP BY year, rank"
)

MOVIE_RANK_SUMMARY_SQL = with_films("""
SELECT max(rank) AS max_rank, CAST(count(*) AS BIGINT) AS films, CAST(count(rank) AS BIGINT) AS rated
FROM movie""")

DIRECTOR_KEY_REMAP_SQL = with_films("""
SELECT CASE did WHEN 101 THEN 900101 WHEN 102 THEN 900102 WHEN 103 THEN 900103 ELSE did END AS did, mid
FROM directs""")

MOVIE_DELETE_RESTRICT_SQL = with_films("""
SELECT id, (id IN (SELECT mid FROM actsin) OR id IN (SELECT mid FROM directs)) AS blocked
FROM movie WHERE year < 1900""")

FILM_LOAD_REJECT_SUMMARY_SQL = f"""
SELECT tbl, file_name, reason, CAST(count(*) AS BIGINT) AS lines
FROM ({FILM_LOAD_REJECTS_SQL}) GROUP BY tbl, file_name, reason"""


# First and last valid line per id; a stored number is compared as such and shown as written.
_PERSON_FIELDS = ["fname", "lname", "gender"]
FILM_CORRECTIONS_SQL = with_films(
    """, p_all AS (SELECT * FROM p_ok), d_all AS (SELECT * FROM d_ok),
m_all AS (SELECT m.*, c.year_t, c.rank_t FROM m_ok m JOIN m_chk c USING (file_name, line_no))
"""
    + "\nUNION ALL\n".join(
        f"""SELECT '{tbl}' AS tbl, o.id, '{field}' AS field, o.{shown} AS old_value, n.{shown} AS new_value, n.file_name, n.line_no
FROM {rows} o JOIN (SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1) n USING (id)
WHERE o.rn = 1 AND o.{field} IS DISTINCT FROM n.{field}"""
        for tbl, rows, field, shown in [
            *(("person", "p_all", f, f) for f in _PERSON_FIELDS),
            *(("director", "d_all", f, f) for f in _PERSON_FIELDS[:2]),
            ("movie", "m_all", "name", "name"),
            ("movie", "m_all", "year", "year_t"),
            ("movie", "m_all", "rank", "rank_t"),
        ]
    )
)

ACTOR_CAREERS_SQL = with_films("""
, f AS (SELECT DISTINCT a.pid, m.id, m.year, m.rank FROM actsin a JOIN movie m ON m.id = a.mid)
SELECT p.id, p.fname, p.lname, (SELECT count(*) FROM actsin a WHERE a.pid = p.id) AS roles, count(*) AS films,
  min(f.year) AS first_year, max(f.year) AS last_year, avg(f.rank) AS mean_rank,
  first(f.id ORDER BY f.rank DESC, f.id) FILTER (WHERE f.rank IS NOT NULL) AS best_film
FROM person p JOIN f ON f.pid = p.id GROUP BY p.id, p.fname, p.lname""")
