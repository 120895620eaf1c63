"""Reference SQL (DuckDB dialect) for the document-collection jobs, used to test them."""

from __future__ import annotations

from quarry.plans.film_sql import FILM_TABLES_CTE

DOCUMENTS_CTE = FILM_TABLES_CTE + """,
docs AS (
  SELECT 'person' AS kind, 0 AS kind_order, file_name, line_no, TRY_CAST(id_t AS BIGINT) AS pe_id,
    NULL::BIGINT AS mo_id, NULL::BIGINT AS di_id, NULL::BIGINT AS pid, NULL::BIGINT AS mid,
    NULL::BIGINT AS did, fname, lname, gender, NULL::VARCHAR AS name, NULL::INTEGER AS year,
    NULL::DOUBLE AS rank, NULL::VARCHAR AS role
  FROM p_chk WHERE reason IS DISTINCT FROM 'parse'
  UNION ALL
  SELECT 'movie', 1, file_name, line_no, NULL, TRY_CAST(id_t AS BIGINT), NULL, NULL, NULL, NULL,
    NULL, NULL, NULL, name, TRY_CAST(year_t AS INTEGER),
    CASE WHEN rank_t <> '' THEN TRY_CAST(rank_t AS DOUBLE) END, NULL
  FROM m_chk WHERE reason IS DISTINCT FROM 'parse'
  UNION ALL
  SELECT 'director', 2, file_name, line_no, NULL, NULL, TRY_CAST(id_t AS BIGINT), NULL, NULL, NULL,
    fname, lname, NULL, NULL, NULL, NULL, NULL
  FROM d_chk WHERE reason IS DISTINCT FROM 'parse'
  UNION ALL
  SELECT 'actsin', 3, file_name, line_no, NULL, NULL, NULL, TRY_CAST(pid_t AS BIGINT),
    TRY_CAST(mid_t AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    CASE WHEN role_t = '' THEN ' ' ELSE role_t END
  FROM a_chk WHERE reason IS DISTINCT FROM 'parse'
  UNION ALL
  SELECT 'directs', 4, file_name, line_no, NULL, NULL, NULL, NULL, TRY_CAST(mid_t AS BIGINT),
    TRY_CAST(did_t AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM r_chk WHERE reason IS DISTINCT FROM 'parse'),
first_person AS (
  SELECT pe_id, fname, lname, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY pe_id ORDER BY file_name, line_no) AS k
    FROM docs WHERE kind = 'person') WHERE k = 1),
first_director AS (
  SELECT di_id, fname, lname FROM (
    SELECT *, row_number() OVER (PARTITION BY di_id ORDER BY file_name, line_no) AS k
    FROM docs WHERE kind = 'director') WHERE k = 1),
last_role AS (
  SELECT mid, pid, role FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, pid ORDER BY file_name DESC, line_no DESC) AS k
    FROM docs WHERE kind = 'actsin') WHERE k = 1)
"""


def with_documents(body: str) -> str:
    """A query over the document collection ``docs`` and its lookup tables."""
    return f"WITH {DOCUMENTS_CTE}\n{body}"


FILM_DOCUMENTS_LOAD_SQL = with_documents("""
SELECT substr(md5(concat_ws(chr(1), kind, file_name, CAST(line_no AS VARCHAR))), 1, 24) AS doc_id,
  kind, file_name, line_no, pe_id, mo_id, di_id, pid, mid, did, fname, lname, gender, name, year,
  rank, role
FROM docs""")

FILM_DOCUMENTS_BUCKETED_SQL = with_documents(
    "SELECT file_name, line_no, mo_id, name, year, rank FROM docs WHERE kind = 'movie'"
)

DOCUMENTS_BY_FIELD_SQL = with_documents(
    "SELECT file_name, line_no, kind, pid, did, role FROM docs WHERE mid = 4242"
)

DOCUMENT_FIRST_MATCH_SQL = with_documents("""
SELECT file_name, line_no, pe_id, fname, lname, gender FROM docs WHERE pe_id = 501
ORDER BY kind_order, file_name, line_no LIMIT 1""")

MOVIE_LINKS_SPLIT_SQL = with_documents("""
SELECT file_name, line_no, mid, CASE WHEN pid IS NOT NULL THEN 'cast' ELSE 'director' END AS section
FROM docs WHERE mid IS NOT NULL""")

LAST_ROLE_PER_ACTOR_SQL = with_documents("SELECT mid, pid, role FROM last_role")

CAST_PERSON_LOOKUP_SQL = with_documents("""
SELECT d.file_name, d.line_no, d.pid, d.mid, d.role, p.fname, p.lname, p.gender
FROM docs d LEFT JOIN first_person p ON p.pe_id = d.pid WHERE d.kind = 'actsin'""")

MOVIE_INFO_SQL = with_documents("""
, films AS (SELECT * FROM docs WHERE kind = 'movie' AND name = 'Crowd Chronicle (2010)')
SELECT mo_id, name, year, rank, 'film' AS section, NULL::BIGINT AS person_id, NULL::VARCHAR AS fname,
  NULL::VARCHAR AS lname, NULL::VARCHAR AS gender, NULL::VARCHAR AS role FROM films
UNION ALL
SELECT r.mid, NULL, NULL, NULL, 'cast', r.pid, p.fname, p.lname, p.gender, r.role
FROM last_role r LEFT JOIN first_person p ON p.pe_id = r.pid
WHERE r.mid IN (SELECT mo_id FROM films)
UNION ALL
SELECT d.mid, NULL, NULL, NULL, 'director', d.did, f.fname, f.lname, NULL, NULL
FROM docs d LEFT JOIN first_director f ON f.di_id = d.did
WHERE d.kind = 'directs' AND d.mid IN (SELECT mo_id FROM films)""")
