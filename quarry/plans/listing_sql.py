"""Reference SQL (DuckDB dialect) for page selection, used to test it.

Record extraction parses HTML and has no SQL form; it is tested against
hand-written pages instead.
"""

from __future__ import annotations

LISTING_PAGES_SELECT_SQL = r"""
WITH q AS (
  SELECT page_id, url, fetched_at, split_part(url, '?', 1) AS listing,
    CASE WHEN contains(url, '?') THEN regexp_extract(url, '\?([^#]*)', 1) ELSE '' END AS query
  FROM shop_pages),
p AS (
  SELECT *, regexp_matches(query, '(^|&)page=') AS has_page,
    regexp_extract(query, '(^|&)page=([^&]*)', 2) AS page_text
  FROM q)
SELECT page_id, listing,
  CASE WHEN NOT has_page THEN 1
       WHEN regexp_full_match(page_text, '[+-]?[0-9]+') THEN TRY_CAST(page_text AS INTEGER) END AS page_no,
  fetched_at
FROM p
WHERE (CASE WHEN NOT has_page THEN 1
            WHEN regexp_full_match(page_text, '[+-]?[0-9]+') THEN TRY_CAST(page_text AS INTEGER) END)
      BETWEEN 1 AND 34"""
