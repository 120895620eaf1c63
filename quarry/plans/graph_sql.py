"""Reference SQL (DuckDB dialect) for the link-graph jobs, used to test them.

PageRank is written out as one materialised CTE per round, applying the
round formula literally: every link carries r(u)/deg(u), and each node
adds the dangling total minus its own share over N - 1.
"""

from __future__ import annotations

ROUNDS = 10

LINKS_CTE = r"""
link_text AS (
  SELECT file_name, line_no, regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS t FROM link_lines),
scanned AS (
  SELECT file_name, line_no,
    TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)[ \t]+([+-]?[0-9]+)$', 1) AS BIGINT) AS src,
    TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)[ \t]+([+-]?[0-9]+)$', 2) AS BIGINT) AS dst
  FROM link_text),
links AS (SELECT * FROM scanned WHERE src IS NOT NULL AND dst IS NOT NULL),
nodes AS (SELECT DISTINCT id FROM (SELECT src AS id FROM links UNION ALL SELECT dst FROM links)),
deg AS (SELECT src, count(*) AS deg FROM links GROUP BY src)
"""


def with_links(body: str) -> str:
    """A query over ``links``, ``nodes`` and out-degrees ``deg``."""
    return f"WITH {LINKS_CTE}\n{body}"


def _pagerank_cte(rounds: int = ROUNDS) -> str:
    parts = [
        ", n_nodes AS MATERIALIZED (SELECT CAST(count(*) AS DOUBLE) AS n FROM nodes)",
        ", r0 AS MATERIALIZED (SELECT n.id, d.deg IS NULL AS dangling, 1.0::DOUBLE AS r "
        "FROM nodes n LEFT JOIN deg d ON d.src = n.id)",
    ]
    for i in range(1, rounds + 1):
        p = f"r{i - 1}"
        parts.append(
            f""", r{i} AS MATERIALIZED (
  SELECT p.id, p.dangling, 0.15 + 0.85 * (coalesce(s.s, 0.0) +
    CASE WHEN (SELECT n FROM n_nodes) > 1 THEN
      ((SELECT coalesce(sum(r), 0.0) FROM {p} WHERE dangling)
       - CASE WHEN p.dangling THEN p.r ELSE 0.0 END) / ((SELECT n FROM n_nodes) - 1)
    ELSE 0.0 END) AS r
  FROM {p} p LEFT JOIN (
    SELECT l.dst, sum(q.r / d.deg) AS s FROM links l JOIN {p} q ON q.id = l.src
    JOIN deg d ON d.src = l.src GROUP BY l.dst) s ON s.dst = p.id)"""
        )
    parts.append(
        f", ranks AS (SELECT id, r / (SELECT n FROM n_nodes) AS rank FROM r{rounds})"
    )
    return "\n".join(parts)


def with_ranks(body: str) -> str:
    """A query over the final PageRank table ``ranks(id, rank)``."""
    return f"WITH {LINKS_CTE}{_pagerank_cte()}\n{body}"


LINK_SCAN_SQL = with_links("SELECT file_name, line_no, src, dst FROM links")
GRAPH_NODES_SQL = with_links("SELECT id, 1.0::DOUBLE AS rank FROM nodes")
DANGLING_NODES_SQL = with_links(
    "SELECT dst AS node FROM links WHERE dst NOT IN (SELECT src FROM links)"
)
ADJACENCY_LISTS_SQL = with_links(
    "SELECT src, list(dst ORDER BY dst) AS neighbours, CAST(count(*) AS INTEGER) AS degree "
    "FROM links GROUP BY src"
)
DISTINCT_LINKS_SQL = with_links("SELECT DISTINCT src, dst FROM links")
RANK_CONTRIBUTIONS_SQL = with_links(
    "SELECT l.dst, sum(1.0 / d.deg) AS share FROM links l JOIN deg d ON d.src = l.src GROUP BY l.dst"
)
IN_DEGREE_WITH_ZEROS_SQL = with_links("""
SELECT n.id, CAST(coalesce(c.k, 0) AS BIGINT) AS in_degree FROM nodes n
LEFT JOIN (SELECT dst, count(*) AS k FROM links GROUP BY dst) c ON c.dst = n.id""")
PAGERANK_SQL = with_ranks("SELECT id, rank FROM ranks")
RANK_LOOKUP_SQL = with_ranks("SELECT id, rank AS val FROM ranks WHERE id = 1")
RANK_SUMMARY_SQL = with_ranks(
    "SELECT max(rank) AS max_val, CAST(count(*) AS BIGINT) AS nodes FROM ranks"
)
PAGERANK_TOP_NODES_SQL = with_ranks("""
SELECT r.id, r.rank, CAST(coalesce(c.k, 0) AS BIGINT) AS in_degree FROM ranks r
LEFT JOIN (SELECT dst, count(*) AS k FROM links GROUP BY dst) c ON c.dst = r.id
ORDER BY r.rank DESC, r.id LIMIT 10""")
