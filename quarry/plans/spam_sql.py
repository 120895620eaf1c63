"""Reference SQL (DuckDB dialect) for the mail-matrix jobs, used to test them."""

from __future__ import annotations

ROWS_CTE = r"""
split_rows AS (
  SELECT file_name, line_no,
    string_split(regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',') AS v
  FROM spam_rows),
matrix AS (
  SELECT file_name, line_no, list_transform(v[1:57], lambda x: TRY_CAST(x AS DOUBLE)) AS features,
    TRY_CAST(v[58] AS INTEGER) AS label
  FROM split_rows),
cells AS (
  SELECT file_name, line_no, label, unnest(range(0, 57)) AS idx, unnest(features) AS x FROM matrix)
"""

SPAM_MATRIX_SCAN_SQL = f"WITH {ROWS_CTE} SELECT file_name, line_no, features, label FROM matrix"

CLASS_DISTRIBUTION_SQL = f"""WITH {ROWS_CTE}
SELECT label, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM matrix GROUP BY label"""

FEATURE_PROFILE_SQL = f"""WITH {ROWS_CTE}
SELECT CAST(idx AS INTEGER) AS idx, min(x) AS min, max(x) AS max, avg(x) AS mean,
  stddev_samp(x) AS std, CASE WHEN avg(x) <> 0 THEN 100.0 * stddev_samp(x) / avg(x) END AS cv
FROM cells GROUP BY idx"""

FEATURE_MIN_MAX_SQL = f"""WITH {ROWS_CTE}
SELECT CAST(idx AS INTEGER) AS idx, min(x) AS lo, max(x) AS hi FROM cells GROUP BY idx"""

MINMAX_SCALE_SQL = f"""WITH {ROWS_CTE},
ranges AS (SELECT idx, min(x) AS lo, max(x) AS hi FROM cells WHERE line_no % 5 <> 0 GROUP BY idx)
SELECT c.file_name, c.line_no, CASE WHEN c.line_no % 5 = 0 THEN 'test' ELSE 'train' END AS split,
  list(CASE WHEN r.hi = r.lo THEN 0.5 ELSE (c.x - r.lo) / (r.hi - r.lo) END ORDER BY c.idx) AS scaled
FROM cells c JOIN ranges r ON r.idx = c.idx GROUP BY c.file_name, c.line_no"""

_MARGIN = (
    "list_reduce(list_transform(range(0, 57), lambda i: features[i + 1] * "
    "CASE WHEN i < 48 THEN 0.1 WHEN i < 54 THEN 1.0 ELSE 0.01 END), lambda a, b: a + b, 0.0) - 2.0"
)

LINEAR_PREDICT_SQL = f"""WITH {ROWS_CTE}
SELECT file_name, line_no, m AS margin, 1.0 / (1.0 + exp(-m)) AS probability,
  CAST(1.0 / (1.0 + exp(-m)) > 0.5 AS INTEGER) AS prediction
FROM (SELECT *, {_MARGIN} AS m FROM matrix)"""

CLASSIFIER_ACCURACY_SQL = f"""WITH {ROWS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE CAST(1.0 / (1.0 + exp(-m)) > 0.5 AS INTEGER) = label) AS BIGINT) AS correct,
  count(*) FILTER (WHERE CAST(1.0 / (1.0 + exp(-m)) > 0.5 AS INTEGER) = label) / count(*) AS accuracy
FROM (SELECT *, {_MARGIN} AS m FROM matrix) WHERE line_no % 5 = 0"""
