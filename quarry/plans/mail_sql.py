"""Reference SQL (DuckDB dialect) for the mail feature jobs, used to test them."""

from __future__ import annotations

from quarry.functions.features import MESSAGE_CHARS, MESSAGE_WORDS


def _values(items: list[str], alias: str, name: str) -> str:
    rows = ", ".join(f"({i}, '{v}')" for i, v in enumerate(items))
    return f"(VALUES {rows}) AS {alias}(pos, {name})"


MESSAGES_CTE = r"""
messages AS (
  SELECT msg_id, coalesce(min(body), '') AS body, max(is_spam) AS label
  FROM mail_messages GROUP BY msg_id),
worded AS (
  SELECT msg_id, body, label,
    list_transform(regexp_extract_all(body, '[A-Za-z0-9]+'), lambda x: lower(x)) AS ws,
    list_transform(regexp_extract_all(body, '[A-Z]+'), lambda x: length(x)) AS runs
  FROM messages)
"""

_WORD_PCT = (
    "CASE WHEN len(ws) > 0 THEN 100.0 * len(list_filter(ws, lambda x: x = w.word)) / len(ws) "
    "ELSE 0.0 END"
)
_CHAR_PCT = (
    "CASE WHEN length(body) > 0 THEN 100.0 * (length(body) - length(replace(body, c.ch, ''))) "
    "/ length(body) ELSE 0.0 END"
)

MESSAGE_WORD_FREQUENCIES_SQL = f"""WITH {MESSAGES_CTE}
SELECT msg_id, w.word, {_WORD_PCT} AS pct FROM worded CROSS JOIN {_values(MESSAGE_WORDS, 'w', 'word')}"""

MESSAGE_CHAR_FREQUENCIES_SQL = f"""WITH {MESSAGES_CTE}
SELECT msg_id, c.ch, {_CHAR_PCT} AS pct FROM worded CROSS JOIN {_values(MESSAGE_CHARS, 'c', 'ch')}"""

MESSAGE_CAPITAL_RUNS_SQL = f"""WITH {MESSAGES_CTE}
SELECT msg_id,
  CASE WHEN len(runs) > 0 THEN list_sum(runs) / len(runs) ELSE 0.0 END AS run_mean,
  CAST(coalesce(list_max(runs), 0) AS INTEGER) AS run_longest,
  CAST(coalesce(list_sum(runs), 0) AS INTEGER) AS run_total
FROM worded"""

MESSAGE_FEATURES_SQL = f"""WITH {MESSAGES_CTE},
word_rows AS (
  SELECT msg_id, list({_WORD_PCT} ORDER BY w.pos) AS v
  FROM worded CROSS JOIN {_values(MESSAGE_WORDS, 'w', 'word')} GROUP BY msg_id),
char_rows AS (
  SELECT msg_id, list({_CHAR_PCT} ORDER BY c.pos) AS v
  FROM worded CROSS JOIN {_values(MESSAGE_CHARS, 'c', 'ch')} GROUP BY msg_id)
SELECT m.msg_id,
  list_concat(w.v, c.v, [
    CASE WHEN len(m.runs) > 0 THEN list_sum(m.runs) / len(m.runs) ELSE 0.0 END,
    CAST(coalesce(list_max(m.runs), 0) AS DOUBLE),
    CAST(coalesce(list_sum(m.runs), 0) AS DOUBLE)]) AS features,
  m.label
FROM worded m JOIN word_rows w ON w.msg_id = m.msg_id JOIN char_rows c ON c.msg_id = m.msg_id"""
