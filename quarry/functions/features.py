"""Text features of a message body, as Spark SQL expressions.

A word is a maximal run of ASCII letters and digits and matches a listed
word ignoring case; a capital run is a maximal run of ASCII ``A`` to ``Z``.
Percentages are 0 when the body has no words or characters, and every
function treats a NULL body as an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The words and characters whose frequencies describe a message.
MESSAGE_WORDS = ["the", "of", "and", "our", "you", "free", "money", "meeting", "re", "project"]
MESSAGE_CHARS = [";", "(", "[", "!", "$", "#"]


def _body(body: Column) -> Column:
    return F.coalesce(body, F.lit(""))


def words(body: Column) -> Column:
    """The body's words in lower case."""
    return F.transform(F.regexp_extract_all(_body(body), F.lit("[A-Za-z0-9]+"), 0), F.lower)


def _equals(word: str):
    return lambda x: x == F.lit(word.lower())


def word_percentages(body: Column, vocabulary: Sequence[str] = MESSAGE_WORDS) -> Column:
    """Array of 100 * matches / words, one per listed word, in list order."""

    def percentages(ws: Column) -> Column:
        total = F.size(ws)
        matches = [F.size(F.filter(ws, _equals(w))) for w in vocabulary]
        return F.array(*[F.when(total > 0, F.lit(100.0) * m / total).otherwise(F.lit(0.0)) for m in matches])

    # a list of one body's words: they are extracted once, however many are counted
    return F.transform(F.array(words(body)), percentages)[0]


def char_percentages(body: Column, chars: Sequence[str] = MESSAGE_CHARS) -> Column:
    """Array of 100 * occurrences / length (in code points), one per listed character."""
    b = _body(body)
    n = F.length(b)
    return F.array(
        *[
            F.when(n > 0, F.lit(100.0) * (n - F.length(F.replace(b, F.lit(c), F.lit("")))) / n).otherwise(
                F.lit(0.0)
            )
            for c in chars
        ]
    )


def capital_runs(body: Column) -> Column:
    """Struct of run_mean, run_longest and run_total of ASCII capital runs."""
    lengths = F.transform(F.regexp_extract_all(_body(body), F.lit("[A-Z]+"), 0), F.length)
    total = F.aggregate(lengths, F.lit(0), lambda acc, v: acc + v)
    count = F.size(lengths)
    return F.struct(
        F.when(count > 0, total / count).otherwise(F.lit(0.0)).alias("run_mean"),
        F.coalesce(F.array_max(lengths), F.lit(0)).alias("run_longest"),
        total.alias("run_total"),
    )


def message_vector(body: Column) -> Column:
    """Word percentages, character percentages, then run mean, longest and total."""
    runs = capital_runs(body)
    return F.concat(
        word_percentages(body),
        char_percentages(body),
        F.array(
            runs["run_mean"].cast("double"),
            runs["run_longest"].cast("double"),
            runs["run_total"].cast("double"),
        ),
    )
