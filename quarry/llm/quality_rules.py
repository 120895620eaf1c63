"""Rule-based quality filter for raw documents, in DataFrame expressions only.

``text_measures`` derives word, symbol, line and repetition counts.
``cascade`` joins rejection rules into one short-circuit test: on a small sample it
measures each rule's seconds and the share of texts it rejects, then puts the
rules that reject most per second first, so most bad texts are dropped before
a costly rule looks at them. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words in a window; a window found twice in a text counts as repetition.
WINDOW = 8
_SPACE = r"[\x20\x09-\x0D]+"
#: Scripts that put no spaces between words.
UNSPACED = (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan",
    "Javanese", "Balinese", "Tai_Le", "New_Tai_Lue", "Tai_Tham", "Tai_Viet",
)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text to ``docs``. A null text counts as empty: all zero.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words inside windows of eight words that occur twice or more).
    Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs = docs.withColumns(
        {
            "_words": F.array_remove(F.split(body, _SPACE), ""),
            "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    n_words = F.size("_words")
    starts = F.sequence(F.lit(1), n_words - WINDOW + 1)
    docs = docs.withColumn(
        "_windows",
        F.when(n_words >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))),
    )
    # only texts that repeat a window at all have their windows sorted
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn(
        "_windows", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )

    def again(w: Column, i: Column) -> Column:
        return F.coalesce(F.get("_windows", i - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(
            F.get("_windows", i + 1)["h"] == w["h"], F.lit(False)
        )

    docs = docs.withColumn(
        "_windows", F.sort_array(F.transform(F.filter("_windows", again), lambda w: w["i"]))
    )
    covered = F.aggregate(
        "_windows",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda a: a["n"],
    )
    return docs.withColumns(
        {
            "n_words": n_words.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_windows")


def rejection_rules(text: str = "text") -> dict[str, Column]:
    """Rules over ``text_measures``, true for texts to reject. None rejects ordinary prose of any language."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    unspaced = "".join(rf"\p{{Is{script}}}" for script in UNSPACED)

    def found(letters: str) -> Column:
        return F.length(F.regexp_replace(body, f"[^{letters}]+", ""))

    # a "word" of an unspaced script is a phrase or sentence, so its length says nothing
    spaced = found(unspaced) * 2 <= found(rf"\p{{L}}\p{{M}}{unspaced}")
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "repeated lines": F.col("n_dup_lines") * 20 > F.col("n_lines") * 7,
        "word length": ((F.col("word_chars") > F.col("n_words") * 15) & spaced) | (F.col("word_chars") < F.col("n_words") * 2),
        "capitals": F.length(F.regexp_replace(body, r"[^A-Z]+", "")) * 10 > F.col("word_chars") * 3,
        "no letters": F.size(F.array_remove(F.split(body, r"(?U)[^\p{L}]+"), "")) * 2 < F.col("n_words"),
    }


def cascade(measured: DataFrame, rules: dict[str, Column], sample_rows: int = 500) -> Column:
    """True where no rule rejects; the rules with most rejections per second come first.

    The order is found on ``sample_rows`` rows. A rule that yields null doesn't reject.
    """
    sample = measured.limit(sample_rows).cache()
    rows = max(1, sample.count())
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = [], 0
        for _ in range(2):  # the first run also compiles the rule
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule)).head()[0]
            seconds.append(time.perf_counter() - began)
        gain[name] = (rejected + 1) / rows / min(seconds)
    sample.unpersist()
    test = F
    for name in sorted(rules, key=gain.get, reverse=True):
        test = test.when(rules[name], False)
    return test.otherwise(True) if rules else F.lit(True)


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measures, ``base_failed`` (too short or too repetitive) and ``kept``.

    Texts under 20 words, or with over 30 % of their words in repeated windows, fail the base
    test; all others get the cascade's verdict. Null and empty texts fail.
    """
    measured = text_measures(docs, text)
    base_failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    # always true, but a row number keeps Spark from copying all measures into a caller's filter on ``kept``
    passes = cascade(measured, rejection_rules(text)) & (F.monotonically_increasing_id() >= 0)
    return measured.withColumns({"base_failed": base_failed, "kept": F.when(base_failed, False).otherwise(passes)})


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
