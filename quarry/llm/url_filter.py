"""Allow and block rules for URLs: a range join by sweeping over sorted keys.

A host's labels are reversed (``blog.example.net`` becomes ``net.example.blog.``), so a
host and all its subdomains are one interval of keys. Pages and rules are dealt
into key ranges and sorted; a sweep over each range keeps a stack of the rule hosts
whose intervals are open. They are nested, so the top of the stack is the closest
host, and each host's rules are tried longest path first.

Range bounds come from a sample of page keys. A key that many pages share fills
several equal bounds and is spread over as many ranges; rules are copied to every
range their interval touches.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package

#: The rules that the page filter applies: (verdict, host, path).
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both '' for a null URL or one without ``://``."""
    body = F.coalesce(F.col(url).cast("string"), F.lit(""))
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(body, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(body, _PARTS, 2),
        }
    )


def _host_key(host) -> F.Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def apply_rules(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path; the longest host wins,
    then the longest path. ``rule`` is null and the verdict ``otherwise`` where none fits,
    as for null URLs. Repeated pages give repeated rows; of equal rules one counts.
    """
    spark = pages.sparkSession
    ship_package(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = url_parts(pages.select(F.col(key).alias("id"), F.col(url).alias("url")))
    kind = parts.schema["id"].dataType.simpleString()
    parts = parts.select(
        "id", "host", "path", _host_key(F.col("host")).alias("key"), F.lit(1).alias("page"), F.lit(None).cast("string").alias("verdict")
    )
    entries = rules.select(
        F.lit(None).cast(kind).alias("id"), "host", "path", _host_key(F.col("host")).alias("key"), F.lit(0).alias("page"), "verdict"
    ).distinct()
    found = sorted(r["key"] for r in parts.select("key").orderBy(F.rand(7)).limit(50 * ranges).collect())
    bounds = [found[i * len(found) // ranges] for i in range(1, ranges)] if found else []

    def deal(batches):
        turn = 0
        for batch in batches:
            spans, rows = [], []
            for i, (k, page) in enumerate(zip(batch["key"].to_pylist(), batch["page"].to_pylist())):
                first = bisect_left(bounds, k)
                if page:
                    turn += 1
                    spans.append(first + turn % max(1, bisect_right(bounds, k) - first))
                    rows.append(i)
                else:  # the last possible key of the interval has "/" in place of the closing "."
                    touched = range(first, bisect_left(bounds, k[:-1] + "/") + 1)
                    spans.extend(touched)
                    rows.extend([i] * len(touched))
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(spans, pa.int32()), *taken.columns], ["span", *batch.schema.names])

    def sweep(batches):
        span, stack = None, []
        for batch in batches:
            rules_hit, verdicts, pages_at = [], [], []
            columns = (batch[n].to_pylist() for n in ("span", "key", "page", "host", "path", "verdict"))
            for i, (here, k, page, host, path, verdict) in enumerate(zip(*columns)):
                if here != span:
                    span, stack = here, []
                while stack and not k.startswith(stack[-1][0]):
                    stack.pop()
                if not page:
                    if not stack or stack[-1][0] != k:
                        stack.append((k, []))
                    stack[-1][1].append((path, verdict, host + path))
                    stack[-1][1].sort(key=lambda r: (-len(r[0]), r))
                    continue
                fits = (r for _, own in reversed(stack) for r in own if path.startswith(r[0]))
                _, verdict, rule = next(fits, (None, otherwise, None))
                pages_at.append(i)
                rules_hit.append(rule)
                verdicts.append(verdict)
            own = batch.select(["id", "host", "path"]).take(pa.array(pages_at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(rules_hit, pa.string()), pa.array(verdicts, pa.string())],
                ["id", "host", "path", "rule", "verdict"],
            )

    events = parts.unionByName(entries).mapInArrow(
        deal, f"span int, id {kind}, host string, path string, key string, page int, verdict string"
    )
    return (
        events.repartition("span")
        .sortWithinPartitions("span", "key", "page")
        .mapInArrow(sweep, f"id {kind}, host string, path string, rule string, verdict string")
        .withColumnRenamed("id", key)
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every stored page's URL by ``RULES``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return apply_rules(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"))
