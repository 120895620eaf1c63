"""Prepare documents for language-model training: filter, remove near duplicates, pack.

Every stage of ``STAGES`` takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes it as
Parquet under the checkpoint folder and reads it again as the next stage's documents. All stages but
the last return the columns they were given, with any extra ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import jaccard_join, packing, quality_rules, toxicity
from quarry.llm.arrow import saved


def _text_apart(docs: DataFrame) -> DataFrame:
    """(row, text): all other columns in one, so that none can clash with a filter's own."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")


def _as_before(kept: DataFrame, docs: DataFrame) -> DataFrame:
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labels in ``sf_dir``, is under 0.3. Null texts stay."""
    scored = toxicity.score(_text_apart(docs), toxicity.trained(spark, docs, sf_dir))
    return _as_before(scored.where(F.col("score") < 0.3), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and very short texts go."""
    return _as_before(quality_rules.judged(_text_apart(docs)).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group whose five-word n-grams agree to 80 % or more: the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so ids may be null or repeat. A row without an id
    stays only if its whole group has none.
    """
    # saved, because a number must stay with its row in both uses
    rows = saved(_text_apart(docs).withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    doc_id = F.col("row")["doc_id"]
    key = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "number")
    groups = jaccard_join.duplicate_groups(rows.select(key.alias("key"), "text"), jaccard_join.Likeness(5, 80), key="key")
    extra = groups.where("key <> component_id").select("key.number")
    return _as_before(rows.join(extra, "number", "left_anti"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
