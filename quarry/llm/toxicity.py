"""Toxicity of documents from sentence scores: multiple-instance learning.

Labels exist for documents only. A sentence is toxic with probability
``sigmoid(bias + sum of the weights of its words and word stems)`` and a document is toxic if at
least one of its sentences is (noisy-or). Training takes a bounded sample of labelled
documents, keeps the words and stems that toxic ones hold far more often, and finds the
weights that make the document labels most likely. The same sentence scores then point
to the offending sentences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import map_batches, saved, text_bytes
from quarry.llm.hashing import words

#: Labelled documents that training uses at most, chosen evenly by a hash of their ids.
TRAINING_ROWS = 12_000
#: Bytes of the word beginnings that count as features of longer words.
STEMS = range(4, 11)
_LETTERS = set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
_SEPARATORS = bytes(b for b in range(256) if b not in _LETTERS)
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Model(NamedTuple):
    keys: np.ndarray  # sorted fingerprints of words and stems
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    key: np.ndarray  # fingerprint of each word or stem
    sentence: np.ndarray  # its sentence
    text: np.ndarray  # each sentence's text
    start: np.ndarray  # each sentence's first word, in bytes from its text's start


def sentences(column: pa.Array) -> Sentences:
    data, bounds = text_bytes(column)
    found = words(data, bounds, _SEPARATORS, STEMS)
    passed = np.cumsum(_SENTENCE_ENDS[data])[found.start]
    new = np.ones(len(found.key), bool)
    new[1:] = (passed[1:] != passed[:-1]) | (found.text[1:] != found.text[:-1])
    number = np.cumsum(new) - 1
    return Sentences(
        np.concatenate([found.key, *(key for _, key in found.stems)]),
        np.concatenate([number, *(number[longer] for longer, _ in found.stems)]),
        found.text[new],
        (found.start - bounds[found.text])[new],
    )


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places in ``keys``, places in the sorted ``wanted``) of equal fingerprints."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    near = np.zeros(1 << 18, bool)  # most keys end here
    near[wanted >> np.uint64(46)] = True
    some = np.flatnonzero(near[keys >> np.uint64(46)])
    at = np.minimum(np.searchsorted(wanted, keys[some]), len(wanted) - 1)
    same = wanted[at] == keys[some]
    return some[same], at[same]


def fit(feature: np.ndarray, sentence: np.ndarray, owner: np.ndarray, toxic: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Feature weights and bias. ``owner`` is each sentence's document, ``toxic`` each document's label."""
    size, texts, count = int(feature.max(initial=-1)) + 1, len(toxic), len(owner)
    w, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = -6.0
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(w[-1] + np.bincount(sentence, w[feature], count), -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), texts))
        slope = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)[owner] * p
        gradient = np.append(np.bincount(feature, slope[sentence], size), slope.sum()) / texts
        gradient[:-1] += 1e-5 * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return w[:-1], float(w[-1])


def _documents_with(sample: DataFrame, only: np.ndarray | None) -> DataFrame:
    """(key, toxic, clean): documents of each kind that hold a word or stem."""

    def make():
        def apply(batch):
            found = sentences(batch["text"])
            text, key = found.text[found.sentence], found.key
            if only is not None:
                some, _ = look_up(key, only)
                text, key = text[some], key[some]
            order = np.lexsort((text, key))
            text, key = text[order], key[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
            bad = batch["toxic"].to_numpy(zero_copy_only=False)[text[new]] == 1
            key, at = np.unique(key[new], return_inverse=True)
            counts = [np.bincount(at, x, len(key)).astype(np.int64) for x in (bad, ~bad)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), *counts)], ["key", "toxic", "clean"])

        return apply

    counted = map_batches(sample, make, "key long, toxic long, clean long", sized_by="text")
    return counted.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` rows of ``labelled``; those with a null label are left out.

    Without both labels the model finds nothing toxic.
    """
    chosen = labelled.where(F.col(label).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("toxic"), F.xxhash64(key).alias("turn")
    )
    last = chosen.select("turn").orderBy("turn").limit(rows).agg(F.max("turn")).head()[0]
    sample = saved(chosen.where(F.col("turn") <= F.lit(last)).select("text", "toxic"), "toxicity-sample")
    bad, total = sample.agg(F.count_if(F.col("toxic") == 1), F.count("*")).head()
    # the sample bounds these tables: first what several toxic texts hold, then its count in all
    often = _documents_with(sample.where("toxic = 1"), None).where("toxic >= 5").toPandas()
    wanted = np.sort(often["key"].to_numpy(np.int64).view(np.uint64))
    table = _documents_with(sample, wanted).toPandas()
    toxic, clean = (table[c].to_numpy(np.float64) for c in ("toxic", "clean"))
    expected = (toxic + clean) * bad / max(1, total)
    telling = (toxic - expected > 4 * np.sqrt(expected + 1)) & (toxic * (total - bad) > 3 * clean * bad)
    keys = np.sort(table["key"].to_numpy(np.int64)[telling].view(np.uint64))
    if not len(keys) or bad == total:
        return Model(keys[:0], np.zeros(0), -12.0)

    def make():
        def apply(batch):
            found = sentences(batch["text"])
            some, at = look_up(found.key, keys)
            order = np.argsort(found.sentence[some], kind="stable")
            number, at = found.sentence[some][order], at[order]
            ends = np.searchsorted(number, np.arange(len(found.text) + 1)).astype(np.int32)
            starts = np.searchsorted(found.text, np.arange(batch.num_rows + 1)).astype(np.int32)
            inner = pa.ListArray.from_arrays(pa.array(ends), pa.array(at.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.ListArray.from_arrays(pa.array(starts), inner)], ["toxic", "hits"])

        return apply

    hits = map_batches(sample, make, "toxic int, hits array<array<int>>", sized_by="text").toPandas()
    owner = np.repeat(np.arange(len(hits)), hits["hits"].map(len))
    found = [s for text in hits["hits"] for s in text]
    sentence = np.repeat(np.arange(len(found)), [len(s) for s in found])
    weights, bias = fit(np.concatenate(found).astype(np.int64), sentence, owner, hits["toxic"].to_numpy() == 1)
    return Model(keys[: len(weights)], weights, bias)


def score(docs: DataFrame, model: Model, text: str = "text", column: str = "score") -> DataFrame:
    """Add ``score``, the probability that any sentence is toxic, and ``offending``, the start bytes of
    sentences that are toxic with a probability of 0.5 or more.

    A null or empty text has no sentence and scores 0. Columns of these names are replaced.
    """
    docs = docs.drop(column, "offending")
    names, fields = docs.columns, [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]

    def make():
        def apply(batch):
            found = sentences(batch[text])
            some, at = look_up(found.key, model.keys)
            total = model.bias + np.bincount(found.sentence[some], model.weights[at], len(found.text))
            p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            clean = np.exp(np.bincount(found.text, np.log1p(-np.minimum(p, 1 - 1e-12)), batch.num_rows))
            bad = p >= 0.5
            ends = np.searchsorted(found.text[bad], np.arange(batch.num_rows + 1)).astype(np.int32)
            offending = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.start[bad].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(1 - clean), offending], [*names, column, "offending"])

        return apply

    return map_batches(docs, make, ", ".join([*fields, f"`{column}` double, offending array<long>"]), sized_by=text)


def held_out(key: str = "doc_id") -> F.Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def trained(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Model:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    seen = docs.select("doc_id", "text").where(~held_out()).join(labels.where(~held_out()), "doc_id")
    return train(seen)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, trained(spark, docs, sf_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending"
    )
