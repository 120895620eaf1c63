"""A hidden Markov language model over whole texts, trained and applied across partitions.

Hidden states emit symbols: the most frequent words are symbols of their own, all others share
one per word beginning. A word's probability is its symbol's times its share of that symbol's
words, so every text has an exact likelihood, unknown words included.

Training counts all words, tells the states apart on a few different texts, and then runs
Baum-Welch rounds over every training text until their likelihood stops rising. In a round each task
returns expected counts per symbol and state, which are summed per symbol. Scoring is the scaled forward recursion. It advances many texts side
by side, one word each per step.

Word counts grow with the corpus, so only the most frequent words are sent to every task; the
counts of rarer ones reach the texts through a join.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import binary_column, cut, saved, text_bytes
from quarry.llm.hashing import words
from quarry.session import ship_package

STATES = 8
#: Words with symbols of their own, and shared symbols for word beginnings.
SYMBOLS, SHARED = 8192, 2048
#: Most words whose counts are sent to every task.
FREQUENT = 1 << 19
#: Different training texts that first tell the states apart, and words that a task advances together.
STARTING_ROWS, TOGETHER = 1500, 2_000_000
#: Training ends when a round raises the log10 likelihood by less than this per word.
LEAST_RISE = 1e-4
#: Added to every count, also that of one unseen word.
SMOOTHING = 0.1
END = np.uint64(1)


class Model(NamedTuple):
    keys: np.ndarray  # sorted fingerprints of the frequent words
    counts: np.ndarray
    symbol: np.ndarray  # of each frequent word
    mass: np.ndarray  # smoothed count of all words of each symbol
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # symbol x state


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all words with an end token after each text, their shared symbols, and text bounds."""
    data, bounds = text_bytes(column)
    found = words(data, bounds, stems=range(3, 4))
    sizes = np.bincount(found.text, minlength=len(column)) + 1
    ends = np.cumsum(sizes)
    key, group = np.full(int(ends[-1]), END), np.zeros(int(ends[-1]), np.int64)
    at = np.arange(len(found.key)) + found.text
    key[at] = found.key
    longer, stem = found.stems[0]
    group[at[longer]] = 1 + (stem % np.uint64(SHARED - 1)).astype(np.int64)
    return key, group, np.concatenate(([0], ends))


def count_words(texts: DataFrame) -> DataFrame:
    """(key, group, n) of all words of the ``text`` column, end tokens included."""
    ship_package(texts.sparkSession)

    def run(batches):
        held, size = [], 0

        def merged():
            key, group, n = (np.concatenate(x) for x in zip(*held))
            key, first, at = np.unique(key, return_index=True, return_inverse=True)
            return key, group[first], np.bincount(at, n, len(key)).astype(np.int64)

        for batch in batches:
            for part in cut(batch, "text") if batch.num_rows else []:
                key, group, _ = tokens(part["text"])
                held.append((key, group, np.ones(len(key), np.int64)))
                size += len(key)
                if size > TOGETHER:
                    held = [merged()]
                    size = 0
                    if len(held[0][0]) > 4 * TOGETHER:
                        yield _rows(*held.pop())
        if held:
            yield _rows(*merged())

    counted = texts.select("text").mapInArrow(run, "key long, group int, n long")
    return counted.groupBy("key").agg(F.min("group").alias("group"), F.sum("n").alias("n"))


def _rows(key, group, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(group.astype(np.int32)), pa.array(n)], ["key", "group", "n"])


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each wanted fingerprint's place in ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def symbols(model: Model, key: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, known = _look_up(model.keys, key)
    return np.where(known, model.symbol[at] if len(model.keys) else 0, group), at, known


def forward(model: Model, symbol: np.ndarray, bounds: np.ndarray, expected: list[np.ndarray] | None = None) -> np.ndarray:
    """log10 likelihood of each symbol sequence. ``expected`` (start, move, emit) gets Baum-Welch counts added."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, left = bounds[:-1][order], sizes[order]
    steps = int(left[0]) if len(left) else 0
    live = np.searchsorted(-left, -np.arange(steps), side="left")  # texts longer than the step
    begin = np.concatenate(([0], np.cumsum(live)))  # what a step looks at lies together
    log, state = np.zeros(len(order)), None
    if expected is not None:
        seen, scale = np.empty((len(symbol), STATES), np.float32), np.empty((len(symbol), 1))
        turned = np.empty(len(symbol), np.int64)
    for step in range(steps):
        n = live[step]
        here = symbol[first[:n] + step]
        state = (state[:n] @ model.move if step else model.start) * model.emit.take(here, axis=0)
        total = state @ np.ones((STATES, 1))
        state /= total
        log[:n] += np.log10(total[:, 0])
        if expected is not None:
            now = slice(begin[step], begin[step + 1])
            seen[now], scale[now], turned[now] = state, total, here
    if expected is not None:
        after = np.ones((len(order), STATES))
        for step in range(steps - 1, -1, -1):
            n, now = live[step], slice(begin[step], begin[step + 1])
            here = seen[now] * after[:n]
            if step:
                into = model.emit.take(turned[now], axis=0) * after[:n] / scale[now]
                expected[1] += (seen[begin[step - 1] : begin[step - 1] + n].T @ into) * model.move
                after[:n] = into @ model.move.T
            else:
                expected[0] += here.sum(0)
            seen[now] = here
        for s in range(STATES):
            expected[2][:, s] += np.bincount(turned, seen[:, s], len(model.emit))
    out = np.empty(len(order))
    out[order] = log
    return out


def improved(model: Model, expected: list[np.ndarray]) -> Model:
    """The model that expected counts make most likely, each smoothed a little."""
    start, move, emit = expected
    prior = model.mass / model.mass.sum()
    emit = emit + 20 * prior[:, None] + 1e-6
    return model._replace(
        start=(start + 1) / (start + 1).sum(), move=(move + 1) / (move + 1).sum(1, keepdims=True), emit=emit / emit.sum(0)
    )


def _nothing(model: Model) -> list[np.ndarray]:
    return [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emit)]


def _together(batches, columns: list[str]):
    """Join the tokens of many texts: (their columns, keys, shared symbols, bounds)."""
    held, size = [], 0

    def joined():
        keys, groups, bounds = zip(*(t for _, t in held))
        shift = np.cumsum([0, *map(len, keys)])
        table = pa.Table.from_batches([b for b, _ in held]).combine_chunks()
        ends = np.concatenate([[0], *(b[1:] + s for b, s in zip(bounds, shift))])
        return table, np.concatenate(keys), np.concatenate(groups), ends

    for batch in batches:
        for part in cut(batch, "text") if batch.num_rows else []:
            held.append((part.select(columns), tokens(part["text"])))
            size += len(held[-1][1][0])
            if size >= TOGETHER:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def _encoded(texts: DataFrame, model: Model) -> DataFrame:
    """(turn, symbols) of every text: its fingerprint, and its symbols as 16-bit numbers."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # FREQUENT and SYMBOLS bound its size

    def run(batches):
        for table, key, group, bounds in _together(batches, ["turn"]):
            symbol, _, _ = symbols(shared.value, key, group)
            column = binary_column(symbol.astype("<u2").view(np.uint8), 2 * bounds)
            yield from pa.Table.from_arrays([table["turn"], column], ["turn", "symbols"]).to_batches(max_chunksize=5000)

    return texts.select("text", F.xxhash64("text").alias("turn")).mapInArrow(run, "turn long, symbols binary")


def _sequences(batches):
    """Join the symbols of many texts: (symbols, bounds)."""
    held, size = [], 0

    def joined():
        data, bounds = zip(*held)
        ends = np.cumsum(np.concatenate([[0], *map(np.diff, bounds)]))
        return np.concatenate(data).view("<u2").astype(np.int64), ends // 2

    for batch in batches:
        for part in cut(batch, "symbols", 2 * TOGETHER) if batch.num_rows else []:
            column = part["symbols"].cast(pa.large_binary())
            _, offsets, data = column.buffers()
            bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
            if held and size + bounds[-1] - bounds[0] > 2 * TOGETHER:
                yield joined()
                held, size = [], 0
            held.append((np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds))
            size += bounds[-1] - bounds[0]
    if held:
        yield joined()


def _started(encoded: DataFrame, model: Model) -> Model:
    """States that differ, because each of a few different texts counts for one of them."""
    last = encoded.select("turn").distinct().orderBy("turn").limit(STARTING_ROWS).agg(F.max("turn")).head()[0]
    sample = encoded.where(F.col("turn") <= F.lit(last)).dropDuplicates(["turn"]).orderBy("turn").toArrow()
    rng = np.random.default_rng(17)
    expected = _nothing(model)
    for symbol, bounds in _sequences(sample.to_batches()):
        owner = np.repeat(rng.integers(0, STATES, len(bounds) - 1), np.diff(bounds))
        np.add.at(expected[2], (symbol, owner), 1)
        expected[1] += np.eye(STATES) * len(symbol) / STATES
    return improved(model, expected)


def _round(encoded: DataFrame, model: Model) -> tuple[list[np.ndarray], float]:
    """Baum-Welch counts of all texts, and their log10 likelihood."""
    none = model.keys[:0]
    shared = encoded.sparkSession.sparkContext.broadcast(model._replace(keys=none, counts=none, symbol=none))
    columns = [f"s{s}" for s in range(STATES)]

    def run(batches):
        now, log = shared.value, 0.0
        expected = _nothing(now)
        for symbol, bounds in _sequences(batches):
            log += forward(now, symbol, bounds, expected).sum()
        start, move, emit = expected
        used = np.flatnonzero(emit.sum(1))
        rows = np.vstack((emit[used], start, move, np.full(STATES, log)))
        number = np.concatenate((used, -1 - np.arange(STATES + 2)))
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), *map(pa.array, rows.T.copy())], ["symbol", *columns])

    sums = (
        encoded.select("symbols")
        .mapInArrow(run, "symbol int, " + ", ".join(f"{c} double" for c in columns))
        .groupBy("symbol")
        .agg(*(F.sum(c).alias(c) for c in columns))
        .toPandas()
    )
    shared.unpersist()
    all_rows = np.zeros((len(model.emit) + STATES + 2, STATES))  # those with negative numbers come last
    all_rows[sums["symbol"].to_numpy()] = sums[columns].to_numpy()
    start, move, log = all_rows[-1], all_rows[-2 : -2 - STATES : -1], all_rows[-2 - STATES, 0]
    return [start, move, all_rows[: len(model.emit)]], float(log)


def train(texts: DataFrame, counts: DataFrame) -> Model:
    """Fit on every row of ``texts`` (column ``text``, not null), given its ``count_words``."""
    levels = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, total = 10_001, 0
    for row in levels:
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["n"]
    frequent = counts.where(F.col("n") >= least).toPandas()
    order = np.argsort(frequent["key"].to_numpy(np.int64).view(np.uint64))
    keys = frequent["key"].to_numpy(np.int64).view(np.uint64)[order]
    number, symbol = (frequent[c].to_numpy(np.int64)[order] for c in ("n", "group"))
    mass = np.full(SHARED + SYMBOLS, SMOOTHING)
    for row in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        mass[row["group"]] += row["n"] + SMOOTHING * row["words"]
    own = np.lexsort((keys, -number))[:SYMBOLS]
    np.subtract.at(mass, symbol[own], number[own] + SMOOTHING)
    symbol[own] = SHARED + np.arange(len(own))
    mass[symbol[own]] = number[own] + SMOOTHING
    mass = np.maximum(mass, SMOOTHING)
    even = np.full(STATES, 1 / STATES)
    prior = np.repeat((mass / mass.sum())[:, None], STATES, axis=1)
    model = Model(keys, number, symbol, mass, even, np.tile(even, (STATES, 1)), prior)
    encoded = saved(_encoded(texts, model), "text-symbols")
    if encoded.isEmpty():
        return model
    model, before = _started(encoded, model), -np.inf
    while True:
        expected, log = _round(encoded, model)
        model = improved(model, expected)
        if not log - before >= LEAST_RISE * expected[2].sum():
            return model
        before = log


def score(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every row: log10 likelihoods.

    ``base_score`` is that of smoothed single-word counts, ``score`` the model's. A null or empty text is
    its end token alone. Rows may repeat; other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        now = shared.value
        log_count = np.log10(now.counts + SMOOTHING)
        log_mass = np.log10(now.mass)
        row = TaskContext.get().partitionId() << 40
        for table, key, group, bounds in _together(batches, ["key"]):
            symbol, at, known = symbols(now, key, group)
            first = bounds[:-1]
            count = np.where(known, log_count[at] if len(log_count) else 0.0, 0.0)
            total = np.add.reduceat(count, first)
            model_log = forward(now, symbol, bounds) + total - np.add.reduceat(log_mass[symbol], first)
            rare = np.concatenate(([0], np.cumsum(~known)))[bounds].astype(np.int32)
            size = len(first)
            yield from pa.Table.from_arrays(
                [
                    pa.array(np.arange(row, row + size)),
                    table["key"],
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(known.astype(np.int64), first)),
                    pa.array(total),
                    pa.array(model_log),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(key[~known].view(np.int64))),
                ],
                ["row", "key", "n_tokens", "n_known", "base", "model", "rare"],
            ).to_batches(max_chunksize=5000)
            row += size

    scored = saved(
        source.mapInArrow(
            run, f"row long, key {kind}, n_tokens long, n_known long, base double, model double, rare array<long>"
        ),
        "text-scores",
    )
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).head()
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts.select("key", "n"), "key", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log"), F.count("n").alias("known")
    )
    log = F.coalesce("log", F.lit(0.0))
    each = float(np.log10(size["n"] + SMOOTHING * (size["words"] + 1)))
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            F.col("key").alias(key),
            "n_tokens",
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            F.lit(size["n"]).cast("long").alias("train_tokens"),
            (F.col("base") + log - F.col("n_tokens") * each).alias("base_score"),
            (F.col("model") + log).alias("score"),
        )
    )


def held_out(key: str = "doc_id") -> F.Column:
    """True for the tenth of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 10 == 0, F.lit(False))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model learnt from nine tenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    seen = docs.where(~held_out()).select(F.coalesce("text", F.lit("")).alias("text"))
    counts = saved(count_words(seen), "word-counts")
    scored = score(docs, train(seen, counts), counts)
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])
