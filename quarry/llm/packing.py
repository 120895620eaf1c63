"""Pack tokenised documents into as few fixed-size training sequences as possible.

Documents are packed by best-two-fit: a sequence is filled greedily with the
longest pieces that still fit, then its smallest piece makes way for two
unpacked ones when those fill the widened gap more tightly. Only lengths matter
for this, so the plan is made once over the count of pieces per length, a table
no larger than the sequence size, and each step of the plan fills as many
equal sequences as the counts allow. Every piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import binary_column, map_batches, saved
from quarry.llm.byte_bpe import STEP_BYTES, byte_bpe


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """(piece lengths of a sequence, number of such sequences) for ``counts[length]`` pieces."""
    left = np.asarray(counts, np.int64).copy()
    lengths, plan = np.arange(capacity + 1), []
    while left.any():
        room, items = capacity, []
        free = left.copy()
        while room and len(fits := np.flatnonzero(free[: room + 1])):
            items.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= items[-1]
        if len(items) > 1 and room:
            gap = room + items[-1]
            # the longest free piece of at most each length, a second one of the same length only if there
            longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            one = np.flatnonzero(free[: gap + 1])
            two = longest[gap - one]
            alone = (two == one) & (free[one] < 2)
            two[alone] = longest[one[alone] - 1]
            sums = np.where(two > 0, one + two, 0)
            if len(sums) and sums.max() > items[-1]:
                k = int(sums.argmax())
                items[-1:] = sorted((int(one[k]), int(two[k])), reverse=True)
        uses = Counter(items)
        copies = min(int(left[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= copies * k
        plan.append((items, copies))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where runs of ranks of a length go."""
    rows, used, sequence = [], Counter(), 0
    for items, copies in plan:
        offset = 0
        for n in items:
            rows.append((n, used[n], sequence, offset))
            used[n] += copies
            offset += n
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Sequences are gapless from offset 0 and hold at most ``capacity`` tokens.
    Columns of these two names are replaced. A row whose length is null, under 1
    or over ``capacity`` gets nulls. Rows may repeat; each has its own place.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # one length may hold a third of all rows, so ranks are counted in shards of a length
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(*names), F.lit(shards)))
    sizes = dealt.groupBy(F.col(length).alias("_length"), F.col("_shard").alias("_of")).count()
    sizes = saved(sizes.where(F.col("_length").between(1, capacity)), "piece-counts")
    before = Window.partitionBy("_length").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("_length").agg(F.sum("count").alias("n")).collect():
        counts[row["_length"]] = row["n"]
    places = _places(best_two_fit(counts, capacity))
    keys = (places[:, 0] << 44) + places[:, 1]

    within = Window.partitionBy(length, "_shard").orderBy(*names)
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(within) - 1)
        .join(starts, (F.col(length) == F.col("_length")) & (F.col("_shard") == F.col("_of")), "left")
        .select(*names, ((F.col("_length").cast("long") * (1 << 44)) + F.col("_before") + F.col("_rank")).alias("_key"))
    )

    def make():
        def apply(batch):
            key = batch["_key"].fill_null(0).to_numpy(zero_copy_only=False)
            at = np.maximum(np.searchsorted(keys, key, side="right") - 1, 0)
            row = places[at] if len(places) else np.zeros((len(key), 4), np.int64)
            first = keys[at] if len(places) else key
            columns = [batch[n] for n in names]
            columns += [pa.array(x, pa.int64(), mask=key == 0) for x in (row[:, 2] + key - first, row[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

        return apply

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(ranked, make, f"{fields}, sequence_id long, offset long")


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``: (key, piece, start, length, ids).

    A document is its ids and then ``end_id``; a null text has the end id alone. The
    first piece of a long document takes the remainder, all others are full. ``ids``
    are joined little-endian unsigned 32-bit integers. Other columns are not looked at.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def make():
        coder = byte_bpe(tokenizer_file)

        def apply(batch):
            ids, bounds = coder.encode(batch["text"], end_id)
            size = np.diff(bounds)
            parts = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), parts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            end = size[row] - (parts[row] - 1 - piece) * capacity
            start = np.where(piece, end - capacity, 0)
            cuts = np.append(bounds[row] + start, bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(end - start, pa.int64()),
                    binary_column(ids.astype("<u4"), cuts * 4),
                ],
                ["key", "piece", "start", "length", "ids"],
            )

        return apply

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids binary"
    return map_batches(source, make, schema, sized_by="text", step=STEP_BYTES).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens, with a checksum of each piece's ids.

    Uses the tokenizer ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """``token_pieces`` and ``pack`` with a checksum in place of the ids themselves."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, file, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(saved(pieces, "token-pieces"), capacity)
