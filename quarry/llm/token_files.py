"""Token-id files: canonical length-limited Huffman codes in independent blocks.

Layout of a folder:

``codes``   one row per token id that occurs: ``token``, ``bits`` (code length)
``blocks``  rows of about a megabyte: ``part`` and ``start`` (position in the part),
            ``keys`` and ``sizes`` (documents and their token counts), ``payload`` (code
            bits; each document starts at a byte) and ``marks`` (the bit offset of every
            ``MARK``-th token of every document)

Codes are canonical, so their lengths alone restore them. Any block can be read
by itself, and a reader decodes all marked runs of a block side by side, one
table look-up per token.
"""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import binary_column, cut, map_batches, saved
from quarry.llm.byte_bpe import STEP_BYTES, byte_bpe
from quarry.session import scratch_path, ship_package

#: Tokens from one bit-offset mark to the next.
MARK = 512
#: Longest code; the decoding table has two to the power of this many entries.
LONGEST = 18
_BLOCK_BYTES = 1 << 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} tokens need codes of more than {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    rank = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[rank]
    pairs, levels = leaves[:0], []
    for _ in range(longest):
        both = np.concatenate((leaves, pairs))
        order = np.argsort(both, kind="stable")
        levels.append(order < n)
        both = both[order][: len(both) // 2 * 2]
        pairs = both[::2] + both[1::2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(levels):
        single = int(leaf[:take].sum())
        lengths[:single] += 1
        take = 2 * (take - single)
    out = np.empty(n, np.int64)
    out[rank] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code values for the lengths of tokens in ascending order of id."""
    order = np.argsort(lengths, kind="stable")
    width = 1 << (LONGEST - lengths[order])
    codes = np.empty(len(lengths), np.int64)
    codes[order] = (np.cumsum(width) - width) >> (LONGEST - lengths[order])
    return codes


def pack_bits(codes: np.ndarray, lengths: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """``size`` bytes with every code written at its bit offset, high bits first."""
    word, shift = at >> 5, 64 - (at & 31) - lengths
    value = codes.astype(np.uint64) << shift.astype(np.uint64)
    total = size // 4 + 2
    # codes don't overlap, so sums of their bits are exact in 53-bit floats
    high = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), total)
    low = np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), total + 1)[:total]
    return (high + low).astype(">u4").view(np.uint8)[:size]


def unpack_bits(data: np.ndarray, at: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Tokens of runs that start at the bit offsets ``at``, joined. ``table``: token << 5 | length."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    window = np.ndarray(len(data) + 4, ">u4", padded, strides=(1,))
    order = np.argsort(-sizes, kind="stable")
    at, left = at[order].copy(), sizes[order]
    first = (np.cumsum(sizes) - sizes)[order]
    out = np.empty(int(sizes.sum()), "<u4")
    mask = (1 << LONGEST) - 1
    for step in range(int(left[0]) if len(left) else 0):
        live = int(np.searchsorted(-left, -step, side="left"))
        here = at[:live]
        entry = table[(window[here >> 3].astype(np.int64) >> (32 - LONGEST - (here & 7))) & mask]
        out[first[:live] + step] = entry >> 5
        at[:live] += entry & 31
    return out


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text", key: str = "doc_id"
) -> None:
    """Encode every whole text, ``end_id`` after each, and write the ids in ascending order of ``key``.

    A null text is its end id alone. Null keys come first; rows that share a key stay
    together in any order. Other columns of ``docs`` are not looked at.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def encode():
        coder = byte_bpe(tokenizer_file)

        def apply(batch):
            ids, bounds = coder.encode(batch["text"], end_id)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], binary_column(ids, bounds * ids.itemsize), pa.array([ids.itemsize] * len(batch["key"]), pa.int32())],
                ["key", "ids", "width"],
            )

        return apply

    ids = saved(map_batches(source, encode, f"key {kind}, ids binary, width int", sized_by="text", step=STEP_BYTES), "token-ids")
    _code_table(ids).coalesce(1).write.parquet(f"{folder}/codes")
    tokens, lengths = _codes(spark, folder)
    lengths_of = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
    codes_of = lengths_of.copy()
    lengths_of[tokens], codes_of[tokens] = lengths, canonical_codes(lengths)
    shared = spark.sparkContext.broadcast((lengths_of, codes_of))  # no larger than the vocabulary

    def compress():
        length_of, code_of = shared.value

        def apply(batch):
            ids, sizes = _joined(batch)
            length = length_of[ids]
            ends = np.concatenate(([0], np.cumsum(length)))
            first = np.cumsum(sizes) - sizes
            size = (ends[first + sizes] - ends[first] + 7) // 8
            base = np.cumsum(size) - size
            inside = ends[:-1] - np.repeat(ends[first], sizes)
            data = pack_bits(code_of[ids], length, inside + np.repeat(base * 8, sizes), int(size.sum()))
            marked = (np.arange(len(ids)) - np.repeat(first, sizes)) % MARK == 0
            marks = np.concatenate(([0], np.cumsum(-(-sizes // MARK)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    pa.array(sizes, pa.int64()),
                    binary_column(data, np.append(base, len(data))),
                    pa.ListArray.from_arrays(pa.array(marks), pa.array(inside[marked], pa.int64())),
                ],
                ["key", "size", "payload", "marks"],
            )

        return apply

    coded = map_batches(ids, compress, f"key {kind}, size long, payload binary, marks array<long>", sized_by="ids")
    ordered = coded.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(
        _blocks,
        f"part int, start long, keys array<{kind}>, sizes array<long>, payload binary, marks array<long>",
    ).write.option("compression", "none").parquet(f"{folder}/blocks")


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch and each row's number of ids."""
    width = batch["width"][0].as_py()
    rows = batch["ids"].to_pylist()
    return np.frombuffer(b"".join(rows), f"<u{width}"), np.array([len(r) // width for r in rows], np.int64)


def _code_table(ids: DataFrame) -> DataFrame:
    """(token, bits) from the counts of all ids: one partial count per task, then a sum per token."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                found = np.bincount(_joined(batch)[0])
                total, found = (total, found) if len(total) >= len(found) else (found, total)
                total[: len(found)] += found
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["token", "n"])

    counts = ids.select("ids", "width").mapInArrow(count, "token long, n long")
    rows = counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()  # at most the vocabulary
    bits = code_lengths(rows["n"].to_numpy(np.int64))
    return ids.sparkSession.createDataFrame(
        list(zip(rows["token"].tolist(), bits.tolist())), "token long, bits long"
    )


def _codes(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray]:
    rows = spark.read.schema("token long, bits long").parquet(f"{folder}/codes").orderBy("token").toPandas()
    return rows["token"].to_numpy(np.int64), rows["bits"].to_numpy(np.int64)


def _blocks(batches):
    """Join the documents of a sorted partition into rows of about a megabyte."""
    part, start, held, size = TaskContext.get().partitionId(), 0, [], 0

    def block():
        t = pa.Table.from_batches(held).combine_chunks()
        payloads, sizes, marks = (t[c].to_pylist() for c in ("payload", "size", "marks"))
        base = np.cumsum([0, *map(len, payloads)]) * 8
        row = {
            "part": [part],
            "start": [start],
            "keys": [t["key"].to_pylist()],
            "sizes": [sizes],
            "payload": [b"".join(payloads)],
            "marks": [np.concatenate([np.array(m) + b for m, b in zip(marks, base)])],
        }
        kinds = [pa.int32(), pa.int64(), pa.list_(t["key"].type), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row.values(), kinds)], list(row)), sum(sizes)

    for batch in batches:
        for piece in cut(batch, "payload", _BLOCK_BYTES) if batch.num_rows else []:
            held.append(piece)
            size += piece["payload"].nbytes
            if size >= _BLOCK_BYTES:
                row, tokens = block()
                yield row
                start, held, size = start + tokens, [], 0
    if held:
        yield block()[0]


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Documents of a folder: (key, start, n_tokens, ids).

    ``start`` is the number of ids of all documents before this one; ``ids`` are joined
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    tokens, lengths = _codes(spark, folder)
    table = np.zeros(1 << LONGEST, np.int64)
    order = np.argsort(lengths, kind="stable")
    filled = np.repeat((tokens << 5 | lengths)[order], 1 << (LONGEST - lengths[order]))
    table[: len(filled)] = filled
    shared = spark.sparkContext.broadcast(table)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # one row per written part, so this stays as small as a list of files
    totals = blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts, before = {}, 0
    for row in totals.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        parts[row["part"]] = before
        before += row["n"]
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return blocks.mapInArrow(
        partial(_decoded, table=shared, parts=parts), f"key {kind}, start long, n_tokens long, ids binary"
    ).withColumnRenamed("key", key)


def _decoded(batches, table, parts):
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch[name][row] for name in batch.schema.names}
            sizes = block["sizes"].values.to_numpy()
            marks = block["marks"].values.to_numpy()
            data = np.frombuffer(block["payload"].as_buffer(), np.uint8)
            runs = -(-sizes // MARK)
            owner = np.repeat(np.arange(len(sizes)), runs)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
            length = np.minimum(sizes[owner] - step * MARK, MARK)
            ids = unpack_bits(data, marks, length, table.value)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    block["keys"].values,
                    pa.array(parts[block["part"].as_py()] + block["start"].as_py() + ends - sizes),
                    pa.array(sizes),
                    binary_column(ids, np.append(0, ends) * 4),
                ],
                ["key", "start", "n_tokens", "ids"],
            )


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and digest each document's ids.

    Uses the tokenizer ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR; documents end with id 2.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "token-files")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
