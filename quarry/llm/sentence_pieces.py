"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text's symbols start as single characters. An agenda holds every adjacent
pair whose joined form is a vocabulary piece, best score first and leftmost
first among equals; the best pair is merged and its new neighbours join the
agenda, until none is left. Characters outside the vocabulary become byte
pieces. No piece crosses from a word into the space before the next one, so
words are encoded one by one and repeated words are looked up. Every newly met
word is also encoded by the sentencepiece library, in one call per Arrow
batch, and a difference stops the job.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import map_batches

SPACE = "▁"
#: Words kept per Python worker before the table starts anew: about 250 MB.
WORDS_KEPT = 1_000_000
_RUN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCoder:
    """Encoder and decoder for one model file. Raises ValueError for other vocabulary types."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=model_file)
        self.cost, self.ids, self.byte_ids = {}, {}, {}
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)):
                self.cost[piece] = -lib.get_score(i)
                self.ids[piece] = i
        if len(self.byte_ids) != 256:
            raise ValueError(f"{model_file}: only vocabularies with byte pieces are supported")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.cost):
            raise ValueError(f"{model_file}: pieces that hold a space after a letter are not supported")
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of a text whose spaces are already marked."""
        cost, size = self.cost, len(text)
        symbols = list(text)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []
        for i in range(size - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in cost:
                agenda.append((cost[pair], i, pair))
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if j >= size or symbols[i] is None or symbols[i] + symbols[j] != pair:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = pair, None
            j = after[i] = after[j]
            if j < size:
                before[j] = i
                joined = pair + symbols[j]
                if joined in cost:
                    heappush(agenda, (cost[joined], i, joined))
            h = before[i]
            if h >= 0:
                joined = symbols[h] + pair
                if joined in cost:
                    heappush(agenda, (cost[joined], h, joined))
        out, ids = [], self.ids
        for s in symbols:
            if s is not None:
                if s in ids:
                    out.append(ids[s])
                else:
                    out.extend(self.byte_ids[b] for b in s.encode())
        return out

    def _check(self, texts: list[str], found: list[list[int]]) -> None:
        for text, ours, theirs in zip(texts, found, self.library.encode(texts, num_threads=1)):
            if ours != theirs:
                raise ValueError(f"the sentencepiece library encodes {text[:80]!r} differently")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, without begin and end ids."""
        split = [t.split(" ") for t in texts]
        plain = [bool(t) and "" not in parts and SPACE not in t for t, parts in zip(texts, split)]
        met = set().union(*(parts for parts, ok in zip(split, plain) if ok))
        new = list(met.difference(self.words))
        if len(self.words) + len(new) > WORDS_KEPT:
            self.words.clear()
            new = list(met)
        found = [self.merge(SPACE + w) for w in new]
        self._check(new, found)
        self.words.update(zip(new, [np.array(ids, "<i4").tobytes() for ids in found]))
        out, word = [], self.words.__getitem__
        for text, parts, ok in zip(texts, split, plain):
            if ok:
                out.append(np.frombuffer(b"".join(map(word, parts)), "<i4"))
            elif text:  # runs of spaces are pieces of their own
                marked = SPACE + text.replace(" ", SPACE)
                ids = [i for run in _RUN.findall(marked) for i in self.merge(run)]
                self._check([text], [ids])
                out.append(np.array(ids, "<i4"))
            else:
                out.append(np.zeros(0, "<i4"))
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def piece_coder(model_file: str) -> PieceCoder:
    """The coder of a model file, kept between the tasks of one Python worker."""
    return PieceCoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every whole text and decode the ids again: (key, ids, decoded).

    ``ids`` ends with the end id and has no begin id. A null or empty text has the
    end id alone and decodes to ''. Repeated rows give repeated rows, a null key stays
    null, and other columns of ``docs`` are not looked at.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def make():
        coder = piece_coder(model_file)
        end = np.array([coder.library.eos_id()], "<i4")

        def apply(batch):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = [np.concatenate((x, end)) for x in coder.encode(texts)]
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
                    pa.array(coder.decode([x.tolist() for x in ids]), pa.string()),
                ],
                ["key", "ids", "decoded"],
            )

        return apply

    kind = source.schema["key"].dataType.simpleString()
    coded = map_batches(source, make, f"key {kind}, ids array<int>, decoded string", sized_by="text")
    return coded.withColumnRenamed("key", key)


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and SHA-256 digests of the ids and the decoded text of every document.

    Uses the BPE model ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
