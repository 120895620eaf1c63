"""Word-piece token counts by a linear longest-match automaton.

Greedy word-piece tokenisation takes the longest vocabulary piece at each place. The
automaton is the vocabulary's trie with two additions per node: a failure link to
the node that the unread rest reaches once the pieces matched so far are taken,
and the number of those pieces. Every character is read once, nothing is read
again after a mismatch, and no piece is ever built.
"""

from __future__ import annotations

import os
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import map_batches

#: Starts a piece that can only begin a word.
WORD_START = "▁"
WORDS_KEPT = 1_000_000


class LongestMatch(dict):
    """Word -> number of pieces; 1 for a word that the vocabulary can't cover. Computed once per word."""

    def __init__(self, pieces: list[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}]
        ends = {0: False}
        for piece in filter(None, pieces):
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    ends[len(self.next)] = False
                    self.next.append({})
                node = self.next[node][c]
            ends[node] = True
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if ends[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and c not in self.next[at]:
                    at, count = self.fail[at], count + self.popped[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][c], count

    def __missing__(self, word: str) -> int:
        node, count = 0, 0
        for c in WORD_START + word:
            while c not in self.next[node]:
                count += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    self[word] = 1
                    return 1
            node = self.next[node][c]
        while node > 0:
            count += self.popped[node]
            node = self.fail[node]
        self[word] = count = count if node == 0 else 1
        return count


@lru_cache(maxsize=2)
def model_pieces(model_file: str) -> LongestMatch:
    """The automaton over a sentencepiece model's text pieces, kept between the tasks of a worker."""
    from sentencepiece import SentencePieceProcessor

    lib = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(lib.get_piece_size()) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
    return LongestMatch([lib.id_to_piece(i) for i in plain])


def token_counts(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_words, n_tokens) of every whole text. Words are cut at white space.

    Null and empty texts have no tokens. Rows may repeat; other columns are not looked at.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def make():
        counts = model_pieces(model_file)

        def apply(batch):
            words, tokens = [], []
            for text in batch["text"].to_pylist():
                found = (text or "").split()
                words.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
            if len(counts) > WORDS_KEPT:
                counts.clear()
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.array(words, np.int64)), pa.array(np.array(tokens, np.int64))],
                ["key", "n_words", "n_tokens"],
            )

        return apply

    kind = source.schema["key"].dataType.simpleString()
    return map_batches(source, make, f"key {kind}, n_words long, n_tokens long", sized_by="text").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedy word-piece counts of every document over the pieces of ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
