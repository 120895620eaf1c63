"""Byte-level BPE ids of whole texts with the tokenizers library, which sees each repeated word once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Table entries kept per Python worker before the table starts anew: about 150 MB.
ENTRIES_KEPT = 3_000_000
#: Text bytes encoded together. Arrow hashes the known parts for each such step.
STEP_BYTES = 8 << 20
_SEAM = re.compile(r" (?=\S)")


class ByteBpe:
    """Encodes texts exactly as the library does with ``add_special_tokens=False``.

    The byte-level pattern starts a new token at every space that a non-space
    follows. A text's ids are therefore those of its parts between these places,
    joined. Arrow cuts a batch of texts into parts and numbers the different
    ones, the library encodes those that it has not met yet, and NumPy gathers
    the ids. Texts with a special token's own string go to the library whole.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(file)
        self.dtype = np.dtype("<u4") if self.library.get_vocab_size() > 1 << 16 else np.dtype("<u2")
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values() if t.content]
        self._start_anew()

    def _start_anew(self) -> None:
        self.entry: dict[str, int] = {}  # texts that stand on their own
        # parts that follow a space: their texts, entries, and whether that space joins a longer token
        self.known, self.known_entry, self.joins = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, bool)
        self.ids, self.ends = np.zeros(1 << 16, self.dtype), np.zeros(1 << 14, np.int64)
        self.count = 0

    def _add(self, lists: list[list[int]]) -> np.ndarray:
        """Keep lists of ids; returns their entry numbers."""
        ends = np.cumsum([len(x) for x in lists], dtype=np.int64) + self.ends[self.count]
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while len(self.ends) <= self.count + len(lists):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        self.ids[self.ends[self.count] : ends[-1]] = [i for x in lists for i in x]
        self.ends[self.count + 1 : self.count + len(lists) + 1] = ends
        self.count += len(lists)
        return np.arange(self.count - len(lists), self.count)

    def _entries(self, parts: list[str]) -> np.ndarray:
        """Entry numbers of strings that are encoded on their own."""
        found = list(map(self.entry.get, parts))
        new = list({p for p, e in zip(parts, found) if e is None})
        self.entry.update(zip(new, self._encoded(new).tolist()))
        return np.array(list(map(self.entry.__getitem__, parts)) if new else found, np.int64)

    def _encoded(self, new: list[str]) -> np.ndarray:
        found = [np.zeros(0, np.int64)]
        for at in range(0, len(new), 20_000):
            coded = self.library.encode_batch_fast(new[at : at + 20_000], add_special_tokens=False)
            found.append(self._add([e.ids for e in coded]))
        return np.concatenate(found)

    def _look_up(self, parts: pa.Array) -> np.ndarray:
        """Places in the known parts of different ``parts`` that follow a space."""
        place = pc.index_in(parts, value_set=self.known)
        if place.null_count:
            new = parts.filter(place.is_null())
            texts = new.to_pylist()
            self.known_entry = np.concatenate((self.known_entry, self._encoded([" " + p for p in texts])))
            self.joins = np.concatenate((self.joins, np.array([not p or p[0].isspace() for p in texts], bool)))
            first, self.known = len(self.known), pa.concat_arrays([self.known, new])
            missing = place.is_null().to_numpy(zero_copy_only=False)
            place = place.fill_null(0).to_numpy().astype(np.int64)
            place[missing] = np.arange(first, len(self.known))
            return place
        return place.to_numpy().astype(np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of the texts, ``end_id`` after each, and the n + 1 bounds. Null: the end id alone."""
        if self.count > ENTRIES_KEPT:
            self._start_anew()
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        coded = lists.flatten().dictionary_encode()
        place = self._look_up(coded.dictionary)[coded.indices.to_numpy()]
        first = bounds[:-1]
        entry = self.known_entry[place]
        entry[first] = self._entries(lists.flatten().take(pa.array(first)).to_pylist())
        joins = self.joins[place]  # such texts are cut elsewhere
        joins[first] = False
        slow = np.add.reduceat(joins, first) > 0 if len(first) else np.zeros(0, bool)
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        own = [self._cut_elsewhere(texts[int(i)].as_py(), whole[i]) for i in np.flatnonzero(slow | whole)]
        kept = self.count  # what follows serves this batch only
        end, empty, *own = self._add([[end_id], [], *own])
        for i, e in zip(np.flatnonzero(slow | whole), own):
            entry[bounds[i] : bounds[i + 1]] = empty
            entry[bounds[i]] = e
        entry = np.insert(entry, bounds[1:], end)
        size = self.ends[entry + 1] - self.ends[entry]
        after = np.cumsum(size)
        ids = self.ids[np.repeat(self.ends[entry + 1] - after, size) + np.arange(size.sum())]
        self.count = kept
        return ids, np.concatenate(([0], after[bounds[1:] + np.arange(len(texts))]))

    def _cut_elsewhere(self, text: str, whole: bool) -> list[int]:
        if whole:
            return self.library.encode(text, add_special_tokens=False).ids
        start, *rest = _SEAM.split(text)
        entries = self._entries([start, *(" " + p for p in rest)])
        return [i for e in entries for i in self.ids[self.ends[e] : self.ends[e + 1]].tolist()]


@lru_cache(maxsize=2)
def byte_bpe(file: str) -> ByteBpe:
    """The encoder of a tokenizer file, kept between the tasks of one Python worker."""
    return ByteBpe(file)
