"""Word and n-gram fingerprints of whole Arrow batches, without a Python loop over words."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of SplitMix64: a one-to-one scrambling of unsigned integers."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _byte_codes(separators: bytes) -> np.ndarray:
    """One odd random code per byte, equal for A-Z and a-z, and 0 for separators."""
    folded = np.arange(256)
    folded[65:91] += 32
    codes = mix((folded + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


@lru_cache(maxsize=4)
def _place_codes(size: int) -> np.ndarray:
    return mix(np.arange(1, size + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


class Words(NamedTuple):
    key: np.ndarray  # uint64 fingerprint of the word, A-Z lower-cased
    text: np.ndarray  # index of the text that holds it
    start: np.ndarray  # byte where it starts in the joined bytes
    stems: list[tuple[np.ndarray, np.ndarray]]  # for each stem size: words that are longer, their stems' fingerprints


def words(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE, stems: range = range(0)) -> Words:
    """Fingerprints of all words, in order. A word is a run of bytes outside ``separators``.

    ``stems`` also gives fingerprints of the words' first bytes, in each of these sizes.
    """
    none = np.zeros(0, np.int64)
    nothing = Words(none.astype(np.uint64), none, none, [(none, none.astype(np.uint64)) for _ in stems])
    if not len(data):
        return nothing
    value = _byte_codes(separators)[data]
    inside = value != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[begins] = inside[begins]
    start = np.flatnonzero(first)
    if not len(start):
        return nothing
    value = value[start[0] :]
    span = np.diff(np.append(start, len(data)))
    place = np.arange(len(value)) - np.repeat(start - start[0], span)
    value *= _place_codes(1 << int(span.max()).bit_length())[place]
    begin, parts = start - start[0], []
    if stems:
        size = np.add.reduceat(value != 0, begin, dtype=np.int64)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value)))
        for k in stems:
            longer = np.flatnonzero(size > k)
            parts.append((longer, mix(total[begin[longer] + k] - total[begin[longer]] + np.uint64(k))))
    return Words(mix(np.add.reduceat(value, begin)), np.searchsorted(bounds, start, side="right") - 1, start, parts)


def shingles(found: Words, texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints of ``width``-word runs: (keys, bounds), sorted by text, then key.

    A text with fewer words has its whole word sequence as its only member; one without
    words has none.
    """
    counts = np.bincount(found.text, minlength=texts)
    ends = np.cumsum(counts)
    total = len(found.key)
    key = np.full(total, width, np.uint64)
    left = np.repeat(ends, counts) - np.arange(total)  # words from here to the text's end
    for k in range(width):
        here = left > k
        shifted = np.zeros(total, np.uint64)
        shifted[: total - k] = found.key[k:]
        key = np.where(here, mix(key * np.uint64(0x9E3779B97F4A7C15) + shifted), key)
    keep = (left >= width) | (left == np.repeat(counts, counts))
    key, text = key[keep], found.text[keep]
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    key, text = key[new], text[new]
    return key, np.concatenate(([0], np.cumsum(np.bincount(text, minlength=texts))))
