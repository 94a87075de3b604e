"""Vectorised 64-bit hashes of the words and word n-grams of many texts.

A word's hash is a polynomial over its UTF-8 bytes, read off a running sum, so
numpy handles a block of text at once.  Blocks are cut between words, so
memory does not grow with the length of a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

#: A worker keeps the powers of the base for a block, 16 bytes for each byte of it or up to twice that.
BLOCK_BYTES = 1 << 16
SLICE_CHARS = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_WHITE = b"\t\n\x0b\x0c\r "
_GAP = re.compile(rb"[\x09-\x0D\x20]")

#: Byte classes: a word is a run of one class, and class 0 separates words.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[list(_WHITE)] = 0
#: As ``WORDS``, but a run of ASCII punctuation is a word of its own.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""

    def powers(base: int) -> np.ndarray:
        row = np.full(n, base, dtype=np.uint64)
        row[0] = 1
        return np.multiply.accumulate(row)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def _hash_block(block: bytes, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer(b" " + block + b" ", dtype=np.uint8)
    kind = classes[chars]
    cuts = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    word = np.flatnonzero(kind[cuts[:-1]]) if len(cuts) else cuts
    starts, ends = cuts[word], cuts[word + 1] if len(word) else word
    up, down = _powers(1 << max(12, len(chars).bit_length()))
    total = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum((chars + np.uint64(1)) * up[: len(chars)], out=total[1:])
    return starts - 1, mix((total[ends] - total[starts]) * down[starts])


def word_hashes(
    texts: Sequence[str | None], classes: np.ndarray = WORDS, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text where its words begin.

    The second array has one entry more than there are texts.  ``lower`` takes
    A-Z as a-z.  A null text has no words.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    begins = np.cumsum([0, *(len(d) + 1 for d in data)])
    joined = b" ".join(data)
    joined = joined.lower() if lower else joined
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(joined):
        gap = _GAP.search(joined, at + BLOCK_BYTES)
        end = gap.start() if gap else len(joined)
        where, found = _hash_block(joined[at:end], classes)
        starts.append(where + at)
        hashes.append(found)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive words."""
    size = max(0, len(words) - n + 1)
    h = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        h = h * np.uint64(_BASE) + words[i : size + i]
    return mix(h)


def shingle_sets(texts: Sequence[str | None], n: int) -> Iterator[np.ndarray]:
    """Per text, its distinct ``n``-word shingles as sorted hashes.

    A text with fewer words has one shingle, all of it; one without words has none.
    """
    words, begins = word_hashes(texts)
    every = ngram_hashes(words, n)
    for lo, hi in zip(begins[:-1].tolist(), begins[1:].tolist()):
        size = hi - lo
        yield np.unique(every[lo : hi - n + 1]) if size >= n else ngram_hashes(words[lo:hi], max(1, size))


def slices(texts: Sequence[str | None]) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of a few million characters each."""
    return slices_of([len(text or "") for text in texts])


def slices_of(lengths: Sequence[int]) -> Iterator[slice]:
    """The same for texts of these lengths."""
    start = chars = 0
    for i, length in enumerate(lengths):
        chars += length + 1
        if chars >= SLICE_CHARS:
            yield slice(start, i + 1)
            start, chars = i + 1, 0
    if start < len(lengths):
        yield slice(start, len(lengths))
