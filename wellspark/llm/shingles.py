"""Hashes of all word n-grams of many texts at once, with array operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_CHUNK = 1 << 20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        n = 1 << n.bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over the whole range."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts ``data[bounds[i]:bounds[i+1]]``; words per text."""
    n = len(data)
    blank = _BLANK[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = blank[:-1], blank[1:]
    filled = np.diff(bounds) > 0
    before[bounds[:-1][filled]] = True
    after[bounds[1:][filled] - 1] = True
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def _ngram_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every n-gram; a text of fewer words is one n-gram of all its words."""
    factors = np.array([pow(_BASE, 2 * k + 3, 1 << 64) for k in range(size)], np.uint64)
    ends = np.cumsum(counts)
    grams = np.maximum(counts - size + 1, np.minimum(counts, 1))
    total = np.zeros(len(words), np.uint64)
    place = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the text's end
    for k in range(size):
        shifted = words[k:] * factors[k]
        total[: len(shifted)] += np.where(place[: len(shifted)] > k, shifted, np.uint64(0))
    first = np.repeat(ends - counts, grams) + np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
    return mixed(total[first]), grams


def text_ngrams(texts: pa.Array, size: int):
    """For each text, in order, the hashes of its word n-grams (repeats included).

    Words are runs of characters other than blank, tab and line ends; null is empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _CHUNK, side="right")) - 1)
        words, counts = _word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        grams, counts = _ngram_hashes(words, counts, size)
        yield from np.split(grams, np.cumsum(counts)[:-1])
        i = j
