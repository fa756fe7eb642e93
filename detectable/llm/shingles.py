"""Hashes of words and word n-grams for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_RNG = np.random.default_rng(20_240_901)
#: A random number for every byte value, and factors that make a hash depend on order.
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Undoes one multiplication by the factor.
INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of text that are hashed at once.
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that their order is random (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, factor: np.uint64 = _FACTOR) -> np.ndarray:
    """1, f, f^2, ... modulo 2^64."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin and end in them.

    Words are longest runs without ASCII white space; ``lower`` ignores the case of A-Z.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if lower:
        data = _LOWER[data]
    blank = _SPACE[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    if len(edges) % 2:
        edges = np.append(edges, len(data))
    starts, ends = edges[::2], edges[1::2]
    ends_of_text = np.cumsum([len(x) + 1 for x in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends_of_text)])
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = _BYTE[data[~blank]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths)), bounds


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on; there are n - 1 fewer than words."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _FACTOR + words[i : i + count]
    return mix(out)


def in_chunks(rows: Iterable[tuple], text_at: int = 1) -> Iterator[list[tuple]]:
    """Rows in lists of about ``CHUNK_BYTES`` of text."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row[text_at])
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams, ignoring the case of A-Z.

    A text of fewer words is one n-gram; a text without words has none.
    """
    words, bounds = word_hashes(texts, lower=True)
    grams = ngram_hashes(words, n)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        elif b > a:
            out.append(ngram_hashes(words[a:b], b - a) + np.uint64(b - a))
        else:
            out.append(grams[:0])
    return out
