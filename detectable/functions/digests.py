"""The hash of :mod:`detectable.functions.hashing` for many units at once, on arrays.

A check with hundreds of re-splits needs hundreds of digests of every unit.
Here one step of MD5 is done for thousands of units together, and no text is
built: a unit's decimal digits are laid out once and only the salt changes.
"""

from __future__ import annotations

import math

import numpy as np

# Units hashed together: few enough for the processor's cache.
BLOCK = 16384
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_SHIFTS = [s for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for s in four * 4]
_WORDS = [*range(16), *((5 * i + 1) % 16 for i in range(16)), *((3 * i + 5) % 16 for i in range(16)), *(7 * i % 16 for i in range(16))]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


class UnitDigests:
    """First 60 bits of the MD5 of ``'<unit><salt>'`` for 64-bit integer units."""

    def __init__(self, units: np.ndarray) -> None:
        texts = units.astype("S20").view(np.uint8).reshape(len(units), 20)
        lengths = np.count_nonzero(texts, axis=1)
        self.size = len(units)
        self.blocks = []
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for start in range(0, len(same), BLOCK):
                at = same[start : start + BLOCK]
                words = np.ascontiguousarray(texts[at].view("<u4").T[: -(-int(length) // 4)])
                self.blocks.append((int(length), at, words))

    def salted(self, salt: str) -> np.ndarray:
        """The hash of every unit with ``salt``, which has at most 35 characters."""
        out = np.empty(self.size, np.uint64)
        for length, at, words in self.blocks:
            first, second = _md5_start(words, length, salt.encode())
            out[at] = (first.byteswap().astype(np.uint64) << np.uint64(28)) | (second.byteswap() >> np.uint32(4))
        return out


def _md5_start(words: np.ndarray, length: int, salt: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The first two words of the MD5 of texts of one ``length``, each followed by ``salt``."""
    end = length + len(salt)
    tail = bytes(length) + salt + b"\x80" + bytes(55 - end) + (8 * end).to_bytes(8, "little")
    fixed = np.frombuffer(tail, "<u4").tolist()
    a, b, c, d = (np.full(words.shape[1], x, np.uint32) for x in _START)
    f, high = np.empty_like(a), np.empty_like(a)
    for i in range(64):
        if i < 16:
            np.bitwise_xor(c, d, out=f)
            np.bitwise_and(f, b, out=f)
            np.bitwise_xor(f, d, out=f)
        elif i < 32:
            np.bitwise_xor(b, c, out=f)
            np.bitwise_and(f, d, out=f)
            np.bitwise_xor(f, c, out=f)
        elif i < 48:
            np.bitwise_xor(b, c, out=f)
            np.bitwise_xor(f, d, out=f)
        else:
            np.invert(d, out=f)
            np.bitwise_or(f, b, out=f)
            np.bitwise_xor(f, c, out=f)
        word = _WORDS[i]
        np.add(f, a, out=f)
        np.add(f, np.uint32((_SINES[i] + fixed[word]) % 2**32), out=f)
        if word < len(words):
            np.add(f, words[word], out=f)
        np.left_shift(f, np.uint32(_SHIFTS[i]), out=high)
        np.right_shift(f, np.uint32(32 - _SHIFTS[i]), out=f)
        np.bitwise_or(f, high, out=f)
        np.add(f, b, out=a)
        a, b, c, d = d, a, b, c
    return a + np.uint32(_START[0]), b + np.uint32(_START[1])
