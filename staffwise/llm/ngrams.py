"""Hashed character n-grams of a text's words.

Texts are read as bytes in lower case. Whatever is neither an ASCII letter nor part of a
longer UTF-8 character counts as one kind of word boundary. An n-gram may begin or end
on a boundary but never spans one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BOUNDARY = 32
BLOCK_BYTES = 1 << 20

CODES = np.arange(256, dtype=np.uint8)
CODES[ord("A") : ord("Z") + 1] += 32
CODES[:128][~np.isin(np.arange(128), list(range(65, 91)) + list(range(97, 123)))] = BOUNDARY


def hashed_ngrams(text: bytes, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """The buckets, 0 to 2 ** ``bits`` - 1, of all n-grams of ``text``, some at a time.

    Long texts are read in blocks that overlap by an n-gram, so memory stays bounded.
    """
    for start in range(0, len(text), BLOCK_BYTES):
        for n in orders:
            begin, end = max(0, start - n + 1), start + BLOCK_BYTES
            lead, trail = b" " * (not start), b" " * (end >= len(text))
            codes = CODES[np.frombuffer(lead + text[begin:end] + trail, np.uint8)]
            size = len(codes) - n + 1
            if size < 1:
                continue
            inside = codes != BOUNDARY
            whole = inside[1 : 1 + size].copy()
            for i in range(2, n - 1):
                whole &= inside[i : i + size]
            mixed = codes[:size].astype(np.uint32)
            for i in range(1, n):
                mixed *= np.uint32(16777619)
                mixed ^= codes[i : i + size]
            mixed *= np.uint32(2654435769)
            yield (mixed[whole] >> np.uint32(32 - bits)).astype(np.int32)
