"""Counts over a text's words, lines and symbols that quality checks build on.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Lines end at line feeds.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

SYMBOLS = b"#*$%&|<>"


class Measures:
    """Measures of one text, each worked out when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_bytes(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text.decode("utf-8", "replace")) - (len(self.text) - self.word_bytes)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(bytes([s])) for s in SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def hashes(self) -> np.ndarray:
        return np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur more than once in the text."""
        if self.n_words < 4:
            return 0
        h = self.hashes
        windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        covered = np.zeros(self.n_words, bool)
        again = np.concatenate([order[1:][same], order[:-1][same]])
        for step in range(3):
            covered[again + step] = True
        return int(covered.sum())

    @cached_property
    def n_distinct_words(self) -> int:
        return len(set(self.words))

    @cached_property
    def n_capitals(self) -> int:
        """ASCII capital letters."""
        codes = np.frombuffer(self.text, np.uint8)
        return int(np.count_nonzero((codes >= 65) & (codes <= 90)))

    @cached_property
    def n_same_as_next(self) -> int:
        """Words equal to the one before them."""
        return int(np.count_nonzero(self.hashes[1:] == self.hashes[:-1]))

    @cached_property
    def n_shouts(self) -> int:
        """Exclamation and question marks that follow another one."""
        return sum(self.text.count(x) for x in (b"!!", b"??", b"!?", b"?!"))
