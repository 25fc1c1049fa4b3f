"""Reading very long texts a part at a time, so that memory stays bounded."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[ \t\n\v\f\r]")


def blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Parts of ``text`` of about ``size`` bytes, cut before white space, never inside a word."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end
