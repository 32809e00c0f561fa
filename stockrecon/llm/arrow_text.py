"""Text columns of Arrow batches as flat bytes, for operators that scan whole batches
with numpy instead of looping over rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = 32

#: ASCII letters in lower case and every byte above 127 (parts of other letters) as they
#: are; all other bytes read as a space.
LETTERS = np.full(256, SPACE, np.uint8)
LETTERS[128:] = np.arange(128, 256)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of ``column`` end to end as UTF-8 bytes, and the offset of each text (one
    more than there are rows). NULL reads as an empty text."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(size: int, step: int) -> Iterator[tuple[int, int]]:
    """(start, end) of consecutive blocks of ``step`` bytes: scans keep their working
    arrays small however long a text is."""
    for start in range(0, size, step):
        yield start, min(size, start + step)
