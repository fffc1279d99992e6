"""Numpy views of Arrow text columns, in blocks of bounded size.

Text operators work on UTF-8 bytes. A block holds many short texts or one
piece of a long one, so memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTERS = _FOLD.copy()
_LETTERS[:97] = 32
_LETTERS[65:91] = _FOLD[65:91]
_LETTERS[123:128] = 32
_SPACED = _FOLD.copy()
_SPACED[:32] = 32


def lower_letters(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case, non-ASCII bytes as they are, all else a space."""
    return _LETTERS[data]


def lower_text(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case, control characters and line ends as spaces."""
    return _SPACED[data]


def text_blocks(column: pa.Array, overlap: int = 0, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, starts, data) over the non-empty texts of a string column.

    Text ``rows[i]`` fills ``data[starts[i]:starts[i + 1]]`` (the last one runs
    to the end). A text longer than a block comes in pieces, each repeating the
    last ``overlap`` bytes of the piece before it, so that every run of
    ``overlap + 1`` bytes lies in exactly one piece.
    """
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    rows = np.flatnonzero(np.diff(offsets) > 0)
    if column.null_count:
        rows = rows[np.asarray(column.is_valid())[rows]]
    i = 0
    while i < len(rows):
        a = offsets[rows[i]]
        j = max(i + 1, int(np.searchsorted(offsets[rows + 1], a + block_bytes, "right")))
        b = offsets[rows[j - 1] + 1]
        if b - a <= block_bytes:
            yield rows[i:j], offsets[rows[i:j]] - a, data[a:b]
        else:
            for at in range(a, b - overlap, block_bytes):
                yield rows[i:j], np.zeros(1, np.int64), data[at:min(b, at + block_bytes + overlap)]
        i = j


def gram_ends(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mask over n-gram start positions of a block: False where a gram would cross into the next text."""
    inside = np.ones(size, bool)
    for back in range(n - 1):
        ends = np.append(starts[1:], size) - 1 - back
        inside[ends[ends >= 0]] = False
    return inside
