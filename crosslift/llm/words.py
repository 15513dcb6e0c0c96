"""Finding the words of many texts at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

BREAK, SPACE = 10, 32


def marks(breaks: bytes, spaces: bytes) -> bytes:
    """Table for bytes.translate that turns every byte of `breaks` into BREAK and of `spaces` into SPACE."""
    return bytes(BREAK if b in breaks else SPACE if b in spaces else b for b in range(256))


def numbered_words(texts: list[bytes], table: bytes, cut: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words of the texts, one after the other.

    `table` comes from marks(). `cut` may tell for each byte but the first whether a word is
    cut before it. Returns each word's number, the distinct words by that number and how many
    breaks stand before each word; there is one more between texts.
    """
    text = np.frombuffer(b"\n" + b"\n".join(t.translate(table) for t in texts) + b"\n", np.uint8)
    inside = (text != SPACE) & (text != BREAK)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut(text) if cut else ~inside[:-1]
    breaks = np.searchsorted(np.flatnonzero(text == BREAK), np.flatnonzero(begins)) - 1
    letters = text[inside]
    offsets = np.append(np.flatnonzero(begins[inside]), len(letters))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, breaks
