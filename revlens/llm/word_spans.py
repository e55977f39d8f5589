"""Where the words of many texts lie in one byte buffer, for operators that need more than their hashes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from revlens.llm.wordhash import LOWER, hash_ranges, text_buffer


@dataclass
class WordSpans:
    """Words in text order; ``data`` holds all texts with A-Z as a-z, and eight zero bytes at the end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray  # row i lies at offsets[i]:offsets[i + 1]

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def strings(self, words: np.ndarray) -> pa.Array:
        """The text of the chosen words."""
        return gather_strings(self.data, self.starts[words], self.ends[words])


def find_words(texts: pa.Array, inside: Callable[[np.ndarray], np.ndarray]) -> WordSpans:
    """Maximal runs of the bytes that ``inside`` marks; null texts have none."""
    raw, offsets = text_buffer(texts)
    data = np.zeros(len(raw) + 8, np.uint8)
    np.take(LOWER, raw, out=data[: len(raw)])
    marked = np.zeros(len(raw) + 2, bool)
    marked[1:-1] = inside(data[: len(raw)])
    row_start = np.zeros(len(raw) + 1, bool)
    row_start[offsets] = True
    starts = np.flatnonzero(marked[1:] & (~marked[:-1] | row_start))
    ends = np.flatnonzero(marked[:-1] & (~marked[1:] | row_start))
    starts = starts[starts < len(raw)]
    return WordSpans(data, starts, ends, np.searchsorted(offsets, starts, side="right") - 1, offsets)


def gather_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    picked = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(picked)).cast(pa.string())
