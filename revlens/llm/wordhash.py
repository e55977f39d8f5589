"""Vectorised word and shingle hashes over Arrow string columns.

A batch of texts is treated as one byte buffer: words are runs of the bytes
that a 256-entry table marks, A-Z count as a-z, and each word gets a 64-bit
hash of all its bytes.  Everything is numpy over whole batches, with no
Python loop per document or per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: ASCII upper-case letters map to lower case, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words separated by ASCII white space (space, tab to carriage return).
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words of digits, letters a-z and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a batch: hashes in text order and the first word of each row."""

    hashes: np.ndarray
    first: np.ndarray  # row i has words first[i]:first[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row offsets into them; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    raw, offsets = text_buffer(texts)
    size = len(raw)
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    data = np.zeros(size + 8, np.uint8)
    np.take(LOWER, raw, out=data[:size])
    inside = word_bytes[data[:size]]
    row_start = np.zeros(size + 1, bool)
    row_start[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | row_start[1:size]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | row_start[1:size]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_ranges(data, starts, ends), np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range, eight bytes of every unfinished range at a time."""
    eights = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(data) - 7,), (1,))
    hashes = (ends - starts).astype(np.uint64) * _ODD
    todo = np.arange(len(starts))
    at = starts
    while len(todo):
        left = ends[todo] - at
        chunk = eights[at]
        short = left < 8
        chunk[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        hashes[todo] = mix(hashes[todo] ^ chunk)
        more = left > 8
        todo, at = todo[more], at[more] + 8
    return hashes


def run_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each run of words; column k holds the hash of every run's k-th word."""
    total = np.full(len(columns[0]), np.uint64(len(columns)))
    for hashes in columns:
        total = total * _ODD + hashes
        total ^= total >> np.uint64(29)
    return mix(total)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a row, and each run's first word."""
    n = len(found.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last_start = np.repeat(found.first[1:], found.counts())[:n] - width
    at = np.flatnonzero(np.arange(n) <= last_start)
    return run_hashes([found.hashes[k : k + n] for k in range(width)])[at], at


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[slice]:
    """Runs of rows with about ``most_bytes`` of text each; a longer row stays whole."""
    group = np.cumsum(np.diff(text_buffer(texts)[1]) + 64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)
