"""Find benchmark passages in documents: a prefix-filtered join with exact verification.

Benchmark items are cut into windows of consecutive words.  A document that
contains a window contains all its shingles, so it is enough to look for the
one shingle of the window that is rarest in the documents (the necessary
prefix when all must match).  Where that shingle occurs, its place in the
window fixes where the window would start and end; starts outside the
document are dropped, and the rest is verified over the whole window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm import wordhash
from revlens.llm.scratch import written

WINDOW = 10
SHINGLE = 3
#: Bytes of benchmark text that are searched for at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

FOUND = "struct<n_words: bigint, ranges: array<struct<first: int, last: int>>, items: array<string>>"
_RANGE = pa.struct([("first", pa.int32()), ("last", pa.int32())])
_FOUND = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(_RANGE)), ("items", pa.list_(pa.string()))])
_FILTER = np.uint64((1 << 20) - 1)


@dataclass
class Windows:
    """Windows of some items, each with one shingle (``anchor``) to look for."""

    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    whole: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray

    def sorted_by_anchor(self) -> "Windows":
        order = np.argsort(self.anchor, kind="stable")
        return Windows(*(getattr(self, name)[order] for name in self.__dataclass_fields__))


def item_windows(texts: pa.Array, window: int) -> tuple[wordhash.Words, Windows]:
    """All distinct windows of each item; an item with fewer words is one window. Anchors are not chosen yet."""
    found = wordhash.words(texts, wordhash.ALPHANUMERIC)
    counts = found.counts()
    parts = []
    for length in np.unique(np.minimum(counts, window)):
        if length:
            hashes, at = wordhash.shingles(found, int(length))
            item = np.searchsorted(found.first, at, side="right") - 1
            fits = np.minimum(counts[item], window) == length
            parts.append((item[fits], at[fits], np.full(fits.sum(), length), hashes[fits]))
    item, start, length, whole = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return found, Windows(item, start, length, whole, np.zeros(len(item), np.uint64), np.zeros(len(item), np.int64))


def _anchor_options(found: wordhash.Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each window by offset, and which offsets exist."""
    width = np.minimum(windows.length, SHINGLE)
    last = int((windows.length - width).max(initial=0))
    options = np.zeros((len(windows.item), last + 1), np.uint64)
    exists = np.arange(last + 1) <= (windows.length - width)[:, None]
    for w in np.unique(width):
        for offset in range(last + 1):
            rows = np.flatnonzero((width == w) & exists[:, offset])
            at = windows.start[rows] + offset
            options[rows, offset] = wordhash.run_hashes([found.hashes[at + k] for k in range(w)])
    return options, exists


def _known(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of ``hashes`` that occur in the sorted ``keys``; a small bit table spares most searches."""
    table = np.zeros(int(_FILTER) + 1, bool)
    table[keys & _FILTER] = True
    maybe = np.flatnonzero(table[hashes & _FILTER])
    at = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
    return maybe[keys[at] == hashes[maybe]]


def _occurrences(texts: Column, keys: np.ndarray, widths: list[int]) -> Column:
    """The known shingles of each text, once per occurrence."""

    @F.arrow_udf("array<bigint>")
    def shingles_in(column: pa.Array) -> pa.Array:
        parts = []
        for rows in wordhash.slices(column):
            found = wordhash.words(column[rows], wordhash.ALPHANUMERIC)
            hits, owners = [], []
            for width in widths:
                hashes, at = wordhash.shingles(found, width)
                known = _known(keys, hashes)
                hits.append(hashes[known])
                owners.append(np.searchsorted(found.first, at[known], side="right") - 1)
            owner, hit = np.concatenate(owners), np.concatenate(hits)
            order = np.argsort(owner, kind="stable")
            offsets = np.searchsorted(owner[order], np.arange(len(found.first)))
            parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hit[order].view(np.int64))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return shingles_in(texts)


def _choose_anchors(texts: DataFrame, found: wordhash.Words, windows: Windows) -> Windows:
    """Give every window its shingle that is rarest in the documents (the first of equals)."""
    options, exists = _anchor_options(found, windows)
    keys = np.unique(options[exists])
    widths = sorted({int(w) for w in np.minimum(windows.length, SHINGLE)})
    counted = texts.select(F.explode(_occurrences(F.col("text"), keys, widths)).alias("shingle")).groupBy("shingle").count().toPandas()
    counts = np.zeros(len(keys), np.int64)
    counts[np.searchsorted(keys, counted["shingle"].to_numpy(np.int64).view(np.uint64))] = counted["count"]
    frequency = np.where(exists, counts[np.minimum(np.searchsorted(keys, options), len(keys) - 1)], np.iinfo(np.int64).max)
    windows.offset = frequency.argmin(axis=1)
    windows.anchor = options[np.arange(len(options)), windows.offset]
    return windows.sorted_by_anchor()


def _verified(found: wordhash.Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First words and window numbers of all windows that occur in the batch."""
    starts, which = [], []
    for width in np.unique(np.minimum(windows.length, SHINGLE)):
        hashes, at = wordhash.shingles(found, int(width))
        known = _known(windows.anchor, hashes)
        low, high = (np.searchsorted(windows.anchor, hashes[known], side) for side in ("left", "right"))
        each = high - low
        window = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
        anchor_at = np.repeat(at[known], each)
        start = anchor_at - windows.offset[window]
        row = np.searchsorted(found.first, anchor_at, side="right") - 1
        inside = (start >= found.first[row]) & (start + windows.length[window] <= found.first[row + 1])
        start, window = start[inside], window[inside]
        for length in np.unique(windows.length[window]):
            some = windows.length[window] == length
            same = wordhash.run_hashes([found.hashes[start[some] + k] for k in range(length)]) == windows.whole[window[some]]
            starts.append(start[some][same])
            which.append(window[some][same])
    return (np.concatenate(starts), np.concatenate(which)) if starts else (np.zeros(0, np.int64),) * 2


def _search(windows: Windows, item_ids: list[str | None]):
    @F.arrow_udf(FOUND)
    def search(column: pa.Array) -> pa.Array:
        out = []
        for rows in wordhash.slices(column):
            found = wordhash.words(column[rows], wordhash.ALPHANUMERIC)
            start, window = _verified(found, windows)
            size = len(found.hashes)
            steps = np.bincount(start, minlength=size + 1)[: size + 1] - np.bincount(start + windows.length[window], minlength=size + 1)[: size + 1]
            hit = np.cumsum(steps) > 0
            first_of_row = np.zeros(size + 1, bool)
            first_of_row[found.first] = True
            before = np.append(False, hit[:-1]) & ~first_of_row
            opens = np.flatnonzero(hit & ~before)
            closes = np.flatnonzero(hit[:-1] & (~hit[1:] | first_of_row[1:]))
            owner = np.searchsorted(found.first, opens, side="right") - 1
            base = found.first[owner]
            ranges = pa.StructArray.from_arrays([pa.array(opens - base, pa.int32()), pa.array(closes - base, pa.int32())], fields=list(_RANGE))
            row = np.searchsorted(found.first, start, side="right") - 1
            named: list[set] = [set() for _ in range(len(found.first) - 1)]
            for r, i in np.unique(np.stack([row, windows.item[window]], axis=1), axis=0).tolist():
                named[r].add(item_ids[i])
            offsets = np.searchsorted(owner, np.arange(len(found.first)))
            out.append(pa.StructArray.from_arrays(
                [pa.array(found.counts(), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ranges),
                 pa.array([sorted(x - {None}) for x in named], pa.list_(pa.string()))], fields=list(_FOUND)))
        return pa.concat_arrays(out) if out else pa.array([], _FOUND)

    return search


def _merged(old: Column, new: Column) -> Column:
    """Both sets of findings; ranges that touch or overlap are not joined here."""
    return F.struct(new["n_words"].alias("n_words"), F.concat(old["ranges"], new["ranges"]).alias("ranges"),
                    F.array_sort(F.array_distinct(F.concat(old["items"], new["items"]))).alias("items"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Locate every window of every benchmark item in every document.

    Words are runs of digits, letters a-z and non-ASCII characters, with A-Z
    as a-z.  Returns ``row`` (the document's row as it came, so no column name
    can clash) and ``found``: ``n_words``, ``ranges`` (first and last word of
    the hit stretches) and ``items`` (ids of the items found, as strings,
    sorted).  A null or empty text has no words; an item without words is
    never found; an item with a null id hits words but is not named.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    texts = docs.select(F.col(text_col).alias("text"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        found, windows = item_windows(part["text"].combine_chunks(), window)
        if len(windows.item):
            windows = _choose_anchors(texts, found, windows)
        search = _search(windows, part["id"].to_pylist())
        if block == 0:
            rows = rows.withColumn("found", search("text"))
        else:
            rows = written(rows, "passages").withColumn("more", search("text"))
            rows = rows.select("row", "text", _merged(F.col("found"), F.col("more")).alias("found"))
    return rows.select("row", "found")


def hit_words(found: str = "found") -> Column:
    """Number of words in the hit ranges; words in several ranges count once."""
    ordered = F.array_sort(F.col(f"{found}.ranges"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(ordered, start, lambda acc, r: F.struct(
        (acc["n"] + F.greatest(r["last"] - F.greatest(r["first"] - 1, acc["last"]), F.lit(0))).alias("n"),
        F.greatest(r["last"], acc["last"]).alias("last")), lambda acc: acc["n"])
