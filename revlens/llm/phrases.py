"""Word collocations of a corpus, mined shard by shard.

A phrase with enough occurrences in the whole corpus has at least a
proportional share of them in one of its shards.  So every shard is mined
completely at a support lowered in proportion to its size, the locally
frequent phrases of all shards are united, and only those are then counted
over the whole corpus, exactly.

Shards are few and large, and each is mined by many tasks, so the local
support stays well above one however much text there is.  Within a shard, longer
phrases are only counted where their words, and then their word pairs, are
frequent; tasks test that with a bitmap of fixed size.  A bitmap that fills up
lets more phrases through to the counting, but never loses one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.scratch import written
from revlens.llm.word_spans import WordSpans, find_words
from revlens.llm.wordhash import mix, run_hashes, slices

SHARDS = 8
LONGEST = 5
#: Positions of the bitmaps of frequent phrases (8 MB each).
BITMAP_BITS = 26
#: What stands for a missing language.
NO_LANGUAGE = "und"

_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_PIECE_END
_IN_WORD[[0x20, 0x09]] = False


@dataclass
class Texts:
    """Words of some texts of one language and shard each, with a key for every run of words."""

    found: WordSpans
    hashes: np.ndarray
    pieces: np.ndarray
    languages: np.ndarray  # hash of each row's language

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words within a piece, and keys of these runs in their language."""
        n = max(0, len(self.hashes) - size + 1)
        at = np.flatnonzero(self.pieces[:n] == self.pieces[size - 1 :][:n])
        keys = run_hashes([self.hashes[k : k + n] for k in range(size)])[at] if n else np.zeros(0, np.uint64)
        return at, mix(keys ^ self.languages[self.found.rows[at]])

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """Words from each of ``first`` on, joined by single spaces."""
        words = (first[:, None] + np.arange(size)).ravel()
        starts, ends = self.found.starts[words], self.found.ends[words]
        inner = np.arange(len(words)) % size < size - 1
        sizes = ends - starts + inner
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        picked = self.found.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        picked[offsets[1:][inner] - 1] = 0x20
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets[::size].copy()), pa.py_buffer(picked)).cast(pa.string())


def _read(texts: pa.Array, languages: pa.Array) -> Texts:
    found = find_words(texts, lambda data: _IN_WORD[data])
    ended = np.cumsum(_PIECE_END[found.data])
    names = languages.dictionary_encode()
    hashes = find_words(names.dictionary.cast(pa.string()), lambda data: np.ones(len(data), bool))
    by_name = np.zeros(len(names.dictionary), np.uint64)
    by_name[hashes.rows] = hashes.hashes()
    return Texts(found, found.hashes(), ended[found.starts] + found.rows, by_name[names.indices.to_numpy()])


@dataclass
class Bitmap:
    """A set of phrase keys that may hold further ones."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> Bitmap:
        """All values of the column ``key``; at most one row per 64 positions reaches the Spark driver."""
        at = F.col("key").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
        cells = keys.select(F.shiftright(at, 6).alias("cell"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
        rows = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        words = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
        words[rows["cell"].to_numpy()] = rows["bits"].to_numpy()
        return cls(words)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64((1 << BITMAP_BITS) - 1)
        return (self.bits.view(np.uint64)[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _counted(docs: DataFrame, schema: str, count: Callable[[Texts], Iterator[list]]) -> DataFrame:
    """Rows of ``count`` for the texts of each language and shard, with both in front."""
    names = ["lang", "shard", *(column.split()[0] for column in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for key in table.select(["lang", "shard"]).group_by(["lang", "shard"]).aggregate([]).to_pylist():
                rows = table.filter((pc.field("lang") == key["lang"]) & (pc.field("shard") == key["shard"]))
                texts = rows["text"].combine_chunks()
                for part in slices(texts, 1 << 20):
                    for columns in count(_read(texts[part], rows["lang"].combine_chunks()[part])):
                        size = len(columns[0])
                        fixed = [pa.repeat(key["lang"], size), pa.repeat(pa.scalar(key["shard"], pa.int32()), size)]
                        yield pa.record_batch([*fixed, *columns], names=names)

    return docs.mapInArrow(run, f"lang string, shard int, {schema}")


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(keys, return_index=True, return_counts=True)


def frequent_phrases(docs: DataFrame, text_col: str, lang_col: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Runs of one to five words with at least ``least`` occurrences in their language, counted exactly.

    Returns the phrases (``lang``, ``phrase``, ``size`` in words, ``f``) and the
    number of all words per language (``lang``, ``n``).
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.pmod(F.xxhash64(text_col), F.lit(SHARDS)).cast("int").alias("shard"), F.col(text_col).alias("text"),
    ).where("text is not null")

    def words(found: Texts) -> Iterator[list]:
        at, keys = found.runs(1)
        keys, first, n = _tally(keys)
        yield [found.phrases(at[first], 1), pa.array(keys.view(np.int64)), pa.array(n)]

    single = written(_counted(texts, "phrase string, key long, n long", words).groupBy("lang", "shard", "phrase", "key").agg(F.sum("n").alias("n")), "words")
    sizes = single.groupBy("lang", "shard").agg(F.sum("n").alias("shard_words"))
    totals = written(sizes.groupBy("lang").agg(F.sum("shard_words").alias("n")), "sizes")
    local = written(sizes.join(totals, "lang").select("lang", "shard", F.ceil(F.lit(least) * F.col("shard_words") / F.col("n") - 1e-6).alias("local")), "support")

    def locally_frequent(counts: DataFrame) -> DataFrame:
        summed = counts.groupBy("lang", "shard", "key").agg(F.sum("n").alias("n"))
        return written(summed.join(local, ["lang", "shard"]).where("n >= local").select("key"), "local")

    frequent = written(single.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "frequent")
    common = Bitmap.of(frequent)

    def pairs(found: Texts) -> Iterator[list]:
        known = common.holds(found.runs(1)[1])
        at, keys = found.runs(2)
        keys, _, n = _tally(keys[known[at] & known[at + 1]])
        yield [pa.array(keys.view(np.int64)), pa.array(n)]

    local_pairs = locally_frequent(_counted(texts, "key long, n long", pairs))
    common_pairs = Bitmap.of(local_pairs)

    def longer(found: Texts) -> Iterator[list]:
        fits = np.zeros(len(found.hashes) + LONGEST, bool)
        at, keys = found.runs(2)
        fits[at] = common_pairs.holds(keys)
        for size in range(3, LONGEST + 1):
            at, keys = found.runs(size)
            keys, _, n = _tally(keys[np.logical_and.reduce([fits[at + k] for k in range(size - 1)])])
            yield [pa.array(keys.view(np.int64)), pa.array(n)]

    candidates = Bitmap.of(local_pairs.union(locally_frequent(_counted(texts, "key long, n long", longer))))

    def whole(found: Texts) -> Iterator[list]:
        for size in range(2, LONGEST + 1):
            at, keys = found.runs(size)
            use = candidates.holds(keys)
            _, first, n = _tally(keys[use])
            yield [found.phrases(at[use][first], size), pa.array(np.full(len(n), size)), pa.array(n)]

    counted = _counted(texts, "phrase string, size long, n long", whole).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f"))
    single_words = frequent.select("lang", "phrase", F.lit(1).cast("long").alias("size"), "f")
    return written(counted.where(F.col("f") >= least).union(single_words), "phrases"), totals


def _exact(name: str) -> Column:
    """A count whose products may have up to 38 digits."""
    return F.col(name).cast("decimal(19,0)")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, most: int = 2000, contained_percent: int = 100) -> DataFrame:
    """Phrases of two to five words that occur together more often than their parts suggest, best first.

    Texts are split into pieces at ``.,;:!?`` and line ends, and into words at
    spaces and tabs; A-Z count as a-z.  All counts are per language (null:
    ``und``) and include overlapping occurrences.  A phrase with ``a``
    occurrences, cut into two parts with ``l`` and ``r``, scores
    floor(1000 * a * n / (l * r)) for n words in all; its lowest-scoring cut
    counts (ties: the first).  A phrase is left out if a longer one around it
    has at least ``contained_percent`` (at most 100) of its occurrences.

    Returns the first ``most`` of each language by score, occurrences and
    phrase: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``,
    ``score``.  Null, empty and wordless texts add nothing; repeated texts count
    each time; an empty table gives an empty table.
    """
    phrases, totals = frequent_phrases(docs, text_col, lang_col, least)
    several = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    cut = F.col("cut")
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("cut")).select(
        "lang", "phrase", F.col("f").alias("a"), "cut", part(1, cut).alias("left"), part(cut + 1, F.col("size").cast("int") - cut).alias("right")
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("thousand_a", F.col("a") * 1000)
    scored = scored.withColumn("product", _exact("thousand_a") * _exact("n")).withColumn("parts", _exact("l") * _exact("r"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("product div parts").alias("score"), "cut", "l", "r")).alias("best"))

    without_an_end = F.array(part(1, F.col("size").cast("int") - 1), part(2, F.col("size").cast("int") - 1))
    around = several.where("size > 2").select("lang", F.explode(without_an_end).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < contained_percent * F.col("a")))
    rows = kept.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))

    order = [F.desc("score"), F.desc("a"), "phrase"]  # ranked within parts first, so no task orders a whole language
    first = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
