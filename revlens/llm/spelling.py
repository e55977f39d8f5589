"""Spelling variants: rare words that are one edit away from a common one.

Words are matched by asymmetric chunks.  The longer word of a pair is cut into
two disjoint halves; the other word offers its positional grams of the same
lengths.  One inserted, deleted or replaced character spoils at most one half,
so the other half reappears in the shorter word, either at the same distance
from its start or at the same distance from its end, which is at most one
position off.  A join on (length, half, characters) therefore finds every
pair, and the edit distance confirms it within the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.scratch import written
from revlens.llm.word_spans import find_words
from revlens.llm.wordhash import slices

_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[97:123] = True
#: U+00C0 to U+00FF are this byte and one more in UTF-8.
_LATIN_1_LEAD = 0xC3


def letters(data: np.ndarray) -> np.ndarray:
    """Bytes of the letters a-z (A-Z are lower-cased before) and of the characters U+00C0 to U+00FF."""
    lead = data == _LATIN_1_LEAD
    inside = _ASCII_LETTERS[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 6) -> DataFrame:
    """How often each word of at least ``least_letters`` characters occurs in all texts: ``word``, ``n``.

    A word is a maximal run of letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z
    in lower case.  Null and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for part in slices(texts, 2 << 20):
                found = find_words(texts[part], letters)
                leads = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
                long = np.flatnonzero(leads[found.ends] - leads[found.starts] >= least_letters)
                _, first, n = np.unique(found.hashes()[long], return_index=True, return_counts=True)
                yield pa.record_batch([found.strings(long[first]), pa.array(n)], names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct ``word``s that differ by exactly one edit, each pair once: ``a``, ``n_a``, ``b``, ``n_b``."""
    size = F.char_length("word")

    def halves(column: str, length) -> list:
        """Both halves of a word of ``length`` as they lie in a word that may be one character shorter."""
        half = F.floor(length / 2).cast("int")
        return [
            F.struct(length.alias("length"), F.lit(0).alias("half"), F.left(F.col(column), half).alias("chars")),
            F.struct(length.alias("length"), F.lit(1).alias("half"), F.right(F.col(column), length - half).alias("chars")),
        ]

    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(F.array(*halves("word", size))).alias("chunk"))
    grams = words.select(
        F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(F.array(*halves("word", size), *halves("word", size + 1))).alias("gram")
    )
    half = F.floor(F.col("chunk.length") / 2).cast("int")
    new = (F.col("chunk.half") == 0) | (F.left("a", half) != F.left("b", half))  # else the first half has found the pair
    longer = (F.col("chunk.length") > F.char_length("b")) | (F.col("a") < F.col("b"))
    same = [F.col(f"chunk.{c}") == F.col(f"gram.{c}") for c in ("length", "half", "chars")]
    on = same[0] & same[1] & same[2] & longer & new & (F.levenshtein("a", "b", 1) == 1)
    return chunks.join(grams, on).select("a", "n_a", "b", "n_b")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_uses: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spellings of a corpus: each word with the common word that it is a variant of.

    Words have at least ``least_letters`` characters and ``least_uses`` uses.
    The ``form`` of a word is the most frequent of its near words (ties: the
    first in code-point order), if that has at least ``ratio`` times the uses
    of the word itself, else null.  ``root`` is reached by following forms to
    the last; a word without a form is its own root.

    Returns ``word``, ``form``, ``root``, ``n`` (uses), ``n_near`` (near words)
    and ``form_n`` (uses of the form).  Texts that are null, empty or without
    words add nothing, repeated texts count each time, and an empty table gives
    an empty table.
    """
    words = written(count_words(docs, text_col, least_letters).where(F.col("n") >= least_uses), "words")
    pairs = near_words(words)
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n_near")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n_near")),
    )
    best = pairs.select(F.inline(both)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_near")).alias("order"), "near")).alias("best")
    )
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = written(
        words.join(best, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow every chain of forms to its end, doubling the steps taken each time.

    Uses multiply along a chain, so it has few links and the loop few rounds.
    """
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        forms = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return forms
