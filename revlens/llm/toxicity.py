"""Toxicity of documents from subword vectors.

A word is the bag of its character n-grams.  The vectors of the n-grams are
averaged and go into a linear softmax (ordinary or toxic); both are trained
together in numpy.  A misspelt word that was never seen still shares most of
its n-grams, and so its score, with the words it resembles.

However long a document is, a few toxic words make it toxic, while a single one
may be harmless.  So the scores of its two worst words are turned into a
probability, on labelled documents that the word model has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm import wordhash

#: Labelled documents to learn from, at most this many of each kind; all texts are taken whole.
TOXIC_DOCUMENTS, ORDINARY_DOCUMENTS = 800, 2400
N_GRAMS = (3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 12
#: Epochs, and steps taken at least, however few the words.
EPOCHS, LEAST_STEPS = 8, 400
#: Ordinary words per epoch: half are the most common ones, half are drawn anew each time.
#: Toxic words all take part in every epoch.
ORDINARY_WORDS = 30_000
#: Words and n-grams that only toxic documents have count as toxic once chance would do this so rarely.
MOST_CHANCE = 0.001
TOXIC_FROM = 0.7
#: Bytes of text scored at once; a task needs about 70 times as much memory for them.
SCORED_AT_ONCE = 512 << 10
#: Words below this are all equally ordinary.
_LEAST_LOGIT = -6.0


@dataclass
class Subwords:
    """Words of some texts and their rows; n-grams are only built where they are asked for."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    n_rows: int
    eights: np.ndarray  # the eight bytes from every position on, as a number; takes no memory of its own

    def ranges(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last position (exclusive) of each word's n-grams, the gaps around it included."""
        return self.starts - 1, np.maximum(self.ends + 2 - n, self.starts - 1)

    def positions(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all n-grams of the given words, and how many each word has."""
        low, high = (side[words] for side in self.ranges(n))
        each = high - low
        return np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum()), each

    def grams(self, n: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.eights[at] & np.uint64((1 << 8 * n) - 1)

    def buckets(self, n: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        grams = self.grams(n, at)
        grams *= np.uint64(0x9E3779B97F4A7C15 + 2 * n)
        grams >>= np.uint64(64 - BUCKET_BITS)
        return grams.astype(np.int32)


def subwords(texts: pa.Array) -> Subwords:
    raw, offsets = wordhash.text_buffer(texts)
    spaced = offsets + np.arange(1, len(offsets) + 1)  # one gap before each row
    data = np.zeros(len(raw) + len(offsets) + 8, np.uint8)
    for a, b, to in zip(offsets[:-1], offsets[1:], spaced):
        data[to : to + b - a] = wordhash.LOWER[raw[a:b]]
    inside = wordhash.ALPHANUMERIC[data]
    data[~inside] = 0
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    eights = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(data) - 7,), (1,))
    return Subwords(starts, ends, np.searchsorted(spaced, starts, side="right") - 1, len(offsets) - 1, eights)


@dataclass
class ToxicityModel:
    """What the vectors and the softmax give each n-gram bucket, and how a worst word becomes a probability."""

    weights: np.ndarray
    bias: float
    slopes: tuple[float, float] = (1.0, 0.0)
    offset: float = 0.0

    def worst_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The two highest word logits of each text, and which texts have words at all."""
        found = subwords(texts)
        total, count = np.zeros(len(found.starts)), np.zeros(len(found.starts))
        for n in N_GRAMS:
            low, high = found.ranges(n)
            sums = np.concatenate([[0.0], np.cumsum(self.weights[found.buckets(n)], dtype=np.float64)])
            total += sums[high] - sums[low]
            count += high - low
        logits, worst = np.maximum(total / count + self.bias, _LEAST_LOGIT), np.full((found.n_rows, 2), _LEAST_LOGIT)
        rows, first, words = np.unique(found.rows, return_index=True, return_counts=True)
        for place in range(2) if len(rows) else ():
            worst[rows, place] = highest = np.maximum.reduceat(logits, first)
            holders = np.flatnonzero(logits == np.repeat(highest, words))
            logits[holders[np.unique(found.rows[holders], return_index=True)[1]]] = _LEAST_LOGIT
        return worst, np.isin(np.arange(found.n_rows), rows)

    def scores(self, texts: pa.Array) -> np.ndarray:
        worst, worded = self.worst_words(texts)
        return np.where(worded, _sigmoid(worst @ np.array(self.slopes) + self.offset), 0.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _only_toxic(values: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, how many texts have each, and whether it is too often toxic ones alone to be chance."""
    order = np.lexsort((rows, values))
    values, rows = values[order], rows[order]
    new = np.append(True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1]))
    distinct, first = np.unique(values[new], return_index=True)
    in_toxic = np.add.reduceat(toxic[rows[new]].astype(int), first)
    in_all = np.diff(np.append(first, new.sum()))
    return distinct, in_all, (in_toxic == in_all) & (toxic.mean() ** in_all <= MOST_CHANCE)


def _word_examples(texts: pa.Array, toxic: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """N-gram buckets of each distinct word, whether it counts as toxic, and how many documents have it.

    A word is ordinary if an ordinary document has it, and toxic if it or one
    of its longest n-grams is found in toxic documents alone.  Other words say
    nothing and are left out.
    """
    found = subwords(texts)
    hashes = wordhash.words(texts, wordhash.ALPHANUMERIC).hashes
    words, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    _, in_all, is_toxic = _only_toxic(word, found.rows, toxic)
    in_ordinary = np.bincount(word, ~toxic[found.rows], len(words)) > 0
    longest = N_GRAMS[-1]
    once = np.unique(word * found.n_rows + found.rows, return_index=True)[1]  # each word once per document
    at, each = found.positions(once, longest)
    grams, _, marks = _only_toxic(found.grams(longest, at), np.repeat(found.rows[once], each), toxic)
    at, each = found.positions(first, longest)
    marked = np.bincount(np.repeat(np.arange(len(words)), each), np.isin(found.grams(longest, at), grams[marks]), len(words)) > 0
    is_toxic |= marked & ~in_ordinary
    use = np.flatnonzero(in_ordinary | is_toxic)
    parts = []
    for n in N_GRAMS:
        at, each = found.positions(first[use], n)
        parts.append(np.split(found.buckets(n, at), np.cumsum(each)[:-1]))
    bags = [np.concatenate(of_word) for of_word in zip(*parts)]
    return bags, is_toxic[use], in_all[use]


def _train_words(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    bags, labels, documents = _word_examples(texts, toxic)
    weight = np.log1p(documents)
    chance = np.random.default_rng(seed)
    vectors = chance.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = chance.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    targets = np.stack([~labels, labels], axis=1).astype(np.float32)
    # An epoch's toxic words weigh a third of its ordinary ones in total, however rare they are.
    taken = min(ORDINARY_WORDS, (~labels).sum())
    weight = weight / weight[~labels].mean()
    weight[labels] *= taken / (3 * max(1.0, weight[labels].sum()))
    weight = np.minimum(weight, 50).astype(np.float32)[:, None]
    sizes = np.array([len(b) for b in bags])
    common, half = np.flatnonzero(~labels), ORDINARY_WORDS // 2
    common = common[np.argsort(-documents[common], kind="stable")]
    steps = -(-(labels.sum() + min(len(common), ORDINARY_WORDS)) // 256)
    epochs = max(EPOCHS, -(-LEAST_STEPS // steps))
    for epoch in range(epochs):
        ordinary = np.concatenate([common[:half], chance.permutation(common[half:])[:half]])
        order = chance.permutation(np.concatenate([np.flatnonzero(labels), ordinary]))
        rate = 0.5 * (1 - epoch / epochs)
        for at in range(0, len(order), 256):
            batch = order[at : at + 256]
            ids = np.concatenate([bags[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), sizes[batch])
            n = sizes[batch][:, None]
            mean = np.add.reduceat(vectors[ids], np.cumsum(n) - n[:, 0]) / n
            logits = mean @ softmax + bias
            share = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (share / share.sum(axis=1, keepdims=True) - targets[batch]) * weight[batch]
            step = error @ softmax.T / n
            softmax -= rate * mean.T @ error / len(batch)
            bias -= rate * error.mean(axis=0)
            np.add.at(vectors, ids, -rate * np.clip(step, -1, 1)[owner])
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def train(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Train on labelled texts: words on four fifths of them, the document probability on the rest."""
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, (0.0, 0.0), -50.0 if not toxic.any() else 50.0)
    held = np.arange(len(toxic)) % 5 == 4
    if not 0 < toxic[held].sum() < held.sum():
        held = np.ones(len(toxic), bool)
    words = ~held if not held.all() else held
    model = _train_words(texts.filter(pa.array(words)), toxic[words])
    worst, labels = model.worst_words(texts.filter(pa.array(held)))[0], toxic[held].astype(float)
    weight = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    slopes, offset = np.array([1.0, 0.0]), 0.0
    for _ in range(5000):
        error = (_sigmoid(worst @ slopes + offset) - labels) * weight
        slopes = np.maximum(slopes - 0.1 * (error @ worst), [1e-3, 0.0])
        offset -= 0.1 * error.sum()
    model.slopes, model.offset = tuple(slopes.tolist()), float(offset)
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic") -> ToxicityModel:
    """Train on documents whose label is known, a bounded choice of each label by a hash of the id."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_toxic"))
    chosen = None
    for value, most in (("_toxic = 0", ORDINARY_DOCUMENTS), ("_toxic <> 0", TOXIC_DOCUMENTS)):
        part = known.where(value).orderBy(F.xxhash64(id_col), id_col).limit(most)
        chosen = part if chosen is None else chosen.union(part)
    rows = docs.select(id_col, F.col(text_col).alias("_text")).join(chosen, id_col).dropDuplicates([id_col])
    table = rows.select("_text", (F.col("_toxic") != 0).alias("toxic"), F.xxhash64(id_col).alias("order")).toArrow().sort_by("order")
    return train(table["_text"].cast(pa.large_string()).combine_chunks(), table["toxic"].to_numpy().astype(bool))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that each whole text is toxic; near 0 for null, empty and wordless texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(texts[rows]) for rows in wordhash.slices(texts, SCORED_AT_ONCE))]))

    return score(text)
