"""Probabilities of texts under a log-bilinear neural language model.

The words before a token predict a vector, position by position, and the dot
product of that vector with the vectors of all output units gives the
token's probability.  Training is noise-contrastive: the model learns to tell
each real token from drawn ones, so no step sums over all units.  Scoring does
sum over them, with matrix products over thousands of tokens at once, so the
probabilities add up to one.

The most frequent words and the end of a text have output units of their own;
all other words share units by their last letters, and within such a unit a
word has its share of the training tokens.  Every task trains on all of its own
training texts, starting from the same vectors, and the results are averaged.

Words are counted over all training texts.  Only the counts of the most
frequent ones travel to the tasks; the others are joined as a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.scratch import written
from revlens.llm.word_spans import WordSpans, find_words
from revlens.llm.wordhash import NON_SPACE, slices

#: Output units: words of their own, the end of a text, and units shared by spelling.
OWN_WORDS, SPELLINGS = 255, 256
END, FIRST_SPELLING = OWN_WORDS, OWN_WORDS + 1
UNITS = OWN_WORDS + 1 + SPELLINGS
#: Stands before the first word of a text.
START = UNITS
CONTEXT, DIMENSIONS = 4, 16
GROUPS = 16
#: Drawn groups and units that each token is told from, tokens per step, and step size.
GROUP_NOISE, UNIT_NOISE, BATCH, RATE = 8, 1, 1024, 0.1
#: Words whose counts every task holds; rarer ones are joined.
LOOKED_UP = 1 << 17
#: Tokens per matrix product when scoring; larger products would start threads beside the task's own.
SCORED = 512
_SLICE = 1 << 20


@dataclass
class WordCounts:
    """Counts of the training tokens: the most frequent words, and sums over all."""

    keys: np.ndarray  # hashes of the LOOKED_UP most frequent words, in order
    counts: np.ndarray
    unit: np.ndarray  # unit of each of these words, or -1 if it shares one
    unit_tokens: np.ndarray
    unit_words: np.ndarray
    tokens: int
    distinct: int

    def own_words(self) -> WordCounts:
        """The same with the words that have units of their own only, which is all that training looks up."""
        own = self.unit >= 0
        return replace(self, keys=self.keys[own], counts=self.counts[own], unit=self.unit[own])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word among the most frequent ones, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


def _spelling(found: WordSpans) -> np.ndarray:
    """The shared unit of each word, by its last three bytes."""
    total = np.zeros(len(found.starts), np.uint32)
    for back in (1, 2, 3):
        at = found.ends - back
        total = total * np.uint32(0x01000193) ^ np.where(at >= found.starts, found.data[at], 0).astype(np.uint32)
    return (total * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.int64) % SPELLINGS


def _words(texts: pa.Array) -> WordSpans:
    return find_words(texts, lambda data: NON_SPACE[data])


def count_tokens(docs: DataFrame, text_col: str) -> tuple[DataFrame, WordCounts]:
    """Uses of every word (``key``, ``n``), and what the tasks need of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), 2 << 20):
                found = _words(batch.column(0)[part])
                keys, first, n = np.unique(found.hashes(), return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(_spelling(found)[first]), pa.array(n)], names=["key", "spelling", "n"])

    counts = docs.select(text_col).mapInArrow(count, "key long, spelling long, n long")
    counts = written(counts.groupBy("key", "spelling").agg(F.sum("n").alias("n")), "tokens")
    by_spelling = counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    top = counts.orderBy(F.desc("n"), "key").limit(LOOKED_UP).toArrow()
    texts = docs.count()
    keys, n, spelling = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy(), top["spelling"].to_numpy()
    unit = np.where(np.arange(len(keys)) < OWN_WORDS, np.arange(len(keys)), -1)
    unit_tokens, unit_words = np.zeros(UNITS), np.zeros(UNITS)
    unit_tokens[FIRST_SPELLING + by_spelling["spelling"].to_numpy()] = by_spelling["n"].to_numpy()
    unit_words[FIRST_SPELLING + by_spelling["spelling"].to_numpy()] = by_spelling["words"].to_numpy()
    tokens, distinct = int(unit_tokens.sum()) + texts, int(unit_words.sum()) + (texts > 0)
    own = slice(0, OWN_WORDS)
    np.subtract.at(unit_tokens, FIRST_SPELLING + spelling[own], n[own])
    np.subtract.at(unit_words, FIRST_SPELLING + spelling[own], 1)
    unit_tokens[: len(n[own])], unit_words[: len(n[own])] = n[own], 1
    unit_tokens[END], unit_words[END] = texts, 1
    order = np.argsort(keys)
    return counts.select("key", "n"), WordCounts(keys[order], n[order], unit[order], unit_tokens, unit_words, tokens, distinct)


@dataclass
class Sequence:
    """Units of some texts, each after ``CONTEXT`` starts and before one end."""

    units: np.ndarray
    real: np.ndarray  # positions that are tokens
    rows: np.ndarray  # the text of each token


def _sequence(found: WordSpans, places: np.ndarray, counts: WordCounts) -> Sequence:
    n_rows = len(found.offsets) - 1
    own = np.where(places >= 0, counts.unit[places] if len(counts.unit) else -1, -1)
    word_units = np.where(own >= 0, own, FIRST_SPELLING + _spelling(found))
    sizes = np.bincount(found.rows, minlength=n_rows)
    ends = np.cumsum(sizes + CONTEXT + 1) - 1
    units = np.full(ends[-1] + 1 if n_rows else 0, START)
    units[ends] = END
    units[np.arange(len(found.rows)) + found.rows * (CONTEXT + 1) + CONTEXT] = word_units
    real = np.flatnonzero(units != START)
    return Sequence(units, real, np.searchsorted(ends, real))


@dataclass
class LogBilinear:
    """Units are dealt to ``GROUPS``; a unit's probability is its group's times its own within the group."""

    before: np.ndarray  # vectors of units as context, the start included
    positions: np.ndarray  # weights of each context position
    group: np.ndarray  # vectors of groups as outputs
    group_bias: np.ndarray
    after: np.ndarray  # vectors of units as outputs
    bias: np.ndarray

    PARTS = ("before", "positions", "group", "group_bias", "after", "bias")

    @classmethod
    def initial(cls, noise: np.ndarray) -> LogBilinear:
        groups = np.bincount(np.arange(UNITS) % GROUPS, noise)
        return cls(
            np.random.default_rng(5).normal(0, 0.5, (UNITS + 1, DIMENSIONS)).astype(np.float32),
            np.full((CONTEXT, DIMENSIONS), 1 / CONTEXT, np.float32),
            np.zeros((GROUPS, DIMENSIONS), np.float32), np.log(groups).astype(np.float32),
            np.zeros((UNITS, DIMENSIONS), np.float32), np.log(noise / groups[np.arange(UNITS) % GROUPS]).astype(np.float32),
        )

    def predict(self, units: np.ndarray) -> np.ndarray:
        """The vector that the units before each position lead to expect there."""
        vectors = self.before[units]
        total = np.zeros_like(vectors)
        for back, weights in enumerate(self.positions, 1):
            total[back:] += vectors[:-back] * weights
        return total

    def log_probabilities(self, sequence: Sequence) -> np.ndarray:
        """Natural logarithm of each token's probability among all units."""
        targets = sequence.units[sequence.real]
        groups = (targets % GROUPS).astype(np.uint8)
        order = np.argsort(groups, kind="stable")
        predicted, bounds = self.predict(sequence.units)[sequence.real[order]], np.searchsorted(groups[order], np.arange(GROUPS + 1))
        result = np.zeros(len(targets))
        for g in range(GROUPS):
            for at in range(bounds[g], bounds[g + 1], SCORED):
                part = slice(at, min(at + SCORED, bounds[g + 1]))
                among_groups = predicted[part] @ self.group.T + self.group_bias
                within = predicted[part] @ self.after[g::GROUPS].T + self.bias[g::GROUPS]
                chosen = within[np.arange(len(within)), targets[order[part]] // GROUPS] + among_groups[:, g]
                result[order[part]] = chosen - np.log(np.exp(among_groups).sum(axis=1)) - np.log(np.exp(within).sum(axis=1))
        return result


class Trainer:
    """Noise-contrastive training of one model, with a step size per weight.

    A batch shares its noise: a few groups, and a few units of every group,
    which the tokens of that group are told from.
    """

    def __init__(self, model: LogBilinear, noise: np.ndarray):
        self.model = model
        self.groups = np.bincount(np.arange(UNITS) % GROUPS, noise)
        self.within = (noise / self.groups[np.arange(UNITS) % GROUPS]).reshape(-1, GROUPS).cumsum(axis=0)
        self.log_groups = model.group_bias + np.float32(np.log(GROUP_NOISE))
        self.log_units = model.bias + np.float32(np.log(UNIT_NOISE))
        self.squares = {name: np.full_like(getattr(model, name), 1e-3) for name in model.PARTS}
        self.chance = np.random.default_rng(11)

    def learn(self, sequence: Sequence) -> None:
        starts = range(CONTEXT, len(sequence.units), BATCH)
        for at, groups, units in zip(starts, *self._draw(len(starts))):
            self._step(sequence.units[at - CONTEXT : at + BATCH], groups, units)

    def _draw(self, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """For each step, how often each group is drawn, and units of every group (one row per drawing)."""
        groups = self.chance.multinomial(GROUP_NOISE, self.groups, steps).astype(np.float32)
        chance = self.chance.random((steps, UNIT_NOISE, 1, GROUPS))
        members = np.minimum((self.within < chance).sum(axis=2), UNITS // GROUPS - 1)
        return groups, members * GROUPS + np.arange(GROUPS)

    def _step(self, units: np.ndarray, drawn: np.ndarray, members: np.ndarray) -> None:
        m = self.model
        real = np.flatnonzero(units[CONTEXT:] != START) + CONTEXT
        vectors = m.before[units]
        predicted, targets = m.predict(units)[real], units[real]
        groups = targets % GROUPS
        in_group = np.zeros((len(real), GROUPS), np.float32)
        in_group[np.arange(len(real)), groups] = 1
        slope = {name: np.zeros_like(getattr(m, name)) for name in m.PARTS}

        # Groups: the real one against the drawn ones.
        scores = predicted @ m.group.T + m.group_bias - self.log_groups
        taken = 1 / (1 + np.exp(-scores))
        errors = taken * drawn - in_group * (1 - taken)
        slope["group"], slope["group_bias"] = errors.T @ predicted, errors.sum(axis=0)
        on_predicted = errors @ m.group

        # Units: the real one against drawn ones of its group.
        of_target = m.after[targets]
        miss = -1 / (1 + np.exp(np.einsum("ij,ij->i", predicted, of_target) + m.bias[targets] - self.log_units[targets]))
        on_predicted += miss[:, None] * of_target
        slope["after"] = _sum_by(targets, miss[:, None] * predicted, UNITS)
        slope["bias"] = np.bincount(targets, miss, UNITS)
        for column in members:
            noise = m.after[column][groups]
            of_noise = np.einsum("ij,ij->i", predicted, noise) + (m.bias - self.log_units)[column][groups]
            taken = 1 / (1 + np.exp(-of_noise))
            on_predicted += taken[:, None] * noise
            by_group = in_group * taken[:, None]
            slope["after"][column] += by_group.T @ predicted
            slope["bias"][column] += by_group.sum(axis=0)

        spread, on_vectors = np.zeros_like(vectors), np.zeros_like(vectors)
        spread[real] = on_predicted
        for back, weights in enumerate(m.positions, 1):
            on_vectors[:-back] += spread[back:] * weights
            slope["positions"][back - 1] = np.einsum("ij,ij->j", spread[back:], vectors[:-back])
        slope["before"] = _sum_by(units, on_vectors, UNITS + 1)
        for name in m.PARTS:
            change = (slope[name] / BATCH).astype(np.float32)
            self.squares[name] += change**2
            getattr(m, name)[...] -= RATE * change / np.sqrt(self.squares[name])


def _sum_by(groups: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of each group."""
    groups = groups.astype(np.uint16)  # these sort fastest
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    total = np.zeros((size, rows.shape[1]), np.float32)
    if len(order):
        total[ordered[first]] = np.add.reduceat(rows[order], first)
    return total


def train(docs: DataFrame, text_col: str, counts: WordCounts) -> LogBilinear:
    """Train on all texts of ``docs``, each task on its own, and average the models by their numbers of tokens."""
    noise = (counts.unit_tokens + 1) / (counts.unit_tokens + 1).sum()
    counts = counts.own_words()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, tokens = Trainer(LogBilinear.initial(noise), noise), 0
        for batch in batches:
            for part in slices(batch.column(0), _SLICE):
                found = _words(batch.column(0)[part])
                sequence = _sequence(found, counts.find(found.hashes()), counts)
                trainer.learn(sequence)
                tokens += len(sequence.real)
        if tokens:
            weights = np.concatenate([getattr(trainer.model, name).ravel() for name in LogBilinear.PARTS])
            lines = np.pad(weights, (0, -len(weights) % DIMENSIONS)).reshape(-1, DIMENSIONS).astype(np.float64) * tokens
            columns = [pa.array(np.arange(len(lines))), pa.repeat(tokens, len(lines)), *(pa.array(c) for c in lines.T.copy())]
            yield pa.record_batch(columns, names=["line", "tokens", *names])

    names = [f"w{i}" for i in range(DIMENSIONS)]
    models = docs.select(text_col).mapInArrow(learn, "line long, tokens long, " + ", ".join(f"{n} double" for n in names))
    mean = models.groupBy("line").agg(*[(F.sum(n) / F.sum("tokens")).alias(n) for n in names]).toArrow().sort_by("line")
    model = LogBilinear.initial(noise)
    weights = np.stack([mean[n].to_numpy() for n in names], axis=1).ravel()
    for name in model.PARTS if len(weights) else ():
        part = getattr(model, name)
        part[...] = weights[: part.size].reshape(part.shape)
        weights = weights[part.size :]
    return model


_SCORED = (
    "struct<n_tokens: long, n_known: long, log_uses: double, shared_uses: double, unit_score: double, rare: array<struct<key: long, n: long>>>"
)


def _scored(text: Column, counts: WordCounts, model: LogBilinear) -> Column:
    """What is known of each text without the counts of its rare words."""
    shared = np.log10(counts.unit_tokens + counts.unit_words + 1)
    shared[:FIRST_SPELLING] = 0
    uses = np.log10(counts.counts + 1.0)

    @F.arrow_udf(_SCORED)
    def score(texts: pa.Array) -> pa.Array:
        parts = [_score_slice(texts[part], counts, model, shared, uses) for part in slices(texts, _SLICE)]
        return pa.concat_arrays(parts) if parts else pa.array([], _ARROW)

    return score(text)


_RARE = pa.struct([("key", pa.int64()), ("n", pa.int64())])
_ARROW = pa.struct([
    ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("log_uses", pa.float64()), ("shared_uses", pa.float64()),
    ("unit_score", pa.float64()), ("rare", pa.list_(_RARE)),
])


def _score_slice(texts: pa.Array, counts: WordCounts, model: LogBilinear, shared: np.ndarray, uses: np.ndarray) -> pa.Array:
    """One row per text; ``shared_uses`` are the ``log_uses`` of words that share a unit."""
    found, n_rows = _words(texts), len(texts)
    hashes = found.hashes()
    places = counts.find(hashes)
    sequence = _sequence(found, places, counts)
    by_unit = model.log_probabilities(sequence) / np.log(10) - shared[sequence.units[sequence.real]]
    known = np.flatnonzero(places >= 0)
    own = counts.unit[places[known]] >= 0 if len(known) else known
    logs = uses[places[known]] if len(known) else np.zeros(0)
    rare = np.flatnonzero(places < 0)
    order = np.lexsort((hashes[rare], found.rows[rare]))
    rows, keys = found.rows[rare][order], hashes[rare][order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))) if len(rows) else rows
    words = pa.StructArray.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(np.diff(np.append(new, len(rows))))], fields=list(_RARE))
    ends = np.searchsorted(rows[new], np.arange(n_rows + 1))

    def per_row(of: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.array(np.bincount(of, values, n_rows).astype(float))

    return pa.StructArray.from_arrays(
        [
            pa.array(np.bincount(sequence.rows, minlength=n_rows)), pa.array(np.bincount(found.rows[known], minlength=n_rows)),
            per_row(found.rows[known], logs), per_row(found.rows[known], logs * ~own.astype(bool)), per_row(sequence.rows, by_unit),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words),
        ],
        fields=list(_ARROW),
    )


def score_texts(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, from a model trained on the rows that ``training`` selects.

    Tokens are the words between white space, A-Z as a-z, and one end per
    text; a null or empty text is that end alone.  ``base_score`` is the
    probability under word counts with one added to each, for comparison.

    Returns ``row`` (the columns of ``docs`` but for the text) and ``scores``:
    ``n_tokens``, ``n_known`` (tokens found in training), ``train_tokens``,
    ``base_score`` and ``score``.  Without any training text, all words are
    equally unknown.  An empty table gives an empty table.
    """
    known = docs.where(F.coalesce(training, F.lit(False)))
    uses, counts = count_tokens(known, text_col)
    model = train(known, text_col, counts)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    scored = docs.select(F.struct(*others).alias("row"), _scored(F.col(text_col), counts, model).alias("found"))
    scored = written(scored.withColumn("at", F.monotonically_increasing_id()), "scored")
    rare = scored.select("at", F.inline("found.rare").alias("key", "times")).join(uses, "key").groupBy("at").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_uses")
    )
    end_uses, total = float(np.log10(counts.unit_tokens[END] + 1)), float(np.log10(counts.tokens + counts.distinct + 1))
    f, rare_uses = F.col("found"), F.coalesce("log_uses", F.lit(0.0))
    return scored.join(rare, "at", "left").select(
        "row",
        F.struct(
            f.n_tokens.alias("n_tokens"), (f.n_known + F.coalesce("known", F.lit(0)) + int(counts.unit_tokens[END] > 0)).alias("n_known"),
            F.lit(counts.tokens).cast("long").alias("train_tokens"),
            (f.log_uses + rare_uses + end_uses - f.n_tokens * total).alias("base_score"),
            (f.unit_score + f.shared_uses + rare_uses).alias("score"),
        ).alias("scores"),
    )
