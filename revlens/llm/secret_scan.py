"""Secrets in text: known formats, and tokens that look random.

Known formats are found by pattern.  Any other long token is a suspect.  Its
encoding is inferred from its characters, and three tests ask whether its
characters could have been drawn at random from that encoding: chi-squared
(are all characters equally frequent), runs (does the token switch between
the halves of the alphabet as often as chance would) and serial correlation
(do neighbours resemble each other).  Ordinary words, paths and names fail.
A secret may be joined to ordinary text by / _ - or +, as in links, paths and
prefixed keys, so the parts of a suspect are tested like the suspect itself.

Many tokens are tested, so some random ones would fail by bad luck.  The
Benjamini-Hochberg rule bounds the share of such false findings, separately
for short and long tokens, whose tests differ in power.  What it does not
find to be ordinary text is reported.

Everything is built from Spark's own functions and runs inside the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.scratch import written

#: Known formats in the order in which they are listed, with the group that holds the secret and its least length.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMATS = [("assign", ASSIGNMENT, 2, 8), ("access", "AKIA[A-Z0-9]{12,}", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32)]
SUSPECT = "[A-Za-z0-9+/_-]{20,}={0,2}"
#: Parts of a suspect that one encoding can hold: between / and +, between _ and -, and between all four.
PARTS = ["[A-Za-z0-9_-]{20,}={0,2}", "[A-Za-z0-9+/]{20,}={0,2}", "[A-Za-z0-9]{20,}={0,2}"]
#: Words of a path or name before a part, and after it when read backwards; possessive, so long names need no stack.
WORDS_BEFORE, WORDS_AFTER = "^(?:[A-Z]?[a-z]{2,}[+/_-]+)++", "^(?:[a-z]{2,}[A-Z]?[+/_-]+)++"

#: Chance of repeating a letter in ordinary text; a random encoding of k characters has 1 / k.
TEXT_REPEATS = 0.065
#: Share of random tokens among those cleared as ordinary text.
FALSE_DISCOVERIES = 0.01
_SPANS = "array<struct<start: int, end: int, value: string>>"


@dataclass(frozen=True)
class Encoding:
    pattern: str
    alphabet: str

    @property
    def least_length(self) -> int:
        """Length from which ordinary text stands out from random characters by four standard deviations."""
        size = len(self.alphabet)
        excess = size * TEXT_REPEATS - 1
        return max(20, math.ceil(4 * math.sqrt(2 * (size - 1)) / excess)) if size > 16 else 20


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: From narrow to wide; a token has the first encoding that fits.  Digits alone are numbers, not secrets.
ENCODINGS = [
    Encoding("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", _DIGITS + "abcdef"),
    Encoding("^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", _DIGITS + "ABCDEF"),
    Encoding("^[a-z]+$", _LOWER),
    Encoding("^[A-Z]+$", _LOWER.upper()),
    Encoding("^(?=.*[2-7])[A-Z2-7]+$", _LOWER.upper() + "234567"),
    Encoding("^(?=.*[0-9])[a-z0-9]+$", _DIGITS + _LOWER),
    Encoding("^(?=.*[A-Za-z])[A-Za-z0-9]+$", _DIGITS + _LOWER.upper() + _LOWER),
    Encoding("^(?=.*[A-Za-z])[A-Za-z0-9_-]+$", _DIGITS + _LOWER.upper() + _LOWER + "_-"),
    Encoding("^(?=.*[A-Za-z])[A-Za-z0-9+/]+$", _DIGITS + _LOWER.upper() + _LOWER + "+/"),
]


def matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, value) in characters; null where there are none.

    ``value`` is the given group; matches whose value is shorter than ``least`` are left out.
    """
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        kept = F.when(F.char_length(part["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, nothing, step, lambda done: done["spans"]))


def candidates(suspect: Column) -> Column:
    """What may be a secret in a suspect (start, end, value): the whole, and its parts without the words around them."""
    start = suspect["start"]

    def bare(part: Column) -> Column:
        value = part["value"]
        before = F.char_length(F.regexp_extract(value, WORDS_BEFORE, 0))
        after = F.char_length(F.regexp_extract(F.reverse(value), WORDS_AFTER, 0))
        left = F.greatest(F.char_length(value) - before - after, F.lit(0))
        first = start + part["start"] + before
        return F.struct(first.alias("start"), (first + left).alias("end"), F.substring(value, before + 1, left).alias("value"))

    parts = [F.transform(F.coalesce(matches(suspect["value"], pattern), F.array().cast(_SPANS)), bare) for pattern in PARTS]
    long_enough = F.filter(F.concat(*parts), lambda p: p["end"] - p["start"] >= 20)
    return F.array_distinct(F.concat(F.array(suspect), long_enough))


def joined(spans: DataFrame) -> DataFrame:
    """Overlapping spans (number, start, end) of one document as one span."""
    so_far = Window.partitionBy("number").orderBy("start", "end")
    before = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
    groups = apart.withColumn("group", F.sum("apart").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    return groups.groupBy("number", "group").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("group")


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (error below 0.0002)."""
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def randomness(tokens: DataFrame) -> DataFrame:
    """Add ``length``, ``least_length`` and ``p`` to ``tokens`` (column ``value``).

    ``p`` is small if the characters are unlikely to be random.  Tokens that
    fit no encoding are left out.
    """
    body = F.rtrim(F.col("value"), F.lit("="))
    choice = F.lit(None)
    for encoding in reversed(ENCODINGS):
        choice = F.when(body.rlike(encoding.pattern), F.struct(F.lit(encoding.alphabet).alias("alphabet"), F.lit(encoding.least_length).alias("least_length"))).otherwise(choice)
    coded = tokens.select("value", body.alias("body"), choice.alias("encoding")).where("encoding is not null").select(
        "value", "encoding.*", F.char_length("body").alias("length"),
        F.expr("transform(split(body, ''), c -> cast(instr(encoding.alphabet, c) - 1 as double))").alias("codes"),
    ).withColumn("k", F.char_length("alphabet").cast("double"))
    n, k = F.col("length").cast("double"), F.col("k")
    squares = F.expr("aggregate(array_distinct(codes), 0d, (total, c) -> total + pow(size(filter(codes, x -> x = c)), 2))")
    neighbours = F.arrays_zip(F.slice("codes", 1, F.col("length") - 1).alias("x"), F.slice("codes", 2, F.col("length") - 1).alias("y"))
    counted = coded.withColumns({
        "chi": k / n * squares - n,
        "switches": F.aggregate(neighbours, F.lit(0.0), lambda total, p: total + ((p["x"] < k / 2) != (p["y"] < k / 2)).cast("double")),
        "products": F.aggregate(neighbours, F.lit(0.0), lambda total, p: total + (p["x"] - (k - 1) / 2) * (p["y"] - (k - 1) / 2)),
    })
    free = 2 / (9 * (k - 1))
    uneven = (F.pow(F.greatest(F.col("chi"), F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - (1 - free)) / F.sqrt(free)
    runs = (F.col("switches") - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.col("products") / ((k * k - 1) / 12 * F.sqrt(n - 1))
    smallest = F.least(_tail(uneven), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial)))
    return counted.select("value", "length", "least_length", F.least(F.lit(1.0), 3 * smallest).alias("p"))


def random_tokens(tokens: DataFrame) -> DataFrame:
    """Those distinct ``value`` that are long enough to judge and not found to be ordinary text."""
    tested = written(
        randomness(tokens.select("value").distinct()).where("length >= least_length")
        .select("value", F.floor(F.log2("length")).alias("length_class"), F.ceil(100 * F.log10(F.greatest("p", F.lit(1e-300)))).alias("log_p")),
        "tokens",
    )
    # Benjamini-Hochberg on p-values rounded up to a hundredth of a power of ten: a bounded table however many tokens.
    counts = tested.groupBy("length_class", "log_p").count()
    up_to = Window.partitionBy("length_class").orderBy("log_p")
    ranked = counts.withColumns({"rank": F.sum("count").over(up_to), "all": F.sum("count").over(Window.partitionBy("length_class"))})
    limits = ranked.where(F.pow(F.lit(10.0), F.col("log_p") / 100) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all")).groupBy("length_class").agg(F.max("log_p").alias("limit"))
    return tested.join(limits, "length_class", "left").where("limit is null or log_p > limit").select("value")


def _ranked(spans: Column, rank: int, kind: str) -> Column:
    """Spans in the form in which those of all kinds are sorted."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns ``row`` (the document's row without its text) and ``spans``: kind
    (``assign``, ``access``, ``hex`` or ``random``), start and end in
    characters, ordered by start and then kind as listed.  A random token that
    a known format covers is not listed again, and random parts of one token that
overlap are listed as one.  A null or empty text has no
    spans; an empty table gives an empty one.
    """
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = written(
        docs.select(
            F.struct(F.lit(0).alias("_"), *others).alias("row"),
            *[F.coalesce(matches(text, pattern, group, least), F.array().cast(_SPANS)).alias(kind) for kind, pattern, group, least in KNOWN_FORMATS],
            matches(text, SUSPECT).alias("suspects"),
        ).withColumn("number", F.monotonically_increasing_id()),
        "secrets",
    )
    known = F.concat(*[_ranked(F.col(kind), rank, kind) for rank, (kind, *_) in enumerate(KNOWN_FORMATS)])
    found = found.withColumn("known", known)
    suspects = found.where("suspects is not null").select("number", "known", F.explode("suspects").alias("s")).select(
        "number", "known", F.explode(candidates(F.col("s"))).alias("s")
    ).where(~F.exists("known", lambda k: (k["start"] < F.col("s.end")) & (k["end"] > F.col("s.start")))).select("number", "s.*")
    random = joined(suspects.join(random_tokens(suspects), "value")).groupBy("number").agg(
        F.collect_list(F.struct("start", F.lit(len(KNOWN_FORMATS)).alias("rank"), "end", F.lit("random").alias("kind"))).alias("random")
    )
    every = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>"))))
    return found.join(random, "number", "left").select(
        "row", F.transform(every, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")
    )
