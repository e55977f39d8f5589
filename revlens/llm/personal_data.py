"""Personal data in text, and the terms that disclose it.

E-mail and network addresses, card and phone numbers are found by pattern.
Hiding them is not enough if the words around them give the owner away: a
name that only ever stands beside one address is as good as the address.  How
much a term discloses about an entity is estimated from the whole corpus as
the share of the entity's information content that the term provides,

    PMI(entity; term) / IC(entity),   PMI = log p(e, t) / (p(e) p(t)),   IC = -log p(e)

which is 1 if the term never occurs without the entity.  Both are looked for in
whole documents, however far apart.  Terms that disclose most of an entity are
removed wherever they occur, also in documents without the entity; those that
disclose much of it are generalised.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm import wordhash
from revlens.llm.scratch import written

KINDS = ["email", "ip", "card", "phone"]
#: Different documents that must have a term and an entity before the two count as related.
LEAST_DOCUMENTS = 3
REMOVE_FROM = 0.95
GENERALISE_FROM = 0.8

_LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_PLACES = "array<struct<term: bigint, start: int, end: int>>"
_FOUND = f"struct<spans: array<struct<kind: string, start: int, end: int>>, places: {_PLACES}>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked for from each @ so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        if domain:
            while start > done and text[start - 1] in _LOCAL_CHARACTERS:
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Check digit rule of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def entities(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind (its place in ``KINDS``), end and normalised value of all personal data, in order."""
    found = [(start, 0, end, text[start:end].lower()) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end(), m[0]) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end(), digits))
    found += [(m.start(), 3, m.end(), "+" + _digits(m[0])) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _hash(values: list[str]) -> list[int]:
    """One 64-bit hash per value, equal to the word hash if the value is a single word."""
    found = wordhash.words(pa.array(values, pa.string()), np.ones(256, bool))
    out = np.zeros(len(values), np.uint64)
    out[found.counts() > 0] = found.hashes
    return out.view(np.int64).tolist()


class TermFilter:
    """Set of terms in a bounded bitmap: finds all its terms, and a few others."""

    def __init__(self, terms: DataFrame):
        # 4,096 bits a term keep others out; beyond 32 MB more of them pass.
        self.bits = min(28, max(20, (4096 * terms.count()).bit_length()))
        slot = F.shiftrightunsigned("term", 64 - self.bits)
        words = terms.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(term, {64 - self.bits}) & 63 as int))")).alias("word")).toArrow()
        self.words = np.zeros(1 << self.bits - 6, np.uint64)
        self.words[words["at"].to_numpy()] = words["word"].to_numpy().view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _detect(text_col: Column, wanted: TermFilter) -> Column:
    """Personal data of every text, and the places of all terms that pass the filter outside of it."""
    @F.arrow_udf(_FOUND)
    def detect(texts: pa.Array) -> pa.Array:
        spans, places = [], []
        for rows in wordhash.slices(texts):
            words = wordhash.words(texts[rows], wordhash.ALPHANUMERIC)
            passed = wanted(words.hashes)
            for text, first, last in zip(texts[rows].to_pylist(), words.first[:-1], words.first[1:]):
                found = entities(text) if text else []
                spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end, _ in found])
                places.append([])
                if passed[first:last].any():
                    inside = np.zeros(len(text) + 1, bool)
                    for start, _, end, _ in found:
                        inside[start:end] = True
                    for m, term, hit in zip(_TERM.finditer(text), words.hashes[first:last].view(np.int64).tolist(), passed[first:last].tolist()):
                        if hit and not inside[m.start() : m.end()].any():
                            places[-1].append({"term": term, "start": m.start(), "end": m.end()})
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        place = pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([pa.array(spans, pa.list_(kind)), pa.array(places, pa.list_(place))], ["spans", "places"])

    return detect(text_col)


def _with_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that have personal data: the hashes of its values, and the text without it."""
    for batch in batches:
        for content, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            if found := entities(text) if text else []:
                rest, done = [], 0
                for start, _, end, _ in found:
                    rest.append(text[done:start])
                    done = max(done, end)
                rest.append(text[done:])
                values = sorted(set(_hash([value for *_, value in found])))
                yield pa.RecordBatch.from_arrays([pa.array([content.as_py()]), pa.array([values], pa.list_(pa.int64())), pa.array([" ".join(rest)])], ["content", "entities", "rest"])


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            terms = np.unique(wordhash.words(batch.column(2)[row : row + 1], wordhash.ALPHANUMERIC).hashes).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + 1], batch.column(1)[row : row + 1], pa.array([terms], pa.list_(pa.int64()))], ["copies", "entities", "terms"])


def _documents_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in wordhash.slices(batch.column(0)):
            found = wordhash.words(batch.column(0)[rows], wordhash.ALPHANUMERIC)
            order = np.lexsort((found.rows(), found.hashes))
            terms, owners = found.hashes[order], found.rows()[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])
            terms, counts = np.unique(terms[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))], ["term", "n"])


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """Each ``term`` that discloses an entity in the documents ``text``, and its highest ``disclosure``.

    Copies of a whole document count once as evidence.  In a frequent entity's
    documents many rare terms stand by chance alone; a pair counts only if
    chance would give less than one such term for the entity.
    """
    having = written(
        texts.select(F.xxhash64("text").alias("content"), "text").mapInArrow(_with_entities, "content bigint, entities array<bigint>, rest string")
        .withColumn("number", F.monotonically_increasing_id()),
        "having",
    )
    different = having.groupBy("content").agg(F.min("number").alias("number"), F.count("*").alias("copies")).drop("content")
    mentions = having.select("number", F.explode("entities").alias("entity")).join(different, "number")
    frequent = written(mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.count("*").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "entities")
    related = mentions.join(frequent, "entity").groupBy("number", "copies").agg(F.collect_list("entity").alias("entities"))
    terms = having.select("number", "rest").join(related, "number").select("copies", "entities", "rest").mapInArrow(_distinct_terms, "copies bigint, entities array<bigint>, terms array<bigint>")
    pairs = terms.select("copies", "entities", F.explode("terms").alias("term")).select("copies", "term", F.explode("entities").alias("entity")).groupBy("entity", "term").agg(
        F.sum("copies").alias("both"), F.count("*").alias("documents")
    ).where(F.col("documents") >= LEAST_DOCUMENTS)
    with_term = written(
        texts.select("text").mapInArrow(_documents_per_term, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("with_term")).where(F.col("with_term") >= LEAST_DOCUMENTS),
        "terms",
    )
    total, tested = texts.count(), max(1, with_term.count())
    p = F.col("with_entity") / total
    share = F.col("both") / F.greatest("with_term", "both")
    apart = F.when(share < 1, (1 - share) / share * (F.log(1 - share) - F.log(1 - p))).otherwise(0.0)
    beyond_chance = F.col("documents") * (F.log(share / p) + apart) > math.log(tested)
    scored = pairs.join(frequent, "entity").join(with_term, "term").where((p < 1) & (share > p) & beyond_chance)
    return scored.groupBy("term").agg(F.max(1 - F.log(share) / F.log(p)).alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find personal data and disclosing terms in every text.

    Returns ``row`` (the document's row without its text) and ``spans``: kind
    (one of ``KINDS``, then ``removed`` or ``generalised`` for terms), start
    and end in characters, ordered by start and then kind as listed.  A null
    or empty text has no spans; an empty table gives an empty one.
    """
    others = [c for c in docs.columns if c != text_col]
    terms = written(disclosing_terms(docs.select(F.col(text_col).alias("text"))), "disclosing")
    found = written(
        docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), _detect(F.col(text_col), TermFilter(terms)).alias("found"))
        .select("row", "found.*", F.monotonically_increasing_id().alias("number")),
        "personal",
    )
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, "removed").otherwise("generalised").alias("kind")
    hits = found.select("number", F.explode("places").alias("p")).select("number", "p.*").join(terms, "term").select("number", kind, "start", "end")
    added = hits.groupBy("number").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    order = F.array(*[F.lit(k) for k in [*KINDS, "removed", "generalised"]])
    every = F.transform(F.concat("spans", F.coalesce("added", F.array().cast("array<struct<kind: string, start: int, end: int>>"))),
                        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.join(added, "number", "left").select(
        "row", F.transform(F.array_sort(every), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")
    )


def sanitised(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with personal data named by kind, disclosing terms generalised to their form, or removed."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start < done:
            continue
        term = text[start:end]
        general = "[number]" if term.isdigit() else "[Name]" if term[:1].isupper() else "[word]"
        out += [text[done:start], {"removed": "", "generalised": general}.get(kind, f"[{kind}]")]
        done = end
    return "".join(out) + text[done:]
