"""Lines that many documents share, found through levelled sorted runs.

A run is a sorted table with one row per line key: in how many documents the
line occurs and the largest id among them.  Every batch of documents adds a
run of its own.  Once a level has ``RUNS_PER_LEVEL`` runs, they are merged
into one run of the next level, so a long history stays in few tables and
each key is rewritten only once per level.  A batch's lines are then joined
with the runs to see which of them to drop.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from revlens.llm.scratch import written

RUNS_PER_LEVEL = 4
LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
_BLANK = " \t\n\x0b\x0c\r"


def _key(line: str) -> bytes | None:
    """Hash of a line without blanks at its ends and with A-Z as a-z; None for short lines."""
    line = line.strip(_BLANK)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= LEAST_LENGTH else None


@F.arrow_udf(ArrayType(BinaryType()))
def line_keys(texts: pa.Array) -> pa.Array:
    """Distinct keys of a text's lines."""
    return pa.array([list({_key(line) for line in (text or "").split("\n")} - {None}) for text in texts.to_pylist()], pa.list_(pa.binary()))


_KEPT = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


@F.arrow_udf(StructType().add("text", StringType()).add("n_lines", LongType()).add("n_dropped", LongType()))
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    out = []
    for text, keys in zip(texts.to_pylist(), dropped.to_pylist()):
        lines = (text or "").split("\n")
        left = lines
        if keys:
            keys = set(keys)
            left = [line for line in lines if _key(line) not in keys]
        out.append(("\n".join(left), len(lines), len(lines) - len(left)))
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else ((),) * 3, _KEPT)], fields=list(_KEPT))


class LineRuns:
    """The runs of one corpus; ``levels[n]`` lists those of level n, oldest first."""

    def __init__(self, spark: SparkSession, levels: list[list[DataFrame]] | None = None) -> None:
        self.spark = spark
        self.levels = levels or [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch (``key``, ``id``); all rows of one id must come in the same batch."""
        run = lines.distinct().groupBy("key").agg(F.count("*").alias("documents"), F.max("id").alias("last_id"))
        self._keep(run, 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions("key"), f"run-{level}"))
        if len(self.levels[level]) >= RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._keep(_merged(full), level + 1)

    def keys(self) -> DataFrame:
        """Every key once, over all runs."""
        runs = [run for level in self.levels for run in level]
        return runs[0] if len(runs) == 1 else _merged(runs)


def _merged(runs: list[DataFrame]) -> DataFrame:
    stacked = runs[0]
    for run in runs[1:]:
        stacked = stacked.unionByName(run)
    return stacked.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = 4) -> DataFrame:
    """Keep a line that at least three documents share only in the document with the largest id.

    Lines are compared without blanks at their ends and with A-Z as a-z; those
    under 20 characters always stay.  Documents are taken in ``batches`` by a
    hash of their id, which bounds what one batch shuffles.

    Returns ``row`` (the document's row as it came) and ``kept``: ``text``,
    ``n_lines`` (before dropping) and ``n_dropped``.  A null or empty text is
    one empty line.  Rows with one id are one document; all null ids together
    count as one document that comes before all others.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark)
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = []
    for batch in range(batches):
        part = keyed.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch)
        lines.append(written(part.select("id", F.explode(line_keys("text")).alias("key")), "lines"))
        runs.add(lines[-1])
    shared = written(runs.keys().where(F.col("documents") >= LEAST_DOCUMENTS).select("key", "last_id"), "shared")
    drops = None
    for part in lines:
        part = part.join(shared, "key").where(~F.col("id").eqNullSafe(F.col("last_id"))).select("id", "key")
        drops = part if drops is None else drops.union(part)
    drops = drops.groupBy("id").agg(F.collect_set("key").alias("dropped"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = rows.join(drops, F.col("_id").eqNullSafe(F.col("id")), "left")
    return rows.select("row", _without("_text", "dropped").alias("kept"))
