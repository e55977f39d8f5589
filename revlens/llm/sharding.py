"""Shards of nearly equal size by a histogram sort.

Rows are ordered by a key.  Counting the exact bytes below a few candidate
boundaries narrows down where each shard has to end; the next count looks
only between the two candidates around every end, until all ends are exact
enough.  Only the counts reach the driver, and the rows move once, when their
final place is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.scratch import written

KEY_BITS = 63
#: Bits of the key that one count resolves: 4096 candidates between two known boundaries.
BITS_PER_COUNT = 12
#: A shard may miss its share by this part of it.
TOLERANCE = 0.001
#: Parts of a shard that are numbered independently of each other.
CELLS = 4096


def sort_key(group: Column, row: Column) -> Column:
    """Order rows by group and, inside a group, by row; both spread evenly by hashing.

    Groups stay together unless a shard has to end inside one.
    """
    high = F.shiftrightunsigned(F.xxhash64(group), 33)
    return F.shiftleft(high, 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row), 32))


def boundaries(rows: DataFrame, shards: int) -> list[int]:
    """Keys at which shards 1, 2, ... begin. ``rows`` has ``key`` and ``size``."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets = [total * s / shards for s in range(1, shards)]
    # For each boundary: the known prefix of its key, and the bytes of all rows below that prefix.
    known = [(0, 0)] * len(targets)
    ends: dict[int, int] = {}
    shift = KEY_BITS
    while shift and len(ends) < len(targets):
        bits = min(BITS_PER_COUNT, shift)
        open_prefixes = sorted({known[s][0] for s in range(len(targets)) if s not in ends})
        inside = rows.where(F.shiftright("key", shift).isin(open_prefixes)) if shift < KEY_BITS else rows
        shift -= bits
        counted = inside.groupBy(F.shiftright("key", shift).alias("prefix")).agg(F.sum("size").alias("size")).collect()
        histogram = sorted((r["prefix"], r["size"]) for r in counted)
        for s, target in enumerate(targets):
            if s in ends:
                continue
            prefix, below = known[s]
            for candidate, size in (c for c in histogram if c[0] >> bits == prefix):
                if below + size >= target:
                    break
                below += size
            else:
                candidate, size = ((prefix + 1) << bits) - 1, 0
            known[s] = candidate, below
            # The boundary lies before or after the candidate's rows, whichever is closer.
            after = below + size - target < target - below
            if min(below + size - target, target - below) <= TOLERANCE * total / shards or not shift:
                ends[s] = (candidate + after) << shift
    return [ends.get(s, 0) for s in range(len(targets))]


def assign_shards(rows: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place in the shard, without gaps) to every row.

    ``rows`` has ``size`` (bytes, positive) and ``key`` (see :func:`sort_key`)
    beside any other columns.  Sums of ``size`` are equal up to the tolerance
    or one row.  An empty table gives an empty one.
    """
    rows = written(rows, "keyed")
    shard = F.lit(0)
    for boundary in boundaries(rows, shards):
        shard = shard + (F.col("key") >= F.lit(boundary)).cast("int")
    placed = rows.withColumns({"shard": shard, "_cell": F.col("key").bitwiseAND(F.lit(CELLS - 1))})
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_cell").agg(F.count("*").alias("n")).select(
        "shard", "_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("shard", "_cell").orderBy("key")
    numbered = placed.withColumn("_place", F.row_number().over(within))
    return numbered.join(starts, ["shard", "_cell"]).withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_cell", "_start", "_place", "key")
