"""Near-duplicate documents: a forest of sorted MinHash orders, then exact links.

1. Every text becomes the set of its word shingles.  Texts with equal sets
   are one *set* from here on, so a group of exact copies costs one row.
2. Each set has a MinHash signature.  A tree of the forest is the list of all
   sets sorted by a different run of signature values.  Sets next to each
   other in an order that share its first ``BASE_DEPTH`` values are
   candidates.  Sorting makes the depth adaptive: neighbours are those with
   the longest common prefix.  Where very many sets share the base prefix,
   the region is first cut by the further values of the order.
3. Candidates whose signatures agree well enough form families, which hold
   anything that could be linked.  Inside a family the links are decided on
   the full shingle sets, by searching outwards from one set after another
   among those not reached yet; no pair is written out.

Two sets of similarity 0.8 share a base prefix in at least one of the 24
trees except in 3 of a million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from revlens.llm import wordhash
from revlens.llm.components import connected_components
from revlens.llm.scratch import written

TREES = 24
BASE_DEPTH = 4
HASHES = TREES * BASE_DEPTH
#: Signature values (of 96) on which candidates must agree: similarity 0.8 gives 77 on average
#: with a standard deviation of 4, so fewer than 56 happens about once in a million links.
LEAST_AGREEMENT = 56
#: Sets that may share one base prefix before the region is cut deeper.
DENSE_REGION = 10_000
#: Neighbours on each side of a set in an order.
NEIGHBOURS = 2
#: Shingles that one task compares at a time; larger families are compared block by block.
BLOCK_SHINGLES = 4_000_000

_HASH_FACTORS = (wordhash.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the offsets of each text's run.

    A text of fewer words than ``width`` has its whole word sequence as the
    only shingle; one without words (or null) has none.
    """
    found = wordhash.words(texts, wordhash.NON_SPACE)
    counts = found.counts()
    hashes, at = wordhash.shingles(found, width)
    owner = np.searchsorted(found.first, at, side="right") - 1
    parts, owners = [hashes], [owner]
    for short in range(1, width):
        if (counts == short).any():
            whole, at = wordhash.shingles(found, short)
            row = np.searchsorted(found.first, at, side="right") - 1
            parts.append(whole[counts[row] == short])
            owners.append(row[counts[row] == short])
    hashes, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (16 bits kept) of each non-empty set."""
    high, low = (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32)
    out = np.empty((len(first) - 1, HASHES), np.uint32)
    for k, factor in enumerate(_HASH_FACTORS):
        out[:, k] = np.minimum.reduceat(high * factor + low, first[:-1])
    return (wordhash.mix(out.astype(np.uint64)) & np.uint64(0xFFFF)).astype("<u2")


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(r.start, r.stop - r.start) for r in wordhash.slices(whole.column(1))):
                hashes, first = shingle_sets(batch.column(1), width)
                sizes = np.diff(first)
                full = sizes > 0
                set_ids, marks = np.zeros((len(sizes), 2), np.uint64), np.zeros((len(sizes), HASHES), "<u2")
                if full.any():
                    starts = first[:-1][full]
                    set_ids[full, 0] = np.add.reduceat(wordhash.mix(hashes), starts)
                    set_ids[full, 1] = np.add.reduceat(wordhash.mix(~hashes), starts)
                    marks[full] = signatures(hashes, np.append(starts, len(hashes)))
                absent = pa.array(~full)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        batch.column("row_key"),
                        pa.array(sizes, pa.int64()),
                        pc.if_else(absent, None, _fixed_binary(set_ids)),
                        pc.if_else(absent, None, _fixed_binary(marks)),
                    ],
                    ["id", "row_key", "n_shingles", "set_id", "signature"],
                )

    return run


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set once per tree: the shared base prefix and the further values as one sortable number."""
    for batch in batches:
        for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
            marks = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u2").reshape(-1, HASHES).astype(np.uint64)
            for tree in range(TREES):
                values = np.roll(marks, -tree * BASE_DEPTH, axis=1)
                prefix, rest = ((v[:, 0] << np.uint64(48)) | (v[:, 1] << np.uint64(32)) | (v[:, 2] << np.uint64(16)) | v[:, 3]
                                for v in (values[:, :4], values[:, 4:8]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(marks), tree, np.int32)), pa.array(prefix.view(np.int64)), pa.array(rest.view(np.int64))],
                    ["node", "tree", "prefix", "rest"],
                )


def candidates(sets: DataFrame) -> DataFrame:
    """Pairs (a < b) of sets that are neighbours in some order and whose signatures agree.

    ``sets`` has ``node`` and ``signature``.
    """
    rows = sets.select("node", "signature").mapInArrow(_tree_rows, "node long, tree int, prefix long, rest long")
    dense = rows.groupBy("tree", "prefix").count().where(F.col("count") > DENSE_REGION).select("tree", "prefix", F.lit(True).alias("dense"))
    rows = rows.join(dense, ["tree", "prefix"], "left").withColumn("deeper", F.when(F.col("dense"), F.col("rest")).otherwise(0))
    order = Window.partitionBy("tree", "prefix", "deeper").orderBy("rest", "node")
    near = F.array(*[F.lag("node", k).over(order) for k in range(1, NEIGHBOURS + 1)])
    pairs = (
        rows.select("node", near.alias("near")).where("near[0] is not null")
        .select(F.col("node").alias("x"), F.explode("near").alias("y")).where("y is not null")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    )
    marks = sets.select("node", "signature")
    both = pairs.join(marks.toDF("a", "mark_a"), "a").join(marks.toDF("b", "mark_b"), "b")
    return both.mapInArrow(_agreeing, "a long, b long")


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, HASHES) for c in ("mark_a", "mark_b"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= LEAST_AGREEMENT))


def _shingles_of(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(r.start, r.stop - r.start) for r in wordhash.slices(whole.column(2))):
                hashes, first = shingle_sets(batch.column(2), width)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["family", "node", "shingles"])

    return run


def spanning_links(sizes: np.ndarray, hashes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets (by position) that connect everything any links connect.

    ``hashes`` holds the sets one after another.  The search goes outwards from
    one set after another and compares each with the sets not reached so far,
    so a group of alike sets shrinks fast and no pair is looked at twice.
    """
    _, codes = np.unique(hashes, return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(hashes) + 1, bool)
    unreached = np.ones(len(sizes), bool)
    rest_owner, rest_codes = np.repeat(np.arange(len(sizes)), sizes), codes
    links = []
    for start in range(len(sizes)):
        frontier = [start] if unreached[start] else []
        unreached[start] = False
        while frontier:
            x = frontier.pop()
            still = unreached[rest_owner]
            rest_owner, rest_codes = rest_owner[still], rest_codes[still]
            marked[own[x]] = True
            shared = np.bincount(rest_owner[marked[rest_codes]], minlength=len(sizes))
            marked[own[x]] = False
            found = np.flatnonzero(unreached & (100 * shared >= percent * (sizes + sizes[x] - shared)))
            unreached[found] = False
            links += [(x, y) for y in found.tolist()]
            frontier += found.tolist()
    return links


def _links_of_block(percent: int):
    def run(block: pa.Table) -> pa.Table:
        lists = block.column("shingles").combine_chunks()
        nodes = block.column("node").to_numpy()
        links = np.array(spanning_links(np.diff(lists.offsets.to_numpy()), lists.values.to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    return run


def links_in_families(members: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect each family's linked sets.

    ``members`` has ``family``, ``node`` and ``shingles``.  A family beyond
    ``BLOCK_SHINGLES`` is dealt into blocks, and each pair of blocks is a task
    of its own, so memory stays bounded whatever a family's size.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.sum(F.size("shingles")) * 2 / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    other = F.explode(F.when(F.col("blocks") > 1, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(F.lit(0).cast("long"))))
    dealt = (
        members.join(blocks, "family").withColumn("own", own).withColumn("other", other)
        .where("blocks = 1 or own <> other")
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    return dealt.select("family", "low", "high", "node", "shingles").groupBy("family", "low", "high").applyInArrow(_links_of_block(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are separated by ASCII white space, and A-Z count as a-z.  Documents
    belong together if a chain of links connects them.  Returns one row per
    document: its id, ``row_key`` (a hash of id and text), ``n_shingles``,
    ``group_key`` (equal within a group) and ``component_id`` (the group's
    smallest id).  A document without words (or with a null text) has no
    shingles, a null ``group_key`` and its own id.  Null ids are never the
    smallest one; rows repeated in full appear as often as they do in
    ``docs``.  Other columns are ignored, and an empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row_key", F.xxhash64("id", "text"))
    described = written(
        texts.select("row_key", "text", "id").mapInArrow(_describe(width), _described_schema(texts)), "signatures"
    )
    sets = written(
        described.where("set_id is not null").groupBy("set_id")
        .agg(F.min("id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()),
        "sets",
    )
    families = connected_components(candidates(sets))
    families = families.union(families.select(F.col("root").alias("node"), "root")).distinct()
    chosen = families.join(sets.select("node", "row_key"), "node").select(F.col("root").alias("family"), "node", "row_key")
    members = (
        texts.join(chosen, "row_key").select("family", "node", "text")
        .mapInArrow(_shingles_of(width), "family long, node long, shingles array<long>")
    )
    groups = connected_components(links_in_families(written(members, "members"), percent))
    grouped = sets.join(groups, "node", "left").select("set_id", "first_id", F.coalesce("root", "node").alias("group_key"))
    smallest = grouped.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    return described.join(grouped.join(smallest, "group_key").drop("first_id"), "set_id", "left").select(
        F.col("id").alias(id_col), "row_key", "n_shingles", "group_key",
        F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _described_schema(texts: DataFrame) -> StructType:
    return StructType([
        texts.schema["id"], StructField("row_key", LongType()), StructField("n_shingles", LongType()),
        StructField("set_id", BinaryType()), StructField("signature", BinaryType()),
    ])


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays, once.

    Documents without words belong to no group and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "row_key"))
    kept = groups.where("group_key is not null").groupBy("group_key").agg(first.alias("first")).select(F.col("first.row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", F.xxhash64(id_col, text_col))
    wordless = groups.where("group_key is null").select(F.col("row_key").alias("_row_key")).distinct().withColumn("_all", F.lit(True))
    marked = keyed.join(kept.withColumn("_all", F.lit(False)).union(wordless), "_row_key")
    once = Window.partitionBy("_row_key").orderBy("_row_key")
    return marked.withColumn("_copy", F.row_number().over(once)).where("_all or _copy = 1").select(*docs.columns)
