"""Links between vectors of high cosine: an exact metric range join.

On unit vectors, a cosine of at least c means a distance of at most
r = sqrt(2 - 2c).  Pivots divide the space into cells of the vectors nearest to
each.  A neighbour of x can only lie in another pivot's cell if x is within r
of the plane half-way between the two pivots; this follows from the triangle
inequality.

The vectors of a cell are stored in blocks.  Every two blocks meet in some task,
which reads them from storage and compares only their vectors within reach of
each other's cell.  So no vector is copied or shuffled for a comparison, however
many cells it is near to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.scratch import written

#: Vectors per cell on average, and the most pivots (they are sent to every task).
CELL_VECTORS = 20_000
MOST_PIVOTS = 1024
#: Vectors per block on average, and blocks per file, so that many tasks can share the pairs of blocks.
BLOCK_VECTORS = 8192
FILE_BLOCKS = 4
_STRIP = 128
#: Single precision is off by less than this; pairs that pass it are judged in double precision.
_MARGIN = 1e-4


def unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows scaled to length 1 in double precision; shorter vectors are continued with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _cells(pivots: np.ndarray):
    """Number of the pivot nearest to each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = (unit_vectors(batch.column("vector"), pivots.shape[1]) @ pivots.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *batch.columns], ["cell", *batch.schema.names])

    return run


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the edges a-b connect; a group is named by one of its members."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low < high
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        group[high[apart]] = low[apart]
        while (group[group] != group).any():
            group = group[group]


def _compare(x: np.ndarray, y: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers of x and y with a cosine of at least ``least``, strip by strip."""
    x32, y32 = x.astype(np.float32), y.astype(np.float32)
    for at in range(0, len(x), _STRIP):
        maybe = x32[at : at + _STRIP] @ y32.T >= np.float32(least - _MARGIN)
        rows = np.flatnonzero(maybe.any(axis=1))
        if len(rows):
            columns = np.flatnonzero(maybe[rows].any(axis=0))
            i, j = np.nonzero(x[at + rows] @ y[columns].T >= least)
            yield at + rows[i], columns[j]


def _links_of_blocks(pivots: np.ndarray, least: float):
    """For each pair of blocks the links of every linked vector, and an edge to a member of its group."""
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def block(vectors: pa.ListArray, cell: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes, copies and unit vectors of a block that lie within reach of another cell."""
        nodes, copies, values = vectors.flatten().flatten()
        nodes, copies, x = nodes.to_numpy(), copies.to_numpy(), unit_vectors(values, pivots.shape[1])
        if cell != other:
            # Distance to the plane between two pivots p and q: (|x - q|^2 - |x - p|^2) / (2 |p - q|).
            apart = pivots[cell] - pivots[other]
            near = x @ apart <= reach * np.linalg.norm(apart)
            nodes, copies, x = nodes[near], copies[near], x[near]
        return nodes, copies, x

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                pair = batch.slice(at, 1)
                cells = pair["cell"][0].as_py(), pair["other_cell"][0].as_py()
                same = pair["same"][0].as_py()
                nodes, copies, x = block(pair["vectors"], *cells)
                first = len(nodes)
                if same:
                    y, start = x, 0
                else:
                    other_nodes, other_copies, y = block(pair["other_vectors"], *cells[::-1])
                    nodes, copies, start = np.append(nodes, other_nodes), np.append(copies, other_copies), first
                group, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
                for i, j in _compare(x, y, least):
                    j = j + start
                    i, j = i[i != j], j[i != j]
                    np.add.at(links, i, copies[j])
                    if not same:
                        np.add.at(links, j, copies[i])
                    group = _join(group, i, j)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(links[linked]), pa.array(nodes[group[linked]])], ["node", "links", "other"])

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str, vector_col: str, least_cosine: float) -> DataFrame:
    """Count links and find the groups they form, for every vector.

    Returns the id, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest id reachable).  Vectors that are null, empty or
    zero, or hold a null or a value that is not finite, have no links and
    their own id.  Null ids are never the smallest; rows repeated in full are
    linked with each other.
    """
    v = F.col("vector")
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    # Single precision is kept as it is: it takes half the space and is widened where vectors are compared.
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    rows = rows.select("id", F.when(usable, v).alias("vector")).withColumns({"key_a": F.xxhash64("vector"), "key_b": F.xxhash64(F.lit(1), "vector")})
    distinct = written(
        rows.where("vector is not null").groupBy("key_a", "key_b", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    wanted = min(MOST_PIVOTS, count // CELL_VECTORS + 1)
    pivots = distinct.orderBy("key_a", "key_b").limit(wanted).select("vector").toArrow()["vector"].combine_chunks()
    pivots = np.unique(unit_vectors(pivots, width), axis=0) if count else np.eye(1, width)
    cells = distinct.select("node", "copies", "vector").mapInArrow(_cells(pivots), f"cell int, node long, copies long, vector {kind}")
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    blocks = (
        cells.join(F.broadcast(sizes), "cell").groupBy("cell", F.pmod(F.xxhash64("node"), "blocks").alias("part"))
        .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("vectors"))
    )
    blocks = written(blocks, "blocks", maxRecordsPerFile=FILE_BLOCKS)
    others = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))
    here, there = F.struct("cell", "part"), F.struct("other_cell", "other_part")
    pairs = blocks.join(others, here <= there).select("cell", "other_cell", (here == there).alias("same"), "vectors", "other_vectors")
    found = written(pairs.mapInArrow(_links_of_blocks(pivots, least_cosine), "node long, links long, other long"), "links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = distinct.drop("vector").join(links, "node", "left").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    per_vector = grouped.join(smallest, "root").select("key_a", "key_b", linked.alias("n_links"), "component_id")
    keys = rows.select("id", "key_a", "key_b", v.isNull().alias("unusable"))
    return keys.join(per_vector, ["key_a", "key_b"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("unusable"), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
