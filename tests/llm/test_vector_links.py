import os

import numpy as np
import pytest

from revlens.llm import queries, vector_links


def brute_force(rows, least=0.95):
    good = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    width = max((len(rows[i][1]) for i in good), default=1)
    x = np.array([list(rows[i][1]) + [0.0] * (width - len(rows[i][1])) for i in good]).reshape(-1, width)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    ids = np.array([np.inf if rows[i][0] is None else rows[i][0] for i in good])
    while True:
        low = np.where(near, ids, np.inf).min(axis=1, initial=np.inf)
        if (low == ids).all():
            break
        ids = low
    out = {i: (rows[i][0], 0, rows[i][0]) for i in range(len(rows))}
    out |= {i: (rows[i][0], int(n) - 1, None if c == np.inf else int(c)) for i, n, c in zip(good, near.sum(axis=1), ids)}
    return sorted(out.values(), key=str)


@pytest.mark.parametrize(("size", "cell", "block"), [("sf0.1", 20_000, 8192), ("sf0.1", 100, 300), ("odd", 50, 8192)])
def test_same_links_as_all_pairs(spark, data_root, monkeypatch, size, cell, block):
    monkeypatch.setattr(vector_links, "CELL_VECTORS", cell)
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", block)
    folder = os.path.join(data_root, size)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted((tuple(r)[:3] for r in queries.linked_embeddings(spark, folder).collect()), key=str) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 0.0]), (8, [2.0, 0.0]),
            (9, [1e300, 1e299]), (10, [0.0, -1.0]), (None, [1.0, 0.0]), (7, [1.0, 0.0]), (11, [3.0]), (12, [0.0, -1.0, 0.0])]
    frame = spark.createDataFrame([(*r, "kept") for r in rows], "id long, v array<double>, node string")
    got = sorted((tuple(r) for r in vector_links.near_duplicate_vectors(frame, "id", "v", 0.95).collect()), key=str)
    assert got == brute_force(rows)
    assert vector_links.near_duplicate_vectors(frame.where("false"), "id", "v", 0.95).count() == 0


def test_each_vector_is_stored_once_for_all_comparisons(spark, monkeypatch):
    stored = {}
    written = vector_links.written
    monkeypatch.setattr(vector_links, "written", lambda df, name, **options: stored.setdefault(name, written(df, name, **options)))
    monkeypatch.setattr(vector_links, "CELL_VECTORS", 10)
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", 4)
    rows = [(i, v) for i, v in enumerate(np.random.default_rng(3).normal(size=(60, 8)).tolist())]
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 0.8)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(rows, 0.8)
    assert stored["blocks"].selectExpr("sum(size(vectors))").first()[0] == 60
