import os
import re

import pytest
from pyspark.sql import functions as F

from revlens.llm import near_duplicates as nd
from revlens.llm import queries


def brute_force(rows, width, percent):
    """Component of each row by comparing all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    holders = {}
    for i, s in enumerate(sets):
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        shared = {}
        for shingle in s:
            for j in holders[shingle]:
                shared[j] = shared.get(j, 0) + 1
        for j, both in shared.items():
            if j < i and 100 * both >= percent * (len(s) + len(sets[j]) - both):
                parent[top(i)] = top(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[top(i)] = min(doc_id, smallest.get(top(i), doc_id))
    return sorted(((r[0], len(s), smallest.get(top(i)) if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets))), key=str)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1", "odd"])
def test_same_groups_as_all_pairs(spark, data_root, size):
    folder = os.path.join(data_root, size)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted((tuple(r)[:3] for r in queries.near_duplicates(spark, folder).collect()), key=str)
    assert got == brute_force(rows, 4, 80)


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None, "a"), (2, "", "b"), (3, "One two", "c"), (4, "one\ttwo ", "d"), (4, "one\ttwo ", "d"), (None, "one two", "e"),
            (6, long_text, "f"), (5, long_text + " end", "g"), (7, " \n ", "h"), (8, "two one", "i"), (2, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, signature string")
    got = sorted(((r.doc_id, r.component_id, r.n_shingles) for r in nd.near_duplicate_groups(docs, width=4).collect()), key=str)
    assert got == sorted([(1, 1, 0), (2, 2, 0), (2, 2, 0), (3, 3, 1), (4, 3, 1), (4, 3, 1), (None, 3, 1), (5, 5, 29_998), (6, 5, 29_997), (7, 7, 0), (8, 8, 1)], key=str)
    left = nd.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 2, 3, 5, 7, 8]
    assert nd.one_of_each_group(docs.where("false")).count() == 0


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words[:i] + [f"x{i}"] + words[i + 1 :]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(nd, "DENSE_REGION", 10)
    assert {r.component_id for r in nd.near_duplicate_groups(docs).select(F.col("component_id")).collect()} == {0}
