import hashlib
import os
import re

import pytest

from revlens.llm import decontamination as dc
from revlens.llm import queries


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item_id))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, named = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    named |= windows[tuple(w[i : i + n])]
        named.discard("None")
        out.append((doc_id, len(w), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_same_hits_as_looking_up_every_window(spark, data_root, size):
    folder = os.path.join(data_root, size)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted((tuple(r) for r in queries.benchmark_contamination(spark, folder).collect()), key=str)
    assert got == brute_force(docs, items)


PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, PASSAGE), (2, "Short item"), (3, "solo"), (4, None), (5, " .. "), (None, "nobody named this"), (2, "Short item"), (6, "SHORT item")]
DOCS = [(1, None), (2, ""), (3, f"a {PASSAGE} b, short-ITEM!"), (4, PASSAGE[:45]), (5, "solo solo so lo"), (6, "short"), (6, "item"),
        (7, "we say nobody named this"), (None, "x " * 50_000 + PASSAGE), (9, PASSAGE + " " + PASSAGE), (3, f"a {PASSAGE} b, short-ITEM!")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_odd_rows_and_several_passes(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(*d, "kept") for d in DOCS], "doc_id long, text string, found string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = dc.find_benchmark_passages(docs, items).select("row.*", "found.n_words", dc.hit_words().alias("n_hit"), "found.items").collect()
    got = sorted(((r.doc_id, r.n_words, r.n_hit, len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest(), r.n_hit > 0) for r in rows), key=str)
    assert got == brute_force(DOCS, ITEMS)
    assert dc.find_benchmark_passages(docs, items.where("false")).where("size(found.ranges) > 0").count() == 0
    assert dc.find_benchmark_passages(docs.where("false"), items).count() == 0
