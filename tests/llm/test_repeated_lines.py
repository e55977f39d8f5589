import hashlib
import os
import re

import pytest

from revlens.llm import queries
from revlens.llm.repeated_lines import drop_repeated_lines


def brute_force(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line))

    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    order = lambda doc_id: -1 if doc_id is None else doc_id
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)], key=order) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_same_lines_as_comparing_all(spark, data_root, size):
    folder = os.path.join(data_root, size)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in queries.deduplicated_lines(spark, folder).collect()), key=str) == brute_force(docs)


def test_odd_rows(spark):
    line = "the same line in several documents"
    docs = [(1, line), (2, f"  {line.upper()}\t\nother"), (3, f"{line}\n{line}"), (3, f"{line}\r"), (4, None), (5, ""), (None, line),
            (None, "x\n" + line), (6, "short"), (7, "short"), (8, "short"), (9, "É" * 20), (10, "é" * 20), (11, "É" * 20), (12, "a\n" * 50_000 + line[:-1])]
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, kept string")
    rows = drop_repeated_lines(frame).select("row.doc_id", "kept.*").collect()
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in rows), key=str)
    assert got == brute_force(docs)
    assert drop_repeated_lines(frame.where("false")).count() == 0
