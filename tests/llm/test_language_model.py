import math
import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import language_model as lm
from revlens.llm import queries


def tokens(text) -> list:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()) + [None]


def check_counts(texts: dict, training: set, rows: list) -> None:
    """Compare everything but the model's own score with plain counting."""
    uses = Counter(t for i in training for t in tokens(texts[i]))
    total = sum(uses.values())
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((uses[t] + 1) / (total + len(uses) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(uses[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.text_probabilities(spark, folder).collect()
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    assert len(rows) == len(texts) and {r.doc_id for r in rows if r.held_out} == held
    check_counts(texts, set(texts) - held, rows)
    per_token = sum(r.score - r.base_score for r in rows if r.held_out) / sum(r.n_tokens for r in rows if r.held_out)
    assert per_token > 0.1  # the words before a token say much about it, if only the language


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lm, "LOOKED_UP", 3)  # so that most words are joined
    texts = {1: None, 2: "", 3: " \n\t", 4: "Été a b c d", 5: "a b A é \x01", 6: "a b A é \x01", 7: "z " * 50_000 + "y", 8: "b b q", 9: "数"}
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in texts.items()], "doc_id int, text string, n string, known int")
    rows = lm.score_texts(docs, F.col("doc_id") < 7).select("row.*", "scores.*").collect()
    assert len(rows) == len(texts) and {(r.n, r.known) for r in rows} == {("x", 3)}
    check_counts(texts, {i for i in texts if i < 7}, rows)
    assert len({round(r.score, 9) for r in rows if r.doc_id in (1, 2, 3)}) == 1


def test_no_training_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    check_counts({1: "a b", 2: None}, set(), lm.score_texts(docs, F.lit(None).cast("boolean")).select("row.*", "scores.*").collect())
    assert lm.score_texts(docs.where("false"), F.lit(True)).collect() == []


def test_probabilities_of_all_units_add_up_to_one():
    noise = np.random.default_rng(1).dirichlet(np.ones(lm.UNITS))
    model = lm.LogBilinear.initial(noise)
    model.group[...] = np.random.default_rng(2).normal(0, 1, model.group.shape)
    model.after[...] = np.random.default_rng(3).normal(0, 1, model.after.shape)
    before = np.array([lm.START, lm.START, 5, 9])
    units = np.concatenate([np.append(before, u) for u in range(lm.UNITS)])
    last = np.arange(lm.UNITS) * 5 + 4
    found = model.log_probabilities(lm.Sequence(units, last, np.arange(lm.UNITS)))
    assert abs(np.exp(found).sum() - 1) < 1e-4
