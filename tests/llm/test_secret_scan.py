import base64
import hashlib
import os
import random
import re

import pytest

from revlens.llm import queries
from revlens.llm.secret_scan import find_secrets

WORDS = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(WORDS, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_known_formats_as_by_search(spark, data_root, size):
    folder = os.path.join(data_root, size)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((str(d.doc_id), hashlib.sha256(",".join(base_spans(d.text)).encode()).hexdigest()) for d in docs)
    rows = queries.secrets_in_documents(spark, folder).collect()
    assert sorted((str(r.doc_id), r.base_sha256) for r in rows) == want


def test_random_tokens_stand_out_from_words_and_paths(spark):
    # All keys below are made up for this test.
    chance = random.Random(3)
    keys = [base64.b64encode(chance.randbytes(n)).decode() for n in [24, 30, 36, 48] * 25]
    plain = [f"the_{a}_configuration-{b}/settings_of_the_{a}" for a in ["server", "client", "reader", "internal"] for b in range(25)]
    docs = spark.createDataFrame([(i, f"é see {t} here") for i, t in enumerate(keys + plain)], "id long, text string")
    hits = {r.row.id: r.spans for r in find_secrets(docs).collect() if r.spans}
    assert sum(i < 100 for i in hits) >= 90 and sum(i >= 100 for i in hits) <= 5
    some = next(i for i in hits if i < 100)
    assert hits[some][0].kind == "random" and hits[some][0].start == 6 and hits[some][0].end == 6 + len(keys[some])


def test_random_tokens_joined_to_ordinary_text(spark):
    # All keys below are made up for this test.
    chance = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(chance.choices(letters, k=36)) for _ in range(60)]
    around = [("https://example.com/reset-link/", ""), ("see /var/spool_files/user-", "/read-me_first"), ("the_settings/of-the_", " here")]
    docs = [(i, around[i % 3][0] + key + around[i % 3][1]) for i, key in enumerate(keys)]
    docs += [(100 + i, f"https://example.com/the-{w}/of_ordinary-words/and_nothing-else") for i, w in enumerate(["house", "garden", "street", "river"] * 10)]
    spans = {r.row.id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(spark.createDataFrame(docs, "id long, text string")).collect()}
    exact = [spans[i] == [("random", len(around[i % 3][0]), len(around[i % 3][0]) + 36)] for i in range(60)]
    assert sum(exact) >= 54 and sum(bool(spans[i]) for i in range(100, 140)) <= 2


def test_odd_rows(spark):
    # Made-up credentials in awkward places.
    texts = [None, "", "😀 Token = 'abcdefgh12' token=short", "token=secret:abcdefghij", "AKIA" + "Z9" * 6, "AKIAAKIA1234", "0f" * 16 + "g" + "0f" * 15,
             "x" * 200_000 + " api_key:12345678", "PASSWD:aaaaaaaa,PASSWD:aaaaaaaa", "a" * 25, "==" * 30, "word-and/" * 20_000 + "-1"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] * 2, "id long, text string, spans string")
    got = sorted((r.row.id, [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind != "random"]) for r in find_secrets(docs).collect())
    assert got == sorted([(i, base_spans(t)) for i, t in enumerate(texts)] * 2)
    assert find_secrets(docs.where("false")).count() == 0
