import hashlib
import os
import re

import pytest

from revlens.llm import queries
from revlens.llm.personal_data import find_personal_data, luhn, sanitised


def base_spans(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    found += [(m.start(), 2, m.end(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_base_spans_as_by_search(spark, data_root, size):
    folder = os.path.join(data_root, size)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((str(d.doc_id), hashlib.sha256(",".join(base_spans(d.text)).encode()).hexdigest()) for d in docs)
    assert sorted((str(r.doc_id), r.base_sha256) for r in queries.personal_data_in_documents(spark, folder).collect()) == want


def test_a_name_that_only_stands_beside_one_address_is_removed(spark):
    # The person and the addresses are made up for this test.
    texts = [f"note {i} from Quillington at q@mail.example.com about the {w} matter" for i, w in enumerate(["tax", "rent", "trip", "loan"])]
    texts += [f"note {i} about the matter of other people from here at noon" for i in range(200)]
    texts += [f"note {i} from someone at x{i}@mail.example.com" for i in range(20)]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    spans = {r.row.id: [tuple(s) for s in r.spans] for r in rows}
    assert spans[0] == [("removed", 12, 23), ("email", 27, 45)]
    assert sanitised(texts[0], spans[0]) == "note 0 from  at [email] about the tax matter"
    assert all(not spans[i] for i in range(4, 204)) and all(len(spans[i]) == 1 for i in range(204, 224))


def test_a_name_in_a_fixed_signature_is_removed_but_copies_are_no_evidence(spark):
    # The people and the addresses are made up for this test.
    block = "with many thanks and kind regards from your office {} at {}@mail.example.com please write or call at any time of day"
    texts = [f"{w} {block.format('Quillington', 'q')}" for w in ["tax", "rent", "trip", "loan", "lease"]]
    texts += [f"copy {block.format('Wexcombe', 'w')}"] * 5
    texts += [f"{i} {block.format('someone', f'x{i}')}" for i in range(100)]
    spans = {r.row.id: [tuple(s) for s in r.spans] for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()}
    for i in range(5):
        start = texts[i].index("Quillington")
        assert [s for s in spans[i] if s[0] != "email"] == [("removed", start, start + 11)]
    assert all([s[0] for s in spans[i]] == ["email"] for i in range(5, 110))


def test_a_disclosing_name_is_removed_wherever_it_stands(spark):
    # The person and the addresses are made up for this test.
    far = " and so on with the matter of the day" * 20
    texts = [f"{w} from Quillington{far} at q@mail.example.com" for w in ["tax", "rent", "trip", "loan", "lease", "fee"] * 5]
    texts = [f"{i} {t}" for i, t in enumerate(texts)] + [f"quillington was here{far}"]
    texts += [f"{w} {i} from here at x{i}@mail.example.com{far}" for i, w in enumerate(["tax", "rent", "trip", "loan", "lease", "fee", "was"] * 60, 100)]
    spans = {r.row.id: [tuple(s) for s in r.spans] for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()}
    for i in range(31):
        start = texts[i].lower().index("quillington")
        assert [s for s in spans[i] if s[0] != "email"] == [("removed", start, start + 11)]
    assert all([s[0] for s in spans[i]] == ["email"] for i in range(31, len(texts)))


def test_odd_rows(spark):
    # Made-up numbers and addresses in awkward places.
    texts = [None, "", "a@b@c.example.com@d.example.org", "é 4111 1111 1111 1111, +49 (30) 1234-5678.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "@", "x@", "a" * 200_000 + "@mail.example.com",
             "7" * 100_000, "1." * 50_000, "+1" * 5_000, "a.b@c..d e%@f-.g-", "+1 234 567 890 12 345 6"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] * 2, "id long, text string, spans string")
    got = sorted((r.row.id, [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in ("email", "ip", "card", "phone")]) for r in find_personal_data(docs).collect())
    quick = {7: ["email:0:200017"], 8: []}
    assert got == sorted([(i, quick[i] if i in quick else base_spans(t)) for i, t in enumerate(texts)] * 2)
    assert find_personal_data(docs.where("false")).count() == 0
