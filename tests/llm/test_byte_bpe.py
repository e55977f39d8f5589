import base64
import hashlib
import os
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.llm import byte_bpe, queries

RANK_FILE = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
RANKS = {base64.b64decode(a): int(b) for a, b in map(bytes.split, RANK_FILE.splitlines())}
EXPECTED = tiktoken.Encoding("multi", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
TRANSDUCER = byte_bpe.BytePairTransducer(RANKS)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_same_ids_and_text_as_the_public_library(spark, data_root, size):
    folder = os.path.join(data_root, size)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = EXPECTED.encode_ordinary(text or "")
        want.append((doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode())))
    got = [tuple(r) for r in queries.byte_pair_tokens(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("aeinst é", max_size=80))
def test_any_text(text):
    pieces = byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text)
    ids = list(TRANSDUCER.encode(pieces))
    assert ids == EXPECTED.encode_ordinary(text)
    table = np.full(max(RANKS.values()) + 1, b"", object)
    table[list(RANKS.values())] = list(RANKS)
    assert "".join(byte_bpe.decoded(np.array(ids, int), table, chunk=1)) == text


def test_odd_rows(spark, monkeypatch):
    texts = [None, "", "   \n\t  ", "a" * 20_000, "=" * 5_000 + "é" * 3_000, "<|endoftext|>", "same", "same"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", byte_bpe.encode(F.col("text"), RANK_FILE))
    for text, ids, back in rows.withColumn("back", byte_bpe.decode(F.col("ids"), RANK_FILE)).collect():
        assert ids == EXPECTED.encode_ordinary(text or "") and back == (text or "")
    assert rows.where("false").count() == 0


def test_states_are_forgotten_beyond_their_bound(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_STATES", 20)
    small = byte_bpe.BytePairTransducer(RANKS)
    for word in ["unbelievable", "internationalisation", "zwölftausendfünfhundert"]:
        assert list(small.encode([word])) == EXPECTED.encode_ordinary(word)
        assert len(small.states.boundaries) <= 20 + len(word.encode()) + 1


@settings(max_examples=200, deadline=None)
@given(st.text("aeinstß=", min_size=20, max_size=200))
def test_long_pieces_are_emitted_by_stretches(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "STRETCH", 7)
        patch.setattr(byte_bpe, "MOST_STATES", 50)
        TRANSDUCER.pieces.clear()
        pieces = byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text)
        assert list(TRANSDUCER.encode(pieces)) == EXPECTED.encode_ordinary(text)


#: The split pattern as published with the vocabulary.
PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("'strevmld \n1", max_size=60))
def test_pieces_are_those_of_the_published_pattern(text):
    assert byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text) == byte_bpe.regex.findall(PUBLISHED, text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(max_size=40) | st.text("aeinstß= ", max_size=60), max_size=8))
def test_texts_of_a_batch_are_encoded_side_by_side(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "STRETCH", 12)
        TRANSDUCER.pieces.clear()
        tokens, counts = TRANSDUCER.encode_texts(byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in texts)
        ends = np.cumsum([0, *counts])
        assert [tokens[a:b].tolist() for a, b in zip(ends, ends[1:])] == [EXPECTED.encode_ordinary(text) for text in texts]


def test_new_words_take_bounded_memory():
    small = byte_bpe.BytePairTransducer(RANKS)
    letters = np.random.default_rng(1).choice(list("abdefgilmnorstu"), (30_000, 12))  # words made up for the test
    words = ["".join(row) for row in letters]
    tracemalloc.start()
    list(small.encode(words))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 400 * len(words)


def test_states_of_long_pieces_are_forgotten(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_STATES", 20)
    monkeypatch.setattr(byte_bpe, "STRETCH", 4)
    small = byte_bpe.BytePairTransducer(RANKS)
    for word in ["unbelievable", "internationalisation", "zwölftausendfünfhundert"]:
        assert list(small.encode([word])) == EXPECTED.encode_ordinary(word)
        assert 1 < len(small.states.boundaries) <= 20 + len(word.encode()) + 1


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | st.text(max_size=40) | st.text("'strevmld \n\u00a0é1.", max_size=60), max_size=8))
def test_texts_are_split_as_by_the_pattern(texts):
    pieces, first = byte_bpe.split(pa.array(texts, pa.string()))
    found = [piece.decode() for piece in pieces.to_pylist()]
    assert [found[a:b] for a, b in zip(first, first[1:])] == [byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text or "") for text in texts]


def test_known_words_are_encoded_faster_than_the_pattern_finds_them():
    text = "It wasn't the first of 12 words, nor the last one.\n" * 20_000
    texts = pa.array([text])
    TRANSDUCER.encode_pieces(*byte_bpe.split(texts))
    began = time.process_time()
    tokens, _ = TRANSDUCER.encode_pieces(*byte_bpe.split(texts))
    done = time.process_time()
    byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text)
    assert done - began < time.process_time() - done
    assert tokens.tolist() == EXPECTED.encode_ordinary(text)


def test_another_pattern(spark):
    rows = spark.createDataFrame([("one two-three",), (None,), ("",)], "text string")
    got = [ids for (ids,) in rows.select(byte_bpe.encode(F.col("text"), RANK_FILE, r"\w+|\W+")).collect()]
    other = tiktoken.Encoding("other", pat_str=r"\w+|\W+", mergeable_ranks=RANKS, special_tokens={})
    assert got == [other.encode_ordinary("one two-three"), [], []]
