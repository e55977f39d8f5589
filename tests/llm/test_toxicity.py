import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revlens.llm import queries, toxicity


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").collect()}
    rows = queries.document_toxicity(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    toxic, clean = ([p for label, p in held if label == value] for value in (1, 0))
    assert np.mean(toxic) >= 0.9 and np.mean(clean) <= 0.01  # from under 300 toxic examples in four languages


def test_odd_rows(spark):
    # Invented insults, one of them misspelt and never seen in training.
    texts = ["good day to you all", "you are a blorfnagging pest", "what a fine blorfnagger", "see the nice garden", "blorfnagged again my friend", "a calm and quiet day"] * 30
    model = toxicity.train(pa.array(texts, pa.large_string()), np.array([0, 1, 1, 0, 1, 0] * 30, bool))
    rows = [(1, None), (2, ""), (3, "... !"), (4, "bl0rfnaggers"), (5, "day " * 100_000), (6, "day " * 100_000 + "blorfnagging"), (6, "you")]
    docs = spark.createDataFrame(rows, "id long, text string")
    scores = [r.score for r in docs.select(toxicity.toxicity(F.col("text"), model).alias("score")).collect()]
    assert max(scores[:3]) < 0.01 and scores[3] > scores[4] and scores[5] >= 0.7 > scores[4]
    assert docs.where("false").select(toxicity.toxicity(F.col("text"), model)).count() == 0


def test_labels_of_one_kind_or_none(spark):
    empty = toxicity.train(pa.array([], pa.large_string()), np.zeros(0, bool))
    assert empty.scores(pa.array(["anything"], pa.large_string()))[0] < 0.01
    assert toxicity.train(pa.array(["a b"], pa.large_string()), np.ones(1, bool)).scores(pa.array(["c"], pa.large_string()))[0] > 0.99
