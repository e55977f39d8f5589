import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "tokens"]
    rows = result.collect()
    assert {r.doc_id for r in rows} < before and 0.5 * len(before) < len(rows)
    assert all(r.n_chars == len(r.text) for r in rows)
