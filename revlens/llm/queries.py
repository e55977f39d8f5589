"""Corpus queries: each reads its table from a folder and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.byte_bpe import decode, encode, read_ranks
from revlens.llm.decontamination import find_benchmark_passages, hit_words
from revlens.llm.language_model import score_texts
from revlens.llm.near_duplicates import near_duplicate_groups
from revlens.llm.personal_data import KINDS, find_personal_data
from revlens.llm.phrases import collocations
from revlens.llm.repeated_lines import drop_repeated_lines
from revlens.llm.secret_scan import find_secrets
from revlens.llm.sharding import assign_shards, sort_key
from revlens.llm.scratch import scratch_path
from revlens.llm.spans import span_columns
from revlens.llm.toxicity import TOXIC_FROM, toxicity, train_on_labels
from revlens.llm.vector_links import near_duplicate_vectors
from revlens.llm.web_archive import build_index, indexed_captures, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate documents for each document, on sets of four-word shingles."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    rows = find_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return rows.select(
        "row.doc_id", "found.n_words", hit_words().alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def byte_pair_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again.

    ``vocabulary`` is the rank file; by default the multilingual one in
    ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = _table(spark, folder, "documents").select("doc_id", encode(F.col("text"), ranks).alias("tokens"))
    return tokens.select("doc_id", "tokens", decode(F.col("tokens"), ranks).alias("text")).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that a later document repeats."""
    rows = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, equal texts next to each other."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sort_key(text, F.col("doc_id")).alias("key"),
    )
    return assign_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking tokens in every document."""
    rows = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", *span_columns(F.col("spans"), ["assign", "access", "hex"]))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and terms that give away whose it is."""
    rows = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", *span_columns(F.col("spans"), KINDS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").withColumn("held_out", held_out(F.col("doc_id")))
    model = train_on_labels(docs, labels.where("not held_out"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Ids whose labels only serve to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, index the archives and read all captures back from them."""
    root = scratch_path(spark, "archive")
    write_archives(_table(spark, folder, "pages"), f"{root}/warc")
    build_index(spark, f"{root}/warc", f"{root}/index")
    captures = indexed_captures(spark, f"{root}/index")
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: links at a cosine of 0.95 and the groups they form."""
    linked = near_duplicate_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 0.95)
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words occur together unusually often."""
    return collocations(_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of the ids is held out from training."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    rows = score_texts(_table(spark, folder, "documents").select("doc_id", "text", held.alias("held_out")), ~F.col("held_out"))
    return rows.select("row.doc_id", "row.held_out", "scores.*")
