"""From raw documents to token ids of a clean corpus, in five stages.

Each stage takes all documents that the one before kept, and its result is
written before the next one starts, so a stage that fails can be run again on
its own input.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.byte_bpe import decode, encode, read_ranks
from revlens.llm.decontamination import find_benchmark_passages
from revlens.llm.near_duplicates import one_of_each_group
from revlens.llm.queries import held_out
from revlens.llm.repeated_lines import drop_repeated_lines
from revlens.llm.scratch import scratch_path
from revlens.llm.toxicity import TOXIC_FROM, toxicity, train_on_labels


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train_on_labels(docs, labels)
    return docs.where(toxicity(F.col("text"), model) < TOXIC_FROM)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that a later document repeats; every document stays, if only with an empty text."""
    rows = drop_repeated_lines(docs)
    replaced = {"text": F.col("kept.text"), "n_chars": F.char_length("kept.text").cast("long")}
    return rows.select(*[replaced.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.where(F.size("found.ranges") == 0).select("row.*")


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids, and replace the text by what they decode to (the same text)."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.withColumn("tokens", encode(F.col("text"), ranks)).withColumn("text", decode(F.col("tokens"), ranks))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the written result of the last one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
