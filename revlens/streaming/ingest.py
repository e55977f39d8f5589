"""Continuous ingest of landed event files into typed, de-duplicated facts.

New raw files are read as a stream with the declared schema.  Two queries
share the source: rows whose time reads are de-duplicated on their event id
and appended to the fact, laid out by event month; rows whose time does not
read go to a quarantine table whole.  Both sinks are file sinks with their
own checkpoint, so a restart after a stop neither loses nor repeats rows.

De-duplication keeps the ids seen so far in the state store without a
watermark: a redelivery arriving any time later is still dropped and no row
is ever discarded for being late.  The state is spread over the shuffle
partitions by id and kept in the RocksDB state store.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.config import FILES_PER_BATCH, configure_streaming
from revlens.functions.columns import try_parse_text_time
from revlens.operators.conform import conform
from revlens.sources.schemas import CONFORMED, raw_schema
from revlens.sources.sinks import PARTITION_COLUMN

# Text time column and precision of each streamed fact.
STREAM_TIME = {
    "usage_events": ("event_timestamp", False),
    "login_events": ("login_time", False),
}


@dataclass(frozen=True)
class IngestPaths:
    fact: str
    quarantine: str
    checkpoint: str


def ingest_paths(root: str, table: str) -> IngestPaths:
    return IngestPaths(
        fact=os.path.join(root, "core", table),
        quarantine=os.path.join(root, "quarantine", table),
        checkpoint=os.path.join(root, "_checkpoints", table),
    )


def read_landing(spark: SparkSession, landing_dir: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream the raw files of ``table`` arriving in ``landing_dir``.

    ``file_glob`` picks entries of that folder: Parquet files, or folders of
    them as Spark writes a table.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(landing_dir, file_glob) if file_glob else landing_dir)


def split_stream(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(typed, de-duplicated rows; raw rows whose time does not read)."""
    time_col, seconds = STREAM_TIME[table]
    t = F.col(time_col)
    readable = t.isNull() | try_parse_text_time(t, seconds).isNotNull()
    id_col = CONFORMED[table][0][0]
    good = conform(raw.where(readable), table).dropDuplicates([id_col])
    bad = raw.where(~readable).withColumn("problem", F.lit("bad_time"))
    return good, bad


def start_ingest(
    raw: DataFrame, table: str, paths: IngestPaths, available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the fact and quarantine queries of one streamed table."""
    configure_streaming(raw.sparkSession)
    good, bad = split_stream(raw, table)
    time_col = CONFORMED[table][-1][0]
    fact = (
        good.withColumn(PARTITION_COLUMN, F.trunc(F.to_date(F.col(time_col)), "month"))
        .writeStream.format("parquet")
        .option("path", paths.fact)
        .option("checkpointLocation", os.path.join(paths.checkpoint, "fact"))
        .partitionBy(PARTITION_COLUMN)
        .outputMode("append")
    )
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", os.path.join(paths.checkpoint, "quarantine"))
        .outputMode("append")
    )
    queries = []
    for w, name in ((fact, "fact"), (quarantine, "quarantine")):
        if available_now:
            w = w.trigger(availableNow=True)
        elif processing_time:
            w = w.trigger(processingTime=processing_time)
        queries.append(w.queryName(f"{table}_{name}_ingest").start())
    return queries


def read_fact(spark: SparkSession, paths: IngestPaths, table: str) -> DataFrame:
    """The ingested fact in its conformed column order."""
    cols = [c for c, _, _ in CONFORMED[table]]
    return spark.read.parquet(paths.fact).select(*cols)


def ingest_until_caught_up(spark: SparkSession, landing_dir: str, table: str, root: str,
                           file_glob: str | None = None) -> DataFrame:
    """Process every file landed so far, stop, and return the fact table."""
    paths = ingest_paths(root, table)
    raw = read_landing(spark, landing_dir, table, file_glob)
    for q in start_ingest(raw, table, paths, available_now=True):
        q.awaitTermination()
    return read_fact(spark, paths, table)
