"""Scans of landed extracts stored as one Parquet table per source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.schemas import CONFORMED, RAW_TABLE_NAMES, raw_schema


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed extract.

    A source with a declared schema is read with it: no footer has to be
    opened to infer the schema, and only declared columns are read.  Other
    tables (reference data) are read with their own schema.  Types are
    enforced by the conform step.
    """
    reader = spark.read
    if name in CONFORMED:
        reader = reader.schema(raw_schema(name))
    return reader.parquet(table_path(folder, name))


def read_raw_tables(
    spark: SparkSession, folder: str, names: list[str] | None = None
) -> dict[str, DataFrame]:
    return {name: read_raw(spark, folder, name) for name in (names or RAW_TABLE_NAMES)}
