"""Publishing tables to a warehouse folder and exporting activation feeds.

Each table lives at ``<root>/<layer>/<name>``.  Writes replace the table
whole, so a rerun after a failure never appends twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from revlens.config import PARTITION_COLUMN
from revlens.sources.schemas import CONFORMED, FACT_DATE_COLUMN, typed_schema

#: Layers whose tables have the columns and types of the conform step.
TYPED_LAYERS = ("staging", "core")

EXPORT_FORMATS = ("csv", "json", "parquet")

#: Codec of published tables, which are written once and read often.
COMPRESSION = "zstd"


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there; any other failure is raised.

    With a ``schema``, no file is opened to infer it.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def layer_path(root: str, layer: str, name: str) -> str:
    return os.path.join(root, layer, name)


def write_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    date_column: str | None = None,
) -> str:
    """Publish ``df`` as ``layer.name``, replacing any earlier version.

    A fact is laid out by event date: one folder per UTC month of
    ``date_column`` (an added ``part_month`` column), rows sorted by event
    time inside each file.
    """
    path = layer_path(root, layer, name)
    writer = df.write if date_column is None else by_month(df, date_column)
    writer.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return path


def by_month(fact: DataFrame, date_column: str) -> DataFrameWriter:
    """Writer of a fact with one folder per month, sorted by time within files.

    Month folders prune coarse ranges; the sort gives Parquet row groups tight
    min/max statistics, so the pushed-down trailing-window filters skip row
    groups at day precision without a folder (and its commit cost) per day.
    Each task sorts and writes the rows it has: collecting months first would
    shuffle the whole fact only to save a few files per month.
    """
    months = fact.withColumn(PARTITION_COLUMN, F.trunc(F.to_date(F.col(date_column)), "month"))
    return months.sortWithinPartitions(PARTITION_COLUMN, date_column).write.partitionBy(PARTITION_COLUMN)


def read_table(spark: SparkSession, root: str, layer: str, name: str, with_month: bool = False) -> DataFrame:
    """Read a published table; the month that facts are partitioned by only comes along ``with_month``.

    Typed tables are read with their declared schema, because a fact without
    rows has no file to take one from.
    """
    reader = spark.read
    if layer in TYPED_LAYERS and name in CONFORMED:
        schema = typed_schema(name)
        reader = reader.schema(schema.add(PARTITION_COLUMN, "date") if name in FACT_DATE_COLUMN else schema)
    df = reader.parquet(layer_path(root, layer, name))
    return df if with_month else df.drop(PARTITION_COLUMN)


def export_table(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Hand a table to outside tools as CSV (with header), JSON lines or Parquet."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; use one of {EXPORT_FORMATS}")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    getattr(writer, fmt)(path)
    return path
