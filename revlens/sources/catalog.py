"""Tables in the session's catalog, published and read by name, with a profile of every column."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def publish(df: DataFrame, name: str, root: str) -> DataFrame:
    """Publish ``df`` as ``schema.table`` or ``catalog.schema.table``, replacing a table of that name whole.

    The rows go to a new folder below ``root`` before the name points to them,
    so ``df`` may read the table it replaces, and a run that stops early leaves
    the old table in place.  How long the name lasts is up to the session's
    catalog: a metastore keeps it, Spark's built-in catalog forgets it when the
    application ends.
    """
    spark = df.sparkSession
    quoted = [f"`{part}`" for part in name.split(".")]
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(quoted[:-1])}")
    spark.sql(f"DROP TABLE IF EXISTS {'.'.join(quoted)}")  # forgets the name; the old rows stay in their folder
    return spark.catalog.createTable(".".join(quoted), path=path, source="parquet", schema=df.schema)


def column_profile(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a published table: its type, and counts over all rows, in one pass."""
    table = spark.table(name)
    figures, rows = [F.count("*").alias("rows")], []
    for i, field in enumerate(table.schema):
        column, text = F.col(f"`{field.name}`"), isinstance(field.dataType, StringType)
        figures += [F.count(column).alias(f"n{i}"), F.count_distinct(column).alias(f"d{i}")]
        figures.append((F.max(F.char_length(column)) if text else F.lit(None)).cast("long").alias(f"l{i}"))
        rows.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("total_rows"), (F.col("rows") - F.col(f"n{i}")).alias("null_rows"),
            F.col(f"d{i}").alias("distinct_values"), F.col(f"l{i}").alias("longest_text"),
        ))
    return table.agg(*figures).select(F.inline(F.array(*rows)))
