"""Builders of small typed tables for hand-computed cases.

Times are given as UTC text and cast by Spark, so the test does not depend
on the machine's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revlens.plans.core import CoreTables
from revlens.sources.schemas import RAW_TABLE_NAMES, raw_schema, typed_schema


def typed(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = typed_schema(table)
    text = StructType([StructField(f.name, StringType(), True) for f in schema])
    df = spark.createDataFrame(
        [tuple(None if r.get(f.name) is None else str(r[f.name]) for f in schema) for r in rows], text
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = raw_schema(table)
    text = StructType([StructField(f.name, StringType(), True) for f in schema])
    df = spark.createDataFrame(
        [tuple(None if r.get(f.name) is None else str(r[f.name]) for f in schema) for r in rows], text
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def files_read(df: DataFrame) -> int:
    """Run ``df`` (planned without adaptive execution) and count the files its scans opened."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numFiles").value() for i in range(leaves.size()))


def core(spark: SparkSession, **tables: list[dict]) -> CoreTables:
    """Core tables from row lists keyed by source name; others are empty."""
    optional = {}
    for name in ("feature_adoption", "products"):
        if name in tables:
            optional[name] = typed(spark, name, tables.pop(name))
    if "marketing_touches" in tables:
        optional["touches"] = typed(spark, "marketing_touches", tables.pop("marketing_touches"))
    built = {name: typed(spark, name, tables.get(name, [])) for name in RAW_TABLE_NAMES}
    return CoreTables.from_tables(built, **optional)
