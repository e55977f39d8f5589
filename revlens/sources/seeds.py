"""Lookup seeds: header CSV files with CRLF line ends.

Region code ``NA`` is a value, so NULL recognition is switched off: only an
empty field is NULL.  The declared schema is enforced and a malformed line
fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.schemas import raw_schema


def read_seed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    return (
        spark.read.schema(raw_schema(table))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("lineSep", "\r\n")
        .csv(path)
    )


def write_seed_csv(df: DataFrame, path: str) -> None:
    """Write a seed the way source systems ship it: header, CRLF line ends."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("lineSep", "\r\n")
        .option("nullValue", "")
        .csv(path)
    )


#: Where each seed's columns come from in the CRM's lookup export, which holds several seeds in one table.
LOOKUP_SEEDS = {
    "geos": ("geo", {"geo_id": "lookup_id", "country": "country", "region": "region"}),
    "users": ("user", {"user_id": "lookup_id", "geo_id": "geo_id", "full_name": "name", "email": "email",
                       "team": "team", "role": "role"}),
    "opportunity_stages": ("stage", {"stage_id": "lookup_id", "stage_name": "name"}),
}


def lookup_seed(lookups: DataFrame, name: str) -> DataFrame:
    """The rows of one seed in the CRM's lookup export, with the seed's own columns."""
    kind, columns = LOOKUP_SEEDS[name]
    return lookups.where(F.col("lookup") == kind).select(*[F.col(source).alias(out) for out, source in columns.items()])
