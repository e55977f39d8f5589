"""Core tables kept current by adding extracts, without reloading history.

Each table lives in ``<root>/core_store/<table>``: every load writes its rows to
a folder of its own (``data/load=<id>``) and then enters it in the table's log.
A load that stops half-way leaves a folder that no log names, so readers never
see it and the load can simply be run again.

Event facts only grow.  A load looks for ids that are stored already in the
months its own events fall into, because copies of an event share its time, and
appends the rest.  Records that change (accounts, contacts, leads, deals,
tickets) and small tables are merged with the stored table, the newest version
of each id winning, and replace it.

One load at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revlens.config import configure_session
from revlens.operators.conform import conform
from revlens.operators.dedupe import latest_versions
from revlens.sources.schemas import FACT_DATE_COLUMN, VERSION_COLUMN, typed_schema
from revlens.sources.sinks import COMPRESSION, PARTITION_COLUMN, by_month, layer_path, read_if_exists

STORE = "core_store"
_LOG = "version long, load string, extract string, source_rows long, replaces boolean"


def appends(table: str) -> bool:
    """The table is an event fact, whose rows never change."""
    return table in FACT_DATE_COLUMN and table not in VERSION_COLUMN


def read_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One row per finished load: its extract, the rows that had, and where its rows are."""
    log = read_if_exists(spark, f"{layer_path(root, STORE, table)}/log", _LOG)
    return spark.createDataFrame([], _LOG) if log is None else log


def read_stored(spark: SparkSession, root: str, table: str, months: list | None = None, loads: list[Row] | None = None) -> DataFrame:
    """The stored core table; of an event fact, only ``months`` (first days, or None for undated rows) if given.

    ``loads`` are the rows of the table's log, for callers that have read it already.
    """
    schema = typed_schema(table)
    loads = read_log(spark, root, table).collect() if loads is None else loads
    since = max((entry.version for entry in loads if entry.replaces), default=0)
    current = [entry.load for entry in loads if entry.version >= since]
    if not current:
        return spark.createDataFrame([], schema)
    stored = schema.add("load", "string")
    if appends(table):
        stored = stored.add(PARTITION_COLUMN, "date")
    rows = spark.read.schema(stored).parquet(f"{layer_path(root, STORE, table)}/data").where(F.col("load").isin(current))
    if months is not None:
        known = F.col(PARTITION_COLUMN).isin([m for m in months if m is not None])
        rows = rows.where(known | F.col(PARTITION_COLUMN).isNull() if None in months else known)
    return rows.select(*typed_schema(table).names)


def load_extract(spark: SparkSession, root: str, table: str, extract: DataFrame, name: str) -> bool:
    """Add one extract of a landed table to the stored core table; False if it was loaded before.

    The result depends neither on the order of the extracts nor on how rows
    are divided among them.
    """
    configure_session(spark)
    log = read_log(spark, root, table)
    if log.where(F.col("extract") == name).limit(1).count():
        return False
    loads = log.collect()
    path, load, key = layer_path(root, STORE, table), uuid.uuid4().hex, typed_schema(table).names[0]
    typed = conform(extract, table)
    if appends(table):
        months = dict(typed.groupBy(F.trunc(F.to_date(FACT_DATE_COLUMN[table]), "month")).count().collect())
        source_rows = sum(months.values())
        stored = read_stored(spark, root, table, list(months), loads).select(key)
        new = typed.dropDuplicates([key]).join(stored, key, "left_anti").select(*typed.columns)
        writer = by_month(new, FACT_DATE_COLUMN[table])
    else:
        source_rows = extract.count()
        both = read_stored(spark, root, table, loads=loads).unionByName(typed)
        merged = latest_versions(both, key, VERSION_COLUMN[table]) if table in VERSION_COLUMN else both.dropDuplicates([key])
        writer = merged.write
    writer.option("compression", COMPRESSION).parquet(f"{path}/data/load={load}")
    newest = max((entry.version for entry in loads), default=0)
    entry = spark.createDataFrame([(newest + 1, load, name, source_rows, not appends(table))], _LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return True


def load_extracts(spark: SparkSession, root: str, extracts: dict[str, DataFrame], name: str) -> DataFrame:
    """Add one delivery, an extract of each of several tables, and return what the store now holds of them.

    One row per table: ``table_name``, ``source_rows`` (rows of all extracts
    loaded so far, repeats included) and ``core_rows``.
    """
    for table, extract in extracts.items():
        load_extract(spark, root, table, extract, name)
    return stored_summary(spark, root, list(extracts))


def stored_summary(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    rows = None
    for table in tables:
        loads = read_log(spark, root, table).collect()
        source_rows = F.lit(sum(entry.source_rows for entry in loads)).cast("long")
        row = read_stored(spark, root, table, loads=loads).agg(F.count("*").alias("core_rows")).select(
            F.lit(table).alias("table_name"), source_rows.alias("source_rows"), "core_rows"
        )
        rows = row if rows is None else rows.union(row)
    return rows
