"""Per account and day: usage events, logins and active contacts, kept
current as usage and login events stream in.

Both event streams are unioned into one narrow stream of
(kind, id, account, contact, time).  Redelivered events are dropped by the
streaming state store (keyed by kind and id, no watermark, so a row is never
discarded for arriving late).  Each micro-batch then only adds to what is
stored:

* a delta per (account, day): the batch's usage events and logins, and the
  contacts the day had not seen before;
* the new (day, account, contact) triples, so later batches can tell new
  contacts from known ones.

Both come from one count per (day, account, contact), which is kept while the
batch is added: reading the batch again would remove its duplicates again.
Both are written under the micro-batch id and replace that id's partitions,
so replaying a batch after a restart rewrites the same rows instead of adding
them twice.  New contacts are judged against triples of earlier batches only,
read from the months the batch touches.  The published figures are the sum of
the deltas per (account, day): late events update their day, counts stay
exact, and no micro-batch re-reads stored events.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import configure_streaming
from revlens.functions.columns import try_parse_text_time
from revlens.sources.sinks import read_if_exists
from revlens.streaming.ingest import read_landing

KEYS = ["account_id", "activity_date"]


def narrow_usage(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit("usage").alias("kind"), F.col("event_id"), "account_id", "contact_id",
        try_parse_text_time(F.col("event_timestamp"), False).alias("ts"),
    )


def narrow_logins(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit("login").alias("kind"), F.col("login_event_id").alias("event_id"), "account_id",
        "contact_id", try_parse_text_time(F.col("login_time"), False).alias("ts"),
    )


def unique_events(events: DataFrame) -> DataFrame:
    """Events that count, each (kind, id) once; works on streams and batches."""
    kept = events.where(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
    return kept.dropDuplicates(["kind", "event_id"]).withColumn("activity_date", F.to_date("ts"))


def daily_activity(events: DataFrame) -> DataFrame:
    """Daily figures from unique events (one row per kind and event id)."""
    return events.groupBy(*KEYS).agg(
        F.count_if(F.col("kind") == "usage").cast("bigint").alias("usage_events"),
        F.count_if(F.col("kind") == "login").cast("bigint").alias("logins"),
        F.count_distinct("contact_id").cast("bigint").alias("active_contacts"),
    )


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep the rows of ``df`` while they are used, so that they are computed once."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class DailyActivityFold:
    """foreachBatch handler adding one micro-batch of unique events."""

    def __init__(self, root: str):
        self.deltas = os.path.join(root, "deltas")
        self.contact_days = os.path.join(root, "contact_days")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        by_contact = batch.groupBy(*KEYS, "contact_id").agg(
            F.count_if(F.col("kind") == "usage").alias("usage_events"),
            F.count_if(F.col("kind") == "login").alias("logins"),
        )
        with persisted(by_contact):
            earlier = self._earlier_contact_days(by_contact, batch_id)
            if earlier is None:
                self._add(by_contact.withColumn("known", F.lit(False)), batch_id)
                return
            with persisted(by_contact.join(earlier, [*KEYS, "contact_id"], "left")) as marked:
                self._add(marked, batch_id)

    def _earlier_contact_days(self, by_contact: DataFrame, batch_id: int) -> DataFrame | None:
        """What earlier batches stored for the months of this one, each triple once; None before the first."""
        stored = read_if_exists(by_contact.sparkSession, self.contact_days)
        if stored is None:
            return None
        months = [row[0] for row in by_contact.select(F.trunc("activity_date", "month")).distinct().collect()]
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("activity_month").isin(months))
        return earlier.select(*KEYS, "contact_id", F.lit(True).alias("known"))

    def _add(self, by_contact: DataFrame, batch_id: int) -> None:
        """Store the batch's new triples and its delta, from one row per day, account and contact."""
        batch = F.lit(batch_id).cast("bigint").alias("batch_id")
        is_new = F.col("contact_id").isNotNull() & ~F.coalesce("known", F.lit(False))
        new_triples = by_contact.where(is_new).select(
            *KEYS, "contact_id", F.trunc("activity_date", "month").alias("activity_month"), batch
        )
        delta = by_contact.groupBy(*KEYS).agg(
            F.sum("usage_events").alias("usage_events"),
            F.sum("logins").alias("logins"),
            F.count_if(is_new).alias("new_contacts"),
        )
        (new_triples.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("activity_month", "batch_id").parquet(self.contact_days))
        (delta.select("*", batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.deltas))


def start_daily_activity(
    spark: SparkSession, landing_dir: str, root: str, usage_glob: str | None = None,
    login_glob: str | None = None, available_now: bool = True,
):
    events = narrow_usage(read_landing(spark, landing_dir, "usage_events", usage_glob)).unionByName(
        narrow_logins(read_landing(spark, landing_dir, "login_events", login_glob))
    )
    return run_fold(unique_events(events), root, available_now)


def run_fold(unique: DataFrame, root: str, available_now: bool = True):
    configure_streaming(unique.sparkSession)
    writer = unique.writeStream.foreachBatch(DailyActivityFold(root)).option(
        "checkpointLocation", os.path.join(root, "_checkpoints", "daily_activity")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName("daily_activity").start()


def _latest_base(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The newest compacted base table and the last micro-batch it holds."""
    bases = read_if_exists(spark, os.path.join(root, "base"))
    if bases is None:
        return None, -1
    upto = bases.agg(F.max("upto_batch")).first()[0]
    return bases.where(F.col("upto_batch") == upto).drop("upto_batch"), int(upto)


def _newer_deltas(spark: SparkSession, root: str, after: int) -> DataFrame:
    deltas = spark.read.parquet(os.path.join(root, "deltas"))
    return deltas.where(F.col("batch_id") > after).select(*KEYS, "usage_events", "logins", "new_contacts")


def _summed(frames: list[DataFrame]) -> DataFrame:
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy(*KEYS).agg(
        F.sum("usage_events").cast("bigint").alias("usage_events"),
        F.sum("logins").cast("bigint").alias("logins"),
        F.sum("new_contacts").cast("bigint").alias("new_contacts"),
    )


def read_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Current figures: the latest compacted base plus the deltas after it."""
    base, upto = _latest_base(spark, root)
    frames = [_newer_deltas(spark, root, upto)] + ([base] if base is not None else [])
    return _summed(frames).select(
        *KEYS, "usage_events", "logins", F.col("new_contacts").alias("active_contacts")
    )


def compact_daily_activity(spark: SparkSession, root: str) -> int:
    """Fold the deltas into a new base version; returns the last batch it holds.

    Each version is written to its own folder (``base/upto_batch=N``), so
    readers never see a half-written base, and rerunning the same
    compaction rewrites the same folder.  Readers take the newest version
    and add only the deltas after it.  Deltas of batches committed while
    compacting are left for the next compaction.
    """
    base, upto = _latest_base(spark, root)
    last = spark.read.parquet(os.path.join(root, "deltas")).agg(F.max("batch_id")).first()[0]
    if last is None or int(last) <= upto:
        return upto
    newer = (
        spark.read.parquet(os.path.join(root, "deltas"))
        .where((F.col("batch_id") > upto) & (F.col("batch_id") <= int(last)))
        .select(*KEYS, "usage_events", "logins", "new_contacts")
    )
    folded = _summed([newer] + ([base] if base is not None else []))
    (folded.withColumn("upto_batch", F.lit(int(last)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upto_batch").parquet(os.path.join(root, "base")))
    return int(last)
