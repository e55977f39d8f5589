"""Run settings and session configuration.

All models read their reporting date from :class:`Settings`.  ``as_of`` is the
reporting date; ``now`` is the clock used by the few rules that look at the
current time (deal engagement, renewal distance) and defaults to ``as_of`` so
that a run is reproducible.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings every entry point applies: UTC for all date logic, adaptive
# execution so Spark coalesces small shuffles, splits skewed join partitions
# and turns joins into broadcasts only after measuring the real size.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps minima and maxima for this form of time only, so filters on time can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


# Streaming state (the ids seen by de-duplication) grows with the history;
# RocksDB keeps it on local disk with only a cache in memory.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Landed files a stream takes at once; a backlog is worked off in several batches.
FILES_PER_BATCH = 64
#: First day of the event month, the column that published facts are partitioned by.
PARTITION_COLUMN = "part_month"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Use the RocksDB state store unless the session already names one.

    The provider is recorded in each query's checkpoint, so a restarted query
    keeps the provider it started with.
    """
    current = spark.conf.get(STATE_STORE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, STATE_STORE_PROVIDER)
    return spark


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the models rely on (time zone UTC, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    A reliable checkpoint cuts the lineage and survives the loss of an
    executor.  Without a checkpoint folder the plan is returned unchanged
    (it is then recomputed by each consumer, with the same result).
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return df.checkpoint(eager=True)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under the folder that the session names in ``spark.checkpoint.dir``, which every executor can reach."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder or pass a warehouse root")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it from there.

    For loops: unlike a checkpoint, the files tell the optimizer their true
    size, so its estimates do not multiply from round to round.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ts_text(value: datetime) -> str:
    return f"{value.year:04d}-" + value.strftime("%m-%d %H:%M:%S")


@dataclass(frozen=True)
class Settings:
    """Reporting date, clock and the optional corrections of known quirks.

    ``window_end_exclusive`` bounds every trailing window at ``as_of`` (used for
    backdated snapshots); by default a window has no upper bound, so rows
    dated after the reporting date still count.  ``true_zero_events`` reports
    0 instead of 1 first-month events for an account without any.
    ``contiguous_bands`` makes every band a half-open range (medium risk is
    30 <= score < 70), so a score such as 69.5 is no longer left in a gap.
    ``single_grain`` stops the dashboards from repeating an account per
    subscription: the unified dashboard takes one profile and one signal row
    per account (renewal risk: the worst of its subscriptions), and the
    revenue table one subscription summary per account (lowest health,
    nearest renewal).  All corrections are off by default, which reproduces
    the original figures.
    """

    as_of: datetime = datetime(2024, 1, 1)
    now: datetime | None = None
    window_end_exclusive: bool = False
    true_zero_events: bool = False
    contiguous_bands: bool = False
    single_grain: bool = False

    @property
    def clock(self) -> datetime:
        return self.now if self.now is not None else self.as_of

    @property
    def as_of_text(self) -> str:
        """The reporting date as the text stamped on string audit columns."""
        return self.as_of.strftime("%Y-%m-%d")

    def as_of_col(self) -> Column:
        return ts_lit(self.as_of)

    def now_col(self) -> Column:
        return ts_lit(self.clock)

    def cutoff(self, days: int, clock: bool = False) -> datetime:
        base = self.clock if clock else self.as_of
        return base - timedelta(days=days)

    def in_window(self, ts: Column, days: int, clock: bool = False) -> Column:
        """``ts`` lies in the trailing ``days`` window of the reporting date."""
        cond = ts >= ts_lit(self.cutoff(days, clock))
        if self.window_end_exclusive:
            cond = cond & (ts < ts_lit(self.clock if clock else self.as_of))
        return cond

    def recent(self, fact: DataFrame, time_column: str, days: int, clock: bool = False) -> DataFrame:
        """Rows of ``fact`` in the trailing window; of a published fact, only the months it touches are opened."""
        rows = fact.where(self.in_window(F.col(time_column), days, clock))
        if PARTITION_COLUMN not in fact.columns:
            return rows
        return rows.where(F.col(PARTITION_COLUMN) >= F.lit(self.cutoff(days, clock).date().replace(day=1)))

    def with_as_of(self, as_of: datetime) -> "Settings":
        return replace(self, as_of=as_of, now=as_of)


def ts_lit(value: datetime) -> Column:
    """A UTC timestamp literal built from text, independent of the Spark driver's time zone."""
    return F.lit(_ts_text(value)).cast("timestamp")
