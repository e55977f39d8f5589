"""Alerts for accounts that fall silent, kept right as events stream in.

An account is silent when two weeks pass without a usage event or login.  Only
the spans of steady activity between silences matter, so each task first joins
its events into spans, and the state store keeps one short list of spans per
account: a busy account costs no more than a quiet one, and repeated events
change nothing.

A timer per account raises the alert once the latest activity of any account
is two weeks ahead.  Changes are appended to a log: an alert is raised once,
gets the time at which the account came back, and is withdrawn if a late event
disproves it.  The log and the state share a checkpoint, so a restart neither
loses nor repeats a change.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from revlens.config import configure_streaming
from revlens.streaming.activity import narrow_logins, narrow_usage

SILENT_DAYS = 14
SILENCE = SILENT_DAYS * 86_400_000_000  # microseconds, like all times below

#: Spark drops events that are later than this; long enough to drop none.
LATEST_ARRIVAL = "36500 days"

SPANS = "account_id string, first_at bigint, last_at bigint"
STATE = "spans array<array<bigint>>, alerted boolean, revision bigint"
CHANGES = "account_id string, silent_since bigint, resumed_at bigint, withdrawn boolean, revision bigint"
CHANGE_COLUMNS = [column.split()[0] for column in CHANGES.split(", ")]


def join_events(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of steady activity within each batch of (account_id, at)."""
    for events in batches:
        events = events.sort_values(["account_id", "at"], ignore_index=True)
        begins = (events["account_id"] != events["account_id"].shift()) | (events["at"].diff() >= SILENCE)
        spans = events.groupby(begins.cumsum())
        yield pd.DataFrame({"account_id": spans["account_id"].first(), "first_at": spans["at"].min(), "last_at": spans["at"].max()})


def join_spans(spans: Iterable[Iterable[int]]) -> list[list[int]]:
    """Merge spans that overlap or lie less than a silence apart."""
    joined: list[list[int]] = []
    for first, last in sorted(map(tuple, spans)):
        if joined and first - joined[-1][1] < SILENCE:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


def silences(spans: list[list[int]], still_silent: bool) -> dict[int, int | None]:
    """Start of each silence and the activity that ended it, None for one that goes on."""
    found: dict[int, int | None] = {before[1]: after[0] for before, after in zip(spans, spans[1:])}
    if still_silent:
        found[spans[-1][1]] = None
    return found


def follow_account(key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new spans to an account, or let its timer run out; returns the changes to its alerts."""
    spans, alerted, revision = state.getOption or ([], False, 0)
    known = silences(spans, alerted)
    if not state.hasTimedOut:
        new = (span for rows in batches for span in zip(rows["first_at"].tolist(), rows["last_at"].tolist()))
        spans = join_spans([*spans, *new])
    alert_at = spans[-1][1] + SILENCE
    alerted = alert_at <= state.getCurrentWatermarkMs() * 1000
    current = silences(spans, alerted)
    state.update((spans, alerted, revision + 1))
    if not alerted:
        state.setTimeoutTimestamp(alert_at // 1000 - 1)  # runs out when the watermark has passed it
    changed = sorted(s for s in known.keys() | current.keys() if known.get(s, -1) != current.get(s, -1))
    if changed:
        rows = [(key[0], s, current.get(s), s not in current, revision + 1) for s in changed]
        # One type for all columns: quicker to build and join for many accounts, and whole numbers stay exact beside None.
        yield pd.DataFrame(rows, columns=CHANGE_COLUMNS, dtype=object)


def alert_changes(usage: DataFrame, logins: DataFrame) -> DataFrame:
    """Stream of changes to silence alerts, from streams of raw usage events and logins.

    Events without account or readable time do not count.  The watermark is
    the latest activity of any account: every event is stamped with the last
    moment at which it may arrive, and that allowance is taken off again.
    """
    events = narrow_usage(usage).unionByName(narrow_logins(logins)).where("account_id is not null and ts is not null")
    spans = events.select("account_id", F.unix_micros("ts").alias("at")).mapInPandas(join_events, SPANS)
    arrives_by = F.timestamp_micros("last_at") + F.expr(f"interval {LATEST_ARRIVAL}")
    return (
        spans.withColumn("arrives_by", arrives_by)
        .withWatermark("arrives_by", LATEST_ARRIVAL)
        .groupBy("account_id")
        .applyInPandasWithState(follow_account, CHANGES, STATE, "append", "EventTimeTimeout")
    )


def start_silence_alerts(usage: DataFrame, logins: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Follow both streams and append the changes to the log below ``root``."""
    configure_streaming(usage.sparkSession)
    writer = (
        alert_changes(usage, logins).writeStream.format("parquet").outputMode("append")
        .option("path", os.path.join(root, "silence_changes"))
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "silence_alerts"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName("silence_alerts").start()


def read_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts in force: the newest change of each, without those withdrawn."""
    log = spark.read.schema(CHANGES).parquet(os.path.join(root, "silence_changes"))
    newest = log.groupBy("account_id", "silent_since").agg(
        F.max_by(F.struct("resumed_at", "withdrawn"), "revision").alias("now")
    )
    return newest.where(~F.col("now.withdrawn")).select(
        "account_id",
        F.timestamp_micros("silent_since").alias("silent_since"),
        F.timestamp_micros(F.col("silent_since") + SILENCE).alias("alert_at"),
        F.timestamp_micros("now.resumed_at").alias("resumed_at"),
    )
