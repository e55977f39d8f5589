"""Backdated account scores at month starts, to trend health and churn risk.

A snapshot at ``s`` counts a fact only when its time lies in
``[s - n days, s)``.  Rather than re-running the score once per snapshot
(one full scan of every fact per month), each fact row is expanded to the
few month starts whose window contains it: at most two for a 30-day window
and four for a 90-day one.  Every fact is scanned once and grouped by
(account, snapshot).  Accounts expand to the snapshots after their creation
with the same generator, so no cross join is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.config import ts_lit
from revlens.plans.scores import DEFAULT_RESOLUTION_HOURS, HIGH_PRIORITY, account_score_formula, active_mrr

FIRST_SNAPSHOT = datetime(2022, 2, 1)
LAST_SNAPSHOT = datetime(2024, 1, 1)


def _snapshots_after(ts: Column, first: datetime, last: datetime, days: int | None) -> Column:
    """Month starts ``s`` with ``ts < s`` (and ``s <= ts + days`` when given)."""
    lo = F.add_months(F.trunc(F.to_date(ts), "month"), 1).cast("timestamp")
    lo = F.greatest(lo, ts_lit(first))
    hi = ts_lit(last)
    if days is not None:
        hi = F.least(hi, ts + F.expr(f"INTERVAL {days} DAYS"))
    months = F.sequence(F.trunc(F.to_date(lo), "month"), F.trunc(F.to_date(hi), "month"), F.expr("INTERVAL 1 MONTH"))
    stamps = F.transform(
        F.when(lo <= hi, months).otherwise(F.array().cast("array<date>")), lambda d: d.cast("timestamp")
    )
    return F.filter(stamps, lambda s: (s > ts) & (s <= hi))


def _per_snapshot(df: DataFrame, ts_col: str, days: int, first: datetime, last: datetime,
                  key: str = "account_id") -> DataFrame:
    ts = F.col(ts_col)
    return df.where(F.col(key).isNotNull() & ts.isNotNull()).withColumn(
        "snapshot_date", F.explode(_snapshots_after(ts, first, last, days))
    )


def account_score_history(
    accounts: DataFrame,
    usage: DataFrame,
    logins: DataFrame,
    tickets: DataFrame,
    nps: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    first: datetime = FIRST_SNAPSHOT,
    last: datetime = LAST_SNAPSHOT,
) -> DataFrame:
    keys = ["account_id", "snapshot_date"]
    ts = F.col("event_timestamp")
    usage_s = _per_snapshot(usage, "event_timestamp", 30, first, last).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("E"),
        F.count_distinct("contact_id").alias("C"),
        F.count_distinct(F.to_date(ts)).alias("D"),
    )
    login_s = _per_snapshot(logins, "login_time", 30, first, last).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("L")
    )
    hours = F.timestamp_diff("HOUR", F.col("created_at"), F.col("closed_at"))
    ticket_s = _per_snapshot(tickets, "created_at", 90, first, last).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("T"),
        F.count_if(F.col("ticket_priority") == HIGH_PRIORITY).alias("HP"),
        F.avg(F.when(F.col("closed_at").isNotNull(), hours)).alias("R"),
    )
    nps_s = _per_snapshot(nps, "response_timestamp", 90, first, last).groupBy(*keys).agg(
        F.avg("score").alias("N")
    )
    base = (
        accounts.where(F.col("created_at").isNotNull())
        .groupBy("account_id")
        .agg(F.min("created_at").alias("created_at"))
        .select("account_id", F.explode(_snapshots_after(F.col("created_at"), first, last, None)).alias("snapshot_date"))
    )
    j = (
        base.join(usage_s, keys, "left")
        .join(login_s, keys, "left")
        .join(ticket_s, keys, "left")
        .join(nps_s, keys, "left")
        .join(active_mrr(subscriptions, plans), "account_id", "left")
        .fillna({"E": 0, "C": 0, "D": 0, "L": 0, "T": 0, "HP": 0, "R": DEFAULT_RESOLUTION_HOURS, "mrr": 0.0})
    )
    s = account_score_formula(*(F.col(c) for c in ["E", "C", "D", "L", "T", "HP", "R", "N", "mrr"]))
    return j.select(
        "account_id",
        "snapshot_date",
        F.col("mrr").cast("double").alias("mrr"),
        *[v.cast("double").alias(k) for k, v in s.items()],
    )
