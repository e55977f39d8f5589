"""Daily signals from stored day summaries, handing over only what changed.

A day's events become one row per account that can be added to other days
(``summarise``), so the trailing windows of a further day are sums over
stored rows, and only events of days without a summary are read.  Summaries, signals and
changes have one folder per day that a repeated run replaces.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import ts_lit
from revlens.plans.activation import score_signals
from revlens.plans.core import CoreTables
from revlens.plans.scores import DEFAULT_RESOLUTION_HOURS, HIGH_PRIORITY, account_score_formula, active_mrr
from revlens.sources.sinks import layer_path, read_if_exists

SHORT_WINDOW, LONG_WINDOW = 30, 90
SIGNALS = ["churn_risk", "product_adoption_status", "csm_alert_flag"]


def summarise(core: CoreTables, first: date, last: date) -> tuple[DataFrame, DataFrame]:
    """Per account and day from ``first`` to ``last``: sums and counts of its activity, and its active contacts.

    The second table (``account_id``, ``day``, ``contact_id``) lets distinct
    contacts be counted over any number of days.
    """

    def part(fact: DataFrame, time: str, **figures) -> DataFrame:
        """The fact's rows of these days, with its own figures and zeros for the others."""
        start, end = datetime.combine(first, datetime.min.time()), datetime.combine(last + timedelta(days=1), datetime.min.time())
        rows = fact.where((F.col(time) >= ts_lit(start)) & (F.col(time) < ts_lit(end)) & F.col("account_id").isNotNull())
        return rows.select("account_id", F.to_date(time).alias("day"), *[figures.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    names = ["usage", "logins", "tickets", "high_tickets", "closed", "hours_to_close", "answers", "nps_sum"]
    one, hours = F.lit(1), F.timestamp_diff("HOUR", F.col("created_at"), F.col("closed_at"))
    rows = (
        part(core.usage, "event_timestamp", usage=one)
        .union(part(core.logins, "login_time", logins=one))
        .union(part(core.tickets, "created_at", tickets=one, high_tickets=F.coalesce((F.col("ticket_priority") == HIGH_PRIORITY).cast("int"), F.lit(0)),
                    closed=F.col("closed_at").isNotNull(), hours_to_close=F.coalesce(hours, F.lit(0))))
        .union(part(core.nps, "response_timestamp", answers=F.col("score").isNotNull(), nps_sum=F.coalesce("score", F.lit(0))))
    )
    start, end = ts_lit(datetime.combine(first, datetime.min.time())), ts_lit(datetime.combine(last + timedelta(days=1), datetime.min.time()))
    contacts = core.usage.where((F.col("event_timestamp") >= start) & (F.col("event_timestamp") < end)).where("account_id IS NOT NULL AND contact_id IS NOT NULL")
    return (
        rows.groupBy("account_id", "day").agg(*[F.sum(n).alias(n) for n in names]),
        contacts.select("account_id", F.to_date("event_timestamp").alias("day"), "contact_id").distinct(),
    )


def scores_from_summaries(summaries: DataFrame, contacts: DataFrame, core: CoreTables, first: date, last: date) -> DataFrame:
    """Account scores at the start of each day from ``first`` to ``last`` (``day``), as from all events before it."""
    lo, hi = F.lit(first), F.lit(last)

    def seen_from(rows: DataFrame, days: int) -> DataFrame:
        """Repeat each row for the days whose window holds it."""
        since, until = F.greatest(F.date_add("day", 1), lo), F.least(F.date_add("day", days), hi)
        return rows.where(since <= until).withColumn("at", F.explode(F.sequence(since, until)))

    def recent(name: str):
        return F.sum(F.when(F.datediff("at", "day") <= SHORT_WINDOW, F.col(name)))

    keys = ["account_id", "at"]
    sums = seen_from(summaries, LONG_WINDOW).groupBy(*keys).agg(
        recent("usage").alias("E"), F.count_if((F.datediff("at", "day") <= SHORT_WINDOW) & (F.col("usage") > 0)).alias("D"),
        recent("logins").alias("L"), F.sum("tickets").alias("T"), F.sum("high_tickets").alias("HP"),
        F.try_divide(F.sum("hours_to_close"), F.sum("closed")).alias("R"), F.try_divide(F.sum("nps_sum"), F.sum("answers")).alias("N"),
    )
    people = seen_from(contacts, SHORT_WINDOW).groupBy(*keys).agg(F.count_distinct("contact_id").alias("C"))
    born = F.date_add(F.to_date(F.col("created_at")), 1)  # created before midnight of the next day at the earliest
    days = core.current_accounts.where(born <= hi).select("account_id", F.explode(F.sequence(F.greatest(born, lo), hi)).alias("at"))
    joined = (
        days.join(sums, keys, "left").join(people, keys, "left").join(active_mrr(core.subscriptions, core.plans), "account_id", "left")
        .fillna({"E": 0, "C": 0, "D": 0, "L": 0, "T": 0, "HP": 0, "R": DEFAULT_RESOLUTION_HOURS, "mrr": 0.0})
    )
    scores = account_score_formula(*(F.col(c) for c in ["E", "C", "D", "L", "T", "HP", "R", "N", "mrr"]))
    return joined.select("account_id", F.col("at").alias("day"), "mrr", *[s.cast("double").alias(n) for n, s in scores.items()])


def _write_days(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the folders of the days that ``df`` holds."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
    writer.format(fmt).save(path)


def _summarised(spark: SparkSession, core: CoreTables, root: str, first: date, last: date) -> tuple[DataFrame, DataFrame]:
    """Stored summaries of all days from ``first`` to ``last``, after adding those of the days that lack one."""
    summaries, contacts, log = (layer_path(root, "daily", n) for n in ("summaries", "contacts", "summarised"))
    done = read_if_exists(spark, log)
    known = {row.day for row in done.where(F.col("day").between(first, last)).distinct().collect()} if done is not None else set()
    missing = [d for d in (first + timedelta(days=i) for i in range((last - first).days + 1)) if d not in known]
    if missing:
        for df, path in zip(summarise(core, missing[0], missing[-1]), (summaries, contacts)):
            _write_days(df.hint("rebalance", "day"), path)
        spark.createDataFrame([(d,) for d in missing], "day date").coalesce(1).write.mode("append").parquet(log)
    columns = "account_id string, usage long, logins long, tickets long, high_tickets long, closed long, hours_to_close long, answers long, nps_sum long, day date"
    within = F.col("day").between(first, last)
    return (
        spark.read.schema(columns).parquet(summaries).where(within),
        spark.read.schema("account_id string, contact_id string, day date").parquet(contacts).where(within),
    )


def hand_over_signal_changes(spark: SparkSession, core: CoreTables, root: str, first: date, last: date) -> DataFrame:
    """Export the accounts whose signals are new or differ from the day before, for each day from ``first`` to ``last``.

    The changes lie as JSON lines in ``<root>/exports/signal_changes/day=...``.
    Running the days one by one, all at once, or again gives the same files.
    Events that arrive after their day was summarised count from the next rebuild of the summaries.
    Returns the changes: ``day``, ``account_id``, ``change`` (``added`` or ``changed``) and the new signals.
    """
    before = first - timedelta(days=1)
    summaries, contacts = _summarised(spark, core, root, before - timedelta(days=LONG_WINDOW), last - timedelta(days=1))
    signals = scores_from_summaries(summaries, contacts, core, before, last).select("account_id", "day", *score_signals())
    path = layer_path(root, "daily", "signals")
    stored = read_if_exists(spark, path)
    if stored is not None and stored.where(F.col("day") == F.lit(before)).limit(1).count():
        signals = signals.where(F.col("day") > F.lit(before))  # what was handed over then counts, not what would be now
    _write_days(signals, path)
    signals = spark.read.schema(signals.select("account_id", *SIGNALS, "day").schema).parquet(path).where(F.col("day").between(before, last))
    now, earlier = F.struct(*SIGNALS), signals.select("account_id", F.date_add("day", 1).alias("day"), F.struct(*SIGNALS).alias("earlier"))
    changes = (
        signals.where(F.col("day") >= F.lit(first)).join(earlier, ["account_id", "day"], "left")
        .where(F.col("earlier").isNull() | (now != F.col("earlier")))
        .select("day", "account_id", F.when(F.col("earlier").isNull(), "added").otherwise("changed").alias("change"), *SIGNALS)
    )
    exported = layer_path(root, "exports", "signal_changes")
    _write_days(changes, exported, "json")
    schema = changes.select("account_id", "change", *SIGNALS, "day").schema
    return spark.read.schema(schema).json(exported).where(F.col("day").between(first, last)).select(*changes.columns)
