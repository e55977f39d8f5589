"""How customers and their revenue develop from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.config import Settings
from revlens.functions.columns import month_start
from revlens.operators.dedupe import dedupe_by_id


def account_retention(current_accounts: DataFrame, usage: DataFrame, logins: DataFrame, settings: Settings) -> DataFrame:
    """Share of each month's new accounts that use the product in every later month.

    An account is active in a month with any usage event or login.  Events
    shrink to one row per account and month before they meet the accounts.
    """
    last_month = F.trunc(F.to_date(settings.as_of_col() - F.expr("INTERVAL 1 MICROSECOND")), "month")
    born = current_accounts.where(F.col("created_at").isNotNull()).select(
        "account_id", month_start("created_at").alias("cohort_month")
    )
    active_months = (
        usage.select("account_id", month_start("event_timestamp").alias("month"))
        .unionByName(logins.select("account_id", month_start("login_time").alias("month")))
        .where(F.col("account_id").isNotNull() & F.col("month").isNotNull())
        .distinct()
    )
    months_since = F.months_between("month", "cohort_month").cast("bigint")
    active = (
        active_months.join(born, "account_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    cohorts = (
        born.where(F.col("cohort_month") <= last_month)
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_accounts"))
    )
    ages = F.sequence(F.lit(0).cast("bigint"), F.months_between(last_month, "cohort_month").cast("bigint"))
    active_accounts = F.coalesce("active_accounts", F.lit(0))
    return (
        cohorts.withColumn("months_since", F.explode(ages))
        .join(active, ["cohort_month", "months_since"], "left")
        .select(
            "cohort_month", "months_since", "cohort_accounts", active_accounts.alias("active_accounts"),
            (active_accounts / F.col("cohort_accounts")).alias("retention_rate"),
        )
    )


MOVEMENTS = ["opening", "new", "returned", "expansion", "contraction", "lost", "closing"]


def revenue_movements(billing: DataFrame) -> DataFrame:
    """Each month's change in billed revenue, split into why it changed.

    An account's revenue moves in the months in which it is billed, and once
    more in the month after a billed one that has no bill, where it is lost.
    """
    monthly = (
        dedupe_by_id(billing, "billing_id")
        .where(F.col("account_id").isNotNull() & F.col("billing_date").isNotNull())
        .groupBy("account_id", month_start("billing_date").alias("month"))
        .agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("revenue"))
    )
    by_month = Window.partitionBy("account_id").orderBy("month")
    paid = monthly.where("revenue > 0").select(
        "month", "revenue",
        F.lag("month").over(by_month).alias("month_before"),
        F.lag("revenue").over(by_month).alias("revenue_before"),
        F.lead("month").over(by_month).alias("month_after"),
    )
    stayed = F.coalesce(F.col("month_before") == F.add_months("month", -1), F.lit(False))
    leaves = F.coalesce(F.col("month_after") != F.add_months("month", 1), F.lit(True))
    change = F.col("revenue") - F.col("revenue_before")

    def moves(month, **amounts):
        return F.struct(month.alias("month"), *[amounts.get(m, F.lit(0.0)).alias(m) for m in MOVEMENTS])

    billed = moves(
        F.col("month"),
        opening=F.when(stayed, F.col("revenue_before")).otherwise(0.0),
        new=F.when(F.col("month_before").isNull(), F.col("revenue")).otherwise(0.0),
        returned=F.when(F.col("month_before").isNotNull() & ~stayed, F.col("revenue")).otherwise(0.0),
        expansion=F.when(stayed & (change > 0), change).otherwise(0.0),
        contraction=F.when(stayed & (change < 0), -change).otherwise(0.0),
        closing=F.col("revenue"),
    )
    gone = moves(F.add_months("month", 1), opening=F.col("revenue"), lost=F.col("revenue"))
    totals = (
        paid.select(F.explode(F.when(leaves, F.array(billed, gone)).otherwise(F.array(billed))).alias("m"))
        .groupBy("m.month")
        .agg(*[F.sum(f"m.{m}").alias(m) for m in MOVEMENTS])
    )
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    kept = F.col("opening") + F.col("expansion") - F.col("contraction") - F.col("lost")
    return (
        months.join(totals, "month", "left")
        .fillna(0.0, MOVEMENTS)
        .select(
            "month", *[F.col(m).alias(f"{m}_revenue") for m in MOVEMENTS],
            F.when(F.col("opening") != 0, kept / F.col("opening")).alias("net_revenue_retention"),
        )
    )
