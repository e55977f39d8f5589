"""Accounts over time: their versions, how long they stay, and what early use goes with staying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.config import Settings
from revlens.functions.columns import month_start

ACTION_DAYS, STAY_FROM_DAYS, STAY_TO_DAYS = 14, 60, 90


def account_versions(accounts: DataFrame) -> DataFrame:
    """Every version of each account with the time it was valid.

    A version is valid from ``valid_from`` (its update) until before
    ``valid_to`` (the next one's; null: still valid).  The first is also valid
    at all earlier times, so its ``valid_from`` is null.  Repeated rows are
    one version, and a null update time counts as oldest.
    """
    in_order = Window.partitionBy("account_id").orderBy(F.col("updated_at").asc_nulls_first())
    return (
        accounts.dropDuplicates(["account_id", "updated_at"])
        .withColumn("valid_to", F.lead("updated_at").over(in_order))
        .withColumn("valid_from", F.when(F.row_number().over(in_order) > 1, F.col("updated_at")))
    )


def usage_by_stage(versions: DataFrame, usage: DataFrame) -> DataFrame:
    """Product usage per month and the lifecycle stage that the account had at the time.

    Events shrink to one row per account and minute before they look for the
    version valid then; an account has few versions, so each row meets few.
    """
    minutes = (
        usage.where("account_id IS NOT NULL AND event_timestamp IS NOT NULL").dropDuplicates(["event_id"])
        .groupBy("account_id", F.col("event_timestamp").alias("time")).agg(F.count("*").alias("n"))
    )
    since = F.col("valid_from").isNull() | (F.col("time") >= F.col("valid_from"))
    until = F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to"))
    return (
        minutes.join(versions.select("account_id", "lifecycle_stage", "valid_from", "valid_to"), "account_id")
        .where(since & until)
        .groupBy(month_start("time").alias("month"), "lifecycle_stage", "account_id").agg(F.sum("n").alias("n"))
        .groupBy("month", "lifecycle_stage")
        .agg(F.count("*").alias("active_accounts"), F.sum("n").alias("usage_events"))
    )


def account_survival(current_accounts: DataFrame, activation: DataFrame, churn_events: DataFrame, settings: Settings) -> DataFrame:
    """Share of accounts of each size that have not activated, or not churned, some days after creation.

    Accounts whose outcome has not happened by the reporting date are at risk
    up to that date and then leave the estimate, instead of counting as if
    the outcome never came (the product-limit estimate).
    """
    as_of = F.to_date(settings.as_of_col())
    accounts = current_accounts.where(F.col("created_at") < settings.as_of_col()).select("account_id", "company_size", "created_at")
    churned = (
        churn_events.join(accounts.select("account_id", "created_at"), "account_id").where("event_date >= created_at")
        .groupBy("account_id").agg(F.to_date(F.min("event_date")).alias("churn"))
    )
    dated = accounts.join(activation.select("account_id", F.col("activation_date").alias("activation")), "account_id", "left").join(churned, "account_id", "left")
    outcomes = F.array(*[F.struct(F.lit(o).alias("outcome"), F.when(F.col(o) < as_of, F.col(o)).alias("date")) for o in ("activation", "churn")])
    days = F.datediff(F.coalesce("date", as_of), F.to_date("created_at")).cast("bigint").alias("days")
    ends = dated.select("company_size", "created_at", F.inline(outcomes)).groupBy("outcome", "company_size", days).agg(
        F.count("date").alias("events"), F.count("*").alias("ended")
    )
    group = Window.partitionBy("outcome", "company_size")  # at most one row per day
    later = group.orderBy(F.desc("days"))
    earlier = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ends.withColumn("at_risk", F.sum("ended").over(later)).where("events > 0")
        .withColumn("share_remaining", F.product(1 - F.col("events") / F.col("at_risk")).over(earlier))
        .select("outcome", "company_size", "days", "at_risk", "events", "share_remaining")
    )


def activation_drivers(current_accounts: DataFrame, usage: DataFrame, logins: DataFrame, settings: Settings) -> DataFrame:
    """For each early product action, the share of accounts that stayed with and without it."""

    def after(days: int):
        return F.col("created_at") + F.expr(f"INTERVAL {days} DAYS")

    old_enough = F.col("created_at") <= settings.as_of_col() - F.expr(f"INTERVAL {STAY_TO_DAYS} DAYS")
    accounts = current_accounts.where(old_enough).select("account_id", "created_at")
    used = usage.where("account_id IS NOT NULL").select("account_id", F.col("event_timestamp").alias("time"), "event_name").distinct()
    moments = used.select("account_id", "time").union(logins.where("account_id IS NOT NULL").select("account_id", "login_time")).distinct()
    stayed = moments.join(accounts, "account_id").where((F.col("time") >= after(STAY_FROM_DAYS)) & (F.col("time") < after(STAY_TO_DAYS)))
    accounts = accounts.join(stayed.select("account_id", F.lit(1).alias("stayed")).distinct(), "account_id", "left").fillna(0, ["stayed"])
    early = (F.col("time") >= F.col("created_at")) & (F.col("time") < after(ACTION_DAYS)) & F.col("event_name").isNotNull()
    taken = used.join(accounts, "account_id").where(early).select("account_id", "event_name", "stayed").distinct()
    total = accounts.agg(F.struct(F.count("*").alias("n"), F.sum("stayed").alias("stayed")).alias("all")).scalar()
    return (
        taken.groupBy("event_name").agg(F.count("*").alias("accounts_with"), F.sum("stayed").alias("stayed"))
        .withColumn("all", total).withColumn("accounts_without", F.col("all.n") - F.col("accounts_with"))
        .select(
            "event_name", "accounts_with", "accounts_without", (F.col("stayed") / F.col("accounts_with")).alias("stay_rate_with"),
            F.try_divide(F.col("all.stayed") - F.col("stayed"), F.col("accounts_without")).alias("stay_rate_without"),
        )
    )


def support_backlog(tickets: DataFrame, settings: Settings) -> DataFrame:
    """Tickets of each priority opened, closed and still open on every day, and the mean age of the open ones.

    Tickets become a few figures per day and priority; the open tickets and
    the sum of their creation times are running totals of those.
    """
    as_of = settings.as_of_col()
    name = F.lower(F.trim("ticket_priority"))
    input_ = tickets.where(F.col("created_at") < as_of).select(
        F.when(F.coalesce(name, F.lit("")) == "", "none").otherwise(name).alias("priority"), "created_at",
        F.greatest("closed_at", F.when(F.col("closed_at").isNotNull(), F.col("created_at"))).alias("closed_at"),
    )
    created = F.unix_micros("created_at").cast("decimal(20,0)")
    opening = F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), created.alias("since"))
    closing = F.struct(F.to_date("closed_at").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"), (-created).cast("decimal(20,0)").alias("since"))
    changes = input_.select("priority", F.inline(F.array(opening, closing))).groupBy("priority", "day").agg(
        *[F.sum(c).alias(c) for c in ("opened", "closed", "since")]
    )
    first = input_.agg(F.to_date(F.min("created_at"))).scalar()
    last = F.date_sub(F.to_date(as_of), 1)
    days = input_.select("priority").distinct().select("priority", F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.partitionBy("priority").orderBy("day")
    open_at_end = F.sum(F.col("opened") - F.col("closed")).over(so_far)
    midnight = F.unix_micros(F.date_add("day", 1).cast("timestamp")).cast("decimal(20,0)")
    return (
        days.join(changes, ["priority", "day"], "left").fillna(0, ["opened", "closed"]).withColumn("since", F.coalesce("since", F.lit(0)))
        .select("day", "priority", "opened", "closed", open_at_end.alias("open_at_end"), F.sum("since").over(so_far).alias("since"))
        .withColumn("mean_age_days", F.when(F.col("open_at_end") > 0, (midnight * F.col("open_at_end") - F.col("since")).cast("double") / F.col("open_at_end") / 86_400e6))
        .drop("since")
    )
