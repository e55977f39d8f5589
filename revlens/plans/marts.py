"""Marts: activation and expansion cohorts, churn labels, the monthly funnel
and the customer-360 profile."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.config import Settings, ts_lit
from revlens.functions.columns import month_start, r2

ACTIVATION_DAYS = 30
ACTIVATION_MIN_DAYS = 3
ACTIVATION_MIN_EVENTS = 10
EXPANSION_MIN_GROWTH = 1.10
EXPANSION_MIN_DELTA = 50.0
INACTIVITY_DAYS = 90
EPOCH = "1970-01-01 00:00:00"


def _lit(x: float) -> Column:
    return F.lit(float(x))


# ---------------------------------------------------------------- activation cohort


def activation_cohort(accounts: DataFrame, usage: DataFrame, settings: Settings) -> DataFrame:
    """Usage in each account's first 30 days and whether it activated.

    ``accounts`` is the current-state table (one row per account).  Usage is
    first summed per (account, event minute) with map-side aggregation, so an
    account holding a large share of all events is reduced before the
    interval join against its creation window.
    """
    acct = accounts.select("account_id", "created_at")
    per_minute = (
        usage.where(F.col("account_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("account_id", F.col("event_timestamp").alias("ts"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    window = acct.where(F.col("created_at").isNotNull()).alias("a").join(
        per_minute.alias("u"),
        (F.col("a.account_id") == F.col("u.account_id"))
        & (F.col("u.ts") >= F.col("a.created_at"))
        & (F.col("u.ts") <= F.col("a.created_at") + F.expr(f"INTERVAL {ACTIVATION_DAYS} DAYS")),
        "inner",
    )
    stats = window.groupBy(F.col("a.account_id").alias("account_id")).agg(
        F.sum("u.n").alias("events"),
        F.count_distinct(F.to_date(F.col("u.ts"))).alias("days"),
        F.min("u.ts").alias("first_ts"),
    )
    j = acct.join(stats, "account_id", "left")
    events = F.coalesce(F.col("events"), F.lit(0))
    days = F.coalesce(F.col("days"), F.lit(0))
    activated = (days >= ACTIVATION_MIN_DAYS) | (events >= ACTIVATION_MIN_EVENTS)
    return j.select(
        "account_id",
        month_start(F.col("created_at")).alias("cohort_month"),
        # An account without window events reports one event, as the
        # left-join count of the original model does, unless corrected.
        F.when(F.col("events").isNull(), F.lit(0 if settings.true_zero_events else 1))
        .otherwise(events).cast("bigint").alias("events_30d"),
        days.cast("bigint").alias("active_days_30d"),
        activated.alias("activated"),
        F.when(activated, F.to_date(F.col("first_ts"))).alias("activation_date"),
        F.datediff(F.to_date(F.col("first_ts")), F.to_date(F.col("created_at")))
        .cast("bigint")
        .alias("days_to_first_event"),
        F.lit(settings.as_of_text).alias("model_updated_at"),
    )


# ---------------------------------------------------------------- churn labels


def churn_labels(
    accounts: DataFrame,
    usage: DataFrame,
    logins: DataFrame,
    subscriptions: DataFrame,
    churn_events: DataFrame,
    scores: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Churned or not per account, from cancellations, inactive subscriptions
    or 90 days without usage and logins."""
    t1_dt = settings.as_of + timedelta(minutes=1)
    t1 = ts_lit(t1_dt)
    inactive_before = ts_lit(t1_dt - timedelta(days=INACTIVITY_DAYS))
    epoch = F.lit(EPOCH).cast("timestamp")
    first_churn = (
        churn_events.where(F.col("event_date").isNotNull())
        .groupBy("account_id")
        .agg(F.min("event_date").alias("E"))
    )
    inactive_sub = subscriptions.groupBy("account_id").agg(
        F.max(F.when(F.col("is_active") == F.lit(False), 1).otherwise(0)).alias("has_inactive")
    )
    last_use = (
        usage.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("event_timestamp").alias("lu"))
    )
    last_login = (
        logins.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("login_time").alias("ll"))
    )
    risk = scores.select("account_id", "churn_risk_score")
    j = (
        accounts.select("account_id").distinct()
        .join(first_churn, "account_id", "left")
        .join(inactive_sub, "account_id", "left")
        .join(last_use, "account_id", "left")
        .join(last_login, "account_id", "left")
        .join(risk, "account_id", "left")
    )
    lu = F.coalesce(F.col("lu"), epoch)
    ll = F.coalesce(F.col("ll"), epoch)
    inactivity = (lu < inactive_before) & (ll < inactive_before)
    has_inactive = F.col("has_inactive")
    label = F.col("E").isNotNull() | F.coalesce(has_inactive == 1, F.lit(False)) | inactivity
    return j.select(
        "account_id",
        F.when(label, 1).otherwise(0).cast("bigint").alias("churn_label"),
        F.coalesce(F.col("E"), F.when(has_inactive == 1, t1)).alias("churn_date"),
        lu.alias("last_usage_ts"),
        ll.alias("last_login_ts"),
        inactivity.alias("inactivity_90d"),
        has_inactive.cast("bigint").alias("has_inactive_subscription"),
        "churn_risk_score",
        t1.alias("model_updated_at"),
    )


# ---------------------------------------------------------------- expansion cohort


def expansion_cohort(
    billing: DataFrame, subscriptions: DataFrame, plans: DataFrame, settings: Settings
) -> DataFrame:
    """Month-over-month billing growth events plus every active subscription.

    Billing is summed per (account, month) first; the window that finds the
    previous billed month then runs over a few dozen rows per account.
    """
    monthly = billing.groupBy(
        "account_id", month_start(F.col("billing_date")).alias("month")
    ).agg(F.sum("amount").alias("cur"))
    prev = F.lag("cur").over(Window.partitionBy("account_id").orderBy(F.col("month").asc_nulls_first()))
    grown = monthly.withColumn("prev", prev).where(
        F.col("prev").isNotNull()
        & (F.col("cur") > _lit(EXPANSION_MIN_GROWTH) * F.col("prev"))
        & (F.col("cur") - F.col("prev") >= EXPANSION_MIN_DELTA)
    )
    billing_part = grown.select(
        "account_id",
        F.col("month").alias("expansion_month"),
        F.col("prev").alias("prev_month_billed"),
        F.col("cur").alias("post_billed"),
        (F.col("cur") - F.col("prev")).alias("delta_billed"),
        r2((F.col("cur") - F.col("prev")) / F.greatest(F.col("prev"), _lit(1)) * 100).alias("pct_change"),
        F.lit("billing_mom").alias("expansion_reason"),
    )
    mrr = F.coalesce(F.col("mrr"), _lit(0))
    sub_part = (
        subscriptions.where(F.col("is_active"))
        .join(plans.select("plan_id", "mrr"), "plan_id", "left")
        .select(
            "account_id",
            month_start(F.col("renewal_date")).alias("expansion_month"),
            F.lit(None).cast("double").alias("prev_month_billed"),
            mrr.alias("post_billed"),
            mrr.alias("delta_billed"),
            F.lit(None).cast("double").alias("pct_change"),
            F.lit("new_subscription").alias("expansion_reason"),
        )
    )
    return billing_part.unionByName(sub_part).withColumn(
        "model_updated_at", F.lit(settings.as_of_text)
    )


# ---------------------------------------------------------------- monthly funnel

FUNNEL_COUNTS = ["leads", "contacts", "accounts", "activations", "expansions", "churns"]


def _tagged_ids(df: DataFrame, month: Column, key: str, tag: str) -> DataFrame:
    return df.select(month.alias("month"), F.lit(tag).alias("tag"), F.col(key).alias("id"))


def monthly_funnel(
    leads: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    activation: DataFrame,
    expansion: DataFrame,
    churn: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Six independent monthly counts aligned by month, with their ratios.

    The (month, count, id) triples of all six counts are stacked and made
    distinct in one shuffle, then counted per month in a second one, instead
    of a distinct count per source and a chain of full outer joins on a
    coalesced month.  A NULL id is kept as a triple but not counted, so a
    month whose ids are all NULL still has its row.  A NULL month never
    merges: the grouping key carries the count's tag for NULL months, so each
    count with a NULL month keeps its own row.
    """
    parts = [
        _tagged_ids(leads, month_start(F.col("created_at")), "lead_id", "leads"),
        _tagged_ids(contacts, month_start(F.col("created_at")), "contact_id", "contacts"),
        _tagged_ids(accounts, month_start(F.col("created_at")), "account_id", "accounts"),
        _tagged_ids(
            activation.where(F.col("activated")), F.trunc(F.col("activation_date"), "month"),
            "account_id", "activations",
        ),
        _tagged_ids(expansion, F.col("expansion_month"), "account_id", "expansions"),
        _tagged_ids(
            churn.where(F.col("churn_label") == 1), month_start(F.col("churn_date")),
            "account_id", "churns",
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    stacked = stacked.distinct()
    null_tag = F.when(F.col("month").isNull(), F.col("tag"))
    grouped = stacked.groupBy("month", null_tag.alias("null_tag")).agg(
        *[F.count(F.when(F.col("tag") == t, F.col("id"))).cast("bigint").alias(t) for t in FUNNEL_COUNTS]
    )

    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return grouped.select(
        "month",
        *FUNNEL_COUNTS,
        ratio("contacts", "leads").alias("contacts_per_lead"),
        ratio("accounts", "contacts").alias("accounts_per_contact"),
        ratio("activations", "accounts").alias("activation_rate_per_account"),
        ratio("expansions", "accounts").alias("expansion_rate_per_account"),
        ratio("churns", "accounts").alias("churn_rate_per_account"),
        F.lit(settings.as_of_text).alias("model_updated_at"),
    ).orderBy(F.col("month").desc_nulls_last())


# ---------------------------------------------------------------- customer 360


def customer_360(
    accounts: DataFrame,
    contacts: DataFrame,
    billing: DataFrame,
    opportunities: DataFrame,
    activity: list[DataFrame],
    scores: DataFrame,
    sub_health: DataFrame,
    settings: Settings,
    per_subscription: bool = True,
) -> DataFrame:
    """What a customer team looks up before a call: who the account is, what it
    pays, how it uses the product, where it struggles and what is being sold.

    ``activity`` holds the usage, login and ticket signals that the account
    score is built from, whole, so Spark computes each of them once for both.
    There is one row per subscription (one without any for an account that has
    none) or, unless ``per_subscription``, one row per account that sums up its
    subscriptions: how many, the lowest health and the days to the next renewal.
    """
    key = "account_id"
    people = contacts.groupBy(key).agg(
        F.count_distinct("contact_id").alias("contact_count"), F.max("created_at").alias("newest_contact_at")
    )
    paid = settings.recent(billing, "billing_date", 30).groupBy(key).agg(F.sum("amount").alias("billed_30d"))
    deals = opportunities.where("closed_at IS NULL").groupBy(key).agg(
        F.count("*").alias("open_deals"), F.sum("amount").alias("open_amount"), F.min("created_at").alias("oldest_open_deal_at")
    )
    profile = accounts.withColumnsRenamed({"created_at": "account_created_at", "updated_at": "account_updated_at"}).drop("geo_id")
    for part in (people, paid, deals, *activity, scores.drop("updated_at")):
        profile = profile.join(part, key, "left")
    profile = profile.withColumnsRenamed({
        "E": "usage_events_30d", "C": "active_contacts_30d", "D": "active_days_30d", "L": "logins_30d",
        "T": "tickets_90d", "HP": "high_priority_tickets_90d", "R": "hours_to_resolve_90d",
    }).fillna(0, ["usage_events_30d", "active_contacts_30d", "active_days_30d", "logins_30d", "tickets_90d",
                  "high_priority_tickets_90d", "billed_30d", "open_deals", "open_amount"])
    if per_subscription:
        profile = profile.join(sub_health.select(key, "subscription_id", "sub_health_score", "days_to_renewal"), key, "left")
    else:
        renewal = F.when(F.col("days_to_renewal") >= 0, F.col("days_to_renewal"))
        held = sub_health.groupBy(key).agg(
            F.count("*").alias("subscriptions"), F.min("sub_health_score").alias("lowest_sub_health_score"), F.min(renewal).alias("days_to_next_renewal")
        )
        profile = profile.join(held, key, "left").fillna(0, ["subscriptions"])
    return profile.withColumn("model_updated_at", F.lit(settings.as_of_text))
