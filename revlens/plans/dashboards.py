"""Dashboard tables: activation funnel, daily engagement, executive metrics,
the unified executive dashboard and revenue expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.plans.marts import FUNNEL_COUNTS

FUNNEL_COLUMNS = [
    "month", "leads", "contacts", "accounts", "activations", "expansions", "churns",
    "activation_rate_per_account", "expansion_rate_per_account", "churn_rate_per_account",
]


def activation_conversion_funnel(funnel: DataFrame, activation: DataFrame) -> DataFrame:
    """Monthly funnel counts beside each creation cohort's activation figures."""
    cohorts = activation.groupBy(F.col("cohort_month").alias("month")).agg(
        F.count_distinct("account_id").alias("cohort_accounts"),
        F.count_if(F.col("activated")).alias("activated_accounts"),
        F.avg("days_to_first_event").alias("avg_days_to_activation"),
    )
    j = funnel.select(
        "month", "leads", "contacts", "accounts", "activations", "activation_rate_per_account"
    ).join(cohorts.where(F.col("month").isNotNull()), "month", "left")
    return j.select(
        "month", "leads", "contacts", "accounts", "activations", "activation_rate_per_account",
        F.col("cohort_accounts").cast("bigint"),
        F.col("activated_accounts").cast("bigint"),
        F.col("avg_days_to_activation").cast("double"),
        F.try_divide(F.col("activated_accounts").cast("double"), F.col("cohort_accounts").cast("double"))
        .alias("cohort_activation_rate"),
    ).orderBy(F.col("month").asc_nulls_first())


def _daily(df: DataFrame, ts: str, name: str, prefix: str) -> DataFrame:
    return df.groupBy(
        F.to_date(F.col(ts)).alias(f"{prefix}_d"), F.col("account_id").alias(f"{prefix}_a")
    ).agg(F.count(F.lit(1)).alias(name))


def engagement_usage(
    logins: DataFrame,
    usage: DataFrame,
    feature_adoption: DataFrame | None,
    contacts: DataFrame,
    contact_scores: DataFrame,
) -> DataFrame:
    """Daily logins, usage events and feature uses per account, repeated per contact.

    Usage and feature groups each join only a login group of the same day and
    account; unmatched groups keep rows of their own, and NULL keys never
    match.  The engagement mean is one figure over all output rows that have
    a contact.  It is computed from per-account totals (rows per account
    times the account's contact scores), not from the repeated rows, and
    attached as a scalar subquery.
    """
    lg = _daily(logins, "login_time", "logins", "l")
    ug = _daily(usage, "event_timestamp", "usage_events", "u")
    days = lg.join(
        ug, (F.col("l_d") == F.col("u_d")) & (F.col("l_a") == F.col("u_a")), "full_outer"
    )
    if feature_adoption is not None:
        fg = _daily(feature_adoption, "used_at", "feature_uses", "f")
        days = days.join(
            fg, (F.col("l_d") == F.col("f_d")) & (F.col("l_a") == F.col("f_a")), "full_outer"
        )
        d_cols = [F.col("l_d"), F.col("u_d"), F.col("f_d")]
        a_cols = [F.col("l_a"), F.col("u_a"), F.col("f_a")]
        feature_col = F.col("feature_uses").cast("bigint")
    else:
        d_cols = [F.col("l_d"), F.col("u_d")]
        a_cols = [F.col("l_a"), F.col("u_a")]
        feature_col = F.lit(None).cast("bigint")
    rows = days.select(
        F.coalesce(*d_cols).alias("activity_date"),
        F.coalesce(*a_cols).alias("account_id"),
        F.col("logins").cast("bigint").alias("logins"),
        F.col("usage_events").cast("bigint").alias("usage_events"),
        feature_col.alias("feature_uses"),
    )
    people = contacts.where(F.col("account_id").isNotNull()).select("contact_id", "account_id").distinct()
    # Scores as whole hundredths, so the mean does not depend on summation order.
    cents = F.round(F.col("contact_engagement_score") * 100).cast("bigint")
    per_account_scores = (
        people.join(contact_scores.select("contact_id", "contact_engagement_score"), "contact_id", "inner")
        .groupBy("account_id")
        .agg(F.sum(cents).alias("cents"), F.count(F.lit(1)).alias("n"))
    )
    rows_per_account = rows.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("k")
    )
    totals = rows_per_account.join(per_account_scores, "account_id", "inner").agg(
        F.sum(F.col("k") * F.col("cents")).alias("cents"), F.sum(F.col("k") * F.col("n")).alias("n")
    )
    mean = totals.select(F.try_divide(F.col("cents").cast("double"), F.col("n") * 100.0)).scalar()
    return rows.join(people.select("account_id"), "account_id", "left").select(
        "activity_date", "account_id", "logins", "usage_events", "feature_uses",
        mean.alias("avg_engagement_score"),
    )


def executive_metrics(
    funnel: DataFrame,
    account_nps: DataFrame,
    product_adoption: DataFrame | None,
    churn: DataFrame,
) -> DataFrame:
    """The funnel plus three global figures, each a one-row scalar subquery."""
    avg_nps = account_nps.agg(F.avg("latest_nps_score").cast("double")).scalar()
    if product_adoption is not None:
        usage_30d = product_adoption.agg(F.sum("total_uses_30d").cast("bigint")).scalar()
    else:
        usage_30d = F.lit(None).cast("bigint")
    churned = churn.agg(F.count_if(F.col("churn_label") == 1).cast("bigint")).scalar()
    return funnel.select(
        *FUNNEL_COLUMNS,
        avg_nps.alias("global_avg_nps"),
        usage_30d.alias("global_usage_30d"),
        churned.alias("total_churned_accounts_90d"),
    )


def executive_dashboard(
    profile: DataFrame,
    scores: DataFrame,
    signals: DataFrame,
    expansion: DataFrame,
    funnel: DataFrame,
) -> DataFrame:
    """Profile, signals, scores and expansions per account, with the funnel
    row of the account's creation month.

    Joins are left joins on account_id, so an account repeats once per
    profile row, signal row and expansion event, as the source tables are
    grained.  The funnel has one row per month and is joined last.
    """
    p = profile.select(
        "account_id", "account_name", "industry", "company_size", "lifecycle_stage", "mrr",
        "health_score", "product_adoption_score", "billed_30d", "usage_events_30d", "logins_30d",
        F.trunc(F.to_date(F.col("account_created_at")), "month").alias("created_month"),
    )
    s = scores.select("account_id", "churn_risk_score", "usage_score", "cs_interaction_score", "nps_normalized")
    e = expansion.select("account_id", "delta_billed", F.col("pct_change").alias("expansion_pct"))
    f = funnel.select(*FUNNEL_COLUMNS).where(F.col("month").isNotNull())
    j = (
        p.join(s, "account_id", "left")
        .join(signals, "account_id", "left")
        .join(e, "account_id", "left")
        .join(f, F.col("created_month") == F.col("month"), "left")
    )
    return j.select(
        "account_id", "account_name", "industry", "company_size", "lifecycle_stage", "mrr",
        "health_score", "product_adoption_score", "billed_30d", "usage_events_30d", "logins_30d",
        "churn_risk", "product_adoption_status", "csm_alert_flag", "renewal_risk",
        "churn_risk_score", "usage_score", "cs_interaction_score", "nps_normalized",
        "delta_billed", "expansion_pct", *FUNNEL_COLUMNS,
    )


def one_signal_row(signals: DataFrame) -> DataFrame:
    """Account signals reduced to one row per account: the account-level
    bands are equal on every row; renewal risk is the worst of them."""
    rank = F.when(F.col("renewal_risk") == "high", 3).when(F.col("renewal_risk") == "medium", 2).otherwise(1)
    return signals.groupBy("account_id").agg(
        F.first("churn_risk").alias("churn_risk"),
        F.first("product_adoption_status").alias("product_adoption_status"),
        F.max("csm_alert_flag").alias("csm_alert_flag"),
        F.max_by("renewal_risk", rank).alias("renewal_risk"),
    )


def one_health_row(sub_health: DataFrame) -> DataFrame:
    """Subscription health reduced to one row per account."""
    return sub_health.groupBy("account_id").agg(
        F.min("sub_health_score").alias("sub_health_score"),
        F.min("days_to_renewal").alias("days_to_renewal"),
    )


def revenue_expansion(
    billing: DataFrame, expansion: DataFrame, sub_health: DataFrame, scores: DataFrame
) -> DataFrame:
    """Daily billed amount per account beside its expansions, subscription
    health and account scores (each joined on account_id alone)."""
    daily = billing.groupBy("account_id", F.to_date(F.col("billing_date")).alias("bill_date")).agg(
        F.sum("amount").alias("billed_amount")
    )
    j = (
        daily.join(expansion.select("account_id", "delta_billed", "pct_change", "expansion_reason"), "account_id", "left")
        .join(sub_health.select("account_id", "sub_health_score", "days_to_renewal"), "account_id", "left")
        .join(scores.select("account_id", "mrr", "health_score", "churn_risk_score"), "account_id", "left")
    )
    return j.select(
        "bill_date", "account_id", "billed_amount", "delta_billed", "pct_change", "expansion_reason",
        "sub_health_score", "days_to_renewal", "mrr", "health_score", "churn_risk_score",
    )


__all__ = [
    "FUNNEL_COUNTS",
    "activation_conversion_funnel",
    "engagement_usage",
    "executive_dashboard",
    "executive_metrics",
    "revenue_expansion",
]


def owner_pipeline(deals: DataFrame) -> DataFrame:
    """Pipeline per deal owner: deals, open deals and amount, alert counts and
    the mean health of open deals.

    ``deals`` is one row per opportunity with its health score and alert
    type.  A NULL owner is a group of its own; partial aggregation keeps an
    owner with a large share of all deals cheap.
    """
    is_open = F.col("closed_at").isNull()
    alert = F.col("alert_type")
    return deals.groupBy("owner_user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        F.count_if(is_open).cast("bigint").alias("open_deals"),
        F.coalesce(F.sum(F.when(is_open, F.col("amount"))), F.lit(0.0)).alias("open_pipeline_amount"),
        F.count_if(alert == "stalling").cast("bigint").alias("stalling_deals"),
        F.count_if(alert == "high_value").cast("bigint").alias("high_value_deals"),
        F.count_if(alert == "close_loss_risk").cast("bigint").alias("close_loss_risk_deals"),
        F.avg(F.when(is_open, F.col("health_score"))).alias("avg_open_deal_health"),
    )


RENEWAL_MONTHS = 12
AT_RISK_HEALTH = 40


def renewal_calendar(subscriptions: DataFrame, sub_health: DataFrame, settings) -> DataFrame:
    """Active subscriptions renewing in each of the next twelve months, with
    the recurring revenue up for renewal and the part at risk (subscription
    health below 40)."""
    first = F.trunc(F.to_date(settings.as_of_col()), "month")
    month = F.trunc(F.to_date(F.col("renewal_date")), "month")
    renewing = (
        subscriptions.where(F.col("is_active"))
        .select("subscription_id", "renewal_date")
        .join(sub_health.select("subscription_id", "plan_mrr", "sub_health_score"), "subscription_id")
        .withColumn("renewal_month", month)
        .where((F.col("renewal_month") >= first) & (F.col("renewal_month") < F.add_months(first, RENEWAL_MONTHS)))
    )
    at_risk = F.col("sub_health_score") < AT_RISK_HEALTH
    return renewing.groupBy("renewal_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("renewing_subscriptions"),
        F.sum("plan_mrr").alias("renewing_mrr"),
        F.count_if(at_risk).cast("bigint").alias("at_risk_subscriptions"),
        F.coalesce(F.sum(F.when(at_risk, F.col("plan_mrr"))), F.lit(0.0)).alias("at_risk_mrr"),
    )
