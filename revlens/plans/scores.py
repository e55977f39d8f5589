"""Per-entity scores: accounts, contacts, leads, NPS, deals, products, subscriptions.

Every score follows the same shape: reduce each fact to one row per entity
(a grouped aggregate with map-side partial aggregation, so a very busy
account is pre-summed in every task before the shuffle), then left-join the
reduced signals onto the entity's ids and apply the formula.  Entities
without a signal get its documented default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.config import Settings
from revlens.functions.columns import cap, clamp, r2

# Lifecycle stage points of a contact; stage text is matched exactly.
LIFECYCLE_POINTS = {"Lead": 30, "MQL": 50, "Customer": 80}
LIFECYCLE_OTHER = 40

# Lead points by source and medium, first match wins; otherwise 30.
REFERRAL_SOURCE = "Referral"
MEDIUM_POINTS = [("cpc", 40), ("organic", 60)]
REFERRAL_POINTS = 80
DEMOGRAPHIC_OTHER = 30

HIGH_PRIORITY = "high"
DEFAULT_RESOLUTION_HOURS = 72.0


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _ids(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def _with_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    return df.fillna({k: v for k, v in defaults.items()})


# ---------------------------------------------------------------- signals


def usage_signals(usage: DataFrame, settings: Settings, days: int = 30) -> DataFrame:
    """Per account over the trailing window: events E, distinct contacts C, distinct days D."""
    ts = F.col("event_timestamp")
    return (
        settings.recent(usage, "event_timestamp", days)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("E"),
            F.count_distinct("contact_id").alias("C"),
            F.count_distinct(F.to_date(ts)).alias("D"),
        )
    )


def login_signals(logins: DataFrame, settings: Settings, key: str = "account_id", days: int = 30) -> DataFrame:
    return (
        settings.recent(logins, "login_time", days)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("L"))
    )


def ticket_signals(tickets: DataFrame, settings: Settings, days: int = 90) -> DataFrame:
    """Tickets created in the window: count T, 'high' count HP, mean whole hours to close R."""
    hours = F.timestamp_diff("HOUR", F.col("created_at"), F.col("closed_at"))
    return (
        settings.recent(tickets, "created_at", days)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("T"),
            F.count_if(F.col("ticket_priority") == HIGH_PRIORITY).alias("HP"),
            F.avg(F.when(F.col("closed_at").isNotNull(), hours)).alias("R"),
        )
    )


def nps_signals(nps: DataFrame, settings: Settings, days: int = 90) -> DataFrame:
    return (
        settings.recent(nps, "response_timestamp", days)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.avg("score").alias("N"))
    )


def active_mrr(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Sum of plan MRR over active subscriptions; an unknown plan adds 0."""
    plan_mrr = plans.select("plan_id", "mrr")
    return (
        subscriptions.where(F.col("is_active") & F.col("account_id").isNotNull())
        .select("account_id", "plan_id")
        .join(plan_mrr, "plan_id", "left")
        .groupBy("account_id")
        .agg(F.sum(F.coalesce(F.col("mrr"), _lit(0))).alias("mrr"))
    )


# ---------------------------------------------------------------- account score


def account_score_formula(E: Column, C: Column, D: Column, L: Column, T: Column, HP: Column,
                          R: Column, N: Column, mrr: Column) -> dict[str, Column]:
    """The six account scores from their signals (all defaulted except N)."""
    usage_part = _lit(0.8) * E + D
    adoption = _lit(5) * L / 3 + _lit(5) * D / 3
    p = F.coalesce((_lit(100) - N) / 200, _lit(0.5))
    q = F.coalesce((N + 100) / 2, _lit(50))
    return {
        "usage_score": cap(r2(usage_part + _lit(6) * C)),
        "cs_interaction_score": cap(r2(_lit(100) - 4 * T - 6 * HP - R / 7.2)),
        "product_adoption_score": cap(r2(adoption)),
        "nps_normalized": r2((N + 100) / 2),
        "churn_risk_score": cap(
            r2(
                _lit(40) * (1 - F.least(D / 30.0, _lit(1)))
                + _lit(30) * F.least(T / 5.0, _lit(1))
                + _lit(20) * p
                + _lit(10) * F.when(mrr < 100, 1).otherwise(0)
            )
        ),
        "health_score": r2(
            _lit(0.35) * cap(usage_part)
            + _lit(0.25) * cap(adoption)
            + _lit(0.2) * cap(_lit(100) - 4 * T)
            + _lit(0.2) * q
        ),
    }


def account_score(
    accounts: DataFrame,
    usage: DataFrame,
    logins: DataFrame,
    tickets: DataFrame,
    nps: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Usage, support, adoption, NPS, churn-risk and health score per account."""
    base = _ids(accounts, "account_id")
    joined = (
        base.join(usage_signals(usage, settings), "account_id", "left")
        .join(login_signals(logins, settings), "account_id", "left")
        .join(ticket_signals(tickets, settings), "account_id", "left")
        .join(nps_signals(nps, settings), "account_id", "left")
        .join(active_mrr(subscriptions, plans), "account_id", "left")
    )
    joined = _with_defaults(
        joined, {"E": 0, "C": 0, "D": 0, "L": 0, "T": 0, "HP": 0, "R": DEFAULT_RESOLUTION_HOURS, "mrr": 0.0}
    )
    s = account_score_formula(*(F.col(c) for c in ["E", "C", "D", "L", "T", "HP", "R", "N", "mrr"]))
    return joined.select(
        "account_id",
        F.col("mrr").cast("double").alias("mrr"),
        *[v.cast("double").alias(k) for k, v in s.items()],
        settings.now_col().alias("updated_at"),
    )


# ---------------------------------------------------------------- contact score


def contact_score(
    contacts: DataFrame, logins: DataFrame, usage: DataFrame, settings: Settings
) -> DataFrame:
    """Engagement, lifecycle and product-activity score per contact."""
    base = contacts.dropDuplicates(["contact_id"]).select("contact_id", "lifecycle_stage")
    ts = F.col("event_timestamp")
    usage_c = (
        settings.recent(usage, "event_timestamp", 30)
        .where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("E"), F.count_distinct(F.to_date(ts)).alias("D"))
    )
    joined = _with_defaults(
        base.join(login_signals(logins, settings, key="contact_id"), "contact_id", "left")
        .join(usage_c, "contact_id", "left"),
        {"L": 0, "E": 0, "D": 0},
    )
    stage = F.col("lifecycle_stage")
    lifecycle = F.lit(LIFECYCLE_OTHER)
    for name, points in reversed(list(LIFECYCLE_POINTS.items())):
        lifecycle = F.when(stage == name, F.lit(points)).otherwise(lifecycle)
    return joined.select(
        "contact_id",
        cap(r2(_lit(5) * F.col("L") + _lit(5) * F.col("D") / 3)).alias("contact_engagement_score"),
        lifecycle.cast("bigint").alias("lifecycle_score"),
        cap(r2(_lit(5) * F.col("E"))).alias("product_activity_score"),
        F.lit(settings.as_of_text).alias("updated_at"),
    )


# ---------------------------------------------------------------- lead score


def demographic_points(source: Column, medium: Column) -> Column:
    expr = F.when(source == REFERRAL_SOURCE, F.lit(REFERRAL_POINTS))
    for medium_name, points in MEDIUM_POINTS:
        expr = expr.when(medium == medium_name, F.lit(points))
    return expr.otherwise(F.lit(DEMOGRAPHIC_OTHER))


def lead_score(leads: DataFrame, touches: DataFrame | None, settings: Settings) -> DataFrame:
    """Behavioural (30-day touches), demographic and total score per lead.

    ``touches`` is the typed marketing-touch fact; without one every lead has
    zero touches.
    """
    base = leads.dropDuplicates(["lead_id"]).select("lead_id", "source", "utm_medium")
    if touches is not None:
        k = (
            settings.recent(touches, "touch_time", 30)
            .where(F.col("lead_id").isNotNull())
            .groupBy("lead_id")
            .agg(F.count(F.lit(1)).alias("K"))
        )
        base = _with_defaults(base.join(k, "lead_id", "left"), {"K": 0})
    else:
        base = base.withColumn("K", F.lit(0))
    behavioral = cap(r2(_lit(20) * F.col("K")))
    demo = demographic_points(F.col("source"), F.col("utm_medium"))
    return base.select(
        "lead_id",
        behavioral.alias("behavioral_score"),
        demo.cast("bigint").alias("demographic_score"),
        r2(_lit(0.6) * cap(_lit(20) * F.col("K")) + _lit(0.4) * demo).alias("total_score"),
        F.lit(settings.as_of_text).alias("updated_at"),
    )


# ---------------------------------------------------------------- account NPS


def account_nps(accounts: DataFrame, nps: DataFrame, settings: Settings) -> DataFrame:
    """Latest score ever, 90-day mean and promoter / detractor / passive counts.

    One pass over the responses: the all-time latest pick and the windowed
    figures are conditional aggregates of the same grouping.
    """
    score = F.col("score")
    in90 = settings.in_window(F.col("response_timestamp"), 90)
    promoter = in90 & (score >= 9)
    passive = in90 & (score >= 7) & (score <= 8)
    per_account = (
        nps.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.max_by(score, F.struct(F.col("response_timestamp"), F.col("nps_id"))).alias(
                "latest_nps_score"
            ),
            F.avg(F.when(in90, score)).alias("nps_90d_avg"),
            F.count_if(promoter).alias("promoter_count"),
            F.count_if(in90 & ~F.coalesce(promoter | passive, F.lit(False))).alias("detractor_count"),
            F.count_if(passive).alias("passive_count"),
        )
    )
    out = _with_defaults(
        _ids(accounts, "account_id").join(per_account, "account_id", "left"),
        {"promoter_count": 0, "detractor_count": 0, "passive_count": 0},
    )
    return out.select(
        "account_id",
        F.col("latest_nps_score").cast("bigint"),
        F.col("nps_90d_avg").cast("double"),
        F.col("promoter_count").cast("bigint"),
        F.col("detractor_count").cast("bigint"),
        F.col("passive_count").cast("bigint"),
        F.lit(settings.as_of_text).alias("updated_at"),
    )


# ---------------------------------------------------------------- deal health


def opportunity_health(
    opportunities: DataFrame,
    usage: DataFrame,
    scores: DataFrame,
    settings: Settings,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Age, engagement and account-health risks and a health score per deal.

    ``extra_columns`` carries further deal columns through, so the alert feed
    can be derived from the same rows without joining back on oppt_id.
    """
    recent = (
        settings.recent(usage, "event_timestamp", 30, clock=True)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.lit(True).alias("engaged"))
    )
    health = scores.select("account_id", F.col("health_score").alias("H"))
    age = F.datediff(F.to_date(settings.as_of_col()), F.to_date(F.col("created_at")))
    stage_risk = F.when(age > 60, 50).when(age > 30, 30).otherwise(10)
    engagement_risk = F.when(F.col("engaged").isNull(), 40).otherwise(0)
    # The deals meet one table of accounts, in a join that adaptive execution can split for a busy account.
    joined = opportunities.join(health.join(recent, "account_id", "full_outer"), "account_id", "left")
    joined = joined.withColumn("tisr", stage_risk).withColumn("er", engagement_risk)
    h = F.col("H")
    return joined.select(
        "oppt_id",
        "account_id",
        "stage_id",
        "owner_user_id",
        "amount",
        F.col("tisr").cast("bigint").alias("time_in_stage_risk"),
        F.col("er").cast("bigint").alias("engagement_risk"),
        F.coalesce((_lit(100) - h) * 0.2, _lit(30)).alias("account_health_risk"),
        r2(clamp(_lit(100) - F.col("tisr") - F.col("er") + _lit(0.2) * F.coalesce(h, _lit(0)))).alias(
            "health_score"
        ),
        settings.now_col().alias("updated_at"),
        *extra_columns,
    )


# ---------------------------------------------------------------- product adoption


def product_adoption(
    products: DataFrame, feature_adoption: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Thirty-day reach and intensity of each product across accounts.

    Uses are first counted per (product, account); a NULL account is its own
    group and joins the sum and mean but not the distinct count.  The share
    of all accounts uses one scalar subquery for the account total.
    """
    per_pair = (
        settings.recent(feature_adoption, "used_at", 30)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", "account_id")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    per_product = per_pair.groupBy("product_id").agg(
        F.count_distinct("account_id").alias("active_accounts_30d"),
        F.sum("uses").alias("total_uses_30d"),
        F.avg("uses").alias("avg_uses_per_account"),
    )
    all_accounts = accounts.agg(F.count_distinct("account_id").alias("n")).scalar()
    out = _with_defaults(
        _ids(products, "product_id").join(per_product, "product_id", "left"),
        {"active_accounts_30d": 0, "total_uses_30d": 0, "avg_uses_per_account": 0.0},
    )
    share = F.try_divide(F.col("active_accounts_30d").cast("double"), all_accounts)
    return out.select(
        "product_id",
        F.col("active_accounts_30d").cast("bigint"),
        F.col("total_uses_30d").cast("bigint"),
        F.col("avg_uses_per_account").cast("double"),
        r2(share * 100 * 0.6 + cap(F.col("avg_uses_per_account") * 10) * 0.4).alias("adoption_score"),
        F.lit(settings.as_of_text).alias("updated_at"),
    )


# ---------------------------------------------------------------- subscription health


def subscription_health(
    subscriptions: DataFrame,
    plans: DataFrame,
    billing: DataFrame,
    churn_events: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Billing recency, the account's churn events, price and renewal timing."""
    bills = (
        settings.recent(billing, "billing_date", 90)
        .where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.max("billing_date").alias("last_billing_date"),
            F.sum("amount").alias("billed"),
        )
    )
    churn = (
        settings.recent(churn_events, "event_date", 90)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("churn_n"))
    )
    plan_mrr = plans.select("plan_id", F.col("mrr").alias("p_mrr"))
    j = (
        subscriptions.join(plan_mrr, "plan_id", "left")
        .join(bills, "subscription_id", "left")
        .join(churn, "account_id", "left")
    )
    plan_mrr_c = F.coalesce(F.col("p_mrr"), _lit(0))
    billed = F.coalesce(F.col("billed"), _lit(0))
    churn_n = F.coalesce(F.col("churn_n"), F.lit(0))
    days = F.datediff(F.to_date(F.col("renewal_date")), F.to_date(settings.now_col()))
    no_bill = F.coalesce(F.col("bills"), F.lit(0)) == 0
    penalty = (
        _lit(50) * churn_n
        + F.when(no_bill, 30).otherwise(0)
        + F.when((plan_mrr_c < 50) & (billed == 0), 10).otherwise(0)
        + F.when(days <= 0, 50).otherwise(0)
    )
    return j.select(
        "subscription_id",
        "account_id",
        "plan_id",
        "is_active",
        plan_mrr_c.alias("plan_mrr"),
        "last_billing_date",
        billed.alias("billed_amount_90d"),
        churn_n.cast("bigint").alias("churn_events_last_90d"),
        days.cast("bigint").alias("days_to_renewal"),
        r2(clamp(_lit(100) - penalty)).alias("sub_health_score"),
        F.lit(settings.as_of_text).alias("updated_at"),
    )
