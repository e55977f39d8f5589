"""Activation feeds for operational tools: bands, buckets, next actions, alerts.

Bands follow one rule set: the first matching rule wins, ranges are
inclusive integers, and a NULL score matches nothing.  A score strictly
between two integer bands (69.33) therefore falls through to the default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.config import Settings
from revlens.functions.columns import band, flag, whole_days_between

STALLING_DAYS = 45
HIGH_VALUE_AMOUNT = 50000.0


def in_band(score: Column, lo: int, hi: int, contiguous: bool = False) -> Column:
    """``lo <= score <= hi`` on integers, or ``lo <= score < hi + 1`` when contiguous."""
    return (score >= lo) & (score < hi + 1) if contiguous else score.between(lo, hi)


def risk_band(score: Column, medium_from: int, contiguous: bool = False) -> Column:
    return band([(score >= 70, "high"), (in_band(score, medium_from, 69, contiguous), "medium")], "low")


def score_signals(contiguous: bool = False) -> list[Column]:
    """The signals that an account's scores alone decide."""
    risk, adoption = F.col("churn_risk_score"), F.col("product_adoption_score")
    return [
        risk_band(risk, 30, contiguous).alias("churn_risk"),
        band([(adoption >= 70, "strong"), (in_band(adoption, 30, 69, contiguous), "average")], "poor").alias("product_adoption_status"),
        flag((F.col("health_score") < 40) | (risk >= 70)).cast("bigint").alias("csm_alert_flag"),
    ]


def account_signals(scores: DataFrame, sub_health: DataFrame, contiguous: bool = False) -> DataFrame:
    """Churn-risk, adoption and renewal bands and a CSM alert flag per account.

    One row per subscription-health row of the account, or one row without
    any subscription.
    """
    j = scores.join(
        sub_health.select("account_id", "sub_health_score"), "account_id", "left"
    )
    sub = F.col("sub_health_score")
    return j.select(
        "account_id",
        *score_signals(contiguous),
        band([(sub < 40, "high"), (in_band(sub, 40, 69, contiguous), "medium")], "low").alias("renewal_risk"),
    )


def churn_risk_push(scores: DataFrame, churn_events: DataFrame, settings: Settings) -> DataFrame:
    """High / medium / low churn bucket per account, counting recent cancellations."""
    recent = (
        settings.recent(churn_events, "event_date", 90)
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    j = scores.select("account_id", "churn_risk_score").join(recent, "account_id", "left")
    risk = F.col("churn_risk_score")
    n = F.coalesce(F.col("n"), F.lit(0))
    return j.select(
        "account_id",
        band([((risk >= 70) | (n >= 2), "high"),
              (in_band(risk, 40, 69, settings.contiguous_bands), "medium")], "low").alias("risk_bucket"),
    )


def contact_engagement(
    contact_scores: DataFrame,
    contacts: DataFrame,
    logins: DataFrame,
    feature_adoption: DataFrame | None,
    settings: Settings,
) -> DataFrame:
    """Engagement level and next best action per contact.

    Feature use is an account-level signal: every contact of an account sees
    its account's 30-day feature uses.
    """
    people = contacts.dropDuplicates(["contact_id"]).select("contact_id", "account_id")
    recent_logins = (
        settings.recent(logins, "login_time", 30)
        .where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("logins"))
    )
    j = people.join(recent_logins, "contact_id", "left").join(
        contact_scores.select("contact_id", "product_activity_score"), "contact_id", "left"
    )
    if feature_adoption is not None:
        features = (
            feature_adoption.where(
                F.col("account_id").isNotNull() & settings.in_window(F.col("used_at"), 30)
            )
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("features"))
        )
        j = j.join(features, "account_id", "left")
    else:
        j = j.withColumn("features", F.lit(None).cast("bigint"))
    logins_n = F.coalesce(F.col("logins"), F.lit(0))
    features_n = F.coalesce(F.col("features"), F.lit(0))
    return j.select(
        "contact_id",
        band(
            [((logins_n >= 10) | (features_n >= 20), "high"), (in_band(logins_n, 3, 9), "medium")],
            "low",
        ).alias("engagement_level"),
        band(
            [(F.col("product_activity_score") < 30, "email"), (logins_n < 3, "call")], "demo"
        ).alias("next_best_action"),
    )


def lead_activation(lead_scores: DataFrame, contiguous: bool = False) -> DataFrame:
    """Hot / warm / cold status and product-qualified flag per lead."""
    total = F.col("total_score")
    return lead_scores.select(
        "lead_id",
        total.alias("lead_score"),
        band([(total >= 75, "hot"), (in_band(total, 40, 74, contiguous), "warm")], "cold").alias(
            "activation_status"
        ),
        flag((F.col("behavioral_score") >= 60) & (F.col("demographic_score") >= 50))
        .cast("bigint")
        .alias("pql_flag"),
    )


def alert_type(created_at: Column, closed_at: Column, amount: Column, health: Column,
               settings: Settings) -> Column:
    """First match: stalling open deal, high value, loss risk, else healthy."""
    age = whole_days_between(created_at, settings.as_of_col())
    return band(
        [
            (closed_at.isNull() & (age > STALLING_DAYS), "stalling"),
            (amount >= HIGH_VALUE_AMOUNT, "high_value"),
            (health < 40, "close_loss_risk"),
        ],
        "healthy",
    )


def opportunity_alerts(opportunities: DataFrame, deal_health: DataFrame, settings: Settings) -> DataFrame:
    """One alert type per deal.

    ``deal_health`` must carry ``oppt_id`` and ``health_score``; when it also
    carries the deal's ``created_at`` / ``closed_at`` / ``amount`` no join is
    needed (see :func:`revlens.plans.models.RevOpsModels`).
    """
    if {"created_at", "closed_at", "amount"} <= set(deal_health.columns):
        j = deal_health
    else:
        j = opportunities.select("oppt_id", "created_at", "closed_at", "amount").join(
            deal_health.select("oppt_id", "health_score"), "oppt_id", "left"
        )
    return j.select(
        "oppt_id",
        alert_type(F.col("created_at"), F.col("closed_at"), F.col("amount"), F.col("health_score"), settings)
        .alias("alert_type"),
    )
