"""Approximate counts against exact ones; learned models against held-out labels."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens import batch
from revlens.plans.scores import usage_signals


def auc(labels, scores) -> float:
    """ROC AUC by ranks (ties share their mean rank)."""
    df = pd.DataFrame({"y": labels, "s": scores})
    df["r"] = df["s"].rank()
    pos = df[df.y == 1]
    n_pos, n_neg = len(pos), len(df) - len(pos)
    return (pos.r.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_approx_active_contacts_within_five_percent(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    m = batch.models(spark, folder)
    signals = usage_signals(m.core.usage, m.settings)
    exact = {r.account_id: (r.C, r.D) for r in m.account_score.select("account_id").join(
        signals, "account_id", "left").fillna(0).collect()}
    est = batch.approx_active_contacts(spark, folder).collect()
    assert len(est) == len(exact)
    for r in est:
        c, d = exact[r.account_id]
        for value, target in ((r.active_contacts_30d, c), (r.active_days_30d, d)):
            assert (value == 0) if target == 0 else abs(value - target) <= 0.05 * target


def test_approx_monthly_active_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    usage = batch.conform_usage_events(spark, folder).where(F.col("event_timestamp").isNotNull())
    exact = {r.m: (r.a, r.p) for r in usage.groupBy(F.trunc(F.to_date("event_timestamp"), "month").alias("m")).agg(
        F.count_distinct("account_id").alias("a"), F.count_distinct("contact_id").alias("p")).collect()}
    est = batch.approx_monthly_active(spark, folder).collect()
    assert {r.month for r in est} == set(exact)
    for r in est:
        a, p = exact[r.month]
        assert abs(r.active_accounts - a) <= 0.05 * a and abs(r.active_contacts - p) <= 0.05 * p


def test_churn_propensity_holdout_auc_and_determinism(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = batch.churn_propensity(spark, folder)
    labels = batch.churn_labels(spark, folder).select("account_id", "churn_label")
    rows = scored.join(labels, "account_id").collect()
    assert len(rows) == batch.conform_accounts(spark, folder).select("account_id").distinct().count()
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    held = [r for r in rows if r.in_holdout]
    assert 0.1 < len(held) / len(rows) < 0.3
    assert auc([r.churn_label for r in held], [r.churn_probability for r in held]) >= 0.70
    again = {r.account_id: r.churn_probability for r in batch.churn_propensity(spark, folder).collect()}
    assert all(abs(again[r.account_id] - r.churn_probability) < 1e-9 for r in rows)


def test_lead_conversion_holdout_auc(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = batch.lead_conversion_propensity(spark, folder)
    leads = batch.conform_leads(spark, folder).dropDuplicates(["lead_id"]).select("lead_id", "is_converted")
    rows = scored.join(leads, "lead_id").collect()
    assert len(rows) == leads.count()
    held = [r for r in rows if r.in_holdout]
    assert all(r.is_converted is not None for r in held)
    assert auc([int(r.is_converted) for r in held], [r.conversion_probability for r in held]) >= 0.60


def test_segmentation_and_forecast_cover_every_account(spark, data_root):
    folder = os.path.join(data_root, "odd")
    n = batch.conform_accounts(spark, folder).select("account_id").distinct().count()
    seg = batch.account_segmentation(spark, folder)
    assert seg.count() == n and seg.select("account_id").distinct().count() == n
    fc = batch.revenue_forecast(spark, folder)
    assert fc.where(F.col("forecast_amount") < 0).count() == 0
    assert fc.groupBy("account_id").count().where(F.col("count") != 3).count() == 0


def test_expansion_propensity_holdout_auc(spark, data_root):
    from revlens.plans import predictive

    m = batch.models(spark, os.path.join(data_root, "sf0.1"))
    c = m.core
    train, _ = predictive.expansion_training_frame(
        c.current_accounts, c.usage, c.logins, c.billing, c.subscriptions, c.plans, m.settings)
    # Score the backdated rows themselves: features 90 days before the
    # reporting date, label = billing grew over the following 90 days.
    scored = predictive.expansion_propensity(train, train)
    rows = scored.join(train.select("account_id", "expanded"), "account_id").collect()
    held = [r for r in rows if r.in_holdout]
    assert auc([r.expanded for r in held], [r.expansion_probability for r in held]) >= 0.60


def test_segmentation_is_repeatable(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = {r.account_id: r.segment for r in batch.account_segmentation(spark, folder).collect()}
    again = {r.account_id: r.segment for r in batch.account_segmentation(spark, folder).collect()}
    assert first == again
    assert 2 <= len(set(first.values())) <= 5
