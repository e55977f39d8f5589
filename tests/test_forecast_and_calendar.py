"""Queries without reference SQL, checked against brute-force versions.

Billing rows below are made up for the tests.
"""

import os
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import batch
from revlens.config import Settings
from revlens.operators.conform import calendar
from revlens.plans import predictive
from tests.tables import typed


def test_revenue_forecast_matches_least_squares(spark):
    bills = [
        {"billing_id": "b1", "account_id": "a1", "amount": 100, "billing_date": "2023-03-05 00:00:00"},
        {"billing_id": "b2", "account_id": "a1", "amount": 150, "billing_date": "2023-06-05 00:00:00"},
        {"billing_id": "b3", "account_id": "a1", "amount": 50, "billing_date": "2023-06-20 00:00:00"},
        {"billing_id": "b4", "account_id": "a1", "amount": 260, "billing_date": "2023-11-05 00:00:00"},
        {"billing_id": "b5", "account_id": "a2", "amount": 40, "billing_date": "2023-12-01 00:00:00"},
        {"billing_id": "b6", "account_id": "a3", "amount": 999, "billing_date": "2022-06-01 00:00:00"},
        {"billing_id": "b8", "account_id": "a4", "amount": 999, "billing_date": "2022-06-01 00:00:00"},
        {"billing_id": "b7", "account_id": None, "amount": 5, "billing_date": "2023-10-01 00:00:00"},
    ]
    subs = [{"subscription_id": "s1", "account_id": "a2", "plan_id": "p", "is_active": True},
            {"subscription_id": "s3", "account_id": "a3", "plan_id": "p", "is_active": True}]
    plans = [{"plan_id": "p", "plan_name": "x", "billing_cycle": "monthly", "mrr": 99}]
    out = predictive.revenue_forecast(
        typed(spark, "billing_events", bills), typed(spark, "subscriptions", subs), typed(spark, "plans", plans),
        Settings())
    got = {(r.account_id, r.forecast_month): r.forecast_amount for r in out.collect()}
    # a1: billed months at x = months since 2023-01 (history of 12 months back from 2024-01).
    x = np.array([2.0, 5.0, 10.0])
    y = np.array([100.0, 200.0, 260.0])
    slope, intercept = np.polyfit(x, y, 1)
    for step, month in enumerate([date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)], start=1):
        assert got[("a1", month)] == pytest.approx(max(intercept + slope * (11 + step), 0.0))
        assert got[("a2", month)] == pytest.approx(99.0)   # one bill: mean 40/12, floored at MRR
        assert got[("a3", month)] == pytest.approx(99.0)   # no bill in the window: recurring floor
        assert got[("a4", month)] == 0.0   # only old bills and no subscription
    assert {k[0] for k in got} == {"a1", "a2", "a3", "a4"}
    total = {r.forecast_month: r.forecast_amount for r in predictive.total_revenue_forecast(out).collect()}
    assert total[date(2024, 1, 1)] == pytest.approx(sum(v for (a, m), v in got.items() if m == date(2024, 1, 1)))


def test_calendar_spans_every_day(spark, data_root):
    folder = os.path.join(data_root, "odd")
    billing = batch.conform_billing(spark, folder)
    lo, hi = billing.agg(F.min(F.to_date("billing_date")), F.max(F.to_date("billing_date"))).first()
    days = calendar(billing, "billing_date").collect()
    assert len(days) == (hi - lo).days + 1
    expected = {(lo + timedelta(days=i)).strftime("%Y%m%d") for i in range(len(days))}
    assert {r.date_id for r in days} == expected


def test_expansion_propensity_scores_each_account_once(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = batch.expansion_propensity(spark, folder)
    n = batch.conform_accounts(spark, folder).select("account_id").distinct().count()
    assert out.count() == n == out.select("account_id").distinct().count()
    assert out.where((F.col("expansion_probability") < 0) | (F.col("expansion_probability") > 1)).count() == 0
