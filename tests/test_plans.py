"""Plan checks: every model stays in JVM expressions, joins on keys, keeps
windows partitioned, and pushes filters and column pruning into the scans."""

import os
import re

import pytest

from revlens import batch

MODELS = [
    "account_score", "contact_score", "lead_score", "account_nps", "opportunity_health",
    "subscription_health", "activation_cohort", "churn_labels", "expansion_cohort",
    "monthly_funnel", "customer_360", "customer_360_single_grain", "account_signals",
    "churn_risk_push", "contact_engagement", "lead_activation", "opportunity_alerts",
    "activation_conversion_funnel", "engagement_usage", "executive_metrics",
    "executive_dashboard", "revenue_expansion", "account_score_history", "key_uniqueness_audit",
    "orphan_key_audit", "source_freshness", "validate_raw_sources", "dedupe_usage_events",
    "merge_account_versions", "approx_active_contacts", "approx_monthly_active", "owner_pipeline",
    "renewal_calendar",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin", "collect_list", "collect_set"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_plan_shape(spark, data_root, name):
    text = plan_text(getattr(batch, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plan contains {node}"
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", text):
        assert spec.strip(), f"{name} has a window without partitioning"


def test_window_filters_reach_the_scan(spark, data_root):
    text = plan_text(batch.subscription_health(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in text.splitlines() if "billing_events" in line and "FileScan" in line]
    assert scan and "GreaterThanOrEqual(billing_date" in scan[0]


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(batch.account_score(spark, os.path.join(data_root, "sf0.001")))
    usage_scan = [line for line in text.splitlines() if "usage_events.parquet" in line][0]
    schema = re.search(r"ReadSchema: struct<(.*?)>", usage_scan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"account_id", "contact_id", "event_timestamp"}
