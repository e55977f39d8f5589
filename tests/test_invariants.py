"""Invariants over the real tables: partitioning does not change results,
funnel totals equal their sources, joins multiply rows as documented."""

import os

from pyspark.sql import functions as F

from revlens import batch
from revlens.testing import normalise


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    folder = os.path.join(data_root, "odd")
    names = ["account_score", "monthly_funnel", "engagement_usage", "expansion_cohort", "account_nps"]
    before = {n: normalise(getattr(batch, n)(spark, folder).collect()) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: normalise(getattr(batch, n)(spark, folder).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_funnel_totals_equal_their_sources(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    funnel = batch.monthly_funnel(spark, folder).agg(
        *[F.sum(c).alias(c) for c in ["leads", "contacts", "accounts", "activations"]]).first()
    assert funnel.leads == batch.conform_leads(spark, folder).select("lead_id").distinct().count()
    assert funnel.contacts == batch.conform_contacts(spark, folder).select("contact_id").distinct().count()
    assert funnel.accounts == batch.conform_accounts(spark, folder).select("account_id").distinct().count()
    assert funnel.activations == batch.activation_cohort(spark, folder).where("activated").count()


def test_profile_repeats_once_per_subscription(spark, data_root):
    folder = os.path.join(data_root, "odd")
    subs = batch.conform_subscriptions(spark, folder).groupBy("account_id").count()
    accounts = batch.merge_account_versions(spark, folder).select("account_id")
    expected = accounts.join(subs, "account_id", "left").agg(
        F.sum(F.greatest(F.coalesce(F.col("count"), F.lit(0)), F.lit(1)))).first()[0]
    assert batch.customer_360(spark, folder).count() == expected
    assert batch.account_signals(spark, folder).count() == expected
    assert batch.customer_360_single_grain(spark, folder).count() == accounts.count()


def test_history_snapshot_equals_bounded_score(spark, data_root):
    from datetime import datetime

    from pyspark.sql import functions as F

    from revlens.config import Settings
    from revlens.plans.models import RevOpsModels

    folder = os.path.join(data_root, "odd")
    snap = batch.account_score_history(spark, folder).where(F.col("snapshot_date") == datetime(2024, 1, 1))
    m = RevOpsModels(batch.models(spark, folder).core, Settings(window_end_exclusive=True))
    created = m.core.accounts.where(F.col("created_at") < datetime(2024, 1, 1)).select("account_id").distinct()
    direct = m.account_score.join(created, "account_id", "left_semi").drop("updated_at")
    cols = [c for c in direct.columns]
    assert normalise(snap.select(*cols).collect()) == normalise(direct.select(*cols).collect())
