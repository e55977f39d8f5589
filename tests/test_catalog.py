"""Tables published by name, their column profile, and the subscription summary of the single-row profile."""

import os

import pyarrow.parquet as pq

from revlens import batch
from revlens.plans.models import RevOpsModels
from revlens.sources.catalog import publish
from revlens.sources.schemas import LANDED_TABLE_NAMES
from revlens.testing import normalise
from tests.tables import core, typed


def test_dictionary_equals_plain_counting(spark, data_root):
    folder = os.path.join(data_root, "odd")
    expected = []
    for table in LANDED_TABLE_NAMES:
        columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
        for name, values in columns.items():
            known = [v for v in values if v is not None]
            longest = max((len(v) for v in known if isinstance(v, str)), default=None)
            expected.append([f"raw.{table}", name, len(values), len(values) - len(known), len(set(known)), longest])
    found = batch.data_dictionary(spark, folder).collect()
    assert normalise((*r[:2], *r[3:]) for r in found) == normalise(expected)
    assert {r.data_type for r in found} == {"string", "bigint", "double", "boolean", "timestamp"}


def test_another_session_reads_by_name_and_publishing_replaces(spark, scratch_dir):
    rows = typed(spark, "products", [{"product_id": "1"}, {"product_id": "2"}])
    publish(rows, "shop.products", scratch_dir)
    publish(spark.table("shop.products").where("product_id = '2'"), "spark_catalog.shop.products", scratch_dir)
    assert [r.product_id for r in spark.newSession().table("shop.products").collect()] == ["2"]


def test_one_profile_row_sums_up_the_subscriptions(spark):
    subscriptions = [
        {"subscription_id": "s", "account_id": "a", "renewal_date": "2024-01-11 00:00:00", "is_active": True},
        {"subscription_id": "t", "account_id": "a", "renewal_date": "2023-12-01 00:00:00", "is_active": True},
    ]
    models = RevOpsModels(core(spark, accounts=[{"account_id": "a"}, {"account_id": "b"}], subscriptions=subscriptions))
    lowest = min(r.sub_health_score for r in models.subscription_health.collect())
    rows = models.customer_360_single_grain.select("account_id", "subscriptions", "lowest_sub_health_score", "days_to_next_renewal").collect()
    assert {tuple(r) for r in rows} == {("a", 2, lowest, 10), ("b", 0, None, None)}
