"""Lead routing, product recommendations and dated scores, which SQL does not state."""

import os
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from revlens import batch
from revlens.plans.marketing import lead_routing
from revlens.testing import normalise
from tests.tables import typed


def test_leads_are_spread_evenly_within_regions(spark):
    geos = typed(spark, "geos", [{"geo_id": "g1", "region": "NA"}, {"geo_id": "g2", "region": "EU"}, {"geo_id": "g3", "region": "APAC"}])
    users = typed(spark, "users", [
        {"user_id": "a", "geo_id": "g1", "team": "Sales"}, {"user_id": "b", "geo_id": "g1", "team": "Sales"},
        {"user_id": "c", "geo_id": "g2", "team": "Sales"}, {"user_id": "d", "geo_id": "g2", "team": "sales"},
        {"user_id": "e", "team": "Sales"},
    ])
    places = ["g1", "g2", "g3", None, "unknown"]
    rows = [{"lead_id": f"l{i}", "geo_id": places[i % 5], "is_converted": [None, False][i % 2]} for i in range(505)]
    leads = typed(spark, "leads", rows + rows[:9] + [{"lead_id": "won", "geo_id": "g1", "is_converted": True}])
    loads = defaultdict(Counter)
    for lead in lead_routing(leads, geos, users).collect():
        loads[lead.region if lead.region in ("NA", "EU") else None][lead.owner_user_id] += 1
    assert set(loads["NA"]) == {"a", "b"} and set(loads["EU"]) == {"c"} and set(loads[None]) == {"a", "b", "c", "e"}
    assert sum(sum(load.values()) for load in loads.values()) == 505
    assert all(max(load.values()) - min(load.values()) <= 1 for load in loads.values())
    unowned = lead_routing(leads, geos, users.where("team = 'sales'")).collect()
    assert len(unowned) == 505 and all(lead.owner_user_id is None for lead in unowned)


def test_recommendations_foresee_first_uses(spark, data_root):
    folder, as_of = os.path.join(data_root, "sf0.1"), datetime(2023, 12, 1)
    found = defaultdict(list)
    for row in batch.product_recommendations(spark, folder, as_of).orderBy("account_id", "rank").collect():
        found[row.account_id].append(row)
    first = batch.conform_feature_adoption(spark, folder).where("used_at IS NOT NULL").groupBy("account_id", "product_id").agg(F.min("used_at").alias("t"))
    known = {r.product_id for r in batch._raw(spark, folder, "products").collect()}
    before, later = defaultdict(set), []
    for row in first.where("account_id IS NOT NULL").collect():
        if row.product_id in known:
            before[row.account_id].add(row.product_id) if row.t < as_of else later.append(row)
    for account, rows in found.items():
        products = {r.product_id for r in rows}
        assert len(products) == len(rows) == min(3, len(known - before[account])) and not products & before[account]
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    pairs = [r for r in later if before[r.account_id] and r.account_id in found]
    hits = sum(r.product_id in {s.product_id for s in found[r.account_id]} for r in pairs)
    assert len(pairs) >= 500 and hits / len(pairs) >= 0.55, (hits, len(pairs))


def test_dated_scores_equal_the_history(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    dated = batch.account_score_as_of(spark, folder, datetime(2023, 11, 1)).drop("updated_at")
    history = batch.account_score_history(spark, folder).where("snapshot_date = '2023-11-01'").drop("snapshot_date")
    assert normalise(dated.collect()) == normalise(history.collect())
