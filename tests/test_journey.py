"""Customers linked through shared accounts and emails, and their funnel."""

import os
import random
from collections import defaultdict

from revlens import batch
from revlens.operators.linking import linked_groups
from revlens.plans.journey import customer_journey_funnel, customers
from revlens.testing import normalise
from tests.tables import typed


def grouped(pairs) -> dict:
    """Smallest member of each value's group, by merging sets."""
    group = {}
    for a, b in pairs:
        if a is not None and b is not None:
            merged = group.get(a, {a}) | group.get(b, {b})
            group.update((v, merged) for v in merged)
    return {v: min(g) for v, g in group.items()}


def test_groups_equal_merged_sets(spark):
    chance = random.Random(2)
    pairs = [(f"{chance.randrange(900):03}", f"{chance.randrange(900):03}") for _ in range(420)]
    pairs += [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)] + [("hub", f"s{i}") for i in range(200)] + [("x", "x"), ("x", None), (None, None)]
    found = linked_groups(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r.value: r.root for r in found} == grouped(pairs) and len(found) == len(grouped(pairs))


def test_chains_and_stages(spark):
    leads = typed(spark, "leads", [
        {"lead_id": "1", "email": " Ann@x.io", "created_at": "2023-05-09 00:00:00"}, {"lead_id": "2", "converted_account_id": "A", "created_at": "2023-04-30 00:00:00"},
        {"lead_id": "3", "email": " ", "created_at": "2023-05-02 00:00:00"}, {"lead_id": "4", "email": "bob@x.io"}, {"lead_id": "5", "converted_account_id": "gone"},
    ])
    contacts = typed(spark, "contacts", [{"contact_id": "c", "email": "ann@X.io ", "account_id": "A"}, {"contact_id": "d", "email": "BOB@x.io"}, {"contact_id": "e", "email": " "}])
    accounts = typed(spark, "accounts", [{"account_id": "A"}, {"account_id": "B"}])
    activation = spark.createDataFrame([("A", True), ("B", True)], "account_id string, activated boolean")
    expansion = spark.createDataFrame([("B",), (None,)], "account_id string")
    rows = customer_journey_funnel(customers(leads, contacts, accounts), activation, expansion).collect()
    # Leads 1 and 2 are one customer, through contact c and account A; its first lead is of April.
    assert {(str(r.month), *tuple(r)[1:]) for r in rows} == {("2023-04-01", 1, 1, 1, 1, 0), ("2023-05-01", 1, 0, 0, 0, 0), ("None", 2, 1, 0, 0, 0)}


def test_equals_plain_counting(spark, data_root):
    folder = os.path.join(data_root, "odd")
    m = batch.models(spark, folder)
    ids = {"lead": ("leads", "lead_id", "converted_account_id"), "contact": ("contacts", "contact_id", "account_id"), "account": ("current_accounts", "account_id", "account_id")}
    keys, created = {}, {}
    for kind, (table, key, account) in ids.items():
        for r in getattr(m.core, table).collect():
            email = (r.email or "").strip(" ").lower() if kind != "account" else ""
            keys[kind, r[key]] = [f"a{r[account]}" if r[account] else None, f"e{email}" if email else None]
            created[kind, r[key]] = r.created_at
    root = grouped([tuple(k) for k in keys.values()])
    members = defaultdict(list)
    for record, own in keys.items():
        key = own[0] or own[1]
        members[root.get(key, key) or record].append(record)
    activated = {r.account_id for r in m.activation_cohort.where("activated").collect()}
    expanded = {r.account_id for r in m.expansion_cohort.collect()}
    expected = defaultdict(lambda: [0] * 5)
    for records in members.values():
        kinds, accounts = {k for k, _ in records}, {i for k, i in records if k == "account"}
        if "lead" in kinds:
            month = min((created[r].date().replace(day=1) for r in records if r[0] == "lead" and created[r]), default=None)
            for stage, reached in enumerate([True, "contact" in kinds, accounts, accounts & activated, accounts & expanded]):
                if not reached:
                    break
                expected[month][stage] += 1
    assert normalise(batch.customer_journey_funnel(spark, folder).collect()) == normalise((m, *c) for m, c in expected.items())
