"""Declared schemas of the nineteen landed sources and their typed form.

Each conformed table is a list of output columns ``(name, source column,
kind)``.  Kinds: ``str`` passes text through unchanged, ``ts`` / ``dbl`` /
``long`` / ``bool`` cast strictly, ``min`` / ``sec`` parse landed text time to
the minute or to the second.  The raw form of a ``min`` / ``sec`` column is
text; every other raw column already has its target type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Spec = list[tuple[str, str, str]]


def _plain(*cols: str, **kinds: str) -> Spec:
    return [(c, c, kinds.get(c, "str")) for c in cols]


CONFORMED: dict[str, Spec] = {
    "accounts": _plain(
        "account_id", "geo_id", "account_name", "domain", "industry", "company_size",
        "crm_owner_id", "lifecycle_stage", "created_at", "updated_at",
        created_at="ts", updated_at="ts",
    ),
    "contacts": _plain(
        "contact_id", "account_id", "geo_id", "email", "phone", "job_title", "role",
        "lifecycle_stage", "created_at", "updated_at",
        created_at="ts", updated_at="ts",
    ),
    "leads": _plain(
        "lead_id", "geo_id", "email", "source", "utm_campaign", "utm_medium", "created_at",
        "updated_at", "is_converted", "converted_account_id",
        created_at="ts", updated_at="ts", is_converted="bool",
    ),
    "opportunities": _plain(
        "oppt_id", "account_id", "geo_id", "stage_id", "owner_user_id", "amount",
        "created_at", "closed_at",
        amount="dbl", created_at="ts", closed_at="ts",
    ),
    "subscriptions": _plain(
        "subscription_id", "account_id", "geo_id", "plan_id", "renewal_date", "is_active",
        renewal_date="ts", is_active="bool",
    ),
    "plans": _plain("plan_id", "plan_name", "billing_cycle", "mrr", mrr="dbl"),
    "billing_events": _plain(
        "billing_id", "account_id", "subscription_id", "geo_id", "amount", "billing_date",
        amount="dbl", billing_date="ts",
    ),
    "churn_events": _plain(
        "churn_event_id", "account_id", "geo_id", "event_date", "reason", event_date="ts",
    ),
    "usage_events": _plain(
        "event_id", "account_id", "contact_id", "subscription_id", "geo_id", "event_type",
        "event_name", "event_timestamp",
        event_timestamp="min",
    ) + [("event_timestamp_ts", "event_timestamp", "min")],
    "login_events": _plain(
        "login_event_id", "contact_id", "account_id", "geo_id", "login_time", login_time="min",
    ) + [("login_time_ts", "login_time", "min")],
    "support_tickets": _plain(
        "ticket_id", "account_id", "contact_id", "agent_user_id", "geo_id", "ticket_status",
        "ticket_priority", "ticket_channel", "created_at", "closed_at",
        created_at="sec", closed_at="sec",
    ) + [("created_at_ts", "created_at", "sec")],
    "nps_responses": _plain(
        "nps_id", "contact_id", "account_id", "geo_id", "score", "comment",
        "response_timestamp",
        score="long", response_timestamp="sec",
    ) + [("response_timestamp_ts", "response_timestamp", "sec")],
    "feature_adoption": _plain(
        "feature_event_id", "account_id", "product_id", "geo_id", "feature_name", "used_at",
        used_at="min",
    ) + [("used_at_ts", "used_at", "min")],
    # The touch id lands as touch_id and is published as feature_event_id,
    # the name the downstream models use.
    "marketing_touches": [
        ("feature_event_id", "touch_id", "str"),
        ("lead_id", "lead_id", "str"),
        ("geo_id", "geo_id", "str"),
        ("channel", "channel", "str"),
        ("touch_time", "touch_time", "sec"),
        ("touch_time_ts", "touch_time", "sec"),
    ],
    "geos": _plain("geo_id", "country", "region"),
    "users": _plain("user_id", "geo_id", "full_name", "email", "team", "role"),
    "products": _plain("product_id", "product_name"),
    "opportunity_stages": _plain("stage_id", "stage_name"),
    "dates": _plain("date_id", "full_date", full_date="ts"),
    # The CRM's export of lookup seeds: geographies, staff and deal stages in one table.
    "crm_lookups": _plain("lookup_id", "lookup", "name", "geo_id", "country", "region", "email", "team", "role"),
}

# The twelve transactional extracts; the remaining sources are seeds or are
# not landed in every installation.
RAW_TABLE_NAMES = [
    "accounts", "contacts", "leads", "opportunities", "subscriptions", "plans",
    "billing_events", "churn_events", "usage_events", "login_events", "support_tickets",
    "nps_responses",
]

# Every source that can land as extracts.
LANDED_TABLE_NAMES = [*RAW_TABLE_NAMES, "feature_adoption", "marketing_touches", "products", "crm_lookups"]

# What tells the versions of a record apart: the latest change counts, and a closed deal or ticket
# supersedes its open row.  Events never change.
VERSION_COLUMN = {
    "accounts": "updated_at", "contacts": "updated_at", "leads": "updated_at",
    "opportunities": "closed_at", "support_tickets": "closed_at",
}

# Seeds shipped as header CSV files.
SEED_TABLE_NAMES = ["geos", "users", "products", "opportunity_stages"]

# Event time column each fact is laid out by (partitioned on its UTC date).
FACT_DATE_COLUMN = {
    "billing_events": "billing_date",
    "churn_events": "event_date",
    "usage_events": "event_timestamp",
    "login_events": "login_time",
    "support_tickets": "created_at",
    "nps_responses": "response_timestamp",
    "feature_adoption": "used_at",
    "marketing_touches": "touch_time",
}

TYPED: dict[str, DataType] = {
    "str": StringType(),
    "ts": TimestampType(),
    "dbl": DoubleType(),
    "long": LongType(),
    "bool": BooleanType(),
    "min": TimestampType(),
    "sec": TimestampType(),
}

RAW: dict[str, DataType] = {**TYPED, "min": StringType(), "sec": StringType()}


def raw_schema(table: str) -> StructType:
    """The declared schema of a landed extract (text times as strings)."""
    seen: dict[str, DataType] = {}
    for _, source, kind in CONFORMED[table]:
        seen.setdefault(source, RAW[kind])
    return StructType([StructField(name, dtype, True) for name, dtype in seen.items()])


def typed_schema(table: str) -> StructType:
    """The schema of the conformed table."""
    return StructType([StructField(out, TYPED[kind], True) for out, _, kind in CONFORMED[table]])


def id_column(table: str) -> str:
    return CONFORMED[table][0][1]
