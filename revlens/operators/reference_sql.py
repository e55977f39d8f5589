"""DuckDB SQL stating what the conform, de-duplication, merge and audit
queries return, over the landed tables registered as views under their
names.  Tests run these beside the Spark queries and compare the rows.

Landed timestamps are read as UTC; text times are parsed with one- or
two-digit fields.
"""

from __future__ import annotations

MIN = "'%Y-%m-%d %H:%M'"
SEC = "'%Y-%m-%d %H:%M:%S'"


def utc(c: str) -> str:
    return f"timezone('UTC', {c})"


def text_time(c: str, fmt: str) -> str:
    return f"strptime({c}, {fmt})"


TYPED_ACCOUNTS = f"""
SELECT account_id, geo_id, account_name, domain, industry, company_size, crm_owner_id,
       lifecycle_stage, {utc('created_at')} AS created_at, {utc('updated_at')} AS updated_at
FROM accounts"""

TYPED_CONTACTS = f"""
SELECT contact_id, account_id, geo_id, email, phone, job_title, role, lifecycle_stage,
       {utc('created_at')} AS created_at, {utc('updated_at')} AS updated_at
FROM contacts"""

TYPED_LEADS = f"""
SELECT lead_id, geo_id, email, source, utm_campaign, utm_medium, {utc('created_at')} AS created_at,
       {utc('updated_at')} AS updated_at, CAST(is_converted AS BOOLEAN) AS is_converted,
       converted_account_id
FROM leads"""

TYPED_OPPORTUNITIES = f"""
SELECT oppt_id, account_id, geo_id, stage_id, owner_user_id, CAST(amount AS DOUBLE) AS amount,
       {utc('created_at')} AS created_at, {utc('closed_at')} AS closed_at
FROM opportunities"""

TYPED_SUBSCRIPTIONS = f"""
SELECT subscription_id, account_id, geo_id, plan_id, {utc('renewal_date')} AS renewal_date,
       CAST(is_active AS BOOLEAN) AS is_active
FROM subscriptions"""

TYPED_PLANS = """
SELECT plan_id, plan_name, billing_cycle, CAST(mrr AS DOUBLE) AS mrr FROM plans"""

TYPED_BILLING = f"""
SELECT billing_id, account_id, subscription_id, geo_id, CAST(amount AS DOUBLE) AS amount,
       {utc('billing_date')} AS billing_date
FROM billing_events"""

TYPED_CHURN_EVENTS = f"""
SELECT churn_event_id, account_id, geo_id, {utc('event_date')} AS event_date, reason
FROM churn_events"""

TYPED_USAGE = f"""
SELECT event_id, account_id, contact_id, subscription_id, geo_id, event_type, event_name,
       {text_time('event_timestamp', MIN)} AS event_timestamp,
       {text_time('event_timestamp', MIN)} AS event_timestamp_ts
FROM usage_events"""

TYPED_LOGINS = f"""
SELECT login_event_id, contact_id, account_id, geo_id,
       {text_time('login_time', MIN)} AS login_time, {text_time('login_time', MIN)} AS login_time_ts
FROM login_events"""

TYPED_TICKETS = f"""
SELECT ticket_id, account_id, contact_id, agent_user_id, geo_id, ticket_status, ticket_priority,
       ticket_channel, {text_time('created_at', SEC)} AS created_at,
       {text_time('closed_at', SEC)} AS closed_at, {text_time('created_at', SEC)} AS created_at_ts
FROM support_tickets"""

TYPED_NPS = f"""
SELECT nps_id, contact_id, account_id, geo_id, CAST(score AS BIGINT) AS score, comment,
       {text_time('response_timestamp', SEC)} AS response_timestamp,
       {text_time('response_timestamp', SEC)} AS response_timestamp_ts
FROM nps_responses"""

TYPED = {
    "accounts": TYPED_ACCOUNTS,
    "contacts": TYPED_CONTACTS,
    "leads": TYPED_LEADS,
    "opportunities": TYPED_OPPORTUNITIES,
    "subscriptions": TYPED_SUBSCRIPTIONS,
    "plans": TYPED_PLANS,
    "billing_events": TYPED_BILLING,
    "churn_events": TYPED_CHURN_EVENTS,
    "usage_events": TYPED_USAGE,
    "login_events": TYPED_LOGINS,
    "support_tickets": TYPED_TICKETS,
    "nps_responses": TYPED_NPS,
}

# The conform queries are the typed tables themselves.
CONFORM_SQL = {
    "conform_accounts": TYPED_ACCOUNTS,
    "conform_contacts": TYPED_CONTACTS,
    "conform_leads": TYPED_LEADS,
    "conform_opportunities": TYPED_OPPORTUNITIES,
    "conform_subscriptions": TYPED_SUBSCRIPTIONS,
    "conform_plans": TYPED_PLANS,
    "conform_billing": TYPED_BILLING,
    "conform_churn_events": TYPED_CHURN_EVENTS,
    "conform_usage_events": TYPED_USAGE,
    "conform_logins": TYPED_LOGINS,
    "conform_tickets": TYPED_TICKETS,
    "conform_nps": TYPED_NPS,
}

DEDUPE_USAGE_EVENTS_SQL = f"""
SELECT DISTINCT * FROM ({TYPED_USAGE}) t"""

MERGE_ACCOUNT_VERSIONS_SQL = f"""
SELECT DISTINCT * FROM ({TYPED_ACCOUNTS}) a
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1"""

ID_COLUMNS = {
    "accounts": "account_id", "contacts": "contact_id", "leads": "lead_id",
    "opportunities": "oppt_id", "subscriptions": "subscription_id", "plans": "plan_id",
    "billing_events": "billing_id", "churn_events": "churn_event_id", "usage_events": "event_id",
    "login_events": "login_event_id", "support_tickets": "ticket_id", "nps_responses": "nps_id",
}


def _key_uniqueness(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS total_rows,
       (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows"""


KEY_UNIQUENESS_AUDIT_SQL = "\nUNION ALL".join(_key_uniqueness(t, k) for t, k in ID_COLUMNS.items())

RELATIONS = [
    *[(c, "account_id", "accounts", "account_id") for c in (
        "contacts", "subscriptions", "billing_events", "churn_events", "usage_events",
        "login_events", "support_tickets", "nps_responses", "opportunities")],
    *[(c, "contact_id", "contacts", "contact_id") for c in (
        "usage_events", "login_events", "support_tickets", "nps_responses")],
    ("subscriptions", "plan_id", "plans", "plan_id"),
    ("billing_events", "subscription_id", "subscriptions", "subscription_id"),
    ("usage_events", "subscription_id", "subscriptions", "subscription_id"),
]


def _orphans(child: str, col: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE {col} IS NULL) AS null_refs,
       count(*) FILTER (WHERE {col} IS NOT NULL
                        AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_refs
FROM {child}"""


ORPHAN_KEY_AUDIT_SQL = "\nUNION ALL".join(_orphans(*r) for r in RELATIONS)

FRESHNESS_TIMES = [
    ("billing_events", TYPED_BILLING, "billing_date"),
    ("churn_events", TYPED_CHURN_EVENTS, "event_date"),
    ("usage_events", TYPED_USAGE, "event_timestamp"),
    ("login_events", TYPED_LOGINS, "login_time"),
    ("support_tickets", TYPED_TICKETS, "created_at"),
    ("nps_responses", TYPED_NPS, "response_timestamp"),
]

SOURCE_FRESHNESS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS table_name, max({col}) AS latest_time,
       count(*) FILTER (WHERE {col} IS NULL) AS null_times,
       count(*) FILTER (WHERE {col} > TIMESTAMP '2024-01-01 00:00:00') AS rows_after_as_of,
       date_sub('hour', max({col}), TIMESTAMP '2024-01-01 00:00:00') AS hours_behind
FROM ({typed}) t"""
    for name, typed, col in FRESHNESS_TIMES
)

TIME_RE = r"'^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?$'"


def _bad_time(table: str, col: str) -> str:
    key = ID_COLUMNS[table]
    reads = (f"(regexp_matches({col}, {TIME_RE}) AND coalesce(try_strptime({col}, {SEC}), "
             f"try_strptime({col}, {MIN})) IS NOT NULL)")
    return f"""
SELECT '{table}' AS source_table, CAST({key} AS VARCHAR) AS record_id, '{col}' AS column_name,
       'bad_time' AS problem
FROM {table} WHERE {col} IS NOT NULL AND NOT coalesce({reads}, false)"""


VALIDATE_RAW_SOURCES_SQL = "\nUNION ALL".join(
    [
        f"""
SELECT '{t}' AS source_table, CAST(NULL AS VARCHAR) AS record_id, '{k}' AS column_name,
       'null_id' AS problem
FROM {t} WHERE {k} IS NULL"""
        for t, k in ID_COLUMNS.items()
    ]
    + [_bad_time(t, c) for t, c in [
        ("usage_events", "event_timestamp"), ("login_events", "login_time"),
        ("support_tickets", "created_at"), ("support_tickets", "closed_at"),
        ("nps_responses", "response_timestamp"),
    ]]
    + [
        """
SELECT 'nps_responses' AS source_table, CAST(nps_id AS VARCHAR) AS record_id, 'score' AS column_name,
       'score_range' AS problem
FROM nps_responses WHERE score IS NOT NULL AND (score < 0 OR score > 10)"""
    ]
)

# The date dimension: one row per UTC day from the first to the last bill.
CONFORM_DATES_SQL = f"""
SELECT strftime(d, '%Y%m%d') AS date_id, CAST(d AS TIMESTAMP) AS full_date
FROM (SELECT min(CAST(billing_date AS DATE)) AS lo, max(CAST(billing_date AS DATE)) AS hi
      FROM ({TYPED_BILLING}) b) r,
     unnest(generate_series(CAST(r.lo AS TIMESTAMP), CAST(r.hi AS TIMESTAMP), INTERVAL 1 DAY)) t(d)
WHERE r.lo IS NOT NULL"""

REFERENCE_SQL = {
    **CONFORM_SQL,
    "conform_dates": CONFORM_DATES_SQL,
    "dedupe_usage_events": DEDUPE_USAGE_EVENTS_SQL,
    "merge_account_versions": MERGE_ACCOUNT_VERSIONS_SQL,
    "key_uniqueness_audit": KEY_UNIQUENESS_AUDIT_SQL,
    "orphan_key_audit": ORPHAN_KEY_AUDIT_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "validate_raw_sources": VALIDATE_RAW_SOURCES_SQL,
}
