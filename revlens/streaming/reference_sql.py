"""DuckDB SQL stating the final results of the streaming jobs once every
landed row has arrived: one row per event id for the ingested facts, and
the daily activity figures over unique events, and the silences of accounts."""

from __future__ import annotations

from revlens.operators.reference_sql import TYPED_LOGINS, TYPED_USAGE

STREAM_USAGE_INGEST_SQL = f"SELECT DISTINCT ON (event_id) * FROM ({TYPED_USAGE}) t"

STREAM_LOGIN_INGEST_SQL = f"SELECT DISTINCT ON (login_event_id) * FROM ({TYPED_LOGINS}) t"

STREAM_DAILY_ACTIVITY_SQL = f"""
WITH ev AS (
  SELECT DISTINCT 'usage' AS kind, event_id AS id, account_id, contact_id, event_timestamp AS ts
  FROM ({TYPED_USAGE}) u
  UNION ALL
  SELECT DISTINCT 'login', login_event_id, account_id, contact_id, login_time FROM ({TYPED_LOGINS}) l
)
SELECT account_id, CAST(ts AS DATE) AS activity_date,
       CAST(count(*) FILTER (WHERE kind = 'usage') AS BIGINT) AS usage_events,
       CAST(count(*) FILTER (WHERE kind = 'login') AS BIGINT) AS logins,
       CAST(count(DISTINCT contact_id) AS BIGINT) AS active_contacts
FROM ev WHERE account_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL"""

STREAM_SILENCE_ALERTS_SQL = f"""
WITH activity AS (
  SELECT account_id, event_timestamp AS ts FROM ({TYPED_USAGE}) u
  UNION
  SELECT account_id, login_time FROM ({TYPED_LOGINS}) l
), following AS (
  SELECT account_id, ts AS silent_since, ts + INTERVAL 14 DAY AS alert_at,
         lead(ts) OVER (PARTITION BY account_id ORDER BY ts) AS resumed_at, max(ts) OVER () AS latest
  FROM activity WHERE account_id IS NOT NULL AND ts IS NOT NULL
)
SELECT account_id, silent_since, alert_at, resumed_at
FROM following WHERE coalesce(resumed_at, latest) >= alert_at"""

REFERENCE_SQL = {
    "stream_usage_ingest": STREAM_USAGE_INGEST_SQL,
    "stream_login_ingest": STREAM_LOGIN_INGEST_SQL,
    "stream_daily_activity": STREAM_DAILY_ACTIVITY_SQL,
    "stream_silence_alerts": STREAM_SILENCE_ALERTS_SQL,
}
