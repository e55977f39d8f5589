"""DuckDB SQL stating what the tables on account history, survival, early use and support backlog return."""

from __future__ import annotations

from revlens.operators.reference_sql import TYPED

_NEWEST = f"""
SELECT DISTINCT ON (account_id) * FROM ({TYPED['accounts']}) a ORDER BY account_id, updated_at DESC NULLS LAST"""

USAGE_BY_STAGE_SQL = f"""
WITH versions AS (SELECT DISTINCT account_id, lifecycle_stage, updated_at FROM ({TYPED['accounts']}) a),
events AS (
  SELECT DISTINCT event_id, account_id, event_timestamp AS t FROM ({TYPED['usage_events']}) u
  WHERE event_timestamp IS NOT NULL AND account_id IN (SELECT account_id FROM versions)),
staged AS (
  SELECT e.*, coalesce(
    (SELECT max({{'t': v.updated_at, 'stage': v.lifecycle_stage}}) FROM versions v WHERE v.account_id = e.account_id AND v.updated_at <= e.t),
    (SELECT min({{'t': coalesce(v.updated_at, TIMESTAMP '0001-01-01'), 'stage': v.lifecycle_stage}}) FROM versions v WHERE v.account_id = e.account_id)
  ) AS version FROM events e)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, version.stage AS lifecycle_stage,
       count(DISTINCT account_id) AS active_accounts, count(*) AS usage_events
FROM staged GROUP BY ALL"""

ACTIVATION_DRIVERS_SQL = f"""
WITH a AS (
  SELECT account_id, created_at, EXISTS (
    SELECT 1 FROM (SELECT account_id, event_timestamp AS t FROM ({TYPED['usage_events']}) u
                   UNION ALL SELECT account_id, login_time FROM ({TYPED['login_events']}) l) m
    WHERE m.account_id = n.account_id AND t >= n.created_at + INTERVAL 60 DAY AND t < n.created_at + INTERVAL 90 DAY) AS stayed
  FROM ({_NEWEST}) n WHERE created_at <= TIMESTAMP '2023-10-03'),
names AS (SELECT DISTINCT event_name FROM usage_events WHERE event_name IS NOT NULL),
took AS (
  SELECT DISTINCT a.account_id, event_name FROM a JOIN ({TYPED['usage_events']}) u ON u.account_id = a.account_id
  WHERE event_timestamp >= created_at AND event_timestamp < created_at + INTERVAL 14 DAY)
SELECT n.event_name, count(t.account_id) AS accounts_with, count(*) - count(t.account_id) AS accounts_without,
       avg(stayed::INT) FILTER (WHERE t.account_id IS NOT NULL) AS stay_rate_with,
       avg(stayed::INT) FILTER (WHERE t.account_id IS NULL) AS stay_rate_without
FROM names n CROSS JOIN a LEFT JOIN took t ON t.account_id = a.account_id AND t.event_name = n.event_name
GROUP BY n.event_name HAVING count(t.account_id) > 0"""

SUPPORT_BACKLOG_SQL = f"""
WITH t AS (
  SELECT coalesce(nullif(lower(trim(ticket_priority, ' ')), ''), 'none') AS priority, created_at, greatest(created_at, closed_at) AS ended, closed_at
  FROM ({TYPED['support_tickets']}) s WHERE created_at < TIMESTAMP '2024-01-01'),
days AS (
  SELECT priority, unnest(generate_series((SELECT date_trunc('day', min(created_at)) FROM t), TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS day
  FROM (SELECT DISTINCT priority FROM t) p)
SELECT CAST(day AS DATE) AS day, d.priority, count(*) FILTER (WHERE date_trunc('day', created_at) = day) AS opened,
       count(*) FILTER (WHERE closed_at IS NOT NULL AND date_trunc('day', ended) = day) AS closed,
       count(*) FILTER (WHERE created_at < day + INTERVAL 1 DAY AND (closed_at IS NULL OR ended >= day + INTERVAL 1 DAY)) AS open_at_end,
       avg(epoch(day + INTERVAL 1 DAY - created_at) / 86400)
         FILTER (WHERE created_at < day + INTERVAL 1 DAY AND (closed_at IS NULL OR ended >= day + INTERVAL 1 DAY)) AS mean_age_days
FROM days d JOIN t ON t.priority = d.priority GROUP BY ALL"""

REFERENCE_SQL = {
    "usage_by_stage": USAGE_BY_STAGE_SQL,
    "activation_drivers": ACTIVATION_DRIVERS_SQL,
    "support_backlog": SUPPORT_BACKLOG_SQL,
}
