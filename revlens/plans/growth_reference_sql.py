"""DuckDB SQL stating what the retention, revenue, attribution and session tables return,
and the typed tables they read besides the transactional extracts."""

from __future__ import annotations

from revlens.operators.reference_sql import MIN, SEC, TYPED, text_time

CONFORM_GEOS_SQL = """
SELECT lookup_id AS geo_id, country, region FROM crm_lookups WHERE lookup = 'geo'"""

CONFORM_PRODUCTS_SQL = """
SELECT product_id, product_name FROM products"""

CONFORM_USERS_SQL = """
SELECT lookup_id AS user_id, geo_id, name AS full_name, email, team, role FROM crm_lookups WHERE lookup = 'user'"""

CONFORM_OPPORTUNITY_STAGES_SQL = """
SELECT lookup_id AS stage_id, name AS stage_name FROM crm_lookups WHERE lookup = 'stage'"""

CONFORM_FEATURE_ADOPTION_SQL = f"""
SELECT feature_event_id, account_id, product_id, geo_id, feature_name,
       {text_time('used_at', MIN)} AS used_at, {text_time('used_at', MIN)} AS used_at_ts
FROM feature_adoption"""

CONFORM_MARKETING_TOUCHES_SQL = f"""
SELECT touch_id AS feature_event_id, lead_id, geo_id, channel,
       {text_time('touch_time', SEC)} AS touch_time, {text_time('touch_time', SEC)} AS touch_time_ts
FROM marketing_touches"""

ACCOUNT_RETENTION_SQL = f"""
WITH born AS (
  SELECT account_id, date_trunc('month', arg_max(created_at, coalesce(updated_at, TIMESTAMP '0001-01-01'))) AS cohort
  FROM (SELECT account_id, updated_at, coalesce(created_at, TIMESTAMP '9999-01-01') AS created_at
        FROM ({TYPED['accounts']}) a) a
  GROUP BY account_id),
ages AS (
  SELECT cohort, unnest(generate_series(cohort, TIMESTAMP '2023-12-01', INTERVAL 1 MONTH)) AS month
  FROM (SELECT DISTINCT cohort FROM born WHERE cohort < TIMESTAMP '2024-01-01') c),
seen AS (
  SELECT account_id, date_trunc('month', event_timestamp) AS month FROM ({TYPED['usage_events']}) u
  UNION SELECT account_id, date_trunc('month', login_time) FROM ({TYPED['login_events']}) l)
SELECT CAST(g.cohort AS DATE) AS cohort_month, date_diff('month', g.cohort, g.month) AS months_since,
       count(*) AS cohort_accounts, count(s.account_id) AS active_accounts,
       count(s.account_id) / count(*) AS retention_rate
FROM ages g JOIN born b ON b.cohort = g.cohort
LEFT JOIN seen s ON s.account_id = b.account_id AND s.month = g.month
GROUP BY g.cohort, g.month"""

REVENUE_MOVEMENTS_SQL = f"""
WITH bills AS (
  SELECT DISTINCT ON (billing_id) account_id, date_trunc('month', billing_date) AS month, coalesce(amount, 0) AS amount
  FROM ({TYPED['billing_events']}) b WHERE account_id IS NOT NULL AND billing_date IS NOT NULL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM bills),
sums AS (SELECT account_id, month, greatest(sum(amount), 0) AS amount FROM bills GROUP BY ALL),
full_grid AS (
  SELECT m.month, a.account_id, coalesce(s.amount, 0) AS now
  FROM months m CROSS JOIN (SELECT DISTINCT account_id FROM bills) a
  LEFT JOIN sums s ON s.account_id = a.account_id AND s.month = m.month),
moves AS (
  SELECT month, now, coalesce(lag(now) OVER w, 0) AS prev,
         coalesce(max(now) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ever
  FROM full_grid WINDOW w AS (PARTITION BY account_id ORDER BY month))
SELECT CAST(month AS DATE) AS month, sum(prev) AS opening_revenue,
       sum(CASE WHEN ever = 0 THEN now ELSE 0 END) AS new_revenue,
       sum(CASE WHEN ever > 0 AND prev = 0 THEN now ELSE 0 END) AS returned_revenue,
       sum(CASE WHEN prev > 0 AND now > prev THEN now - prev ELSE 0 END) AS expansion_revenue,
       sum(CASE WHEN now > 0 AND now < prev THEN prev - now ELSE 0 END) AS contraction_revenue,
       sum(CASE WHEN now = 0 THEN prev ELSE 0 END) AS lost_revenue, sum(now) AS closing_revenue,
       sum(CASE WHEN prev > 0 THEN now ELSE 0 END) / nullif(sum(prev), 0) AS net_revenue_retention
FROM moves GROUP BY month"""

MARKETING_ATTRIBUTION_SQL = f"""
WITH deals AS (
  SELECT oppt_id, account_id, closed_at, coalesce(amount, 0) AS amount FROM ({TYPED['opportunities']}) o
  WHERE closed_at IS NOT NULL
    AND stage_id IN (SELECT lookup_id FROM crm_lookups WHERE lookup = 'stage' AND name = 'Won')),
touches AS (
  SELECT DISTINCT t.feature_event_id AS touch_id, t.touch_time, l.converted_account_id AS account_id,
         coalesce(nullif(lower(trim(t.channel)), ''), 'unknown') AS channel
  FROM ({CONFORM_MARKETING_TOUCHES_SQL}) t JOIN ({TYPED['leads']}) l ON t.lead_id = l.lead_id AND l.is_converted),
pairs AS (
  SELECT d.oppt_id, d.amount, coalesce(t.channel, '(no touch)') AS channel,
         row_number() OVER (PARTITION BY d.oppt_id ORDER BY t.touch_time, t.touch_id) AS nth,
         count(*) OVER (PARTITION BY d.oppt_id) AS n
  FROM deals d LEFT JOIN touches t ON t.account_id = d.account_id AND t.touch_time <= d.closed_at)
SELECT channel, count(DISTINCT oppt_id) AS won_deals,
       sum(CASE WHEN nth = 1 THEN amount ELSE 0 END) AS first_touch_amount,
       sum(CASE WHEN nth = n THEN amount ELSE 0 END) AS last_touch_amount, sum(amount / n) AS linear_amount
FROM pairs GROUP BY channel"""

USAGE_SESSIONS_SQL = f"""
WITH events AS (
  SELECT DISTINCT ON (event_id) contact_id, event_timestamp AS t, event_name FROM ({TYPED['usage_events']}) u
  WHERE contact_id IS NOT NULL AND event_timestamp IS NOT NULL),
starts AS (
  SELECT *, coalesce(t > lag(t) OVER (PARTITION BY contact_id ORDER BY t) + INTERVAL 30 MINUTE, true) AS fresh FROM events),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY contact_id ORDER BY t) AS nr FROM starts)
SELECT contact_id, min(t) AS session_start, max(t) AS session_end, date_sub('minute', min(t), max(t)) AS minutes,
       count(*) AS events, count(DISTINCT event_name) AS distinct_events
FROM numbered GROUP BY contact_id, nr"""

REFERENCE_SQL = {
    "conform_geos": CONFORM_GEOS_SQL,
    "conform_products": CONFORM_PRODUCTS_SQL,
    "conform_users": CONFORM_USERS_SQL,
    "conform_opportunity_stages": CONFORM_OPPORTUNITY_STAGES_SQL,
    "conform_feature_adoption": CONFORM_FEATURE_ADOPTION_SQL,
    "conform_marketing_touches": CONFORM_MARKETING_TOUCHES_SQL,
    "account_retention": ACCOUNT_RETENTION_SQL,
    "revenue_movements": REVENUE_MOVEMENTS_SQL,
    "marketing_attribution": MARKETING_ATTRIBUTION_SQL,
    "usage_sessions": USAGE_SESSIONS_SQL,
}
