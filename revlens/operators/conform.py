"""Conform landed extracts into typed staging / core tables.

One output row per input row: no trimming, no case change, no
de-duplication.  Casts are strict and text times are parsed strictly, so a
value that does not convert stops the run instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import MINUTE_PATTERN, MINUTE_REGEX, SECOND_PATTERN, SECOND_REGEX
from revlens.sources.schemas import CONFORMED, TYPED


_SQL_TYPES = {"ts": "TIMESTAMP", "dbl": "DOUBLE", "long": "BIGINT", "bool": "BOOLEAN", "str": "STRING"}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fail(column: str, sql_type: str, message: str) -> str:
    """Evaluated only for non-NULL text that did not convert: stops the run."""
    return (f"CASE WHEN `{column}` IS NOT NULL THEN CAST(raise_error(concat({_quote(message)}, "
            f"CAST(`{column}` AS STRING))) AS {sql_type}) END")


def typed_expression(df: DataFrame, table: str, out: str, source: str, kind: str) -> str:
    """SQL expression converting one landed column strictly.

    Text times are parsed once with one- or two-digit fields; a value that
    does not convert raises instead of becoming NULL.
    """
    if kind in ("min", "sec"):
        pattern = SECOND_PATTERN if kind == "sec" else MINUTE_PATTERN
        layout = SECOND_REGEX if kind == "sec" else MINUTE_REGEX
        parsed = f"CASE WHEN `{source}` RLIKE {_quote(layout)} THEN try_to_timestamp(`{source}`, {_quote(pattern)}) END"
        return f"coalesce({parsed}, {_fail(source, 'TIMESTAMP', f'unreadable {table}.{source}: ')}) AS `{out}`"
    target = TYPED[kind]
    if df.schema[source].dataType == target:
        return f"`{source}` AS `{out}`"
    sql_type = _SQL_TYPES[kind]
    cast = f"try_cast(`{source}` AS {sql_type})"
    return f"coalesce({cast}, {_fail(source, sql_type, f'cannot cast {table}.{source}: ')}) AS `{out}`"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Apply ``table``'s declared schema to a landed extract (one projection)."""
    spec = CONFORMED[table]
    return df.selectExpr(*[typed_expression(df, table, out, src, kind) for out, src, kind in spec])


def conform_accounts(raw: DataFrame) -> DataFrame:
    return conform(raw, "accounts")


def conform_contacts(raw: DataFrame) -> DataFrame:
    return conform(raw, "contacts")


def conform_leads(raw: DataFrame) -> DataFrame:
    return conform(raw, "leads")


def conform_opportunities(raw: DataFrame) -> DataFrame:
    return conform(raw, "opportunities")


def conform_subscriptions(raw: DataFrame) -> DataFrame:
    return conform(raw, "subscriptions")


def conform_plans(raw: DataFrame) -> DataFrame:
    return conform(raw, "plans")


def conform_billing(raw: DataFrame) -> DataFrame:
    return conform(raw, "billing_events")


def conform_churn_events(raw: DataFrame) -> DataFrame:
    return conform(raw, "churn_events")


def conform_usage_events(raw: DataFrame) -> DataFrame:
    return conform(raw, "usage_events")


def conform_logins(raw: DataFrame) -> DataFrame:
    return conform(raw, "login_events")


def conform_tickets(raw: DataFrame) -> DataFrame:
    return conform(raw, "support_tickets")


def conform_nps(raw: DataFrame) -> DataFrame:
    return conform(raw, "nps_responses")


def conform_feature_adoption(raw: DataFrame) -> DataFrame:
    return conform(raw, "feature_adoption")


def conform_marketing_touches(raw: DataFrame) -> DataFrame:
    return conform(raw, "marketing_touches")


def conform_geos(raw: DataFrame) -> DataFrame:
    return conform(raw, "geos")


def conform_users(raw: DataFrame) -> DataFrame:
    return conform(raw, "users")


def conform_products(raw: DataFrame) -> DataFrame:
    return conform(raw, "products")


def conform_opportunity_stages(raw: DataFrame) -> DataFrame:
    return conform(raw, "opportunity_stages")


def conform_dates(raw: DataFrame) -> DataFrame:
    return conform(raw, "dates")


def calendar(events: DataFrame, time_column: str) -> DataFrame:
    """A raw calendar table spanning the days of ``time_column``.

    One row per UTC day from the earliest to the latest event: ``date_id`` is
    ``yyyyMMdd`` text and ``full_date`` midnight of that day.  The day range
    is one small aggregate; the explode is bounded by the number of days, not
    by the number of events.
    """
    days = events.agg(
        F.min(F.to_date(F.col(time_column))).alias("lo"),
        F.max(F.to_date(F.col(time_column))).alias("hi"),
    ).where(F.col("lo").isNotNull())
    day = F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("d")
    return days.select(day).select(
        F.date_format("d", "yyyyMMdd").alias("date_id"),
        F.col("d").cast("timestamp").alias("full_date"),
    )
