"""Data-quality audits over the landed extracts.

* key uniqueness: repeated ids and exact repeated rows per table;
* orphan keys: NULL and dangling foreign keys per modelled relation;
* source freshness: how current each event source is at the reporting date;
* validation: rule findings per offending row, and a quarantine split.

Each audit is one or two aggregations per table; the per-table results are
unioned into one small report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.config import Settings
from revlens.functions.columns import SECOND_PATTERN, MINUTE_PATTERN, TEXT_TIME_REGEX
from revlens.sources.schemas import id_column


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- key uniqueness


def _hashes(name: str, columns: list) -> list[Column]:
    return [F.xxhash64(*columns).alias(f"{name}_a"), F.xxhash64(F.lit(name), *columns).alias(f"{name}_b")]


def key_uniqueness(df: DataFrame, table: str, id_col: str) -> DataFrame:
    """Row count, distinct ids, repeated ids and exact repeated rows of one table.

    Rows are grouped once by their content (map-side combine collapses copies
    before the shuffle); the per-row counts are then grouped by id.  Hashes of
    128 bits stand for rows and ids, so that no row is shuffled whole.
    """
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    content = [*df.columns, *(F.col(c).isNull() for c in df.columns)]
    row, key = _hashes("_row", content), _hashes("_id", [id_col])
    by_row = df.groupBy(*row, *key, F.col(id_col).isNotNull().alias("_has_id")).agg(F.count(F.lit(1)).alias("_copies"))
    by_id = by_row.groupBy("_id_a", "_id_b", "_has_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return by_id.agg(
        F.sum("_rows").alias("total_rows"),
        F.count_if("_has_id").alias("distinct_ids"),
        F.count_if(F.col("_has_id") & (F.col("_rows") > 1)).alias("repeated_ids"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeated_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_ids").cast("bigint"),
        F.col("repeated_ids").cast("bigint"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def key_uniqueness_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([key_uniqueness(df, name, df.columns[0]) for name, df in tables.items()])


# ---------------------------------------------------------------- orphan keys

# child table, child column, parent table, parent column
RELATIONS = [
    *[(child, "account_id", "accounts", "account_id") for child in (
        "contacts", "subscriptions", "billing_events", "churn_events", "usage_events",
        "login_events", "support_tickets", "nps_responses", "opportunities",
    )],
    *[(child, "contact_id", "contacts", "contact_id") for child in (
        "usage_events", "login_events", "support_tickets", "nps_responses",
    )],
    ("subscriptions", "plan_id", "plans", "plan_id"),
    ("billing_events", "subscription_id", "subscriptions", "subscription_id"),
    ("usage_events", "subscription_id", "subscriptions", "subscription_id"),
]


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Row count, NULL references and dangling references of one relation.

    The child is first reduced to one row per referenced value with its row
    count, so a value that a third of all rows share costs one row in the
    join, not a third of the table in one task.  A left join to the distinct
    parent keys then marks the values that have a parent.
    """
    per_value = child.groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    parents = (
        parent.select(F.col(parent_column).alias("_ref"))
        .where(F.col("_ref").isNotNull())
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    marked = per_value.join(parents, "_ref", "left")
    ref, n = F.col("_ref"), F.col("_n")
    return marked.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(ref.isNull(), n).otherwise(0)), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(ref.isNotNull() & F.col("_found").isNull(), n).otherwise(0)), F.lit(0))
        .cast("bigint")
        .alias("orphan_refs"),
    )


def orphan_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, column, parent, parent_column in RELATIONS:
        counts = orphan_keys(tables[child], column, tables[parent], parent_column)
        parts.append(
            counts.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "child_rows",
                "null_refs",
                "orphan_refs",
            )
        )
    return _union(parts)


# ---------------------------------------------------------------- freshness

EVENT_TIME = {
    "billing_events": "billing_date",
    "churn_events": "event_date",
    "usage_events": "event_timestamp",
    "login_events": "login_time",
    "support_tickets": "created_at",
    "nps_responses": "response_timestamp",
}


def freshness(df: DataFrame, table: str, time_col: str, settings: Settings) -> DataFrame:
    """Latest event time, NULL times, rows after the reporting date and hours behind."""
    t = F.col(time_col)
    as_of = settings.as_of_col()
    return df.agg(
        F.max(t).alias("latest_time"),
        F.count_if(t.isNull()).alias("null_times"),
        F.count_if(t > as_of).alias("rows_after_as_of"),
    ).select(
        F.lit(table).alias("table_name"),
        "latest_time",
        F.col("null_times").cast("bigint"),
        F.col("rows_after_as_of").cast("bigint"),
        F.timestamp_diff("HOUR", F.col("latest_time"), as_of).cast("bigint").alias("hours_behind"),
    )


def source_freshness(typed: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """``typed`` maps each event source to its conformed table."""
    return _union([freshness(typed[name], name, col, settings) for name, col in EVENT_TIME.items()])


# ---------------------------------------------------------------- validation

# Text time columns checked per landed table.
TEXT_TIME_COLUMNS = {
    "usage_events": ["event_timestamp"],
    "login_events": ["login_time"],
    "support_tickets": ["created_at", "closed_at"],
    "nps_responses": ["response_timestamp"],
}
NPS_RANGE = (0, 10)


def _reads_as_time(c: Column) -> Column:
    parsed = F.coalesce(
        F.try_to_timestamp(c, F.lit(SECOND_PATTERN)), F.try_to_timestamp(c, F.lit(MINUTE_PATTERN))
    )
    return c.rlike(TEXT_TIME_REGEX) & parsed.isNotNull()


def rule_checks(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, rule, broken?) for every rule that applies to ``table``."""
    checks = [(id_column(table), "null_id", F.col(df.columns[0]).isNull())]
    for c in TEXT_TIME_COLUMNS.get(table, []):
        col = F.col(c)
        checks.append((c, "bad_time", col.isNotNull() & ~F.coalesce(_reads_as_time(col), F.lit(False))))
    if table == "nps_responses":
        s = F.col("score")
        checks.append(("score", "score_range", s.isNotNull() & ~s.between(*NPS_RANGE)))
    return checks


def findings(table: str, df: DataFrame) -> DataFrame:
    """One row per offending row and broken rule.

    All rules are evaluated in one projection and the broken ones are
    exploded into findings, so each table is scanned once.
    """
    checks = rule_checks(table, df)
    id_col = df.columns[0]
    flags = [F.when(broken, F.lit(f"{c}|{rule}")) for c, rule, broken in checks]
    exploded = df.select(
        F.col(id_col).cast("string").alias("record_id"),
        F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("hit"),
    )
    parts = F.split(F.col("hit"), r"\|")
    return exploded.select(
        F.lit(table).alias("source_table"),
        "record_id",
        parts[0].alias("column_name"),
        parts[1].alias("problem"),
    )


def validate_raw_sources(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([findings(name, df) for name, df in tables.items()])


def split_valid(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, offending rows whole with the rules they break)."""
    checks = rule_checks(table, df)
    broken = F.filter(
        F.array(*[F.when(b, F.lit(rule)) for _, rule, b in checks]), lambda x: x.isNotNull()
    )
    tagged = df.withColumn("_problems", broken)
    good = tagged.where(F.size("_problems") == 0).drop("_problems")
    bad = tagged.where(F.size("_problems") > 0).withColumn(
        "problems", F.array_join("_problems", ",")
    ).drop("_problems")
    return good, bad


__all__ = [
    "RELATIONS",
    "key_uniqueness_audit",
    "orphan_key_audit",
    "source_freshness",
    "split_valid",
    "validate_raw_sources",
]
