"""De-duplication and current-state merging.

Both are single aggregations keyed by the record id with map-side partial
aggregation, so a redelivered batch shrinks before it is shuffled and no key
ever needs more than one row of state per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.config import ts_lit

# Stands in for a NULL update time, so it sorts below every real one.
OLDEST = datetime(1, 1, 1)


def dedupe_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """One row per id, for sources whose rows sharing an id are copies."""
    return df.dropDuplicates([id_column])


def _version_order(updated_at: str) -> Column:
    return F.coalesce(F.col(updated_at), ts_lit(OLDEST))


def latest_versions(df: DataFrame, key: str, updated_at: str = "updated_at") -> DataFrame:
    """One row per ``key``: the version with the greatest ``updated_at``.

    A NULL ``updated_at`` counts as oldest.  Versions equal in key and update
    time are copies, so no further tie-break is needed.
    """
    cols = df.columns
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), _version_order(updated_at)).alias("v")
    )
    return latest.select(*[F.col("v")[c].alias(c) for c in cols])


def merge_account_versions(current: DataFrame | None, extract: DataFrame) -> DataFrame:
    """Upsert an account extract into the current-state account table.

    The union of the existing table and the new extract is reduced to the
    newest version per account, so merging the same extract twice, or
    extracts in any order, yields the same table; accounts absent from the
    extract keep their row.
    """
    rows = extract if current is None else current.unionByName(extract)
    return latest_versions(rows, "account_id", "updated_at")
