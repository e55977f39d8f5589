"""Text forms and counts of span lists (``kind``, ``start``, ``end``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def span_columns(spans: Column, kinds: list[str]) -> list[Column]:
    """Count per base kind, a digest of the base spans, and all spans as text."""
    counts = [F.size(of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(spans_text(of_kinds(spans, kinds)), 256).alias("base_sha256"), spans_text(spans).alias("spans")]
