"""Groups of records that share keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import stored


def linked_groups(pairs: DataFrame) -> DataFrame:
    """The group of every value that occurs in ``pairs`` (columns ``a``, ``b``): ``value``, ``root``.

    Values in one row belong together, and so do all that chains of rows
    connect; ``root`` is the smallest value of the group.  Each round joins
    every value to its smallest neighbour and then looks only at pairs whose
    sides are still apart, so the pairs shrink fast and no group is ever
    gathered in one task.  Rows with a null side say nothing.
    """
    known = pairs.where("a IS NOT NULL AND b IS NOT NULL")
    groups = stored(known.select(F.explode(F.array("a", "b")).alias("value")).distinct().withColumn("root", F.col("value")), "groups")
    apart = stored(known.where("a <> b").select("a", "b").distinct(), "apart")
    while apart.limit(1).count():
        both_ways = apart.union(apart.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lower = both_ways.groupBy("a").agg(F.min("b").alias("to")).where("`to` < a").select(F.col("a").alias("from"), "to")
        onward = lower.select(F.col("from").alias("to"), F.col("to").alias("next"))
        steps = stored(lower.join(onward, "to", "left").select("from", F.coalesce("next", "to").alias("to")), "steps")

        def moved(rows: DataFrame, column: str) -> DataFrame:
            step = steps.select(F.col("from").alias(column), F.col("to").alias("_to"))
            return rows.join(step, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")

        groups = stored(moved(groups, "root").select("value", "root"), "groups")
        apart = stored(moved(moved(apart, "a"), "b").where("a <> b").select("a", "b").distinct(), "apart")
    return groups
