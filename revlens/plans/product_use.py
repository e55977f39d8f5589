"""How people work in the product, and which products an account may want next."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.config import ts_lit
from revlens.operators.dedupe import dedupe_by_id

SESSION_GAP_MINUTES = 30


def usage_sessions(usage: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits of each contact: events with no pause of more than ``gap_minutes`` between them.

    Events of one contact, moment and name become one counted row first, so a
    contact with very many events brings few rows to the ordering by time.
    """
    moments = (
        dedupe_by_id(usage, "event_id")
        .where("contact_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .groupBy("contact_id", F.col("event_timestamp").alias("time"), "event_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("contact_id").orderBy("time")
    pause_over = F.col("time") > F.lag("time").over(in_order) + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    return (
        moments.withColumn("starts", F.coalesce(pause_over, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("contact_id", "session")
        .agg(
            F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.sum("n").alias("events"),
            F.count_distinct("event_name").alias("distinct_events"),
        )
        .select(
            "contact_id", "session_start", "session_end",
            F.timestamp_diff("MINUTE", F.col("session_start"), F.col("session_end")).alias("minutes"),
            "events", "distinct_events",
        )
    )


def product_recommendations(accounts: DataFrame, feature_adoption: DataFrame, products: DataFrame, as_of: datetime,
                            suggestions: int = 3) -> DataFrame:
    """Products that each account does not use yet, likeliest first.

    A product scores by how many users of the account's present products use
    it too, and by its share of all users, which alone ranks the products for
    an account without any use.  The catalogue is the company's own product
    list; all else grows with the accounts.
    """
    catalogue = products.select("product_id").distinct()
    uses = (
        feature_adoption.where((F.col("used_at") < ts_lit(as_of)) & F.col("account_id").isNotNull())
        .join(catalogue, "product_id", "left_semi")
        .select("account_id", "product_id")
        .distinct()
    )
    users = uses.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"))
    together = (
        uses.join(uses.select("account_id", F.col("product_id").alias("other")), "account_id")
        .where("product_id != other")
        .groupBy("product_id", "other")
        .agg(F.count(F.lit(1)).alias("both"))
        .join(users, "product_id")
        .select("product_id", "other", (F.col("both") / F.col("users")).alias("share"))
    )
    affinity = (
        uses.join(together, "product_id")
        .groupBy("account_id", F.col("other").alias("product_id"))
        .agg(F.avg("share").alias("affinity"))
    )
    popular = catalogue.join(users, "product_id", "left").agg(
        F.collect_list(F.struct("product_id", F.coalesce("users", F.lit(0)).alias("users"))).alias("all")
    )
    total = F.greatest(F.aggregate("all", F.lit(0).cast("bigint"), lambda sum_, p: sum_ + p.users), F.lit(1))
    listed = popular.select(F.transform("all", lambda p: F.struct(p.product_id.alias("product_id"), (p.users / total).alias("popularity"))))
    # Rounded, so that the order in which shares are added up cannot change the ranking.
    score = F.round(F.coalesce("affinity", F.lit(0.0)) + F.col("popularity"), 9)
    likeliest = Window.partitionBy("account_id").orderBy(F.desc("score"), "product_id")
    return (
        accounts.select("account_id").distinct()
        .withColumn("listed", listed.scalar())
        .select("account_id", F.inline("listed"))
        .join(uses, ["account_id", "product_id"], "left_anti")
        .join(affinity, ["account_id", "product_id"], "left")
        .select("account_id", "product_id", score.alias("score"))
        .withColumn("rank", F.row_number().over(likeliest).cast("bigint"))
        .where(F.col("rank") <= suggestions)
        .select("account_id", "rank", "product_id", "score")
    )
