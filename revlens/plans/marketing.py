"""Marketing and sales follow-up: which channels win deals, and who takes which lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.dedupe import dedupe_by_id

#: Leads of one region are numbered in this many parts at once.
NUMBERING_PARTS = 4096


def marketing_attribution(touches: DataFrame, leads: DataFrame, opportunities: DataFrame, stages: DataFrame) -> DataFrame:
    """Won revenue credited to the channels that touched the account before the deal closed.

    A deal meets each channel of its account once instead of every touch: the
    touches and deals of an account and channel are put in order of time, and
    running figures say what had happened when the deal closed.
    """
    channel = F.lower(F.trim("channel"))
    converted = dedupe_by_id(leads, "lead_id").where("is_converted AND converted_account_id IS NOT NULL")
    touched = (
        dedupe_by_id(touches, "feature_event_id")
        .where(F.col("touch_time").isNotNull())
        .join(converted.select("lead_id", F.col("converted_account_id").alias("account_id")), "lead_id")
        .select(
            "account_id", F.when(channel != "", channel).otherwise("unknown").alias("channel"),
            F.col("touch_time").alias("time"), F.struct(F.col("touch_time").alias("time"), "feature_event_id").alias("touch"),
        )
    )
    won = stages.where("stage_name = 'Won'").select("stage_id").distinct()
    deals = opportunities.where(F.col("closed_at").isNotNull()).join(won, "stage_id", "left_semi").select(
        "oppt_id", "account_id", F.col("closed_at").alias("time"), F.coalesce("amount", F.lit(0.0)).alias("amount")
    )
    reached = deals.join(touched.select("account_id", "channel").distinct(), "account_id")
    # A touch at the moment of closing still counts, so touches sort before deals.
    so_far = (
        Window.partitionBy("account_id", "channel")
        .orderBy("time", F.col("oppt_id").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_channel = (
        touched.unionByName(reached, allowMissingColumns=True)
        .select(
            "oppt_id", "amount", "channel", F.count("touch").over(so_far).alias("touches"),
            F.min("touch").over(so_far).alias("first"), F.max("touch").over(so_far).alias("last"),
        )
        .where("oppt_id IS NOT NULL AND touches > 0")
    )
    deal = Window.partitionBy("oppt_id")
    credited = per_channel.select(
        "oppt_id", "channel",
        F.when(F.col("first") == F.min("first").over(deal), F.col("amount")).otherwise(0.0).alias("first_touch_amount"),
        F.when(F.col("last") == F.max("last").over(deal), F.col("amount")).otherwise(0.0).alias("last_touch_amount"),
        (F.col("amount") * F.col("touches") / F.sum("touches").over(deal)).alias("linear_amount"),
    )
    amounts = ["first_touch_amount", "last_touch_amount", "linear_amount"]
    untouched = deals.join(credited.select("oppt_id"), "oppt_id", "left_anti").select(
        "oppt_id", F.lit("(no touch)").alias("channel"), *[F.col("amount").alias(a) for a in amounts]
    )
    return (
        credited.unionByName(untouched)
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("won_deals"), *[F.sum(a).alias(a) for a in amounts])
    )


def lead_routing(leads: DataFrame, geos: DataFrame, users: DataFrame) -> DataFrame:
    """A salesperson for every open lead, from its region where there is one, with even loads.

    Leads are numbered without gaps within a region and dealt out in turn.
    The numbering runs in parts by a hash of the lead id, each starting where
    the part before it ends, so no region is sorted in one task.
    """
    regions = geos.select("geo_id", "region")
    sales = users.where("team = 'Sales'").join(regions, "geo_id", "left").select("user_id", "region")
    anyone = F.lit("anyone")
    team_of = F.concat(F.lit("region "), "region")
    teams = (
        sales.select("user_id", F.explode(F.array(anyone, team_of)).alias("team"))
        .where("team IS NOT NULL")
        .groupBy("team")
        .agg(F.array_sort(F.collect_set("user_id")).alias("people"))
    )
    open_leads = (
        dedupe_by_id(leads, "lead_id")
        .where(~F.coalesce("is_converted", F.lit(False)))
        .join(regions, "geo_id", "left")
        .join(teams.select(F.col("team").alias("own_team")), team_of == F.col("own_team"), "left")
        .select(
            "lead_id", "region", F.coalesce("own_team", anyone).alias("team"),
            F.pmod(F.xxhash64("lead_id"), F.lit(NUMBERING_PARTS)).alias("part"),
        )
    )
    before = Window.partitionBy("team").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = open_leads.groupBy("team", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "team", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    number = F.col("start") + F.row_number().over(Window.partitionBy("team", "part").orderBy("lead_id")) - 1
    return (
        open_leads.join(starts, ["team", "part"])
        .withColumn("number", number)
        .join(teams, "team", "left")
        .select("lead_id", "region", F.get("people", (F.col("number") % F.size("people")).cast("int")).alias("owner_user_id"))
    )
