"""The same customers followed from lead to contact, account, activation and expansion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import month_start
from revlens.operators.linking import linked_groups


def customers(leads: DataFrame, contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Which customer each lead, contact and account belongs to: ``kind``, ``id``, ``account_id``, ``created_at``, ``customer``.

    Records belong together if they share an account id or an email (compared
    in lower case and without spaces around it), directly or through others.  So a
    record with both ties an account to an email, and only those ties have to
    be followed; a record with neither is a customer of its own.
    """

    def records(rows: DataFrame, kind: str, key: str, account: Column, email: Column) -> DataFrame:
        address = F.lower(F.trim(email))
        return rows.dropDuplicates([key]).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), account.alias("account_id"), "created_at",
            F.when(account != "", F.concat(F.lit("account "), account)).alias("by_account"),
            F.when(address != "", F.concat(F.lit("email "), address)).alias("by_email"),
        )

    rows = (
        records(leads, "lead", "lead_id", F.col("converted_account_id"), F.col("email"))
        .union(records(contacts, "contact", "contact_id", F.col("account_id"), F.col("email")))
        .union(records(accounts, "account", "account_id", F.col("account_id"), F.lit(None).cast("string")))
    )
    groups = linked_groups(rows.select(F.col("by_account").alias("a"), F.col("by_email").alias("b")))
    key = F.coalesce("by_account", "by_email", F.concat_ws(" ", "kind", "id"))
    return rows.withColumn("value", key).join(groups, "value", "left").select(
        "kind", "id", "account_id", "created_at", F.coalesce("root", "value").alias("customer")
    )


def customer_journey_funnel(people: DataFrame, activation: DataFrame, expansion: DataFrame) -> DataFrame:
    """Customers per month of their first lead, and how many of them came how far.

    ``people`` is what :func:`customers` returns.  Each stage counts only
    customers counted in the one before, so every ratio is a conversion rate.
    """
    activated = activation.where("activated").select("account_id", F.lit(True).alias("activated")).distinct()
    expanded = expansion.select("account_id", F.lit(True).alias("expanded")).distinct()
    accounts = (
        people.where("kind = 'account'").join(activated, "account_id", "left").join(expanded, "account_id", "left")
        .groupBy("customer").agg(F.lit(True).alias("account"), F.max("activated").alias("activated"), F.max("expanded").alias("expanded"))
    )
    reached = people.where("kind <> 'account'").groupBy("customer").agg(
        F.min(F.when(F.col("kind") == "lead", month_start("created_at"))).alias("month"),
        F.bool_or(F.col("kind") == "lead").alias("lead"), F.bool_or(F.col("kind") == "contact").alias("contact"),
    ).where("lead").join(accounts, "customer", "left")
    stages = {"leads": "lead", "contacts": "contact", "accounts": "account", "activations": "activated", "expansions": "expanded"}
    so_far, counts = F.lit(True), []
    for name, stage in stages.items():
        so_far = so_far & F.coalesce(F.col(stage), F.lit(False))
        counts.append(F.count_if(so_far).alias(name))
    return reached.groupBy("month").agg(*counts)
