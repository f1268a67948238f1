"""Probable duplicate customers: ids linked by a shared email or phone, as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.components import connected
from tierflow.schemas import INVALID_PHONE


def identity_links(customers: DataFrame) -> DataFrame:
    """(customer_id, token) pairs: an id and each linking value it holds.

    Emails are compared lower-cased and trimmed and must be non-empty; phones must not be the
    invalid sentinel. Two ids are linked when they share a token, so the graph is stored as
    id-token memberships (linear in the ids) instead of id pairs (quadratic in a shared value).
    """
    email = F.trim(F.lower(F.col("email")))
    tokens = F.array(
        F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
        F.when(F.col("phone").isNotNull() & (F.col("phone") != F.lit(INVALID_PHONE)), F.concat(F.lit("p:"), F.col("phone"))),
    )
    return (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.explode(F.filter(tokens, lambda t: t.isNotNull())).alias("token"))
        .distinct()
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """(customer_id, group_id): each id with the smallest id that shared values lead to.

    Ids and their linking values form one graph, whose components are found in a number of rounds
    that grows with the logarithm of the longest chain.
    """
    ids = customers.where("customer_id is not null").select("customer_id").distinct()
    links = identity_links(customers).select(F.concat(F.lit("c:"), "customer_id").alias("a"), F.col("token").alias("b"))
    found = connected(links).where(F.col("id").startswith("c:")).select(F.substring("id", 3, 1 << 30).alias("customer_id"), "root")
    # Ids sort before the values, so the smallest member of a component is an id.
    groups = found.select("customer_id", F.substring("root", 3, 1 << 30).alias("group_id"))
    return ids.join(groups, "customer_id", "left").withColumn("group_id", F.coalesce("group_id", "customer_id"))


def customer_identity_groups(history: DataFrame) -> DataFrame:
    """For each current customer id: its group (smallest id of the component) and group size."""
    groups = identity_groups(history.where("is_current = 1")).checkpoint()
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def buyer_master_records(history: DataFrame, fact: DataFrame) -> DataFrame:
    """One record per group of ids that denote one buyer, with contact data, profit and order count.

    Each contact column has the smallest value among the members' current versions, an invalid phone only if there is no other.
    """
    current = history.where("is_current = 1 and customer_id is not null")
    groups = identity_groups(current).withColumnRenamed("group_id", "buyer_id").checkpoint()
    phone = F.coalesce(F.min(F.when(F.col("phone") != INVALID_PHONE, F.col("phone"))), F.min("phone"))
    contacts = current.join(groups, "customer_id").groupBy("buyer_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        F.min("customer_name").alias("customer_name"),
        F.min("email").alias("email"),
        phone.alias("phone"),
        F.min("address").alias("address"),
    )
    orders = fact.join(groups, "customer_id").groupBy("buyer_id", "order_id").agg(F.sum("profit").alias("profit"))
    sums = orders.groupBy("buyer_id").agg(
        F.sum("profit").cast("decimal(30,2)").alias("total_profit"), F.count("order_id").alias("order_count")
    )
    return contacts.join(sums, "buyer_id", "left").fillna(0, ["order_count"])
