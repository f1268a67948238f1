"""Products that are bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(lines: DataFrame, part: int = 500) -> DataFrame:
    """Pairs of products that share an order, with their numbers of orders and the lift.

    Lines without order_id or product_id are left out; repeated products of an order count once. ``lift`` is how much
    more often the two meet than if orders were filled by chance.

    The pairs of an order grow with the square of its products. So the products of a large order are dealt into parts
    of about ``part`` by hash, and each pair of parts is a join key of its own, which spreads the
    pairs of one order over many tasks. An ordinary order has one part, and its lines are not copied.
    """
    items = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    sizes = items.groupBy("order_id").agg(F.count("*").alias("products"))
    orders = sizes.count()
    split = sizes.where(F.col("products") > part).select("order_id", F.ceil(F.col("products") / part).cast("int").alias("parts"))
    dealt = items.join(split, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    dealt = dealt.select("order_id", "product_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    a = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("i"), F.col("other").alias("j"))
    b = dealt.select("order_id", F.col("product_id").alias("product_b"), F.col("own").alias("j"), F.col("other").alias("i"))
    together = a.join(b, ["order_id", "i", "j"]).where("product_a < product_b")
    pairs = together.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    per_product = items.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.withColumnsRenamed({"product_id": f"product_{side}", "n": f"orders_{side}"}), f"product_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"),
    )
