"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio
from salesmart.operators.joins import join_dimension

# Products of an order that are paired in one go; larger orders are cut into blocks of these.
BLOCK_PRODUCTS = 200


def product_pairs(baskets: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """product_a < product_b for every pair in one order, from distinct (order_id, product_id).

    Other columns of `baskets` come along for both products, as `<name>_a` and `<name>_b`.
    An order's products are dealt into blocks, and each pair of blocks meets under a key of
    its own, so the pairs of a very large order are spread over many tasks.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = join_dimension(baskets, sizes, ["order_id"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("product_id"), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), blocks - 1))
    more = [c for c in baskets.columns if c not in ("order_id", "product_id")]
    of = lambda side: [F.col("product_id").alias(f"product_{side}"), *(F.col(c).alias(f"{c}_{side}") for c in more)]
    left = dealt.select("order_id", *of("a"), own.alias("block_a"), others.alias("block_b"))
    right = dealt.select("order_id", *of("b"), own.alias("block_b"), others.alias("block_a"))
    pairs = left.join(right, ["order_id", "block_a", "block_b"]).where("product_a < product_b")
    return pairs.drop("order_id", "block_a", "block_b")


def products_bought_together(fact: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that share an order, how often, and how much more than chance.

    A product counts once in an order. `confidence_a_b` is the share of orders with the first
    product that also hold the second; `lift` is 1 for products that meet as often as chance
    would have it.
    """
    baskets = fact.select("order_id", "product_id").distinct()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    # Counts join the baskets, which are fewer than their pairs.
    counted = product_pairs(join_dimension(baskets, counts, ["product_id"]), block)
    pairs = counted.groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders_together"))
    together, a, b = F.col("orders_together"), F.col("orders_a"), F.col("orders_b")
    all_orders = fact.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        ratio(together, a).alias("confidence_a_b"),
        ratio(together, b).alias("confidence_b_a"),
        ratio(together * all_orders, a * b).alias("lift"),
    )
