"""Basket analysis over the sales fact: product pairs and association rules.

Pairs are counted directly. Rules need itemsets of every size, which Spark ML's
parallel FP-growth mines from conditional trees split by item.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.session import checkpoint_dir


def order_baskets(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL product keys of each order."""
    return (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("order_number")
        .agg(F.array_sort(F.collect_set("product_key")).alias("items"))
    )


def product_pairs_in_orders(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders``
    orders, with each product's order count and the pair's lift.

    Every order counts once for itself, for each of its products and for each pair
    of them, and tasks add these up before the shuffle. What is left is at most one
    row per pair of the catalogue, however many orders there are.
    """
    checkpoint_dir(fact.sparkSession)
    # NULL stands for the order itself.
    items = order_baskets(fact).select(F.concat(F.array(F.lit(None).cast("bigint")), "items").alias("items"))
    pairs = items.select("items", F.posexplode("items").alias("at", "product_a")).select(
        "product_a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("product_b")
    )
    counts = pairs.where("product_a is null or product_a != product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    alone = counts.where("product_a is null and product_b is not null")
    a, b = (alone.select(F.col("product_b").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    total = counts.where("product_b is null").select(F.col("orders").alias("total"))
    together = counts.where((F.col("orders") >= min_orders) & F.col("product_a").isNotNull())
    lift = F.col("orders").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        together.join(a, "product_a")
        .join(b, "product_b")
        .withColumn("total", total.scalar())
        .select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
    )


def product_association_rules(
    fact: DataFrame, min_support: float = 0.002, min_confidence: float = 0.3
) -> DataFrame:
    """Rules ``antecedent => consequent`` from every frequent itemset of at
    least two products (one consequent per rule)."""
    baskets = order_baskets(fact)
    total = baskets.count()
    if total == 0:
        return fact.sparkSession.createDataFrame(
            [], "antecedent array<bigint>, consequent bigint, support double, confidence double"
        )
    min_count = max(1, math.ceil(Fraction(str(min_support)) * total))
    # Spark keeps itemsets seen at least ceil(minSupport * total) times; half
    # a basket below the wanted count makes that ceiling exact.
    support = min(1.0, (min_count - 0.5) / total)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("_set"), F.col("freq").alias("_freq"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.array_sort(F.concat("antecedent", "consequent")).alias("_set"),
        "confidence",
    )
    # Support of the whole itemset, from its exact frequency.
    with_freq = rules.join(sets, "_set")
    return with_freq.select(
        "antecedent",
        "consequent",
        (F.col("_freq") / F.lit(float(total))).alias("support"),
        "confidence",
    )
