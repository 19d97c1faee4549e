"""Cosine similarity of products over their buyer sets.

With B(p) the customers who bought p:

    similarity(i, j) = |B(i) ∩ B(j)| / (sqrt|B(i)| * sqrt|B(j)|)

Buyer vectors are 0/1, so three counts give the cosine exactly and no vector
is materialised.  Only pairs with a common customer are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.functions.scoring import cosine_from_counts
from cobuy.operators.pairs import (
    DEFAULT_PACKED_CUSTOMERS,
    DEFAULT_PAIR_CHUNK,
    basket_pair_rows,
    pair_buyer_counts,
)


def item_similarity(
    purchases: DataFrame, chunk: int = DEFAULT_PACKED_CUSTOMERS, best: int | None = None
) -> DataFrame:
    """``item1 < item2`` and their cosine ``similarity``.

    With ``best``, pairs that cannot be among the ``best`` of either product
    may be missing: enough to rank up to ``best`` partners of every product.
    """
    counts = pair_buyer_counts(purchases, chunk, best)
    return counts.select(
        "item1", "item2", cosine_from_counts("shared", "buyers1", "buyers2").alias("similarity")
    )


def item_similarity_of_both(old: DataFrame, new: DataFrame, chunk: int = DEFAULT_PAIR_CHUNK) -> DataFrame:
    """``item_similarity`` of two histories: ``is_new``, ``item1``, ``item2``, ``similarity``.

    Two states of one history share most baskets, so their products are paired
    once and each pair's customers counted for both.
    """
    # Bit 1 marks purchases of the old history, bit 2 those of the new one.
    marked = old.withColumn("states", F.lit(1)).unionByName(new.withColumn("states", F.lit(2)))
    purchases = marked.groupBy("user_id", "product_id").agg(F.bit_or("states").alias("states"))

    def customers(states: Column, i: str = "") -> list[Column]:
        return [F.count_if(states.bitwiseAND(bit) > 0).alias(name + i) for bit, name in ((1, "old"), (2, "new"))]

    pairs = basket_pair_rows(purchases, weight="states", chunk=chunk)
    counts = pairs.groupBy("item1", "item2").agg(*customers(F.col("weight1").bitwiseAND(F.col("weight2"))))
    for i in ("1", "2"):
        buyers = purchases.groupBy(F.col("product_id").alias(f"item{i}")).agg(*customers(F.col("states"), i))
        counts = counts.join(buyers, f"item{i}")
    versions = [
        F.struct(
            F.lit(name == "new").alias("is_new"),
            F.when(F.col(name) > 0, cosine_from_counts(name, f"{name}1", f"{name}2")).alias("similarity"),
        )
        for name in ("old", "new")
    ]
    scores = counts.select("item1", "item2", F.inline(F.array(*versions)))
    return scores.where("similarity IS NOT NULL").select("is_new", "item1", "item2", "similarity")


def weighted_purchases(lines_with_buyers: DataFrame) -> DataFrame:
    """``user_id``, ``product_id``, ``weight``: lines per customer and product."""
    return lines_with_buyers.groupBy("user_id", "product_id").agg(F.count("*").alias("weight"))


def weighted_item_similarity(weighted: DataFrame, chunk: int = DEFAULT_PAIR_CHUNK) -> DataFrame:
    """Cosine of real-valued vectors w(product, customer).

    ``weighted`` holds one row per (user_id, product_id) with a positive
    ``weight``.  The dot product sums w1*w2 over common customers; each norm
    is the square root of the sum of squared weights over all the product's
    customers.  0.0 when a norm is zero.
    """
    rows = basket_pair_rows(weighted, weight="weight", chunk=chunk)
    dots = rows.groupBy("item1", "item2").agg(
        F.sum(F.col("weight1").cast("double") * F.col("weight2").cast("double")).alias("dot")
    )
    norms = weighted.groupBy("product_id").agg(
        F.sqrt(F.sum(F.col("weight").cast("double") * F.col("weight").cast("double"))).alias("norm")
    )
    scored = dots.join(
        norms.select(F.col("product_id").alias("item1"), F.col("norm").alias("norm1")), "item1"
    ).join(norms.select(F.col("product_id").alias("item2"), F.col("norm").alias("norm2")), "item2")
    return scored.select(
        "item1",
        "item2",
        F.when((F.col("norm1") == 0) | (F.col("norm2") == 0), F.lit(0.0))
        .otherwise(F.col("dot") / (F.col("norm1") * F.col("norm2")))
        .alias("similarity"),
    )
