"""Baskets and co-purchased product pairs.

"Bought together" means bought by the same customer, in any of their orders.
A customer with b distinct products yields b*(b-1)/2 pairs, so one very large
basket (a bulk-buying account) would put a quadratic amount of work on the
single task that holds that customer.  ``basket_pair_rows`` therefore salts
the self-join: a customer is split into ceil(b / chunk) salts, each of the
customer's products goes to one salt on the left side and is copied to every
salt on the right side.  Each pair is still produced exactly once, while no
join key carries more than ``chunk * b`` pair rows.  Ordinary customers get a
single salt and pay nothing extra.

Where only the number of common customers matters, ``pair_blocks`` counts it
without a row per customer and pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.pair_blocks import count_in_blocks

# Largest number of left-side products a salt holds before a basket is split.
DEFAULT_PAIR_CHUNK = 256
# Customers whose baskets are packed into one row to count pairs.
DEFAULT_PACKED_CUSTOMERS = 10_000


def basket_sizes(purchases: DataFrame) -> DataFrame:
    """``user_id``, ``basket_size``: distinct products per customer."""
    return purchases.groupBy("user_id").agg(F.count("*").cast("int").alias("basket_size"))


def customer_baskets(purchases: DataFrame) -> DataFrame:
    """Each customer's products as an ascending array, with its size.

    The array is the requested output, one row per customer; its length is
    bounded by the catalog size because purchases are distinct pairs.
    """
    return purchases.groupBy("user_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("items"),
        F.count("*").cast("int").alias("basket_size"),
    )


def basket_pair_rows(
    purchases: DataFrame,
    weight: str | None = None,
    chunk: int = DEFAULT_PAIR_CHUNK,
    from_products: DataFrame | None = None,
    from_rows: DataFrame | None = None,
) -> DataFrame:
    """One row per customer and pair of their products, ``item1 < item2``.

    Columns ``user_id``, ``item1``, ``item2`` and, when ``weight`` names a
    column of ``purchases``, ``weight1`` and ``weight2``.  ``purchases`` must
    hold distinct (user_id, product_id) rows.  Customers with one product
    make no pair and are dropped before the join.

    With ``from_products`` (a frame with ``product_id``) the rows are
    directed instead: ``item1`` ranges over those products only and
    ``item2`` over every other product of the same basket.  ``from_rows``
    (user_id, product_id rows of ``purchases``) restricts ``item1`` to those
    purchases in the same directed way.
    """
    sizes = (
        basket_sizes(purchases)
        .where(F.col("basket_size") > 1)
        .select("user_id", F.ceil(F.col("basket_size") / F.lit(chunk)).cast("int").alias("salts"))
    )
    sized = purchases.join(sizes, "user_id")
    extra_left = [F.col(weight).alias("weight1")] if weight else []
    extra_right = [F.col(weight).alias("weight2")] if weight else []
    left_source = sized
    if from_products is not None:
        left_source = sized.join(from_products.select("product_id"), "product_id", "left_semi")
    if from_rows is not None:
        left_source = left_source.join(
            from_rows.select("user_id", "product_id"), ["user_id", "product_id"], "left_semi"
        )
    left = left_source.select(
        "user_id",
        F.col("product_id").alias("item1"),
        F.pmod(F.xxhash64("product_id"), F.col("salts")).cast("int").alias("salt"),
        *extra_left,
    )
    right = sized.select(
        "user_id",
        F.col("product_id").alias("item2"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        *extra_right,
    )
    # Both sides are hash-partitioned on the join key with an explicit count.
    # The input is small next to the pairs it generates, and adaptive
    # execution would otherwise merge its partitions (or stream the join from
    # a merged side), leaving the quadratic expansion to a handful of tasks.
    partitions = _shuffle_partitions(purchases)
    left = left.repartition(partitions, "user_id", "salt")
    right = right.repartition(partitions, "user_id", "salt")
    directed = from_products is not None or from_rows is not None
    keep = F.col("item1") != F.col("item2") if directed else F.col("item1") < F.col("item2")
    pairs = left.join(right, ["user_id", "salt"]).where(keep)
    return pairs.select("user_id", "item1", "item2", *(["weight1", "weight2"] if weight else []))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def copurchase_pairs(purchases: DataFrame, chunk: int = DEFAULT_PACKED_CUSTOMERS) -> DataFrame:
    """``item1 < item2`` with ``shared_buyers``, the customers who bought both."""
    return count_in_blocks(purchases, chunk).select("item1", "item2", F.col("shared").alias("shared_buyers"))


def product_buyer_counts(purchases: DataFrame) -> DataFrame:
    """``product_id``, ``buyers``: distinct customers per purchased product.

    Customers who bought a single product count here although they form no
    pair; this is the norm of the product's buyer vector.
    """
    return purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))


def pair_buyer_counts(
    purchases: DataFrame, chunk: int = DEFAULT_PACKED_CUSTOMERS, best: int | None = None
) -> DataFrame:
    """Co-purchased pairs with ``shared``, ``buyers1`` and ``buyers2``.

    ``chunk`` and ``best`` are those of ``count_in_blocks``.
    """
    return count_in_blocks(purchases, chunk, best)
