"""Sets of products that are often on the same order.

Frequent item sets of any size come from Spark's FP-growth, which groups the
orders by their common products instead of listing every subset of an order.
Only products that are frequent themselves take part.  Each is on at least
one in ``SHARE`` orders, so there are at most SHARE times the mean order size of
them, however many orders there are.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.sources.store import SnapshotTable, new_run_dir

LEAST_ORDERS = 10
SHARE = 500


def order_bundles(order_products: DataFrame, least_orders: int = LEAST_ORDERS, share: int = SHARE) -> DataFrame:
    """Sets of two or more products on enough of the same orders.

    ``order_products`` has distinct (``order_id``, ``product_id``) rows.  A set
    counts when at least ``least_orders`` orders and one in ``share`` hold all of it.
    Returns ``products`` (ascending), ``orders`` and ``lift``, the set's share
    of all orders over the product of its members' own shares.
    """
    spark = order_products.sparkSession
    rows = SnapshotTable(spark, new_run_dir(spark, "order_products"))
    rows.replace(order_products.select("order_id", "product_id"))
    order_products = rows.read()
    n = order_products.select("order_id").distinct().count()
    # Whole numbers: the smallest count that is one in ``share`` of n or more.
    enough = max(least_orders, -(-n // share), 1)
    single = order_products.groupBy("product_id").agg(F.count("*").alias("single")).where(F.col("single") >= enough)
    frequent = order_products.join(single.select("product_id"), "product_id", "left_semi")
    orders = SnapshotTable(spark, new_run_dir(spark, "frequent_products"))
    orders.replace(frequent.groupBy("order_id").agg(F.collect_list("product_id").alias("items")).where(F.size("items") > 1))
    candidates = orders.read()
    found = candidates.count()
    if found < enough:
        return spark.createDataFrame([], "products array<bigint>, orders bigint, lift double")
    # FP-growth takes a share and rounds it up to a count; half a count less makes that exact.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    growth = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / found, numPartitions=partitions)
    sets = growth.fit(candidates).freqItemsets.where(F.size("items") > 1)
    sets = sets.select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"))
    members = sets.select("products", "orders", F.explode("products").alias("product_id")).join(single, "product_id")
    expected = F.product(F.col("single") / F.lit(float(n)))
    return members.groupBy("products", "orders").agg((F.first("orders") / F.lit(float(n)) / expected).alias("lift"))
