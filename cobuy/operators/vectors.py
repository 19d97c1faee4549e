"""Buyer vectors: dense customer positions and sparse 0/1 product vectors.

A product's buyer vector has one position per known customer.  Positions
are numbered densely from 0 without a global sort: customers are spread over
hash buckets, numbered within each bucket, and each bucket is shifted by the
number of customers in the buckets before it.  Only the per-bucket counts,
one row per bucket, are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(
    ids: DataFrame, column: str, position: str, buckets: int | None = None, type_name: str = "bigint"
) -> DataFrame:
    """Numbers the distinct values of ``column`` 0..K-1 as ``position``.

    The numbering depends only on the values and ``buckets``, so recomputing
    a lost partition gives the same numbers.
    """
    if buckets is None:
        buckets = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = ids.select(column).distinct()
    bucketed = distinct.withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    positioned = bucketed.withColumn(
        "in_bucket", F.row_number().over(Window.partitionBy("bucket").orderBy(column)) - 1
    )
    counts = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    offsets = counts.select(
        "bucket",
        (
            F.sum("size").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
            - F.col("size")
        ).alias("offset"),
    )
    # ``offsets`` has at most ``buckets`` rows, a bound fixed by the caller.
    return positioned.join(F.broadcast(offsets), "bucket").select(
        column, (F.col("offset") + F.col("in_bucket")).cast(type_name).alias(position)
    )


def customer_index(customers: DataFrame, buckets: int | None = None) -> DataFrame:
    """``user_id``, ``user_index``: each distinct customer numbered 0..M-1."""
    ids = customers.select(F.col("usu_id").alias("user_id"))
    return dense_positions(ids, "user_id", "user_index", buckets)


def indexed_purchases(purchases: DataFrame, index: DataFrame) -> DataFrame:
    """Purchases with the buyer's vector position, keyed by product."""
    return purchases.join(index, "user_id").select("product_id", "user_id", "user_index")
