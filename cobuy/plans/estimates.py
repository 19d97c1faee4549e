"""Estimates for sizing and exploring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.operators import sketches
from cobuy.operators.purchases import purchase_history, purchase_lines
from cobuy.sources.shop import load_shop_tables


def approx_product_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per purchased product (HyperLogLog++)."""
    return sketches.approx_product_buyers(purchase_lines(load_shop_tables(spark, source_dir)))


def approx_basket_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket-size quantiles 0.5, 0.9, 0.99 and 0.999, estimated."""
    return sketches.approx_basket_size_quantiles(purchase_history(load_shop_tables(spark, source_dir)))


def approx_distinct_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct co-purchased pairs, and the exact pair-row count."""
    return sketches.approx_distinct_pairs(purchase_history(load_shop_tables(spark, source_dir)))


def minhash_similar_products(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Product pairs with buyer-set Jaccard at least ``threshold``, via LSH."""
    return sketches.minhash_similar_products(purchase_history(load_shop_tables(spark, source_dir)), threshold)
