"""Sizing statistics: exact order statistics from histograms, and top-k lists.

Order statistics are read from a histogram of values (one row per distinct
value), so no single task ever holds all the values; the histogram of basket
sizes has at most as many rows as the catalog has products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str) -> DataFrame:
    """``value``, ``n``: how many rows carry each distinct value."""
    return df.groupBy(value).agg(F.count("*").alias("n"))


def lower_quantile(df: DataFrame, value: str, q: float) -> Column:
    """Scalar: the smallest value v with at least ``q`` of the rows <= v.

    Computed from the histogram with a running sum; the window runs over the
    histogram only, which is bounded by the number of distinct values.
    """
    hist = histogram(df, value)
    running = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy())
    cumulative = hist.select(value, F.sum("n").over(running).alias("cum"), total.alias("total"))
    return cumulative.where(F.col("cum") >= F.lit(q) * F.col("total")).select(F.min(value)).scalar()


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, ranked 1..k.

    Spark takes the top k within each partition before merging, so only
    k rows per partition reach the final step; the rank is numbered over
    those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
