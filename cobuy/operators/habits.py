"""What customers buy again and again, and the dense core of all purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.purchases import valid_product_lines
from cobuy.sources.shop import ShopTables
from cobuy.sources.store import use_shared_checkpoint_dir


def purchase_days(tables: ShopTables) -> DataFrame:
    """``user_id``, ``product_id`` and each different UTC ``day`` of purchase.

    Orders without an order time are left out.
    """
    day = F.expr("date_from_unix_date(CAST(floor(unix_seconds(ped_fecha) / 86400) AS INT))")
    orders = (
        tables.orders.where("ped_fecha IS NOT NULL AND ped_usu_id IS NOT NULL")
        .groupBy(F.col("ped_id").alias("order_id"))
        .agg(F.max("ped_usu_id").alias("user_id"), F.max(day).alias("day"))
        .join(tables.customers.select(F.col("usu_id").alias("user_id")), "user_id", "left_semi")
    )
    catalog = tables.products.select(F.col("pro_id").alias("product_id"))
    lines = valid_product_lines(tables.lines).join(catalog, "product_id", "left_semi")
    return lines.join(orders, "order_id").select("user_id", "product_id", "day").distinct()


def buy_again_days(days: DataFrame, least_days: int = 3) -> DataFrame:
    """When customers are likely to need a product again that they buy regularly.

    ``days`` is the result of ``purchase_days``.  Products bought on fewer than
    ``least_days`` (two or more) different days have no rhythm yet.
    """
    span, gaps = F.date_diff("last_day", "first_day"), F.col("days") - 1
    regular = (
        days.groupBy("user_id", "product_id")
        .agg(F.count("*").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .where(F.col("days") >= least_days)
    )
    # Whole numbers round halves up exactly.
    rounded = F.floor((2 * span + gaps) / (2 * gaps)).cast("int")
    return regular.select(
        "user_id", "product_id", "days", "last_day",
        (span / gaps).alias("usual_gap"),
        F.date_add("last_day", rounded).alias("due_day"),
    )


def dense_core(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The largest part of ``purchases`` without customers or products of fewer than ``k``.

    ``purchases`` has each ``user_id`` and ``product_id`` once.  Removing one
    can push others below ``k``, so rounds go on until none removes anything;
    each starts from a checkpoint of the last.
    """
    use_shared_checkpoint_dir(purchases.sparkSession)
    kept = purchases.select("user_id", "product_id").checkpoint()
    size, before = kept.count(), None
    while size != before:
        for side in ("user_id", "product_id"):
            few = kept.groupBy(side).agg(F.count("*").alias("n")).where(F.col("n") < k).select(side)
            kept = kept.join(few, side, "left_anti")
        kept = kept.select("user_id", "product_id").checkpoint()
        size, before = kept.count(), size
    return kept
