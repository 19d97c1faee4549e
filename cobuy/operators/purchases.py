"""From raw exports to the clean purchase history: who bought which product.

A purchase is a distinct (customer, product) pair.  An order line becomes a
purchase when its order exists, its product id text reads as a 64-bit integer
naming a catalog product, and the order's customer is a known customer.
Repeated lines, orders exported twice and several orders of one customer all
collapse into one row per pair.

Plan shape.  Customers are checked on the order table (one row per order)
rather than on order lines, so a bulk-buying account meets the customer
check once per order, not once per line.  Lines are deduplicated to
(customer, product) with partial aggregation before any shuffle keyed by
customer alone, so a customer holding a large share of all lines never sends
those lines to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.text import is_blank, text_to_long
from cobuy.sources.shop import ShopTables


def customer_ids(customers: DataFrame) -> DataFrame:
    """Distinct known customer ids (``user_id``); copies in the export collapse."""
    return customers.select(F.col("usu_id").alias("user_id")).distinct()


def catalog_ids(products: DataFrame) -> DataFrame:
    """Distinct catalog product ids (``product_id``), bought or not."""
    return products.select(F.col("pro_id").alias("product_id")).distinct()


def order_buyers(orders: DataFrame) -> DataFrame:
    """One row per order id with its customer (``order_id``, ``user_id``).

    Orders exported twice are identical copies, so grouping by id and taking
    the customer of any copy is exact; the result is hash-partitioned by
    order id, which the join to order lines reuses.
    """
    return orders.groupBy(F.col("ped_id").alias("order_id")).agg(
        F.max("ped_usu_id").alias("user_id")
    )


def known_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer is non-null and present in the customer export."""
    buyers = order_buyers(orders).where(F.col("user_id").isNotNull())
    return buyers.join(
        customers.select(F.col("usu_id").alias("user_id")), "user_id", "left_semi"
    )


def order_line_buyers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order line of an existing order with that order's customer.

    Columns ``order_id``, ``user_id`` (may be NULL, 0 or unknown) and
    ``product_text`` (the raw product id text).  Lines of missing orders are
    dropped; a line repeated in the export stays repeated.
    """
    raw = lines.select(
        F.col("pedxpro_ped_id").alias("order_id"),
        F.col("pedxpro_pro_id").alias("product_text"),
    )
    return raw.join(order_buyers(orders), "order_id").select("order_id", "user_id", "product_text")


def nonblank_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines whose product id text is not NULL, empty or white space."""
    return lines.where(~is_blank("pedxpro_pro_id"))


def valid_product_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a readable product id: ``order_id``, ``product_id``."""
    parsed = lines.select(
        F.col("pedxpro_ped_id").alias("order_id"),
        text_to_long("pedxpro_pro_id").alias("product_id"),
    )
    return parsed.where(F.col("product_id").isNotNull())


def raw_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (customer, product) of lines with a readable id and an order.

    Neither side is checked against its table: ``user_id`` may be NULL (one
    group per product), 0 or unknown, and ``product_id`` may be retired.
    """
    joined = valid_product_lines(lines).join(order_buyers(orders), "order_id")
    return joined.select("user_id", "product_id").distinct()


def known_customer_purchases(tables: ShopTables) -> DataFrame:
    """Purchases of known customers; products are not checked."""
    joined = valid_product_lines(tables.lines).join(
        known_customer_orders(tables.orders, tables.customers), "order_id"
    )
    return joined.select("user_id", "product_id").distinct()


def catalog_purchases(tables: ShopTables) -> DataFrame:
    """Purchases of catalog products; customers are not checked."""
    in_catalog = raw_purchases(tables.orders, tables.lines).join(
        tables.products.select(F.col("pro_id").alias("product_id")), "product_id", "left_semi"
    )
    return in_catalog.select("user_id", "product_id")


def purchase_lines(tables: ShopTables) -> DataFrame:
    """(user_id, product_id) of every order line that yields a purchase,
    repeats kept: one row per line, orders exported twice counted once."""
    lines = valid_product_lines(tables.lines).join(
        tables.products.select(F.col("pro_id").alias("product_id")), "product_id", "left_semi"
    )
    joined = lines.join(known_customer_orders(tables.orders, tables.customers), "order_id")
    return joined.select("user_id", "product_id")


def purchase_history(tables: ShopTables) -> DataFrame:
    """The clean purchase history: known customers and catalog products only."""
    return purchase_lines(tables).distinct()


def purchase_history_of_orders(tables: ShopTables, orders: DataFrame) -> DataFrame:
    """The purchase history restricted to the lines of the given orders."""
    return purchase_history(
        ShopTables(tables.customers, tables.products, orders, tables.lines)
    )
