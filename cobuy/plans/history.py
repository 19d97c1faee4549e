"""Queries that read the exports and clean them step by step into purchases,
and the conversions of hand-typed text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.text import (
    conversion_valid,
    hhmm_to_hour,
    text_to_double,
    text_to_int,
    text_to_long,
)
from cobuy.operators import purchases as ops
from cobuy.plans.shop_sql import (
    ORDER_BUYERS_CTE,
    PURCHASES_CTE,
    RAW_PURCHASES_CTE,
    WHITESPACE_SQL,
)
from cobuy.sources.shop import load_shop_tables


def customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The set of known customer ids."""
    return ops.customer_ids(load_shop_tables(spark, source_dir).customers)


CUSTOMER_IDS_SQL = "SELECT DISTINCT usu_id AS user_id FROM usuario"


def catalog_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The set of catalog product ids, bought or not."""
    return ops.catalog_ids(load_shop_tables(spark, source_dir).products)


CATALOG_IDS_SQL = "SELECT DISTINCT pro_id AS product_id FROM producto"


def order_line_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of existing orders with the order's customer."""
    tables = load_shop_tables(spark, source_dir)
    return ops.order_line_buyers(tables.orders, tables.lines)


ORDER_LINE_BUYERS_SQL = f"""WITH {ORDER_BUYERS_CTE}
SELECT l.pedxpro_ped_id AS order_id, o.user_id, l.pedxpro_pro_id AS product_text
FROM pedxpro l JOIN order_buyers o ON o.order_id = l.pedxpro_ped_id"""


def nonblank_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose product id text is not blank, copied unchanged."""
    return ops.nonblank_order_lines(load_shop_tables(spark, source_dir).lines)


NONBLANK_ORDER_LINES_SQL = f"""SELECT * FROM pedxpro
WHERE pedxpro_pro_id IS NOT NULL AND trim(pedxpro_pro_id, {WHITESPACE_SQL}) <> ''"""


def raw_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (customer, product) before checking either against its table."""
    tables = load_shop_tables(spark, source_dir)
    return ops.raw_purchases(tables.orders, tables.lines)


RAW_PURCHASES_SQL = f"""WITH {RAW_PURCHASES_CTE}
SELECT user_id, product_id FROM raw_purchases"""


def known_customer_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases of customers present in the customer export."""
    return ops.known_customer_purchases(load_shop_tables(spark, source_dir))


KNOWN_CUSTOMER_PURCHASES_SQL = f"""WITH {RAW_PURCHASES_CTE}
SELECT user_id, product_id FROM raw_purchases
WHERE user_id IN (SELECT usu_id FROM usuario)"""


def catalog_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases of products present in the catalog."""
    return ops.catalog_purchases(load_shop_tables(spark, source_dir))


CATALOG_PURCHASES_SQL = f"""WITH {RAW_PURCHASES_CTE}
SELECT user_id, product_id FROM raw_purchases
WHERE product_id IN (SELECT pro_id FROM producto)"""


def purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean purchase history (computed, not stored)."""
    return ops.purchase_history(load_shop_tables(spark, source_dir))


PURCHASES_SQL = f"""WITH {PURCHASES_CTE}
SELECT user_id, product_id FROM purchases"""


def product_id_to_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct product id text with its BIGINT reading and validity."""
    lines = load_shop_tables(spark, source_dir).lines
    texts = lines.select(F.col("pedxpro_pro_id").alias("product_text")).distinct()
    value = text_to_long("product_text")
    return texts.select(
        "product_text",
        value.alias("product_id"),
        conversion_valid("product_text", value).alias("valid"),
    )


def _integer_sql(column: str, sql_type: str) -> str:
    trimmed = f"trim({column}, {WHITESPACE_SQL})"
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS {sql_type}) END"


PRODUCT_ID_TO_LONG_SQL = f"""SELECT product_text, v AS product_id,
       (product_text IS NULL OR v IS NOT NULL) AS valid
FROM (SELECT DISTINCT pedxpro_pro_id AS product_text,
             {_integer_sql('pedxpro_pro_id', 'BIGINT')} AS v
      FROM pedxpro)"""


def stock_to_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog stock text read as INT, with validity."""
    products = load_shop_tables(spark, source_dir).products
    value = text_to_int("pro_stock")
    return products.select(
        "pro_id", "pro_stock", value.alias("stock"), conversion_valid("pro_stock", value).alias("valid")
    )


STOCK_TO_INT_SQL = f"""SELECT pro_id, pro_stock, v AS stock, (pro_stock IS NULL OR v IS NOT NULL) AS valid
FROM (SELECT pro_id, pro_stock, {_integer_sql('pro_stock', 'INTEGER')} AS v FROM producto)"""


def price_to_double(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog list price text read as DOUBLE, with validity."""
    products = load_shop_tables(spark, source_dir).products
    value = text_to_double("pro_precio")
    return products.select(
        "pro_id", "pro_precio", value.alias("price"), conversion_valid("pro_precio", value).alias("valid")
    )


_PRICE_TRIMMED = f"trim(pro_precio, {WHITESPACE_SQL})"
PRICE_TO_DOUBLE_SQL = f"""SELECT pro_id, pro_precio, v AS price, (pro_precio IS NULL OR v IS NOT NULL) AS valid
FROM (SELECT pro_id, pro_precio,
        CASE
          WHEN regexp_full_match({_PRICE_TRIMMED}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
            THEN TRY_CAST(regexp_replace({_PRICE_TRIMMED}, '[dDfF]$', '') AS DOUBLE)
          WHEN regexp_full_match(lower({_PRICE_TRIMMED}), 'nan|[+-]?inf|[+-]?infinity')
            THEN TRY_CAST(lower({_PRICE_TRIMMED}) AS DOUBLE)
        END AS v
      FROM producto)"""


def order_hours(orders: DataFrame) -> DataFrame:
    """One row per order id: ``ped_id``, ``ped_hora``, ``hour``, ``valid``."""
    distinct_orders = orders.groupBy("ped_id").agg(F.max("ped_hora").alias("ped_hora"))
    hour = hhmm_to_hour("ped_hora")
    return distinct_orders.select(
        "ped_id", "ped_hora", hour.alias("hour"), conversion_valid("ped_hora", hour).alias("valid")
    )


def order_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's legacy HHmm text read as an hour, without validation."""
    return order_hours(load_shop_tables(spark, source_dir).orders)


_HOUR_VALUE = _integer_sql("ped_hora", "INTEGER")
ORDER_HOUR_CTE = f"""
order_hour AS (
    SELECT ped_id, ped_hora,
           CAST(substr(CASE WHEN v < 0
                            THEN '-' || (CASE WHEN length(CAST(-v::BIGINT AS VARCHAR)) >= 3
                                              THEN CAST(-v::BIGINT AS VARCHAR)
                                              ELSE lpad(CAST(-v::BIGINT AS VARCHAR), 3, '0') END)
                            ELSE (CASE WHEN length(CAST(v AS VARCHAR)) >= 4
                                       THEN CAST(v AS VARCHAR)
                                       ELSE lpad(CAST(v AS VARCHAR), 4, '0') END)
                       END, 1, 2) AS INTEGER) AS hour,
           (ped_hora IS NULL OR v IS NOT NULL) AS valid
    FROM (SELECT ped_id, max(ped_hora) AS ped_hora, {_HOUR_VALUE.replace('ped_hora', 'max(ped_hora)')} AS v
          FROM pedido GROUP BY ped_id)
)"""

ORDER_HOUR_SQL = f"""WITH {ORDER_HOUR_CTE}
SELECT ped_id, ped_hora, hour, valid FROM order_hour"""


def order_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per hour value; unreadable or missing hours as NULL."""
    hours = order_hours(load_shop_tables(spark, source_dir).orders)
    return hours.groupBy("hour").agg(F.count("*").alias("orders"))


ORDER_HOUR_PROFILE_SQL = f"""WITH {ORDER_HOUR_CTE}
SELECT hour, count(*) AS orders FROM order_hour GROUP BY hour"""
