"""Data-quality and sizing queries over the raw exports and the purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators import quality as ops
from cobuy.operators.pairs import basket_sizes, copurchase_pairs, product_buyer_counts
from cobuy.operators.purchases import purchase_history
from cobuy.operators.stats import lower_quantile, top_k
from cobuy.operators.summary import one_row, scalar_count
from cobuy.plans.shop_sql import PURCHASES_CTE, SIMILARITY_CTE, VALID_LINES_CTE
from cobuy.sources.shop import load_shop_tables


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids named by lines but missing from the orders."""
    return ops.orphan_order_lines(load_shop_tables(spark, source_dir))


ORPHAN_ORDER_LINES_SQL = """SELECT pedxpro_ped_id AS order_id, count(*) AS lines
FROM pedxpro WHERE pedxpro_ped_id NOT IN (SELECT ped_id FROM pedido)
GROUP BY pedxpro_ped_id"""


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no order line at all."""
    return ops.orders_without_lines(load_shop_tables(spark, source_dir))


ORDERS_WITHOUT_LINES_SQL = """SELECT ped_id AS order_id, max(ped_usu_id) AS user_id, max(ped_fecha) AS placed_at
FROM pedido WHERE ped_id NOT IN (SELECT pedxpro_ped_id FROM pedxpro)
GROUP BY ped_id"""


def unknown_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer is missing or unknown."""
    return ops.unknown_customer_orders(load_shop_tables(spark, source_dir))


UNKNOWN_CUSTOMER_ORDERS_SQL = """SELECT order_id, user_id FROM (
    SELECT ped_id AS order_id, max(ped_usu_id) AS user_id FROM pedido GROUP BY ped_id)
WHERE user_id IS NULL OR user_id NOT IN (SELECT usu_id FROM usuario)"""


def unknown_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable product ids missing from the catalog, with line counts."""
    return ops.unknown_product_lines(load_shop_tables(spark, source_dir))


UNKNOWN_PRODUCT_LINES_SQL = f"""WITH {VALID_LINES_CTE}
SELECT product_id, count(*) AS lines FROM valid_lines
WHERE product_id NOT IN (SELECT pro_id FROM producto)
GROUP BY product_id"""


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each raw export."""
    tables = load_shop_tables(spark, source_dir)
    named = {
        "usuario": tables.customers,
        "producto": tables.products,
        "pedido": tables.orders,
        "pedxpro": tables.lines,
    }
    rows = [
        one_row(
            spark,
            {
                "table_name": F.lit(name),
                "row_count": scalar_count(df),
                "distinct_rows": scalar_count(df.distinct()),
            },
        )
        for name, df in named.items()
    ]
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))


DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"""
    for t in ("usuario", "producto", "pedido", "pedxpro")
)


def basket_size_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket count, median and largest size, pair rows and distinct pairs."""
    purchases = purchase_history(load_shop_tables(spark, source_dir))
    sizes = basket_sizes(purchases)
    pair_rows = F.col("basket_size").cast("bigint") * (F.col("basket_size") - 1) / 2
    return one_row(
        spark,
        {
            "customers": scalar_count(sizes),
            "median_size": lower_quantile(sizes, "basket_size", 0.5),
            "max_size": sizes.select(F.max("basket_size")).scalar(),
            "pair_rows": sizes.select(F.sum(pair_rows).cast("bigint")).scalar(),
            "distinct_pairs": scalar_count(copurchase_pairs(purchases)),
        },
    )


BASKET_SIZE_STATS_SQL = f"""WITH {SIMILARITY_CTE},
sizes AS (SELECT user_id, count(*) AS b FROM purchases GROUP BY user_id)
SELECT (SELECT count(*) FROM sizes) AS customers,
       (SELECT min(b) FROM (SELECT b, sum(count(*)) OVER (ORDER BY b) AS cum FROM sizes GROUP BY b)
         WHERE cum >= 0.5 * (SELECT count(*) FROM sizes))::INTEGER AS median_size,
       (SELECT max(b) FROM sizes)::INTEGER AS max_size,
       (SELECT sum(b * (b - 1) / 2) FROM sizes)::BIGINT AS pair_rows,
       (SELECT count(*) FROM pair_counts) AS distinct_pairs"""


def top_products_by_buyers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most widely bought products and their share of buyers."""
    purchases = purchase_history(load_shop_tables(spark, source_dir))
    buyers = product_buyer_counts(purchases)
    customers = scalar_count(purchases.select("user_id").distinct())
    top = top_k(buyers, [F.col("buyers").desc(), F.col("product_id").asc()], k)
    return top.select(
        "product_id",
        "buyers",
        (F.col("buyers").cast("double") / customers.cast("double")).alias("share"),
        "rank",
    )


TOP_PRODUCTS_BY_BUYERS_SQL = f"""WITH {PURCHASES_CTE},
buyers AS (SELECT product_id, count(*) AS buyers FROM purchases GROUP BY product_id)
SELECT product_id, buyers,
       buyers::DOUBLE / (SELECT count(DISTINCT user_id) FROM purchases)::DOUBLE AS share,
       rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (ORDER BY buyers DESC, product_id) AS rank FROM buyers)
WHERE rank <= 20"""


def heaviest_baskets(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most distinct products."""
    sizes = basket_sizes(purchase_history(load_shop_tables(spark, source_dir)))
    top = top_k(sizes, [F.col("basket_size").desc(), F.col("user_id").asc()], k)
    pair_rows = F.col("basket_size").cast("bigint") * (F.col("basket_size") - 1) / 2
    return top.select("user_id", "basket_size", pair_rows.cast("bigint").alias("pair_rows"), "rank")


HEAVIEST_BASKETS_SQL = f"""WITH {PURCHASES_CTE},
sizes AS (SELECT user_id, count(*)::INTEGER AS basket_size FROM purchases GROUP BY user_id)
SELECT user_id, basket_size, (basket_size::BIGINT * (basket_size - 1) // 2)::BIGINT AS pair_rows,
       rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (ORDER BY basket_size DESC, user_id) AS rank FROM sizes)
WHERE rank <= 20"""
