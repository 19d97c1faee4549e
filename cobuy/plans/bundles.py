"""Products that sell together on one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.operators import bundles
from cobuy.plans.personal import order_products
from cobuy.plans.shop_sql import RAW_PURCHASES_CTE


def order_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of products on at least 10 orders and one order in 500, with their lift.

    An order's products are the catalog products on its lines, whoever the
    customer.
    """
    return bundles.order_bundles(order_products(spark, source_dir))


# Grows sets by one larger product at a time, as long as enough orders hold them.
ORDER_BUNDLES_SQL = f"""WITH RECURSIVE {RAW_PURCHASES_CTE},
on_orders AS (
    SELECT DISTINCT order_id, product_id FROM valid_lines
    WHERE product_id IN (SELECT pro_id FROM producto) AND order_id IN (SELECT ped_id FROM pedido)
),
n_orders AS (SELECT count(DISTINCT order_id) AS n FROM on_orders),
singles AS (SELECT product_id, count(*) AS single FROM on_orders GROUP BY product_id),
held AS (
    SELECT product_id, list(order_id) AS order_ids FROM on_orders
    GROUP BY product_id HAVING count(*) >= 10 AND count(*) * 500 >= (SELECT n FROM n_orders)
),
sets AS (
    SELECT [product_id] AS products, order_ids FROM held
    UNION ALL
    SELECT products, order_ids FROM (
        SELECT list_append(s.products, h.product_id) AS products, list_intersect(s.order_ids, h.order_ids) AS order_ids
        FROM sets s JOIN held h ON h.product_id > s.products[-1]
    ) WHERE len(order_ids) >= 10 AND len(order_ids) * 500 >= (SELECT n FROM n_orders)
)
SELECT s.products, len(s.order_ids)::BIGINT AS orders,
       len(s.order_ids) / any_value(n) / product(single / n) AS lift
FROM (SELECT *, unnest(products) AS product_id FROM sets WHERE len(products) > 1) s
JOIN singles USING (product_id), n_orders
GROUP BY s.products, s.order_ids"""
