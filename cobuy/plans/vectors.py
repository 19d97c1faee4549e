"""Buyer-vector exports and the count-weighted similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.operators import vectors as ops
from cobuy.operators.purchases import purchase_history, purchase_lines
from cobuy.operators.similarity import weighted_item_similarity as weighted_similarity
from cobuy.operators.similarity import weighted_purchases
from cobuy.plans.shop_sql import VALID_LINES_CTE
from cobuy.sources.shop import load_shop_tables


def customer_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each known customer's position 0..M-1 in a buyer vector."""
    return ops.customer_index(load_shop_tables(spark, source_dir).customers)


def indexed_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with the buyer's vector position."""
    tables = load_shop_tables(spark, source_dir)
    return ops.indexed_purchases(purchase_history(tables), ops.customer_index(tables.customers))


def weighted_item_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cosine over vectors counting each customer's purchase lines."""
    lines = purchase_lines(load_shop_tables(spark, source_dir))
    return weighted_similarity(weighted_purchases(lines))


WEIGHTED_ITEM_SIMILARITY_SQL = f"""WITH {VALID_LINES_CTE},
order_buyers AS (SELECT ped_id AS order_id, max(ped_usu_id) AS user_id FROM pedido GROUP BY ped_id),
weights AS (
    SELECT o.user_id, v.product_id, count(*) AS w
    FROM valid_lines v JOIN order_buyers o USING (order_id)
    WHERE o.user_id IN (SELECT usu_id FROM usuario) AND v.product_id IN (SELECT pro_id FROM producto)
    GROUP BY 1, 2
),
norms AS (SELECT product_id, sqrt(sum(w::DOUBLE * w::DOUBLE)) AS norm FROM weights GROUP BY product_id),
dots AS (
    SELECT a.product_id AS item1, b.product_id AS item2, sum(a.w::DOUBLE * b.w::DOUBLE) AS dot
    FROM weights a JOIN weights b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT d.item1, d.item2,
       CASE WHEN n1.norm = 0 OR n2.norm = 0 THEN 0.0 ELSE d.dot / (n1.norm * n2.norm) END AS similarity
FROM dots d JOIN norms n1 ON n1.product_id = d.item1 JOIN norms n2 ON n2.product_id = d.item2"""
