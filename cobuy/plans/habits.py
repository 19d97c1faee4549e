"""Reminders of regular purchases, and the dense core for training models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.operators import habits
from cobuy.operators.purchases import purchase_history
from cobuy.plans.shop_sql import PURCHASES_CTE, RAW_PURCHASES_CTE
from cobuy.sources.shop import load_shop_tables


def buy_again_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that customers bought on three days or more, and when they are due again."""
    return habits.buy_again_days(habits.purchase_days(load_shop_tables(spark, source_dir)))


BUY_AGAIN_REMINDERS_SQL = f"""WITH {RAW_PURCHASES_CTE},
placed AS (SELECT DISTINCT ped_id AS order_id, ped_fecha::DATE AS day FROM pedido WHERE ped_fecha IS NOT NULL),
bought AS (
    SELECT DISTINCT user_id, product_id, day
    FROM valid_lines JOIN order_buyers USING (order_id) JOIN placed USING (order_id)
    WHERE user_id IN (SELECT usu_id FROM usuario) AND product_id IN (SELECT pro_id FROM producto)
),
regular AS (
    SELECT user_id, product_id, count(*) AS days, max(day) AS last_day, (max(day) - min(day)) / (count(*) - 1) AS usual_gap
    FROM bought GROUP BY user_id, product_id HAVING count(*) >= 3
)
SELECT *, last_day + floor(usual_gap + 0.5)::INTEGER AS due_day FROM regular"""


def purchase_core(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Purchases among customers and products that all have at least ``k`` of each other."""
    return habits.dense_core(purchase_history(load_shop_tables(spark, source_dir)), k)


# Each round keeps what has ten partners; the last one left nothing to remove, or nothing at all.
PURCHASE_CORE_SQL = f"""WITH RECURSIVE {PURCHASES_CTE},
rounds AS (
    SELECT 0 AS round, user_id, product_id FROM purchases
    UNION ALL
    SELECT round + 1, user_id, product_id FROM (
        SELECT *, min(partners) OVER () AS fewest FROM (
            SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY product_id)) AS partners FROM rounds
        )
    ) WHERE fewest < 10 AND partners >= 10
),
last_round AS (SELECT user_id, product_id FROM rounds WHERE round = (SELECT max(round) FROM rounds))
SELECT user_id, product_id FROM last_round
QUALIFY count(*) OVER (PARTITION BY user_id) >= 10 AND count(*) OVER (PARTITION BY product_id) >= 10"""
