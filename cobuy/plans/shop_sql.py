"""SQL fragments (DuckDB dialect) that restate the cleaning rules.

They run over views named after the exports (usuario, producto, pedido,
pedxpro) and serve as independent statements of what the Spark plans
return; tests compare the two.  Each query module composes its own SQL from
these common table expressions.
"""

# The characters trimmed around typed values: space, tab, line feed,
# carriage return, vertical tab, form feed.
WHITESPACE_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

# Order lines with a readable product id (order_id, product_id).
VALID_LINES_CTE = f"""
valid_lines AS (
    SELECT pedxpro_ped_id AS order_id,
           TRY_CAST(trim(pedxpro_pro_id, {WHITESPACE_SQL}) AS BIGINT) AS product_id
    FROM pedxpro
    WHERE regexp_full_match(trim(pedxpro_pro_id, {WHITESPACE_SQL}), '[+-]?[0-9]+')
      AND TRY_CAST(trim(pedxpro_pro_id, {WHITESPACE_SQL}) AS BIGINT) IS NOT NULL
)"""

# One row per order id with its customer (order_id, user_id).
ORDER_BUYERS_CTE = """
order_buyers AS (
    SELECT ped_id AS order_id, max(ped_usu_id) AS user_id
    FROM pedido
    GROUP BY ped_id
)"""

# Distinct (user_id, product_id) before checking either against its table.
RAW_PURCHASES_CTE = f"""{VALID_LINES_CTE},
{ORDER_BUYERS_CTE},
raw_purchases AS (
    SELECT DISTINCT o.user_id, v.product_id
    FROM valid_lines v JOIN order_buyers o USING (order_id)
)"""

# The clean purchase history: known customers, catalog products.
PURCHASES_CTE = f"""{RAW_PURCHASES_CTE},
purchases AS (
    SELECT user_id, product_id FROM raw_purchases
    WHERE user_id IN (SELECT usu_id FROM usuario)
      AND product_id IN (SELECT pro_id FROM producto)
)"""


def scoring_ctes(purchases: str = "purchases", prefix: str = "") -> str:
    """CTEs scoring the pairs of ``purchases``: buyer counts, pair counts,
    similarities (item1 < item2) and both directions, names prefixed."""
    return f"""
{prefix}buyer_counts AS (
    SELECT product_id, count(*) AS buyers FROM {purchases} GROUP BY product_id
),
{prefix}pair_counts AS (
    SELECT a.product_id AS item1, b.product_id AS item2, count(*) AS shared
    FROM {purchases} a JOIN {purchases} b
      ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY 1, 2
),
{prefix}similarities AS (
    SELECT p.item1, p.item2, p.shared, c1.buyers AS buyers1, c2.buyers AS buyers2,
           p.shared::DOUBLE / (sqrt(c1.buyers::DOUBLE) * sqrt(c2.buyers::DOUBLE)) AS similarity
    FROM {prefix}pair_counts p
    JOIN {prefix}buyer_counts c1 ON c1.product_id = p.item1
    JOIN {prefix}buyer_counts c2 ON c2.product_id = p.item2
),
{prefix}directed AS (
    SELECT item1 AS itemMain, item2 AS itemRelated, similarity FROM {prefix}similarities
    UNION ALL
    SELECT item2 AS itemMain, item1 AS itemRelated, similarity FROM {prefix}similarities
)"""


# Co-purchased pairs with shared and per-product buyer counts, and cosine.
SIMILARITY_CTE = f"{PURCHASES_CTE},{scoring_ctes()}"


def recommendations_cte(
    n: int = 5, source: str = "directed", name: str = "recommendations", with_rank: bool = False
) -> str:
    """A CTE keeping the ``n`` best rows per itemMain of ``source``."""
    rank = ", rn AS rank" if with_rank else ""
    return f"""
{name} AS (
    SELECT itemMain, itemRelated, similarity{rank} FROM (
        SELECT *, row_number() OVER (
            PARTITION BY itemMain ORDER BY similarity DESC, itemRelated ASC) AS rn
        FROM {source}
    ) WHERE rn <= {n}
)"""


# The flagship result with N = 5, as a CTE named recommendations.
RECOMMENDATIONS_CTE = f"{SIMILARITY_CTE},{recommendations_cte(5)}"


# Split rule: md5 of '<seed>:<id>', first 8 hex digits as an unsigned integer,
# modulo 10000, below fraction * 10000 trains.
def side_sql(user_id: str = "user_id", seed: int = 42, train_fraction: float = 0.8) -> str:
    threshold = int(round(train_fraction * 10000))
    bucket = f"((('0x' || substr(md5('{seed}:' || CAST({user_id} AS VARCHAR)), 1, 8))::BIGINT) % 10000)"
    return f"CASE WHEN {bucket} < {threshold} THEN 'train' ELSE 'test' END"


# Hold-out inputs: test purchases (known customers, any product id) and the
# training side's recommendations (N = 10 kept with their rank).
HOLDOUT_CTE = f"""{RAW_PURCHASES_CTE},
known AS (SELECT user_id, product_id FROM raw_purchases WHERE user_id IN (SELECT usu_id FROM usuario)),
sided AS (SELECT user_id, product_id, {side_sql()} AS side FROM known),
test AS (SELECT user_id, product_id FROM sided WHERE side = 'test'),
train AS (
    SELECT user_id, product_id FROM sided
    WHERE side = 'train' AND product_id IN (SELECT pro_id FROM producto)
),{scoring_ctes("train", "train_")},
{recommendations_cte(10, "train_directed", "train_ranked", with_rank=True)},
train_recs AS (SELECT itemMain, itemRelated, similarity FROM train_ranked WHERE rank <= 5),
related AS (
    SELECT itemMain AS product_id, list_sort(list(itemRelated)) AS related
    FROM train_recs GROUP BY itemMain
),
with_related AS (SELECT t.product_id, t.user_id, r.related FROM test t JOIN related r USING (product_id)),
eligible AS (SELECT user_id, count(*) AS purchases FROM test GROUP BY user_id HAVING count(*) >= 2)"""
