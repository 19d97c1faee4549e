"""Queries over co-purchases, similarities and the recommendation lists.

Every function takes a SparkSession and the folder holding the exports and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.operators import pairs as pair_ops
from cobuy.operators import ranking
from cobuy.operators.purchases import catalog_ids, customer_ids, purchase_history
from cobuy.operators.similarity import item_similarity as score_pairs
from cobuy.operators.summary import one_row, scalar_count
from cobuy.plans.shop_sql import (
    PURCHASES_CTE,
    RECOMMENDATIONS_CTE,
    SIMILARITY_CTE,
    recommendations_cte,
)
from cobuy.sources.shop import load_shop_tables


def _purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_history(load_shop_tables(spark, source_dir))


def recommendations(spark: SparkSession, source_dir: str, n: int = ranking.DEFAULT_TOP_N) -> DataFrame:
    """Each product's ``n`` most similar co-purchased products.

    Similarity is the cosine of the two products' buyer sets; ties go to the
    smaller related id; products without a co-purchase get no rows.
    """
    return ranking.top_n_items(score_pairs(_purchases(spark, source_dir), best=n), n)


RECOMMENDATIONS_SQL = f"""WITH {RECOMMENDATIONS_CTE}
SELECT itemMain, itemRelated, similarity FROM recommendations"""


def customer_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's purchased products, ascending, with their number."""
    return pair_ops.customer_baskets(_purchases(spark, source_dir))


CUSTOMER_BASKETS_SQL = f"""WITH {PURCHASES_CTE}
SELECT user_id, list_sort(list(product_id)) AS items, count(*)::INTEGER AS basket_size
FROM purchases GROUP BY user_id"""


def multi_item_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets of customers with more than one distinct product."""
    return customer_baskets(spark, source_dir).where(F.col("basket_size") > 1)


MULTI_ITEM_BASKETS_SQL = f"""WITH {PURCHASES_CTE}
SELECT user_id, list_sort(list(product_id)) AS items, count(*)::INTEGER AS basket_size
FROM purchases GROUP BY user_id HAVING count(*) > 1"""


def copurchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of different products with a common customer, and how many."""
    return pair_ops.copurchase_pairs(_purchases(spark, source_dir))


COPURCHASE_PAIRS_SQL = f"""WITH {SIMILARITY_CTE}
SELECT item1, item2, shared AS shared_buyers FROM pair_counts"""


def product_buyer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per purchased product."""
    return pair_ops.product_buyer_counts(_purchases(spark, source_dir))


PRODUCT_BUYER_COUNTS_SQL = f"""WITH {SIMILARITY_CTE}
SELECT product_id, buyers FROM buyer_counts"""


def pair_buyer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Co-purchased pairs with shared and per-product buyer counts."""
    return pair_ops.pair_buyer_counts(_purchases(spark, source_dir))


PAIR_BUYER_COUNTS_SQL = f"""WITH {SIMILARITY_CTE}
SELECT item1, item2, shared, buyers1, buyers2 FROM similarities"""


def item_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cosine similarity of every co-purchased pair, ``item1 < item2``."""
    return score_pairs(_purchases(spark, source_dir))


ITEM_SIMILARITY_SQL = f"""WITH {SIMILARITY_CTE}
SELECT item1, item2, similarity FROM similarities"""


def top_n_forward(spark: SparkSession, source_dir: str, n: int = ranking.DEFAULT_TOP_N) -> DataFrame:
    """Best ``n`` larger-id partners per product."""
    return ranking.top_n_forward(score_pairs(_purchases(spark, source_dir), best=n), n)


TOP_N_FORWARD_SQL = f"""WITH {SIMILARITY_CTE},
forward AS (SELECT item1 AS itemMain, item2 AS itemRelated, similarity FROM similarities),
{recommendations_cte(5, "forward", "best")}
SELECT * FROM best"""


def top_n_reverse(spark: SparkSession, source_dir: str, n: int = ranking.DEFAULT_TOP_N) -> DataFrame:
    """Best ``n`` smaller-id partners per product."""
    return ranking.top_n_reverse(score_pairs(_purchases(spark, source_dir), best=n), n)


TOP_N_REVERSE_SQL = f"""WITH {SIMILARITY_CTE},
reverse AS (SELECT item2 AS itemMain, item1 AS itemRelated, similarity FROM similarities),
{recommendations_cte(5, "reverse", "best")}
SELECT * FROM best"""


def directed_candidates(spark: SparkSession, source_dir: str, n: int = ranking.DEFAULT_TOP_N) -> DataFrame:
    """Union of the forward and reverse best-``n`` lists."""
    return ranking.directed_candidates(score_pairs(_purchases(spark, source_dir), best=n), n)


DIRECTED_CANDIDATES_SQL = f"""WITH {SIMILARITY_CTE},
forward AS (SELECT item1 AS itemMain, item2 AS itemRelated, similarity FROM similarities),
reverse AS (SELECT item2 AS itemMain, item1 AS itemRelated, similarity FROM similarities),
{recommendations_cte(5, "forward", "best_forward")},
{recommendations_cte(5, "reverse", "best_reverse")}
SELECT * FROM best_forward UNION ALL SELECT * FROM best_reverse"""


def related_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each recommended product's related ids as one ascending list."""
    return ranking.related_lists(recommendations(spark, source_dir))


RELATED_LISTS_SQL = f"""WITH {RECOMMENDATIONS_CTE}
SELECT itemMain, list_sort(list(DISTINCT itemRelated)) AS related
FROM recommendations GROUP BY itemMain"""


def recommendation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of catalog products that get at least one recommendation."""
    tables = load_shop_tables(spark, source_dir)
    recs = ranking.top_n_items(score_pairs(purchase_history(tables), best=ranking.DEFAULT_TOP_N))
    catalog = scalar_count(catalog_ids(tables.products))
    recommended = scalar_count(recs.select("itemMain").distinct())
    return one_row(
        spark,
        {"catalog_products": catalog, "recommended_products": recommended},
    ).withColumn(
        "coverage",
        F.when(
            F.col("catalog_products") > 0,
            F.col("recommended_products").cast("double") / F.col("catalog_products").cast("double"),
        ),
    )


RECOMMENDATION_COVERAGE_SQL = f"""WITH {RECOMMENDATIONS_CTE}
SELECT c.n AS catalog_products, r.n AS recommended_products,
       r.n::DOUBLE / c.n::DOUBLE AS coverage
FROM (SELECT count(DISTINCT pro_id) AS n FROM producto) c,
     (SELECT count(DISTINCT itemMain) AS n FROM recommendations) r"""


def tied_cut_products(spark: SparkSession, source_dir: str, n: int = ranking.DEFAULT_TOP_N) -> DataFrame:
    """Products whose ``n``-th and next best partners score exactly the same.

    For those products the tie rule (smaller id first) decides which partner
    is recommended.  ``tied_count`` counts the partners at that score.
    """
    directed = ranking.both_directions(score_pairs(_purchases(spark, source_dir)))
    # The n + 1 best partners lie within the n + 1 highest different scores,
    # so no other pair has to reach its product.
    by_score = Window.partitionBy("itemMain").orderBy(F.col("similarity").desc())
    levels = (
        directed.withColumn("level", F.dense_rank().over(by_score))
        .where(F.col("level") <= n + 1)
        .groupBy("itemMain", "similarity")
        .agg(F.count("*").alias("tied_count"))
        .withColumn("up_to_here", F.sum("tied_count").over(by_score))
    )
    return levels.where((F.col("up_to_here") > n) & (F.col("up_to_here") - F.col("tied_count") < n)).select(
        F.col("itemMain").alias("product_id"), F.col("similarity").alias("cut_similarity"), "tied_count"
    )


TIED_CUT_PRODUCTS_SQL = f"""WITH {SIMILARITY_CTE},
ranked AS (
    SELECT itemMain, similarity,
           row_number() OVER (PARTITION BY itemMain ORDER BY similarity DESC, itemRelated) AS rn
    FROM directed
),
cut AS (
    SELECT itemMain,
           max(CASE WHEN rn = 5 THEN similarity END) AS at5,
           max(CASE WHEN rn = 6 THEN similarity END) AS at6
    FROM ranked GROUP BY itemMain
)
SELECT d.itemMain AS product_id, c.at5 AS cut_similarity, count(*) AS tied_count
FROM directed d JOIN cut c ON c.itemMain = d.itemMain AND c.at5 = c.at6
WHERE d.similarity = c.at5
GROUP BY d.itemMain, c.at5"""


def asymmetric_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommendations whose reverse (i for j) is not itself recommended."""
    recs = recommendations(spark, source_dir)
    reverse = recs.select(
        F.col("itemRelated").alias("itemMain"), F.col("itemMain").alias("itemRelated")
    )
    return recs.join(reverse, ["itemMain", "itemRelated"], "left_anti")


ASYMMETRIC_RECOMMENDATIONS_SQL = f"""WITH {RECOMMENDATIONS_CTE}
SELECT r.* FROM recommendations r
WHERE NOT EXISTS (
    SELECT 1 FROM recommendations s
    WHERE s.itemMain = r.itemRelated AND s.itemRelated = r.itemMain)"""


def model_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of scored pairs, and customers (the buyer vector length)."""
    tables = load_shop_tables(spark, source_dir)
    pairs = pair_ops.copurchase_pairs(purchase_history(tables))
    return one_row(
        spark,
        {
            "copurchase_pairs": scalar_count(pairs),
            "customers": scalar_count(customer_ids(tables.customers)),
        },
    )


MODEL_COUNTS_SQL = f"""WITH {SIMILARITY_CTE}
SELECT (SELECT count(*) FROM pair_counts) AS copurchase_pairs,
       (SELECT count(DISTINCT usu_id) FROM usuario) AS customers"""


def similarity_histogram(spark: SparkSession, source_dir: str, bands: int = 10) -> DataFrame:
    """Scored pairs per similarity band of width 1/``bands``.

    ``band`` k holds similarities in [k/bands, (k+1)/bands); the top band also
    holds scores at or just above 1.0.  Helps choose a minimum score and see
    how many pairs would tie.
    """
    scores = score_pairs(_purchases(spark, source_dir))
    band = F.least(F.floor(F.col("similarity") * bands), F.lit(bands - 1)).cast("int")
    return scores.groupBy(band.alias("band")).agg(
        F.count("*").alias("pairs"),
        F.min("similarity").alias("min_similarity"),
        F.max("similarity").alias("max_similarity"),
    )


SIMILARITY_HISTOGRAM_SQL = f"""WITH {SIMILARITY_CTE}
SELECT least(floor(similarity * 10), 9)::INTEGER AS band, count(*) AS pairs,
       min(similarity) AS min_similarity, max(similarity) AS max_similarity
FROM similarities GROUP BY 1"""
