"""Queries over the recommendation graph and the learned factor model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.scoring import percent_rounded_up
from cobuy.operators import evaluation as ev
from cobuy.operators.factors import fit_implicit_als, learned_related_products, recommend_for_customers
from cobuy.operators.graph import component_sizes, connected_components
from cobuy.operators.pairs import copurchase_pairs
from cobuy.operators.purchases import purchase_history
from cobuy.operators.ranking import DEFAULT_TOP_N, top_n_items
from cobuy.operators.similarity import item_similarity
from cobuy.operators.summary import one_row, scalar_count
from cobuy.sources.shop import load_shop_tables


def related_product_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of products connected by recommendations, direction ignored.

    ``component`` is the smallest product id of the cluster; ``size`` its
    number of products.
    """
    purchases = purchase_history(load_shop_tables(spark, source_dir))
    recs = top_n_items(item_similarity(purchases, best=DEFAULT_TOP_N))
    components = connected_components(recs, "itemMain", "itemRelated")
    return component_sizes(components).select(
        F.col("node").alias("product_id"), "component", "size"
    )


def implicit_als_recommendations(spark: SparkSession, source_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each customer's ``n`` products of highest learned preference."""
    purchases = purchase_history(load_shop_tables(spark, source_dir))
    return recommend_for_customers(fit_implicit_als(purchases), purchases, n)


def learned_vs_cosine_holdout(spark: SparkSession, source_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Hold-out ``customer_hit`` accuracy of cosine and learned related lists.

    Both models see the same training customers and rank the same
    co-purchased candidates; the learned model orders them by the cosine of
    ALS item factors.  One row per model.
    """
    tables = load_shop_tables(spark, source_dir)
    train = ev.training_purchases(tables)
    test = ev.test_purchases(tables)
    cosine = top_n_items(item_similarity(train, best=n), n)
    learned = learned_related_products(fit_implicit_als(train), copurchase_pairs(train), n)
    eligible = scalar_count(ev.eligible_customers(test))
    rows = [
        one_row(
            spark,
            {
                "model": F.lit(name),
                "eligible": eligible,
                "hits": scalar_count(ev.customer_hits(test, recs)),
            },
        )
        for name, recs in (("cosine", cosine), ("implicit_als", learned))
    ]
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn("accuracy_pct", percent_rounded_up("hits", "eligible"))
