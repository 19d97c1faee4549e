"""Every query with a DuckDB statement returns the same rows as the statement.

Runs on the smallest tables and on the ``odd`` copy, which holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cobuy.plans import (
    bundles,
    history,
    quality,
    recommend,
    vectors,
)
from tests.conftest import assert_same_rows, duckdb_rows

QUERIES = {
    "recommendations": (recommend.recommendations, recommend.RECOMMENDATIONS_SQL),
    "customer_baskets": (recommend.customer_baskets, recommend.CUSTOMER_BASKETS_SQL),
    "multi_item_baskets": (recommend.multi_item_baskets, recommend.MULTI_ITEM_BASKETS_SQL),
    "copurchase_pairs": (recommend.copurchase_pairs, recommend.COPURCHASE_PAIRS_SQL),
    "product_buyer_counts": (recommend.product_buyer_counts, recommend.PRODUCT_BUYER_COUNTS_SQL),
    "pair_buyer_counts": (recommend.pair_buyer_counts, recommend.PAIR_BUYER_COUNTS_SQL),
    "item_similarity": (recommend.item_similarity, recommend.ITEM_SIMILARITY_SQL),
    "top_n_forward": (recommend.top_n_forward, recommend.TOP_N_FORWARD_SQL),
    "top_n_reverse": (recommend.top_n_reverse, recommend.TOP_N_REVERSE_SQL),
    "directed_candidates": (recommend.directed_candidates, recommend.DIRECTED_CANDIDATES_SQL),
    "related_lists": (recommend.related_lists, recommend.RELATED_LISTS_SQL),
    "recommendation_coverage": (recommend.recommendation_coverage, recommend.RECOMMENDATION_COVERAGE_SQL),
    "tied_cut_products": (recommend.tied_cut_products, recommend.TIED_CUT_PRODUCTS_SQL),
    "asymmetric_recommendations": (recommend.asymmetric_recommendations, recommend.ASYMMETRIC_RECOMMENDATIONS_SQL),
    "model_counts": (recommend.model_counts, recommend.MODEL_COUNTS_SQL),
    "customer_ids": (history.customer_ids, history.CUSTOMER_IDS_SQL),
    "catalog_ids": (history.catalog_ids, history.CATALOG_IDS_SQL),
    "order_line_buyers": (history.order_line_buyers, history.ORDER_LINE_BUYERS_SQL),
    "nonblank_order_lines": (history.nonblank_order_lines, history.NONBLANK_ORDER_LINES_SQL),
    "raw_purchases": (history.raw_purchases, history.RAW_PURCHASES_SQL),
    "known_customer_purchases": (history.known_customer_purchases, history.KNOWN_CUSTOMER_PURCHASES_SQL),
    "catalog_purchases": (history.catalog_purchases, history.CATALOG_PURCHASES_SQL),
    "product_id_to_long": (history.product_id_to_long, history.PRODUCT_ID_TO_LONG_SQL),
    "stock_to_int": (history.stock_to_int, history.STOCK_TO_INT_SQL),
    "price_to_double": (history.price_to_double, history.PRICE_TO_DOUBLE_SQL),
    "order_hour": (history.order_hour, history.ORDER_HOUR_SQL),
    "order_hour_profile": (history.order_hour_profile, history.ORDER_HOUR_PROFILE_SQL),
    "orphan_order_lines": (quality.orphan_order_lines, quality.ORPHAN_ORDER_LINES_SQL),
    "orders_without_lines": (quality.orders_without_lines, quality.ORDERS_WITHOUT_LINES_SQL),
    "unknown_customer_orders": (quality.unknown_customer_orders, quality.UNKNOWN_CUSTOMER_ORDERS_SQL),
    "unknown_product_lines": (quality.unknown_product_lines, quality.UNKNOWN_PRODUCT_LINES_SQL),
    "duplicate_row_counts": (quality.duplicate_row_counts, quality.DUPLICATE_ROW_COUNTS_SQL),
    "basket_size_stats": (quality.basket_size_stats, quality.BASKET_SIZE_STATS_SQL),
    "top_products_by_buyers": (quality.top_products_by_buyers, quality.TOP_PRODUCTS_BY_BUYERS_SQL),
    "heaviest_baskets": (quality.heaviest_baskets, quality.HEAVIEST_BASKETS_SQL),
    "order_bundles": (bundles.order_bundles, bundles.ORDER_BUNDLES_SQL),
    "weighted_item_similarity": (vectors.weighted_item_similarity, vectors.WEIGHTED_ITEM_SIMILARITY_SQL),
    "similarity_histogram": (recommend.similarity_histogram, recommend.SIMILARITY_HISTOGRAM_SQL),
}

# Queries whose cleaning rules meet the odd copy's nulls and repeated keys.
ODD = [
    "recommendations",
    "customer_ids",
    "raw_purchases",
    "known_customer_purchases",
    "catalog_purchases",
    "product_id_to_long",
    "stock_to_int",
    "price_to_double",
    "order_hour",
    "order_hour_profile",
    "orphan_order_lines",
    "orders_without_lines",
    "unknown_customer_orders",
    "unknown_product_lines",
    "duplicate_row_counts",
    "weighted_item_similarity",
    "order_bundles",
    "tied_cut_products",
]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, small_dir, name):
    query, sql = QUERIES[name]
    columns, expected = duckdb_rows(small_dir, sql)
    assert_same_rows(query(spark, small_dir), columns, expected)


@pytest.mark.parametrize("name", ODD)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = QUERIES[name]
    columns, expected = duckdb_rows(odd_dir, sql)
    assert_same_rows(query(spark, odd_dir), columns, expected)
