"""Estimates stay within their error bounds; exact operators match brute force."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cobuy.operators import sketches
from cobuy.operators.graph import component_sizes, connected_components
from cobuy.operators.pairs import basket_sizes, copurchase_pairs, product_buyer_counts
from cobuy.operators.purchases import purchase_history, purchase_lines
from cobuy.operators.ranking import top_n_items
from cobuy.operators.similarity import item_similarity
from cobuy.operators.vectors import customer_index, indexed_purchases
from cobuy.plans.models import implicit_als_recommendations
from cobuy.sources.shop import load_shop_tables
from tests.conftest import purchases_frame


def test_approx_buyers_within_bounds(spark, small_dir):
    tables = load_shop_tables(spark, small_dir)
    exact = {r[0]: r[1] for r in product_buyer_counts(purchase_history(tables)).collect()}
    approx = {r[0]: r[1] for r in sketches.approx_product_buyers(purchase_lines(tables)).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.2
    assert sum(errors) / len(errors) <= 0.05


def test_basket_quantiles_within_rank_band(spark, small_dir):
    purchases = purchase_history(load_shop_tables(spark, small_dir))
    sizes = sorted(r[0] for r in basket_sizes(purchases).select("basket_size").collect())
    n = len(sizes)
    for row in sketches.approx_basket_size_quantiles(purchases).collect():
        q, size = row["q"], row["size"]
        at_most = sum(1 for s in sizes if s <= size)
        at_least = sum(1 for s in sizes if s >= size)
        assert at_most >= (q - 0.01) * n
        assert at_least >= (1 - q - 0.01) * n


def test_distinct_pairs_estimate(spark, small_dir):
    purchases = purchase_history(load_shop_tables(spark, small_dir))
    exact = copurchase_pairs(purchases).count()
    row = sketches.approx_distinct_pairs(purchases).first()
    assert abs(row["pairs_estimate"] - exact) <= 0.05 * exact
    sizes = [r["basket_size"] for r in basket_sizes(purchases).collect()]
    assert row["pair_rows"] == sum(b * (b - 1) // 2 for b in sizes)


def test_distinct_pairs_estimate_shuffles_one_sketch_per_task(spark):
    purchases = spark.range(400).selectExpr("id % 20 AS user_id", "id DIV 20 AS product_id")
    estimate = sketches.approx_distinct_pairs(purchases)
    plan = estimate._jdf.queryExecution().optimizedPlan()
    # The sketch is one aggregate over all pairs, without a key such as the product.
    assert plan.groupingExpressions().isEmpty()
    assert "sketch" not in plan.toString()
    row = estimate.first()
    assert row["pair_rows"] == 20 * 190
    assert abs(row["pairs_estimate"] - 190) <= 0.05 * 190


def _clustered_purchases(seed: int = 3):
    """Products in families sharing most buyers, so many pairs overlap strongly."""
    rng = random.Random(seed)
    pairs = set()
    for family in range(12):
        core = [family * 100 + k for k in range(rng.randint(3, 12))]
        for product in range(family * 10, family * 10 + 6):
            for user in core:
                if rng.random() < 0.8:
                    pairs.add((user, product))
            for _ in range(rng.randint(0, 3)):
                pairs.add((rng.randint(5000, 5100), product))
    return sorted(pairs)


def test_minhash_recall_and_exactness(spark):
    pairs = _clustered_purchases()
    buyers = defaultdict(set)
    for u, p in pairs:
        buyers[p].add(u)
    expected = {}
    for i, j in itertools.combinations(sorted(buyers), 2):
        jac = len(buyers[i] & buyers[j]) / len(buyers[i] | buyers[j])
        if jac >= 0.5:
            expected[(i, j)] = jac
    assert len(expected) > 50
    got = {(r[0], r[1]): r[2] for r in sketches.minhash_similar_products(purchases_frame(spark, pairs)).collect()}
    assert set(got) <= set(expected)
    assert len(got) >= 0.9 * len(expected)
    for key, value in got.items():
        assert value == expected[key]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {node: (min(members), len(members)) for members in groups.values() for node in members}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 120), rng.randint(1, 120)) for _ in range(90)]
    edges += [(1000 + k, 1001 + k) for k in range(40)]  # a long chain
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r[0]: (r[1], r[2]) for r in component_sizes(connected_components(df)).collect()}
    assert got == _union_find(edges)


def test_customer_index_is_dense_over_repeated_ids(spark, odd_dir):
    tables = load_shop_tables(spark, odd_dir)
    index = customer_index(tables.customers).collect()
    distinct_ids = {r[0] for r in tables.customers.select("usu_id").distinct().collect()}
    assert {r["user_id"] for r in index} == distinct_ids
    assert sorted(r["user_index"] for r in index) == list(range(len(distinct_ids)))
    again = {r["user_id"]: r["user_index"] for r in customer_index(tables.customers.repartition(7)).collect()}
    assert again == {r["user_id"]: r["user_index"] for r in index}


def test_implicit_als_recommends_known_products(spark, small_dir):
    recs = implicit_als_recommendations(spark, small_dir, n=3)
    purchases = purchase_history(load_shop_tables(spark, small_dir))
    products = {r[0] for r in purchases.select("product_id").distinct().collect()}
    rows = recs.collect()
    assert rows
    assert {r["product_id"] for r in rows} <= products
    per_user = defaultdict(list)
    for r in rows:
        per_user[r["user_id"]].append(r["rank"])
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in per_user.values())


def test_indexed_purchases_follow_the_index(spark, small_dir):
    tables = load_shop_tables(spark, small_dir)
    purchases = purchase_history(tables)
    index = {r[0]: r[1] for r in customer_index(tables.customers).collect()}
    rows = indexed_purchases(purchases, customer_index(tables.customers)).collect()
    assert len(rows) == purchases.count()
    assert all(index[r["user_id"]] == r["user_index"] for r in rows)
