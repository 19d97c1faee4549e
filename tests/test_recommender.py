"""Hand-built fixtures and brute-force checks of the recommender."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cobuy.operators.pairs import basket_pair_rows, copurchase_pairs, pair_buyer_counts
from cobuy.operators.purchases import purchase_history
from cobuy.operators.ranking import directed_candidates, top_n_forward, top_n_items, top_n_reverse
from cobuy.operators.similarity import item_similarity
from cobuy.plans.recommend import recommendations, tied_cut_products
from tests.conftest import purchases_frame, shop_tables

# Fixture with dirty input: customers 1-6, products 10-60.  Customer 9 and
# product 99 are unknown; order 999 has no order row.
DIRTY_CUSTOMERS = [(c,) for c in range(1, 7)]
DIRTY_PRODUCTS = [(p,) for p in (10, 20, 30, 40, 50, 60)]
DIRTY_ORDERS = [(100, 1), (101, 1), (102, 2), (103, 3), (104, 4), (105, 5), (106, 9), (107, 2)]
DIRTY_LINES = [
    (100, "10"), (100, "20"),
    (101, "10"), (101, "30"),
    (102, "10"), (102, "010"), (102, "20"), (102, ""),
    (103, "20"), (103, "30"), (103, None),
    (104, "10"), (104, "99"),
    (105, "50"),
    (106, "10"), (106, "40"),
    (999, "20"),
]
CLEAN = {(1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 20), (3, 30), (4, 10), (5, 50)}


def dirty_tables(spark):
    return shop_tables(spark, DIRTY_CUSTOMERS, DIRTY_PRODUCTS, DIRTY_ORDERS, DIRTY_LINES)


def test_dirty_input_gives_clean_purchases(spark):
    got = {tuple(r) for r in purchase_history(dirty_tables(spark)).collect()}
    assert got == CLEAN


def test_dirty_input_similarities(spark):
    sims = {(r[0], r[1]): r[2] for r in item_similarity(purchase_history(dirty_tables(spark))).collect()}
    assert sims == {
        (10, 20): 0.6666666666666667,
        (10, 30): 0.40824829046386296,
        (20, 30): 0.8164965809277259,
    }


def test_dirty_input_recommendations(spark):
    scores = item_similarity(purchase_history(dirty_tables(spark)))
    five = {(r[0], r[1]) for r in top_n_items(scores, 5).collect()}
    assert five == {(10, 20), (20, 10), (10, 30), (30, 10), (20, 30), (30, 20)}
    one = {(r[0], r[1]) for r in top_n_items(scores, 1).collect()}
    assert one == {(10, 20), (20, 30), (30, 20)}


def test_ties_break_to_smaller_id(spark):
    purchases = purchases_frame(spark, [(1, p) for p in range(1, 8)])
    recs = top_n_items(item_similarity(purchases), 5).collect()
    assert len(recs) == 35
    by_main = defaultdict(set)
    for r in recs:
        assert r["similarity"] == 1.0
        by_main[r["itemMain"]].add(r["itemRelated"])
    assert by_main[1] == {2, 3, 4, 5, 6}
    assert by_main[4] == {1, 2, 3, 5, 6}
    assert by_main[7] == {1, 2, 3, 4, 5}


def brute_force_similarity(pairs):
    buyers = defaultdict(set)
    for u, p in pairs:
        buyers[p].add(u)
    out = {}
    for i, j in itertools.combinations(sorted(buyers), 2):
        shared = len(buyers[i] & buyers[j])
        if shared:
            out[(i, j)] = shared / (math.sqrt(len(buyers[i])) * math.sqrt(len(buyers[j])))
    return out, buyers


def brute_force_top_n(sims, n):
    directed = defaultdict(list)
    for (i, j), s in sims.items():
        directed[i].append((j, s))
        directed[j].append((i, s))
    out = set()
    for i, partners in directed.items():
        for j, s in sorted(partners, key=lambda x: (-x[1], x[0]))[:n]:
            out.add((i, j, s))
    return out


purchase_lists = st.lists(
    st.tuples(st.integers(min_value=1, max_value=12), st.integers(min_value=1, max_value=15)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=purchase_lists, n=st.integers(min_value=1, max_value=4), chunk=st.sampled_from([1, 2, 3, 512]))
def test_matches_brute_force(spark, pairs, n, chunk):
    distinct = sorted(set(pairs))
    purchases = purchases_frame(spark, distinct)
    expected, buyers = brute_force_similarity(distinct)
    got = {(r[0], r[1]): r[2] for r in item_similarity(purchases, chunk=chunk).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == value
    recs = {(r[0], r[1], r[2]) for r in top_n_items(item_similarity(purchases, chunk=chunk), n).collect()}
    assert recs == brute_force_top_n(expected, n)
    union = directed_candidates(item_similarity(purchases), n)
    assert all(r[0] < r[1] for r in top_n_forward(item_similarity(purchases), n).collect())
    assert all(r[0] > r[1] for r in top_n_reverse(item_similarity(purchases), n).collect())
    assert union.count() == union.select("itemMain", "itemRelated").distinct().count()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=purchase_lists)
def test_counts_equal_dense_cosine(spark, pairs):
    distinct = sorted(set(pairs))
    users = sorted({u for u, _ in distinct})
    products = sorted({p for _, p in distinct})
    matrix = np.zeros((len(products), len(users)))
    for u, p in distinct:
        matrix[products.index(p), users.index(u)] = 1.0
    got = pair_buyer_counts(purchases_frame(spark, distinct)).collect()
    for row in got:
        a, b = matrix[products.index(row["item1"])], matrix[products.index(row["item2"])]
        dense = float(a @ b) / (math.sqrt(a @ a) * math.sqrt(b @ b))
        assert abs(row["shared"] / (math.sqrt(row["buyers1"]) * math.sqrt(row["buyers2"])) - dense) < 1e-12
        assert row["shared"] <= min(row["buyers1"], row["buyers2"])


def test_hot_basket_is_split_and_exact(spark):
    # One bulk account buys 300 products; ordinary customers buy 3 each.
    pairs = [(1, p) for p in range(1, 301)] + [(u, (u * 7 + k) % 300 + 1) for u in range(2, 60) for k in range(3)]
    distinct = sorted(set(pairs))
    purchases = purchases_frame(spark, distinct).repartition(5)
    rows = basket_pair_rows(purchases, chunk=16)
    assert rows.where(F.col("user_id") == 1).count() == 300 * 299 // 2
    expected, _ = brute_force_similarity(distinct)
    counts = {(r[0], r[1]): r[2] for r in copurchase_pairs(purchases, chunk=16).collect()}
    by_hand = defaultdict(int)
    baskets = defaultdict(set)
    for u, p in distinct:
        baskets[u].add(p)
    for items in baskets.values():
        for i, j in itertools.combinations(sorted(items), 2):
            by_hand[(i, j)] += 1
    assert counts == dict(by_hand)
    assert set(counts) == set(expected)


def test_repeated_rows_change_nothing(spark):
    pairs = [(1, 10), (1, 20), (2, 10), (2, 30), (3, 20), (3, 30)]
    once = {tuple(r) for r in item_similarity(purchases_frame(spark, pairs)).collect()}
    tables = shop_tables(
        spark,
        [(1,), (2,), (3,), (3,)],
        [(10,), (20,), (30,)],
        [(1, 1), (1, 1), (2, 2), (3, 3)],
        [(1, "10"), (1, "10"), (1, " 20"), (2, "+10"), (2, "030"), (3, "20"), (3, "30"), (3, "30")],
    )
    twice = {tuple(r) for r in item_similarity(purchase_history(tables)).collect()}
    assert once == twice


def _joins(df) -> list[str]:
    """The joins of the optimized plan, one line each."""
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]


def test_tied_cuts_need_no_join_beyond_the_scores(spark, small_dir):
    assert len(_joins(tied_cut_products(spark, small_dir))) == len(_joins(recommendations(spark, small_dir)))
