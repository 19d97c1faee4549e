"""Bundles against brute force; evaluation by time on an example worked by hand."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from cobuy.operators.bundles import order_bundles
from cobuy.plans.recommend import recommendations

from tests.conftest import normalised

ROWS = "order_id bigint, product_id bigint"


@pytest.mark.parametrize(("least", "share"), [(3, 500), (1, 12), (4, 10), (1, 500)])
def test_bundles_equal_brute_force(spark, least, share):
    rng = random.Random(5)
    orders = [set(rng.choices(range(9), [9, 8, 7, 6, 5, 4, 3, 2, 1], k=rng.randint(1, 6))) for _ in range(60)] + [{1, 2, 3, 4}] * 4
    counts = Counter(s for o in orders for size in range(1, len(o) + 1) for s in combinations(sorted(o), size))
    n, expected = len(orders), []
    for found, k in counts.items():
        if len(found) > 1 and k >= least and k * share >= n:
            lift = k / n
            for product in found:
                lift /= counts[(product,)] / n
            expected.append((list(found), k, lift))
    rows = spark.createDataFrame([(i, p) for i, o in enumerate(orders) for p in o], ROWS)
    assert normalised(order_bundles(rows, least, share).collect()) == normalised(expected)
    assert any(len(products) > 2 for products, *_ in expected)


def test_no_bundles_without_orders_or_partners(spark):
    for rows in ([], [(1, 1), (2, 2)]):
        assert order_bundles(spark.createDataFrame(rows, ROWS), 1).collect() == []
