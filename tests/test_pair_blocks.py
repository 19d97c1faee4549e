"""Pair counts made in groups of product blocks."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from cobuy.operators import pair_blocks
from cobuy.operators.ranking import directed_candidates, top_n_items
from cobuy.operators.similarity import item_similarity
from tests.conftest import purchases_frame


def made_up_purchases() -> list[tuple[int, int]]:
    """Customers of a made-up shop; one bought everything, one product was bought by all."""
    rng = random.Random(5)
    bought = {(user, rng.choice((-7, 3, 2**40)) + rng.randrange(40)) for user in range(60) for _ in range(6)}
    products = {product for _, product in bought}
    return sorted(bought | {(0, product) for product in products} | {(user, 3) for user in range(60)})


def test_pairs_are_not_shuffled(spark):
    scores = item_similarity(purchases_frame(spark, made_up_purchases()))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(salt" in plan
    assert "hashpartitioning(item" not in plan


def test_best_pairs_give_the_same_rankings(spark):
    purchases = purchases_frame(spark, made_up_purchases())
    every = item_similarity(purchases).cache()
    for n in (1, 3):
        some = item_similarity(purchases, chunk=7, best=n).cache()
        assert some.count() < every.count()
        for rank in (top_n_items, directed_candidates):
            assert sorted(rank(some, n).collect()) == sorted(rank(every, n).collect())


@pytest.mark.parametrize("within", [True, False])
def test_pairs_made_in_small_parts_are_all_counted(monkeypatch, within):
    monkeypatch.setattr(pair_blocks, "MOST_PAIRS", 10)
    bought = made_up_purchases()
    codes = {product: i for i, product in enumerate(sorted({product for _, product in bought}))}
    rows = [(user, codes[product]) for user, product in bought]
    rows.sort(key=lambda row: (not within and row[1] % 2, row[0]))
    customer, product = np.array(rows, np.int32).T
    left = np.ones(len(rows), bool) if within else product % 2 == 0
    found = np.concatenate(list(pair_blocks.shared_buyers(customer, product, left, within)), axis=1)
    expected = Counter(
        pair
        for _, basket in itertools.groupby(sorted(rows), key=lambda row: row[0])
        for pair in itertools.combinations([product for _, product in basket], 2)
        if within or (pair[0] + pair[1]) % 2
    )
    assert len(found.T) == len(expected)
    assert {(a, b): shared for a, b, shared in found.T.tolist()} == expected
