"""Reminders, the dense core and product page boxes against SQL, brute force and examples."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from cobuy.operators.habits import buy_again_days, dense_core
from cobuy.plans import habits
from tests.conftest import assert_same_rows, duckdb_rows, purchases_frame

QUERIES = {
    "buy_again_reminders": (habits.buy_again_reminders, habits.BUY_AGAIN_REMINDERS_SQL),
    "purchase_core": (habits.purchase_core, habits.PURCHASE_CORE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, name, folder):
    query, sql = QUERIES[name]
    columns, expected = duckdb_rows(f"{data_root}/{folder}", sql)
    assert_same_rows(query(spark, f"{data_root}/{folder}"), columns, expected)


def test_due_days_round_halves_up(spark):
    rows = [(1, 7, date(2024, 1, d)) for d in (1, 3, 6)] + [(2, 7, date(2024, 1, d)) for d in (1, 9)]
    days = spark.createDataFrame(rows, "user_id bigint, product_id bigint, day date")
    assert [tuple(r) for r in buy_again_days(days).collect()] == [(1, 7, 3, date(2024, 1, 6), 2.5, date(2024, 1, 9))]


@pytest.mark.parametrize("k", [1, 3, 4, 9])
def test_dense_core_equals_removal_one_by_one(spark, k):
    rng = random.Random(4)
    pairs = {(rng.randint(1, 25), int(rng.triangular(1, 20, 1))) for _ in range(150)}
    left = set(pairs)
    while True:
        users, products = Counter(u for u, _ in left), Counter(p for _, p in left)
        weak = next((x for x in left if users[x[0]] < k or products[x[1]] < k), None)
        if weak is None:
            break
        left.remove(weak)
    assert {tuple(r) for r in dense_core(purchases_frame(spark, sorted(pairs)), k).collect()} == left
