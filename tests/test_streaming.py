"""Streaming jobs end equal to their batch counterparts, across several
micro-batches, lines arriving before their orders, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from cobuy.operators.pairs import copurchase_pairs
from cobuy.operators.purchases import purchase_history, valid_product_lines
from cobuy.plans.recommend import recommendations
from cobuy.sources.shop import load_shop_tables
from cobuy.streaming.feed import OrderFeed, as_feed_events, order_feed_events
from cobuy.streaming.ingest import ModelUpdates, run_model_updates

from tests.conftest import normalised


def _rows(df):
    return normalised(df.collect())


def _write_chunks(table, folder: str, pieces: list[tuple[int, int]], prefix: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for k, (start, stop) in enumerate(pieces):
        pq.write_table(table.slice(start, stop - start), f"{folder}/{prefix}-{k:03d}.parquet")


@pytest.fixture(scope="module")
def feeds(small_dir):
    """Order and line feeds in three files each; the first line file holds
    the last lines, whose orders only arrive with the third order file."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = pq.read_table(f"{small_dir}/pedido.parquet")
    lines = pq.read_table(f"{small_dir}/pedxpro.parquet")
    n_orders, n_lines = orders.num_rows, lines.num_rows
    third_o, third_l = n_orders // 3, n_lines // 3
    _write_chunks(orders, f"{root}/orders", [(0, third_o), (third_o, 2 * third_o), (2 * third_o, n_orders)], "o")
    _write_chunks(lines, f"{root}/lines", [(2 * third_l, n_lines), (0, third_l), (third_l, 2 * third_l)], "l")
    return root


def _feed_args(feeds):
    return {"orders_path": f"{feeds}/orders", "lines_path": f"{feeds}/lines", "max_files_per_trigger": 1}


def test_replayed_batch_changes_nothing(spark, small_dir, feeds):
    tables = load_shop_tables(spark, small_dir)
    feed = OrderFeed(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), tables.customers, tables.products)
    updates = ModelUpdates(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), n=5)
    purchases = purchase_history(tables)
    static_orders = spark.read.parquet(f"{feeds}/orders")
    static_lines = spark.read.parquet(f"{feeds}/lines").selectExpr(
        "*", "_metadata.file_path AS line_file", "_metadata.row_index AS line_row"
    )
    events = as_feed_events(static_orders, "order").unionByName(as_feed_events(static_lines, "line"))
    results = []
    for _ in range(2):
        feed.process_batch(events, 0)
        updates.process_batch(purchases, 0)
        results.append([_rows(df) for df in (feed.quarantined(), updates.pair_counts(), updates.recommendations())])
    assert results[0] == results[1]
    assert results[0][1] == _rows(copurchase_pairs(purchases))
    assert results[0][2] == _rows(recommendations(spark, small_dir))


def test_events_are_streaming(spark, feeds):
    events = order_feed_events(spark, f"{feeds}/orders", f"{feeds}/lines")
    assert events.isStreaming
    assert set(events.columns) >= {"kind", "ped_id", "pedxpro_pro_id", "line_file", "line_row"}


def _daily_counts(spark, folder):
    """Daily counts from the whole tables at once."""
    tables = load_shop_tables(spark, folder)
    orders = tables.orders.selectExpr("ped_id AS order_id", "ped_usu_id AS user_id", "to_date(ped_fecha) AS order_day")
    lines = valid_product_lines(tables.lines).join(orders, "order_id").where("order_day IS NOT NULL")
    known = lines.join(purchase_history(tables), ["user_id", "product_id"], "left_semi")
    first = known.groupBy("user_id", "product_id").agg({"order_day": "min"}).toDF("user_id", "product_id", "order_day")
    return first.groupBy("order_day").count()


def test_stateful_pair_counts_resume_after_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = pq.read_table(f"{small_dir}/pedido.parquet")
    lines = pq.read_table(f"{small_dir}/pedxpro.parquet")
    half_o, half_l = orders.num_rows // 2, lines.num_rows // 2
    _write_chunks(orders, f"{root}/orders", [(0, half_o)], "a")
    _write_chunks(lines, f"{root}/lines", [(0, half_l)], "a")
    tables = load_shop_tables(spark, small_dir)
    run_model_updates(spark, tables, f"{root}/orders", f"{root}/lines", f"{root}/state")
    _write_chunks(orders, f"{root}/orders", [(half_o, orders.num_rows)], "b")
    _write_chunks(lines, f"{root}/lines", [(half_l, lines.num_rows)], "b")
    updates = run_model_updates(spark, tables, f"{root}/orders", f"{root}/lines", f"{root}/state", max_files_per_trigger=1)
    assert _rows(updates.pair_counts()) == _rows(copurchase_pairs(purchase_history(tables)))
