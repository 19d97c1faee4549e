"""Committed tables, the batch jobs that write them, and schema checks."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cobuy.plans.recommend import recommendations
from cobuy.sources.shop import SchemaMismatchError, load_shop_tables
from cobuy.sources.store import BatchTable, SnapshotTable, shared_work_dir


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _unfinished_write(folder: str) -> None:
    """A folder with a data file but no commit marker, as a stopped job leaves."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"user_id": pa.array([999], pa.int64()), "product_id": pa.array([999], pa.int64())})
    pq.write_table(table, f"{folder}/part-00000.parquet")


def test_snapshot_replaces_and_ignores_unfinished(spark):
    root = f"{_fresh_dir()}/t"
    table = SnapshotTable(spark, root)
    table.replace(spark.createDataFrame([(1, 10)], "user_id bigint, product_id bigint"))
    table.replace(spark.createDataFrame([(2, 20)], "user_id bigint, product_id bigint"))
    _unfinished_write(f"{root}/v=99999999999999999999-unfinished")
    assert [tuple(r) for r in table.read().collect()] == [(2, 20)]
    assert len(table.committed_versions()) == 2


def test_batch_table_is_idempotent(spark):
    root = f"{_fresh_dir()}/b"
    table = BatchTable(spark, root)
    schema = "user_id bigint, product_id bigint"
    assert table.append(0, spark.createDataFrame([(1, 10)], schema))
    assert not table.append(0, spark.createDataFrame([(5, 50)], schema))
    _unfinished_write(f"{root}/batch=7/attempt=0")
    _unfinished_write(f"{root}/batch=1/attempt=0")
    assert table.append(1, spark.createDataFrame([(2, 20)], schema))
    rows = sorted(tuple(r) for r in table.read(schema).collect())
    assert rows == [(1, 10, 0), (2, 20, 1)]
    assert [tuple(r) for r in table.read(schema, before=1).collect()] == [(1, 10, 0)]
    assert table.read(schema, before=0).count() == 0


def test_shared_work_dir_comes_from_session(spark):
    assert shared_work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_type_mismatch_fails_before_work(spark, small_dir):
    folder = _fresh_dir()
    for name in ("producto", "pedido", "pedxpro"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}.parquet"), f"{folder}/{name}.parquet")
    customers = pq.read_table(f"{small_dir}/usuario.parquet")
    narrowed = customers.set_column(0, "usu_id", customers.column("usu_id").cast(pa.int32()))
    pq.write_table(narrowed, f"{folder}/usuario.parquet")
    with pytest.raises(SchemaMismatchError, match="usu_id"):
        load_shop_tables(spark, folder)


def test_command_line_arguments():
    from cobuy.cli import _parser

    args = _parser().parse_args(["--master", "local[2]", "recommend", "/in", "/out", "--top-n", "3"])
    assert (args.command, args.source, args.target, args.top_n, args.master) == ("recommend", "/in", "/out", 3, "local[2]")
    args = _parser().parse_args(["update", "/in", "/out", "--until", "2025-01-01T00:00:00Z"])
    assert args.until == "2025-01-01T00:00:00Z" and args.top_n == 5
    with pytest.raises(SystemExit):
        _parser().parse_args(["unknown"])
