"""Shared fixtures: a local Spark session, the test-table folder, DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from cobuy.session import recommended_conf
from cobuy.sources.shop import SCHEMAS, ShopTables

SHOP_TABLES = ("usuario", "producto", "pedido", "pedxpro")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder.master("local[4]").appName("cobuy-tests")
    for key, value in recommended_conf(shuffle_partitions=8).items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.local.dir", f"{scratch}/local")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return f"{data_root}/odd"


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


def _normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if hasattr(value, "as_tuple"):
        return float(value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_normalise(v) for v in row) for row in rows), key=repr)


def assert_same_rows(df: DataFrame, columns: list[str], expected) -> None:
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert normalised(df.collect()) == normalised(expected)


def shop_tables(
    spark: SparkSession,
    customers: list[tuple],
    products: list[tuple],
    orders: list[tuple],
    lines: list[tuple],
) -> ShopTables:
    """Builds the four exports from short tuples.

    customers: (usu_id,); products: (pro_id,); orders: (ped_id, ped_usu_id)
    or (ped_id, ped_usu_id, ped_registro); lines: (order_id, product_text).
    Other columns are filled with plausible values.
    """
    stamp = datetime(2024, 5, 1, 12, 0, tzinfo=timezone.utc)
    cust = [(c[0], stamp, "ES") for c in customers]
    prod = [(p[0], f"product {p[0]}", "cat", "1.00", "1", None, stamp) for p in products]
    ords = [(o[0], o[1], stamp, "930", o[2] if len(o) > 2 else stamp) for o in orders]
    lns = [(line[0], line[1], 1, "1.00") for line in lines]
    return ShopTables(
        spark.createDataFrame(cust, SCHEMAS["usuario"]),
        spark.createDataFrame(prod, SCHEMAS["producto"]),
        spark.createDataFrame(ords, SCHEMAS["pedido"]),
        spark.createDataFrame(lns, SCHEMAS["pedxpro"]),
    )


def purchases_frame(spark: SparkSession, pairs: list[tuple[int, int]]) -> DataFrame:
    return spark.createDataFrame(pairs, "user_id bigint, product_id bigint")
