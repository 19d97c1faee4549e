"""Readers for the shop's four exports: customers, catalog, orders, order lines.

Each table has a declared schema.  Readers fail on a missing column or a type
that differs from the declaration instead of casting silently, and return only
the declared columns so Spark prunes everything else at the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = "usuario"
PRODUCTS = "producto"
ORDERS = "pedido"
ORDER_LINES = "pedxpro"

SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: T.StructType(
        [
            T.StructField("usu_id", T.LongType()),
            T.StructField("usu_alta", T.TimestampType()),
            T.StructField("usu_pais", T.StringType()),
        ]
    ),
    PRODUCTS: T.StructType(
        [
            T.StructField("pro_id", T.LongType()),
            T.StructField("pro_nombre", T.StringType()),
            T.StructField("pro_categoria", T.StringType()),
            T.StructField("pro_precio", T.StringType()),
            T.StructField("pro_stock", T.StringType()),
            T.StructField("pro_descripcion", T.StringType()),
            T.StructField("pro_alta", T.TimestampType()),
        ]
    ),
    ORDERS: T.StructType(
        [
            T.StructField("ped_id", T.LongType()),
            T.StructField("ped_usu_id", T.LongType()),
            T.StructField("ped_fecha", T.TimestampType()),
            T.StructField("ped_hora", T.StringType()),
            T.StructField("ped_registro", T.TimestampType()),
        ]
    ),
    ORDER_LINES: T.StructType(
        [
            T.StructField("pedxpro_ped_id", T.LongType()),
            T.StructField("pedxpro_pro_id", T.StringType()),
            T.StructField("pedxpro_cantidad", T.IntegerType()),
            T.StructField("pedxpro_precio", T.StringType()),
        ]
    ),
}


class SchemaMismatchError(TypeError):
    """A source column is missing or its type differs from the declaration."""


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, T.TimestampType)
    return actual == declared


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Checks ``df`` against ``schema`` and selects the declared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"{field.name}: missing")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"{field.name}: {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


@dataclass(frozen=True)
class ShopTables:
    """The four raw exports, each conforming to its declared schema."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Reads one export and checks it against the declared schema of ``table``."""
    return conform(spark.read.format(fmt).load(path), SCHEMAS[table], table)


def load_shop_tables(
    spark: SparkSession,
    source_dir: str,
    names: Mapping[str, str] | None = None,
    fmt: str = "parquet",
) -> ShopTables:
    """Reads the four exports stored as ``<source_dir>/<name>.parquet``.

    ``names`` maps the roles usuario, producto, pedido and pedxpro to other
    file names when the exports are stored under different names.
    """
    names = dict(names or {})

    def read(role: str) -> DataFrame:
        return read_table(spark, table_path(source_dir, names.get(role, role)), role, fmt)

    return ShopTables(read(CUSTOMERS), read(PRODUCTS), read(ORDERS), read(ORDER_LINES))


def load_catalog_tables(spark: SparkSession, names: Mapping[str, str] | None = None) -> ShopTables:
    """Reads the four exports as tables registered in the session catalog."""
    names = dict(names or {})

    def read(role: str) -> DataFrame:
        return conform(spark.table(names.get(role, role)), SCHEMAS[role], role)

    return ShopTables(read(CUSTOMERS), read(PRODUCTS), read(ORDERS), read(ORDER_LINES))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    role: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reads one export from a database through JDBC.

    ``table`` is a table name or a parenthesised query with an alias, so
    filtering and joining can run inside the database.  User, password and
    driver class go in ``properties``, never in the URL.  With a numeric
    ``partition_column`` and bounds the read is split into ``num_partitions``
    parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), SCHEMAS[role], role)


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column_types: str | None = None,
) -> None:
    """Replaces a database table with ``df`` through JDBC.

    The rows are computed completely (checkpointed to the shared checkpoint
    folder) before the table is touched, so a failure while computing leaves
    the old table in place.  The replacement itself truncates and inserts
    when the database allows it; it is not atomic.  ``column_types`` sets
    database column types for a newly created table.
    """
    from cobuy.sources.store import use_shared_checkpoint_dir

    use_shared_checkpoint_dir(df.sparkSession)
    materialised = df.checkpoint(eager=True)
    writer = materialised.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("overwrite").save()
