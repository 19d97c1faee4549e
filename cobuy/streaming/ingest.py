"""Purchase ingestion as a pure Structured Streaming plan.

Lines and orders are streamed from their feeds.  Each side is checked
without state: lines need a readable id of a catalog product, orders a known
customer (stream-static joins with the fixed customer and catalog exports).
A stream-stream inner join on the order id then meets every line with its
order whichever arrives first, and ``dropDuplicates`` keeps each
(customer, product) pair once, so repeated lines, orders exported twice and
several orders of a customer add nothing.

Both the join buffers and the seen pairs live in the state store (RocksDB
by default, on local disk and in the checkpoint), keyed by order id and by
pair.  Each micro-batch therefore touches only the keys of its own rows,
never the whole history.  The file sink commits every micro-batch's files
in its own log together with the checkpointed offsets, so a restart neither
loses nor repeats a purchase.

Lines that can never become purchases go to a quarantine output: blank,
unreadable or non-catalog ids at once, and lines of orders whose customer is
missing or unknown once line and order have met.  A line whose order has not
arrived yet is simply waiting, not rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.text import is_blank, text_to_long
from cobuy.operators.maintenance import (
    ShopModel,
    current_pair_counts,
    current_recommendations,
    join_layers,
    merge_purchases,
    refresh_pair_counts,
    refresh_recommendations,
)
from cobuy.sources.shop import ORDER_LINES, ORDERS, SCHEMAS, ShopTables

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"

PURCHASE_SCHEMA = "user_id bigint, product_id bigint"
QUARANTINE_SCHEMA = "order_id bigint, product_text string, reason string"


def start_with_state_store(spark: SparkSession, writer, provider: str | None = ROCKSDB_STATE_STORE):
    """Starts a streaming ``writer`` with ``provider`` as its state store.

    The provider is recorded in the query's checkpoint when it starts, so
    the session setting is changed only around the start and then restored.
    """
    if provider is None:
        return writer.start()
    previous = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, provider)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, previous)


def file_reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def line_stream(spark: SparkSession, lines_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines with their identity and readable product id."""
    lines = file_reader(spark, max_files_per_trigger).schema(SCHEMAS[ORDER_LINES]).parquet(lines_path)
    return lines.select(
        F.col("pedxpro_ped_id").alias("order_id"),
        F.col("pedxpro_pro_id").alias("product_text"),
        text_to_long("pedxpro_pro_id").alias("product_id"),
        F.col("_metadata.file_path").alias("line_file"),
        F.col("_metadata.row_index").alias("line_row"),
    )


def order_stream(spark: SparkSession, orders_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders as (order_id, user_id); copies of an order arrive as copies."""
    orders = file_reader(spark, max_files_per_trigger).schema(SCHEMAS[ORDERS]).parquet(orders_path)
    return orders.select(F.col("ped_id").alias("order_id"), F.col("ped_usu_id").alias("user_id"))


def catalog_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose id is readable and names a catalog product."""
    catalog = products.select(F.col("pro_id").alias("product_id"))
    return lines.where(F.col("product_id").isNotNull()).join(catalog, "product_id", "left_semi")


def known_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.select(F.col("usu_id").alias("user_id"))
    return orders.where(F.col("user_id").isNotNull()).join(known, "user_id", "left_semi")


def unknown_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.select(F.col("usu_id").alias("user_id"))
    missing = orders.where(F.col("user_id").isNull())
    unknown = orders.where(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti")
    return missing.unionByName(unknown)


def purchase_stream(lines: DataFrame, orders: DataFrame, tables: ShopTables) -> DataFrame:
    """Streaming purchases: each (user_id, product_id) once."""
    matched = catalog_lines(lines, tables.products).join(known_orders(orders, tables.customers), "order_id")
    return matched.select("user_id", "product_id").dropDuplicates(["user_id", "product_id"])


def rejected_line_stream(lines: DataFrame, orders: DataFrame, tables: ShopTables) -> DataFrame:
    """Lines that can never become purchases, each once, with the reason."""
    catalog = tables.products.select(F.col("pro_id").alias("product_id"), F.lit(True).alias("in_catalog"))
    readable = lines.where(F.col("product_id").isNotNull()).join(catalog, "product_id", "left")
    bad_ids = readable.where(F.col("in_catalog").isNull()).select(
        "order_id", "product_text", "line_file", "line_row", F.lit("unknown_product").alias("reason")
    )
    unreadable = lines.where(F.col("product_id").isNull()).select(
        "order_id",
        "product_text",
        "line_file",
        "line_row",
        F.when(is_blank("product_text"), F.lit("blank_product")).otherwise(F.lit("malformed_product")).alias("reason"),
    )
    of_unknown_customers = (
        catalog_lines(lines, tables.products)
        .join(unknown_customer_orders(orders, tables.customers).select("order_id"), "order_id")
        .select("order_id", "product_text", "line_file", "line_row", F.lit("unknown_customer").alias("reason"))
        .dropDuplicates(["line_file", "line_row"])
    )
    return bad_ids.unionByName(unreadable).unionByName(of_unknown_customers)


@dataclass
class IngestOutputs:
    """Where the ingestion writes; both folders are read back with ``read``."""

    purchases: str
    quarantine: str

    def read_purchases(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PURCHASE_SCHEMA).parquet(self.purchases)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine)


def start_purchase_ingest(
    spark: SparkSession,
    tables: ShopTables,
    orders_path: str,
    lines_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    state_store: str | None = ROCKSDB_STATE_STORE,
):
    """Starts the purchase and quarantine queries; returns them and the outputs.

    With no ``processing_time`` both consume what is available and stop.
    """
    root = root.rstrip("/")
    outputs = IngestOutputs(f"{root}/purchases", f"{root}/quarantine")
    lines = line_stream(spark, lines_path, max_files_per_trigger)
    orders = order_stream(spark, orders_path, max_files_per_trigger)
    plans = {
        "purchases": (purchase_stream(lines, orders, tables), outputs.purchases),
        "quarantine": (
            rejected_line_stream(lines, orders, tables).select("order_id", "product_text", "reason"),
            outputs.quarantine,
        ),
    }
    queries = []
    for name, (frame, path) in plans.items():
        writer = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{root}/_progress/{name}")
        )
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
            availableNow=True
        )
        queries.append(start_with_state_store(spark, writer, state_store))
    return queries, outputs


def run_purchase_ingest(
    spark: SparkSession,
    tables: ShopTables,
    orders_path: str,
    lines_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> IngestOutputs:
    """Consumes everything available, waits for both queries, returns outputs."""
    queries, outputs = start_purchase_ingest(spark, tables, orders_path, lines_path, root, max_files_per_trigger)
    for query in queries:
        query.awaitTermination()
    return outputs


class ModelUpdates:
    """Keeps pair counts, and lists of ``n`` if given, current from the purchase stream.

    Each micro-batch's new purchases go to the tables that
    ``cobuy.operators.maintenance`` describes, numbered by the micro-batch.
    They are paired with their customers' stored baskets by Spark's own
    joins, so a bulk account is spread over tasks.  A replayed micro-batch
    finds its purchases stored and only completes what is missing.
    """

    def __init__(self, spark: SparkSession, root: str, n: int | None = None):
        self.model, self.n = ShopModel.at(spark, root), n

    def process_batch(self, new_purchases: DataFrame, batch_id: int) -> None:
        newest = self.model.purchases.newest()
        if newest is None or newest.number < batch_id:
            merge_purchases(self.model.purchases, new_purchases, batch_id)
        refresh_pair_counts(self.model)
        if self.n is not None:
            refresh_recommendations(self.model, self.n)
        join_layers(self.model)

    def pair_counts(self) -> DataFrame:
        """``item1 < item2`` and the number of customers who bought both."""
        counts = current_pair_counts(self.model.pair_counts).where("item1 < item2")
        return counts.withColumnRenamed("shared", "shared_buyers")

    def recommendations(self) -> DataFrame:
        return current_recommendations(self.model.recommendations)


def run_model_updates(
    spark: SparkSession,
    tables: ShopTables,
    orders_path: str,
    lines_path: str,
    root: str,
    n: int | None = None,
    max_files_per_trigger: int | None = None,
    state_store: str | None = ROCKSDB_STATE_STORE,
) -> ModelUpdates:
    """Consumes the available feeds, updating the tables batch by batch."""
    updates = ModelUpdates(spark, root, n)
    lines = line_stream(spark, lines_path, max_files_per_trigger)
    orders = order_stream(spark, orders_path, max_files_per_trigger)
    writer = (
        purchase_stream(lines, orders, tables)
        .writeStream.foreachBatch(updates.process_batch)
        .option("checkpointLocation", f"{root.rstrip('/')}/_progress")
        .trigger(availableNow=True)
    )
    start_with_state_store(spark, writer, state_store).awaitTermination()
    return updates
