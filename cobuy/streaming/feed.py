"""Continuous processing of the order and order-line feeds.

Orders and order lines arrive as files in two folders, in any order: a line
may come before or after its order, and an order exported twice arrives
twice.  Both folders are read with Structured Streaming and unioned into one
event stream; each micro-batch is handled by ``OrderFeed.process_batch``
through ``foreachBatch``:

1. the batch's raw orders are stored (a batch table keyed by the
   micro-batch id), so later lines can find an order that came earlier;
2. lines of this batch, and earlier lines still waiting for an order that
   arrived now, are checked (``cobuy.operators.quality``); only the orders
   these lines name are read back;
3. every checked line gets a quarantine record; a line's newest record
   decides its state, so a line first held as ``missing_order`` ends with
   its final reason, or none, once its order arrives.  Those records are
   also where waiting lines are kept, so raw lines are never stored again.

Progress: Spark's checkpoint folder records which files each micro-batch
read before the batch runs, and every output is written as a batch folder
named by the micro-batch id.  A restart replays an unfinished micro-batch
with the same id and files; outputs it had committed are skipped, so no
record is lost or written twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators import quality
from cobuy.sources.shop import ORDER_LINES, ORDERS, SCHEMAS, ShopTables
from cobuy.sources.store import BatchTable

ORDER_SCHEMA = "ped_id bigint, ped_usu_id bigint, ped_fecha timestamp, ped_hora string, ped_registro timestamp"
QUARANTINE_SCHEMA = "line_file string, line_row bigint, order_id bigint, product_text string, reason string"
CHECKED_LINE_SCHEMA = "pedxpro_ped_id bigint, pedxpro_pro_id string, line_file string, line_row bigint"

# Hash buckets of the order id that the order store and the line records are
# partitioned by; a micro-batch reads only the buckets its rows fall in.
DEFAULT_BUCKETS = 16

_EVENT_COLUMNS = [
    ("ped_id", "bigint"),
    ("ped_usu_id", "bigint"),
    ("ped_fecha", "timestamp"),
    ("ped_hora", "string"),
    ("ped_registro", "timestamp"),
    ("pedxpro_ped_id", "bigint"),
    ("pedxpro_pro_id", "string"),
    ("pedxpro_cantidad", "int"),
    ("pedxpro_precio", "string"),
    ("line_file", "string"),
    ("line_row", "bigint"),
]


def as_feed_events(df: DataFrame, kind: str) -> DataFrame:
    """Shapes order or line rows (``kind``) as rows of the common event stream."""
    present = set(df.columns)
    return df.select(
        F.lit(kind).alias("kind"),
        *[
            (F.col(name) if name in present else F.lit(None)).cast(type_name).alias(name)
            for name, type_name in _EVENT_COLUMNS
        ],
    )


def order_feed_events(
    spark: SparkSession, orders_path: str, lines_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One streaming frame of order and line events, tagged by ``kind``.

    Both feeds are read with their declared schemas.  Each line carries its
    identity (source file and row position), which never changes when a
    micro-batch is replayed.
    """

    def reader():
        r = spark.readStream
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r

    orders = reader().schema(SCHEMAS[ORDERS]).parquet(orders_path)
    lines = (
        reader()
        .schema(SCHEMAS[ORDER_LINES])
        .parquet(lines_path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("line_file"),
            F.col("_metadata.row_index").alias("line_row"),
        )
    )
    return as_feed_events(orders, "order").unionByName(as_feed_events(lines, "line"))


class OrderFeed:
    """State and per-batch logic of the order feed (see module docstring)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customers: DataFrame,
        products: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.customers = customers
        self.products = products
        self.buckets = buckets
        self.orders = BatchTable(spark, f"{self.root}/orders", {"bucket": "int"})
        self.quarantine = BatchTable(spark, f"{self.root}/quarantine", {"bucket": "int"})

    @property
    def progress_dir(self) -> str:
        return f"{self.root}/_progress"

    def process_batch(self, events: DataFrame, batch_id: int) -> None:
        events = events.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            orders = events.where(F.col("kind") == "order").select(*_columns(ORDER_SCHEMA))
            self.orders.append(batch_id, orders.withColumn("bucket", self._bucket("ped_id")))
            lines = events.where(F.col("kind") == "line").select(*_columns(CHECKED_LINE_SCHEMA))
            self._check_lines(batch_id, lines)
        finally:
            events.unpersist()

    def _bucket(self, column: str):
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, ids: DataFrame, column: str) -> list[int]:
        """Buckets holding ``ids``; at most ``self.buckets`` values."""
        return [row[0] for row in ids.select(self._bucket(column).alias("b")).distinct().collect()]

    def _check_lines(self, batch_id: int, new_lines: DataFrame) -> None:
        if self.quarantine.has_batch(batch_id):
            return
        batch_orders = self.orders.read_batch(batch_id, ORDER_SCHEMA)
        order_buckets = self._buckets_of(batch_orders, "ped_id")
        earlier_orders = (
            self.orders.read(ORDER_SCHEMA, before=batch_id)
            .where(F.col("bucket").isin(order_buckets))
            .select("ped_id")
        )
        new_order_ids = (
            batch_orders.select("ped_id")
            .distinct()
            .join(earlier_orders, "ped_id", "left_anti")
            .select(F.col("ped_id").alias("pedxpro_ped_id"))
        )
        waiting = self._waiting_lines(batch_id, order_buckets).join(new_order_ids, "pedxpro_ped_id", "left_semi")
        to_check = new_lines.unionByName(waiting)
        # Only the orders these lines name are read back from the order store.
        line_buckets = sorted(set(order_buckets) | set(self._buckets_of(new_lines, "pedxpro_ped_id")))
        orders = (
            self.orders.read(ORDER_SCHEMA)
            .where(F.col("bucket").isin(line_buckets))
            .select(*_columns(ORDER_SCHEMA))
            .join(to_check.select(F.col("pedxpro_ped_id").alias("ped_id")).distinct(), "ped_id", "left_semi")
        )
        tables = ShopTables(self.customers, self.products, orders, to_check)
        classified = quality.classify_order_lines(tables, keep=("line_file", "line_row"))
        records = classified.select("line_file", "line_row", "order_id", "product_text", "reason")
        self.quarantine.append(batch_id, records.withColumn("bucket", self._bucket("order_id")))

    def _waiting_lines(self, batch_id: int, buckets: list[int]) -> DataFrame:
        """Lines of the given buckets whose newest check, before ``batch_id``,
        found no order yet.  A line's records all share its order's bucket."""
        records = self.quarantine.read(QUARANTINE_SCHEMA, before=batch_id).where(F.col("bucket").isin(buckets))
        newest = records.groupBy("line_file", "line_row").agg(F.max("batch").alias("batch"))
        return (
            records.join(newest, ["line_file", "line_row", "batch"])
            .where(F.col("reason") == "missing_order")
            .select(
                F.col("order_id").alias("pedxpro_ped_id"),
                F.col("product_text").alias("pedxpro_pro_id"),
                "line_file",
                "line_row",
            )
        )

    def quarantined(self) -> DataFrame:
        """Lines whose newest check failed: ``order_id``, ``product_text``, ``reason``.

        A ``missing_order`` line may still pass once its order arrives.
        """
        records = self.quarantine.read(QUARANTINE_SCHEMA)
        newest = records.groupBy("line_file", "line_row").agg(F.max("batch").alias("batch"))
        return (
            records.join(newest, ["line_file", "line_row", "batch"])
            .where(F.col("reason").isNotNull())
            .select("order_id", "product_text", "reason")
        )


def _columns(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(",")]


def run_order_feed(
    feed: OrderFeed,
    orders_path: str,
    lines_path: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Starts the feed; with no ``processing_time`` it consumes everything
    available, stops, and returns once done."""
    events = order_feed_events(feed.spark, orders_path, lines_path, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(feed.process_batch).option("checkpointLocation", feed.progress_dir)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
