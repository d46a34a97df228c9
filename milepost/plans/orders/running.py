"""Running totals and highest-priced orders over the order streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.columns import all_not_null
from milepost.functions.measures import top_row, total
from milepost.functions.text import text_line
from milepost.plans.orders.discounts import ORDER_FEEDS, union_order_feeds, paid_cents
from milepost.sinks.concurrent import ConcurrentSink
from milepost.sinks.receivers import DocumentStore
from milepost.sources.feeds import REGULAR_ORDERS
from milepost.streaming.job import MicroBatch, StreamJob
from milepost.streaming.keyed import update_running_aggregates
from milepost.streaming.replay import replay

# Output line for each order: the product, its highest price so far and the customer who paid it.
TOP_PRICE_LINE_FORMAT = "产品名称：%s，购买价格：%s，倒霉蛋：%s"

PRODUCT_DOCUMENT_SCHEMA = "product_name string, orders bigint, total_price bigint, top_price int, last_seq bigint"


def start_running_spend(job: StreamJob, orders: DataFrame) -> StreamingQuery:
    """Append each order with its customer's cumulative spend."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            update_running_aggregates(
                batch, batch.rows, ["customer_name"], ["seq"], {"total": total("price")}
            )
        )

    valid_orders = orders.filter(all_not_null("customer_name")).select(
        "seq", "customer_name", "price"
    )
    return job.in_order(valid_orders, process_batch)


def running_sum(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return each regular order with its customer's running `total`, which is null until the first non-null price."""
    return replay(
        spark, data_dir, [REGULAR_ORDERS], start_running_spend, batches
    ).result()


def start_top_prices(job: StreamJob, orders: DataFrame) -> StreamingQuery:
    """For each order, append its product's highest-priced order so far, as a row and as a text line.

    Ties resolve to the earliest order.
    """

    def process_batch(batch: MicroBatch) -> None:
        top_order = top_row("price", "seq", ["customer_name"])
        top_prices = update_running_aggregates(
            batch, batch.rows, ["product_name"], ["seq"], {"top": top_order}
        ).select(
            "seq",
            "product_name",
            col("top.seq").alias("top_seq"),
            col("top.price").alias("top_price"),
            col("top.customer_name").alias("top_customer"),
            text_line(
                TOP_PRICE_LINE_FORMAT, "product_name", "top.price", "top.customer_name"
            ).alias("text_line"),
        )
        batch.append_with_lines(top_prices, "text_line")

    valid_orders = orders.filter(all_not_null("product_name", "price"))
    return job.in_order(
        valid_orders.select("seq", "product_name", "price", "customer_name"),
        process_batch,
    )


def top_price_job(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return each regular order with its product's highest-priced order so far."""
    return replay(spark, data_dir, [REGULAR_ORDERS], start_top_prices, batches).result()


def start_top_price_table(
    job: StreamJob, regular: DataFrame, vip: DataFrame
) -> StreamingQuery:
    """Upsert the order with the highest amount paid per product. Ties resolve to regular, then earlier, orders."""
    orders = union_order_feeds(regular, vip).filter(
        all_not_null("product_name", "price")
    )
    ranking_struct = struct(
        (-paid_cents()).alias("rank"),
        "source",
        "seq",
        "price",
        paid_cents().alias("paid_cents"),
        "customer_name",
    )
    top_orders = orders.groupBy("product_name").agg(
        F.min(ranking_struct).alias("leader")
    )
    return job.upsert(
        top_orders.select("product_name", "leader.*").drop("rank"), ["product_name"]
    )


def top_price_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Return the top order per product after a run that is stopped and resumed between batches."""
    return replay(spark, data_dir, ORDER_FEEDS, start_top_price_table, batches).result()


def product_store(job: StreamJob) -> DocumentStore:
    """Return the store that `start_product_store` writes to. Its documents follow `PRODUCT_DOCUMENT_SCHEMA`."""
    return DocumentStore((job.output / "products").qualified(), ["product_name"])


def start_product_store(
    job: StreamJob, orders: DataFrame, sink: ConcurrentSink | None = None
) -> StreamingQuery:
    """Upsert each product's running totals into a key-value store, by default `product_store`.

    Each batch writes only the products that changed. It writes full totals rather than increments, so
    replaying a batch is idempotent.
    """
    sink = sink or ConcurrentSink(product_store(job).open)
    totals = (
        orders.filter(all_not_null("product_name"))
        .groupBy("product_name")
        .agg(
            count("*").alias("orders"),
            F.sum(zeroifnull("price")).alias("total_price"),
            F.max("price").alias("top_price"),
            F.max("seq").alias("last_seq"),
        )
    )
    return job.each_batch(totals, lambda batch: sink.write(batch.rows), "update")


def external_store_sink(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return the product store's documents after processing all regular orders."""
    job = replay(spark, data_dir, [REGULAR_ORDERS], start_product_store, batches)
    return product_store(job).read(spark, PRODUCT_DOCUMENT_SCHEMA)
