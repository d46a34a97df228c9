"""Discount pricing for regular and VIP orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.columns import union_all
from milepost.functions.text import text_line
from milepost.sources.feeds import REGULAR_ORDERS, VIP_ORDERS
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import replay

ORDER_FEEDS = (REGULAR_ORDERS, VIP_ORDERS)

# Multiplier applied to the list price of every order. `VIP_FACTOR` is applied on top of it for VIP orders.
DISCOUNT_FACTOR = 0.8
VIP_FACTOR = 0.7

# Text output format for each order: product, price due, price paid and customer.
ORDER_LINE_FORMAT = "产品名称：%s，应付：%s，实付：%s, 客户：%s"


def union_order_feeds(regular: DataFrame, vip: DataFrame) -> DataFrame:
    """Union both order feeds, adding `source` as the first column."""
    feeds = {"regular": regular, "vip": vip}
    return union_all(
        *(
            orders.select(lit(source).alias("source"), "*")
            for source, orders in feeds.items()
        )
    )


def is_vip() -> Column:
    return col("source") == "vip"


def actual_price(discount: float = DISCOUNT_FACTOR) -> Column:
    """Return the unrounded discounted price. Factors are applied sequentially so that 100 gives exactly 56."""
    discounted = col("price") * float(discount)
    return when(is_vip(), discounted * VIP_FACTOR).otherwise(discounted)


def paid_cents() -> Column:
    """Return the price paid at the standard discount, in integer cents so that sums are exact."""
    cents_per_unit = when(
        is_vip(), round(100 * DISCOUNT_FACTOR * VIP_FACTOR)
    ).otherwise(round(100 * DISCOUNT_FACTOR))
    return col("price").cast("long") * cents_per_unit


def saved_cents() -> Column:
    return col("price").cast("long") * 100 - paid_cents()


def start_discounts(
    job: StreamJob,
    regular: DataFrame,
    vip: DataFrame,
    *,
    discount: float = DISCOUNT_FACTOR
) -> StreamingQuery:
    """Union both order streams and write each order with its discounted price, as a row and as a text line."""
    priced = union_order_feeds(regular, vip).select(
        "source",
        "seq",
        "product_name",
        "price",
        "customer_name",
        actual_price(discount).alias("actual_price"),
    )
    line = text_line(
        ORDER_LINE_FORMAT, "product_name", "price", "actual_price", "customer_name"
    )
    return job.each_batch(
        priced, lambda batch: batch.append_with_lines(batch.rows, line)
    )


def discount_job(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return all orders with their `actual_price`. The discount depends on the source feed, not the customer."""
    return replay(spark, data_dir, ORDER_FEEDS, start_discounts, batches).result()
