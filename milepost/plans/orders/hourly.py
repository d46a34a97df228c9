"""Hourly event-time aggregations of orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import (
    epoch_micros,
    from_epoch_micros,
    from_instant,
    format_interval,
    micros,
    to_instant,
)
from milepost.functions.columns import all_not_null
from milepost.functions.measures import count, max_measure, total
from milepost.operators.frames import with_trailing_time_window
from milepost.operators.windows import group_by_window
from milepost.plans.orders.discounts import (
    ORDER_FEEDS,
    is_vip,
    union_order_feeds,
    paid_cents,
    saved_cents,
)
from milepost.sources.catalog import temporary_tables
from milepost.sources.feeds import DELIVERY_COLUMN, REGULAR_ORDERS, VIP_ORDERS
from milepost.streaming.job import MicroBatch, StreamJob
from milepost.streaming.replay import EACH_DELIVERY, replay, replay_deliveries
from milepost.streaming.watermarks import advance_watermark, close_windows

HOUR = timedelta(hours=1)

# How far the watermark lags behind the latest order's event time.
DEFAULT_DELAY = timedelta(minutes=10)

# 2^14 HyperLogLog registers estimate the distinct customer count with a standard error under 1%.
_SKETCH_BITS = 14


def over_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular order with its product's order count, total and maximum price over the trailing hour."""
    orders = REGULAR_ORDERS.read(spark, data_dir).filter(
        all_not_null("product_name", "ts")
    )
    return with_trailing_time_window(
        orders.select("seq", "product_name", "ts", "price"),
        ["product_name"],
        epoch_micros("ts"),
        micros(HOUR),
        {
            "hour_orders": count(),
            "hour_total": total("price"),
            "hour_max": max_measure("price"),
        },
        include_start=True,
    ).drop("price")


def start_hourly_revenue(
    job: StreamJob,
    regular: DataFrame,
    vip: DataFrame,
    *,
    lateness: timedelta | None = None
) -> StreamingQuery:
    """Upsert revenue and discount totals per product and hour."""
    aggregates = {
        "regular_count": count_if(~is_vip()),
        "vip_count": count_if(is_vip()),
        "paid_cents": F.sum(paid_cents()),
        "discount_cents": F.sum(saved_cents()),
    }
    orders = union_order_feeds(regular, vip).filter(
        all_not_null("product_name", "price")
    )
    revenue = group_by_window(
        orders, ["product_name"], "ts", aggregates, size=HOUR, lateness=lateness
    )
    return job.upsert(revenue, ["window_start", "product_name"])


def discount_revenue_windows(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return revenue and discount per product and hour across both feeds, including late orders."""
    return replay(spark, data_dir, ORDER_FEEDS, start_hourly_revenue, batches).result()


def start_hourly_customers(
    job: StreamJob,
    regular: DataFrame,
    vip: DataFrame,
    *,
    lateness: timedelta | None = None
) -> StreamingQuery:
    """Upsert approximate distinct customer counts per hour, keeping one small HLL sketch per window as state."""
    # Hash the name first, because the sketch ignores empty strings.
    approx_customers = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("customer_name"), _SKETCH_BITS)
    )
    orders = union_order_feeds(regular, vip).filter(all_not_null("customer_name"))
    aggregates = {"orders": F.count("*"), "approx_customers": approx_customers}
    return job.upsert(
        group_by_window(orders, [], "ts", aggregates, size=HOUR, lateness=lateness),
        ["window_start"],
    )


def approx_hourly_customers(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return hourly order counts and approximate distinct customers across both feeds, including late orders."""
    return replay(
        spark, data_dir, ORDER_FEEDS, start_hourly_customers, batches
    ).result()


def start_hourly_mean_prices(
    job: StreamJob, orders: DataFrame, *, lateness: timedelta | None = None
) -> StreamingQuery:
    """Aggregate a stream per product and hour in SQL, then add the mean price and upsert the streaming result."""
    timestamped_orders = orders.withColumn("event_time", to_instant("ts"))
    if lateness is not None:
        timestamped_orders = timestamped_orders.withWatermark(
            "event_time", format_interval(lateness)
        )
    with temporary_tables(order_stream=timestamped_orders):
        totals = job.spark.sql("""
            SELECT product_name, window.start AS window_start, count(*) AS orders, sum(price) AS total_price
            FROM order_stream
            WHERE product_name IS NOT NULL AND price IS NOT NULL
            GROUP BY product_name, window(event_time, '1 hour')
            """)
    mean_prices = totals.withColumns(
        {
            "window_start": from_instant("window_start"),
            "mean_price": col("total_price") / col("orders"),
        }
    )
    return job.upsert(mean_prices, ["product_name", "window_start"])


def stream_as_table(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return the count, total price and mean price of VIP orders per product and hour."""
    return replay(
        spark, data_dir, [VIP_ORDERS], start_hourly_mean_prices, batches
    ).result()


def start_closed_product_hours(
    job: StreamJob, orders: DataFrame, *, delay: timedelta = DEFAULT_DELAY
) -> StreamingQuery:
    """Append each product's hourly totals once, when the watermark closes the window. Late orders are dropped."""

    def process_batch(batch: MicroBatch) -> None:
        watermarks = advance_watermark(batch, batch.rows, "time", micros(delay))
        measures = {"orders": count(), "total_price": total(zeroifnull("price"))}
        closed_windows = close_windows(
            batch,
            batch.rows,
            watermarks,
            ["product_name"],
            "time",
            micros(HOUR),
            measures,
        )
        batch.append(
            closed_windows.withColumn(
                "window_start", from_epoch_micros("window_start")
            ).drop("closed_by")
        )

    timestamped_orders = orders.filter(all_not_null("ts", "product_name")).withColumn(
        "time", epoch_micros("ts")
    )
    return job.each_batch(
        timestamped_orders.select(DELIVERY_COLUMN, "time", "product_name", "price"),
        process_batch,
    )


def closed_windows_drop_late(
    spark: SparkSession, data_dir: str, batches: int | None = EACH_DELIVERY
) -> DataFrame:
    """Return final hourly totals per product from the regular feed, for consumers that cannot handle updates."""
    return replay_deliveries(
        spark, data_dir, [REGULAR_ORDERS], start_closed_product_hours, batches
    ).result()


def start_closed_hours(
    job: StreamJob,
    regular: DataFrame,
    vip: DataFrame,
    *,
    delay: timedelta = DEFAULT_DELAY
) -> StreamingQuery:
    """Append each hour's totals across both feeds once, when the slower feed's watermark closes the window."""

    def process_batch(batch: MicroBatch) -> None:
        watermarks = advance_watermark(
            batch, batch.rows, "time", micros(delay), inputs=[~is_vip(), is_vip()]
        )
        measures = {
            "regular_count": count(~is_vip()),
            "vip_count": count(is_vip()),
            "total_price": total(zeroifnull("price")),
        }
        closed_windows = close_windows(
            batch, batch.rows, watermarks, [], "time", micros(HOUR), measures
        )
        batch.append(
            closed_windows.select(
                from_epoch_micros("window_start").alias("window_start"),
                "closed_by",
                *measures
            )
        )

    timestamped_orders = (
        union_order_feeds(regular, vip)
        .filter(all_not_null("ts"))
        .withColumn("time", epoch_micros("ts"))
    )
    return job.each_batch(
        timestamped_orders.select(DELIVERY_COLUMN, "time", "source", "price"),
        process_batch,
    )


def multi_input_window(
    spark: SparkSession, data_dir: str, batches: int | None = EACH_DELIVERY
) -> DataFrame:
    """Return final hourly totals across both feeds, with the delivery that closed each window."""
    return replay_deliveries(
        spark, data_dir, ORDER_FEEDS, start_closed_hours, batches
    ).result()
