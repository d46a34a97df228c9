"""Processing-time order jobs. Results that depend on the wall clock vary between runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import utc_now
from milepost.functions.columns import all_not_null
from milepost.sources.feeds import VIP_ORDERS
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import replay
from milepost.streaming.timers import flush_after, stop_when_drained


def start_stamping(job: StreamJob, orders: DataFrame) -> StreamingQuery:
    """Append each order with its UTC processing time, which can be used to measure feed lag."""
    return job.append(
        orders.select(
            "seq", "ts", "product_name", "price", utc_now().alias("processed_at")
        )
    )


def processing_time(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return the VIP orders with a `processed_at` timestamp."""
    return replay(spark, data_dir, [VIP_ORDERS], start_stamping, batches).result()


def start_delayed_totals(
    job: StreamJob, orders: DataFrame, *, delay: timedelta = timedelta(seconds=1)
) -> StreamingQuery:
    """Accumulate each product's orders for `delay`, then emit one aggregate row to smooth out bursts."""
    sum_columns = {"orders": lit(1), "total_price": col("price")}
    return job.append(
        flush_after(
            orders.filter(all_not_null("product_name")),
            ["product_name"],
            sum_columns,
            delay,
        )
    )


def processing_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush the VIP orders until none are pending, then sum the flushed totals per product."""
    job = StreamJob.scratch(spark)
    stop_when_drained(
        start_delayed_totals(job, VIP_ORDERS.stream_stored(spark, data_dir))
    )
    return (
        job.result()
        .groupBy("product_name")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("total_price").alias("total_price"),
            count("*").alias("flushes"),
        )
    )
