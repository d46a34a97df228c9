"""Publish orders and their summaries as catalog tables and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from milepost.functions.columns import all_not_null, union_all
from milepost.plans.orders.discounts import ORDER_FEEDS, union_order_feeds, paid_cents
from milepost.sources.catalog import (
    InsertSet,
    resolve_permanent_table,
    create_table,
    run_statements,
    scratch_database,
    temporary_tables,
)
from milepost.sources.csv import create_csv_table, insert_csv, read_csv_table
from milepost.sources.feeds import REGULAR_ORDERS, VIP_ORDERS
from milepost.storage import create_scratch_folder

_EXPORT_SCHEMA = "source string, seq bigint, ts timestamp_ntz, product_name string, price int, customer_name string"
_SUMMARY_SCHEMA = "group_key string, orders bigint, total_price bigint"
_DAILY_REPORT_SCHEMA = "order_day date, product_name string, orders bigint, named_orders bigint, total_price bigint"

# Grouping expression for each summary table.
_SUMMARY_KEYS = {
    "product": "product_name",
    "customer": "customer_name",
    "day": "string(date(ts))",
}


def csv_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert both feeds sequentially into one CSV table and read it back unchanged."""
    with scratch_database(spark):
        create_csv_table(
            spark, "exported_orders", _EXPORT_SCHEMA, create_scratch_folder(spark).uri
        )
        for source, feed in (("regular", REGULAR_ORDERS), ("vip", VIP_ORDERS)):
            orders = feed.read(spark, data_dir)
            aligned_orders = orders.select(
                lit(source), "seq", "ts", "product_name", "price", "customer_name"
            )
            insert_csv(aligned_orders, "exported_orders")
        return read_csv_table(spark, "exported_orders")


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the same table name before, while and after a temporary table shadows it.

    Shadowing lets a session run a report against other data, here the VIP orders, without modifying the
    permanent table that other sessions still see.
    """

    def summarize_orders(phase: str) -> DataFrame:
        return (
            spark.table("published_orders")
            .filter(all_not_null("product_name"))
            .groupBy(lit(phase).alias("phase"), "product_name")
            .agg(count("*").alias("orders"), count("price").alias("priced"))
        )

    with scratch_database(spark) as database:
        regular = REGULAR_ORDERS.read(spark, data_dir)
        regular.write.saveAsTable(
            f"{database}.published_orders",
            "parquet",
            path=create_scratch_folder(spark).uri,
        )
        permanent_summary = summarize_orders("permanent")
        with temporary_tables(published_orders=VIP_ORDERS.read(spark, data_dir)):
            shadowed_summary = summarize_orders("hidden")
            if resolve_permanent_table(spark, "published_orders").isTemporary:
                raise RuntimeError(
                    "other sessions have lost sight of the published orders"
                )
        return union_all(
            permanent_summary, shadowed_summary, summarize_orders("restored")
        )


def virtual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts paid and saved per customer, using a view that encapsulates the discount rules."""
    discounted = (
        _read_order_feeds(spark, data_dir)
        .filter(all_not_null("price"))
        .withColumn("paid_cents", paid_cents())
    )
    with temporary_tables(discounted_orders=discounted):
        return spark.sql("""
            SELECT customer_name, count(*) AS orders, count_if(source = 'vip') AS vip_count,
                   sum(paid_cents) AS paid_cents, 100 * sum(price) - sum(paid_cents) AS saved_cents
            FROM discounted_orders
            WHERE customer_name IS NOT NULL
            GROUP BY customer_name
            """)


def multi_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate product, customer and day summary tables from a single read of both feeds, so they are consistent."""
    orders = _read_order_feeds(spark, data_dir).select(
        "ts", "product_name", "price", "customer_name"
    )
    inserts = InsertSet(spark, summarized_orders=orders)
    with scratch_database(spark):
        for target, key in _SUMMARY_KEYS.items():
            create_table(
                spark, f"by_{target}", _SUMMARY_SCHEMA, create_scratch_folder(spark).uri
            )
            inserts.add(f"""
                INSERT INTO by_{target}
                SELECT {key}, count(*), coalesce(sum(price), 0)
                FROM summarized_orders
                WHERE {key} IS NOT NULL
                GROUP BY {key}
                """)
        inserts.run()
        return union_all(
            *(
                spark.table(f"by_{target}").select(lit(target).alias("target"), "*")
                for target in _SUMMARY_KEYS
            )
        )


def sql_statement(
    spark: SparkSession, data_dir: str, min_price: int = 100
) -> DataFrame:
    """Use SQL statements to write and read daily product totals for regular orders priced at least `min_price`."""
    with scratch_database(spark), temporary_tables(
        reported_orders=REGULAR_ORDERS.read(spark, data_dir)
    ):
        create_table(
            spark,
            "daily_report",
            _DAILY_REPORT_SCHEMA,
            create_scratch_folder(spark).uri,
        )
        return run_statements(
            spark,
            """
            INSERT INTO daily_report
            SELECT date(ts), product_name, count(*), count(customer_name), sum(price)
            FROM reported_orders
            WHERE ts IS NOT NULL AND product_name IS NOT NULL AND price >= :min_price
            GROUP BY date(ts), product_name
            """,
            "SELECT * FROM daily_report",
            min_price=min_price,
        )


def _read_order_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_order_feeds(*(feed.read(spark, data_dir) for feed in ORDER_FEEDS))
