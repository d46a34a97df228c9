"""Corpus table definitions and helpers for the intermediate tables that operators derive from them."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from milepost.session import default_settings
from milepost.sources.feeds import Feed
from milepost.storage import materialize, create_scratch_folder

DOCUMENTS = Feed(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "doc_id",
)
PAGES = Feed("pages", "page_id bigint, url string, html string", "page_id")
LABELS = Feed("labels", "doc_id bigint, toxic bigint", "doc_id")
BENCHMARK = Feed("benchmark", "item_id bigint, text string", "item_id")

T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def or_empty(name: str) -> Column:
    return coalesce(col(name), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), or_empty("text").alias("text"))


def doc_key() -> Column:
    """Return the document join key. Unlike `doc_id`, it is never null and never shared by different texts."""
    return xxhash64(col("doc_id").cast("bigint"), or_empty("text"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_key` is not in `rejected`, preserving all columns."""
    keyed_docs = docs.select(doc_key().alias("doc_key"), struct("*").alias("row"))
    return keyed_docs.join(
        checkpoint_rows(rejected.select("doc_key")), "doc_key", "left_anti"
    ).select("row.*")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage and clean up the upstream shuffle files.

    Checkpointing an aggregate before joining it back to its input also lets Spark split skewed join partitions,
    which it can't do while one side is still partitioned by the aggregation.
    """
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        return materialize(rows.select("*"))


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet on shared storage and read them back. The files last until the application exits.

    Spark then plans with the table's actual size. A checkpointed DataFrame keeps its size estimate, which
    compounds with every iteration of a join loop.
    """
    path = (create_scratch_folder(rows.sparkSession) / "table").uri
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table like `materialize_as_parquet`, but delete its files when the context exits.

    Checkpoint any derived DataFrames before leaving the block.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    path = (folder / "table").uri
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            rows.select("*").write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        folder.remove()


def share(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model with its classes and return a loader that each task calls once to get its own copy."""
    model_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(model_broadcast.value)
