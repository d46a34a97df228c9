"""Message topics exposed as tables, with one JSON message per row."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from milepost.functions.columns import all_not_null

UNREADABLE = "unreadable_message"


@dataclass(frozen=True)
class Topic:
    """A topic of `key`/`value` messages, accessed through a Spark streaming connector.

    With any connector, a job stores its offsets in its checkpoint and resumes from them.
    """

    connector: str
    read_options: Mapping[str, str]
    write_options: Mapping[str, str]
    message_schema: str | None = None

    @classmethod
    def on_kafka(cls, bootstrap_servers: str, topic_name: str) -> Self:
        """Return a Kafka-backed topic with at-least-once writes. Requires Spark's Kafka connector on the classpath."""
        connection_options = {"kafka.bootstrap.servers": bootstrap_servers}
        read_options = {
            **connection_options,
            "subscribe": topic_name,
            "startingOffsets": "earliest",
        }
        return cls("kafka", read_options, {**connection_options, "topic": topic_name})

    @classmethod
    def in_folder(cls, path: str) -> Self:
        """Return a Parquet-backed topic with exactly-once delivery, for one producer and any number of consumers."""
        return cls(
            "parquet", {"path": path}, {"path": path}, "key binary, value binary"
        )

    def subscribe(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the topic as a stream. Messages that don't match `schema` keep their raw text in `UNREADABLE`."""
        return self._decode(spark.readStream, schema)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""
        return self._decode(spark.read, schema)

    def publisher(self, stream_df: DataFrame, key: str) -> DataStreamWriter:
        """Return an unstarted writer that publishes each row, using the column `key` as the message key."""
        messages_df = stream_df.select(
            col(key).cast("string").cast("binary").alias("key"),
            to_json(struct("*")).cast("binary").alias("value"),
        )
        return messages_df.writeStream.format(self.connector).options(
            **self.write_options
        )

    def _decode(
        self, reader: DataFrameReader | DataStreamReader, schema: str
    ) -> DataFrame:
        messages_df = reader.load(
            format=self.connector, schema=self.message_schema, **self.read_options
        )
        payload = col("value").cast("string")
        record = from_json(
            payload,
            f"{schema}, {UNREADABLE} string",
            {"columnNameOfCorruptRecord": UNREADABLE},
        )
        # `inline` ensures each message is parsed only once, however many of its fields are used.
        return messages_df.filter(all_not_null("value")).select(inline(array(record)))
