"""Deliver outbox messages to a slow receiver."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from milepost.functions.columns import all_not_null
from milepost.sinks.concurrent import ConcurrentSink
from milepost.sinks.receivers import Journal
from milepost.sources.feeds import OUTBOX
from milepost.storage import create_scratch_folder
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import replay

MESSAGE_SCHEMA = StructType().add("message_id", LongType()).add("payload", StringType())


def start_delivery(
    job: StreamJob, messages: DataFrame, sink: ConcurrentSink
) -> StreamingQuery:
    """Write messages with a non-null payload to the sink. A batch is committed only once it is fully delivered."""
    deliverable = messages.filter(all_not_null("payload")).select(*MESSAGE_SCHEMA.names)
    return job.each_batch(deliverable, lambda batch: sink.write(batch.rows))


def concurrent_sink_job(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Deliver the outbox to a journal and return the delivery count per message."""
    journal = Journal(create_scratch_folder(spark).qualified(), MESSAGE_SCHEMA)
    replay(
        spark,
        data_dir,
        [OUTBOX],
        partial(start_delivery, sink=ConcurrentSink(journal.open)),
        batches,
    )
    return (
        journal.read(spark)
        .groupBy(*MESSAGE_SCHEMA.names)
        .agg(count("*").alias("deliveries"))
    )
