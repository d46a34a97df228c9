"""Consume messages from one topic and publish the results to another."""

from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from milepost.plans.telemetry.ingest import SPEED_LIMIT, speeding
from milepost.sources.feeds import CAR_READINGS
from milepost.sources.topics import UNREADABLE, Topic
from milepost.streaming.job import StreamJob

ALERT_SCHEMA = "seq bigint, car_id bigint, ts_ms bigint, speed_kmh int, excess_kmh int"


def start_speeding_relay(
    job: StreamJob, readings: Topic, alerts: Topic, *, limit: int = SPEED_LIMIT
) -> StreamingQuery:
    """Publish an alert, keyed by car, for each reading above the speed limit.

    Malformed messages are skipped without failing the query. They remain in the source topic and are
    counted in the query progress under the observed metric `messages`.
    """
    is_readable = isnull(UNREADABLE)
    received = readings.subscribe(job.spark, CAR_READINGS.schema).observe(
        "messages",
        count("*").alias("received"),
        count_if(~is_readable).alias("unreadable"),
    )
    return job.start(
        alerts.publisher(speeding(received.filter(is_readable), limit), key="car_id")
    )
