"""Replay stored tables through a streaming job, for example to run a backfill."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from milepost.sources.feeds import DELIVERY_COLUMN, DeliveredTextFeed, Feed
from milepost.storage import create_scratch_folder
from milepost.streaming.job import StreamJob

# Pass as `batches` to run one batch per delivery.
EACH_DELIVERY = None

_STEP = "step"


def replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    start_query: Callable[..., StreamingQuery],
    batches: int | None = 1,
    cut_by: str | None = None,
) -> StreamJob:
    """Run `start_query(job, *streams)` to completion over stored feeds, and return the job to read results from.

    The query stops after each batch and is restarted from its checkpoint.
    """
    job = StreamJob.scratch(spark)
    for streams in simulate_arrivals(spark, data_dir, feeds, batches, cut_by):
        start_query(job, *streams).awaitTermination()
    return job


def replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    start_query: Callable[..., StreamingQuery],
    batches: int | None = EACH_DELIVERY,
) -> StreamJob:
    """Like `replay`, with batches aligned to delivery boundaries across all feeds."""
    return replay(spark, data_dir, feeds, start_query, batches, cut_by=DELIVERY_COLUMN)


def simulate_arrivals(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    batches: int | None,
    cut_by: str | None = None,
) -> Iterator[list[DataFrame]]:
    """Simulate stored feeds arriving in batches, and yield their streams after each batch lands.

    Each feed is split by its own arrival order or, if `cut_by` is given, at shared boundaries on that column.
    A single batch is read in place. Otherwise the feeds are copied once, without a shuffle, to a staging
    directory partitioned by batch, and the partitions are moved to the landing directory one at a time.
    """
    if batches == 1:
        yield [feed.stream_stored(spark, data_dir) for feed in feeds]
        return

    scratch_dir = create_scratch_folder(spark)
    staging_dir = scratch_dir / "waiting"
    landing_dir = scratch_dir / "landing"
    feed_dfs = [feed.read(spark, data_dir) for feed in feeds]
    shared_batch_id = (
        None if cut_by is None else _step_number(feed_dfs[0], cut_by, batches)
    )
    for feed, df in zip(feeds, feed_dfs):
        batch_id = (
            _step_number(df, feed.arrival, batches)
            if shared_batch_id is None
            else shared_batch_id
        )
        df.withColumn(_STEP, batch_id).write.partitionBy(_STEP).parquet(
            (staging_dir / feed.name).uri
        )
        (landing_dir / feed.name).make_folder()
    names = {name for feed in feeds for name in (staging_dir / feed.name).names()}
    batch_ids = sorted(
        int(name.removeprefix(f"{_STEP}="))
        for name in names
        if name.startswith(f"{_STEP}=")
    )
    if not batch_ids:
        yield from simulate_arrivals(spark, data_dir, feeds, 1)

    streams = [feed.watch(spark, (landing_dir / feed.name).uri) for feed in feeds]
    for batch_id in batch_ids:
        for feed in feeds:
            partition_dir = staging_dir / feed.name / f"{_STEP}={batch_id}"
            if partition_dir.exists():
                partition_dir.rename(landing_dir / feed.name / str(batch_id))
        yield streams


def replay_text(
    lines_df: DataFrame,
    feed: DeliveredTextFeed,
    start_query: Callable[..., StreamingQuery],
    batches: int = 1,
) -> StreamJob:
    """Like `replay`, for (delivery number, line) rows, which land as plain text files partitioned by delivery."""
    spark = lines_df.sparkSession
    job = StreamJob.scratch(spark)
    scratch_dir = create_scratch_folder(spark)
    staging_dir = scratch_dir / "waiting"
    landing_dir = scratch_dir / "landing"
    lines_df.write.partitionBy(DELIVERY_COLUMN).text(staging_dir.uri)
    names = (name for name in staging_dir.names() if name.startswith(DELIVERY_COLUMN))
    deliveries = sorted(names, key=lambda name: int(name.partition("=")[2]))
    # An empty placeholder file ensures the job creates its output even if there are no input lines.
    (landing_dir / "empty.txt").write_text("")
    batch_size = max(1, -(-len(deliveries) // batches))
    for offset in range(0, max(len(deliveries), 1), batch_size):
        for name in deliveries[offset : offset + batch_size]:
            (staging_dir / name).rename(landing_dir / name)
        start_query(job, feed.watch(spark, landing_dir.uri)).awaitTermination()
    return job


def _step_number(df: DataFrame, column: str, batches: int | None) -> Column:
    """Return each row's approximate quantile bucket of `column`, or the value itself if `batches` is None."""
    if batches is None:
        return col(column)
    quantiles = df.approxQuantile(
        column, [i / batches for i in range(1, batches)], 0.01
    )
    return sum(((col(column) > quantile).cast("int") for quantile in quantiles), lit(0))
