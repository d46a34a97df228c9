"""Spark session creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# With any lower limit, Spark recomputes the size of the whole Arrow batch for each row it sends to Python, which
# takes several times as long as the transfer itself. Batches are still limited to 10,000 rows.
FAST_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

RECOMMENDED_SETTINGS = {
    **FAST_ARROW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Long-running jobs would otherwise retain the checkpoint files of every intermediate result.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression slows the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "milepost", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library's results do not depend on them."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any keys the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, overriding any values the user has set."""
    original_settings = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) is not None
    }
    try:
        for key in original_settings:
            spark.conf.unset(key)
        with default_settings(spark, settings):
            yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive per-row work.

    Only inputs with at most one partition per core are shuffled, so large tables are unaffected. The file count
    is also checked, because most partitions of a file with a single row group are empty.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_well_partitioned = (
        df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism
    )
    return df if is_well_partitioned else df.repartition(parallelism)
