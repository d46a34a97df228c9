"""Input table definitions and their schemas.

`seq` is a row's position in arrival order, which differs from event-time order. `batch_no` identifies the
delivery in which a row landed. Timestamps are UTC, and `_ms` columns are epoch milliseconds. Only the IDs
and `batch_no` are guaranteed to be non-null, and a source may resend the same values under a new ID.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, unix_micros, zeroifnull
from pyspark.sql.streaming import DataStreamReader

DELIVERY_COLUMN = "batch_no"
ARRIVAL_COLUMN = "seq"

_FILE_METADATA_COLUMNS = ("_metadata.file_path AS file", "_metadata.file_size AS size")


@dataclass(frozen=True)
class Feed:
    """A Parquet source for batch or streaming reads. `arrival` names the column that defines arrival order."""

    name: str
    schema: str
    arrival: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the stored table from the `<name>.parquet` file or directory in `data_dir`."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the stored table as a stream, without copying it."""
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return spark.readStream.schema(self.schema).parquet(
            f"{data_dir}/{{{self.name}.parquet}}"
        )

    def watch(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Stream the files that arrive in `landing_dir` or its subdirectories."""
        return _landing_reader(spark).schema(self.schema).parquet(landing_dir)

    def places(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Return the source `file`, file `size`, `delivery` and feed `position` of each row in `landing_dir`."""
        df = spark.read.schema(self.schema).parquet(
            landing_dir, recursiveFileLookup=True
        )
        position_col = (
            ARRIVAL_COLUMN if self.arrival == ARRIVAL_COLUMN else DELIVERY_COLUMN
        )
        return df.selectExpr(
            *_FILE_METADATA_COLUMNS,
            f"{DELIVERY_COLUMN} AS delivery",
            f"{position_col} AS position",
        )


@dataclass(frozen=True)
class TextFeed:
    """A source of plain text files that arrive in a landing directory in no particular order."""

    name: str

    def watch(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Stream each `raw_line` with its source `file`."""
        return (
            _landing_reader(spark)
            .text(landing_dir)
            .selectExpr(_FILE_METADATA_COLUMNS[0], "value AS raw_line")
        )

    def places(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Return the same columns as `Feed.places`, with one row per file. File contents are not read."""
        files = spark.read.load(
            landing_dir, "binaryFile", recursiveFileLookup=True
        ).selectExpr(*_FILE_METADATA_COLUMNS, "modificationTime")
        return files.withColumns(
            dict.fromkeys(["delivery", "position"], self._delivery())
        )

    def _delivery(self) -> Column:
        return unix_micros("modificationTime")


class DeliveredTextFeed(TextFeed):
    """A text feed that parses the delivery number from the parent directory (`7` or `batch_no=7`), defaulting to 0."""

    def watch(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        return (
            super()
            .watch(spark, landing_dir)
            .withColumn(DELIVERY_COLUMN, self._delivery())
        )

    def _delivery(self) -> Column:
        return zeroifnull(
            regexp_extract("file", "[/=](-?[0-9]+)/[^/]*$", 1).try_cast("int")
        )


def _landing_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark skips files whose modification time is more than a week older than the newest file's.
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


_ORDER_SCHEMA = "seq bigint, batch_no int, ts timestamp_ntz, product_name string, price int, customer_name string"

CAR_READINGS = Feed(
    "car_readings",
    "seq bigint, batch_no int, car_id bigint, speed int, distance double, ts_ms bigint",
    "seq",
)
CAR_MARKS = Feed(
    "car_marks",
    "mark_id bigint, batch_no int, after_seq bigint, car_id bigint, mark_ms bigint",
    "after_seq",
)
CAR_POSITIONS = Feed(
    "car_positions",
    "seq bigint, batch_no int, car_id bigint, ts timestamp_ntz, lon float, lat float",
    "seq",
)
TRIPS = Feed(
    "trips",
    "trip_id bigint, batch_no int, car_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "start_lon float, start_lat float, end_lon float, end_lat float",
    "trip_id",
)
GEO_AREAS = Feed(
    "geo_areas",
    "area_id bigint, area_name string, west double, east double, south double, north double, "
    "step_lon double, step_lat double",
    "area_id",
)
TELEMETRY_LINES = Feed(
    "telemetry_lines", "line_id bigint, batch_no int, raw_line string", "line_id"
)
TELEMETRY_FILES = TextFeed("telemetry_files")
REGULAR_ORDERS = Feed("regular_orders", _ORDER_SCHEMA, "seq")
VIP_ORDERS = Feed("vip_orders", _ORDER_SCHEMA, "seq")
TEXT_LINES = Feed(
    "text_lines", "seq bigint, batch_no int, ts timestamp_ntz, line string", "seq"
)
TEXT_FILES = DeliveredTextFeed("text_files")
WORD_LINES = Feed("word_lines", "line_id bigint, raw_line string", "line_id")
DOCUMENTS = Feed("documents", "doc_id bigint, text string", "doc_id")
OUTBOX = Feed("outbox", "message_id bigint, batch_no int, payload string", "message_id")
