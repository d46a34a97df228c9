"""Telemetry ingestion: parsing, filtering, routing and deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, split, when
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import from_epoch_micros
from milepost.functions.columns import all_not_null, union_all
from milepost.sources.feeds import CAR_READINGS, DELIVERY_COLUMN, TELEMETRY_LINES
from milepost.streaming.job import MicroBatch, StreamJob
from milepost.streaming.keyed import append_deduplicated
from milepost.streaming.replay import replay

# In km/h. A speed above `MAX_SPEED` or below 0 indicates a faulty device.
SPEED_LIMIT = 80
MAX_SPEED = 100

# The comma-separated fields of a telemetry line, in order, with the regex each must match.
LINE_FIELDS = {
    "car_id": "[0-9]{1,18}",
    "speed": "-?[0-9]{1,9}",
    "distance": r"[0-9]{1,15}(?:\.[0-9]+)?",
    "ts_ms": "[0-9]{1,13}",
}

QUARANTINE = "quarantine"
ROUTES = ("invalid", "stopped", "speeding", "moving")


def has_valid_speed() -> Column:
    return col("speed").between(0, MAX_SPEED)


def select_speed_readings(readings: DataFrame) -> DataFrame:
    """Select readings with a non-null car ID, timestamp and speed. Value ranges are not validated."""
    return readings.filter(all_not_null("car_id", "ts_ms", "speed")).select(
        "seq", "car_id", "ts_ms", "speed"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` into a validation `status` and typed columns, which are null unless it is `ok`.

    The error statuses, in order of precedence, are `field_count`, `bad_number` and `speed_range`.
    """
    fields = col("_fields")
    car_id, speed, distance, ts_ms = (
        fields[index] for index in range(len(LINE_FIELDS))
    )
    status = (
        when(size(fields) != len(LINE_FIELDS), "field_count")
        .when(
            ~col("raw_line").rlike(rf"\A{','.join(LINE_FIELDS.values())}\z"),
            "bad_number",
        )
        .when(~speed.try_cast("int").between(0, MAX_SPEED), "speed_range")
        .otherwise("ok")
    )
    typed_columns = {
        "car_id": car_id.try_cast("long"),
        "speed": speed.try_cast("int"),
        "distance": distance.try_cast("double"),
        "event_time": from_epoch_micros(ts_ms.try_cast("long") * 1000),
    }
    is_ok = col("status") == "ok"
    validated = lines.withColumn("_fields", split("raw_line", ",")).withColumn(
        "status", status
    )
    return validated.withColumns(
        {name: when(is_ok, value) for name, value in typed_columns.items()}
    ).drop("_fields")


def start_ingest(job: StreamJob, lines: DataFrame) -> StreamingQuery:
    """Append valid lines to the main table as parsed readings, and invalid lines to `QUARANTINE` in raw form."""

    def write_batch(batch: MicroBatch) -> None:
        is_ok = col("status") == "ok"
        parsed = batch.cache(batch.rows)
        rejected = parsed.filter(~is_ok).select(*lines.columns, "status")
        batch.meanwhile(lambda: batch.append(rejected, QUARANTINE))
        batch.append(parsed.filter(is_ok).drop("raw_line", "status"))

    return job.each_batch(parse_lines(lines), write_batch)


def telemetry_ingest_job(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return the outcome of each telemetry line: its parsed reading or the reason it was quarantined."""
    job = replay(spark, data_dir, [TELEMETRY_LINES], start_ingest, batches)
    outcomes = union_all(
        job.result().withColumn("status", lit("ok")), job.result(QUARANTINE)
    )
    return outcomes.select(
        "line_id", "status", "car_id", "speed", "distance", "event_time"
    )


def speeding(
    readings: DataFrame, limit: int = SPEED_LIMIT, condition: Column | None = None
) -> DataFrame:
    """Filter batch or streaming readings by `condition`, which defaults to a valid speed above `limit`."""
    if condition is None:
        condition = has_valid_speed() & (col("speed") > limit)
    return readings.filter(condition).select(
        "seq",
        "car_id",
        "ts_ms",
        col("speed").alias("speed_kmh"),
        (col("speed") - limit).alias("excess_kmh"),
    )


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings above the speed limit, with their excess speed."""
    return speeding(CAR_READINGS.read(spark, data_dir))


def start_routing(job: StreamJob, readings: DataFrame) -> StreamingQuery:
    """Append each reading to exactly one of the tables in `ROUTES`."""
    is_valid = all_not_null("car_id", "ts_ms", "speed") & has_valid_speed()
    route = (
        when(~is_valid, "invalid")
        .when(col("speed") == 0, "stopped")
        .when(col("speed") > SPEED_LIMIT, "speeding")
        .otherwise("moving")
    )
    routed = readings.select("seq", route.alias("route"), "car_id", "speed", "ts_ms")
    return job.each_batch(
        routed, lambda batch: batch.append_routed(batch.rows, "route", ROUTES)
    )


def split_stream(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return every reading with a `route` column naming the table it was written to."""
    job = replay(spark, data_dir, [CAR_READINGS], start_routing, batches)
    routed = union_all(
        *(job.result(route).withColumn("route", lit(route)) for route in ROUTES)
    )
    return routed.select("seq", "route", "car_id", "speed", "ts_ms")


def start_resend_removal(job: StreamJob, readings: DataFrame) -> StreamingQuery:
    """Append the first occurrence of each reading, deduplicating on all four value columns."""
    return append_deduplicated(job, readings.drop(DELIVERY_COLUMN), "seq")


def resend_removal(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Return the deduplicated readings from a run that was stopped and resumed."""
    return replay(
        spark, data_dir, [CAR_READINGS], start_resend_removal, batches
    ).result()
