"""Read and write indexed web archives (WARC 1.1).

An archive is a folder containing `records/*.warc.gz`, where each record is a separate gzip member, and the
Parquet table `index`, which stores each record's file, offset, length, URL and digest. Readers filter the
index first and fetch only the selected byte ranges.

Each task attempt writes to unique file names, and Spark commits the index rows of only one attempt. A lost
executor can therefore leave an orphaned file, but the index never references it.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import split_batches
from milepost.llm.tables import or_empty, checkpoint_rows
from milepost.session import shuffle_partition_count
from milepost.storage import SharedPath, open_in_task

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive and return its index.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the largest `page_id` is written as a response and the others as revisits of it; a null id
    sorts lowest. Duplicate rows produce identical records. A missing URL is written as `about:blank`, and
    characters not allowed in a URI are percent-encoded; the index keeps the original URL.
    """
    spark = pages.sparkSession
    archive = SharedPath(spark, folder)
    if (archive / "index").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    (archive / "records").make_folder()

    payload = or_empty("html").cast("binary")
    captures = pages.select(
        struct(col("page_id").cast("bigint").alias("page_id"), "url").alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = checkpoint_rows(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, (archive / "records").qualified(), date)
    records = captures.join(originals, "content", "left").select(
        "page", "original", "payload"
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        (archive / "index").uri
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: `page_id`, `url`, `record_type`, `payload_digest`, `file`, `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (SharedPath(spark, folder) / "index").uri
    )


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 1 << 16, max_read: int = 1 << 21
) -> DataFrame:
    """Fetch one record for each index row in `index_df`.

    Each file split of `max_read` bytes is assigned to one task, which sorts the requested ranges and coalesces
    those at most `max_gap` bytes apart into a single read. Returns `page_id`, `url`, `record_type`, `record_id`,
    `refers_to_record`, `payload_digest` (base32 SHA-1) and `payload`, which is null for a revisit. A payload
    that doesn't match its digest raises an error.
    """
    split_id = floor(col("offset") / max_read)
    ranges = index_df.select("file", split_id.alias("stretch"), "offset", "length")
    read_partition = partial(
        _read_ranges,
        (SharedPath(index_df.sparkSession, folder) / "records").qualified(),
        max_gap,
    )
    # Index rows are tiny compared with the records they reference, so Spark must not coalesce partitions by size.
    sorted_ranges = ranges.repartition(
        shuffle_partition_count(ranges), "file", "stretch"
    ).sortWithinPartitions("file", "offset")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it references, adding that response's `page_id` as `refers_to`.

    These columns are null if the response isn't in `records`.
    """
    records = checkpoint_rows(records)
    responses = records.where("record_type = 'response'")
    targets = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["refers_to_record"])
    revisits = (
        records.where("record_type = 'revisit'")
        .drop(*columns)
        .join(checkpoint_rows(targets), "refers_to_record", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted `(start, end)` ranges at most `max_gap` apart, so each group can be fetched in one read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and start - group[-1][1] > max_gap:
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches, "payload")
    if (first_batch := next(batches, None)) is None:
        return
    file_system, path = open_in_task(folder)
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    offset = 0
    with file_system.open_output_stream(
        f"{path}/{file_name}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in chain([first_batch], batches):
            entries = []
            for row in batch.to_pylist():
                entry, record = _format_record(date, **row)
                member = zlib.compress(record, 3, _GZIP_WBITS)
                stream.write(member)
                entries.append(
                    {
                        **entry,
                        "file": file_name,
                        "offset": offset,
                        "length": len(member),
                    }
                )
                offset += len(member)
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
    file_system.move(f"{path}/{file_name}.open", f"{path}/{file_name}")


def _format_record(
    date: str, page: dict, original: dict | None, payload: bytes
) -> tuple[dict, bytes]:
    """Return the index entry and the serialized WARC record for a page."""
    digest = _digest(payload)
    record_type = "response" if original in (None, page) else "revisit"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(date, page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if record_type == "response":
        block += payload
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(date, original, digest)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return {
        **page,
        "record_type": record_type,
        "payload_digest": digest,
    }, head.encode() + _BLANK_LINE + block + _BLANK_LINE


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _NO_URL, safe=punctuation)


def _record_id(date: str, page: dict, digest: str) -> str:
    name = f"{date} {page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_ranges(
    folder: str, max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = open_in_task(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (file_name, _), split_entries in groupby(
        entries, itemgetter("file", "stretch")
    ):
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"])
            for entry in split_entries
        )
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            yield from _batch_records(
                _parse_record(member) for member in _fetch(file, ranges, max_gap)
            )


def _fetch(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]], max_gap: int
) -> Iterator[bytes]:
    for group in coalesce_ranges(ranges, max_gap):
        read_start, read_end = group[0][0], group[-1][1]
        data = file.read_at(read_end - read_start, read_start)
        yield from (data[start - read_start : end - read_start] for start, end in group)


def _batch_records(
    records: Iterable[dict], max_bytes: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"")
        if buffered_bytes >= max_bytes:
            yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)


def _parse_record(member: bytes) -> dict:
    head, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
        if _digest(payload) != digest:
            raise ValueError(
                f"the payload of record {headers['WARC-Record-ID']} doesn't match its digest"
            )
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }
