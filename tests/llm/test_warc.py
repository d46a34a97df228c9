import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from milepost.llm import warc
from milepost.llm.queries import warc_round_trip
from milepost.llm.tables import PAGES
from tests.llm.corpora import with_conflicting_columns

# Synthetic test data: some payloads and URLs deliberately mimic WARC syntax.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>é云"),
    (9, "http://b.example/ü x\r\nWARC-Type: fake", "<p>é云"),
    (None, None, "<p>é云"),
    (2, "", None),
    (3, "http://c.example/", ""),
    (4, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://e.example/", "long " * 1_000_000),
    (6, "http://f.example/", "twin"),
    (6, "http://f.example/", "twin"),
    *((page_id, "http://hot.example/", "Not found") for page_id in range(100, 400)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "crawl 1")
    pages_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGES.schema)
    )
    warc.write_archive(pages_df, archive_dir, datetime(2025, 3, 4, tzinfo=UTC))
    return archive_dir


def test_round_trip_preserves_all_payloads(spark, archive):
    records = warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, archive), archive), "payload"
    ).collect()
    assert Counter((row.page_id, row.payload) for row in records) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {1: 9, None: 9, 2: 3, **dict.fromkeys(range(100, 399), 399)}


def test_index_covers_each_file_with_complete_records(spark, archive):
    indexed_bytes = Counter()
    for entry in warc.read_index(spark, archive).orderBy("offset").collect():
        assert entry.offset == indexed_bytes[entry.file]
        indexed_bytes[entry.file] += entry.length
        gzip_member = Path(archive, "records", entry.file).read_bytes()[
            entry.offset : indexed_bytes[entry.file]
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert (
            header.endswith(b"Content-Length: %d" % (len(body) - 4))
            and b"WARC-Date: 2025-03-04T00:00:00Z" in header
        )
    assert indexed_bytes == {
        path.name: path.stat().st_size for path in Path(archive, "records").iterdir()
    }


def test_reads_only_selected_records(spark, archive):
    selected_df = warc.read_index(spark, archive).filter("page_id % 50 = 4")
    records_df = warc.read_records(selected_df, archive, max_gap=0, max_read=4096)
    assert sorted(row.page_id for row in records_df.collect()) == [
        4,
        *range(104, 400, 50),
    ]
    with pytest.raises(PythonException):
        warc.read_records(
            selected_df.withColumn("offset", selected_df["offset"] + 1), archive
        ).collect()


def test_coalesces_ranges_within_max_gap():
    ranges = [(0, 10), (10, 20), (25, 30), (25, 30), (36, 40)]
    assert list(warc.coalesce_ranges(ranges, max_gap=5)) == [ranges[:4], ranges[4:]]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES[:5], PAGES.schema)
    index_df = warc.write_archive(pages_df, str(tmp_path), min_revisit_bytes=1)
    assert {
        row.page_id for row in index_df.filter("record_type = 'response'").collect()
    } == {9, 2, 3}
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))


def test_empty_archive_round_trip(spark, tmp_path):
    index_df = warc.write_archive(
        spark.createDataFrame([], PAGES.schema), str(tmp_path)
    )
    assert (
        warc.resolve_revisits(
            warc.read_records(index_df, str(tmp_path)), "payload"
        ).collect()
        == []
    )


def test_warc_round_trip_query_on_sample_tables(spark, small_tables):
    payloads = {
        row.page_id: row.html.encode()
        for row in PAGES.read(spark, small_tables).collect()
    }
    assert {
        row.page_id: row[1:3] for row in warc_round_trip(spark, small_tables).collect()
    } == {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    }
