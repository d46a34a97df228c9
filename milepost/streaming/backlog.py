"""Process a backlog in chunks, with results that are independent of the chunk size.

Spark's built-in micro-batch limit orders files by modification time and can end a batch at any file. That can
split a delivery or process rows out of order. This module derives chunk boundaries from the data instead.
"""

import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, split

from milepost.sinks.tables import ValueLog
from milepost.sources.feeds import Feed, TextFeed
from milepost.storage import SharedPath
from milepost.streaming.job import StreamJob

_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"
_ORDERING_FIELDS = ("delivery", "position")


class BacklogEntry(NamedTuple):
    """A top-level file or directory in a feed's landing directory, with its delivery and position ranges."""

    first_delivery: int
    first_position: int
    last_delivery: int
    last_position: int
    size: int
    name: str
    feed: str


def backlog_steps(
    job: StreamJob, feed_dirs: Mapping[Feed | TextFeed, str], max_bytes: int
) -> Iterator[list[DataFrame]]:
    """For each chunk, yield one stream per feed that reads only that chunk's files.

    The caller must run the job to completion on each chunk. A chunk is at most `max_bytes`, unless a single
    delivery is larger. Afterwards the job can resume with streams over the full directories.
    """
    progress_log = ValueLog(job.checkpoint / "backlog")
    last_delivery = progress_log.read(before=sys.maxsize)
    entries = [
        entry
        for feed, path in feed_dirs.items()
        for entry in _list_entries(job, feed, path, last_delivery)
    ]
    for chunk in split_backlog(entries, max_bytes):
        yield [
            feed.watch(job.spark, _build_glob_pattern(path, chunk, feed.name))
            for feed, path in feed_dirs.items()
        ]
        last_delivery = max(entry.last_delivery for entry in chunk)
        progress_log.write(last_delivery, last_delivery)


def split_backlog(
    entries: Sequence[BacklogEntry], max_bytes: int
) -> Iterator[list[BacklogEntry]]:
    """Group entries into chunks of up to `max_bytes`, always keeping overlapping entries together."""
    chunk, remaining_bytes = [], max_bytes
    for group in _group_overlapping_entries(sorted(entries)):
        group_bytes = sum(entry.size for entry in group)
        if chunk and group_bytes > remaining_bytes:
            yield chunk
            chunk, remaining_bytes = [], max_bytes
        chunk = chunk + group
        remaining_bytes = remaining_bytes - group_bytes
    if chunk:
        yield chunk


def _group_overlapping_entries(
    entries: list[BacklogEntry],
) -> Iterator[list[BacklogEntry]]:
    """Split sorted entries into the smallest groups that are strictly ordered by delivery and per-feed position."""

    def flag_safe_splits(ranges: list[tuple[float, float]]) -> list[bool]:
        prefix_max = accumulate((last for _, last in ranges), max)
        suffix_min = list(
            accumulate((first for first, _ in reversed(ranges[1:])), min, initial=inf)
        )
        return [last < first for last, first in zip(prefix_max, reversed(suffix_min))]

    range_lists = [[(entry.first_delivery, entry.last_delivery) for entry in entries]]
    for feed in {entry.feed for entry in entries}:
        range_lists.append(
            [
                (e.first_position, e.last_position) if e.feed == feed else (inf, -inf)
                for e in entries
            ]
        )
    start = 0
    for end, split_flags in enumerate(
        zip(*map(flag_safe_splits, range_lists)), start=1
    ):
        if all(split_flags):
            yield entries[start:end]
            start = end


def _list_entries(
    job: StreamJob, feed: Feed | TextFeed, feed_dir: str, after_delivery: int | None
) -> list[BacklogEntry]:
    positions_df = feed.places(job.spark, feed_dir)
    if after_delivery is not None:
        positions_df = positions_df.filter(col("delivery") > after_delivery)
    bounds = {
        f"{end}_{name}": (agg, name)
        for end, agg in (("first", F.min), ("last", F.max))
        for name in _ORDERING_FIELDS
    }
    files_df = positions_df.groupBy("file", "size").agg(
        *(agg(name).alias(bound) for bound, (agg, name) in bounds.items())
    )
    depth = (
        re.sub(_SCHEME_AND_HOST, "", SharedPath(job.spark, feed_dir).qualified())
        .rstrip("/")
        .count("/")
        + 1
    )
    entry_name = split(regexp_replace("file", _SCHEME_AND_HOST, ""), "/")[depth]
    entries_df = files_df.groupBy(entry_name).agg(
        *(agg(bound) for bound, (agg, _) in bounds.items()), F.sum("size")
    )
    return [
        BacklogEntry(*stats, unquote(name), feed.name)
        for name, *stats in entries_df.collect()
    ]


def _build_glob_pattern(
    feed_dir: str, chunk: list[BacklogEntry], feed_name: str
) -> str:
    """Build a glob for one feed's entries in `chunk`. If there are none, use a hidden file name that Spark ignores."""
    escaped_names = [
        re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", entry.name)
        for entry in chunk
        if entry.feed == feed_name
    ]
    return f"{feed_dir.rstrip('/')}/{{{','.join(escaped_names or ['_'])}}}"
