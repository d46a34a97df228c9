"""Remove long duplicate substrings using seed-and-extend matching.

1. Winnow. Each window of `min_words` words selects an anchor: its n-gram of `seed_words` words with the lowest
   hash. Identical windows select the same n-gram, so every duplicate is seeded. Adjacent windows usually share
   an anchor, so only about one word in fifteen produces a row.
2. Seed. For each anchor that occurs more than once, one occurrence is chosen as the pivot. The others are joined
   only to the pivot, on a salted key, so the work is linear in the number of occurrences and spread over all tasks.
3. Extend. Each match is extended left and right while the words are equal, and is kept if it reaches
   `min_words`. A window that doesn't match the pivot may still be duplicated among the other occurrences. This
   unresolved ("open") window becomes its own seed, which needs no extension.
4. Merge. Adjacent or overlapping matches in a document are merged into maximal spans and removed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from milepost.llm import arrays
from milepost.llm.arrays import Batches
from milepost.llm.tables import doc_key, checkpoint_rows, select_texts
from milepost.llm.words import Words
from milepost.session import shuffle_partition_count, repartition_small_input

_COPIES_PER_SALT = 64

# `before` and `after` count the words on each side of an anchor that are covered by the windows that selected it.
_ANCHORS_SCHEMA = "anchor bigint, doc_key bigint, position int, before int, after int"
_SEEDS_SCHEMA = f"{_ANCHORS_SCHEMA}, copies bigint, is_pivot boolean, flanks binary, is_repeated boolean"
_SPANS_SCHEMA = "doc_key bigint, start int, end int, open_window bigint"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 35, seed_words: int = 8
) -> DataFrame:
    """Remove every sequence of at least `min_words` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including overlapping
    ones and those within a single document. `seed_words` affects only performance, never the result.

    Returns one row per input row: `doc_id`, the remaining `text` with whitespace preserved, the input's `n_words`,
    `n_removed`, and the maximal `repeats` as end-exclusive ranges of word indices. Null texts become empty, and
    texts shorter than `min_words` are unchanged. Duplicate rows count as separate occurrences.
    """
    if not 0 < seed_words < min_words:
        raise ValueError("seed_words must be positive and less than min_words")
    matcher = _Matcher(min_words, seed_words)
    texts = select_texts(docs).withColumn("doc_key", doc_key())

    seeds = _find_seeds(texts, matcher)
    spans = checkpoint_rows(
        _join_to_pivots(seeds).mapInArrow(matcher.extend, _SPANS_SCHEMA)
    )
    unresolved = spans.filter(isnotnull("open_window"))
    duplicates = checkpoint_rows(
        unresolved.groupBy("open_window").count().filter("count > 1").drop("count")
    )
    matches = spans.filter(isnull("open_window")).unionByName(
        unresolved.join(duplicates, "open_window", "left_semi")
    )

    doc_matches = (
        matches.select("doc_key", "start", "end")
        .distinct()
        .groupBy("doc_key")
        .agg(collect_list(struct("start", "end")).alias("matches"))
    )
    return texts.join(doc_matches, "doc_key", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_seeds(texts: DataFrame, matcher: "_Matcher") -> DataFrame:
    """Return the occurrences of every duplicated anchor, each with its flanking words."""
    anchors = checkpoint_rows(
        repartition_small_input(texts.drop("doc_id")).mapInArrow(
            matcher.winnow, _ANCHORS_SCHEMA
        )
    )
    location = xxhash64("doc_key", "position")
    anchor_stats = anchors.groupBy("anchor").agg(
        count("*").alias("copies"), F.min(location).alias("pivot")
    )
    # Duplicate rows produce several occurrences at one location. They are counted above, so deduplicate them here.
    seed = struct(
        "anchor",
        "position",
        "before",
        "after",
        "copies",
        (location == col("pivot")).alias("is_pivot"),
    )
    doc_seeds = (
        anchors.join(checkpoint_rows(anchor_stats.filter("copies > 1")), "anchor")
        .groupBy("doc_key", seed.alias("seed"))
        .agg((count("*") > 1).alias("is_repeated"))
        .groupBy("doc_key")
        .agg(
            collect_list("seed").alias("seeds"),
            F.max("is_repeated").alias("is_repeated"),
        )
    )
    return checkpoint_rows(
        texts.join(doc_seeds, "doc_key").mapInArrow(matcher.add_flanks, _SEEDS_SCHEMA)
    )


def _join_to_pivots(seeds: DataFrame) -> DataFrame:
    """Join each seed to its anchor's pivot on a salted key. A pivot in a duplicate row is joined to itself."""
    num_salts = least(
        ceil(col("copies") / _COPIES_PER_SALT), lit(4 * shuffle_partition_count(seeds))
    )
    pivots = seeds.filter("is_pivot").select(
        "anchor",
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
        *(
            col(name).alias(f"pivot_{name}")
            for name in ("doc_key", "position", "flanks")
        ),
    )
    candidates = seeds.filter("is_repeated OR NOT is_pivot")
    return candidates.withColumn(
        "salt", pmod(xxhash64("doc_key", "position"), num_salts)
    ).join(pivots, ["anchor", "salt"])


@dataclass(frozen=True)
class _Matcher:
    """The matching steps that run on executors.

    A seed's flanks hold a 32-bit hash for each of the `reach` words before and after its anchor. The hash is
    zero for words outside the windows that selected the anchor.
    """

    min_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        return self.min_words - self.seed_words

    def winnow(self, batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text"):
            words = Words.verbatim(batch["text"])
            ngram_hashes = arrays.rolling_hashes(words.hashes(), self.seed_words)
            window_starts = arrays.concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - self.min_words + 1, 0)
            )
            min_positions = _leftmost_minima(ngram_hashes, self.reach + 1)[
                window_starts
            ]
            first_window = arrays.run_starts(min_positions)
            last_window = (
                first_window + np.diff(first_window, append=len(min_positions)) - 1
            )
            anchor_positions = min_positions[first_window]
            row = words.offsets.searchsorted(anchor_positions, "right") - 1
            yield pa.record_batch(
                {
                    "anchor": ngram_hashes[anchor_positions].view(np.int64),
                    "doc_key": batch["doc_key"].take(row),
                    "position": (anchor_positions - words.offsets[row]).astype(
                        np.int32
                    ),
                    "before": (anchor_positions - window_starts[first_window]).astype(
                        np.int32
                    ),
                    "after": (
                        window_starts[last_window] + self.reach - anchor_positions
                    ).astype(np.int32),
                }
            )

    def add_flanks(self, batches: Batches) -> Batches:
        flank_idx = np.arange(-self.reach, self.reach)
        word_offsets = np.where(flank_idx < 0, flank_idx, flank_idx + self.seed_words)
        for batch in arrays.split_batches(batches, "text"):
            words = Words.verbatim(batch["text"])
            seeds, counts = arrays.from_lists(batch["seeds"])
            row = arrays.segment_ids(counts)
            position, before, after = (
                seeds.field(name).to_numpy() for name in ("position", "before", "after")
            )
            word_hashes = np.maximum(words.hashes().astype(np.uint32), 1)
            flanks = word_hashes.take(
                (words.offsets[row] + position)[:, None] + word_offsets, mode="clip"
            )
            flanks[(flank_idx < -before[:, None]) | (flank_idx >= after[:, None])] = 0
            yield (
                pa.RecordBatch.from_struct_array(seeds)
                .add_column(1, "doc_key", batch["doc_key"].take(row))
                .append_column(
                    "flanks",
                    arrays.to_binary(
                        flanks.ravel(), len(flank_idx) * np.arange(len(row) + 1)
                    ),
                )
                .append_column("is_repeated", batch["is_repeated"].take(row))
            )

    def extend(self, batches: Batches) -> Batches:
        """Yield seed and pivot spans for matches of at least `min_words`, plus the hashes of unresolved windows."""
        flank_size = self.reach
        for batch in arrays.split_batches(batches, "flanks", size=1 << 22):
            seed_flanks, pivot_flanks = (
                arrays.from_binary(batch[name])[0]
                .view(np.uint32)
                .reshape(-1, 2 * flank_size)
                for name in ("flanks", "pivot_flanks")
            )
            is_match = (seed_flanks == pivot_flanks) & (seed_flanks != 0)
            left = np.logical_and.accumulate(
                is_match[:, flank_size - 1 :: -1], axis=1
            ).sum(axis=1)
            right = np.logical_and.accumulate(is_match[:, flank_size:], axis=1).sum(
                axis=1
            )
            matched_rows = np.flatnonzero(left + right >= flank_size)
            for prefix in ("", "pivot_"):
                position = batch[f"{prefix}position"].to_numpy()[matched_rows]
                doc_keys = batch[f"{prefix}doc_key"].take(matched_rows)
                yield _spans(
                    doc_keys,
                    position - left[matched_rows],
                    position + self.seed_words + right[matched_rows],
                )
            yield self._open_windows(batch, seed_flanks, left, right)

    def _open_windows(
        self,
        seeds: pa.RecordBatch,
        flanks: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ):
        """Return the seed windows that are not covered by the pivot match but could match a third occurrence."""
        flank_size = self.reach
        words_after = np.arange(flank_size + 1)

        def mask_windows(before: np.ndarray, after: np.ndarray) -> np.ndarray:
            return (flank_size - words_after <= before[:, None]) & (
                words_after <= after[:, None]
            )

        is_unresolved = mask_windows(
            seeds["before"].to_numpy(), seeds["after"].to_numpy()
        ) & ~mask_windows(left, right)
        seed_rows = np.flatnonzero(
            is_unresolved.any(axis=1) & (seeds["copies"].to_numpy() > 2)
        )
        anchors = seeds["anchor"].to_numpy()[seed_rows].view(np.uint64)
        context_hashes = np.insert(
            arrays.mix64(flanks[seed_rows].astype(np.uint64)),
            flank_size,
            anchors,
            axis=1,
        )
        row, window = np.nonzero(is_unresolved[seed_rows])
        window_hashes = arrays.rolling_hashes(context_hashes, flank_size + 1)[
            row, window
        ].view(np.int64)
        start = seeds["position"].to_numpy()[seed_rows[row]] - flank_size + window
        return _spans(
            seeds["doc_key"].take(seed_rows[row]),
            start,
            start + self.min_words,
            window_hashes,
        )


def _spans(
    doc_keys: pa.Array,
    start: np.ndarray,
    end: np.ndarray,
    hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    open_window = pa.nulls(len(doc_keys), pa.int64()) if hashes is None else hashes
    return pa.record_batch(
        {
            "doc_key": doc_keys,
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "open_window": open_window,
        }
    )


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & index_mask).view(np.int64)


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches, "text"):
        words = Words.verbatim(batch["text"])
        row, start, end = _merge_spans(*arrays.from_lists(batch["matches"]))
        start_word = words.offsets[row] + start
        end_word = words.offsets[row] + end

        # Also remove each span's trailing whitespace, up to the next word or the end of its text.
        text_ends = words.text_starts[1:] - 1
        next_word_start = np.append(words.starts, len(words.data))[end_word]
        removed_bytes = (
            np.minimum(next_word_start, text_ends[row]) - words.starts[start_word]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[text_ends] = False
        keep_mask[arrays.concat_ranges(words.starts[start_word], removed_bytes)] = False

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values, len(batch)).astype(np.int64)

        lengths = text_ends - words.text_starts[:-1] - sum_per_text(removed_bytes)
        repeats = pa.StructArray.from_arrays(
            [start.astype(np.int32), end.astype(np.int32)], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": arrays.to_binary(
                    words.data[keep_mask], arrays.counts_to_offsets(lengths)
                ).cast(pa.string()),
                "n_words": words.counts,
                "n_removed": sum_per_text(end - start),
                "repeats": arrays.to_lists(
                    repeats, row.searchsorted(np.arange(len(batch) + 1))
                ),
            }
        )


def _merge_spans(
    matches: pa.StructArray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent matches within each row and return their row indices, starts and ends."""
    row_prefix = arrays.segment_ids(counts) << 32
    starts, ends = (
        np.sort(row_prefix + matches.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
