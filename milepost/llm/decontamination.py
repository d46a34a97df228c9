"""Detect benchmark items in documents, including paraphrases, using latent semantic retrieval.

1. Split documents into overlapping passages, and items into parts that fit in one passage. The terms are the
   benchmark's words, weighted by inverse document frequency (IDF) over all passages of the corpus.
2. Fit a latent space with a distributed randomised SVD of the TF-IDF rows of the parts and the whole corpus.
3. Project every passage into that space and compute its cosine similarity with every part, in blocks.
4. Verify each candidate by aligning the surrounding text with the whole item. The alignment determines a match.
5. Short quotes and loose paraphrases can have low cosine similarity, so each leak criterion also has an exact
   filter with no false negatives. Align its candidates with the whole document unless they already matched.

Documents are searched within their partitions, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm import arrays
from milepost.llm.alignment import Alignment, ItemMatcher
from milepost.llm.arrays import Batches
from milepost.llm.latent import multiply, right_singular_vectors
from milepost.llm.neighbours import SparseRows
from milepost.llm.probes import Probe, ProbeIndex
from milepost.llm.tables import (
    doc_key,
    or_empty,
    checkpoint_rows,
    share,
    materialize_as_parquet,
    stored_briefly,
    select_texts,
    exclude_documents,
)
from milepost.llm.words import Words
from milepost.session import repartition_small_input

# Passages are two strides long and start at every stride, so any `_STRIDE` consecutive words fall within one passage.
_STRIDE = 32
# A term is a stop word if it occurs in over this fraction of strides, with a minimum count for a reliable estimate.
_STOP_SHARE, _STOP_COUNT = 0.04, 1_000
# Total weight of the corpus passages in the SVD, relative to the benchmark.
_CORPUS_WEIGHT = 0.25
_ENDING_WORDS = 5
# Target fill for benchmark chunks. The headroom means few of them need to be split again.
_CHUNK_FILL_FACTOR = 0.8
_PASSAGES_PER_BLOCK = 1_024
_PARTS_PER_BLOCK = 4_096

_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "longest_run": pa.int64(),
        "has_answer": pa.bool_(),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "doc_key": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


@dataclass(frozen=True)
class Decontaminator:
    """Detects leaked items from a benchmark with columns `item_id`, `text` and, optionally, `answer`.

    An item has leaked if a document contains `min_share` of its words in order, `min_share_with_answer` of them plus
    its answer, or `min_run` consecutive words. The answer defaults to the last five words. Every such leak is found.
    A passage is checked first if its cosine similarity with a part is consistent with containing at least
    `min_overlap` of that part among other words.
    Case and punctuation are ignored. Items with fewer than `min_item_words` words, including nulls, never match.

    The latent space has at most `rank` dimensions and is fitted on all items and every passage of the corpus.
    At most `max_benchmark_bytes` of items are sent to the tasks at a time. A larger benchmark is split into
    chunks, each with its own latent space and its own pass over the corpus.
    """

    rank: int = 192
    min_overlap: float = 0.45
    min_share: float = 0.65
    min_share_with_answer: float = 0.4
    min_run: int = 13
    min_item_words: int = 5
    max_benchmark_bytes: int = 32 << 20

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, a `contaminated` flag and the supporting `matches` for each input row.

        A match has `item_id`, `cosine`, `lcs_share`, `longest_run` and `has_answer`. Identical items with different
        ids match separately, and duplicate benchmark rows count once. Null and empty texts are clean, as are all
        documents if the benchmark is empty. Duplicate documents get the same result.
        """
        results = self._search(docs, benchmark)
        return results.select(
            "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, preserving all columns."""
        return exclude_documents(
            docs, self._search(docs, benchmark).where(F.size("matches") > 0)
        )

    def is_leak(self, alignment: Alignment) -> bool:
        threshold = (
            self.min_share_with_answer if alignment.has_answer else self.min_share
        )
        return alignment.lcs_share >= threshold or alignment.longest_run >= self.min_run

    def _search(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        texts = repartition_small_input(select_texts(docs)).withColumn(
            "doc_key", doc_key()
        )
        answer = or_empty("answer") if "answer" in benchmark.columns else lit("")
        item_id = col("item_id").cast("bigint")
        items = benchmark.select(
            item_id, or_empty("text").alias("text"), answer.alias("answer")
        )
        chunks = list(
            split_into_chunks(
                checkpoint_rows(items.distinct()), self.max_benchmark_bytes
            )
        )
        if len(chunks) == 1:
            return self._search_portion(texts, chunks[0])

        results = (self._search_portion(texts, chunk) for chunk in chunks)
        matches = [
            materialize_as_parquet(
                df.select("doc_key", explode("matches").alias("match"))
            )
            for df in results
        ]
        sorted_matches = sort_array(collect_set("match")).alias("matches")
        matches_by_doc = checkpoint_rows(
            reduce(DataFrame.union, matches).groupBy("doc_key").agg(sorted_matches)
        )
        joined = texts.join(matches_by_doc, "doc_key", "left")
        return joined.select(
            "doc_id", "doc_key", coalesce("matches", array()).alias("matches")
        )

    def _search_portion(self, texts: DataFrame, chunk: DataFrame) -> DataFrame:
        table = chunk.toArrow().sort_by([(name, "ascending") for name in chunk.columns])
        items = _BenchmarkItems(table, self.min_item_words)
        if not items.ids:
            return texts.select("doc_id", "doc_key", array().alias("matches")).to(
                from_arrow_schema(_MATCHES_SCHEMA)
            )
        load_index = share(texts.sparkSession, self._fit(texts.select("text"), items))
        return texts.mapInArrow(
            lambda batches: load_index().search(batches),
            from_arrow_schema(_MATCHES_SCHEMA),
        )

    def _fit(self, texts: DataFrame, items: _BenchmarkItems) -> _LatentIndex:
        vocabulary = texts.sparkSession.sparkContext.broadcast(items.vocabulary)
        frequencies, num_strides = _count_strides(texts, vocabulary)
        idf = np.log((num_strides + 2) / (frequencies + 1))
        idf[items.spare(frequencies > max(_STOP_SHARE * num_strides, _STOP_COUNT))] = 0
        parts = _apply_idf(items.parts, idf).normalised()
        scale = np.sqrt(_CORPUS_WEIGHT * len(parts.counts) / max(num_strides, 1))

        def compute_tfidf(batches: Batches) -> Batches:
            for batch in arrays.split_batches(batches, "text"):
                rows = _apply_idf(
                    _term_sets(Words.folded(batch["text"]), vocabulary.value), idf
                ).normalised()
                yield _to_batch(rows._replace(weights=rows.weights * scale))

        schema = "terms array<int>, weights array<float>"
        parts_df = texts.sparkSession.createDataFrame(
            pa.table(_to_batch(parts)), schema
        )
        with stored_briefly(
            texts.mapInArrow(compute_tfidf, schema).unionByName(parts_df)
        ) as matrix:
            space = right_singular_vectors(matrix, len(idf), self.rank).astype(
                np.float32
            )
        filters = _CandidateFilters(self, items, frequencies)
        return _LatentIndex(
            self,
            items,
            filters,
            idf,
            space,
            multiply(_apply_idf(items.parts, idf), space),
        )


def split_into_chunks(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition distinct items until each chunk's measured size fits `max_bytes` or it is one item."""
    count, size = items.select(
        F.count("*"), F.sum(octet_length("text") + octet_length("answer") + 8)
    ).first()
    if count <= 1 or size <= max_bytes:
        yield items
        return
    num_buckets = min(count, ceil(size / (_CHUNK_FILL_FACTOR * max_bytes)))
    bucket = pmod(xxhash64(lit(depth), *items.columns), lit(num_buckets))
    for bucket_id in range(num_buckets):
        yield from split_into_chunks(
            items.where(bucket == bucket_id), max_bytes, depth + 1
        )


class _BenchmarkItems:
    """Tokenized items that meet the minimum length, split into parts of at most one stride stored as term sets."""

    def __init__(self, table: pa.Table, min_words: int):
        table = table.filter(
            Words.folded(table["text"].combine_chunks()).counts >= max(min_words, 1)
        )
        words, answer_words = (
            Words.folded(table[name].combine_chunks()) for name in ("text", "answer")
        )
        hashes = words.hashes()
        self.ids = table["item_id"].to_pylist()
        self.vocabulary = pd.Index(np.unique(hashes))
        texts = np.split(hashes, words.offsets[1:-1])
        answers = np.split(answer_words.hashes(), answer_words.offsets[1:-1])
        self.texts = texts
        self.answers = [
            answer if len(answer) else text[-_ENDING_WORDS:]
            for text, answer in zip(texts, answers)
        ]
        self.matchers = [
            ItemMatcher(text.tolist(), answer.tolist())
            for text, answer in zip(texts, self.answers)
        ]
        part_counts = -(-words.counts // _STRIDE)
        item = arrays.segment_ids(words.counts)
        position = arrays.concat_ranges(0, words.counts)
        part_ids = (
            arrays.counts_to_offsets(part_counts)[item]
            + position * part_counts[item] // words.counts[item]
        )
        self.item_of_part = arrays.segment_ids(part_counts)
        self.parts = _build_binary_rows(
            part_ids, self.vocabulary.get_indexer(hashes), part_counts.sum()
        )

    def spare(self, is_common: np.ndarray) -> np.ndarray:
        """Return a stop word mask: all common terms except those in parts with fewer than three uncommon terms."""
        part_ids = arrays.segment_ids(self.parts.counts)
        has_few_rare_terms = np.bincount(part_ids, ~is_common[self.parts.terms]) < 3
        return is_common & ~np.isin(
            np.arange(len(is_common)), self.parts.terms[has_few_rare_terms[part_ids]]
        )


class _CandidateFilters:
    """Exact prefilters. Every leak passes at least one: a shared n-gram, high overlap, or lower overlap plus answer."""

    def __init__(
        self, settings: Decontaminator, items: _BenchmarkItems, frequencies: np.ndarray
    ):
        def build_overlap_index(min_share: float) -> ProbeIndex:
            probes = []
            for item, text in enumerate(items.texts):
                # Prefix filter: a leak omits at most `len(text) - min_words` words, so it has `min_hits` of `rarest`.
                min_words = max(1, ceil(min_share * len(text) - 1e-9))
                min_hits = ceil(min_words / 3)
                order = frequencies[items.vocabulary.get_indexer(text)].argsort()
                rarest = arrays.rolling_hashes(
                    text[order[: len(text) - min_words + min_hits]], 1
                )
                probes.append(Probe(item, rarest, min_hits, items.matchers[item].span))
            return ProbeIndex(1, probes)

        ngram_size = max(settings.min_run, 1)
        ngram_probes = [
            Probe(item, arrays.rolling_hashes(text, ngram_size))
            for item, text in enumerate(items.texts)
        ]
        self._runs = ProbeIndex(ngram_size, ngram_probes)
        self._large_shares = build_overlap_index(settings.min_share)
        self._small_shares = build_overlap_index(settings.min_share_with_answer)
        self._answers = [answer.tobytes() for answer in items.answers]

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (row, item) pairs of a batch where the item may have leaked into the row's text."""
        texts = [text.tobytes() for text in np.split(hashes, offsets[1:-1])]
        weak_matches = self._small_shares.passed(hashes, offsets)
        answer_matches = {
            (row, item)
            for row, item in weak_matches
            if self._answers[item] in texts[row]
        }
        return (
            answer_matches
            | self._large_shares.passed(hashes, offsets)
            | self._runs.passed(hashes, offsets)
        )


@dataclass(frozen=True)
class _LatentIndex:
    """Search index holding the latent vectors of the terms (`space`) and of the benchmark's `parts`."""

    settings: Decontaminator
    items: _BenchmarkItems
    lookups: _CandidateFilters
    idf: np.ndarray
    space: np.ndarray
    parts: np.ndarray

    def search(self, batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text"):
            words = Words.folded(batch["text"])
            hashes = words.hashes()
            stride_offsets = _stride_offsets(words)
            strides = _apply_idf(
                _term_sets(words, self.items.vocabulary, hashes), self.idf
            )
            best: list[dict[int, tuple[Alignment, float]]] = [
                {} for _ in range(len(batch))
            ]
            for stride, item, cosine in self._candidates(strides, stride_offsets):
                row = stride_offsets.searchsorted(stride, "right") - 1
                text = hashes[words.offsets[row] : words.offsets[row + 1]]
                alignment = self._align(
                    text, (stride - stride_offsets[row]) * _STRIDE, item
                )
                if self.settings.is_leak(alignment):
                    best[row][item] = max(best[row].get(item, ()), (alignment, cosine))
            for row, item in self.lookups.candidates(hashes, words.offsets):
                if item not in best[row]:
                    alignment = self._align_all(
                        hashes[words.offsets[row] : words.offsets[row + 1]], item
                    )
                    if self.settings.is_leak(alignment):
                        doc_strides = strides.take(
                            np.arange(stride_offsets[row], stride_offsets[row + 1])
                        )
                        best[row][item] = alignment, self._best_cosine(
                            doc_strides, item
                        )
            matches = [
                [
                    (self.items.ids[item], cosine, *alignment)
                    for item, (alignment, cosine) in sorted(hits.items())
                ]
                for hits in best
            ]
            yield batch.drop_columns("text").append_column(
                "matches", pa.array(matches, pa.list_(_MATCH_TYPE))
            )

    def _candidates(
        self, strides: SparseRows, stride_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (starting stride, item, cosine similarity) for each passage-part pair that reaches `min_overlap`."""
        count = len(strides.counts)
        has_next = np.ones(count, bool)
        has_next[stride_offsets[stride_offsets > 0] - 1] = False
        part_norms = np.maximum(np.linalg.norm(self.parts, axis=1), 1e-6)
        # A passage's dot product with a scaled part equals their cosine similarity times passage norm / part norm.
        scaled_parts = self.parts / part_norms[:, None] ** 2
        for start in range(0, count, _PASSAGES_PER_BLOCK):
            vectors = multiply(
                strides.take(
                    np.arange(start, min(start + _PASSAGES_PER_BLOCK + 1, count))
                ),
                self.space,
            )
            vectors[:-1] += (
                vectors[1:] * has_next[start : start + len(vectors) - 1, None]
            )
            passages = vectors[:_PASSAGES_PER_BLOCK]
            for part_start in range(0, len(scaled_parts), _PARTS_PER_BLOCK):
                overlaps = (
                    passages
                    @ scaled_parts[part_start : part_start + _PARTS_PER_BLOCK].T
                )
                row, column = np.divmod(
                    np.flatnonzero(overlaps >= self.settings.min_overlap),
                    overlaps.shape[1],
                )
                part_ids = part_start + column
                cosines = (
                    overlaps[row, column]
                    * part_norms[part_ids]
                    / np.linalg.norm(passages[row], axis=1)
                )
                yield from zip(
                    (start + row).tolist(),
                    self.items.item_of_part[part_ids].tolist(),
                    cosines.tolist(),
                )

    def _align(self, text: np.ndarray, start: int, item: int) -> Alignment:
        """Align the item with the passage starting at word `start`, extended by the item's length on both sides."""
        matcher = self.items.matchers[item]
        return self._align_all(
            text[max(0, start - matcher.length) : start + 2 * _STRIDE + matcher.length],
            item,
        )

    def _align_all(self, text: np.ndarray, item: int) -> Alignment:
        min_share = min(self.settings.min_share, self.settings.min_share_with_answer)
        return self.items.matchers[item].align(text.tolist(), min_share)

    def _best_cosine(self, strides: SparseRows, item: int) -> float:
        """Return the highest cosine similarity between any passage of a document and any part of the item."""
        passages = multiply(strides, self.space)
        passages[:-1] += passages[1:]
        parts = self.parts[
            slice(*self.items.item_of_part.searchsorted([item, item + 1]))
        ]
        norms = np.outer(
            np.linalg.norm(passages, axis=1), np.linalg.norm(parts, axis=1)
        )
        return float((passages @ parts.T / np.maximum(norms, 1e-6)).max())


def _count_strides(texts: DataFrame, vocabulary: Broadcast) -> tuple[np.ndarray, int]:
    """Return the number of corpus strides containing each term, and the total number of strides."""
    vocab_size = len(vocabulary.value)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in arrays.split_batches(batches, "text"):
            strides = _term_sets(Words.folded(batch["text"]), vocabulary.value)
            counts += np.append(
                np.bincount(strides.terms, minlength=vocab_size), len(strides.counts)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "strides": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_partition, "term bigint, strides bigint")
    term_counts = (
        partial_counts.groupBy("term").agg(F.sum("strides").alias("strides")).toArrow()
    )
    totals = np.zeros(vocab_size + 1, np.int64)
    totals[term_counts["term"].to_numpy()] = term_counts["strides"].to_numpy()
    return totals[:vocab_size], int(totals[vocab_size])


def _stride_offsets(words: Words) -> np.ndarray:
    return arrays.counts_to_offsets(-(-words.counts // _STRIDE))


def _term_sets(
    words: Words, vocabulary: pd.Index, hashes: np.ndarray | None = None
) -> SparseRows:
    """Return the set of benchmark terms in each stride of each text."""
    terms = vocabulary.get_indexer(words.hashes() if hashes is None else hashes)
    offsets = _stride_offsets(words)
    in_vocab = np.flatnonzero(terms >= 0)
    stride_ids = (
        arrays.concat_ranges(offsets[:-1] * _STRIDE, words.counts)[in_vocab] // _STRIDE
    )
    return _build_binary_rows(stride_ids, terms[in_vocab], offsets[-1])


def _build_binary_rows(
    row_ids: np.ndarray, terms: np.ndarray, num_rows: int
) -> SparseRows:
    entries = np.sort(row_ids << 32 | terms)
    entries = entries[arrays.run_starts(entries)]
    offsets = arrays.counts_to_offsets(np.bincount(entries >> 32, minlength=num_rows))
    return SparseRows(offsets, entries & 0xFFFFFFFF, np.ones(len(entries)))


def _apply_idf(term_sets: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return TF-IDF rows with stop words removed. Term frequency is binary, so repeated words add no weight."""
    weights = idf[term_sets.terms]
    nonzero = np.flatnonzero(weights)
    return SparseRows(
        nonzero.searchsorted(term_sets.offsets),
        term_sets.terms[nonzero],
        weights[nonzero],
    )


def _to_batch(rows: SparseRows) -> pa.RecordBatch:
    columns = {
        "terms": rows.terms.astype(np.int32),
        "weights": rows.weights.astype(np.float32),
    }
    return pa.record_batch(
        {
            name: arrays.to_lists(values, rows.offsets)
            for name, values in columns.items()
        }
    )
