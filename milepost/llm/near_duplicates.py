"""Exact and near-duplicate document detection with DartMinHash.

Each document is represented as a set of word shingles weighted by frequency. Identical texts are deduplicated
first. Texts whose signatures match on an LSH band become candidates, and are linked if the exact weighted
Jaccard similarity of their shingles meets the threshold. Only candidate texts are compared.

Thousands of variants of one text can share bands even though most are too dissimilar to be linked. These large
buckets are split by excluding the shingles each member shares with the bucket's pivot, following the prefix and
positional filters of Xiao, Wang, Lin and Yu (2008).
"""

from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, row_number, struct, xxhash64

from milepost.llm import arrays
from milepost.llm.arrays import Batches
from milepost.llm.darts import band_keys, dart_signatures
from milepost.llm.linking import Refinement, hamming_distance, cluster_by_buckets
from milepost.llm.tables import doc_key, checkpoint_rows, select_texts
from milepost.llm.words import Words
from milepost.session import repartition_small_input

_PARITY_BITS = 1024
# Probability that splitting a large bucket separates two similar texts. They are far more likely to share no band.
_SEPARATION_PROBABILITY = 1e-6


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents connected by pairs with at least `threshold` similarity.

    Case and punctuation are ignored. A text with fewer than `shingle_words` words is a single shingle, and a text
    without words matches only identical texts; null text is treated as empty. With the default `bands` and
    `band_size`, a pair is found with probability 0.9993 at a similarity of 0.8, and 0.999997 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 8

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id` (the lowest id in the cluster) and `class_size` for each input row.

        Repeated rows count as duplicates of each other. Null ids sort first.
        """
        members, clusters = self._group(docs)
        return members.join(clusters, "group").select(
            "doc_id", col("first.doc_id").alias("class_id"), "class_size"
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest id in each cluster, with all its columns. Repeated rows are deduplicated."""
        _, clusters = self._group(docs)
        keyed_docs = docs.select(doc_key().alias("doc_key"), struct("*").alias("row"))
        return (
            keyed_docs.join(clusters.select("first.doc_key"), "doc_key", "left_semi")
            .withColumn(
                "copy",
                row_number().over(Window.partitionBy("doc_key").orderBy("doc_key")),
            )
            .filter("copy = 1")
            .select("row.*")
        )

    def _group(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's `doc_id` and `group`, and each group's `first` row and `class_size`."""
        texts = select_texts(docs).withColumn("doc_key", doc_key())
        schema = "doc_id bigint, doc_key bigint, node bigint, buckets array<bigint>, sketch array<bigint>"
        signatures = checkpoint_rows(
            repartition_small_input(texts)
            .withColumn("node", xxhash64("text"))
            .mapInArrow(self._sign, schema)
        )
        distinct_nodes = checkpoint_rows(
            signatures.drop("doc_id").dropDuplicates(["node"])
        )

        def fetch_texts(nodes: DataFrame) -> DataFrame:
            node_keys = distinct_nodes.select("node", "doc_key").join(nodes, "node")
            return texts.join(node_keys, "doc_key").selectExpr(
                "node", "text AS content"
            )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return pairs.mapInArrow(self._verify, "one bigint, other bigint")

        refinement = Refinement(self._break_up, self._may_overlap_enough())
        groups = cluster_by_buckets(
            distinct_nodes,
            fetch_texts,
            verify_pairs,
            self._max_sketch_distance(),
            refinement,
        )
        members = signatures.join(groups, "node", "left").selectExpr(
            "doc_id", "doc_key", "coalesce(group, node) AS group"
        )
        first_doc = F.min(struct("doc_id", "doc_key"))
        return members, checkpoint_rows(
            members.groupBy("group").agg(
                first_doc.alias("first"), F.count("*").alias("class_size")
            )
        )

    def _max_sketch_distance(self) -> int:
        """Return the Hamming distance five standard deviations above the mean for a pair at the threshold.

        A sketch has one bit per signature coordinate.
        """
        num_bits = self.bands * self.band_size
        mismatch_prob = (1 - self.threshold) / 2
        return round(
            num_bits * mismatch_prob
            + 5 * sqrt(num_bits * mismatch_prob * (1 - mismatch_prob))
        )

    def _needed_overlap(self, size: Column, other_size: Column) -> Column:
        return self.threshold / (1 + self.threshold) * (size + other_size) - 1e-6

    def _break_up(self, pivot_pairs: DataFrame) -> DataFrame:
        """Split large buckets, dropping members that cannot overlap enough with even a sub-bucket's shortest text."""
        schema = "node bigint, bucket bigint, size bigint, at_most bigint, parities array<bigint>"
        members = checkpoint_rows(pivot_pairs.mapInArrow(self._finer_buckets, schema))
        bucket_stats = members.groupBy("bucket").agg(
            F.min("size").alias("shortest"), F.count("*").alias("members")
        )
        return (
            members.join(checkpoint_rows(bucket_stats.filter("members > 1")), "bucket")
            .filter(
                col("at_most") >= self._needed_overlap(col("size"), col("shortest"))
            )
            .select(
                "node", "bucket", struct("size", "at_most", "parities").alias("sketch")
            )
        )

    def _may_overlap_enough(self) -> Column:
        """Check whether a pair can reach the required overlap. Each differing parity bit implies an unshared shingle."""
        sizes = col("one_sketch.size"), col("other_sketch.size")
        parity_bound = (
            sum(sizes)
            - hamming_distance("one_sketch.parities", "other_sketch.parities")
        ) / 2
        min_overlap = self._needed_overlap(*sizes)
        return (least("one_sketch.at_most", "other_sketch.at_most") >= min_overlap) & (
            parity_bound >= min_overlap
        )

    def _finer_buckets(self, batches: Batches) -> Batches:
        """Assign members to sub-buckets by prefix filtering on the shingles that are not in the pivot.

        Two similar members either share a non-pivot shingle, and collide on the smallest one, or overlap only in
        pivot shingles, and collide in a bucket keyed by the pivot. In each bucket, `at_most` is an upper bound on
        the overlap. The more non-pivot shingles a text must share, the shorter its prefix.
        """
        for batch in arrays.split_batches(batches, "one_content", "other_content"):
            pivot_sets, member_sets = (
                map(_multiset_to_set, self._shingles(batch[f"{side}_content"]))
                for side in ("one", "other")
            )
            buckets, bounds, sizes, parities = [], [], [], []
            for seed, pivot_shingles, shingles in zip(
                batch["one"].to_numpy().view(np.uint64), pivot_sets, member_sets
            ):
                residual = np.setdiff1d(shingles, pivot_shingles)
                pivot_overlap = len(shingles) - len(residual)
                min_overlap = (
                    ceil(self.threshold * len(shingles) - 1e-6) - pivot_overlap
                )
                prefix_len = len(residual)
                if min_overlap > 0:
                    prefix_len = min(
                        prefix_len - min_overlap + 1,
                        ceil(-log(_SEPARATION_PROBABILITY) * prefix_len / min_overlap),
                    )
                num_buckets = prefix_len + (min_overlap <= 0)
                buckets.append(
                    arrays.mix64(np.append(residual, seed)[:num_buckets] + seed)
                )
                bounds.append(len(shingles) - np.arange(num_buckets))
                sizes.append(len(shingles))
                parities.append(
                    np.packbits(
                        np.bincount(
                            shingles.view(np.int64) % _PARITY_BITS, None, _PARITY_BITS
                        )
                        % 2
                    )
                )
            row_ids = arrays.segment_ids(np.array([len(keys) for keys in buckets]))
            yield pa.record_batch(
                {
                    "node": batch["other"].take(row_ids),
                    "bucket": np.concatenate(buckets).view(np.int64),
                    "size": np.take(sizes, row_ids),
                    "at_most": np.concatenate(bounds),
                    "parities": pa.array(
                        [bits.view(np.int64) for bits in parities]
                    ).take(row_ids),
                }
            )

    def _sign(self, batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text", size=1 << 18):
            multisets = [
                np.unique(shingles, return_counts=True)
                for shingles in self._shingles(batch["text"])
            ]
            counts = np.array([len(elements) for elements, _ in multisets])
            elements, weights = map(np.concatenate, zip(*multisets))
            signatures = dart_signatures(
                elements, weights, counts[counts > 0], self.bands * self.band_size
            )
            bits = (arrays.mix64(signatures) & np.uint64(1)).astype(bool)
            sketches = np.packbits(
                np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1
            )
            output_batch = batch.drop_columns("text")
            for name, rows in {
                "buckets": band_keys(signatures, self.bands),
                "sketch": sketches,
            }.items():
                rows = np.ascontiguousarray(rows).view(np.int64)
                offsets = arrays.counts_to_offsets(rows.shape[1] * (counts > 0))
                output_batch = output_batch.append_column(
                    name, arrays.to_lists(rows.ravel(), offsets)
                )
            yield output_batch

    def _verify(self, batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "one_content", "other_content"):
            pairs = zip(
                self._shingles(batch["one_content"]),
                self._shingles(batch["other_content"]),
            )
            similarities = np.array(
                [_weighted_jaccard(left, right) for left, right in pairs]
            )
            yield batch.select(["one", "other"]).filter(similarities >= self.threshold)

    def _shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle hashes of each text. Zero padding between texts completes the shingle of a short text."""
        words = Words.folded(texts)
        padding = self.shingle_words - 1
        starts = words.offsets + padding * np.arange(len(texts) + 1)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes()
        shingle_hashes = arrays.rolling_hashes(padded_hashes, self.shingle_words)
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        return [
            shingle_hashes[start : start + count]
            for start, count in zip(starts.tolist(), counts.tolist())
        ]


def _multiset_to_set(shingles: np.ndarray) -> np.ndarray:
    """Convert a multiset of shingles to a set by mapping each occurrence to a distinct element."""
    distinct, counts = np.unique(shingles, return_counts=True)
    return arrays.draw(distinct.repeat(counts), arrays.concat_ranges(0, counts))


def _weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the sum of the per-value minimum counts divided by the sum of the maximum counts."""
    left, right = np.sort(left), np.sort(right)
    # The n-th occurrence of a value in `left` is shared if `right` also has an n-th occurrence.
    match_indices = (
        right.searchsorted(left) + np.arange(len(left)) - left.searchsorted(left)
    )
    overlap = np.count_nonzero(
        (match_indices < len(right)) & (right.take(match_indices, mode="clip") == left)
    )
    return overlap / (len(left) + len(right) - overlap)
