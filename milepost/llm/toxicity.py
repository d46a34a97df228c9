"""Toxicity scoring with k-nearest neighbours over labelled examples.

Plain TF-IDF cosine similarity matches documents by language and topic, so a vocabulary is learnt first: the words
and prefixes that indicate toxicity. All other words map to a single out-of-vocabulary term, which makes the
similarity sensitive to the density of toxic terms. Document frequencies come from the whole corpus.

The search is exact and uses block-max indexes, each holding one shard of the examples. Neighbours' votes are
weighted by inverse distance. A logistic curve fitted to the examples' leave-one-out votes (Platt scaling) converts
the vote to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
)

from milepost.llm import arrays
from milepost.llm.arrays import Batches
from milepost.llm.neighbours import BlockMaxIndex, SparseRows
from milepost.llm.tables import (
    doc_key,
    checkpoint_rows,
    select_texts,
    exclude_documents,
)
from milepost.llm.words import Words
from milepost.session import repartition_small_input

_STEM_LETTERS = (3, 4, 5, 6, 7)
# Maximum number of distinct words per example that count towards a term's support. Variants of an insult are
# thus detected even in a few examples, while repeating one word adds nothing.
_WITNESS_COUNT = 3
# A term indicates toxicity if it reaches both this G statistic on its contingency table (p = 0.001) and this lift
# (its rate in toxic examples divided by its rate in clean ones).
_MIN_G, _MIN_LIFT = 10.8, 6.0
# Added to each distance so that an identical example doesn't get all of the weight.
_DISTANCE_FLOOR = 0.05
_QUERIES_PER_SEARCH = 2_000
# Approximate number of distinct example vectors a task indexes at a time, and of queries run against that index.
_VECTORS_PER_INDEX = 20_000
_QUERIES_PER_INDEX = 50_000
# Number of vote bins used for calibration. Each bin is represented by its mean.
_VOTE_STEPS = 1 << 16

_NEIGHBOUR_TYPE = (
    "struct<cosine: double, rank: bigint, doc_id: bigint, size: bigint, toxic: bigint>"
)


def score_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    neighbours: int = 7,
    max_terms: int = 2_000,
    evidence: int = 3,
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `score` (the toxicity probability), `marks` and `evidence` for each input row.

    `examples` comes from `labelled_examples` or `sample_examples`, and may be of any size. `marks` lists the learnt
    terms found in the text, with prefixes ending in `*`. `evidence` lists the nearest examples with their cosine
    similarity. Examples with identical vectors tie, so they vote as one group, reported with their lowest id and
    the fraction of them that is toxic.

    The score depends only on the text, so duplicate rows get the same score. A text without words, such as a null,
    has no neighbours and gets the lowest score. If the examples don't include both classes, every score is their
    mean label, or 0 if there are no examples.
    """
    vocabulary = _learn_vocabulary(examples, max_terms)
    term_counts = checkpoint_rows(
        vocabulary.count_terms(
            repartition_small_input(select_texts(docs)).withColumn("doc_key", doc_key())
        )
    )
    doc_frequencies = np.zeros(vocabulary.size)
    for term, doc_count in (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term] = doc_count
    idf = 1 + np.log((1 + term_counts.count()) / (1 + doc_frequencies))

    count_aggs = F.count("*").alias("size"), count_if("toxic").alias("toxic")
    by_vector = _with_tfidf_vectors(vocabulary.count_terms(examples), idf).groupBy(
        "vector"
    )
    entries = checkpoint_rows(
        by_vector.agg(F.min("doc_id").alias("doc_id"), *count_aggs)
    )
    doc_vectors = checkpoint_rows(_with_tfidf_vectors(term_counts, idf))
    query_vectors = checkpoint_rows(
        doc_vectors.select("vector").union(entries.select("vector")).distinct()
    )
    # Fetch one extra neighbour, because each example is its own nearest neighbour.
    knn_results = checkpoint_rows(
        _nearest_entries(query_vectors, entries, neighbours + 1)
    )

    def with_nearest(df: DataFrame) -> DataFrame:
        joined = df.join(knn_results.hint("merge"), "vector", "left")
        return joined.withColumn(
            "nearest", coalesce("nearest", array().cast(f"array<{_NEIGHBOUR_TYPE}>"))
        )

    def to_evidence(entry: Column) -> Column:
        toxic_share = (entry["toxic"] / entry["size"]).alias("toxic_share")
        return struct(
            entry["doc_id"].alias("doc_id"),
            entry["cosine"].alias("cosine"),
            toxic_share,
        )

    return with_nearest(doc_vectors).select(
        "doc_id",
        "doc_key",
        _calibrate_vote(
            _weighted_vote(col("nearest"), neighbours),
            with_nearest(entries),
            neighbours,
        ).alias("score"),
        vocabulary.spell(col("terms")).alias("marks"),
        transform(F.slice("nearest", 1, min(evidence, neighbours)), to_evidence).alias(
            "evidence"
        ),
    )


def drop_toxic(docs: DataFrame, examples: DataFrame, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return exclude_documents(
        docs,
        score_toxicity(docs, examples, evidence=0).filter(col("score") >= threshold),
    )


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `toxic` for all labelled documents.

    `labels` has the columns `doc_id` and `toxic`. Null labels and ids are ignored. If an id has several labels or
    texts, the maximum is used.
    """
    return _join_texts(_deduplicate_labels(labels).hint("merge"), docs)


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Sample at most `max_examples` of the `labelled_examples` by a hash of the id."""
    return _join_texts(
        broadcast(
            _deduplicate_labels(labels).orderBy(xxhash64("doc_id")).limit(max_examples)
        ),
        docs,
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )


def _join_texts(labels: DataFrame, docs: DataFrame) -> DataFrame:
    examples = select_texts(docs).join(labels, "doc_id")
    return checkpoint_rows(
        examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _candidate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words themselves, then their prefixes for each stem length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for stem_length in _STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "", "*"
        )
        yield pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)


def _count_term_support(batches: Batches) -> Batches:
    """Count each term's support in the toxic and in the clean examples of each batch."""
    for batch in arrays.split_batches(batches, "text", size=1 << 22):
        words = Words.folded(batch["text"])
        distinct_words, word_indices = words.dictionary()
        keys = np.sort(arrays.segment_ids(words.counts) << 32 | word_indices)
        row_idx, word_idx = np.divmod(keys[arrays.run_starts(keys)], 1 << 32)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for terms in _candidate_terms(distinct_words):
            encoded = pc.dictionary_encode(terms, null_encoding="encode")
            keys, counts = np.unique(
                row_idx << 32 | encoded.indices.to_numpy()[word_idx], return_counts=True
            )
            (example_idx, term_idx), support = np.divmod(keys, 1 << 32), np.minimum(
                counts, _WITNESS_COUNT
            )
            toxic, total = (
                np.bincount(term_idx, support * mask).astype(np.int64)
                for mask in (is_toxic[example_idx], 1)
            )
            yield pa.record_batch(
                {"term": encoded.dictionary, "toxic": toxic, "clean": total - toxic}
            )


def _learn_vocabulary(examples: DataFrame, max_terms: int) -> _Vocabulary:
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return _Vocabulary([])
    total_toxic = _WITNESS_COUNT * class_counts[True]
    total_clean = _WITNESS_COUNT * class_counts[False]
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (a + b))).otherwise(0)
            for count in (a, b)
        )

    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    top_terms = (
        examples.mapInArrow(
            _count_term_support, "term string, toxic bigint, clean bigint"
        )
        .filter(isnotnull("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "g",
            2
            * (
                split_log_likelihood
                - log_likelihood(lit(total_toxic), lit(total_clean))
            ),
        )
        .filter(
            (toxic * total_clean >= _MIN_LIFT * clean * total_toxic)
            & (col("g") >= _MIN_G)
        )
        .orderBy(desc("g"), length("term").desc(), "term")
        .limit(max_terms)
    )
    return _Vocabulary(
        list(_drop_redundant_stems(top_terms.select("term", "toxic").collect()))
    )


def _drop_redundant_stems(ranked_terms: list[tuple[str, int]]) -> Iterator[str]:
    """Drop stems such as `tra*` whose toxic support mostly comes from a higher-ranked term such as `trash`."""
    explained_support: dict[str, int] = {}
    for term, toxic_support in ranked_terms:
        if 2 * explained_support.get(term, 0) <= toxic_support:
            yield term
        for stem_length in _STEM_LETTERS:
            stem = f"{term.removesuffix('*')[:stem_length]}*"
            explained_support[stem] = max(explained_support.get(stem, 0), toxic_support)


@dataclass(frozen=True)
class _Vocabulary:
    """Toxic terms in rank order. A word maps to its highest-ranked match, or to a final out-of-vocabulary term."""

    marks: list[str]

    @property
    def size(self) -> int:
        return len(self.marks) + 1

    def count_terms(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `terms` (term ids in ascending order) and their `counts`."""
        passthrough_ddl = texts.drop("text").schema.toDDL()
        return texts.mapInArrow(
            self._count, f"{passthrough_ddl}, terms array<bigint>, counts array<bigint>"
        )

    def spell(self, term_ids: Column) -> Column:
        """Map term ids to their strings, dropping the out-of-vocabulary term."""
        toxic_terms = split(lit(" ".join(self.marks)), " ")
        return transform(
            F.filter(term_ids, lambda idx: idx < len(self.marks)),
            lambda idx: toxic_terms[idx],
        )

    def _count(self, batches: Batches) -> Batches:
        toxic_terms = pa.array(self.marks, pa.string())
        for batch in arrays.split_batches(batches, "text", size=1 << 22):
            words = Words.folded(batch["text"])
            distinct_words, word_indices = words.dictionary()
            matches = [
                pc.index_in(terms, toxic_terms).fill_null(len(toxic_terms)).to_numpy()
                for terms in _candidate_terms(distinct_words)
            ]
            keys = (
                arrays.segment_ids(words.counts) * self.size
                + np.min(matches, axis=0)[word_indices]
            )
            keys, counts = np.unique(keys, return_counts=True)
            offsets = keys.searchsorted(np.arange(len(batch) + 1) * self.size)
            yield (
                batch.drop_columns("text")
                .append_column("terms", arrays.to_lists(keys % self.size, offsets))
                .append_column("counts", arrays.to_lists(counts, offsets))
            )


def _with_tfidf_vectors(term_counts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Replace `counts` with a unit-length TF-IDF `vector`, serialized for use as a grouping and join key."""

    def compute_tfidf(batches: Batches) -> Batches:
        for batch in batches:
            terms, lengths = arrays.from_lists(batch["terms"])
            weights = (1 + np.log(batch["counts"].flatten().to_numpy())) * idf[
                terms.to_numpy()
            ]
            vectors = SparseRows(
                arrays.counts_to_offsets(lengths), terms.to_numpy(), weights
            ).normalised()
            yield batch.drop_columns("counts").append_column(
                "vector", _serialize_vectors(vectors)
            )

    return term_counts.mapInArrow(
        compute_tfidf, f"{term_counts.drop('counts').schema.toDDL()}, vector binary"
    )


def _layout(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte positions of each serialized vector's 4-byte term ids and of the 8-byte weights after them."""
    starts = 12 * offsets[:-1]
    counts = np.diff(offsets)
    return arrays.concat_ranges(starts, 4 * counts), arrays.concat_ranges(
        starts + 4 * counts, 8 * counts
    )


def _serialize_vectors(vectors: SparseRows) -> pa.Array:
    data = np.empty(12 * len(vectors.terms), np.uint8)
    term_pos, weight_pos = _layout(vectors.offsets)
    data[term_pos], data[weight_pos] = vectors.terms.astype(">u4").view(
        np.uint8
    ), vectors.weights.view(np.uint8)
    return arrays.to_binary(data, 12 * vectors.offsets)


def _deserialize_vectors(vectors: pa.Array) -> SparseRows:
    data, offsets = arrays.from_binary(vectors)
    term_pos, weight_pos = _layout(offsets // 12)
    return SparseRows(
        offsets // 12,
        data[term_pos].view(">u4").astype(np.int64),
        data[weight_pos].view(np.float64),
    )


def _nearest_entries(vectors: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Return each `vector` with its `k` `nearest` entries, best first. An entry groups examples with the same vector.

    Both inputs are sharded by hash, and every query shard is searched against every index shard.
    """
    query_shards = 1 + vectors.count() // _QUERIES_PER_INDEX
    index_shards = 1 + entries.count() // _VECTORS_PER_INDEX

    def assign_shard(num_shards: int) -> Column:
        return pmod(F.hash("vector"), lit(num_shards))

    def explode_shards(num_shards: int) -> Column:
        return explode(sequence(lit(0), lit(num_shards - 1)))

    def search_shard(query_table: pa.Table, entry_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(entry_table):
            return pa.table({})
        # Sort by term ids so that similar vectors end up in the same index blocks.
        entry_table = entry_table.sort_by("entry")
        entry_vectors = _deserialize_vectors(entry_table["entry"].combine_chunks())
        queries = _deserialize_vectors(query_table["vector"].combine_chunks())
        index = BlockMaxIndex(
            entry_vectors,
            1 + max(rows.terms.max(initial=0) for rows in (entry_vectors, queries)),
        )
        chunks = np.array_split(
            np.arange(len(query_table)), -(-len(query_table) // _QUERIES_PER_SEARCH)
        )
        hits, cosines = map(
            np.vstack, zip(*(index.search(queries.take(chunk), k) for chunk in chunks))
        )
        is_hit = hits >= 0
        fields = {"cosine": cosines[is_hit], "rank": k - is_hit.nonzero()[1]}
        fields |= {
            name: entry_table[name].combine_chunks().take(hits[is_hit])
            for name in ("doc_id", "size", "toxic")
        }
        nearest = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        nearest_lists = arrays.to_lists(
            nearest, arrays.counts_to_offsets(is_hit.sum(axis=1))
        )
        return pa.table({"vector": query_table["vector"], "nearest": nearest_lists})

    query_df = vectors.select(
        "vector",
        assign_shard(query_shards).alias("lookup"),
        explode_shards(index_shards).alias("index"),
    )
    entry_df = entries.select(
        "*",
        explode_shards(query_shards).alias("lookup"),
        assign_shard(index_shards).alias("index"),
    )
    entry_df = entry_df.withColumnRenamed("vector", "entry")
    top_k = F.slice(sort_array(flatten(collect_list("nearest")), asc=False), 1, k)
    return (
        query_df.groupBy("lookup", "index")
        .cogroup(entry_df.groupBy("lookup", "index"))
        .applyInArrow(search_shard, f"vector binary, nearest array<{_NEIGHBOUR_TYPE}>")
        .groupBy("vector")
        .agg(top_k.alias("nearest"))
    )


def _weighted_vote(nearest: Column, neighbours: int) -> Column:
    """Return the distance-weighted toxic share of the nearest `neighbours` examples, taking up to `size` per entry."""

    def make_accumulator(remaining: Column, toxic: Column, total: Column) -> Column:
        return struct(
            remaining.alias("free"), toxic.alias("toxic"), total.alias("total")
        )

    def add_votes(acc: Column, entry: Column) -> Column:
        num_votes = least(acc["free"], entry["size"])
        weight = num_votes / (1 - entry["cosine"] + _DISTANCE_FLOOR)
        toxic_weight = weight * entry["toxic"] / greatest(entry["size"], lit(1))
        return make_accumulator(
            acc["free"] - num_votes, acc["toxic"] + toxic_weight, acc["total"] + weight
        )

    initial = make_accumulator(lit(neighbours).cast("bigint"), lit(0.0), lit(0.0))
    return aggregate(
        nearest,
        initial,
        add_votes,
        lambda acc: acc["toxic"] / greatest(acc["total"], lit(1e-12)),
    )


def _calibrate_vote(vote: Column, entries: DataFrame, neighbours: int) -> Column:
    """Convert `vote` to a probability, calibrated on the leave-one-out votes of all examples."""

    def exclude_self(entry: Column) -> Column:
        adjusted = entry.withField("size", entry["size"] - 1).withField(
            "toxic", entry["toxic"] - col("label")
        )
        return when(entry["doc_id"] == col("doc_id"), adjusted).otherwise(entry)

    label_counts = posexplode(array(col("size") - col("toxic"), "toxic")).alias(
        "label", "examples"
    )
    histogram = (
        entries.select("doc_id", "nearest", label_counts)
        .filter("examples > 0")
        .withColumn(
            "vote", _weighted_vote(transform("nearest", exclude_self), neighbours)
        )
        .groupBy("label", floor(col("vote") * _VOTE_STEPS))
        .agg(
            F.sum("examples").alias("examples"),
            F.sum(col("vote") * col("examples")).alias("votes"),
        )
        .toArrow()
    )
    labels, counts, vote_sums = (
        histogram[name].to_numpy() for name in ("label", "examples", "votes")
    )
    if len(set(labels)) < 2:
        return lit(float(labels.max(initial=0)))
    slope, intercept = fit_logistic(vote_sums / counts, labels, counts).tolist()
    return (1 + tanh((slope * vote + intercept) / 2)) / 2


def fit_logistic(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Fit the slope and intercept for Platt scaling. Smoothed targets keep them finite on separable data.

    `counts` is the number of observations of each (value, label) pair.
    """
    positives = (counts * labels).sum()
    negatives = (counts * np.logical_not(labels)).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([values, np.ones(len(values))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(features @ coefficients)
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - predicted)))
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
