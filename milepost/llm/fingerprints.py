"""FracMinHash (scaled MinHash) sketches of documents, using only DataFrame operations.

A sketch holds every shingle hash below a fixed fraction of the hash range. Unlike a fixed-length MinHash, it
grows with the text, and each shingle is retained independently of the others. The sketch of a union is therefore
the union of the sketches, and the containment of a short text in a very long one can be estimated without bias.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    explode,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from milepost.functions.columns import ColumnOrName, column
from milepost.llm.native import with_value, word_hashes


@dataclass(frozen=True)
class Sketcher:
    """Samples `fraction` of the shingles of `shingle_words` words. Sketches are comparable only if settings match."""

    fraction: float = 0.125
    shingle_words: int = 5

    def sketch(self, text: ColumnOrName) -> Column:
        """Return the distinct retained shingle hashes of a text, in ascending order.

        Case and punctuation are ignored. A text with fewer than `shingle_words` words is treated as one shingle.
        The sketch is empty for null texts and texts without words, and may be empty for short texts.
        """
        max_hash = min(round(self.fraction * 2**63), 2**63) - 1

        def hash_shingles(words: Column) -> Column:
            count = size(words) - self.shingle_words + 1
            shingles = transform(
                F.slice(words, 1, count),
                lambda word, i: xxhash64(
                    word,
                    *(words[i + offset] for offset in range(1, self.shingle_words))
                ),
            )
            return (
                when(count > 0, shingles)
                .when(size(words) > 0, array(xxhash64(words)))
                .otherwise(words)
            )

        hashes = with_value(word_hashes(coalesce(column(text), lit(""))), hash_shingles)
        retained = F.filter(
            hashes, lambda value: shiftrightunsigned(value, 1) <= max_hash
        )
        return sort_array(array_distinct(retained))

    def add_sketches(self, docs: DataFrame) -> DataFrame:
        """Add a `sketch` column computed from `text`, replacing any existing `sketch` column."""
        return docs.withColumn("sketch", self.sketch("text"))


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's sketches into one row per `hash`, since a large group's sketch won't fit in an array."""
    return sketches.select(*keys, explode("sketch").alias("hash")).distinct()


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of `query` shingles that also occur in `reference`. Null if `query` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return array_join(transform(sketch, lambda value: F.hex(value)), ",")
