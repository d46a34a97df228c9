"""Text column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def word_hashes(text: Column) -> Column:
    """Hash each lowercased word. A word is a run of letters, combining marks and digits."""
    words = regexp_extract_all(lower(text), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))
