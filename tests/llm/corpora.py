"""Small test corpora. All words and sentences are synthetic."""

from collections.abc import Iterable
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi nu pé ra si to vu we xa yo zü ba de fi".split()
VOCABULARY = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key node group row count score spans matches lines removed sketch offset rank kind payload draw".split()


def words(rng: Random, num_words: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural-language frequencies."""
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with rare words."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = rng.choice(VOCABULARY) + "q"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus columns that could collide with an operator's internal ones."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )
