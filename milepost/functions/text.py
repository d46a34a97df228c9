"""Helpers for tokenizing text into words and formatting records as text lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
)

from milepost.functions.columns import ColumnOrName, column

# Word characters, written for use inside a regex character class.
ASCII_WORD_CHARACTERS = "a-z0-9_"
UNICODE_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"


def words(text: ColumnOrName, word_chars: str = ASCII_WORD_CHARACTERS) -> Column:
    """Lowercase the text and extract all maximal runs of word characters, in order."""
    return regexp_extract_all(lower(text), lit(f"[{word_chars}]+"), 0)


def explode_words(
    df: DataFrame, text_col: str, word_chars: str = ASCII_WORD_CHARACTERS
) -> DataFrame:
    """Explode `text_col` into one row per word, replacing it with `pos` (zero-based) and `word`."""
    return df.select(
        "*", posexplode(words(text_col, word_chars)).alias("pos", "word")
    ).drop(text_col)


def text_line(template: str, *values: ColumnOrName) -> Column:
    """Fill the template's `%s` placeholders. Nulls are rendered as `null` and line breaks as spaces."""
    prefix, *suffixes = template.split("%s")
    texts = (coalesce(column(value).cast("string"), lit("null")) for value in values)
    # Several times faster than `format_string`, which reparses the template for each row.
    line = concat(
        lit(prefix),
        *(
            concat(text, lit(suffix))
            for text, suffix in zip(texts, suffixes, strict=True)
        ),
    )
    return replace(replace(line, lit("\r"), lit(" ")), lit("\n"), lit(" "))
