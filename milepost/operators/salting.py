"""Salted joins and range expansion for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, pmod, sequence, when

from milepost.functions.columns import ColumnOrName, column
from milepost.operators.slices import plan_slices
from milepost.session import shuffle_partition_count

_NUMBERS_PER_ROW = 50_000


def explode_range(
    df: DataFrame, first: ColumnOrName, last: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each row over the integers from `first` to `last`, inclusive. Long ranges are split across tasks."""
    chunks = df.withColumn(
        "_from", explode(sequence(first, last, lit(_NUMBERS_PER_ROW)))
    )
    numbers = sequence(
        "_from", least(col("_from") + (_NUMBERS_PER_ROW - 1), column(last))
    )
    return (
        chunks.repartition(shuffle_partition_count(df))
        .withColumn(output_col, explode(numbers))
        .drop("_from")
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys`, salting the rows of hot keys and replicating their matches for every salt value.

    Spark's adaptive skew join detects skew by compressed size, so it can miss large numbers of near-identical
    rows. This function samples rows instead, and falls back to a plain join if there are no hot keys.
    """
    left_slices = plan_slices(left, keys, [])
    right_slices = plan_slices(right, keys, [])
    if not left_slices and not right_slices:
        return left.join(right, list(keys))

    should_salt_left = left_slices.is_hot if left_slices else lit(False)
    should_salt_right = (
        right_slices.is_hot & ~should_salt_left if right_slices else lit(False)
    )
    # Salts are hash partitioned, so use several per task to keep the load balanced.
    num_salts = 4 * shuffle_partition_count(left)

    def add_salt(
        df: DataFrame, should_salt: Column, should_replicate: Column
    ) -> DataFrame:
        row_salt = when(
            should_salt, pmod(F.hash(*df.columns), lit(num_salts))
        ).otherwise(0)
        all_salts = sequence(lit(0), lit(num_salts - 1))
        return df.withColumn(
            "_salt",
            explode(when(should_replicate, all_salts).otherwise(array(row_salt))),
        )

    left = add_salt(left, should_salt_left, should_salt_right)
    right = add_salt(right, should_salt_right, should_salt_left)
    return left.join(right, [*keys, "_salt"]).drop("_salt")
