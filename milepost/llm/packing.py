"""Pack document pieces into fixed-capacity training sequences.

Only the length histogram is collected to the driver. The resulting plan assigns a position to the n-th piece
of each length, so pieces are joined to it by length and rank.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from milepost.llm.packing_plan import Placement, plan_packing
from milepost.llm.tables import checkpoint_rows
from milepost.session import shuffle_partition_count


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    groups: int = 512,
    small_share: float = 1 / 3,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, approximately minimising the number of sequences.

    `pieces` has `doc_id`, `piece` and a `length` from 1 to `capacity`, as produced by `tokenize_pieces`. Lengths
    above `small_share` of the capacity are rounded up within `groups` groups of equal cardinality. The best mix
    of configurations is computed for those rounded sizes, and the actual pieces are assigned to the slots. Small
    pieces then fill the remaining space by best fit.

    Sequences are filled contiguously from offset 0. Pieces of equal length are placed in an order determined by
    their ids, and each duplicate row gets its own position. Other columns are preserved, but existing
    `sequence_id` and `offset` columns are replaced. Empty input gives an empty result.
    """
    input_df = pieces.drop("sequence_id", "offset")
    # Lengths can be heavily skewed, e.g. towards the capacity. Salt the key so that pieces are ranked in parallel.
    salt = pmod(xxhash64("doc_id", "piece"), lit(4 * shuffle_partition_count(pieces)))
    salted = checkpoint_rows(
        input_df.select(
            col("length").cast("bigint"), salt.alias("lane"), struct("*").alias("row")
        )
    )
    salt_counts = checkpoint_rows(salted.groupBy("length", "lane").count())

    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(salt_counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )
    placements = [
        placement._asdict()
        for placement in plan_packing(histogram, capacity, groups, small_share)
    ]
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(placements, schema))

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("row")) - 1
    )
    rank_in_placement = col("rank") - col("first_rank")
    return (
        salted.join(
            salt_counts.select("length", "lane", rank_offset.alias("ahead")),
            ["length", "lane"],
        )
        .withColumn("rank", col("ahead") + local_rank)
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "row.*",
            (
                col("first_sequence")
                + call_function("div", rank_in_placement, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset")
                + rank_in_placement % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and the ordered `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
