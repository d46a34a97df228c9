import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm.packing import assemble_sequences, pack_pieces
from milepost.llm.packing_plan import plan_packing
from milepost.llm.queries import TOKENIZER, sequence_packing
from milepost.llm.tables import DOCUMENTS
from milepost.llm.tokens import TOKEN_ID, tokenize_pieces, tokenizer_file
from tests.llm.corpora import documents, random_text, with_conflicting_columns

# Synthetic texts that cover tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ İx é ́a 3.14, a.,b <|endoftext|>. 云　潮\x1c😀 x\xa0y ,",
    "z" * 9000,
]


def expected_chunks(
    rows: list[tuple], tokenizer_name: str, max_tokens: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN_ID
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count the sequences in `(sequence, offset, length)` placements, asserting no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence] and offset + length <= capacity
        sequence_lengths[sequence] += length
    return len(sequence_lengths)


def count_planned_sequences(
    histogram: dict[int, int], capacity: int, groups: int, small_share: float
) -> int:
    placements, ranks = [], defaultdict(list)
    for length, start, end, sequence, per_seq, offset in plan_packing(
        histogram, capacity, groups, small_share
    ):
        ranks[length] += range(start, end)
        placements += [
            (sequence + n // per_seq, offset + n % per_seq * length, length)
            for n in range(end - start)
        ]
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    return count_sequences(placements, capacity)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 60)),
    st.integers(1, 30),
    st.sampled_from([0.1, 1 / 3]),
)
def test_plan_places_each_chunk_once_within_capacity(histogram, groups, small_share):
    count_planned_sequences(histogram, 40, groups, small_share)


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_planned_sequences(histogram, 100, groups=5, small_share=0.2) == 900
    assert count_planned_sequences(histogram, 100, groups=5, small_share=1) == 1100


def test_plan_size_does_not_grow_with_chunk_count():
    assert (
        len(
            plan_packing(
                {length: 10**9 + length for length in range(1, 257)}, 256, 64, 1 / 3
            )
        )
        < 1500
    )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_encoding(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, random_text(Random(1), 20_000)),
        (8, "twin"),
        (8, "twin"),
    ]
    chunks_df = tokenize_pieces(documents(spark, rows), tokenizer_file(name), 64)
    assert Counter(chunks_df.collect()) == Counter(expected_chunks(rows, name, 64))


def test_assembled_sequences_preserve_all_chunks(spark):
    rng = Random(2)
    rows = [(doc_id, random_text(rng, rng.randrange(60))) for doc_id in range(200)]
    rows += [(None, None)] * 3 + [(7, "a")] * 90
    chunks_df = tokenize_pieces(documents(spark, rows), tokenizer_file(TOKENIZER), 50)
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), 50, groups=8)
    count_sequences(
        packed_df.filter("rank = 'rank'")
        .select("sequence_id", "offset", "length")
        .collect(),
        50,
    )
    unpacked = Counter(
        (doc_id, row.token_ids[4 * start : end and 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    )
    assert unpacked == Counter(
        (doc_id, ids) for doc_id, *_, ids in expected_chunks(rows, TOKENIZER, 50)
    )


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert pack_pieces(spark.createDataFrame([], schema)).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame([(1, 0, None), (2, 0, 2049), (3, 0, 5)], schema)
        )


def test_sequence_packing_query_on_sample_tables(spark, medium_tables):
    packed = sequence_packing(spark, medium_tables).collect()
    chunks = expected_chunks(
        DOCUMENTS.read(spark, medium_tables).select("doc_id", "text").collect(),
        TOKENIZER,
        2048,
    )
    assert sorted(row[:5] for row in packed) == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in chunks
    )
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 2048
    )
    assert num_sequences <= 1.005 * sum(row.length for row in packed) / 2048 + 1
