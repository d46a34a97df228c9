"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks."""

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import compress
from sys import intern

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, col, xxhash64

from milepost.functions.columns import int_array_literal
from milepost.llm.arrays import Batches, split_batches
from milepost.llm.crf import ChainCRF
from milepost.llm.html_blocks import parse_page
from milepost.llm.page_features import block_features
from milepost.llm.page_layouts import labelled_variants
from milepost.llm.tables import or_empty, checkpoint_rows
from milepost.session import repartition_small_input

BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages: DataFrame, model: ChainCRF) -> DataFrame:
    """Return `page_id`, `url` and the `text` of the blocks classified as main content for each input row.

    The full `html` is processed in one pass with no shuffle. Blocks are joined in page order, separated by a blank
    line. The text is empty for null HTML and for pages with no content blocks. Duplicate rows get the same text.
    """

    def extract_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html"):
            texts = [main_text(html, model) for html in batch["html"].to_pylist()]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        or_empty("html").alias("html"),
    )
    return repartition_small_input(df).mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )


def main_text(html: str, model: ChainCRF) -> str:
    page = parse_page(html)
    return BLOCK_SEPARATOR.join(
        block.text
        for block in compress(page.blocks, model.decode(block_features(page)))
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 1_200, max_blocks: int = 60_000
) -> ChainCRF:
    """Fit a model on pages with `html` and ground-truth `main_text`, whose blocks are separated by blank lines.

    Samples at most `max_pages` pages by hash, then keeps those that fit within a total of `max_blocks` blocks.
    Rows with a null are ignored. A model fitted on empty data extracts no text.
    """

    def featurize(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html"):
            pages = [parse_page(html) for html in batch["html"].to_pylist()]
            features = [
                [" ".join(sorted(names)) for names in block_features(page)]
                for page in pages
            ]
            labels = [
                _label_blocks(
                    [block.text for block in page.blocks],
                    ground_truth.split(BLOCK_SEPARATOR),
                )
                for page, ground_truth in zip(pages, batch["main_text"].to_pylist())
            ]
            yield (
                batch.select(["draw"])
                .append_column("features", pa.array(features, pa.list_(pa.string())))
                .append_column("labels", pa.array(labels, pa.list_(pa.bool_())))
            )

    sample = _sample_by_hash(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    examples = checkpoint_rows(
        sample.mapInArrow(
            featurize, "draw bigint, features array<string>, labels array<boolean>"
        )
    )
    block_budget, selected_hashes = max_blocks, []
    for row_hash, num_blocks in sorted(
        examples.select("draw", F.size("labels")).collect()
    ):
        if num_blocks <= block_budget:
            block_budget -= num_blocks
            selected_hashes.append(row_hash)
    table = (
        examples.filter(array_contains(int_array_literal(selected_hashes), col("draw")))
        .toArrow()
        .sort_by("draw")
    )
    sequences = [
        [list(map(intern, names.split())) for names in page]
        for page in table["features"].to_pylist()
    ]
    return ChainCRF.fit(sequences, table["labels"].to_pylist())


def label_pages(
    pages: DataFrame, max_pages: int = 150, num_layouts: int = 900
) -> DataFrame:
    """Generate `html` and `main_text` training rows from the markup and text of at most `max_pages` pages.

    The articles are also rendered in about `num_layouts` other layouts for data augmentation; see `page_layouts`.
    """
    sample = _sample_by_hash(pages.select("html").filter(col("html") != ""), max_pages)
    layouts_per_page = -(-num_layouts // max(sample.count(), 1))

    def generate_variants(batches: Batches) -> Batches:
        for batch in batches:
            for html in batch["html"].to_pylist():
                for variant, text in labelled_variants(html, layouts_per_page):
                    yield pa.record_batch({"html": [variant], "main_text": [text]})

    return checkpoint_rows(
        sample.mapInArrow(generate_variants, "html string, main_text string")
    )


def _sample_by_hash(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the `num_rows` distinct rows with the lowest hash, added as `draw`. Only the hashes are sorted."""
    hashed = df.withColumn("draw", xxhash64(*df.columns))
    lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(num_rows)
    sample = hashed.join(broadcast(lowest_hashes), "draw").dropDuplicates(["draw"])
    return checkpoint_rows(
        sample.repartition(
            min(df.sparkSession.sparkContext.defaultParallelism, max(num_rows, 1))
        )
    )


def _label_blocks(blocks: Sequence[str], target_blocks: Sequence[str]) -> list[bool]:
    """Label each block by whether it matches a target block in an order-preserving alignment."""
    labels = [False] * len(blocks)
    normalised_targets = [" ".join(text.split()) for text in target_blocks]
    for start, _, size in SequenceMatcher(
        None, blocks, normalised_targets, autojunk=False
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
