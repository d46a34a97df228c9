"""Reports that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from milepost.llm import warc
from milepost.llm.decontamination import Decontaminator
from milepost.llm.extraction import extract_main_text, label_pages, train_extractor
from milepost.llm.fingerprints import Sketcher
from milepost.llm.near_duplicates import NearDuplicateDetector
from milepost.llm.packing import pack_pieces
from milepost.llm.personal_data import DISCOVERED_KIND, SEED_KINDS, PersonalDataFinder
from milepost.llm.substrings import remove_duplicate_substrings
from milepost.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from milepost.llm.tokens import tokenize_pieces, tokenizer_file
from milepost.llm.toxicity import sample_examples, score_toxicity
from milepost.storage import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Return true for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the labelled training documents for toxicity scoring."""
    return sample_examples(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~is_held_out()),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate substrings of at least 35 words, and hash the remaining text."""
    cleaned = remove_duplicate_substrings(DOCUMENTS.read(spark, data_dir), min_words=35)
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_pieces(
        DOCUMENTS.read(spark, data_dir), tokenizer_file(TOKENIZER), max_length=2048
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        capacity=2048,
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the index and return each record's metadata."""
    archive_uri = create_scratch_folder(spark).uri
    records = warc.read_records(
        warc.write_archive(PAGES.read(spark, data_dir), archive_uri), archive_uri
    )
    metadata = records.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    ).drop("payload", "url")
    resolved = warc.resolve_revisits(metadata, "payload_bytes")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = NearDuplicateDetector(threshold=0.8, shingle_words=5).classify(
        DOCUMENTS.read(spark, data_dir)
    )
    return clusters.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the terms and labelled examples that explain it."""
    scores = score_toxicity(
        DOCUMENTS.read(spark, data_dir), toxicity_examples(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "marks",
        "evidence",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains verbatim or paraphrased."""
    return Decontaminator().find(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its validated spans, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    detections = PersonalDataFinder().find(DOCUMENTS.read(spark, data_dir))
    return detections.select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an extractor on a sample of the pages, then extract the main text of every page."""
    pages = PAGES.read(spark, data_dir)
    extracted = extract_main_text(pages, train_extractor(label_pages(pages)))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document for estimating its containment in any other document."""
    return (
        Sketcher()
        .add_sketches(DOCUMENTS.read(spark, data_dir))
        .select("doc_id", "sketch")
    )


REPORTS = (
    substring_dedup,
    minhash_near_dedup,
    html_extraction,
    sequence_packing,
    toxicity_scores,
    benchmark_decontamination,
    warc_round_trip,
    personal_data,
    document_fingerprints,
)
