"""Detect personal data (PII) by bootstrapping from validated seeds. Uses DataFrame operations only.

Seeds are addresses and numbers that pass strict validation. Every identifier-like token is an instance, and
the one or two words before or after it are its context patterns. Confidence propagates through the graph of
patterns and instances, as in Snowball (Agichtein and Gravano, 2000): patterns are scored by the instances they
match, and instances by the patterns that match them. High-confidence patterns thus discover identifier formats
that no rule covers, which in turn provide evidence for further patterns.

A pattern is also penalised for every occurrence next to ordinary text, anywhere in the corpus.
This prevents "the" from becoming a pattern merely because some addresses follow it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from milepost.llm.native import with_value
from milepost.llm.tables import doc_key, checkpoint_rows, select_texts
from milepost.session import repartition_small_input


class _PiiKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(_digits(value)), ""), weight_digit)
    checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return when(length(_digits(value)).between(14, 19), checksum % 10 == 0).otherwise(
        False
    )


# Lookbehinds and possessive quantifiers don't affect the matches. They keep matching linear in time and
# prevent stack overflows on long inputs.
SEED_KINDS = {
    "email": _PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": _PiiKind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": _PiiKind(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda value: length(_digits(value)).between(10, 15)
    ),
}
DISCOVERED_KIND = "identifier"

# An instance is a number with grouped digits, or a token of at least six characters containing a digit, @ or _.
_INSTANCE_PREFILTER = "[0-9@_]"
_INSTANCE_PATTERN = (
    rf"{SEED_KINDS['phone'].pattern}"
    r"|(?<![\p{L}\p{N}_.@%+-])(?:"
    r"[0-9](?:[ -]?[0-9]){5,}+(?![\p{L}_@]|[.%+-][\p{L}\p{N}])"
    r"|(?=[\p{L}.%+-]*+[0-9@_])[\p{L}\p{N}_@][\p{L}\p{N}_.@%+-]{4,}[\p{L}\p{N}_]"
    r")"
)
_CONTEXT_CHARACTERS = 64
_MAX_BROADCAST_PHRASES = 1_000_000

# Keywords that precede a credential. They are trusted from the start because credentials have no format to validate.
CUES = ("password", "passwd", "token", "api key", "secret key")
_CUE_CONFIDENCE = 0.9


@dataclass(frozen=True)
class PersonalDataFinder:
    """PII detector that bootstraps context patterns over `iterations` passes.

    A pattern is trusted if it has at least `min_instances` distinct instances and reaches `min_confidence`.
    `cues` are lowercase phrases of one or two words, trusted to precede an identifier regardless of their counts.
    """

    min_confidence: float = 0.5
    min_instances: int = 3
    iterations: int = 3
    cues: Sequence[str] = CUES

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the PII `spans` for each input row, with spans sorted by start and then kind order.

        Each span has a `kind`, `start` and exclusive `end` in code points, and a `confidence`. Seeds are the
        leftmost matches of each kind that pass validation, with confidence 1; seeds of different kinds may overlap.
        All other spans have the kind `identifier` and are reported at every occurrence. Null and empty texts have
        no spans. Duplicate rows get the same spans.
        """
        texts = repartition_small_input(select_texts(docs)).withColumn(
            "doc_key", doc_key()
        )
        matches = checkpoint_rows(
            _find_matches(texts.filter(col("text").rlike(_INSTANCE_PREFILTER)))
        )
        is_discovered = col("kind") == DISCOVERED_KIND
        mentions = matches.filter(is_discovered)
        instance_scores = self._bootstrap(texts, mentions)
        discovered = mentions.filter("NOT is_seed").join(instance_scores, "instance")
        seeds = matches.filter(~is_discovered & col("is_seed")).withColumn(
            "confidence", lit(1.0)
        )

        kind_order = array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), col("kind"))
        span = struct("start", kind_order.alias("order"), "kind", "end", "confidence")
        doc_spans = (
            seeds.unionByName(discovered)
            .groupBy("doc_key")
            .agg(sort_array(collect_list(span)).alias("spans"))
        )
        spans = transform(coalesce("spans", array()), lambda s: s.dropFields("order"))
        return texts.join(doc_spans, "doc_key", "left").select(
            "doc_id", spans.alias("spans")
        )

    def _bootstrap(self, texts: DataFrame, mentions: DataFrame) -> DataFrame:
        """Return each `instance` matched by a trusted pattern, with its `confidence`."""
        edges = checkpoint_rows(
            mentions.select("instance", "is_seed", "copies", inline("patterns"))
            .groupBy("side", "phrase", "instance", "is_seed")
            .agg(F.sum("copies").alias("mentions"))
        )
        pattern_keys = ["side", "phrase"]
        edges = checkpoint_rows(
            edges.join(self._selective_patterns(texts, edges), pattern_keys)
        )

        scores = edges.select("instance", lit(0.0).alias("confidence")).limit(0)
        for _ in range(self.iterations):
            instance_confidence = when(col("is_seed"), 1.0).otherwise(
                coalesce("confidence", lit(0.0))
            )
            # Smooth with one extra zero-confidence instance so that a few chance matches can't give full precision.
            precision = F.sum(instance_confidence) / (count("*") + 1)
            trusted_patterns = checkpoint_rows(
                edges.join(scores, "instance", "left")
                .groupBy(*pattern_keys)
                .agg(
                    F.round(
                        greatest(F.max("prior"), F.max("selectivity") * precision), 9
                    ).alias("confidence")
                )
                .filter(col("confidence") >= self.min_confidence)
            )
            trusted_edges = edges.join(trusted_patterns, pattern_keys)
            # Patterns on the same side overlap, so take the max. Combine the sides as independent evidence (noisy-OR).
            before, after = (
                expr(f"max(if(side = '{side}', confidence, 0))")
                for side in ("before", "after")
            )
            scores = checkpoint_rows(
                trusted_edges.groupBy("instance").agg(
                    (before + after - before * after).alias("confidence")
                )
            )
        return scores

    def _selective_patterns(self, texts: DataFrame, edges: DataFrame) -> DataFrame:
        """Return candidate patterns with their selectivity: the fraction of phrase occurrences next to an instance."""
        is_cue = (col("side") == "before") & col("phrase").isin(
            [_phrase_key(cue.split()) for cue in self.cues]
        )
        patterns = checkpoint_rows(
            edges.groupBy("side", "phrase")
            .agg(count("*").alias("instances"), F.sum("mentions").alias("by_instance"))
            .filter(is_cue | (col("instances") >= self.min_instances))
        )
        candidate_phrases = patterns.select("phrase")
        phrases = texts.select(
            explode(with_value(_words(col("text")), _all_phrases)).alias("phrase")
        )
        if candidate_phrases.count() <= _MAX_BROADCAST_PHRASES:
            phrases = phrases.join(broadcast(candidate_phrases), "phrase", "left_semi")
        return checkpoint_rows(
            patterns.join(phrases.groupBy("phrase").count(), "phrase")
            .withColumn(
                "selectivity", least(col("by_instance") / col("count"), lit(1.0))
            )
            .filter(is_cue | (col("selectivity") >= self.min_confidence))
            .select(
                "side",
                "phrase",
                "selectivity",
                when(is_cue, _CUE_CONFIDENCE).alias("prior"),
            )
        )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans share one placeholder."""

    def replace_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        chunk = when(
            span["start"] >= acc["end"], concat(gap, lit("["), span["kind"], lit("]"))
        ).otherwise("")
        return struct(
            concat(acc["text"], chunk).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        spans,
        initial,
        replace_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return all seed and instance matches with their offsets, plus context patterns for instances.

    `is_seed` is true if the match is or contains a seed.
    """
    patterns = {name: kind.pattern for name, kind in SEED_KINDS.items()} | {
        DISCOVERED_KIND: _INSTANCE_PATTERN
    }

    def extract_matches(kind: str, pattern: str) -> Column:
        def build_match(gaps: Column, value: Column, index: Column) -> Column:
            before, after = gaps[index], gaps[index + 1]
            is_instance = kind == DISCOVERED_KIND
            return struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                length(before).alias("gap"),
                length(value).alias("length"),
                xxhash64(lower(value)).alias("instance"),
                (
                    _contains_seed(value)
                    if is_instance
                    else SEED_KINDS[kind].is_valid(value)
                ).alias("is_seed"),
                (_context_patterns(before, after) if is_instance else lit(None)).alias(
                    "patterns"
                ),
            )

        values = regexp_extract_all("text", lit(pattern), 0)
        return with_value(
            split("text", pattern),
            lambda gaps: transform(
                values, lambda value, index: build_match(gaps, value, index)
            ),
        )

    matches = texts.select(
        "doc_key", inline(concat(*map(extract_matches, patterns, patterns.values())))
    )
    deduplicated = matches.groupBy(*matches.columns).agg(count("*").alias("copies"))
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("doc_key", "kind").orderBy("number")
    )
    with_offsets = deduplicated.withColumn("end", end.cast("int")).withColumn(
        "start", col("end") - col("length")
    )
    return with_offsets.filter(col("is_seed") | (col("kind") == DISCOVERED_KIND)).drop(
        "number", "gap", "length"
    )


def _contains_seed(value: Column) -> Column:
    def has_valid_match(kind: _PiiKind) -> Column:
        return exists(regexp_extract_all(value, lit(kind.pattern), 0), kind.is_valid)

    return reduce(or_, map(has_valid_match, SEED_KINDS.values()))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _phrase_key(words: Sequence[Column | str]) -> Column:
    return xxhash64(*map(lit, words))


def _all_phrases(words: Column) -> Column:
    """Return the hash key of every unigram and bigram."""
    bigrams = transform(
        F.slice(words, 2, size(words)),
        lambda word, index: _phrase_key([words[index], word]),
    )
    return concat(transform(words, lambda word: _phrase_key([word])), bigrams)


def _context_patterns(before: Column, after: Column) -> Column:
    """Return the adjacent unigram and bigram patterns on each side of an instance, where available."""

    def build_side_patterns(side: str, words: Column) -> Column:
        def build_pattern(num_words: int) -> Column:
            start = size(words) - num_words if side == "before" else lit(0)
            phrase = _phrase_key(
                [get(words, start + offset) for offset in range(num_words)]
            )
            return when(
                size(words) >= num_words,
                struct(lit(side).alias("side"), phrase.alias("phrase")),
            )

        return array_compact(array(build_pattern(1), build_pattern(2)))

    context_chars = lit(_CONTEXT_CHARACTERS)
    return concat(
        with_value(
            _words(right(before, context_chars)),
            lambda words: build_side_patterns("before", words),
        ),
        with_value(
            _words(left(after, context_chars)),
            lambda words: build_side_patterns("after", words),
        ),
    )
