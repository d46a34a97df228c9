"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col

from milepost.llm.personal_data import DISCOVERED_KIND, PersonalDataFinder, redact
from milepost.llm.queries import personal_data
from milepost.llm.tables import DOCUMENTS
from tests.llm.corpora import documents, random_text


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def expected_seed_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_rules_on_edge_cases(spark, jvm_only):
    rng = Random(1)
    fragments = ["a@b.co", "_x", "@", ".", "-", " ", "+", "0", "256", "😀é"]
    fragments += ["+1 (555) 010-9999", "4111 1111 1111 1111", "1.2.3.4"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(600)
    ]
    rows += [
        (600, None),
        (None, "a@b.co"),
        (601, "x 1.1.1.1"),
        (601, "x 1.1.1.1"),
        (601, "2.2.2.2"),
    ]
    rows += [
        (602, "000000000000001.2.3.4 99999999999999999999999.1.1.1"),
        (603, "é 10.0.0.1, " * 3000),
    ]
    expected = Counter((doc_id, *expected_seed_spans(text)) for doc_id, text in rows)
    long_rows = [
        (604, "7" * 200_000),
        (604, "1 " * 100_000),
        (604, "a." * 100_000 + " 1"),
        (604, "a@" + "b" * 200_000),
    ]
    results = jvm_only(
        PersonalDataFinder().find(documents(spark, rows + long_rows))
    ).collect()
    assert Counter(
        (
            row.doc_id,
            *(
                (span.kind, span.start, span.end)
                for span in row.spans
                if span.kind != DISCOVERED_KIND
            ),
        )
        for row in results
    ) == expected + Counter({(604,): 4})


def test_bootstrapped_patterns_detect_unseen_identifiers_without_false_positives(spark):
    rng = Random(2)
    sentences = [f"please reach user{n}@mail.example" for n in range(40)]
    sentences += [f"please reach handle_{n}x" for n in range(8)] + [
        f"signed by handle_{n}x" for n in range(8)
    ]
    sentences += [f"the user{n}@mail.example" for n in range(40)] + ["the end"] * 200
    cases = [
        "Signed by: agent_007",
        "password = hunter22",
        "the 2025-03-04",
        "version 1.22.333",
        "please reach out",
    ]
    texts = [
        f"{random_text(rng, 30)} {sentence} {random_text(rng, 30)}"
        for sentence in sentences
    ] + cases
    docs_df = documents(spark, enumerate(texts))

    def redact_cases(finder: PersonalDataFinder) -> list[str]:
        spans_df = (
            finder.find(docs_df)
            .join(docs_df.select("doc_id", "text"), "doc_id")
            .filter(f"doc_id >= {len(sentences)}")
        )
        return [
            row[0]
            for row in spans_df.orderBy("doc_id")
            .select(redact(col("text"), col("spans")))
            .collect()
        ]

    assert redact_cases(PersonalDataFinder()) == [
        "Signed by: [identifier]",
        "password = [identifier]",
        *cases[2:],
    ]
    assert redact_cases(PersonalDataFinder(iterations=1, cues=())) == cases


def test_empty_input_returns_no_rows(spark):
    assert PersonalDataFinder().find(documents(spark, [])).collect() == []


def test_personal_data_query_on_sample_tables(spark, medium_tables):
    texts = {
        row.doc_id: row.text for row in DOCUMENTS.read(spark, medium_tables).collect()
    }
    for row in personal_data(spark, medium_tables).collect():
        seed_spans = expected_seed_spans(texts.pop(row.doc_id))
        serialized = ["{}:{}:{}".format(*span) for span in seed_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in seed_spans) for kind in RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith(DISCOVERED_KIND)
        ] == serialized
    assert not texts
