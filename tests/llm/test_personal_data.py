"""Tests for rule-based and model-based PII detection. All numbers and addresses are synthetic."""

import hashlib
import random
import re

import pytest

from riskloom.errors import InputError
from riskloom.llm import queries
from riskloom.llm.personal_data import find_personal_data, fit_detector
from riskloom.llm.personal_examples import generate_synthetic_examples
from tests.llm.support import (
    assert_no_python_udfs,
    brute_force_spans,
    collect_by_id,
    make_docs,
    make_df,
    get_spans,
    with_conflicting_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        14 <= len(weighted) <= 19
        and sum(sum(divmod(digit, 10)) for digit in weighted) % 10 == 0
    )


REFERENCE_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
)
FRAGMENTS = (
    "a@b",
    ".c",
    "_",
    "@",
    "1.",
    "25.",
    "256",
    "0000000",
    "4111",
    "18",
    " ",
    "-",
    "+1",
    "(",
    "😀",
    "٣",
)


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_base_spans_match_brute_force(spark, detector):
    rng = random.Random(10)
    texts = ["".join(rng.choices(rng.sample(FRAGMENTS, 7), k=30)) for _ in range(1500)]
    scanned_df = find_personal_data(make_docs(spark, *texts), detector)
    actual = collect_by_id(scanned_df)
    expected = [brute_force_spans(text, REFERENCE_RULES) for text in texts]
    assert [get_spans(actual[i], only_base=True) for i in range(1500)] == expected
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_no_python_udfs(scanned_df)


def test_held_out_precision_and_recall(spark, detector):
    rows = find_personal_data(
        generate_synthetic_examples(spark, 1500, seed=1), detector
    ).collect()

    def flag_overlaps(spans, other_spans):
        return [
            any(
                other.start < span.stop and span.start < other.stop
                for other in other_spans
            )
            for span in spans
        ]

    recall_hits = [hit for row in rows for hit in flag_overlaps(row.marked, row.spans)]
    precision_hits = [
        hit
        for row in rows
        for hit in flag_overlaps(
            [span for span in row.spans if not span.is_base], row.marked
        )
    ]
    assert sum(recall_hits) > 0.96 * len(recall_hits) and sum(
        precision_hits
    ) > 0.96 * len(precision_hits)


def test_redaction_depends_on_format_and_context(spark, detector):
    cases = {
        "Please call 4155550134 today": "Please call [PHONE] today",
        "Your order 4155550134 is late": "Your order 4155550134 is late",
        "ring (415) 555-0134.": "ring [PHONE].",
        "born on 12.11.1984, published 12.11.1984": "born on [BIRTH_DATE], published 12.11.1984",
        "so +1 (415) 555-0134 4111111111111111 and": "so [PHONE] [CARD] and",
        "ann.lee [at] example [dot] org wrote": "[EMAIL] wrote",
        "pay DE89 3704 0044 0532 0130 00 by 12:30:45": "pay [IBAN] by 12:30:45",
        "License, Version 2.0, ISBN 9780306406157": "License, Version 2.0, ISBN 9780306406157",
    }
    assert {
        row.text: row.redacted
        for row in find_personal_data(make_docs(spark, *cases), detector).collect()
    } == cases


def test_handles_edge_case_rows_and_adversarial_texts(spark, detector):
    adversarial_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.example " * 20_000,
    ]
    rows = [(1, None, None), (2, "", None), *[(None, "10.0.0.1", None)] * 2]
    rows += [(doc_id, text, None) for doc_id, text in enumerate(adversarial_texts, 3)]
    actual = find_personal_data(
        with_conflicting_columns(make_df(spark, rows)), detector
    ).collect()
    actual.sort(key=lambda row: row.doc_id or 0)
    assert [len(row.spans) for row in actual] == [1, 1, 0, 0, 0, 0, 0, 1, 20_000]
    assert actual[-1].redacted == "é [EMAIL] " * 20_000
    assert find_personal_data(make_docs(spark), detector).count() == 0


def test_training_requires_positive_and_negative_candidates(spark):
    with pytest.raises(InputError, match="right and wrong"):
        fit_detector(generate_synthetic_examples(spark, 100).filter("size(marked) = 0"))


def test_personal_data_query_on_sample_documents(spark, data_dir):
    actual = collect_by_id(queries.personal_data_spans(spark, data_dir))
    for doc in queries.read_documents(spark, data_dir).collect():
        spans = [
            "%s:%d:%d" % span for span in brute_force_spans(doc.text, REFERENCE_RULES)
        ]
        row = actual[doc.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert sum(row[1:5]) == len(spans) and set(spans) <= set(row.spans.split(","))
        assert re.search("[0-9]{2}|@", doc.text) or not row.spans
