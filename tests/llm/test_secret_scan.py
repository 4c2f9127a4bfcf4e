"""Tests that secret scanning with a trigram index misses no matches. All credentials are fake."""

import hashlib
import random
import re

import pytest

from riskloom.llm import queries, trigrams
from riskloom.llm.secret_scan import ASSIGNMENT_PATTERN, RULES, scan_secrets
from tests.llm.support import (
    assert_no_python_udfs,
    brute_force_spans,
    collect_by_id,
    make_docs,
    make_df,
    get_spans,
    with_conflicting_columns,
)

REFERENCE_RULES = (
    (
        "assign",
        re.compile(ASSIGNMENT_PATTERN, re.ASCII),
        lambda match: len(match[2]) >= 6,
    ),
    ("access", r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
)
FRAGMENTS = (
    *(
        "token",
        "PassWord",
        "api_KEY",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
    ),
    *("=", " : ", '"', "AKIA", "ABCD1234", "0123abcdef01", "İ😀 "),
)


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query[0] == "&" else any)(
        matches_query(text, subquery) for subquery in query[1]
    )


@pytest.mark.parametrize(
    "pattern",
    [
        r"abc|bcd",
        r"a(bc)+d",
        r"(?i)ab[cd]a?b",
        r"a{2,5}bc",
        r"(ab|c.)dab",
        r"(abc)*dda",
        r"a[^b]cda(?!b)",
    ],
)
def test_trigram_query_is_selective_with_no_false_negatives(pattern):
    rng = random.Random(8)
    query = trigrams.build_trigram_query(pattern)
    texts = ["".join(rng.choices("abcdA", k=8)) for _ in range(20_000)]
    assert all(matches_query(text, query) for text in texts if re.search(pattern, text))
    assert sum(matches_query(text, query) for text in texts) < 4000


def test_only_patterns_without_required_trigrams_need_full_scan():
    assert [
        rule.kind
        for rule in RULES
        if trigrams.build_trigram_query(rule.pattern) == trigrams.MATCH_ALL
    ] == ["hex"]
    for pattern in (r"abc|d", r"(abc)?x", r"\p{L}abc", r"[a[bc]]xyz"):
        assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


def test_base_spans_match_brute_force(spark, either_join):
    rng = random.Random(9)
    texts = [
        "é" * rng.choice([0, 509, 510, 511]) + "".join(rng.choices(FRAGMENTS, k=25))
        for _ in range(600)
    ]
    scanned_df = scan_secrets(make_docs(spark, *texts))
    actual = collect_by_id(scanned_df)
    for doc_id, text in enumerate(texts):
        assert get_spans(actual[doc_id], only_base=True) == brute_force_spans(
            text, REFERENCE_RULES
        )
    assert_no_python_udfs(scanned_df)


def test_detects_and_redacts_known_formats_with_persisted_index(spark, tmp_path):
    cases = {
        f"\ufeff😀 ghp_{'xY' * 18} ok": "\ufeff😀 [GITHUB_TOKEN] ok",
        f"token=ghp_{'xY' * 18}; {'ab' * 12}": "[ASSIGN]; [HEX]",
        "db://ann:made-up@host.example": "db[URL_PASSWORD]host.example",
        "the bearer of a secret token": "the bearer of a secret token",
    }
    docs = make_docs(spark, *cases)
    trigrams.build_index(docs).write.parquet(f"{tmp_path}/index")
    actual = collect_by_id(
        scan_secrets(docs, index=spark.read.parquet(f"{tmp_path}/index"))
    )
    assert {row.text: row.redacted for row in actual.values()} == cases
    assert get_spans(actual[1]) == [("assign", 0, 46), ("hex", 48, 72)]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "secret=abcdef", None),
        (-70, "TOKEN:123456", None),
    ]
    rows += [(-70, "no", None)] + [(3, "é passwd=qwertz " * 20_000, None)] * 2
    actual = (
        scan_secrets(with_conflicting_columns(make_df(spark, rows)))
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [len(row.spans) for row in actual] == [1, 1, 0, 0, 0, 20_000, 20_000]
    assert actual[-1].redacted == "é [ASSIGN] " * 20_000 and actual[0].shard == "mine"
    assert scan_secrets(make_docs(spark)).count() == 0


def test_secret_spans_query_on_sample_documents(spark, data_dir):
    actual = collect_by_id(queries.secret_spans(spark, data_dir))
    for doc in queries.read_documents(spark, data_dir).collect():
        spans, row = brute_force_spans(doc.text, REFERENCE_RULES), actual[doc.doc_id]
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in spans).encode()
            ).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
