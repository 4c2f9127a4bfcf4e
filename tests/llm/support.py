"""Helpers for building small test corpora. All texts, addresses and credentials in this directory are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "ze", "bé", "ñu", "ost"]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "salt",
    "rank",
    "slice",
    "lines",
    "node",
    "spans",
    "shard",
    "held_0",
    "odd.name",
    "KEPT",
)


def generate_text(n_words, seed=0):
    """Generate deterministic text with ``n_words`` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_docs(spark, *texts):
    """Create a DataFrame of documents from a single source, with IDs starting at 0."""
    return make_df(spark, [(doc_id, text, "site") for doc_id, text in enumerate(texts)])


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame with its rows distributed round-robin across three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(1).repartition(3)


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def assert_no_python_udfs(df):
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop")
    )


def get_spans(row, only_base=False):
    """Return a row's spans as (kind, start, stop) tuples."""
    return [
        (span.kind, span.start, span.stop)
        for span in row.spans
        if span.is_base or not only_base
    ]


def brute_force_spans(text, rules):
    """Return the valid matches of (kind, pattern, validator) rules, sorted by start offset and then rule order."""
    spans = [
        (kind, *match.span())
        for kind, pattern, validator in rules
        for match in re.finditer(pattern, text or "")
        if validator(match)
    ]
    return sorted(spans, key=lambda span: span[1])
