"""Secret scanning with a trigram index, using only DataFrame functions.

A rule's regex runs only on documents whose postings satisfy its trigram query, so an additional rule costs a
few more postings rather than another pass over the corpus. A rule with no required trigrams needs a full scan.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.sql import text
from riskloom.llm import trigrams
from riskloom.llm.rows import SANITIZED_TEXT, stash_columns, restore_columns
from riskloom.llm.spans import (
    matches_to_spans,
    find_matches,
    redacted,
    drop_contained_spans,
)
from riskloom.operators.joins import join_lookup


class Rule(NamedTuple):
    """A detection rule: a Java regex that must not match the empty string, and a SQL condition on ``hit.value``."""

    kind: str
    pattern: str
    condition: str = "true"
    is_base: bool = False


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule(
        "assign",
        ASSIGNMENT_PATTERN,
        f"length(regexp_extract(hit.value, {text(ASSIGNMENT_PATTERN)}, 2)) >= 6",
        is_base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", is_base=True),
    Rule("hex", r"[0-9a-f]{24,}", is_base=True),
)
# The published formats of some common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("session_key", r"\bASIA[A-Z]{0,15}+[0-9][A-Z0-9]{0,15}+(?<=\bASIA.{16})\b"),
    Rule(
        "github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"\b[Bb]earer (?=[A-Za-z._~+/-]*+[0-9])[A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add the sorted ``spans`` of detected secrets and the ``redacted`` text to each row.

    ``index`` is an optional precomputed ``trigrams.build_index`` of the same documents. Base rule matches are
    always reported; other matches are dropped if contained in another span. Null text is treated as empty and
    has no spans. Rows with null or duplicate ids are scanned independently. Other columns pass through unless
    they share a name with an output column.
    """
    if not rules:
        raise InputError("a scan needs at least one rule")
    queries = {
        f"rule_{i}": trigrams.build_trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    working_df = stash_columns(
        docs_df,
        shard=trigrams.SHARD_EXPR,
        bit=trigrams.DOC_BIT_EXPR,
        whole_text=SANITIZED_TEXT,
    )
    if indexed_queries:
        postings_df = trigrams.build_index(docs_df) if index is None else index
        working_df = join_lookup(
            working_df,
            trigrams.find_candidates(postings_df, indexed_queries),
            ["shard"],
        )

    span_exprs = []
    for priority, (name, rule) in enumerate(zip(queries, rules)):
        spans = matches_to_spans(
            find_matches("whole_text", rule.pattern),
            text(rule.kind),
            priority,
            rule.is_base,
            rule.condition,
        )
        span_exprs.append(
            f"IF(({name} & bit) != 0, {spans}, array())"
            if name in indexed_queries
            else spans
        )
    scanned_df = working_df.withColumn(
        "spans", F.expr(drop_contained_spans(f"concat({', '.join(span_exprs)})"))
    )
    scanned_df = scanned_df.withColumn(
        "redacted", F.expr(redacted("whole_text", "spans"))
    )
    return restore_columns(scanned_df, docs_df, "spans", "redacted")
