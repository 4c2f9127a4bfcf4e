"""Build a trigram inverted index and translate regular expressions into Boolean trigram queries (after Cox, 2012).

Postings are bitmaps: 64 consecutive ids form a shard, and each (shard, trigram) has one bit per id. This allows
map-side aggregation, avoids hot keys on common trigrams, and reduces a query to a bitwise expression per shard.
Trigrams are three bytes of the lowercased text, so one index serves case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import product
from re import _parser as syntax

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import is_in, text
from riskloom.llm.rows import SANITIZED_TEXT

# Rows with duplicate or null ids share a bit. This can cause false positives, but never false negatives.
SHARD_EXPR = "shiftright(bigint(coalesce(doc_id, 0)), 6)"
DOC_BIT_EXPR = "shiftleft(1L, int(coalesce(doc_id, 0) & 63))"
WINDOW_BYTES = 1024
MOST_CLASS_CHARACTERS, MOST_STRINGS = 8, 32
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that Python and Java parse differently: nested character classes, \v, octal escapes and verbose mode.
INCOMPATIBLE_SYNTAX_PATTERN = re.compile(
    r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0-9]|\(\?[a-z]*x"
)

# A query is a trigram, or an operator ("&" or "|") with a set of subqueries. An empty conjunction matches everything.
type Query = str | tuple[str, frozenset]
MATCH_ALL = ("&", frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a trigram query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if INCOMPATIBLE_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def _combine_queries(operator: str, queries: Iterable[Query]) -> Query:
    operands = frozenset(queries)
    if operator == "|" and MATCH_ALL in operands:
        return MATCH_ALL
    operands -= {MATCH_ALL}
    return next(iter(operands)) if len(operands) == 1 else (operator, operands)


def _build_any_of_query(strings: set[str]) -> Query:
    return _combine_queries(
        "|",
        (
            _combine_queries("&", (s[i : i + 3] for i in range(len(s) - 2)))
            for s in strings
        ),
    )


def _analyze_sequence(items: Iterable) -> tuple[set[str] | None, Query]:
    """Return the strings a parsed sequence can match (``None`` if unknown or too many) and its trigram query."""
    expansions, required, is_exact = {""}, [], True
    for item in _unroll_repeats(items):
        strings, query = _analyze_item(*item)
        if strings is None:
            required += [_build_any_of_query(expansions), query]
            expansions, is_exact = {""}, False
            continue
        if len(expansions) * len(strings) > MOST_STRINGS:
            required.append(_build_any_of_query(expansions))
            expansions, is_exact = {""}, False
        expansions = set(map("".join, product(expansions, strings)))
    return expansions if is_exact else None, _combine_queries(
        "&", [*required, _build_any_of_query(expansions)]
    )


def _unroll_repeats(items: Iterable) -> Iterator[tuple]:
    """Yield the items with required repeats unrolled. Long or variable ones become a prefix, wildcard and suffix."""
    for opcode, argument in items:
        if opcode not in REPEAT_OPCODES or not argument[0]:
            yield opcode, argument
            continue
        min_count, max_count, body = argument
        copies = list(_unroll_repeats(body)) * min(min_count, 3)
        yield from (
            copies
            if min_count == max_count <= 3
            else [*copies, (syntax.ANY, None), *copies]
        )


def _analyze_item(opcode, argument) -> tuple[set[str] | None, Query]:
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        low, high = argument if opcode is syntax.RANGE else (argument, argument)
        if ord(" ") <= low and high <= ord("~"):
            return {chr(code).lower() for code in range(low, high + 1)}, MATCH_ALL
    elif opcode is syntax.IN:
        members = [_analyze_item(*member)[0] for member in argument]
        if (
            None not in members
            and len(characters := set().union(*members)) <= MOST_CLASS_CHARACTERS
        ):
            return characters, MATCH_ALL
    elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    elif opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    elif opcode is syntax.BRANCH:
        strings, queries = zip(*map(_analyze_sequence, argument[1]))
        return None if None in strings else set().union(*strings), _combine_queries(
            "|", queries
        )
    elif (
        opcode in REPEAT_OPCODES
        and argument[1] == 1
        and (strings := _analyze_sequence(argument[2])[0])
    ):
        return strings | {""}, MATCH_ALL
    return None, MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query} if isinstance(query, str) else set().union(*map(trigrams_in, query[1]))
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings over the full text of each document: ``shard``, ``trigram`` and the ``ids`` bitmap.

    Write the result to a table to reuse it across searches. If queried directly, only the postings needed are built.
    """
    lowercase_df = docs.selectExpr(
        f"{SHARD_EXPR} AS shard",
        f"{DOC_BIT_EXPR} AS bit",
        f"binary(lower({SANITIZED_TEXT})) AS bytes",
    )
    starts_expr = f"sequence(1, greatest(length(bytes), 1), {WINDOW_BYTES})"
    # Overlapping windows keep rows small regardless of text length.
    windows_expr = (
        f"transform({starts_expr}, at -> substring(bytes, at, {WINDOW_BYTES + 2}))"
    )
    return (
        lowercase_df.selectExpr("shard", "bit", f"explode({windows_expr}) AS part")
        .withColumn("at", F.expr("explode(sequence(1, greatest(length(part) - 2, 1)))"))
        .filter("length(part) > 2")
        .groupBy("shard", F.expr("string(substring(part, at, 3)) AS trigram"))
        .agg(F.bit_or("bit").alias("ids"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return one id bitmap per named query for each ``shard`` with a match. No query may be ``MATCH_ALL``."""

    def build_bitmap_expr(query):
        if isinstance(query, str):
            return f"coalesce(postings[{text(query)}], 0L)"
        return f"({f' {query[0]} '.join(sorted(map(build_bitmap_expr, query[1])))})"

    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    by_shard = index.filter(is_in("trigram", query_trigrams)).groupBy("shard")
    postings_df = by_shard.agg(
        F.expr("map_from_entries(collect_list(struct(trigram, ids))) AS postings")
    )
    bitmaps_df = postings_df.selectExpr(
        "shard",
        *(f"{build_bitmap_expr(query)} AS {name}" for name, query in queries.items()),
    )
    return bitmaps_df.filter(f"({' | '.join(queries)}) != 0")
