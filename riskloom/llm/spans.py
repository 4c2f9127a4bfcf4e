"""SQL expression builders that find, sort and redact spans in time nearly linear in the text length.

A span is a struct of ``start``, ``priority``, ``stop``, ``kind`` and ``is_base``, and sorts in that field order.
Positions are zero-based code point offsets, and ``stop`` is exclusive.
"""

from riskloom.functions.sql import record, text

BEFORE_CHARACTERS, AFTER_CHARACTERS = 40, 12


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so that ``value`` is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def inclusive_scan(values: str, combine: str) -> str:
    """Build an inclusive prefix scan (Hillis-Steele) of an array. ``combine`` is SQL with two ``{}`` placeholders."""
    combined = combine.format("entry", "scan[at - shiftleft(1, level)]")
    levels = "sequence(0, int(log2(greatest(size(entries), 1))))"
    scan_step = f"transform(scan, (entry, at) -> IF(at < shiftleft(1, level), entry, {combined}))"
    return let(
        "entries", values, f"aggregate({levels}, entries, (scan, level) -> {scan_step})"
    )


def find_matches(column: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches: ``start``, ``stop``, ``value``, and ``before``/``after`` context.

    Positions are cumulative sums of match and gap lengths, because indexing into UTF-8 would rescan the text
    for every match. The pattern must not match the empty string.
    """
    match_fields = {
        "start": "stops[n] - length(found[n])",
        "stop": "stops[n]",
        "value": "found[n]",
        "before": f"right(gaps[n], {BEFORE_CHARACTERS})",
        "after": f"left(gaps[n + 1], {AFTER_CHARACTERS})",
    }
    stops = inclusive_scan(
        "transform(found, (one, n) -> length(gaps[n]) + length(one))", "{} + {}"
    )
    match_structs = let(
        "stops", stops, f"transform(found, (one, n) -> {record(match_fields)})"
    )
    matches = let("gaps", f"split({column}, {text(pattern)})", match_structs)
    return let(
        "found",
        f"regexp_extract_all({column}, {text(pattern)}, 0)",
        f"IF(size(found) = 0, array(), {matches})",
    )


def matches_to_spans(
    matches: str, kind: str, priority: int, is_base: bool, condition: str = "true"
) -> str:
    """Filter ``matches`` and convert them to spans. ``kind`` and ``condition`` are SQL expressions over ``hit``."""
    span = {
        "start": "hit.start",
        "priority": priority,
        "stop": "hit.stop",
        "kind": kind,
        "is_base": is_base,
    }
    return f"transform(filter({matches}, hit -> {condition}), hit -> {record(span)})"


def _with_running_max_stop(spans: str, body: str) -> str:
    """Bind ``ordered`` (spans by start, longest first) and ``reach`` (max stop of preceding spans) in ``body``."""
    keyed_spans = f"transform({spans}, span -> struct(span.start, -span.stop, NOT span.is_base, span AS span))"
    running_max_stop = (
        f"concat(array(-1), {inclusive_scan('ordered.stop', 'greatest({}, {})')})"
    )
    return let(
        "ordered",
        f"sort_array({keyed_spans}).span",
        let("reach", running_max_stop, body),
    )


def drop_contained_spans(spans: str) -> str:
    """Sort the spans and drop non-base spans fully contained in another. Base spans are always kept."""
    return _with_running_max_stop(
        spans,
        "sort_array(filter(ordered, (span, n) -> span.is_base OR span.stop > reach[n]))",
    )


def redacted(column: str, spans: str) -> str:
    """Replace each run of overlapping spans in the text with the first span's kind, such as ``[EMAIL]``."""

    def slice_text(start, stop):
        # Fixed-width UTF-32 allows random access. Prepend a BOM so that a leading U+FEFF is not consumed as one.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({stop} - {start}))), 'UTF-32')"

    segment = f"concat({slice_text('greatest(reach[n], 0)', 'span.start')}, '[', upper(span.kind), ']')"
    segments = f"array_join(transform(ordered, (span, n) -> IF(span.start < reach[n], '', {segment})), '')"
    redacted_expr = _with_running_max_stop(
        spans,
        f"concat({segments}, {slice_text('element_at(reach, -1)', f'length({column})')})",
    )
    redacted_expr = let("wide", f"encode({column}, 'UTF-32')", redacted_expr)
    return f"IF(size({spans}) = 0, {column}, {redacted_expr})"


def format_spans(spans: str) -> str:
    """Format the spans as a comma-separated string of ``kind:start:stop`` entries."""
    return f"array_join(transform({spans}, span -> concat(span.kind, ':', span.start, ':', span.stop)), ',')"
