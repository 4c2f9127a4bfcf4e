"""Small helpers for composing Spark SQL fragments."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(column: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def number(value: float) -> str:
    """Build a full-precision double literal. Spark would parse a bare ``0.5`` as a decimal."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Build a string literal for a label or name. Use ``F.lit`` for values that come from data."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, labels: Iterable[str]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``labels`` is empty."""
    in_list = ", ".join(map(text, labels))
    return f"{value} IN ({in_list})" if in_list else "false"


def array(exprs: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(exprs)})"


def record(members: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{text(k)}, {v}' for k, v in members.items())})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes each input row into one row per record."""
    return f"inline({array(map(record, records))})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def case_by_value(
    key_expr: str, results: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that looks up the value of ``key_expr`` in ``results``."""
    return case_when(
        ((f"{key_expr} = {text(k)}", v) for k, v in results.items()), otherwise
    )


def label_by_threshold(
    value: str, thresholds: Mapping[str, float], otherwise: str
) -> str:
    """Select the first label where ``value >= threshold``, or ``otherwise`` if none matches or the value is null."""
    cases = (
        (f"{value} >= {number(threshold)}", text(label))
        for label, threshold in thresholds.items()
    )
    return case_when(cases, text(otherwise))


def bucketize(value: str, edges: Sequence[float], results: Sequence[str]) -> str:
    """Map a value to one of ``len(edges) + 1`` results using right-inclusive bins. Nulls are preserved."""
    cases = [
        (f"{value} <= {number(edge)}", result) for edge, result in zip(edges, results)
    ]
    return case_when([*cases, (f"{value} IS NOT NULL", results[len(edges)])])


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to ``[low, high]``. The value must not be null."""
    return f"least(greatest({value}, {number(low)}), {number(high)})"


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``agg`` and ``select``."""
    return [F.expr(expr) for expr in exprs]


def to_named_columns(**exprs: str) -> dict[str, Column]:
    """Convert named SQL expressions to a Column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in exprs.items()}
