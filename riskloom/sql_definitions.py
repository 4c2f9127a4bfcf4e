"""Reference SQL definitions of the reports, in DuckDB's dialect.

These brute-force queries serve as documentation and as an independent check; they are not meant to
scale. Each definition is stored in the ``sql`` folder next to its report. A directive such as
``-- uses: history, scored(feed)`` prepends shared relations from ``plans/sql/shared`` as CTEs;
``scored(feed)`` renders the ``scored`` template with ``feed`` as its ``$input`` and names it ``scored_feed``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def _resolve_relations(statement: str, resolved: dict[str, str]) -> dict[str, str]:
    """Recursively add a statement's shared relations to ``resolved`` in dependency order and return it."""
    dependencies = " ".join(re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE))
    for template, argument in re.findall(r"(\w+)(?:\((\w+)\))?", dependencies):
        name = f"{template}_{argument}" if argument else template
        if name not in resolved:
            relation_sql = (
                (SHARED_SQL_DIR / f"{template}.sql")
                .read_text(encoding="utf-8")
                .replace("$input", argument)
            )
            _resolve_relations(relation_sql, resolved)[name] = relation_sql
    return resolved


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relations that a statement depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_relations(statement, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def load_report_sql(report: Callable) -> str | None:
    """Return a report's full SQL, or None if it has no definition. The query expects views named after the tables."""
    path = Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )
