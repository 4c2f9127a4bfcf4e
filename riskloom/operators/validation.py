"""The fifteen data quality checks that a raw applicant history must pass before downstream processing."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    DATA_COLUMNS,
    ID_COLUMN,
    LEAKAGE_FEATURES,
    TARGET_COLUMN,
    find_duplicate_names,
)
from riskloom.errors import CheckFailed
from riskloom.functions import rules
from riskloom.functions.sql import array, quote_identifier
from riskloom.functions.values import missing_as_null, non_empty, is_placeholder
from riskloom.operators.duplicates import summarize_duplicates
from riskloom.operators.reshape import combine_aggregates
from riskloom.settings import Cleaning
from riskloom.sources.tables import create_local_table

MISSING_RATE_TOLERANCE = 0.005
STATUSES = ("passed", "warning", "watchlist", "failed")


def row_rules(config: Cleaning = Cleaning()) -> dict[str, tuple[list[str], str]]:
    """Return the required columns and violation condition for each row-level rule."""
    return {
        "age": (["person_age"], rules.is_invalid_age(config)),
        "employment": (
            ["person_emp_length", "person_age"],
            rules.is_invalid_employment(config),
        ),
        "employment_at_valid_age": (
            ["person_emp_length", "person_age"],
            rules.is_employment_age_mismatch(config),
        ),
        "utilization": (["credit_utilization_ratio"], rules.INVALID_UTILIZATION),
        "target": ([TARGET_COLUMN], rules.is_false_or_null(rules.HAS_VALID_LABEL)),
    }


@dataclass(frozen=True)
class Defects:
    """Counts of missing and placeholder values per column, and of violating rows per rule or duplicate type."""

    rows: int
    missing: dict[str, int]
    stand_ins: dict[str, int]
    violations: dict[str, int]

    def rate(self, count: int | None) -> float | None:
        """Return ``count`` as a fraction of all rows."""
        return count / self.rows if count is not None and self.rows else None


def count_defects(applicants: DataFrame, config: Cleaning = Cleaning()) -> Defects:
    """Count all defects in one job, skipping rules whose columns are absent."""
    dtypes = {name: dtype for name, dtype in applicants.dtypes if name != "row_id"}
    text_cols = [name for name, dtype in dtypes.items() if dtype == "string"]
    numeric_cols = [name for name in dtypes if name not in text_cols]
    value_exprs = {
        name: (
            non_empty(quote_identifier(name))
            if name in text_cols
            else quote_identifier(name)
        )
        for name in dtypes
    }
    counts_df = missing_as_null(applicants, numeric_cols).selectExpr(
        "count(*) AS row_count",
        f"{array(f'count_if({expr} IS NULL)' for expr in value_exprs.values())} AS missing",
        f"{array(f'count_if({is_placeholder(quote_identifier(name))})' for name in text_cols)} AS stand_ins",
        *(
            f"count_if({condition}) AS {rule}"
            for rule, (required_cols, condition) in row_rules(config).items()
            if set(required_cols) <= set(numeric_cols)
        ),
    )
    totals = (
        combine_aggregates(counts_df, summarize_duplicates(applicants)).first().asDict()
    )
    return Defects(
        rows=totals.pop("row_count"),
        missing=dict(zip(dtypes, totals.pop("missing"))),
        stand_ins=dict(zip(text_cols, totals.pop("stand_ins"))),
        violations=totals,
    )


@dataclass(frozen=True)
class Check:
    """The result of one validation check."""

    check_name: str
    category: str
    status: str
    severity: str
    affected_columns: Sequence[str]
    message: str
    affected_rows: int | None = None
    affected_rate: float | None = None


@dataclass(frozen=True)
class ValidationReport:
    """The results of all validation checks on one table."""

    row_count: int
    checks: list[Check]

    def status_counts(self) -> dict[str, int]:
        """Return the number of checks per status."""
        counts = Counter(check.status for check in self.checks)
        return {status: counts[status] for status in STATUSES}

    def exit_code(self, fail_on_warning: bool = False) -> int:
        """Return 1 on failure, 2 on a warning or watchlist entry if ``fail_on_warning`` is set, otherwise 0."""
        counts = self.status_counts()
        if counts["failed"]:
            return 1
        return 2 if fail_on_warning and counts["passed"] < len(self.checks) else 0

    def raise_on_failure(self) -> None:
        """Raise ``CheckFailed`` if any check failed, to block downstream jobs."""
        if failed := [check for check in self.checks if check.status == "failed"]:
            raise CheckFailed(
                "; ".join(f"{check.check_name}: {check.message}" for check in failed)
            )

    def document(self) -> dict:
        """Return the report as a JSON-serialisable dict."""
        return {"status_counts": self.status_counts(), **asdict(self)}

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per check."""
        schema = (
            "check_name string, category string, status string, severity string, "
            "affected_columns array<string>, message string, affected_rows bigint, affected_rate double"
        )
        return create_local_table(spark, map(astuple, self.checks), schema)


def validate(applicants: DataFrame, config: Cleaning = Cleaning()) -> ValidationReport:
    """Validate a table with any schema, reporting missing, extra and duplicate columns instead of raising."""
    columns = [name for name in applicants.columns if name != "row_id"]
    defects = count_defects(_drop_duplicate_columns(applicants), config)
    checks = [
        *_column_checks(columns),
        *_count_checks(defects),
        *_missing_rate_checks(defects),
    ]
    return ValidationReport(defects.rows, checks)


def _drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name, comparing names case-insensitively as Spark does."""
    lower_names = [name.lower() for name in df.columns]
    if not find_duplicate_names(lower_names):
        return df
    exprs = [
        f"c{i} AS {quote_identifier(name)}"
        for i, name in enumerate(df.columns)
        if lower_names.index(lower_names[i]) == i
    ]
    return df.toDF(*(f"c{i}" for i in range(len(lower_names)))).selectExpr(*exprs)


def _column_checks(columns: list[str]) -> Iterator[Check]:
    schema_issues = {
        "absent": sorted(set(DATA_COLUMNS) - set(columns)),
        "extra": sorted(set(columns) - set(DATA_COLUMNS)),
        "doubled": find_duplicate_names(columns),
    }
    affected_cols = [name for names in schema_issues.values() for name in names]
    outcome = ("failed", "high") if affected_cols else ("passed", "low")
    message = "; ".join(
        f"{issue}: {', '.join(names) or 'none'}"
        for issue, names in schema_issues.items()
    )
    yield Check("schema_expected_columns", "Schema", *outcome, affected_cols, message)
    for name in (TARGET_COLUMN, ID_COLUMN):
        status, message = (
            ("passed", "present") if name in columns else ("failed", "absent")
        )
        yield Check(
            f"required_column_{name}", "Schema", status, "high", [name], message
        )
    for name in LEAKAGE_FEATURES:
        outcome = ("watchlist", "high") if name in columns else ("passed", "low")
        message = (
            "set by underwriting; keep it out of primary models"
            if name in columns
            else "absent"
        )
        yield Check(
            f"potential_leakage_{name}", "Potential leakage", *outcome, [name], message
        )


def _failed_precondition_check(
    name: str, category: str, columns: Sequence[str]
) -> Check:
    return Check(
        name,
        category,
        "failed",
        "high",
        columns,
        "a column that it needs is absent or mistyped",
    )


def _count_checks(defects: Defects) -> Iterator[Check]:
    """Yield the checks that pass when their defect count is zero."""

    def expect_zero(
        name, category, columns, count, description, on_violation=("warning", "medium")
    ):
        if count is None or not set(columns) <= set(defects.missing):
            return _failed_precondition_check(name, category, columns)
        outcome = on_violation if count else ("passed", "low")
        return Check(
            name,
            category,
            *outcome,
            columns,
            f"{count:,} {description}",
            count,
            defects.rate(count),
        )

    def get_rule_result(key):
        return row_rules()[key][0], defects.violations.get(key)

    def summarize_counts(counts):
        return [name for name, count in counts.items() if count], sum(counts.values())

    duplicate_rows = defects.violations["extra_records"]
    duplicate_id_rows = defects.violations["repeated_ids"]
    unexpected_missing = {
        k: v
        for k, v in defects.missing.items()
        if k not in rules.EXPECTED_MISSING_RATES
    }
    yield expect_zero(
        "duplicate_rows",
        "Duplicate",
        list(defects.missing),
        duplicate_rows,
        "extra copies",
    )
    yield expect_zero(
        "duplicate_client_id",
        "Duplicate",
        [ID_COLUMN],
        duplicate_id_rows,
        "rows share an id",
    )
    yield expect_zero(
        "unexpected_missing_columns",
        "Missing",
        *summarize_counts(unexpected_missing),
        "missing cells",
    )
    yield expect_zero(
        "encoded_missing_tokens",
        "Invalid",
        *summarize_counts(defects.stand_ins),
        "stand-in texts",
    )
    yield expect_zero(
        "target_domain",
        "Invalid",
        *get_rule_result("target"),
        "labels are not 0/1",
        ("failed", "high"),
    )
    for name, key in (
        ("person_age_range", "age"),
        ("person_emp_length_vs_age", "employment"),
        ("credit_utilization_ratio_range", "utilization"),
    ):
        yield expect_zero(
            name, "Range violation", *get_rule_result(key), "impossible values"
        )


def _missing_rate_checks(defects: Defects) -> Iterator[Check]:
    for column, expected_rate in rules.EXPECTED_MISSING_RATES.items():
        name = f"expected_missing_{column}"
        count = defects.missing.get(column)
        if count is None:
            yield _failed_precondition_check(name, "Missing", [column])
            continue
        rate = defects.rate(count)
        within_tolerance = (
            rate is not None
            and round(abs(rate - expected_rate), 15) <= MISSING_RATE_TOLERANCE
        )
        status = "passed" if within_tolerance else "warning"
        message = (
            f"{count:,} missing cells; about {expected_rate:.2%} of rows are expected"
        )
        yield Check(name, "Missing", status, "medium", [column], message, count, rate)
