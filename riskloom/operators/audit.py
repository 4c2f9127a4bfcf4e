"""Data quality audit of the raw historical data: findings, affected rows and recommended fixes."""

from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.columns import (
    ID_COLUMN,
    LEAKAGE_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from riskloom.functions import rules
from riskloom.functions.sql import (
    array,
    explode_records,
    to_columns,
    number,
    is_in,
    text,
)
from riskloom.functions.values import (
    REVIEW_TOKENS,
    missing_as_null,
    normalize_text,
    is_placeholder,
)
from riskloom.operators.distribution import Distribution, quantile
from riskloom.operators.reshape import unpivot_numeric
from riskloom.operators.validation import count_defects
from riskloom.sources.tables import create_local_table

SEVERITIES = ("high", "medium", "low")
MISSING_RATE_SEVERITY = {"high": 0.10, "medium": 0.02, "low": 0.0}
RECOMMENDATIONS = {
    "Missing": "Fill from training rows only, and add an indicator where the gap predicts default.",
    "Invalid": "Agree with the source which texts mean 'not given' and deliver them as nulls.",
    "Duplicate": "Trace the repeats to their source before a split puts them on both sides.",
    "Range violation": "Have the listed rows corrected at the source.",
    "Outlier": "Treat the value as missing; clipping it would invent one.",
    "Potential leakage": "Keep out of primary models until it is shown to be known at application.",
}

POSITIVE_AMOUNTS = ("person_income", "loan_amnt", "loan_int_rate")
NON_NEGATIVE_RATIOS = (
    "loan_percent_income",
    "loan_to_income_ratio",
    "debt_to_income_ratio",
    "credit_utilization_ratio",
)
LONG_TAILED_FEATURES = ("person_income", "loan_amnt")
# Each entry is (rule name, feature, SQL condition matching the rows that violate the rule).
RANGE_RULES = (
    ("out_of_range", "person_age", rules.INVALID_AGE),
    ("out_of_range", "credit_utilization_ratio", rules.INVALID_UTILIZATION),
    ("inconsistent_with_age", "person_emp_length", rules.EMPLOYMENT_AGE_MISMATCH),
    *(("not_positive", feature, f"{feature} <= 0") for feature in POSITIVE_AMOUNTS),
    *(("negative", feature, f"{feature} < 0") for feature in NON_NEGATIVE_RATIOS),
)


def build_findings(applicants: DataFrame) -> DataFrame:
    """Return the audit findings, each with a recommendation; ``priority`` 1 is the most severe."""
    defects = count_defects(applicants)

    def filter_nonzero(counts):
        return {column: count for column, count in counts.items() if count} or {"-": 0}

    def get_severity(count):
        return next(
            k
            for k, min_rate in MISSING_RATE_SEVERITY.items()
            if (defects.rate(count) or 0) >= min_rate
        )

    def make_finding(category, subject, count, severity):
        status = {0: "passed", None: "deferred_to_leakage_audit"}.get(count, "open")
        assessment = (
            ("low", status, "None needed.")
            if count == 0
            else (severity, status, RECOMMENDATIONS[category])
        )
        return category, subject, count, defects.rate(count), *assessment

    findings = [
        *(
            make_finding("Missing", c, n, get_severity(n))
            for c, n in filter_nonzero(defects.missing).items()
        ),
        *(
            make_finding("Invalid", c, n, "medium")
            for c, n in filter_nonzero(defects.stand_ins).items()
        ),
        make_finding(
            "Duplicate", "rows", defects.violations["repeated_records"], "medium"
        ),
        make_finding(
            "Duplicate", ID_COLUMN, defects.violations["repeated_ids"], "high"
        ),
        *(
            make_finding(category, column, defects.violations[rule], "medium")
            for category in ("Range violation", "Outlier")
            for column, rule in (
                ("person_age", "age"),
                ("person_emp_length", "employment_at_valid_age"),
            )
        ),
        *(
            make_finding("Potential leakage", column, None, "high")
            for column in LEAKAGE_FEATURES
        ),
    ]
    schema = (
        "category string, subject string, affected_rows bigint, affected_rate double, "
        "severity string, status string, recommendation string"
    )
    order_by = f"array_position({array(map(text, SEVERITIES))}, severity), affected_rows DESC, category, subject"
    findings_df = create_local_table(
        applicants.sparkSession, findings, schema
    ).coalesce(1)
    return findings_df.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS priority", "*"
    )


def summarize_findings(findings_df: DataFrame) -> DataFrame:
    """Count the findings in each category, and how many of them did not pass."""
    return findings_df.groupBy("category").agg(
        *to_columns(
            "count(*) AS findings", "count_if(status != 'passed') AS unpassed_findings"
        )
    )


def find_placeholder_tokens(applicants: DataFrame) -> DataFrame:
    """Count missing-value placeholders per string column. Other values are filtered out before the shuffle."""
    return (
        applicants.unpivot([], [ID_COLUMN, *TEXT_FEATURES], "column_name", "value")
        .filter(is_placeholder("value"))
        .selectExpr("column_name", f"{normalize_text('value')} AS token")
        .groupBy("column_name", "token")
        .agg(
            *to_columns(
                "count(*) AS row_count",
                f"try_divide(count(*), {applicants.count()}) AS row_share",
            )
        )
        .selectExpr("*", f"{is_in('token', REVIEW_TOKENS)} AS needs_review")
    )


def find_rule_violations(applicants: DataFrame) -> DataFrame:
    """Return one row per applicant and triggered age or employment rule."""
    conditions = {
        "age_range": rules.INVALID_AGE,
        "employment_vs_age": rules.EMPLOYMENT_AGE_MISMATCH,
        "employment_not_evaluable": f"{rules.INVALID_AGE} AND person_emp_length IS NOT NULL",
    }
    rule_names = array(
        f"IF({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    max_employment_years = (
        f"IF(rule_name = 'employment_vs_age', {rules.MAX_EMPLOYMENT_YEARS}, NULL)"
    )
    value_cols = ["person_age", "person_emp_length"]
    return (
        missing_as_null(applicants, value_cols)
        .filter(" OR ".join(conditions.values()))
        .selectExpr(
            "row_id", f"explode({rule_names}) AS rule_name", ID_COLUMN, *value_cols
        )
        .filter("rule_name IS NOT NULL")
        .selectExpr(
            "*",
            f"{max_employment_years} AS years_possible_to_work",
            f"person_emp_length - {max_employment_years} AS years_over_limit",
        )
    )


def compute_rule_impact(applicants: DataFrame, rule_specs=RANGE_RULES) -> DataFrame:
    """Compute the count, share and default rate of the rows violating each rule, in a single aggregation."""
    impacts = (
        {
            "rule_name": text(name),
            "feature": text(feature),
            "affected_rows": f"count_if({condition})",
            "affected_rate": f"try_divide(count_if({condition}), count(*))",
            "default_rate": f"avg(IF({condition} AND {rules.HAS_VALID_LABEL}, loan_status, NULL))",
        }
        for name, feature, condition in rule_specs
    )
    return missing_as_null(applicants, NUMERIC_FEATURES).selectExpr(
        explode_records(impacts)
    )


def compute_outlier_impact(applicants: DataFrame) -> DataFrame:
    """Run ``compute_rule_impact`` for the range rules and for values above the exact 99th percentile."""
    distribution = Distribution.of(
        unpivot_numeric(applicants, LONG_TAILED_FEATURES), ["feature"], "value"
    )
    p99 = dict(
        distribution.describe(quantile("value", Fraction(99, 100)), parts=100)
        .dropna()
        .collect()
    )
    tail_rules = [
        (
            "above_p99",
            feature,
            f"{feature} > {number(p99[feature])}" if feature in p99 else "false",
        )
        for feature in LONG_TAILED_FEATURES
    ]
    return compute_rule_impact(applicants, [*RANGE_RULES, *tail_rules])
