"""Missing-value analysis: missing rates, association with default and imputation plans."""

from pyspark.sql import DataFrame

from riskloom.columns import (
    DATA_COLUMNS,
    FEATURES,
    LEAKAGE_FEATURES,
    PRIMARY_FEATURES,
    TEXT_FEATURES,
)
from riskloom.functions.rules import EXPECTED_MISSING_RATES, HAS_VALID_LABEL
from riskloom.functions.sql import (
    array,
    explode_records,
    case_by_value,
    to_columns,
    label_by_threshold,
    number,
    is_in,
    text,
)
from riskloom.functions.values import finite, missing_as_null, fill_missing_label
from riskloom.operators.distribution import Distribution, median
from riskloom.operators.reshape import unpivot_numeric

PLAN_TOLERANCE = 0.002
INDICATOR_MIN_MISSING_RATE = 0.01
SIGNAL_CLASSES = {"strong": 0.05, "moderate": 0.02}
SEGMENTS = (
    ("person_emp_length", "person_home_ownership"),
    ("person_emp_length", "loan_intent"),
    ("loan_int_rate", "loan_intent"),
    ("loan_int_rate", "loan_grade"),
)
COMPARED_MEDIANS = {
    "person_age": "median_age",
    "person_income": "median_income",
    "loan_amnt": "median_amount",
}


def count_missing_values(applicants: DataFrame) -> DataFrame:
    """Compute ``missing_count`` and ``missing_rate`` for every data column in a single aggregation."""
    count_exprs = [f"count_if({column} IS NULL) AS {column}" for column in DATA_COLUMNS]
    return (
        missing_as_null(applicants)
        .selectExpr("count(*) AS row_count", *count_exprs)
        .unpivot("row_count", None, "column_name", "missing_count")
        .selectExpr(
            "column_name",
            "missing_count",
            "try_divide(missing_count, row_count) AS missing_rate",
        )
    )


def build_treatment_plan(applicants: DataFrame) -> DataFrame:
    """Rank columns by missing count, compare with expected rates and choose how to impute model features."""
    expected_rate = case_by_value(
        "column_name", {k: number(v) for k, v in EXPECTED_MISSING_RATES.items()}
    )
    needs_imputation = f"(missing_count > 0 AND {is_in('column_name', PRIMARY_FEATURES + LEAKAGE_FEATURES)})"
    imputation_method = f"IF({is_in('column_name', TEXT_FEATURES)}, 'explicit_missing_category', 'median')"
    return count_missing_values(applicants).selectExpr(
        "*",
        "row_number() OVER (ORDER BY missing_count DESC, column_name) AS missing_rank",
        f"missing_rate - {expected_rate} AS delta_vs_plan",
        f"""CASE round(abs(missing_rate - {expected_rate}), 15) <= {number(PLAN_TOLERANCE)}
            WHEN true THEN 'match_plan' WHEN false THEN 'review_delta' END AS plan_status""",
        f"IF({needs_imputation}, {imputation_method}, NULL) AS treatment",
        f"{needs_imputation} AND (missing_rate >= {number(INDICATOR_MIN_MISSING_RATE)} OR {expected_rate} IS NOT NULL) AS add_indicator",
    )


def summarize_by_segment(applicants: DataFrame, pairs=SEGMENTS) -> DataFrame:
    """Compute missingness and the observed median per segment for each (feature, segment column) pair."""
    unpivot_expr = explode_records(
        {
            "feature": text(feature),
            "segment_column": text(column),
            "segment": fill_missing_label(column),
            "value": finite(feature),
        }
        for feature, column in pairs
    )
    distribution = Distribution.of(
        applicants.selectExpr(unpivot_expr),
        ["feature", "segment_column", "segment"],
        "value",
    )
    return distribution.describe(
        "sum(n) AS row_count",
        "sum(n) - max(n_total) AS missing_count",
        "(sum(n) - max(n_total)) / sum(n) AS missing_rate",
        f"{median('value')} AS observed_median",
    )


def compute_missingness_signal(applicants: DataFrame) -> DataFrame:
    """Compare applicants with and without a value, returning two rows per feature with missing values.

    Rows are pre-aggregated by a missingness bitmask with one bit per feature, so only the aggregated
    counts, not the applicant rows, are exploded per feature.
    """
    bitmask_expr = " + ".join(
        f"IF({feature} IS NULL, {2**bit}L, 0L)" for bit, feature in enumerate(FEATURES)
    )
    bitmask_df = missing_as_null(applicants).selectExpr(
        *COMPARED_MEDIANS, "loan_status", f"{bitmask_expr} AS gaps"
    )
    counts_df = (
        unpivot_numeric(bitmask_df, list(COMPARED_MEDIANS), ["gaps", "loan_status"])
        .withColumnRenamed("feature", "compared")
        .groupBy("compared", "value", "gaps")
        .agg(
            *to_columns(
                "count(*) AS n",
                f"count_if({HAS_VALID_LABEL}) AS labelled",
                "count_if(loan_status = 1) AS bads",
            )
        )
        .selectExpr("*", f"posexplode({array(map(text, FEATURES))}) AS (bit, feature)")
        .selectExpr("*", "getbit(gaps, bit) = 1 AS is_missing")
    )
    sum_exprs = {"n": "sum(n)", "labelled": "sum(labelled)", "bads": "sum(bads)"}
    group_stats_df = Distribution.of(
        counts_df, ["feature", "is_missing", "compared"], "value", **sum_exprs
    ).describe(
        "sum(n) AS n",
        "try_divide(sum(bads), sum(labelled)) AS rate",
        f"{median('value')} AS middle",
    )

    def group_stat_expr(is_missing, column, condition="true"):
        return f"max(IF(is_missing = {is_missing} AND {condition}, {column}, NULL))"

    row_counts = {
        is_missing: f"coalesce({group_stat_expr(is_missing, 'n')}, 0)"
        for is_missing in ("true", "false")
    }
    group_records = (
        {
            "is_missing": is_missing,
            "row_count": count,
            "row_share": f"{count} / ({' + '.join(row_counts.values())})",
            **{
                name: group_stat_expr(is_missing, "middle", f"compared = {text(c)}")
                for c, name in COMPARED_MEDIANS.items()
            },
            "default_rate": group_stat_expr(is_missing, "rate"),
            "default_rate_delta": f"{group_stat_expr('true', 'rate')} - {group_stat_expr('false', 'rate')}",
        }
        for is_missing, count in row_counts.items()
    )
    return (
        group_stats_df.groupBy("feature")
        .agg(
            *to_columns(
                "bool_or(is_missing) AS has_gaps", explode_records(group_records)
            )
        )
        .filter("has_gaps")
        .drop("has_gaps")
        .selectExpr(
            "*",
            f"{label_by_threshold('abs(default_rate_delta)', SIGNAL_CLASSES, 'weak')} AS signal_class",
        )
    )
