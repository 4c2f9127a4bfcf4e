"""Cleaning and feature engineering, implemented as projections shared by training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import (
    PRIMARY_FEATURES,
    find_duplicate_names,
    reject_forbidden_columns,
    require_columns,
)
from riskloom.errors import CheckFailed
from riskloom.functions.rules import is_invalid_age, is_invalid_employment
from riskloom.functions.sql import to_columns, to_named_columns
from riskloom.functions.values import finite, missing_as_null
from riskloom.settings import Cleaning

MISSING_FLAGS = {column: f"{column}_missing_flag" for column in PRIMARY_FEATURES}
MISSING_FLAG = MISSING_FLAGS["person_emp_length"]

# Derived features, grouped by the stage in which they are added.
RATIOS = {
    "existing_debt_to_income_ratio": "try_divide(other_debt, person_income)",
    "loan_amount_per_month": "try_divide(loan_amnt, loan_term_months)",
}
FLAGS = {
    "high_loan_to_income_flag": ("loan_to_income_ratio", ">= 0.35D"),
    "high_debt_to_income_flag": ("debt_to_income_ratio", ">= 0.40D"),
    "high_existing_debt_to_income_flag": ("existing_debt_to_income_ratio", ">= 0.30D"),
    "previous_default_flag": ("cb_person_default_on_file", "= 'Y'"),
    "past_delinquency_flag": ("past_delinquencies", "> 0"),
    "thin_credit_history_flag": ("cb_person_cred_hist_length", "<= 2"),
    "high_credit_utilization_flag": ("credit_utilization_ratio", ">= 0.80D"),
}
INTERACTIONS = {
    "loan_to_income_x_previous_default": "loan_to_income_ratio * previous_default_flag",
    "debt_to_income_x_past_delinquency": "debt_to_income_ratio * past_delinquency_flag",
    "credit_history_x_credit_utilization": "cb_person_cred_hist_length * credit_utilization_ratio",
}
MODEL_FEATURES = (*PRIMARY_FEATURES, MISSING_FLAG, *RATIOS, *FLAGS, *INTERACTIONS)

# Maps each stored income ratio to its fallback column and the columns summed in its numerator.
FALLBACK_RATIOS = {
    "loan_to_income_ratio": ("loan_to_income_ratio_fe", ("loan_amnt",)),
    "debt_to_income_ratio": ("total_debt_to_income_ratio", ("other_debt", "loan_amnt")),
}


def _flag_expr(column: str, condition: str) -> str:
    return f"IF({column} {condition}, 1, 0)"


def _missing_flag_exprs(config: Cleaning) -> dict[str, str]:
    return {
        MISSING_FLAGS[c]: _flag_expr(c, "IS NULL")
        for c in ("person_emp_length", *config.also_flag_missing)
    }


def model_features(config: Cleaning) -> tuple[str, ...]:
    """Return the 31 model features plus any additional missing-value flags."""
    return tuple(dict.fromkeys([*MODEL_FEATURES, *_missing_flag_exprs(config)]))


def clean_applicants(applicants: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Replace missing and invalid primary feature values with null.

    Missing-value flags are computed first, so they distinguish missing values from invalid ones. Age is
    cleaned before employment length, so an invalid age does not constrain the employment length.
    """
    require_columns(applicants.columns, PRIMARY_FEATURES)
    return (
        missing_as_null(applicants, PRIMARY_FEATURES)
        .withColumns(
            to_named_columns(
                **_missing_flag_exprs(config),
                person_age=f"IF({is_invalid_age(config)}, NULL, person_age)",
            )
        )
        .withColumns(
            to_named_columns(
                person_emp_length=f"IF({is_invalid_employment(config)}, NULL, person_emp_length)"
            )
        )
    )


def build_features(
    applicants: DataFrame,
    passthrough: Sequence[str] = (),
    config: Cleaning = Cleaning(),
) -> DataFrame:
    """Return the ``passthrough`` columns and the model features. Results that overflow become null."""
    return (
        clean_applicants(applicants, config)
        .selectExpr(
            *passthrough,
            *PRIMARY_FEATURES,
            *_missing_flag_exprs(config),
            *(f"{finite(v)} AS {k}" for k, v in RATIOS.items()),
        )
        .selectExpr(
            "*", *(f"{_flag_expr(*rule)} AS {name}" for name, rule in FLAGS.items())
        )
        .selectExpr(
            "*",
            *(f"{finite(product)} AS {name}" for name, product in INTERACTIONS.items()),
        )
    )


def validate_features(
    applicants: DataFrame, features_df: DataFrame, passthrough: Sequence[str] = ()
) -> None:
    """Raise if the feature table has duplicate or forbidden columns, a changed row count or non-finite values."""
    if duplicate_names := find_duplicate_names(features_df.columns):
        raise CheckFailed(f"doubled features: {', '.join(duplicate_names)}")
    feature_dtypes = {
        name: dtype for name, dtype in features_df.dtypes if name not in passthrough
    }
    reject_forbidden_columns(feature_dtypes)
    has_non_finite = " OR ".join(
        f"abs({c}) >= double('inf')"
        for c, dtype in feature_dtypes.items()
        if dtype == "double"
    )
    row_count, non_finite_count = features_df.agg(
        *to_columns("count(*)", f"count_if({has_non_finite})")
    ).first()
    if row_count != applicants.count():
        raise CheckFailed("feature engineering changed the number of rows")
    if non_finite_count:
        raise CheckFailed(f"{non_finite_count} rows hold a non-finite feature")


def add_missing_ratios(applicants: DataFrame) -> DataFrame:
    """Derive any income ratio missing from the source, and flag high loan-to-income ratios."""
    derived_exprs, resolved_columns = {}, {}
    for stored_column, (fallback_column, amount_columns) in FALLBACK_RATIOS.items():
        resolved_columns[stored_column] = (
            stored_column if stored_column in applicants.columns else fallback_column
        )
        if stored_column not in applicants.columns:
            require_columns(applicants.columns, [*amount_columns, "person_income"])
            derived_exprs[fallback_column] = finite(
                f"try_divide({' + '.join(amount_columns)}, {finite('person_income')})"
            )
    ratio_column, condition = FLAGS["high_loan_to_income_flag"]
    flag = _flag_expr(finite(resolved_columns[ratio_column]), condition)
    return applicants.withColumns(to_named_columns(**derived_exprs)).withColumns(
        to_named_columns(high_loan_to_income_flag=flag)
    )
