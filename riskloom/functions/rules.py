"""Validation rules for applicant records.

Rules expect missing values to be null and then evaluate to null or false, so a missing value is never a violation.
"""

from riskloom.settings import Cleaning

# Known missing-value rates in the source data.
EXPECTED_MISSING_RATES = {"person_emp_length": 0.0275, "loan_int_rate": 0.0956}

HAS_VALID_LABEL = "loan_status IN (0, 1)"
VALID_PD = "pd BETWEEN 0D AND 1D"


def is_invalid_age(config: Cleaning) -> str:
    """Build a predicate for ages outside the configured range."""
    return f"(person_age < {config.min_age} OR person_age > {config.max_age})"


def max_employment_years(config: Cleaning) -> str:
    """Build an expression for the maximum possible employment length given the applicant's age."""
    return f"(person_age - {config.min_working_age})"


def is_invalid_employment(config: Cleaning) -> str:
    """Build a predicate for employment lengths that are negative or imply a start before the minimum working age."""
    return (
        f"(person_emp_length < 0 OR person_emp_length > {max_employment_years(config)})"
    )


def is_employment_age_mismatch(config: Cleaning) -> str:
    """Build an audit predicate that flags an invalid employment length only when the age is valid."""
    return f"(NOT {is_invalid_age(config)} AND {is_invalid_employment(config)})"


MAX_EMPLOYMENT_YEARS = max_employment_years(Cleaning())
INVALID_AGE = is_invalid_age(Cleaning())
INVALID_EMPLOYMENT = is_invalid_employment(Cleaning())
EMPLOYMENT_AGE_MISMATCH = is_employment_age_mismatch(Cleaning())
INVALID_UTILIZATION = "(credit_utilization_ratio < 0 OR credit_utilization_ratio > 1)"


def is_false_or_null(condition: str) -> str:
    """Build a predicate that is true when ``condition`` is false or null."""
    return f"(({condition}) IS NOT TRUE)"
