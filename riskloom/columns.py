"""Applicant schema: column names, data types and permitted uses."""

from collections import Counter
from collections.abc import Iterable

from riskloom.errors import InputError

ID_COLUMN = "client_id"
TARGET_COLUMN = "loan_status"

# Data columns of the applicant history table, in schema order.
DATA_TYPES = {
    "client_id": "string",
    "person_age": "double",
    "person_income": "double",
    "person_home_ownership": "string",
    "person_emp_length": "double",
    "loan_intent": "string",
    "loan_grade": "string",
    "loan_amnt": "double",
    "loan_int_rate": "double",
    "loan_status": "int",
    "loan_percent_income": "double",
    "cb_person_default_on_file": "string",
    "open_accounts": "int",
    "gender": "string",
    "marital_status": "string",
    "education_level": "string",
    "country": "string",
    "state": "string",
    "city": "string",
    "city_latitude": "double",
    "city_longitude": "double",
    "employment_type": "string",
    "loan_term_months": "int",
    "credit_utilization_ratio": "double",
    "other_debt": "double",
    "cb_person_cred_hist_length": "int",
    "loan_to_income_ratio": "double",
    "debt_to_income_ratio": "double",
    "past_delinquencies": "int",
}

# Features available at application time, in model input order. Production models use no other raw inputs.
PRIMARY_FEATURES = (
    "person_age",
    "person_income",
    "person_home_ownership",
    "person_emp_length",
    "loan_intent",
    "loan_amnt",
    "cb_person_default_on_file",
    "cb_person_cred_hist_length",
    "marital_status",
    "education_level",
    "employment_type",
    "loan_term_months",
    "loan_to_income_ratio",
    "other_debt",
    "debt_to_income_ratio",
    "open_accounts",
    "credit_utilization_ratio",
    "past_delinquencies",
)
# Assigned during underwriting, so they would cause target leakage.
LEAKAGE_FEATURES = ("loan_grade", "loan_int_rate")
# Sensitive attributes and their geographic proxies.
AUDIT_ONLY_FEATURES = (
    "gender",
    "country",
    "state",
    "city",
    "city_latitude",
    "city_longitude",
)
# Alternative definitions of ratios already in PRIMARY_FEATURES.
REDUNDANT_FEATURES = (
    "loan_percent_income",
    "loan_to_income_ratio_fe",
    "total_debt_to_income_ratio",
)
FORBIDDEN_COLUMNS = (
    TARGET_COLUMN,
    ID_COLUMN,
    *LEAKAGE_FEATURES,
    *AUDIT_ONLY_FEATURES,
    *REDUNDANT_FEATURES,
)

DATA_COLUMNS = tuple(DATA_TYPES)
FEATURES = tuple(c for c in DATA_COLUMNS if c not in (ID_COLUMN, TARGET_COLUMN))
TEXT_FEATURES = tuple(c for c in FEATURES if DATA_TYPES[c] == "string")
NUMERIC_FEATURES = tuple(c for c in FEATURES if c not in TEXT_FEATURES)
PRIMARY_TEXT_FEATURES = tuple(c for c in PRIMARY_FEATURES if c in TEXT_FEATURES)
PRIMARY_NUMERIC_FEATURES = tuple(c for c in PRIMARY_FEATURES if c in NUMERIC_FEATURES)

OUTPUT_COLUMNS = ("pd", "credit_score", "risk_grade", "decision")
GRADES = ("A", "B", "C", "D", "E")
DECISIONS = ("APPROVE", "MANUAL_REVIEW", "REJECT")


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return a sorted list of the names that occur more than once."""
    return sorted(name for name, count in Counter(names).items() if count > 1)


def require_columns(available: list[str], required: Iterable[str]) -> None:
    """Raise ``InputError`` if a column name is duplicated or a required column is missing."""
    if duplicates := find_duplicate_names(available):
        raise InputError(f"doubled columns: {', '.join(duplicates)}")
    if missing := sorted(set(required) - set(available)):
        raise InputError(f"absent columns: {', '.join(missing)}")


def reject_forbidden_columns(names: Iterable[str], allowed: Iterable[str] = ()) -> None:
    """Raise ``InputError`` for columns that model governance forbids, unless they are listed in ``allowed``."""
    if forbidden := sorted(set(names) & set(FORBIDDEN_COLUMNS) - set(allowed)):
        raise InputError(f"forbidden columns: {', '.join(forbidden)}")
