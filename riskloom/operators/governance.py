"""Feature governance: the raw columns allowed in each model and the reasons for exclusions."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom import columns
from riskloom.operators.missingness import count_missing_values
from riskloom.sources.tables import create_local_table

STORED_RATIOS = (
    "loan_to_income_ratio",
    "debt_to_income_ratio",
    "credit_utilization_ratio",
)


class ColumnClassification(NamedTuple):
    """The governance classification of a column."""

    role: str
    leakage_risk: str
    reason: str


COLUMN_CLASSIFICATIONS = {
    (columns.TARGET_COLUMN,): ColumnClassification(
        "target", "not_feature", "It is the outcome to be predicted."
    ),
    (columns.ID_COLUMN,): ColumnClassification(
        "identifier", "not_feature", "A model would only memorise it."
    ),
    columns.LEAKAGE_FEATURES: ColumnClassification(
        "potential_post_underwriting",
        "high",
        "Underwriting sets it after judging the risk.",
    ),
    columns.AUDIT_ONLY_FEATURES: ColumnClassification(
        "audit_only_sensitive_or_proxy",
        "policy_review",
        "It is sensitive or a proxy for something that is.",
    ),
    columns.REDUNDANT_FEATURES: ColumnClassification(
        "redundant_derived_feature", "redundancy_review", "It repeats a primary ratio."
    ),
    STORED_RATIOS: ColumnClassification(
        "derived_feature", "low", "It follows from amounts known at application."
    ),
}
DEFAULT_CLASSIFICATION = ColumnClassification(
    "application_time_feature", "low", "It is known at application."
)

# Leakage risk levels allowed in each feature set.
FEATURE_SETS = {
    "primary": ("low",),
    "extended": ("low", "high"),
    "audit_only": ("policy_review",),
}


def classify_column(column: str) -> ColumnClassification:
    """Return a column's classification, defaulting to an application-time feature if no rule matches."""
    return next(
        (
            classification
            for names, classification in COLUMN_CLASSIFICATIONS.items()
            if column in names
        ),
        DEFAULT_CLASSIFICATION,
    )


def build_feature_sets(column_names: Iterable[str] = columns.DATA_COLUMNS) -> dict:
    """Return the primary, extended and audit-only feature sets, with the reason for each exclusion from primary."""
    classifications = {name: classify_column(name) for name in column_names}
    feature_sets = {
        set_name: [
            name
            for name, classification in classifications.items()
            if classification.leakage_risk in allowed_risks
        ]
        for set_name, allowed_risks in FEATURE_SETS.items()
    }
    columns.reject_forbidden_columns(feature_sets["primary"])
    excluded = {
        name: classification.reason
        for name, classification in classifications.items()
        if name not in feature_sets["primary"]
    }
    return {**feature_sets, "excluded_from_primary": excluded}


def review_columns(applicants: DataFrame) -> DataFrame:
    """Return one row per data column with its classification, feature set membership and missing rate."""
    feature_sets = build_feature_sets()
    classifications = create_local_table(
        applicants.sparkSession,
        [
            (
                c,
                *classify_column(c),
                *(c in feature_sets[set_name] for set_name in FEATURE_SETS),
            )
            for c in columns.DATA_COLUMNS
        ],
        "column_name string, role string, leakage_risk string, reason string, "
        + ", ".join(f"include_{set_name} boolean" for set_name in FEATURE_SETS),
    )
    return classifications.join(count_missing_values(applicants), "column_name").drop(
        "missing_count"
    )
