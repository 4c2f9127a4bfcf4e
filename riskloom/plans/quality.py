"""Data quality jobs for the applicant history: validation, auditing and feature governance."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import DATA_COLUMNS, require_columns
from riskloom.errors import CheckFailed
from riskloom.operators import audit, census, duplicates, governance, missingness
from riskloom.operators.validation import ValidationReport, validate
from riskloom.settings import Cleaning
from riskloom.sources import files
from riskloom.sources.tables import (
    read_dataset,
    read_history,
    read_table,
    store,
    store_all,
    table_path,
)
from riskloom.sources.workspace import run_folder


def run_validation(
    spark: SparkSession, path: str, report_path: str, limits: Cleaning = Cleaning()
) -> ValidationReport:
    """Validate a raw CSV or Parquet dataset and write the JSON report."""
    report = validate(read_dataset(spark, path), limits)
    files.write_json(spark, report_path, {"input": path, **report.document()})
    return report


def run_audit(applicants: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the audit ``findings``, most severe first, and their ``rollup`` by category."""
    require_columns(applicants.columns, DATA_COLUMNS)
    findings_df = audit.build_findings(applicants.select(*DATA_COLUMNS))
    tables = store_all(
        {"findings": findings_df, "rollup": audit.summarize_findings(findings_df)},
        output_dir,
    )
    if {row.category for row in tables["rollup"].collect()} != set(
        audit.RECOMMENDATIONS
    ):
        raise CheckFailed("the audit does not cover every category")
    return tables


def run_governance_review(applicants: DataFrame, output_dir: str) -> DataFrame:
    """Write each feature set's column list, then save and return the governance decision for each column."""
    require_columns(applicants.columns, DATA_COLUMNS)
    files.write_json(
        applicants.sparkSession,
        f"{output_dir}/feature_sets.json",
        governance.build_feature_sets(),
    )
    return store(governance.review_columns(applicants), f"{output_dir}/column_review")


def validate_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the fifteen validation checks that gate downstream jobs."""
    report_path = f"{run_folder(spark, 'validation')}/report.json"
    checks_df = run_validation(
        spark, table_path(data_dir, "loan_applicants"), report_path
    ).table(spark)
    return checks_df.select(
        "check_name", "status", "severity", "affected_rows", "affected_rate"
    )


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality audit and return its findings with their severities."""
    tables = run_audit(read_history(spark, data_dir), run_folder(spark, "audit"))
    return tables["findings"].drop("priority", "recommendation")


def feature_governance_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are allowed in the primary and extended models and which are audit-only."""
    return run_governance_review(
        read_history(spark, data_dir), run_folder(spark, "governance")
    ).drop("reason")


def dataset_health_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of dataset size, duplicates, missing values and class balance."""
    return census.summarize_data_quality(read_history(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's inferred type, missing values, exact cardinality and sample values."""
    return census.profile_schema(
        census.compute_column_stats(read_history(spark, data_dir))
    )


def data_dictionary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the data dictionary with column statistics and write unmatched entries separately."""
    dictionary_df = read_table(spark, data_dir, "column_dictionary")
    store(
        census.find_unmatched_entries(dictionary_df),
        f"{run_folder(spark, 'dictionary')}/unmatched_entries",
    )
    return census.build_dictionary_report(
        census.compute_column_stats(read_history(spark, data_dir)), dictionary_df
    )


def encoded_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder strings that represent missing values in each column."""
    return audit.find_placeholder_tokens(read_history(spark, data_dir))


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of records that are identical in every data column."""
    return duplicates.find_duplicate_records(read_history(spark, data_dir))


def duplicate_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate client IDs, distinguishing exact duplicates from conflicting records."""
    return duplicates.find_duplicate_client_ids(read_history(spark, data_dir))


def rule_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants with an invalid age or employment length, for correction at the source."""
    return audit.find_rule_violations(read_history(spark, data_dir))


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows affected by each range or tail rule, to help decide whether to keep, clip or drop outliers."""
    return audit.compute_outlier_impact(read_history(spark, data_dir))


def missing_value_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by missingness and propose a treatment for each."""
    return missingness.build_treatment_plan(read_history(spark, data_dir))


def missing_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing employment lengths and interest rates by customer segment."""
    return missingness.summarize_by_segment(read_history(spark, data_dir))
