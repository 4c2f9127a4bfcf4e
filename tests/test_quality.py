"""Tests for validation, audit and governance on small synthetic loan histories."""

import json

import pytest

from riskloom.cli import main
from riskloom.columns import (
    AUDIT_ONLY_FEATURES,
    DATA_COLUMNS,
    LEAKAGE_FEATURES,
    PRIMARY_FEATURES,
)
from riskloom.errors import CheckFailed, InputError
from riskloom.operators import census, duplicates
from riskloom.operators.validation import validate
from riskloom.plans import quality
from riskloom.sources.tables import read_dataset, create_local_table
from tests.support import APPLICANT, INF, NAN, collect_by_key, column, make_history


def get_checks_by_name(df):
    return {check.check_name: check for check in validate(df).checks}


def write_csv(path, *overrides, names=DATA_COLUMNS):
    rows = [
        APPLICANT | {"client_id": f"C{i}"} | override
        for i, override in enumerate(overrides)
    ]
    lines = [
        ",".join(names),
        *(",".join(str(row[name]) for name in names) for row in rows),
    ]
    path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    return str(path)


def test_range_checks_are_inclusive_and_ignore_missing_values(spark):
    ages = [{"person_age": age} for age in (19.0, 20.0, 100.0, 101.0, NAN, INF, None)]
    emp_lengths = [{"person_emp_length": length} for length in (16.0, 16.5, -1.0, NAN)]
    utilization_ratios = [
        {"credit_utilization_ratio": ratio} for ratio in (0.0, 1.0, 1.01, -INF)
    ]
    checks = get_checks_by_name(
        make_history(spark, *ages, *emp_lengths, *utilization_ratios)
    )
    assert len(checks) == 15
    assert checks["person_age_range"].affected_rows == 2
    assert checks["person_emp_length_vs_age"].affected_rows == 2
    assert checks["credit_utilization_ratio_range"].affected_rows == 1
    assert checks["unexpected_missing_columns"].affected_columns == [
        "person_age",
        "credit_utilization_ratio",
    ]
    assert (checks["target_domain"].status, checks["duplicate_rows"].severity) == (
        "passed",
        "low",
    )


def test_validation_uses_cleaning_rules_from_settings_file(spark, tmp_path):
    input_path = write_csv(
        tmp_path / "history.csv",
        {"person_age": 19.0, "person_emp_length": 2.0},
        {"person_age": 95.0},
    )
    settings_path = tmp_path / "settings.toml"
    report_path = tmp_path / "report.json"
    settings_path.write_text("[cleaning]\nmin_age = 18\nmin_working_age = 18\n")
    main(
        [
            "validate",
            "--input",
            input_path,
            "--output",
            str(report_path),
            "--settings",
            str(settings_path),
        ]
    )
    affected_rows = {
        check["check_name"]: check["affected_rows"]
        for check in json.loads(report_path.read_text())["checks"]
    }
    assert (
        affected_rows["person_age_range"],
        affected_rows["person_emp_length_vs_age"],
    ) == (0, 1)


def test_invalid_labels_fail_validation(spark):
    report = validate(
        make_history(spark, {}, {"loan_status": 2}, {"loan_status": None})
    )
    assert report.exit_code() == 1
    with pytest.raises(CheckFailed, match="target_domain: 2"):
        report.raise_on_failure()


def test_missing_and_extra_columns_fail_without_stopping_other_checks(spark):
    checks = get_checks_by_name(
        make_history(spark, {}, {})
        .drop("loan_status", "client_id")
        .selectExpr("*", "1 AS `odd.name`")
    )
    assert checks["schema_expected_columns"].affected_columns == [
        "client_id",
        "loan_status",
        "odd.name",
    ]
    assert {name for name, check in checks.items() if check.status == "failed"} == {
        "schema_expected_columns",
        "required_column_loan_status",
        "required_column_client_id",
        "duplicate_client_id",
        "target_domain",
    }
    assert checks["duplicate_rows"].affected_rows == 1


def test_validate_command_reads_csv_writes_report_and_sets_exit_code(spark, tmp_path):
    valid_path = write_csv(
        tmp_path / "sound.csv", {}, {"loan_status": "1.0", "person_income": "many"}
    )
    invalid_path = write_csv(tmp_path / "broken.csv", {}, {"loan_status": "0.5"})
    assert (
        main(["validate", "--input", valid_path, "--output", f"{tmp_path}/a.json"]) == 0
    )
    assert (
        main(
            [
                "validate",
                "--input",
                valid_path,
                "--output",
                f"{tmp_path}/b.json",
                "--fail-on-warning",
            ]
        )
        == 2
    )
    assert (
        main(["validate", "--input", invalid_path, "--output", f"{tmp_path}/c.json"])
        == 1
    )
    report = json.loads((tmp_path / "a.json").read_text())
    assert report["status_counts"] == {
        "passed": 10,
        "warning": 3,
        "watchlist": 2,
        "failed": 0,
    }
    assert {"category", "affected_columns", "message"} <= set(report["checks"][0])


def test_duplicate_csv_column_fails_schema_check(spark, tmp_path):
    path = write_csv(tmp_path / "doubled.csv", {}, names=[*DATA_COLUMNS, "gender"])
    check = get_checks_by_name(read_dataset(spark, path))["schema_expected_columns"]
    assert (check.status, check.affected_columns) == ("failed", ["gender"])


def test_rejects_missing_path_unsupported_format_and_existing_output(spark, tmp_path):
    (tmp_path / "book.xlsx").write_text("made up")
    with pytest.raises(InputError, match="not found"):
        read_dataset(spark, f"{tmp_path}/nothing.csv")
    with pytest.raises(InputError, match="unsupported format"):
        read_dataset(spark, f"{tmp_path}/book.xlsx")
    with pytest.raises(InputError, match="already exists"):
        quality.run_validation(
            spark, write_csv(tmp_path / "rows.csv", {}), f"{tmp_path}/book.xlsx"
        )
    assert (tmp_path / "book.xlsx").read_text() == "made up"


def test_duplicate_detection_normalizes_missing_values_and_respects_column_boundaries(
    spark,
):
    overrides = [
        {"person_age": NAN, "city": "", "other_debt": 0.0},
        {"person_age": None, "city": None, "other_debt": -0.0},
        {"state": "x", "city": None},
        {"state": None, "city": "x"},
        {"state": "ab", "city": "c"},
        {"state": "a", "city": "bc"},
    ]
    applicants_df = make_history(
        spark, *(override | {"client_id": "same"} for override in overrides)
    )
    assert duplicates.find_duplicate_records(applicants_df).collect() == [
        (1, "same", 2)
    ]
    assert duplicates.find_duplicate_client_ids(applicants_df).collect() == [
        ("same", 6, 1.0, 1, 5)
    ]


def test_clean_history_passes_all_audit_categories_except_leakage(spark, tmp_path):
    outputs = quality.run_audit(make_history(spark, {}, {}), str(tmp_path))
    assert (
        column(outputs["findings"], "severity", "priority")
        == ["high"] * 2 + ["low"] * 8
    )
    assert (
        collect_by_key(outputs["findings"], "category", "subject")[
            "Missing", "-"
        ].status
        == "passed"
    )
    issue_counts = {
        row.category: row.unpassed_findings for row in outputs["rollup"].collect()
    }
    assert issue_counts.pop("Potential leakage") == 2
    assert list(issue_counts.values()) == [0] * 5


def test_governance_writes_feature_sets_with_exclusion_reasons(spark, tmp_path):
    quality.run_governance_review(make_history(spark, {}), str(tmp_path))
    feature_sets = json.loads((tmp_path / "feature_sets.json").read_text())
    assert set(feature_sets["primary"]) == set(PRIMARY_FEATURES)
    assert set(feature_sets["extended"]) == {*PRIMARY_FEATURES, *LEAKAGE_FEATURES}
    assert set(feature_sets["audit_only"]) == set(AUDIT_ONLY_FEATURES)
    assert set(feature_sets["excluded_from_primary"]) == set(DATA_COLUMNS) - set(
        PRIMARY_FEATURES
    )


def test_data_dictionary_entries_match_by_exact_name(spark):
    rows = [("gender", "a"), ("Gender", "b"), (None, "c")]
    entries_df = create_local_table(
        spark, rows, "column_name string, description string"
    )
    assert column(
        census.find_unmatched_entries(entries_df), "column_name", "description"
    ) == ["Gender", None]
