"""Test helpers for comparing results and building small input DataFrames."""

import io
import json
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from riskloom.columns import DATA_TYPES, PRIMARY_FEATURES
from riskloom.sources.tables import create_local_table

NAN, INF = float("nan"), float("inf")

# Synthetic applicant that passes every validation rule.
APPLICANT = {
    "client_id": "C1",
    "person_age": 30.0,
    "person_income": 50_000.0,
    "person_home_ownership": "RENT",
    "person_emp_length": 5.0,
    "loan_intent": "EDUCATION",
    "loan_grade": "B",
    "loan_amnt": 10_000.0,
    "loan_int_rate": 11.0,
    "loan_status": 0,
    "loan_percent_income": 0.2,
    "cb_person_default_on_file": "N",
    "open_accounts": 4,
    "gender": "Female",
    "marital_status": "Single",
    "education_level": "Bachelor",
    "country": "Northland",
    "state": "Upper",
    "city": "Midtown",
    "city_latitude": 10.5,
    "city_longitude": 20.25,
    "employment_type": "Full-time",
    "loan_term_months": 36,
    "credit_utilization_ratio": 0.4,
    "other_debt": 5_000.0,
    "cb_person_cred_hist_length": 6,
    "loan_to_income_ratio": 0.2,
    "debt_to_income_ratio": 0.3,
    "past_delinquencies": 0,
}
APPLICATION = {name: APPLICANT[name] for name in PRIMARY_FEATURES}


def make_history(spark, *overrides):
    """Build a loan history with one row per dict of APPLICANT overrides. Client IDs are unique by default."""
    rows = [
        (i, *(APPLICANT | {"client_id": f"C{i}"} | override).values())
        for i, override in enumerate(overrides, 1)
    ]
    return create_local_table(
        spark,
        rows,
        "row_id bigint, "
        + ", ".join(f"{c} {dtype}" for c, dtype in DATA_TYPES.items()),
    )


def make_scores(spark, **models):
    """Build a scores DataFrame from a (probabilities, labels) pair per model."""
    rows = [
        (key, pd, label)
        for key, (pds, labels) in models.items()
        for pd, label in zip(pds, labels, strict=True)
    ]
    return create_local_table(
        spark, rows, "model_key string, pd double, loan_status int"
    )


def collect_by_key(df, *key_cols):
    """Collect rows into a dict keyed by the given columns, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[c] for c in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df, name, order_by="row_id"):
    """Collect one column into a list, sorted by the `order_by` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def read_json_lines(directory):
    """Read the records from all JSON Lines part files in a directory."""
    return [
        json.loads(line)
        for part in Path(directory).glob("*.json")
        for line in part.read_bytes().splitlines()
    ]


def brute_force_metrics(pds, labels):
    """Compute ROC AUC, PR AUC, KS and Brier score directly from their definitions."""
    pds, labels = np.asarray(pds, float), np.asarray(labels)
    positives = pds[labels == 1]
    negatives = pds[labels == 0]
    return {
        "roc_auc": np.mean(
            [
                np.mean(value > negatives) + np.mean(value == negatives) / 2
                for value in positives
            ]
        ),
        "pr_auc": np.mean([labels[pds >= value].mean() for value in positives]),
        "ks": max(
            abs(np.mean(positives <= value) - np.mean(negatives <= value))
            for value in np.unique(pds)
        ),
        "brier": np.mean((pds - labels) ** 2),
    }


def fit_reference_logistic(features, labels, weights):
    """Return the intercept and coefficients that minimize weighted log loss plus the L2 penalty 0.5 * ||coef||^2."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    params = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ params))
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + penalty
        params -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ params
        )
    return params


def run_sql(data_dir, query):
    """Run a query in DuckDB, with a view for each Parquet table in `data_dir`, and return an Arrow table."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def _values_match(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows within float tolerance, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    for field in scalar_fields:
        assert (
            field.type == expected.schema.field(field.name).type
        ), f"the type of {field.name} differs"
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
