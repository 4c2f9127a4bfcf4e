"""Tests for feature engineering and preprocessing."""

import numpy as np
import pytest

from riskloom.errors import CheckFailed, InputError
from riskloom.operators import features
from riskloom.operators.preprocessing import Preprocessor, fit_preprocessors
from riskloom.plans.preparation import fit_on_labelled_rows, split_and_folds
from tests.support import INF, NAN, collect_by_key, column, make_history


def engineered(spark, *overrides):
    return features.build_features(make_history(spark, *overrides), ["row_id"])


def test_out_of_range_ages_become_null(spark):
    features_df = engineered(
        spark, *({"person_age": age} for age in (19.0, 20.0, 100.0, 101.0, 144.0))
    )
    assert column(features_df, "person_age") == [None, 20, 100, None, None]


def test_emp_length_is_flagged_before_cleaning_and_not_limited_by_invalid_age(spark):
    emp_lengths = [
        {"person_emp_length": years} for years in (None, NAN, 16.0, 20.0, -1.0)
    ]
    features_df = engineered(
        spark, *emp_lengths, {"person_age": 15.0, "person_emp_length": 20.0}
    )
    assert column(features_df, "person_emp_length") == [None, None, 16, None, None, 20]
    assert column(features_df, features.MISSING_FLAG) == [1, 1, 0, 0, 0, 0]


def test_flags_are_set_at_thresholds_and_zero_for_nulls(spark):
    values = {
        "loan_to_income_ratio": (0.349, 0.35, INF),
        "debt_to_income_ratio": (0.399, 0.4, NAN),
        "other_debt": (14_999.0, 15_000.0, None),
        "cb_person_default_on_file": ("y", "Y", None),
        "past_delinquencies": (0, 1, None),
        "cb_person_cred_hist_length": (3, 2, None),
        "credit_utilization_ratio": (0.799, 0.8, None),
    }
    rows = collect_by_key(
        engineered(spark, *(dict(zip(values, case)) for case in zip(*values.values()))),
        "row_id",
    )
    assert [
        {rows[row_id][flag] for flag in features.FLAGS} for row_id in (1, 2, 3)
    ] == [{0}, {1}, {0}]
    assert [rows[2][name] for name in features.INTERACTIONS] == [0.35, 0.4, 1.6]
    assert [rows[3][name] for name in features.INTERACTIONS] == [None] * 3


def test_ratios_are_never_infinite(spark):
    zero_denominators = {"person_income": 0.0, "loan_term_months": 0}
    features_df = engineered(
        spark, {"loan_term_months": 40}, zero_denominators, {"person_income": 1e-320}
    )
    assert column(features_df, "existing_debt_to_income_ratio") == [0.1, None, None]
    assert column(features_df, "loan_amount_per_month")[:2] == [250, None]


def test_feature_validation_rejects_invalid_data(spark):
    applicants_df = make_history(spark, {}, {})
    features_df = features.build_features(applicants_df)
    with pytest.raises(InputError, match="absent columns: other_debt"):
        features.build_features(applicants_df.drop("other_debt"))
    with pytest.raises(InputError, match="forbidden columns: loan_status"):
        features.validate_features(
            applicants_df, features.build_features(applicants_df, ["loan_status"])
        )
    with pytest.raises(CheckFailed, match="number of rows"):
        features.validate_features(applicants_df, features_df.union(features_df))
    with pytest.raises(CheckFailed, match="non-finite"):
        features.validate_features(
            applicants_df, features_df.selectExpr("*", "double('inf') AS ratio")
        )


def test_existing_ratio_is_not_recomputed(spark):
    source_df = make_history(spark, {"loan_to_income_ratio": 0.9}).drop(
        "debt_to_income_ratio"
    )
    row = features.add_missing_ratios(source_df).first()
    assert "loan_to_income_ratio_fe" not in row
    assert (row.total_debt_to_income_ratio, row.high_loan_to_income_flag) == (0.3, 1)


def test_each_preprocessor_is_fitted_on_its_own_subset(spark, any_scale):
    cases = zip((None, 120_000.0, 80_000.0, 65_000.0, 1.0), ("b", "a", None, "B", "z"))
    features_df = engineered(
        spark,
        *({"person_income": income, "loan_intent": intent} for income, intent in cases),
    )
    first, second = fit_preprocessors(
        features_df, features.MODEL_FEATURES, ["row_id <= 4", "row_id > 4"]
    )
    imputed_incomes = [80_000, 120_000, 80_000, 65_000]
    assert first.numeric["person_income"] == pytest.approx(
        (1, 80_000, np.mean(imputed_incomes), np.std(imputed_incomes), True)
    )
    assert second.numeric["person_income"] == (0, 1, 1, 1, False)
    assert (first.textual["loan_intent"], second.textual["loan_intent"]) == (
        (1, "B", 3),
        (0, "z", 1),
    )
    assert column(
        first.levels.filter("feature = 'loan_intent'"), "level", "level_no"
    ) == ["B", "a", "b"]


def test_loaded_preprocessor_encodes_nulls_and_unseen_categories(spark, tmp_path):
    null_overrides = {"marital_status": None, "other_debt": None}
    train_df = make_history(
        spark,
        null_overrides,
        null_overrides,
        null_overrides | {"loan_intent": "it's ${odd}"},
    )
    fit_on_labelled_rows(train_df).save(str(tmp_path))
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    slot_names = column(preprocessor.slot_names(), "term", "slot")
    batch_df = engineered(
        spark,
        {"loan_intent": None},
        {"loan_intent": "it's ${odd}"},
        {"loan_intent": "new"},
    )
    one_hot_slots = column(preprocessor.encode(batch_df, ["row_id"]), "hot_slots")
    assert len(slot_names) == preprocessor.vector_size == 31
    assert [
        [slot_names[slot] for slot in slots if "intent" in slot_names[slot]]
        for slots in one_hot_slots
    ] == [
        ["loan_intent=EDUCATION"],
        ["loan_intent=it's ${odd}"],
        [],
    ]
    assert preprocessor.numeric["other_debt"] == (3, 0, 0, 1, False)
