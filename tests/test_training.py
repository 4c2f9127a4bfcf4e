"""Tests for training, saving and loading models. A few trees are enough to check these invariants."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import ArtifactError, CheckFailed, InputError
from riskloom.models.credit_model import CreditModel
from riskloom.operators.features import build_features
from riskloom.plans.training import (
    get_development_rows,
    run_training,
    score_with_saved_model,
)
from riskloom.settings import Cleaning, Training
from tests.support import brute_force_metrics, column, make_history

FAST_TRAINING_CONFIG = Training(parameters={"trees": 10, "learning_rate": 0.3})


@pytest.fixture(scope="module")
def labelled(history):
    return history.where("loan_status IN (0, 1)")


@pytest.fixture(scope="module")
def trained(history, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    return run_training(history, str(model_dir), FAST_TRAINING_CONFIG), model_dir


def test_champion_is_calibrated_and_generalizes_to_holdout_set(
    spark, history, labelled, trained
):
    result, model_dir = trained
    scored_pdf = result.scored.toPandas()
    development_pdf, holdout_pdf = (
        scored_pdf[scored_pdf.split_name == name]
        for name in ("development", "locked_test")
    )
    assert (
        len(scored_pdf)
        == labelled.count()
        == history.count() - spark.read.parquet(f"{model_dir}_quarantine/*").count()
    )
    assert [path.name for path in model_dir.iterdir() if path.is_dir()] == [
        "base_model"
    ]
    assert scored_pdf.sort_values("raw_pd").pd.is_monotonic_increasing
    assert development_pdf.pd.mean() == pytest.approx(
        development_pdf.loan_status.mean()
    )
    assert result.model.policy.grade_cutoffs == pytest.approx(
        development_pdf.pd.quantile([0.2, 0.4, 0.6, 0.8]).tolist()
    )
    saved_metrics = json.loads((model_dir / "metadata.json").read_text())["metrics"]
    expected = brute_force_metrics(holdout_pdf.pd, holdout_pdf.loan_status)
    assert expected["roc_auc"] >= 0.8
    assert {
        name: saved_metrics["locked_test"][name] for name in expected
    } == pytest.approx(expected)
    assert (
        saved_metrics["locked_test_grade_counts"]
        == holdout_pdf.risk_grade.value_counts().to_dict()
    )
    assert saved_metrics["gaps_to_research"]["ks"]["gap"] == pytest.approx(
        abs(expected["ks"] - 0.6275)
    )


def test_loaded_model_reproduces_scores(spark, labelled, trained):
    result, model_dir = trained
    rescored_df = CreditModel.open(spark, str(model_dir)).score(labelled)
    for output_col in ("pd", "risk_grade"):
        assert column(rescored_df, output_col) == column(result.scored, output_col)


def test_development_split_is_reproducible(history, trained):
    result, model_dir = trained
    expected = column(result.scored.where("split_name = 'development'"), "row_id")
    assert column(get_development_rows(history, str(model_dir)), "row_id") == expected


def test_saved_model_meets_auc_threshold_on_feed(spark, data_dir):
    scored_pdf = score_with_saved_model(
        spark, data_dir, FAST_TRAINING_CONFIG
    ).toPandas()
    messages_pdf = pd.read_parquet(
        f"{data_dir}/application_feed.parquet"
    ).drop_duplicates("message_id")
    outcomes_pdf = pd.read_parquet(f"{data_dir}/loan_outcomes.parquet").sort_values(
        ["reported_at", "outcome_id"]
    )
    latest_outcomes_pdf = outcomes_pdf.drop_duplicates(
        "application_id", keep="last"
    ).query("loan_status in (0, 1)")
    joined_pdf = scored_pdf.merge(messages_pdf).merge(latest_outcomes_pdf)
    assert sorted(scored_pdf.message_id) == sorted(messages_pdf.message_id)
    assert brute_force_metrics(joined_pdf.pd, joined_pdf.loan_status)["roc_auc"] >= 0.8


def test_logistic_model_round_trips_and_has_additive_contributions(
    spark, labelled, tmp_path
):
    config = Training(
        "logistic", calibration_method="platt", calibrate_out_of_fold=True
    )
    result = run_training(labelled, str(tmp_path), config)
    loaded = CreditModel.load(spark, str(tmp_path))
    assert column(loaded.score(labelled), "pd") == column(result.scored, "pd")
    development_df = labelled.join(
        result.scored.where("split_name = 'development'"), "row_id", "left_semi"
    )
    scored_pdf = loaded.base.with_contributions(
        loaded.base.with_raw_pd(build_features(development_df))
    ).toPandas()
    contributions = np.stack(scored_pdf.contributions)
    margins = np.log(scored_pdf.raw_pd / (1 - scored_pdf.raw_pd))
    np.testing.assert_allclose(contributions.mean(axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(
        contributions.sum(axis=1), margins - margins.mean(), atol=1e-6
    )


@pytest.mark.parametrize(
    ("name", "old", "new", "refusal"),
    [
        ("feature_schema", '"version": "', '"version": "x', "disagree on version"),
        ("policy", '"isotonic"', '"platt"', "disagree on calibration_method"),
        (
            "feature_schema",
            '"max_age": 100',
            '"max_age": 90',
            "does not match its version",
        ),
        ("policy", '"frozen"', '"draft"', "not frozen"),
        ("policy", "0.71875", "0.1", "approve threshold"),
        ("metadata", "{", "[", "malformed JSON"),
    ],
)
def test_load_rejects_tampered_artifacts(
    spark, trained, tmp_path, name, old, new, refusal
):
    model_dir = shutil.copytree(
        trained[1], tmp_path / "model", ignore=shutil.ignore_patterns("*.crc")
    )
    path = model_dir / f"{name}.json"
    path.write_text(path.read_text().replace(old, new))
    with pytest.raises(ArtifactError, match=refusal):
        CreditModel.load(spark, str(model_dir))


def test_training_and_loading_reject_invalid_inputs(spark, history, trained, tmp_path):
    with pytest.raises(ArtifactError, match="absent artefacts"):
        CreditModel.load(spark, str(tmp_path))
    with pytest.raises(InputError, match="not empty"):
        run_training(history, str(trained[1]), FAST_TRAINING_CONFIG)
    with pytest.raises(InputError, match="unknown calibration method"):
        run_training(history, str(tmp_path), Training(calibration_method="magic"))
    with pytest.raises(InputError, match="forbidden columns: loan_grade"):
        run_training(
            history, str(tmp_path), Training(features=("person_age", "loan_grade"))
        )
    with pytest.raises(CheckFailed, match="schema_expected_columns"):
        run_training(history.drop("city"), str(tmp_path), FAST_TRAINING_CONFIG)


def test_cleaning_rules_are_saved_with_model_and_used_in_scoring(
    spark, labelled, trained, tmp_path
):
    cleaning_config = Cleaning(max_age=60, also_flag_missing=("other_debt",))
    run_training(
        labelled,
        str(tmp_path),
        Training("logistic", calibration_method="raw", cleaning=cleaning_config),
    )
    loaded = CreditModel.load(spark, str(tmp_path))
    assert (
        loaded.cleaning == cleaning_config
        and "other_debt_missing_flag" in loaded.base.features
    )
    applicants_df = make_history(
        spark, *({"person_age": age} for age in (60.0, 61.0, None))
    )
    pd_at_max_age, pd_above_max_age, pd_null_age = column(
        loaded.score(applicants_df), "pd"
    )
    assert pd_at_max_age != pd_above_max_age == pd_null_age
    assert (
        loaded.identity["schema_version"] != trained[0].model.identity["schema_version"]
    )


def test_retraining_preserves_schema_version(frozen, trained):
    retrained_info = trained[0].model.describe()
    frozen_info = frozen.describe()
    assert (
        retrained_info["schema_version"] == frozen_info["schema_version"]
        and retrained_info["model_version"] != frozen_info["model_version"]
    )
    assert (
        retrained_info["score_range"] == [300, 850]
        and retrained_info["locked_test_metrics"]["roc_auc"] >= 0.8
    )
