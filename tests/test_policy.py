"""Tests for credit scores, risk grades, decisions and threshold selection."""

from math import nextafter

import numpy as np
import pytest

from riskloom.columns import AUDIT_ONLY_FEATURES
from riskloom.errors import InputError
from riskloom.functions.credit import with_policy_outputs
from riskloom.operators.metrics import score_distribution
from riskloom.plans.policy import run_policy, run_policy_design
from riskloom.settings import Policy, Training, from_mapping
from tests.support import NAN, collect_by_key, column, make_scores

POLICY = Policy()


def apply_default_policy(spark, *pds):
    return with_policy_outputs(make_scores(spark, one=(pds, [0] * len(pds))), POLICY)


def test_credit_scores_match_known_values(spark):
    scores = column(
        apply_default_policy(spark, 0, 0.0346821, 0.5, 1), "credit_score", "pd"
    )
    assert scores == pytest.approx([850, 814.4889, 575, 300])


def test_pd_at_cutoff_gets_lower_risk_grade(spark):
    pds = [
        value
        for cutoff in POLICY.grade_cutoffs
        for value in (cutoff, nextafter(cutoff, 1))
    ]
    assert (
        "".join(column(apply_default_policy(spark, *pds), "risk_grade", "pd"))
        == "ABBCCDDE"
    )


def test_pd_at_threshold_gets_stricter_decision(spark):
    thresholds = POLICY.approve_threshold, POLICY.reject_threshold
    pds = [
        value
        for threshold in thresholds
        for value in (nextafter(threshold, 0), threshold)
    ]
    assert column(apply_default_policy(spark, *pds), "decision", "pd") == [
        "APPROVE",
        "MANUAL_REVIEW",
        "MANUAL_REVIEW",
        "REJECT",
    ]


@pytest.mark.parametrize(
    "values",
    [
        {"approve_threshold": 0.71875},
        {"grade_cutoffs": [0.1, 0.1, 0.2, 0.3]},
        {"scale": {"minimum": 900}},
        {"typo": 1},
    ],
)
def test_rejects_invalid_policy_config(values):
    with pytest.raises(InputError):
        from_mapping(Training, {"policy": values})


def test_invalid_probabilities_are_quarantined(spark, tmp_path):
    scores_df = make_scores(spark, one=([0.15, None, NAN, 1.2], [None] * 4))
    assert column(
        run_policy(scores_df, Policy(0.1, 0.2), str(tmp_path)), "decision", "pd"
    ) == ["MANUAL_REVIEW"]
    reasons = column(spark.read.parquet(f"{tmp_path}/quarantine"), "reason", "reason")
    assert reasons == ["missing_pd", "missing_pd", "pd_out_of_range"]


def test_reports_models_without_feasible_thresholds(spark, tmp_path):
    pds = np.linspace(0, 1, 50)
    scores_df = make_scores(
        spark,
        sound=(pds, 1 * (pds > 0.7)),
        backwards=(pds, 1 * (pds < 0.3)),
        flat=([0.2, 0.2], [0, 1]),
    )
    outputs = run_policy_design(scores_df, str(tmp_path))
    unresolved_models = dict(outputs["unresolved_models"].collect())
    assert unresolved_models == {
        "backwards": "no_pair_within_limits",
        "flat": "no_threshold_pair",
    }
    selected = collect_by_key(outputs["candidates"].filter("selected"), "model_key")
    assert (selected["sound"].approve_no, selected["sound"].failed_constraints) == (
        7,
        [],
    )
    assert "approved_bad_rate_ok" in selected["backwards"].failed_constraints
