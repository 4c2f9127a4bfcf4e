"""Tests that compare metrics and calibrators with brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import CheckFailed
from riskloom.operators import calibration, metrics
from riskloom.plans import evaluation
from riskloom.plans.evaluation import MODEL
from tests.support import (
    INF,
    NAN,
    brute_force_metrics,
    collect_by_key,
    column,
    fit_reference_logistic,
    make_scores,
)


def generate_scores(seed, size, transform=lambda probs: probs):
    rng = np.random.default_rng(seed)
    probs = rng.random(size)
    return transform(probs), (rng.random(size) < probs).astype(int)


MODELS = {
    "smooth": generate_scores(1, 120),
    "tied": generate_scores(2, 120, lambda probs: probs.round(1)),
    "reversed": generate_scores(3, 120, lambda probs: 1 - probs),
    "constant": generate_scores(4, 30, lambda probs: np.full_like(probs, 0.3)),
    "separable": (np.array([0.1, 0.2, 0.8, 0.9]), np.array([0, 0, 1, 1])),
}


def test_metrics_match_brute_force_and_ignore_invalid_rows(spark, any_scale):
    invalid_scores = [NAN, None, INF, -0.1, 0.5, 1.5], [1, 0, 1, 0, None, 2]
    scores_df = make_scores(spark, **MODELS).union(
        make_scores(spark, **dict.fromkeys([*MODELS, "unusable"], invalid_scores))
    )
    actual = collect_by_key(metrics.evaluate(scores_df, MODEL), "model_key")
    for key, (pds, labels) in MODELS.items():
        expected = brute_force_metrics(pds, labels)
        assert {name: actual[key][name] for name in expected} == pytest.approx(expected)
        assert actual[key][1:4] == (len(pds), 5, 2)
    assert actual["unusable"][1:] == (0, 5, 2, *[None] * 11)


@pytest.mark.parametrize(
    ("pds", "labels", "cause"),
    [
        ([0.1, NAN], [0, 1], "invalid probability"),
        ([0.1, 0.9], [0, 2], "invalid label"),
        ([0.1, 0.9], [1, 1], "single class"),
        ([], [], "no scores"),
    ],
)
def test_strict_mode_reports_failure_cause(spark, pds, labels, cause):
    with pytest.raises(CheckFailed, match=cause):
        metrics.evaluate(make_scores(spark, only=(pds, labels)), MODEL, strict=True)


def test_approximate_metrics_handle_ties_clusters_and_rare_defaults(spark):
    probs = np.random.default_rng(5).random(60_000)
    scores_df = make_scores(
        spark,
        **MODELS,
        clustered=generate_scores(6, 40_000, lambda probs: 0.2 + probs * 1e-10),
        rare=(
            probs,
            (np.random.default_rng(7).random(60_000) < probs**300 / 2).astype(int),
        ),
        no_defaults=([0.1, 0.2], [0, 0]),
    )
    exact = collect_by_key(metrics.evaluate(scores_df, MODEL), "model_key")
    estimated = collect_by_key(
        metrics.estimate_ranking_metrics(scores_df, MODEL), "model_key"
    )
    for key, row in exact.items():
        assert estimated[key].valid_rows == row.valid_rows
        for name in ("roc_auc", "pr_auc", "ks"):
            assert estimated[key][name] == pytest.approx(row[name], abs=0.002)


def test_isotonic_fit_matches_max_min_formula(spark, any_scale):
    fitted = calibration.fit_isotonic(
        metrics.score_distribution(make_scores(spark, **MODELS), MODEL)
    ).toPandas()
    for key, (pds, labels) in MODELS.items():
        unique_pds = np.unique(pds)
        means = np.array(
            [
                [labels[(pds >= a) & (pds <= max(a, b))].mean() for b in unique_pds]
                for a in unique_pds
            ]
        )
        expected = [
            means[: i + 1, i:].min(axis=1).max() for i in range(len(unique_pds))
        ]
        assert fitted[fitted.model_key == key].sort_values(
            "pd"
        ).calibrated_pd.tolist() == pytest.approx(expected)


def test_isotonic_curve_interpolates_between_knots_and_clamps_outside(spark):
    train_df = make_scores(
        spark, one=([0.2, 0.2, 0.3, 0.3, 0.4, 0.8], [0, 1, 0, 1, 0, 1])
    )
    knots_df = calibration.isotonic_knots(
        calibration.fit_isotonic(metrics.score_distribution(train_df, MODEL)), MODEL
    )
    assert column(knots_df, "raw_pd", "raw_pd") == [0.2, 0.4, 0.8]
    test_df = make_scores(
        spark, one=([0.0, 0.25, 0.6, 0.8, 0.9], [0] * 5), unknown=([1.0], [0])
    )
    actual = column(
        calibration.apply_isotonic(test_df, knots_df, MODEL), "calibrated_pd", "pd"
    )
    assert actual == pytest.approx([0.4, 0.4, 0.7, 1, 1, None])


def test_isotonic_report_is_monotonic_and_preserves_default_count(spark, data_dir):
    for _, curve in (
        evaluation.isotonic_calibration(spark, data_dir).toPandas().groupby("model_key")
    ):
        assert curve.sort_values("pd").calibrated_pd.is_monotonic_increasing
        assert (curve.calibrated_pd * curve.row_count).sum() == pytest.approx(
            curve.default_count.sum()
        )


def test_platt_report_matches_regularized_logistic_fit(spark, data_dir, any_scale):
    scores = pd.read_parquet(f"{data_dir}/backtest_scores.parquet").query(
        "0 <= pd <= 1 and loan_status in (0, 1)"
    )
    actual = (
        evaluation.platt_calibration(spark, data_dir)
        .toPandas()
        .set_index("score_id")
        .calibrated_pd
    )
    assert sorted(actual.index) == sorted(scores.score_id)
    for _, group in scores.groupby("model_key"):
        if group.loan_status.nunique() == 1:
            assert actual[group.score_id].isna().all()
            continue
        intercept, slope = fit_reference_logistic(
            group[["pd"]].to_numpy(), group.loan_status.to_numpy(), 1
        )
        expected = np.clip(
            1 / (1 + np.exp(-slope * group.pd - intercept)), 1e-6, 1 - 1e-6
        )
        np.testing.assert_allclose(actual[group.score_id], expected, atol=1e-9)
