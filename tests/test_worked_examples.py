"""Test reports against hand-calculated results on small synthetic datasets, including boundary values."""

import json
from datetime import date
from math import log

import pytest
from pytest import approx

from riskloom.models.trees import Node, TreeEnsemble
from riskloom.plans import evaluation, exploration, monitoring, policy, scoring
from riskloom.settings import Policy
from riskloom.sources.tables import create_local_table, table_path
from tests.support import APPLICATION, NAN, collect_by_key, make_history

# (PD, label) pairs. ROC-AUC is 11/12, average precision 5/6, KS 2/3 and the Brier score 0.116.
SCORED_SAMPLE = [(0.1, 0), (0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1)]
EXPECTED_SAMPLE_METRICS = (11 / 12, 5 / 6, 2 / 3, 0.116)
LAST_DEVELOPMENT_DAY = date(2024, 9, 30)
FIRST_HOLDOUT_DAY = date(2024, 10, 1)
# PSI for a distribution shift from 50/50 to 75/25.
EXPECTED_SHIFT_PSI = log(3) / 4


def scores(pairs, model_key="m", client="C1", day=LAST_DEVELOPMENT_DAY):
    return [(model_key, client, day, pd, label) for pd, label in pairs]


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(backtest_rows=None, **table_dfs):
        if backtest_rows:
            schema = "score_id long, model_key string, client_id string, applied_on date, pd double, loan_status int"
            table_dfs["backtest_scores"] = create_local_table(
                spark,
                [(score_id, *row) for score_id, row in enumerate(backtest_rows)],
                schema,
            )
        for name, df in table_dfs.items():
            df.coalesce(1).write.parquet(table_path(tmp_path, name))
        return str(tmp_path)

    return write_tables


@pytest.fixture
def with_model(spark, tables):
    """Write a model and its input tables, and return the data directory.

    The model predicts a PD of 0.75 for incomes up to 45,000; otherwise 0.5 with a delinquency and 0.1 without.
    """
    nodes = [Node("person_income", 45_000.0, None, 1, 2, 2), Node(margin=log(3))]
    nodes += [
        Node("past_delinquencies", 0.0, None, 3, 4, 3),
        Node(margin=-log(9)),
        Node(margin=0.0),
    ]
    feed_df = make_history(
        spark,
        *({"person_income": income} for income in (40_000.0, 50_000.0, 55_000.0, None)),
    )
    data_dir = tables(
        model_calibration=create_local_table(
            spark, [(0.0, 0.0), (1.0, 1.0)], "raw_pd double, calibrated_pd double"
        ),
        loan_applicants=make_history(spark, {}, {"person_income": 40_000.0}),
        application_feed=feed_df.selectExpr("7L AS portfolio_id", *APPLICATION),
    )
    TreeEnsemble([nodes]).save(spark, table_path(data_dir, "model_trees"))
    return data_dir


def test_roc_pr_curves_threshold_sweep_and_calibration_bins(spark, tables):
    data_dir = tables(scores([*SCORED_SAMPLE, (NAN, 1), (1.5, 0), (0.3, 2)]))
    curve = {
        pd: row[2:]
        for pd, row in collect_by_key(
            evaluation.roc_pr_curves(spark, data_dir), "pd"
        ).items()
    }
    assert curve == {
        0.8: (1, 0, 0.5, 0, 1),
        0.4: (2, 1, 1, 1 / 3, 2 / 3),
        0.1: (2, 3, 1, 1, 0.4),
    }

    sweep = collect_by_key(policy.threshold_sweep(spark, data_dir), "threshold")
    assert sweep[0.4][3:] == approx((2, 1, 0, 2, 2 / 3, 1, 2 / 3, 1 / 3, 0.8, 0.4, 0))
    assert sweep[0.42][3:] == approx((1, 0, 1, 3, 1, 0.5, 1, 0, 2 / 3, 0.8, 0.25))
    assert sweep[0.98][3:] == (0, 0, 2, 3, None, 0, 1, 0, None, 1, 0.4)

    bins = collect_by_key(evaluation.calibration_bins(spark, data_dir), "bin_no")
    # Bin edges are 0.16, 0.28, 0.4, 0.48 and 0.64; a value equal to an edge falls in the lower bin.
    assert {bin_no: row.calibration_error for bin_no, row in bins.items()} == approx(
        {1: -0.1, 3: 0.1, 6: 0.2}
    )


def test_decision_table_at_threshold_boundaries(spark, tables):
    boundary_scores = [
        (0.0, 0),
        (Policy().approve_threshold, 0),
        (0.5, 1),
        (0.6, 1),
        (Policy().reject_threshold, 1),
    ]
    data_dir = tables(scores(boundary_scores) + scores([(0.5, 0)], "flat"))
    decisions = collect_by_key(
        policy.decision_table(spark, data_dir), "model_key", "decision"
    )
    assert decisions["m", "APPROVE"][2:] == (1, 0, 0.2, 0, 0, 0, 850)
    assert (
        decisions["m", "MANUAL_REVIEW"][2:6] == (3, 2, 0.6, 2 / 3)
        and decisions["m", "MANUAL_REVIEW"].median_pd == 0.5
    )
    assert decisions["m", "REJECT"].mean_score == approx(575 + 72 * log(9 / 23))
    assert decisions["flat", "REJECT"][2:] == (0, 0, 0, None, None, None, None)


def test_generalization_gap_and_holdout_backtest(spark, tables):
    holdout_rows = scores(
        [(0.15, 1), (0.45, 0), (0.9, 0), (0.9, 1)], day=FIRST_HOLDOUT_DAY
    )
    data_dir = tables(
        scores(SCORED_SAMPLE) + holdout_rows + scores([(0.0, 1)], day=None)
    )
    gaps = collect_by_key(evaluation.generalization_gap(spark, data_dir), "metric")
    for metric, dev_value, holdout_value in zip(
        ("roc_auc", "pr_auc", "ks", "brier"),
        EXPECTED_SAMPLE_METRICS,
        (3 / 8, 0.5, 0.5, 0.43625),
    ):
        assert gaps[metric][2:] == approx(
            (dev_value, holdout_value, abs(dev_value - holdout_value))
        )
    # The optimal thresholds approve both 0.1 scores, review both 0.4 scores and reject the 0.8: (2 - 0.1) / 5.
    [backtest] = policy.policy_holdout_backtest(spark, data_dir).collect()
    assert backtest[1:] == approx(
        (0.16, 0.48, 0.38, 4, 0.25, 0.25, 0.5, 1, 0.5, (-5 - 0.05 - 0.2) / 4)
    )


def test_model_and_segment_leaderboards(spark, tables):
    separable_scores = [(0.4 + 0.2 * label, label) for _, label in SCORED_SAMPLE]
    rows = (
        scores(SCORED_SAMPLE * 20)
        + scores(SCORED_SAMPLE * 20, "twin")
        + scores(separable_scores * 20, "sharp")
        + scores([(0.5, 0)], "one_class")
    )
    rows += scores(SCORED_SAMPLE * 19, client="C2") + scores(
        SCORED_SAMPLE * 20, client="nobody"
    )
    rows += scores(SCORED_SAMPLE * 19, "twin", "C2") + scores(
        SCORED_SAMPLE * 20, "twin", None
    )
    history_df = make_history(
        spark, {}, {"state": "Lower"}, {"client_id": "C1", "state": "Late"}
    )
    data_dir = tables(rows, loan_applicants=history_df)
    overall = collect_by_key(evaluation.model_leaderboard(spark, data_dir), "model_key")
    assert {key: row[-2:] for key, row in overall.items()} == {
        "sharp": (1.5, 1),
        "m": (1.75, 2),
        "twin": (1.75, 3),
    }
    assert overall["m"][1:6] == approx((295, *EXPECTED_SAMPLE_METRICS))
    segments = collect_by_key(
        evaluation.segment_leaderboard(spark, data_dir), "state", "overall_rank"
    )
    assert {key: (row.model_key, row.mean_rank) for key, row in segments.items()} == {
        ("Upper", 1): ("sharp", 1.5),
        ("Upper", 2): ("m", 1.75),
        ("Upper", 3): ("twin", 1.75),
        ("<Missing>", 1): ("m", 1),
        ("<Missing>", 2): ("twin", 1),
    }


def test_fairness_groups_and_summary(spark, tables):
    rows = scores(SCORED_SAMPLE * 20) + scores([(0.8, 0), (0.8, 1)] * 50, client="C2")
    rows += scores(SCORED_SAMPLE, "few") + scores([(0.5, 0)] * 99, "few", "C2")
    data_dir = tables(rows, loan_applicants=make_history(spark, {}, {"gender": "Male"}))
    groups = collect_by_key(policy.fairness_groups(spark, data_dir), "group_value")
    # The overall approval rate is 1/5; rejection rates are 7/9 for defaults and 5/11 for non-defaults.
    assert groups["Female"][3:] == approx(
        (100, 0.4, 0.36, 0.4, 0.4, 0.2, 0.5, 0, 0.2, 0.5 - 7 / 9, -5 / 11)
    )
    assert groups["Male"][3:] == approx(
        (100, 0.5, 0.8, 0, 0, 1, 1, 1, -0.2, 2 / 9, 6 / 11)
    )
    summary = collect_by_key(policy.fairness_summary(spark, data_dir), "model_key")
    assert summary["m"][1:] == approx(
        ("gender", 2, 0.2, 5 / 18, 6 / 11, "diagnostic_completed")
    )
    assert summary["few"][1:] == (
        "gender",
        0,
        None,
        None,
        None,
        "insufficient_group_size",
    )


def test_risk_band_default_rates_and_rare_category_grouping(spark, tables):
    labeled_incomes = [
        (25_000.0, 1),
        (25_000.01, 0),
        (100_000.0, 0),
        (100_001.0, 0),
        (100_001.0, 1),
        (NAN, 0),
        (1.0, 2),
    ]
    rows = [
        {"person_income": income, "loan_status": label}
        for income, label in labeled_incomes
    ]
    rows += [
        {"city": f"Town {letter}", "loan_status": None} for letter in "ABCDEFGHIJKLMNO"
    ]
    data_dir = tables(loan_applicants=make_history(spark, *rows))
    bands_df = (
        exploration.risk_band_default_rates(spark, data_dir)
        .filter("feature = 'person_income'")
        .orderBy("band_no")
    )
    first_band, _, empty_band, _, last_band = bands = bands_df.collect()
    assert [row.row_count for row in bands] == [
        1,
        1,
        0,
        1,
        2,
    ] and empty_band.default_rate is None
    assert first_band[4:] == approx((1, 1 / 6, 2 / 3, -0.5)) and last_band[
        4:
    ] == approx((0.5, 1 / 3, 1 / 6, -0.5))

    cities = collect_by_key(
        exploration.category_distribution(spark, data_dir).filter("feature = 'city'"),
        "category",
    )
    assert cities["Midtown"][2:] == (7, 7 / 22, "Midtown", 7)
    assert [cities[f"Town {letter}"][4:] for letter in "MNO"] == [
        ("Town M", 1),
        ("Other", 2),
        ("Other", 2),
    ]


def test_stress_scenarios(spark, with_model):
    scenarios = collect_by_key(scoring.stress_test(spark, with_model), "scenario")
    assert {name: 4 * row.mean_pd for name, row in scenarios.items()} == approx(
        {
            **dict.fromkeys(
                ("baseline", "debt_burden_up_10", "credit_utilization_up"),
                0.75 + 3 * 0.1,
            ),
            "income_down_10": 2 * 0.75 + 2 * 0.1,
            "income_down_20": 3 * 0.75 + 0.1,
            "past_delinquency_shock": 0.75 + 3 * 0.5,
        }
    )
    shares = (0.5, 0, 0.5, 0, 0, 0.5, 0, 0.5)
    deltas = (0.1625, -72 * log(27) / 4, -0.25, 0.25)
    assert scenarios["income_down_10"][2:] == approx(
        (0.425, 575 + 36 * log(3), *shares, *deltas, False)
    )


def test_output_drift(spark, with_model):
    drift = collect_by_key(monitoring.output_drift(spark, with_model), "output_name")
    assert [(row.psi, row.status) for row in drift.values()] == [
        (approx(EXPECTED_SHIFT_PSI), "ALERT")
    ] * 4
    assert drift["pd"][4:8] == approx((0.425, 0.2625, 0.425, 0.1))
    assert drift["decision"][8:] == (0.5, 0.75, 0, 0, 0.5, 0.25)


def test_monitoring_requests(spark, tables, with_model):
    applicants = [APPLICATION] * 15 + [APPLICATION | {"person_income": 40_000}] * 5
    labels = [0] * 15 + [1] * 5
    bodies = [
        json.dumps({"applicants": applicants[offset:], "labels": labels[offset:]})
        for offset in (0, 1, 10)
    ]
    rows = [
        (request_id, "monitoring_analyze", body)
        for request_id, body in enumerate(bodies)
    ] + [(9, "predict_batch", bodies[0])]
    tables(
        api_requests=create_local_table(
            spark, rows, "request_id long, route string, body string"
        )
    )
    results = collect_by_key(
        monitoring.monitor_api_requests(spark, with_model), "request_id"
    )
    assert results[0][1:] == approx(
        (20, 1, 0, EXPECTED_SHIFT_PSI, "ALERT", "available", 1, 0.023125, 0.0125)
    )
    assert (results[1].monitoring_status, results[1].performance_status) == (
        "WARNING",
        "insufficient_labels",
    )
    assert results[2][1:6] == approx((10, 0, 0, 0, "STABLE")) and len(results) == 3


def test_feature_drift_handles_values_matching_reserved_bucket_names(spark, tables):
    def make_categorical_df(*category_pairs):
        return make_history(
            spark,
            *(
                {"loan_intent": intent, "marital_status": status}
                for intent, status in category_pairs
            ),
        )

    history_df = make_categorical_df(("a", "__OTHER__"), ("__MISSING__", "x"))
    feed_df = make_categorical_df(
        ("a", "x"), ("__MISSING__", "__MISSING__"), (None, "new"), ("", "__OTHER__")
    )
    drift = collect_by_key(
        monitoring.feature_drift(
            spark, tables(loan_applicants=history_df, application_feed=feed_df)
        ),
        "feature",
    )
    assert drift["loan_intent"][2:7] == approx(
        (EXPECTED_SHIFT_PSI, "ALERT", 0, 0.5, 0.5)
    )
    assert drift["marital_status"][2:7] == approx(
        (EXPECTED_SHIFT_PSI, "ALERT", 0, 0, 0)
    )


def test_reports_include_all_features_when_history_is_empty(spark, tables):
    data_dir = tables(loan_applicants=make_history(spark))
    numeric_df = exploration.numeric_profile(spark, data_dir)
    categorical_df = exploration.categorical_profile(spark, data_dir)
    assert (
        numeric_df.select("present_count", "p50", "skew_class").collect()
        == [(0, None, "unknown")] * 16
    )
    assert (
        categorical_df.select("distinct_count", "top_values", "dominant").collect()
        == [(0, [], False)] * 11
    )
    correlations_df = exploration.feature_correlations(spark, data_dir)
    assert (
        correlations_df.select("complete_rows", "correlation").collect()
        == [(0, None)] * 120
    )


def test_missing_labels_and_empty_feed_return_null_metrics_for_all_features(
    spark, tables
):
    data_dir = tables(
        loan_applicants=make_history(spark, {"loan_status": None}),
        application_feed=make_history(spark),
    )
    ranking_df = exploration.categorical_driver_ranking(spark, data_dir)
    assert ranking_df.select("group_count", "max_abs_gap").collect() == [(0, None)] * 11
    for report, feature_count in (
        (monitoring.feature_drift, 18),
        (monitoring.approx_numeric_drift, 12),
    ):
        assert (
            report(spark, data_dir).select("psi", "status").collect()
            == [(None, None)] * feature_count
        )
