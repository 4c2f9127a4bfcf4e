"""Tests for reference profiles, drift detection and monitoring reports."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from riskloom.columns import PRIMARY_FEATURES
from riskloom.errors import ArtifactError, InputError
from riskloom.operators import drift
from riskloom.plans import monitoring
from riskloom.sources.profiles import load_profile, save_profile
from tests.support import INF, NAN, collect_by_key, make_history, read_json_lines


@pytest.fixture(scope="module")
def stored(feed, frozen, tmp_path_factory):
    profile_dir = tmp_path_factory.mktemp("profile")
    profile = monitoring.build_scored_profile(feed, frozen)
    save_profile(profile, frozen.identity, str(profile_dir))
    return profile, profile_dir


def test_profile_round_trips_as_strict_json(spark, frozen, stored):
    profile, profile_dir = stored
    document = json.loads(
        (profile_dir / "profile.json").read_text(), parse_constant=pytest.fail
    )
    edges = document["numeric"]["person_age"]["edges"]
    assert (edges[0], edges[-1]) == ("__NEG_INF__", "__POS_INF__")
    loaded = load_profile(spark, str(profile_dir), frozen.identity)
    assert (loaded.rows, loaded.bucketing, loaded.settings) == (
        profile.rows,
        profile.bucketing,
        profile.settings,
    )
    assert set(loaded.table().collect()) == set(profile.table().collect())


@pytest.mark.parametrize(
    "stamp", ["model_version", "schema_version", "policy_status", "calibration_method"]
)
def test_load_profile_rejects_mismatched_model_metadata(spark, frozen, stored, stamp):
    with pytest.raises(ArtifactError, match=stamp):
        load_profile(spark, str(stored[1]), frozen.identity | {stamp: "other"})


def test_monitoring_rejects_invalid_inputs(feed, frozen, stored, tmp_path):
    profile_dir = str(stored[1])
    output_dir = str(tmp_path)
    with pytest.raises(ArtifactError, match="not found"):
        monitoring.run_portfolio_monitoring(feed, frozen, output_dir, output_dir)
    with pytest.raises(ArtifactError, match="does not fit"):
        monitoring.run_portfolio_monitoring(
            feed, replace(frozen, version="next"), profile_dir, output_dir
        )
    with pytest.raises(InputError, match="no applications"):
        monitoring.run_portfolio_monitoring(
            feed.limit(0), frozen, profile_dir, output_dir
        )
    with pytest.raises(InputError, match="absent columns"):
        monitoring.run_portfolio_monitoring(
            feed.drop("other_debt"), frozen, profile_dir, output_dir
        )
    with pytest.raises(InputError, match="absent columns"):
        monitoring.run_reference_build(feed.drop("other_debt"), frozen, output_dir)


def test_reference_data_has_no_drift(feed, frozen, stored, tmp_path):
    monitoring.run_portfolio_monitoring(
        feed.select(*PRIMARY_FEATURES), frozen, str(stored[1]), str(tmp_path)
    )
    [report_dir] = tmp_path.glob("monitoring_report_*")
    [report] = read_json_lines(report_dir / "batches")
    assert [
        entry["psi"] for entry in report["feature_drift"] + report["output_drift"]
    ] == [0] * 22
    assert (report["monitoring_status"], report["alerts"]) == ("STABLE", [])
    assert report["performance"]["performance_status"] == "labels_unavailable"
    assert all(
        row["current_share"] == row["reference_share"]
        for row in read_json_lines(report_dir / "buckets")
    )


def test_drift_triggers_alerts_ordered_by_severity(feed, frozen, stored, tmp_path):
    drifted_df = feed.drop("portfolio_id", "person_emp_length").selectExpr(
        "*", "double(NULL) AS person_emp_length"
    )
    report = monitoring.run_portfolio_monitoring(
        drifted_df, frozen, str(stored[1]), str(tmp_path)
    ).first()
    assert (report.monitoring_status, report.alert_features) == ("ALERT", 1)
    assert report.alerts[0][:3] == ("person_emp_length", "FEATURE_DRIFT", "ALERT")
    assert report.feature_drift[0].current_missing_rate == 1


def test_bucketing_handles_unseen_missing_and_reserved_categories(spark, any_scale):
    reference_df = make_history(
        spark, *({"loan_intent": intent, "other_debt": None} for intent in "aab")
    )
    batch_df = make_history(
        spark,
        *(
            {"loan_intent": intent}
            for intent in ("a", "A", "__OTHER__", "", "__MISSING__")
        ),
    )
    features = ["loan_intent", "other_debt", "person_age"]
    profile = drift.profile_reference(reference_df, features)
    comparison = collect_by_key(
        drift.compare_buckets(drift.count_batch_buckets(batch_df, profile), profile),
        "feature",
        "bucket",
    )
    shares = {
        bucket: row.current_share
        for (feature, bucket), row in comparison.items()
        if feature == "loan_intent"
    }
    assert shares == {"a": 0.2, "b": 0, "__OTHER__": 0.4, "__MISSING__": 0.4}
    assert comparison["other_debt", "bin_00"][2:4] == (0, 1)
    assert comparison["person_age", "bin_00"][2:] == (1, 1, 0)
    prefixed_profile = drift.profile_reference(reference_df, features, text_prefix="=")
    stability = collect_by_key(
        drift.compute_stability(
            drift.count_batch_buckets(batch_df, prefixed_profile), prefixed_profile
        ),
        "feature",
    )
    assert stability["loan_intent"].current_missing_rate == 0.2


def test_approximate_bin_edges_are_near_deciles_and_psi_is_exact(spark, data_dir):
    reference_pdf, current_pdf = (
        pd.read_parquet(f"{data_dir}/{name}.parquet").replace([INF, -INF], NAN)
        for name in ("loan_applicants", "application_feed")
    )

    def compute_bucket_shares(values, edges):
        buckets = np.where(
            values.isna(), len(edges) + 1, np.searchsorted(edges, values)
        )
        return np.maximum(
            np.bincount(buckets, minlength=len(edges) + 2) / len(values), 1e-6
        )

    rows = monitoring.approx_numeric_drift(spark, data_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = np.sort(reference_pdf[row.feature].dropna())
        for decile in range(1, 10):
            low, high = (
                values[int((decile / 10 + error) * len(values))]
                for error in (-0.001, 0.001)
            )
            assert any(
                low <= edge <= high for edge in [values[0], *row.edges, values[-1]]
            )
        reference_shares = compute_bucket_shares(reference_pdf[row.feature], row.edges)
        current_shares = compute_bucket_shares(current_pdf[row.feature], row.edges)
        assert row.psi == pytest.approx(
            np.sum(
                (current_shares - reference_shares)
                * np.log(current_shares / reference_shares)
            ),
            abs=1e-12,
        )
