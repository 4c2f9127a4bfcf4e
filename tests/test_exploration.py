"""Tests for data profiles with no SQL equivalent, and for edge cases of those that have one."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.columns import PRIMARY_NUMERIC_FEATURES
from riskloom.operators import categories, missingness, numerics, pairs
from riskloom.plans import exploration
from riskloom.sources.workspace import session_settings
from tests.support import INF, NAN, collect_by_key, make_history


def test_spelling_variants_use_full_case_folding_without_false_matches(spark):
    # Synthetic spellings. Words that differ by a dotless i or an accent must stay distinct after normalization.
    cities = ["Straße", "STRASSE\xa0", "\tstrasse", "Straße", " ", "\t", "", None]
    cities += ["ıs", "is", "Café", "Cafe", "a b", "ab"]
    category_counts = categories.Categories.of(
        make_history(spark, *({"city": city} for city in cities))
    )
    actual = collect_by_key(
        categories.find_spelling_variants(category_counts), "normalized_label"
    )
    assert set(actual) == {"strasse", ""}
    assert actual["strasse"] == (
        "city",
        "strasse",
        ["\tstrasse", "STRASSE\xa0", "Straße"],
        3,
        4,
    )
    assert actual[""].variants == ["\t", " "]


def test_correlations_merge_across_batches_and_partitions_without_precision_loss(spark):
    rng = np.random.default_rng(3)
    base = np.sort(rng.normal(size=600))
    pdf = pd.DataFrame(
        {
            "a": base + 1e9,
            "b": rng.normal(size=600) - base,
            "c": 0.1,
            "d": NAN,
            "e": base,
        }
    )
    pdf.loc[::7, "a"], pdf.loc[::5, "b"], pdf.loc[0, "c"] = NAN, INF, 5.0
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartitionByRange(4, "e")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        actual = collect_by_key(
            pairs.compute_correlations(df, list("abcde")), "feature_1", "feature_2"
        )
    finite_pdf = pdf.replace(INF, NAN)
    expected = (finite_pdf - finite_pdf.mean()).corr()
    assert len(actual) == 10
    for pair, row in actual.items():
        assert row.complete_rows == len(finite_pdf[list(pair)].dropna())
        if "d" in pair or pair in (("a", "c"), ("b", "c")):
            assert (row.correlation, row.strength, row.redundancy) == (None, None, None)
        else:
            assert row.correlation == pytest.approx(expected.loc[pair], abs=1e-7)


def test_scatter_samples_are_uniform_deterministic_and_exact_size(history):
    sample = pairs.sample_scatter_points(history, size=1500).toPandas()
    repartitioned = pairs.sample_scatter_points(
        history.repartition(5), size=1500
    ).toPandas()
    assert set(zip(sample.feature_x, sample.row_id)) == set(
        zip(repartitioned.feature_x, repartitioned.row_id)
    )
    history_pdf = history.toPandas().set_index("row_id", drop=False)
    for x, y in pairs.SCATTER_PAIRS:
        points, population = (
            sample[sample.feature_x == x],
            history_pdf[np.isfinite(history_pdf[x] + history_pdf[y])],
        )
        assert len(points) == points.row_id.nunique() == 1500
        for sample_col, source_col in (
            ("x_value", x),
            ("y_value", y),
            ("row_id", "row_id"),
        ):
            assert (
                points[sample_col].tolist()
                == population.loc[points.row_id, source_col].tolist()
            )
            cdf_errors = [
                (points[sample_col] <= value).mean()
                - (population[source_col] <= value).mean()
                for value in points[sample_col]
            ]
            assert np.abs(cdf_errors).max() < 0.04


def test_small_population_is_fully_sampled(spark):
    sample_df = pairs.sample_scatter_points(make_history(spark, {}, {"loan_amnt": NAN}))
    assert sorted(row.row_id for row in sample_df.collect()) == [1, 1, 1, 2, 2]


def test_handles_constant_and_all_null_features(spark):
    applicants_df = make_history(spark, *[{"other_debt": None}] * 3)
    bins = collect_by_key(
        numerics.compute_histograms(numerics.feature_values(applicants_df)), "feature"
    )
    assert "other_debt" not in bins
    assert bins["person_age"] == ("person_age", 0, 30, 30, 3, False)
    groups = collect_by_key(
        missingness.compute_missingness_signal(applicants_df), "is_missing"
    )
    assert (groups[True].row_count, groups[True].median_age) == (3, 30)
    assert (
        groups[False].row_count,
        groups[False].median_age,
        groups[False].signal_class,
    ) == (0, None, "weak")


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    feed = pd.read_parquet(f"{data_dir}/application_feed.parquet").replace(
        [INF, -INF, ""], NAN
    )
    profile = collect_by_key(
        exploration.approx_column_profile(spark, data_dir), "column_name"
    )
    assert len(profile) == 20
    for name, row in profile.items():
        values = np.sort(feed[name].dropna())
        assert (row.present_count, row.missing_count) == (
            len(values),
            len(feed) - len(values),
        )
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
        if name not in PRIMARY_NUMERIC_FEATURES:
            assert set(row[4:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        for percentile in (1, 25, 50, 75, 99):
            low, high = (
                int((percentile / 100 + error) * len(values))
                for error in (-0.001, 0.001)
            )
            assert values[low] <= row[f"p{percentile:02d}"] <= values[high]


def test_exploration_writes_tables_and_reports_highlights(spark, history, tmp_path):
    highlights = collect_by_key(
        exploration.run_exploration(history, str(tmp_path)), "section", "subject"
    )
    assert (
        highlights["correlations", "loan_percent_income ~ loan_to_income_ratio"].finding
        == "strong_candidate"
    )
    assert highlights["numeric_profile", "person_income"].finding == "strong_skew"
    assert highlights["leakage_signals", "loan_grade"].value > 0.3
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 21
    assert spark.read.parquet(f"{tmp_path}/numeric_drivers").count() == len(
        numerics.MAIN_FEATURES
    )
