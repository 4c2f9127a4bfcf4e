"""Exploratory data analysis (EDA) of the applicant history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    DATA_COLUMNS,
    PRIMARY_FEATURES,
    PRIMARY_NUMERIC_FEATURES,
    require_columns,
)
from riskloom.concurrency import run_concurrently
from riskloom.functions.sql import text
from riskloom.operators import (
    audit,
    categories,
    census,
    leakage,
    missingness,
    numerics,
    pairs,
    sketches,
)
from riskloom.operators.categories import Categories
from riskloom.operators.reshape import union_by_name
from riskloom.sources.tables import read_feed, read_history, store, build_and_store_all
from riskloom.sources.workspace import materialize, run_folder

LEADING_FEATURES = 10

# SQL expressions that extract the highlights from each EDA table:
# (row filter, subject, finding, supporting value).
TOP_FEATURE_COUNT = {
    "health_snapshot": ("true", "'loan_status'", "imbalance_class", "default_rate"),
    "numeric_profile": (
        "skew_class = 'strong_skew'",
        "feature",
        "skew_class",
        "skewness",
    ),
    "categorical_profile": (
        "encoded_missing_count > 0",
        "feature",
        "'disguised_gaps'",
        "encoded_missing_count",
    ),
    "numeric_drivers": (
        f"driver_rank <= {LEADING_FEATURES}",
        "feature",
        "'rank_' || driver_rank",
        "standardized_diff",
    ),
    "categorical_drivers": (
        f"driver_rank <= {LEADING_FEATURES}",
        "feature",
        "'rank_' || driver_rank",
        "max_abs_gap",
    ),
    "correlations": (
        "redundancy IS NOT NULL",
        "feature_1 || ' ~ ' || feature_2",
        "redundancy",
        "correlation",
    ),
    "missingness_signal": (
        "is_missing AND signal_class != 'weak'",
        "feature",
        "signal_class",
        "default_rate_delta",
    ),
    "leakage_signals": ("true", "feature", "'set_by_underwriting'", "signal_value"),
    "proxy_review": ("true", "feature", "'audit_only'", "default_rate_spread"),
}


def run_exploration(applicants: DataFrame, output_dir: str) -> DataFrame:
    """Write all EDA tables and return their highlights.

    Numeric value counts, category counts and column cardinalities are each computed once; most
    tables are derived from these aggregates to avoid rescanning the history.
    """
    require_columns(applicants.columns, ["row_id", *DATA_COLUMNS])
    spark, applicants = applicants.sparkSession, applicants.select(
        "row_id", *DATA_COLUMNS
    )
    aggregators = (
        numerics.feature_values,
        Categories.of,
        lambda df: materialize(census.compute_column_stats(df)),
    )
    numeric_dist, category_counts, stats_df = run_concurrently(
        spark, [partial(func, applicants) for func in aggregators]
    )
    profile_df = materialize(numerics.profile_features(numeric_dist))
    builders = {
        "missingness_signal": lambda: missingness.compute_missingness_signal(
            applicants
        ),
        "health_snapshot": lambda: census.summarize_data_quality(applicants),
        "target_distribution": lambda: census.target_distribution(applicants),
        "schema_profile": lambda: census.profile_schema(stats_df),
        "column_groups": lambda: census.classify_columns(stats_df),
        "numeric_profile": lambda: profile_df,
        "numeric_review_notes": lambda: numerics.build_review_notes(
            profile_df, audit.compute_rule_impact(applicants)
        ),
        "numeric_histograms": lambda: numerics.compute_histograms(numeric_dist),
        "numeric_by_target": lambda: numerics.summarize_by_target(numeric_dist),
        "numeric_drivers": lambda: numerics.rank_by_median_gap(numeric_dist),
        "risk_bands": lambda: numerics.compute_band_default_rates(applicants),
        "categorical_profile": lambda: categories.profile_categories(category_counts),
        "category_distribution": lambda: categories.compute_display_shares(
            category_counts
        ),
        "category_default_rates": lambda: categories.compute_default_rates(
            category_counts
        ),
        "categorical_drivers": lambda: categories.rank_by_rate_gap(category_counts),
        "proxy_review": lambda: categories.rank_proxy_features(category_counts),
        "correlations": lambda: pairs.compute_correlations(applicants),
        "scatter_sample": lambda: pairs.sample_scatter_points(applicants),
        "rule_violations": lambda: audit.find_rule_violations(applicants),
        "leakage_signals": lambda: leakage.leakage_signals(applicants),
    }
    tables = build_and_store_all(spark, builders, output_dir)
    highlights_df = union_by_name(
        tables[name]
        .filter(condition)
        .selectExpr(text(name), subject, finding, f"double({value})")
        .toDF("section", "subject", "finding", "value")
        for name, (condition, subject, finding, value) in TOP_FEATURE_COUNT.items()
    )
    return store(highlights_df.distinct(), f"{output_dir}/highlights")


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full EDA and return the highlights from its tables."""
    return run_exploration(
        read_history(spark, data_dir), run_folder(spark, "exploration")
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per target value, including invalid values."""
    return census.target_distribution(read_history(spark, data_dir))


def column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify columns by role, type and cardinality."""
    return census.classify_columns(
        census.compute_column_stats(read_history(spark, data_dir))
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles, moments and flags for each numeric feature."""
    return numerics.profile_features(
        numerics.feature_values(read_history(spark, data_dir))
    )


def numeric_review_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reasons each numeric feature needs review."""
    history_df = read_history(spark, data_dir)
    return numerics.build_review_notes(
        numerics.profile_features(numerics.feature_values(history_df)),
        audit.compute_rule_impact(history_df),
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each numeric feature."""
    return numerics.compute_histograms(
        numerics.feature_values(read_history(spark, data_dir))
    )


def numeric_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the main numeric features for defaulters and non-defaulters."""
    return numerics.summarize_by_target(
        numerics.feature_values(read_history(spark, data_dir), numerics.MAIN_FEATURES)
    )


def numeric_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by the difference in medians between defaulters and non-defaulters."""
    return numerics.rank_by_median_gap(
        numerics.feature_values(read_history(spark, data_dir), numerics.MAIN_FEATURES)
    )


def risk_band_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates across fixed bands of income and the two income ratios."""
    return numerics.compute_band_default_rates(read_history(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string feature's cardinality, top and rare values, and missing-value placeholders."""
    return categories.profile_categories(Categories.of(read_history(spark, data_dir)))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of rows, grouping the long tail for display."""
    return categories.compute_display_shares(
        Categories.of(read_history(spark, data_dir))
    )


def label_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that differ only in case or surrounding whitespace."""
    return categories.find_spelling_variants(
        Categories.of(read_history(spark, data_dir))
    )


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each category."""
    return categories.compute_default_rates(
        Categories.of(read_history(spark, data_dir))
    )


def categorical_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank string features by the default-rate differences among their reliable groups."""
    return categories.rank_by_rate_gap(Categories.of(read_history(spark, data_dir)))


def proxy_group_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread of default rates across gender and geographic groups."""
    return categories.rank_proxy_features(
        Categories.of(read_history(spark, data_dir), categories.PROXY_FEATURES)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation, strength and redundancy of each pair of numeric features."""
    return pairs.compute_correlations(read_history(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible uniform samples for three scatter plots."""
    return pairs.sample_scatter_points(read_history(spark, data_dir))


def missingness_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify features whose missingness predicts default."""
    return missingness.compute_missingness_signal(read_history(spark, data_dir))


def leakage_signal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage from loan grade and interest rate."""
    return leakage.leakage_signals(read_history(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's columns in one pass, with approximate cardinalities and quantiles."""
    columns = ["application_id", "portfolio_id", *PRIMARY_FEATURES]
    return sketches.sketch_profile(
        read_feed(spark, data_dir), columns, PRIMARY_NUMERIC_FEATURES
    )
