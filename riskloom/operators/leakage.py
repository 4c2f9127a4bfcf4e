"""Measure target leakage in the columns set by underwriting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.rules import HAS_VALID_LABEL
from riskloom.functions.sql import to_columns
from riskloom.operators.categories import MIN_RELIABLE_ROWS, Categories
from riskloom.operators.distribution import median, quantile_edges, sample_stddev
from riskloom.operators.numerics import feature_values
from riskloom.operators.reshape import union_by_name

RATE_BUCKETS = 5


def _grade_signal(labelled_df: DataFrame) -> DataFrame:
    grade_counts_df = Categories.of(labelled_df, ["loan_grade"]).counts
    spread_df = (
        grade_counts_df.filter(f"n >= {MIN_RELIABLE_ROWS}")
        .groupBy("feature")
        .agg(
            *to_columns(
                "IF(count(*) >= 2, max(bads / n) - min(bads / n), NULL) AS signal_value"
            )
        )
    )
    return grade_counts_df.join(
        F.broadcast(spread_df), "feature", "left"
    ).withColumnRenamed("category", "bucket")


def _rate_signal(labelled_df: DataFrame) -> DataFrame:
    rate_distribution = feature_values(labelled_df, ["loan_int_rate"])
    median_diff = f"{median('value', 'bads')} - {median('value', 'goods')}"
    summary_df = rate_distribution.describe(
        f"{quantile_edges('value', RATE_BUCKETS)} AS edges",
        f"{median_diff} AS signal_value",
        f"try_divide({median_diff}, {sample_stddev('value')}) AS standardized_signal",
        parts=2 * RATE_BUCKETS,
    )
    bucket = F.expr("concat('q', 1 + size(filter(edges, edge -> edge < value)))").alias(
        "bucket"
    )
    return (
        rate_distribution.counts.filter("value IS NOT NULL")
        .join(F.broadcast(summary_df), "feature")
        .groupBy("feature", bucket, "signal_value", "standardized_signal")
        .agg(*to_columns("sum(n) AS n", "sum(bads) AS bads"))
    )


def leakage_signals(applicants: DataFrame) -> DataFrame:
    """Compute default rates by grade and by interest-rate quintile, with a leakage signal per feature.

    Each signal is a single row, so it can be broadcast when joined to its feature's buckets.
    """
    labelled_df = applicants.filter(HAS_VALID_LABEL)
    signal_dfs = run_concurrently(
        labelled_df.sparkSession,
        [lambda: _grade_signal(labelled_df), lambda: _rate_signal(labelled_df)],
    )
    return union_by_name(signal_dfs).selectExpr(
        "feature",
        "bucket",
        "n AS row_count",
        "bads AS default_count",
        "bads / n AS default_rate",
        "signal_value",
        "standardized_signal",
    )
