"""Pairwise analysis of numeric features: correlation, redundancy and scatter plot samples."""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from riskloom.columns import NUMERIC_FEATURES, TARGET_COLUMN
from riskloom.functions.sql import (
    array,
    explode_records,
    to_columns,
    case_when,
    label_by_threshold,
    number,
    is_in,
    text,
)
from riskloom.functions.values import missing_as_null
from riskloom.operators.reshape import top_n_per_group

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRELATION_THRESHOLDS = {
    "very_strong_linear": 0.95,
    "strong_linear": 0.80,
    "moderate_linear": 0.50,
    "weak_linear": 0.30,
}
KNOWN_REDUNDANT_PAIR = ("loan_percent_income", "loan_to_income_ratio")
SCATTER_PAIRS = (
    ("loan_amnt", "person_income"),
    ("loan_percent_income", "loan_to_income_ratio"),
    ("debt_to_income_ratio", "credit_utilization_ratio"),
)


class Moments(NamedTuple):
    """Pairwise statistics as square matrices; entry (i, j) describes column i where both i and j are finite."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _compute_batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_finite = np.isfinite(values)
    values[~is_finite] = np.nan
    # Center each column on its median before summing to avoid precision loss from large offsets.
    medians = np.array(
        [
            [np.median(row[mask]) if mask.any() else 0.0]
            for row, mask in zip(values, is_finite)
        ]
    )
    centered = np.where(is_finite, values - medians, 0.0)
    weights = is_finite.astype(float)
    count = weights @ weights.T
    sums = centered @ weights.T
    mean_offset = sums / np.maximum(count, 1)
    min_values = np.empty_like(count)
    max_values = np.empty_like(count)
    for j, mask in enumerate(is_finite):
        pair_values = values.compress(mask, axis=1)
        min_values[:, j] = np.fmin.reduce(pair_values, axis=1, initial=np.inf)
        max_values[:, j] = np.fmax.reduce(pair_values, axis=1, initial=-np.inf)
    sum_squares = centered**2 @ weights.T - sums * mean_offset
    sum_products = centered @ centered.T - sums * mean_offset.T
    return Moments(
        count, medians + mean_offset, sum_squares, sum_products, min_values, max_values
    )


def _merge_moments(first: Moments, second: Moments) -> Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    count = first.count + second.count
    delta = second.mean - first.mean
    weight = second.count / np.maximum(count, 1)
    return Moments(
        count,
        first.mean + delta * weight,
        first.squares + second.squares + delta * delta * first.count * weight,
        first.products + second.products + delta * delta.T * first.count * weight,
        np.minimum(first.low, second.low),
        np.maximum(first.high, second.high),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of moments per column pair."""
    batch_moments = map(_compute_batch_moments, batches)
    if (first := next(batch_moments, None)) is not None:
        merged = reduce(_merge_moments, batch_moments, first)
        x, y = np.triu_indices(len(merged.count), 1)
        columns = {"x": x, "y": y}
        for name, matrix in merged._asdict().items():
            columns |= {f"x_{name}": matrix[x, y], f"y_{name}": matrix[y, x]}
        yield pa.record_batch(columns)


def compute_correlations(
    applicants: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of every feature pair over the rows where both values are finite.

    Each partition is reduced to co-moments with a few matrix products, which is far cheaper than one
    aggregate per pair; only those partial aggregates are shuffled.
    """
    schema = "x long, y long, " + ", ".join(
        f"x_{name} double, y_{name} double" for name in Moments._fields
    )
    pair_window = "OVER (PARTITION BY x, y)"
    feature_names = array(map(text, features))
    mean_deltas = (
        f"{s}_mean - try_divide(sum({s}_mean * x_count) {pair_window}, sum(x_count) {pair_window}) AS {s}_gap"
        for s in "xy"
    )
    denominator = " * ".join(
        f"sqrt(sum({s}_squares + x_count * {s}_gap * {s}_gap))" for s in "xy"
    )
    has_variance = " AND ".join(f"min({s}_low) < max({s}_high)" for s in "xy")
    pearson = f"try_divide(sum(x_products + x_count * x_gap * y_gap), {denominator})"
    redundancy = case_when(
        [
            (
                f"(abs(r) >= {number(CORRELATION_THRESHOLDS['strong_linear'])}) IS NOT TRUE",
                "NULL",
            ),
            (
                f"{is_in('feature_1', KNOWN_REDUNDANT_PAIR)} AND {is_in('feature_2', KNOWN_REDUNDANT_PAIR)}",
                "'strong_candidate'",
            ),
            (
                f"abs(r) >= {number(CORRELATION_THRESHOLDS['very_strong_linear'])}",
                "'review_high_corr'",
            ),
        ],
        "'monitor'",
    )
    # An all-null row ensures every pair is listed even for empty input, without affecting the statistics.
    null_row_df = applicants.sparkSession.sql(
        f"SELECT {', '.join(['NULL'] * len(features))}"
    )
    return (
        applicants.selectExpr(
            *(f"double({feature}) AS {feature}" for feature in features)
        )
        .union(null_row_df)
        .mapInArrow(_compute_partition_moments, schema)
        .selectExpr("*", *mean_deltas)
        .groupBy("x", "y")
        .agg(
            *to_columns(
                "bigint(sum(x_count)) AS complete_rows",
                f"IF({has_variance}, {pearson}, NULL) AS r",
            )
        )
        .selectExpr(
            f"{feature_names}[int(x)] AS feature_1",
            f"{feature_names}[int(y)] AS feature_2",
            "complete_rows",
            "IF(abs(r) > 1, sign(r), r) AS correlation",
            f"IF(r IS NULL, NULL, {label_by_threshold('abs(r)', CORRELATION_THRESHOLDS, 'very_weak_linear')}) AS strength",
            f"{redundancy} AS redundancy",
        )
    )


def sample_scatter_points(
    applicants: DataFrame, pairs=SCATTER_PAIRS, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Sample the ``size`` complete rows with the smallest seeded hash of ``row_id`` for each feature pair.

    Rows are pre-filtered by a hash threshold derived from the row count, so only a small multiple of
    ``size`` rows is shuffled, regardless of table size.
    """
    cleaned_df = missing_as_null(applicants, NUMERIC_FEATURES)
    complete_counts = cleaned_df.selectExpr(
        *(f"count({x}, {y})" for x, y in pairs)
    ).first()
    # Oversample so that the probability of getting fewer than ``size`` candidates is below 1e-80.
    expected_candidates = 2 * size + 500
    points_expr = explode_records(
        {
            "feature_x": text(x),
            "feature_y": text(y),
            "x_value": f"double({x})",
            "y_value": f"double({y})",
            "reach": number((expected_candidates / max(row_count, 1) - 0.5) * 2**64),
        }
        for (x, y), row_count in zip(pairs, complete_counts)
    )
    candidates_df = cleaned_df.selectExpr(
        "row_id", TARGET_COLUMN, f"xxhash64({seed}L, row_id) AS draw", points_expr
    ).filter("x_value IS NOT NULL AND y_value IS NOT NULL AND draw <= reach")
    sample_df = top_n_per_group(candidates_df, ["feature_x", "feature_y"], "draw", size)
    return sample_df.select(
        "feature_x", "feature_y", "row_id", "x_value", "y_value", TARGET_COLUMN
    )
