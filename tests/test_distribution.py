"""Tests for exact order statistics and skew handling in joins."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.operators import distribution
from riskloom.operators.distribution import SLICE_ROWS_SETTING, Distribution
from riskloom.operators.drift import profile_reference
from riskloom.operators.joins import BROADCAST_BYTES_SETTING, Lookup, join_lookup
from riskloom.operators.preprocessing import fit_preprocessors
from riskloom.operators.reshape import with_bucket_index
from riskloom.sources.tables import create_local_table
from riskloom.sources.workspace import session_settings
from tests.support import collect_by_key, column, get_physical_plan

RNG = np.random.default_rng(1)
GROUPS = {
    "spread": RNG.lognormal(size=400),
    "tied": RNG.integers(-2, 3, 300).astype(float),
    "clustered": 0.2 + RNG.random(500) * 1e-6,
    "constant": np.full(7, 0.1),
    "single": np.array([3.0]),
}


def make_distribution(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return Distribution.of(
        create_local_table(spark, rows, "name string, value double"), ["name"], "value"
    )


def test_quantiles_and_moments_match_numpy(spark, any_scale):
    probabilities = [Fraction(percent, 100) for percent in (0, 1, 30, 50, 99, 100)]
    summary_df = make_distribution(spark, GROUPS | {"empty": []}).describe(
        f"{distribution.quantiles('value', probabilities)} AS quantiles",
        f"{distribution.sample_stddev('value')} AS deviation",
        f"{distribution.skewness('value')} AS skewness",
        parts=100,
    )
    actual = collect_by_key(summary_df, "name")
    for name, values in GROUPS.items():
        assert actual[name].quantiles == pytest.approx(
            np.quantile(values, np.array(probabilities, float)), rel=1e-13
        )
    for name in ("spread", "tied", "clustered"):
        assert actual[name].deviation == pytest.approx(GROUPS[name].std(ddof=1))
    assert actual["constant"][2:] == (0, 0)
    assert actual["single"][2:] == (None, None)
    assert actual["empty"][1:] == ([None] * 6, None, None)


def test_quantile_at_data_point_is_exact(spark):
    edges_df = make_distribution(spark, {"steps": np.arange(91) * 1.1}).summarize(
        distribution.quantile_edges("value", 10)
    )
    assert edges_df.first()[1] == [step * 1.1 for step in range(9, 90, 9)]


def test_group_medians_are_independent_of_slice_boundaries(spark, any_scale):
    groups = {
        str(size): RNG.integers(0, 3 * size, size).astype(float)
        for size in range(1, 80)
    }
    actual = dict(
        make_distribution(spark, groups)
        .describe(distribution.median("value"))
        .collect()
    )
    assert actual == {name: np.median(values) for name, values in groups.items()}


def test_rejects_null_group_key(spark):
    with pytest.raises(InputError, match="needs a value in name"):
        make_distribution(spark, {None: [1.0]})


def test_slice_size_is_bounded_for_skewed_and_clustered_data(spark):
    values = np.concatenate(
        [np.full(30_000, 0.5), 0.2 + RNG.random(30_000) * 1e-9, RNG.random(30_000)]
    )
    df = spark.createDataFrame(pa.table({"value": values})).selectExpr(
        "'hot' AS name", "value"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "2000"}):
        cumulative_df = Distribution.of(df, ["name"], "value").cumulative()
    assert (
        cumulative_df.groupBy("slice_no").count().selectExpr("max(count)").first()[0]
        <= 2000
    )
    assert (
        column(cumulative_df, "n_upto", "value")
        == np.unique(values, return_counts=True)[1].cumsum().tolist()
    )


@pytest.mark.parametrize("edges", [[], [1], [1, 2, 2, 4], list(range(8))])
def test_bucket_index_counts_edges_below_value(spark, edges):
    df = create_local_table(
        spark, [(x, edges) for x in range(-1, 10)], "x int, edges array<int>"
    )
    actual = column(with_bucket_index(df, "edges", "< x", 8), "position", "x")
    assert actual == [sum(edge < x for edge in edges) for x in range(-1, 10)]


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    df = spark.range(100).selectExpr("id % 2 AS key")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        small_df, large_df = (
            spark.range(2).selectExpr("id AS key", f"array(repeat('x', {n})) AS notes")
            for n in (9, 900)
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            join_lookup(df, small_df, ["key"])
        )
        assert "Broadcast" not in get_physical_plan(join_lookup(df, large_df, ["key"]))


def test_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark, as_if_huge):
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(1000).groupBy("id").count().withColumnRenamed("id", "key")
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = join_lookup(df, lookup_df, ["key"])
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
    assert sum(size for _, size, _ in partition_stats) == 300_000
    assert (
        sum(matches or 0 for _, _, matches in partition_stats)
        == df.filter("key < 1000").count()
    )
    assert max(size for _, size, _ in partition_stats) < 50_000


@pytest.fixture
def fixed_shuffles(spark, as_if_huge):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_handles_mismatched_key_types(spark, fixed_shuffles):
    df = spark.range(0, 5000, numPartitions=16).selectExpr("int(id % 2) AS key")
    lookup_df = spark.range(2).toDF("key")
    joined_df = join_lookup(df, lookup_df, ["key"], "inner")
    assert joined_df.count() == 5000 and largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize(
    "value", ["binary(wide)", "map(1, wide)", "array(struct(map(wide, 1)))"]
)
def test_lookup_size_estimate_includes_binary_and_nested_values(spark, value):
    df = spark.range(1, 10).selectExpr("id", "repeat('x', 1000) AS wide")
    lookup_df = df.selectExpr("id", f"{value} AS held").unionByName(
        spark.range(1), allowMissingColumns=True
    )
    assert 9000 < Lookup.of(lookup_df).measured["bytes"] < 11_000


def test_encoding_and_reference_share_joins_split_skewed_category(
    spark, fixed_shuffles
):
    df = spark.range(0, 50_000, 1, 16).selectExpr(
        "id", "IF(id % 100 < 84, 'N', string(id)) AS loan_intent"
    )
    encoded_df = fit_preprocessors(df, ["loan_intent", "id"], ["true"])[0].look_up(
        df, "level_no"
    )
    assert (
        encoded_df.filter("loan_intent_level_no IS NOT NULL").count() == 50_000
        and largest_task_share(encoded_df) < 0.25
    )

    buckets_df = df.selectExpr(
        "id AS batch", "'loan_intent' AS feature", "loan_intent AS bucket"
    )
    shares_df = profile_reference(df, ["loan_intent"]).with_shares(buckets_df)
    assert (
        shares_df.filter("reference_share = 0.84").count() == 42_000
        and largest_task_share(shares_df) < 0.25
    )
