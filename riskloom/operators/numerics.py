"""Exact profiles of numeric features and how they relate to default."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import (
    AUDIT_ONLY_FEATURES,
    LEAKAGE_FEATURES,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
)
from riskloom.functions.rules import HAS_VALID_LABEL
from riskloom.functions.sql import (
    array,
    explode_records,
    bucketize,
    to_columns,
    label_by_threshold,
    to_named_columns,
    number,
    is_in,
    text,
)
from riskloom.functions.values import missing_as_null
from riskloom.operators.distribution import (
    Distribution,
    median,
    quantile,
    sample_stddev,
    skewness,
)
from riskloom.operators.reshape import unpivot_numeric, fill_missing_features

PROFILE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
SKEW_CLASSES = {"strong_skew": 2.0, "moderate_skew": 1.0}
EXTREME_TAIL_FACTOR = 5

MAIN_FEATURES = (
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "loan_to_income_ratio",
    "debt_to_income_ratio",
    "credit_utilization_ratio",
    "past_delinquencies",
    "other_debt",
)
RISK_BANDS = {
    "person_income": (25_000, 50_000, 75_000, 100_000),
    "loan_to_income_ratio": (0.1, 0.2, 0.3, 0.4),
    "debt_to_income_ratio": (0.1, 0.2, 0.3, 0.4),
}


def feature_values(
    applicants: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> Distribution:
    """Count rows (``n``), defaults (``bads``) and non-defaults (``goods``) per feature and value."""
    count_exprs = {
        "n": "count(*)",
        "bads": "count_if(loan_status = 1)",
        "goods": "count_if(loan_status = 0)",
    }
    return Distribution.of(
        unpivot_numeric(applicants, features, [TARGET_COLUMN]),
        ["feature"],
        "value",
        **count_exprs,
    )


def profile_features(
    distribution: Distribution, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute quantiles, moments, zero and negative counts, and review flags for each feature."""
    summary_df = distribution.describe(
        "max(n_total) AS present_count",
        "sum(n) - max(n_total) AS missing_count",
        "min(value) AS min_value",
        *(
            f"{quantile('value', Fraction(p, 100))} AS p{p:02d}"
            for p in PROFILE_PERCENTILES
        ),
        "max(value) AS max_value",
        "max(n_mean) AS mean_value",
        f"{sample_stddev('value')} AS std_value",
        f"{skewness('value')} AS skewness",
        "sum(IF(value = 0, n, 0)) AS zero_count",
        "sum(IF(value < 0, n, 0)) AS negative_count",
        parts=100,
    )
    skew_class = label_by_threshold("abs(skewness)", SKEW_CLASSES, "roughly_symmetric")
    count_columns = ("present_count", "missing_count", "zero_count", "negative_count")
    return fill_missing_features(summary_df, features, *count_columns).selectExpr(
        "*",
        f"IF(skewness IS NULL, 'unknown', {skew_class}) AS skew_class",
        f"coalesce(abs(try_divide(max_value, p99)) >= {EXTREME_TAIL_FACTOR}, false) AS extreme_tail",
    )


def build_review_notes(profile_df: DataFrame, rule_impact_df: DataFrame) -> DataFrame:
    """List the reasons each feature needs review, based on its profile and range rule violations."""
    note_conditions = {
        "'has_missing'": "missing_count > 0",
        "skew_class": is_in("skew_class", SKEW_CLASSES),
        "'extreme_tail'": "extreme_tail",
        "'has_negatives'": "negative_count > 0",
        "'potential_leakage'": is_in("feature", LEAKAGE_FEATURES),
        "'sensitive_or_proxy'": is_in("feature", AUDIT_ONLY_FEATURES),
    }
    notes_expr = array(
        f"IF({condition}, {note}, NULL)" for note, condition in note_conditions.items()
    )
    violations_df = (
        rule_impact_df.filter("affected_rows > 0")
        .groupBy("feature")
        .agg(F.collect_list("rule_name").alias("rules"))
    )
    return profile_df.join(violations_df, "feature", "left").selectExpr(
        "feature",
        f"concat(array_compact({notes_expr}), sort_array(coalesce(rules, array()))) AS review_notes",
        "size(review_notes) > 0 AS needs_review",
    )


def equal_width_bins(df: DataFrame, keys: Sequence[str], num_bins: int) -> DataFrame:
    """Sum ``n`` by equal-width bin of ``value`` between each group's ``low`` and ``high``, including empty bins."""
    bin_no = f"IF(high = low, 0, int(least({num_bins - 1}, floor((value - low) * {num_bins} / (high - low)))))"
    return (
        df.groupBy(*keys, "low", "high", F.expr(bin_no).alias("bin_no"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys, "low", "high")
        .agg(*to_columns("map_from_entries(collect_list(struct(bin_no, n))) AS filled"))
        .selectExpr(
            "*", f"explode(sequence(0, IF(high = low, 0, {num_bins - 1}))) AS bin_no"
        )
        .selectExpr(
            *keys,
            "bin_no",
            f"low + bin_no * (high - low) / {num_bins} AS lower_edge",
            f"low + (bin_no + 1) * (high - low) / {num_bins} AS upper_edge",
            "coalesce(filled[bin_no], 0) AS row_count",
        )
    )


def compute_histograms(distribution: Distribution, num_bins: int = 40) -> DataFrame:
    """Compute an equal-width histogram per feature, clipping strongly skewed features at the 99th percentile."""
    bounds_df = distribution.describe(
        "min(value) AS low",
        "max(value) AS top",
        f"{quantile('value', Fraction(99, 100))} AS p99",
        f"{skewness('value')} AS skew",
        parts=100,
    ).selectExpr(
        "feature",
        "low",
        f"coalesce(abs(skew) >= {number(SKEW_CLASSES['strong_skew'])} AND p99 < top, false) AS clipped",
        "IF(clipped, p99, top) AS high",
    )
    # There is one row per feature, so the broadcast size is bounded by the number of columns.
    counts_df = distribution.counts.filter("value IS NOT NULL").join(
        F.broadcast(bounds_df), "feature"
    )
    binned_df = equal_width_bins(
        counts_df.withColumns(to_named_columns(value="least(value, high)")),
        ["feature", "clipped"],
        num_bins,
    )
    return binned_df.select(
        "feature", "bin_no", "lower_edge", "upper_edge", "row_count", "clipped"
    )


def summarize_by_target(distribution: Distribution) -> DataFrame:
    """Summarize the distribution of each main feature for defaults and non-defaults."""
    class_records = (
        {
            TARGET_COLUMN: str(status),
            "present_count": f"max({measure}_total)",
            "missing_count": f"sum({measure}) - max({measure}_total)",
            "mean_value": f"max({measure}_mean)",
            "std_value": sample_stddev("value", measure),
            **{
                name: quantile("value", Fraction(quartile, 4), measure)
                for quartile, name in enumerate(
                    ("min_value", "p25", "median_value", "p75", "max_value")
                )
            },
        }
        for status, measure in enumerate(("goods", "bads"))
    )
    filter_expr = (
        f"present_count + missing_count > 0 AND {is_in('feature', MAIN_FEATURES)}"
    )
    return distribution.describe(explode_records(class_records), parts=4).filter(
        filter_expr
    )


def rank_by_median_gap(distribution: Distribution) -> DataFrame:
    """Rank the main features by the absolute difference between class medians, in standard deviations."""
    summary_df = distribution.describe(
        f"{median('value', 'bads')} AS default_median",
        f"{median('value', 'goods')} AS non_default_median",
        "max(bads_mean) - max(goods_mean) AS mean_diff",
        f"{sample_stddev('value')} AS deviation",
    )
    return (
        summary_df.filter(
            f"mean_diff IS NOT NULL AND {is_in('feature', MAIN_FEATURES)}"
        )
        .selectExpr(
            "feature",
            "default_median",
            "non_default_median",
            "default_median - non_default_median AS median_diff",
            "mean_diff",
            "try_divide(median_diff, abs(non_default_median)) AS median_lift",
            "try_divide(median_diff, deviation) AS standardized_diff",
        )
        .withColumns(
            to_named_columns(
                driver_rank="row_number() OVER (ORDER BY abs(standardized_diff) DESC, feature)"
            )
        )
    )


def compute_band_default_rates(applicants: DataFrame, bands=RISK_BANDS) -> DataFrame:
    """Compute default rates for fixed bands of each feature in a single aggregation, including empty bands."""
    band_numbers = {
        feature: [str(band) for band in range(1, len(edges) + 2)]
        for feature, edges in bands.items()
    }
    banded_df = missing_as_null(applicants.filter(HAS_VALID_LABEL), bands).selectExpr(
        TARGET_COLUMN,
        *(
            f"{bucketize(feature, edges, band_numbers[feature])} AS {feature}"
            for feature, edges in bands.items()
        ),
    )

    def default_rate_expr(feature, band):
        return f"avg(IF({feature} = {band}, loan_status, NULL))"

    band_records = (
        {
            "feature": text(feature),
            "band_no": band,
            "row_count": f"count_if({feature} = {band})",
            "default_count": f"count_if({feature} = {band} AND loan_status = 1)",
            "default_rate": default_rate_expr(feature, band),
            "row_share": f"try_divide(count_if({feature} = {band}), count(*))",
            "default_rate_gap": f"{default_rate_expr(feature, band)} - avg(loan_status)",
            "end_to_end_delta": f"{default_rate_expr(feature, feature_bands[-1])} - {default_rate_expr(feature, feature_bands[0])}",
        }
        for feature, feature_bands in band_numbers.items()
        for band in feature_bands
    )
    return banded_df.selectExpr(explode_records(band_records))
