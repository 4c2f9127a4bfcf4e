"""Profiling of categorical features and default rates by category.

These columns can contain free text, so their cardinality grows with the data. No step here
collects all categories of a feature into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import (
    AUDIT_ONLY_FEATURES,
    LEAKAGE_FEATURES,
    TARGET_COLUMN,
    TEXT_FEATURES,
)
from riskloom.functions.rules import HAS_VALID_LABEL
from riskloom.functions.sql import to_columns, number, is_in, text
from riskloom.functions.values import (
    MISSING_TOKENS,
    REVIEW_TOKENS,
    WHITE_SPACE,
    normalize_text,
    fill_missing_label,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.reshape import (
    unpivot_text,
    top_n_per_group,
    fill_missing_features,
)
from riskloom.sources.workspace import materialize_with_metrics

TOP_VALUES = 5
DOMINANT_SHARE = 0.95
RARE_SHARE = 0.01
MAX_DISPLAYED_CATEGORIES = 15
MIN_RELIABLE_ROWS = 100
MIN_RELIABLE_SHARE = 0.005
FREQUENCY_ORDER = "n DESC, category"
PROXY_FEATURES = tuple(
    feature for feature in AUDIT_ONLY_FEATURES if feature in TEXT_FEATURES
)


@dataclass(frozen=True)
class Categories:
    """Counts per ``feature`` and ``category``, with totals for the source table.

    ``n`` counts all rows of a category, ``present`` those with a non-null value, ``labelled`` those with a
    0/1 target and ``bads`` the defaults. Missing values are grouped into one explicit category.
    """

    counts: DataFrame
    features: Sequence[str]
    rows: int
    labelled: int
    bads: int

    @classmethod
    def of(
        cls, applicants: DataFrame, features: Sequence[str] = TEXT_FEATURES
    ) -> "Categories":
        """Compute category counts for all features in one pass."""
        aggregated = (
            unpivot_text(applicants, features, [TARGET_COLUMN])
            .groupBy("feature", F.expr(fill_missing_label("value")).alias("category"))
            .agg(
                *to_columns(
                    "count(*) AS n",
                    "count(value) AS present",
                    f"count_if({HAS_VALID_LABEL}) AS labelled",
                    "count_if(loan_status = 1) AS bads",
                )
            )
        )
        total_exprs = (
            f"coalesce(sum({c}), 0) DIV {len(features)} AS {c}"
            for c in ("n", "labelled", "bads")
        )
        counts, metrics = materialize_with_metrics(aggregated, *total_exprs)
        return cls(counts, features, metrics["n"], metrics["labelled"], metrics["bads"])


def profile_categories(categories: Categories) -> DataFrame:
    """Profile each feature's cardinality, top and rare values, spelling variants and missing-value placeholders."""
    totals = (
        categories.counts.selectExpr(
            "*", f"IF(present > 0, {normalize_text('category')}, NULL) AS token"
        )
        .groupBy("feature")
        .agg(
            *to_columns(
                "sum(n - present) AS missing_count",
                "count(token) AS distinct_count",
                f"count_if(present > 0 AND present / {categories.rows} < {number(RARE_SHARE)}) AS rare_categories",
                "count(DISTINCT token) AS normalized_distinct",
                f"sum(IF({is_in('token', MISSING_TOKENS)}, present, 0)) AS encoded_missing_count",
                f"sum(IF({is_in('token', REVIEW_TOKENS)}, present, 0)) AS review_token_count",
            )
        )
    )
    profiles = totals.join(_get_top_categories(categories, TOP_VALUES), "feature")
    return fill_missing_features(
        profiles, categories.features, *totals.columns[1:]
    ).selectExpr(
        "feature",
        "missing_count",
        "distinct_count",
        "coalesce(leaders.category, array()) AS top_values",
        "leaders[0].n AS top_count",
        f"try_divide(top_count, {categories.rows}) AS top_rate",
        f"(top_rate >= {number(DOMINANT_SHARE)}) IS TRUE AS dominant",
        "rare_categories",
        "normalized_distinct",
        "encoded_missing_count",
        "review_token_count",
    )


def _get_top_categories(categories: Categories, top_n: int) -> DataFrame:
    """Return each feature's ``top_n`` most frequent categories as an ordered array."""
    return (
        top_n_per_group(categories.counts, ["feature"], FREQUENCY_ORDER, top_n)
        .groupBy("feature")
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(place, category, n))) AS leaders"
            )
        )
    )


def compute_display_shares(categories: Categories) -> DataFrame:
    """Return each category's share and display label, grouping the long tail into ``Other``."""
    displayed_expr = f"IF(size(leaders) > {MAX_DISPLAYED_CATEGORIES}, slice(leaders, 1, {MAX_DISPLAYED_CATEGORIES - 1}), leaders)"
    # A category literally named "Other" is merged with the long tail.
    displayed_categories = _get_top_categories(
        categories, MAX_DISPLAYED_CATEGORIES + 1
    ).selectExpr(
        "feature",
        f"filter({displayed_expr}, leader -> leader.category != 'Other') AS kept",
    )
    display_lookup = displayed_categories.selectExpr(
        "feature",
        "kept.category AS kept_names",
        f"aggregate(kept, {categories.rows}L, (rest, leader) -> rest - leader.n) AS lumped",
    )
    return join_lookup(categories.counts, display_lookup, ["feature"]).selectExpr(
        "feature",
        "category",
        "n AS row_count",
        f"n / {categories.rows} AS row_share",
        "IF(array_contains(kept_names, category), category, 'Other') AS display_category",
        "IF(array_contains(kept_names, category), n, lumped) AS display_count",
    )


def _casefold(label: Column) -> Column:
    """Apply full Unicode case folding, which Spark lacks. The UDF runs on distinct values only."""

    @F.arrow_udf("string")
    def casefold_labels(labels: pa.Array) -> pa.Array:
        return pa.array([value.casefold() for value in labels.to_pylist()], pa.string())

    return casefold_labels(label)


def find_spelling_variants(categories: Categories) -> DataFrame:
    """Find categories that differ only in case or surrounding whitespace."""
    label = _casefold(F.expr(f"btrim(category, {text(WHITE_SPACE)})"))
    return (
        categories.counts.filter("present > 0")
        .withColumn("normalized_label", label)
        .groupBy("feature", "normalized_label")
        .agg(
            *to_columns(
                "sort_array(collect_list(category)) AS variants",
                "int(count(*)) AS variant_count",
                "sum(present) AS row_count",
            )
        )
        .filter("variant_count > 1")
    )


def compute_default_rates(categories: Categories) -> DataFrame:
    """Compute each category's default rate over labelled rows, flagging groups too small to be reliable."""
    return categories.counts.filter("labelled > 0").selectExpr(
        "feature",
        "category",
        "labelled AS row_count",
        "bads AS default_count",
        "bads / labelled AS default_rate",
        f"labelled / {categories.labelled} AS row_share",
        f"default_rate - try_divide({categories.bads}, {categories.labelled}) AS default_rate_gap",
        f"labelled < {MIN_RELIABLE_ROWS} OR row_share < {number(MIN_RELIABLE_SHARE)} AS small_group",
    )


def _compute_rate_spreads(categories: Categories) -> DataFrame:
    def aggregate_reliable(agg_func, expr):
        return f"IF(count_if(NOT small_group) >= 2, {agg_func}(IF(small_group, NULL, {expr})), NULL)"

    min_rate = aggregate_reliable("min", "default_rate")
    max_rate = aggregate_reliable("max", "default_rate")
    spreads = (
        compute_default_rates(categories)
        .groupBy("feature")
        .agg(
            *to_columns(
                "count(*) AS group_count",
                "count_if(NOT small_group) AS reliable_groups",
                f"{min_rate} AS min_default_rate",
                f"{max_rate} AS max_default_rate",
                f"{max_rate} - {min_rate} AS default_rate_spread",
                f"{aggregate_reliable('max', 'abs(default_rate_gap)')} AS max_abs_gap",
            )
        )
    )
    return fill_missing_features(
        spreads, categories.features, "group_count", "reliable_groups"
    )


def rank_by_rate_gap(categories: Categories) -> DataFrame:
    """Rank features by the largest absolute gap between a reliable group's default rate and the overall rate."""
    return _compute_rate_spreads(categories).selectExpr(
        "*",
        f"{is_in('feature', LEAKAGE_FEATURES)} AS is_leakage",
        f"{is_in('feature', AUDIT_ONLY_FEATURES)} AS is_proxy",
        "row_number() OVER (ORDER BY max_abs_gap DESC, default_rate_spread DESC, feature) AS driver_rank",
    )


def rank_proxy_features(categories: Categories) -> DataFrame:
    """Rank sensitive and geographic features by the spread of default rates across their groups."""
    proxy_spreads = _compute_rate_spreads(categories).filter(
        is_in("feature", AUDIT_ONLY_FEATURES)
    )
    return proxy_spreads.selectExpr(
        "*",
        "group_count - reliable_groups AS small_groups",
        "row_number() OVER (ORDER BY default_rate_spread DESC, feature) AS review_rank",
    )
