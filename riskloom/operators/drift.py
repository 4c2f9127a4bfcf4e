"""Drift detection: the population stability index (PSI) of batches against a reference population."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import DECISIONS, GRADES, require_columns
from riskloom.errors import InputError
from riskloom.functions.sql import (
    array,
    to_columns,
    case_when,
    label_by_threshold,
    to_named_columns,
    number,
    is_in,
    text,
)
from riskloom.operators.distribution import (
    Distribution,
    quantile_probabilities,
    median,
    quantile_edges,
)
from riskloom.operators.joins import Lookup, join_lookup
from riskloom.operators.reshape import unpivot_mixed, union_by_name, with_bucket_index
from riskloom.operators.sketches import QUANTILE_ACCURACY, prepare_sketch_input
from riskloom.settings import Monitoring
from riskloom.sources.tables import create_local_table
from riskloom.sources.workspace import materialize, materialize_with_metrics

MISSING_BUCKET = "__MISSING__"
OTHER_BUCKET = "__OTHER__"
# Outputs whose buckets are defined even if they never occur in the reference.
FIXED_LEVELS = {"risk_grade": GRADES, "decision": DECISIONS}


class NumericReference(NamedTuple):
    """The inner bin edges of a numeric feature, with the mean and median of its non-missing values."""

    edges: list[float]
    mean: float | None
    median: float | None

    @property
    def bins(self) -> list[str]:
        """The bin labels; there is one more bin than there are edges."""
        return [f"bin_{index:02d}" for index in range(len(self.edges) + 1)]


@dataclass(frozen=True)
class Bucketing:
    """The mapping from feature values to bucket labels.

    Each categorical value is its own bucket, so a value matching a reserved label is merged into that bucket.
    With a ``text_prefix``, a value matching the missing label does not count towards the missing rate, and is
    merged into the missing bucket for the PSI only if it also occurs in the reference.
    """

    numeric: Mapping[str, NumericReference]
    textual: tuple[str, ...]
    text_prefix: str = ""

    @property
    def features(self) -> list[str]:
        """All feature names, with numeric features first."""
        return [*self.numeric, *self.textual]

    def sum_cells(self, unpivoted: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the weight ``n`` of unpivoted rows by ``keys``, ``feature`` and ``bucket``.

        Bins include their upper edge. Rows are grouped by feature and bin index, and labelled afterwards.
        """
        feature_edges = [reference.edges for reference in self.numeric.values()]
        edges_expr = f"get(CAST({array(array(map(number, edges)) for edges in feature_edges)} AS array<array<double>>), feature_no)"
        bucket_expr = case_when(
            [
                ("bin_no >= 0", "format_string('bin_%02d', bin_no)"),
                (f"label = {text(OTHER_BUCKET)}", "label"),
                ("label != ''", f"{text(self.text_prefix)} || label"),
            ],
            text(MISSING_BUCKET),
        )
        return (
            with_bucket_index(
                unpivoted,
                edges_expr,
                "< value",
                max(map(len, feature_edges), default=0),
            )
            .withColumns(
                to_named_columns(
                    bin_no="IF(value IS NULL, -1, position)",
                    label="coalesce(label, '')",
                )
            )
            .groupBy(*keys, "feature_no", "bin_no", "label")
            .agg(F.expr("sum(n) AS n"))
            .selectExpr(
                *keys,
                f"{array(map(text, self.features))}[feature_no] AS feature",
                f"{bucket_expr} AS bucket",
                "n",
            )
        )

    def tally(
        self, batch: DataFrame, keys: Sequence[str], weight: str = "1L"
    ) -> DataFrame:
        """Count rows (``n``) by ``keys``, ``feature`` and ``bucket`` for the known features in a batch."""
        batch_bucketing = replace(
            self,
            numeric={
                feature: reference
                for feature, reference in self.numeric.items()
                if feature in batch.columns
            },
            textual=tuple(
                feature for feature in self.textual if feature in batch.columns
            ),
        )
        weighted = batch.selectExpr(*keys, *batch_bucketing.features, f"{weight} AS n")
        return batch_bucketing.sum_cells(
            unpivot_mixed(
                weighted,
                list(batch_bucketing.numeric),
                batch_bucketing.textual,
                [*keys, "n"],
            ),
            keys,
        )

    def fixed_buckets(self) -> list[tuple[str, str]]:
        """Return the (feature, bucket) pairs that exist even when they contain no rows."""
        feature_buckets = {
            feature: reference.bins for feature, reference in self.numeric.items()
        }
        for feature in self.textual:
            feature_buckets[feature] = [
                *(self.text_prefix + level for level in FIXED_LEVELS.get(feature, ())),
                OTHER_BUCKET,
            ]
        return [
            (feature, bucket)
            for feature, buckets in feature_buckets.items()
            for bucket in (*buckets, MISSING_BUCKET)
        ]


@dataclass(frozen=True)
class ReferenceProfile:
    """Aggregate statistics of a reference population, with no row-level data.

    The shares are stored as a table, not a document, because the number of categories grows with the reference.
    """

    rows: int
    bucketing: Bucketing
    lookup: Lookup
    settings: Monitoring

    @property
    def shares(self) -> DataFrame:
        """The table of ``feature``, ``bucket`` and ``reference_share``."""
        return self.lookup.rows

    def with_shares(self, counts: DataFrame) -> DataFrame:
        """Add the ``reference_share`` to counts per batch and bucket; null for an unknown bucket."""
        # Common buckets occur in every batch, which skews the join. Detecting the hot keys rescans the counts.
        return self.lookup.joined_to(
            counts if self.lookup.is_small else materialize(counts),
            ["feature", "bucket"],
        )

    def table(self) -> DataFrame:
        """Return one row per feature and bucket, with edges, mean and median for numeric features."""
        bin_rows = [
            (feature, bucket, "numeric", lower, upper, reference.mean, reference.median)
            for feature, reference in self.bucketing.numeric.items()
            for bucket, lower, upper in zip(
                [*reference.bins, MISSING_BUCKET],
                [None, *reference.edges, None],
                [*reference.edges, None, None],
            )
        ]
        schema = (
            "feature string, bucket string, feature_type string, "
            "lower_edge double, upper_edge double, mean_value double, median_value double"
        )
        bins = create_local_table(self.shares.sparkSession, bin_rows, schema)
        return self.shares.join(bins, ["feature", "bucket"], "left").selectExpr(
            "feature",
            "bucket",
            "coalesce(feature_type, 'categorical') AS feature_type",
            "lower_edge",
            "upper_edge",
            "reference_share",
            "mean_value",
            "median_value",
        )


def _build_profile_from_counts(
    counts: DataFrame, row_count: int, bucketing: Bucketing, settings: Monitoring
) -> ReferenceProfile:
    if not row_count:
        raise InputError("the reference population is empty")
    fixed_buckets = create_local_table(
        counts.sparkSession, bucketing.fixed_buckets(), "feature string, bucket string"
    )
    shares = union_by_name([counts, fixed_buckets.coalesce(1)]).groupBy(
        "feature", "bucket"
    )
    shares = shares.agg(F.expr(f"coalesce(sum(n), 0) / {row_count} AS reference_share"))
    return ReferenceProfile(row_count, bucketing, Lookup.of(shares), settings)


def profile_reference(
    reference: DataFrame,
    features: Sequence[str],
    settings: Monitoring = Monitoring(),
    text_prefix: str = "",
) -> ReferenceProfile:
    """Compute exact quantile bins and category shares for the features in one scan of the reference."""
    require_columns(reference.columns, features)
    text_features = tuple(
        name for name in features if dict(reference.dtypes)[name] == "string"
    )
    numeric_features = [name for name in features if name not in text_features]
    value_counts, metrics = materialize_with_metrics(
        unpivot_mixed(reference, numeric_features, text_features)
        .groupBy("feature_no", "value", "label")
        .agg(F.expr("count(*) AS n")),
        "count(value) AS size",
        f"sum(n) DIV {len(features)} AS row_count",
    )
    distribution = Distribution(
        value_counts.filter("value IS NOT NULL"),
        ("feature_no",),
        "value",
        ("n",),
        metrics["size"],
    )
    num_bins = settings.numeric_bins
    summary = distribution.describe(
        quantile_edges("value", num_bins),
        "max(n_mean)",
        median("value"),
        parts=2 * num_bins,
    )
    references_by_index = {
        feature_no: NumericReference(*stats) for feature_no, *stats in summary.collect()
    }
    references = {
        name: references_by_index.get(i, NumericReference([], None, None))
        for i, name in enumerate(numeric_features)
    }
    bucketing = Bucketing(references, text_features, text_prefix)
    return _build_profile_from_counts(
        bucketing.sum_cells(value_counts, []), metrics["row_count"], bucketing, settings
    )


def sketch_reference(
    reference: DataFrame, features: Sequence[str], settings: Monitoring = Monitoring()
) -> ReferenceProfile:
    """Build a numeric profile with edges from quantile sketches. Shares are exact and no raw values are shuffled."""
    require_columns(reference.columns, features)
    probabilities = array(
        map(number, [0.5, *quantile_probabilities(settings.numeric_bins)])
    )
    sketch_exprs = (
        f"struct(percentile_approx(double({c}), {probabilities}, {QUANTILE_ACCURACY}), min({c}), max({c}), avg({c}))"
        for c in features
    )
    row_count, *summaries = (
        prepare_sketch_input(reference, features)
        .selectExpr("count(*)", *sketch_exprs)
        .first()
    )
    references = {}
    for feature, (estimates, min_value, max_value, mean) in zip(features, summaries):
        approx_median, *inner_edges = estimates or [None]
        references[feature] = NumericReference(
            sorted(set(inner_edges) - {min_value, max_value}), mean, approx_median
        )
    bucketing = Bucketing(references, ())
    return _build_profile_from_counts(
        bucketing.tally(reference, []), row_count, bucketing, settings
    )


def rebucket_counts(
    counts: DataFrame, profile: ReferenceProfile, keys: Sequence[str]
) -> DataFrame:
    """Map counts to the profile's buckets, assigning unseen categories to ``OTHER_BUCKET``.

    Rows are pre-aggregated before the join to the profile, so a hot batch or category costs only one row.
    """
    bucket = F.expr(f"IF(reference_share IS NULL, {text(OTHER_BUCKET)}, bucket)").alias(
        "bucket"
    )
    return (
        profile.with_shares(counts)
        .groupBy(*keys, "feature", bucket)
        .agg(F.expr("sum(n) AS n"))
    )


def count_batch_buckets(
    batch: DataFrame, profile: ReferenceProfile, keys: Sequence[str] = ()
) -> DataFrame:
    """Count a batch's raw rows per bucket, then apply ``rebucket_counts``."""
    return rebucket_counts(profile.bucketing.tally(batch, keys), profile, keys)


def _psi_term(current: str, reference: str, settings: Monitoring) -> str:
    actual, expected = (
        f"greatest({share}, {number(settings.share_floor)})"
        for share in (current, reference)
    )
    return f"(({actual} - {expected}) * ln({actual} / {expected}))"


def compute_bucket_psi(
    counts: DataFrame, profile: ReferenceProfile, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``current_rows``, the current and reference shares, and ``psi_term`` for each non-empty bucket."""
    group_keys = [*keys, "feature"]
    if profile.lookup.is_small:
        # A batch has no more buckets than the profile, so each window partition is small as well.
        with_totals = counts.withColumns(
            to_named_columns(
                current_rows=f"sum(n) OVER (PARTITION BY {', '.join(group_keys)})"
            )
        )
    else:
        counts = materialize(counts)
        with_totals = join_lookup(
            counts,
            counts.groupBy(*group_keys).agg(F.expr("sum(n) AS current_rows")),
            group_keys,
        )
    return profile.with_shares(with_totals).selectExpr(
        *group_keys,
        "bucket",
        "current_rows",
        "reference_share",
        "n / current_rows AS current_share",
        f"{_psi_term('current_share', 'reference_share', profile.settings)} AS psi_term",
    )


def compare_buckets(counts: DataFrame, profile: ReferenceProfile) -> DataFrame:
    """Return every profile bucket with its reference share, current share and PSI term for a single batch."""
    current = compute_bucket_psi(counts, profile).selectExpr(
        "feature", "bucket", "current_share AS found"
    )
    return profile.shares.join(current, ["feature", "bucket"], "left").selectExpr(
        "feature",
        "bucket",
        "reference_share",
        "coalesce(found, 0D) AS current_share",
        f"{_psi_term('current_share', 'reference_share', profile.settings)} AS psi_term",
    )


def psi_status(psi: str, settings: Monitoring) -> str:
    """Build an expression that classifies a PSI value as ALERT, WARNING or STABLE."""
    return label_by_threshold(
        psi, {"ALERT": settings.alert_psi, "WARNING": settings.warning_psi}, "STABLE"
    )


def compute_stability(
    counts: DataFrame, profile: ReferenceProfile, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the PSI, status and missing rates per batch and feature.

    Without keys the input is a single batch and every feature is listed, with null metrics if the batch is empty.
    """
    return aggregate_stability(compute_bucket_psi(counts, profile, keys), profile, keys)


def aggregate_stability(
    bucket_psi: DataFrame, profile: ReferenceProfile, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the output of ``compute_bucket_psi`` into the metrics of ``compute_stability``.

    Empty buckets also contribute to a batch's PSI. To avoid listing them for every batch, their contribution
    is computed as the feature's total for an empty batch minus the non-empty buckets' part of that total.
    Both are summed as decimals, so the shared terms cancel exactly.
    """
    psi_term = partial(_psi_term, settings=profile.settings)
    prefix = profile.bucketing.text_prefix
    psi_if_empty = f"sum(CAST({psi_term('0D', 'reference_share')} AS decimal(24, 20)))"

    def build_missing_share_exprs(population):
        buckets = {"missing_rate": MISSING_BUCKET, "spelled": prefix + MISSING_BUCKET}
        return (
            f"sum(IF(bucket = {text(v)}, {population}_share, 0D)) AS {population}_{k}"
            for k, v in buckets.items()
        )

    per_feature = profile.shares.groupBy("feature").agg(
        *to_columns(
            f"{psi_if_empty} AS all_empty", *build_missing_share_exprs("reference")
        )
    )
    per_batch = bucket_psi.groupBy(*keys, "feature").agg(
        *to_columns(
            "max(current_rows) AS current_rows",
            "sum(psi_term) AS occupied_terms",
            f"{psi_if_empty} AS occupied_if_empty",
            *build_missing_share_exprs("current"),
        )
    )
    psi = "occupied_terms + double(all_empty - occupied_if_empty)"
    if prefix:
        merged_term = psi_term(
            "current_missing_rate + current_spelled",
            "reference_missing_rate + reference_spelled",
        )
        separate_terms = (
            psi_term(f"current_{suffix}", f"reference_{suffix}")
            for suffix in ("missing_rate", "spelled")
        )
        psi += f" + ({merged_term} - {' - '.join(separate_terms)})"
    # The right side has one row per feature, so the broadcast size is bounded by the number of columns.
    left, right = (per_batch, per_feature) if keys else (per_feature, per_batch)
    return left.join(F.broadcast(right), "feature", "left").selectExpr(
        *keys,
        "feature",
        f"IF({is_in('feature', profile.bucketing.textual)}, 'categorical', 'numeric') AS feature_type",
        "current_rows",
        f"{psi} AS psi",
        f"IF(psi IS NULL, NULL, {psi_status('psi', profile.settings)}) AS status",
        "reference_missing_rate",
        "current_missing_rate",
        "current_missing_rate - reference_missing_rate AS missing_rate_delta",
    )


def rank_by_drift(drift: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``drift_rank``, which ranks each batch's features by descending PSI."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return drift.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY round(psi, 9) DESC, feature) AS drift_rank",
    )
