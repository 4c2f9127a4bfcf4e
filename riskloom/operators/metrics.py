"""Evaluate predicted default probabilities per group: ranking metrics, curves and leaderboards.

Scores are rows with a probability ``pd`` and a label ``loan_status``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import CheckFailed
from riskloom.functions.rules import HAS_VALID_LABEL, VALID_PD, is_false_or_null
from riskloom.functions.sql import (
    explode_records,
    to_columns,
    to_named_columns,
    number,
    text,
)
from riskloom.operators.distribution import Distribution, quantile_edges
from riskloom.operators.joins import join_lookup
from riskloom.operators.reshape import with_bucket_index
from riskloom.sources.workspace import materialize

# Class counts exclude rows with a null probability.
CLASS_COUNTS = {
    "goods": "count(IF(loan_status = 0, pd, NULL))",
    "bads": "count(IF(loan_status = 1, pd, NULL))",
}
HAS_BOTH_CLASSES = "(max(goods_total) > 0 AND max(bads_total) > 0)"

# Defaults and non-defaults at or above each probability in a cumulative distribution.
TRUE_POSITIVES = "(bads_total - bads_upto + bads)"
FALSE_POSITIVES = "(goods_total - goods_upto + goods)"

_PAIRS = "(double(max(bads_total)) * max(goods_total))"
_ROC_AUC = f"sum(bads * (goods_upto - goods / 2)) / {_PAIRS}"
_METRICS = {
    "roc_auc": _ROC_AUC,
    "pr_auc": f"sum(bads * try_divide({TRUE_POSITIVES}, {TRUE_POSITIVES} + {FALSE_POSITIVES})) / max(bads_total)",
    "ks": f"max(abs(double(bads_upto) * goods_total - double(goods_upto) * bads_total)) / {_PAIRS}",
    "gini": f"2 * {_ROC_AUC} - 1",
    "brier": "sum(goods * pd * pd + bads * (1 - pd) * (1 - pd)) / max(goods_total + bads_total)",
}
METRICS = tuple(_METRICS)
COMPARED_METRICS = ("roc_auc", "pr_auc", "ks", "brier")


def metric(name: str, available: str = HAS_BOTH_CLASSES) -> str:
    """Return the SQL aggregate for one of ``METRICS`` over a cumulative distribution, null unless ``available``."""
    return f"IF({available}, {_METRICS[name]}, NULL) AS {name}"


def metric_sort_expr(name: str) -> str:
    """Return a sort expression for a metric, rounded so that floating-point noise does not break ties."""
    lower_is_better = name.endswith("brier") or name.startswith("std_")
    return f"round({name}, 12) {'ASC' if lower_is_better else 'DESC'} NULLS LAST"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a probability in [0, 1] and a label of 0 or 1."""
    return scores.filter(f"{VALID_PD} AND {HAS_VALID_LABEL}")


def score_distribution(scores: DataFrame, keys: Sequence[str]) -> Distribution:
    """Count valid rows (``n``), non-defaults (``goods``) and defaults (``bads``) per group and probability."""
    return Distribution.of(
        filter_valid_scores(scores), keys, "pd", n="count(*)", **CLASS_COUNTS
    )


def compute_ranking_metrics(distribution: Distribution) -> DataFrame:
    """Compute ``row_count`` and the five exact metrics; ties count as half and precision is not interpolated."""
    return distribution.summarize(
        "max(goods_total + bads_total) AS row_count", *map(metric, METRICS)
    )


def evaluate(
    scores: DataFrame, keys: Sequence[str], threshold: float = 0.5, strict: bool = False
) -> DataFrame:
    """Compute metrics, the confusion matrix at ``threshold`` and counts of excluded rows.

    In strict mode, raise ``CheckFailed`` on an invalid probability, an invalid label or a single-class group.
    """
    cleaned_df = scores.selectExpr(
        *keys, f"IF({VALID_PD}, pd, NULL) AS pd", "loan_status"
    )
    distribution = Distribution.of(
        cleaned_df,
        keys,
        "pd",
        n="count(*)",
        labelled=f"count_if({HAS_VALID_LABEL})",
        **CLASS_COUNTS,
    )
    predicted_positive = f"pd >= {number(threshold)}"
    true_positives = f"sum(IF({predicted_positive}, bads, 0))"
    false_positives = f"sum(IF({predicted_positive}, goods, 0))"
    confusion_exprs = {
        "true_positives": true_positives,
        "false_positives": false_positives,
        "false_negatives": f"max(bads_total) - {true_positives}",
        "true_negatives": f"max(goods_total) - {false_positives}",
        "precision_value": f"{true_positives} / greatest({true_positives} + {false_positives}, 1)",
        "recall": f"{true_positives} / greatest(max(bads_total), 1)",
    }
    report_df = distribution.summarize(
        "max(goods_total + bads_total) AS valid_rows",
        "sum(n) - max(n_total) AS invalid_pd_rows",
        "sum(n - labelled) AS invalid_label_rows",
        *map(metric, METRICS),
        *(
            f"IF({HAS_BOTH_CLASSES}, {expr}, NULL) AS {name}"
            for name, expr in confusion_exprs.items()
        ),
    )
    return _require_valid_report(materialize(report_df), keys) if strict else report_df


def _require_valid_report(report_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if report_df.isEmpty():
        raise CheckFailed("there are no scores to evaluate")
    invalid_group = (
        report_df.filter("invalid_pd_rows + invalid_label_rows > 0 OR roc_auc IS NULL")
        .orderBy(*keys)
        .first()
    )
    if invalid_group is None:
        return report_df
    if invalid_group.invalid_pd_rows:
        reason = f"an invalid probability in {invalid_group.invalid_pd_rows} rows"
    elif invalid_group.invalid_label_rows:
        reason = f"an invalid label in {invalid_group.invalid_label_rows} rows"
    else:
        reason = "a single class"
    raise CheckFailed(
        f"{', '.join(str(invalid_group[key]) for key in keys)} has {reason}"
    )


def compute_curve_points(distribution: Distribution) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability."""
    return (
        distribution.cumulative()
        .filter("goods_total > 0 AND bads_total > 0")
        .selectExpr(
            *distribution.keys,
            "pd",
            f"{TRUE_POSITIVES} AS true_positives",
            f"{FALSE_POSITIVES} AS false_positives",
            "true_positives / bads_total AS true_positive_rate",
            "false_positives / goods_total AS false_positive_rate",
            "true_positives / (true_positives + false_positives) AS precision_value",
        )
    )


def compute_reliability_bins(
    distribution: Distribution, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed default rates by probability quantile; tied scores share a bin."""
    edges_df = distribution.describe(
        f"{quantile_edges('pd', num_bins)} AS edges", parts=num_bins
    )
    return (
        with_bucket_index(
            join_lookup(distribution.counts, edges_df, distribution.keys),
            "edges",
            "< pd",
            num_bins - 1,
        )
        .groupBy(*distribution.keys, F.expr("position + 1").alias("bin_no"))
        .agg(
            *to_columns(
                "sum(n) AS row_count",
                "min(pd) AS min_pd",
                "max(pd) AS max_pd",
                "sum(n * pd) / sum(n) AS mean_pd",
                "sum(bads) / sum(n) AS observed_default_rate",
            )
        )
        .selectExpr(
            "*",
            "observed_default_rate - mean_pd AS calibration_error",
            "abs(calibration_error) AS abs_calibration_error",
        )
    )


def compute_holdout_gaps(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare metrics between the development and holdout splits, ignoring rows where ``is_holdout`` is null."""
    is_excluded = (
        f"{is_false_or_null(f'{VALID_PD} AND {HAS_VALID_LABEL}')} OR is_holdout IS NULL"
    )
    splits_df = scores.selectExpr(
        *keys,
        "is_holdout IS TRUE AS later",
        f"IF({is_excluded}, NULL, pd) AS pd",
        "loan_status",
    )
    metrics_df = compute_ranking_metrics(
        Distribution.of(splits_df, [*keys, "later"], "pd", **CLASS_COUNTS)
    )
    metric_records = (
        {
            "metric": text(name),
            "development_value": f"max(IF(later, NULL, {name}))",
            "holdout_value": f"max(IF(later, {name}, NULL))",
        }
        for name in COMPARED_METRICS
    )
    comparison_df = metrics_df.groupBy(*keys).agg(
        F.expr(explode_records(metric_records))
    )
    return comparison_df.selectExpr(
        "*", "abs(development_value - holdout_value) AS absolute_gap"
    )


def build_leaderboard(distribution: Distribution, min_rows: int = 0) -> DataFrame:
    """Rank models by their mean rank across four metrics, partitioned by any keys other than ``model_key``."""
    segment_keys = [key for key in distribution.keys if key != "model_key"]
    partition_by = f"PARTITION BY {', '.join(segment_keys)}" if segment_keys else ""
    rank_exprs = {
        f"{name}_rank": f"rank() OVER ({partition_by} ORDER BY {metric_sort_expr(name)})"
        for name in COMPARED_METRICS
    }
    overall_order = "mean_rank, roc_auc_rank, pr_auc_rank, brier_rank, model_key"
    return (
        compute_ranking_metrics(distribution)
        .filter(f"roc_auc IS NOT NULL AND row_count >= {min_rows}")
        .withColumns(to_named_columns(**rank_exprs))
        .withColumns(
            to_named_columns(
                mean_rank=f"({' + '.join(rank_exprs)}) / {len(rank_exprs)}"
            )
        )
        .withColumns(
            to_named_columns(
                overall_rank=f"row_number() OVER ({partition_by} ORDER BY {overall_order})"
            )
        )
        .drop("gini", *rank_exprs)
    )


def estimate_ranking_metrics(
    scores: DataFrame, keys: Sequence[str], resolution: int = 2048
) -> DataFrame:
    """Estimate ROC-AUC, average precision and KS without shuffling or sorting the scores.

    Approximate quantiles of the defaults' probabilities serve as bucket edges, and all rows are counted
    on or between those edges. Only rows strictly between two edges are incorrectly treated as tied. Each
    such bucket holds about ``1 / resolution`` of the defaults, regardless of ties, clusters or class balance.
    """
    valid_df = filter_valid_scores(scores).select(*keys, "pd", "loan_status")
    quantile_levels = F.from_json(
        F.lit(str([step / resolution for step in range(1, resolution)])),
        "array<double>",
    )
    approx_quantiles = F.percentile_approx("pd", quantile_levels, 5 * resolution)
    edges_df = (
        valid_df.filter("loan_status = 1")
        .groupBy(*keys)
        .agg(approx_quantiles.alias("edges"))
    )
    # These metrics depend only on rank order, so the bucket index can replace the probability.
    bucketed_df = with_bucket_index(
        join_lookup(valid_df, edges_df, keys), "edges", "< pd", resolution - 1
    ).selectExpr(
        *keys, "loan_status", "2 * position + IF(get(edges, position) = pd, 1, 0) AS pd"
    )
    return Distribution.of(bucketed_df, keys, "pd", **CLASS_COUNTS).summarize(
        "sum(goods + bads) AS valid_rows",
        "sum(bads) AS defaults",
        *map(metric, ("roc_auc", "pr_auc", "ks", "gini")),
    )
