"""Monitoring reports: feature drift, output drift, performance and alerts per batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import OUTPUT_COLUMNS, PRIMARY_FEATURES
from riskloom.functions.credit import with_policy_outputs
from riskloom.functions.sql import case_by_value, to_columns, number, is_in, text
from riskloom.operators import drift, portfolios
from riskloom.operators.distribution import Distribution
from riskloom.operators.drift import ReferenceProfile
from riskloom.operators.reshape import union_by_name
from riskloom.settings import Policy
from riskloom.sources.workspace import materialize

# Display name of each model output in reports.
OUTPUT_TITLES = dict(zip(OUTPUT_COLUMNS, ("pd", "score", "risk_grade", "decision")))


def alerts(stability_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one alert per batch for each feature or output that is not stable."""
    drifted_df = stability_df.filter("status != 'STABLE'")
    return drifted_df.selectExpr(
        *keys,
        "feature",
        f"{_alert_type_expr()} AS alert_type",
        "status AS severity",
        "psi",
    )


def _alert_type_expr() -> str:
    alert_types = {
        output: text(f"{title.upper()}_DRIFT")
        for output, title in OUTPUT_TITLES.items()
    }
    return case_by_value("feature", alert_types, "'FEATURE_DRIFT'")


def _count_output_buckets(
    pd_distribution: Distribution, profile: ReferenceProfile, policy: Policy
) -> DataFrame:
    return profile.bucketing.tally(
        with_policy_outputs(pd_distribution.counts, policy), pd_distribution.keys, "n"
    )


def compute_output_drift(
    pd_distribution: Distribution, profile: ReferenceProfile, policy: Policy
) -> DataFrame:
    """Compute PSI per batch and output, with reference and current means and medians or decision rates."""
    keys = list(pd_distribution.keys)
    counts_df = drift.rebucket_counts(
        _count_output_buckets(pd_distribution, profile, policy), profile, keys
    )
    decision_shares = dict(
        profile.shares.filter("feature = 'decision'")
        .select("bucket", "reference_share")
        .collect()
    )
    numeric_stats = {
        output: profile.bucketing.numeric[output] for output in ("pd", "credit_score")
    }
    comparison_exprs = {}
    for statistic in ("mean", "median"):
        comparison_exprs[f"reference_{statistic}"] = {
            k: number(getattr(stats, statistic)) for k, stats in numeric_stats.items()
        }
        comparison_exprs[f"current_{statistic}"] = {
            k: f"{statistic}_{OUTPUT_TITLES[k]}" for k in numeric_stats
        }
    for label, rate in portfolios.DECISION_RATES.items():
        comparison_exprs[f"reference_{rate}"] = {
            "decision": number(decision_shares[label])
        }
        comparison_exprs[f"current_{rate}"] = {"decision": rate}
    return (
        drift.compute_stability(counts_df, profile, keys)
        .join(portfolios.headline_figures(pd_distribution, policy), keys)
        .selectExpr(
            *keys,
            "feature AS output_name",
            "psi",
            "status",
            *(
                f"{case_by_value('feature', exprs)} AS {name}"
                for name, exprs in comparison_exprs.items()
            ),
        )
    )


@dataclass(frozen=True)
class MonitoringReport:
    """``batches`` has one nested row per batch; ``buckets`` has the bucket shares used to compute each PSI."""

    batches: DataFrame
    buckets: DataFrame


def analyze(
    batches: DataFrame,
    pd_distribution: Distribution,
    profile: ReferenceProfile,
    policy: Policy,
    baseline: Mapping[str, float],
) -> MonitoringReport:
    """Build a monitoring report from the batches' unscored rows and their outcome distribution."""
    keys = list(pd_distribution.keys)
    feature_counts_df = profile.bucketing.tally(
        batches.select(*keys, *PRIMARY_FEATURES), keys
    )
    counts_df = union_by_name(
        [feature_counts_df, _count_output_buckets(pd_distribution, profile, policy)]
    )
    bucket_psi_df = materialize(
        drift.compute_bucket_psi(
            drift.rebucket_counts(counts_df, profile, keys), profile, keys
        )
    )

    is_feature = is_in("feature", PRIMARY_FEATURES)

    def collect_by_psi_desc(condition, fields):
        entry = f"struct(-psi AS place, struct({fields}) AS entry)"
        return f"sort_array(collect_list(IF({condition}, {entry}, NULL))).entry"

    drift_fields = "feature, feature_type, psi, status, reference_missing_rate, current_missing_rate, missing_rate_delta"
    alert_fields = (
        f"feature, {_alert_type_expr()} AS alert_type, status AS severity, psi"
    )
    summary_df = (
        drift.aggregate_stability(bucket_psi_df, profile, keys)
        .groupBy(*keys)
        .agg(
            *to_columns(
                f"{profile.rows}L AS reference_rows",
                "max(current_rows) AS current_rows",
                f"int(count_if({is_feature} AND status = 'ALERT')) AS alert_features",
                f"int(count_if({is_feature} AND status = 'WARNING')) AS warning_features",
                *(
                    f"max(IF(feature = {text(k)}, psi, NULL)) AS {title}_psi"
                    for k, title in OUTPUT_TITLES.items()
                ),
                f"{drift.psi_status('max(psi)', profile.settings)} AS monitoring_status",
                f"{collect_by_psi_desc(is_feature, drift_fields)} AS feature_drift",
                f"{collect_by_psi_desc(f'NOT {is_feature}', 'feature AS output_name, psi, status')} AS output_drift",
                f"{collect_by_psi_desc('status != ' + text('STABLE'), alert_fields)} AS alerts",
            )
        )
    )
    for name, section_df in (
        ("outputs", portfolios.headline_figures(pd_distribution, policy)),
        (
            "performance",
            portfolios.performance(pd_distribution, baseline, profile.settings),
        ),
    ):
        summary_df = summary_df.join(
            section_df.select(
                *keys, F.struct(*section_df.drop(*keys).columns).alias(name)
            ),
            keys,
        )
    return MonitoringReport(summary_df, bucket_psi_df)
