"""Jobs that apply, evaluate, optimise and audit the lending policy using precomputed probabilities."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import AUDIT_ONLY_FEATURES, require_columns
from riskloom.errors import CheckFailed
from riskloom.functions.credit import with_policy_outputs
from riskloom.functions.rules import VALID_PD, is_false_or_null
from riskloom.operators import decisions, fairness
from riskloom.operators.metrics import score_distribution, filter_valid_scores
from riskloom.plans.evaluation import MODEL, model_distributions, with_holdout_flag
from riskloom.settings import Policy, PolicyLimits, Utility
from riskloom.sources.tables import read_backtest, read_history, store, store_all
from riskloom.sources.workspace import materialize_with_metrics, run_folder


def run_policy(scores_df: DataFrame, policy: Policy, output_dir: str) -> DataFrame:
    """Add a score, grade and decision for valid probabilities. Invalid ones are quarantined, never clipped."""
    require_columns(scores_df.columns, ["pd"])
    reason_expr = "CASE WHEN pd IS NULL OR isnan(pd) THEN 'missing_pd' ELSE 'pd_out_of_range' END AS reason"
    store(
        scores_df.filter(is_false_or_null(VALID_PD)).selectExpr("*", reason_expr),
        f"{output_dir}/quarantine",
    )
    return with_policy_outputs(scores_df.filter(VALID_PD), policy)


def run_policy_design(
    scores_df: DataFrame,
    output_dir: str,
    utility: Utility = Utility(),
    limits: PolicyLimits = PolicyLimits(),
) -> dict[str, DataFrame]:
    """Write each model's threshold ``candidates`` and the ``unresolved_models`` with no feasible pair."""
    distribution = score_distribution(scores_df, MODEL)
    candidates_df, check_metrics = materialize_with_metrics(
        decisions.threshold_candidates(distribution, utility, limits),
        "count_if(abs(approval_rate + review_rate + rejection_rate - 1) > 1e-9) AS unsound",
    )
    if check_metrics["unsound"]:
        raise CheckFailed("the decision rates of a candidate do not sum to 1")
    unresolved_df = decisions.without_feasible_policy(distribution, candidates_df)
    return store_all(
        {"candidates": candidates_df, "unresolved_models": unresolved_df}, output_dir
    )


def audit_group_fairness(
    scores_df: DataFrame, applicants: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Compute policy rates for each audit group, checking that the join preserves the row count."""
    valid_df = filter_valid_scores(scores_df)
    joined_df = fairness.with_client_columns(valid_df, applicants, AUDIT_ONLY_FEATURES)
    return fairness.audit_groups(
        joined_df, MODEL, policy, expected_rows=valid_df.count()
    )


def apply_credit_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, grade and decision for each valid probability under the frozen policy."""
    scores_df = read_backtest(spark, data_dir).select("score_id", "model_key", "pd")
    return run_policy(scores_df, Policy(), run_folder(spark, "policy"))


def score_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's score range and whether scores decrease monotonically with default probability."""
    return decisions.score_mapping(read_backtest(spark, data_dir), MODEL, Policy())


def risk_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's quintile-based risk grades and whether observed default rates rise across them."""
    return decisions.grade_summary(model_distributions(spark, data_dir), Policy())


def decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, predicted risk and observed defaults by decision under the frozen policy."""
    return decisions.decision_summary(read_backtest(spark, data_dir), MODEL, Policy())


def policy_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decision rates, default capture and utility for each model under the frozen policy."""
    return decisions.policy_outcomes(read_backtest(spark, data_dir), MODEL, Policy())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default capture and approvals at each candidate threshold."""
    return decisions.sweep(model_distributions(spark, data_dir))


def optimize_policy_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all threshold pairs per model, identifying the highest-utility pair within the business limits."""
    return run_policy_design(
        read_backtest(spark, data_dir), run_folder(spark, "policy-design")
    )["candidates"]


def policy_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select thresholds on the development period and evaluate them once on the holdout."""
    return decisions.backtest_thresholds(
        with_holdout_flag(read_backtest(spark, data_dir)), MODEL
    )


def fairness_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approvals, default capture and false rejections by gender and geographic group."""
    return fairness.large_groups(
        audit_group_fairness(
            read_backtest(spark, data_dir), read_history(spark, data_dir)
        )
    )


def fairness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest group disparities per model and audit variable."""
    return fairness.widest_gaps(
        audit_group_fairness(
            read_backtest(spark, data_dir), read_history(spark, data_dir)
        ),
        MODEL,
    )
