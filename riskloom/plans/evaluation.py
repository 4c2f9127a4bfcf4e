"""Evaluation and recalibration of probabilities predicted by external models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import TARGET_COLUMN, require_columns
from riskloom.functions.values import fill_missing_label
from riskloom.operators import calibration, metrics
from riskloom.operators.distribution import Distribution
from riskloom.operators.fairness import with_client_columns
from riskloom.sources.tables import read_backtest, read_history, store, store_all
from riskloom.sources.workspace import materialize, run_folder

MODEL = ["model_key"]
HOLDOUT_START = date(2024, 10, 1)
MIN_SEGMENT_ROWS = 100


def model_distributions(spark: SparkSession, data_dir: str) -> Distribution:
    """Count each model's valid scores by predicted probability."""
    return metrics.score_distribution(read_backtest(spark, data_dir), MODEL)


def with_holdout_flag(scores_df: DataFrame, start: date = HOLDOUT_START) -> DataFrame:
    """Add ``is_holdout``: true on or after ``start``, null if ``applied_on`` is null."""
    return scores_df.withColumn("is_holdout", F.col("applied_on") >= F.lit(start))


def run_evaluation(
    scores_df: DataFrame, output_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Write the metrics, curves, calibration bins and leaderboard for the models in ``scores_df``."""
    require_columns(scores_df.columns, [*MODEL, "pd", TARGET_COLUMN])
    metrics_df = metrics.evaluate(scores_df, MODEL, strict=strict)
    dist = metrics.score_distribution(scores_df, MODEL)
    tables = {
        "metrics": metrics_df,
        "curves": metrics.compute_curve_points(dist),
        "calibration_bins": metrics.compute_reliability_bins(dist),
        "leaderboard": metrics.build_leaderboard(dist),
    }
    return store_all(tables, output_dir)


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ranking metrics, the Brier score and the confusion matrix per model."""
    metrics_df = metrics.evaluate(read_backtest(spark, data_dir), MODEL, threshold=0.5)
    return metrics_df.withColumnsRenamed(
        {"precision_value": "precision_at_0_5", "recall": "recall_at_0_5"}
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ranking metrics from compact summaries, for when sorting all probabilities is too expensive."""
    return metrics.estimate_ranking_metrics(read_backtest(spark, data_dir), MODEL)


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all points on each model's ROC and precision-recall curves."""
    return metrics.compute_curve_points(model_distributions(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by decile."""
    return metrics.compute_reliability_bins(model_distributions(spark, data_dir))


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's metrics between its development period and the out-of-time holdout."""
    return metrics.compute_holdout_gaps(
        with_holdout_flag(read_backtest(spark, data_dir)), MODEL
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by their mean rank across four metrics."""
    return metrics.build_leaderboard(model_distributions(spark, data_dir))


def segment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models within each state to show where the best overall model is outperformed."""
    scores_df = with_client_columns(
        read_backtest(spark, data_dir), read_history(spark, data_dir), ["state"]
    )
    scores_df = scores_df.withColumn("state", F.expr(fill_missing_label("state")))
    return metrics.build_leaderboard(
        metrics.score_distribution(scores_df, ["state", *MODEL]), MIN_SEGMENT_ROWS
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's isotonic fit per distinct probability, and save the knots for calibrating new scores."""
    fitted_df = materialize(
        calibration.fit_isotonic(model_distributions(spark, data_dir))
    )
    store(
        calibration.isotonic_knots(fitted_df, MODEL),
        f"{run_folder(spark, 'isotonic')}/knots",
    )
    return fitted_df.withColumnsRenamed({"n": "row_count", "bads": "default_count"})


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate valid scores with per-model Platt scaling, and save the slopes and intercepts."""
    scores_df = metrics.filter_valid_scores(read_backtest(spark, data_dir))
    coefficients_df = calibration.fit_platt(
        metrics.score_distribution(scores_df, MODEL)
    )
    coefficients_df = store(coefficients_df, f"{run_folder(spark, 'platt')}/lines")
    return calibration.apply_platt(
        scores_df.select("score_id", "model_key", "pd"), coefficients_df, MODEL
    )
