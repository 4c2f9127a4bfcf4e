"""Monitoring jobs that compare current applications with the reference population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import (
    OUTPUT_COLUMNS,
    PRIMARY_FEATURES,
    PRIMARY_NUMERIC_FEATURES,
    TARGET_COLUMN,
    require_columns,
)
from riskloom.concurrency import run_concurrently
from riskloom.errors import InputError
from riskloom.functions.sql import array, case_by_value, number
from riskloom.models.credit_model import CreditModel
from riskloom.operators import drift, monitoring, portfolios
from riskloom.operators.drift import ReferenceProfile
from riskloom.plans.scoring import PORTFOLIO, portfolio_probabilities
from riskloom.settings import Monitoring
from riskloom.sources import requests, uploads
from riskloom.sources.profiles import load_profile, save_profile
from riskloom.sources.tables import (
    read_feed,
    read_history,
    read_table,
    store,
    store_all,
)
from riskloom.sources.workspace import materialize, run_folder, generate_run_id

TOP_DRIFT_COUNT = 10
_BATCH_SUMMARY_COLUMNS = (
    "current_rows",
    "alert_features",
    "warning_features",
    "pd_psi",
    "monitoring_status",
    *(
        f"performance.{name}"
        for name in ("performance_status", "roc_auc", "brier", "calibration_gap")
    ),
)


def build_scored_profile(
    reference_df: DataFrame, model: CreditModel, settings: Monitoring = Monitoring()
) -> ReferenceProfile:
    """Score the reference population and profile its raw primary features and model outputs."""
    return drift.profile_reference(
        model.score(reference_df, PRIMARY_FEATURES),
        PRIMARY_FEATURES + OUTPUT_COLUMNS,
        settings,
    )


def run_reference_build(
    reference_df: DataFrame,
    model: CreditModel,
    output_dir: str,
    settings: Monitoring = Monitoring(),
) -> None:
    """Score the reference population and save its profile."""
    save_profile(
        build_scored_profile(reference_df, model, settings), model.identity, output_dir
    )


def run_monitoring(
    batches_df: DataFrame,
    keys: Sequence[str],
    model: CreditModel,
    profile_dir: str,
    report_dir: str,
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """Compare each batch with the saved profile, write the report and return one nested row per batch.

    Labels are joined from ``outcomes`` on ``application_id`` if provided, and otherwise read from the
    input's ``loan_status`` column. They are never used as model inputs.
    """
    spark = batches_df.sparkSession
    require_columns(batches_df.columns, [*keys, *PRIMARY_FEATURES])
    profile = load_profile(spark, profile_dir, model.identity)
    if outcomes is None:
        scored_df = model.score(
            batches_df,
            [
                *keys,
                *(c for c in (TARGET_COLUMN, "is_reported") if c in batches_df.columns),
            ],
        )
    else:
        scored_df = portfolios.with_latest_outcomes(
            model.score(batches_df, [*keys, "application_id"]), outcomes
        )
    distribution = portfolios.outcome_distribution(scored_df, keys)
    report = monitoring.analyze(
        batches_df, distribution, profile, model.policy, model.baseline
    )
    metadata_columns = {
        "created_at": F.current_timestamp(),
        **{name: F.lit(value) for name, value in model.identity.items()},
    }

    def write_batches():
        report_df = materialize(report.batches.withColumns(metadata_columns))
        report_df.write.json(f"{report_dir}/batches", ignoreNullFields=False)
        return report_df

    return run_concurrently(
        spark,
        [write_batches, lambda: report.buckets.write.json(f"{report_dir}/buckets")],
    )[0]


def new_report_folder(base_dir: str) -> str:
    """Return a new timestamped report path under ``base_dir``."""
    return f"{base_dir}/monitoring_report_{generate_run_id()}"


def run_portfolio_monitoring(
    feed_df: DataFrame,
    model: CreditModel,
    profile_dir: str,
    output_dir: str,
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """Monitor each portfolio, treating input without ``portfolio_id`` as a single batch."""
    if feed_df.isEmpty():
        raise InputError("there are no applications to monitor")
    batches_df = (
        feed_df
        if "portfolio_id" in feed_df.columns
        else feed_df.withColumn("portfolio_id", F.lit(0))
    )
    return run_monitoring(
        batches_df,
        PORTFOLIO,
        model,
        profile_dir,
        new_report_folder(output_dir),
        outcomes,
    )


def run_upload_monitoring(
    lines_df: DataFrame, model: CreditModel, profile_dir: str, output_dir: str
) -> DataFrame:
    """Monitor each uploaded file, listing rejected uploads and malformed lines in the same report."""
    parsed = uploads.parse(lines_df)
    report_dir = new_report_folder(output_dir)
    tasks = [
        lambda: run_monitoring(
            parsed.applicants, ["upload_id"], model, profile_dir, report_dir
        ),
        lambda: store_all(parsed.ledgers(), report_dir),
    ]
    return run_concurrently(lines_df.sparkSession, tasks)[0]


def run_request_monitoring(
    requests_df: DataFrame, model: CreditModel, profile_dir: str, output_dir: str
) -> DataFrame:
    """Monitor each logged request on the monitoring route, listing rejected requests in the report."""
    parsed_df = requests.parse(
        requests_df.filter(F.col("route") == requests.LABELLED_ROUTE)
    )
    report_dir = new_report_folder(output_dir)
    store(requests.get_rejected_requests(parsed_df), f"{report_dir}/refused_requests")
    return run_monitoring(
        requests.applicants(parsed_df), ["request_id"], model, profile_dir, report_dir
    )


def prepare_reference(spark: SparkSession, data_dir: str) -> tuple[CreditModel, str]:
    """Profile the applicant history with the frozen model and return the model and profile directory."""
    model = CreditModel.from_tables(spark, data_dir)
    profile_dir = run_folder(spark, "reference")
    run_reference_build(read_history(spark, data_dir), model, profile_dir)
    return model, profile_dir


def build_reference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and reload the reference profile, returning its bins, categories and proportions."""
    model, profile_dir = prepare_reference(spark, data_dir)
    return load_profile(spark, profile_dir, model.identity).table()


def monitor_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift metrics and monitoring status for each portfolio."""
    feed_df = read_feed(spark, data_dir)
    outcomes_df = read_table(spark, data_dir, "loan_outcomes")
    model, profile_dir = prepare_reference(spark, data_dir)
    report_df = run_portfolio_monitoring(
        feed_df, model, profile_dir, run_folder(spark, "monitoring"), outcomes_df
    )
    return report_df.select(
        "portfolio_id",
        "reference_rows",
        "current_rows",
        "alert_features",
        "warning_features",
        "pd_psi",
        "score_psi",
        "risk_grade_psi",
        "decision_psi",
        "monitoring_status",
        "performance.performance_status",
    )


def monitor_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring summary for each upload, with performance metrics for labelled files."""
    lines_df = read_table(spark, data_dir, "upload_lines")
    report_df = run_upload_monitoring(
        lines_df, *prepare_reference(spark, data_dir), run_folder(spark, "monitoring")
    )
    return report_df.select("upload_id", *_BATCH_SUMMARY_COLUMNS)


def monitor_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring summary for each accepted request on the monitoring route."""
    requests_df = read_table(spark, data_dir, "api_requests")
    report_df = run_request_monitoring(
        requests_df,
        *prepare_reference(spark, data_dir),
        run_folder(spark, "monitoring"),
    )
    return report_df.select("request_id", *_BATCH_SUMMARY_COLUMNS)


def _compute_input_drift(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    profile = drift.profile_reference(
        read_history(spark, data_dir), PRIMARY_FEATURES, text_prefix="="
    )
    counts_df = drift.count_batch_buckets(read_feed(spark, data_dir), profile, keys)
    return drift.rank_by_drift(drift.compute_stability(counts_df, profile, keys), keys)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each primary feature's drift and missing-rate change between the history and the feed."""
    return _compute_input_drift(spark, data_dir, []).drop("current_rows")


def portfolio_top_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features with the highest drift in each portfolio."""
    ranked_df = _compute_input_drift(spark, data_dir, PORTFOLIO).filter(
        f"drift_rank <= {TOP_DRIFT_COUNT}"
    )
    return ranked_df.select(
        "portfolio_id", "feature", "drift_rank", "psi", "status", "missing_rate_delta"
    )


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric drift using approximate deciles, for reference data too large for exact quantiles."""
    profile = drift.sketch_reference(
        read_history(spark, data_dir), PRIMARY_NUMERIC_FEATURES
    )
    edges = {
        name: array(map(number, bins.edges))
        for name, bins in profile.bucketing.numeric.items()
    }
    return drift.compute_stability(
        drift.count_batch_buckets(read_feed(spark, data_dir), profile), profile
    ).selectExpr(
        "feature",
        f"CAST({case_by_value('feature', edges)} AS array<double>) AS edges",
        "psi",
        "status",
        "reference_missing_rate",
        "current_missing_rate",
    )


def _count_scored_buckets(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> tuple[DataFrame, ReferenceProfile]:
    model = CreditModel.from_tables(spark, data_dir)
    profile = build_scored_profile(read_history(spark, data_dir), model)
    return (
        drift.count_batch_buckets(
            model.score(read_feed(spark, data_dir), [*keys, *PRIMARY_FEATURES]),
            profile,
            keys,
        ),
        profile,
    )


def drift_bucket_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reference and current proportions per bucket to locate the source of drift."""
    return drift.compare_buckets(*_count_scored_buckets(spark, data_dir, []))


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and model outputs that have drifted in each portfolio."""
    return monitoring.alerts(
        drift.compute_stability(
            *_count_scored_buckets(spark, data_dir, PORTFOLIO), PORTFOLIO
        ),
        PORTFOLIO,
    )


def output_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift in probabilities, scores, grades and decisions for each portfolio."""
    model = CreditModel.from_tables(spark, data_dir)
    tasks = [
        lambda: portfolio_probabilities(read_feed(spark, data_dir), model),
        lambda: build_scored_profile(read_history(spark, data_dir), model),
    ]
    return monitoring.compute_output_drift(
        *run_concurrently(spark, tasks), model.policy
    )


def performance_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's model performance on realised outcomes with the frozen baseline."""
    model = CreditModel.from_tables(spark, data_dir)
    scored_df = model.score(
        read_feed(spark, data_dir), ["portfolio_id", "application_id"]
    )
    labelled_df = portfolios.with_latest_outcomes(
        scored_df, read_table(spark, data_dir, "loan_outcomes")
    )
    return portfolios.performance(
        portfolios.outcome_distribution(labelled_df, PORTFOLIO), model.baseline
    )
