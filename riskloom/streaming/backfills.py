"""Backfills that replay the stored feed and outcomes through each streaming query in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.models.credit_model import CreditModel
from riskloom.plans.monitoring import prepare_reference
from riskloom.sources.tables import table_path
from riskloom.sources.workspace import run_folder
from riskloom.streaming import applications, book, gaps
from riskloom.streaming.arrivals import FEED_SCHEMA, OUTCOME_SCHEMA, Landing, replay


def _replay_feed(spark: SparkSession, data_dir: str, folder: str) -> Landing:
    source_path = table_path(data_dir, "application_feed")
    return replay(
        spark, source_path, FEED_SCHEMA, "received_at", f"{folder}/landing/feed"
    )


def _replay_outcomes(spark: SparkSession, data_dir: str, folder: str) -> Landing:
    source_path = table_path(data_dir, "loan_outcomes")
    return replay(
        spark, source_path, OUTCOME_SCHEMA, "reported_at", f"{folder}/landing/outcomes"
    )


def _prepare_book_inputs(spark: SparkSession, data_dir: str, folder: str) -> list:
    tasks = [
        lambda: _replay_feed(spark, data_dir, folder),
        lambda: _replay_outcomes(spark, data_dir, folder),
        lambda: CreditModel.from_tables(spark, data_dir),
    ]
    return run_concurrently(spark, tasks)


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the replayed feed and return one decision per distinct message, written exactly once."""
    folder = run_folder(spark, "stream-scoring")
    tasks = [
        lambda: _replay_feed(spark, data_dir, folder),
        lambda: CreditModel.from_tables(spark, data_dir),
    ]
    applications.start_scoring(
        spark, *run_concurrently(spark, tasks), folder
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/scored")


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill data quality counters by submission date."""
    folder = run_folder(spark, "stream-quality")
    applications.start_daily_quality(
        spark, _replay_feed(spark, data_dir, folder), folder
    ).awaitTermination()
    return applications.daily_quality_table(spark, folder).read()


def stream_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill drift metrics for every feature and model output by submission month."""
    folder = run_folder(spark, "stream-drift")
    tasks = [
        lambda: _replay_feed(spark, data_dir, folder),
        lambda: prepare_reference(spark, data_dir),
    ]
    feed, (model, profile_folder) = run_concurrently(spark, tasks)
    applications.start_monthly_drift(
        spark, feed, model, profile_folder, folder
    ).awaitTermination()
    return applications.monthly_drift_table(spark, folder).read()


def upsert_application_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the application book with each application's latest score and outcome."""
    folder = run_folder(spark, "book")
    book.start_book(
        spark, *_prepare_book_inputs(spark, data_dir, folder), folder
    ).awaitTermination()
    return book.read_book(spark, folder)


def stream_calibration_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predicted and observed default rates by portfolio."""
    folder = run_folder(spark, "stream-calibration")
    gaps.start_calibration_gap(
        spark, *_prepare_book_inputs(spark, data_dir, folder), folder
    ).awaitTermination()
    return gaps.read_calibration_gaps(spark, folder)
