"""Streaming jobs over the application feed: scoring, daily quality counters and monthly drift.

Each distinct message is counted exactly once, regardless of arrival order, batch boundaries or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import PRIMARY_FEATURES
from riskloom.functions import rules
from riskloom.functions.sql import to_columns
from riskloom.functions.values import missing_as_null
from riskloom.models.credit_model import CreditModel
from riskloom.operators import drift
from riskloom.sources.profiles import load_profile
from riskloom.sources.workspace import materialize
from riskloom.streaming.arrivals import (
    FEED_SCHEMA,
    Landing,
    deduplicate_messages,
    start,
)
from riskloom.streaming.keyed_table import KeyedTable

VIOLATIONS = {
    "age_violations": rules.INVALID_AGE,
    "employment_violations": rules.INVALID_EMPLOYMENT,
    "utilization_violations": rules.INVALID_UTILIZATION,
}
COUNTERS = {
    "late_messages": "received_at > submitted_at + INTERVAL 24 HOURS",
    "missing_employment": "person_emp_length IS NULL",
    **VIOLATIONS,
}


def start_scoring(
    spark: SparkSession,
    feed: Landing,
    model: CreditModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each message's decision to the Parquet table ``<folder>/scored``.

    Scoring runs before deduplication so that only the outputs are shuffled, not the full applications.
    """
    scored = model.score(
        feed.stream(spark, FEED_SCHEMA),
        ["message_id", "application_id", "portfolio_id"],
    )
    writer = (
        deduplicate_messages(scored)
        .writeStream.format("parquet")
        .option("path", f"{folder}/scored")
    )
    return start(spark, writer, folder, interval)


def daily_quality_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of data quality counters, keyed by submission date."""
    return KeyedTable(spark, f"{folder}/daily_quality", ["submitted_on"])


def start_daily_quality(
    spark: SparkSession, feed: Landing, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts daily quality counters, including messages that arrive weeks late."""
    flagged = missing_as_null(feed.stream(spark, FEED_SCHEMA)).selectExpr(
        "message_id",
        "date(submitted_at) AS submitted_on",
        *(f"{predicate} AS {name}" for name, predicate in COUNTERS.items()),
    )
    daily_counts = (
        deduplicate_messages(flagged)
        .groupBy("submitted_on")
        .agg(
            *to_columns(
                "count(*) AS messages",
                *(f"count_if({name}) AS {name}" for name in COUNTERS),
            )
        )
        .selectExpr(
            "*", f"IF({' + '.join(VIOLATIONS)} > 0, 'warning', 'passed') AS status"
        )
    )
    quality_table = daily_quality_table(spark, folder)

    def upsert_daily_counts(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be computed, or the state store would miss its updates.
        quality_table.upsert(batch_id, materialize(batch).coalesce(1))

    return start(
        spark,
        daily_counts.writeStream.outputMode("update").foreachBatch(upsert_daily_counts),
        folder,
        interval,
    )


def monthly_drift_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the PSI table, keyed by submission month and feature."""
    return KeyedTable(spark, f"{folder}/monthly_drift", ["month_start", "feature"])


def start_monthly_drift(
    spark: SparkSession,
    feed: Landing,
    model: CreditModel,
    profile_folder: str,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that increments monthly bucket counts and recomputes PSI for the affected months."""
    profile = load_profile(spark, profile_folder, model.identity)
    month_key = ["month_start"]
    messages = feed.stream(spark, FEED_SCHEMA).selectExpr(
        "message_id",
        "trunc(date(submitted_at), 'month') AS month_start",
        *PRIMARY_FEATURES,
    )
    scored = model.score(
        deduplicate_messages(messages), [*month_key, *PRIMARY_FEATURES]
    )
    counts_table = KeyedTable(
        spark, f"{folder}/bucket_counts", [*month_key, "feature", "bucket"]
    )
    drift_table = monthly_drift_table(spark, folder)

    def upsert_monthly_drift(batch: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(drift.count_batch_buckets(batch, profile, month_key))
        counts_table.add(batch_id, batch_counts)
        updated_counts = counts_table.after(batch_id).join(
            batch_counts.select(*month_key).distinct(), month_key, "left_semi"
        )
        psi = drift.compute_stability(updated_counts, profile, month_key).select(
            *month_key, "feature", "current_rows", "psi", "status"
        )
        drift_table.upsert(batch_id, psi)

    return start(
        spark, scored.writeStream.foreachBatch(upsert_monthly_drift), folder, interval
    )
