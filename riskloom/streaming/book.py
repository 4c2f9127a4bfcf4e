"""Maintain the application book: one current row per application, built from out-of-order messages and outcomes.

Each application's state holds its latest message, message count and latest outcome. State is merged with
max and sum, so the result is independent of arrival order, an outcome may precede its message, and
hot keys are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import OUTPUT_COLUMNS
from riskloom.functions.sql import to_columns
from riskloom.models.credit_model import CreditModel
from riskloom.operators.reshape import union_by_name
from riskloom.sources.workspace import materialize
from riskloom.streaming.arrivals import (
    FEED_SCHEMA,
    OUTCOME_SCHEMA,
    Landing,
    deduplicate_messages,
    start,
)
from riskloom.streaming.keyed_table import KeyedTable


def _book_state_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/book", ["application_id"])


def read_book(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the current book. Outcomes with no matching application yet remain stored but are filtered out."""
    state_df = _book_state_table(spark, folder).read()
    if state_df is None:
        return None
    return state_df.filter("message IS NOT NULL").select(
        "application_id",
        "message.message_id",
        "message.portfolio_id",
        "versions",
        *(f"message.{column}" for column in OUTPUT_COLUMNS),
        "outcome.loan_status",
    )


def start_book(
    spark: SparkSession,
    feed: Landing,
    outcomes: Landing,
    model: CreditModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the applications changed in each micro-batch. Cost is independent of book size."""
    passthrough_columns = [
        "message_id",
        "application_id",
        "portfolio_id",
        "submitted_at",
    ]
    scored_df = model.score(feed.stream(spark, FEED_SCHEMA), passthrough_columns)
    message_expr = f"struct(submitted_at, message_id, portfolio_id, {', '.join(OUTPUT_COLUMNS)}) AS message"
    outcome_expr = "struct(reported_at, outcome_id, loan_status) AS outcome"
    events_df = union_by_name(
        [
            deduplicate_messages(scored_df).selectExpr(
                "application_id", message_expr, "1L AS versions"
            ),
            outcomes.stream(spark, OUTCOME_SCHEMA).selectExpr(
                "application_id", outcome_expr
            ),
        ]
    )
    state_df = events_df.groupBy("application_id").agg(
        *to_columns(
            "max(message) AS message",
            "sum(versions) AS versions",
            "max(outcome) AS outcome",
        )
    )
    state_table = _book_state_table(spark, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch, otherwise the state store would miss its updates.
        state_table.upsert(batch_id, materialize(batch_df))

    return start(
        spark,
        state_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        interval,
    )
