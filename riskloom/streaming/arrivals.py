"""Read landing folders as file streams, and replay stored tables through them for backfills."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.columns import DATA_TYPES, PRIMARY_FEATURES
from riskloom.sources import files
from riskloom.sources.workspace import session_settings

FEED_SCHEMA = (
    "message_id bigint, application_id bigint, portfolio_id bigint, "
    "submitted_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{c} {DATA_TYPES[c]}" for c in PRIMARY_FEATURES)
)
OUTCOME_SCHEMA = "outcome_id bigint, application_id bigint, reported_at timestamp_ntz, loan_status int"

MAX_BATCH_BYTES = 64 * 2**30
STATE_PARTITIONS_SETTING = "spark.riskloom.statePartitions"
# Deduplication state never expires, so store it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Landing:
    """A folder of incoming Parquet files, with a byte limit per micro-batch."""

    folder: str
    bytes_per_batch: int = MAX_BATCH_BYTES

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the folder as a streaming DataFrame, oldest file first."""
        return (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.bytes_per_batch)
            .parquet(self.folder)
        )


def split_by_period(
    table: DataFrame, arrival_column: str, num_periods: int
) -> list[DataFrame]:
    """Split a table into equal time periods. Predicate pushdown skips the row groups of other periods."""
    arrival_time = F.col(arrival_column)
    min_time, max_time = table.select(F.min(arrival_time), F.max(arrival_time)).first()
    if min_time is None:
        return [table]
    boundaries = [
        min_time + (max_time + timedelta.resolution - min_time) * i // num_periods
        for i in range(num_periods + 1)
    ]
    boundary_literals = [
        F.expr(f"TIMESTAMP_NTZ '{boundary.isoformat()}'") for boundary in boundaries
    ]
    return [
        table.filter((arrival_time >= start) & (arrival_time < end))
        for start, end in pairwise(boundary_literals)
    ]


def replay(
    spark: SparkSession,
    path: str,
    schema: str,
    arrival_column: str,
    folder: str,
    num_batches: int = 3,
) -> Landing:
    """Return a landing zone that replays a stored table in several batches, capped at ``MAX_BATCH_BYTES``.

    A table with at least ``num_batches`` files is streamed in place. Otherwise, its rows are first copied
    unchanged to ``folder`` in arrival order.
    """
    if len(files.list_names(spark, path)) < num_batches:
        for period in split_by_period(
            spark.read.schema(schema).parquet(path), arrival_column, num_batches
        ):
            period.write.mode("append").parquet(folder)
        path = folder
    return Landing(
        path,
        min(ceil(files.get_size_bytes(spark, path) / num_batches), MAX_BATCH_BYTES),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` with no watermark, so state never expires and late data is not dropped.

    Each Arrow batch is deduplicated before the shuffle, so a heavily duplicated message does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
            )

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["message_id"]
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    The query triggers every ``interval``, such as ``"5 minutes"``. Without one, it processes all available
    data and stops. The number of state partitions is fixed on the first run.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    with session_settings(
        spark, STATE_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
    ):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
