"""Checkpoints and temporary storage for intermediate results that must survive executor loss.

Data is written to the shared folder configured by ``spark.checkpoint.dir``.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError
from riskloom.functions.sql import to_columns
from riskloom.sources.files import ScratchFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it if needed. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for this run under the checkpoint folder."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/riskloom/{label}-{generate_run_id()}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path under the checkpoint folder and delete it on exit."""
    folder = ScratchFolder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/riskloom", label
    )
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so that downstream steps reuse it without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, *measures: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute numeric aggregate metrics in the same pass."""
    observed = frame.observe("measures", *to_columns(*measures))
    checkpointed = materialize(observed)
    # An Observation blocks on a listener event and would hang if a busy application dropped that event.
    return checkpointed, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("measures").json()
    )


@contextmanager
def materialized_for_now(
    frame: DataFrame, *measures: str
) -> Iterator[tuple[DataFrame, dict]]:
    """Like ``materialize_with_metrics``, but delete the checkpoint files on exit."""
    checkpointed, metrics = (
        materialize_with_metrics(frame, *measures)
        if measures
        else (materialize(frame), {})
    )
    spark = frame.sparkSession
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed, metrics
    finally:
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


@contextmanager
def cached_for_now(spark: SparkSession, records: RDD) -> Iterator[RDD]:
    """Yield a cached, checkpointed copy of an RDD for repeated passes. Unpersist it and delete its files on exit."""
    get_checkpoint_dir(spark)
    # The records are already pickled. A serialized storage level would add decompression to every pass.
    cached = records.mapPartitions(iter).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    cached.checkpoint()
    try:
        # Count in the JVM to avoid transferring the records to Python.
        cached._jrdd.count()
        yield cached
    finally:
        cached.unpersist()
        if cached.isCheckpointed():
            checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
                cached.getCheckpointFile()
            )
            checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
