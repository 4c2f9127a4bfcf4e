"""Test that intermediate results are checkpointed to shared storage and do not depend on executor state."""

from types import SimpleNamespace

import pytest

from riskloom.errors import InputError
from riskloom.sources.workspace import (
    materialize_with_metrics,
    run_folder,
    get_checkpoint_dir,
)


def test_materialized_dataframe_reads_only_from_reliable_checkpoint(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(100).selectExpr("id % 7").distinct(), "count(*) AS size"
    )
    lineage = materialized_df.rdd.toDebugString().decode()
    assert metrics["size"] == materialized_df.count() == 7
    assert "ReliableCheckpointRDD" in lineage
    assert "Shuffle" not in lineage
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert run_folder(spark, "job").startswith(
        f"{get_checkpoint_dir(spark)}/riskloom/job-"
    )


def test_materialize_returns_metrics_for_empty_dataframe(spark):
    _, metrics = materialize_with_metrics(
        spark.range(5).filter("false"), "count(*) AS size", "max(id) AS top"
    )
    assert metrics == {"size": 0, "top": None}


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
