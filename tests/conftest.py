"""Shared fixtures, including one local Spark session for all tests. Input tables are read from TEST_DATA_DIR."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.models.credit_model import CreditModel
from riskloom.operators.distribution import SLICE_ROWS_SETTING
from riskloom.operators.joins import BROADCAST_BYTES_SETTING
from riskloom.session import build_session
from riskloom.sources.tables import read_feed, read_history
from riskloom.sources.workspace import session_settings
from tests.support import INF, NAN


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.riskloom.statePartitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskloom tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def history(spark, data_dir):
    return read_history(spark, data_dir)


@pytest.fixture(scope="session")
def feed(spark, small_dir):
    return read_feed(spark, small_dir)


@pytest.fixture(scope="session")
def frozen(spark, small_dir):
    return CreditModel.from_tables(spark, small_dir)


@pytest.fixture
def as_if_large(spark):
    """Lower the slice size so that even small groups are split."""
    with session_settings(spark, {SLICE_ROWS_SETTING: "20"}):
        yield


@pytest.fixture
def as_if_huge(spark, as_if_large):
    """Disable broadcast joins in addition to lowering the slice size."""
    with session_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["small", "large", "huge"])
def any_scale(request):
    """Run a test once for each size-dependent code path."""
    if request.param != "small":
        request.getfixturevalue(f"as_if_{request.param}")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    """Write a dirty copy of the small tables with synthetic nulls, sentinel values, hot keys and shuffled rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    dirty_values = {
        pa.float64(): [None, NAN, INF, -INF, 0.0],
        pa.int32(): [None, -1],
        pa.string(): [None, "", "\tN/A ", "Other"],
    }

    def write_dirty_table(name, skew_columns, n_duplicates=0):
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        key = table.column_names[0]
        rows = list({row[key]: row for row in table.to_pylist()}.values())
        for row in rows:
            for field in table.schema:
                if (
                    field.type in dirty_values
                    and field.name != "model_key"
                    and rng.random() < 0.03
                ):
                    row[field.name] = dirty_values[field.type][
                        rng.integers(len(dirty_values[field.type]))
                    ]
            if rng.random() < 1 / 3:
                row.update(
                    {
                        column: rows[0][column]
                        for column in skew_columns or table.column_names[1:]
                    }
                )
        rows += [rows[1]] * n_duplicates
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )

    write_dirty_table("loan_applicants", skew_columns=None)
    write_dirty_table(
        "application_feed",
        skew_columns=["application_id", "portfolio_id"],
        n_duplicates=500,
    )
    write_dirty_table(
        "loan_outcomes", skew_columns=["application_id"], n_duplicates=200
    )
    write_dirty_table("backtest_scores", skew_columns=["client_id", "pd"])
    for name in (
        "upload_lines",
        "api_requests",
        "column_dictionary",
        "model_trees",
        "model_calibration",
    ):
        shutil.copyfile(
            Path(small_dir, f"{name}.parquet"), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
