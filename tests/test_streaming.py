"""Tests that streaming results match batch results despite out-of-order data, restarts and replayed batches."""

from pathlib import Path

import pyarrow.parquet as pq

from riskloom.plans.monitoring import prepare_reference
from riskloom.sources.tables import create_local_table
from riskloom.sql_definitions import load_report_sql
from riskloom.streaming import applications, backfills, book, gaps
from riskloom.streaming.arrivals import FEED_SCHEMA, Landing, split_by_period, replay
from riskloom.streaming.keyed_table import KeyedTable
from tests.support import assert_same_rows, get_physical_plan, run_sql


def run_stream_with_faults(start_query, data_dir, work_dir):
    """Run a stream on newest-first input with duplicates, restarting it after a lost checkpoint commit."""
    timestamp_cols = {"application_feed": "received_at", "loan_outcomes": "reported_at"}

    def write_input_slice(file_name, start_fraction, end_fraction):
        for name, timestamp_col in timestamp_cols.items():
            table = pq.read_table(Path(data_dir, f"{name}.parquet")).sort_by(
                [(timestamp_col, "descending")]
            )
            (work_dir / name).mkdir(exist_ok=True)
            pq.write_table(
                table[
                    int(start_fraction * len(table)) : int(end_fraction * len(table))
                ],
                work_dir / name / file_name,
            )

    feed, outcomes = (Landing(str(work_dir / name)) for name in timestamp_cols)
    write_input_slice("first.parquet", 0, 0.6)
    output_dir = work_dir / "stream"
    start_query(feed, outcomes, str(output_dir)).awaitTermination()
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    write_input_slice("second.parquet", 0.4, 1)
    start_query(feed, outcomes, str(output_dir)).awaitTermination()
    return str(output_dir)


def assert_matches_reference_sql(result_df, report, data_dir):
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, load_report_sql(report)))


def test_scoring_writes_each_message_exactly_once(spark, frozen, rough_dir, tmp_path):
    def start_query(feed, _, output_dir):
        return applications.start_scoring(spark, feed, frozen, output_dir)

    output_dir = run_stream_with_faults(start_query, rough_dir, tmp_path)
    assert_matches_reference_sql(
        spark.read.parquet(f"{output_dir}/scored"),
        backfills.stream_score_applications,
        rough_dir,
    )


def test_daily_quality_counts_include_late_data(spark, rough_dir, tmp_path):
    def start_query(feed, _, output_dir):
        return applications.start_daily_quality(spark, feed, output_dir)

    output_dir = run_stream_with_faults(start_query, rough_dir, tmp_path)
    quality_df = applications.daily_quality_table(spark, output_dir).read()
    assert_matches_reference_sql(quality_df, backfills.stream_daily_quality, rough_dir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_monthly_drift_is_recomputed_for_late_data(spark, rough_dir, tmp_path):
    model, profile = prepare_reference(spark, rough_dir)

    def start_query(feed, _, output_dir):
        return applications.start_monthly_drift(spark, feed, model, profile, output_dir)

    drift_df = applications.monthly_drift_table(
        spark, run_stream_with_faults(start_query, rough_dir, tmp_path)
    ).read()
    assert_matches_reference_sql(drift_df, backfills.stream_monthly_drift, rough_dir)


def test_calibration_gap_reflects_amendments_and_corrections(
    spark, frozen, rough_dir, tmp_path
):
    def start_query(feed, outcomes, output_dir):
        return gaps.start_calibration_gap(spark, feed, outcomes, frozen, output_dir)

    output_dir = run_stream_with_faults(start_query, rough_dir, tmp_path)
    assert_matches_reference_sql(
        gaps.read_calibration_gaps(spark, output_dir),
        backfills.stream_calibration_gap,
        rough_dir,
    )


def test_application_book_upserts_latest_message_and_outcome(
    spark, frozen, rough_dir, tmp_path
):
    def start_query(feed, outcomes, output_dir):
        return book.start_book(spark, feed, outcomes, frozen, output_dir)

    output_dir = run_stream_with_faults(start_query, rough_dir, tmp_path)
    assert_matches_reference_sql(
        book.read_book(spark, output_dir), backfills.upsert_application_book, rough_dir
    )


def test_split_by_period_pushes_down_filters_and_preserves_row_count(feed):
    period_dfs = split_by_period(feed, "received_at", 3)
    assert "GreaterThanOrEqual(received_at" in get_physical_plan(period_dfs[1])
    assert sum(df.count() for df in period_dfs) == feed.count()


def test_multi_file_table_is_streamed_without_copying(spark, feed, tmp_path):
    feed.repartition(6).write.parquet(f"{tmp_path}/feed")
    landing_zone = replay(
        spark, f"{tmp_path}/feed", FEED_SCHEMA, "received_at", f"{tmp_path}/copy"
    )
    query = applications.start_daily_quality(spark, landing_zone, f"{tmp_path}/out")
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert not (tmp_path / "copy").exists()
    assert sum(batch_sizes) == feed.count() > 2 * max(batch_sizes)


def test_keyed_table_ignores_replayed_batches_and_preserves_rows_after_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], merged_at_once=2)
    assert table.read() is None
    batches = [
        (0, [("a", 1), ("b", 1)]),
        (1, [("b", 2)]),
        (1, [("b", 99)]),
        (2, []),
        (3, [("a", 4), ("c", 1)]),
    ]
    for batch_id, rows in batches:
        table.add(
            batch_id, create_local_table(spark, rows, "key string, amount bigint")
        )
    assert dict(table.read().collect()) == {"a": 5, "b": 3, "c": 1}
    assert dict(table.after(1).collect()) == {"a": 1, "b": 3}


def test_keyed_table_deletes_only_its_own_superseded_parts(spark, tmp_path):
    batch_df = create_local_table(spark, [("a", 1)], "key string, amount bigint")
    KeyedTable(spark, str(tmp_path), ["key"], merged_at_once=2).add(0, batch_df)
    [existing_part] = (tmp_path / "data").iterdir()
    table = KeyedTable(spark, str(tmp_path), ["key"], merged_at_once=2)
    for batch_id in range(1, 11):
        table.add(batch_id, batch_df)
    # Six of the 19 parts remain: three active, two superseded one batch ago, and one from an earlier process.
    assert len(list((tmp_path / "data").iterdir())) == 6 and existing_part.exists()
    assert table.read().collect() == [("a", 11)] and table.after(0).collect() == [
        ("a", 1)
    ]
