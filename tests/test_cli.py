"""End-to-end tests for the CLI commands."""

import shutil

import pytest

from riskloom.cli import main
from tests.support import read_json_lines


def run(command, **options):
    return main(
        [
            command,
            *(
                str(arg)
                for name, value in options.items()
                for arg in (f"--{name}", value)
            ),
        ]
    )


@pytest.mark.parametrize(
    ("command", "table", "needs_model", "written"),
    [
        ("audit", "loan_applicants", False, "findings"),
        ("govern", "loan_applicants", False, "feature_sets.json"),
        ("evaluate", "backtest_scores", False, "leaderboard"),
        ("design-policy", "backtest_scores", False, "candidates"),
        ("apply-policy", "backtest_scores", False, "decisions"),
        ("ingest-uploads", "upload_lines", False, "applicants"),
        ("score-uploads", "upload_lines", True, "scored"),
        ("score-requests", "api_requests", True, "responses"),
        ("stress", "application_feed", True, "_SUCCESS"),
        ("explain", "loan_applicants", True, "_SUCCESS"),
    ],
)
def test_command_writes_expected_output(
    spark, small_dir, tmp_path, command, table, needs_model, written
):
    model_options = {"model": small_dir} if needs_model else {}
    assert (
        run(
            command,
            input=f"{small_dir}/{table}.parquet",
            output=tmp_path / "out",
            **model_options,
        )
        == 0
    )
    assert (tmp_path / "out" / written).exists()


def test_train_score_and_monitor_from_csv_history(spark, small_dir, tmp_path, capsys):
    history_dir, model_dir, profile_dir, landing_dir = (
        tmp_path / name for name in ("history", "model", "profile", "inbox")
    )
    feed_path = f"{small_dir}/application_feed.parquet"
    outcomes_path = f"{small_dir}/loan_outcomes.parquet"
    applicants_df = spark.read.parquet(f"{small_dir}/loan_applicants.parquet").drop(
        "row_id"
    )
    applicants_df.write.csv(str(history_dir), header=True, escape='"')
    (tmp_path / "quick.toml").write_text(
        "[parameters]\ntrees = 3\n[policy]\nreject_threshold = 0.5\n"
    )
    landing_dir.mkdir()
    shutil.copyfile(feed_path, landing_dir / "all.parquet")

    assert (
        run(
            "train",
            input=history_dir,
            output=model_dir,
            settings=tmp_path / "quick.toml",
        )
        == 0
    )
    assert (
        run("score", input=feed_path, model=model_dir, output=tmp_path / "scores") == 0
    )
    assert (
        run(
            "stream-scores",
            input=landing_dir,
            model=model_dir,
            output=tmp_path / "stream",
        )
        == 0
    )
    assert (
        run("build-reference", input=history_dir, model=model_dir, output=profile_dir)
        == 0
    )
    assert (
        run(
            "analyze",
            input=feed_path,
            outcomes=outcomes_path,
            model=model_dir,
            profile=profile_dir,
            output=tmp_path / "reports",
        )
        == 0
    )
    assert run("describe-reference", profile=profile_dir) == 0

    assert '"reference_rows": 500' in capsys.readouterr().out
    scored_df, streamed_df = (
        spark.read.parquet(f"{tmp_path}/{name}/scored") for name in ("scores", "stream")
    )
    assert scored_df.filter("(pd >= 0.5) != (decision = 'REJECT')").isEmpty()
    assert set(streamed_df.collect()) == set(
        scored_df.select(*streamed_df.columns).collect()
    )
    [report_dir] = tmp_path.glob("reports/*/batches")
    assert (
        sum(batch["current_rows"] for batch in read_json_lines(report_dir))
        == scored_df.count()
    )


def test_lists_and_runs_reports_by_name(spark, small_dir, capsys):
    assert run("list-reports") == 0
    assert "portfolio_kpis" in capsys.readouterr().out
    assert run("report", name="target_distribution", data=small_dir) == 0
    assert "row_share" in capsys.readouterr().out
    assert run("report", name="nothing", data=small_dir) == 1
    assert "unknown report" in capsys.readouterr().err
