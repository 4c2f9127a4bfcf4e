"""Command-line interface with one subcommand per job.

Each subcommand is a function whose docstring provides the help text and whose parameters define the options.
"""

import argparse
import inspect
import json
import sys
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError, RiskloomError
from riskloom.models import explanations
from riskloom.models.credit_model import CreditModel
from riskloom.models.stress import stress_summary
from riskloom.plans import (
    evaluation,
    exploration,
    monitoring,
    policy,
    quality,
    scoring,
    training,
)
from riskloom.plans.catalog import discover_reports
from riskloom.plans.study import run_study
from riskloom.session import build_session
from riskloom.settings import Monitoring, Policy, Study, Training, from_mapping
from riskloom.sources import files, uploads
from riskloom.sources.profiles import describe_profile
from riskloom.sources.tables import detect_format, read_dataset, store, with_row_ids
from riskloom.streaming import applications, book, gaps
from riskloom.streaming.arrivals import Landing

OPTION_HELP = {
    "source": "CSV or Parquet file or folder to read",
    "output": "where to write; nothing that exists is replaced",
    "model": "folder of saved artefacts, or of the tables model_trees and model_calibration",
    "profile": "folder of a stored reference profile",
    "outcomes": "reported loan outcomes",
    "settings": "TOML or JSON file that overrides the default settings",
    "every": "keep running at this interval, such as '5 minutes', instead of stopping when caught up",
    "fail_on_warning": "exit with 2 on a warning or a watchlist entry",
    "development_only": "use just the rows of the history that the saved model was trained on",
    "strict": "refuse what would otherwise only be reported",
    "name": "name of the report; see the command list-reports",
    "data": "folder of the standard tables",
}
COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _load_settings(spark: SparkSession, config_cls: type, path: str | None):
    if path is None:
        return config_cls()
    overrides = (
        tomllib.loads(files.read_text(spark, path))
        if path.endswith(".toml")
        else files.read_json(spark, path)
    )
    return from_mapping(config_cls, overrides)


def _read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads from a directory of CSV files or from a Parquet table of their lines."""
    return (
        uploads.read_folder(spark, path)
        if detect_format(spark, path) == "csv"
        else read_dataset(spark, path)
    )


@command
def validate(spark, source, output, fail_on_warning=False, settings=None):
    """Check a raw history and write a JSON report; exits with 1 if a check fails."""
    result = quality.run_validation(
        spark, source, output, _load_settings(spark, Training, settings).cleaning
    )
    print(json.dumps(result.status_counts()))
    return result.exit_code(fail_on_warning)


@command
def audit(spark, source, output):
    """Write the data-quality findings and their roll-up."""
    quality.run_audit(read_dataset(spark, source), output)


@command
def govern(spark, source, output):
    """Write a governance report of the columns allowed in each model."""
    quality.run_governance_review(read_dataset(spark, source), output)


@command
def explore(spark, source, output):
    """Write all exploratory data analysis tables."""
    exploration.run_exploration(with_row_ids(read_dataset(spark, source)), output)


@command
def study(spark, source, output, settings=None):
    """Compare, tune and calibrate models, then freeze and test a champion."""
    run_study(
        with_row_ids(read_dataset(spark, source)),
        output,
        _load_settings(spark, Study, settings),
    )


@command
def train(spark, source, output, settings=None):
    """Train, calibrate and evaluate a model and write its artefacts."""
    history_df = with_row_ids(read_dataset(spark, source))
    result = training.run_training(
        history_df, output, _load_settings(spark, Training, settings)
    )
    print(json.dumps(result.model.identity | result.model.baseline))


@command
def evaluate(spark, source, output, strict=False):
    """Write metrics, curves, calibration bins and a leaderboard for a table of scores."""
    evaluation.run_evaluation(read_dataset(spark, source), output, strict)


@command
def design_policy(spark, source, output, settings=None):
    """Grid-search threshold pairs on a table of scores, using the utility and limits from the study settings."""
    config = _load_settings(spark, Study, settings)
    policy.run_policy_design(
        read_dataset(spark, source), output, config.utility, config.limits
    )


@command
def apply_policy(spark, source, output, settings=None):
    """Convert probabilities to scores, grades and decisions."""
    decisions_df = policy.run_policy(
        read_dataset(spark, source), _load_settings(spark, Policy, settings), output
    )
    store(decisions_df, f"{output}/decisions")


@command
def score(spark, source, model, output, strict=False):
    """Score a table of applications."""
    scoring.run_scoring(
        read_dataset(spark, source),
        CreditModel.open(spark, model),
        output,
        allow_extras=not strict,
    )


@command
def ingest_uploads(spark, source, output):
    """Ingest uploaded CSV files into a typed applicant table."""
    scoring.run_upload_ingest(_read_upload_lines(spark, source), output)


@command
def score_uploads(spark, source, model, output):
    """Score uploaded CSV files and write the results as CSV."""
    scoring.run_upload_scoring(
        _read_upload_lines(spark, source), CreditModel.open(spark, model), output
    )


@command
def score_requests(spark, source, model, output):
    """Score logged JSON batch requests."""
    scoring.run_request_scoring(
        read_dataset(spark, source), CreditModel.open(spark, model), output
    )


@command
def stress(spark, source, model, output):
    """Rescore applications under adverse scenarios."""
    store(
        stress_summary(read_dataset(spark, source), CreditModel.open(spark, model)),
        output,
    )


@command
def explain(spark, source, model, output):
    """Rank a model's inputs by their mean absolute contribution."""
    credit_model = CreditModel.open(spark, model)
    store(
        explanations.global_attribution(
            read_dataset(spark, source), credit_model.base, credit_model.cleaning
        ),
        output,
    )


@command
def describe_model(spark, model):
    """Print a model's versions, calibration, inputs, score range, policy and holdout test metrics."""
    print(json.dumps(CreditModel.open(spark, model).describe(), indent=2))


@command
def build_reference(
    spark, source, model, output, settings=None, development_only=False
):
    """Build and save the profile of a reference population."""
    config = _load_settings(spark, Monitoring, settings)
    population_df = read_dataset(spark, source)
    if development_only:
        population_df = training.get_development_rows(
            with_row_ids(population_df), model
        )
    monitoring.run_reference_build(
        population_df, CreditModel.open(spark, model), output, config
    )


@command
def describe_reference(spark, profile):
    """Print a reference profile's creation time and associated model."""
    print(json.dumps(describe_profile(spark, profile), indent=2))


@command
def analyze(spark, source, model, profile, output, outcomes=None):
    """Write a timestamped monitoring report for each portfolio in a table."""
    feed_df = read_dataset(spark, source)
    outcomes_df = read_dataset(spark, outcomes) if outcomes else None
    monitoring.run_portfolio_monitoring(
        feed_df, CreditModel.open(spark, model), profile, output, outcomes_df
    )


@command
def analyze_uploads(spark, source, model, profile, output):
    """Write a timestamped monitoring report for each uploaded CSV file."""
    monitoring.run_upload_monitoring(
        _read_upload_lines(spark, source),
        CreditModel.open(spark, model),
        profile,
        output,
    )


@command
def analyze_requests(spark, source, model, profile, output):
    """Write a timestamped monitoring report for each logged monitoring request."""
    monitoring.run_request_monitoring(
        read_dataset(spark, source), CreditModel.open(spark, model), profile, output
    )


@command
def stream_scores(spark, source, model, output, every=None):
    """Score applications as they arrive in a directory, with exactly-once semantics."""
    applications.start_scoring(
        spark, Landing(source), CreditModel.open(spark, model), output, every
    ).awaitTermination()


@command
def stream_quality(spark, source, output, every=None):
    """Maintain daily data-quality counters for incoming applications."""
    applications.start_daily_quality(
        spark, Landing(source), output, every
    ).awaitTermination()


@command
def stream_drift(spark, source, model, profile, output, every=None):
    """Maintain monthly drift metrics for incoming applications."""
    credit_model = CreditModel.open(spark, model)
    applications.start_monthly_drift(
        spark, Landing(source), credit_model, profile, output, every
    ).awaitTermination()


@command
def stream_book(spark, source, outcomes, model, output, every=None):
    """Maintain one current scored row per application, with its latest outcome."""
    credit_model = CreditModel.open(spark, model)
    book.start_book(
        spark, Landing(source), Landing(outcomes), credit_model, output, every
    ).awaitTermination()


@command
def stream_calibration(spark, source, outcomes, model, output, every=None):
    """Track predicted and observed default rates for each portfolio."""
    credit_model = CreditModel.open(spark, model)
    gaps.start_calibration_gap(
        spark, Landing(source), Landing(outcomes), credit_model, output, every
    ).awaitTermination()


@command
def list_reports():
    """Print the name and description of every report."""
    for name, function in discover_reports().items():
        print(f"{name:32}{inspect.getdoc(function)}")


@command
def report(spark, name, data, output=None):
    """Run one report on the standard tables; write it as Parquet or show its first rows."""
    if name not in discover_reports():
        raise InputError(f"unknown report {name}")
    report_df = discover_reports()[name](spark, data)
    if output:
        store(report_df, output)
    else:
        report_df.show(50)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for option, parameter in inspect.signature(function).parameters.items():
            if option == "spark":
                continue
            flag = "--input" if option == "source" else f"--{option.replace('_', '-')}"
            action = "store_true" if parameter.default is False else "store"
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                dest=option,
                action=action,
                required=required,
                help=OPTION_HELP[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. On ``RiskloomError``, print the error to stderr and return 1."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    if "spark" in inspect.signature(COMMANDS[name]).parameters:
        options["spark"] = build_session(f"riskloom {name}")
    try:
        return COMMANDS[name](**options) or 0
    except RiskloomError as exc:
        print(f"riskloom {name}: {exc}", file=sys.stderr)
        return 1
