"""Scoring jobs for applications from tables, uploaded CSV files and logged JSON requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import (
    OUTPUT_COLUMNS,
    PRIMARY_FEATURES,
    reject_forbidden_columns,
    require_columns,
)
from riskloom.concurrency import run_concurrently
from riskloom.errors import CheckFailed, InputError
from riskloom.functions.rules import VALID_PD
from riskloom.functions.sql import to_columns
from riskloom.models import explanations, stress
from riskloom.models.credit_model import CreditModel
from riskloom.models.trees import TreeEnsemble
from riskloom.operators import portfolios
from riskloom.operators.distribution import Distribution
from riskloom.sources import files, requests, uploads
from riskloom.sources.tables import (
    append_new,
    read_feed,
    read_history,
    read_table,
    store,
    store_all,
    table_path,
)
from riskloom.sources.workspace import materialize_with_metrics, run_folder

PORTFOLIO = ["portfolio_id"]
# Application identifiers and timestamps; these are neither model inputs nor unexpected columns.
MESSAGE_METADATA_COLUMNS = (
    "row_id",
    "message_id",
    "application_id",
    "portfolio_id",
    "submitted_at",
    "received_at",
)
MODEL_METADATA_COLUMNS = ("model_version", "calibration_method", "policy_status")
CSV_PART_ROWS = 2_000_000
_SCORE_COUNTS = ("count(*) AS scored", f"count_if({VALID_PD}) AS valid")


def _validate_score_counts(expected_rows: int, counts: dict) -> None:
    if not expected_rows == counts["scored"] == counts["valid"]:
        raise CheckFailed(
            f"{expected_rows} rows gave {counts['scored']} probabilities, {counts['valid']} of them valid"
        )


def run_scoring(
    applications_df: DataFrame,
    model: CreditModel,
    output_dir: str,
    allow_extras: bool = True,
) -> DataFrame:
    """Score the applications, write them with the model outputs and metadata, and return the saved table.

    ``summary.json`` is written last, after the result is validated; it also lists the ignored columns.
    """
    require_columns(applications_df.columns, PRIMARY_FEATURES)
    reject_forbidden_columns(applications_df.columns)
    extra_columns = sorted(
        set(applications_df.columns) - {*PRIMARY_FEATURES, *MESSAGE_METADATA_COLUMNS}
    )
    if extra_columns and not allow_extras:
        raise InputError(f"unexpected columns: {', '.join(extra_columns)}")
    row_count = applications_df.count()
    if not row_count:
        raise InputError("there are no applications to score")
    scored_df = model.score(applications_df).withColumns(
        {name: F.lit(model.identity[name]) for name in MODEL_METADATA_COLUMNS}
    )
    stored_df = store(scored_df, f"{output_dir}/scored")
    _validate_score_counts(
        row_count, stored_df.selectExpr(*_SCORE_COUNTS).first().asDict()
    )
    summary = {**model.identity, "rows": row_count, "ignored_columns": extra_columns}
    files.write_json(
        applications_df.sparkSession, f"{output_dir}/summary.json", summary
    )
    return stored_df


def run_upload_ingest(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Idempotently append uploads to the typed applicant table and the quarantine tables."""
    parsed = uploads.parse(lines_df)
    tables = {"applicants": parsed.applicants.drop("is_reported"), **parsed.ledgers()}

    def append_table(name):
        key_columns = [
            column
            for column in ("upload_id", "line_no")
            if column in tables[name].columns
        ]
        return append_new(tables[name], f"{output_dir}/{name}", key_columns)

    return run_concurrently(
        lines_df.sparkSession, [partial(append_table, name) for name in tables]
    )[0]


def run_upload_scoring(
    lines_df: DataFrame, model: CreditModel, output_dir: str
) -> DataFrame:
    """Write scored CSV files partitioned by upload, and quarantine rejected uploads and malformed lines."""
    spark = lines_df.sparkSession
    parsed = uploads.parse(lines_df)
    scored_df, counts = materialize_with_metrics(
        model.score(parsed.applicants.drop("is_reported")), *_SCORE_COUNTS
    )
    _validate_score_counts(parsed.row_count, counts)
    # Range partitioning keeps a small upload in one file and splits a large one into ordered part files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, parsed.row_count // CSV_PART_ROWS
    )
    sorted_df = scored_df.repartitionByRange(
        num_partitions, "upload_id", "line_no"
    ).sortWithinPartitions("upload_id", "line_no")
    writer = sorted_df.write.partitionBy("upload_id").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    run_concurrently(
        spark,
        [
            lambda: writer.csv(f"{output_dir}/scored"),
            lambda: store_all(parsed.ledgers(), output_dir),
        ],
    )
    return scored_df


def run_request_scoring(
    requests_df: DataFrame, model: CreditModel, output_dir: str
) -> DataFrame:
    """Write one JSON response per accepted request, and quarantine rejected requests."""
    parsed_df = requests.parse(requests_df)
    applicants_df = requests.applicants(parsed_df)
    scored_df, counts = materialize_with_metrics(
        model.score(applicants_df, ["request_id", "applicant_no", "loan_status"]),
        *_SCORE_COUNTS,
    )
    expected_rows = (
        parsed_df.filter("status = 'accepted'")
        .selectExpr("coalesce(sum(applicant_count), 0)")
        .first()[0]
    )
    _validate_score_counts(expected_rows, counts)
    # collect_list is bounded because the request schema limits the number of applicants.
    predictions_expr = f"sort_array(collect_list(struct(applicant_no, {', '.join(OUTPUT_COLUMNS)}))) AS predictions"
    responses_df = scored_df.groupBy("request_id").agg(
        *to_columns("count(*) AS count", predictions_expr)
    )
    responses_df = responses_df.withColumns(
        {name: F.lit(model.identity[name]) for name in MODEL_METADATA_COLUMNS}
    )
    write_tasks = [
        lambda: responses_df.write.json(f"{output_dir}/responses"),
        lambda: store(
            requests.get_rejected_requests(parsed_df), f"{output_dir}/refused_requests"
        ),
    ]
    run_concurrently(requests_df.sparkSession, write_tasks)
    return scored_df.select(
        "request_id", "applicant_no", *OUTPUT_COLUMNS, "loan_status"
    )


def score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default probability, score, grade and decision for each current application."""
    model = CreditModel.from_tables(spark, data_dir)
    scored_df = run_scoring(
        read_feed(spark, data_dir), model, run_folder(spark, "scoring")
    )
    return scored_df.select(
        "message_id", "application_id", "portfolio_id", *OUTPUT_COLUMNS
    )


def ingest_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files into a single typed applicant table."""
    return run_upload_ingest(
        read_table(spark, data_dir, "upload_lines"), run_folder(spark, "ingest")
    )


def check_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's duplicate, missing, forbidden and extra columns and its validation status."""
    return uploads.validate_headers_strict(read_table(spark, data_dir, "upload_lines"))


def score_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model outputs for each valid line in the accepted uploads."""
    lines_df = read_table(spark, data_dir, "upload_lines")
    model = CreditModel.from_tables(spark, data_dir)
    scored_df = run_upload_scoring(lines_df, model, run_folder(spark, "upload-scoring"))
    return scored_df.select("upload_id", "line_no", *OUTPUT_COLUMNS)


def validate_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged request by the first validation rule it fails."""
    return requests.parse(
        read_table(spark, data_dir, "api_requests"), with_content=False
    ).drop("route")


def score_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model outputs for each applicant in the accepted requests."""
    requests_df = read_table(spark, data_dir, "api_requests")
    model = CreditModel.from_tables(spark, data_dir)
    return run_request_scoring(requests_df, model, run_folder(spark, "request-scoring"))


def portfolio_probabilities(feed_df: DataFrame, model: CreditModel) -> Distribution:
    """Score the feed and count rows by portfolio and default probability."""
    return Distribution.of(model.score(feed_df, PORTFOLIO), PORTFOLIO, "pd")


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's applicant count, mean and median PD, mean score and decision rates."""
    model = CreditModel.from_tables(spark, data_dir)
    distribution = portfolio_probabilities(read_feed(spark, data_dir), model)
    return portfolios.headline_figures(distribution, model.policy).selectExpr(
        "portfolio_id",
        "row_count AS total_applicants",
        "mean_pd",
        "median_pd",
        "mean_score AS average_credit_score",
        "approval_rate",
        "review_rate AS manual_review_rate",
        "rejection_rate",
    )


def portfolio_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each portfolio's applicants by grade and by decision, including zero counts."""
    scored_df = CreditModel.from_tables(spark, data_dir).score(
        read_feed(spark, data_dir), PORTFOLIO
    )
    return portfolios.label_counts(scored_df, PORTFOLIO)


def portfolio_pd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each portfolio's default probabilities with 30 equal-width bins."""
    model = CreditModel.from_tables(spark, data_dir)
    return portfolios.pd_histogram(
        portfolio_probabilities(read_feed(spark, data_dir), model)
    )


def stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise risk, decisions and grades for current applications under five adverse scenarios."""
    return stress.stress_summary(
        read_feed(spark, data_dir), CreditModel.from_tables(spark, data_dir)
    )


def global_feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the frozen model's features by mean absolute Shapley value over the applicant history."""
    ensemble = TreeEnsemble.load(spark, table_path(data_dir, "model_trees"))
    return explanations.global_attribution(read_history(spark, data_dir), ensemble)


def local_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing features for a representative application per portfolio and decision."""
    model = CreditModel.from_tables(spark, data_dir)
    return explanations.typical_explanations(
        read_feed(spark, data_dir), model, PORTFOLIO, "message_id"
    )
