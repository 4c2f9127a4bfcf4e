"""Jobs that train the champion model and save it for scoring."""

from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    OUTPUT_COLUMNS,
    TARGET_COLUMN,
    reject_forbidden_columns,
    require_columns,
)
from riskloom.concurrency import run_concurrently
from riskloom.errors import ArtifactError, CheckFailed
from riskloom.functions.credit import with_policy_outputs
from riskloom.functions.rules import HAS_VALID_LABEL, is_false_or_null
from riskloom.models.calibrators import fit_calibrator, validate_method
from riskloom.models.credit_model import CreditModel
from riskloom.models.experiment import Candidate, Experiment, Fit
from riskloom.models.families import learner_for
from riskloom.operators import decisions, metrics, portfolios, splitting
from riskloom.operators.features import model_features
from riskloom.operators.validation import validate
from riskloom.plans.scoring import run_scoring
from riskloom.settings import Policy, Split, Training, from_mapping
from riskloom.sources import files
from riskloom.sources.tables import read_feed, read_history, store
from riskloom.sources.workspace import materialize, run_folder, generate_run_id

SPLIT_KEYS = ["split_name"]
DEVELOPMENT = "split_name = 'development'"


class TrainingResult(NamedTuple):
    """A trained model and all labelled rows with their ``split_name``, ``raw_pd`` and model outputs."""

    model: CreditModel
    scored: DataFrame


def run_training(
    applicants: DataFrame, model_dir: str, settings: Training = Training()
) -> TrainingResult:
    """Validate and split the data, then fit, calibrate, evaluate and save a model to ``model_dir``.

    Unlabelled rows are written to ``<model_dir>_quarantine`` so the artefacts contain no applicant records.
    """
    spark = applicants.sparkSession
    features = settings.features or model_features(settings.cleaning)
    reject_forbidden_columns(features)
    learner = learner_for(
        settings.model_key, {"class_weight": "none"} | settings.parameters
    )
    validate_method(settings.calibration_method)
    require_columns(applicants.columns, ["row_id", TARGET_COLUMN])
    files.require_empty_folder(spark, model_dir)

    store(
        applicants.filter(is_false_or_null(HAS_VALID_LABEL)),
        f"{model_dir.rstrip('/')}_quarantine/unlabelled-{generate_run_id()}",
    )
    validation_report = validate(applicants.filter(HAS_VALID_LABEL), settings.cleaning)
    validation_report.raise_on_failure()

    experiment = Experiment(applicants, settings.split, cleaning=settings.cleaning)
    model, scored_df = _fit(experiment, Candidate(learner, features), settings)
    model_metrics = _compute_model_metrics(scored_df, model.policy)
    baseline = {name: model_metrics["locked_test"][name] for name in metrics.METRICS}
    model_metrics["gaps_to_research"] = {
        name: {
            "research": value,
            "locked_test": baseline[name],
            "gap": abs(baseline[name] - value),
        }
        for name, value in settings.research_metrics.items()
        if name in baseline
    }
    metadata = {
        "settings": asdict(
            replace(
                settings,
                parameters=asdict(learner),
                features=features,
                policy=model.policy,
            )
        ),
        "validation": validation_report.document(),
        "metrics": model_metrics,
    }
    model = replace(model, baseline=baseline)
    model.save(spark, model_dir, metadata)
    return TrainingResult(model, scored_df)


def _fit(
    experiment: Experiment, candidate: Candidate, settings: Training
) -> TrainingResult:
    """Fit the base model, calibrator and grade cut-offs on the development split."""
    cv_fits = (
        experiment.leaving_one_out(candidate).values()
        if settings.calibrate_out_of_fold
        else ()
    )
    experiment.run([Fit(candidate, experiment.folds), *cv_fits])
    base_model = experiment.final_model(candidate)
    raw_scores_df = materialize(
        base_model.with_raw_pd(experiment.rows).select(
            "row_id", TARGET_COLUMN, *SPLIT_KEYS, "raw_pd"
        )
    )
    if settings.calibrate_out_of_fold:
        calibration_input_df = experiment.out_of_fold(
            {settings.model_key: candidate}, "model_key"
        ).withColumnRenamed("pd", "raw_pd")
    else:
        calibration_input_df = raw_scores_df.filter(DEVELOPMENT)
    calibrator = fit_calibrator(calibration_input_df, settings.calibration_method)
    calibrated_df = materialize(
        raw_scores_df.withColumn("pd", calibrator.applied_to("raw_pd"))
    )
    quintiles = decisions.grade_cutoffs(
        metrics.score_distribution(calibrated_df.filter(DEVELOPMENT), SPLIT_KEYS)
    ).first()
    policy = replace(settings.policy, grade_cutoffs=tuple(quintiles.cutoffs))
    model = CreditModel(
        base_model, calibrator, policy, generate_run_id(), cleaning=settings.cleaning
    )
    return TrainingResult(model, with_policy_outputs(calibrated_df, policy))


def _compute_model_metrics(scored_df: DataFrame, policy: Policy) -> dict:
    """The figures recorded with a model. Stops on an invalid probability or a score that rises with it."""
    test_df = scored_df.filter("split_name = 'locked_test'")
    split_metrics, score_mapping, outcomes, grade_counts = run_concurrently(
        scored_df.sparkSession,
        [
            lambda: metrics.evaluate(scored_df, SPLIT_KEYS, strict=True).collect(),
            lambda: decisions.score_mapping(test_df, SPLIT_KEYS, policy).first(),
            lambda: decisions.policy_outcomes(test_df, SPLIT_KEYS, policy).first(),
            lambda: portfolios.label_counts(test_df, SPLIT_KEYS)
            .filter("dimension = 'risk_grade'")
            .collect(),
        ],
    )
    if not score_mapping.is_monotonic:
        raise CheckFailed("scores rise with the probability of default")
    return {
        **{row.split_name: row.asDict() for row in split_metrics},
        "locked_test_decisions": outcomes.asDict(),
        "locked_test_scores": score_mapping.asDict(),
        "locked_test_grade_counts": {row.label: row.row_count for row in grade_counts},
    }


def get_development_rows(applicants: DataFrame, model_dir: str) -> DataFrame:
    """Return the training rows of the model saved in ``model_dir`` by reproducing its split."""
    metadata = files.read_json(applicants.sparkSession, f"{model_dir}/metadata.json")
    if "settings" not in metadata:
        raise ArtifactError(f"the model in {model_dir} does not record its split")
    return splitting.assign(
        applicants, from_mapping(Split, metadata["settings"]["split"])
    ).filter(DEVELOPMENT)


def train_champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a champion model and return its outputs for all labelled applicants."""
    return run_training(
        read_history(spark, data_dir), run_folder(spark, "model")
    ).scored


def score_with_saved_model(
    spark: SparkSession, data_dir: str, settings: Training = Training()
) -> DataFrame:
    """Train a champion model, then score each distinct message using only its saved artefacts."""
    run_dir = run_folder(spark, "handover")
    run_training(read_history(spark, data_dir), f"{run_dir}/model", settings)
    scored_df = run_scoring(
        read_feed(spark, data_dir),
        CreditModel.load(spark, f"{run_dir}/model"),
        f"{run_dir}/scoring",
    )
    return scored_df.select("message_id", *OUTPUT_COLUMNS).distinct()
