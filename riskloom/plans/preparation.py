"""Data preparation jobs: feature engineering, train/test splitting and preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import PRIMARY_FEATURES, TARGET_COLUMN
from riskloom.functions.rules import HAS_VALID_LABEL
from riskloom.operators import features, splitting
from riskloom.operators.preprocessing import Preprocessor, fit_preprocessors
from riskloom.sources.tables import read_feed, read_history, store
from riskloom.sources.workspace import run_folder


def fit_on_labelled_rows(applicants: DataFrame) -> Preprocessor:
    """Fit imputation values, scaling parameters and category levels on all labelled rows."""
    return fit_preprocessors(
        features.build_features(applicants.filter(HAS_VALID_LABEL)),
        features.MODEL_FEATURES,
        ["true"],
    )[0]


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned primary columns and thirteen derived features for each applicant."""
    history_df = read_history(spark, data_dir)
    features_df = features.build_features(history_df, ["row_id"])
    features.validate_features(history_df, features_df, ["row_id"])
    return features_df


def derive_absent_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive income ratios from the amount columns, as for a source with no ratio columns."""
    amount_columns = ["person_income", "loan_amnt", "other_debt"]
    return features.add_missing_ratios(
        read_history(spark, data_dir).select("row_id", *amount_columns)
    ).drop(*amount_columns)


def split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant to the locked test set or a cross-validation fold."""
    history_df = read_history(spark, data_dir).select("row_id", TARGET_COLUMN)
    assigned_df = splitting.assign(history_df)
    splitting.check_split(history_df, assigned_df)
    return assigned_df.select("row_id", TARGET_COLUMN, "split_name", "fold")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, default rates and class weights for each split and fold."""
    return splitting.summary(
        splitting.assign(read_history(spark, data_dir).select("row_id", TARGET_COLUMN))
    )


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor, save it for later batches and return its fitted parameters per feature."""
    preprocessor = fit_on_labelled_rows(read_history(spark, data_dir))
    preprocessor.save(run_folder(spark, "preprocessing"))
    return preprocessor.describe()


def encode_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct message as a feature vector and save the vector's slot names."""
    preprocessor = fit_on_labelled_rows(read_history(spark, data_dir))
    store(preprocessor.slot_names(), f"{run_folder(spark, 'model-matrix')}/slot_names")
    messages_df = (
        read_feed(spark, data_dir).select("message_id", *PRIMARY_FEATURES).distinct()
    )
    return preprocessor.encode(
        features.build_features(messages_df, ["message_id"]), ["message_id"]
    )
