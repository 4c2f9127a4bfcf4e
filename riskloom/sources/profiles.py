"""Save and load reference profiles as JSON: a metadata file and a table of bucket shares."""

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from riskloom.errors import ArtifactError
from riskloom.operators.drift import Bucketing, NumericReference, ReferenceProfile
from riskloom.operators.joins import Lookup
from riskloom.settings import Monitoring, from_mapping
from riskloom.sources import files

# JSON cannot represent infinity, so the unbounded bin edges are written as these sentinels.
INFINITY_SENTINELS = ("__NEG_INF__", "__POS_INF__")
SHARES_SCHEMA = "feature string, bucket string, reference_share double"


def save_profile(profile: ReferenceProfile, model_identity: dict, folder: str) -> None:
    """Save a profile with the identity of the model that scored it. The metadata file is written last."""
    bucketing = profile.bucketing
    profile.shares.write.json(f"{folder}/shares")
    metadata = {
        "created_at_utc": datetime.now(UTC).isoformat(),
        "reference_rows": profile.rows,
        **model_identity,
        "features": bucketing.features,
        "settings": asdict(profile.settings),
        "text_prefix": bucketing.text_prefix,
        "numeric": {
            feature: {
                **stats._asdict(),
                "edges": [INFINITY_SENTINELS[0], *stats.edges, INFINITY_SENTINELS[1]],
            }
            for feature, stats in bucketing.numeric.items()
        },
    }
    files.write_json(profile.shares.sparkSession, f"{folder}/profile.json", metadata)


def describe_profile(spark: SparkSession, folder: str) -> dict:
    """Return a saved profile's summary metadata, including creation time, row count and model identity."""
    metadata = files.read_json(spark, f"{folder}/profile.json")
    return {
        key: value
        for key, value in metadata.items()
        if key not in ("numeric", "text_prefix")
    }


def load_profile(
    spark: SparkSession, folder: str, model_identity: dict
) -> ReferenceProfile:
    """Load a profile, rejecting one built for a different model, schema, policy or calibration."""
    metadata = files.read_json(spark, f"{folder}/profile.json")
    if mismatched_keys := [
        key for key, value in model_identity.items() if metadata.get(key) != value
    ]:
        raise ArtifactError(
            f"the reference profile does not fit the model: {', '.join(mismatched_keys)}"
        )
    if not files.list_names(spark, f"{folder}/shares"):
        raise ArtifactError(f"the reference profile has no shares: {folder}")
    try:
        numeric_stats = {
            feature: NumericReference(
                stats["edges"][1:-1], stats["mean"], stats["median"]
            )
            for feature, stats in metadata["numeric"].items()
        }
        text_features = tuple(
            feature for feature in metadata["features"] if feature not in numeric_stats
        )
        bucketing = Bucketing(numeric_stats, text_features, metadata["text_prefix"])
        row_count = metadata["reference_rows"]
        settings = from_mapping(Monitoring, metadata["settings"])
    except (KeyError, TypeError) as error:
        raise ArtifactError(
            f"malformed reference profile in {folder}: {error!r}"
        ) from error
    shares = spark.read.json(f"{folder}/shares", SHARES_SCHEMA, mode="FAILFAST")
    return ReferenceProfile(row_count, bucketing, Lookup.of(shares), settings)
