"""Deployable credit model: base model, calibrator and policy, with artifact persistence."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom import columns
from riskloom.concurrency import run_concurrently
from riskloom.errors import ArtifactError, InputError
from riskloom.functions.credit import credit_score, decision_expr, risk_grade
from riskloom.functions.sql import quote_identifier
from riskloom.models.calibrators import CALIBRATORS, Calibrator, IsotonicCurve
from riskloom.models.linear import LinearModel
from riskloom.models.trees import TreeEnsemble
from riskloom.operators.features import build_features, model_features
from riskloom.settings import Cleaning, Policy, from_mapping
from riskloom.sources import files

BASE_MODELS = {model_cls.kind: model_cls for model_cls in (TreeEnsemble, LinearModel)}
ARTIFACT_NAMES = ("calibrated_model", "feature_schema", "policy", "metadata")
# Metrics of the frozen model on the locked test set, used as the baseline for performance monitoring.
FROZEN_BASELINE = {"roc_auc": 0.8969, "pr_auc": 0.8062, "ks": 0.6427, "brier": 0.0836}


def _digest(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()[:12]


@dataclass(frozen=True)
class CreditModel:
    """Maps an application's 18 primary features to a default probability, score, grade and decision."""

    base: TreeEnsemble | LinearModel
    calibrator: Calibrator
    policy: Policy
    version: str
    baseline: dict[str, float] = field(default_factory=dict)
    cleaning: Cleaning = Cleaning()

    def __post_init__(self):
        columns.reject_forbidden_columns(self.base.features)

    @property
    def feature_schema(self) -> dict:
        """The model's input columns, cleaning config and engineered features."""
        return {
            "primary": columns.PRIMARY_FEATURES,
            "numeric": [
                name
                for name in model_features(self.cleaning)
                if name not in columns.PRIMARY_TEXT_FEATURES
            ],
            "categorical": columns.PRIMARY_TEXT_FEATURES,
            "forbidden": columns.FORBIDDEN_COLUMNS,
            "cleaning": asdict(self.cleaning),
        }

    @property
    def identity(self) -> dict[str, str]:
        """Version metadata for scored rows, profiles and reports. Retraining does not change the schema version."""
        return {
            "model_version": self.version,
            "schema_version": _digest(json.dumps(self.feature_schema)),
            "policy_status": self.policy.status,
            "calibration_method": self.calibrator.method,
        }

    def describe(self) -> dict:
        """Return the versions, model type, feature schema, score range, policy and locked test metrics as a dict."""
        return {
            **self.identity,
            "base_model": self.base.kind,
            "feature_schema": self.feature_schema,
            "score_range": [self.policy.scale.minimum, self.policy.scale.maximum],
            "policy": asdict(self.policy),
            "locked_test_metrics": self.baseline,
        }

    def score(
        self, applications: DataFrame, passthrough_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``passthrough_cols`` (all columns by default) unchanged, plus the four output columns.

        Every row is scored independently, including rows with missing values or unseen categories.
        """
        columns.require_columns(applications.columns, columns.PRIMARY_FEATURES)
        if passthrough_cols is None:
            passthrough_cols = [
                name
                for name in applications.columns
                if name.lower() not in columns.OUTPUT_COLUMNS
            ]
        # Give passthrough columns temporary aliases, since cleaning overwrites the primary columns.
        aliases = {
            f"kept_{index}": quote_identifier(name)
            for index, name in enumerate(passthrough_cols)
        }
        inputs = applications.selectExpr(
            *(f"{v} AS {k}" for k, v in aliases.items()), *columns.PRIMARY_FEATURES
        )
        return (
            self.base.with_raw_pd(build_features(inputs, list(aliases), self.cleaning))
            .select(*aliases, self.calibrator.applied_to("raw_pd").alias("pd"))
            .selectExpr(
                *(f"{k} AS {v}" for k, v in aliases.items()),
                "pd",
                f"{credit_score(self.policy)} AS credit_score",
                f"{risk_grade(self.policy)} AS risk_grade",
                f"{decision_expr(self.policy)} AS decision",
            )
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, model_dir: str) -> "CreditModel":
        """Load the frozen model from ``model_trees`` and ``model_calibration``, versioned by content hash."""
        trees_path, curve_path = (
            f"{model_dir}/{name}.parquet"
            for name in ("model_trees", "model_calibration")
        )
        if missing := [
            path for path in (trees_path, curve_path) if not files.exists(spark, path)
        ]:
            raise ArtifactError(f"absent model tables: {', '.join(missing)}")
        loaders = [
            lambda: TreeEnsemble.load(spark, trees_path),
            lambda: IsotonicCurve.from_table(spark.read.parquet(curve_path)),
        ]
        base, calibrator = run_concurrently(spark, loaders)
        return cls(
            base,
            calibrator,
            Policy(),
            f"frozen-{_digest(repr((base.trees, calibrator)))}",
            FROZEN_BASELINE,
        )

    def save(
        self, spark: SparkSession, model_dir: str, details: dict | None = None
    ) -> None:
        """Write all artifacts. The metadata, including any ``details``, is written last to mark completion."""
        self.base.save(spark, f"{model_dir}/base_model")
        artifacts = {
            "calibrated_model": {
                "base_model": self.base.kind,
                "calibrator": asdict(self.calibrator),
            },
            "feature_schema": {
                "schema_version": self.identity["schema_version"],
                **self.feature_schema,
            },
            "policy": {"policy": asdict(self.policy)},
            "metadata": {
                "created_at_utc": datetime.now(UTC).isoformat(),
                "baseline": self.baseline,
                **(details or {}),
            },
        }
        common_fields = {
            "version": self.version,
            "calibration_method": self.calibrator.method,
        }
        for name in ARTIFACT_NAMES:
            files.write_json(
                spark, f"{model_dir}/{name}.json", common_fields | artifacts[name]
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CreditModel":
        """Load a saved model, rejecting missing, malformed or inconsistent artifacts and an unfrozen policy."""
        expected = ["base_model", *(f"{name}.json" for name in ARTIFACT_NAMES)]
        if missing := sorted(set(expected) - set(files.list_names(spark, model_dir))):
            raise ArtifactError(
                f"absent artefacts in {model_dir}: {', '.join(missing)}"
            )
        artifacts = {
            name: files.read_json(spark, f"{model_dir}/{name}.json")
            for name in ARTIFACT_NAMES
        }
        try:
            for key in ("version", "calibration_method"):
                if len({artifact[key] for artifact in artifacts.values()}) > 1:
                    raise ArtifactError(f"the artefacts disagree on {key}")
            if (
                tuple(artifacts["feature_schema"]["primary"])
                != columns.PRIMARY_FEATURES
            ):
                raise ArtifactError("the feature schema names other primary columns")
            model = artifacts["calibrated_model"]
            schema = artifacts["feature_schema"]
            metadata = artifacts["metadata"]
            policy = from_mapping(Policy, artifacts["policy"]["policy"])
            if policy.status != "frozen":
                raise ArtifactError(f"the policy is {policy.status}, not frozen")
            calibrator = from_mapping(
                CALIBRATORS[model["calibration_method"]], model["calibrator"]
            )
            base = BASE_MODELS[model["base_model"]].load(
                spark, f"{model_dir}/base_model"
            )
            cleaning = from_mapping(Cleaning, schema.get("cleaning", {}))
            loaded = cls(
                base,
                calibrator,
                policy,
                metadata["version"],
                metadata["baseline"],
                cleaning,
            )
            if schema.get("schema_version") not in (
                None,
                loaded.identity["schema_version"],
            ):
                raise ArtifactError("the feature schema does not match its version")
            return loaded
        except (KeyError, TypeError, InputError, AnalysisException) as error:
            raise ArtifactError(
                f"malformed artefacts in {model_dir}: {error}"
            ) from error

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> "CreditModel":
        """Load a model from a directory containing either the two frozen tables or saved artifacts."""
        is_frozen = files.exists(spark, f"{model_dir}/model_trees.parquet")
        return (
            cls.from_tables(spark, model_dir)
            if is_frozen
            else cls.load(spark, model_dir)
        )
