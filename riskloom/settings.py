"""Business settings. The defaults match the production lending policy and monitoring rules."""

from dataclasses import dataclass, field, fields, is_dataclass
from itertools import pairwise

from riskloom.columns import GRADES, PRIMARY_FEATURES
from riskloom.errors import InputError


@dataclass(frozen=True)
class Cleaning:
    """Valid ranges for age and employment length. A model retains the rules it was trained with.

    Missing employment length is always flagged; ``also_flag_missing`` lists additional primary columns to flag.
    """

    min_age: float = 20
    max_age: float = 100
    min_working_age: float = 14
    also_flag_missing: tuple[str, ...] = ()

    def __post_init__(self):
        if not (0 <= self.min_age <= self.max_age and self.min_working_age >= 0):
            raise InputError("age limits must be in order and not negative")
        if unknown_columns := sorted(
            set(self.also_flag_missing) - set(PRIMARY_FEATURES)
        ):
            raise InputError(
                f"only primary columns can be flagged, not {', '.join(unknown_columns)}"
            )


@dataclass(frozen=True)
class ScoreScale:
    """Maps repayment odds to a credit score: ``base + factor * ln(odds)``, clipped to the score range."""

    base: float = 575.0
    factor: float = 72.0
    minimum: float = 300.0
    maximum: float = 850.0
    pd_floor: float = 1e-6

    def __post_init__(self):
        if not self.minimum < self.maximum:
            raise InputError("the lowest score must be below the highest")
        if not 0 < self.pd_floor < 0.5:
            raise InputError("pd_floor must lie between 0 and 0.5")


@dataclass(frozen=True)
class Utility:
    """Payoff of each decision for an applicant who repays (good) or defaults (bad)."""

    approve_good: float = 1.0
    approve_bad: float = -5.0
    review_good: float = -0.05
    review_bad: float = -0.05
    reject_good: float = -0.2
    reject_bad: float = 0.0


@dataclass(frozen=True)
class Policy:
    """Maps a probability of default to a credit score, risk grade and decision."""

    approve_threshold: float = 0.20789473684210527
    reject_threshold: float = 0.71875
    grade_cutoffs: tuple[float, ...] = (
        0.011013215859030838,
        0.040194884287454324,
        0.10752688172043011,
        0.3641025641025641,
    )
    scale: ScoreScale = ScoreScale()
    utility: Utility = Utility()
    status: str = "frozen"

    def __post_init__(self):
        if not self.approve_threshold < self.reject_threshold:
            raise InputError("the approve threshold must be below the reject threshold")
        is_increasing = all(low < high for low, high in pairwise(self.grade_cutoffs))
        if len(self.grade_cutoffs) != len(GRADES) - 1 or not is_increasing:
            raise InputError(f"a policy needs {len(GRADES) - 1} rising grade cut-offs")


@dataclass(frozen=True)
class PolicyLimits:
    """Business constraints on decision rates, as inclusive (min, max) bounds."""

    approval_rate: tuple[float, float] = (0.20, 0.85)
    review_rate: tuple[float, float] = (0.0, 0.45)
    rejection_rate: tuple[float, float] = (0.05, 0.60)


@dataclass(frozen=True)
class Split:
    """Settings for splitting labelled rows into a locked test set and cross-validation folds."""

    test_share: float = 0.2
    folds: int = 5
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.test_share < 1 or self.folds < 2:
            raise InputError(
                "a split needs a test share between 0 and 1 and at least two folds"
            )


@dataclass(frozen=True)
class Monitoring:
    """Drift measurement and alert settings. The PSI thresholds are common heuristics, not regulatory limits."""

    numeric_bins: int = 10
    share_floor: float = 1e-6
    warning_psi: float = 0.10
    alert_psi: float = 0.25
    min_labeled_rows: int = 20

    def __post_init__(self):
        if (
            self.numeric_bins < 1
            or self.share_floor <= 0
            or self.warning_psi > self.alert_psi
        ):
            raise InputError(
                "monitoring needs a bin, a positive floor and ordered PSI limits"
            )


@dataclass(frozen=True)
class Training:
    """Settings for the training job.

    ``parameters`` overrides the default hyperparameters of the ``model_key`` family; class weighting is
    off unless set there. ``features`` optionally selects a subset of the model features. The calibrator
    is fitted on in-sample predictions, or on out-of-fold predictions if ``calibrate_out_of_fold`` is
    set. The policy's grade cut-offs are replaced by the new model's quintiles.
    """

    model_key: str = "boosted"
    parameters: dict = field(default_factory=dict)
    features: tuple[str, ...] | None = None
    calibration_method: str = "isotonic"
    calibrate_out_of_fold: bool = False
    cleaning: Cleaning = Cleaning()
    split: Split = Split()
    policy: Policy = Policy()
    research_metrics: dict = field(
        default_factory=lambda: {
            "roc_auc": 0.8932,
            "pr_auc": 0.7992,
            "ks": 0.6275,
            "brier": 0.0846,
        }
    )


@dataclass(frozen=True)
class Study:
    """Settings for the model study. ``grid`` defines the hyperparameter grid for each model family.

    The leakage ablation uses the ``leakage_model_key`` family with ``leakage_parameters``.
    """

    grid: dict = field(
        default_factory=lambda: {"logistic": {}, "boosted": {}, "native_category": {}}
    )
    leakage_model_key: str = "boosted"
    leakage_parameters: dict = field(default_factory=lambda: {"trees": 300})
    cleaning: Cleaning = Cleaning()
    split: Split = Split()
    scale: ScoreScale = ScoreScale()
    utility: Utility = Utility()
    limits: PolicyLimits = PolicyLimits()


def from_mapping(config_cls: type, values: dict):
    """Build a settings dataclass from a nested dict, rejecting unknown keys."""
    field_types = {
        config_field.name: config_field.type for config_field in fields(config_cls)
    }
    if unknown_keys := sorted(set(values) - set(field_types)):
        raise InputError(
            f"unknown {config_cls.__name__} settings: {', '.join(unknown_keys)}"
        )

    def convert(name, value):
        if is_dataclass(field_types[name]):
            return from_mapping(field_types[name], value)
        return tuple(value) if isinstance(value, list) else value

    return config_cls(**{name: convert(name, value) for name, value in values.items()})
