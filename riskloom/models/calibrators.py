"""Calibrators that map a single model's raw probability to a calibrated probability."""

from dataclasses import dataclass
from itertools import pairwise
from math import isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import ArtifactError, CheckFailed, InputError
from riskloom.functions.sql import number
from riskloom.operators import calibration
from riskloom.operators.metrics import score_distribution
from riskloom.sources.tables import collect_bounded

MAX_KNOTS = 1_000_000


@dataclass(frozen=True)
class Uncalibrated:
    """Identity calibrator that leaves the raw probability unchanged."""

    method = "raw"

    def applied_to(self, column: str) -> Column:
        """Return the raw probability column unchanged."""
        return F.col(column)


@dataclass(frozen=True)
class PlattScaling:
    """Calibrator that applies a sigmoid to a linear function of the raw probability."""

    slope: float
    intercept: float

    method = "platt"

    def applied_to(self, column: str) -> Column:
        """Return the calibrated probability column."""
        log_odds = f"{number(self.slope)} * {column} + {number(self.intercept)}"
        return F.expr(calibration.clip_probability(calibration.sigmoid(log_odds)))


@dataclass(frozen=True)
class IsotonicCurve:
    """Non-decreasing calibration curve: linear between knots, constant outside them, and clipped to [0, 1]."""

    raw: tuple[float, ...]
    calibrated: tuple[float, ...]

    method = "isotonic"

    def __post_init__(self):
        knots = list(zip(self.raw, self.calibrated, strict=True))
        if not knots or not all(
            value is not None and isfinite(value) for knot in knots for value in knot
        ):
            raise ArtifactError("malformed calibration curve: it needs finite knots")
        if any(x0 >= x1 or y0 > y1 for (x0, y0), (x1, y1) in pairwise(knots)):
            raise ArtifactError("malformed calibration curve: it must not fall")

    @classmethod
    def from_table(cls, knots_df: DataFrame) -> "IsotonicCurve":
        """Build a curve from rows of ``raw_pd`` and ``calibrated_pd``, in any order."""
        if not {"raw_pd", "calibrated_pd"} <= set(knots_df.columns):
            raise ArtifactError(
                "malformed calibration curve: it needs raw_pd and calibrated_pd"
            )
        rows = sorted(
            collect_bounded(knots_df, MAX_KNOTS, "knots"),
            key=lambda row: row["raw_pd"] or 0.0,
        )
        return cls(
            tuple(row["raw_pd"] for row in rows),
            tuple(row["calibrated_pd"] for row in rows),
        )

    def applied_to(self, column: str) -> Column:
        """Return the calibrated probability column."""
        raw = np.array(self.raw)
        calibrated = np.array(self.calibrated)

        @F.arrow_udf("double")
        def interpolate(values: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(values.to_numpy(zero_copy_only=False), raw, calibrated).clip(
                    0, 1
                )
            )

        return interpolate(column)


Calibrator = Uncalibrated | PlattScaling | IsotonicCurve
CALIBRATORS = {cls.method: cls for cls in (Uncalibrated, PlattScaling, IsotonicCurve)}


def validate_method(method: str) -> None:
    """Refuse an unknown calibration method."""
    if method not in CALIBRATORS:
        raise InputError(
            f"unknown calibration method {method}; choose from {', '.join(CALIBRATORS)}"
        )


def fit_calibrator(scored_df: DataFrame, method: str) -> Calibrator:
    """Fit a calibrator to rows of ``raw_pd`` and ``loan_status``."""
    validate_method(method)
    if method == "raw":
        return Uncalibrated()
    scores = score_distribution(
        scored_df.selectExpr("1 AS model", "raw_pd AS pd", "loan_status"), ["model"]
    )
    if method == "isotonic":
        return IsotonicCurve.from_table(
            calibration.isotonic_knots(calibration.fit_isotonic(scores), ["model"])
        )
    coefficients = calibration.fit_platt(scores).first()
    if coefficients is None:
        raise CheckFailed("Platt calibration needs both classes")
    return PlattScaling(coefficients.slope, coefficients.intercept)
