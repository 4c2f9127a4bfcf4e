"""Isotonic and Platt calibration, fitted for any number of groups at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import CheckFailed
from riskloom.functions import kernels
from riskloom.functions.sql import clip, to_columns, to_named_columns
from riskloom.operators.distribution import Distribution
from riskloom.operators.joins import Lookup, join_lookup
from riskloom.operators.reshape import with_bucket_index
from riskloom.sources.workspace import materialize

PD_FLOOR = 1e-6
WARM_START_BINS = 2048
CONVERGENCE_TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 50


def clip_probability(value: str) -> str:
    """Return a SQL expression that clips a probability to ``[PD_FLOOR, 1 - PD_FLOOR]``, preserving nulls."""
    return f"IF({value} IS NULL, NULL, {clip(value, PD_FLOOR, 1 - PD_FLOOR)})"


def sigmoid(log_odds: str) -> str:
    """Return a SQL expression that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def _pool_adjacent_violators(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    schema = points.selectExpr("*", "pd AS pool_start", "pd AS calibrated_pd").schema
    return points.groupBy(*keys).applyInArrow(kernels.pool_adjacent_violators, schema)


def fit_isotonic(scores: Distribution) -> DataFrame:
    """Fit a least-squares isotonic regression, returning ``n``, ``bads`` and ``calibrated_pd`` per distinct ``pd``.

    Adjacent violators may be pooled in any order. Each slice of the probability range is therefore
    pooled independently, and only the few remaining pools are merged in a single task per group.
    """
    keys = list(scores.keys)
    points = scores.sliced.select(*keys, "slice_no", "pd", "n", "bads")
    fitted = _pool_adjacent_violators(points, [*keys, "slice_no"])
    if scores.is_sliced:
        slice_fits = materialize(fitted.drop("calibrated_pd"))
        pools = slice_fits.groupBy(*keys, F.col("pool_start").alias("pd")).agg(
            *to_columns("sum(n) AS n", "sum(bads) AS bads")
        )
        merged = _pool_adjacent_violators(pools, keys).selectExpr(
            *keys, "pd AS pool_start", "calibrated_pd"
        )
        fitted = join_lookup(slice_fits, merged, [*keys, "pool_start"])
    return fitted.select(*keys, "pd", "n", "bads", "calibrated_pd")


def isotonic_knots(fitted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the knots that define the curve: ``raw_pd`` and ``calibrated_pd`` at each constant segment's endpoints."""
    endpoints_expr = "explode(array_distinct(array(min(pd), max(pd)))) AS raw_pd"
    return (
        fitted.groupBy(*keys, "calibrated_pd")
        .agg(F.expr(endpoints_expr))
        .select(*keys, "raw_pd", "calibrated_pd")
    )


def apply_isotonic(
    scores: DataFrame, knots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_pd`` by linear interpolation between the group's knots, held constant outside their range."""
    curves = knots.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(raw_pd, calibrated_pd))) AS knots")
    )
    curves = curves.selectExpr(
        *keys, "knots.raw_pd AS knot_x", "knots.calibrated_pd AS knot_y"
    )
    lookup = Lookup.of(curves, "coalesce(max(size(knot_x)), 1) AS most_knots")
    x0, x1, y0, y1 = (
        f"get(knot_{axis}, position{offset})"
        for axis in "xy"
        for offset in (" - 1", "")
    )
    interpolated = f"{y0} + (pd - {x0}) / ({x1} - {x0}) * ({y1} - {y0})"
    return with_bucket_index(
        lookup.joined_to(scores, keys), "knot_x", "<= pd", lookup.measured["most_knots"]
    ).selectExpr(
        *scores.columns,
        f"IF(pd IS NULL, NULL, coalesce(least({interpolated}, {y1}), {y0})) AS calibrated_pd",
    )


def fit_platt(scores: Distribution) -> DataFrame:
    """Fit ``slope`` and ``intercept`` for each group with both classes, minimizing log-loss plus ``slope**2 / 2``.

    Fitting on a fixed number of bins gives a warm start close to the optimum. Newton steps over all
    scores then refine it, usually converging in one or two passes.
    """
    keys = list(scores.keys)
    bins = scores.counts.groupBy(
        *keys, F.expr(f"floor(pd * {WARM_START_BINS})").alias("bin_no")
    ).agg(*to_columns("sum(n * pd) / sum(n) AS pd", "sum(n) AS n", "sum(bads) AS bads"))
    schema = bins.selectExpr(*keys, "pd AS slope", "pd AS intercept").schema
    params = Lookup.of(
        bins.drop("bin_no").groupBy(*keys).applyInArrow(kernels.fit_sigmoid, schema)
    )
    for _ in range(MAX_NEWTON_STEPS):
        updated_params = _newton_step(
            params.joined_to(scores.counts, keys, "inner"), keys
        )
        params = Lookup.of(updated_params, "coalesce(max(step), 0) AS step")
        if params.measured["step"] < CONVERGENCE_TOLERANCE:
            return params.rows.drop("step")
    raise CheckFailed("Platt calibration did not converge")


def _newton_step(points: DataFrame, keys: list[str]) -> DataFrame:
    derivatives = (
        points.selectExpr("*", f"{sigmoid('slope * pd + intercept')} AS fitted")
        .selectExpr(
            "*", "n * fitted - bads AS error", "n * fitted * (1 - fitted) AS curvature"
        )
        .groupBy(*keys, "slope", "intercept")
        .agg(
            *to_columns(
                "sum(error * pd) + slope AS g_slope",
                "sum(error) AS g_intercept",
                "sum(curvature * pd * pd) + 1 AS h_slope",
                "sum(curvature * pd) AS h_mixed",
                "sum(curvature) AS h_intercept",
            )
        )
    )
    steps = derivatives.selectExpr(
        "*",
        "h_slope * h_intercept - h_mixed * h_mixed AS determinant",
        "(g_slope * h_intercept - g_intercept * h_mixed) / determinant AS slope_step",
        "(g_intercept * h_slope - g_slope * h_mixed) / determinant AS intercept_step",
    )
    return steps.selectExpr(
        *keys,
        "slope - slope_step AS slope",
        "intercept - intercept_step AS intercept",
        "abs(slope_step) + abs(intercept_step) AS step",
    )


def apply_platt(scores: DataFrame, params: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``calibrated_pd`` using each group's slope and intercept; null for groups without fitted parameters."""
    calibrated = to_named_columns(
        calibrated_pd=clip_probability(sigmoid("slope * pd + intercept"))
    )
    return (
        join_lookup(scores, params, keys)
        .withColumns(calibrated)
        .select(*scores.columns, "calibrated_pd")
    )
