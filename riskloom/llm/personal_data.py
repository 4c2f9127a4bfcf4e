"""PII detection and redaction with gradient-boosted trees over candidate spans, using only DataFrame functions.

High-recall patterns generate candidates, the trees score each on its format and context, and a per-kind
threshold is applied to the calibrated probability. The trees are fitted with Spark ML and compiled to one
SQL expression, so a scan is a single projection with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.sql import case_by_value, number, text
from riskloom.llm.personal_candidates import (
    BASE_RULES,
    FEATURE_VECTOR,
    PII_KINDS,
    PREFILTER_PATTERN,
    extract_base_spans,
    extract_candidates,
)
from riskloom.llm.rows import SANITIZED_TEXT, stash_columns, restore_columns
from riskloom.llm.spans import matches_to_spans, let, redacted, drop_contained_spans
from riskloom.sources.workspace import materialize, materialize_with_metrics

# Fixed so that the fitted model does not depend on the cluster.
TRAINING_PARTITIONS = 2


@dataclass(frozen=True)
class PiiDetector:
    """A fitted detector: the GBT ``margin`` as SQL over ``features``, its Platt scaling, and per-kind thresholds."""

    margin: str
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @property
    def probability(self) -> str:
        """SQL expression for a candidate's calibrated probability, given its ``features``."""
        return f"1 / (1 + exp(-{number(self.intercept)} - {number(self.slope)} * ({self.margin})))"


def fit_detector(
    annotated_df: DataFrame,
    max_candidates: int = 100_000,
    num_trees: int = 16,
    fn_cost: float = 2.0,
    seed: int = 42,
) -> PiiDetector:
    """Fit a detector on up to ``max_candidates`` candidates from texts with ``marked`` spans (kind, start, stop).

    A candidate is positive if it exactly matches a marked span. Two thirds of the texts train the trees; the
    rest are held out for calibration and per-kind threshold selection. ``fn_cost`` is the cost of a false
    negative relative to a false positive.
    """
    texts_df = annotated_df.selectExpr(
        f"{SANITIZED_TEXT} AS whole_text", "marked", f"xxhash64({seed}, text) AS draw"
    )
    is_marked = "exists(marked, span -> span.kind = hit.kind AND span.start = hit.start AND span.stop = hit.stop)"
    labeled_df = texts_df.selectExpr(
        "marked", "draw", f"explode({extract_candidates('whole_text')}) AS hit"
    ).selectExpr(
        "draw",
        f"{FEATURE_VECTOR} AS features",
        f"double({is_marked} IS TRUE) AS label",
        "draw % 3 = 0 AS is_held_out",
    )
    sample_df = (
        labeled_df.orderBy("draw", "features", "label")
        .limit(max_candidates)
        .repartition(TRAINING_PARTITIONS)
    )
    candidates_df, metrics = materialize_with_metrics(
        sample_df, "bit_or(shiftleft(1, int(2 * label) + int(is_held_out))) AS cases"
    )
    if metrics["cases"] != 0b1111:
        raise InputError(
            "training and calibration each need right and wrong candidates"
        )

    train_df = candidates_df.filter("NOT is_held_out").select(
        "label", array_to_vector("features").alias("features")
    )
    gbt = GBTClassifier(
        maxIter=num_trees, maxDepth=5, stepSize=0.3, minInstancesPerNode=5, seed=seed
    )
    margin = _trees_to_sql(gbt.fit(train_df))
    holdout_df = materialize(
        candidates_df.filter("is_held_out").selectExpr(
            "label", "features", f"array({margin}) AS margin"
        )
    )
    platt = LogisticRegression(regParam=1e-3).fit(
        holdout_df.select("label", array_to_vector("margin").alias("features"))
    )
    slope = float(platt.coefficients[0])
    intercept = platt.intercept
    calibrated_df = holdout_df.withColumn(
        "probability",
        F.expr(PiiDetector("margin[0]", slope, intercept, {}).probability),
    )
    return PiiDetector(
        margin, slope, intercept, _select_thresholds(calibrated_df, fn_cost)
    )


def _trees_to_sql(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of the trees to SQL by parsing the pre-order node listing in ``toDebugString``."""

    def compile_subtree(nodes: Iterator[tuple[str, str, str]]) -> str:
        feature, threshold, prediction = next(nodes)
        if prediction:
            return number(prediction)
        return f"IF(features[{feature}] <= {number(threshold)}, {compile_subtree(nodes)}, {compile_subtree(nodes)})"

    nodes = iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString)
    )
    return " + ".join(
        f"{number(weight)} * {compile_subtree(nodes)}" for weight in model.treeWeights
    )


def _select_thresholds(calibrated_df: DataFrame, fn_cost: float) -> dict[str, float]:
    """Select the lowest-cost threshold for each kind, breaking ties by distance to the break-even probability."""
    break_even = 1 / (1 + fn_cost)
    grid_df = calibrated_df.selectExpr(
        "label",
        "probability",
        "array_position(features, 1D) - 1 AS kind_no",
        "explode(sequence(10, 90, 5)) AS percent",
    )
    cost = F.expr(
        f"sum(IF(probability >= percent / 100, 1 - label, {number(fn_cost)} * label)) AS cost"
    )
    costs = grid_df.groupBy("kind_no", "percent").agg(cost).collect()
    costs_desc = sorted(
        costs,
        key=lambda row: (row.cost, abs(row.percent / 100 - break_even)),
        reverse=True,
    )
    return dict.fromkeys(PII_KINDS, break_even) | {
        PII_KINDS[row.kind_no]: row.percent / 100 for row in costs_desc
    }


def find_personal_data(docs_df: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add the sorted PII ``spans`` and the ``redacted`` text to each row.

    Base rule spans are always reported; accepted candidates are dropped if contained in another span. The
    threshold is inclusive. Null text is treated as empty and has no spans. Rows are scored independently, so
    duplicate rows and null ids need no special handling. Other columns pass through unless they share a name
    with an output column.
    """
    threshold = case_by_value(
        "hit.kind", {kind: number(value) for kind, value in detector.thresholds.items()}
    )
    is_accepted = (
        f"{let('features', FEATURE_VECTOR, detector.probability)} >= {threshold}"
    )
    accepted = matches_to_spans(
        extract_candidates("whole_text"),
        "hit.kind",
        len(BASE_RULES),
        False,
        is_accepted,
    )
    spans = drop_contained_spans(
        f"concat({extract_base_spans('whole_text')}, {accepted})"
    )
    scanned_df = stash_columns(docs_df, whole_text=SANITIZED_TEXT).withColumn(
        "spans",
        F.expr(f"IF(whole_text RLIKE {text(PREFILTER_PATTERN)}, {spans}, array())"),
    )
    return restore_columns(
        scanned_df.withColumn("redacted", F.expr(redacted("whole_text", "spans"))),
        docs_df,
        "spans",
        "redacted",
    )
