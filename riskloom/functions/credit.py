"""Credit score, risk grade and decision expressions over the ``pd`` column (probability of default, 0-1)."""

from pyspark.sql import DataFrame

from riskloom.columns import GRADES
from riskloom.functions.sql import (
    bucketize,
    clip,
    label_by_threshold,
    to_named_columns,
    number,
    text,
)
from riskloom.settings import Policy


def credit_score(policy: Policy) -> str:
    """Build the credit score expression. The score decreases as the probability of default increases."""
    scale = policy.scale
    clipped_pd = clip("pd", scale.pd_floor, 1 - scale.pd_floor)
    raw_score = f"{number(scale.base)} + {number(scale.factor)} * ln((1 - {clipped_pd}) / {clipped_pd})"
    return clip(raw_score, scale.minimum, scale.maximum)


def risk_grade(policy: Policy) -> str:
    """Build the risk grade expression. A probability equal to a cutoff gets the better grade."""
    return bucketize("pd", policy.grade_cutoffs, [text(grade) for grade in GRADES])


def decision_expr(policy: Policy) -> str:
    """Build the decision expression. A probability equal to a threshold gets the stricter decision."""
    thresholds = {
        "REJECT": policy.reject_threshold,
        "MANUAL_REVIEW": policy.approve_threshold,
    }
    return label_by_threshold("pd", thresholds, "APPROVE")


def with_policy_outputs(df: DataFrame, policy: Policy) -> DataFrame:
    """Add the ``credit_score``, ``risk_grade`` and ``decision`` columns."""
    return df.withColumns(
        to_named_columns(
            credit_score=credit_score(policy),
            risk_grade=risk_grade(policy),
            decision=decision_expr(policy),
        )
    )
