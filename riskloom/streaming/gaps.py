"""Track predicted versus observed default rates per portfolio from out-of-order messages and outcomes.

The state store holds each application's latest message and outcome. When either changes, the previous
contribution is retracted from the portfolio's sums and the new one is added, so the cost of a micro-batch
is proportional to its input. The sums are decimals, so retractions leave no rounding error.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.functions.sql import to_columns
from riskloom.models.credit_model import CreditModel
from riskloom.operators.reshape import union_by_name
from riskloom.sources.workspace import materialize
from riskloom.streaming.arrivals import FEED_SCHEMA, OUTCOME_SCHEMA, Landing, start
from riskloom.streaming.keyed_table import KeyedTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Adjacent IDs arrive together, so bucket them to share one state entry and one Python call.
APPLICATIONS_PER_ENTRY = 256
_INTEGER_FIELDS = (
    "application_id",
    "is_outcome",
    "moment",
    "serial",
    "portfolio_id",
    "loan_status",
)
EVENT_DTYPE = np.dtype(
    [*((name, np.int64) for name in _INTEGER_FIELDS), ("pd", np.float64)]
)
CHANGE_SCHEMA = "portfolio_id long, pd double, loan_status long, sign long"


def _portfolio_sums_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/portfolio_sums", ["portfolio_id"])


def read_calibration_gaps(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return predicted versus observed default rates for portfolios with labelled applications."""
    sums_df = _portfolio_sums_table(spark, folder).read()
    if sums_df is None:
        return None
    return sums_df.where("applications > 0").selectExpr(
        "portfolio_id",
        "applications AS labeled_applications",
        "double(pd_sum) / applications AS mean_pd",
        "defaults / applications AS observed_default_rate",
        "mean_pd - observed_default_rate AS calibration_gap",
        "double(squared_error_sum) / applications AS brier",
    )


def start_calibration_gap(
    spark: SparkSession,
    feed: Landing,
    outcomes: Landing,
    model: CreditModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains running sums over each portfolio's labelled applications."""
    passthrough_columns = [
        "message_id",
        "application_id",
        "portfolio_id",
        "submitted_at",
    ]
    scored_df = model.score(feed.stream(spark, FEED_SCHEMA), passthrough_columns)
    messages_df = scored_df.selectExpr(
        *_event_exprs(0, "submitted_at", "message_id"), "portfolio_id", "pd"
    )
    outcomes_df = outcomes.stream(spark, OUTCOME_SCHEMA).selectExpr(
        *_event_exprs(1, "reported_at", "outcome_id"), "loan_status"
    )
    events_df = union_by_name([messages_df, outcomes_df]).fillna(-1)
    # Deduplicate map-side to shrink hot keys before the shuffle.
    deduped_df = events_df.mapInPandas(
        lambda batches: (pd.DataFrame(_latest(_to_record_array(b))) for b in batches),
        events_df.schema,
    )
    grouped = deduped_df.withColumn(
        "entry", F.expr(f"application_id DIV {APPLICATIONS_PER_ENTRY}")
    ).groupBy("entry")
    changes_df = grouped.applyInPandasWithState(
        _update_state,
        CHANGE_SCHEMA,
        "events binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    sums_table = _portfolio_sums_table(spark, folder)

    def signed_decimal_sum(value_expr):
        return f"CAST(sum(CAST(sign * {value_expr} AS decimal(24, 20))) AS decimal(36, 20))"

    def update_sums(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = batch_df.groupBy("portfolio_id").agg(
            *to_columns(
                "sum(sign) AS applications",
                "sum(sign * loan_status) AS defaults",
                f"{signed_decimal_sum('pd')} AS pd_sum",
                f"{signed_decimal_sum('pow(pd - loan_status, 2)')} AS squared_error_sum",
            )
        )
        # Materialize even a replayed batch, otherwise the state store would miss its updates.
        sums_table.add(batch_id, materialize(deltas_df))

    return start(
        spark,
        changes_df.writeStream.outputMode("update").foreachBatch(update_sums),
        folder,
        interval,
    )


def _event_exprs(is_outcome: int, timestamp_column: str, id_column: str) -> list[str]:
    micros_expr = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp_column})"
    )
    return [
        "application_id",
        f"{is_outcome} AS is_outcome",
        f"{micros_expr} AS moment",
        f"{id_column} AS serial",
    ]


def _to_record_array(events: pd.DataFrame) -> np.ndarray:
    return np.rec.fromarrays(
        [events[name].to_numpy() for name in EVENT_DTYPE.names], EVENT_DTYPE
    )


def _latest(events: np.ndarray) -> np.ndarray:
    """Return each application's latest message followed by its latest outcome, sorted by application ID."""
    events = events[
        np.lexsort(
            [
                events[name]
                for name in ("serial", "moment", "is_outcome", "application_id")
            ]
        )
    ]
    dedup_keys = events[["application_id", "is_outcome"]]
    return events[np.append(dedup_keys[1:] != dedup_keys[:-1], True)]


def _contributions(latest_events: np.ndarray, sign: int) -> pd.DataFrame:
    """Return one signed row per application that has both a message and an outcome with status 0 or 1."""
    messages, outcomes = latest_events[:-1], latest_events[1:]
    has_label = (messages["application_id"] == outcomes["application_id"]) & np.isin(
        outcomes["loan_status"], (0, 1)
    )
    messages, labels = messages[has_label], outcomes["loan_status"][has_label]
    return pd.DataFrame(
        {name: messages[name] for name in ("portfolio_id", "pd")}
    ).assign(loan_status=labels, sign=sign)


def _update_state(
    _entry: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current_events = np.frombuffer(state.get[0] if state.exists else b"", EVENT_DTYPE)
    for new_events in map(_to_record_array, batches):
        previous_events = current_events
        current_events = _latest(np.concatenate([current_events, new_events]))
        for sign, events in ((-1, previous_events), (1, current_events)):
            yield _contributions(
                events[np.isin(events["application_id"], new_events["application_id"])],
                sign,
            )
    state.update((current_events.tobytes(),))
