"""Reshaping helpers for processing many columns with a single scan and shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    array,
    to_columns,
    case_when,
    to_named_columns,
    quote_identifier,
    text,
)
from riskloom.functions.values import finite, non_empty


def unpivot_numeric(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep_cols``, ``feature`` and a double ``value`` that is null if missing."""
    value_exprs = [
        f"{finite(f'double({quote_identifier(c)})')} AS {quote_identifier(c)}"
        for c in features
    ]
    return df.selectExpr(*keep_cols, *value_exprs).unpivot(
        list(keep_cols), None, "feature", "value"
    )


def unpivot_text(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep_cols``, ``feature`` and a string ``value`` that is null if missing."""
    value_exprs = [
        f"{non_empty(quote_identifier(c))} AS {quote_identifier(c)}" for c in features
    ]
    return df.selectExpr(*keep_cols, *value_exprs).unpivot(
        list(keep_cols), None, "feature", "value"
    )


def unpivot_mixed(
    df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to ``keep_cols``, ``feature_no`` (numeric features first), and a numeric ``value`` or string ``label``.

    Both are null for a missing value. Values are cleaned after unpivoting, so the generated code
    does not grow with every column until it exceeds the JVM's size limit for JIT compilation.
    """
    numeric_array = array(
        [
            *(f"double({quote_identifier(c)})" for c in numeric_cols),
            *["double(NULL)"] * len(text_cols),
        ]
    )
    text_cases = [
        (f"feature_no = {i}", quote_identifier(c))
        for i, c in enumerate(text_cols, len(numeric_cols))
    ]
    return (
        df.selectExpr("*", f"posexplode({numeric_array}) AS (feature_no, cell_number)")
        .selectExpr(
            *keep_cols,
            "feature_no",
            "cell_number",
            f"{case_when(text_cases, 'string(NULL)')} AS cell_text",
        )
        .selectExpr(
            *keep_cols,
            "feature_no",
            f"{finite('cell_number')} AS value",
            f"{non_empty('cell_text')} AS label",
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*agg_dfs: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row without a join."""
    union_df = union_by_name(agg_dfs)
    return union_df.agg(
        *to_columns(
            *(
                f"max({quote_identifier(c)}) AS {quote_identifier(c)}"
                for c in union_df.columns
            )
        )
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``n`` rows per group regardless of group size.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumns(to_named_columns(place=row_number)).filter(f"place <= {n}")


def with_bucket_index(
    df: DataFrame, edges: str, comparison: str, max_edges: int
) -> DataFrame:
    """Add ``position``: the number of entries in the ascending array ``edges`` that satisfy ``comparison``.

    ``comparison`` is an operator and its right operand, such as ``"< pd"``. Uses a binary search with one
    projection per step, which supports codegen, unlike a higher-order function over the array.
    """
    input_cols = [quote_identifier(column) for column in df.columns]
    position = "0"
    for bit in reversed(range(max(max_edges, 1).bit_length())):
        step = f"IF(get({edges}, {position} + {2**bit - 1}) {comparison}, {2**bit}, 0)"
        df = df.selectExpr(*input_cols, f"{position} + {step} AS position")
        position = "position"
    return df


def fill_missing_features(
    summary_df: DataFrame, features: Sequence[str], *count_cols: str
) -> DataFrame:
    """Return one summary row per ``feature``. Missing features get 0 in ``count_cols`` and null elsewhere."""
    features_df = summary_df.sparkSession.sql(
        f"SELECT explode({array(map(text, features))}) AS feature"
    )
    # Safe to broadcast: the summary has at most one row per feature.
    return features_df.join(F.broadcast(summary_df), "feature", "left").fillna(
        0, list(count_cols)
    )


def fill_missing_labels(
    summary_df: DataFrame, keys: Sequence[str], label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return one summary row per group and label, with the label's position in ``label_order``.

    Labels missing from a group get null measures. Groups are small enough to collect, which avoids a join.
    """
    measures = [
        column for column in summary_df.columns if column not in (*keys, label_col)
    ]
    label_map = f"map_from_entries(collect_list(struct({label_col}, struct({', '.join(measures)}))))"
    return (
        summary_df.groupBy(*keys)
        .agg(*to_columns(f"{label_map} AS found"))
        .selectExpr(
            "*", f"posexplode({array(map(text, labels))}) AS (label_index, {label_col})"
        )
        .selectExpr(
            *keys,
            label_col,
            "label_index + 1 AS label_order",
            *(f"found[{label_col}].{m} AS {m}" for m in measures),
        )
    )
