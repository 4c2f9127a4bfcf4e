"""Dataset-level profiling of the loan history: size, class balance and column statistics."""

from pyspark.sql import DataFrame

from riskloom import columns
from riskloom.columns import DATA_COLUMNS, ID_COLUMN, TARGET_COLUMN, TEXT_FEATURES
from riskloom.functions.sql import (
    array,
    explode_records,
    to_columns,
    case_when,
    is_in,
    text,
)
from riskloom.functions.values import missing_as_null
from riskloom.operators.duplicates import summarize_duplicates
from riskloom.operators.reshape import (
    unpivot_mixed,
    combine_aggregates,
    top_n_per_group,
)
from riskloom.sources.tables import create_local_table
from riskloom.sources.workspace import materialize

SAMPLE_VALUES = 5
MAX_LISTED_VALUES = 20
TEXT_COLUMNS = (ID_COLUMN, *TEXT_FEATURES)

IMBALANCE_CLASS = case_when(
    [
        ("default_rate < 0.10D OR default_rate > 0.90D", "'strongly imbalanced'"),
        ("default_rate < 0.25D OR default_rate > 0.75D", "'moderately imbalanced'"),
        ("default_rate IS NOT NULL", "'not severely imbalanced'"),
    ]
)


def summarize_data_quality(applicants: DataFrame) -> DataFrame:
    """Return a one-row summary of size, duplicates, missing values and class balance."""
    totals = missing_as_null(applicants).selectExpr(
        "count(*) AS row_count",
        f"{array(f'count_if({column} IS NULL)' for column in DATA_COLUMNS)} AS gaps",
        "count_if(loan_status = 1) AS defaults",
        "count_if(loan_status = 0) AS non_defaults",
    )
    labels = (
        applicants.select(TARGET_COLUMN)
        .distinct()
        .selectExpr("sort_array(collect_list(loan_status)) AS target_values")
    )
    return combine_aggregates(
        totals, labels, summarize_duplicates(applicants)
    ).selectExpr(
        "row_count",
        f"{len(DATA_COLUMNS)} AS column_count",
        "extra_records AS duplicate_rows",
        "extra_ids AS duplicate_ids",
        "size(array_remove(gaps, 0L)) AS columns_with_missing",
        "aggregate(gaps, 0L, (so_far, gap) -> so_far + gap) AS missing_cells",
        f"gaps[{DATA_COLUMNS.index(TARGET_COLUMN)}] AS target_missing",
        "target_values",
        "defaults",
        "non_defaults",
        "try_divide(defaults, defaults + non_defaults) AS default_rate",
        "try_divide(greatest(defaults, non_defaults), least(defaults, non_defaults)) AS imbalance_ratio",
        f"{IMBALANCE_CLASS} AS imbalance_class",
    )


def target_distribution(applicants: DataFrame) -> DataFrame:
    """Count rows per target value, including nulls and invalid labels."""
    return applicants.groupBy(TARGET_COLUMN).agg(
        *to_columns(
            "count(*) AS row_count",
            f"try_divide(count(*), {applicants.count()}) AS row_share",
            "coalesce(loan_status IN (0, 1), false) AS is_label",
        )
    )


def compute_column_stats(applicants: DataFrame) -> DataFrame:
    """Compute exact counts, cardinality, min, max and the smallest values (as strings) per data column.

    All columns share one shuffle, keyed by column and value, so no column ends up in a single task.
    """
    numeric_columns = [column for column in DATA_COLUMNS if column not in TEXT_COLUMNS]
    ordinals = array(
        str(DATA_COLUMNS.index(column) + 1)
        for column in (*numeric_columns, *TEXT_COLUMNS)
    )
    raw_counts = (
        unpivot_mixed(applicants, numeric_columns, TEXT_COLUMNS)
        .groupBy("feature_no", "value", "label")
        .count()
    )
    value_counts = materialize(
        raw_counts.selectExpr(
            f"{ordinals}[feature_no] AS ordinal", "value AS number", "label", "count"
        )
    )
    is_present = "(number IS NOT NULL OR label IS NOT NULL)"
    totals = value_counts.groupBy("ordinal").agg(
        *to_columns(
            f"sum(IF({is_present}, count, 0)) AS present_count",
            f"sum(IF({is_present}, 0, count)) AS missing_count",
            f"sum(IF({is_present}, 0, count)) / sum(count) AS missing_rate",
            f"count_if({is_present}) AS distinct_count",
            "min(number) AS min_value",
            "max(number) AS max_value",
        )
    )
    is_integer = array(
        str(dtype == "int") for dtype in map(dict(applicants.dtypes).get, DATA_COLUMNS)
    )
    display_value = f"coalesce(label, IF({is_integer}[ordinal - 1], string(int(number)), string(number)))"
    smallest_values = (
        top_n_per_group(
            value_counts.filter(is_present),
            ["ordinal"],
            "number, label",
            MAX_LISTED_VALUES,
        )
        .groupBy("ordinal")
        .agg(
            *to_columns(
                f"sort_array(collect_list(struct(place, {display_value} AS shown))).shown AS smallest_values"
            )
        )
    )
    column_names = create_local_table(
        applicants.sparkSession,
        enumerate(DATA_COLUMNS, 1),
        "ordinal int, column_name string",
    )
    column_stats = column_names.join(
        totals.join(smallest_values, "ordinal", "left"), "ordinal", "left"
    )
    return column_stats.fillna(0, ["present_count", "missing_count", "distinct_count"])


def profile_schema(column_stats: DataFrame) -> DataFrame:
    """Return each column's inferred variable type, missingness, cardinality and sample values."""
    variable_type = case_when(
        [
            (f"column_name = {text(TARGET_COLUMN)}", "'target'"),
            (f"column_name = {text(ID_COLUMN)}", "'identifier'"),
            ("distinct_count = 2", "'boolean-like'"),
            (is_in("column_name", TEXT_FEATURES), "'categorical'"),
        ],
        "'numeric'",
    )
    return column_stats.selectExpr(
        "column_name",
        f"{variable_type} AS variable_type",
        "present_count",
        "missing_count",
        "missing_rate",
        "distinct_count",
        f"{is_in('column_name', TEXT_FEATURES)} AND distinct_count > {MAX_LISTED_VALUES} AS high_cardinality",
        f"coalesce(slice(smallest_values, 1, {SAMPLE_VALUES}), array()) AS sample_values",
    )


def classify_columns(column_stats: DataFrame) -> DataFrame:
    """Group columns by role and type for exploratory data analysis."""
    is_feature = is_in("column_name", columns.FEATURES)
    is_categorical = is_in("column_name", TEXT_FEATURES)
    group_predicates = {
        "identifier": is_in("column_name", [ID_COLUMN]),
        "target": is_in("column_name", [TARGET_COLUMN]),
        "features": is_feature,
        "numeric": is_in("column_name", columns.NUMERIC_FEATURES),
        "categorical": is_categorical,
        "binary_like": f"{is_feature} AND distinct_count = 2",
        "high_cardinality": f"{is_categorical} AND distinct_count > {MAX_LISTED_VALUES}",
        "potential_leakage": is_in("column_name", columns.LEAKAGE_FEATURES),
        "sensitive_or_proxy": is_in("column_name", columns.AUDIT_ONLY_FEATURES),
    }
    column_struct = "struct(ordinal, column_name)"
    return column_stats.selectExpr(
        explode_records(
            {
                "group_name": text(name),
                "column_count": f"count_if({predicate})",
                "column_names": f"sort_array(collect_list(IF({predicate}, {column_struct}, NULL))).column_name",
            }
            for name, predicate in group_predicates.items()
        )
    )


def build_dictionary_report(
    column_stats: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Join column statistics to their data dictionary descriptions."""
    descriptions = (
        dictionary.filter(is_in("column_name", DATA_COLUMNS))
        .groupBy("column_name")
        .agg(*to_columns("count(*) AS entries", "min(description) AS business_meaning"))
    )
    should_list_values = f"{is_in('column_name', TEXT_COLUMNS)} AND distinct_count <= {MAX_LISTED_VALUES}"
    return column_stats.join(descriptions, "column_name", "left").selectExpr(
        "column_name",
        "ordinal",
        "entries IS NOT NULL AS documented",
        "business_meaning",
        "missing_rate",
        "distinct_count",
        "min_value",
        "max_value",
        f"IF({should_list_values}, coalesce(smallest_values, array()), NULL) AS observed_values",
    )


def find_unmatched_entries(dictionary: DataFrame) -> DataFrame:
    """Return dictionary entries that match no data column: obsolete, misspelt or unnamed."""
    return dictionary.filter(f"({is_in('column_name', DATA_COLUMNS)}) IS NOT TRUE")
