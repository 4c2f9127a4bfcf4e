"""Low-cost approximate profiling of very large tables using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import array, explode_records, number, text
from riskloom.functions.values import missing_as_null

PERCENTILES = (1, 25, 50, 75, 99)
# A rank error of 0.01% on quantiles and a standard error of 0.8% on distinct counts.
QUANTILE_ACCURACY = 10_000
DISTINCT_PRECISION = 14
MAX_PARTIAL_SKETCHES = 8192


def prepare_sketch_input(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns, convert missing values to null, and coalesce to limit the number of sketches to merge."""
    return missing_as_null(df.select(*columns)).coalesce(MAX_PARTIAL_SKETCHES)


def sketch_profile(
    df: DataFrame, columns: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Compute exact counts and approximate cardinality per column, plus approximate quantiles for ``numeric_cols``."""
    probabilities = array(number(percent / 100) for percent in PERCENTILES)

    def build_profile_exprs(column):
        quantiles = (
            f"percentile_approx(double({column}), {probabilities}, {QUANTILE_ACCURACY})"
        )
        numeric_stats = {
            "min_value": f"double(min({column}))",
            **{
                f"p{percent:02d}": f"{quantiles}[{i}]"
                for i, percent in enumerate(PERCENTILES)
            },
            "max_value": f"double(max({column}))",
        }
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return {
            "column_name": text(column),
            "present_count": f"count({column})",
            "missing_count": f"count(*) - count({column})",
            "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_PRECISION}))",
            **(
                numeric_stats
                if column in numeric_cols
                else dict.fromkeys(numeric_stats, "double(NULL)")
            ),
        }

    return prepare_sketch_input(df, columns).selectExpr(
        explode_records(map(build_profile_exprs, columns))
    )
