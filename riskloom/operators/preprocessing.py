"""Imputation, scaling and one-hot encoding, fitted on training data and applied to any batch.

Category levels are kept in a DataFrame and applied with joins, since free text has unbounded cardinality.
The level table is broadcast when it is small; otherwise, frequent levels are salted to mitigate skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from math import sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.sql import array, case_by_value, to_columns, number, is_in
from riskloom.operators.distribution import Distribution, central_moment_sum, median
from riskloom.operators.joins import Lookup
from riskloom.operators.reshape import unpivot_numeric, union_by_name, unpivot_text
from riskloom.sources import files
from riskloom.sources.tables import create_local_table
from riskloom.sources.workspace import materialize_with_metrics

TERM = "concat(feature, '=', level) AS term"


class NumericFit(NamedTuple):
    """A numeric feature's median, and its mean and population standard deviation after median imputation."""

    null_count: int = 0
    fill: float = 0.0
    center: float = 0.0
    scale: float = 1.0
    varies: bool = False


class TextFit(NamedTuple):
    """A categorical feature's imputation value and number of levels."""

    null_count: int = 0
    fill: str | None = None
    level_count: int = 0


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing parameters. ``levels`` has ``feature``, ``level``, row count ``n`` and ``level_no``."""

    numeric: dict[str, NumericFit]
    textual: dict[str, TextFit]
    levels: DataFrame
    levels_are_small: bool

    def only(self, features: Sequence[str]) -> "Preprocessor":
        """Return a copy restricted to the given features."""
        numeric, textual = (
            {k: v for k, v in fits.items() if k in features}
            for fits in (self.numeric, self.textual)
        )
        return replace(
            self,
            numeric=numeric,
            textual=textual,
            levels=self.levels.filter(is_in("feature", features)),
        )

    def with_levels(
        self, levels_df: DataFrame, fill: str | None = None
    ) -> "Preprocessor":
        """Return a copy with new levels (``feature``, ``level``, ``n``) and optionally a new imputation value."""
        [(fits, levels, is_small)] = _fit_levels(
            levels_df.select("feature", "level", "n"), self.textual, ["n"]
        )
        textual = {
            name: fit._replace(
                fill=fill or fit.fill, level_count=fits[name].level_count
            )
            for name, fit in self.textual.items()
        }
        return replace(self, textual=textual, levels=levels, levels_are_small=is_small)

    def filled(self, feature: str) -> str:
        """Return a SQL expression that imputes a numeric feature's nulls with its median."""
        return f"coalesce(double({feature}), {number(self.numeric[feature].fill)})"

    def scaled(self, feature: str) -> str:
        """Return a SQL expression that imputes and standardises a numeric feature."""
        fit = self.numeric[feature]
        return (
            f"(({self.filled(feature)} - {number(fit.center)}) / {number(fit.scale)})"
        )

    def look_up(self, df: DataFrame, attribute: str) -> DataFrame:
        """Join the level table to add ``<feature>_<attribute>`` per text feature; null for unseen levels."""
        # A combined feature/level join key gives all joins the same right side, so they reuse one broadcast.
        terms_df = self.levels.selectExpr(TERM, attribute)
        join_keys = {
            f"{name}_term": F.concat(
                F.lit(f"{name}="), F.coalesce(name, F.lit(fit.fill))
            )
            for name, fit in self.textual.items()
        }
        joined_df = keyed_df = df.withColumns(join_keys)
        for feature, key in zip(self.textual, join_keys):
            lookup = Lookup(
                terms_df.toDF(key, f"{feature}_{attribute}"), self.levels_are_small, {}
            )
            joined_df = lookup.joined_to(joined_df, [key], sampled=keyed_df)
        return joined_df.drop(*join_keys)

    @property
    def first_slots(self) -> dict[str, int]:
        """The start index of each text feature's one-hot block in the feature vector."""
        widths = (fit.level_count for fit in self.textual.values())
        return dict(zip(self.textual, accumulate(widths, initial=len(self.numeric))))

    @property
    def vector_size(self) -> int:
        """The feature vector length: one slot per numeric feature and one per level."""
        return len(self.numeric) + sum(fit.level_count for fit in self.textual.values())

    def level_slots(self) -> DataFrame:
        """Return the levels with their feature vector index in ``slot``."""
        offset = case_by_value(
            "feature",
            {name: str(slot) for name, slot in self.first_slots.items()},
            "int(NULL)",
        )
        return self.levels.selectExpr("*", f"{offset} + level_no AS slot")

    def slot_names(self) -> DataFrame:
        """Return the ``term`` for each ``slot``: a numeric feature's name, or ``feature=level``."""
        numeric_df = create_local_table(
            self.levels.sparkSession, enumerate(self.numeric), "slot int, term string"
        )
        return union_by_name([numeric_df, self.level_slots().selectExpr("slot", TERM)])

    def encode(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Encode each row as a dense ``numeric_block`` and its active one-hot indices, ``hot_slots``."""
        slots = array(
            f"{offset} + {feature}_level_no"
            for feature, offset in self.first_slots.items()
        )
        all_finite = (
            "array_max(block) < double('inf') AND array_min(block) > double('-inf')"
        )
        return (
            self.look_up(df, "level_no")
            .selectExpr(
                *keep_cols,
                f"{array(map(self.scaled, self.numeric))} AS block",
                f"{slots} AS slots",
            )
            .selectExpr(
                *keep_cols,
                f"IF({all_finite}, block, raise_error('a model vector holds a non-finite entry')) AS numeric_block",
                "array_except(slots, array(int(NULL))) AS hot_slots",
                f"{self.vector_size} AS vector_size",
            )
        )

    def describe(self) -> DataFrame:
        """Return the fitted parameters, one row per feature."""
        rows = [(name, "numeric", *fit[:4], None) for name, fit in self.numeric.items()]
        rows += [
            (c, "categorical", fit.null_count, None, None, None, fit.fill)
            for c, fit in self.textual.items()
        ]
        schema = (
            "feature string, feature_type string, null_count bigint, "
            "fill_number double, center double, scale double, fill_text string"
        )
        levels_df = self.levels.groupBy("feature").agg(
            F.expr("sort_array(collect_list(level)) AS found")
        )
        summary_df = create_local_table(self.levels.sparkSession, rows, schema).join(
            levels_df, "feature", "left"
        )
        return summary_df.selectExpr(
            "* EXCEPT (found)",
            "IF(feature_type = 'numeric', NULL, coalesce(found, array())) AS levels",
        )

    def save(self, path: str) -> None:
        """Write the fitted parameters and the level table to a new directory."""
        self.levels.write.parquet(f"{path}/levels")
        params = {
            attr: {name: fit._asdict() for name, fit in getattr(self, attr).items()}
            for attr in ("numeric", "textual")
        }
        files.write_json(self.levels.sparkSession, f"{path}/values.json", params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by ``save``."""
        params = files.read_json(spark, f"{path}/values.json")
        levels = Lookup.of(spark.read.parquet(f"{path}/levels"))
        return cls(
            {name: NumericFit(**fit) for name, fit in params["numeric"].items()},
            {name: TextFit(**fit) for name, fit in params["textual"].items()},
            levels.rows,
            levels.is_small,
        )


def _add_subset_flags(
    df: DataFrame, features: Sequence[str], subsets: Sequence[str]
) -> tuple[DataFrame, list[str], dict]:
    """Return the features with a flag column per subset, the flag column names, and their count expressions."""
    flags = {f"in_{i}": condition for i, condition in enumerate(subsets)}
    flagged_df = df.selectExpr(
        *features, *(f"{condition} AS {name}" for name, condition in flags.items())
    )
    return (
        flagged_df,
        list(flags),
        {f"n_{i}": f"count_if({flag})" for i, flag in enumerate(flags)},
    )


def count_numeric_values(
    df: DataFrame, features: Sequence[str], subsets: Sequence[str]
) -> Distribution:
    """Compute value counts for the numeric features, with one count column per condition in ``subsets``."""
    dtypes = dict(df.dtypes)
    numeric_cols = [feature for feature in features if dtypes[feature] != "string"]
    flagged_df, flag_cols, count_exprs = _add_subset_flags(df, numeric_cols, subsets)
    return Distribution.of(
        unpivot_numeric(flagged_df, numeric_cols, flag_cols),
        ["feature"],
        "value",
        **count_exprs,
    )


def fit_preprocessors(
    df: DataFrame,
    features: Sequence[str],
    subsets: Sequence[str],
    get_counts: Callable[[], Distribution] | None = None,
) -> list[Preprocessor]:
    """Fit one preprocessor per condition in ``subsets``, each on the matching rows.

    Each subset only adds a count column, so all subsets share the same scans and sort. To reuse the
    result of ``count_numeric_values``, pass a callable that returns it as ``get_counts``.
    """
    dtypes = dict(df.dtypes)
    text_cols = [feature for feature in features if dtypes[feature] == "string"]
    numeric_cols = [feature for feature in features if feature not in text_cols]
    flagged_df, flag_cols, count_exprs = _add_subset_flags(df, features, subsets)

    def fit_numeric():
        return _fit_numeric_features(
            get_counts() if get_counts else count_numeric_values(df, features, subsets),
            numeric_cols,
        )

    def fit_categorical():
        long_df = unpivot_text(flagged_df, text_cols, flag_cols).withColumnRenamed(
            "value", "level"
        )
        counts_df = long_df.groupBy("feature", "level").agg(
            *to_columns(*(f"{v} AS {k}" for k, v in count_exprs.items()))
        )
        return _fit_levels(counts_df, text_cols, list(count_exprs))

    numeric_fits, level_fits = run_concurrently(
        df.sparkSession, [fit_numeric, fit_categorical]
    )
    return [
        Preprocessor(numeric_fit, *level_fit)
        for numeric_fit, level_fit in zip(numeric_fits, level_fits)
    ]


def _fit_numeric_features(
    dist: Distribution, features: Sequence[str]
) -> list[dict[str, NumericFit]]:
    def build_fit(row_count, non_null_count, median_value, mean, sum_sq_dev):
        if not sum_sq_dev:
            return NumericFit(
                row_count - non_null_count,
                median_value or 0.0,
                median_value or 0.0,
                1.0,
            )
        null_rate = (row_count - non_null_count) / row_count
        delta = median_value - mean
        variance = (sum_sq_dev + delta * delta * non_null_count * null_rate) / row_count
        return NumericFit(
            row_count - non_null_count,
            median_value,
            mean + delta * null_rate,
            sqrt(variance),
            True,
        )

    agg_exprs = (
        f"struct(sum({m}), max({m}_total), {median('value', m)}, max({m}_mean), {central_moment_sum('value', 2, m)}) AS {m}"
        for m in dist.measures
    )
    stats = {
        row.feature: row for row in dist.describe(*agg_exprs, with_ends=False).collect()
    }
    return [
        {f: build_fit(*stats[f][m]) if f in stats else NumericFit() for f in features}
        for m in dist.measures
    ]


def _fit_levels(
    counts_df: DataFrame, features: Sequence[str], count_cols: Sequence[str]
) -> list[tuple]:
    """Return (text fits, indexed levels, broadcast flag) per count column of a (``feature``, ``level``) table."""
    seen_flags = {
        f"{c}_seen": f"IF(level IS NOT NULL AND {c} > 0, 1, 0)" for c in count_cols
    }
    # After a global sort the ids follow text order, so a cumulative count over them can index the levels.
    sorted_df = counts_df.orderBy("feature", "level").selectExpr(
        "*",
        "monotonically_increasing_id() AS text_order",
        *(f"{v} AS {k}" for k, v in seen_flags.items()),
    )
    sorted_df, metrics = materialize_with_metrics(sorted_df, "count(*) AS size")
    cumulative_df = Distribution(
        sorted_df, ("feature",), "text_order", tuple(seen_flags), metrics["size"]
    ).cumulative()
    lookup = Lookup.of(
        cumulative_df.select(
            "feature", "level", *count_cols, *(f"{name}_upto" for name in seen_flags)
        )
    )
    agg_exprs = (
        f"struct(sum(IF(level IS NULL, {c}, 0)), min(IF({c}_seen = 1, struct(-{c}, level), NULL)).level, "
        f"sum({c}_seen)) AS {c}"
        for c in count_cols
    )
    stats = {
        row.feature: row
        for row in sorted_df.groupBy("feature").agg(*to_columns(*agg_exprs)).collect()
    }
    return [
        (
            {f: TextFit(*stats[f][c]) if f in stats else TextFit() for f in features},
            lookup.rows.filter(f"level IS NOT NULL AND {c} > 0").selectExpr(
                "feature", "level", f"{c} AS n", f"int({c}_seen_upto - 1) AS level_no"
            ),
            lookup.is_small,
        )
        for c in count_cols
    ]
