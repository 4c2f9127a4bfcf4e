"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` and a window over a whole group both process the group in a single task. A
``Distribution`` avoids that in three steps:

1. Rows are counted per group and distinct value, so repeated values collapse into one row.
2. If more rows remain than one task should sort, each large group is range-partitioned into slices.
   The boundaries are sampled from the data, so tightly clustered values are split as well.
3. Running sums are computed within each slice and offset by the totals of the preceding slices.

The boundaries only affect load balancing: quantiles, ranks and curves do not depend on them.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.sql import array, to_columns, to_named_columns
from riskloom.operators.joins import Lookup
from riskloom.operators.reshape import union_by_name, with_bucket_index
from riskloom.sources.workspace import materialize, materialize_with_metrics

SLICE_ROWS_SETTING = "spark.riskloom.sliceRows"
DEFAULT_SLICE_ROWS = 500_000
SORT_TASK_ROWS = 20_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Distribution:
    """Counts per group and distinct value.

    ``counts`` has the non-null ``keys``, the finite or null ``value`` and one column per measure.
    Rows with a null value are kept but excluded from the ordering. ``size`` is an upper bound on the row count.
    """

    counts: DataFrame
    keys: tuple[str, ...]
    value: str
    measures: tuple[str, ...]
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], value: str, **measures: str
    ) -> "Distribution":
        """Aggregate a DataFrame in one pass. Measures are additive aggregates and default to the count ``n``."""
        measures = measures or {"n": "count(*)"}
        aggregated = df.groupBy(*keys, value).agg(
            *to_columns(*(f"{v} AS {k}" for k, v in measures.items()))
        )
        counts, metrics = materialize_with_metrics(
            aggregated, "count(*) AS size", f"count({', '.join(keys)}) AS keyed"
        )
        if metrics["keyed"] < metrics["size"]:
            raise InputError(f"every row needs a value in {', '.join(keys)}")
        return cls(counts, tuple(keys), value, tuple(measures), metrics["size"])

    @cached_property
    def _slice_count(self) -> int:
        row_limit = int(
            self.counts.sparkSession.conf.get(
                SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
            )
        )
        # Target an eighth of the limit per slice to allow for sampling error and hash partition skew.
        return (
            1
            if self.size <= row_limit
            else min(ceil(8 * self.size / row_limit), MAX_SLICES)
        )

    @property
    def is_sliced(self) -> bool:
        """Whether there are too many rows to assume that every group fits in a single task."""
        return self._slice_count > 1

    @cached_property
    def sliced(self) -> DataFrame:
        """The counts with ``slice_no``, which is non-decreasing in the value. A small group is one slice."""
        if not self.is_sliced:
            return self.counts.withColumns(to_named_columns(slice_no="0"))
        sample_size = min(self.size, self._slice_count * SAMPLES_PER_SLICE)
        stride = max(1, sample_size // self._slice_count)
        boundaries_expr = f"filter(sort_array(collect_list({self.value})), (cut, i) -> (i + 1) % {stride} = 0) AS cuts"
        boundaries = (
            self.counts.sample(sample_size / self.size, seed=1)
            .groupBy(*self.keys)
            .agg(*to_columns(boundaries_expr))
        )
        # There is roughly one boundary per slice, so ``MAX_SLICES`` bounds the size of this broadcast.
        with_boundaries = self.counts.join(
            F.broadcast(materialize(boundaries.filter("size(cuts) > 0"))),
            list(self.keys),
            "left",
        )
        bucketed = with_bucket_index(
            with_boundaries, "cuts", f"< {self.value}", 2 * self._slice_count
        )
        return bucketed.selectExpr(*self.counts.columns, "position AS slice_no")

    def cumulative(self) -> DataFrame:
        """Return the sliced counts with three extra columns per measure ``m``, computed over non-null values.

        ``m_upto`` is the running sum up to and including the row's value, ``m_total`` is the group total,
        and ``m_mean`` is the group's mean value weighted by the measure.
        """
        if not self.is_sliced:
            window_exprs = (
                c
                for m in self.measures
                for c in self._totals(m, self.value, self._weight(m), self._mass(m))
            )
            partitioned = self.counts.repartition(
                1 + self.size // SORT_TASK_ROWS, *self.keys
            )
            return partitioned.selectExpr("*", "0 AS slice_no", *window_exprs)
        # The sort-merge join reuses the shuffle and sort of the preceding window.
        slice_totals = self._slice_totals().hint("merge")
        return self._shifted(
            self._running_inside(self.sliced).join(
                slice_totals, [*self.keys, "slice_no"], "left"
            )
        )

    def summarize(self, *aggregates: str) -> DataFrame:
        """Aggregate the columns of ``cumulative`` into one row per group."""
        return self.cumulative().groupBy(*self.keys).agg(*to_columns(*aggregates))

    def describe(
        self, *aggregates: str, parts: int = 2, with_ends: bool = True
    ) -> DataFrame:
        """Aggregate like ``summarize`` when ordering is needed only for quantiles at multiples of ``1 / parts``.

        Only slices containing those quantiles are shuffled and sorted. Quantiles 0 and 1 require ``with_ends``.
        """
        if not self.is_sliced:
            return self.summarize(*aggregates)
        contains_quantile = " OR ".join(
            f"k * ({m}_total - 1) BETWEEN ({m}_upto - {m}_slice - 1) * {parts} AND {m}_upto * {parts}"
            for m in self.measures
        )
        quantile_indices = (
            f"sequence(0, {parts})" if with_ends else f"sequence(1, {parts - 1})"
        )
        needs_order_expr = (
            f"exists({quantile_indices}, k -> {contains_quantile}) AS needs_order"
        )
        slice_lookup = Lookup.of(self._slice_totals().selectExpr("*", needs_order_expr))
        if not slice_lookup.is_small:
            return self.summarize(*aggregates)
        joined = slice_lookup.joined_to(self.sliced, [*self.keys, "slice_no"], "inner")
        ordered = self._shifted(self._running_inside(joined.filter("needs_order")))
        unordered = joined.filter("NOT needs_order").drop(
            *(f"{m}_upto" for m in self.measures)
        )
        return (
            union_by_name([ordered, unordered])
            .groupBy(*self.keys)
            .agg(*to_columns(*aggregates))
        )

    def _weight(self, measure: str) -> str:
        return f"IF({self.value} IS NULL, 0, {measure})"

    def _mass(self, measure: str) -> str:
        return f"double({self.value}) * {measure}"

    def _totals(
        self, measure: str, order_by: str, weight: str, weighted_value: str
    ) -> tuple[str, str, str]:
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY {order_by}"
        unbounded_window = f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        return (
            f"sum({weight}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {measure}_upto",
            f"sum({weight}) {unbounded_window} AS {measure}_total",
            f"try_divide(sum({weighted_value}) {unbounded_window}, sum({weight}) {unbounded_window}) AS {measure}_mean",
        )

    def _slice_totals(self) -> DataFrame:
        """Return one row per group and slice, with ``m_slice`` and the ``cumulative`` columns as of the slice's end."""
        sum_exprs = [f"sum({self._weight(m)}) AS {m}_slice" for m in self.measures]
        sum_exprs += [f"sum({self._mass(m)}) AS {m}_mass" for m in self.measures]
        window_exprs = (
            c
            for m in self.measures
            for c in self._totals(m, "slice_no", f"{m}_slice", f"{m}_mass")
        )
        slice_sums = self.sliced.groupBy(*self.keys, "slice_no").agg(
            *to_columns(*sum_exprs)
        )
        return slice_sums.selectExpr(
            *self.keys,
            "slice_no",
            *(f"{m}_slice" for m in self.measures),
            *window_exprs,
        )

    def _running_inside(self, df: DataFrame) -> DataFrame:
        window_spec = f"PARTITION BY {', '.join(self.keys)}, slice_no ORDER BY {self.value} ROWS UNBOUNDED PRECEDING"
        return df.selectExpr(
            "*",
            *(
                f"sum({self._weight(m)}) OVER ({window_spec}) AS {m}_inside"
                for m in self.measures
            ),
        )

    def _shifted(self, df: DataFrame) -> DataFrame:
        cumulative_exprs = {
            f"{m}_upto": f"{m}_upto - {m}_slice + {m}_inside" for m in self.measures
        }
        temp_columns = (
            f"{m}_{suffix}" for m in self.measures for suffix in ("slice", "inside")
        )
        return df.withColumns(to_named_columns(**cumulative_exprs)).drop(*temp_columns)


def covers_rank(rank: str, measure: str = "n") -> str:
    """Build a predicate for whether a cumulative row covers the zero-based sorted position ``rank``."""
    return f"({measure}_upto - {measure} <= {rank} AND {rank} < {measure}_upto)"


def quantile(value: str, probability: Fraction, measure: str = "n") -> str:
    """Build an aggregate that interpolates linearly at sorted position ``probability * (n - 1)``.

    The position uses integer arithmetic, so a quantile that falls on an observed value equals it exactly.
    """
    scaled_rank = f"({probability.numerator} * ({measure}_total - 1))"
    denominator = probability.denominator
    low, high = (
        f"max(IF({covers_rank(f'({scaled_rank} + {rounding_offset}) DIV {denominator}', measure)}, {value}, NULL))"
        for rounding_offset in (0, denominator - 1)
    )
    return f"({low} + max({scaled_rank} % {denominator}) / {denominator} * ({high} - {low}))"


def median(value: str, measure: str = "n") -> str:
    """Build an aggregate for the exact median of the ordering value or any monotonic function of it."""
    return quantile(value, Fraction(1, 2), measure)


def quantiles(value: str, probabilities: Iterable[Fraction]) -> str:
    """Build an aggregate for an array of quantiles."""
    return array(quantile(value, probability) for probability in probabilities)


def quantile_probabilities(parts: int) -> list[Fraction]:
    """Return the probabilities that divide a population into equal parts, excluding 0 and 1."""
    return [Fraction(step, parts) for step in range(1, parts)]


def quantile_edges(value: str, parts: int) -> str:
    """Build an aggregate for the distinct edges of equal-frequency bins, excluding the min and max."""
    return f"array_except({quantiles(value, quantile_probabilities(parts))}, array(min({value}), max({value})))"


def min_or_max(agg_func: str, value: str, measure: str = "n") -> str:
    """Build an aggregate for the ``min`` or ``max`` of the values whose measure is positive."""
    return f"{agg_func}(IF({measure} > 0, {value}, NULL))"


def central_moment_sum(value: str, power: int, measure: str = "n") -> str:
    """Build an aggregate summing deviations from the mean, each raised to ``power``; exactly 0 for a constant."""
    is_constant = (
        f"{min_or_max('min', value, measure)} = {min_or_max('max', value, measure)}"
    )
    product = " * ".join([measure, *[f"({value} - {measure}_mean)"] * power])
    return f"IF({is_constant}, 0D, sum({product}))"


def sample_stddev(value: str, measure: str = "n") -> str:
    """Build an aggregate for the sample standard deviation; null for fewer than two values."""
    return f"sqrt(try_divide({central_moment_sum(value, 2, measure)}, max({measure}_total) - 1))"


def skewness(value: str) -> str:
    """Build an aggregate for the adjusted sample skewness; null for fewer than three values, 0 for a constant."""
    n = "double(max(n_total))"
    m2 = central_moment_sum(value, 2)
    m3 = central_moment_sum(value, 3)
    adjusted = f"try_divide({n} * sqrt({n} - 1) * {m3}, ({n} - 2) * pow({m2}, 1.5D))"
    return f"IF({n} < 3, NULL, coalesce({adjusted}, 0D))"
