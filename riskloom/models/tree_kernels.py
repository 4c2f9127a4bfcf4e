"""Vectorized decision tree evaluation on Arrow batches.

As a SQL expression, an ensemble is thousands of nested branches: too large for the JVM to compile
well, and slow to plan. Here each distinct split condition is evaluated once per batch and the tree
outputs are computed from the resulting masks without branching.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TABULATED_SPLITS = 6


class SplitCondition(NamedTuple):
    """A numeric (``value <= threshold``) or categorical (``value in categories``) split condition."""

    column: int
    threshold: float | None
    categories: tuple[str, ...] | None
    null_passes: bool
    input_no: int


class Branch(NamedTuple):
    """An internal node. Each child is another branch or a leaf index into the tree's margins."""

    question: int
    yes: "Branch | int"
    no: "Branch | int"
    yes_share: float


class Tree(NamedTuple):
    """A tree's root node and the log-odds margin of each leaf."""

    root: Branch | int
    margins: np.ndarray


def _dictionary_encode(column: pa.Array) -> tuple[dict[bytes, int], np.ndarray]:
    """Return the value-to-code mapping and each row's code. Nulls get the code after the last value."""
    encoded = column.cast(pa.large_binary()).dictionary_encode()
    codes = {level: code for code, level in enumerate(encoded.dictionary.to_pylist())}
    return codes, encoded.indices.fill_null(len(codes)).to_numpy().astype(np.intp)


def _evaluate_splits(
    splits: Sequence[SplitCondition], columns: Sequence[pa.Array]
) -> list[np.ndarray]:
    numeric_cols = {s.column: columns[s.column] for s in splits if s.categories is None}
    numeric_cols = {
        index: column.to_numpy(zero_copy_only=False)
        for index, column in numeric_cols.items()
    }
    encoded_cols = {
        index: _dictionary_encode(columns[index])
        for index in {s.column for s in splits} - set(numeric_cols)
    }

    def evaluate_split(split):
        if split.categories is None:
            # Nulls are converted to NaN, for which both comparisons are false.
            values = numeric_cols[split.column]
            return (
                ~(values > split.threshold)
                if split.null_passes
                else values <= split.threshold
            )
        codes, row_codes = encoded_cols[split.column]
        category_mask = np.zeros(len(codes) + 1, bool)
        category_mask[
            [
                codes[level]
                for level in map(str.encode, split.categories)
                if level in codes
            ]
        ] = True
        category_mask[-1] = split.null_passes
        return category_mask.take(row_codes)

    return [evaluate_split(split).view(np.uint8) for split in splits]


def make_probability_function(
    splits: Sequence[SplitCondition], trees: Sequence[Tree]
) -> Callable:
    """Build a function that maps feature columns to the sigmoid of the summed margins."""

    def get_leaf_indices(node, masks, dtype):
        if isinstance(node, int):
            return dtype(node)
        no_indices = get_leaf_indices(node.no, masks, dtype)
        return no_indices ^ (
            masks[node.question]
            * (no_indices ^ get_leaf_indices(node.yes, masks, dtype))
        )

    def tree_probability(*columns: pa.Array) -> pa.Array:
        masks = _evaluate_splits(splits, columns)
        margin = np.zeros(len(columns[0]))
        for tree in trees:
            margin += tree.margins.take(
                get_leaf_indices(
                    tree.root, masks, np.min_scalar_type(len(tree.margins)).type
                )
            )
        return pa.array(1 / (1 + np.exp(-margin)))

    return tree_probability


def _iter_leaf_paths(
    node: Branch | int, path: tuple = ()
) -> Iterator[tuple[tuple, int]]:
    """Yield (path, leaf index) pairs. Each path step is (split ID, outcome, share of rows with that outcome)."""
    if isinstance(node, int):
        yield path, node
    else:
        yield from _iter_leaf_paths(
            node.yes, (*path, (node.question, 1, node.yes_share))
        )
        yield from _iter_leaf_paths(
            node.no, (*path, (node.question, 0, 1 - node.yes_share))
        )


def _build_shapley_table(
    splits: Sequence[SplitCondition],
    split_ids: tuple,
    leaves: list,
    outcomes: np.ndarray,
) -> dict:
    """Compute each input's contribution per column of ``outcomes``, for leaves whose paths use ``split_ids``.

    A leaf's weight is a product with one factor per input: 0 or 1 if the input is known, else the share
    of rows that follow the path. The Shapley values of such a product are an integral of a low-degree
    polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    inputs = sorted({splits[split_id].input_no for split_id in split_ids})
    points, weights = np.polynomial.legendre.leggauss(len(inputs) // 2 + 1)
    points = (points[:, None, None] + 1) / 2
    weights = weights[:, None, None] / 2
    table = 0
    for path, margin in leaves:
        known = np.ones((len(inputs), outcomes.shape[1]))
        unknown = np.ones((len(inputs), 1))
        for split_id, outcome, share in path:
            row = inputs.index(splits[split_id].input_no)
            known[row] *= outcomes[split_ids.index(split_id)] == outcome
            unknown[row] *= share
        factors = unknown + points * (known - unknown)
        other_factors = factors.prod(axis=1, keepdims=True) / np.where(
            factors == 0, 1, factors
        )
        table = table + margin * (known - unknown) * (weights * other_factors).sum(
            axis=0
        )
    return dict(zip(inputs, table))


def make_contribution_function(
    splits: Sequence[SplitCondition], trees: Sequence[Tree], input_count: int
) -> Callable:
    """Build a function that maps feature columns to each row's exact Shapley values, one per input.

    Short paths use lookup tables precomputed for every combination of split outcomes. Longer paths have
    too many combinations, so only those that occur in each batch are computed.
    """
    leaf_groups, tables = defaultdict(list), {}
    for tree in trees:
        for path, leaf in _iter_leaf_paths(tree.root):
            leaf_groups[tuple(sorted({split_id for split_id, _, _ in path}))].append(
                (path, tree.margins[leaf])
            )
    leaf_groups.pop((), None)
    for split_ids in [
        split_ids for split_ids in leaf_groups if len(split_ids) <= MAX_TABULATED_SPLITS
    ]:
        all_outcomes = (
            np.arange(2 ** len(split_ids)) >> np.arange(len(split_ids))[:, None] & 1
        )
        tables[split_ids] = _build_shapley_table(
            splits, split_ids, leaf_groups.pop(split_ids), all_outcomes
        )

    def iter_table_lookups(masks):
        for split_ids, table in tables.items():
            yield table, sum(
                masks[split_id] * np.uint8(2**bit)
                for bit, split_id in enumerate(split_ids)
            ).astype(np.intp)
        for split_ids, leaves in leaf_groups.items():
            unique_outcomes, indices = np.unique(
                [masks[split_id] for split_id in split_ids], axis=1, return_inverse=True
            )
            yield _build_shapley_table(
                splits, split_ids, leaves, unique_outcomes
            ), indices.ravel()

    def tree_contributions(*columns: pa.Array) -> pa.Array:
        row_count = len(columns[0])
        totals = np.zeros((input_count, row_count))
        for table, indices in iter_table_lookups(_evaluate_splits(splits, columns)):
            for input_index, values in table.items():
                totals[input_index] += values.take(indices, mode="clip")
        return pa.ListArray.from_arrays(
            np.arange(row_count + 1, dtype=np.int32) * input_count, totals.T.ravel()
        )

    return tree_contributions
