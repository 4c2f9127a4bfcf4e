"""Boosted trees represented as a node table, used for storage, scoring and feature attribution."""

from collections import defaultdict
from collections.abc import Sequence
from math import inf, isfinite
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import LEAKAGE_FEATURES, TEXT_FEATURES
from riskloom.errors import ArtifactError
from riskloom.functions.sql import to_columns
from riskloom.models import tree_kernels
from riskloom.models.tree_kernels import Branch, SplitCondition, Tree
from riskloom.operators.features import MISSING_FLAGS, MODEL_FEATURES
from riskloom.sources.tables import collect_bounded, create_local_table

MAX_NODES = 1_000_000
TABLE_SCHEMA = (
    "tree_id bigint, nodes array<struct<feature: string, threshold: double, category: string, yes_node: int, "
    "no_node: int, null_node: int, cover: bigint, margin: double, categories: array<string>>>"
)


class Node(NamedTuple):
    """A leaf with a ``margin`` in log-odds, or a split on ``feature``; node 0 is the root.

    A row goes to ``null_node`` on null, and to ``yes_node`` if its value is at most ``threshold``,
    equals ``category`` or is in ``categories``. ``cover`` counts the training rows that reached the node.
    """

    feature: str | None = None
    threshold: float | None = None
    category: str | None = None
    yes_node: int | None = None
    no_node: int | None = None
    null_node: int | None = None
    cover: int | None = None
    margin: float | None = None
    categories: Sequence[str] | None = None


class TreeEnsemble:
    """A validated ensemble of trees whose margins sum to the log-odds of default."""

    kind = "trees"

    def __init__(self, trees: Sequence[Sequence[Node]]):
        if not trees:
            raise ArtifactError("the model has no trees")
        self.trees = trees
        self._columns: dict[str, int] = {}
        self._inputs: dict[str, int] = {}
        self._questions: dict[SplitCondition, int] = {}
        self._prepared = [self._prepare(nodes) for nodes in trees]

    def _prepare(self, nodes: Sequence[Node]) -> Tree:
        margins = []

        def visit(index, ancestors):
            if index is None or not 0 <= index < len(nodes) or index in ancestors:
                raise ArtifactError(
                    f"malformed tree: node {index} is absent or its own ancestor"
                )
            node = nodes[index]
            ancestors = (*ancestors, index)
            if node.feature is None:
                if node.margin is None or not isfinite(node.margin):
                    raise ArtifactError("malformed tree: a leaf has no finite margin")
                margins.append(node.margin)
                return len(margins) - 1
            children = visit(node.yes_node, ancestors), visit(node.no_node, ancestors)
            yes_cover = nodes[node.yes_node].cover or 0
            no_cover = nodes[node.no_node].cover or 0
            branch = Branch(
                self._ask(node),
                *children,
                yes_cover / (yes_cover + no_cover) if yes_cover + no_cover else 0.5,
            )
            if node.null_node in (node.yes_node, node.no_node):
                return branch
            return Branch(
                self._ask(node, only_null=True),
                visit(node.null_node, ancestors),
                branch,
                0.0,
            )

        return Tree(visit(0, ()), np.array(margins))

    def _ask(self, node: Node, only_null: bool = False) -> int:
        """Register a node's split condition and return its ID. Identical conditions share one ID."""
        categories = node.categories if node.category is None else [node.category]
        if node.feature in TEXT_FEATURES and categories is not None:
            split_args = None, () if only_null else tuple(categories)
        elif node.feature not in TEXT_FEATURES and node.threshold is not None:
            split_args = -inf if only_null else node.threshold, None
        else:
            raise ArtifactError(
                f"malformed tree: the test of {node.feature} does not fit its type"
            )
        if node.feature not in (
            *MODEL_FEATURES,
            *MISSING_FLAGS.values(),
            *LEAKAGE_FEATURES,
        ):
            raise ArtifactError(f"malformed tree: unknown feature {node.feature}")
        input_name = (
            node.feature if node.category is None else f"{node.feature}_{node.category}"
        )
        split = SplitCondition(
            self._columns.setdefault(node.feature, len(self._columns)),
            *split_args,
            only_null or node.null_node == node.yes_node,
            self._inputs.setdefault(input_name, len(self._inputs)),
        )
        return self._questions.setdefault(split, len(self._questions))

    @property
    def features(self) -> list[str]:
        """Names of the features used in at least one split."""
        return list(self._columns)

    @property
    def input_names(self) -> list[str]:
        """Input names used for attribution: a feature, or ``feature_category`` for a single-category split."""
        return list(self._inputs)

    def _arguments(self) -> list[Column]:
        return to_columns(
            *(c if c in TEXT_FEATURES else f"double({c})" for c in self._columns)
        ) or [F.lit(0.0)]

    def with_raw_pd(self, features_df: DataFrame) -> DataFrame:
        """Add ``raw_pd``, the uncalibrated probability of default."""
        kernel = tree_kernels.make_probability_function(
            list(self._questions), self._prepared
        )
        return features_df.withColumn(
            "raw_pd", F.arrow_udf(kernel, "double")(*self._arguments())
        )

    def with_contributions(self, features_df: DataFrame) -> DataFrame:
        """Add ``contributions``: exact Shapley values in log-odds, in the order of ``input_names``."""
        kernel = tree_kernels.make_contribution_function(
            list(self._questions), self._prepared, len(self._inputs)
        )
        return features_df.withColumn(
            "contributions", F.arrow_udf(kernel, "array<double>")(*self._arguments())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble to Parquet, one row per tree."""
        create_local_table(spark, enumerate(self.trees, 1), TABLE_SCHEMA).coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load an ensemble from a Parquet table with ``tree_id`` and ``nodes`` columns."""
        trees_df = spark.read.parquet(path)
        if "tree_id" not in trees_df.columns or not dict(trees_df.dtypes).get(
            "nodes", ""
        ).startswith("array<struct"):
            raise ArtifactError(f"malformed model: {path} is not a table of trees")
        nodes_df = trees_df.selectExpr(
            "tree_id", "posexplode_outer(nodes) AS (position, node)"
        )
        node_rows = collect_bounded(
            nodes_df.select("tree_id", "position", "node.*"), MAX_NODES, "tree nodes"
        )
        trees = defaultdict(list)
        for row in sorted(node_rows, key=lambda row: (row["tree_id"], row["position"])):
            trees[row["tree_id"]].append(Node(*map(row.get, Node._fields)))
        return cls(list(trees.values()))
