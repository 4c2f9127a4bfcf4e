"""Test tree ensemble scoring and Shapley values against a brute-force reference implementation."""

from collections import Counter
from itertools import combinations
from math import comb, exp

import numpy as np
import pytest

from riskloom.errors import ArtifactError
from riskloom.models.trees import Node, TreeEnsemble
from riskloom.operators.features import build_features
from tests.support import make_history


def make_leaf(margin, cover=10):
    return Node(cover=cover, margin=margin)


# Synthetic trees covering repeated splits on a feature, a null-only branch, a multi-category split and a single leaf.
TREES = [
    [
        Node("person_income", 50_000.0, None, 1, 2, 2, 100),
        Node("person_income", 20_000.0, None, 3, 4, 3, 70),
        Node("loan_intent", None, "MEDICAL", 5, 6, 7, 30),
        *(
            make_leaf(0.9, 20),
            make_leaf(0.2, 50),
            make_leaf(0.4, 5),
            make_leaf(-0.7, 25),
            make_leaf(1.5, 3),
        ),
    ],
    [
        Node(
            "loan_intent", None, None, 1, 2, 1, 100, categories=["MEDICAL", "VENTURE"]
        ),
        make_leaf(0.3, 40),
        make_leaf(-0.1, 60),
    ],
    [make_leaf(-1.0)],
]


def get_input_name(node):
    return node.feature if node.category is None else f"{node.feature}_{node.category}"


def compute_expected_margin(nodes, row, known_inputs, node_index=0):
    node = nodes[node_index]
    if node.feature is None:
        return node.margin
    if get_input_name(node) not in known_inputs:
        children = node.yes_node, node.no_node
        child_margins = [
            compute_expected_margin(nodes, row, known_inputs, child)
            for child in children
        ]
        return np.average(
            child_margins, weights=[nodes[child].cover for child in children]
        )
    value = row[node.feature]
    if value is None:
        return compute_expected_margin(nodes, row, known_inputs, node.null_node)
    matches_split = (
        value in (node.categories or [node.category])
        if node.threshold is None
        else value <= node.threshold
    )
    return compute_expected_margin(
        nodes, row, known_inputs, node.yes_node if matches_split else node.no_node
    )


def get_input_names(nodes):
    return {get_input_name(node) for node in nodes if node.feature}


def compute_shapley_values(trees, row):
    shapley_values = Counter()
    for nodes in trees:
        inputs = get_input_names(nodes)
        subsets = (
            frozenset(subset)
            for size in range(len(inputs) + 1)
            for subset in combinations(inputs, size)
        )
        margins = {
            subset: compute_expected_margin(nodes, row, subset) for subset in subsets
        }
        for subset, margin in margins.items():
            for name in inputs - subset:
                shapley_values[name] += (margins[subset | {name}] - margin) / (
                    len(inputs) * comb(len(inputs) - 1, len(subset))
                )
    return shapley_values


def assert_matches_brute_force(trees, applicants_df):
    model = TreeEnsemble(trees)
    for row in model.with_contributions(
        model.with_raw_pd(build_features(applicants_df))
    ).collect():
        margin, expected = sum(
            compute_expected_margin(nodes, row, get_input_names(nodes))
            for nodes in trees
        ), compute_shapley_values(trees, row)
        assert row.raw_pd == pytest.approx(1 / (1 + exp(-margin)), abs=1e-14)
        assert row.contributions == pytest.approx(
            [expected[name] for name in model.input_names], abs=1e-12
        )


@pytest.fixture
def applicants(spark):
    incomes = (None, 20_000.0, 50_000.0, 50_001.0)
    intents = (None, "MEDICAL", "medical", "VENTURE")
    return make_history(
        spark,
        *(
            {"person_income": income, "loan_intent": intent}
            for income in incomes
            for intent in intents
        ),
    )


def test_edge_case_trees_match_brute_force(applicants):
    assert_matches_brute_force(TREES, applicants)
    assert_matches_brute_force(TREES[2:], applicants)


def test_deep_tree_contributions_avoid_exhaustive_lookup_table(applicants):
    nodes = []
    for depth in range(40):
        split = (
            ("loan_intent", None, "MEDICAL")
            if depth == 30
            else ("person_income", 1000.0 * depth, None)
        )
        leaf_index = 2 * depth + 1
        next_index = 2 * depth + 2
        nodes += [
            Node(*split, leaf_index, next_index, next_index, cover=41 - depth),
            Node(cover=1, margin=depth / 40),
        ]
    assert_matches_brute_force([[*nodes, Node(cover=1, margin=-1.0)]], applicants)


def test_frozen_model_trees_match_brute_force(frozen, applicants, feed):
    small_trees = [
        nodes for nodes in frozen.base.trees if 5 <= len(get_input_names(nodes)) <= 8
    ][:6]
    assert small_trees
    assert_matches_brute_force(small_trees, feed.limit(6))


def test_contributions_plus_base_margin_equal_predicted_margin(frozen, feed):
    model = frozen.base
    scored_pdf = model.with_contributions(
        model.with_raw_pd(build_features(feed))
    ).toPandas()
    base_margin = sum(compute_expected_margin(nodes, None, ()) for nodes in model.trees)
    margins = np.log(scored_pdf.raw_pd / (1 - scored_pdf.raw_pd))
    np.testing.assert_allclose(
        scored_pdf.contributions.map(sum) + base_margin, margins, atol=1e-10
    )


def test_save_load_round_trip_preserves_trees(spark, tmp_path):
    TreeEnsemble(TREES).save(spark, f"{tmp_path}/trees")
    assert TreeEnsemble.load(spark, f"{tmp_path}/trees").trees == TREES


@pytest.mark.parametrize(
    "trees",
    [
        [],
        [[]],
        [[make_leaf(None)]],
        [[Node("person_age", 1.0, None, 0, 1, 1), make_leaf(0.0)]],
        [[Node("person_age", 1.0, None, 1, 5, 1), make_leaf(0.0)]],
        [[Node("person_age", None, "old", 1, 2, 1), make_leaf(0.0), make_leaf(0.0)]],
        [[Node("gender", None, "Female", 1, 2, 1), make_leaf(0.0), make_leaf(0.0)]],
    ],
)
def test_malformed_trees_raise_artifact_error(trees):
    with pytest.raises(ArtifactError):
        TreeEnsemble(trees)
