"""Tests that top-k inner product search stays exact with pruning."""

import numpy as np
import pyarrow as pa

from riskloom.llm import queries, top_k
from riskloom.sql_definitions import load_report_sql
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, run_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, corpus, k):
    results = []
    for query_id, query in query_rows:
        candidates = [row for row in corpus if row[0] != query_id]
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def run_search(spark, query_rows, corpus, *search_args):
    input_dfs = (
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
        for rows in (query_rows, corpus)
    )
    return sorted(map(tuple, top_k.search(*input_dfs, *search_args).collect()))


def test_tiled_search_handles_ties_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).integers(-3, 4, (600, 37))
    vectors[::3] = vectors[0]
    corpus = list(enumerate(vectors.tolist()))
    assert run_search(spark, corpus[::4], corpus, 5, 37 * 60) == brute_force_top_k(
        corpus[::4], corpus, 5
    )


def test_pruning_drops_most_pairs_but_keeps_top_k():
    random_walks = np.random.default_rng(4).integers(-9, 10, (500, 128)).cumsum(axis=1)
    block = top_k.VectorBlock(
        pa.table({"vec_id": range(500), "vector": random_walks.tolist()}), 128
    )
    scores = random_walks @ random_walks.T - np.diag([np.inf] * 500)
    thresholds = np.sort(scores)[:, -10]
    candidate_pairs = set(zip(*top_k.prune_pairs(block, block, thresholds)))
    assert candidate_pairs >= set(zip(*np.nonzero(scores >= thresholds[:, None])))
    assert len(candidate_pairs) < 0.03 * 500**2


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [5]),
        (3, []),
        (4, [-1, 0, 1]),
        (4, [-1, 0, 1]),
        (5, [2**31 + 1, 2**31]),
    ]
    corpus = [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9, 9])]
    assert run_search(spark, corpus, corpus) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )
    assert run_search(spark, [(1, [2**62])], [(2, [-4]), (3, [4])]) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 1 - 2**63),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    assert run_search(spark, [], [(1, [1])]) == run_search(spark, [(1, [1])], []) == []
    assert run_search(spark, [(1, [1])], [(1, [1])]) == []


def test_quantization_rounds_down_and_drops_non_finite_embeddings(spark):
    rows = [(1, [0.5, -0.0001]), (2, [NAN]), (3, [1.0, -INF]), (4, [None]), (5, None)]
    assert top_k.quantize_embeddings(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    ).collect() == [(1, [512, -1])]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, load_report_sql(queries.top_inner_products))
    assert_same_rows(queries.top_inner_products(spark, data_dir).toArrow(), expected)
