"""Test that the spanning forest yields the same connected components as an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from riskloom.llm import near_duplicates, queries
from riskloom.llm.components import connected_components
from riskloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from riskloom.sql_definitions import load_report_sql
from tests.llm.support import (
    collect_by_id,
    make_docs,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def brute_force_clusters(texts, shingle_size, threshold_pct):
    """Map each document ID to (shingle count, smallest ID in its component, whether it has that smallest ID)."""
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            and labels[a] != labels[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    }


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def as_tuples(df):
    return {doc_id: row[1:] for doc_id, row in collect_by_id(df).items()}


@pytest.mark.parametrize("bound", [("BLOCK_SHINGLES", 3000), ("BLOCK_ROWS", 20)])
def test_clusters_chains_and_templates_near_threshold_match_brute_force(
    spark, either_join, monkeypatch, bound
):
    monkeypatch.setattr(near_duplicates, *bound)
    source_words = generate_text(400, 1).split()
    texts = [
        apply_random_edits(generate_text(150, 2), 2 + n % 5, n) for n in range(150)
    ]
    texts += [" ".join(source_words[6 * n : 6 * n + 100]) for n in range(40)]
    texts += [
        f"{generate_text(100, 3)} {generate_text(4 + n % 20, 100 + n)}"
        for n in range(100)
    ]
    texts += [generate_text(60, 4)] * 150 + [
        generate_text(60, 500 + n) for n in range(30)
    ]
    random.Random(7).shuffle(texts)
    result_df = find_near_duplicates(make_docs(spark, *texts), SimilarityConfig(3, 85))
    assert as_tuples(result_df) == brute_force_clusters(dict(enumerate(texts)), 3, 85)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    numbers = [str(n) for n in range(22)]
    texts = [
        None,
        "",
        " \t",
        "Hi there",
        "hi\x0bTHERE ",
        "hi\xa0there",
        "É",
        "é",
        "a " * 500,
        "a a a",
    ]
    texts += [
        " ".join(numbers),
        " ".join(numbers[:19]),
        " ".join(numbers[4:]),
        generate_text(150_000),
        generate_text(149_000),
    ]
    actual = as_tuples(
        find_near_duplicates(
            with_conflicting_columns(make_docs(spark, *texts)), SimilarityConfig(3, 85)
        )
    )
    assert [actual[n][1] for n in range(len(texts))] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
        13,
        13,
    ]
    assert actual == brute_force_clusters(dict(enumerate(texts)), 3, 85)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(200, seed) for seed in range(3))
    rows = [(5, text_a, "a")] * 3 + [
        (9, apply_random_edits(text_a, 2, 1), "b"),
        (None, text_a, "c"),
        (5, text_b, "d"),
        (None, text_c, "e"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (7, None, "f"), (8, None, "g")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.source for row in deduped_df.collect()) == [
        "a",
        "d",
        "e",
        "f",
        "g",
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs(spark)).count() == 0


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(1000, n) for n in range(1000, 3000)]
        + [(5000, 5001)] * 2
    )
    sizes_df = (
        connected_components(make_df(spark, edges, "a long, b long"))
        .groupBy("component")
        .count()
    )
    assert sorted(row["count"] for row in sizes_df.collect()) == [2, 501, 2000]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, load_report_sql(queries.near_duplicate_components))
    assert_same_rows(
        queries.near_duplicate_components(spark, data_dir).toArrow(), expected
    )
