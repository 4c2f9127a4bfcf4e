"""Tests for the ordinal quality model: parameter recovery and accuracy on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from riskloom.llm import ordinal, quality, queries
from riskloom.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    make_docs,
    generate_text,
    make_df,
    with_conflicting_columns,
)

RATING_SCHEMA = "doc_id long, grade int"


def make_graded_text(grade, seed):
    """Generate text for a quality grade: uppercase noise for 0, made-up insults for 1, clean text otherwise."""
    rng = random.Random(seed)
    words = generate_text(80, seed).split()
    if grade == 0:
        return " ".join(word.upper() + "!!!" for word in words)
    for index in rng.sample(range(80), 3 * (grade == 1)):
        words[index] = rng.choice(["grumbux", "grumbuxes", "dolthead"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_docs(spark, *(make_graded_text(i % 3, i) for i in range(450)))
    ratings = [(i, i % 3) for i in range(450)] + [
        (0, 2),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    return quality.fit_quality_model(
        docs.union(docs),
        make_df(spark, ratings, RATING_SCHEMA),
        top_grade=2,
        most_rated=400,
    )


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(5)
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    inputs = rng.normal(size=(20_000, 3))
    grades = ((inputs @ weights + rng.logistic(size=20_000))[:, None] > thresholds).sum(
        axis=1
    )
    row_idx, feature_idx = np.indices(inputs.shape).reshape(2, -1)
    fitted = ordinal.fit_ordinal(
        ordinal.SparseRows(20_000, row_idx, feature_idx, inputs.ravel()),
        grades,
        3,
        sparsity=0.1,
    )
    assert fitted.weights == approx(weights, abs=0.08) and fitted.thresholds == approx(
        thresholds, abs=0.08
    )


def test_chunked_products_match_dense_matrix_products(monkeypatch):
    monkeypatch.setattr(ordinal, "CELLS_AT_ONCE", 7)
    rng = np.random.default_rng(6)
    active_cols = np.array([1, 2, 4])
    matrix = rng.normal(size=(10, 6))
    row_weights = rng.normal(size=10)
    col_weights = rng.normal(size=3)
    design = ordinal.DesignMatrix(
        ordinal.SparseRows(
            10, *np.indices(matrix.shape).reshape(2, -1), matrix.ravel()
        ),
        active_cols,
    )
    assert design.scores(col_weights) == approx(matrix[:, active_cols] @ col_weights)
    assert design.column_sums(row_weights) == approx(
        row_weights @ matrix[:, active_cols]
    )
    assert design.column_sums(row_weights, squared=True) == approx(
        row_weights @ matrix[:, active_cols] ** 2
    )


def test_held_out_accuracy_on_all_three_grades(spark, model):
    docs = make_docs(spark, *(make_graded_text(i % 3, 1000 + i) for i in range(600)))
    actual = collect_by_id(quality.grade_documents(docs, model))
    correct_counts = Counter(
        i % 3
        for i, row in actual.items()
        if (round(row.expected_grade), row.kept) == (i % 3, i % 3 == 2)
    )
    # Allow a few grade 1 errors: a text that repeats a single insult scores near that grade's upper threshold.
    assert correct_counts[0] == correct_counts[2] == 200 and correct_counts[1] >= 190
    assert (
        quality.grade_documents(docs, model, min_grade=1).filter("kept").count() == 400
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None, None),
        (2, " \n", None),
        (3, generate_text(200_000), None),
        *[(None, generate_text(50), None)] * 2,
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    actual = quality.grade_documents(docs, model).orderBy("doc_id").collect()
    assert [row.kept for row in actual] == [True, True, False, False, True]
    assert actual[2].expected_grade == 0 and {row["odd.name"] for row in actual} == {
        "mine"
    }


def test_model_without_ratings_assigns_top_grade(spark):
    untrained_model = quality.fit_quality_model(
        make_docs(spark), make_df(spark, [], RATING_SCHEMA), top_grade=2
    )
    assert quality.grade_documents(make_docs(spark), untrained_model).count() == 0
    assert (
        quality.grade_documents(make_docs(spark, "!!!"), untrained_model)
        .first()
        .expected_grade
        == 2
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    quality.save_model(spark, model, f"{tmp_path}/model.json")
    assert all(
        map(np.array_equal, quality.load_model(spark, f"{tmp_path}/model.json"), model)
    )


def test_held_out_accuracy_on_sample_documents(spark, data_dir, small_dir):
    graded_df = quality.grade_documents(
        queries.read_documents(spark, small_dir),
        queries.get_quality_model(spark, data_dir),
    )
    keep_rates_df = graded_df.join(
        read_table(spark, small_dir, "labels"), "doc_id"
    ).selectExpr(
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
        "avg(int(kept)) FILTER (WHERE quality = 0)",
    )
    clean_keep_rate, low_quality_keep_rate = keep_rates_df.first()
    assert clean_keep_rate > 0.97 and low_quality_keep_rate < 0.12
    assert queries.quality_grades(spark, small_dir).count() == graded_df.count()
