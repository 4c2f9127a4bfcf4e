"""Test that each pipeline stage feeds the next and that all stages handle edge-case input."""

from collections import Counter

import corpus_pipeline
from riskloom.llm import queries
from riskloom.sources.workspace import materialize
from tests.llm.support import make_df, with_conflicting_columns


def run_all_stages(spark, docs, data_dir):
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, data_dir))
    return stage_outputs


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "run_folder", lambda *_: str(tmp_path))
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    input_df = queries.read_documents(spark, data_dir)
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)

    filtered, cleaned, deduped, mixed = (df.collect() for df in stage_dfs)
    assert 0.7 * input_df.count() < len(filtered) < 0.9 * input_df.count()
    assert all(len(row.text) == row.n_chars for row in cleaned)
    assert sum(row.n_chars for row in cleaned) < sum(row.n_chars for row in filtered)
    assert len({row.text for row in deduped}) == len(deduped) < len(cleaned)
    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, small_dir):
    input_df = queries.read_documents(spark, small_dir)
    valid_rows = (
        corpus_pipeline.filter_by_quality(spark, input_df, small_dir)
        .filter("n_chars > 1000")
        .take(2)
    )
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, valid_rows[0].text, None, None, None),
    ]
    rows += [valid_rows[1]] * 2
    docs = with_conflicting_columns(make_df(spark, rows, input_df.schema))
    *intermediate_dfs, packed_df = run_all_stages(spark, docs, small_dir).values()
    assert all(df.columns == docs.columns for df in intermediate_dfs)
    assert [df.count() for df in intermediate_dfs[:3]] == [3, 3, 2]
    assert packed_df.filter("piece = 0").count() == intermediate_dfs[3].count() > 0


def test_handles_empty_input(spark, small_dir):
    empty_df = queries.read_documents(spark, small_dir).limit(0)
    assert [
        df.count() for df in run_all_stages(spark, empty_df, small_dir).values()
    ] == [0] * 5
