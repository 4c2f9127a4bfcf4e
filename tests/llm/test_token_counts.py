"""Tests that transducer token counts match the tokenizers library regardless of how texts are chunked."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.errors import InputError
from riskloom.llm import queries, token_counts, transducer
from riskloom.llm.vocabularies import read_definition, resolve_tokenizer_path
from tests.llm.support import (
    collect_by_id,
    make_docs,
    generate_text,
    make_df,
    with_conflicting_columns,
)

FRAGMENTS = (
    *(
        "'",
        "'s",
        "'RE",
        "'l",
        "l",
        "v",
        "e",
        "r",
        " ",
        "\n",
        "\x1c",
        "\x85",
        "\u200b",
        "\0",
        "e\u0301",
        "\u0338",
    ),
    *("İ", "Σ", "ß", "1", "\u0663", "!", "...", "😀", "漢", "a", "ha"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def counted(path):
    fst = transducer.Transducer(read_definition(path))
    special_tokens = transducer.validate_tokenizer(read_definition(path))

    def count_tokens(texts, chunk_size=token_counts.CHUNK_SYMBOLS):
        symbols = [transducer.to_symbols(text, special_tokens) + " " for text in texts]
        return token_counts.run_transducer(fst, symbols, chunk_size)[0]

    return count_tokens


def expected_token_counts(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("chunk", [1, 5, 256])
def test_edge_case_counts_match_for_any_chunk_size(counted, library, chunk):
    rng = random.Random(chunk)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(2000)]
    assert counted(texts, chunk).tolist() == expected_token_counts(library, texts)


def test_counts_concatenated_tokens_under_state_cache_eviction(
    counted, library, monkeypatch
):
    monkeypatch.setattr(transducer, "MOST_STATES", 100)
    words = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    rng = random.Random(1)
    for _ in range(3):
        texts = ["".join(rng.choices(words, k=3)) for _ in range(1000)]
        assert counted(texts).tolist() == expected_token_counts(library, texts)


def test_counts_match_across_unicode_scripts(counted, library):
    texts = [
        f"a{chr(code)}{chr(code)}\u0301'"
        for code in (*range(0, 0xD800, 7), *range(0xE000, 0x20000, 11))
    ]
    assert counted(texts).tolist() == expected_token_counts(library, texts)


def test_transition_table_resize_preserves_entries():
    table = transducer.TransitionTable(slots=8)
    keys = np.arange(5000) << 21
    for batch in np.split(keys, 50):
        table.add(batch, batch + 1)
    assert (table.get(keys) == keys + 1).all() and (table.get(keys + 1) == -1).all()


def test_combines_segment_counts_for_long_texts(spark, path, library):
    texts = [
        None,
        "",
        " \n",
        "ab" * 40_000,
        generate_text(20_000),
        "".join(random.Random(2).choices(FRAGMENTS, k=3000)),
    ]
    actual = collect_by_id(
        token_counts.count_tokens(
            with_conflicting_columns(make_docs(spark, *texts)), path, segment_symbols=97
        )
    )
    assert [actual[i].n_tokens for i in range(len(texts))] == expected_token_counts(
        library, texts
    )
    assert [actual[i].n_bytes for i in range(len(texts))] == [
        len((text or "").encode()) for text in texts
    ]


def test_counts_duplicate_rows_and_null_ids(spark, path):
    rows = [(1, "a " * 30, None)] * 3 + [
        (1, "! ! 1 " * 10, None),
        (None, "a " * 40, None),
        (None, "a", None),
    ]
    counts_df = token_counts.count_tokens(
        make_df(spark, rows), path, segment_symbols=16
    ).orderBy("doc_id", "n_tokens")
    assert [(row.doc_id, row.n_tokens) for row in counts_df.collect()] == [
        (None, 1),
        (None, 40),
        *[(1, 30)] * 4,
    ]


def test_handles_empty_input(spark, path):
    assert token_counts.count_tokens(make_docs(spark), path).count() == 0


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(InputError, match="can be compiled"):
        token_counts.count_tokens(
            make_docs(spark), resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        )


def test_token_counts_query_on_sample_documents(spark, small_dir, library):
    docs = collect_by_id(queries.read_documents(spark, small_dir))
    actual = collect_by_id(queries.token_counts(spark, small_dir))
    expected = expected_token_counts(library, [row.text for row in docs.values()])
    assert [
        (actual[doc_id].n_tokens, actual[doc_id].over_limit) for doc_id in docs
    ] == [(count, count > 2048) for count in expected]
