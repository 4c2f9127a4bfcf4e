"""Test that sequence packing preserves every token and matches a chunk-by-chunk best-fit decreasing reference."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.errors import InputError
from riskloom.llm import packing, queries
from riskloom.llm.vocabularies import encoder, read_definition, resolve_tokenizer_path
from riskloom.sources.tables import store
from riskloom.sources.workspace import session_settings
from tests.llm.support import (
    make_docs,
    generate_text,
    make_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def gapless_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=150))
def test_plan_matches_best_fit_decreasing(lengths):
    plan = packing.plan_slots(Counter(lengths), 24)
    placements = [
        (
            s.first_sequence + slot // s.per_sequence,
            s.first_offset + slot % s.per_sequence * s.length,
            s.length,
        )
        for s in plan
        for slot in range(s.n_slots)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert gapless_loads(placements) == best_fit_loads(lengths, 24)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=150), st.integers(1, 9))
def test_phases_preserve_sequences_and_assign_one_slot_per_rank(lengths, n_phases):
    plan = packing.distribute_across_phases(
        packing.plan_slots(Counter(lengths), 24), n_phases
    )
    slots = [
        (s, *divmod(slot, s.per_sequence)) for s in plan for slot in range(s.n_slots)
    ]
    placements = [
        (s.first_sequence + seq_idx, s.first_offset + pos * s.length, s.length)
        for s, seq_idx, pos in slots
    ]
    assert gapless_loads(placements) == best_fit_loads(lengths, 24)
    assert {sequence_id for sequence_id, *_ in placements} == set(
        range(len(gapless_loads(placements)))
    )
    ranks = sorted(
        (s.length, s.first_rank + slot) for s in plan for slot in range(s.n_slots)
    )
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )


def test_sequences_follow_table_write_order(spark, path, tmp_path, either_join):
    lengths = np.random.default_rng(2).integers(1, 17, 4000).tolist()
    # Later rows are wider, so their files are larger and Spark reads them first.
    rows = [
        (n, " a" * (length - 1), generate_text(n // 100, n))
        for n, length in enumerate(lengths)
    ]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "300"}):
        sorted_df = (
            make_df(spark, rows)
            .repartitionByRange(4, "doc_id")
            .sortWithinPartitions("doc_id")
        )
        docs = store(sorted_df, f"{tmp_path}/ordered")
    chunks = packing.pack_in_stored_order(docs, path, capacity=16, phases=4).collect()
    loads = gapless_loads((row.sequence_id, row.offset, row.length) for row in chunks)
    assert loads == best_fit_loads(lengths, 16)
    phase_distances = Counter(
        abs(4 * row.sequence_id // len(loads) - row.doc_id // 1000) for row in chunks
    )
    assert phase_distances[0] > 0.9 * len(lengths) and max(phase_distances) <= 1


def test_plan_stays_small_for_a_trillion_chunks():
    counts = np.random.default_rng(1).integers(1, 2 * 10**9, 1024).tolist()
    plan = packing.plan_slots(dict(enumerate(counts, 1)), 1024)
    assert sum(slots.n_slots for slots in plan) == sum(counts)
    assert len(plan) < 10_000


def test_fast_encoder_matches_tokenizers_library_on_every_character(path, ids_of):
    encode = encoder(read_definition(path))
    characters = [
        chr(code)
        for code in (*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200))
    ]
    text = "".join(f"{character}'s 1{character}  " for character in characters)
    assert [*encode(text).tolist(), 2] == ids_of(text)
    assert [*encode(" " * 1_200_000 + "x").tolist(), 2] == ids_of(" " * 1_200_000 + "x")


def test_other_tokenizer_types_fall_back_to_tokenizers_library():
    bpe_path = resolve_tokenizer_path("word_bpe_49k.json")
    assert (
        encoder(read_definition(bpe_path))("It's Fine").tolist()
        == Tokenizer.from_file(bpe_path).encode("It's Fine").ids
    )


def test_documents_round_trip_through_packed_sequences(
    spark, path, ids_of, either_join
):
    texts = [
        None,
        "",
        "a<|endoftext|>b",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(3000),
    ]
    texts += [generate_text(n, n) for n in range(9)]
    packed_df = packing.pack_documents(
        with_conflicting_columns(make_docs(spark, *texts)), path, capacity=16
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    restored_ids = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 16
        )
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored_ids == {doc_id: ids_of(text) for doc_id, text in enumerate(texts)}
    assert max(map(len, sequences.values())) == 16


def test_duplicate_rows_and_null_ids_each_get_a_slot(spark, path):
    packed_df = packing.pack_documents(
        make_df(spark, [(1, " a a", None)] * 5 + [(None, None, None)] * 2), path, 8
    )
    assert gapless_loads(
        packed_df.select("sequence_id", "offset", "length").collect()
    ) == [3, 6, 8]


def test_handles_empty_input(spark, path):
    assert packing.pack_documents(make_docs(spark), path).count() == 0
    assert packing.pack_in_stored_order(make_docs(spark), path).count() == 0


def test_chunk_assignment_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = with_conflicting_columns(make_df(spark, [(3,), (4,)], "length int"))
    assert packing.assign_chunks_to_sequences(chunks_df, 8).columns == [
        *chunks_df.columns,
        "sequence_id",
        "offset",
    ]
    with pytest.raises(InputError, match="length from 1 to 3"):
        packing.assign_chunks_to_sequences(chunks_df, 3)


def test_query_matches_reference_on_sample_documents(spark, small_dir, ids_of):
    token_ids = {
        row.doc_id: ids_of(row.text)
        for row in queries.read_documents(spark, small_dir).collect()
    }
    rows = queries.best_fit_packing(spark, small_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    loads = gapless_loads((row.sequence_id, row.offset, row.length) for row in rows)
    assert loads == best_fit_loads([row.length for row in rows], 1024)
