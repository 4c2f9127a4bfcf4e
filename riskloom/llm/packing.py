"""Best-fit packing of documents into training sequences, planned from a histogram of chunk lengths.

The plan depends only on the number of chunks of each length, so its size is bounded by the sequence
capacity regardless of corpus size. Chunks are then assigned to slots by their rank within each length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.sql import quote_identifier
from riskloom.llm.batches import slice_batches
from riskloom.llm.rows import (
    INPUT_SPLIT_KEY,
    rank_in_stored_order,
    stash_columns,
    restore_columns,
    select_texts,
)
from riskloom.llm.vocabularies import encoder, get_or_build_on_worker, read_definition
from riskloom.sources.tables import create_local_table

SLICE_BYTES = 2 * 2**20


class SlotRange(NamedTuple):
    """``n_slots`` slots for chunks of one length, across consecutive sequences with ``per_sequence`` slots each."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_token_id: int = 2
) -> DataFrame:
    """Tokenize documents into chunks with columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document ends with ``eos_token_id`` and is split only if it exceeds ``capacity``: its first chunk
    holds the remainder and all others are full. ``ids`` holds token ids as little-endian uint32 values.
    A null or empty text yields only ``eos_token_id``. Rows with null or duplicate document ids are
    processed like any other. Other columns are ignored.
    """
    return _chunk_texts(select_texts(docs), tokenizer_file, capacity, eos_token_id)


def _chunk_texts(
    texts: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each ``text`` and emit one row per chunk, passing the other columns through."""
    if capacity < 1:
        raise InputError("a sequence must hold at least one token")
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        {"definition": read_definition(tokenizer_file)}
    )

    def chunk_batches(batches):
        encode = get_or_build_on_worker(tokenizer_broadcast, encoder)
        for batch in slice_batches(batches, SLICE_BYTES, "text"):
            chunks = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                token_ids = np.append(encode(text), eos_token_id).astype("<u4")
                for chunk_index, stop in enumerate(
                    range(
                        (len(token_ids) - 1) % capacity + 1,
                        len(token_ids) + 1,
                        capacity,
                    )
                ):
                    start = max(0, stop - capacity)
                    chunks.append(
                        (
                            row_index,
                            chunk_index,
                            start,
                            stop - start,
                            token_ids[start:stop].tobytes(),
                        )
                    )
            row_indices, *columns = map(pa.array, zip(*chunks))
            passthrough = batch.drop_columns("text").take(row_indices)
            yield pa.record_batch(
                [*passthrough.columns, *columns],
                [*passthrough.column_names, "piece", "start", "length", "ids"],
            )

    passthrough_schema = texts.drop("text").schema.toNullable().toDDL()
    chunks = texts.mapInArrow(
        chunk_batches,
        f"{passthrough_schema}, piece long, start long, length long, ids binary",
    )
    return chunks.withColumn("piece", F.col("piece").cast("int"))


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing on a histogram, filling sequences with the same layout as one run.

    Each length adds at most two runs, and a run holds fewer than ``sqrt(2 * capacity)`` distinct lengths,
    so a plan has fewer than ``3 * capacity ** 1.5`` rows.
    """
    plan, next_sequence = [], 0
    # Each run is (free tokens, first sequence id, sequence count), sorted by ascending free tokens.
    runs: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            n_remaining = count - n_assigned
            if (best_fit_index := bisect_left(runs, (length,))) < len(runs):
                free_tokens, first_sequence, n_sequences = runs.pop(best_fit_index)
            else:
                free_tokens = capacity
                first_sequence = next_sequence
                n_sequences = -(-n_remaining // (capacity // length))
                next_sequence += n_sequences
            per_sequence = min(free_tokens // length, n_remaining)
            n_used = min(n_sequences, n_remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            n_assigned += n_used * per_sequence
            insort(runs, (free_tokens - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    runs, (free_tokens, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def distribute_across_phases(plan: list[SlotRange], phases: int) -> list[SlotRange]:
    """Distribute sequences round-robin across ``phases`` id ranges, which consume each length's ranks in order.

    Every phase gets an even share of each sequence layout. The plan grows by at most a factor of ``phases``.
    """
    if phases < 1:
        raise InputError("packing needs at least one phase")
    phased_plan = []
    assigned_by_length = Counter()
    next_sequence = 0
    for phase in range(phases):
        phase_start = next_sequence
        for length, _, n_slots, first_sequence, per_sequence, offset in plan:
            start, stop = (
                len(range(phase, first_sequence + n, phases))
                for n in (0, n_slots // per_sequence)
            )
            if count := (stop - start) * per_sequence:
                phased_plan.append(
                    SlotRange(
                        length,
                        assigned_by_length[length],
                        count,
                        phase_start + start,
                        per_sequence,
                        offset,
                    )
                )
                assigned_by_length[length] += count
                next_sequence = max(next_sequence, phase_start + stop)
    return phased_plan


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = 1024, phases: int = 1, order: str | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks, which must have a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are assigned slots in input
    order, and duplicate rows each get their own. Empty input yields no sequences. See
    ``distribute_across_phases`` for ``phases``, and ``rank_in_stored_order`` for the optional ``order`` column.
    """
    ordering = {"stretch": quote_identifier(order)} if order else {}
    stashed = stash_columns(chunks, length="bigint(length)", **ordering)
    ranked, counts = rank_in_stored_order(stashed, ["length"], list(ordering))
    histogram = dict(counts.limit(capacity + 1).collect())
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise InputError(f"every piece needs a length from 1 to {capacity}")
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = create_local_table(
        chunks.sparkSession,
        distribute_across_phases(plan_slots(histogram, capacity), phases),
        schema,
    )
    candidate_slots = ranked.join(F.broadcast(plan), "length").withColumn(
        "slot", F.expr("rank - first_rank")
    )
    assigned_chunks = candidate_slots.filter("slot >= 0 AND slot < n_slots").selectExpr(
        "*",
        "first_sequence + slot DIV per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )
    return restore_columns(assigned_chunks, chunks, "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_token_id: int = 2
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the chunks with ``assign_chunks_to_sequences``."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_file, capacity, eos_token_id), capacity
    )


def pack_in_stored_order(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_token_id: int = 2,
    phases: int = 16,
) -> DataFrame:
    """Pack a single table that was written in training order, so that ``sequence_id`` follows that order.

    Uses no more sequences than ``pack_documents``. Each of the ``phases`` equal id ranges holds roughly the
    corresponding share of the chunks of every length, so a curriculum is preserved at that granularity when
    each length has many chunks. A DataFrame that is not read from files uses its own row order.
    """
    chunks = _chunk_texts(
        select_texts(docs).withColumn("split", F.expr(INPUT_SPLIT_KEY)),
        tokenizer_file,
        capacity,
        eos_token_id,
    )
    return assign_chunks_to_sequences(chunks, capacity, phases, order="split").drop(
        "split"
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
