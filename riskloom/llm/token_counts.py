"""Count tokens in chunks with a finite-state transducer, without materializing the tokens.

A text can be split at any position, including inside a word. Each chunk is reduced to a state map, which gives
the exit state and token count for every possible entry state. Whitespace resets the transducer to the start
state, so the map is stored compactly as the chunk's head (up to its first whitespace) plus the fixed count and
exit state of the remainder. Map composition is associative, so a prefix scan yields the counts. The scan is
vectorized within each task, and runs again over the segments of long texts that are distributed across tasks.
"""

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slice_batches, lengths_to_offsets
from riskloom.llm.rows import select_texts
from riskloom.llm.transducer import Transducer, to_symbols, validate_tokenizer
from riskloom.llm.vocabularies import get_or_build_on_worker, read_definition

SLICE_BYTES = 4 * 2**20
CHUNK_SYMBOLS = 256
HEAD_PATTERN = re.compile(r"[^ \n]*[ \n]")
# The head is a range of symbol offsets. A chunk without whitespace is all head, and its exit state is unresolved.
STATE_MAP_DTYPE = np.dtype(
    [(name, np.int64) for name in ("head_start", "head_stop", "emitted", "exit")]
)
UNRESOLVED_STATE = -1


def count_tokens(
    docs: DataFrame, tokenizer_file: str, segment_symbols: int = 2**16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching the ``tokenizers`` library's counts.

    No special tokens, truncation or padding are applied, and a special token within a text counts as one token.
    Texts longer than ``segment_symbols`` bytes are distributed across tasks; all others need no shuffle. A null
    text has zero bytes and zero tokens. Rows with null or duplicate ids are preserved. Other columns are ignored.
    """
    definition = read_definition(tokenizer_file)
    special_tokens = validate_tokenizer(definition)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def count_partition(batches):
        transducer = get_or_build_on_worker(tokenizer_bc, Transducer)
        for batch in slice_batches(batches, SLICE_BYTES, "text"):
            texts = [
                to_symbols(text, special_tokens) + " "
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(run_transducer(transducer, texts)[0])
            )

    sized_df = select_texts(docs).selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "text"
    )
    short_df = sized_df.filter(f"n_bytes <= {segment_symbols}").mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
    segments_df = _split_into_segments(
        sized_df.filter(f"n_bytes > {segment_symbols}"), special_tokens, segment_symbols
    )
    return short_df.unionByName(
        _reduce_segment_maps(
            _compute_segment_maps(segments_df, tokenizer_bc), tokenizer_bc
        )
    )


def compute_chunk_maps(
    transducer: Transducer, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the state map of each chunk between consecutive offsets. Chunks are processed independently."""
    spaces = np.append(
        np.flatnonzero((codes == ord(" ")) | (codes == ord("\n"))), len(codes)
    )
    first_space = spaces[np.searchsorted(spaces, offsets[:-1])]
    maps = np.empty(len(offsets) - 1, STATE_MAP_DTYPE)
    maps["head_start"], maps["head_stop"] = offsets[:-1], np.minimum(
        first_space + 1, offsets[1:]
    )
    exit_states, maps["emitted"] = transducer.run(
        np.zeros(len(maps), np.int64), codes, maps["head_stop"], offsets[1:]
    )
    maps["exit"] = np.where(first_space < offsets[1:], exit_states, UNRESOLVED_STATE)
    return maps


def compose_state_maps(
    transducer: Transducer, codes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compose the state maps of adjacent text spans pairwise, returning the map of each concatenation."""
    composed = right.copy()
    is_resolved = left["exit"] != UNRESOLVED_STATE
    composed["head_start"] = left["head_start"]
    left = left[is_resolved]
    right = right[is_resolved]
    states, emitted = transducer.run(
        left["exit"], codes, right["head_start"], right["head_stop"]
    )
    composed["head_stop"][is_resolved] = left["head_stop"]
    composed["emitted"][is_resolved] += left["emitted"] + emitted
    composed["exit"][is_resolved] = np.where(
        right["exit"] == UNRESOLVED_STATE, states, right["exit"]
    )
    return composed


def prefix_scan(
    transducer: Transducer, codes: np.ndarray, maps: np.ndarray
) -> np.ndarray:
    """Compute the inclusive prefix scan of the maps in O(log n) vectorized steps (Ladner and Fischer, 1980)."""
    scanned = maps.copy()
    if len(maps) > 1:
        scanned[1::2] = prefix_scan(
            transducer,
            codes,
            compose_state_maps(transducer, codes, maps[:-1:2], maps[1::2]),
        )
        scanned[2::2] = compose_state_maps(
            transducer, codes, scanned[1:-1:2], maps[2::2]
        )
    return scanned


def run_transducer(
    transducer: Transducer, texts: list[str], chunk_size: int = CHUNK_SYMBOLS
) -> tuple[np.ndarray, np.ndarray]:
    """Run each text from the start state and return the emitted token counts and final states."""
    transducer.bound_memory()
    codes = _to_code_points("".join(f" {text}" for text in texts))
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.unique(
        np.concatenate(
            [np.arange(0, len(codes), chunk_size), text_offsets, text_offsets[:-1] + 1]
        )
    )
    scanned = prefix_scan(
        transducer, codes, compute_chunk_maps(transducer, codes, offsets)
    )
    before, after = (
        scanned[np.searchsorted(offsets, pos) - 1]
        for pos in (text_offsets[:-1] + 1, text_offsets[1:])
    )
    return after["emitted"] - before["emitted"], after["exit"]


def _to_code_points(symbols: str) -> np.ndarray:
    return np.frombuffer(symbols.encode("utf-32-le", "surrogatepass"), "<u4")


def _split_into_segments(
    sized_df: DataFrame, special_tokens: list[str], segment_size: int
) -> DataFrame:
    """Split long texts into segments keyed by offset and shuffle them. Duplicates become one row with a ``count``."""

    def split_partition(batches):
        for batch in batches:
            for row_idx, text in enumerate(batch["text"]):
                symbols = f" {to_symbols(text.as_py(), special_tokens)} "
                starts = range(0, len(symbols), segment_size)
                segments = pa.array(
                    [
                        symbols[i : i + segment_size].encode(errors="surrogatepass")
                        for i in starts
                    ]
                )
                doc_keys = batch.drop_columns("text").take([row_idx] * len(segments))
                yield doc_keys.append_column("segment", pa.array(starts)).append_column(
                    "symbols", segments
                )

    schema = "doc_id long, n_bytes long, digest string, segment long, symbols binary"
    segments_df = sized_df.withColumn("digest", F.sha2("text", 256)).mapInArrow(
        split_partition, schema
    )
    return segments_df.groupBy(segments_df.columns).count()


def _compute_segment_maps(segments_df: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Compute each segment's state map. Exit states are serialized in full because state ids are worker-local."""

    def build_state_maps(transducer, texts) -> Iterator[dict]:
        heads = [HEAD_PATTERN.match(text) for text in texts]
        tails = run_transducer(
            transducer,
            [text[head.end() :] if head else "" for text, head in zip(texts, heads)],
        )
        for text, head, emitted, state in zip(texts, heads, *tails):
            exit_state = pickle.dumps(transducer.states[state]) if head else None
            yield {
                "head": _to_code_points(head[0] if head else text).tobytes(),
                "emitted": emitted,
                "exit": exit_state,
            }

    def summarize_partition(batches):
        struct_type = pa.struct(
            {"head": pa.binary(), "emitted": pa.int64(), "exit": pa.binary()}
        )
        for batch in slice_batches(batches, SLICE_BYTES, "symbols"):
            texts = [
                symbols.decode(errors="surrogatepass")
                for symbols in batch["symbols"].to_pylist()
            ]
            maps = pa.array(
                build_state_maps(
                    get_or_build_on_worker(tokenizer_bc, Transducer), texts
                ),
                struct_type,
            )
            yield batch.drop_columns("symbols").append_column("state_map", maps)

    schema = f"{segments_df.drop('symbols').schema.toDDL()}, state_map struct<head binary, emitted long, exit binary>"
    return segments_df.mapInArrow(summarize_partition, schema)


def _reduce_segment_maps(
    state_maps_df: DataFrame, tokenizer_bc: Broadcast
) -> DataFrame:
    """Compute each long text's token count with a prefix scan over its segments' state maps."""

    def count_text_tokens(transducer, segments):
        transducer.bound_memory()
        head_offsets = lengths_to_offsets([len(seg["head"]) // 4 for seg in segments])
        maps = np.empty(len(segments), STATE_MAP_DTYPE)
        maps["head_start"], maps["head_stop"] = head_offsets[:-1], head_offsets[1:]
        maps["emitted"] = [seg["emitted"] for seg in segments]
        maps["exit"] = [
            (
                transducer.number_of(pickle.loads(seg["exit"]))
                if seg["exit"]
                else UNRESOLVED_STATE
            )
            for seg in segments
        ]
        codes = np.frombuffer(b"".join(seg["head"] for seg in segments), "<u4")
        return prefix_scan(transducer, codes, maps)["emitted"][-1]

    @F.arrow_udf("long")
    def count_tokens_udf(segment_maps: pa.Array) -> pa.Array:
        return pa.array(
            [
                count_text_tokens(
                    get_or_build_on_worker(tokenizer_bc, Transducer), segments.as_py()
                )
                for segments in segment_maps
            ],
            pa.int64(),
        )

    sorted_maps = F.expr(
        "sort_array(collect_list(struct(segment, state_map))).state_map AS maps"
    )
    grouped_df = state_maps_df.groupBy("doc_id", "n_bytes", "digest", "count").agg(
        sorted_maps
    )
    counts_df = grouped_df.select(
        "doc_id", "n_bytes", count_tokens_udf("maps").alias("n_tokens"), "count"
    )
    return counts_df.withColumn("count", F.expr("explode(sequence(1, count))")).drop(
        "count"
    )
