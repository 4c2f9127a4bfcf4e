"""Arrow and NumPy helpers for processing record batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 * 2**20


def limit_text_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already set. Results are unaffected.

    By default a batch holds 10,000 full documents, and each task buffers several copies of it off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(TEXT_BATCH_BYTES))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices in which the total size of ``columns`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        slice_starts = np.flatnonzero(
            np.diff((row_sizes.cumsum() - row_sizes) // max_bytes, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks and would otherwise hold their peak memory through later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the vocabulary, plus each word's vocabulary index and source row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices[is_word]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(values)
    )
