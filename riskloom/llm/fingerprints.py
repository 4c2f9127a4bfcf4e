"""Shuffle-free column functions for text fingerprinting, based on polynomial prefix hashes.

A text's prefix array stores, for each position, the polynomial hash of the preceding code points. Two
lookups give the hash of any substring, so substrings are compared in constant time, and the longest common
extension of two positions is found by binary search. Four 32-bit primes give a 128-bit hash, which protects
against accidental collisions but not adversarial ones.

All functions treat null text as empty, use zero-based code point offsets, and process rows independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.batches import slice_batches, lengths_to_offsets

# The four largest primes below 2**32, each with an arbitrary base.
PRIMES = np.array([[4294967291], [4294967279], [4294967231], [4294967197]], np.uint64)
BASES = (2654435761, 2246822519, 3266489917, 668265263)
# This many (code point * residue) products can be summed without overflowing 64 bits.
BLOCK_SIZE = 2048
SLICE_BYTES = 2 * 2**20


def _modular_powers(exponent: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base ** exponent`` modulo each prime."""
    powers = np.ones_like(PRIMES)
    factor = np.array(
        [[pow(base, exponent, int(prime))] for base, prime in zip(BASES, PRIMES.flat)],
        np.uint64,
    )
    while powers.shape[1] < count:
        powers = np.hstack([powers, powers * factor % PRIMES])
        factor = factor * factor % PRIMES
    return powers[:, :count]


class PrefixHashes:
    """Prefix hashes of concatenated texts, stored as cumulative sums within and across blocks."""

    def __init__(self, texts: pa.Array):
        texts = texts.to_pylist()
        self.lengths = np.array(list(map(len, texts)), np.int64)
        self._starts, n_blocks = (
            lengths_to_offsets(self.lengths)[:-1],
            self.lengths.sum() // BLOCK_SIZE + 1,
        )
        code_points = np.frombuffer(
            "".join(texts).ljust(n_blocks * BLOCK_SIZE).encode("utf-32-le"), "<u4"
        ).reshape(n_blocks, BLOCK_SIZE)
        self._within = np.zeros((len(PRIMES), n_blocks, BLOCK_SIZE + 1), np.uint32)
        for prefix_sums, powers, prime in zip(
            self._within, _modular_powers(1, BLOCK_SIZE), PRIMES.flat
        ):
            for start in range(0, n_blocks, 32):
                prefix_sums[start : start + 32, 1:] = (
                    code_points[start : start + 32] * powers
                ).cumsum(axis=1) % prime
        self._block_powers = _modular_powers(BLOCK_SIZE, n_blocks)
        block_totals = self._within[:, :, -1] * self._block_powers % PRIMES
        self._before = (block_totals.cumsum(axis=1) - block_totals) % PRIMES
        self._inverse_blocks = _modular_powers(-BLOCK_SIZE, n_blocks)
        self._inverse_within = _modular_powers(-1, BLOCK_SIZE)

    def _prefix(self, positions: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, BLOCK_SIZE)
        return (
            self._before[:, block]
            + self._within[:, block, offset] * self._block_powers[:, block]
        ) % PRIMES

    def span_hashes(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return the position-independent hash residues of one span per text."""
        absolute_starts = self._starts + starts
        block, offset = np.divmod(absolute_starts, BLOCK_SIZE)
        shifted_hashes = (
            self._prefix(absolute_starts + lengths)
            + PRIMES
            - self._prefix(absolute_starts)
        ) % PRIMES
        return (
            shifted_hashes
            * self._inverse_blocks[:, block]
            % PRIMES
            * self._inverse_within[:, offset]
            % PRIMES
        )

    def digests(self) -> list[str]:
        """Return a ``length:hash`` digest of each full text."""
        residues = self.span_hashes(0, self.lengths).T.astype(">u4")
        return [
            f"{length}:{text_hash.tobytes().hex()}"
            for length, text_hash in zip(self.lengths, residues)
        ]


def compute_extension_lengths(
    left: PrefixHashes,
    left_pos: np.ndarray,
    right: PrefixHashes,
    right_pos: np.ndarray,
    backward: bool = False,
) -> np.ndarray:
    """Return each text pair's match length in code points, starting (or if ``backward``, ending) at the positions."""
    high = (
        np.minimum(left_pos, right_pos)
        if backward
        else np.minimum(left.lengths - left_pos, right.lengths - right_pos)
    )
    low = np.zeros_like(high)
    while (low < high).any():
        mid = (low + high + 1) // 2
        shift = backward * mid
        is_match = (
            left.span_hashes(left_pos - shift, mid)
            == right.span_hashes(right_pos - shift, mid)
        ).all(axis=0)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def fingerprint(text: Column | str) -> Column:
    """Return a ``length:hash`` string for the text. Equal texts have equal fingerprints."""
    return _apply_in_slices(
        lambda texts: pa.array(PrefixHashes(texts).digests()), "string", [text]
    )


def compare_texts(left: Column | str, right: Column | str) -> Column:
    """Return a struct of both texts' fingerprints and their ``common_prefix``, ``common_suffix`` and ``likeness``.

    The suffix never overlaps the prefix, so the span between them is the edited region. ``likeness`` is the
    fraction of the longer text covered by the prefix and suffix, and is 1 if and only if the texts are equal.
    """

    def compare_batch(*texts):
        left_hashes, right_hashes = map(PrefixHashes, texts)
        min_lengths, max_lengths = np.sort(
            [left_hashes.lengths, right_hashes.lengths], axis=0
        )
        prefix = compute_extension_lengths(
            left_hashes, 0 * min_lengths, right_hashes, 0 * min_lengths
        )
        suffix = np.minimum(
            compute_extension_lengths(
                left_hashes,
                left_hashes.lengths,
                right_hashes,
                right_hashes.lengths,
                backward=True,
            ),
            min_lengths - prefix,
        )
        fields = {
            "left_fingerprint": left_hashes.digests(),
            "right_fingerprint": right_hashes.digests(),
            "common_prefix": prefix,
            "common_suffix": suffix,
            "likeness": np.where(
                max_lengths, (prefix + suffix) / max_lengths.clip(1), 1.0
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return_type = "left_fingerprint string, right_fingerprint string, common_prefix long, common_suffix long, likeness double"
    return _apply_in_slices(compare_batch, return_type, [left, right])


def common_extension(
    left: Column | str, left_start: Column, right: Column | str, right_start: Column
) -> Column:
    """Return the longest common extension in code points, or null if either position is null or out of bounds."""

    def compute_extensions(left_texts, right_texts, left_pos, right_pos):
        left_hashes = PrefixHashes(left_texts)
        right_hashes = PrefixHashes(right_texts)
        valid = _is_in_bounds(left_hashes, left_pos, 0) & _is_in_bounds(
            right_hashes, right_pos, 0
        )
        return pa.array(
            compute_extension_lengths(
                left_hashes, valid * left_pos, right_hashes, valid * right_pos
            ),
            mask=~valid,
        )

    return _apply_in_slices(
        compute_extensions, "long", [left, right], left_start, right_start
    )


def spans_equal(
    left: Column | str,
    left_start: Column,
    right: Column | str,
    right_start: Column,
    length: Column,
) -> Column:
    """Return whether two spans contain the same text, or null if either span is null or extends out of bounds."""

    def compare_spans(left_texts, right_texts, left_pos, right_pos, lengths):
        left_hashes = PrefixHashes(left_texts)
        right_hashes = PrefixHashes(right_texts)
        valid = _is_in_bounds(left_hashes, left_pos, lengths) & _is_in_bounds(
            right_hashes, right_pos, lengths
        )
        lengths = valid * lengths
        residues_match = left_hashes.span_hashes(
            valid * left_pos, lengths
        ) == right_hashes.span_hashes(valid * right_pos, lengths)
        return pa.array(residues_match.all(axis=0), mask=~valid)

    return _apply_in_slices(
        compare_spans, "boolean", [left, right], left_start, right_start, length
    )


def _is_in_bounds(
    hashes: PrefixHashes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    return (starts >= 0) & (lengths >= 0) & (starts <= hashes.lengths - lengths)


def _apply_in_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    text_cols: list[Column | str],
    *number_cols: Column,
) -> Column:
    """Apply ``func`` to text and numeric columns as an Arrow UDF, in batch slices of bounded size."""
    text_names = [f"text_{position}" for position in range(len(text_cols))]
    number_names = [f"number_{position}" for position in range(len(number_cols))]

    @F.arrow_udf(return_type)
    def prefix_hash_udf(*columns: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.record_batch(list(columns), text_names + number_names)],
            SLICE_BYTES,
            *text_names,
        )
        return pa.concat_arrays(
            [
                func(
                    *batch.select(text_names),
                    *(batch[name].to_numpy() for name in number_names),
                )
                for batch in slices
            ]
        )

    sanitized_texts = (
        F.make_valid_utf8(F.coalesce(text, F.lit(""))) for text in text_cols
    )
    return prefix_hash_udf(
        *sanitized_texts,
        *(F.coalesce(number, F.lit(-1)).cast("long") for number in number_cols),
    )
