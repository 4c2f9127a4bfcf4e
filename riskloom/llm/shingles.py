"""Shingle sets, MinHash signatures and exact Jaccard comparisons on batches of bounded size."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import (
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    split_words,
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. Shorter texts yield one shingle."""
    words, word_indices, rows = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words)[word_indices]
    shingles = hashes.copy()
    for step in range(1, width):
        np.copyto(
            shingles[:-step],
            splitmix64(shingles[:-step]) + hashes[step:],
            where=rows[:-step] == rows[step:],
        )
    shingle_sets = []
    for start, stop in pairwise(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))).tolist()
    ):
        doc_shingles = np.sort(
            shingles[start:stop][: max(1, stop - start - width + 1)].view(np.int64)
        )
        shingle_sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


def sets_to_list_array(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Convert shingle sets to an Arrow list array."""
    return to_list_array(np.concatenate(shingle_sets), list(map(len, shingle_sets)))


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_perm: int
) -> np.ndarray:
    """Compute each set's 16-bit MinHash values under ``num_perm`` permutations. Empty sets get all zeros."""
    sizes = np.array(list(map(len, shingle_sets)))
    shingles = splitmix64(np.concatenate(shingle_sets).view(np.uint64)).astype(
        np.uint32
    )
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.zeros((num_perm, len(shingle_sets)), np.uint64)
    seeds = splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64))
    for i, (multiplier, xor_mask) in enumerate(
        zip(seeds.astype(np.uint32) | 1, (seeds >> 32).astype(np.uint32))
    ):
        min_hashes[i, sizes > 0] = np.minimum.reduceat(
            (shingles ^ xor_mask) * multiplier, starts
        )
    return np.ascontiguousarray(splitmix64(min_hashes).T, np.uint16)


def adjacent_entries(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Pair consecutive nodes (``a``, ``b``) within a region, with their paths' common prefix length as ``depth``."""
    paths = np.frombuffer(b"".join(entries["path"].to_pylist()), np.uint16).reshape(
        entries.num_rows, -1
    )
    depths = np.logical_and.accumulate(paths[:-1] == paths[1:], axis=1).sum(axis=1)
    nodes = entries["node"].to_numpy()
    regions = entries["region"].to_numpy()
    return pa.record_batch({"a": nodes[:-1], "b": nodes[1:], "depth": depths}).filter(
        regions[:-1] == regions[1:]
    )


def find_spanning_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Match a tile's probes to its other rows by Jaccard similarity; emit one edge (``a``, ``b``) per component merge."""
    probes = tile.filter(tile["is_probe"])
    targets = tile.filter(pc.invert(tile["is_probe"]))
    sizes = pc.list_value_length(targets["shingles"]).to_numpy().astype(np.int64)
    vocab, codes = np.unique(
        pc.list_flatten(targets["shingles"]).to_numpy(), return_inverse=True
    )
    labels = np.concatenate(
        [targets["component"].to_numpy(), probes["component"].to_numpy()]
    )
    target_labels = labels[: len(sizes)]
    starts = lengths_to_offsets(sizes)[:-1]
    edges = []
    for row, probe in enumerate(probes["shingles"], len(sizes)):
        probe_shingles, label = probe.values.to_numpy(), labels[row]
        if (target_labels == label).all():
            continue
        indices = np.searchsorted(vocab, probe_shingles).clip(max=len(vocab) - 1)
        in_probe = np.zeros(len(vocab), bool)
        in_probe[indices[vocab[indices] == probe_shingles]] = True
        intersection_sizes = np.add.reduceat(in_probe[codes], starts, dtype=np.int64)
        is_similar = 100 * intersection_sizes >= threshold_pct * (
            sizes + len(probe_shingles) - intersection_sizes
        )
        merged_labels = np.unique(target_labels[is_similar & (target_labels != label)])
        edges += [(label, other) for other in merged_labels]
        labels[np.isin(labels, merged_labels)] = label
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
