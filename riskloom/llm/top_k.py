"""Exact top-k inner product search with coarse-to-fine pruning on segment means and standard deviations.

Within a segment of ``n`` components, the squared distance between two vectors is at least
``n * (mean_diff^2 + std_diff^2)`` (Hwang, Han and Ahn, 2012). Summed over segments, this is the squared distance
between two compact summaries with the same norms as the vectors. Since ``2 q.x = |q|^2 + |x|^2 - distance^2``,
this lower bound on the distance makes the summaries' inner product an upper bound on the score.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.errors import InputError
from riskloom.llm.rows import get_shuffle_partitions
from riskloom.sources.workspace import materialize_with_metrics

SEGMENT_LENGTHS = (32, 8, 2)
# A task holds one query block and one candidate block, and compares them in batches of the sizes below.
BLOCK_COMPONENTS = 2**19
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 256, 1024
MAX_GATHER_COMPONENTS = 2**20
MAX_SCORE = 2**63 - 1
ROUNDING_TOLERANCE = 1e-9


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)``, dropping rows with null or non-finite values."""
    valid_df = embeddings.filter(
        "forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Every query block is compared with every corpus block.
    Ties go to the smaller id, and matches on the query's own id are excluded. Shorter vectors are zero-padded, and
    scores are clipped to 64 bits. Rows with a null id, vector or component are dropped; duplicate rows are kept,
    both as queries and as candidates. Other columns are ignored.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    size_metrics = ("count(*) AS rows", "coalesce(max(size(vector)), 0) AS width")
    query_df, query_stats = materialize_with_metrics(
        _with_row_ids(queries), *size_metrics
    )
    corpus_df, corpus_stats = materialize_with_metrics(
        _with_row_ids(corpus), *size_metrics
    )
    block_rows = max(
        1,
        block_components
        // max(query_stats["width"], corpus_stats["width"], SEGMENT_LENGTHS[0]),
    )
    query_blocks, corpus_blocks = (
        max(1, ceil(stats["rows"] / block_rows))
        for stats in (query_stats, corpus_stats)
    )
    num_partitions = min(query_blocks * corpus_blocks, get_shuffle_partitions(corpus))

    def group_by_tile(rows, query_block, corpus_block):
        tiled_df = rows.selectExpr(
            "*", f"{query_block} AS query_block", f"{corpus_block} AS corpus_block"
        )
        return tiled_df.repartition(
            num_partitions, "query_block", "corpus_block"
        ).groupBy("query_block", "corpus_block")

    hash_block = "pmod(xxhash64(row_no), {})".format
    all_blocks = "explode(sequence(0L, {} - 1))".format
    query_tiles = group_by_tile(
        query_df, hash_block(query_blocks), all_blocks(corpus_blocks)
    )
    matches_df = query_tiles.cogroup(
        group_by_tile(corpus_df, all_blocks(query_blocks), hash_block(corpus_blocks))
    ).applyInArrow(
        lambda left, right: search_tile(left, right, k),
        "row_no long, query_id long, vec_id long, score long",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id) AS rank"
    )
    return matches_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    columns = ("bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector")
    return valid_df.selectExpr("monotonically_increasing_id() AS row_no", *columns)


class VectorBlock:
    """A block of vectors with their norms and their segment summaries at every resolution."""

    def __init__(self, rows: pa.Table, width: int):
        self.ids = rows["vec_id"].to_numpy()
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        self.exact = np.zeros((rows.num_rows, width), np.int64)
        self.exact[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            rows["vector"]
        ).to_numpy()
        float_vectors = self.exact.astype(np.float64)
        self.norms = np.linalg.norm(float_vectors, axis=1)
        self.summaries = []
        for length in SEGMENT_LENGTHS:
            segments = float_vectors.reshape(len(float_vectors), -1, length)
            self.summaries.append(
                np.sqrt(length)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates within one tile."""
    results = [np.empty((4, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        max_length = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        width = SEGMENT_LENGTHS[0] * max(1, ceil(max_length / SEGMENT_LENGTHS[0]))
        # Start with small batches so that few exact scores are computed before a pruning threshold is available.
        candidate_batches, start = [], 0
        while start < candidates.num_rows:
            candidate_batches.append(
                VectorBlock(
                    candidates.slice(start, min(max(start, k), CANDIDATES_AT_ONCE)),
                    width,
                )
            )
            start += len(candidate_batches[-1].ids)
        for start in range(0, queries.num_rows, QUERIES_AT_ONCE):
            batch = queries.slice(start, QUERIES_AT_ONCE)
            rows, ids, scores = _select_top_k(
                VectorBlock(batch, width), candidate_batches, k
            )
            results.append(
                np.stack(
                    [
                        batch["row_no"].to_numpy()[rows],
                        batch["vec_id"].to_numpy()[rows],
                        ids,
                        scores,
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["row_no", "query_id", "vec_id", "score"])


def _select_top_k(
    queries: VectorBlock, candidate_batches: list[VectorBlock], k: int
) -> np.ndarray:
    """Return the query row indices, candidate ids and scores of each query's top ``k`` matches."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for batch in candidate_batches:
        rows, columns = prune_pairs(queries, batch, thresholds)
        top_k = np.hstack(
            [
                top_k,
                [
                    rows,
                    batch.ids[columns],
                    _compute_exact_scores(queries, batch, rows, columns),
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        is_kth = (ranks == k - 1) & (top_k[2] > -MAX_SCORE)
        thresholds[top_k[0, is_kth]] = top_k[2, is_kth]
        top_k = top_k[:, ranks < k]
    return top_k


def prune_pairs(
    queries: VectorBlock, candidates: VectorBlock, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose upper bound meets the query's threshold at every resolution."""
    rows, columns = np.nonzero(queries.ids[:, None] != candidates.ids)
    min_bounds = (
        thresholds - ROUNDING_TOLERANCE * queries.norms * candidates.norms.max()
    )
    for left, right in zip(queries.summaries, candidates.summaries):
        # While many pairs remain, one matrix multiplication is cheaper than gathering them.
        is_dense = 32 * len(rows) > len(left) * len(right)
        bounds = (
            (left @ right.T)[rows, columns]
            if is_dense
            else _compute_dot_products(left, right, rows, columns)
        )
        keep_mask = bounds >= min_bounds[rows]
        rows = rows[keep_mask]
        columns = columns[keep_mask]
    return rows, columns


def _compute_exact_scores(
    queries: VectorBlock, candidates: VectorBlock, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    if 2 * queries.norms.max() * candidates.norms.max() < MAX_SCORE:
        return _compute_dot_products(queries.exact, candidates.exact, rows, columns)
    unclipped = _compute_dot_products(
        queries.exact.astype(object), candidates.exact.astype(object), rows, columns
    )
    return unclipped.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _compute_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    batch_size = max(1, MAX_GATHER_COMPONENTS // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[rows[batch]] * right[columns[batch]]).sum(axis=1)
    return products
