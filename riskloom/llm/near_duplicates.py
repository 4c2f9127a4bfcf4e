"""Near-duplicate detection with an LSH Forest of MinHash prefix trees (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets are deduplicated into one node, so duplicates add no further work.
2. Each tree sorts the nodes by a different rotation of their signatures. A region is an LSH bucket: the nodes
   in one tree that share a signature prefix of the minimum depth.
3. A node's candidates are the sort-order neighbours with which it shares the longest prefixes. The depth thus
   adapts to region density: deep for thousands of near-duplicates, shallow for two. A few verified edges
   per node connect even the largest cluster.
4. Only regions that still span multiple components fall back to the minimum depth. Their remaining candidate
   pairs are compared exactly, in tiles of bounded size, and only edges that merge components are emitted.

Every edge is verified on the full shingle sets. An edge is missed only if its texts share no region in any tree.
"""

from dataclasses import dataclass
from math import ceil, log

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.sql import explode_records, to_columns, to_named_columns
from riskloom.llm.batches import slice_batches, limit_text_batches
from riskloom.llm.components import connected_components, relabel_nodes
from riskloom.llm.rows import ROW_KEY, SANITIZED_TEXT, stash_columns, restore_columns
from riskloom.llm.shingles import (
    adjacent_entries,
    sets_to_list_array,
    compute_shingle_sets,
    compute_minhash_signatures,
    find_spanning_edges,
)
from riskloom.operators.joins import Lookup, join_lookup
from riskloom.sources.workspace import materialize

SLICE_BYTES = 2**20
HASH_BYTES = 2
MAX_DEPTH = 24
CANDIDATES_PER_NODE = 3
DENSE_REGION_THRESHOLD = 32
# Tile memory scales with the shingle count. Runtime scales with probes * shingles, so the row count is capped too.
BLOCK_SHINGLES = 250_000
BLOCK_ROWS = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if the Jaccard similarity of their word shingles is at least ``percent``.

    The forest uses enough trees that the probability of a pair exactly at the threshold sharing no region
    is below ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    min_depth: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.min_depth) < 1 or not (
            0 < self.percent <= 100 and 0 < self.miss_chance < 1
        ):
            raise InputError(f"unusable {self}")

    @property
    def trees(self) -> int:
        """The number of trees."""
        miss_probability_per_tree = 1 - (self.percent / 100) ** self.min_depth
        return (
            ceil(log(self.miss_chance) / log(miss_probability_per_tree))
            if miss_probability_per_tree
            else 1
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text with too few words yields one
    shingle; a null or blank text has none and matches nothing. Matching is based on text, so duplicate
    rows get the same result, and rows that only share an id do not match. ``component_id`` is null only
    if every id in the component is null. Other columns are ignored.
    """
    return _with_representatives(docs, config).selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per ``find_near_duplicates`` component. Identical rows are deduplicated too."""
    row_counts = (
        _with_representatives(docs, config)
        .groupBy("row_key", F.expr("row_key = keeper.row_key AS stays"))
        .count()
    )
    duplicate_keys = Lookup.of(
        row_counts.filter("NOT stays OR count > 1").drop("count"),
        "count_if(stays) AS repeated",
    )
    flagged_docs = duplicate_keys.joined_to(
        stash_columns(docs, row_key=ROW_KEY), ["row_key"]
    )
    deduplicated = flagged_docs.filter("stays IS NULL")
    if duplicate_keys.measured["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("stays").dropDuplicates(["row_key"])
        )
    return restore_columns(deduplicated, docs)


def _with_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row with its representative as ``keeper``: the component's smallest (``doc_id``, ``row_key``)."""
    limit_text_batches(docs.sparkSession)
    keyed_docs = docs.selectExpr(
        f"{ROW_KEY} AS row_key", "bigint(doc_id) AS doc_id", f"{SANITIZED_TEXT} AS text"
    )
    row_identity = F.expr("struct(isnull(doc_id) AS is_unnamed, doc_id, row_key)")
    sketches = materialize(_compute_sketches(keyed_docs, config))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "signature")
        .agg(F.min(row_identity).alias("first_row"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    entries = materialize(_find_shared_regions(nodes, config))
    candidate_nodes = nodes.select("node", "first_row.row_key").join(
        entries.select("node").distinct(), "node", "semi"
    )
    shingle_sets = materialize(
        _build_shingle_sets(
            join_lookup(keyed_docs, candidate_nodes, ["row_key"], "inner"), config
        )
    )

    initial_components = Lookup.of(
        connected_components(
            _verify_pairs(
                _pair_longest_prefix_neighbours(entries), shingle_sets, config
            )
        )
    )
    members = relabel_nodes(
        entries.selectExpr("region", "node", "n_shingles", "node AS component"),
        "component",
        initial_components,
    )
    merged_components = Lookup.of(
        connected_components(_find_remaining_edges(members, shingle_sets, config))
    )

    node_components = nodes.selectExpr(
        "set_key", "first_row", "n_rows", "node AS component"
    )
    node_components = relabel_nodes(
        relabel_nodes(node_components, "component", initial_components),
        "component",
        merged_components,
    )
    component_stats = node_components.groupBy("component").agg(
        *to_columns("min(first_row) AS keeper", "sum(n_rows) AS n_rows")
    )
    # Most rows are singletons and represent themselves, so exclude them from both lookups.
    representatives = join_lookup(
        node_components,
        component_stats.filter("n_rows > 1").drop("n_rows"),
        ["component"],
        "inner",
    )
    with_representative = join_lookup(
        sketches.drop("signature"),
        representatives.select("set_key", "keeper"),
        ["set_key"],
    )
    return with_representative.withColumn("keeper", F.coalesce("keeper", row_identity))


def _compute_sketches(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with the size, digest and MinHash signature of its shingle set."""
    shingle_size = config.shingle_words
    signature_length = config.trees * config.min_depth

    def sketch_batches(batches):
        for batch in slice_batches(batches, SLICE_BYTES, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_size)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "set_key",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column(
                    "signature",
                    pa.array(
                        map(
                            bytes,
                            compute_minhash_signatures(shingle_sets, signature_length),
                        ),
                        pa.binary(),
                    ),
                )
            )

    return keyed_docs.mapInArrow(
        sketch_batches,
        "row_key binary, doc_id long, n_shingles long, set_key binary, signature binary",
    )


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the full ``shingles`` of each ``node``. They are larger than the texts, so pass only candidate nodes."""
    shingle_size = config.shingle_words

    def shingle_batches(batches):
        for batch in slice_batches(batches, SLICE_BYTES, "text"):
            yield batch.drop_columns("text").append_column(
                "shingles",
                sets_to_list_array(compute_shingle_sets(batch["text"], shingle_size)),
            )

    return (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(shingle_batches, "node long, shingles array<long>")
    )


def _find_shared_regions(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's ``region`` and sort key (``path``) in every tree, excluding single-node regions."""
    stride = HASH_BYTES * config.min_depth
    entries = nodes.selectExpr(
        "*", f"explode(sequence(0, {config.trees - 1})) AS tree"
    ).withColumn(
        "region",
        F.expr(f"xxhash64(tree, substring(signature, 1 + tree * {stride}, {stride}))"),
    )
    shared_regions = (
        entries.groupBy("region").count().filter("count > 1").select("region")
    )
    path_expr = f"substring(concat(signature, signature), 1 + tree * {stride}, {HASH_BYTES * MAX_DEPTH}) AS path"
    return join_lookup(entries, shared_regions, ["region"], "inner").selectExpr(
        "region", "node", "n_shingles", path_expr
    )


def _pair_longest_prefix_neighbours(entries: DataFrame) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) of each node and the sort-order neighbours sharing its longest prefixes."""
    # Range partitioning splits a dense region across tasks. The exact comparison covers pairs that span a boundary.
    adjacent_pairs = entries.orderBy("region", "path", "node").mapInArrow(
        lambda batches: map(adjacent_entries, batches), "a long, b long, depth long"
    )
    directed_pairs = adjacent_pairs.selectExpr(
        "depth", "stack(2, a, b, b, a) AS (node, other)"
    )
    ranked_neighbours = directed_pairs.groupBy("node").agg(
        F.expr("sort_array(collect_list(struct(depth, other)), false) AS offers")
    )
    top_neighbours_expr = (
        f"slice(array_distinct(offers.other), 1, {CANDIDATES_PER_NODE})"
    )
    candidate_pairs = ranked_neighbours.selectExpr(
        "node", f"explode({top_neighbours_expr}) AS other"
    )
    return candidate_pairs.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs that meet the threshold. A node has at most two neighbours per tree, so join keys are not skewed."""
    pairs_with_shingles = pairs.join(
        shingle_sets.toDF("a", "of_a").hint("merge"), "a"
    ).join(shingle_sets.toDF("b", "of_b").hint("merge"), "b")
    threshold_pct = config.percent
    is_similar = f"{100 + threshold_pct}L * size(array_intersect(of_a, of_b)) >= {threshold_pct}L * (size(of_a) + size(of_b))"
    return pairs_with_shingles.filter(is_similar).select("a", "b")


def _find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components that still share a region.

    The smaller text of a matching pair must be a hub, and at most one of the two can be in the region's
    largest component. So one comparison group (``panel``) compares the hubs outside that component with all
    members, and another compares the non-hubs outside it with the hubs inside it.
    """
    roles = (
        {"panel": "0", "is_probe": "true", "applies": "is_hub AND is_outsider"},
        {"panel": "0", "is_probe": "false", "applies": "true"},
        {"panel": "1", "is_probe": "true", "applies": "NOT is_hub AND is_outsider"},
        {"panel": "1", "is_probe": "false", "applies": "is_hub AND NOT is_outsider"},
    )
    candidates = _prune_candidates(
        _filter_multi_component_regions(members), shingle_sets, config
    )
    role_assignments = materialize(
        candidates.selectExpr("*", explode_records(roles)).filter("applies")
    )
    row_cost_expr = f"greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_ROWS})"
    block_counts = role_assignments.groupBy("region", "panel").agg(
        F.expr(
            f"ceil(sum(IF(is_probe, {row_cost_expr}, 0)) / {BLOCK_SHINGLES}) AS probe_blocks"
        ),
        F.expr(
            f"ceil(sum(IF(is_probe, 0, {row_cost_expr})) / {BLOCK_SHINGLES}) AS target_blocks"
        ),
    )
    tile_assignments = (
        join_lookup(
            role_assignments,
            block_counts.filter("probe_blocks > 0 AND target_blocks > 0"),
            ["region", "panel"],
            "inner",
        )
        .withColumn(
            "own",
            F.expr("pmod(xxhash64(node), IF(is_probe, probe_blocks, target_blocks))"),
        )
        .withColumn(
            "facing",
            F.expr(
                "explode(sequence(0, IF(is_probe, target_blocks, probe_blocks) - 1))"
            ),
        )
        .withColumn(
            "tile",
            F.expr(
                "IF(is_probe, own * target_blocks + facing, facing * target_blocks + own)"
            ),
        )
        .select("region", "panel", "tile", "node", "component", "is_probe")
    )
    candidate_shingles = join_lookup(
        shingle_sets, tile_assignments.select("node").distinct(), ["node"], "inner"
    ).hint("merge")
    threshold_pct = config.percent
    tiles = tile_assignments.join(candidate_shingles, "node").groupBy(
        "region", "panel", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: find_spanning_edges(tile, threshold_pct), "a long, b long"
    )


def _filter_multi_component_regions(members: DataFrame) -> DataFrame:
    """Keep the members of regions that span multiple components, deduplicating regions with identical members."""
    component_stats = members.groupBy("region", "component").agg(
        *to_columns("count(*) AS n", "bit_xor(xxhash64(node)) AS roster")
    )
    region_stats = component_stats.groupBy("region").agg(
        *to_columns(
            "count(*) AS components",
            "bit_xor(roster) AS roster",
            "max(struct(n, component)).component AS largest",
            f"sum(n) > {DENSE_REGION_THRESHOLD} AS is_crowded",
        )
    )
    multi_component_regions = (
        region_stats.filter("components > 1")
        .dropDuplicates(["roster", "largest"])
        .drop("components", "roster")
    )
    return materialize(
        join_lookup(members, multi_component_regions, ["region"], "inner")
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still match another component, and add ``is_outsider`` and ``is_hub``.

    Texts that only share a template can form a dense region without being similar. In such regions, the
    number of shingles a member shares with any other component is an upper bound on its intersection sizes,
    which prunes most members in linear time.
    """
    dense_region_nodes = (
        members.filter("is_crowded").select("node", "component").distinct()
    )
    node_shingles = join_lookup(
        shingle_sets, dense_region_nodes, ["node"], "inner"
    ).selectExpr("node", "component", "explode(shingles) AS shingle")
    flagged_shingles = node_shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_shared")
    )
    shared_shingles = join_lookup(
        node_shingles,
        flagged_shingles.filter("is_shared").select("shingle"),
        ["shingle"],
        "inner",
    )
    with_overlap_bound = join_lookup(
        members, shared_shingles.groupBy("node").count(), ["node"]
    ).withColumn(
        "most_common", F.expr("IF(is_crowded, coalesce(count, 0), n_shingles)")
    )
    threshold_pct = config.percent
    # A hub shares enough shingles to match a text at least as large as itself.
    is_hub = f"{100 + threshold_pct} * most_common >= {2 * threshold_pct} * n_shingles"
    flags = to_named_columns(is_outsider="component != largest", is_hub=is_hub)
    return with_overlap_bound.filter(
        f"100 * most_common >= {threshold_pct} * n_shingles"
    ).withColumns(flags)
