"""Check whether the texts in a group form a single near-duplicate cluster, using only DataFrame functions.

Edges are defined as in ``near_duplicates``. A group's connectivity counts only edges between its own texts.

1. Deduplicate identical texts into one node, and compare each node with its group's anchor, the most frequent text.
2. Jaccard distance is a metric, so adjacent nodes have close similarities to the anchor. A wider gap between sorted
   similarities proves a group disconnected, and a group whose nodes are all adjacent to the anchor is connected.
3. A text with too many shingles found in no other text is an isolated node, which disconnects all its groups.
4. Run a bidirectional search on the remaining groups, from the anchor and from the text least similar to it. An
   exhausted frontier proves the group disconnected, so a single outlier ends the search early, even in a large group.
"""

from dataclasses import replace
from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import to_columns
from riskloom.llm.near_duplicates import SimilarityConfig
from riskloom.operators.joins import Lookup, join_lookup
from riskloom.sources.tables import store
from riskloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

# A few probes usually resolve a large group, so start with a small pair budget and grow it with each iteration.
FIRST_PAIRS = 2048
INITIAL_PAIRS_PER_TEXT = 2
PAIR_GROWTH_FACTOR = 3
TEXTS_PER_TASK = 3_000
WORDS_EXPR = r"regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), r'\S+', 0)"


def find_disconnected_groups(
    texts: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each disconnected ``group``. Input rows have a ``text`` and its ``groups``, which must match for equal texts."""
    with scratch_folder(texts.sparkSession, "mirrors") as scratch_dir:
        keyed_texts = texts.selectExpr(
            "*", "unhex(md5(text)) AS text_key", "monotonically_increasing_id() AS node"
        )
        keyed_texts = store(keyed_texts, f"{scratch_dir}/texts")
        n_partitions = estimate_task_count(keyed_texts, TEXTS_PER_TASK)
        members = store(
            _compute_anchor_similarity(keyed_texts, config, n_partitions).coalesce(
                n_partitions
            ),
            f"{scratch_dir}/members",
        )
        gaps_expr = (
            "transform(levels, (level, n) -> level - levels[greatest(n - 1, 0)])"
        )
        candidate_groups = materialize(
            members.groupBy("group")
            .agg(
                *to_columns(
                    "sort_array(collect_set(likeness)) AS levels", "count(*) AS n_nodes"
                )
            )
            .filter(f"levels[0] < {config.percent}")
            .selectExpr(
                "group",
                "n_nodes",
                f"array_max({gaps_expr}) > {100 - config.percent} AS has_gap",
            )
            .coalesce(n_partitions)
        )
        unresolved_members = join_lookup(
            members, candidate_groups.filter("NOT has_gap"), ["group"], "inner"
        )
        groups_with_unreachable = _find_groups_with_unreachable_nodes(
            unresolved_members,
            keyed_texts,
            config,
            n_partitions,
            f"{scratch_dir}/search",
        )
        disconnected_groups = (
            candidate_groups.filter("has_gap")
            .select("group")
            .union(groups_with_unreachable)
        )
        return materialize(disconnected_groups.distinct().coalesce(n_partitions))


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Estimate the number of tasks from the row count, with at least one task per core."""
    return max(
        ceil(df.count() / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _shingle_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its distinct ``shingles`` as 64-bit hashes. A text with too few words yields one shingle."""
    shingle_size = config.shingle_words
    shingles_expr = f"transform(sequence(1, greatest(size(words) - {shingle_size - 1}, 1)), n -> xxhash64(slice(words, n, {shingle_size})))"
    tokenized = texts.withColumn("words", F.expr(WORDS_EXPR))
    return tokenized.selectExpr(
        "* EXCEPT (text, words)", f"array_distinct({shingles_expr}) AS shingles"
    )


def _compared(pairs: DataFrame) -> DataFrame:
    """Add ``likeness``, the Jaccard similarity of ``shingles`` and ``others`` as an integer percentage."""
    with_overlap = pairs.withColumn(
        "common", F.expr("size(array_intersect(shingles, others))")
    )
    return with_overlap.withColumn(
        "likeness", F.expr("100L * common DIV (size(shingles) + size(others) - common)")
    )


def _compute_anchor_similarity(
    texts: DataFrame, config: SimilarityConfig, n_partitions: int
) -> DataFrame:
    """Return one row per ``node`` and ``group``, with its similarity to the group's anchor as ``likeness``."""
    nodes = texts.groupBy("text_key").agg(
        *to_columns(
            "min(node) AS node", "count(*) AS copies", "first(groups) AS groups"
        )
    )
    members = materialize(
        nodes.selectExpr("* EXCEPT (groups)", "explode(groups) AS group").coalesce(
            n_partitions
        )
    )
    anchor_col = F.expr("max_by(node, struct(copies, text_key)) AS anchor")
    anchors = Lookup.of(members.groupBy("group").agg(anchor_col).coalesce(n_partitions))
    with_anchor = anchors.joined_to(members, ["group"]).repartition("node")
    pairs = with_anchor.groupBy("node", "anchor").agg(
        F.collect_list("group").alias("groups")
    )
    anchors_by_node = pairs.groupBy("node").agg(
        F.expr("collect_list(struct(anchor, groups)) AS duties")
    )

    node_texts = texts.select("node", "text")
    anchor_ids = anchors.rows.select("anchor").distinct().coalesce(n_partitions)
    anchor_texts = join_lookup(
        node_texts.toDF("anchor", "text"), anchor_ids, ["anchor"], "inner"
    )
    anchor_shingles = Lookup.of(
        _shingle_texts(anchor_texts, config).toDF("anchor", "others")
    )
    node_shingles = _shingle_texts(
        node_texts.join(anchors_by_node.hint("merge"), "node"), config
    )
    pairs_with_shingles = anchor_shingles.joined_to(
        node_shingles.selectExpr("node", "shingles", "inline(duties)"),
        ["anchor"],
        sampled=pairs,
    )
    return _compared(pairs_with_shingles).selectExpr(
        "node", "likeness", "explode(groups) AS group"
    )


def _find_groups_with_unreachable_nodes(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    n_partitions: int,
    scratch_dir: str,
) -> DataFrame:
    """Return each ``group`` with a member that is unreachable from its anchor. The result may contain duplicates."""
    members_with_id = members.selectExpr(
        "group", "node", "likeness", "monotonically_increasing_id() AS seat"
    )
    members, metrics = materialize_with_metrics(members_with_id, "count(*) AS size")
    if not metrics["size"]:
        return members.select("group")
    member_texts = join_lookup(
        texts.select("node", "text"),
        members.select("node").distinct().coalesce(n_partitions),
        ["node"],
        "inner",
    )
    shingle_sets = materialize(
        _shingle_texts(member_texts, config).coalesce(n_partitions)
    )
    # Treat an isolated node as a far side whose frontier is already exhausted.
    search_state = join_lookup(
        members, _flag_isolated_nodes(shingle_sets, config, n_partitions), ["node"]
    ).selectExpr(
        *members.columns,
        f"CASE WHEN likeness >= {config.percent} THEN 'near' WHEN is_loner THEN 'far' ELSE 'none' END AS side",
        "is_loner IS NOT NULL AS is_spent",
    )
    for iteration in count():
        search_state = store(
            search_state.coalesce(n_partitions), f"{scratch_dir}/{iteration}"
        )
        unresolved_groups = Lookup.of(
            _get_unresolved_groups(search_state).coalesce(n_partitions),
            "count(*) AS size",
        )
        if not unresolved_groups.measured["size"]:
            return search_state.filter("side != 'near'").select("group")
        search_state = _expand_frontiers(
            _flag_probes(search_state, unresolved_groups, iteration),
            shingle_sets,
            config,
            n_partitions,
        ).select(search_state.columns)


def _flag_isolated_nodes(
    shingle_sets: DataFrame, config: SimilarityConfig, n_partitions: int
) -> DataFrame:
    """Return the nodes, flagged ``is_loner``, that share too few shingles with all others combined to have an edge."""
    node_shingles = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_frequencies = node_shingles.groupBy("shingle").agg(
        *to_columns("count(*) AS holders", "min(node) AS node", "min(size) AS size")
    )
    unique_shingle_counts = (
        shingle_frequencies.filter("holders = 1")
        .coalesce(n_partitions)
        .groupBy("node", "size")
        .count()
    )
    isolated_nodes = unique_shingle_counts.filter(
        f"100L * (size - count) < {config.percent}L * size"
    )
    return isolated_nodes.selectExpr("node", "true AS is_loner").coalesce(n_partitions)


def _get_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return unresolved groups with per-side counts of unexpanded members, and a ``seed`` if there is no far side yet."""
    unexpanded_count_exprs = (
        f"count_if(side = '{side}' AND NOT is_spent) AS n_{side}"
        for side in ("near", "far", "none")
    )
    least_similar_expr = "min(IF(side = 'none', struct(likeness, seat), NULL)).seat"
    groups = members.groupBy("group").agg(
        *to_columns(
            *unexpanded_count_exprs,
            f"IF(any(side = 'far'), NULL, {least_similar_expr}) AS seed",
        )
    )
    return groups.filter("n_near > 0 AND (n_far > 0 OR seed IS NOT NULL)")


def _flag_probes(members: DataFrame, groups: Lookup, iteration: int) -> DataFrame:
    """Add ``is_probe`` by sampling both frontiers of each unresolved group according to the iteration's pair budget."""
    total_size = "(n_near + n_far + n_none)"
    frontier_size = "IF(side = 'near', n_near, greatest(n_far, 1))"
    pair_budget = f"greatest({FIRST_PAIRS}, {INITIAL_PAIRS_PER_TEXT} * {total_size}) * pow({PAIR_GROWTH_FACTOR}, {iteration})"
    is_sampled = f"pmod(xxhash64(node, {iteration}), {frontier_size}) * ({total_size} - {frontier_size}) < {pair_budget}"
    seeded = groups.joined_to(members, ["group"]).withColumn(
        "side", F.expr("IF(seat = seed, 'far', side)")
    )
    return seeded.selectExpr(
        *members.columns,
        f"side != 'none' AND NOT is_spent AND ({is_sampled}) IS TRUE AS is_probe",
    )


def _expand_frontiers(
    members: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    n_partitions: int,
) -> DataFrame:
    """Assign each probe's neighbours to its side and mark the probe as expanded (``is_spent``).

    If the two frontiers meet, the far side is merged into the near side.
    """
    threshold_pct = config.percent
    probes = members.filter("is_probe").selectExpr(
        "group", "node AS probe", "likeness AS level", "side AS finder"
    )
    pairs = materialize(
        members.filter("NOT is_spent")
        .join(probes, "group")
        .filter(f"side != finder AND abs(likeness - level) <= {100 - threshold_pct}")
        .groupBy("node", "probe")
        .agg(F.expr("collect_list(struct(group, seat, side, finder)) AS seats"))
        .coalesce(n_partitions)
    )
    # Broadcasting the shingle sets would leave two more copies of them in memory on every iteration.
    node_shingles = Lookup(shingle_sets, is_small=False, measured={})
    probe_shingles = Lookup(
        shingle_sets.toDF("probe", "others"), is_small=False, measured={}
    )
    pairs_with_shingles = probe_shingles.joined_to(
        node_shingles.joined_to(pairs, ["node"]).coalesce(n_partitions),
        ["probe"],
        sampled=pairs,
    )
    edges = (
        _compared(pairs_with_shingles)
        .selectExpr(f"inline(IF(likeness >= {threshold_pct}, seats, NULL))")
        .coalesce(n_partitions)
    )
    aggregations = to_columns(
        "min(finder) AS finder",
        "any(side != 'none') OR min(finder) != max(finder) AS has_met",
    )
    reached_members = Lookup.of(
        edges.groupBy("group", "seat").agg(*aggregations).coalesce(n_partitions)
    )
    with_probe_side = replace(
        reached_members, rows=reached_members.rows.select("seat", "finder")
    ).joined_to(members, ["seat"])
    merged_groups = (
        reached_members.rows.filter("has_met")
        .select("group", "has_met")
        .distinct()
        .coalesce(n_partitions)
    )
    return (
        join_lookup(with_probe_side, merged_groups, ["group"])
        .withColumn("side", F.coalesce("finder", "side"))
        .withColumn("side", F.expr("IF(has_met AND side = 'far', 'near', side)"))
        .withColumn("is_spent", F.expr("is_spent OR is_probe"))
        .filter("NOT (is_spent AND side = 'near')")
    )
