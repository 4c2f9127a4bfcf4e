"""Connected components by iterative local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import Lookup
from riskloom.sources.tables import create_local_table, store
from riskloom.sources.workspace import scratch_folder

LINKS_PER_TASK = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a ``component``, identified by one of its members.

    In each iteration, every node picks as its leader the node with the smallest hash among itself and its
    neighbours, and edges are rewritten to connect leaders. This shrinks both chains and stars by a constant factor.
    Leaders are computed by aggregation and attached with a salted join, so nodes can have arbitrarily high degree.
    """
    leader_lookups = []
    remaining_df = edges_df.filter("a != b")
    with scratch_folder(edges_df.sparkSession, "components") as scratch_dir:
        # A checkpoint would propagate the optimizer's size estimate, whose digit count triples with each iteration.
        while num_edges := (
            remaining_df := store(remaining_df, f"{scratch_dir}/{len(leader_lookups)}")
        ).count():
            num_partitions = ceil(num_edges / LINKS_PER_TASK) + 1
            candidates_df = remaining_df.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
            )
            leader_expr = F.expr(
                f"min_by(choice, xxhash64({len(leader_lookups)}, choice)) AS component"
            )
            leader_lookups.append(
                Lookup.of(
                    candidates_df.groupBy("node")
                    .agg(leader_expr)
                    .coalesce(num_partitions)
                )
            )
            contracted_df = relabel_nodes(
                relabel_nodes(remaining_df, "a", leader_lookups[-1]),
                "b",
                leader_lookups[-1],
            ).filter("a != b")
            remaining_df = (
                contracted_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
                .coalesce(num_partitions)
            )

    components_df = (
        leader_lookups[0].rows
        if leader_lookups
        else create_local_table(edges_df.sparkSession, [], "node long, component long")
    )
    for lookup in leader_lookups[1:]:
        components_df = relabel_nodes(components_df, "component", lookup)
    return components_df


def relabel_nodes(df: DataFrame, column: str, components: Lookup) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes are left unchanged."""
    label_lookup = Lookup(
        components.rows.toDF(column, "new_label"),
        components.is_small,
        components.measured,
    )
    return (
        label_lookup.joined_to(df, [column])
        .withColumn(column, F.coalesce("new_label", column))
        .select(df.columns)
    )
