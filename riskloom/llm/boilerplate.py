"""Remove boilerplate lines shared across many sites, using only DataFrame functions.

A line repeated within one site may be real content, while a line found on many sites is a menu, notice or
licence. Distinct sites per line are estimated with a HyperLogLog sketch, which merges map-side and stays small
regardless of cardinality. Exact counts are computed only for lines whose estimate is near the threshold.
"""

from itertools import count
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.sql import to_columns, number, quote_identifier
from riskloom.llm.mirrors import find_disconnected_groups, estimate_task_count
from riskloom.llm.rows import ROW_KEY, SANITIZED_TEXT, stash_columns, restore_columns
from riskloom.operators.joins import join_lookup
from riskloom.sources.tables import store
from riskloom.sources.workspace import materialize, scratch_folder

# Estimates within this many standard errors of the threshold fall back to an exact count.
SKETCH_MARGIN_STD_ERRORS = 8
LINES_PER_TASK = 100_000
LINES_EXPR = rf"split({SANITIZED_TEXT}, '\n')"
CLEANED_TEXT_EXPR = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\n')"
TRIM_CHARS = r"' \t\r'"


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line, with ``row_key``, ``site``, ``line_no`` and a 128-bit ``line_hash``."""
    key_exprs = (
        f"{ROW_KEY} AS row_key",
        f"xxhash64({quote_identifier(site_col)}) AS site",
    )
    return (
        docs.selectExpr(*key_exprs, f"{LINES_EXPR} AS lines")
        .selectExpr("row_key", "site", "posexplode(lines) AS (line_no, line)")
        .withColumn("line", F.expr(f"btrim(line, {TRIM_CHARS})"))
        .filter("line != ''")
        .selectExpr("* EXCEPT (line)", "unhex(md5(line)) AS line_hash")
    )


def find_cross_site_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return ``line_hash``, ``sites`` and ``is_exact`` for lines from ``hash_lines`` on at least ``min_sites`` sites."""
    # Add 2 to cover low cardinalities, where the sketch error is absolute rather than relative.
    error_margin = number(
        SKETCH_MARGIN_STD_ERRORS * 1.04 / sqrt(2**sketch_bits) * min_sites + 2
    )
    approx_counts_df = lines_df.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.expr(f"count(*) >= {min_sites} AS is_eligible"),
    )
    candidates_df = materialize(
        approx_counts_df.filter(
            f"is_eligible AND sites >= {min_sites} - {error_margin}"
        )
    )
    is_above_margin = F.expr(f"sites >= {min_sites} + {error_margin}")
    exact_df = (
        join_lookup(
            lines_df.select("line_hash", "site"),
            candidates_df.filter(~is_above_margin).select("line_hash"),
            ["line_hash"],
            "inner",
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(f"sites >= {min_sites}")
    )
    estimated_df = candidates_df.filter(is_above_margin).selectExpr(
        "line_hash", "sites", "false AS is_exact"
    )
    return estimated_df.unionByName(exact_df.withColumn("is_exact", F.lit(True)))


def _exclude_mirror_lines(docs: DataFrame, shared_lines_df: DataFrame) -> DataFrame:
    """Return the shared lines whose documents are not all near-duplicates of one another.

    Documents may be similar only because of lines that get removed. Each retained line is therefore re-evaluated
    whenever one of its documents changes, so the final result is valid for the cleaned text.
    """
    texts_df = docs.selectExpr(f"{ROW_KEY} AS row_key", "text")
    # A broadcast join on a binary hash key allocates a full memory page even for tiny tables, so use integer keys.
    indexed_df = shared_lines_df = materialize(shared_lines_df)
    for key_col, id_col in (("line_hash", "group"), ("row_key", "row_no")):
        ids_df = (
            shared_lines_df.select(key_col)
            .distinct()
            .withColumn(id_col, F.monotonically_increasing_id())
        )
        indexed_df = join_lookup(indexed_df, ids_df, [key_col])
    state_df = indexed_df.selectExpr(
        "row_key", "row_no", "line_no", "group", "true AS is_spared", "true AS is_open"
    )
    num_partitions = estimate_task_count(shared_lines_df, LINES_PER_TASK)
    doc_aggs = to_columns(
        "collect_set(IF(is_open, group, NULL)) AS groups",
        "collect_set(IF(is_spared, NULL, line_no)) AS removed",
    )
    with scratch_folder(docs.sparkSession, "lines") as scratch_dir:
        for iteration in count():
            state_df = store(
                state_df.coalesce(num_partitions), f"{scratch_dir}/{iteration}"
            )
            if not state_df.filter("is_open").count():
                return materialize(state_df.filter("NOT is_spared"))
            pending_df = (
                state_df.groupBy("row_key")
                .agg(*doc_aggs)
                .filter("size(groups) > 0")
                .coalesce(num_partitions)
            )
            pending_texts_df = join_lookup(
                texts_df, pending_df, ["row_key"], "inner"
            ).withColumn("lines", F.expr(LINES_EXPR))
            disconnected_df = find_disconnected_groups(
                pending_texts_df.selectExpr(f"{CLEANED_TEXT_EXPR} AS text", "groups")
            )
            flagged_df = join_lookup(
                state_df,
                disconnected_df.withColumn("is_divided", F.lit(True)),
                ["group"],
            )
            changed_docs_df = (
                flagged_df.filter("is_divided")
                .select("row_no")
                .distinct()
                .coalesce(num_partitions)
            )
            changed_groups_df = join_lookup(
                state_df, changed_docs_df, ["row_no"], "inner"
            ).selectExpr("group", "true AS is_changed")
            state_df = (
                join_lookup(
                    flagged_df,
                    changed_groups_df.distinct().coalesce(num_partitions),
                    ["group"],
                )
                .withColumn("is_spared", F.expr("is_spared AND is_divided IS NULL"))
                .withColumn("is_open", F.expr("is_spared AND is_changed IS NOT NULL"))
                .select(state_df.columns)
            )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site_col: str = "source",
    spare_mirrors: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines
    are kept. Set ``spare_mirrors`` when running before near-duplicate detection: a line is then kept if all its
    documents are duplicates of one another, so that a mirrored article is not removed from every copy.
    Duplicates have identical text or share 80% of their five-word shingles, directly or transitively through
    other documents containing the line, both before and after cleaning. If any of those documents is not a
    duplicate, the line is removed from all of them.

    Null text stays null, and null or empty text has zero lines. All null sites count as one site. Every row is
    returned, including duplicate rows, which do not increase the site count. Other columns pass through unless
    their names collide with an output column.
    """
    if min_sites < 2:
        raise InputError("boilerplate is shared by at least two sites")
    lines_df = materialize(hash_lines(docs, site_col))
    shared_hashes_df = find_cross_site_lines(lines_df, min_sites, sketch_bits).select(
        "line_hash"
    )
    boilerplate_df = join_lookup(lines_df, shared_hashes_df, ["line_hash"], "inner")
    if spare_mirrors:
        boilerplate_df = _exclude_mirror_lines(docs, boilerplate_df)
    removals_df = boilerplate_df.groupBy("row_key").agg(
        F.collect_set("line_no").alias("removed")
    )

    joined_df = join_lookup(
        stash_columns(docs, row_key=ROW_KEY, text="string(text)"),
        removals_df,
        ["row_key"],
    )
    with_counts_df = joined_df.withColumn("lines", F.expr(LINES_EXPR)).selectExpr(
        "*",
        "bigint(IF(text != '', size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
    )
    cleaned_df = with_counts_df.withColumn(
        "text", F.expr(f"IF(n_removed = 0, text, {CLEANED_TEXT_EXPR})")
    )
    return restore_columns(cleaned_df, docs, "text", "n_lines", "n_removed")
