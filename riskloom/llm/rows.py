"""Shared row helpers for the corpus operators: text sanitization, row keys, and pass-through columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import join_lookup
from riskloom.sources.workspace import materialize

SANITIZED_TEXT = "make_valid_utf8(coalesce(string(text), ''))"
# Ids may be null or duplicated, so the row key hashes both the id and the text.
ROW_KEY = f"unhex(md5(concat(coalesce(string(doc_id), ''), ':', {SANITIZED_TEXT})))"
# Spark reads a table's files in size order, not write order. File names and block offsets recover the write order.
_FILE_NUMBER = r"bigint('0' || regexp_extract(input_file_name(), r'/part-(\d{1,18})-[^/]*c(\d{3,18})\.[^/]*$', %d))"
INPUT_SPLIT_KEY = (
    f"array({_FILE_NUMBER % 1}, {_FILE_NUMBER % 2}, input_file_block_start())"
)


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs_df.selectExpr("bigint(doc_id) AS doc_id", f"{SANITIZED_TEXT} AS text")


def stash_columns(df: DataFrame, **working_cols: str) -> DataFrame:
    """Add ``working_cols`` and give the input columns positional names to avoid name collisions."""
    stashed_names = [f"held_{position}" for position in range(len(df.columns))]
    return df.selectExpr("*", *working_cols.values()).toDF(
        *stashed_names, *working_cols
    )


def restore_columns(
    working_df: DataFrame, original_df: DataFrame, *output_cols: str
) -> DataFrame:
    """Restore the stashed columns and append ``output_cols``. An output replaces an input column of the same name."""
    original_names = {name.lower() for name in original_df.columns}
    restored_cols = [
        (
            F.col(name.lower())
            if name.lower() in output_cols
            else F.col(f"held_{position}").alias(name)
        )
        for position, name in enumerate(original_df.columns)
    ]
    return working_df.select(
        *restored_cols, *(name for name in output_cols if name not in original_names)
    )


def rank_in_stored_order(
    df: DataFrame, group_cols: Sequence[str] = (), order_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a zero-based ``rank`` per group in input order, and each group's row count ``n``.

    To avoid shuffling a group into one partition, each partition numbers its own rows and is offset by the
    counts of the preceding partitions. The numbers are materialized, so executor loss cannot change them.
    ``order_cols`` take precedence over input order; they must be non-null with low cardinality per partition.
    """
    keys = [*group_cols, *order_cols]
    sorted_df = df.withColumn(
        "arrival", F.monotonically_increasing_id()
    ).sortWithinPartitions(*keys, "arrival")
    numbered_df = materialize(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "seat": F.monotonically_increasing_id()}
        )
    )
    counts_df = numbered_df.groupBy(*keys, "part").agg(
        F.count("*").alias("n"), F.min("seat").alias("first_seat")
    )
    counts_df = materialize(counts_df)
    running_count = F.sum("n").over(
        Window.partitionBy(*group_cols or [F.lit(0)]).orderBy(*order_cols, "part")
    )
    offsets_df = counts_df.select(
        *keys, "part", (running_count - F.col("n") - F.col("first_seat")).alias("shift")
    )
    ranked_df = join_lookup(numbered_df, offsets_df, [*keys, "part"]).select(
        *df.columns, F.expr("seat + shift AS rank")
    )
    return ranked_df, counts_df.groupBy(*group_cols).agg(F.sum("n").alias("n"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
