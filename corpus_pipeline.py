"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is written as Parquet.

Every stage takes the Spark session, the previous stage's output, and the directory of the standard
tables. All stages except the last preserve the input columns. Handling of null ids, sources and texts,
duplicate rows and empty tables is documented on each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import boilerplate, mixing, near_duplicates, packing, quality, queries
from riskloom.llm.rows import stash_columns, restore_columns
from riskloom.llm.vocabularies import resolve_tokenizer_path
from riskloom.sources.tables import store
from riskloom.sources.workspace import run_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as more likely clean than junk or toxic. Blank documents are dropped."""
    graded_df = quality.grade_documents(
        stash_columns(docs, text="text"), queries.get_quality_model(spark, sf_dir)
    )
    return restore_columns(graded_df.filter("kept"), docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate and drop documents it leaves blank. The next stage handles mirrored articles."""
    stashed_df = stash_columns(docs, doc_id="doc_id", text="text", source="source")
    cleaned_df = boilerplate.remove_boilerplate(stashed_df, spare_mirrors=True).filter(
        r"n_removed = 0 OR text RLIKE r'\S'"
    )
    return restore_columns(
        cleaned_df.withColumn("n_chars", F.length("text").cast("long")),
        docs,
        "text",
        "n_chars",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping one per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents according to the curriculum and return them in training order."""
    stashed_df = stash_columns(docs, doc_id="doc_id", text="text", source="source")
    mix_plan = mixing.plan_mix(
        stashed_df,
        mixing.schedules_in_turn(stashed_df, queries.CURRICULUM),
        queries.MIX_BUDGET,
    )
    return restore_columns(mixing.training_order(mix_plan), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences in curriculum order, returning each chunk's token ids and position."""
    return packing.pack_in_stored_order(
        docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to a new directory in the shared workspace."""
    docs = queries.read_documents(spark, sf_dir)
    run_dir = run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
