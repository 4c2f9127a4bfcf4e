"""Queries that run the corpus operators with production parameters on a directory of the standard tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import text
from riskloom.llm import (
    boilerplate,
    packing,
    personal_candidates,
    quality,
    secret_scan,
    top_k,
)
from riskloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from riskloom.llm.ordinal import OrdinalModel
from riskloom.llm.personal_data import find_personal_data, fit_detector
from riskloom.llm.personal_examples import generate_synthetic_examples
from riskloom.llm.spans import format_spans
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vocabularies import resolve_tokenizer_path
from riskloom.sources.tables import read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
JUNK, TOXIC, CLEAN = range(3)
# Weights at the start, middle and end of training. The schedules (decreasing, peaked, increasing) average 5, 2 and 1.
CURRICULUM = ((7, 5, 3), (1.5, 2.5, 1.5), (0.25, 0.75, 2.25))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def get_quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit the quality model on grades derived from the labels table: junk, readable but toxic, and clean."""
    grade = f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN CASE toxic WHEN 1 THEN {TOXIC} WHEN 0 THEN {CLEAN} END END"
    ratings_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{grade} AS grade"
    )
    return quality.fit_quality_model(
        read_documents(spark, data_dir), ratings_df, top_grade=CLEAN
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the token limit."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those shared by five or more sources, from each document."""
    cleaned_df = boilerplate.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "n_lines", "n_removed", "text")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks_df = packing.chunk_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 10 inner product matches of each one whose id is divisible by 100."""
    vectors_df = top_k.quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors_df.filter("vec_id % 100 = 0"), vectors_df)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and whether it passes the quality filter."""
    scored_df = quality.grade_documents(
        read_documents(spark, data_dir), get_quality_model(spark, data_dir)
    )
    return scored_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    scanned_df = secret_scan.scan_secrets(read_documents(spark, data_dir))
    return build_span_report(scanned_df, [rule.kind for rule in secret_scan.BASE_RULES])


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 85% Jaccard similarity of three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. The tables have no span labels, so the model trains on synthetic data."""
    scanned_df = find_personal_data(
        read_documents(spark, data_dir),
        fit_detector(generate_synthetic_examples(spark)),
    )
    return build_span_report(
        scanned_df, [kind for kind, *_ in personal_candidates.BASE_RULES]
    )


def build_span_report(scanned_df: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all its spans as a string."""
    base_spans = "filter(spans, span -> span.is_base)"
    counts = (
        f"bigint(size(filter({base_spans}, span -> span.kind = {text(kind)}))) AS n_{kind}"
        for kind in base_kinds
    )
    digest = f"sha2({format_spans(base_spans)}, 256) AS base_sha256"
    return scanned_df.selectExpr(
        "doc_id", *counts, digest, f"{format_spans('spans')} AS spans"
    )
