"""Document quality scoring with ordinal regression on hashed text features.

Ratings are grades starting at 0. All grades share one weight vector and differ only in their thresholds, so
every rating contributes to the same scale. The model is fitted on a bounded sample of rated documents; scoring
reads each full text once and needs no shuffle.
"""

from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.sql import to_named_columns, number
from riskloom.llm.batches import (
    to_list_array,
    hash_strings,
    slice_batches,
    limit_text_batches,
    splitmix64,
    split_words,
)
from riskloom.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from riskloom.llm.rows import (
    SANITIZED_TEXT,
    stash_columns,
    restore_columns,
    select_texts,
)
from riskloom.sources import files

SLICE_BYTES = 2**20
# Prefix stemming lets the model generalize across forms of the same word.
STEM_LENGTH = 4
# Style features are few and occur in many documents. Scaling them up regularizes them less than word features.
STYLE_SCALE = 100
STUTTER, REPETITION, FIRST_SHAPE = range(3)


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract each text's hashed words and stems, word shape frequencies, and word and trigram repetition rates."""
    words, word_indices, rows = split_words(texts)
    stripped = pc.ascii_trim(words, punctuation)
    lowercased = pc.utf8_lower(stripped)
    hashes = hash_strings(lowercased)[word_indices]
    stems = pc.utf8_slice_codeunits(lowercased, 0, STEM_LENGTH).dictionary_encode()
    stem_hashes = ~hash_strings(stems.dictionary)[
        stems.indices.to_numpy()[word_indices]
    ]
    style_weights = STYLE_SCALE / np.bincount(rows, minlength=len(texts)).clip(1)

    word_rows, word_features, _ = _count_row_hashes(rows, hashes)
    stem_rows, stem_features, stem_counts = _count_row_hashes(rows, stem_hashes)
    shape_rows, shapes, shape_counts = _count_row_hashes(
        rows, FIRST_SHAPE + _encode_word_shapes(words, stripped)[word_indices]
    )
    dup_word_rows, dup_word_counts = np.unique_counts(
        rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
    )
    in_same_doc = rows[2:] == rows[:-2]
    trigram_hashes = splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    trigram_rows, _, trigram_counts = _count_row_hashes(
        rows[2:][in_same_doc], trigram_hashes[in_same_doc]
    )
    dup_trigram_rows, dup_trigram_counts = np.unique_counts(
        trigram_rows.repeat(trigram_counts - 1)
    )
    feature_groups = (
        (word_rows, word_features, np.ones(len(word_rows))),
        (stem_rows, stem_features, np.minimum(stem_counts, 2)),
        (shape_rows, shapes, shape_counts * style_weights[shape_rows]),
        (
            dup_word_rows,
            np.full(len(dup_word_counts), STUTTER, np.uint32),
            dup_word_counts * style_weights[dup_word_rows],
        ),
        (
            dup_trigram_rows,
            np.full(len(dup_trigram_counts), REPETITION, np.uint32),
            dup_trigram_counts * style_weights[dup_trigram_rows],
        ),
    )
    return SparseRows(len(texts), *map(np.concatenate, zip(*feature_groups)))


def _count_row_hashes(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, low 32 bits of hash) pairs and their counts."""
    pairs, counts = np.unique_counts(rows << 32 | hashes.astype(np.uint32))
    return pairs >> 32, pairs.astype(np.uint32), counts


def _encode_word_shapes(words: pa.Array, stripped: pa.Array) -> np.ndarray:
    """Encode each word's case, character class, length and surrounding punctuation as an integer."""
    length = pc.utf8_length(stripped).to_numpy()
    checks = (pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_alpha, pc.utf8_is_digit)
    shapes = np.minimum(pc.utf8_length(words).to_numpy() - length, 2)
    for flag in (
        *(check(stripped).to_numpy(zero_copy_only=False) for check in checks),
        length == 0,
        length > 25,
    ):
        shapes = 2 * shapes + flag
    return shapes


def fit_quality_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    top_grade: int,
    most_rated: int = 6000,
    sparsity: float = 0.1,
    seed: int = 42,
) -> OrdinalModel:
    """Fit on up to ``most_rated`` documents, sampled by seeded hash from ``ratings_df`` (``doc_id``, ``grade``).

    Ratings with no matching document or no grade between 0 and ``top_grade`` are ignored. A document with
    multiple ratings gets its lowest grade, and ids are deduplicated by keeping the text that sorts last.
    If there are no valid ratings, the model predicts the top grade for every text.
    """
    if top_grade < 1:
        raise InputError("an ordinal model needs at least two grades")
    limit_text_batches(docs_df.sparkSession)
    valid_df = ratings_df.filter(f"grade BETWEEN 0 AND {top_grade}").join(
        docs_df.select("doc_id").distinct(), "doc_id", "semi"
    )
    grades_df = valid_df.groupBy("doc_id").agg(F.expr("int(min(grade)) AS grade"))
    sample_df = grades_df.orderBy(F.expr(f"xxhash64({seed}, doc_id)")).limit(most_rated)
    train_df = select_texts(docs_df).join(F.broadcast(sample_df), "doc_id")
    train_df = train_df.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))

    def featurize_batches(batches):
        for batch in slice_batches(batches, SLICE_BYTES, "text"):
            matrix = extract_hashed_features(batch["text"])
            order = np.argsort(matrix.rows, stable=True)
            lengths = np.bincount(matrix.rows, minlength=matrix.count)
            features = to_list_array(matrix.features[order].view(np.int32), lengths)
            values = to_list_array(matrix.values[order].astype(np.float32), lengths)
            yield batch.drop_columns("text").append_column(
                "features", features
            ).append_column("values", values)

    def fit_sample(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        features, values = (
            pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
        )
        rows = np.arange(sample.num_rows, dtype=np.int32).repeat(
            pc.list_value_length(sample["features"]).to_numpy()
        )
        matrix = SparseRows(sample.num_rows, rows, features.view(np.uint32), values)
        model = fit_ordinal(matrix, sample["grade"].to_numpy(), top_grade, sparsity)
        return pa.table(
            [[model.features.astype(np.int64)], [model.weights], [model.thresholds]],
            model._fields,
        )

    features_df = train_df.mapInArrow(
        featurize_batches,
        "doc_id long, grade int, features array<int>, values array<float>",
    )
    # Fit the bounded sample in a single task so that only the model is collected to the driver.
    schema = "features array<long>, weights array<double>, thresholds array<double>"
    model_row = features_df.groupBy().applyInArrow(fit_sample, schema).first()
    features, weights, thresholds = model_row or ([], [], [-np.inf] * top_grade)
    return OrdinalModel(
        np.uint32(features), np.float64(weights), np.float64(thresholds)
    )


def grade_documents(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of grade >= ``min_grade``) and a ``kept`` flag to each row.

    ``min_grade`` defaults to the top grade, and ``min_probability`` is inclusive. Null or blank text gets
    grade 0 with probability 1. Rows are scored independently, so duplicate rows and null ids need no special
    handling. Other columns pass through unless they share a name with an output column.
    """
    min_grade = len(model.thresholds) if min_grade is None else min_grade
    if not 1 <= min_grade <= len(model.thresholds):
        raise InputError(f"min_grade must be from 1 to {len(model.thresholds)}")
    limit_text_batches(docs_df.sparkSession)
    # Safe to broadcast: the model has at most one weight per feature in the bounded training sample.
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("array<double>")
    def predict_tail_probs(texts: pa.Array) -> pa.Array:
        local_model = OrdinalModel(*broadcast_model.value)
        tail_probs = []
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], SLICE_BYTES, "text"
        ):
            matrix = extract_hashed_features(batch["text"])
            tail_probs.append(
                local_model.tails(matrix)
                * (np.bincount(matrix.rows, minlength=matrix.count) > 0)[:, None]
            )
        return to_list_array(
            np.concatenate(tail_probs).ravel(),
            [len(local_model.thresholds)] * len(texts),
        )

    scored_df = stash_columns(docs_df, whole_text=SANITIZED_TEXT).withColumn(
        "tails", predict_tail_probs("whole_text")
    )
    output_cols = to_named_columns(
        expected_grade="aggregate(tails, 0D, (total, tail) -> total + tail)",
        tail_probability=f"tails[{min_grade - 1}]",
        kept=f"tails[{min_grade - 1}] >= {number(min_probability)}",
    )
    return restore_columns(scored_df.withColumns(output_cols), docs_df, *output_cols)


def save_model(spark: SparkSession, model: OrdinalModel, path: str) -> None:
    """Write a model to a new JSON file."""
    files.write_json(
        spark, path, {name: values.tolist() for name, values in model._asdict().items()}
    )


def load_model(spark: SparkSession, path: str) -> OrdinalModel:
    """Load a model written by ``save_model``."""
    params = files.read_json(spark, path)
    return OrdinalModel(
        np.uint32(params["features"]),
        np.float64(params["weights"]),
        np.float64(params["thresholds"]),
    )
