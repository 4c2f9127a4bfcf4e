"""Test that text is sent to Python in small Arrow batches unless the session overrides the limit."""

import pyarrow as pa

from riskloom.llm.batches import (
    BATCH_BYTES_SETTING,
    TEXT_BATCH_BYTES,
    limit_text_batches,
)


def test_limits_batch_size_without_splitting_oversized_text(spark):
    session = spark.newSession()
    limit_text_batches(session)
    short_len, long_len = 10_000, 2 * TEXT_BATCH_BYTES
    texts_df = session.range(0, 2001, 1, 1).selectExpr(
        f"repeat('x', IF(id = 0, {long_len}, {short_len})) AS text"
    )

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n_bytes": [sum(map(len, batch["text"].to_pylist()))]}
            )

    first, *rest = (
        row.n_bytes
        for row in texts_df.mapInArrow(measure_batch_sizes, "n_bytes long").collect()
    )
    assert (
        first == long_len
        and sum(rest) == 2000 * short_len
        and max(rest) <= TEXT_BATCH_BYTES + short_len
    )


def test_preserves_explicit_session_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_text_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
