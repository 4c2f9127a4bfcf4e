"""Test that span hashes match if and only if the spans are equal."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from riskloom.llm import fingerprints
from tests.llm.support import (
    make_docs,
    generate_text,
    make_df,
    with_conflicting_columns,
)


def test_common_extension_and_spans_equal_match_direct_comparison(spark):
    rng, rows = random.Random(6), []
    for _ in range(300):
        pattern = "".join(rng.choices("a\0😀", k=3))
        left, right = (
            pattern * rng.randint(0, 1500) + rng.choice("ab") + pattern * 5
            for _ in range(2)
        )
        rows.append(
            (
                left,
                rng.randint(0, 12),
                right,
                rng.randint(0, 12),
                rng.choice([0, 4, 2100, 4000]),
            )
        )
    pairs_df = make_df(spark, rows, "a string, i int, b string, j int, n int")
    args = ("a", F.col("i"), "b", F.col("j"))
    result_df = pairs_df.select(
        "*",
        fingerprints.common_extension(*args),
        fingerprints.spans_equal(*args, F.col("n")),
    )
    for a, i, b, j, n, extension, is_equal in result_df.collect():
        assert extension == len(commonprefix([a[i:], b[j:]]))
        assert is_equal == (
            a[i : i + n] == b[j : j + n]
            if i + n <= len(a) and j + n <= len(b)
            else None
        )


def test_compare_texts_locates_edit(spark):
    long_text = generate_text(500_000)
    cases = {
        ("abcXdef", "abcYYdef"): (3, 3, 0.75),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("same", "same"): (4, 0, 1.0),
        (None, ""): (0, 0, 1.0),
        ("x", None): (0, 0, 0.0),
        (long_text, long_text[:2_000_000] + "#" + long_text[2_000_001:]): (
            2_000_000,
            len(long_text) - 2_000_001,
            (len(long_text) - 1) / len(long_text),
        ),
    }
    pairs_df = with_conflicting_columns(
        make_df(spark, list(cases) * 2, "a string, b string")
    )
    for a, b, comparison in pairs_df.select(
        "a", "b", fingerprints.compare_texts("a", "b")
    ).collect():
        assert comparison[2:] == cases[a, b]
        assert (comparison.left_fingerprint == comparison.right_fingerprint) == (
            comparison.likeness == 1
        )


def test_fingerprint_depends_only_on_text(spark):
    texts = [
        "",
        "\0",
        "\0\0",
        "ab",
        "ba",
        generate_text(900),
        generate_text(900) + " ",
    ] * 3
    actual = (
        make_docs(spark, *texts)
        .select("text", fingerprints.fingerprint("text"))
        .distinct()
        .collect()
    )
    assert len(actual) == len({row[1] for row in actual}) == 7


def test_handles_out_of_bounds_offsets_and_empty_input(spark):
    offsets_df = make_df(
        spark, [("ab", start) for start in (None, -1, 2, 3)], "text string, start int"
    ).orderBy("start")
    extension = fingerprints.common_extension("text", F.col("start"), "text", F.lit(0))
    assert [row[0] for row in offsets_df.select(extension).collect()] == [
        None,
        None,
        0,
        None,
    ]
    assert make_docs(spark).select(fingerprints.fingerprint("text")).collect() == []
