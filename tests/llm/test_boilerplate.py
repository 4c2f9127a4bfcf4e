"""Test that a line is removed if and only if it appears on enough distinct sites."""

from itertools import pairwise

import pytest

from riskloom.llm import boilerplate, mirrors, near_duplicates, queries
from riskloom.sql_definitions import load_report_sql
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    make_docs,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def clean_preserving_mirrors(spark, texts):
    """Return the texts with boilerplate removed and mirrors preserved, assigning each text to a distinct site."""
    docs = make_df(spark, [(n, text, f"s{n}") for n, text in enumerate(texts)])
    return [
        row.text
        for row in boilerplate.remove_boilerplate(docs, 3, spare_mirrors=True)
        .orderBy("doc_id")
        .collect()
    ]


def test_line_frequency_counts_distinct_sites_not_occurrences(spark, either_join):
    rows = [
        (n, f"menu\nown {n}\n\n  footer\r\nmenu", site)
        for n, site in enumerate(["a", "b", None])
    ]
    rows += [(10 + n, "slogan\nfooter", "ab"[n % 2]) for n in range(20)]
    cleaned_df = boilerplate.remove_boilerplate(make_df(spark, rows), min_sites=3)
    actual = collect_by_id(cleaned_df)
    assert [actual[0][name] for name in ("text", "n_lines", "n_removed")] == [
        "own 0\n",
        5,
        3,
    ]
    assert {actual[10 + n].text for n in range(20)} == {"slogan"}
    assert_no_python_udfs(cleaned_df)


def test_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = {"rare": 20, "below": 599, "at": 600, "above": 601, "wide": 2500}
    rows = [
        (
            n,
            "\n".join(line for line, n_sites in site_counts.items() if n < n_sites),
            f"s{n}",
        )
        for n in range(2500)
    ]
    docs = make_df(spark, rows)
    actual = boilerplate.find_cross_site_lines(
        boilerplate.hash_lines(docs), 600, sketch_bits=7
    ).collect()
    assert sorted(row.sites for row in actual if row.is_exact) == [600, 601]
    assert len([row for row in actual if not row.is_exact]) == 1
    assert (
        collect_by_id(boilerplate.remove_boilerplate(docs, 600, sketch_bits=7))[0].text
        == "rare\nbelow"
    )


def test_spare_mirrors_preserves_article_and_removes_footer(spark):
    body = generate_text(60)
    rows = [(n, f"title\n{body}\nby {n}\nfooter", f"s{n}") for n in range(3)] + [
        (3, "word " * 30 + "\nfooter", "s0")
    ]
    preserved_df, stripped_df = (
        boilerplate.remove_boilerplate(make_df(spark, rows), 3, spare_mirrors=s)
        for s in (True, False)
    )
    assert (
        collect_by_id(preserved_df)[1].text,
        collect_by_id(stripped_df)[1].text,
    ) == (f"title\n{body}\nby 1", "by 1")
    assert set(collect_by_id(near_duplicates.drop_near_duplicates(preserved_df))) == {
        0,
        3,
    }


def test_equal_length_does_not_imply_mirrored_pages(spark, either_join):
    unrelated = [generate_text(80, seed)[:300] for seed in range(3)]
    suffixes = [generate_text(80, seed)[:150] for seed in range(3, 6)]
    texts = [f"{body}\nnotice" for body in unrelated] + [
        f"{generate_text(60, 6)}\n{suffix}" for suffix in suffixes
    ]
    texts += [f"title\nthe body\nby {n}\nfooter" for n in range(3)] + [
        "a short\nmirror"
    ] * 3
    assert clean_preserving_mirrors(spark, texts) == [
        *unrelated,
        *suffixes,
        "by 0",
        "by 1",
        "by 2",
        *texts[-3:],
    ]


def test_mirrors_link_transitively_at_or_above_threshold(spark):
    def make_versions(prefix, *shingle_counts):
        words = [f"{prefix}{n}" for n in range(200)]
        return [
            " ".join(words[:20]) + "\n" + " ".join(words[20 : size + 4])
            for size in shingle_counts
        ]

    connected = make_versions("a", 64, 80, 100, 125)
    disconnected = make_versions("b", 64, 80, 101, 125)
    connected[3] = connected[3].replace("a30 ", "A30\t ")
    assert clean_preserving_mirrors(spark, connected + disconnected) == connected + [
        text.split("\n")[1] for text in disconnected
    ]


def test_pages_sharing_only_boilerplate_are_not_mirrors(spark):
    terms = generate_text(300)
    bodies = [generate_text(10, seed) for seed in range(1, 4)]
    texts = [f"{terms}\nmenu\n{text}" for text in bodies] + [
        f"{terms}\n{generate_text(300, 4)}"
    ]
    assert clean_preserving_mirrors(spark, texts) == [*bodies, generate_text(300, 4)]


@pytest.mark.parametrize("stray_words", [23, 40])
def test_outliers_are_not_compared_with_every_cluster_member(
    spark, monkeypatch, stray_words
):
    # Synthetic copies of a 100-shingle article. The outliers add too many unique words to match any other text.
    article = " ".join(f"w{n}" for n in range(104))
    cluster = [f"{article} a{n} b{n} c{n}" for n in range(600)]
    outliers = [
        " ".join([article, *(f"s{n}x{k}" for k in range(stray_words))])
        for n in range(300)
    ]
    rows = [(text, [1, 2]) for text in [cluster[0], *cluster]] + [
        (text, [1]) for text in outliers
    ]
    pair_counts = []
    original_compare = mirrors._compared
    monkeypatch.setattr(
        mirrors,
        "_compared",
        lambda pairs: pair_counts.append(pairs.count()) or original_compare(pairs),
    )
    rows.append((" ".join([article, *(f"m{k}" for k in range(20))]), [1, 2]))
    disconnected_df = mirrors.find_disconnected_groups(
        make_df(spark, rows, "text string, groups array<long>")
    )
    assert [row.group for row in disconnected_df.collect()] == [1]
    assert sum(pair_counts) < 10 * len(rows)


def test_bidirectional_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mirrors, "FIRST_PAIRS", 1)
    # Synthetic 90-shingle windows over one word sequence; two are linked if they start at most ten words apart.
    group_starts = [
        [0, 10, 20, 30],
        [0, 10, 21, 31],
        [0, 8, 19],
        [30, 20, 10, 40, 50],
        [30, 20, 10, 39, 50, 52],
    ]
    group_starts += [
        [0, *range(1, 36, 2)],
        [0, *range(1, 10), *range(20, 30)],
        [30, 21, 12, 3, 38, 49],
    ]
    rows = [
        (" ".join(f"g{group}w{start + n}" for n in range(94)), [group])
        for group, starts in enumerate(group_starts)
        for start in [starts[0], *starts]
    ]
    disconnected_df = mirrors.find_disconnected_groups(
        make_df(spark, rows, "text string, groups array<long>")
    )
    expected = {
        group
        for group, starts in enumerate(group_starts)
        if any(b - a > 10 for a, b in pairwise(sorted(starts)))
    }
    assert (
        {row.group for row in disconnected_df.collect()} == expected == {1, 2, 4, 6, 7}
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {n}\nmenu" for n in range(30_000))
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "menu\nx", "a"),
        (3, "y\nmenu", "b"),
        (3, "menu\nz", "b"),
    ]
    rows += [(4, "menu", None)] * 2 + [(5, long_text, "a")]
    docs = with_conflicting_columns(make_df(spark, rows))
    cleaned_df = boilerplate.remove_boilerplate(docs, 3)
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_removed"]
    actual = cleaned_df.orderBy("doc_id", "text").collect()
    assert [row.text for row in actual] == [
        "x",
        None,
        "",
        "y",
        "z",
        "",
        "",
        long_text.replace("\nmenu", ""),
    ]
    assert [row.n_lines for row in actual] == [2, 0, 0, 2, 2, 1, 1, 60_000]
    assert {row.row_key for row in actual} == {"mine"}


def test_handles_empty_input(spark):
    assert boilerplate.remove_boilerplate(make_docs(spark)).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, load_report_sql(queries.line_dedup))
    assert_same_rows(queries.line_dedup(spark, data_dir).toArrow(), expected)
