"""Tests for line deduplication, checked against exact distinct-site counts."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from cnvlake.llm import queries
from cnvlake.llm.boilerplate import (
    remove_boilerplate,
    strip_boilerplate,
    find_boilerplate_lines,
)
from tests.builders import row_multiset, explain_plan
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus,
    make_doc,
    make_prose,
    read_rows,
)

PAGES = [
    make_doc(1, "Cookie notice\nStory\n\nTwo sites\nCookie notice", "a"),
    *[make_doc(2, " Cookie notice\r\nTwo sites\n", "b")] * 2,
    make_doc(None, "Cookie notice", None),
    *(make_doc(10 + i, "Own menu\n\nOwn menu", "c") for i in range(5)),
]


def test_line_dedup_matches_sql_without_python_udfs(spark, data_dir, corpus_sql):
    result_df = queries.line_dedup(spark, data_dir)
    assert_same_rows(result_df, corpus_sql(queries.TEXTS_WITHOUT_BOILERPLATE_SQL))
    assert not result_df.where("n_removed > 0").isEmpty()
    assert not any(
        operator in explain_plan(result_df)
        for operator in ("Python", "Pandas", "Arrow")
    )


def test_strip_boilerplate_matches_reference_on_dataset_and_edge_cases(spark, data_dir):
    rows = [
        make_doc(row["doc_id"], row["text"], row["source"])
        for row in read_rows(data_dir, "documents")
    ] + EDGE_CASE_DOCS
    sites_by_line = defaultdict(set)
    expected = Counter()
    for _, text, _, site, _ in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")].add(site)
    del sites_by_line[""]
    for doc_id, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line for line in lines if len(sites_by_line[line.strip(" \t\r")]) < 10
        ]
        expected[
            doc_id,
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    assert row_multiset(strip_boilerplate(make_corpus(spark, rows))) == expected


def test_preserves_syndicated_articles_of_any_length(spark):
    articles = [make_prose(length, 100)[:length] for length in (12, 299, 300)]
    rows = [
        make_doc(10 * i + site, text, f"site{site}")
        for i, text in enumerate(articles)
        for site in range(10)
    ]
    assert row_multiset(remove_boilerplate(make_corpus(spark, rows))) == row_multiset(
        make_corpus(spark, rows)
    )


@pytest.mark.parametrize("sketch_bits", [4, 10])
def test_estimates_near_threshold_fall_back_to_exact_counts(spark, sketch_bits):
    lines_df = spark.range(1, 801, numPartitions=4).selectExpr(
        "id AS line_hash", "explode(sequence(1, 2 * id)) AS visit"
    )
    occurrences_df = lines_df.selectExpr(
        "line_hash", "xxhash64(line_hash, visit % line_hash) AS site_hash"
    ).repartition(5)
    assert sorted(
        row_multiset(
            find_boilerplate_lines(occurrences_df, 500, sketch_bits)
        ).elements()
    ) == [(n,) for n in range(500, 801)]


def test_counts_distinct_sites_not_occurrences(spark, no_broadcasts):
    cleaned_df = remove_boilerplate(
        make_corpus(spark, PAGES + EDGE_CASE_DOCS), min_sites=3
    )
    expected = [
        make_doc(1, "Story\n\nTwo sites", "a"),
        *[make_doc(2, "Two sites\n", "b")] * 2,
        *PAGES[4:],
        *EDGE_CASE_DOCS,
    ]
    assert row_multiset(cleaned_df) == row_multiset(make_corpus(spark, expected))


def test_preserves_syndicated_article_but_removes_quoted_copy(spark):
    article = "\n".join(make_prose(seed, 30) for seed in range(4))
    syndicated_docs = [
        make_doc(1, article, "a"),
        make_doc(2, article, "b"),
        make_doc(3, f"{article}\nBy our own staff", "c"),
    ]
    quoting_doc = make_doc(4, f"{make_prose('own', 40)}\n{article}", "d")
    cleaned_df = remove_boilerplate(
        make_corpus(spark, [*syndicated_docs, quoting_doc]), min_sites=3
    )
    assert row_multiset(cleaned_df) == row_multiset(
        make_corpus(spark, [*syndicated_docs, make_doc(4, make_prose("own", 40), "d")])
    )


def test_unique_mix_of_boilerplate_lines_is_not_treated_as_article(spark):
    variants = [
        "\n".join(lines)
        for lines in permutations(
            make_prose(notice, 30) for notice in ("cookies", "menu", "licence")
        )
    ]
    bodies = [f"Page {i}" for i in range(4)] + [
        make_prose(seed, 60) for seed in range(3)
    ]
    # The long pages share a footer with the first short page but are not duplicates of it.
    footers = variants[:4] + variants[:1] * 3
    pages = [
        make_doc(i, f"{text}\n{footers[i]}", f"site{i}")
        for i, text in enumerate(bodies)
    ]
    footer_only_pages = [make_doc(10 + i, variants[5], "one site") for i in range(3)]
    cleaned_df = remove_boilerplate(
        make_corpus(spark, pages + footer_only_pages), min_sites=3
    )
    assert row_multiset(cleaned_df) == row_multiset(
        make_corpus(
            spark, [make_doc(i, text, f"site{i}") for i, text in enumerate(bodies)]
        )
    )


def test_report_includes_fully_stripped_and_null_texts(spark):
    report = row_multiset(
        strip_boilerplate(make_corpus(spark, PAGES + EDGE_CASE_DOCS), min_sites=3)
    )
    assert report.total() == len(PAGES + EDGE_CASE_DOCS)
    assert (
        report[None, "", 1, 1]
        == report[9001, None, 0, 0]
        == report[9002, "", 1, 0]
        == 1
    )


def test_empty_corpus_returns_no_rows(spark):
    assert strip_boilerplate(make_corpus(spark, [])).collect() == []
