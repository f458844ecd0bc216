"""Test token attribution against Hugging Face tokenizer offsets and a per-token reference implementation."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cnvlake.llm import queries
from cnvlake.llm.token_counts import (
    ATTRIBUTION_RULES,
    OffsetTokenizer,
    assign_tokens_to_sections,
    count_field_tokens,
    count_tokens,
)
from cnvlake.llm.vocabulary import get_tokenizer_path
from tests.builders import row_multiset, make_df, explain_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus,
    make_doc,
    make_prose,
    read_texts,
)


@pytest.fixture(scope="module")
def ranks_path():
    return get_tokenizer_path(queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def offsets_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_attribution(token_spans, sections, rule):
    token_counts = [0] * len(sections)
    crossing_counts = [0] * len(sections)
    for start, end in token_spans:
        overlaps = {
            i: min(end, high) - max(start, low)
            for i, (_, low, high) in enumerate(sections)
        }
        overlapping_sections = [i for i, length in overlaps.items() if length > 0]
        for i in overlapping_sections:
            crossing_counts[i] += overlaps[i] < end - start
        if overlapping_sections:
            section_by_rule = {
                "first": overlapping_sections[0],
                "last": overlapping_sections[-1],
                "largest_overlap": max(overlapping_sections, key=overlaps.get),
            }
            token_counts[section_by_rule[rule]] += 1
    return token_counts, crossing_counts


def test_token_spans_match_hugging_face_offsets(ranks_path, offsets_of):
    tokenizer = OffsetTokenizer(Path(ranks_path).read_bytes())
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        " ",
        "\x1c",
        "'s",
        "it",
        "é",
        "要",
        "🧬",
        "12",
        "?!",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1000)]
    for text in [*texts, "a" + " \n" * 600_000 + " b"]:
        assert list(
            zip(*(offsets.tolist() for offsets in tokenizer.token_spans(text)))
        ) == offsets_of(text)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_boundary_crossing_tokens_follow_attribution_rule(offsets_of, rule):
    for seed in range(200):
        text, rng = make_prose(
            seed, 6
        ) + " international 🧬要 responsibilities", random.Random(seed)
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(30)))
        sections = [
            (None, low, high)
            for low, high in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        token_spans = offsets_of(text)
        assert assign_tokens_to_sections(
            *np.array(token_spans).T, sections, rule
        ) == reference_attribution(token_spans, sections, rule)


def test_paragraph_counts_sum_to_document_totals(spark, data_dir, offsets_of):
    result_df = queries.paragraph_token_counts(spark, data_dir)
    totals_df = result_df.groupBy("doc_id").agg(
        F.sum("n_tokens"), F.expr("sum(end - start)")
    )
    assert row_multiset(totals_df) == Counter(
        (doc_id, len(offsets_of(text)), len(text))
        for doc_id, text in read_texts(data_dir).items()
    )
    assert "Exchange" not in explain_plan(result_df)


def test_paragraph_token_counts_match_reference(spark, data_dir, offsets_of):
    expected = Counter()
    for doc_id, text in read_texts(data_dir).items():
        starts = [
            pos
            for pos in range(1, len(text))
            if text[pos - 1] == "\n" != text[pos] and text[:pos].strip("\n")
        ]
        paragraphs = [
            (i, *span)
            for i, span in enumerate(pairwise([0, *starts, len(text)]))
            if text
        ]
        paragraph_counts = zip(
            *reference_attribution(offsets_of(text), paragraphs, "largest_overlap")
        )
        expected.update(
            (doc_id, *paragraph, *counts)
            for paragraph, counts in zip(paragraphs, paragraph_counts)
        )
    result_df = queries.paragraph_token_counts(spark, data_dir).where(
        "section IS NOT NULL"
    )
    assert (
        row_multiset(
            result_df, "doc_id", "section", "start", "end", "n_tokens", "n_crossing"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "expected"), [("first", (1, 0, 1)), ("largest_overlap", (0, 0, 2))]
)
def test_fields_are_concatenated_before_tokenization(spark, ranks_path, rule, expected):
    docs_df = make_df(
        spark,
        "doc_id long, title string, lead string, text string",
        [(1, "He", None, "llo world")],
    )
    counts_df = count_field_tokens(
        docs_df, ["title", "lead", "text"], ranks_path, separator="", rule=rule
    )
    assert row_multiset(counts_df, "name", "n_tokens", "n_crossing") == Counter(
        zip(("title", "lead", "text"), expected, (1, 0, 1))
    )


def test_clips_invalid_sections_and_reports_unattributed_tokens(spark, ranks_path):
    sections = F.expr(
        "array(('b', 5, 13), ('a', -5, 7), NULL, ('c', NULL, 2), ('d', 50, 40))"
    )
    counts_df = count_tokens(
        make_corpus(spark, [make_doc(1, "one two three four")]), ranks_path, sections
    )
    assert row_multiset(
        counts_df, "section", "name", "start", "end", "n_tokens"
    ) == Counter(
        [
            (0, "a", 0, 7, 2),
            (1, "b", 7, 13, 1),
            (2, "d", 18, 18, 0),
            (None, None, None, None, 1),
        ]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, ranks_path, offsets_of, rows):
    first_sections_df = count_tokens(make_corpus(spark, rows), ranks_path).where(
        "coalesce(section, 0) = 0"
    )
    assert row_multiset(first_sections_df, "doc_id", "doc_tokens") == Counter(
        (doc_id, len(offsets_of(text))) for doc_id, text, *_ in rows
    )
