"""Test substring deduplication against brute-force window search, quadratic chaining and full edit distance."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from cnvlake.llm import chaining, hidden_sources, queries, seed_index
from cnvlake.llm.bloom import BloomFilter
from cnvlake.llm.chaining import GAP_COST, Match, PassageConfig, chain_scores
from cnvlake.llm.passages import find_passages, remove_passages
from cnvlake.llm.seed_index import ShuffleConfig, find_first_occurrence_runs
from tests.builders import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus,
    make_doc,
    apply_random_edits,
    make_prose,
    read_texts,
    words,
)


def edit_distance(query, target, anywhere=False):
    target, offsets = np.array(target), np.arange(len(target) + 1)
    row = 0 * offsets if anywhere else offsets
    for word in query:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (target != word))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min() if anywhere else row[-1]


def check_covered_words(passages_df, texts):
    """Assert that all passages are valid and no window is uncovered in two documents; return the coverage masks."""
    texts = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    coverage = {doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()}
    for (
        doc_id,
        start,
        end,
        source,
        source_start,
        source_end,
        edits,
    ) in passages_df.collect():
        assert source < doc_id and end - start >= max(50, 5 * edits)
        copy = texts[doc_id][start:end]
        original = texts[source][source_start:source_end]
        assert len(copy) == end - start and (
            copy == original or edit_distance(copy, original) <= edits
        )
        coverage[doc_id][start:end] = True
    docs_by_window = defaultdict(set)
    for doc_id, text in texts.items():
        for start in range(len(text) - 49):
            if not coverage[doc_id][start : start + 50].all():
                docs_by_window[hash(tuple(text[start : start + 50]))].add(doc_id)
    assert all(len(doc_ids) == 1 for doc_ids in docs_by_window.values())
    return coverage


def compute_coverage(spark, texts, config=PassageConfig()):
    texts = dict(enumerate(map(" ".join, texts)))
    return check_covered_words(
        find_passages(
            make_corpus(spark, [make_doc(*row) for row in texts.items()]), config
        ),
        texts,
    )


def replaced(passage, positions):
    """Return a deliberately corrupted copy of the passage, with synthetic words at the given positions."""
    return [f"changed{i}" if i in positions else word for i, word in enumerate(passage)]


def find_fuzzy_windows(texts):
    """Yield (doc_id, start) for 50-word windows, at stride 25, within 10 edits of a span of an earlier text.

    Uses full dynamic programming, skipping a text only if it shares too few words or 4-grams with the window to match.
    """
    docs_by_seed, vocabularies = defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        seeds = list(zip(text, text[1:], text[2:], text[3:]))
        for start in range(0, len(text) - 49, 25):
            window = text[start : start + 50]
            seed_hits = Counter(
                source
                for seed in seeds[start : start + 47]
                for source in docs_by_seed[seed]
            )
            candidates = (
                d
                for d in seed_hits
                if seed_hits[d] >= 7
                and sum(word in vocabularies[d] for word in window) >= 40
            )
            if any(
                edit_distance(window, texts[source], anywhere=True) <= 10
                for source in candidates
            ):
                yield doc_id, start
        vocabularies[doc_id] = set(text)
        for seed in seeds:
            docs_by_seed[seed].add(doc_id)


def test_no_duplicate_windows_remain_in_dataset(spark, data_dir):
    coverage = check_covered_words(
        queries.substring_dedup(spark, data_dir), read_texts(data_dir)
    )
    assert 0 < sum(mask.any() for mask in coverage.values()) < len(coverage) / 3


def test_recall_against_brute_force_alignment_on_dataset_with_edited_quotes(
    spark, data_dir
):
    rng = random.Random(0)
    texts = [text.lower().split() for _, text in sorted(read_texts(data_dir).items())]
    n_original = len(texts)
    for seed, source in enumerate(
        rng.sample([text for text in texts if len(text) > 150], 200)
    ):
        start, size = rng.randrange(len(source) - 120), rng.randrange(55, 120)
        texts.append(
            apply_random_edits(
                source[start : start + size], seed, size // rng.choice([5, 7, 10])
            )
        )
    coverage = compute_coverage(spark, texts)
    ground_truth = list(find_fuzzy_windows(dict(enumerate(texts))))
    for is_synthetic in (False, True):
        coverage_ratios = [
            coverage[d][start : start + 50].mean()
            for d, start in ground_truth
            if (d >= n_original) == is_synthetic
        ]
        assert len(coverage_ratios) > 200 and np.mean(coverage_ratios) >= 0.9


def test_finds_passages_with_20_percent_contiguous_edits(spark):
    texts = []
    for size, relative_start, edit_type in product(
        (50, 100, 250), (0.15, 0.4, 0.7), ("replaced", "inserted", "deleted")
    ):
        passage, start, n_edits = (
            words(f"{size} {relative_start} {edit_type}", size),
            int(size * relative_start),
            size // 5,
        )
        prefix = passage[:start]
        suffix = passage[start + n_edits :]
        new_words = [f"new{len(texts)}x{n}" for n in range(n_edits)]
        source = {
            "replaced": passage,
            "inserted": prefix + suffix,
            "deleted": prefix + new_words + passage[start:],
        }[edit_type]
        texts += [
            source,
            passage if edit_type == "deleted" else prefix + new_words + suffix,
        ]
    coverage_ratios = [mask.mean() for mask in compute_coverage(spark, texts).values()]
    assert max(coverage_ratios[::2]) == 0 and min(coverage_ratios[1::2]) >= 0.65
    assert all(coverage_ratios[2 * i + 1] == 1 for i in range(27) if i // 3 % 3 == 1)


def test_finds_edited_reordered_and_frequent_passages(
    spark, small_tasks, no_broadcasts
):
    first = words("first", 200)
    second = words("second", 80)
    notice = words("notice", 51)
    texts = [
        first + second,
        second + words(1, 100) + apply_random_edits(first, 1, 14),
        first[:45] + words(2, 100),
        words(3, 300),
    ]
    texts += [
        words(seed, 30) + notice + words(-seed - 100, 30) for seed in range(10, 70)
    ]
    coverage = compute_coverage(spark, texts)
    assert (
        coverage[1][:80].all()
        and not coverage[1][85:175].any()
        and coverage[1][180:].mean() > 0.9
    )
    assert not any(coverage[clean_id].any() for clean_id in (0, 2, 3, 4))
    assert all(coverage[doc_id][30:81].all() for doc_id in range(5, len(texts)))


def test_finds_passages_with_evenly_spaced_edits(spark):
    cases = [
        (words(f"{size} by {step}", size), step)
        for size in (50, 100, 300)
        for step in (5, 6, 7)
    ]
    copies = [
        replaced(passage, range(2, len(passage) - 2, step)) for passage, step in cases
    ]
    coverage = compute_coverage(spark, [passage for passage, _ in cases] + copies)
    assert [mask.mean() for mask in coverage.values()] == [0] * len(cases) + [1] * len(
        cases
    )


def test_finds_short_passages_with_up_to_20_percent_random_edits(spark):
    rng, texts = random.Random(0), []
    for size, percent, _ in product((50, 60, 100), (10, 15, 20), range(10)):
        passage = words(rng.random(), size)
        texts += [
            passage,
            replaced(passage, rng.sample(range(3, size - 3), size * percent // 100)),
        ]
    coverage_ratios = [mask.mean() for mask in compute_coverage(spark, texts).values()]
    assert max(coverage_ratios[::2]) == 0 and min(coverage_ratios[1::2]) > 0.8


def test_finds_edited_copy_of_periodic_text(spark):
    sources = [["ha"] * 130, ["tick", "tock"] * 65]
    coverage = compute_coverage(
        spark, sources + [replaced(source, range(4, 126, 7)) for source in sources]
    )
    assert [mask.mean() > 0.95 for mask in coverage.values()] == [
        False,
        False,
        True,
        True,
    ]


def test_finds_copy_longer_than_its_source(spark):
    source = words("short", 45)
    copy = [
        word
        for start in range(0, 45, 5)
        for word in (f"inserted{start}", *source[start : start + 5])
    ][1:]
    assert compute_coverage(spark, [source, copy])[1].all()


def test_finds_passage_when_all_seeds_occur_in_earlier_fragments(spark):
    passage = words("shared", 60)
    fragments = [
        passage[start : start + 30] + words(start, 40) for start in range(0, 40, 10)
    ]
    coverage = compute_coverage(
        spark,
        [
            *fragments,
            passage,
            passage,
            ["ha"] * 500,
            ["ha"] * 400,
            ["a", "b", "c"] * 90,
        ],
    )
    assert [mask.mean() for mask in coverage.values()] == [0, 0, 0, 0, 0, 1, 0, 1, 0]


@pytest.mark.parametrize(("size", "times"), [(30, 1), (45, 12)])
def test_finds_edited_copy_when_earlier_fragments_hide_source(spark, size, times):
    passage = words("shared", 60)
    starts = list(range(0, 61 - size, 5)) * times
    fragments = [
        passage[start : start + size] + words(i, 40) for i, start in enumerate(starts)
    ]
    coverage = compute_coverage(
        spark,
        [
            *fragments,
            passage,
            replaced(passage, [30]),
            replaced(passage, range(2, 60, 5)),
        ],
    )
    assert [mask.mean() for mask in coverage.values()] == [0] * len(fragments) + [
        0,
        1,
        1,
    ]


def test_finds_source_hidden_by_other_hidden_sources(spark):
    passage = words("shared", 60)
    partial_matches = [
        words("before", 30) + passage[:35],
        passage[25:] + words("after", 30),
    ]
    excerpts = [
        text[start : start + 30]
        for text in partial_matches
        for start in range(0, 50, 10)
    ]
    fragments = [excerpt + words(i, 40) for i, excerpt in enumerate(excerpts)]
    coverage = compute_coverage(
        spark, [*fragments, *partial_matches, passage, replaced(passage, [30])]
    )
    assert [mask.mean() for mask in coverage.values()] == [0] * (len(fragments) + 3) + [
        1
    ]


def test_exhaustive_search_finds_copy_with_all_seeds_in_one_earlier_fragment(spark):
    passage = words("shared", 52)
    texts = [passage[:12] + words(1, 40), passage, replaced(passage, range(12, 52, 4))]
    assert [
        mask.mean()
        for mask in compute_coverage(
            spark, texts, PassageConfig(exhaustive=True)
        ).values()
    ] == [0, 0, 1]


def test_boilerplate_sentences_produce_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    sentences = [words(i, 10) for i in range(400)]
    pair_dfs = []
    sentence_ids_by_doc = [rng.sample(range(400), 10) for _ in range(1000)]
    original_fn = hidden_sources.with_all_holders
    monkeypatch.setattr(
        hidden_sources,
        "with_all_holders",
        lambda *args: pair_dfs.append(original_fn(*args)) or pair_dfs[-1],
    )
    compute_coverage(
        spark,
        [
            [word for i in sentence_ids for word in sentences[i]]
            for sentence_ids in sentence_ids_by_doc
        ],
    )
    n_shared_sentence_pairs = sum(
        count * (count - 1) // 2
        for count in Counter(sum(sentence_ids_by_doc, [])).values()
    )
    assert pair_dfs[0].count() < n_shared_sentence_pairs / 20


def test_salted_multistage_shuffle_finds_first_occurrences_with_balanced_buckets(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 2**63, 20_000, np.uint64)[
        rng.integers(20_000, size=(600, 60))
    ]
    seeds[:, ::3] = 7

    def extract_seeds(batch):
        ids = batch["doc_id"].to_numpy()
        return ids.repeat(60), np.tile(np.arange(60), len(ids)), seeds[ids].ravel()

    shuffle_inputs = []
    original_fn = seed_index.map_groups
    monkeypatch.setattr(
        seed_index,
        "map_groups",
        lambda df, *args: shuffle_inputs.append(df) or original_fn(df, *args),
    )
    docs_df = make_corpus(spark, [make_doc(i, "x" * 100) for i in range(600)]).select(
        "doc_id", "text"
    )
    actual = find_first_occurrence_runs(
        docs_df, 60_000, extract_seeds, 63, ShuffleConfig(bucket_bytes=3000, fan_out=5)
    ).collect()
    first_occurrences = {}
    docs_by_seed = defaultdict(set)
    for location, seed in np.ndenumerate(seeds):
        first_occurrences.setdefault(seed, location)
        docs_by_seed[seed].add(location[0])
    expected = [
        (*location, *first_occurrences[seed])
        for location, seed in np.ndenumerate(seeds)
        if len(docs_by_seed[seed]) > 1
    ]
    runs = [(doc_id, *run) for doc_id, fields in actual for run in zip(*fields)]
    assert (
        sorted(
            (d, x + n, source, y + n)
            for d, source, x, y, span in runs
            for n in range(span + 1)
        )
        == expected
    )
    bucket_sizes = [
        size for _, size in shuffle_inputs[1].groupBy("bucket").sum("size").collect()
    ]
    assert len(shuffle_inputs) == 4 and max(bucket_sizes) < 2 * np.median(bucket_sizes)


@pytest.mark.parametrize(("limit", "passing"), [("16m", (0, 0.01)), ("0", (1, 1))])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, configure, limit, passing
):
    configure("spark.cnvlake.maxBroadcastSize", limit)
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    hits = BloomFilter(hashes_df.where("id < 5000"), "hash", 5000).may_hold(
        hashes_df.toArrow()["hash"].to_numpy()
    )
    assert hits[:5000].all() and passing[0] <= hits[5000:].mean() <= passing[1]


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices(range(4), k=rng.randrange(80)) for _ in range(2))
        assert chaining.edit_distance(left, right) == edit_distance(left, right)


def test_remove_passages_keeps_first_occurrence_and_all_rows(spark):
    passage = make_prose("shared", 60)
    rows = [make_doc(1, passage), make_doc(None, passage), *EDGE_CASE_DOCS]
    result_df = remove_passages(
        make_corpus(
            spark, [*rows, *[make_doc(2, f" Before it {passage}\nafter it.")] * 2]
        )
    )
    assert row_multiset(result_df) == row_multiset(
        make_corpus(spark, [*rows, *[make_doc(2, " Before it after it.")] * 2])
    )


def test_empty_corpus_has_no_passages(spark):
    assert row_multiset(find_passages(make_corpus(spark, []))) == Counter()


@pytest.mark.parametrize("seed", range(5))
def test_fenwick_chain_scores_match_quadratic_reference(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(rng.randrange(900), rng.randrange(900), rng.randrange(20))
        for _ in range(150)
    )
    expected = []
    for x, y, span in matches:
        predecessor_scores = [
            score - GAP_COST * (x - prev.x + y - prev.y - 2 * prev.span)
            for prev, score in zip(matches, expected)
            if prev.x + prev.span < x and prev.y + prev.span < y
        ]
        expected.append(span + 7 + max([0, *predecessor_scores]))
    assert chain_scores(matches, 7)[0] == pytest.approx(expected)
