"""Tests for the Jaccard join, checked against a reference that computes exact shingle-set intersections."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cnvlake.llm import jaccard, queries
from cnvlake.llm.minhash import Similarity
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


def reference_join(rows):
    tokenized = [(text or "").lower().split() for _, text, *_ in rows]
    shingle_sets = [
        {tuple(tokens[pos : pos + 5]) for pos in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    neighbours = []
    for shingles in shingle_sets:
        overlap_counts = Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        )
        neighbours.append(
            {
                j
                for j, n in overlap_counts.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[j]) - n)
            }
        )
    result = Counter()
    for i, (doc_id, *_) in enumerate(rows):
        component = {i}
        while (
            expanded := set().union(*(neighbours[member] for member in component))
        ) != component:
            component = expanded
        class_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        result[doc_id, class_id, len(component), len(neighbours[i]) - 1] += 1
    return result


def make_numbered_docs(texts):
    return [make_doc(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(texts)]


def test_join_matches_reference_on_dataset(spark, data_dir):
    assert row_multiset(queries.jaccard_join(spark, data_dir)) == reference_join(
        list(read_texts(data_dir).items())
    )


def test_join_handles_clusters_chains_borderline_pairs_and_edge_cases(
    spark, no_broadcasts
):
    cluster_words = words(1, 200)
    chain_words = words(2, 400)
    base = words(3, 104)
    footer = words(4, 60)
    texts = [apply_random_edits(cluster_words, seed, seed % 7) for seed in range(120)]
    texts += [chain_words[start : start + 150] for start in range(0, 250, 10)]
    # Sharing 80 of 100 shingles exactly meets the threshold; 63 of 80 falls just below it.
    texts += [base, base[:84], base[:67], ["Two", "words"], ["two\n", "WORDS"], ["two"]]
    texts += [words(seed, 15) + footer for seed in range(10, 50)]
    rows = make_numbered_docs(texts) + EDGE_CASE_DOCS
    assert row_multiset(
        jaccard.jaccard_join(make_corpus(spark, rows), block_nodes=16)
    ) == reference_join(rows)


def test_links_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    captured_tiles, make_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: captured_tiles.append(make_tiles(*args)) or captured_tiles[0],
    )
    rows = make_numbered_docs([*words(1, 400), f"visitor{i}"] for i in range(600))
    assert row_multiset(
        jaccard.jaccard_join(make_corpus(spark, rows), block_nodes=16),
        "class_id",
        "n_links",
    ) == {(0, 599): 600}
    assert captured_tiles[0].count() < 3 * len(rows)


def test_deduplication_keeps_one_row_per_class_and_all_columns(spark):
    original = words(1, 200)
    duplicates = make_numbered_docs(
        [apply_random_edits(original, 1, 1), original, original]
    )
    docs_df = make_corpus(
        spark, [*duplicates, make_doc(None, " ".join(original)), *EDGE_CASE_DOCS]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and row_multiset(
        deduplicated_df
    ) <= row_multiset(docs_df)
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (n,) for n in (0, 9001, None, 9004, 9005, 9005, -(2**63), 2**63 - 1, 9006)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert jaccard.jaccard_join(make_corpus(spark, [])).collect() == []


def test_bayesian_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = Similarity()
    for seed in range(200):
        texts = [make_prose(seed, length) for length in (104, 84, 40)]
        _, sketches = similarity.summaries(*similarity.shingle_sets(pa.array(texts)))
        assert similarity.plausible(sketches, 0, np.array([1, 2])).tolist() == [1]


def test_posterior_matches_beta_tail_probability():
    assert Similarity().posterior(10)[[0, 10]] == pytest.approx(
        [0.2**11, 1 - 0.8**11], rel=0.01
    )
