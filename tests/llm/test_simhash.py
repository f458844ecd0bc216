"""Test SimHash grouping against per-bit majority voting and brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cnvlake.llm import queries
from cnvlake.llm.hamming_trie import Tries
from cnvlake.llm.simhash import (
    drop_simhash_duplicates,
    build_fingerprint_edges,
    find_candidate_run_pairs,
    simhash_components,
)
from cnvlake.operators.components import connected_components
from tests.builders import row_multiset, make_df
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus,
    make_doc,
    apply_random_edits,
    make_prose,
    read_texts,
    words,
)


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        tokens[start : start + 4]
        for start in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for root in range(len(values)):
        queue = [root] if labels[root] < 0 else []
        for node in queue:
            neighbors = np.flatnonzero(
                (np.bitwise_count(values ^ values[node]) <= max_distance) & (labels < 0)
            )
            labels[neighbors] = root
            queue.extend(neighbors)
    return labels.tolist()


def reference_components(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_groups(fingerprints)
    return Counter(
        (row[0], f"{fingerprint:016x}", rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    )


def make_skewed_fingerprints(seed, size):
    """Return distinct unsigned fingerprints: random values, long bit-flip chains and a cluster with one 32-bit prefix."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(size):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        clustered_value = 0xABCDEF12 << 32 | sum(
            1 << bit for bit in rng.sample(range(32), 7)
        )
        values += [rng.getrandbits(64), rng.choice(values) ^ flip_mask, clustered_value]
    return sorted(set(values))


def test_components_match_brute_force_on_dataset_with_edge_cases(
    spark, data_dir, tmp_path
):
    original = words("original", 400)
    rows = [make_doc(*row) for row in read_texts(data_dir).items()] + EDGE_CASE_DOCS
    rows += [
        make_doc(20_000 + seed, " ".join(apply_random_edits(original, seed, seed % 9)))
        for seed in range(40)
    ]
    short_texts = [
        "One",
        "one\x0btwo",
        "ONE\x0cTWO ",
        "a b c",
        "a b c d",
        "a b",
        "É",
        "é",
        "x y z w v",
        "\x1c\x85",
    ]
    rows += [make_doc(30_000 + i, text) for i, text in enumerate(short_texts)]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = reference_components(rows)
    assert row_multiset(queries.simhash_dedup(spark, str(tmp_path))) == expected
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component in expected
                if component == 20_000
            }
        )
        > 5
    )


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_self_join_matches_brute_force(budget):
    trie_values = [
        make_skewed_fingerprints(1, 500),
        [5],
        make_skewed_fingerprints(2, 40),
    ]
    bounds = np.cumsum([0, *map(len, trie_values)])
    tries = Tries(
        np.array(
            [value for values in trie_values for value in values[::-1]], np.uint64
        ).view(np.int64),
        bounds,
    )
    expected = [
        start + root
        for start, values in zip(bounds, trie_values)
        for root in reference_groups(values, budget)
    ]
    assert tries.self_join(budget).tolist() == expected


@pytest.mark.parametrize("bits", [63, 14], ids=["strangers", "crowd"])
def test_trie_self_join_prunes_nearly_all_pairs(bits):
    values = np.unique(np.random.default_rng(0).integers(0, 2**bits, 30_000))
    tries = Tries(values, np.array([0, len(values)]))
    tries.self_join(2)
    assert tries.visited < len(values) ** 2 / 50


@pytest.mark.parametrize(
    ("planned", "subtree_leaves"),
    [(900, 25), (10**9, 10_000)],
    ids=["split", "many tries"],
)
def test_edges_preserve_connectivity_across_tasks(
    spark, small_tasks, no_broadcasts, planned, subtree_leaves
):
    values = make_skewed_fingerprints(3, 300)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    edges_df = build_fingerprint_edges(
        make_df(spark, "fingerprint long", zip(signed_values)),
        planned,
        4,
        subtree_leaves,
    )
    labels = dict(connected_components(edges_df).collect())
    pairs = {
        (labels.get(value, value), root)
        for value, root in zip(signed_values, reference_groups(values))
    }
    assert (
        len(pairs)
        == len({label for label, _ in pairs})
        == len({root for _, root in pairs})
    )


def test_candidate_run_pairs_match_brute_force(spark):
    rng, runs = np.random.default_rng(0), []
    for subtree, n_runs in enumerate([1, 8, 9, 600]):
        leaves = np.sort(rng.integers(-(2**63), 2**63, 3 * n_runs)).reshape(n_runs, 3)
        common_bits = zip(
            np.bitwise_and.reduce(leaves, 1).tolist(),
            np.bitwise_and.reduce(~leaves, 1).tolist(),
        )
        runs += [(subtree, 7 * i, *masks) for i, masks in enumerate(common_bits)]
    expected = Counter(
        (subtree, run, *other[1:])
        for subtree, run, ones, zeros in runs
        for other in runs
        if other[0] == subtree
        and ((ones & other[3] | zeros & other[2]) % 2**64).bit_count() <= 4
    )
    assert (
        row_multiset(
            find_candidate_run_pairs(
                make_df(spark, "subtree long, run long, ones long, zeros long", runs), 4
            )
        )
        == expected
    )
    assert len(runs) < len(expected) < 600**2 / 2


def test_deduplication_keeps_one_doc_id_per_component(spark, no_broadcasts):
    text = make_prose("copied", 300)
    expected = [
        make_doc(1, text),
        make_doc(5, make_prose("other", 300)),
        *[make_doc(6, make_prose("twice", 50))] * 2,
        make_doc(7, None),
    ]
    duplicates = [
        make_doc(None, text),
        make_doc(8, ""),
        *(make_doc(doc_id, text.replace(" ", "\n ")) for doc_id in range(10, 300)),
    ]
    assert row_multiset(
        drop_simhash_duplicates(make_corpus(spark, expected + duplicates))
    ) == row_multiset(make_corpus(spark, expected))


def test_empty_corpus_has_no_components(spark):
    assert simhash_components(make_corpus(spark, [])).collect() == []
