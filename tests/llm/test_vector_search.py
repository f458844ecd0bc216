"""Test exact and approximate vector search against a brute-force reference."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cnvlake.llm import neighbours, queries, top_k
from cnvlake.llm.cross_polytope import CrossPolytopeTables, hadamard
from cnvlake.llm.neighbours import nearest_neighbours
from cnvlake.llm.table_tuning import (
    PAIRS_PER_SHUFFLED_ROW,
    TuningSample,
    find_cheapest_config,
)
from cnvlake.llm.top_k import exact_top_k, quantize_embeddings
from tests.builders import row_multiset, make_df, explain_plan
from tests.comparison import assert_same_rows
from tests.llm.corpora import read_rows, with_colliding_columns

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def vectors(spark, rows, element_type="double"):
    return with_colliding_columns(
        make_df(
            spark, f"vec_id long, embedding array<{element_type}>", rows
        ).repartition(3)
    )


def reference_search(rows, k, every=1):
    results = Counter()
    for query_id, query in (row for row in rows if row[0] % every == 0):
        scores = {}
        for vec_id, vector in (row for row in rows if row[0] != query_id):
            scores[vec_id] = 0
            for x, y in zip(query, vector):
                scores[vec_id] += x * y
            scores[vec_id] = max(min(scores[vec_id], 2**63 - 1), -(2**63))
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda hit_id: (-scores[hit_id], hit_id))[:k], start=1
        ):
            results[query_id, rank, vec_id, scores[vec_id]] += 1
    return results


def recall(actual, expected):
    """Return the fraction of expected pairs that were retrieved with exactly the expected score."""
    actual, expected = (
        {(query, vec_id, score) for query, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def make_clustered_vectors(count, n_clusters, spread):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n_clusters, 32))[rng.integers(n_clusters, size=count)]
    points += rng.normal(scale=spread, size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_exact_search_on_dataset_matches_reference_sql(spark, data_dir, corpus_sql):
    result = queries.exact_top_k(spark, data_dir)
    assert_same_rows(result, corpus_sql(queries.HIGHEST_INNER_PRODUCTS_SQL))
    assert "WindowGroupLimit" in explain_plan(
        result
    ) and "NestedLoopJoin" not in explain_plan(result)


@pytest.mark.parametrize(("slices", "k"), [(2, 5), (3, 250), (9, 1)])
def test_exact_search_with_many_ties_tiles_and_negative_cutoffs(spark, slices, k):
    rows = list(
        enumerate(
            np.random.default_rng(k).integers(-3, 4, (200, 6)).tolist()
            + [[3, 3, 0, 0, 1, 1]] * 100
        )
    )
    df = vectors(spark, rows, "int")
    actual = exact_top_k(df.where("vec_id % 3 = 0"), df, k, slices, block_values=6 * 40)
    assert row_multiset(actual) == reference_search(rows, k, every=3)


def test_cutoff_prunes_most_lists_before_rescoring(spark, monkeypatch):
    rescored, search = [], top_k.search_tiles
    monkeypatch.setattr(
        top_k,
        "search_tiles",
        lambda lists, *args: rescored.append(lists) or search(lists, *args),
    )
    rows = list(
        enumerate(np.random.default_rng(0).integers(-64, 64, (1200, 8)).tolist())
    )
    df = vectors(spark, rows, "int")
    actual = exact_top_k(df.where("vec_id % 10 = 0"), df, 20, block_values=8 * 100)
    assert row_multiset(actual) == reference_search(rows, 20, every=10)
    assert 0 < rescored[0].count() < 0.05 * 120 * 12


@pytest.mark.parametrize("k", [2, 20])
def test_exact_search_handles_edge_case_vectors(spark, k):
    valid = [
        (0, [0.5, -0.01]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [1.0, 2.0, 3.0]),
        (-4, [1e8, 0.3]),
        (5, [-1e12, 1.0]),
    ]
    df = quantize_embeddings(vectors(spark, valid * 2 + INVALID_VECTORS), 64)
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid
    ]
    assert row_multiset(exact_top_k(df, df, k)) == reference_search(quantized, k)


def test_approximate_search_on_dataset_reaches_90_percent_recall(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(data_dir, "embeddings")
    ]
    actual = row_multiset(queries.nearest_neighbours(spark, data_dir))
    expected = reference_search(rows, 20, every=20)
    assert actual.total() == expected.total() and recall(actual, expected) >= 0.9


def test_recall_holds_beyond_tuning_sample_with_unequal_norms_and_bucket_skew(
    spark, no_broadcasts
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1400, 24)) * rng.lognormal(sigma=0.4, size=(1400, 1))
    rows = list(enumerate(points.tolist() + [points[1].tolist()] * 100))
    df = vectors(spark, rows)
    actual = nearest_neighbours(
        df.where("vec_id % 10 = 0"), df, 10, tables=4, trial_queries=50, bucket_rows=8
    )
    assert recall(row_multiset(actual), reference_search(rows, 10, every=10)) >= 0.9


def test_clustered_vectors_need_few_hash_tables_and_comparisons(spark, monkeypatch):
    captured, search = [], neighbours.search_tiles
    monkeypatch.setattr(
        neighbours,
        "search_tiles",
        lambda *args: captured.extend(args[:2]) or search(*args),
    )
    points = make_clustered_vectors(6000, 150, 0.2)
    df = vectors(spark, list(enumerate(points.tolist())))
    actual = row_multiset(
        nearest_neighbours(df.where("vec_id % 20 = 0"), df, 10, trial_queries=60)
    )
    expected = {
        (query, vec_id)
        for query in range(0, 6000, 20)
        for vec_id in np.argsort(-points @ points[query])[1:11]
    }
    assert len(
        expected & {(query, vec_id) for query, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    probe_counts, index_counts = (
        row_multiset(side.select("cell")) for side in captured
    )
    assert (
        sum(probe_counts[cell] * index_counts[cell] for cell in probe_counts)
        < 0.1 * 300 * 6000
    )
    assert probe_counts.total() + index_counts.total() < 3 * 6000


@pytest.mark.parametrize(
    ("spread", "query_count"), [(0.3, 50), (1.0, 50), (1.0, 50_000)]
)
def test_tuned_config_matches_estimates_and_costs_no_more_than_grid_search(
    spread, query_count
):
    points = make_clustered_vectors(1000, 40, spread)
    nearest = np.argsort(-points[:25] @ points.T)[:, 1:6]

    def evaluate_config(buckets, tables, probes):
        index = CrossPolytopeTables(32, buckets, tables)
        point_cells = index.cells(points)
        collisions = np.array(
            [
                np.isin(point_cells, cells).sum(axis=1)
                for cells in index.cells(points[:25], probes)
            ]
        )
        cost = (
            PAIRS_PER_SHUFFLED_ROW * tables * (1000 + query_count * probes)
            + collisions.mean() * query_count * 1000
        )
        return (
            cost,
            (np.take_along_axis(collisions, nearest, 1) > 0).mean(),
            collisions.mean(),
        )

    sample = TuningSample(
        points[:25], points[nearest.ravel()], np.arange(25).repeat(5), points
    )
    best = find_cheapest_config(sample, query_count, 1000, 1, 6, 0.95)
    measured = evaluate_config(best.buckets, best.tables, best.probes)
    assert (
        measured == pytest.approx((best.cost, best.recall, best.scored_share))
        and best.recall >= 0.95
    )
    grid = [
        evaluate_config(*config)
        for config in product((128, 256, 512), (1, 2, 4, 6), (1, 2, 4, 7, 13, 128))
    ]
    assert measured[0] <= min(
        cost for cost, config_recall, _ in grid if config_recall >= 0.95
    )


def test_approximate_search_returns_all_valid_pairs_for_small_edge_case_input(spark):
    valid = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.1, 0.2, 0.3]),
        (4, [1e-200]),
    ]
    df = vectors(spark, valid * 2 + INVALID_VECTORS + [(5, [0.0, -0.0]), (6, [])])
    assert row_multiset(nearest_neighbours(df, df, 20)) == reference_search(valid, 20)


def test_empty_input_returns_no_results(spark):
    empty_df = vectors(spark, [], "int")
    assert (
        exact_top_k(empty_df, empty_df, 3).collect()
        == nearest_neighbours(empty_df, empty_df, 3).collect()
        == []
    )


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)).tolist() == expected


def test_probes_include_primary_bucket_and_can_cover_all_buckets():
    index = CrossPolytopeTables(10, 500, tables=1)
    points = np.random.default_rng(0).normal(size=(20, 10))
    assert (index.cells(points, 7) == index.cells(3 * points)).any(axis=1).all()
    assert (np.sort(index.cells(points, index.buckets)) == np.arange(512)).all()


def test_adding_hash_tables_does_not_change_earlier_tables():
    points = np.random.default_rng(0).normal(size=(20, 10))
    prefix_cells, all_cells = (
        CrossPolytopeTables(10, 500, tables).cells(points) for tables in (3, 12)
    )
    assert (prefix_cells == all_cells[:, :3]).all()
