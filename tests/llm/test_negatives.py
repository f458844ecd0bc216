"""Tests for hard-negative mining, checked against a brute-force ranking of all rows for each anchor."""

import math
from collections import Counter

import numpy as np
import pytest

from cnvlake.llm.cover_tree import CoverTree, TopKBuffer
from cnvlake.llm.negatives import MiningConfig, mine_hard_negatives
from cnvlake.llm.top_k import quantize_embeddings
from tests.builders import row_multiset, make_df, explain_plan
from tests.llm.corpora import read_rows, with_colliding_columns


def make_labelled_df(spark, rows, element_type="long"):
    df = make_df(
        spark, f"vec_id long, embedding array<{element_type}>, label int", rows
    ).repartition(3)
    return with_colliding_columns(df).selectExpr("*", "1 AS windows")


def reference_mine_negatives(rows, anchor_stride=1, mining=MiningConfig()):
    triples = Counter()
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (
                -max(
                    min(sum(x * y for x, y in zip(anchor, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in rows
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][: mining.positives]:
            low, high = (
                mining.lowest_percent * positive_score,
                mining.highest_percent * positive_score,
            )
            hard_negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label and low <= -100 * score <= high
            ]
            for rank, (negative_id, negative_score) in enumerate(
                hard_negatives[: mining.negatives], start=1
            ):
                triples[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return triples


def make_clustered_vectors(seed, count, dim):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim)) * rng.uniform(50, 300, (12, 1))
    return (
        centres[rng.integers(12, size=count)] + rng.normal(scale=25, size=(count, dim))
    ).astype(np.int64)


def test_mining_matches_reference_on_dataset(spark, data_dir):
    embeddings_df = quantize_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), 256
    )
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]], row["label"])
        for row in read_rows(data_dir, "embeddings")
    ]
    triples_df = mine_hard_negatives(
        embeddings_df.where("vec_id % 20 = 0"), embeddings_df
    )
    expected = reference_mine_negatives(rows, 20)
    assert expected and row_multiset(triples_df) == expected
    assert "WindowGroupLimit" in explain_plan(
        triples_df
    ) and "NestedLoopJoin" not in explain_plan(triples_df)


@pytest.mark.parametrize("mining", [MiningConfig(), MiningConfig(2, 40, 0, 95)])
def test_mining_handles_ties_and_skewed_labels_and_vectors_across_tiles(
    spark, no_broadcasts, mining
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (400, 4)).tolist() + [[3, 3, 0, 1]] * 200
    labels = rng.choice([0, 0, 0, 1, 2, 3], len(vectors)).tolist()
    rows = [
        *zip(range(len(vectors)), vectors, labels),
        (700, [1, 1, 1, 1], 9),
        (701, [1, 2, 1, 1], 9),
    ]
    embeddings_df = make_labelled_df(spark, rows)
    triples_df = mine_hard_negatives(
        embeddings_df.where("vec_id % 7 = 0"),
        embeddings_df,
        mining,
        block_values=4 * 70,
    )
    assert row_multiset(triples_df) == reference_mine_negatives(rows, 7, mining)


def test_mining_handles_edge_cases(spark):
    vectors = [
        [0.5, -0.01],
        [0.0, 0.0],
        [],
        [1.0, 2.0, 3.0],
        [1e8, 0.3],
        [-1e12, 1.0],
        [9e7],
        [0.45],
        [-1.0, -1.0],
    ]
    valid_rows = [
        (2 * i + label, vector, label)
        for i, vector in enumerate(vectors)
        for label in (0, 1)
    ]
    invalid_rows = [
        (50, None, 0),
        (51, [1.0, None], 0),
        (52, [math.nan], 1),
        (53, [math.inf], 1),
        (None, [0.5], 1),
    ]
    embeddings_df = quantize_embeddings(
        make_labelled_df(
            spark, valid_rows * 2 + invalid_rows + [(54, [0.5], None)], "double"
        ),
        256,
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    assert row_multiset(
        mine_hard_negatives(embeddings_df, embeddings_df)
    ) == reference_mine_negatives(quantized_rows)


def test_empty_tables_return_no_triples(spark):
    empty_df = make_labelled_df(spark, [])
    assert mine_hard_negatives(empty_df, empty_df).collect() == []


def test_cover_tree_stores_each_row_once_within_ancestor_radii():
    tree = CoverTree(
        np.vstack(
            [
                make_clustered_vectors(0, 3000, 5),
                np.full((100, 5), 7),
                np.zeros((30, 5), np.int64),
            ]
        )
    )

    def check_subtree(node, parent_radius):
        rows = node.leaves.tolist()
        for centre, radius, child in zip(node.centres, node.radii, node.children):
            subtree_rows = check_subtree(child, radius)
            assert centre in subtree_rows and radius < parent_radius
            assert (
                tree.points[subtree_rows] @ tree.points[centre] >= math.cos(radius)
            ).all()
            rows += subtree_rows
        return rows

    assert sorted(check_subtree(tree.root, math.inf)) == list(range(3130))
    assert np.allclose(np.linalg.norm(tree.points, axis=1), 1)


def test_cover_tree_search_prunes_nodes_above_and_below_score_window():
    vectors = make_clustered_vectors(1, 8000, 4)
    anchors = vectors[:40]
    scores = vectors[:40] @ vectors.T
    lower_bounds, upper_bounds = np.percentile(
        scores, [49, 50], axis=1, keepdims=True
    ).astype(np.int64)
    top_k = TopKBuffer(lower_bounds, upper_bounds, 5)
    CoverTree(vectors).search(anchors, top_k, lambda anchor, row: anchor >= 0)
    expected = np.argsort(
        -np.where((lower_bounds <= scores) & (scores <= upper_bounds), scores, -np.inf),
        axis=1,
        kind="stable",
    )
    assert top_k.entries()[2].tolist() == expected[:, :5].ravel().tolist()
    assert top_k.verified < 0.3 * scores.size
