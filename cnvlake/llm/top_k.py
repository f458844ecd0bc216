"""Exact top-k search by integer inner product, with the three-phase uniform threshold algorithm.

The algorithm is TPUT (Cao and Wang 2004, "Efficient Top-K Query Calculation in Distributed Networks").
Each block of candidates has a local list of scores for a query.

1. Every block returns its top scores, slightly more than its expected share of the top k, and an upper bound
   on its remaining scores (the tail). The k-th highest score returned across all blocks is a safe cutoff.
2. The cutoff is sent only to the blocks whose tail can reach it. Their vectors are split into m slices of
   dimensions. A candidate can reach the cutoff only if one of its partial scores reaches cutoff / m, so the
   entries that meet this uniform threshold are collected, and those with an upper bound below the cutoff are pruned.
3. The missing partial scores of the remaining candidates are looked up to compute their exact scores.

All slices of a vector stay in one task, so the lookups are local. Only the per-block top scores and the pairs
that reach the cutoff are shuffled, and few blocks are rescored.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.llm.arrays import to_lists
from cnvlake.llm.vectors import (
    BLOCK_VALUES,
    LONG,
    PAIRS_PER_BATCH,
    VectorBlock,
    Hits,
    VectorTable,
    block_counts,
    exact_inner_products,
    assign_single_cell,
    map_tiles,
    matrix,
    rank_top_k,
    require_integer_vectors,
    search_tiles,
)
from cnvlake.session import checkpoint

NUM_SLICES = 2
_TOP_LISTS_SCHEMA = "query_id bigint, block bigint, ids array<bigint>, scores array<bigint>, tail bigint"


def quantize_embeddings(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x), or null if it is not finite."""
    component_expr = (
        f"if(abs(double(x)) < double('inf'), floor({scale}D * double(x)), NULL)"
    )
    return vectors.withColumn(
        "embedding", F.expr(f"transform(embedding, x -> {component_expr})")
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = NUM_SLICES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs have `vec_id` and an integer `embedding`. Ties are broken by the smaller `vec_id`, and the
    candidate with the query's own id is excluded. See `vectors.VectorTable` for how nulls, duplicate ids
    and unequal lengths are handled. Scores are clamped to the bigint range.
    `slices` and `block_values` do not affect the result.
    Other columns are ignored regardless of their names. An empty input produces no rows.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1")
    require_integer_vectors(queries, candidates)
    query_table = VectorTable(queries)
    candidate_table = VectorTable(candidates)
    width = max(query_table.width, candidate_table.width)
    query_blocks, candidate_blocks = block_counts(
        query_table.count, candidate_table, width, block_values
    )
    # Candidates are hash-partitioned, so few blocks hold much more than their expected share of the top k.
    depth = (
        min(math.ceil(k / candidate_blocks + math.sqrt(k / candidate_blocks)), k) + 1
    )
    sides = assign_single_cell(
        query_table.rows, query_table.count, candidate_table, width, block_values
    )
    top_lists = checkpoint(
        map_tiles(
            *sides, partial(_block_top_k_with_bounds, width, depth), _TOP_LISTS_SCHEMA
        )
    )
    initial_hits = top_lists.selectExpr(
        "query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
    )
    initial_hits = checkpoint(rank_top_k(initial_hits.where("vec_id != query_id"), k))

    lists_to_rescore = (
        top_lists.join(
            initial_hits.where(f"rank = {k}").select("query_id", "score"),
            "query_id",
            "left",
        )
        .selectExpr(
            "query_id AS vec_id",
            "block AS cell",
            "tail",
            f"coalesce(score, {LONG.min}L) AS cutoff",
        )
        .where("tail >= cutoff")
    )
    layout = "*", f"{query_blocks}L AS query_blocks", "1L AS candidate_blocks"
    query_df = (
        lists_to_rescore.drop("tail")
        .join(query_table.rows, "vec_id")
        .selectExpr(*layout)
    )
    candidate_df = candidate_table.rows.selectExpr(
        *layout, f"pmod(xxhash64(vec_id), {candidate_blocks}) AS cell"
    )
    hits = search_tiles(
        query_df,
        candidate_df,
        width,
        partial(_find_hits_above_cutoff, slices=slices),
        k,
        "bigint",
    )
    return rank_top_k(initial_hits.drop("rank").union(hits), k)


def _block_top_k_with_bounds(
    width: int, depth: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield each query's top `depth` candidates in the block, and the highest remaining score, if any."""
    ids = candidates["vec_id"].to_numpy()
    vectors = matrix(candidates["embedding"], width)
    n_tail = max(len(ids) - depth, 0)
    for batch in queries.to_batches(max(PAIRS_PER_BATCH // len(ids), 1)):
        scores = exact_inner_products(matrix(batch["embedding"], width), vectors)
        row_idx = np.arange(len(batch))
        order = np.argpartition(scores, n_tail - 1, axis=1)
        top_idx = order[:, n_tail:]
        offsets = np.arange(len(batch) + 1) * (len(ids) - n_tail)
        yield {
            "query_id": batch["vec_id"],
            "block": batch["candidate_block"],
            "ids": to_lists(ids[top_idx].ravel(), offsets),
            "scores": to_lists(scores[row_idx[:, None], top_idx].ravel(), offsets),
            "tail": (
                scores[row_idx, order[:, n_tail - 1]] if n_tail else [None] * len(batch)
            ),
        }


def _find_hits_above_cutoff(
    queries: VectorBlock, candidates: VectorBlock, cutoff: np.ndarray, slices: int
) -> Hits:
    partial_scores = _compute_partial_scores(
        queries.vectors, candidates.vectors, slices
    )
    threshold = (cutoff // slices + (cutoff % slices > 0)).astype(
        partial_scores[0].dtype
    )
    is_unbounded = cutoff == LONG.min
    meets_threshold = np.any(
        [scores >= threshold[:, None] for scores in partial_scores], axis=0
    )
    query_idx, candidate_idx = np.nonzero(meets_threshold | is_unbounded[:, None])
    upper_bound = sum(
        np.maximum(scores[query_idx, candidate_idx], threshold[query_idx] - 1)
        for scores in partial_scores
    )
    can_reach_cutoff = (upper_bound >= cutoff[query_idx]) | is_unbounded[query_idx]
    hits = _sum_partial_scores(
        partial_scores, query_idx[can_reach_cutoff], candidate_idx[can_reach_cutoff]
    )
    return Hits(*(column[hits.score >= cutoff[hits.query]] for column in hits))


def _sum_partial_scores(
    partial_scores: list[np.ndarray], query_idx: np.ndarray, candidate_idx: np.ndarray
) -> Hits:
    scores = sum(
        slice_scores[query_idx, candidate_idx] for slice_scores in partial_scores
    )
    return Hits(
        query_idx, candidate_idx, scores.clip(LONG.min, LONG.max).astype(np.int64)
    )


def _compute_partial_scores(
    queries: np.ndarray, candidates: np.ndarray, slices: int
) -> list[np.ndarray]:
    """Compute each slice's partial scores, using float64 for speed when exact, else arbitrary-precision integers."""
    operands = queries.astype(np.float64), candidates.astype(np.float64)
    fits_float64 = (
        np.abs(operands[0]).sum(axis=1).max() * np.abs(operands[1]).max() < 2.0**52
    )
    if not fits_float64:
        operands = queries.astype(object), candidates.astype(object)
    products = (
        left @ right.T
        for left, right in zip(*(np.array_split(x, slices, axis=1) for x in operands))
    )
    return [
        product.astype(np.int64) if fits_float64 else product for product in products
    ]
