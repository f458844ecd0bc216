"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH."""

import logging
import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.llm.arrays import to_lists
from cnvlake.llm.cross_polytope import CrossPolytopeTables
from cnvlake.llm.table_tuning import TuningSample, find_cheapest_config, rows_per_batch
from cnvlake.llm.tasks import split_by_rows, map_batches
from cnvlake.llm.vectors import (
    BLOCK_VALUES,
    VectorBlock,
    Hits,
    VectorTable,
    with_cell_block_counts,
    matrix,
    rank_top_k,
    search_all_pairs,
    search_tiles,
)
from cnvlake.session import checkpoint

log = logging.getLogger(__name__)

TABLES = 12
BUCKET_ROWS = 512
TARGET_RECALL = 0.96
TRIAL_QUERIES = 200
TRIAL_CANDIDATES = 1024
# A skewed bucket is split into blocks once it holds this multiple of its target row count.
_BUCKET_SKEW_FACTOR = 4
_IS_NOT_ZERO = "exists(embedding, x -> x != 0)"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tables: int = TABLES,
    target_recall: float = TARGET_RECALL,
    trial_queries: int = TRIAL_QUERIES,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each query's approximate top `k` candidates by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Each candidate is hashed to one bucket per table, and the bucket count scales with the data so that a
    bucket holds about `bucket_rows` rows or fewer. A query probes several buckets per table, and the retrieved
    candidates are reranked by exact score in double precision. Skewed buckets are split, never truncated.

    The index parameters depend on the data, so they are tuned on a sample. Exact neighbours for up to
    `trial_queries` queries are found by brute force, and `TRIAL_CANDIDATES` candidates are sampled to estimate
    the size of the probed buckets. All queries then use the cheapest hash length, probe count and table count
    (at most `tables`) that reaches `target_recall` on the sample. Queries that still retrieve fewer than `k`
    candidates fall back to brute force.

    Ties are broken by the smaller `vec_id`, and the candidate with the query's own id is excluded. Zero vectors
    are dropped; see `vectors.VectorTable` for how nulls, duplicate ids and mismatched dimensions are handled.
    Other columns are ignored, regardless of name. An empty input returns no rows.
    """
    if min(k, tables, trial_queries, bucket_rows) < 1 or not 0 < target_recall <= 1:
        raise ValueError("Expected positive sizes and 0 < target_recall <= 1")
    query_table = VectorTable(queries, _IS_NOT_ZERO)
    candidate_table = VectorTable(candidates, _IS_NOT_ZERO)
    width = max(query_table.width, candidate_table.width)
    rerank = partial(_rerank, depth=k + 1)

    def search_brute_force(query_rows, n_queries):
        return rank_top_k(
            search_all_pairs(
                query_rows, n_queries, candidate_table, width, rerank, k, "double"
            ),
            k,
        )

    query_sample = checkpoint(
        query_table.rows.orderBy(F.xxhash64("vec_id")).limit(trial_queries)
    )
    tuning_sample = _build_trial(
        search_brute_force(query_sample, trial_queries),
        query_sample,
        candidate_table.rows,
        width,
    )
    min_buckets = math.ceil(candidate_table.count / bucket_rows)
    config = find_cheapest_config(
        tuning_sample,
        query_table.count,
        candidate_table.count,
        min_buckets,
        tables,
        target_recall,
    )
    log.info("Searching %d vectors with %s", candidate_table.count, config)
    index = CrossPolytopeTables(width, config.buckets, config.tables)

    query_cells = _assign_buckets(query_table.rows, index, width, config.probes)
    candidate_cells = _assign_buckets(candidate_table.rows, index, width, 1)
    inputs = with_cell_block_counts(
        query_cells,
        candidate_cells,
        min(_BUCKET_SKEW_FACTOR * bucket_rows, max(BLOCK_VALUES // width, 1)),
    )
    neighbours = checkpoint(
        rank_top_k(search_tiles(*inputs, width, rerank, k, "double"), k)
    )

    complete_query_ids = neighbours.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id"
    )
    fallback_queries = checkpoint(
        query_table.rows.join(complete_query_ids, "vec_id", "anti")
    )
    if not (fallback_count := fallback_queries.count()):
        return neighbours
    return rank_top_k(
        neighbours.unionByName(search_brute_force(fallback_queries, fallback_count)), k
    )


def _build_trial(
    ground_truth: DataFrame, queries: DataFrame, candidates: DataFrame, width: int
) -> TuningSample:
    """Collect the vectors of the `ground_truth` pairs (at most `trial_queries * k`) and of a candidate sample."""
    query_pairs = ground_truth.join(
        queries.selectExpr("vec_id AS query_id", "embedding AS query"), "query_id"
    )
    pairs = (
        candidates.join(F.broadcast(query_pairs), "vec_id")
        .select("query_id", "query", "embedding")
        .toArrow()
    )
    _, first_idx, query_idx = np.unique(
        pairs["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    sample = (
        candidates.orderBy(F.hash("vec_id"), "vec_id").limit(TRIAL_CANDIDATES).toArrow()
    )
    query_vecs, neighbour_vecs, sample_vecs = (
        matrix(column, width)
        for column in (pairs["query"], pairs["embedding"], sample["embedding"])
    )
    return TuningSample(query_vecs[first_idx], neighbour_vecs, query_idx, sample_vecs)


def _assign_buckets(
    vectors: DataFrame, index: CrossPolytopeTables, width: int, probes: int
) -> DataFrame:
    """Return one row per vector and assigned `cell`, where a cell identifies one bucket of one hash table."""
    batch_size = rows_per_batch(index, probes)

    def with_cells(batch):
        cells = index.cells(matrix(batch["embedding"], width), probes)
        cell_lists = to_lists(cells.ravel(), np.arange(len(batch) + 1) * cells.shape[1])
        return {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "cells": cell_lists,
        }

    ddl = f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, cells array<bigint>"
    bucketed = checkpoint(
        map_batches(vectors, with_cells, ddl, split_by_rows(batch_size))
    )
    return bucketed.selectExpr("vec_id", "embedding", "explode(cells) AS cell")


def _rerank(queries: VectorBlock, candidates: VectorBlock, depth: int) -> Hits:
    """Return each query's top `depth` candidates, including ties.

    Matrix multiplication rounds differently from tile to tile, so it is only used to shortlist candidates.
    The final scores are summed in component order, so that a pair gets the same score in every tile.
    """
    query_vecs = queries.vectors.astype(np.float64)
    candidate_vecs = candidates.vectors.astype(np.float64)
    approx_scores = query_vecs @ candidate_vecs.T
    kth = max(len(candidate_vecs) - depth, 0)
    error_bound = (
        4
        * query_vecs.shape[1]
        * np.finfo(np.float64).eps
        * np.abs(query_vecs).sum(axis=1)
        * np.abs(candidate_vecs).max()
    )
    query_idx, candidate_idx = np.nonzero(
        approx_scores
        >= (np.partition(approx_scores, kth, axis=1)[:, kth] - error_bound)[:, None]
    )
    scores = np.zeros(len(query_idx))
    batch_size = max(BLOCK_VALUES // query_vecs.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] += np.cumsum(
            query_vecs[query_idx[batch]] * candidate_vecs[candidate_idx[batch]], axis=1
        )[:, -1]
    return Hits(query_idx, candidate_idx, scores)
