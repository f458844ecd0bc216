"""Shared vector search utilities: input validation, bounded-size tiling, and merging of per-tile results."""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cnvlake.llm.arrays import from_lists
from cnvlake.llm.tasks import Result, arrow_schema, as_table
from cnvlake.operators.lookup import Lookup
from cnvlake.session import checkpoint, ship_package, shuffle_partitions

LONG = np.iinfo(np.int64)
# Approximate number of vector components per block of queries or candidates.
BLOCK_VALUES = 1 << 20
# Number of pairs scored per batch within a tile.
PAIRS_PER_BATCH = 1 << 20
_MIN_BLOCK_ROWS = 512
_TILE_KEYS = ["cell", "query_block", "candidate_block"]


class VectorBlock(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


class Hits(NamedTuple):
    """Scored pairs, as indices into a query block and a candidate block."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


SearchFunction = Callable[..., Hits]


class VectorTable:
    """A table's valid vectors, checkpointed as `rows` of (`vec_id`, `embedding`), with their `count` and `width`.

    A row is valid if it has an id and a vector without null or non-finite components, and satisfies
    `where`. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are
    treated as zero-padded. The columns named in `extras` are also retained.
    """

    def __init__(
        self, table: DataFrame, where: str = "true", extras: Sequence[str] = ()
    ):
        is_finite = (
            "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
        )
        valid_df = table.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding", *extras
        ).where(f"vec_id IS NOT NULL AND {is_finite} AND {where}")
        first_row = F.min(F.struct("embedding", *extras)).alias("first")
        self.rows = checkpoint(
            valid_df.groupBy("vec_id").agg(first_row).select("vec_id", "first.*")
        )
        self.count, self.width = self.rows.selectExpr(
            "count(*)", "greatest(max(size(embedding)), 1)"
        ).first()


def require_integer_vectors(*tables: DataFrame) -> None:
    for table in tables:
        if not isinstance(table.schema["embedding"].dataType.elementType, IntegralType):
            raise ValueError("Exact search needs integer vectors; see top_k.quantized")


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to a 64-bit matrix with one row each, zero-padded to `width`."""
    values, offsets = from_lists(vectors)
    rows = np.zeros(
        (len(vectors), width), np.int64 if values.dtype.kind == "i" else np.float64
    )
    rows[np.arange(width) < np.diff(offsets)[:, None]] = values
    return rows


def exact_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products of integer vectors, clamped to the bigint range.

    Uses float64 for speed when the result is exact, and arbitrary-precision integers otherwise.
    """
    float_queries = queries.astype(np.float64)
    float_candidates = candidates.astype(np.float64)
    if (
        np.abs(float_queries).sum(axis=1).max() * np.abs(float_candidates).max()
        < 2.0**52
    ):
        return (float_queries @ float_candidates.T).astype(np.int64)
    return (
        (queries.astype(object) @ candidates.astype(object).T)
        .clip(LONG.min, LONG.max)
        .astype(np.int64)
    )


def block_counts(
    query_count: int, candidates: VectorTable, width: int, block_values: int
) -> tuple[int, int]:
    """Return query and candidate block counts that bound the tile size and use the cluster's parallelism."""
    block_rows = max(block_values // width, 1)
    query_blocks = max(math.ceil(query_count / block_rows), 1)
    blocks_for_parallelism = (
        candidates.rows.sparkSession.sparkContext.defaultParallelism // query_blocks
    )
    target_blocks = min(blocks_for_parallelism, candidates.count // _MIN_BLOCK_ROWS)
    return query_blocks, max(math.ceil(candidates.count / block_rows), target_blocks, 1)


def assign_single_cell(
    queries: DataFrame,
    query_count: int,
    candidates: VectorTable,
    width: int,
    block_values: int = BLOCK_VALUES,
) -> list[DataFrame]:
    """Assign both sides to one cell, so that `map_tiles` pairs every query block with every candidate block."""
    query_blocks, candidate_blocks = block_counts(
        query_count, candidates, width, block_values
    )
    layout = (
        "*",
        "0L AS cell",
        f"{query_blocks}L AS query_blocks",
        f"{candidate_blocks}L AS candidate_blocks",
    )
    return [side.selectExpr(*layout) for side in (queries, candidates.rows)]


def with_cell_block_counts(
    queries: DataFrame, candidates: DataFrame, block_rows: int
) -> list[DataFrame]:
    """Add each cell's query and candidate block counts to both sides, which must already have a `cell` column."""
    tagged_df = queries.selectExpr("cell", "true AS is_query").union(
        candidates.selectExpr("cell", "false AS is_query")
    )
    blocks_per_cell = tagged_df.groupBy("cell").agg(
        F.expr(f"ceil(count_if(is_query) / {block_rows}) AS query_blocks"),
        F.expr(f"ceil(count_if(NOT is_query) / {block_rows}) AS candidate_blocks"),
    )
    oversized_cells = Lookup(
        blocks_per_cell.where("greatest(query_blocks, candidate_blocks) > 1"), ["cell"]
    )
    at_least_one = {
        name: F.greatest(name, F.lit(1))
        for name in ("query_blocks", "candidate_blocks")
    }
    return [
        oversized_cells.join(side, "left").withColumns(at_least_one)
        for side in (queries, candidates)
    ]


def map_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    function: Callable[[pa.Table, pa.Table], Iterable[Result]],
    ddl: str,
) -> DataFrame:
    """Apply `function` to the queries and candidates of each `cell`, one tile at a time.

    Both sides have `query_blocks` and `candidate_blocks` columns giving their cell's block counts. Each pair of
    a query block and a candidate block is one tile.
    """
    ship_package(queries.sparkSession)
    schema = arrow_schema(ddl)

    def group_by_tile(df, block_col, other_block_col):
        tiled_df = df.selectExpr(
            "* EXCEPT (query_blocks, candidate_blocks)",
            f"pmod(xxhash64(vec_id), {block_col}s) AS {block_col}",
            f"explode(sequence(0L, {other_block_col}s - 1)) AS {other_block_col}",
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        return tiled_df.repartition(
            shuffle_partitions(df.sparkSession), *_TILE_KEYS
        ).groupBy(*_TILE_KEYS)

    def process_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        results = (
            function(query_rows.combine_chunks(), candidate_rows)
            if len(query_rows) and len(candidate_rows)
            else ()
        )
        return pa.concat_tables(
            [schema.empty_table(), *(as_table(result, schema) for result in results)]
        )

    sides = group_by_tile(queries, "query_block", "candidate_block"), group_by_tile(
        candidates, "candidate_block", "query_block"
    )
    return sides[0].cogroup(sides[1]).applyInArrow(process_tile, ddl)


def search_all_pairs(
    queries: DataFrame,
    query_count: int,
    candidates: VectorTable,
    width: int,
    search: SearchFunction,
    k: int,
    score_type: str,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Run `search_tiles` with every query block against every candidate block."""
    sides = assign_single_cell(queries, query_count, candidates, width, block_values)
    return search_tiles(*sides, width, search, k, score_type)


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    width: int,
    search: SearchFunction,
    k: int,
    score_type: str,
) -> DataFrame:
    """Run `search` on each tile of `map_tiles`, and keep each query's top `k` hits per tile.

    `search` receives two `VectorBlock`s, and any extra query columns as keyword arguments.
    """
    extras = [name for name in queries.columns if name not in candidates.columns]

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> Iterable[Result]:
        block = VectorBlock(
            candidate_rows["vec_id"].to_numpy(),
            matrix(candidate_rows["embedding"], width),
        )
        for batch in query_rows.to_batches(
            max(PAIRS_PER_BATCH // len(candidate_rows), 1)
        ):
            query_ids = batch["vec_id"].to_numpy()
            kwargs = {name: batch[name].to_numpy() for name in extras}
            hits = search(
                VectorBlock(query_ids, matrix(batch["embedding"], width)),
                block,
                **kwargs,
            )
            yield _select_top_k(
                query_ids[hits.query], block.ids[hits.candidate], hits.score, k
            )

    return map_tiles(
        queries,
        candidates,
        search_tile,
        f"query_id bigint, vec_id bigint, score {score_type}",
    )


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` distinct hits. Spark applies this limit in every task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> dict:
    order = np.lexsort((~vec_ids, scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    group_ends = query_ids[order].searchsorted(query_ids[order], "right")
    top_idx = order[group_ends - np.arange(len(order)) <= k]
    return {
        "query_id": query_ids[top_idx],
        "vec_id": vec_ids[top_idx],
        "score": scores[top_idx],
    }
