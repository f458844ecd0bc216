"""Principal axes of a binary matrix with too many columns for their loadings to fit on one machine.

Rows and columns are hash-partitioned into blocks, which splits the matrix into tiles. The vectors of the subspace
iteration stay distributed, one row per block. Only their inner products are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import over
from cnvlake.operators.lookup import Lookup
from cnvlake.operators.principal_axes import BLOCK_WIDTH, MAX_PASSES, TOLERANCE
from cnvlake.session import checkpoint, ship_package

BLOCK_SIZE = 2048
# Maximum number of per-block partial sums that a task buffers before it starts emitting them.
_MAX_BUFFERED_SUMS = 32
_BLOCK_SCHEMA = "block bigint, matrix binary"


def blocked_principal_axes(
    nonzeros: DataFrame,
    columns: DataFrame,
    n_rows: int,
    n_axes: int,
    block_size: int = BLOCK_SIZE,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Return each `column` with its `loadings` on the leading unit eigenvectors of the columns' correlation matrix.

    `nonzeros` has the distinct (`row`, `column`) pairs whose value is one, and `columns` has each `column` with its
    `mean`. Keys may be of any type. An axis that does not exist is all zeros, and signs are arbitrary.
    """
    ship_package(nonzeros.sparkSession)
    columns = checkpoint(
        _with_block_position(columns, "column", columns.count(), block_size)
    )
    row_lookup = Lookup(
        _with_block_position(
            nonzeros.select("row").distinct(), "row", n_rows, block_size
        ),
        ["row"],
    )
    tiles = checkpoint(
        row_lookup.join(Lookup(columns.drop("mean"), ["column"]).join(nonzeros))
        .groupBy("row_block", "row_count", "column_block", "column_count")
        .agg(F.expr("collect_list(struct(row_place, column_place)) AS ones"))
    )
    ordered_means = F.expr(
        "sort_array(collect_list(struct(column_place, mean))).mean AS means"
    )
    means = checkpoint(
        columns.groupBy(F.expr("column_block AS block")).agg(ordered_means)
    )

    basis = _map_blocks(
        means,
        lambda block, mean: np.random.default_rng(block).normal(
            size=(len(mean), width)
        ),
    )
    for _ in range(MAX_PASSES):
        basis = checkpoint(means.join(basis, "block"))
        shift = _collect_block_sum(
            basis, lambda _, mean, vectors: mean @ _scale_by_stddev(mean, vectors)
        )
        scores = _multiply_blocks(
            tiles,
            _map_blocks(basis, lambda _, *block: _scale_by_stddev(*block)),
            "column",
            "row",
        )
        products = _multiply_blocks(tiles, scores, "row", "column").toDF(
            "block", "product"
        )
        stacked = checkpoint(
            _map_blocks(
                basis.join(products, "block"),
                partial(_stack_with_correlation_product, n_rows, shift),
            )
        )
        gram = _collect_block_sum(
            stacked, lambda _, matrix: (x := matrix.reshape(-1, 2 * width)).T @ x
        ).reshape(2 * width, -1)
        whitening, rotation, has_converged = _ritz_step(gram, n_axes)
        if has_converged:
            break
        basis = _map_blocks(
            stacked,
            partial(_right_multiply, np.vstack([np.zeros_like(whitening), whitening])),
        )
    else:
        raise ValueError(
            f"The principal axes did not settle within {MAX_PASSES} passes"
        )

    @F.arrow_udf("array<array<double>>")
    def compute_loadings(matrices: pa.Array) -> pa.Array:
        bases = (
            _deserialize_scalar(matrix).reshape(-1, 2 * width)[:, :width]
            for matrix in matrices
        )
        return pa.array(
            [(vectors @ rotation).tolist() for vectors in bases],
            pa.list_(pa.list_(pa.float64())),
        )

    loadings = stacked.select("block", F.posexplode(compute_loadings("matrix"))).toDF(
        "column_block", "column_place", "loadings"
    )
    return columns.join(loadings, ["column_block", "column_place"]).select(
        "column", "loadings"
    )


def _with_block_position(
    keys: DataFrame, dim: str, count: int, block_size: int
) -> DataFrame:
    block = f"{dim}_block"
    return keys.selectExpr(
        "*", f"pmod(xxhash64({dim}), {math.ceil(count / block_size)}) AS {block}"
    ).selectExpr(
        "*",
        f"row_number() {over([block], dim)} - 1 AS {dim}_place",
        f"count(*) OVER (PARTITION BY {block}) AS {dim}_count",
    )


def _scale_by_stddev(means: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(means), -1) / np.sqrt(means * (1 - means))[:, None]


def _stack_with_correlation_product(
    n_rows: int, shift: np.ndarray, _, means, vectors, product
) -> np.ndarray:
    """Horizontally stack a block of the vectors and the same block of their product with the correlation matrix."""
    correlation_product = _scale_by_stddev(
        means, product.reshape(len(means), -1) / n_rows - np.outer(means, shift)
    )
    return np.hstack([vectors.reshape(correlation_product.shape), correlation_product])


def _right_multiply(factor: np.ndarray, _, matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(-1, len(factor)) @ factor


def _ritz_step(gram: np.ndarray, n_axes: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the matrices that orthonormalise the basis and rotate it onto the axes, and a convergence flag."""
    width = len(gram) // 2
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:width, :width])
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
    )
    variances, subspace_axes = np.linalg.eigh(
        whitening.T @ gram[:width, width:] @ whitening
    )
    leading = np.flatnonzero(variances > 1e-9 * variances[-1])[::-1][:n_axes]
    rotation = whitening @ subspace_axes[:, leading]
    squared_norms = (rotation * (gram[width:, width:] @ rotation)).sum(axis=0)
    has_converged = (
        squared_norms <= (1 + TOLERANCE**2) * variances[leading] ** 2
    ).all()
    return (
        whitening,
        np.pad(rotation, [(0, 0), (0, n_axes - len(leading))]),
        has_converged,
    )


def _multiply_blocks(
    tiles: DataFrame, blocks: DataFrame, in_dim: str, out_dim: str
) -> DataFrame:
    """Multiply the matrix, or its transpose, by vectors that are partitioned into blocks along `in_dim`."""

    def multiply_tile(_, height, width, row_idx, column_idx, vectors):
        tile = np.zeros((height, width))
        tile[row_idx, column_idx] = 1
        return tile @ vectors.reshape(width, -1)

    joined = tiles.join(blocks.hint("merge"), F.expr(f"{in_dim}_block = block"))
    shape = (f"{out_dim}_count", f"{in_dim}_count")
    indices = (f"ones.{out_dim}_place", f"ones.{in_dim}_place")
    return _sum_by_block(
        _map_blocks(
            joined.select(f"{out_dim}_block", *shape, *indices, "matrix"), multiply_tile
        )
    )


def _collect_block_sum(
    blocks: DataFrame, function: Callable[..., np.ndarray]
) -> np.ndarray:
    return np.frombuffer(
        _sum_by_block(_map_blocks(blocks.withColumn("block", F.lit(0)), function))
        .first()
        .matrix
    )


def _map_blocks(df: DataFrame, function: Callable[..., np.ndarray]) -> DataFrame:
    """Apply `function` to each row's values, the first of which is a block id, and emit partial sums per block."""

    def process_partition(batches):
        sums = {}
        for args in (
            [_deserialize_scalar(scalar) for scalar in row]
            for batch in batches
            for row in zip(*batch.columns)
        ):
            sums[args[0]] = function(*args) + sums.get(args[0], 0)
            if len(sums) > _MAX_BUFFERED_SUMS:
                yield _serialize_block(*sums.popitem())
        yield from map(_serialize_block, sums, sums.values())

    return df.mapInArrow(process_partition, _BLOCK_SCHEMA)


def _sum_by_block(blocks: DataFrame) -> DataFrame:
    def sum_matrices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_block(
            key[0].as_py(),
            sum(
                _deserialize_scalar(matrix)
                for batch in batches
                for matrix in batch["matrix"]
            ),
        )

    return blocks.groupBy("block").applyInArrow(sum_matrices, _BLOCK_SCHEMA)


def _serialize_block(block: int, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [block], "matrix": [matrix.tobytes()]})


def _deserialize_scalar(scalar: pa.Scalar) -> np.ndarray | int:
    if isinstance(scalar, pa.ListScalar):
        return scalar.values.to_numpy()
    return (
        np.frombuffer(scalar.as_buffer())
        if isinstance(scalar, pa.BinaryScalar)
        else scalar.as_py()
    )
