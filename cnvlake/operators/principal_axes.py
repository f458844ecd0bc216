"""Principal axes (PCA) of a tall binary matrix whose rows are stored as arrays of nonzero column indices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_WIDTH = 128
_MAX_DENSE_ELEMENTS = 4_000_000
TOLERANCE = 1e-3
MAX_PASSES = 500


def principal_axes(
    df: DataFrame,
    n_rows: int,
    means: np.ndarray,
    n_axes: int,
    block_width: int = BLOCK_WIDTH,
) -> np.ndarray:
    """Return the leading unit eigenvectors of the column correlation matrix, one per output column.

    `df` has a single column listing each row's nonzero indices; `means` holds the fraction of ones in
    each matrix column. Axes beyond the rank of the correlation matrix are all zeros.

    Uses subspace iteration with one pass over the data per iteration. With at most `block_width`
    columns the first pass is exact; with more, the full correlation matrix is never materialized.
    """
    axes = np.zeros((len(means), n_axes))
    if not len(means):
        return axes
    std_devs = np.sqrt(means * (1 - means))[:, None]
    product = np.random.default_rng(0).normal(
        size=(len(means), min(len(means), block_width))
    )
    for _ in range(MAX_PASSES):
        basis = np.linalg.qr(product).Q
        scaled_basis = basis / std_devs
        product = (
            _gram_product(df, scaled_basis) / n_rows
            - np.outer(means, means @ scaled_basis)
        ) / std_devs
        variances, rotation = np.linalg.eigh(basis.T @ product)
        top_indices = np.flatnonzero(variances > 1e-9 * variances[-1])[::-1][:n_axes]
        variances = variances[top_indices]
        rotation = rotation[:, top_indices]
        eigenvectors = basis @ rotation
        if (
            np.linalg.norm(product @ rotation - eigenvectors * variances, axis=0)
            <= TOLERANCE * variances
        ).all():
            break
    else:
        raise ValueError(
            f"The principal axes did not settle within {MAX_PASSES} passes"
        )
    # An eigenvector's sign is arbitrary; making its largest loading positive keeps runs comparable.
    largest_loadings = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), np.arange(len(top_indices))
    ]
    axes[:, : len(top_indices)] = eigenvectors * np.sign(largest_loadings)
    return axes


def _gram_product(df: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Compute `X.T @ X @ vectors` by summing the partial products of each partition."""
    chunk_size = max(_MAX_DENSE_ELEMENTS // len(vectors), 1)

    def multiply_partition(batches):
        product = np.zeros_like(vectors)
        for batch in batches:
            for offset in range(0, batch.num_rows, chunk_size):
                sparse_rows = batch.column(0).slice(offset, chunk_size)
                dense = np.zeros((len(sparse_rows), len(vectors)))
                row_indices = np.repeat(
                    np.arange(len(sparse_rows)), sparse_rows.value_lengths().to_numpy()
                )
                dense[row_indices, sparse_rows.flatten().to_numpy()] = 1
                product += dense.T @ (dense @ vectors)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    entries = (
        df.mapInArrow(multiply_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return entries.sort_by("cell").column(1).to_numpy().reshape(vectors.shape)
