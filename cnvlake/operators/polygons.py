"""Sum the weights of points inside many convex polygons that share the same side normals."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import permutations

import numpy as np


def sum_weights_in_polygons(
    points: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each row of `bounds`, sum the weights of the `points` that do not exceed it in any column.

    Column `n` holds the projections onto the outward normal of side `n`, and the sides must be in order
    around the polygon. An exterior point then violates a contiguous run of bounds, so there is exactly one
    bound that it violates while satisfying the next. These cases are counted without enumerating pairs.
    """
    outside_weights = np.zeros(len(bounds), np.int64)
    for side in range(points.shape[1]):
        order = np.argsort(-points[:, side - 1])
        n_exceeding = np.searchsorted(-points[order, side - 1], -bounds[:, side - 1])
        values, ranks = np.unique(points[order, side], return_inverse=True)
        outside_weights += _sum_weights_below(
            ranks,
            weights[order],
            n_exceeding,
            values.searchsorted(bounds[:, side], "right"),
        )
    return weights.sum() - outside_weights


def signed_parts(polygons: Iterable[Sequence[int]]) -> dict[tuple[int, ...], int]:
    """Decompose a union of polygons into intersections whose weights sum to 1 inside the union and 0 outside.

    A polygon is defined by one bound per side, so an intersection is the element-wise minimum. Most
    inclusion-exclusion terms therefore coincide and cancel. An intersection may be empty; see `tighten_bounds`.
    """
    terms = Counter()
    for polygon in map(tuple, polygons):
        for term, weight in list(terms.items()):
            terms[tuple(map(min, term, polygon))] -= weight
        terms[polygon] += 1
        terms = Counter({term: weight for term, weight in terms.items() if weight})
    return terms


def tighten_bounds(
    bounds: np.ndarray, normals: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bounds that touch each polygon, as `sum_weights_in_polygons` requires, and a mask of non-empty polygons.

    Any two sides bound a polygon's extent in the directions between their normals. The polygon is empty if
    they are infeasible together with an opposing side. Rounding never excludes a point with integer projections.
    """

    def cross(i: int, j: int) -> int:
        return normals[i][0] * normals[j][1] - normals[i][1] * normals[j][0]

    tight_bounds = bounds.copy()
    is_nonempty = np.ones(len(bounds), bool)
    for side, i, j in permutations(range(len(normals)), 3):
        factors = cross(i, j), cross(side, j), cross(i, side)
        if factors[0] > 0:
            scale, coeff_i, coeff_j = (
                factor // math.gcd(*factors) for factor in factors
            )
            vertex_projection = coeff_i * bounds[:, i] + coeff_j * bounds[:, j]
            if min(coeff_i, coeff_j) >= 0:
                tight_bounds[:, side] = np.minimum(
                    tight_bounds[:, side], vertex_projection // scale
                )
            elif max(coeff_i, coeff_j) <= 0:
                is_nonempty &= vertex_projection <= scale * bounds[:, side]
    return tight_bounds, is_nonempty


def _sum_weights_below(
    ranks: np.ndarray,
    weights: np.ndarray,
    prefix_lengths: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """For each (prefix length, limit) query, sum the weights in that prefix whose rank is below the limit.

    Traverses a wavelet matrix one rank bit at a time, vectorized over all queries.
    """
    totals = np.zeros(len(limits), np.int64)
    ranges = np.stack([np.zeros_like(prefix_lengths), prefix_lengths])
    for bit in reversed(range(len(ranks).bit_length())):
        rank_bit_unset, limit_bit_set = ranks >> bit & 1 == 0, limits >> bit & 1 == 1
        zero_counts, zero_weights = (
            np.append(0, np.cumsum(values))
            for values in (rank_bit_unset, weights * rank_bit_unset)
        )
        totals += limit_bit_set * (zero_weights[ranges[1]] - zero_weights[ranges[0]])
        ranges = np.where(
            limit_bit_set,
            zero_counts[-1] + ranges - zero_counts[ranges],
            zero_counts[ranges],
        )
        order = np.argsort(~rank_bit_unset, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return totals
