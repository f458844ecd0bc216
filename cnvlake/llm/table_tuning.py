"""Jointly tune the LSH hash length, table count and probe count on a bounded sample.

Each table shuffles all candidates again, each probe shuffles all queries again, and every candidate in a
probed bucket is scored. The cheapest configuration for a target recall depends on how the vectors cluster.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cnvlake.llm.cross_polytope import CrossPolytopeTables
from cnvlake.llm.vectors import BLOCK_VALUES

# Assumed cost of shuffling one vector, expressed as the number of pairs scored in a matrix product.
PAIRS_PER_SHUFFLED_ROW = 512
_HASH_LENGTHS = 3


class TuningSample(NamedTuple):
    """Sampled `queries`, their true `neighbours`, each neighbour's query index (`owners`) and a candidate `sample`."""

    queries: np.ndarray
    neighbours: np.ndarray
    owners: np.ndarray
    sample: np.ndarray


class IndexConfig(NamedTuple):
    """Index parameters and their estimated performance. `probes` is per table; `cost` is measured in scored pairs."""

    cost: float
    buckets: int
    tables: int
    probes: int
    recall: float
    scored_share: float


def find_cheapest_config(
    tuning_data: TuningSample,
    query_count: int,
    candidate_count: int,
    min_buckets: int,
    max_tables: int,
    target_recall: float,
) -> IndexConfig:
    """Return the cheapest evaluated configuration that reaches `target_recall` on the sampled true neighbour pairs.

    One always exists, since probing every bucket finds every pair. Configurations whose shuffle cost alone
    exceeds the best cost so far are skipped. A sample with no pairs gives one table and one probe.
    """
    dim = tuning_data.queries.shape[1]
    base_buckets = CrossPolytopeTables(dim, min_buckets, 1).buckets
    if not len(tuning_data.neighbours):
        return IndexConfig(0.0, base_buckets, 1, 1, 1.0, 0.0)

    feasible_configs = []
    for buckets in (base_buckets << extra_bits for extra_bits in range(_HASH_LENGTHS)):
        full_index = CrossPolytopeTables(dim, buckets, max_tables)
        neighbour_cells = full_index.cells(tuning_data.neighbours)
        sample_cells = np.sort(full_index.cells(tuning_data.sample), axis=None)
        for probes in _probe_counts(buckets):
            cost_per_table = PAIRS_PER_SHUFFLED_ROW * (
                candidate_count + query_count * probes
            )
            table_limit = (
                min(max_tables, int(min(feasible_configs).cost // cost_per_table))
                if feasible_configs
                else max_tables
            )
            if not table_limit:
                break
            recalls, scored_fractions = _evaluate_index(
                CrossPolytopeTables(dim, buckets, table_limit),
                probes,
                tuning_data,
                neighbour_cells,
                sample_cells,
            )
            if recalls[-1] >= target_recall:
                last_table = int(recalls.searchsorted(target_recall))
                cost = (last_table + 1) * cost_per_table + scored_fractions[
                    last_table
                ] * query_count * candidate_count
                feasible_configs.append(
                    IndexConfig(
                        cost,
                        buckets,
                        last_table + 1,
                        probes,
                        recalls[last_table],
                        scored_fractions[last_table],
                    )
                )
    return min(feasible_configs)


def rows_per_batch(index: CrossPolytopeTables, probes: int) -> int:
    """Return the number of vectors to hash per batch to keep memory bounded."""
    return max(BLOCK_VALUES // (probes * max(probes, index.tables, 256)), 1)


def _probe_counts(buckets: int) -> Iterator[int]:
    probes = 1
    while probes < buckets:
        yield probes
        probes = math.ceil(1.15 * probes)
    yield buckets


def _evaluate_index(
    index: CrossPolytopeTables,
    probes: int,
    tuning_data: TuningSample,
    neighbour_cells: np.ndarray,
    sample_cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative recall and fraction of all pairs scored as each table is added.

    `neighbour_cells` holds each true neighbour's cells. `sample_cells` holds the cells of all sampled
    candidates in ascending order.
    """
    hit_counts, scored_counts = np.zeros((2, index.tables), np.int64)
    batch_size = rows_per_batch(index, probes)
    cell_count = index.tables * index.buckets
    for start in range(0, len(tuning_data.queries), batch_size):
        query_cells = index.cells(
            tuning_data.queries[start : start + batch_size], probes
        )
        pair_indices = np.flatnonzero(
            (start <= tuning_data.owners) & (tuning_data.owners < start + batch_size)
        )
        probe_keys = (
            query_cells
            + cell_count * np.arange(start, start + len(query_cells))[:, None]
        )
        is_probed = np.isin(
            neighbour_cells[pair_indices, : index.tables]
            + cell_count * tuning_data.owners[pair_indices, None],
            probe_keys,
        )
        hit_counts += np.logical_or.accumulate(is_probed, axis=1).sum(axis=0)
        cell_sizes = sample_cells.searchsorted(
            query_cells, "right"
        ) - sample_cells.searchsorted(query_cells)
        scored_counts += cell_sizes.reshape(len(query_cells), index.tables, -1).sum(
            axis=(0, 2)
        )
    return hit_counts / len(tuning_data.owners), scored_counts.cumsum() / (
        len(tuning_data.queries) * len(tuning_data.sample)
    )
