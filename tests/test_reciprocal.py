"""Test reciprocal overlap operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from cnvlake.functions.intervals import Span
from cnvlake.operators.components import connected_components
from cnvlake.operators.polygons import signed_parts
from cnvlake.operators.reciprocal import (
    SimilarityClusters,
    count_similar,
    reciprocal_join,
)
from cnvlake.plans.sites import cohort_frequencies
from tests.builders import (
    EDGE_CASE_CALLS,
    row_multiset,
    make_call,
    make_df,
    is_similar,
    explain_plan,
    table,
)


def make_hotspot_intervals(seed):
    rng = random.Random(seed)
    starts = (rng.randrange(1, 30_000) for _ in range(500))
    spans = {(start, start + int(2 ** rng.uniform(0, 12)) - 1) for start in starts}
    spans |= {
        (5_000 + rng.randrange(500), 6_000 + rng.randrange(500)) for _ in range(400)
    }
    return sorted(
        spans | {(start, end) for start in range(1, 12) for end in range(start, 12)}
    )


def make_single_key_df(spark, spans, extra_ddl=""):
    return make_df(
        spark,
        f"key int, start_pos long, end_pos long{extra_ddl}",
        [(1, *span) for span in spans],
    )


def group_by_label(labels):
    members = defaultdict(set)
    for member, label in labels:
        members[label].add(member)
    return {frozenset(group) for group in members.values()}


def flood_fill(nodes, are_adjacent):
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if are_adjacent(node, other)}
            unvisited -= neighbors
            component.extend(neighbors)
        components.add(frozenset(component))
    return components


def test_join_matches_at_exactly_seventy_percent_overlap(spark):
    sites = make_single_key_df(
        spark, [(1301, 2300), (1302, 2301), (1, 10_000), (2000, 1001), (1001, None)]
    )
    matches = reciprocal_join(
        make_single_key_df(spark, [(1001, 2000)]),
        sites.toDF("key", "s", "e"),
        ["key"],
        Span("s", "e"),
    )
    assert row_multiset(matches, "s", "e") == {(1301, 2300): 1}


def test_join_finds_each_similar_pair_once(spark):
    rows = make_hotspot_intervals(1)
    targets = make_hotspot_intervals(2)
    sites = make_single_key_df(spark, targets).toDF("key", "s", "e")
    pairs = reciprocal_join(
        make_single_key_df(spark, rows), sites, ["key"], Span("s", "e")
    )
    assert row_multiset(pairs) == Counter(
        (1, *row, *target)
        for row in rows
        for target in targets
        if is_similar(row, target)
    )


@pytest.mark.parametrize(("capacity", "few_sources"), [(2, 2), (2, 16), (10_000, 16)])
def test_count_similar_sums_weights_and_counts_distinct_owners(
    spark, capacity, few_sources
):
    """A small capacity forces multi-block cell sweeps and box-based counting for owners exceeding `few_sources`."""
    rng = random.Random(3)
    targets = make_hotspot_intervals(4)
    sources = [
        (
            *span,
            *rng.choice([(rng.randrange(1, 9), None), (None, f"s{rng.randrange(40)}")]),
        )
        for span in make_hotspot_intervals(5)
    ]
    expected = Counter()
    for target in targets:
        if similar := [source for source in sources if is_similar(target, source[:2])]:
            owners = {owner for *_, owner in similar if owner}
            expected[
                1, *target, sum(weight or 0 for *_, weight, _ in similar) + len(owners)
            ] = 1
    sources = make_single_key_df(spark, sources, ", weight long, owner string")
    limits = {"capacity": capacity, "sweep_rows": 100, "few_sources": few_sources}
    assert (
        row_multiset(
            count_similar(
                make_single_key_df(spark, targets), sources, ["key"], **limits
            )
        )
        == expected
    )


def test_owners_with_overlapping_sources_count_once_on_every_boundary(spark):
    rng = random.Random(8)
    spans = [(start, end) for start in range(1, 60) for end in range(start, 60)]
    overlapping_spans = [span for span in spans if span[0] < 22 and span[1] > 30]
    spans_by_owner = {
        f"s{i}": rng.sample(overlapping_spans, rng.choice([2, 2, 3, 6, 16]))
        for i in range(120)
    }
    sources = [
        (*span, None, owner)
        for owner, owner_spans in spans_by_owner.items()
        for span in owner_spans
    ]
    sources = make_single_key_df(spark, sources, ", weight long, owner string")
    expected = {
        span: sum(
            any(is_similar(span, other) for other in owner_spans)
            for owner_spans in spans_by_owner.values()
        )
        for span in spans
    }
    counts_df = count_similar(
        make_single_key_df(spark, spans), sources, ["key"], capacity=0
    )
    assert row_multiset(counts_df) == Counter(
        (1, *span, count) for span, count in expected.items() if count
    )
    assert "_box" not in explain_plan(counts_df)


def test_signed_parts_decomposes_overlapping_and_nested_polygons():
    assert signed_parts([(1, 5), (4, 2)]) == {(1, 5): 1, (4, 2): 1, (1, 2): -1}
    assert signed_parts([(1, 2), (4, 5), (4, 5), (3, 3)]) == {(4, 5): 1}
    assert len(signed_parts((step, -step) for step in range(16))) == 31


def compute_clusters(spark, spans):
    intervals = make_single_key_df(spark, spans)
    labelled = SimilarityClusters(intervals, ["key"]).label(intervals).collect()
    return group_by_label(
        ((row.start_pos, row.end_pos), row.cluster) for row in labelled
    )


def test_clustering_is_transitive(spark, small_tasks):
    chain = [(100_000 + 300 * step, 100_999 + 300 * step) for step in range(300)]
    spans = make_hotspot_intervals(6) + chain
    clusters = compute_clusters(spark, spans)
    assert frozenset(chain) in clusters
    assert clusters == flood_fill(spans, is_similar)


def test_clustering_finds_edges_between_interior_intervals(spark):
    # Only the first interval is similar to the last one, and it is not an extreme point on any face of its grid cell.
    cell_spans = [(1900, 3099), (1910, 3080), (1850, 3120), (1850, 3075)]
    spans = [*cell_spans, (2260, 3459)]
    assert [is_similar(span, spans[-1]) for span in cell_spans] == [
        True,
        False,
        False,
        False,
    ]
    assert compute_clusters(spark, spans) == {frozenset(spans)}


def test_connected_components_merge_across_chunks(spark, small_tasks):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(node + 1, node) for node in range(1000, 1200)] + [(5, 5), edges[0]]
    labels = connected_components(
        make_df(spark, "a long, b long", edges), chunk_edges=20
    ).collect()
    edge_set = {frozenset(edge) for edge in edges}
    expected = flood_fill(
        {node for edge in edges for node in edge},
        lambda *pair: frozenset(pair) in edge_set,
    )
    assert dict(labels) == {
        node: min(component) for component in expected for node in component
    }


def test_sample_with_two_similar_calls_counts_as_one_carrier(spark):
    boundary = 2**20
    calls = [
        make_call("a", boundary - 500, boundary + 499),
        make_call("a", boundary - 400, boundary + 599),
    ] * 2
    calls += [
        make_call("b", boundary - 500, boundary + 499),
        make_call("c", 1, 1),
        *EDGE_CASE_CALLS,
    ]
    frequencies = cohort_frequencies(table(spark, "cnv_calls", calls))
    assert row_multiset(
        frequencies, "exact_carriers", "similar_carriers", "frequency"
    ) == Counter([(2, 2, 2 / 3), (1, 2, 2 / 3), (1, 1, 1 / 3)])
