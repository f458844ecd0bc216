"""Test the interval operators against per-base and pairwise reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from cnvlake.functions.intervals import POSITIONS, Span
from cnvlake.operators.coverage import Coverage
from cnvlake.operators.interval_join import BinHierarchy, IntervalIndex, overlap_join
from cnvlake.operators.sweep import depth_track, merge_intervals
from cnvlake.plans.calls import call_database, region_coverage
from tests.builders import row_multiset, make_call, make_df, explain_plan, region, table

INTERVALS_SCHEMA = "chrom string, start_pos long, end_pos long"
LARGE_POSITION = 10**12
EDGE_CASE_INTERVALS = [
    ("a", None, 5),
    ("a", 5, None),
    ("a", 90, 10),
    (None, 1, 9),
    ("a", -40, 3),
    ("a", 1, LARGE_POSITION),
    ("c", 1, 500),
]


def make_random_intervals(count, seed, max_length=60):
    rng = random.Random(seed)
    starts = (rng.randrange(1, 900) for _ in range(count))
    return [
        (rng.choice("ab"), start, start + rng.randrange(max_length)) for start in starts
    ]


@pytest.mark.parametrize("bin_width", [2**22, 10**7, 2**28])
def test_join_finds_each_overlapping_pair_once(spark, bin_width):
    def scale(intervals):
        return [(chrom, start * 10**5, end * 10**5) for chrom, start, end in intervals]

    rows = [*set(scale(make_random_intervals(150, 1))), *EDGE_CASE_INTERVALS]
    targets = [
        *scale(make_random_intervals(25, 2)),
        *scale(make_random_intervals(3, 2)),
        ("a", LARGE_POSITION, LARGE_POSITION + 5),
        ("a", 9, 2),
    ]
    join_args = (
        make_df(spark, "chrom string, s long, e long", targets),
        ["chrom"],
        Span("s", "e"),
        bin_width,
    )
    index = IntervalIndex(*join_args)
    pairs = Counter(
        (*row, s, e)
        for row in rows
        for chrom, s, e in targets
        if None not in row and row[0] == chrom and max(row[1], s) <= min(row[2], e)
    )
    unmatched = Counter(
        (*row, None, None) for row in set(rows) - {pair[:3] for pair in pairs}
    )
    left = make_df(spark, INTERVALS_SCHEMA, rows)
    assert row_multiset(overlap_join(left, *join_args)) == pairs
    assert row_multiset(index.join(left)) == pairs
    assert row_multiset(index.left_join(left, left.columns)) == pairs + unmatched


def test_intervals_of_any_length_match_once_with_bounded_replication(spark):
    rng = random.Random(0)
    starts = [
        rng.randrange(2**27) >> 17 << 17 | rng.choice([0, 2**17 - 1, 77])
        for _ in range(600)
    ]
    spans = [("a", start, start + int(2 ** rng.uniform(0, 28))) for start in starts] + [
        ("a", 1, LARGE_POSITION)
    ]
    rows = set(spans[::2])
    targets = spans[1::2] + spans[-1:]
    left = make_df(spark, INTERVALS_SCHEMA, rows)
    right = make_df(spark, "chrom string, s long, e long", targets)
    pairs = Counter(
        (*row, s, e)
        for row in rows
        for _, s, e in targets
        if max(row[1], s) <= min(row[2], e)
    )
    assert row_multiset(overlap_join(left, right, ["chrom"], Span("s", "e"))) == pairs
    assert (
        row_multiset(
            IntervalIndex(right, ["chrom"], Span("s", "e")).left_join(
                left, left.columns
            )
        )
        == pairs
    )
    for binned in (
        BinHierarchy().probes(left, POSITIONS),
        BinHierarchy().filed(left, POSITIONS),
    ):
        assert max(row_multiset(binned, *POSITIONS).values()) <= 20


@pytest.mark.parametrize("closed", [False, True])
def test_coverage_counts_each_base_once_per_set(spark, closed):
    sets = {
        "x": [*make_random_intervals(20, 3), *make_random_intervals(5, 3), ("a", 7, 7)],
        "odd name.y": make_random_intervals(30, 4, 20),
    }
    regions = make_df(
        spark,
        f"{INTERVALS_SCHEMA}, region_label string",
        [(*r, name) for name in sets for r in sets[name]],
    )
    rows = [*make_random_intervals(120, 5), *EDGE_CASE_INTERVALS]

    def reference_coverage(name, chrom, start, end):
        if start is None or end is None or start > end:
            return None
        bases = {
            base
            for region_chrom, low, high in sets[name]
            if region_chrom == chrom
            for base in range(low, high)
        }
        return sum(start - closed <= base < end for base in bases) / (end - start + 1)

    actual = Coverage(regions, ["chrom"], list(sets)).with_shares(
        make_df(spark, INTERVALS_SCHEMA, rows), closed=closed
    )
    assert actual.columns[3:] == ["x_overlap", "odd name.y_overlap"]
    assert row_multiset(actual) == Counter(
        (*row, *(reference_coverage(name, *row) for name in sets)) for row in rows
    )


def test_call_database_is_built_without_shuffling_calls(spark):
    regions = table(
        spark,
        "genome_regions",
        [region(100, 400), region(401, 500), region(1000, 5000)],
    )
    calls = [
        make_call("a", 50, 450),
        make_call("b", 2000, 3000),
        make_call("c", 500, 600),
        make_call("d", 2000, 3000, None),
    ]
    calls.append(make_call("e", 2000, 3000, genome_version="GRCh37"))
    database = call_database(table(spark, "cnv_calls", calls), region_coverage(regions))
    overlaps = dict(
        database.select("sample_id", "problematic_regions_overlap").collect()
    )
    assert overlaps == {"a": 349 / 401, "b": 1000 / 1001, "c": 0, "d": None, "e": 0}
    assert "hashpartitioning" not in explain_plan(database)


@pytest.mark.parametrize("tile_width", [50, 2**20])
def test_merges_touching_and_nested_intervals(spark, tile_width):
    spans = [
        (100, 200),
        (100, 200),
        (150, 300),
        (300, 400),
        (401, 500),
        (1000, 5000),
        (1100, 1200),
        (3000, 3500),
    ]
    merged = merge_intervals(
        make_df(spark, INTERVALS_SCHEMA, [("a", *span) for span in spans]),
        ["chrom"],
        tile_width,
    )
    assert sorted(merged.collect()) == [
        ("a", 100, 400, 4, 3),
        ("a", 401, 500, 1, 1),
        ("a", 1000, 5000, 3, 3),
    ]


@pytest.mark.parametrize("tile_width", [1, 16, 2**20])
def test_depth_counts_distinct_samples_per_base(spark, tile_width):
    rows = [
        (*interval, f"s{i % 6}")
        for i, interval in enumerate(
            make_random_intervals(120, 6) + make_random_intervals(12, 6)
        )
    ]
    samples_by_position = defaultdict(set)
    for chrom, start, end, sample in rows:
        for base in range(start, end + 1):
            samples_by_position[chrom, base].add(sample)
    expected = Counter()
    for chrom in "ab":
        for depth, run in groupby(
            range(1000), lambda base: len(samples_by_position[chrom, base])
        ):
            bases = list(run)
            expected[chrom, bases[0], bases[-1], depth] = int(depth > 0)
    track = depth_track(
        make_df(spark, f"{INTERVALS_SCHEMA}, owner string", rows),
        ["chrom"],
        "owner",
        tile_width,
    )
    assert row_multiset(track) == expected
