"""Test interval stitching against a reference implementation that merges one pair at a time."""

import random
from collections import Counter, defaultdict

import pytest

from cnvlake.operators.stitching import stitch_intervals
from cnvlake.plans.sites import stitch_calls
from cnvlake.queries.sites import stitch_call_fragments
from cnvlake.queries.sql import prepend_ctes
from tests.builders import (
    EDGE_CASE_CALLS,
    row_multiset,
    make_call,
    make_df,
    explain_plan,
    table,
)


def merge_segments_while(segments, should_merge):
    segments = sorted(segments)
    while merge_indices := [
        i for i in range(len(segments) - 1) if should_merge(*segments[i : i + 2])
    ]:
        (start, end), (_, next_end) = segments[merge_indices[0] : merge_indices[0] + 2]
        segments[merge_indices[0] : merge_indices[0] + 2] = [
            (start, max(end, next_end))
        ]
    return segments


def reference_stitch(rows):
    groups, stitched = defaultdict(set), Counter()
    for *key, start, end in rows:
        groups[tuple(key)].add((start, end))
    for key, fragments in groups.items():
        called_spans = merge_segments_while(
            fragments, lambda left, right: right[0] <= left[1]
        )
        for start, end in merge_segments_while(
            called_spans,
            lambda left, right: 5 * (right[0] - left[1] - 1) < right[1] - left[0] + 1,
        ):
            called_bases = sum(
                high - low + 1 for low, high in called_spans if start <= low <= end
            )
            stitched[
                *key,
                start,
                end,
                sum(start <= low <= end for low, _ in fragments),
                called_bases,
            ] += 1
    return stitched


def test_merged_segment_bridges_gaps_on_both_sides(spark):
    spans = [
        (1, 10),
        (41, 60),
        (71, 200),
        (71, 200),
        (80, 90),
        (246, 250),
        (1000, 1039),
        (1060, 1099),
    ]
    calls = [make_call("s", *span) for span in spans] + [
        make_call("s", 11, 40, batch_id=2),
        *EDGE_CASE_CALLS,
    ]
    stitched_df = stitch_calls(table(spark, "cnv_calls", calls))
    assert row_multiset(
        stitched_df, "start_pos", "end_pos", "n_fragments", "called_bases"
    ) == Counter(
        [(1, 250, 5, 165), (1000, 1039, 1, 40), (1060, 1099, 1, 40), (11, 40, 1, 30)]
    )


@pytest.mark.parametrize("batch_rows", [1, 2, 7, 10_000])
@pytest.mark.parametrize("copies", [1, 30])
def test_handles_groups_and_duplicates_across_arrow_batches_and_tiles(
    spark, configure, small_tasks, copies, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = random.Random(1)

    def make_fragments(key, count, start_limit):
        starts = (rng.randrange(1, start_limit) for _ in range(count))
        return [(key, start, start + int(2 ** rng.uniform(0, 8))) for start in starts]

    rows = make_fragments("large", 200, 60_000) * copies
    rows += [
        row
        for i in range(150)
        for row in make_fragments(f"s{i}", rng.randrange(1, 9), 1_500)
    ] * 3
    stitched_df = stitch_intervals(
        make_df(spark, "key string, start_pos long, end_pos long", rows),
        ["key"],
        20,
        128,
    )
    assert ("tile" in explain_plan(stitched_df)) == (copies > 1)
    assert row_multiset(stitched_df) == reference_stitch(rows)


def test_stitching_matches_reference_on_full_dataset(spark, data_dir, duck):
    calls_sql = "SELECT genome_version, sample_id, batch_id, chrom, cnv_type, start_pos, end_pos FROM valid_calls"
    assert row_multiset(stitch_call_fragments(spark, data_dir)) == reference_stitch(
        duck.sql(prepend_ctes(calls_sql)).fetchall()
    )
