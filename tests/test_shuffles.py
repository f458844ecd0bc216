"""Test that large tables shuffle once, skipping partial aggregation that cannot reduce rows. All data is synthetic."""

import re
from datetime import UTC, datetime

import pytest

from cnvlake.jobs.maintenance import upsert_cnv_db
from cnvlake.jobs.models import learn_confirmation
from cnvlake.operators.lookup import Lookup
from cnvlake.plans import freeze
from cnvlake.plans.calls import region_coverage, with_cnv_id
from cnvlake.plans.carriers import exon_carriers
from cnvlake.plans.confirmation import threshold_sweep
from cnvlake.plans.genes import with_call_counts
from cnvlake.session import checkpoint
from tests.builders import (
    row_multiset,
    make_call,
    explain_plan,
    region,
    table,
    transcript,
)

TESTED_AT = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture
def cnv_db(spark):
    calls = [
        make_call(sample, 1, 10, two_algorithm_overlap=overlap)
        for sample, overlap in [("a", 0.2), ("a", 0.9), ("b", 0.5)]
    ]
    calls.append(make_call("a", 21, 30, two_algorithm_overlap=0.6))
    return checkpoint(
        with_cnv_id(table(spark, "cnv_calls", calls)).selectExpr(
            "*", "0D AS problematic_regions_overlap"
        )
    )


@pytest.fixture
def validations(spark):
    return table(
        spark, "call_validations", [(1, "a", "chr1_1_10_DEL", "qpcr", True, TESTED_AT)]
    )


def get_shuffle_inputs(plan):
    """Return the child operator of each hash-partitioning exchange in a physical plan."""
    return re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)


def test_confirmation_features_are_averaged_once_after_shuffle(
    spark, cnv_db, validations, no_broadcasts, tmp_path
):
    scored_df = learn_confirmation(
        spark, cnv_db, validations, "2024-05-15", str(tmp_path)
    )
    assert row_multiset(scored_df, "sample_id", "fold") == {
        ("a", "train"): 1,
        ("a", "unlabelled"): 1,
        ("b", "unlabelled"): 1,
    }
    assert not any(
        "partial_avg" in node for node in get_shuffle_inputs(explain_plan(scored_df))
    )
    assert (
        "SortMergeJoin" not in explain_plan(scored_df)
        and len(get_shuffle_inputs(explain_plan(scored_df))) == 2
    )


def test_threshold_sweep_avoids_expand_and_sort_merge_join(
    cnv_db, validations, no_broadcasts
):
    sweep = threshold_sweep(cnv_db, validations, [0, 60, 90, 100])
    expected = [
        (0, 3, 2, 1, 1, 1.0),
        (60, 2, 1, 1, 1, 1.0),
        (90, 1, 1, 1, 1, 1.0),
        (100, 0, 0, 0, 0, None),
    ]
    assert row_multiset(
        sweep.where("cnv_type = 'DEL'").drop("cnv_type")
    ) == dict.fromkeys(expected, 1)
    assert not re.search("Expand|SortMergeJoin", explain_plan(sweep))


def test_upsert_writes_each_sample_to_a_single_file(spark, small_tasks, tmp_path):
    calls = table(
        spark,
        "cnv_calls",
        [make_call(sample, start, 50) for sample in "abc" for start in range(1, 21)]
        * 2,
    )
    regions = table(spark, "genome_regions", [region(1, 5)])
    paths = (f"{tmp_path}/{name}.parquet" for name in "cq")
    row_counts = row_multiset(
        upsert_cnv_db(spark, [calls], regions, *paths).selectExpr(
            "sample_id", "input_file_name()"
        )
    )
    assert list(row_counts.values()) == [20] * 3


def test_carrier_and_cohort_counts_avoid_expand(spark, cnv_db):
    genes = spark.sql("SELECT explode(array('chr1_1_10_DEL', 'uncalled')) AS cnv_id")
    counts_df = with_call_counts(
        genes, cnv_db.selectExpr("*", "string(NULL) AS rcnv_id")
    )
    assert row_multiset(counts_df) == {
        ("chr1_1_10_DEL", 3, 2, 1, None): 1,
        ("uncalled", 0, 0, 0, None): 1,
    }
    assert "Expand" not in explain_plan(counts_df)


def test_freeze_lookup_contains_only_samples_with_excluded_calls(spark, monkeypatch):
    lookups = []
    monkeypatch.setattr(
        freeze, "Lookup", lambda *args: lookups.append(Lookup(*args)) or lookups[-1]
    )
    calls = [
        make_call(name, 1, 10) for name in ("usual", "again", "gone", "stranger")
    ] + [make_call("again", 1, 10, batch_id=2)]
    samples = [
        {
            "sample_id": name,
            "genome_version": "GRCh38",
            "withdrawn_at": TESTED_AT if name == "gone" else None,
        }
        for name in ("usual", "again", "gone")
    ]
    coverage = region_coverage(table(spark, "genome_regions", [region(100, 200)]))
    status_df = freeze.with_status(
        table(spark, "cnv_calls", calls),
        table(spark, "cohort_samples", samples),
        coverage,
    )
    excluded = {
        ("again", "superseded"): 1,
        ("gone", "withdrawn"): 1,
        ("stranger", "unregistered"): 1,
    }
    assert (
        row_multiset(status_df, "sample_id", "status")
        == {("usual", "kept"): 1, ("again", "kept"): 1} | excluded
    )
    assert set(row_multiset(lookups[0].table, "sample_id")) == {
        ("again",),
        ("gone",),
        ("stranger",),
    }


def test_exon_carriers_counts_distinct_samples_without_grouping_by_sample(spark):
    spans = [
        (90, 100),
        (90, 100),
        (95, 99),
        (150, 300),
        (160, 170),
        (380, 499),
        (600, 700),
    ]
    calls = [make_call("a", *span) for span in spans] + [
        make_call("a", 1, 900, "DUP"),
        make_call("b", 1, 99),
        make_call("b", 50, 299),
    ]
    features = table(
        spark, "gene_features", transcript(1, [(100, 200), (300, 400), (500, 600)])
    )
    counts_df = exon_carriers(table(spark, "cnv_calls", calls), features)
    assert row_multiset(counts_df, "start_pos", "del_samples", "dup_samples") == {
        (100, 2, 1): 1,
        (300, 1, 1): 1,
        (500, 1, 1): 1,
    }
    assert not re.search(r"Aggregate\(keys=\[[^]]*sample_id", explain_plan(counts_df))
