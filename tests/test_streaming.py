"""Test streaming jobs across restarts, including replay of a micro-batch that was written but not committed."""

from datetime import UTC, date, datetime
from functools import partial

import pytest

from cnvlake.jobs.maintenance import remove_withdrawn_samples
from cnvlake.jobs.searching import compact_store
from cnvlake.plans.genes import cast_effects
from cnvlake.sources.tables import read_table, write_table
from cnvlake.streaming.calls import (
    read_registry,
    stream_cnv_db,
    stream_dead_letters,
    stream_variant_registry,
)
from cnvlake.streaming.monitors import (
    read_daily_quality,
    read_recurrent_counts,
    stream_daily_quality,
    stream_recurrent_counts,
)
from cnvlake.streaming.portions import Inbox, read_appended, list_batch_ids
from tests.builders import (
    EDGE_CASE_CALLS,
    row_multiset,
    make_call,
    make_catalog_entry,
    make_effect,
    region,
    table,
)

JANUARY = datetime(2024, 1, 1, 0, 30, tzinfo=UTC)
JUNE = datetime(2024, 6, 1, 23, 30, tzinfo=UTC)
MICRO_BATCHES = [
    [make_call("a", 1, 10, called_at=JUNE, batch_id=5, two_algorithm_overlap=0.9)] * 2
    + EDGE_CASE_CALLS,
    [
        make_call("a", 1, 10, called_at=JANUARY),
        make_call("b", 1, 10),
        make_call("b", 21, 30, called_at=JUNE),
    ],
    [
        make_call("b", 1, 10, "LOH", called_at=JUNE),
        make_call("c", 1, 10, genome_version="GRCh37"),
    ],
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a job once per micro-batch, deleting the second batch's commit to force a replay."""
    output = tmp_path / "output"

    def run(job, batches_by_table=None, file_format="parquet", **options):
        batches_by_table = batches_by_table or {"cnv_calls": MICRO_BATCHES}
        sources = [
            Inbox(f"{tmp_path}/{name}", file_format) for name in batches_by_table
        ]
        start_query = partial(job, spark, *sources, output=str(output), **options)
        for batch_id in range(3):
            for name, batches in batches_by_table.items():
                write_table(
                    table(spark, name, batches[batch_id]).coalesce(1),
                    f"{tmp_path}/{name}/{batch_id}.{file_format}",
                )
            start_query().awaitTermination()
            if batch_id == 1:
                for commit_file in output.glob("checkpoint/commits/*1*"):
                    commit_file.unlink()
                start_query().awaitTermination()
        return str(output)

    return run


@pytest.fixture
def regions(spark):
    return table(spark, "genome_regions", [region(0, 4)])


@pytest.fixture
def recurrent(spark):
    return {
        "gene_db": cast_effects(
            table(spark, "variant_effects", [make_effect(1, 10, 1)])
        ),
        "genesets": table(
            spark, "recurrent_genesets", [make_catalog_entry("1q", "ENSG1")]
        ),
        "build": "GRCh38",
    }


def in_utc(row):
    return tuple(
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    )


def test_each_call_is_written_exactly_once(spark, deliver, regions, recurrent):
    output = deliver(stream_cnv_db, file_format="tsv", regions=regions, **recurrent)
    cnv_db = read_appended(spark, f"{output}/cnvDB.parquet")
    assert row_multiset(
        cnv_db, "sample_id", "problematic_regions_overlap", "rcnv_id"
    ) == {
        ("a", 0.3, "1q_del"): 3,
        ("b", 0.3, "1q_del"): 1,
        ("b", 0, None): 1,
    }
    assert (
        read_appended(spark, f"{output}/quarantine.parquet").count()
        == len(EDGE_CASE_CALLS) + 1
    )


def test_each_variant_is_queued_once(spark, deliver):
    output = deliver(stream_variant_registry)
    assert sorted(map(in_utc, read_registry(spark, output).collect())) == [
        ("GRCh37", "chr1_1_10_DEL", 1, None, None, 1),
        ("GRCh38", "chr1_1_10_DEL", 4, JANUARY, JUNE, 1),
        ("GRCh38", "chr1_21_30_DEL", 1, JUNE, JUNE, 1),
    ]
    queue = read_table(spark, f"{output}/queue.parquet")
    assert sorted(queue.select("portion", "end_pos").collect()) == [
        (0, 10),
        (1, 30),
        (2, 10),
    ]


def test_carriers_are_deduplicated_across_micro_batches(
    spark, deliver, recurrent, no_broadcasts
):
    counts_df = read_recurrent_counts(
        spark, deliver(stream_recurrent_counts, **recurrent)
    )
    assert list(map(in_utc, counts_df.collect())) == [("study", "1q_del", 2, JANUARY)]


def test_late_calls_update_metrics_for_their_utc_event_date(
    spark, configure, deliver, regions
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    daily_quality_df = read_daily_quality(
        spark, deliver(stream_daily_quality, regions=regions)
    )
    assert sorted(daily_quality_df.collect()) == [
        ("study", date(2024, 1, 1), 1, 0, 0, 0.3),
        ("study", date(2024, 6, 1), 4, 1, 2, pytest.approx(0.2)),
    ]


def test_text_stream_uses_declared_header(spark, regions, recurrent, tmp_path):
    columns = ["Type", "SampleID", "Chr", "Start", "End", "Genome_Version", "plate"]
    rows = [
        f"DEL|{sample}|chr1|1|10|{build}|A1"
        for sample, build in [("007", ""), ("b", "hg38"), ("c", "GRCh37")]
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/calls.tsv").write_text(
        "\n".join(["|".join(columns), *rows]).replace("|", "\t")
    )

    def run_stream(source, output):
        stream_cnv_db(
            spark, source, regions, output=f"{tmp_path}/{output}", **recurrent
        ).awaitTermination()

    run_stream(Inbox.parse(f"{tmp_path}/in#{','.join(columns)}"), "declared")
    cnv_db = read_appended(spark, f"{tmp_path}/declared/cnvDB.parquet")
    quarantine_df = read_appended(spark, f"{tmp_path}/declared/quarantine.parquet")
    assert row_multiset(cnv_db, "sample_id", "plate", "genome_version", "rcnv_id") == {
        ("007", "A1", "GRCh38", "1q_del"): 1
    }
    assert row_multiset(quarantine_df, "sample_id", "reasons") == {
        ("b", ("bad_genome_version",)): 1
    }
    with pytest.raises(Exception, match="CSV header"):
        run_stream(Inbox(f"{tmp_path}/in", "tsv"), "undeclared")


def test_malformed_records_are_quarantined_without_failing_stream(
    spark, regions, recurrent, tmp_path
):
    columns = ["SampleID", "Chr", "Start", "End", "Type", "confidence"]
    output = f"{tmp_path}/output"
    source = Inbox(f"{tmp_path}/in", "tsv", headings=columns)
    (tmp_path / "in").mkdir()
    # The malformed values are synthetic test data.
    batches = ["a|chr1|.|10|DEL|1", "b|chr1|1|10|DEL|NA"], [
        "c|chr1|1|10|DEL|high",
        "d|chr1|1|10|DEL|2",
    ]
    for batch_id, lines in enumerate(batches):
        (tmp_path / f"in/{batch_id}.tsv").write_text(
            "\n".join(["|".join(columns), *lines]).replace("|", "\t")
        )
        stream_cnv_db(
            spark, source, regions, output=output, **recurrent
        ).awaitTermination()

    cnv_db = read_appended(spark, f"{output}/cnvDB.parquet")
    assert row_multiset(cnv_db, "sample_id", "confidence") == {
        ("b", None): 1,
        ("d", 2): 1,
    }
    assert row_multiset(
        read_appended(spark, f"{output}/quarantine.parquet"),
        "sample_id",
        "unreadable",
        "reasons",
    ) == {
        ("a", ("start_pos=.",), ("missing_position", "unreadable_cell")): 1,
        ("c", ("confidence=high",), ("unreadable_cell",)): 1,
    }
    stream_variant_registry(
        spark, source, f"{tmp_path}/registry", state_partitions=1
    ).awaitTermination()
    assert row_multiset(read_registry(spark, f"{tmp_path}/registry"), "call_rows") == {
        (3,): 1
    }
    stream_dead_letters(spark, source, f"{tmp_path}/dead").awaitTermination()
    dead_letters_df = read_appended(spark, f"{tmp_path}/dead/dead_letters.parquet")
    assert {
        (row.sample_id, row.delivered_in[-5:]) for row in dead_letters_df.collect()
    } == {("a", "0.tsv"), ("c", "1.tsv")}


def test_stream_resumes_after_compaction_without_data_loss_or_duplicates(
    spark, deliver, regions, recurrent, tmp_path
):
    cnv_db_path = tmp_path / "output/cnvDB.parquet"
    write_table(recurrent["gene_db"], f"{tmp_path}/output/geneDB.parquet")

    def compact_and_start(*args, output, **options):
        if cnv_db_path.exists():
            compact_store(spark, output)
        return stream_cnv_db(*args, output=output, **options)

    output = deliver(compact_and_start, regions=regions, **recurrent)
    assert list_batch_ids(spark, str(cnv_db_path)) == [-2, -1, 2]
    compact_store(spark, output, full=True)
    assert list_batch_ids(spark, str(cnv_db_path)) == [-3]
    assert row_multiset(read_appended(spark, str(cnv_db_path)), "sample_id") == {
        ("a",): 3,
        ("b",): 2,
    }


def test_removes_withdrawn_samples_from_streamed_database(
    spark, deliver, regions, recurrent, tmp_path
):
    cnv_db_path = (
        f"{deliver(stream_cnv_db, regions=regions, **recurrent)}/cnvDB.parquet"
    )
    write_table(recurrent["gene_db"], f"{tmp_path}/geneDB.parquet")
    samples = table(spark, "cohort_samples", [{"sample_id": "a", "withdrawn_at": JUNE}])
    report = remove_withdrawn_samples(
        spark, cnv_db_path, f"{tmp_path}/geneDB.parquet", samples
    )
    assert row_multiset(report, "calls_removed", "calls_left") == {(3, 1): 1}
    assert row_multiset(read_table(spark, cnv_db_path), "sample_id", "portion") == {
        ("b", 1): 2
    }
