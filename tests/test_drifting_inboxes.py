"""Test incoming files that drift from the declared schema. The malformed lines are synthetic."""

import pytest

from cnvlake.jobs.intake import reconcile_deliveries
from cnvlake.plans.genes import cast_effects
from cnvlake.streaming.calls import stream_cnv_db
from cnvlake.streaming.portions import Inbox, start_foreach_batch, read_appended
from tests.builders import row_multiset, make_catalog_entry, make_effect, region, table
from tests.test_deliveries import CORE, write_parquet_file, write_text_file

HEADERS = ["SampleID", "Chr", "Start", "End", "Type", "note"]


@pytest.fixture
def annotate(spark, tmp_path):
    """Provide a function that processes an inbox and returns all rows stored and quarantined so far."""
    regions = table(spark, "genome_regions", [region(0, 4)])
    gene_db = cast_effects(table(spark, "variant_effects", [make_effect(1, 10, 1)]))
    genesets = table(spark, "recurrent_genesets", [make_catalog_entry("1q", "ENSG1")])

    def run_stream(inbox):
        stream_cnv_db(
            spark, inbox, regions, gene_db, genesets, "GRCh38", f"{tmp_path}/out"
        ).awaitTermination()
        return [
            read_appended(spark, f"{tmp_path}/out/{name}.parquet")
            for name in ("cnvDB", "quarantine")
        ]

    return run_stream


def test_parquet_stream_reads_extra_aliased_and_partition_columns_after_restart(
    annotate, tmp_path
):
    write_parquet_file(tmp_path / "in/a.parquet")
    annotate(Inbox(f"{tmp_path}/in"))
    aliased_row = dict(zip(HEADERS, (CORE | {"sample_id": "b"}).values()))
    write_parquet_file(tmp_path / "in/b.parquet", CORE, **aliased_row, plate="1.10")
    write_parquet_file(
        tmp_path / "in/june/batch_id=7/site=007/c.parquet", sample_id="c"
    )
    write_parquet_file(tmp_path / "in/genome_version=GRCh37/d.parquet", sample_id="d")
    cnv_db, quarantine = annotate(Inbox(f"{tmp_path}/in"))
    assert (
        row_multiset(cnv_db, "sample_id") == {("a",): 1, ("b",): 1, ("c",): 1}
        and quarantine.isEmpty()
    )
    assert row_multiset(cnv_db, "plate", "batch_id", "site", "rcnv_id") == {
        (None, None, None, "1q_del"): 1,
        ("1.10", None, None, "1q_del"): 1,
        (None, 7, "007", "1q_del"): 1,
    }


def test_stream_reads_declared_extra_columns_and_build_from_new_partition(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    rows = []
    stream = Inbox(f"{tmp_path}/in", extras="plate string").read_marked(spark)
    stream = stream.select("sample_id", "plate", "genome_version")
    write_parquet_file(tmp_path / "in/genome_version=GRCh37/a.parquet", plate="P1")
    start_foreach_batch(
        stream,
        "append",
        lambda batch, _: rows.extend(batch.collect()),
        f"{tmp_path}/out",
        None,
    ).awaitTermination()
    assert rows == [("a", "P1", "GRCh37")]


def test_extra_column_type_conflicts_fail_only_streams_that_store_them(spark, tmp_path):
    write_parquet_file(tmp_path / "in/a.parquet", plate=7)
    write_parquet_file(tmp_path / "in/b.parquet", plate="P1")
    with pytest.raises(
        ValueError, match=r"conflicting types: plate \(bigint or string\)"
    ):
        Inbox(f"{tmp_path}/in").read_marked(spark)
    assert "plate" not in Inbox(f"{tmp_path}/in").read(spark).columns


def test_stream_quarantines_raw_line_with_too_many_fields(annotate, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        "a|chr1|1|10|DEL|one|two",
        "b|chr1|1|10|DEL|padded||",
        "c|chr1|1|10|DEL",
        "d|chr1|.|10|DEL|||x",
    ]
    write_text_file(tmp_path / "in/calls.tsv", "note", *lines)
    cnv_db, quarantine = annotate(Inbox(f"{tmp_path}/in", "tsv", headings=HEADERS))
    assert row_multiset(cnv_db, "sample_id", "note") == {
        ("b", "padded"): 1,
        ("c", None): 1,
    }
    assert row_multiset(quarantine, "unreadable") == {
        (("line=a\tchr1\t1\t10\tDEL\tone\ttwo",),): 1,
        (("start_pos=.", "line=d\tchr1\t.\t10\tDEL\t\t\tx"),): 1,
    }


def test_batch_line_with_too_many_fields_raises_error_with_filename(spark, tmp_path):
    valid_file = write_text_file(
        tmp_path / "sound.tsv", "note", "b|chr1|1|10|DEL|padded||", "c|chr1|1|10|DEL"
    )
    assert row_multiset(
        reconcile_deliveries(spark, valid_file, f"{tmp_path}/one"), "note"
    ) == {("padded",): 1, (None,): 1}
    malformed_file = write_text_file(
        tmp_path / "shifted.tsv", "note", "a|chr1|1|10|DEL|one|two"
    )
    with pytest.raises(
        Exception, match="shifted.tsv has a line with more cells than headings"
    ):
        reconcile_deliveries(spark, [valid_file, malformed_file], f"{tmp_path}/other")
