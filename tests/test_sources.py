"""Test readers and writers using synthetic files, including deliberate edge cases."""

import gzip
from datetime import UTC, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from cnvlake.jobs import intake
from cnvlake.jobs.databases import add_region_overlaps, build_cnv_db
from cnvlake.plans.gene_model import feature_table
from cnvlake.plans.genes import constraint_scores
from cnvlake.plans.population import population_sites
from cnvlake.sources.calls import read_calls
from cnvlake.sources.catalogs import read_genesets, write_genesets
from cnvlake.sources.effects import read_effects, write_effects
from cnvlake.sources.files import FILE_COUNT_THRESHOLD, Location
from cnvlake.sources.genome_files import (
    read_constraints,
    read_gene_features,
    read_population_records,
)
from cnvlake.sources.tables import read_table, stored, write_table
from tests.builders import (
    EDGE_CASE_CALLS,
    row_multiset,
    make_call,
    make_catalog_entry,
    make_effect,
    make_df,
    table,
)

EDGE_CASE_STRINGS = [
    '"edge" of plate',
    "a,b",
    "back\\slash\\",
    "  padded  ",
    "NA",
    "-",
    "null",
    "#2",
    '"',
]
EDGE_CASE_STRINGS += ["要再確認 🧬", "x" * 30_000]


@pytest.fixture
def text_file(tmp_path):
    """Return a helper that writes lines to a temporary file, replacing `|` with a tab."""

    def write(name, *lines):
        path = tmp_path / name
        content = "".join(f"{line}\n" for line in lines).replace("|", "\t").encode()
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith("gz") else content)
        return str(path)

    return write


def read_part_lines(directory):
    return [
        line
        for part in sorted(directory.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize("name", ["t.tsv", "t.TSV.gz", "t.csv", "t.Parquet", "t.parq"])
def test_round_trip_preserves_values_in_all_formats(spark, configure, tmp_path, name):
    configure("spark.sql.session.timeZone", "America/Toronto")
    dst_ambiguous_ts = datetime(2024, 11, 3, 6, 30, 0, 123456, UTC)
    calls = [
        make_call(text, 1, 2, note=text, log_ratio=-1 / 3e9, called_at=dst_ambiguous_ts)
        for text in [*EDGE_CASE_STRINGS, "007"]
    ]
    calls = table(spark, "cnv_calls", calls + EDGE_CASE_CALLS)
    assert row_multiset(stored(calls, f"{tmp_path}/{name}")) == row_multiset(calls)
    assert row_multiset(read_calls(spark, f"{tmp_path}/{name}")) == row_multiset(calls)
    assert row_multiset(
        intake.convert_table(spark, f"{tmp_path}/{name}", f"{tmp_path}/copy.parquet")
    ) == row_multiset(calls)


def test_rejects_unknown_formats_and_codecs(spark, tmp_path):
    with pytest.raises(ValueError, match="format"):
        read_table(spark, f"{tmp_path}/calls.xlsx")
    with pytest.raises(ValueError, match="format"):
        write_table(spark.range(1), f"{tmp_path}/calls.json")
    with pytest.raises(ValueError, match="codec"):
        write_table(spark.range(1), f"{tmp_path}/calls.parquet", codec="rar")


@pytest.mark.parametrize("codec", ["zstd", "lz4"])
def test_writes_parquet_with_requested_codec(spark, tmp_path, codec):
    write_table(spark.range(5, numPartitions=1), f"{tmp_path}/t.parquet", codec)
    (part,) = tmp_path.glob(f"t.parquet/part-*.{codec}*.parquet")
    assert pq.read_table(part).num_rows == 5


def test_reads_single_file_nested_and_partitioned_parquet(spark, tmp_path):
    df = make_df(spark, "n int, tag string", [(1, "a"), (2, "b c")])
    pq.write_table(df.toArrow(), tmp_path / "file.parquet")
    df.write.parquet(f"{tmp_path}/nested.parquet/2024/01")
    write_table(df, f"{tmp_path}/partitioned.parquet", partition_by=["tag"])
    for name in ("file", "nested", "partitioned"):
        assert row_multiset(
            read_table(spark, f"{tmp_path}/{name}.parquet")
        ) == row_multiset(df)


def test_tsv_writer_rejects_or_replaces_embedded_tabs(spark, tmp_path):
    df = make_df(spark, "text string", [("a\tb",)])
    with pytest.raises(Exception, match="holds a tab"):
        write_table(df, f"{tmp_path}/t.tsv")
    assert stored(df, f"{tmp_path}/t.tsv", flatten=True).collect() == [("a b",)]


def test_reads_call_files_with_varying_header_case_order_and_extra_columns(
    spark, text_file, tmp_path
):
    header = "\N{BYTE ORDER MARK}SampleID|Chr|Start|End|Type|plate|q.score|wells\r"
    text_file("in/a b.txt", header, "007|chr1|1|9|DEL|01|1e-3|3\r")
    text_file(
        "in/c.tsv.gz",
        "type|END|start|CHR|SampleID|q.score|Two_Algorithm_Overlap",
        "DUP|8|2|chrX|12|2|NA",
    )
    text_file("in/empty.tsv")
    calls = read_calls(spark, f"{tmp_path}/in")
    assert calls.dtypes[5:] == [
        ("plate", "string"),
        ("q.score", "double"),
        ("wells", "bigint"),
        ("Two_Algorithm_Overlap", "double"),
    ]
    assert sorted(
        intake.ingest_calls(spark, calls, f"{tmp_path}/calls.parquet").collect()
    ) == [
        ("chr1_1_9_DEL", "007", "chr1", 1, 9, "DEL", "01", 0.001, 3, None),
        ("chrX_2_8_DUP", "12", "chrX", 2, 8, "DUP", None, 2, None, None),
    ]


def test_read_calls_raises_on_missing_columns_or_files(spark, text_file, tmp_path):
    valid_path = text_file("sound.tsv", "SampleID|Chr|Start|End|Type")
    with pytest.raises(
        ValueError, match="short.tsv lacks required columns: end_pos, cnv_type"
    ):
        read_calls(spark, [valid_path, text_file("short.tsv", "SampleID|Chr|Start")])
    with pytest.raises(FileNotFoundError, match="absent"):
        read_calls(spark, [valid_path, f"{tmp_path}/absent.tsv"])


def test_malformed_position_is_quarantined_with_raw_value(spark, text_file, tmp_path):
    rows = "s|chr1|1O0|200|DEL", "t|chr1|.|9|DEL", "u|chr1|1|9|DEL"
    calls_path = text_file("typo.tsv", "SampleID|Chr|Start|End|Type", *rows)
    valid_df, quarantine_df = intake.validate_calls(
        spark, calls_path, f"{tmp_path}/ok.parquet", f"{tmp_path}/bad.parquet"
    )
    assert row_multiset(valid_df, "sample_id", "start_pos") == {("u", 1): 1}
    assert row_multiset(quarantine_df, "start_pos", "start_pos_text", "reasons") == {
        (None, "1O0", ("missing_position",)): 1,
        (None, ".", ("missing_position",)): 1,
    }


def test_extra_column_with_unexpected_type_remains_string(spark, text_file):
    header = "SampleID|Chr|Start|End|Type|Batch_ID|Confidence"
    calls = read_calls(spark, text_file("c.tsv", header, "s|chr1|1|9|DEL|plate7|2"))
    assert calls.first()[5:] == ("plate7", 2.0)
    assert row_multiset(read_calls(spark, calls)) == row_multiset(calls)


def test_missing_genome_version_defaults_to_requested_build(spark, text_file, tmp_path):
    base_header = "SampleID|Chr|Start|End|Type"
    text_file("in/a.tsv", base_header, "unstamped|chr1|1|9|DEL")
    versioned_rows = (
        "own|chr1|1|9|DEL|GRCh38",
        "blank|chr1|1|9|DEL|",
        "other|chr1|1|9|DEL|GRCh37",
    )
    text_file("in/b.tsv", f"{base_header}|Genome_Version", *versioned_rows)
    build_db = partial(
        build_cnv_db,
        spark,
        f"{tmp_path}/in",
        table(spark, "genome_regions", []),
        f"{tmp_path}/db.parquet",
    )
    actual = row_multiset(build_db("GRCh38"), "sample_id", "genome_version")
    assert actual == {(name, "GRCh38"): 1 for name in ("unstamped", "own", "blank")}
    with pytest.raises(Exception, match="must name its genome version"):
        build_db()
    text_file("in/c.tsv", f"{base_header}|genome_version", "alias|chr1|1|9|DEL|hg38")
    with pytest.raises(Exception, match="Unknown genome version hg38"):
        build_db("GRCh38")


def test_files_are_grouped_by_header_in_spark_job_above_file_count_threshold(
    spark, text_file, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "first_line")
    for i in range(FILE_COUNT_THRESHOLD + 1):
        text_file(
            f"in/{i}.tsv",
            "\N{BYTE ORDER MARK}SampleID|Chr|Start|End|Type",
            f"s{i}|chr1|1|9|DEL",
        )
    text_file("in/empty.tsv")
    assert row_multiset(read_calls(spark, f"{tmp_path}/in"), "chrom", "end_pos") == {
        ("chr1", 9): FILE_COUNT_THRESHOLD + 1
    }
    text_file("in/a b.tsv.gz", "", "End|Start|Type|Chr|SampleID", "8|2|DUP|chrX|t")
    assert row_multiset(read_calls(spark, f"{tmp_path}/in"), "chrom", "end_pos") == {
        ("chr1", 9): FILE_COUNT_THRESHOLD + 1,
        ("chrX", 8): 1,
    }
    text_file("in/short.tsv", "SampleID|Chr|Start")
    with pytest.raises(ValueError, match="short.tsv lacks required columns"):
        read_calls(spark, f"{tmp_path}/in")


def test_validation_reports_all_failure_reasons_without_dropping_rows(spark, tmp_path):
    calls = [
        make_call("s", 1, 1),
        make_call(None, 0, None, "LOH", chrom="chr1 "),
        *EDGE_CASE_CALLS,
    ]
    calls = table(spark, "cnv_calls", calls)
    valid_df, quarantine_df = intake.validate_calls(
        spark, calls, f"{tmp_path}/ok.parquet", f"{tmp_path}/bad.parquet"
    )
    assert valid_df.count() == 1 and row_multiset(valid_df) + row_multiset(
        quarantine_df.drop("reasons")
    ) == row_multiset(calls)
    assert (
        row_multiset(quarantine_df, "reasons")[
            ("missing_sample", "bad_chrom", "bad_type", "missing_position"),
        ]
        == 1
    )


def test_exported_variants_are_sorted_across_files(spark, small_tasks, tmp_path):
    loci = [
        (chrom, start)
        for chrom in ("chr10", "chr2")
        for start in (None, *range(5, 120, 7))
    ]
    calls = table(
        spark,
        "cnv_calls",
        [make_call("s", start, 500, chrom=chrom) for chrom, start in loci[::-1]] * 2,
    )
    intake.export_variants(spark, calls, str(tmp_path))
    assert len(list(tmp_path.glob("GRCh38.tsv/part-*"))) > 1
    assert read_part_lines(tmp_path / "GRCh38.tsv") == [
        f"{chrom}\t{start or ''}\t500\tDEL\t." for chrom, start in loci
    ]


def test_read_effects_uses_per_file_headers(spark, text_file, tmp_path):
    base_header = (
        "Allele|Gene|Feature|Consequence|BIOTYPE|CANONICAL|EXON|INTRON|OverlapPC"
    )
    base_values = "deletion|G|T|a,b|-||2-3/4|-|100"
    text_file(
        "in/a.txt",
        "## made by",
        "## a test",
        f"#Uploaded_variation|Location|{base_header}",
        f"v|chr1:1-2|{base_values}",
    )
    text_file(
        "in/b.txt",
        "## again",
        f"#Uploaded_variation|{base_header}|Location|gnomad_EUR_AF",
        f"w|{base_values}|chr2:3-4|1e-05",
    )
    effects = read_effects(spark, f"{tmp_path}/in")
    assert row_multiset(
        effects,
        "variant_location",
        "biotype",
        "canonical",
        "exon",
        "overlap_pc",
        "gnomad_eur_af",
    ) == {
        ("chr1:1-2", None, None, "2-3/4", "100", None): 1,
        ("chr2:3-4", None, None, "2-3/4", "100", "1e-05"): 1,
    }


def test_effects_report_round_trips(spark, tmp_path):
    effects = table(spark, "variant_effects", [make_effect(1, 2, 1)])
    write_effects(effects, f"{tmp_path}/effects.tsv")
    assert read_part_lines(tmp_path / "effects.tsv")[0].startswith(
        "#Uploaded_variation\tLocation\t"
    )
    assert row_multiset(read_effects(spark, f"{tmp_path}/effects.tsv")) == row_multiset(
        read_effects(spark, effects)
    )


def test_gtf_attributes_match_exact_keys_outside_quoted_values(spark, text_file):
    attributes = (
        'old_gene_id "no"; remark "see; gene_name "; gene_id " G;1"; level 2; gene_name "first"; gene_name "second"; '
        'my_tag "MANE_Select"; tag "basic"; tag "Ensembl_canonical";'
    )
    path = text_file(
        "model.gtf.gz", "#!comment", f"MT|test|gene|5|9|.|-|.|{attributes}", "# another"
    )
    assert feature_table(read_gene_features(spark, path, "GRCh37")).collect() == [
        ("GRCh37", "chrMT", "gene", 5, 9, "-", " G;1", "", "first", "", "", True, False)
    ]


def test_population_catalog_parsing_is_build_specific(spark, text_file):
    record = "7|99|a|N|<DEL>|.|PASS|END=200;SVTYPE=DEL;EUR_AF=0.5;AF_nfe=0.9"
    path = text_file("sites.vcf.gz", "##format", "#CHROM", record)
    sites = population_sites(read_population_records(spark, path, "GRCh37"))
    assert row_multiset(sites, "chrom", "start_pos", "end_pos", "af_nfe", "max_af") == {
        ("chr7", 100, 200, None, 0.5): 1
    }
    with pytest.raises(ValueError, match="hg19"):
        read_population_records(spark, path, "hg19")


def test_reads_all_bgz_blocks(spark, tmp_path):
    blocks = [
        b"#CHROM\n7\t99\ta\tN\t<DEL>\t.\tPASS\tEND=",
        b"200\n8\t5\tb\tN\t<DUP>\t.\tPASS\tEND=9\n",
        b"",
    ]
    (tmp_path / "sites.vcf.bgz").write_bytes(b"".join(map(gzip.compress, blocks)))
    sites = population_sites(
        read_population_records(spark, f"{tmp_path}/sites.vcf.bgz", "GRCh37")
    )
    assert row_multiset(sites, "site_id", "end_pos") == {("a", 200): 1, ("b", 9): 1}


def test_bgz_files_are_staged_on_executors(spark, text_file, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Location, "copy_to", lambda *_: pytest.fail("A file was copied outside a task")
    )
    for name in ("a", "b 50%", "c#é"):
        text_file(
            f"sites.vcf.bgz/{name}.vcf.bgz",
            "#CHROM",
            f"7|99|{name}|N|<DEL>|.|PASS|END=200",
        )
    paths = [
        f"{tmp_path}/sites.vcf.bgz",
        text_file("more.vcf", "7|99|d|N|<DEL>|.|PASS|END=200"),
    ]
    sites = row_multiset(read_population_records(spark, paths, "GRCh37"), "site_id")
    assert sites == {(name,): 1 for name in ("a", "b 50%", "c#é", "d")}


def test_constraint_ids_are_read_as_strings(spark, text_file):
    header = "gene_id|transcript|canonical|lof.oe_ci.upper"
    path = text_file(
        "c.tsv", header, "ENSG1|a|true|NA", "007|b|TRUE|5e-1", "NA|c|false|?"
    )
    assert constraint_scores(read_constraints(spark, path)).collect() == [
        ("a", "ENSG1", True, None, True),
        ("b", "007", True, 0.5, False),
        ("c", "NA", False, None, False),
    ]
    with pytest.raises(ValueError, match="canonical, lof_oe_ci_upper"):
        read_constraints(spark, text_file("short.tsv", "gene_id|transcript"))


def test_recurrent_catalog_round_trips_and_rejects_duplicate_ids(spark, tmp_path):
    catalog = table(
        spark, "recurrent_genesets", [make_catalog_entry('a "b"', "G1, G2")]
    )
    write_genesets(catalog, f"{tmp_path}/catalog.tsv")
    assert row_multiset(
        read_genesets(spark, f"{tmp_path}/catalog.tsv")
    ) == row_multiset(catalog)
    with pytest.raises(ValueError, match="repeats the id"):
        read_genesets(spark, catalog.union(catalog))


def test_adds_one_overlap_column_per_named_region_file(spark, text_file, tmp_path):
    calls_path = text_file(
        "calls.tsv", "SampleID|Chr|Start|End|Type", "s|chr1|1|100|DEL"
    )
    region_sets = [
        "z:" + text_file("z.bed.gz", "#c|s|e|name", "chr1|10|30|x", "chr1|20|40|y"),
        "a:" + text_file("a.bed", "c|s|e"),
    ]
    result = add_region_overlaps(
        spark, calls_path, region_sets, f"{tmp_path}/out.tsv.gz", "GRCh38"
    )
    assert result.columns[5:] == ["z_overlap", "a_overlap"] and result.first()[5:] == (
        0.3,
        0,
    )
    assert list(tmp_path.glob("out.tsv.gz/part-*.gz"))
    with pytest.raises(ValueError, match="name:file"):
        add_region_overlaps(
            spark, calls_path, region_sets * 2, f"{tmp_path}/out.tsv", "GRCh38"
        )


def test_headerless_region_file_retains_first_row(spark, text_file, tmp_path):
    calls_path = text_file(
        "calls.tsv", "SampleID|Chr|Start|End|Type", "s|chr1|1|100|DEL"
    )
    region_sets = [
        "gap:" + text_file("gaps.bed", "585|chr1|0|500|telomere", "#comment")
    ]
    add_overlaps = partial(
        add_region_overlaps,
        spark,
        calls_path,
        region_sets,
        f"{tmp_path}/out.tsv",
        "GRCh38",
        chrom_field=2,
    )
    assert add_overlaps(headerless=True).first().gap_overlap == 0.99
    with pytest.raises(ValueError, match="starts with an interval"):
        add_overlaps()
