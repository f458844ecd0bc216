"""Test jobs that read stored databases in any format and either column naming scheme, one genome build at a time."""

import json

import pytest

from cnvlake.jobs.databases import annotate_recurrent, build_call_gene_table
from cnvlake.jobs.intake import publish_database
from cnvlake.jobs.merging import Cohort, merge_cohort_databases
from cnvlake.jobs.models import sketch_carriers
from cnvlake.plans.calls import with_cnv_id
from cnvlake.plans.genes import call_gene_table, gene_database
from cnvlake.session import checkpoint
from cnvlake.sources.schemas import TRANSCRIPT_DB, to_ddl
from cnvlake.sources.tables import read_table, write_table
from tests.builders import (
    row_multiset,
    make_call,
    make_effect,
    make_df,
    explain_plan,
    score,
    table,
)

EXPECTED_FREQUENCIES = {
    "first_call": [500, 0, 500, 500],
    "per_stratum": [500, 500, 1000, 1000],
}


@pytest.fixture(scope="module")
def scores(spark):
    return table(spark, "gene_constraints", [score(1, 0.2)])


@pytest.fixture(scope="module")
def gene_db(spark, scores):
    effects = [
        make_effect(1, 9, 1, consequence="a,b"),
        make_effect(1, 9, 1, "duplication", exon="1/4"),
        make_effect(2, 9, 1),
    ]
    transcripts = make_df(spark, to_ddl(TRANSCRIPT_DB), [("T1", "", 1, 9, 4, 0.0)])
    return checkpoint(
        gene_database(table(spark, "variant_effects", effects), scores, transcripts)
    )


@pytest.fixture(scope="module")
def cnv_db(spark):
    """Build calls where sample 007 has a low-quality deletion followed by a high-quality deletion and duplication."""
    calls = [
        make_call("007", 1, 9, two_algorithm_overlap=0.1),
        make_call("007", 2, 9, two_algorithm_overlap=0.9),
    ]
    calls += [
        make_call(sample, 1, 9, "DUP", two_algorithm_overlap=0.9)
        for sample in ("007", "7")
    ]
    calls += [make_call("old", 1, 9, genome_version="GRCh37", cohort_tag="earlier")]
    return with_cnv_id(table(spark, "cnv_calls", calls)).selectExpr(
        "*", "0.25D AS problematic_regions_overlap"
    )


def collect_frequencies(curve_df):
    return [row.mean_freq for row in curve_df.orderBy("cnv_type", "filtered").collect()]


def test_merge_groups_cohorts_by_build_and_deduplicates_gene_rows(
    spark, cnv_db, gene_db, tmp_path
):
    def write_cohort(tag, build, suffix, plate):
        cohort = Cohort(
            tag,
            build,
            f"{tmp_path}/{tag}/cnvDB.{suffix}",
            f"{tmp_path}/{tag}/geneDB.{suffix}",
        )
        calls = cnv_db.where(f"genome_version = '{build}'").drop(
            "cohort_tag", "genome_version"
        )
        publish_database(
            spark,
            calls.selectExpr("*", f"{plate} AS plate", "string(NULL) AS rcnv_id"),
            cohort.cnv_db,
        )
        publish_database(
            spark, gene_db.where("cnv_id = 'chr1_1_9_DEL'"), cohort.gene_db
        )
        return cohort

    cohorts = [
        write_cohort("a", "GRCh38", "parquet", "'A1'"),
        write_cohort("b", "GRCh38", "tsv", 5),
    ]
    cohorts += [",".join(write_cohort("c", "GRCh37", "tsv", 6)), cohorts[0]]
    merged_df = merge_cohort_databases(spark, cohorts, f"{tmp_path}/all")
    assert row_multiset(
        merged_df,
        "genome_version",
        "consequence",
        "gene_name",
        "call_rows",
        "n_samples",
        "n_cohorts",
    ) == {
        ("GRCh38", ("a", "b"), None, 2, 1, 2): 1,
        ("GRCh37", ("a", "b"), None, 1, 1, 1): 1,
    }
    calls = read_table(spark, f"{tmp_path}/all/GRCh38/cnvDB.parquet")
    assert row_multiset(calls.where("SampleID = '007'"), "cohort_tag", "plate") == {
        ("a", "A1"): 3,
        ("b", "5"): 3,
    }
    with pytest.raises(ValueError, match="hg19"):
        merge_cohort_databases(
            spark, [cohorts[0]._replace(build="hg19")], f"{tmp_path}/all"
        )
    with pytest.raises(ValueError, match="lacks required columns: sample_id"):
        merge_cohort_databases(
            spark, [cohorts[0]._replace(cnv_db=cohorts[0].gene_db)], f"{tmp_path}/all"
        )


@pytest.fixture
def publish_cohort(spark, cnv_db, gene_db, tmp_path):
    def publish(tag, *extra_exprs, genes=gene_db):
        cohort = Cohort(
            tag, "GRCh38", f"{tmp_path}/{tag}/cnvDB.tsv", f"{tmp_path}/{tag}/geneDB.tsv"
        )
        calls = (
            cnv_db.where("sample_id = '7'")
            .drop("cohort_tag")
            .selectExpr("*", "string(NULL) AS rcnv_id", *extra_exprs)
        )
        publish_database(spark, calls, cohort.cnv_db)
        publish_database(spark, genes, cohort.gene_db)
        return cohort

    return publish


def test_merge_preserves_raw_strings_in_extra_columns(
    spark, gene_db, publish_cohort, tmp_path
):
    cohorts = [
        publish_cohort("a", "'1.10' AS plate", "'1.10' AS lot", "1 AS depth"),
        publish_cohort("b", "'1E5' AS plate", "'2' AS lot", "2.5D AS depth"),
        publish_cohort(
            "c", "'P3' AS plate", genes=gene_db.selectExpr("*", "'curated' AS remark")
        ),
    ]
    assert row_multiset(
        merge_cohort_databases(spark, cohorts, f"{tmp_path}/all"), "remark"
    ) == {("curated",): 3}
    calls = read_table(spark, f"{tmp_path}/all/GRCh38/cnvDB.parquet")
    assert set(row_multiset(calls, "plate", "lot", "depth")) == {
        ("1.10", "1.10", 1),
        ("1E5", "2", 2.5),
        ("P3", None, None),
    }


@pytest.mark.parametrize("loeuf", ["0.3D", "double(NULL)"])
def test_merge_rejects_conflicting_gene_rows(
    spark, gene_db, publish_cohort, tmp_path, loeuf
):
    rescored_df = gene_db.selectExpr(
        "* EXCEPT (loeuf)", f"if(allele = 'DUP', {loeuf}, loeuf) AS loeuf"
    )
    with pytest.raises(
        ValueError, match="disagree on loeuf of chr1_1_9_DUP, transcript T1"
    ):
        merge_cohort_databases(
            spark,
            [publish_cohort("a"), publish_cohort("b", genes=rescored_df)],
            f"{tmp_path}/all",
        )
    assert not (tmp_path / "all").exists()


def test_call_gene_table_scans_each_database_once(
    spark, cnv_db, gene_db, tmp_path, no_broadcasts
):
    write_table(cnv_db, f"{tmp_path}/cnvDB.parquet")
    write_table(gene_db, f"{tmp_path}/geneDB.parquet")
    plan = explain_plan(
        call_gene_table(
            *(
                read_table(spark, f"{tmp_path}/{name}.parquet")
                for name in ("cnvDB", "geneDB")
            )
        )
    )
    assert plan.count("FileScan parquet") == 2 and "ExistingRDD" not in plan
