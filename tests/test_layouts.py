"""Storage layouts: bucketing for shuffle-free joins, and compaction for row-group skipping in lookups."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cnvlake.jobs.linking import (
    join_linked_databases,
    link_databases,
    read_linked_call_genes,
)
from cnvlake.jobs.searching import compact_store, search_store
from cnvlake.plans import search
from cnvlake.plans.calls import with_cnv_id
from cnvlake.plans.genes import call_gene_table
from cnvlake.session import checkpoint
from cnvlake.sources import layouts
from cnvlake.sources.databases import read_cnv_db, with_published_headers
from cnvlake.sources.dataset import filter_by_build
from cnvlake.sources.layouts import Clustering
from cnvlake.sources.tables import read_parquet, write_table
from cnvlake.streaming.portions import read_appended, list_batch_ids
from tests.builders import row_multiset, make_df, explain_plan

N_CALLS = 60_000


@pytest.fixture(scope="module")
def cnv_db(spark):
    """Four scattered calls per sample. A third share one variant, a few are very long, and some have a null ID."""
    calls = spark.range(N_CALLS, numPartitions=2).selectExpr(
        "id % 3 = 0 AS is_common",
        "id",
        "if(id % 3 = 0, 1000, pmod(xxhash64(id), 100000000) + 1) AS start_pos",
    )
    calls = calls.selectExpr(
        "concat('s', id DIV 4) AS sample_id",
        "if(is_common, 'chr9', concat('chr', id % 5 + 1)) AS chrom",
        "start_pos",
        "start_pos + if(is_common, 500, if(id % 101 = 0, 90000000, id % 50000)) AS end_pos",
        "if(id % 1000 = 1, NULL, 'DEL') AS cnv_type",
        "'GRCh38' AS genome_version",
        "if(is_common, '9p_del', NULL) AS rcnv_id",
    )
    return checkpoint(with_cnv_id(calls))


@pytest.fixture(scope="module")
def gene_db(cnv_db):
    variants = cnv_db.where("start_pos % 2 = 0").select("cnv_id").distinct()
    genes_expr = "inline(array(('G2', true), ('G1', true), ('G1', true), ('G3', false))) AS (gene_id, canonical)"
    return checkpoint(
        variants.selectExpr(
            "cnv_id", "'DEL' AS allele", genes_expr, "0.5D AS exon_overlap"
        )
    )


def write_batched_databases(cnv_db, gene_db, store_dir):
    batched_calls = with_published_headers(cnv_db).selectExpr(
        "*", "pmod(hash(SampleID), 20) AS portion"
    )
    batched_calls.write.partitionBy("portion").parquet(f"{store_dir}/cnvDB.parquet")
    write_table(gene_db, f"{store_dir}/geneDB.parquet")
    return str(store_dir)


@pytest.fixture(scope="module")
def store(spark, cnv_db, gene_db, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    compact_store(
        spark, write_batched_databases(cnv_db, gene_db, store_dir), group_rows=1000
    )
    return store_dir


def count_scanned_rows(df):
    """Execute `df` and return the number of rows output by its Parquet scan, before post-scan filters."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    plan = plan.plan() if plan.nodeName() == "ResultQueryStage" else plan
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_linked_databases_join_without_a_shuffle(
    spark, cnv_db, gene_db, tmp_path, configure
):
    link_databases(spark, cnv_db, gene_db, f"{tmp_path}/linked", buckets=6)
    expected = row_multiset(call_gene_table(cnv_db, gene_db))
    joined = read_linked_call_genes(spark, f"{tmp_path}/linked")
    assert row_multiset(joined) == expected
    assert explain_plan(joined).count("Bucketed: true") == 2 and not re.search(
        r"\bExchange", explain_plan(joined)
    )
    assert (
        explain_plan(joined.where("cnv_id = 'chr1_1_2_DEL'")).count(
            "SelectedBucketsCount: 1 out of 6"
        )
        == 2
    )
    assert spark.catalog.listTables() == []

    buckets = [
        pq.read_table(file)["cnv_id"].to_pylist()
        for file in tmp_path.glob("linked/calls/*.parquet")
    ]
    assert len(buckets) == 6 and all(
        ids == sorted(ids) and len(ids) < N_CALLS / 8 for ids in buckets
    )
    configure("spark.cnvlake.maxBroadcastSize", "0")
    assert (
        row_multiset(
            join_linked_databases(
                spark, f"{tmp_path}/linked", f"{tmp_path}/pairs.parquet"
            )
        )
        == expected
    )


def test_empty_databases_can_be_linked(spark, cnv_db, gene_db, tmp_path):
    link_databases(
        spark, cnv_db.where("false"), gene_db.where("false"), f"{tmp_path}/linked"
    )
    assert read_linked_call_genes(spark, f"{tmp_path}/linked").collect() == []


def test_compaction_merges_files_and_preserves_rows_and_headers(
    spark, cnv_db, gene_db, store
):
    calls = read_appended(spark, f"{store}/cnvDB.parquet")
    assert calls.columns == with_published_headers(cnv_db).columns and row_multiset(
        calls
    ) == row_multiset(cnv_db)
    assert row_multiset(read_parquet(spark, f"{store}/geneDB.parquet")) == row_multiset(
        gene_db
    )
    assert len(calls.inputFiles()) == 4 and list_batch_ids(
        spark, f"{store}/cnvDB.parquet"
    ) == [-1]


def test_lookup_by_locus_sample_or_variant_skips_most_row_groups(spark, store):
    calls = filter_by_build(read_cnv_db(spark, f"{store}/cnvDB.parquet"), "GRCh38")
    locus = make_df(
        spark,
        "chrom string, start_pos long, end_pos long",
        [("chr2", 80_000_000, 80_100_000)],
    )
    variant = make_df(spark, "cnv_id string", [("chr9_1000_1500_DEL",)])
    lookups = [
        search.prefilter_calls_by_loci(calls, locus),
        search.filter_by_values(
            calls, make_df(spark, "sample_id string", [("s4321",)])
        ),
        search.filter_by_values(
            read_parquet(spark, f"{store}/geneDB.parquet"), variant
        ),
    ]
    assert [0 < count_scanned_rows(df) < N_CALLS / 8 for df in lookups] == [True] * 3


@pytest.mark.parametrize("spelled_out", [500, 0])
def test_search_matches_full_scan(spark, cnv_db, store, monkeypatch, spelled_out):
    monkeypatch.setattr(search, "MOST_SPELLED_OUT", spelled_out)
    loci = {
        "chr2:80000000-80100000": ("chr2", 80_000_000, 80_100_000),
        "9:1500-1500": ("chr9", 1500, 1500),
    }
    loci |= {"chr9:1501-1600": ("chr9", 1501, 1600)}
    samples = ["s0", "s3", "s3", "it's absent"]
    expected = Counter()
    for (cnv_id, sample_id, chrom, start, end, *_, flag), n_rows in row_multiset(
        cnv_db
    ).items():
        hits = [
            name
            for name, (contig, lo, hi) in loci.items()
            if contig == chrom and max(lo, start) <= min(hi, end)
        ]
        for request in [("locus", name) for name in hits] + [("sample", sample_id)] * (
            sample_id in samples
        ):
            expected[
                *request,
                sample_id,
                cnv_id,
                n_rows,
                flag,
                ("G1", "G2") if cnv_id and start % 2 == 0 else (),
            ] = 1
    assert (
        row_multiset(search_store(spark, str(store), "GRCh38", [*loci, *loci], samples))
        == expected
    )


def test_empty_search_returns_no_rows_and_malformed_locus_raises(spark, store):
    assert search_store(spark, str(store), "GRCh38").collect() == []
    with pytest.raises(ValueError, match="7:9-1"):
        search_store(spark, str(store), "GRCh38", ["7:9-1"])


def test_failed_compaction_leaves_store_unchanged(
    spark, cnv_db, gene_db, tmp_path, monkeypatch
):
    def fail_after_partial_write(_, df, path, *__):
        df.limit(5).write.parquet(path)
        raise OSError("The disk is full")

    monkeypatch.setattr(Clustering, "write", fail_after_partial_write)
    with pytest.raises(OSError, match="disk is full"):
        compact_store(spark, write_batched_databases(cnv_db, gene_db, tmp_path))
    assert read_appended(spark, f"{tmp_path}/cnvDB.parquet").count() == N_CALLS
    assert read_parquet(spark, f"{tmp_path}/geneDB.parquet").count() == gene_db.count()


def test_bucket_count_scales_with_row_size_to_fit_sort_limit(
    spark, cnv_db, gene_db, tmp_path, monkeypatch
):
    monkeypatch.setattr(layouts, "SORTED_BYTES", 2**21)
    link_databases(
        spark,
        cnv_db.selectExpr("*", "repeat('x', 1000) AS note"),
        gene_db,
        f"{tmp_path}/linked",
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("linked/calls/*.parquet")
    ]
    assert max(row_counts) * 1000 < layouts.SORTED_BYTES
    assert (
        read_linked_call_genes(spark, f"{tmp_path}/linked").count()
        == call_gene_table(cnv_db, gene_db).count()
    )


def test_compaction_partition_count_scales_with_row_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layouts, "SORTED_BYTES", 2**20)
    df = spark.range(4000).selectExpr("id", "repeat('x', 1000) AS note")
    Clustering(["id"], []).write(df, f"{tmp_path}/sorted", 500_000, df.columns)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("sorted/*.parquet")
    ]
    assert len(row_counts) == 4 and sum(row_counts) == 4000
