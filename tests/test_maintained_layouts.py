"""Maintenance jobs preserve a database's columns, headers, partitioning and sort order."""

import pytest

from cnvlake.jobs import maintenance
from cnvlake.jobs.searching import compact_store
from cnvlake.plans import search
from cnvlake.plans.calls import call_database, region_coverage
from cnvlake.plans.genes import cast_effects
from cnvlake.sources.databases import read_cnv_db, with_published_headers
from cnvlake.sources.tables import read_parquet, write_table
from cnvlake.streaming.portions import list_batch_ids
from tests.builders import (
    row_multiset,
    make_call,
    make_catalog_entry,
    make_effect,
    make_df,
    region,
    table,
)
from tests.test_layouts import count_scanned_rows
from tests.test_parquet_trees import write_tree

N_CALLS = 20_000


def withdraw(spark, root, sample_id):
    samples = make_df(
        spark, "sample_id string, withdrawn_at string", [(sample_id, "2024-03-01")]
    )
    return maintenance.remove_withdrawn_samples(
        spark, f"{root}/cnvDB.parquet", f"{root}/geneDB.parquet", samples
    )


def upsert(spark, root, loads, **flag_options):
    paths = f"{root}/cnvDB.parquet", f"{root}/quarantine.parquet"
    return maintenance.upsert_cnv_db(
        spark, loads, table(spark, "genome_regions", []), *paths, **flag_options
    )


def write_tsv_load(root, sample_id, **extra_columns):
    record = make_call(sample_id, 1, 9, **extra_columns)
    (root / f"{sample_id}.tsv").write_text(
        "\t".join(record) + "\n" + "\t".join(map(str, record.values())) + "\n"
    )
    return f"{root}/{sample_id}.tsv"


@pytest.fixture
def store(spark, tmp_path):
    """A store with the published headers, compacted from several batches of calls. Each sample `sN` has one call."""
    calls = spark.range(1, N_CALLS + 1, numPartitions=2).selectExpr(
        "concat('s', id) AS sample_id",
        "'chr1' AS chrom",
        "1000 * id AS start_pos",
        "1000 * id + 99 AS end_pos",
        "'DEL' AS cnv_type",
        "1L AS batch_id",
        "'GRCh38' AS genome_version",
    )
    calls = call_database(calls, region_coverage(table(spark, "genome_regions", [])))
    calls = with_published_headers(
        calls.selectExpr("*", "string(NULL) AS rcnv_id", "start_pos % 3 AS portion")
    )
    write_table(calls, f"{tmp_path}/cnvDB.parquet", partition_by=["portion"])
    genes = cast_effects(
        table(
            spark,
            "variant_effects",
            [make_effect(1000, 1099, 1), make_effect(5, 50, 2)],
        )
    )
    write_table(with_published_headers(genes), f"{tmp_path}/geneDB.parquet")
    compact_store(spark, str(tmp_path), group_rows=1000)
    return tmp_path


def assert_lookup_skips_rows(spark, store, sample_id):
    path = f"{store}/cnvDB.parquet"
    assert list_batch_ids(spark, path) == [-1]
    assert not {"sample_id", "cnv_id", "rcnv_id", "problematic_regions_overlap"} & {
        *read_parquet(spark, path).columns
    }
    calls = read_cnv_db(spark, path)
    locus = make_df(
        spark,
        "chrom string, start_pos long, end_pos long",
        [("chr1", 4_500_000, 4_510_000)],
    )
    assert 0 < count_scanned_rows(search.prefilter_calls_by_loci(calls, locus)) <= 2000
    assert (
        0
        < count_scanned_rows(
            search.filter_by_values(
                calls, make_df(spark, "sample_id string", [(sample_id,)])
            )
        )
        <= 2000
    )


@pytest.mark.parametrize(
    "names", [("a", "b"), ("b", "a"), ("x y/a", "2024/site=north/a")]
)
def test_withdrawal_preserves_all_columns_when_file_schemas_differ(
    spark, tmp_path, names
):
    files = {
        f"{names[0]}.parquet": [
            {"cnv_id": "v", "sample_id": name} for name in ("gone", "first")
        ],
        f"{names[1]}.parquet": [
            {"CNV_ID": "v", "SampleID": name, "plate": "P1"}
            for name in ("gone", "second")
        ],
    }
    cnv_db = write_tree(tmp_path / "cnvDB.parquet", files)
    write_tree(tmp_path / "geneDB.parquet", {"genes.parquet": [{"cnv_id": "v"}]})
    before = read_cnv_db(spark, cnv_db)
    expected = row_multiset(before.where("sample_id != 'gone'"))
    assert withdraw(spark, tmp_path, "gone").collect() == [("v", 2, 2, 0, 1)]
    assert (
        "plate" in before.columns
        and row_multiset(read_cnv_db(spark, cnv_db), *before.columns) == expected
    )


@pytest.mark.parametrize("order", [1, -1])
def test_upsert_evolves_schema_for_added_missing_and_widened_columns(
    spark, tmp_path, order
):
    loads = [
        write_tsv_load(tmp_path, "a", depth=30, plate="1.10"),
        write_tsv_load(tmp_path, "b", depth=7.5, lane=2),
        write_tsv_load(tmp_path, "c", plate="P7", lane="left"),
    ]
    cnv_db = upsert(spark, tmp_path, loads[::order])
    assert sorted(cnv_db.select("sample_id", "depth", "plate", "lane").collect()) == [
        ("a", 30.0, "1.10", None),
        ("b", 7.5, None, "2"),
        ("c", None, "P7", "left"),
    ]


def test_withdrawal_preserves_data_skipping(spark, store):
    files_before = set(store.glob("cnvDB.parquet/*/part-*"))
    assert withdraw(spark, store, "s1").collect() == [
        ("chr1_1000_1099_DEL", 1, 0, 1, 0)
    ]
    assert (
        len(files_before - set(store.glob("cnvDB.parquet/*/part-*")))
        == 1
        < len(files_before)
    )
    assert read_parquet(spark, f"{store}/cnvDB.parquet").count() == N_CALLS - 1
    assert_lookup_skips_rows(spark, store, "s2")


def test_upsert_into_flagged_store_requires_recurrent_flags(spark, store):
    load = table(
        spark,
        "cnv_calls",
        [
            make_call("s1", 5, 50, batch_id=2),
            make_call("older", 5, 50, genome_version="GRCh37"),
        ],
    )
    with pytest.raises(ValueError, match="recurrent flags"):
        upsert(spark, store, [load])
    genesets = table(spark, "recurrent_genesets", [make_catalog_entry("1p", "ENSG2")])
    cnv_db = upsert(
        spark,
        store,
        [load],
        gene_db=f"{store}/geneDB.parquet",
        genesets=genesets,
        build="GRCh38",
    )
    assert row_multiset(cnv_db.where("start_pos < 2000"), "sample_id", "rcnv_id") == {
        ("s1", "1p_del"): 1
    }
    assert cnv_db.count() == N_CALLS
    assert_lookup_skips_rows(spark, store, "s1")


def test_catalog_updates_preserve_data_skipping(spark, store):
    cnv_db = f"{store}/cnvDB.parquet"
    gene_db = f"{store}/geneDB.parquet"
    changes = maintenance.refresh_region_overlap(
        spark, cnv_db, table(spark, "genome_regions", [region(0, 1500)])
    )
    assert row_multiset(changes, "cnv_id") == {("chr1_1000_1099_DEL",): 1}
    catalogs = (
        table(spark, "recurrent_genesets", entries)
        for entries in ([], [make_catalog_entry("1p", "ENSG1")])
    )
    changes = maintenance.extend_recurrent_catalog(
        spark, cnv_db, gene_db, *catalogs, "GRCh38", f"{store}/sets.tsv"
    )
    assert row_multiset(changes, "cnv_id") == {("chr1_1000_1099_DEL",): 1}
    updated_calls = read_cnv_db(spark, cnv_db).where(
        "problematic_regions_overlap > 0 OR rcnv_id IS NOT NULL"
    )
    assert row_multiset(updated_calls, "sample_id", "rcnv_id") == {("s1", "1p_del"): 1}
    assert_lookup_skips_rows(spark, store, "s1")
