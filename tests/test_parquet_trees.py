"""File and partition discovery in Parquet directory trees created by other tools or by hand."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cnvlake.jobs.databases import build_cnv_db
from cnvlake.sources.tables import read_parquet
from tests.builders import row_multiset, explain_plan, table


def write_tree(root, files):
    for name, rows in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows), root / name)
    return str(root)


@pytest.mark.parametrize(
    "places",
    [
        {"": (None, None), "site=a/lane=1/": ("a", "1")},
        {"late/": (None, None), "site=a/lane=1/": ("a", "1")},
        {"site=a/": ("a", None), "site=b/lane=01/": ("b", "01")},
        {"site=a/lane=1/": ("a", "1"), "lane=2/site=b/": ("b", "2")},
        {"site=a/lane=1/": ("a", "1"), "site=a/lane=1/again/": ("a", "1")},
        {"a/b/c/d/e/site=x%3Ay z/lane=1/": ("x:y z", "1")},
    ],
    ids=[
        "loose file",
        "plain folder",
        "unequal depth",
        "other order",
        "folder inside",
        "deep",
    ],
)
def test_reads_all_files_and_partition_columns_from_irregular_tree(
    spark, tmp_path, places
):
    root = write_tree(
        tmp_path, {f"{subdir}rows.parquet": [{"place": subdir}] for subdir in places}
    )
    df = read_parquet(spark, root)
    assert row_multiset(df, "place", "site", "lane") == {
        (subdir, *values): 1 for subdir, values in places.items()
    }
    assert row_multiset(read_parquet(spark, root, df.schema)) == row_multiset(df)


@pytest.mark.parametrize("order", [1, -1])
def test_reads_partition_columns_from_multiple_roots(spark, tmp_path, order):
    write_tree(
        tmp_path,
        {"flat/rows.parquet": [{"id": 1}], "parted/site=a/rows.parquet": [{"id": 2}]},
    )
    assert row_multiset(
        read_parquet(spark, [f"{tmp_path}/flat", f"{tmp_path}/parted"][::order])
    ) == {(1, None): 1, (2, "a"): 1}


@pytest.mark.parametrize(
    "values", [["007", "7"], ["1.10", "2.5"], ["1E5", "12D"], [-1, 0, 12], [0.5, 2.0]]
)
def test_partition_values_are_inferred_as_numeric_only_if_lossless(
    spark, tmp_path, values
):
    root = write_tree(
        tmp_path,
        {f"site=a/plate={value}/rows.parquet": [{"id": 1}] for value in values},
    )
    df = read_parquet(spark, root)
    assert row_multiset(df) == {(1, "a", value): 1 for value in values}
    assert "PartitionFilters: [isnotnull(plate" in explain_plan(
        df.where(df.plate == values[0])
    )


def test_reads_sample_id_and_build_from_partition_paths(spark, tmp_path):
    interval = {"Chr": "chr1", "Start": 1, "End": 9, "Type": "DEL"}
    by_sample = write_tree(
        tmp_path / "by_sample",
        {"SampleID=007/genome_version=GRCh38/calls.parquet": [interval]},
    )
    unpartitioned_rows = [interval | {"SampleID": "loose", "genome_version": "GRCh38"}]
    grch37_rows = [interval | {"SampleID": "older"}]
    mixed = write_tree(
        tmp_path / "mixed",
        {
            "calls.parquet": unpartitioned_rows,
            "genome_version=GRCh37/calls.parquet": grch37_rows,
        },
    )
    regions = table(spark, "genome_regions", [])
    cnv_db = build_cnv_db(
        spark, [by_sample, mixed], regions, f"{tmp_path}/cnvDB.parquet", "GRCh38"
    )
    assert row_multiset(cnv_db, "sample_id") == {("007",): 1, ("loose",): 1}
