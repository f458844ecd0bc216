"""Test deliveries with mixed formats and schema drift. The unparseable values are synthetic."""

from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cnvlake.jobs.databases import build_cnv_db
from cnvlake.jobs.intake import reconcile_deliveries
from cnvlake.sources.calls import read_calls
from cnvlake.sources.tables import read_parquet
from tests.builders import row_multiset, region, table

CORE = {
    "sample_id": "a",
    "chrom": "chr1",
    "start_pos": 1,
    "end_pos": 10,
    "cnv_type": "DEL",
}


def write_parquet_file(path, without=(), **cells):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: [value]
                for name, value in (CORE | cells).items()
                if name not in without
            }
        ),
        path,
    )
    return str(path)


def write_text_file(path, extra_headers, *lines):
    path.write_text(
        "\n".join([f"SampleID|Chr|Start|End|Type|{extra_headers}", *lines]).replace(
            "|", "\t"
        )
    )
    return str(path)


@pytest.mark.parametrize(
    ("plain", "richer"), list(permutations(["a.parquet", "z/deeper/b.parquet"]))
)
def test_recursive_read_merges_schemas_of_all_files(spark, tmp_path, plain, richer):
    write_parquet_file(tmp_path / "tree.parquet" / plain)
    write_parquet_file(
        tmp_path / "tree.parquet" / richer,
        sample_id="b",
        plate="P1",
        genome_version="GRCh37",
    )
    merged = read_parquet(spark, f"{tmp_path}/tree.parquet")
    assert row_multiset(merged, "sample_id", "plate") == {
        ("a", None): 1,
        ("b", "P1"): 1,
    }
    regions = table(spark, "genome_regions", [region(0, 4)])
    cnv_db = build_cnv_db(
        spark,
        f"{tmp_path}/tree.parquet",
        regions,
        f"{tmp_path}/cnvDB.parquet",
        "GRCh38",
    )
    assert row_multiset(cnv_db, "sample_id", "plate", "genome_version") == {
        ("a", None, "GRCh38"): 1
    }


def test_partition_columns_are_discovered_at_any_depth(spark, tmp_path):
    write_parquet_file(tmp_path / "one/genome_version=GRCh38/a.parquet")
    write_parquet_file(
        tmp_path / "two/june/genome_version=GRCh37/site=N%2FE + 1/b.parquet",
        sample_id="b",
    )
    write_parquet_file(tmp_path / "two/may/c.parquet", sample_id="c", site="own")
    calls = read_calls(spark, [f"{tmp_path}/one", f"{tmp_path}/two"])
    expected = {
        ("a", "GRCh38", None): 1,
        ("b", "GRCh37", "N/E + 1"): 1,
        ("c", None, "own"): 1,
    }
    assert row_multiset(calls, "sample_id", "genome_version", "site") == expected


def test_column_names_are_normalized_across_files(spark, tmp_path):
    write_parquet_file(tmp_path / "tree/a.parquet", plate="P1")
    write_parquet_file(
        tmp_path / "tree/b.parquet",
        ["sample_id", "start_pos"],
        SampleID="b",
        Start=5,
        PLATE="P2",
    )
    calls = read_calls(spark, f"{tmp_path}/tree")
    assert row_multiset(calls) == {
        ("a", "chr1", 1, 10, "DEL", "P1"): 1,
        ("b", "chr1", 5, 10, "DEL", "P2"): 1,
    }


@pytest.mark.parametrize("n_files", [1, 70])
def test_type_conflicts_and_missing_required_columns_raise_descriptive_errors(
    spark, tmp_path, n_files
):
    def assert_rejected(message, **overrides):
        invalid_file = write_parquet_file(
            tmp_path / "tree/odd one.parquet", **overrides
        )
        for deliveries in (
            f"{tmp_path}/tree",
            [f"{tmp_path}/tree/0.parquet", invalid_file],
        ):
            with pytest.raises(ValueError, match=message):
                reconcile_deliveries(spark, deliveries, f"{tmp_path}/out")

    for i in range(n_files):
        write_parquet_file(tmp_path / f"tree/{i}.parquet", plate=7)
    assert_rejected(r"conflicting types: plate \(bigint or string\)", plate="P1")
    assert_rejected(
        "odd one.parquet lacks required columns: end_pos, cnv_type",
        without=["end_pos", "cnv_type"],
    )
    assert not (tmp_path / "out").exists()


def test_all_null_required_column_is_not_treated_as_missing(spark, tmp_path):
    write_parquet_file(tmp_path / "tree/a.parquet", end_pos=2**63 - 1)
    write_parquet_file(tmp_path / "tree/b.parquet", end_pos=pa.scalar(None, pa.int64()))
    assert row_multiset(read_calls(spark, f"{tmp_path}/tree"), "end_pos") == {
        (2**63 - 1,): 1,
        (None,): 1,
    }


def test_types_are_resolved_across_deliveries_in_any_order(spark, tmp_path):
    deliveries = [
        write_parquet_file(
            tmp_path / "typed.parquet", plate=7, depth=0.5, lane=1, passed=True
        ),
        write_text_file(
            tmp_path / "old.tsv",
            "plate|depth|lane|lot",
            "007|chr1|1|10|DEL|1.10|2.50|2.5|1E5",
        ),
        write_text_file(
            tmp_path / "new.tsv",
            "copy_number|PLATE|passed",
            "c|chr1|1|10|DEL|3|P3|maybe",
        ),
    ]
    expected_types = {"copy_number": "int", "depth": "double", "lane": "double"}
    expected_types |= dict.fromkeys(["lot", "passed", "plate"], "string")
    for i, paths in enumerate([deliveries, deliveries[::-1]]):
        calls = reconcile_deliveries(spark, paths, f"{tmp_path}/{i}").drop(
            "unreadable", *list(CORE)[1:]
        )
        assert [(name.lower(), dtype) for name, dtype in calls.dtypes[1:]] == list(
            expected_types.items()
        )
        assert row_multiset(calls) == {
            ("a", None, 0.5, 1, None, "true", "7"): 1,
            ("007", None, 2.5, 2.5, "1E5", None, "1.10"): 1,
            ("c", 3, None, None, None, "maybe", "P3"): 1,
        }


def test_only_rows_with_unparseable_positions_are_quarantined(spark, tmp_path):
    lines = [
        "a|chr1|.|1,000|DEL|2",
        *["b|chr1|5|?|DEL|two"] * 2,
        "c|chrM|||del|",
        "|chr1|9|NA|DEL|1",
    ]
    deliveries = [write_text_file(tmp_path / "calls.tsv", "copy_number", *lines)]
    deliveries += [
        write_parquet_file(tmp_path / "texts.parquet", sample_id="d", start_pos="n/a")
    ]
    assert reconcile_deliveries(spark, deliveries, str(tmp_path)).count() == 6
    assert row_multiset(
        read_parquet(spark, f"{tmp_path}/quarantine.parquet"),
        "start_pos",
        "copy_number",
        "unreadable",
    ) == {
        (None, "2", ("start_pos=.", "end_pos=1,000")): 1,
        (5, "two", ("end_pos=?",)): 2,
        (None, None, ("start_pos=n/a",)): 1,
    }
    parsed = read_parquet(spark, f"{tmp_path}/calls.parquet")
    assert row_multiset(parsed) == {
        ("c", "chrM", None, None, "del", None): 1,
        (None, "chr1", 9, None, "DEL", "1"): 1,
    }
