"""Test write options that reduce disk and memory usage for large tables. All data is synthetic."""

import pytest

from cnvlake.sources.tables import OPEN_FILES_SETTING, stored
from tests.builders import row_multiset, make_call, table


@pytest.mark.parametrize("name", ["calls.tsv", "calls.csv"])
def test_gzip_text_round_trips_without_changing_output_path(spark, tmp_path, name):
    calls_df = table(
        spark,
        "cnv_calls",
        [make_call("007", 1, 10, note=' a, "b" é ', log_ratio=1 / 3)] * 2,
    )
    assert row_multiset(
        stored(calls_df, f"{tmp_path}/{name}", gzip=True)
    ) == row_multiset(calls_df)
    assert {file.suffix for file in tmp_path.glob(f"{name}/part-*")} == {".gz"}


@pytest.mark.parametrize("folders", [3, 40])
def test_partitioned_write_uses_concurrent_writers(
    spark, tmp_path, open_files, folders
):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", f"concat('c', id % {folders}) AS cohort_tag"
    )
    assert row_multiset(
        stored(df, f"{tmp_path}/tree.parquet", partition_by=["cohort_tag"])
    ) == row_multiset(df)
    assert (
        list(open_files.values()) == [32]
        and spark.conf.get(OPEN_FILES_SETTING, None) is None
    )
