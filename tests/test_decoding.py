"""Test that values are not parsed redundantly. All rows are synthetic, and some are deliberately malformed."""

import re

import pytest
from cnvlake.sources.calls import read_calls
from tests.builders import row_multiset, make_df, explain_plan

HEADER = "SampleID\tChr\tStart\tEnd\tType\tLog_Ratio\tcalled_at\tplate"
LINES = [
    "007\tchr1\t1\t10\tDEL\t0.10\t2024-01-01T00:00:00Z\t5",
    "008\tchr1\tNA\t\tDUP\tNA\t\t6",
]


def write_calls_tsv(tmp_path, *extra_lines):
    (tmp_path / "calls.tsv").write_text("\n".join([HEADER, *LINES, *extra_lines]))
    return f"{tmp_path}/calls.tsv"


def parsed_once(spark, source):
    actual = read_calls(spark, source, parse_once=True)
    expected = read_calls(spark, source)
    assert actual.dtypes == expected.dtypes and row_multiset(actual) == row_multiset(
        expected
    )
    return actual


def test_parse_once_avoids_redundant_casts(spark, tmp_path):
    calls = parsed_once(spark, write_calls_tsv(tmp_path))
    expected = {("007", 1, 0.1, 5): 1, ("008", None, None, 6): 1}
    assert (
        row_multiset(calls, "sample_id", "start_pos", "Log_Ratio", "plate") == expected
    )
    assert "cast" not in explain_plan(calls.drop("plate"))


def test_parse_once_preserves_unparseable_values(spark, tmp_path):
    calls = parsed_once(
        spark, write_calls_tsv(tmp_path, "009\tchr1\t1,5\t10\tDEL\tlow\t\t7")
    )
    assert row_multiset(calls, "start_pos_text", "Log_Ratio") == {
        (None, "0.10"): 1,
        ("NA", "NA"): 1,
        ("1,5", "low"): 1,
    }


def test_parse_once_preserves_raw_text_when_merged_with_string_column(spark, tmp_path):
    schema = "sample_id string, chrom string, start_pos bigint, end_pos bigint, cnv_type string, log_ratio string"
    make_df(spark, schema, [("009", "chr1", 1, 10, "DEL", "low")]).write.parquet(
        f"{tmp_path}/more.parquet"
    )
    calls = parsed_once(spark, [write_calls_tsv(tmp_path), f"{tmp_path}/more.parquet"])
    assert row_multiset(calls, "Log_Ratio") == {("0.10",): 1, ("NA",): 1, ("low",): 1}
