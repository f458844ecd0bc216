"""Test that call-gene partitions stay balanced despite join fan-out on a common variant. All rows are synthetic."""

from cnvlake.jobs.databases import build_call_gene_table
from tests.builders import row_multiset, make_df


def test_skewed_variant_is_written_by_multiple_tasks(
    spark, tmp_path, no_broadcasts, small_tasks
):
    cnv_id_expr = "CASE WHEN id % 4 = 0 THEN 'common' WHEN id % 100 != 1 THEN string(id) END AS cnv_id"
    calls = spark.range(80_000, numPartitions=4).selectExpr(
        "string(id DIV 8) AS sample_id", cnv_id_expr
    )
    rows = [
        ("G", "2"),
        ("G", "2"),
        ("G", "uncalled"),
        ("G", None),
        *((f"G{n}", "common") for n in range(10)),
    ]
    genes = make_df(spark, "gene_id string, cnv_id string", rows)
    pairs = build_call_gene_table(spark, calls, genes, f"{tmp_path}/pairs.parquet")
    expected = calls.join(genes, "cnv_id", "left")
    assert pairs.columns == expected.columns and row_multiset(pairs) == row_multiset(
        expected
    )
    rows_per_file = [
        n
        for _, n in pairs.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    ]
    assert max(rows_per_file) < sum(rows_per_file) / 3
