"""Updates to stored tables, including recovery from partial failures."""

from contextlib import suppress
from itertools import count

import pytest

from cnvlake.jobs import maintenance
from cnvlake.jobs.databases import build_cnv_db
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.genes import cast_effects
from cnvlake.sources.amending import StoredTable
from cnvlake.sources.files import Location
from cnvlake.sources.tables import read_table, write_table
from tests.builders import row_multiset, make_call, make_effect, make_df, region, table


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def cut_power(monkeypatch):
    """Return a function that injects a single crash at the rename with the given zero-based index."""

    def fail_at_rename(rename_index):
        original_move_to = Location.move_to
        rename_counter = count()

        def failing_move_to(source, target):
            if next(rename_counter) == rename_index:
                raise SimulatedCrash
            original_move_to(source, target)

        monkeypatch.setattr(Location, "move_to", failing_move_to)

    return fail_at_rename


@pytest.fixture
def numbers(spark, tmp_path):
    path = f"{tmp_path}/numbers.parquet"
    write_table(spark.range(8, numPartitions=4), path)
    return path


def ids(spark, path):
    return sorted(row.id for row in read_table(spark, path).collect())


def test_overwrite_keeps_a_backup(spark, numbers):
    backup = write_table(read_table(spark, numbers).where("id < 2"), numbers)
    assert ids(spark, numbers) == [0, 1]
    assert spark.read.parquet(backup).count() == 8


def test_failed_write_leaves_table_unchanged(spark, numbers):
    bad_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('disk full'), id) AS id"
    )
    for write in (
        lambda: write_table(bad_df, numbers),
        lambda: StoredTable(spark, numbers).amend(insert=bad_df),
    ):
        with pytest.raises(Exception, match="disk full"):
            write()
        assert spark.read.parquet(numbers).count() == 8


def test_amend_rewrites_only_affected_files(spark, numbers, tmp_path):
    files_before = set(tmp_path.glob("numbers.parquet/part-*"))
    backup = StoredTable(spark, numbers).amend(
        Lookup(spark.range(1), ["id"]), spark.range(20, 21)
    )
    assert ids(spark, numbers) == [*range(1, 8), 20]
    assert len(files_before & set(tmp_path.glob("numbers.parquet/part-*"))) == 3
    assert spark.read.parquet(backup).count() == 2


def test_amend_deletes_rows_across_partitions(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    write_table(
        spark.range(4).selectExpr("id", "concat('a b:', id % 2) AS part"),
        path,
        partition_by=["part"],
    )
    StoredTable(spark, path).amend(delete=Lookup(spark.range(1, 3), ["id"]))
    assert row_multiset(read_table(spark, path)) == {(0, "a b:0"): 1, (3, "a b:1"): 1}
    StoredTable(spark, path).amend(delete=Lookup(spark.range(4), ["id"]))
    assert (
        read_table(spark, path).columns == ["id", "part"]
        and read_table(spark, path).isEmpty()
    )


@pytest.mark.parametrize("rename", range(5))
@pytest.mark.parametrize("whole_table", [False, True])
def test_interrupted_write_is_atomic(spark, numbers, cut_power, whole_table, rename):
    cut_power(rename)
    with pytest.raises(SimulatedCrash):
        if whole_table:
            write_table(spark.range(3, 10), numbers)
        else:
            StoredTable(spark, numbers).amend(
                Lookup(spark.range(3), ["id"]), spark.range(8, 10)
            )
    # The second rename commits the change.
    assert ids(spark, numbers) == list(range(8) if rename < 2 else range(3, 10))


LOADS = [
    [
        make_call("a", 1, 9),
        make_call("a", 20, 29),
        make_call("b", 1, 9),
        make_call("b", 1, 9),
        make_call(None, 1, 9),
        make_call(None, 1, 9),
    ],
    [
        make_call("a", 1, 8, batch_id=2),
        make_call("c", 9, 1, batch_id=2),
        make_call("b", 1, 7, batch_id=2, genome_version="GRCh37"),
    ],
    [
        make_call("a", 1, 6, batch_id=3),
        make_call("a", 1, 5, batch_id=4),
        make_call(None, 1, 5, batch_id=4),
    ],
]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 0, 1)])
def test_upsert_keeps_latest_batch_per_sample_in_any_load_order(spark, tmp_path, order):
    loads = [table(spark, "cnv_calls", LOADS[index]) for index in order]
    paths = f"{tmp_path}/calls.parquet", f"{tmp_path}/quarantine.parquet"
    cnv_db = maintenance.upsert_cnv_db(
        spark, loads, table(spark, "genome_regions", [region(0, 3)]), *paths
    )
    assert sorted(
        cnv_db.select("sample_id", "cnv_id", "problematic_regions_overlap").collect()
    ) == [
        ("a", "chr1_1_5_DEL", 2 / 5),
        ("b", "chr1_1_7_DEL", 0),
        ("b", "chr1_1_9_DEL", 2 / 9),
        ("c", "chr1_9_1_DEL", None),
    ]
    assert row_multiset(read_table(spark, paths[1]), "batch_id") == {(1,): 2, (4,): 1}


def test_upsert_does_not_overwrite_newer_batch_from_full_build(spark, tmp_path):
    regions = table(spark, "genome_regions", [])
    paths = (f"{tmp_path}/calls.parquet", f"{tmp_path}/aside.parquet")
    build_cnv_db(
        spark,
        table(
            spark, "cnv_calls", [make_call("a", 1, 9), make_call("a", 1, 9, batch_id=5)]
        ),
        regions,
        paths[0],
    )
    load = table(
        spark,
        "cnv_calls",
        [make_call("a", 1, 9, batch_id=3), make_call("b", 1, 9, batch_id=3)],
    )
    cnv_db = maintenance.upsert_cnv_db(spark, [load], regions, *paths)
    assert row_multiset(cnv_db, "sample_id", "batch_id") == {
        ("a", 1): 1,
        ("a", 5): 1,
        ("b", 3): 1,
    }


@pytest.mark.parametrize("failing_rename", [None, 2, 6])
def test_withdrawal_is_idempotent_and_recovers_from_crash(
    spark, tmp_path, cut_power, failing_rename
):
    cnv_db = f"{tmp_path}/calls.parquet"
    gene_db = f"{tmp_path}/genes.parquet"
    calls = [
        make_call("gone", 1, 2),
        make_call("gone", 1, 3),
        make_call("gone", None, 3),
        make_call("gone ", 1, 3),
        make_call(None, 1, 4),
    ]
    build_cnv_db(
        spark,
        table(spark, "cnv_calls", calls),
        table(spark, "genome_regions", []),
        cnv_db,
    )
    write_table(
        cast_effects(
            table(
                spark, "variant_effects", [make_effect(1, end, 1) for end in (2, 3, 9)]
            )
        ),
        gene_db,
    )
    samples = make_df(
        spark,
        "sample_id string, withdrawn_at string",
        [("gone", "2024-03-01"), ("gone ", None)],
    )

    cut_power(failing_rename)
    with suppress(SimulatedCrash):
        report = maintenance.remove_withdrawn_samples(spark, cnv_db, gene_db, samples)
        assert failing_rename is None
        assert sorted(report.collect()) == [
            ("chr1_1_2_DEL", 1, 0, 1, 0),
            ("chr1_1_3_DEL", 1, 1, 0, 1),
        ]
    maintenance.remove_withdrawn_samples(spark, cnv_db, gene_db, samples)
    assert row_multiset(read_table(spark, cnv_db), "sample_id") == {
        ("gone ",): 1,
        (None,): 1,
    }
    assert row_multiset(read_table(spark, gene_db), "cnv_id") == {
        ("chr1_1_3_DEL",): 1,
        ("chr1_1_9_DEL",): 1,
    }


def test_overlap_refresh_matches_full_rebuild_with_new_catalog(spark, tmp_path):
    calls = table(
        spark,
        "cnv_calls",
        [
            make_call("a", 1, 10),
            make_call("a", 1, 10),
            make_call("b", 50, 59),
            make_call("c", 1, 10, None),
        ],
    )
    old_regions, new_regions = (
        table(spark, "genome_regions", [region(0, end)]) for end in (3, 8)
    )
    build_cnv_db(spark, calls, old_regions, f"{tmp_path}/calls.parquet")
    changes = maintenance.refresh_region_overlap(
        spark, f"{tmp_path}/calls.parquet", new_regions
    )
    assert changes.collect() == [
        ("GRCh38", "chr1_1_10_DEL", 0.2, 0.7, 2, "now_excluded")
    ]
    rebuilt = build_cnv_db(spark, calls, new_regions, f"{tmp_path}/new.parquet")
    assert row_multiset(read_table(spark, f"{tmp_path}/calls.parquet")) == row_multiset(
        rebuilt
    )
