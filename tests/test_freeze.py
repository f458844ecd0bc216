"""Test the data freeze on a small synthetic study that covers every call status."""

import json
import math
from datetime import UTC, datetime

from cnvlake.jobs.freeze import freeze_calls
from cnvlake.sources.tables import read_table
from tests.builders import row_multiset, make_call, region, table


def test_each_call_gets_first_matching_status(spark, tmp_path):
    def make_qc_call(sample, start=1000, **overrides):
        return make_call(
            sample, start, start + 99, **{"two_algorithm_overlap": 0.6} | overrides
        )

    clean_samples = [f"quiet{i}" for i in range(20)]
    calls = [make_qc_call(sample) for sample in clean_samples] + [
        make_qc_call("noisy", 1000 + i) for i in range(30)
    ]
    calls += [
        make_qc_call("again"),
        make_qc_call("again", cnv_type="del", batch_id=2),
        make_qc_call("stranger"),
        make_qc_call(None),
    ]
    calls += [
        make_qc_call("gone"),
        make_qc_call("gone", chrom="chrM"),
        make_qc_call("unreliable", 1, two_algorithm_overlap=0.0),
    ]
    calls += [
        make_qc_call("poor", two_algorithm_overlap=value)
        for value in (None, 0.59, math.nan)
    ]
    calls += [
        make_qc_call("unmeasured", two_algorithm_overlap=None, genome_version="GRCh37")
    ] * 2
    names = [*clean_samples, "noisy", "again", "unreliable", "poor"]
    registry = [{"sample_id": name, "genome_version": "GRCh38"} for name in names]
    registry += [
        {"sample_id": name, "genome_version": "GRCh37"}
        for name in ("stranger", "unmeasured")
    ]
    registry += [
        {
            "sample_id": "gone",
            "genome_version": "GRCh38",
            "withdrawn_at": datetime(2024, 1, 1, tzinfo=UTC),
        }
    ]
    inputs = table(spark, "cnv_calls", calls), table(spark, "cohort_samples", registry)

    counts = freeze_calls(
        spark,
        *inputs,
        table(spark, "genome_regions", [region(0, 51)]),
        str(tmp_path),
        threshold=0.6,
    )
    assert set(row_multiset(counts.drop("cohort_tag"))) == {
        ("GRCh37", "kept", 2, 1, 1),
        ("GRCh38", "kept", 21, 21, 1),
        ("GRCh38", "invalid", 3, 2, 3),
        ("GRCh38", "unregistered", 1, 1, 1),
        ("GRCh38", "withdrawn", 1, 1, 1),
        ("GRCh38", "superseded", 1, 1, 1),
        ("GRCh38", "noisy_sample", 30, 1, 30),
        ("GRCh38", "problematic", 1, 1, 1),
        ("GRCh38", "low_quality", 2, 1, 1),
    }
    frozen, excluded = (
        read_table(spark, f"{tmp_path}/{name}.parquet")
        for name in ("GRCh37/cnvDB", "left_out")
    )
    assert (
        frozen.columns
        == ["cnv_id", *inputs[0].columns, "problematic_regions_overlap"]
        == excluded.columns[:-1]
    )
    assert excluded.count() == 37 and excluded.where("sample_id = 'gone'").isEmpty()
    assert json.loads((tmp_path / "run_summary.json").read_text())["threshold"] == 0.6
