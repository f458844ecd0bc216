"""End-to-end tests of the library and CLI on a small synthetic cohort."""

import json
from dataclasses import replace

import pytest

from cnvlake import cli
from cnvlake.jobs.databases import annotate_effects
from cnvlake.sources.tables import read_table, write_table
from tests.builders import score, table

CALLS = """SampleID\tChr\tStart\tEnd\tType\tTwo_Algorithm_Overlap\tplate
007\tchr1\t900\t3500\tDEL\t0.9\tA1
008\tchr1\t900\t3500\tDEL\t0.1\tA2
008\tchr1\t50001\t50100\tDUP\t\tA2
009\tchr1\t900\t3500\tdel\t1\tA3
"""


def test_cli_runs_dataset_queries(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "transcript_match_audit",
            "--data-dir",
            data_dir,
            "--result",
            f"{tmp_path}/audit.csv",
        ]
    )
    assert read_table(spark, f"{tmp_path}/audit.csv").columns == [
        "total_transcripts",
        "matched",
        "not_matched",
    ]
    with pytest.raises(SystemExit, match="Unknown query 'nothing'"):
        cli.main(["query", "--name", "nothing", "--data-dir", data_dir])


def test_cli_reports_unparseable_value(spark, tmp_path):
    (tmp_path / "typo.tsv").write_text("chrom\tstart_pos\nchr1\t50,001\n")
    with pytest.raises(
        SystemExit, match="^cnvlake: Column start_pos must be bigint but holds 50,001$"
    ):
        cli.main(
            [
                "convert-table",
                "--table",
                f"{tmp_path}/typo.tsv",
                "--output",
                f"{tmp_path}/calls.parquet",
            ]
        )


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out
