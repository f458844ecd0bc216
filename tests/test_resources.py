"""Test canonical transcripts and resource releases using synthetic downloads."""

import gzip

import pytest
from cnvlake.jobs.release import build_resource_release
from cnvlake.plans.effects import TranscriptIndex
from cnvlake.plans.gene_model import transcripts
from cnvlake.sources.tables import read_table
from tests.builders import make_df, explain_plan, table, transcript


def make_isoform(gene_id, name, exons, cds=(), canonical=False):
    rows = transcript(name, exons, cds=cds, canonical=canonical)[1:]
    return [(*row[:8], row[8].replace(f"ENSG{name}", gene_id), row[9]) for row in rows]


def test_exon_lists_are_joined_after_sorting_pairs(spark):
    transcript_index = TranscriptIndex(
        table(spark, "gene_features", transcript(1, [(1, 9)])), ["exons"]
    )
    variants = make_df(
        spark,
        "chrom string, start_pos long, end_pos long, cnv_type string",
        [("chr1", 1, 5, "DEL")],
    )
    plan = explain_plan(transcript_index.pair(variants))
    assert plan.index("BroadcastHashJoin [_transcript") < plan.index("Window")
