"""Every query expressible in SQL must match its reference SQL, run by DuckDB on the same tables."""

import pytest

from cnvlake.queries import (
    annotation,
    carriers,
    constraint,
    databases,
    maintenance,
    models,
    quality,
    recurrent,
    regions,
    resources,
    sites,
)
from cnvlake.queries.sql import build_statement
from tests.comparison import assert_same_rows, connect

QUERY_SQL_NAMES = {
    databases.validate_calls: "rejected_calls",
    databases.export_unique_variants: "annotator_input",
    databases.build_cnv_db: "call_database",
    databases.build_gene_db: "gene_database",
    databases.build_gene_db_grch37: "gene_database_grch37",
    databases.build_call_gene_table: "call_gene_table",
    databases.join_bucketed_databases: "call_gene_table",
    databases.variant_gene_summary: "variant_summaries",
    databases.cnv_db_dictionary: "call_dictionary",
    databases.gene_db_dictionary: "gene_dictionary",
    databases.database_link_audit: "link_audit",
    databases.convert_table_formats: "layout_totals",
    annotation.overlap_transcripts: "transcript_overlaps",
    annotation.number_exons_introns: "exon_intron_numbers",
    annotation.classify_consequences: "positional_consequences",
    annotation.match_known_svs: "known_site_matches",
    annotation.annotate_effects: "effect_report",
    annotation.nearest_gene_intergenic: "nearest_genes",
    annotation.transcript_match_audit: "transcript_match_audit",
    annotation.annotation_summary: "annotation_summary",
    annotation.annotator_agreement: "annotator_agreement",
    regions.read_region_tracks: "track_intervals",
    regions.build_region_catalog: "region_catalog",
    regions.multi_region_overlap: "track_overlaps",
    regions.interval_join_regions: "variant_region_pairs",
    regions.x_region_calls_by_sex: "x_region_rates",
    resources.build_transcript_db: "transcript_database",
    resources.export_locus_intervals: "locus_intervals",
    resources.select_locus_genes: "locus_genes",
    resources.build_genesets: "locus_genesets",
    recurrent.annotate_recurrent: "flagged_calls",
    recurrent.recurrent_sample_counts: "recurrent_sample_counts",
    recurrent.geneset_match_counts: "geneset_matches",
    recurrent.recurrent_vs_published: "rates_against_published",
    recurrent.recurrent_method_concordance: "method_concordance",
    recurrent.discover_recurrent_genesets: "unexplained_genesets",
    constraint.sample_gene_carriers: "sample_gene_carriers",
    constraint.gene_carrier_counts: "gene_carrier_counts",
    constraint.constraint_report: "constraint_curve",
    constraint.constraint_report_by_cohort: "cohort_curves",
    constraint.constraint_decile_enrichment: "decile_enrichment",
    constraint.constraint_coverage_by_build: "constraint_coverage",
    carriers.sample_burden: "sample_burden",
    carriers.rare_constrained_deletions: "rare_constrained_deletions",
    carriers.exon_carrier_counts: "exon_carriers",
    carriers.top_genes_by_cohort: "top_genes",
    sites.merge_call_intervals: "copy_number_regions",
    sites.carrier_depth_track: "carrier_depth",
    sites.cluster_reciprocal_variants: "variant_clusters",
    sites.variant_cohort_frequency: "cohort_frequencies",
    quality.cohort_call_summary: "call_summary",
    quality.conflicting_calls: "conflicting_calls",
    quality.recall_concordance: "recall_concordance",
    quality.trim_outlier_samples: "outlier_samples",
    quality.quality_threshold_sweep: "threshold_sweep",
    quality.freeze_analysis_calls: "call_status_counts",
    models.gene_case_control: "case_control_tests",
    models.recurrent_disease_risk: "pooled_odds_ratios",
    maintenance.extend_gene_db: "added_gene_rows",
    maintenance.refresh_region_overlap: "overlap_changes",
    maintenance.extend_recurrent_catalog: "flag_changes",
    maintenance.remove_withdrawn_samples: "withdrawal_report",
}

# These queries are sensitive to exact boundaries, ties and unusual numeric values.
EDGE_SENSITIVE = [
    databases.cnv_db_dictionary,
    annotation.annotate_effects,
    annotation.nearest_gene_intergenic,
    regions.interval_join_regions,
    resources.select_locus_genes,
    recurrent.recurrent_method_concordance,
    carriers.exon_carrier_counts,
    sites.merge_call_intervals,
    quality.recall_concordance,
    quality.quality_threshold_sweep,
]

# Together these queries cover every lookup type: by variant, sample, transcript, position, interval and cell.
LOOKUP_HEAVY = [
    databases.build_call_gene_table,
    annotation.annotate_effects,
    constraint.constraint_report_by_cohort,
    sites.variant_cohort_frequency,
    quality.cohort_call_summary,
    quality.conflicting_calls,
]


@pytest.mark.parametrize("query", EDGE_SENSITIVE, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, query):
    expected = (
        connect(odd_dir).sql(build_statement(QUERY_SQL_NAMES[query])).to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(query(spark, odd_dir), expected)


@pytest.mark.parametrize("query", LOOKUP_HEAVY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, data_dir, duck, no_broadcasts, query
):
    assert_same_rows(
        query(spark, data_dir),
        duck.sql(build_statement(QUERY_SQL_NAMES[query])).to_arrow_table(),
    )
