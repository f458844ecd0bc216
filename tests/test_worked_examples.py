"""Test queries against hand-computed results on a small synthetic study."""

from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cnvlake.cli import dataset_queries
from cnvlake.sources.schemas import TABLES
from tests.builders import (
    row_multiset,
    make_call,
    make_catalog_entry,
    make_effect,
    region,
    score,
    table,
    transcript,
)
from tests.comparison import assert_same_rows

QUERIES = dataset_queries()
G1, G2, G3 = "ENSG1", "ENSG2", "ENSG3"
BOTH = "chr1_1001_4000_DEL"
FIRST = "chr1_1001_2000_DEL"
GAIN = "chr1_2000_3500_DUP"
DESERT = "chr1_20001_20100_DEL"
HALF_PAR = "chrX_101_200_DEL"
LESS_PAR = "chrX_102_201_DEL"
MISSPELT = "chr1_1_9_del"
UNCALLED = "chr1_7_8_DEL"
MAY = datetime(2024, 5, 1, tzinfo=UTC)
JUNE = datetime(2024, 6, 1, tzinfo=UTC)
EXONS = {1: [(1001, 1100), (1901, 2000)], 2: [(3001, 4000)], 3: [(5001, 6000)]}
FULL_OVERLAP = {"overlap_pc": "100", "consequence": "transcript_ablation"}
HALF_OVERLAP = {
    "overlap_pc": "50",
    "consequence": "coding_sequence_variant,intron_variant",
}

STUDY = {
    "gene_features": [
        row
        for build, genes in (("GRCh38", (1, 2, 3)), ("GRCh37", (1, 2)))
        for gene in genes
        for row in transcript(gene, EXONS[gene], build=build)
    ],
    "gene_constraints": [score(1, 0.2), score(2, 0.5), score(3, "NA")],
    "genome_regions": [
        region(5001, 5501),
        region(5001, 5501),
        region(0, 151, "PAR1", "chrX"),
    ],
    "candidate_loci": [("new", "1:1001-3501", "1:1001-6000", None)] * 2
    + [("half", "1:1-1500", "1:1-2000", None)],
    "recurrent_genesets": [
        make_catalog_entry("b", G1, "1:1001-2000"),
        make_catalog_entry("B", f"{G1}, {G1}", "1:3001-5000"),
        make_catalog_entry("far", f"{G2},{G3}", "not mapped"),
    ],
    "published_rates": [("B", "DEL", "s", 1, 6)] * 2
    + [("b", "DEL", "s", 0, 5), ("B", "DUP", "s", 1, 0), ("gone", "DEL", "s", 1, 5)],
    "cnv_calls": [
        *[make_call("a", 1001, 4000, two_algorithm_overlap=0.5)] * 2,
        make_call("a", 2000, 3500, "DUP", two_algorithm_overlap=0.9),
        make_call("a", 1001, 4000, two_algorithm_overlap=0.7, batch_id=2),
        make_call("a", 102, 201, chrom="chrX", batch_id=2),
        make_call("b", 1001, 4000),
        make_call("b", 1001, 2000, two_algorithm_overlap=0.4),
        make_call("b", 101, 200, chrom="chrX"),
        make_call("b", 1, 9, "del"),
        make_call("unregistered", 20_001, 20_100),
        make_call("z", 1001, 2000, genome_version="GRCh37"),
    ],
    "variant_effects": [
        make_effect(1001, 4000, 1, exon="1-2/2", **FULL_OVERLAP),
        make_effect(1001, 4000, 2, **FULL_OVERLAP),
        make_effect(1001, 2000, 1, exon="1-2/2", **FULL_OVERLAP),
        make_effect(2000, 3500, 2, "duplication", gnomad_af_nfe="0.01", **HALF_OVERLAP),
        make_effect(7, 8, 1, feature="retired", overlap_pc="50.01"),
    ],
    "cohort_samples": [
        (sample, "study", "GRCh38", sex)
        for sample, sex in (("a", "f"), ("b", None), ("c", "F"))
    ],
    "call_validations": [
        (1, "a", BOTH, "qpcr", True, MAY),
        (2, "a", BOTH, "qpcr", False, JUNE),
        (3, "a", BOTH, "qpcr", None, JUNE),
        (4, "b", FIRST, "qpcr", True, MAY),
    ],
}

EXPECTED = {
    "build_transcript_db": (
        "genome_version transcript_id gene_name exon_count transcript_problematic_regions_overlap",
        [
            (build, name, "", exons, 0)
            for build in ("GRCh37", "GRCh38")
            for name, exons in (("T1", 2), ("T2", 1))
        ]
        + [("GRCh38", "T3", "", 1, 0.5)],
    ),
    # Both thresholds are exclusive: locus overlap must be above 50% and problematic-region overlap below 50%.
    "select_locus_genes": (
        "rcnv_id genome_version gene_id overlap_pc problematic_overlap kept",
        [
            ("new", "GRCh37", G1, 100, 0, True),
            ("new", "GRCh37", G2, 50.1, 0, True),
            ("new", "GRCh38", G1, 100, 0, True),
            ("new", "GRCh38", G2, 100, 0, True),
            ("new", "GRCh38", G3, 100, 0.5, False),
            ("half", "GRCh38", G1, 100, 0, True),
        ],
    ),
    "build_genesets": (
        "rcnv_id geneset_grch37 geneset_grch38",
        [("new", f"{G1},{G2}", f"{G1},{G2}")] * 2,
    ),
    "build_call_gene_table": (
        "cnv_id gene_id",
        [(BOTH, G1), (BOTH, G2)] * 4
        + [
            (FIRST, G1),
            (GAIN, G2),
            (DESERT, None),
            (HALF_PAR, None),
            (LESS_PAR, None),
            (MISSPELT, None),
        ],
    ),
    "geneset_match_counts": (
        "cnv_id rcnv_id matched_genes total_genes catalog_genes missing_genes is_best",
        [
            (cnv_id, rcnv_id, 1, 1, catalog_genes, (), rcnv_id == "B")
            for cnv_id, catalog_genes in ((BOTH, 2), (FIRST, 1), (UNCALLED, 1))
            for rcnv_id in "bB"
        ]
        + [(BOTH, "far", 1, 2, 2, (G3,), False), (GAIN, "far", 1, 2, 1, (G3,), False)],
    ),
    "transcript_match_audit": ("total_transcripts matched not_matched", [(4, 3, 1)]),
    "extend_gene_db": (
        "cnv_id transcript_id consequence",
        [
            (cnv_id, None, ("intergenic_variant",))
            for cnv_id in (DESERT, HALF_PAR, LESS_PAR)
        ],
    ),
    "extend_recurrent_catalog": (
        "cnv_id old_rcnv_id new_rcnv_id call_rows n_samples",
        [(BOTH, "B_del", "new_del", 4, 2)],
    ),
    "sample_burden": (
        "sample_id del_variants dup_variants del_bases dup_bases del_genes del_inverse_loeuf dup_inverse_loeuf",
        [
            ("a", 2, 1, 3100, 1501, 2, 7, 2),
            ("b", 3, 0, 3100, 0, 2, 7, 0),
            ("c", 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "exon_carrier_counts": (
        "genome_version start_pos del_samples dup_samples",
        [
            ("GRCh38", 1001, 2, 0),
            ("GRCh38", 1901, 2, 1),
            ("GRCh38", 3001, 2, 1),
            ("GRCh38", 5001, 0, 0),
        ]
        + [("GRCh37", 1001, 1, 0), ("GRCh37", 1901, 1, 0), ("GRCh37", 3001, 0, 0)],
    ),
    "top_genes_by_cohort": (
        "cnv_type gene_rank gene_id carriers n_variants",
        [("DEL", 1, G1, 2, 2), ("DEL", 2, G2, 2, 1)],
    ),
    "rare_constrained_deletions": (
        "sample_id cnv_id transcript_id two_algorithm_overlap rcnv_id",
        [("a", BOTH, "T1", 0.7, "B_del"), ("a", BOTH, "T2", 0.7, "B_del")],
    ),
    "constraint_report_by_cohort": (
        "cnv_type filtered n_samples mean_loeuf mean_freq n_zero_freq",
        [("DEL", False, 3, 0.35, 4000 / 9, 1), ("DEL", True, 3, 0.35, 2000 / 9, 1)]
        + [("DUP", filtered, 3, 0.35, 1000 / 9, 2) for filtered in (False, True)],
    ),
    "constraint_decile_enrichment": (
        "cnv_type decile max_loeuf carriers enrichment",
        [
            ("DEL", 1, 0.2, 2, 1),
            ("DEL", 6, 0.5, 2, 1),
            ("DUP", 1, 0.2, 0, None),
            ("DUP", 6, 0.5, 0, None),
        ],
    ),
    "constraint_coverage_by_build": (
        "genome_version n_hits scored_hits recoverable_hits unscored_transcripts scored_share",
        [("GRCh38", 5, 4, 1, 1, 0.8), ("GRCh37", 1, 1, 0, 0, 1)],
    ),
    "database_link_audit": (
        "cnv_id call_rows gene_rows link_status",
        [
            (BOTH, 4, 2, "linked"),
            (FIRST, 1, 1, "linked"),
            (GAIN, 1, 1, "linked"),
            (UNCALLED, 0, 1, "no_calls"),
        ]
        + [
            (MISSPELT, 1, 0, "invalid"),
            *((cnv_id, 1, 0, "pending") for cnv_id in (DESERT, HALF_PAR, LESS_PAR)),
        ],
    ),
    "variant_gene_summary": (
        "cnv_id exonic_genes n_whole_genes gnomad_max_af min_loeuf most_constrained_gene",
        [(BOTH, (G1, G2), 2, 0, 0.2, G1), (FIRST, (G1,), 1, 0, 0.2, G1)]
        + [(GAIN, (G2,), 0, 0.01, 0.5, G2), (UNCALLED, (G1,), 0, 0, None, None)],
    ),
    "nearest_gene_intergenic": (
        "cnv_id left_gene_id left_distance right_gene_id",
        [
            (DESERT, G3, 14_001, None),
            (HALF_PAR, None, None, None),
            (LESS_PAR, None, None, None),
        ],
    ),
    "recurrent_vs_published": (
        "rcnv_id observed cohort_size rate_ratio",
        [("B", 2, 3, 4), ("b", 0, 3, None)],
    ),
    # The larger deletion covers exactly half of locus B.
    "recurrent_method_concordance": (
        "rcnv_id cnv_type both_methods genes_only position_only agreement",
        [
            ("B", "DEL", 2, 0, 0, 1),
            ("b", "DEL", 0, 0, 2, 0),
            ("far", "DEL", 0, 0, 0, None),
        ]
        + [(rcnv_id, "DUP", 0, 0, 0, None) for rcnv_id in ("B", "b", "far")],
    ),
    "discover_recurrent_genesets": ("geneset", []),
    "x_region_calls_by_sex": (
        "sex x_region carriers per_thousand",
        [("F", "other", 1, 500), ("unknown", "PAR1", 1, 1000)],
    ),
    "quality_threshold_sweep": (
        "cnv_type threshold_pct kept_findings n_tested n_confirmed",
        [("DEL", percent, 2, 2, 1) for percent in range(0, 50, 10)]
        + [("DEL", percent, 1, 1, 0) for percent in (50, 60, 70)]
        + [("DEL", percent, 0, 0, 0) for percent in (80, 90, 100)]
        + [("DUP", percent, int(percent < 100), 0, 0) for percent in range(0, 110, 10)],
    ),
    "cohort_call_summary": (
        "detail genome_version n_calls n_samples n_variants median_length passing_share",
        [(3, "GRCh38", 8, 3, 5, 2000, 3 / 8), (3, "GRCh38", 1, 1, 1, 1501, 1)]
        + [(detail, "GRCh38", 9, 3, 6, 1501, 4 / 9) for detail in (1, 2)]
        + [(detail, "GRCh37", 1, 1, 1, 1000, 0) for detail in (1, 2, 3)],
    ),
    "conflicting_calls": (
        "batch_id del_cnv_id dup_cnv_id overlap_bp shorter_share",
        [(1, BOTH, GAIN, 1501, 1)],
    ),
    "recall_concordance": (
        "sample_id first_variants last_variants first_matched last_matched concordance",
        [("a", 2, 2, 1, 1, 0.5)],
    ),
    "annotation_summary": (
        "value cnv_type n_variants n_rows",
        [
            ("transcript_ablation", "DEL", 2, 3),
            ("protein_coding", "DEL", 3, 4),
            ("chr1", "DEL", 3, 4),
        ]
        + [
            (value, "DUP", 1, 1)
            for value in (
                "coding_sequence_variant",
                "intron_variant",
                "protein_coding",
                "chr1",
            )
        ],
    ),
    # The built-in annotator also reports five transcripts that the external annotator omits.
    "annotator_agreement": (
        "field compared agreeing",
        [("row", 9, 4), ("consequence", 4, 3), ("gnomad_max_af", 4, 3)]
        + [
            (field, 4, 4)
            for field in (
                "gene_id",
                "biotype",
                "canonical",
                "exon_overlap",
                "transcript_overlap",
            )
        ],
    ),
}

DUPLICATE_INSENSITIVE_QUERIES = """
    annotate_effects build_gene_db_grch37 conflicting_calls constraint_decile_enrichment constraint_report
    discover_recurrent_genesets exon_carrier_counts fit_carrier_rate_model gene_case_control
    rare_constrained_deletions recurrent_sample_counts stitch_call_fragments top_genes_by_cohort
    trim_outlier_samples variant_cohort_frequency x_region_calls_by_sex
""".split()


def write_study(spark, output_dir, rows_by_table):
    for name in TABLES:
        pq.write_table(
            table(spark, name, rows_by_table.get(name, [])).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def rounded_multiset(rows):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture(scope="module")
def study_dir(spark, tmp_path_factory):
    return write_study(spark, tmp_path_factory.mktemp("worked"), STUDY)


@pytest.fixture(scope="module")
def tripled_dir(odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tripled")
    for name in TABLES:
        copies = [pq.read_table(f"{odd_dir}/{name}.parquet")] * (
            3 if name == "cnv_calls" else 1
        )
        pq.write_table(pa.concat_tables(copies), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, study_dir, name):
    columns, expected = EXPECTED[name]
    assert rounded_multiset(
        row_multiset(QUERIES[name](spark, study_dir), *columns.split()).elements()
    ) == rounded_multiset(expected)


def test_discovers_geneset_missing_from_catalog(spark, tmp_path):
    data_dir = write_study(
        spark, tmp_path, STUDY | {"recurrent_genesets": STUDY["recurrent_genesets"][2:]}
    )
    assert row_multiset(QUERIES["discover_recurrent_genesets"](spark, data_dir)) == {
        ("DEL", f"{G1},{G2}", 2, 1, 1001, 4000): 1
    }


@pytest.mark.parametrize("name", DUPLICATE_INSENSITIVE_QUERIES)
def test_duplicate_calls_do_not_change_results(spark, odd_dir, tripled_dir, name):
    assert_same_rows(
        QUERIES[name](spark, tripled_dir), QUERIES[name](spark, odd_dir).toArrow()
    )
