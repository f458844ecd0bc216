"""Hand-worked cases for the annotator, the gene database and recurrent flags."""

import random

import pytest

from cnvlake.plans.calls import with_cnv_id
from cnvlake.plans.effects import (
    annotatable_variants,
    annotate_effects,
    coding_consequences,
)
from cnvlake.plans.gene_model import transcripts, with_canonical_tags
from cnvlake.plans.genes import cast_effects
from cnvlake.plans.loci import locus_intervals, find_invalid_loci
from cnvlake.plans.recurrent import flag_calls, recurrent_flags, sample_counts
from cnvlake.queries.annotation import predict_coding_consequences
from cnvlake.queries.study import Study
from tests.builders import (
    EDGE_CASE_CALLS,
    row_multiset,
    make_call,
    make_catalog_entry,
    make_effect,
    make_df,
    explain_plan,
    table,
    transcript,
)

EXONS = [(10_001, 10_500), (12_001, 12_500), (13_501, 14_000)]
CDS = [(10_401, 10_500), (12_001, 12_500), (13_501, 13_560)]
CODING_LOSS = "feature_truncation,coding_sequence_variant,intron_variant"


def make_effect_report(spark, spans, strand="+", sites=()):
    calls = table(
        spark,
        "cnv_calls",
        [make_call("s", *span) for span in spans] * 2 + EDGE_CASE_CALLS,
    )
    features = table(spark, "gene_features", transcript(1, EXONS, strand, CDS) * 2)
    return annotate_effects(
        annotatable_variants(calls),
        features,
        table(spark, "population_svs", sites),
        "GRCh38",
    )


@pytest.mark.parametrize(
    ("strand", "expected"),
    [
        (
            "+",
            {
                (9_001, 15_000): ("1-3/3", "1-2/2", "100.00", "transcript_ablation"),
                (10_401, 12_400): ("1-2/3", "1/2", "50.00", CODING_LOSS),
                (10_501, 12_000): ("-", "1/2", "37.50", "intron_variant"),
                (10_400, 10_400): (
                    "1/3",
                    "-",
                    "0.03",
                    "feature_truncation,5_prime_UTR_variant",
                ),
                (4_001, 5_001): ("-", "-", "-", "upstream_gene_variant"),
                (4_001, 5_000): ("-", "-", "-", "intergenic_variant"),
            },
        ),
        (
            "-",
            {
                (10_401, 12_400): ("2-3/3", "2/2", "50.00", CODING_LOSS),
                (10_400, 10_400): (
                    "3/3",
                    "-",
                    "0.03",
                    "feature_truncation,3_prime_UTR_variant",
                ),
                (4_001, 5_001): ("-", "-", "-", "downstream_gene_variant"),
                (1, 100_000_000): ("1-3/3", "1-2/2", "100.00", "transcript_ablation"),
            },
        ),
    ],
)
def test_transcript_overlap_annotations(spark, strand, expected):
    oversized = (1, 100_000_001)
    report = make_effect_report(spark, [*expected, oversized], strand)
    assert row_multiset(
        report, "variant_location", "exon", "intron", "overlap_pc", "consequence"
    ) == {
        (f"chr1:{start}-{end}", *values): 1 for (start, end), values in expected.items()
    }


def test_annotation_preserves_frequency_formatting_and_shuffles_once(spark):
    def make_site(site_id, info):
        return "chr1", 1_000, site_id, "N", "<DEL>", ".", ".", info, "GRCh38"

    sites = [
        make_site(
            "b",
            "CIEND=-5,5;END=2000;SVTYPE=DEL;controls_AF_nfe=0.9;AF_nfe=1e-05;AF_nfe=0.8;AF_afr=.",
        ),
        make_site("a", "END=2010;SVTYPE=DEL;AF_nfe=0.20;AF_afr=0.1,0.2"),
        make_site("c", "END=2000;SVTYPE=DUP;AF_nfe=0.7"),
        make_site("d", "END2=2000;SVTYPE=DEL;AF_nfe=0.6"),
    ]
    report = make_effect_report(spark, [(1_001, 2_000)], sites=sites)
    assert row_multiset(report, "gnomad_af_nfe", "gnomad_af_afr") == {
        ("0.20,1e-05", "-"): 1
    }
    assert explain_plan(report).count("Exchange hashpartitioning") == 1


def reference_protein_terms(start, end, cnv_type, strand):
    """Compute the coding base count and protein-level consequence terms of a partial overlap, base by base."""
    step = 1 if strand == "+" else -1
    coding = [base for low, high in CDS for base in range(low, high + 1)][::step]
    exons = [list(range(low, high + 1))[::step] for low, high in EXONS][::step]
    affected = set(range(start, end + 1))
    loss_sites = {
        "start_lost": coding[:3],
        "stop_lost": coding[-3:],
        "splice_donor_variant": [
            exon[-1] + step * n
            for exon in exons[:-1]
            if set(exon) - affected
            for n in (1, 2)
        ],
        "splice_acceptor_variant": [
            exon[0] - step * n
            for exon in exons[1:]
            if set(exon) - affected
            for n in (1, 2)
        ],
    }
    terms = {
        term
        for term, bases in loss_sites.items()
        if cnv_type == "DEL" and affected.intersection(bases)
    }
    n_coding_bases = len(affected.intersection(coding))
    if n_coding_bases and not affected.intersection(coding[:3] + coding[-3:]):
        inframe_term = "inframe_deletion" if cnv_type == "DEL" else "inframe_insertion"
        terms.add("frameshift_variant" if n_coding_bases % 3 else inframe_term)
    return n_coding_bases, terms


@pytest.mark.parametrize("strand", "+-")
def test_coding_consequences_match_per_base_reference(spark, strand):
    rng = random.Random(1)
    breakpoints = [
        edge + offset
        for span in EXONS + CDS
        for edge in span
        for offset in range(-3, 4)
    ]
    spans = {tuple(sorted(rng.choices(breakpoints, k=2))) for _ in range(400)}
    variants = [
        (*span, cnv_type)
        for span in spans
        for cnv_type in ("DEL", "DUP")
        if 10_001 < span[0] <= 14_000
    ]
    calls = table(
        spark,
        "cnv_calls",
        [make_call("s", *variant) for variant in variants] + EDGE_CASE_CALLS,
    )
    features = table(spark, "gene_features", transcript(1, EXONS, strand, CDS))
    expected = {
        "chr1_{}_{}_{}".format(*variant): reference_protein_terms(*variant, strand)
        for variant in variants
    }
    all_terms = set().union(*(terms for _, terms in expected.values()))
    assert len(all_terms) == 7

    predicted = coding_consequences(
        annotatable_variants(calls, "genome_version"), features
    ).collect()
    assert {
        row.cnv_id: (row.coding_bases, all_terms & set(row.consequence))
        for row in predicted
    } == expected
    for row in predicted:
        terms = expected[row.cnv_id][1]
        is_severe = any(not term.startswith("inframe") for term in terms)
        assert row.impact == (
            "HIGH" if is_severe else "MODERATE" if terms else "MODIFIER"
        )


def test_predicted_terms_cover_external_annotator_terms(spark, data_dir):
    predicted = predict_coding_consequences(spark, data_dir).where(
        "genome_version = 'GRCh38'"
    )
    reported = (
        Study(spark, data_dir)
        .gene_rows()
        .selectExpr("cnv_id", "transcript_id", "explode(consequence) AS term")
    )
    matches = reported.join(predicted, ["cnv_id", "transcript_id"]).selectExpr(
        "term", "double(array_contains(consequence, term)) AS found"
    )
    recall = dict(matches.groupBy("term").avg("found").collect())
    assert "stop_lost" in recall and min(recall.values()) >= 0.95, recall


def test_cast_effects_parses_report_fields(spark):
    rows = [
        make_effect(
            1,
            2,
            1,
            exon="2-3/4",
            overlap_pc="40.00",
            gnomad_af_nfe="0.01,2e-1",
            gnomad_af_asj=".,0.05",
        ),
        make_effect(
            1, 3, 1, "duplication", exon="3/4", overlap_pc="5.00", canonical="-"
        ),
        make_effect(1, 4, 1, exon="-", overlap_pc="100"),
        make_effect(1, 5, 1, exon="-", overlap_pc="12.50"),
        make_effect(1, 6, 1, exon="-", feature="-", canonical="-"),
    ]
    typed = cast_effects(table(spark, "variant_effects", rows))
    assert typed.select(
        "cnv_id", "canonical", "exon_overlap", "transcript_overlap", "gnomad_max_af"
    ).collect() == [
        ("chr1_1_2_DEL", True, 0.5, 0.4, 0.2),
        ("chr1_1_3_DUP", False, 0.25, 0.05, 0),
        ("chr1_1_4_DEL", True, 1, 1, 0),
        ("chr1_1_5_DEL", True, None, 0.125, 0),
        ("chr1_1_6_DEL", None, None, None, 0),
    ]


def test_variant_is_flagged_with_largest_fully_matched_gene_set(spark):
    genesets = {
        "A": "ENSG1,ENSG2,ENSG2",
        "B": "ENSG1, ENSG2,ENSG3",
        "D": "ENSG9,ENSG10",
        "C": "ENSG8,ENSG9",
    }
    catalog = table(
        spark,
        "recurrent_genesets",
        [make_catalog_entry(*entry) for entry in genesets.items()],
    )
    effects = [make_effect(1, 10, gene) for gene in (1, 2)] + [
        make_effect(1, 20, gene, "duplication") for gene in (1, 2, 3, 4)
    ]
    effects += [make_effect(1, 30, 1), make_effect(1, 30, 2, exon="-")] + [
        make_effect(1, 40, gene) for gene in (8, 9, 10)
    ]
    calls = [
        make_call("s1", 1, 10),
        make_call("s1", 1, 10),
        make_call("s2", 1, 10),
        make_call("s1", 1, 20, "DUP"),
        make_call("s3", 1, 30),
    ]
    calls += [make_call("s4", 1, 40), make_call("s5", 1, 10, "del")]
    flags = recurrent_flags(
        cast_effects(table(spark, "variant_effects", effects)), catalog, "GRCh38"
    )
    flagged = flag_calls(with_cnv_id(table(spark, "cnv_calls", calls)), flags)
    assert [row.rcnv_id for row in flagged.collect()] == ["A_del"] * 3 + [
        "B_dup",
        None,
        "C_del",
        None,
    ]
    counts = {f"{name}_{suffix}": 0 for name in "ABCD" for suffix in ("del", "dup")} | {
        "A_del": 2,
        "B_dup": 1,
        "C_del": 1,
    }
    assert sample_counts(flagged, catalog).collect() == list(counts.items())


def test_locus_parsing_rejects_malformed_entries(spark):
    # Synthetic data entry errors.
    invalid_loci = [
        "7:200-100",
        "7:0-5",
        "7:1,000-2,000",
        "7:1\N{EN DASH}5",
        "23:1-5",
        "chrchr7:1-5",
        "7:1-5\n",
        None,
    ]
    rows = [("id", " chr7:100-200 ", locus) for locus in invalid_loci] + [
        (None, "X:1-1", "X:1-1")
    ]
    loci = table(spark, "candidate_loci", rows)
    assert locus_intervals(loci).collect() == [("id", "GRCh37", "7", 100, 200)]
    assert row_multiset(find_invalid_loci(loci), "reason") == {
        ("malformed_locus",): 7,
        ("missing_locus",): 1,
        ("missing_id",): 2,
    }


def test_canonical_transcripts_can_be_supplied(spark):
    features = table(
        spark,
        "gene_features",
        [row for n in (1, 2) for row in transcript(n, EXONS, canonical=False)],
    )
    tagged = with_canonical_tags(
        features, make_df(spark, "transcript_id string", [("T2",), ("T2",), (None,)])
    )
    assert row_multiset(transcripts(tagged), "transcript_id", "canonical") == {
        ("T1", False): 1,
        ("T2", True): 1,
    }
