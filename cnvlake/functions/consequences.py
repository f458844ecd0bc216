"""Predict a variant's consequences for a transcript from coordinates alone.

The expressions require the variant columns (`start_pos`, `end_pos`, `cnv_type`), the columns of
`plans.gene_model.transcript_structures` and the overlap length (`overlap_bp`).
Consequences are named by their Sequence Ontology terms.
"""

from cnvlake.functions.intervals import (
    POSITIONS,
    TRANSCRIPT,
    Span,
    contains,
    overlaps,
    shared_bases,
)
from cnvlake.functions.sql import literal, literals, matching_condition_names

_PART = Span("part.first_base", "part.last_base")
_FORWARD = "strand = '+'"
_IS_DELETION = "cnv_type = 'DEL'"
_IS_DUPLICATION = "cnv_type = 'DUP'"


def _count_exons(condition: str) -> str:
    return f"size(filter(exons, part -> {condition}))"


# 1-based indices of the first and last overlapped exon and intron, in ascending genomic order.
TOUCHED_EXONS = Span(
    f"{_count_exons('part.last_base < start_pos')} + 1",
    _count_exons("part.first_base <= end_pos"),
)
TOUCHED_INTRONS = Span(
    f"greatest({_count_exons('part.first_base <= start_pos')}, 1)",
    f"least({_count_exons('part.last_base < end_pos')}, size(exons) - 1)",
)


def format_numbering(indices: Span, total: str) -> str:
    """Format an exon or intron range as `a/n` or `a-b/n` in transcription order; null if the range is empty."""
    first = f"string(if({_FORWARD}, {indices.start}, {total} + 1 - {indices.end}))"
    last = f"string(if({_FORWARD}, {indices.end}, {total} + 1 - {indices.start}))"
    return f"""CASE WHEN {indices.start} = {indices.end} THEN concat({first}, '/', string({total}))
                    WHEN {indices.start} < {indices.end} THEN concat({first}, '-', {last}, '/', string({total}))
               END"""


def _overlaps_exon(*regions: Span) -> str:
    return f"exists(exons, part -> {overlaps(POSITIONS, _PART, *regions)})"


_IS_CODING = "cds_start IS NOT NULL"
_OVERLAPS_LOW_UTR = _overlaps_exon(Span("transcript_start", "cds_start - 1"))
_OVERLAPS_HIGH_UTR = _overlaps_exon(Span("cds_end + 1", "transcript_stop"))

_POSITIONAL_TERMS = {
    "feature_truncation": f"{_IS_DELETION} AND {_overlaps_exon()}",
    "feature_elongation": f"{_IS_DUPLICATION} AND {contains(TRANSCRIPT, POSITIONS)} AND {_overlaps_exon()}",
    "coding_sequence_variant": f"{_IS_CODING} AND {_overlaps_exon(Span('cds_start', 'cds_end'))}",
    "5_prime_UTR_variant": f"{_IS_CODING} AND if({_FORWARD}, {_OVERLAPS_LOW_UTR}, {_OVERLAPS_HIGH_UTR})",
    "3_prime_UTR_variant": f"{_IS_CODING} AND if({_FORWARD}, {_OVERLAPS_HIGH_UTR}, {_OVERLAPS_LOW_UTR})",
    "non_coding_transcript_exon_variant": f"NOT {_IS_CODING} AND {_overlaps_exon()}",
    "intron_variant": f"{TOUCHED_INTRONS.start} <= {TOUCHED_INTRONS.end}",
}


def _build_consequences_expr(partial_overlap_terms: dict[str, str]) -> str:
    return f"""CASE
        WHEN transcript_start IS NULL THEN array('intergenic_variant')
        WHEN overlap_bp = 0 THEN array(if((end_pos < transcript_start) = ({_FORWARD}),
                                          'upstream_gene_variant', 'downstream_gene_variant'))
        WHEN {contains(POSITIONS, TRANSCRIPT)}
            THEN array(if({_IS_DELETION}, 'transcript_ablation', 'transcript_amplification'))
        ELSE {matching_condition_names(partial_overlap_terms)}
    END"""


POSITIONAL_CONSEQUENCES = _build_consequences_expr(_POSITIONAL_TERMS)


def _coding_bases_in(span: Span) -> str:
    return f"aggregate(coding_parts, 0L, (bases, part) -> bases + {shared_bases(span, _PART)})"


_CODING_BELOW = _coding_bases_in(Span("transcript_start", "start_pos - 1"))
_CODING_ABOVE = _coding_bases_in(Span("end_pos + 1", "transcript_stop"))

# Coding base counts upstream of, within and downstream of the variant. `CODING_CONSEQUENCES` reads these columns.
CODING_SPLIT = (
    f"if({_FORWARD}, {_CODING_BELOW}, {_CODING_ABOVE}) AS coding_upstream",
    f"{_coding_bases_in(POSITIONS)} AS coding_bases",
    f"if({_FORWARD}, {_CODING_ABOVE}, {_CODING_BELOW}) AS coding_downstream",
)


def _loses_splice_site(site: Span, has_intron: str) -> str:
    # Ignore splice sites whose entire exon is also deleted, since no exon remains to be mis-spliced.
    return f"""exists(transform(exons, (part, number) ->
        {has_intron} AND {overlaps(POSITIONS, site)} AND NOT {contains(POSITIONS, _PART)}), lost -> lost)"""


_LOSES_LOW_SITE = _loses_splice_site(
    Span("part.first_base - 2", "part.first_base - 1"), "number > 0"
)
_LOSES_HIGH_SITE = _loses_splice_site(
    Span("part.last_base + 1", "part.last_base + 2"), "number < size(exons) - 1"
)
_IS_BETWEEN_START_AND_STOP = (
    "coding_bases > 0 AND coding_upstream >= 3 AND coding_downstream >= 3"
)

_CODING_TERMS = {
    "splice_acceptor_variant": f"{_IS_DELETION} AND if({_FORWARD}, {_LOSES_LOW_SITE}, {_LOSES_HIGH_SITE})",
    "splice_donor_variant": f"{_IS_DELETION} AND if({_FORWARD}, {_LOSES_HIGH_SITE}, {_LOSES_LOW_SITE})",
    "frameshift_variant": f"{_IS_BETWEEN_START_AND_STOP} AND coding_bases % 3 != 0",
    "stop_lost": f"{_IS_DELETION} AND coding_bases > 0 AND coding_downstream < 3",
    "start_lost": f"{_IS_DELETION} AND coding_bases > 0 AND coding_upstream < 3",
    "inframe_insertion": f"{_IS_DUPLICATION} AND {_IS_BETWEEN_START_AND_STOP} AND coding_bases % 3 = 0",
    "inframe_deletion": f"{_IS_DELETION} AND {_IS_BETWEEN_START_AND_STOP} AND coding_bases % 3 = 0",
}
_TRANSCRIPT_TERMS = {
    "NMD_transcript_variant": "biotype = 'nonsense_mediated_decay'",
    "non_coding_transcript_variant": f"NOT {_IS_CODING} AND NOT {_overlaps_exon()}",
}

# Duplications are assumed to be in tandem, which is the usual case and the only one that causes a frameshift.
CODING_CONSEQUENCES = _build_consequences_expr(
    _CODING_TERMS | _POSITIONAL_TERMS | _TRANSCRIPT_TERMS
)

# Standard impact ratings; every other term is a MODIFIER.
_IMPACTS = {
    "HIGH": (
        "transcript_ablation",
        "splice_acceptor_variant",
        "splice_donor_variant",
        "frameshift_variant",
        "stop_lost",
        "start_lost",
        "transcript_amplification",
    ),
    "MODERATE": ("inframe_insertion", "inframe_deletion"),
}


def impact(consequences: str) -> str:
    """Return the impact rating of the most severe term in an array of consequences."""
    cases = " ".join(
        f"WHEN arrays_overlap({consequences}, array({literals(terms)})) THEN {literal(rating)}"
        for rating, terms in _IMPACTS.items()
    )
    return f"CASE {cases} ELSE 'MODIFIER' END"
