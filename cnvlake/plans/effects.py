"""The built-in effect annotator: match variants to nearby transcripts and predict their consequences.

Once calls are deduplicated into variants, every step preserves their partitioning. If the gene model
and population catalog are small enough to broadcast, that deduplication is the only large shuffle.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cnvlake.functions import consequences
from cnvlake.functions.calls import CNV_ID, LENGTH
from cnvlake.functions.intervals import (
    POSITIONS,
    TRANSCRIPT,
    Span,
    percent_of,
    shared_bases,
)
from cnvlake.operators.interval_join import IntervalIndex
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.calls import VARIANT_KEYS, valid_calls
from cnvlake.plans.gene_model import transcript_structures
from cnvlake.plans.population import with_frequency_lists
from cnvlake.session import run_concurrently
from cnvlake.sources.dataset import filter_by_build
from cnvlake.sources.schemas import frequency_columns

# Longer variants stay in the call database but get no gene annotation.
MAX_VARIANT_LENGTH = 100_000_000
# Maximum distance in bases between a variant and a transcript for an upstream or downstream annotation.
FLANK = 5_000

_LABEL_COLUMNS = ("gene_id", "biotype", "canonical")
_STRUCTURE_COLUMNS = ("strand", "exons", "cds_start", "cds_end")
_PAIR_KEY_EXPRS = (f"{CNV_ID} AS cnv_id", "transcript_id")


def annotatable_variants(
    calls: DataFrame, *extra_keys: str, max_length: int = MAX_VARIANT_LENGTH
) -> DataFrame:
    """Return the valid variants of at most `max_length` bases, deduplicated by variant and `extra_keys`."""
    return (
        valid_calls(calls)
        .where(f"{LENGTH} <= {max_length}")
        .select(*extra_keys, *VARIANT_KEYS)
        .distinct()
    )


class TranscriptIndex:
    """An interval index over a gene model for finding the transcripts within `flank` bases of a variant.

    `columns` lists the additional `transcript_structures` columns to include. With `by_build`, variants
    must have a `genome_version` column; otherwise they and `features` must share a single build.
    """

    def __init__(
        self,
        features: DataFrame,
        columns: Sequence[str],
        flank: int = FLANK,
        by_build: bool = False,
    ):
        self._builds = ["genome_version"] if by_build else []
        join_keys = [*self._builds, "chrom"]
        targets = transcript_structures(features).select(
            *join_keys, "transcript_id", *TRANSCRIPT, *columns
        )
        self._details = None
        if "exons" in columns:
            # Finding intergenic variants sorts the pairs, so join the wide exon arrays only after the sort.
            details = targets.selectExpr(
                "monotonically_increasing_id() AS _transcript", "struct(*) AS _details"
            )
            self._details = Lookup(details, ["_transcript"])
            self._wide = [f"_details.{name}" for name in ("transcript_id", *columns)]
            targets = self._details.table.select(
                "_transcript",
                *(f"_details.{name}" for name in (*join_keys, *TRANSCRIPT)),
            )
        self._index = IntervalIndex(
            targets,
            join_keys,
            Span(f"transcript_start - {flank}", f"transcript_stop + {flank}"),
        )

    def pair(self, variants: DataFrame) -> DataFrame:
        """Left join distinct variants to their nearby transcripts.

        Adds the overlap in bases (`overlap_bp`) and as a percentage of the transcript length (`overlap_pc`).
        """
        overlap_expr = shared_bases(POSITIONS, TRANSCRIPT)
        pairs = self._index.left_join(variants, [*self._builds, *VARIANT_KEYS])
        if self._details:
            pairs = (
                self._details.join(pairs, "left")
                .select("*", *self._wide)
                .drop("_transcript", "_details")
            )
        pairs = pairs.selectExpr(
            "*", f"if(transcript_start IS NULL, NULL, {overlap_expr}) AS overlap_bp"
        )
        return pairs.selectExpr(
            "*",
            f"if(overlap_bp > 0, {percent_of('overlap_bp', TRANSCRIPT)}, NULL) AS overlap_pc",
        )

    def require_canonical(self) -> None:
        """Raise `ValueError` if a non-empty gene model has no canonical transcript.

        The index must include the `exons` and `canonical` columns.
        """
        if (
            self._details.table.where("_details.canonical").isEmpty()
            and not self._details.is_empty
        ):
            raise ValueError(
                "The gene model marks no transcript as canonical, so no recurrent variant could be flagged. "
                "Give a list of canonical transcripts, or run choose-canonical-transcripts first"
            )


def transcript_overlaps(variants: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the overlap between each variant and its nearby transcripts."""
    pairs = TranscriptIndex(features, _LABEL_COLUMNS).pair(variants)
    return pairs.selectExpr(
        *_PAIR_KEY_EXPRS,
        *_LABEL_COLUMNS,
        "overlap_bp",
        "double(overlap_pc) AS overlap_pc",
    )


def exon_intron_numbers(variants: DataFrame, features: DataFrame) -> DataFrame:
    """Return the affected exon and intron numbers for each overlapping variant-transcript pair."""
    pairs = (
        TranscriptIndex(features, ["strand", "exons"], flank=0)
        .pair(variants)
        .where("overlap_bp > 0")
    )
    return _with_numbering(pairs).selectExpr(*_PAIR_KEY_EXPRS, "exon", "intron")


def positional_consequences(variants: DataFrame, features: DataFrame) -> DataFrame:
    """Derive consequence terms from each variant's position relative to its nearby transcripts."""
    pairs = TranscriptIndex(features, _STRUCTURE_COLUMNS).pair(variants)
    return pairs.selectExpr(
        *_PAIR_KEY_EXPRS, f"{consequences.POSITIONAL_CONSEQUENCES} AS consequence"
    )


def coding_consequences(variants: DataFrame, features: DataFrame) -> DataFrame:
    """Derive positional and coding consequence terms (reading frame, start codon, stop codon and splicing).

    Also returns the coding bases lost or gained and the `impact` of the most severe term. `variants`
    must have a `genome_version` column.
    """
    return (
        TranscriptIndex(
            features,
            ["gene_id", "biotype", "coding_parts", *_STRUCTURE_COLUMNS],
            by_build=True,
        )
        .pair(variants)
        .selectExpr("*", *consequences.CODING_SPLIT)
        .selectExpr(
            "genome_version",
            *_PAIR_KEY_EXPRS,
            "gene_id",
            "coding_bases",
            f"{consequences.CODING_CONSEQUENCES} AS consequence",
        )
        .selectExpr("*", f"{consequences.impact('consequence')} AS impact")
    )


def annotate_effects(
    variants: DataFrame, features: DataFrame, sites: DataFrame, build: str
) -> DataFrame:
    """Create an effect report for one build's distinct variants, in the text format of external annotators.

    `sites` holds the population catalog's VCF records. The shared format lets one gene database
    builder handle the output of both built-in and external annotators.
    """
    variants, transcript_index = run_concurrently(
        variants.sparkSession,
        partial(
            with_frequency_lists,
            variants.select(*VARIANT_KEYS),
            filter_by_build(sites, build),
            build,
        ),
        partial(
            TranscriptIndex,
            filter_by_build(features, build),
            [*_LABEL_COLUMNS, "mane_select", *_STRUCTURE_COLUMNS],
        ),
    )
    transcript_index.require_canonical()
    pairs = _with_numbering(transcript_index.pair(variants))
    column_exprs = {
        "uploaded_variation": CNV_ID,
        "variant_location": "concat(chrom, ':', string(start_pos), '-', string(end_pos))",
        "allele": "if(cnv_type = 'DEL', 'deletion', 'duplication')",
        "gene": "gene_id",
        "feature": "transcript_id",
        "consequence": f"array_join({consequences.POSITIONAL_CONSEQUENCES}, ',')",
        "biotype": "biotype",
        "canonical": "if(canonical, 'YES', NULL)",
        **(
            {"mane": "if(mane_select, 'MANE_Select', NULL)"}
            if build == "GRCh38"
            else {}
        ),
        "exon": "exon",
        "intron": "intron",
        "overlap_pc": "string(overlap_pc)",
        **{name: name for name in frequency_columns(build)},
    }
    list_columns = ("consequence", *frequency_columns(build))
    column_exprs |= {name: f"nullif({column_exprs[name]}, '')" for name in list_columns}
    return pairs.selectExpr(
        *(f"coalesce({expr}, '-') AS {name}" for name, expr in column_exprs.items())
    )


def _with_numbering(pairs: DataFrame) -> DataFrame:
    exons = Span("first_exon", "last_exon")
    introns = Span("first_intron", "last_intron")
    bound_exprs = zip(
        (*consequences.TOUCHED_EXONS, *consequences.TOUCHED_INTRONS), (*exons, *introns)
    )
    return pairs.selectExpr(
        "*",
        *(f"if(overlap_bp > 0, {expr}, NULL) AS {name}" for expr, name in bound_exprs),
    ).selectExpr(
        "*",
        f"{consequences.format_numbering(exons, 'size(exons)')} AS exon",
        f"{consequences.format_numbering(introns, 'size(exons) - 1')} AS intron",
    )
