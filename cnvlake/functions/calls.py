"""SQL expressions for variant IDs, call validation and quality filtering."""

from cnvlake.functions.intervals import POSITIONS, Span
from cnvlake.functions.sql import literals, matching_condition_names, quoted
from cnvlake.genome import CHROMOSOMES, CNV_TYPES

QUALITY_COLUMN = "two_algorithm_overlap"
QUALITY_THRESHOLD = 0.5
# A call or transcript is considered unreliable if at least this fraction overlaps problematic regions.
PROBLEMATIC_LIMIT = 0.5


def variant_id(span: Span = POSITIONS, cnv_type: str = "cnv_type") -> str:
    """Build the `chrom_start_end_type` ID. Null if any part is null, so incomplete calls get no valid-looking ID."""
    return f"concat(chrom, '_', string({span.start}), '_', string({span.end}), '_', {cnv_type})"


CNV_ID = variant_id()
LENGTH = POSITIONS.length

IS_PRIMARY_CHROMOSOME = f"chrom IN ({literals(CHROMOSOMES)})"
IS_KNOWN_TYPE = f"cnv_type IN ({literals(CNV_TYPES)})"
EXPLODE_CNV_TYPES = f"explode(array({literals(CNV_TYPES)})) AS cnv_type"
_IS_ORDERED = "1 <= start_pos AND start_pos <= end_pos"

IS_VALID = f"(sample_id IS NOT NULL AND {IS_PRIMARY_CHROMOSOME} AND {IS_KNOWN_TYPE} AND {_IS_ORDERED})"
IS_INVALID = f"({IS_VALID} IS NOT TRUE)"
REJECTION_REASONS = matching_condition_names(
    {
        "missing_sample": "sample_id IS NULL",
        "bad_chrom": f"({IS_PRIMARY_CHROMOSOME}) IS NOT TRUE",
        "bad_type": f"({IS_KNOWN_TYPE}) IS NOT TRUE",
        "missing_position": "start_pos IS NULL OR end_pos IS NULL",
        "bad_range": f"end_pos IS NOT NULL AND NOT ({_IS_ORDERED})",
    }
)

IS_IN_RELIABLE_SEQUENCE = f"problematic_regions_overlap < {PROBLEMATIC_LIMIT}"


def passes_quality(
    column: str = QUALITY_COLUMN, threshold: float = QUALITY_THRESHOLD
) -> str:
    """Test whether a call meets the quality threshold and is mostly outside problematic regions; false on null."""
    return f"(({quoted(column)} >= {float(threshold)}D AND {IS_IN_RELIABLE_SEQUENCE}) IS TRUE)"
