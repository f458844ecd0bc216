"""SQL expressions that parse the string columns of a variant effect report into typed values."""

from collections.abc import Sequence

from cnvlake.functions.parsing import ascii_upper, to_number
from cnvlake.functions.sql import quoted

ALLELE_TYPE = ascii_upper("left(allele, 3)")
_LOCATION_AND_TYPE = f"concat(variant_location, '_', {ALLELE_TYPE})"
CNV_ID_OF_EFFECT = (
    f"replace(replace(replace({_LOCATION_AND_TYPE}, ':', '_'), '-', '_'), '|', '_')"
)
IS_CANONICAL = "if(feature IS NULL, NULL, contains(canonical, 'YES') IS TRUE)"
TRANSCRIPT_OVERLAP = f"{to_number('overlap_pc')} / 100"

_EXON_RANGE = "substring_index(exon, '/', 1)"
_FIRST_EXON = f"try_cast(substring_index({_EXON_RANGE}, '-', 1) AS BIGINT)"
_LAST_EXON = f"try_cast(substring_index({_EXON_RANGE}, '-', -1) AS BIGINT)"
_EXON_COUNT = "try_cast(substring_index(exon, '/', -1) AS BIGINT)"

# Fraction of a transcript's exons that a variant overlaps, parsed from `a/n` or `a-b/n`. Annotators
# often leave that field empty when the whole transcript is covered, hence the fallback.
EXON_OVERLAP = f"""coalesce(try_divide({_LAST_EXON} - {_FIRST_EXON} + 1, {_EXON_COUNT}),
                            if(contains(overlap_pc, '100'), 1D, NULL))"""


def max_frequency(columns: Sequence[str]) -> str:
    """Return the maximum across columns of comma-separated frequencies, or 0 if there is no numeric value."""
    frequencies = (
        f"nullif(concat_ws(',', {', '.join([*map(quoted, columns), 'NULL'])}), '')"
    )
    return f"coalesce(array_max(transform(split({frequencies}, ','), item -> {to_number('item')})), 0D)"
