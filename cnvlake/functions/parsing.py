"""SQL expressions for parsing numbers, GTF attributes, VCF INFO entries and manually entered loci."""

import re
from string import ascii_lowercase, ascii_uppercase

from cnvlake.functions.sql import literal
from cnvlake.genome import CHROMOSOMES

_NUMBER = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_LOCUS = rf"^(?:chr)?((?:{'|'.join(name[3:] for name in CHROMOSOMES)}):\d{{1,10}}-\d{{1,10}})\z"


def is_number(expr: str) -> str:
    """Test whether a string is a single number in decimal or scientific notation."""
    return f"{expr} RLIKE {literal(_NUMBER)}"


def to_number(expr: str) -> str:
    """Cast a numeric string to double; null for other input, such as `NA`, `.` or a comma-separated list."""
    return f"if({is_number(expr)}, double({expr}), NULL)"


def to_position(expr: str) -> str:
    """Cast a digits-only string to bigint; null for other input."""
    return rf"if({expr} RLIKE r'^\d+\z', try_cast({expr} AS BIGINT), NULL)"


def finite(expr: str) -> str:
    """Cast a number to double; null if it is NaN or infinite."""
    return f"if(abs(double({expr})) < double('Infinity'), double({expr}), NULL)"


def ascii_upper(expr: str) -> str:
    """Convert ASCII letters to uppercase. Avoids Spark's `upper`, which first spends seconds loading Unicode tables."""
    return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


def ascii_lower(expr: str) -> str:
    """Convert ASCII letters to lowercase."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def with_chr_prefix(chrom: str) -> str:
    """Add the `chr` prefix to a chromosome name if it is missing."""
    return f"if(startswith({chrom}, 'chr'), {chrom}, concat('chr', {chrom}))"


def gtf_attribute(name: str) -> str:
    """Extract the first quoted value for this exact attribute name from `attribute_text`; null if absent."""
    return _first_match("attribute_text", _gtf_entry(name, '([^"]*)'))


def has_gtf_tag(tag: str) -> str:
    """Test whether any of the repeatable `tag` attributes in `attribute_text` has this value."""
    return f"attribute_text RLIKE {literal(_gtf_entry('tag', re.escape(tag)))}"


def info_value(key: str) -> str:
    """Extract the first value for this exact key from the VCF `info` column; null if absent."""
    return _first_match("concat(';', info)", f";{re.escape(key)}=([^;]*)")


def parse_locus(expr: str) -> str:
    """Parse a locus like `7:100-200` into a struct of seqname, start_pos and end_pos; null if invalid."""
    parts = (
        f"split(get(regexp_extract_all(trim({expr}), {literal(_LOCUS)}), 0), '[:-]')"
    )
    locus = "named_struct('seqname', part[0], 'start_pos', bigint(part[1]), 'end_pos', bigint(part[2]))"
    is_valid_range = "locus.start_pos BETWEEN 1 AND locus.end_pos"
    return f"get(filter(transform(array({parts}), part -> {locus}), locus -> {is_valid_range}), 0)"


def _gtf_entry(name: str, value_pattern: str) -> str:
    # Put the name before the lookbehind that checks its left boundary, because a regex that
    # starts with a literal prefix matches several times faster.
    return rf'{name}(?<![^;\s]{name}) "{value_pattern}"\s*(?:;|$)'


def _first_match(expr: str, pattern: str) -> str:
    return f"get(regexp_extract_all({expr}, {literal(pattern)}), 0)"
