"""Read and write effect reports, the TSV output of variant effect annotators.

A report begins with `##` comment lines and one header line prefixed with `#`. A dash represents
a missing value. The frequency columns depend on the genome build, and GRCh37 has no MANE column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.sql import quoted
from cnvlake.genome import FREQUENCY_FIELDS
from cnvlake.sources.headings import read_with_headers
from cnvlake.sources.schemas import EFFECT_CORE
from cnvlake.sources.tables import (
    Source,
    detect_format,
    require_existing_paths,
    write_table,
)

_FREQUENCY_HEADERS = [
    f"gnomad_{field}"
    for fields in FREQUENCY_FIELDS.values()
    for field in fields.values()
]

# Maps each column name to its header in a report file.
EFFECT_HEADERS = {
    "uploaded_variation": "#Uploaded_variation",
    "variant_location": "Location",
    "allele": "Allele",
    "gene": "Gene",
    "feature": "Feature",
    "consequence": "Consequence",
    "biotype": "BIOTYPE",
    "canonical": "CANONICAL",
    "mane": "MANE",
    "exon": "EXON",
    "intron": "INTRON",
    "overlap_pc": "OverlapPC",
    **{header.lower(): header for header in _FREQUENCY_HEADERS},
}

_REQUIRED_COLUMNS = [
    name for name in EFFECT_CORE if name not in ("uploaded_variation", "mane")
]


def read_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Read an effect report from text files or a table as string columns, converting dashes to nulls."""
    return dashes_to_nulls(
        read_with_headers(
            spark, source, EFFECT_HEADERS, _REQUIRED_COLUMNS, "The effect report", "##"
        )
    )


def read_comments(spark: SparkSession, source: str | Sequence[str]) -> list[str]:
    """Return a text report's sorted, distinct comment and header lines, which identify the annotator release."""
    text_paths = [
        path
        for path in require_existing_paths(spark, source)
        if detect_format(spark, path) != "parquet"
    ]
    if not text_paths:
        return []
    comments_df = spark.read.text(text_paths, recursiveFileLookup=True).where(
        "startswith(value, '#')"
    )
    return sorted(row.value for row in comments_df.distinct().collect())


def write_effects(effects_df: DataFrame, path: str) -> None:
    """Write a report, such as the output of `plans.effects.annotate_effects`, with the conventional headers."""
    write_table(effects_df.withColumnsRenamed(EFFECT_HEADERS), path)


def dashes_to_nulls(effects_df: DataFrame) -> DataFrame:
    """Replace every value that is exactly `-` with null."""
    return effects_df.selectExpr(
        *(f"nullif({name}, '-') AS {name}" for name in map(quoted, effects_df.columns))
    )
