"""Builders for small input tables. All samples, genes and positions in the tests are synthetic."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cnvlake.sources.schemas import TABLES, to_ddl


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark, name, rows):
    return make_df(spark, to_ddl(TABLES[name]), rows)


def row_multiset(df, *columns):
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in selected_df.collect()
    )


def explain_plan(df):
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]


def make_call(sample_id, start_pos, end_pos, cnv_type="DEL", **overrides):
    defaults = {
        "chrom": "chr1",
        "batch_id": 1,
        "cohort_tag": "study",
        "genome_version": "GRCh38",
    }
    return dict(
        defaults,
        sample_id=sample_id,
        start_pos=start_pos,
        end_pos=end_pos,
        cnv_type=cnv_type,
        **overrides,
    )


# Deliberately invalid calls, one per validation failure.
EDGE_CASE_CALLS = [
    make_call(None, 100, 200),
    make_call("odd", 100, 200, "del"),
    make_call("odd", 100, 200, None),
    make_call("odd", 100, 200, chrom="chrM"),
    make_call("odd", 100, 200, chrom=None),
    make_call("odd", None, 200),
    make_call("odd", 200, 100),
    make_call("odd", 0, 100),
]


def region(
    start_pos, end_pos, label="problematic_regions", chrom="chr1", build="GRCh38"
):
    return chrom, start_pos, end_pos, label, build


def transcript(
    name,
    exons,
    strand="+",
    cds=(),
    build="GRCh38",
    canonical=True,
    biotype="protein_coding",
):
    """Build the GTF rows for gene `ENSG<name>` on chromosome 1 and its single transcript `T<name>`."""
    attributes = f'gene_id "ENSG{name}"; transcript_id "T{name}"; transcript_biotype "{biotype}";'
    attributes += ' tag "Ensembl_canonical";' if canonical else ""
    features = [
        (feature_type, (exons[0][0], exons[-1][1]))
        for feature_type in ("gene", "transcript")
    ]
    features += [("exon", span) for span in exons] + [("CDS", span) for span in cds]
    return [
        ("1", "test", feature_type, *span, ".", strand, ".", attributes, build)
        for feature_type, span in features
    ]


def make_effect(start_pos, end_pos, gene, allele="deletion", **overrides):
    """Build a `variant_effects` row for a chr1 variant overlapping the only exon of a gene's canonical transcript."""
    fields = {
        "variant_location": f"chr1:{start_pos}-{end_pos}",
        "allele": allele,
        "gene": f"ENSG{gene}",
        "feature": f"T{gene}",
        "biotype": "protein_coding",
        "canonical": "YES",
        "exon": "1/1",
    }
    return dict.fromkeys(TABLES["variant_effects"], "-") | fields | overrides


def score(gene, loeuf):
    return f"T{gene}", str(gene), f"ENSG{gene}", True, True, "NA", "NA", str(loeuf)


def make_catalog_entry(rcnv_id, genes, locus="1:1-2"):
    return rcnv_id, locus, locus, None, genes, genes


def is_similar(one, other):
    overlap = min(one[1], other[1]) - max(one[0], other[0]) + 1
    return all(10 * overlap >= 7 * (end - start + 1) for start, end in (one, other))
