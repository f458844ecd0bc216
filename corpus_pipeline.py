"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns and keep `n_chars` in sync with the text. See the operators' docstrings for how nulls,
empty texts, ties and duplicate rows are handled. Texts are never truncated, extra columns may have
any name, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from cnvlake.llm import boilerplate, credentials, jaccard, quality, queries
from cnvlake.session import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic and empty documents using a classifier trained on the `labels` table in `sf_dir`."""
    return quality.drop_rejected(
        docs, queries.labelled_classifier(docs, sf_dir), queries.HOST, queries.PATH
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources. Fully syndicated articles are left for the next stage."""
    return boilerplate.remove_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return credentials.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 4,096 tokens, returning one row per document chunk."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, materializing each output as Parquet in shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
