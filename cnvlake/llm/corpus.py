"""Helpers for keying and selecting corpus rows, regardless of the names of any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvlake.operators.lookup import Lookup

TEXT = "coalesce(string(text), '')"
KEY_TYPE = "struct<is_unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def row_key() -> Column:
    """Build a composite `key` that distinguishes rows even with null or duplicate ids. It sorts by id, nulls last."""
    fields = f"doc_id IS NULL AS is_unnamed, bigint(doc_id) AS doc_id, xxhash64({TEXT}) AS text_hash"
    return F.expr(f"struct({fields})").alias("key")


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` (with nulls replaced by empty strings) and `extra_cols`."""
    return docs.select(
        F.expr("bigint(doc_id) AS doc_id"), F.expr(f"{TEXT} AS text"), *extra_cols
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one `texts` row per non-null `doc_id`, keeping the text that sorts last."""
    docs_with_id = texts(docs).where("doc_id IS NOT NULL")
    duplicate_ids = Lookup(
        docs_with_id.groupBy("doc_id").count().where("count > 1").select("doc_id"),
        ["doc_id"],
    )
    if duplicate_ids.is_empty:
        return docs_with_id
    deduplicated = (
        duplicate_ids.join(docs_with_id, "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return duplicate_ids.join(docs_with_id, "anti").unionByName(deduplicated)


def wrap_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `key`, `extra_cols` and the input as a `row` struct, avoiding name collisions with working columns."""
    return docs.select(row_key(), *extra_cols, F.struct("*").alias("row"))


def with_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace the text of a wrapped row, and update `n_chars` if it is one of the row's `columns`."""
    row = row.withField("text", text)
    return (
        row.withField("n_chars", F.length(text).cast("bigint"))
        if "n_chars" in columns
        else row
    )
