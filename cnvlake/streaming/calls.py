"""Streaming jobs that incrementally update the call database and the variant registry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cnvlake.functions.calls import CNV_ID, IS_INVALID, REJECTION_REASONS
from cnvlake.functions.sql import exprs, literal, matching_condition_names
from cnvlake.plans.calls import (
    VARIANT_KEYS,
    call_database,
    region_coverage,
    valid_calls,
)
from cnvlake.plans.recurrent import flag_calls, recurrent_flags
from cnvlake.session import run_concurrently
from cnvlake.sources.catalogs import read_genesets, read_regions
from cnvlake.sources.databases import GENE_HIT_COLUMNS, read_gene_db
from cnvlake.sources.dataset import exclude_other_builds
from cnvlake.sources.headings import PARSE_ERRORS_COLUMN
from cnvlake.sources.schemas import CALLS, VALIDATIONS
from cnvlake.sources.tables import Source, read_table
from cnvlake.streaming.portions import (
    ARRIVED_AT_EXPR,
    IS_FIRST_SEEN,
    SOURCE_FILE_COLUMN,
    Inbox,
    append_portion,
    start_foreach_batch,
)

_IS_DEAD_LETTER = f"size({PARSE_ERRORS_COLUMN}) > 0"


def stream_cnv_db(
    spark: SparkSession,
    inbox: Inbox,
    regions: Source,
    gene_db: Source,
    genesets: Source,
    build: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Annotate and flag incoming calls for one genome build.

    Valid calls are appended to `<output>/cnvDB.parquet` and invalid ones to `<output>/quarantine.parquet`.
    A missing genome version defaults to `build`; calls with an unknown version are quarantined.
    Text rows with parse errors are also quarantined, with the raw values in `unreadable` as `name=text`.
    Reference data is read once, when the query starts.
    """
    coverage = region_coverage(read_regions(spark, regions), build)
    flags = recurrent_flags(
        read_gene_db(spark, gene_db, GENE_HIT_COLUMNS),
        read_genesets(spark, genesets),
        build,
    )
    reject_rules = {
        "bad_genome_version": f"genome_version != {literal(build)}",
        "unreadable_cell": _IS_DEAD_LETTER,
    }
    is_rejected = " OR ".join([IS_INVALID, *reject_rules.values()])

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        valid_df = calls.where(f"NOT ({is_rejected})").drop(
            PARSE_ERRORS_COLUMN, SOURCE_FILE_COLUMN
        )
        annotated_df = flag_calls(call_database(valid_df, coverage), flags)
        reasons_expr = f"concat({REJECTION_REASONS}, {matching_condition_names(reject_rules)}) AS reasons"
        rejected_df = calls.where(is_rejected).selectExpr("*", reasons_expr)
        run_concurrently(
            spark,
            partial(append_portion, annotated_df, f"{output}/cnvDB.parquet", batch_id),
            partial(
                append_portion, rejected_df, f"{output}/quarantine.parquet", batch_id
            ),
        )

    return start_foreach_batch(
        exclude_other_builds(inbox.read_marked(spark), build),
        "append",
        process_batch,
        output,
        interval,
    )


def stream_dead_letters(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    validations: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Write incoming text rows with parse errors to a dead-letter table, for the sender to correct.

    Streams that only aggregate or join rows treat unparseable values as null and continue. Run this job
    alongside them on the same inbox of calls, or of `validations`, to append the malformed rows to
    `<output>/dead_letters.parquet` with their raw values and source file.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_portion(batch_df, f"{output}/dead_letters.parquet", batch_id)

    stream_df = inbox.read_marked(spark, VALIDATIONS if validations else CALLS)
    return start_foreach_batch(
        stream_df.where(_IS_DEAD_LETTER), "append", process_batch, output, interval
    )


def stream_variant_registry(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a registry of distinct variants, and queue each for annotation when it is first seen.

    Each micro-batch writes only the entries it updated; `read_registry` returns the current registry.
    New variants are appended to `<output>/queue.parquet`.
    """
    registry_df = (
        valid_calls(inbox.read(spark))
        .selectExpr("*", ARRIVED_AT_EXPR)
        .groupBy("genome_version", *VARIANT_KEYS)
        .agg(
            *exprs(
                "count(*) AS call_rows",
                "min(called_at) AS first_called_at",
                "max(called_at) AS last_called_at",
                "min(batch_id) AS first_batch_id",
                IS_FIRST_SEEN,
            )
        )
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        new_variants_df = append_portion(
            updates_df, f"{output}/registry.parquet", batch_id
        ).where("first_seen")
        queue_df = new_variants_df.selectExpr(
            "genome_version", f"{CNV_ID} AS cnv_id", *VARIANT_KEYS
        )
        append_portion(queue_df, f"{output}/queue.parquet", batch_id)

    return start_foreach_batch(
        registry_df, "update", process_batch, output, interval, state_partitions
    )


def read_registry(spark: SparkSession, output: str) -> DataFrame:
    """Return the current registry. Each aggregate is monotonic, so its min or max is its latest value."""
    return (
        read_table(spark, f"{output}/registry.parquet")
        .groupBy("genome_version", *exprs(f"{CNV_ID} AS cnv_id"))
        .agg(
            *exprs(
                "max(call_rows) AS call_rows",
                "min(first_called_at) AS first_called_at",
                "max(last_called_at) AS last_called_at",
                "min(first_batch_id) AS first_batch_id",
            )
        )
    )
