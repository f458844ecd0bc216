"""Small tables of running metrics, updated after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cnvlake.functions.calls import CNV_ID, IS_INVALID, passes_quality
from cnvlake.functions.sql import exprs
from cnvlake.operators.selection import get_first_per_group
from cnvlake.plans.calls import region_coverage
from cnvlake.plans.recurrent import recurrent_flags
from cnvlake.sources.catalogs import read_genesets, read_regions
from cnvlake.sources.databases import GENE_HIT_COLUMNS, read_gene_db
from cnvlake.sources.dataset import filter_by_build
from cnvlake.sources.tables import Source, read_table
from cnvlake.streaming.portions import (
    ARRIVED_AT_EXPR,
    IS_FIRST_SEEN,
    Inbox,
    append_portion,
    start_foreach_batch,
)

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(called_at) / 86400)))"


def stream_daily_quality(
    spark: SparkSession,
    inbox: Inbox,
    regions: Source,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write volume and quality metrics per cohort and UTC call date to `<output>/daily_quality.parquet`.

    Late-arriving calls always update the metrics for their call date. Calls without a timestamp are excluded.
    Each micro-batch writes only the days it updated; `read_daily_quality` returns the current metrics.
    """
    coverage = region_coverage(read_regions(spark, regions))
    daily_metrics = (
        coverage.with_shares(inbox.read(spark).where("called_at IS NOT NULL"))
        .selectExpr("*", f"{_UTC_DAY} AS call_day", f"{IS_INVALID} AS invalid")
        .groupBy("cohort_tag", "call_day")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count_if(invalid) AS n_invalid",
                f"count_if(NOT invalid AND {passes_quality()}) AS n_passing",
                "avg(if(invalid, NULL, problematic_regions_overlap)) AS mean_overlap",
            )
        )
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        append_portion(updates_df, f"{output}/daily_quality.parquet", batch_id)

    # Partial aggregation reduces each task's calls to one row per cohort and day, and the state is just as small.
    return start_foreach_batch(
        daily_metrics, "update", process_batch, output, interval, state_partitions=4
    )


def read_daily_quality(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest metrics for each cohort and day."""
    versions = read_table(spark, f"{output}/daily_quality.parquet")
    return get_first_per_group(versions, ["cohort_tag", "call_day"], ["-portion"]).drop(
        "portion"
    )


def stream_recurrent_counts(
    spark: SparkSession,
    inbox: Inbox,
    gene_db: Source,
    genesets: Source,
    build: str,
    output: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write exact carrier counts per cohort and recurrent variant to `<output>/counts.parquet`.

    Carriers are deduplicated in the streaming state, so a repeated sample is counted once. Each
    micro-batch adds its new carriers to the previous counts and writes a full snapshot to its own
    partition; `read_recurrent_counts` returns the latest snapshot.
    """
    flags = recurrent_flags(
        read_gene_db(spark, gene_db, GENE_HIT_COLUMNS),
        read_genesets(spark, genesets),
        build,
    )
    calls = filter_by_build(inbox.read(spark), build).where("sample_id IS NOT NULL")
    carriers = (
        flags.join(calls.selectExpr("*", f"{CNV_ID} AS cnv_id", ARRIVED_AT_EXPR))
        .groupBy("cohort_tag", "rcnv_id", "sample_id")
        .agg(*exprs("min(called_at) AS first_called_at", IS_FIRST_SEEN))
        .selectExpr("*", "bigint(first_seen) AS num_samples")
    )

    def aggregate_counts(df: DataFrame) -> DataFrame:
        agg_exprs = exprs(
            "sum(num_samples) AS num_samples", "min(first_called_at) AS first_called_at"
        )
        return df.groupBy("cohort_tag", "rcnv_id").agg(*agg_exprs)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        table = f"{output}/counts.parquet"
        counts = aggregate_counts(updates_df)
        if batch_id:
            prev_counts = updates_df.sparkSession.read.schema(counts.schema).parquet(
                f"{table}/portion={batch_id - 1}"
            )
            counts = aggregate_counts(counts.union(prev_counts))
        append_portion(counts, table, batch_id)

    return start_foreach_batch(
        carriers, "update", process_batch, output, interval, state_partitions
    )


def read_recurrent_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the carrier counts as of the latest micro-batch."""
    snapshots = read_table(spark, f"{output}/counts.parquet")
    return snapshots.where(
        F.col("portion") == snapshots.agg(F.max("portion")).first()[0]
    ).drop("portion")
