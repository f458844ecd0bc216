"""A store fit for lookups: a folder with `cnvDB.parquet` and `geneDB.parquet`, compacted and then searched."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.parsing import parse_locus
from cnvlake.functions.sql import literals
from cnvlake.plans.loci import locus_intervals
from cnvlake.plans.search import search
from cnvlake.session import run_concurrently
from cnvlake.sources.catalogs import read_loci
from cnvlake.sources.databases import (
    POSITION_CLUSTERING,
    VARIANT_CLUSTERING,
    GENE_HIT_COLUMNS,
    read_cnv_db,
    read_gene_db,
)
from cnvlake.sources.dataset import filter_by_build
from cnvlake.sources.layouts import Clustering
from cnvlake.sources.schemas import CALL_CORE
from cnvlake.sources.store import publish
from cnvlake.sources.tables import Source, read_parquet
from cnvlake.streaming.portions import compact_batches, list_batch_ids

GROUP_ROWS = 500_000

_CALL_COLUMNS = ("cnv_id", *CALL_CORE)


def compact_store(
    spark: SparkSession, store: str, full: bool = False, group_rows: int = GROUP_ROWS
) -> None:
    """Compact a store's databases into a few sorted files with Bloom filters, preserving all rows and columns.

    For a streaming sink, only micro-batches added since the last compaction are merged, or all of them if
    `full` is set. The stream must be stopped during compaction and can resume afterwards. If the job fails, the
    store remains readable with its original rows. Lookups read entire row groups of `group_rows` rows.
    Maintenance jobs preserve this layout in all subsequent writes.
    """

    def compact_table(
        table_path: str,
        standardize: Callable[[DataFrame], DataFrame],
        clustering: Clustering,
    ) -> None:
        def write_clustered(df: DataFrame, output_dir: str) -> None:
            clustering.write(standardize(df), output_dir, group_rows, df.columns)

        if list_batch_ids(spark, table_path):
            compact_batches(spark, table_path, write_clustered, full)
        else:
            publish(
                spark,
                table_path,
                partial(write_clustered, read_parquet(spark, table_path)),
            )

    run_concurrently(
        spark,
        partial(
            compact_table,
            f"{store}/cnvDB.parquet",
            partial(read_cnv_db, spark, required=_CALL_COLUMNS),
            POSITION_CLUSTERING,
        ),
        partial(
            compact_table,
            f"{store}/geneDB.parquet",
            partial(read_gene_db, spark),
            VARIANT_CLUSTERING,
        ),
    )


def search_store(
    spark: SparkSession,
    store: str,
    build: str,
    loci: Sequence[str] = (),
    samples: Sequence[str] = (),
    locus_sheet: Source | None = None,
    sample_table: Source | None = None,
) -> DataFrame:
    """Look up carriers by locus and variants by sample, including the genes whose exons the variants overlap.

    Query by `loci`, such as `chr7:100-200`, and by the IDs in `samples`. For bulk lookups, also pass a
    `locus_sheet` with `rCNV_ID` and a locus per build, or a `sample_table` with `SampleID`. After
    `compact-store`, small queries skip most of the store's data.
    """
    parsed_loci = _strings_to_df(spark, loci, "request_id").selectExpr(
        "*", f"{parse_locus('request_id')} AS parsed"
    )
    if malformed := parsed_loci.where("parsed IS NULL").first():
        raise ValueError(
            f"Expected a locus such as chr7:100-200, got {malformed.request_id!r}"
        )
    intervals = parsed_loci.select("request_id", "parsed.*")
    sample_ids = _strings_to_df(spark, samples, "sample_id")
    if locus_sheet is not None:
        sheet_intervals = filter_by_build(
            locus_intervals(read_loci(spark, locus_sheet)), build
        )
        intervals = intervals.union(sheet_intervals.drop("genome_version"))
    if sample_table is not None:
        sample_ids = sample_ids.union(
            read_cnv_db(spark, sample_table, ["sample_id"]).select("sample_id")
        )
    return search(
        filter_by_build(
            read_cnv_db(spark, f"{store}/cnvDB.parquet", _CALL_COLUMNS), build
        ),
        read_gene_db(spark, f"{store}/geneDB.parquet", GENE_HIT_COLUMNS),
        intervals.selectExpr(
            "request_id", "concat('chr', seqname) AS chrom", "start_pos", "end_pos"
        ),
        sample_ids,
    )


def _strings_to_df(
    spark: SparkSession, values: Sequence[str], column_name: str
) -> DataFrame:
    return spark.range(1).selectExpr(
        f"explode(CAST(array({literals(values)}) AS array<string>)) AS {column_name}"
    )
