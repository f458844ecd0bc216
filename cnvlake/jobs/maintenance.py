"""Incremental maintenance of stored databases without a full rebuild. All jobs here are idempotent.

Each job preserves the database's layout: the merged schema of its files, its internal or published column names,
its partitions or micro-batches, and the sort order and Bloom filters applied by compaction.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvlake.functions.calls import CNV_ID
from cnvlake.functions.sql import exprs
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.calls import call_database, region_coverage, with_region_overlap
from cnvlake.plans.effects import annotatable_variants, annotate_effects
from cnvlake.plans.gene_model import transcript_database
from cnvlake.plans.genes import gene_database
from cnvlake.plans.loci import upsert_catalog
from cnvlake.plans.recurrent import flag_calls, flag_changes, recurrent_flags
from cnvlake.plans.regions import overlap_changes
from cnvlake.session import checkpoint, run_concurrently
from cnvlake.sources.amending import StoredTable
from cnvlake.sources.calls import read_calls, read_incremental_calls
from cnvlake.sources.catalogs import read_genesets, read_regions, write_genesets
from cnvlake.sources.databases import (
    GENE_HIT_COLUMNS,
    read_gene_db,
    open_cnv_db,
    open_gene_db,
)
from cnvlake.sources.dataset import filter_by_build
from cnvlake.sources.genome_files import (
    read_constraints,
    read_gene_features,
    read_population_records,
)
from cnvlake.sources.headings import require_columns
from cnvlake.sources.tables import Source, read_table, write_parquet
from cnvlake.streaming.portions import assign_committed_batch

log = logging.getLogger(__name__)

_SAMPLE_KEY = ["genome_version", "sample_id"]
_BATCH_KEY = ["genome_version", "batch_id"]


def upsert_cnv_db(
    spark: SparkSession,
    loads: Sequence[Source],
    regions: Source,
    cnv_db: str,
    quarantine: str,
    build: str | None = None,
    gene_db: Source | None = None,
    genesets: Source | None = None,
) -> DataFrame:
    """Upsert loads of complete batches into a call database, creating it if it does not exist.

    Only the calls from each sample's highest batch ID are kept, regardless of load order, and
    identical rows are deduplicated. Calls without a sample ID are quarantined. Each load is
    applied atomically, and may add extra columns or omit those of earlier loads.

    If `build` is set, only calls for that genome version are loaded. Also pass its `gene_db` and `genesets` to add
    recurrent flags, which is required if the database already has them. Run `extend-gene-db` on the loads first.
    """
    table, flags = open_cnv_db(spark, cnv_db), None
    if (
        gene_db is not None
        or genesets is not None
        or table.exists()
        and "rcnv_id" in table.read().columns
    ):
        if any(arg is None for arg in (build, gene_db, genesets)):
            raise ValueError(
                f"The recurrent flags of {cnv_db} need a build, its gene database and the gene sets"
            )
        flags = recurrent_flags(
            read_gene_db(spark, gene_db, GENE_HIT_COLUMNS),
            read_genesets(spark, genesets),
            build,
        )
    coverage = region_coverage(read_regions(spark, regions), build)

    def annotate_calls(calls: DataFrame) -> DataFrame:
        df = call_database(calls, coverage)
        return df if flags is None else flag_calls(df, flags)

    for source in loads:
        load_df = require_columns(
            read_incremental_calls(
                spark, source, [table.read()] if table.exists() else []
            ),
            _BATCH_KEY,
            "The load",
        )
        load_df = filter_by_build(load_df, build) if build else load_df
        run_concurrently(
            spark,
            partial(
                _quarantine_calls,
                load_df.where("sample_id IS NULL"),
                StoredTable(spark, quarantine),
            ),
            partial(
                _merge, load_df.where("sample_id IS NOT NULL"), annotate_calls, table
            ),
        )
    return table.read()


def _quarantine_calls(calls: DataFrame, quarantine: StoredTable) -> None:
    if not quarantine.exists():
        write_parquet(calls, quarantine.path)
        return
    new_calls = checkpoint(
        calls.join(
            quarantine.read(_BATCH_KEY).select(*_BATCH_KEY).distinct(),
            _BATCH_KEY,
            "anti",
        )
    )
    if not new_calls.isEmpty():
        quarantine.amend(insert=assign_committed_batch(new_calls, quarantine.path))


def _merge(
    calls: DataFrame, annotated: Callable[[DataFrame], DataFrame], cnv_db: StoredTable
) -> None:
    def build_insert_rows(batches: Lookup) -> DataFrame:
        # The join and deduplication share one shuffle, which also colocates each sample's calls in the output files.
        latest_calls = batches.join_partitioned(
            calls.repartition(*_SAMPLE_KEY), where="batch_id = offered_batch"
        )
        return annotated(latest_calls.drop("offered_batch").distinct())

    incoming_batches = Lookup(
        calls.groupBy(*_SAMPLE_KEY).agg(F.expr("max(batch_id) AS offered_batch")),
        _SAMPLE_KEY,
    )
    if not cnv_db.exists():
        write_parquet(build_insert_rows(incoming_batches), cnv_db.path)
        return
    # Read only three columns of the target table, and shuffle only the samples present in this load.
    # An existing call with a null batch ID is treated as older than any load.
    existing_samples = checkpoint(
        incoming_batches.join(
            cnv_db.read([*_SAMPLE_KEY, "batch_id"]).select(*_SAMPLE_KEY, "batch_id"),
            may_be_skewed=False,
        )
        .groupBy(*_SAMPLE_KEY)
        .agg(
            F.expr(
                "every((batch_id < offered_batch) IS NOT FALSE AND offered_batch IS NOT NULL) AS is_superseded"
            )
        )
    )
    newer_batches = Lookup(
        incoming_batches.table.join(
            existing_samples.where("NOT is_superseded"), _SAMPLE_KEY, "anti"
        ),
        _SAMPLE_KEY,
    )
    if not newer_batches.is_empty:
        cnv_db.amend(
            Lookup(existing_samples.where("is_superseded"), _SAMPLE_KEY),
            assign_committed_batch(build_insert_rows(newer_batches), cnv_db.path),
        )


def extend_gene_db(
    spark: SparkSession,
    gene_db: str,
    calls: Source,
    gene_model: Source,
    population: Source,
    constraints: Source,
    regions: Source,
    build: str,
) -> DataFrame:
    """Annotate and insert the called variants missing from a gene database, and return the inserted rows."""
    table = open_gene_db(spark, gene_db)
    existing_df = table.read(["cnv_id"])
    variants = annotatable_variants(filter_by_build(read_calls(spark, calls), build))
    new_variants = Lookup(
        variants.selectExpr("*", f"{CNV_ID} AS cnv_id").join(
            existing_df.select("cnv_id").distinct(), "cnv_id", "anti"
        ),
        ["cnv_id"],
    )
    if new_variants.is_empty:
        return existing_df.where("false")
    features = read_gene_features(spark, gene_model, build)
    effects = annotate_effects(
        new_variants.table,
        features,
        read_population_records(spark, population, build),
        build,
    )
    transcripts = transcript_database(
        features, region_coverage(read_regions(spark, regions), build)
    )
    insert_df = gene_database(
        effects, read_constraints(spark, constraints), transcripts
    )
    table.amend(
        insert=assign_committed_batch(
            insert_df.drop(*{*insert_df.columns} - {*existing_df.columns}), gene_db
        )
    )
    return new_variants.join(table.read(), "semi")


def refresh_region_overlap(
    spark: SparkSession, cnv_db: str, regions: Source, build: str | None = None
) -> DataFrame:
    """Recompute a call database's overlap with problematic regions using a new region catalog.

    The previous version is kept as a backup. Returns the variants whose overlap changed. `build` is
    only used if the database has no `genome_version` column.
    """
    table = open_cnv_db(spark, cnv_db)
    existing_df = table.read()
    coverage = region_coverage(
        read_regions(spark, regions),
        None if "genome_version" in existing_df.columns else build,
    )
    return overlap_changes(
        table.replace(with_region_overlap(existing_df, coverage)), coverage
    )


def extend_recurrent_catalog(
    spark: SparkSession,
    cnv_db: str,
    gene_db: Source,
    genesets: Source,
    additions: Source,
    build: str,
    output: str,
) -> DataFrame:
    """Upsert entries into the recurrent catalog, write it to `output`, and reflag one build's call database.

    Returns the variants whose flag changed.
    """
    catalog = checkpoint(
        upsert_catalog(read_genesets(spark, genesets), read_genesets(spark, additions))
    )
    flags = recurrent_flags(
        read_gene_db(spark, gene_db, GENE_HIT_COLUMNS), catalog, build
    )
    table = open_cnv_db(spark, cnv_db)
    existing_df = table.read(["cnv_id", "rcnv_id"])
    if (
        "genome_version" in existing_df.columns
        and not existing_df.where(F.col("genome_version") != build).isEmpty()
    ):
        raise ValueError(f"{cnv_db} holds calls of another genome version than {build}")
    write_genesets(catalog, output)
    return flag_changes(table.replace(flag_calls(existing_df, flags)), flags)


def remove_withdrawn_samples(
    spark: SparkSession, cnv_db: str, gene_db: str, samples: Source
) -> DataFrame:
    """Delete the calls of samples that withdrew consent, and any gene rows orphaned as a result.

    Gene rows are deleted first: orphaned variants can only be identified while their calls still exist,
    so a retry after a failure between the two deletes finds the same variants. Returns one row per variant
    with deleted calls. Table backups still contain the deleted rows; purge them per your retention policy.
    """
    withdrawn = read_table(spark, samples).where("withdrawn_at IS NOT NULL")
    withdrawn = Lookup(
        withdrawn.selectExpr("sample_id", "true AS withdrawn").distinct(), ["sample_id"]
    )
    call_table = open_cnv_db(spark, cnv_db)
    gene_table = open_gene_db(spark, gene_db)

    def count_rows_per_variant(table: StoredTable, count_col: str) -> DataFrame:
        return (
            table.read(["cnv_id"])
            .groupBy("cnv_id")
            .agg(F.expr(f"count(*) AS {count_col}"))
        )

    affected_variants = checkpoint(
        withdrawn.join(
            call_table.read(["cnv_id", "sample_id"]).select("cnv_id", "sample_id"),
            "left",
        )
        .groupBy("cnv_id")
        .agg(
            *exprs(
                "count(withdrawn) AS calls_removed",
                "every(withdrawn IS NOT NULL) AS is_orphan",
            )
        )
        .where("cnv_id IS NOT NULL AND calls_removed > 0")
        .join(count_rows_per_variant(gene_table, "gene_rows"), "cnv_id", "left")
    )
    orphaned_variants = Lookup(
        affected_variants.where("is_orphan").select("cnv_id"), ["cnv_id"]
    )
    for table, delete_keys in (
        (gene_table, orphaned_variants),
        (call_table, withdrawn),
    ):
        if backup := table.amend(delete=delete_keys):
            log.warning(
                "Rows removed from %s remain in the backup %s", table.path, backup
            )
    return (
        affected_variants.join(
            count_rows_per_variant(call_table, "calls_left"), "cnv_id", "left"
        )
        .join(count_rows_per_variant(gene_table, "gene_rows_left"), "cnv_id", "left")
        .fillna(0)
        .selectExpr(
            "cnv_id",
            "calls_removed",
            "calls_left",
            "gene_rows - gene_rows_left AS gene_rows_removed",
            "gene_rows_left",
        )
    )
