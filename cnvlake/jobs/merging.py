"""Merge separately published cohort databases."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvlake.functions.sql import exprs, literal, matching_condition_names, quoted
from cnvlake.genome import check_build
from cnvlake.plans.genes import with_call_counts
from cnvlake.session import checkpoint, run_concurrently
from cnvlake.sources.databases import (
    read_cnv_db,
    read_cnv_dbs,
    read_gene_db,
    read_gene_dbs,
    with_published_headers,
)
from cnvlake.sources.headings import union_by_name
from cnvlake.sources.tables import stored

_GENE_ROW_KEY = ("cnv_id", "transcript_id")


class Cohort(NamedTuple):
    """A cohort's tag and genome version, and the paths of its two databases."""

    tag: str
    build: str
    cnv_db: str
    gene_db: str


def merge_cohort_databases(
    spark: SparkSession, cohorts: Sequence[str] | Sequence[Cohort], output: str
) -> DataFrame:
    """Merge cohorts into one `cnvDB.parquet` and one `geneDB.parquet` per build, under `<output>/<build>`.

    Each cohort is a `Cohort` or the text `tag,build,cnv_db,gene_db`, and one that is listed twice
    counts once. Its databases may be Parquet or text. All calls are kept, with every cohort's extra
    columns as they were spelled, and each gene row once, under the published headings. If cohorts give
    different values for one gene row, as they do when annotated from different releases, nothing is stored.
    Returns the merged gene rows with the calls, samples and cohorts of their variant.
    """
    unique_cohorts = list(dict.fromkeys(map(_parse_cohort, cohorts)))
    if not unique_cohorts or len({cohort[:2] for cohort in unique_cohorts}) < len(
        unique_cohorts
    ):
        raise ValueError(
            "Expected at least one cohort, and one pair of databases for each tag and genome version"
        )
    builds = sorted({cohort.build for cohort in unique_cohorts}, reverse=True)

    def merge_databases(build: str) -> list[DataFrame]:
        build_cohorts = [cohort for cohort in unique_cohorts if cohort.build == build]
        return run_concurrently(
            spark,
            lambda: union_by_name(
                map(
                    _add_cohort_metadata,
                    read_cnv_dbs(spark, [cohort.cnv_db for cohort in build_cohorts]),
                    build_cohorts,
                )
            ),
            lambda: _deduplicate_gene_rows(
                read_gene_dbs(spark, [cohort.gene_db for cohort in build_cohorts]),
                build,
            ),
        )

    def write_databases(build: str, databases: list[DataFrame]) -> DataFrame:
        paths = (f"{output}/{build}/{name}.parquet" for name in ("cnvDB", "geneDB"))
        write_tasks = (
            partial(stored, with_published_headers(df), path)
            for df, path in zip(databases, paths)
        )
        cnv_db, gene_db = run_concurrently(spark, *write_tasks)
        genes_with_counts = with_call_counts(
            read_gene_db(spark, gene_db), read_cnv_db(spark, cnv_db)
        )
        return genes_with_counts.selectExpr(f"{literal(build)} AS genome_version", "*")

    merged_dbs = run_concurrently(
        spark, *(partial(merge_databases, build) for build in builds)
    )
    return union_by_name(
        run_concurrently(
            spark,
            *(partial(write_databases, *args) for args in zip(builds, merged_dbs)),
        )
    )


def _parse_cohort(cohort: str | Cohort) -> Cohort:
    fields = cohort.split(",") if isinstance(cohort, str) else cohort
    if len(fields) != len(Cohort._fields):
        raise ValueError(
            f"Expected a cohort as tag,build,cnv_db,gene_db; got {cohort!r}"
        )
    check_build(fields[1])
    return Cohort(*fields)


def _add_cohort_metadata(calls: DataFrame, cohort: Cohort) -> DataFrame:
    """Fill in missing cohort tags and genome versions. A conflicting genome version raises an error on evaluation."""
    column_types = {name.lower(): data_type for name, data_type in calls.dtypes}
    columns_to_cast = (
        name
        for name in ("cohort_tag", "genome_version")
        if column_types.get(name) != "string"
    )
    calls = calls.withColumns(
        {
            name: F.expr(f"string({name if name in column_types else 'NULL'})")
            for name in columns_to_cast
        }
    )
    build = literal(cohort.build)
    error_message = literal(
        f"{cohort.cnv_db} holds calls that are not of {cohort.build}"
    )
    return calls.withColumns(
        {
            "cohort_tag": F.coalesce("cohort_tag", F.lit(cohort.tag)),
            "genome_version": F.expr(
                f"if(genome_version != {build}, raise_error({error_message}), {build})"
            ),
        }
    )


def _deduplicate_gene_rows(dfs: list[DataFrame], build: str) -> DataFrame:
    """Return one row per variant and transcript. Values in shared columns must match across cohorts, including nulls."""
    columns = union_by_name(dfs).columns
    value_columns = [name for name in columns if name not in _GENE_ROW_KEY]
    # Wrap values in structs to distinguish a null value from a column that is missing in a cohort.
    wrapped_df = union_by_name(
        _empty_strings_to_null(df).withColumns(
            {
                name: F.expr(f"struct({quoted(name)} AS value)")
                for name in df.columns
                if name not in _GENE_ROW_KEY
            }
        )
        for df in dfs
    )
    conflicts_expr = matching_condition_names(
        {name: f"min({quoted(name)}) != max({quoted(name)})" for name in value_columns}
    )
    value_exprs = (
        f"min({quoted(name)}).value AS {quoted(name)}" for name in value_columns
    )
    # Repartition first: map-side partial aggregation would shuffle both a min and a max for every value.
    deduplicated_df = checkpoint(
        wrapped_df.repartition("cnv_id")
        .groupBy(*_GENE_ROW_KEY)
        .agg(*exprs(f"{conflicts_expr} AS _disputed", *value_exprs))
    )
    if (
        conflict := deduplicated_df.where("size(_disputed) > 0")
        .orderBy(*_GENE_ROW_KEY)
        .select(*_GENE_ROW_KEY, "_disputed")
        .first()
    ):
        variant, transcript, conflicting_columns = conflict
        raise ValueError(
            f"The {build} cohorts disagree on {', '.join(conflicting_columns)} of {variant}, transcript {transcript}"
        )
    return deduplicated_df.selectExpr(*map(quoted, columns))


def _empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null so rows compare equal across formats; text files cannot distinguish the two."""
    string_columns = (name for name, data_type in df.dtypes if data_type == "string")
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in string_columns}
    )
