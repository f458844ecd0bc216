"""Co-bucket the call and gene databases so that they can be joined repeatedly without a shuffle.

Common variants are hot keys that would skew their buckets. Their calls, and calls with a null variant ID, are
written separately without bucketing or sorting, and joined to their few gene rows with a lookup join.
"""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.sql import quoted
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.genes import call_gene_table
from cnvlake.session import run_concurrently
from cnvlake.sources.databases import read_cnv_db, read_gene_db
from cnvlake.sources.dataset import filter_single_build
from cnvlake.sources.files import Location
from cnvlake.sources.layouts import Bucketing, rows_and_sorting_tasks
from cnvlake.sources.store import publish
from cnvlake.sources.tables import Source, require_existing_paths, stored

# A variant is a hot key if its calls exceed a quarter of an average bucket, capping hot keys at 4x the bucket count.
_COMMON_PER_BUCKET = 4


def link_databases(
    spark: SparkSession,
    cnv_db: Source,
    gene_db: Source,
    output: str,
    build: str | None = None,
    buckets: int = 0,
) -> None:
    """Write one build's call and gene databases, bucketed and sorted by variant ID, for `join-linked-databases`.

    `build` is the gene database's genome build, required if the calls include both builds. By default, `buckets` is
    derived from the table sizes and cluster parallelism. Both tables under `output` are replaced atomically.
    """
    calls = filter_single_build(read_cnv_db(spark, cnv_db), build)
    genes = read_gene_db(spark, gene_db)
    sizing_jobs = (partial(rows_and_sorting_tasks, df) for df in (calls, genes))
    (n_calls, n_call_tasks), (_, n_gene_tasks) = run_concurrently(spark, *sizing_jobs)
    n_tasks = max(n_call_tasks, n_gene_tasks, spark.sparkContext.defaultParallelism)
    layout = Bucketing(
        "cnv_id",
        buckets
        or min(n_tasks, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))),
    )
    is_hot_key = (
        f"count > greatest({n_calls}L DIV {_COMMON_PER_BUCKET * layout.count}, 1)"
    )
    hot_keys = Lookup(
        calls.groupBy("cnv_id").count().where(is_hot_key).select("cnv_id"), ["cnv_id"]
    )

    def write_tables(root: str) -> None:
        unbucketed_calls = hot_keys.join(calls, "semi").union(
            calls.where("cnv_id IS NULL")
        )
        run_concurrently(
            spark,
            partial(
                layout.write,
                hot_keys.join(calls.where("cnv_id IS NOT NULL"), "anti"),
                f"{root}/calls",
            ),
            partial(
                layout.write,
                hot_keys.join(genes, "anti", may_be_skewed=False),
                f"{root}/genes",
            ),
            partial(
                unbucketed_calls.write.parquet,
                f"{root}/common_calls",
                compression="zstd",
            ),
            partial(
                hot_keys.join(genes, "semi", may_be_skewed=False).write.parquet,
                f"{root}/common_genes",
            ),
        )
        Location(spark, f"{root}/_layout.json").write_text(json.dumps(vars(layout)))

    publish(spark, output, write_tables)


def read_linked_call_genes(spark: SparkSession, linked: str) -> DataFrame:
    """Join the call and gene tables written by `link_databases`. Filtering on one variant reads one bucket of each."""
    root = Location(spark, *require_existing_paths(spark, linked))
    root = root.parent / root.name
    layout = Bucketing(**json.loads((root / "_layout.json").read_text()))
    common_calls, common_genes = (
        spark.read.parquet(f"{root}/common_{name}") for name in ("calls", "genes")
    )
    genes = layout.read(spark, f"{root}/genes", common_genes.schema)
    rare_call_genes = call_gene_table(
        layout.read(spark, f"{root}/calls", common_calls.schema), genes.hint("merge")
    )
    common_call_genes = Lookup(common_genes, ["cnv_id"]).join(common_calls, "left")
    return rare_call_genes.union(
        common_call_genes.selectExpr(*map(quoted, rare_call_genes.columns))
    )


def join_linked_databases(spark: SparkSession, linked: str, output: str) -> DataFrame:
    """Write the call-by-transcript table by joining the databases from `link-databases` without a shuffle."""
    return stored(read_linked_call_genes(spark, linked), output)
