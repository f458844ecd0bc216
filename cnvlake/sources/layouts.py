"""Physical layouts for Parquet tables: clustering for lookups and bucketing for joins."""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cnvlake.functions.sql import exprs, literal, quoted
from cnvlake.operators.lookup import row_size_sql
from cnvlake.sources.files import Location

_ROW_GROUPS_PER_FILE = 16
_CLUSTERING_METADATA_FILE = "_clustering.json"
# Target bytes per sort task. Calls are over ten times larger in memory than on disk.
SORTED_BYTES = 256 * 2**20


def rows_and_sorting_tasks(rows: DataFrame) -> tuple[int, int]:
    """Compute, in one pass, the row count and the number of sort tasks needed at `SORTED_BYTES` per task."""
    n_rows, total_bytes = rows.selectExpr(
        "count(*)", f"coalesce(sum({row_size_sql(rows)}), 1)"
    ).first()
    return n_rows, math.ceil(total_bytes / SORTED_BYTES)


@dataclass(frozen=True)
class Clustering:
    """A layout in which each file and row group covers one range of the `order` expressions.

    Filters on those expressions skip row groups using min/max statistics. Values of the `searched` columns
    may appear in any row group, so lookups on them use per-row-group Bloom filters instead.
    """

    order: Sequence[str]
    searched: Sequence[str]

    def write(
        self,
        rows: DataFrame,
        folder: str,
        group_rows: int,
        headings: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write `rows` to a new directory, with `group_rows` rows per row group and columns renamed to `headings`.

        `partition_by` lists the partition columns by their output names. Each partition is sorted independently.
        """
        n_rows, n_tasks = rows_and_sorting_tasks(rows)
        n_files = max(math.ceil(n_rows / (group_rows * _ROW_GROUPS_PER_FILE)), n_tasks)
        column_by_header = {
            header.lower(): name
            for name, header in zip(rows.columns, headings, strict=True)
        }
        options = {"compression": "zstd", "parquet.block.row.count.limit": group_rows}
        for header in (
            header
            for header in headings
            if column_by_header[header.lower()] in self.searched
        ):
            options[f"parquet.bloom.filter.enabled#{header}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{header}"] = group_rows
        sort_exprs = exprs(
            *(quoted(column_by_header[header.lower()]) for header in partition_by),
            *self.order,
        )
        sorted_df = rows.repartitionByRange(n_files, *sort_exprs).sortWithinPartitions(
            *sort_exprs
        )
        sorted_df.toDF(*headings).write.options(**options).parquet(
            folder, partitionBy=list(partition_by)
        )
        (Location(rows.sparkSession, folder) / _CLUSTERING_METADATA_FILE).write_text(
            json.dumps({"group_rows": group_rows})
        )


def read_row_group_size(spark: SparkSession, path: str) -> int | None:
    """Return the row group size used to cluster a table or one of its subdirectories, or None if never clustered."""
    root = Location(spark, path)
    subdirs = (
        (root / "*").matching_folders()
        if (root / f"*/{_CLUSTERING_METADATA_FILE}").matches_anything()
        else ()
    )
    metadata_files = (
        root / f"{folder}/{_CLUSTERING_METADATA_FILE}" for folder in (".", *subdirs)
    )
    return next(
        (
            int(json.loads(file.read_text())["group_rows"])
            for file in metadata_files
            if file.exists()
        ),
        None,
    )


@dataclass(frozen=True)
class Bucketing:
    """A layout that hashes `key` into `count` buckets, with one sorted file per bucket.

    Identically bucketed tables can be joined without a shuffle.
    """

    key: str
    count: int

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write `rows` to a new directory as bucketed files that any tool can read as plain Parquet."""
        writer = (
            rows.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temp_catalog_table(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=folder, compression="zstd")

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read the output of `write` as a bucketed table so Spark can use the buckets. Empty buckets have no file."""
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION {literal(folder)}"
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table leaves its files intact.
    """
    table_name = f"cnvlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
