"""Row-level changes to a stored table that preserve its columns, column names, partitioning and sort order."""

import logging
import posixpath
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cnvlake.operators.lookup import Lookup
from cnvlake.sources.cells import with_common_types
from cnvlake.sources.files import Location
from cnvlake.sources.headings import (
    SourcePart,
    require_columns,
    union_by_name,
    standardize_column_names,
)
from cnvlake.sources.layouts import Clustering, read_row_group_size
from cnvlake.sources.parquet import partition_columns, read_files
from cnvlake.sources.store import exists, publish, replace_files
from cnvlake.sources.tables import read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table accessed by standard column names (the keys of `headings`), whatever names its files use.

    Once the table has been compacted with `clustering`, later writes sort and index their files the same way.
    """

    spark: SparkSession
    path: str
    headings: Mapping[str, str] = field(default_factory=dict)
    clustering: Clustering | None = None

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self, required: Iterable[str] = ()) -> DataFrame:
        return require_columns(
            self._standard(read_parquet(self.spark, self.path)), required, self.path
        )

    def amend(
        self, delete: Lookup | None = None, insert: DataFrame | None = None
    ) -> str | None:
        """Delete rows matching `delete` and append `insert` in one operation. `insert` may add or omit columns.

        Only files containing deleted rows are rewritten (copy-on-write), so cost scales with the change rather
        than the table. If `insert` requires widening a column type, all files are rewritten, since they must
        agree on the type. Returns the backup directory for the rewritten files, or None if there were none.
        """
        existing = read_parquet(self.spark, self.path)
        root = Location(self.spark, self.path)
        if root.is_file():
            raise ValueError(
                f"Only a folder of Parquet files can be amended: {self.path}"
            )
        has_deletes = delete is not None and not delete.is_empty
        if insert is not None and (cols_to_widen := self._too_narrow(existing, insert)):
            log.warning(
                "All of %s is rewritten to widen the type of %s",
                self.path,
                ", ".join(cols_to_widen),
            )
            file_uris = existing.inputFiles()
        else:
            file_uris = self._holders(existing, delete) if has_deletes else []
        if not file_uris and insert is None:
            return None

        files_to_rewrite = root.names_below(map(unquote, file_uris))
        df = self._standard(existing).where("false")
        if files_to_rewrite:
            df = self._standard(
                read_files(self.spark, self.path, files_to_rewrite, existing.schema)
            )
            df = delete.join(df, "anti") if has_deletes else df
        if insert is not None:
            df = union_by_name(_cast_to_common_types(df, insert))
        return replace_files(
            self.spark, self.path, files_to_rewrite, partial(self._write, existing, df)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return its previous contents, read from the backup."""
        existing = read_parquet(self.spark, self.path)
        backup_path = publish(self.spark, self.path, partial(self._write, existing, df))
        return self._standard(read_parquet(self.spark, backup_path, existing.schema))

    def _standard(self, df: DataFrame) -> DataFrame:
        return standardize_column_names(df, self.headings)

    def _holders(self, existing: DataFrame, lookup: Lookup) -> list[str]:
        """List files with rows matching `lookup`. The collect is bounded by the file listing Spark already holds."""
        keys = self._standard(
            existing.selectExpr("*", "_metadata.file_path AS _file")
        ).select(*lookup.keys, "_file")
        return [
            file
            for (file,) in lookup.join(keys, "semi")
            .select("_file")
            .distinct()
            .collect()
        ]

    def _too_narrow(self, existing: DataFrame, insert: DataFrame) -> list[str]:
        """List columns that need a wider type for `insert`, skipping partition columns, which have no stored type."""
        partition_cols = partition_columns(self.spark, self.path)
        full_df = self._standard(existing)
        data_df = self._standard(existing.drop(*partition_cols))
        require_columns(
            insert,
            sorted({*full_df.columns} - {*data_df.columns}),
            f"The addition to {self.path}",
        )
        return sorted(
            name
            for name, _ in {*data_df.dtypes}
            - {*_cast_to_common_types(data_df, insert)[0].dtypes}
        )

    def _write(self, existing: DataFrame, df: DataFrame, output_dir: str) -> None:
        """Write `df` to a new directory using the table's current column names, partitioning and clustering."""
        name_map = {name.lower(): name for name in existing.columns}
        name_map |= {
            name: name_map[alias.lower()]
            for name, alias in self.headings.items()
            if alias.lower() in name_map
        }
        output_cols = [name_map.get(name.lower(), name) for name in df.columns]
        partition_cols = partition_columns(self.spark, self.path)
        if self.clustering and (
            row_group_size := read_row_group_size(self.spark, self.path)
        ):
            self.clustering.write(
                df, output_dir, row_group_size, output_cols, partition_cols
            )
        else:
            df.toDF(*output_cols).write.parquet(
                output_dir, partitionBy=partition_cols, compression="zstd"
            )
        if not (Location(self.spark, output_dir) / "*").any_data_file():
            # A partitioned table with no remaining rows needs one empty file to preserve its schema.
            [name] = Location(self.spark, self.path).names_below(
                [Location(self.spark, self.path).any_data_file()]
            )
            df.toDF(*output_cols).drop(*partition_cols).limit(0).write.parquet(
                f"{output_dir}/{posixpath.dirname(name)}"
            )


def _cast_to_common_types(*dfs: DataFrame) -> list[DataFrame]:
    return with_common_types(
        [SourcePart("The table", df, is_text=False) for df in dfs], {}
    )
