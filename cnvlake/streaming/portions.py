"""Read incoming files as a stream and write each micro-batch exactly once, to its own `portion` partition."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cnvlake.functions.sql import quoted
from cnvlake.session import SHUFFLE_PARTITIONS_SETTING
from cnvlake.sources.calls import BUILD_HEADER, CALL_HEADERS
from cnvlake.sources.files import Location
from cnvlake.sources.headings import (
    CORRUPT_RECORD_COLUMN,
    PARSE_ERRORS_COLUMN,
    overlong_line_expr,
    require_columns,
    standardize_column_names,
    try_cast_columns,
)
from cnvlake.sources.parquet import partition_value_expr, iter_partition_names
from cnvlake.sources.schemas import BUILD, CALL_CORE, CALLS, to_ddl
from cnvlake.sources.store import replace_folders
from cnvlake.sources.tables import (
    UNQUOTED_TSV,
    require_existing_paths,
    read_parquet,
    read_table,
    write_parquet,
)

# State grows with the cohort, so default to RocksDB, which keeps it on executor disks, unless already configured.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SOURCE_FILE_COLUMN = "delivered_in"
_COLUMNS_WITH_SOURCE_FILE = "*", f"_metadata.file_path AS {SOURCE_FILE_COLUMN}"

# All rows in a micro-batch share one `current_timestamp()`, which Spark checkpoints and reuses on replay.
# A group in the streaming state is therefore new if and only if its min and max arrival times are equal.
ARRIVED_AT_EXPR = "current_timestamp() AS arrived_at"
IS_FIRST_SEEN = "min(arrived_at) = max(arrived_at) AS first_seen"


@dataclass(frozen=True)
class Inbox:
    """A streaming file source: a flat or nested directory that receives fully written files.

    `file_format` is `parquet` or `tsv`. Every TSV header must match `headings`, which defaults to all
    declared columns in order. A header mismatch fails the query, but an unparseable value never does.
    `max_bytes` limits the micro-batch size, so that a backlog is processed incrementally.

    Columns may use the canonical names or the published headers, and a `name=value` partition directory
    populates the matching column. Extra Parquet columns and partition names are discovered at query start.
    Those that first appear while the query is running must be declared in `extras` as DDL, e.g. `plate string`,
    which disables inference of other columns from the files. `genome_version` partitions are always recognized.
    """

    folder: str
    file_format: str = "parquet"
    max_bytes: int = 64 * 2**30
    headings: Sequence[str] = ()
    extras: str = ""

    @classmethod
    def parse(cls, spec: str) -> "Inbox":
        """Parse an inbox spec: `folder` for Parquet, or `folder#header,header,...` for TSV."""
        folder, _, headers = spec.partition("#")
        return (
            cls(folder, "tsv", headings=headers.split(",")) if headers else cls(folder)
        )

    def read(
        self, spark: SparkSession, columns: Mapping[str, str] = CALLS
    ) -> DataFrame:
        """Read the declared `columns` as a stream, with nulls for missing or unparseable values."""
        return self._marked(spark, columns, StructType()).select(*columns)

    def read_marked(
        self, spark: SparkSession, columns: Mapping[str, str] = CALLS
    ) -> DataFrame:
        """Read all columns plus dead-letter metadata: source file (`delivered_in`) and parse errors (`unreadable`).

        A TSV line with more fields than the header is recorded in full in `unreadable`, as `line=text`.
        """
        return self._marked(spark, columns, self._further_columns(spark))

    def _further_columns(self, spark: SparkSession) -> StructType:
        if self.extras:
            return StructType.fromDDL(self.extras)
        if (
            self.file_format == "parquet"
            and Location(spark, self.folder).any_data_file()
        ):
            return read_parquet(spark, self.folder).schema
        return StructType()

    def _marked(
        self, spark: SparkSession, columns: Mapping[str, str], extra_schema: StructType
    ) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.max_bytes,
            # By default Spark ignores files more than a week older than the newest one.
            maxFileAge="36500d",
        )
        headers = {
            name: (CALL_HEADERS | BUILD_HEADER).get(name, name) for name in columns
        }
        if self.file_format == "parquet":
            df = self._parquet(
                reader,
                {**columns, **{headers[name]: columns[name] for name in columns}},
                extra_schema,
            )
        elif self.file_format == "tsv":
            df = self._text(reader, self.headings or list(columns))
        else:
            raise ValueError(
                f"Unknown file format {self.file_format!r}; expected parquet or tsv"
            )
        df = standardize_column_names(df, headers)
        require_columns(
            df,
            [name for name in CALL_CORE if name in columns],
            f"The header of {self.folder}",
        )
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in columns.items()
            if name not in df.columns
        }
        typed_df = try_cast_columns(
            self._with_folder_values(df.withColumns(missing_cols), extra_schema.names),
            columns,
        )
        errors_expr = f"array_compact(array_append({PARSE_ERRORS_COLUMN}, concat('line=', {CORRUPT_RECORD_COLUMN})))"
        return typed_df.withColumn(PARSE_ERRORS_COLUMN, F.expr(errors_expr)).drop(
            CORRUPT_RECORD_COLUMN
        )

    def _parquet(
        self,
        reader: DataStreamReader,
        columns: Mapping[str, str],
        extra_schema: StructType,
    ) -> DataFrame:
        reserved = {*map(str.lower, columns), SOURCE_FILE_COLUMN, PARSE_ERRORS_COLUMN}
        fields = [
            *StructType.fromDDL(to_ddl(columns)),
            *(f for f in extra_schema if f.name.lower() not in reserved),
        ]
        df = reader.schema(StructType(fields)).parquet(self.folder)
        return df.selectExpr(
            *_COLUMNS_WITH_SOURCE_FILE, f"string(NULL) AS {CORRUPT_RECORD_COLUMN}"
        )

    def _text(self, reader: DataStreamReader, headers: Sequence[str]) -> DataFrame:
        reader = reader.schema(
            to_ddl(
                {quoted(name): "string" for name in (*headers, CORRUPT_RECORD_COLUMN)}
            )
        )
        reader = reader.options(
            **UNQUOTED_TSV, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
        )
        df = reader.csv(self.folder, header=True, enforceSchema=False).selectExpr(
            *_COLUMNS_WITH_SOURCE_FILE
        )
        return df.withColumn(
            CORRUPT_RECORD_COLUMN, F.expr(overlong_line_expr(len(headers)))
        )

    def _with_folder_values(
        self, df: DataFrame, extra_cols: Sequence[str]
    ) -> DataFrame:
        discovered = iter_partition_names(Location(df.sparkSession, self.folder))
        partition_cols = {
            name.lower(): name
            for name in (*BUILD, *(extra_cols if self.extras else ()), *discovered)
        }
        for name, dtype in df.dtypes:
            if name.lower() in partition_cols and "<" not in dtype:
                value = F.expr(
                    partition_value_expr(
                        partition_cols[name.lower()], SOURCE_FILE_COLUMN
                    )
                )
                df = df.withColumn(
                    name, F.coalesce(quoted(name), value.try_cast(dtype))
                )
        return df


def start_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, checkpointing to `<output>/checkpoint`.

    After a failure the last micro-batch is replayed with the same batch ID, so `process_batch` must be
    idempotent: it must overwrite its output for that ID rather than append. The number of state partitions
    is fixed on the first run and defaults to the session's shuffle partitions.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    settings |= (
        {SHUFFLE_PARTITIONS_SETTING: state_partitions} if state_partitions else {}
    )
    # A query copies the session config when it starts, so the original settings can be restored right after.
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        _configure(spark, settings)
        return writer.start(checkpointLocation=f"{output}/checkpoint")
    finally:
        _configure(spark, original_settings)


def _configure(spark: SparkSession, settings: Mapping[str, object]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def append_portion(rows: DataFrame, table: str, portion: int) -> DataFrame:
    """Write a micro-batch to its own partition of a Parquet table, and read it back."""
    partition_path = f"{table}/portion={portion}"
    write_parquet(rows, partition_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(partition_path)


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """Read all rows that `append_portion` wrote to a table."""
    return read_table(spark, table).drop("portion")


def list_batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Return a table's batch IDs in ascending order. Partitions created by `compact_batches` have negative IDs."""
    partition_glob = (
        Location(spark, *require_existing_paths(spark, table)) / "portion=*"
    )
    return sorted(
        int(name.partition("=")[2]) for name in partition_glob.matching_folders()
    )


def assign_committed_batch(rows: DataFrame, table: str) -> DataFrame:
    """If the table is partitioned by batch, assign `rows` a batch ID that a restarted stream will not overwrite."""
    batch_ids = list_batch_ids(rows.sparkSession, table)
    return rows.withColumn("portion", F.lit(min(-1, *batch_ids))) if batch_ids else rows


def compact_batches(
    spark: SparkSession,
    table: str,
    write: Callable[[DataFrame, str], None],
    full: bool = False,
) -> None:
    """Compact a stopped stream's batch partitions into one using `write`; `full` includes already compacted ones.

    The last batch is skipped unless it is committed in the checkpoint, because a restart would write it again.
    """
    batch_ids = list_batch_ids(spark, table)
    checkpoint = Location(spark, table).parent / "checkpoint"
    to_compact = [batch_id for batch_id in batch_ids if full or batch_id >= 0]
    if (
        to_compact
        and to_compact[-1] >= 0
        and checkpoint.exists()
        and not (checkpoint / f"commits/{to_compact[-1]}").exists()
    ):
        to_compact.pop()
    if partition_dirs := [f"portion={batch_id}" for batch_id in to_compact]:
        df = read_parquet(spark, [f"{table}/{name}" for name in partition_dirs])
        replace_folders(
            spark,
            table,
            partition_dirs,
            f"portion={min(0, *batch_ids) - 1}",
            partial(write, df),
        )
