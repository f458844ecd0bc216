"""Read Parquet directory trees with differing file schemas, and get footer statistics without a scan."""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cnvlake.functions.sql import literal, quoted
from cnvlake.sources.files import Location

log = logging.getLogger(__name__)

# Per-type sentinel values that fall outside the min/max statistics of any typical row group.
_NULL_SENTINELS = {
    "string": "'\U0010fffd'",
    "bigint": f"{2**63 - 1}L",
    "int": f"{2**31 - 1}",
    "double": "1.7E308D",
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Glob pattern for names that Spark does not treat as hidden.
_VISIBLE_GLOB = "[!_.]*"
# Numeric strings that round-trip through a numeric type unchanged.
_INTEGER_PATTERN = r"0|-?[1-9]\d*"
_DECIMAL_PATTERN = r"-?(0|[1-9]\d{0,6})\.(0|\d{0,7}[1-9])"
# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
_AGGREGATE_PUSHDOWN = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the partition column names, outermost first, if all files share the same `name=value` layout.

    Return an empty list otherwise, since Spark's partition discovery would fail or silently skip some files.
    """
    names, level = [], Location(spark, path)
    while _has_subdirectories(level):
        name = next((level / _VISIBLE_GLOB).matching_folders()).partition("=")[0]
        level, entries = level / f"{_escape_glob(name)}=*", level / _VISIBLE_GLOB
        if level.count_matches() < entries.count_matches():
            return []
        names.append(unquote(name))
    return names


def iter_partition_names(level: Location) -> Iterator[str]:
    """Yield the column name of every `name=value` partition directory, at any depth."""
    while _has_subdirectories(level):
        yield from (
            folder.partition("=")[0]
            for folder in (level / f"{_VISIBLE_GLOB}=*").matching_folders()
        )
        level /= _VISIBLE_GLOB


def partition_value_expr(name: str, path_expr: str) -> str:
    """Build SQL that extracts the innermost `name=value` partition value from a file path, or null if absent."""
    encoded = (
        f"regexp_extract({path_expr}, {literal(f'.*/{re.escape(name)}=([^/]+)/')})"
    )
    # The value is URL-encoded twice: once in the directory name and again in the file URI.
    decoded = (
        f"url_decode(replace(url_decode(replace({encoded}, '+', '%2B')), '+', '%2B'))"
    )
    return f"nullif(nullif({decoded}, ''), '{_NULL_PARTITION}')"


def read_tree(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read all Parquet files under `paths`. Without a `schema`, a Spark job merges the footer schemas.

    A `name=value` directory at any depth becomes a column. The column is numeric only if the partition layout
    is consistent and every value round-trips unchanged, which `007` and `1.10` do not.
    """
    partition_cols = partition_columns(spark, paths[0]) if len(paths) == 1 else []
    reader = spark.read.option("recursiveFileLookup", not partition_cols)
    try:
        df = (
            reader.schema(schema).parquet(*paths)
            if schema
            else reader.parquet(*paths, mergeSchema=True)
        )
    except (Py4JJavaError, PySparkException) as error:
        # Spark's error includes the two schemas it failed to merge, but not which columns conflict.
        require_consistent_types(
            map(StructType.fromDDL, set(re.findall(r'"(STRUCT<.*>)"', str(error)))),
            paths[0],
        )
        raise
    if not partition_cols:
        return _with_folder_values(df, paths, may_add=not schema)
    if schema or not (
        string_cols := set(
            _find_misinferred_numeric_partitions(
                Location(spark, paths[0]), partition_cols, df.schema
            )
        )
    ):
        return df
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in string_cols
            else field
        )
        for field in df.schema
    ]
    return reader.schema(StructType(fields)).parquet(*paths)


def read_files(
    spark: SparkSession, path: str, relative_paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read only the given files under `path`, resolving partition values as `read_tree` does."""
    files = [f"{path}/{_escape_glob(name)}" for name in relative_paths]
    reader = spark.read.schema(schema)
    if partition_columns(spark, path):
        return reader.option("basePath", path).parquet(*files)
    return _with_folder_values(
        reader.parquet(*files, recursiveFileLookup=True), [path], may_add=False
    )


def require_consistent_types(schemas: Iterable[StructType], source_name: str) -> None:
    """Raise a ValueError listing any columns whose types conflict across `schemas`."""
    types = defaultdict(set)
    for field in (field for schema in schemas for field in schema):
        types[field.name.lower()].add(field.dataType.simpleString())
    if conflicts := [
        f"{name} ({' or '.join(sorted(dtypes))})"
        for name, dtypes in types.items()
        if len(dtypes) > 1
    ]:
        raise ValueError(
            f"{source_name} has files with conflicting types: {', '.join(conflicts)}"
        )


def require_in_every_file(
    df: DataFrame, paths: Sequence[str], required: Mapping[str, str]
) -> None:
    """Raise if a file read by `read_tree` lacks a required column that other files have.

    `required` maps column names to aliases; either is accepted. Schema merging hides missing columns as nulls,
    so the files are read with a sentinel as each column's default and filtered for it. Files that do have the
    columns are skipped based on their statistics.
    """
    spark = df.sparkSession
    if len(paths) == 1 and Location(spark, paths[0]).is_one_write():
        return
    column_aliases = {
        name: {name.lower(), header.lower()} for name, header in required.items()
    }
    fields, missing_conditions = [], defaultdict(list)
    for name, aliases in column_aliases.items():
        for field in df.schema:
            if field.name.lower() in aliases and (
                sentinel := _NULL_SENTINELS.get(field.dataType.simpleString())
            ):
                fields.append(
                    StructField(
                        field.name,
                        field.dataType,
                        metadata={"EXISTS_DEFAULT": sentinel},
                    )
                )
                missing_conditions[name].append(f"{quoted(field.name)} = {sentinel}")
    any_missing = " OR ".join(map(" AND ".join, missing_conditions.values())) or "false"
    candidates = (
        read_tree(spark, paths, StructType(fields))
        .where(any_missing)
        .select("_metadata.file_path")
        .distinct()
    )
    for file in (unquote(row.file_path) for row in candidates.toLocalIterator()):
        file_cols = {
            name.lower()
            for name in (
                *spark.read.parquet(file).columns,
                *re.findall("/([^/=]+)=", file),
            )
        }
        if missing := [
            name for name, aliases in column_aliases.items() if not aliases & file_cols
        ]:
            raise ValueError(f"{file} lacks required columns: {', '.join(missing)}")


def read_footer_min_max(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Return one row with the min and max of each integer column, computed from footer statistics alone.

    Return None if aggregate pushdown is unsafe. Spark looks up statistics by column position, so all files must
    share a schema and every column must map to a single Parquet column. Floating-point statistics may hide a NaN
    and are never used.
    """
    int_cols = [
        quoted(field.name)
        for field in schema
        if isinstance(field.dataType, IntegralType)
    ]
    is_flat = not any(
        re.search("struct<|map<|variant", field.dataType.simpleString())
        for field in schema
    )
    if not (
        int_cols and is_flat and Location(spark, path).is_one_write()
    ) or partition_columns(spark, path):
        return None
    # Use a separate session so these settings do not affect concurrent queries.
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _AGGREGATE_PUSHDOWN
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return read_tree(session, [path], schema).selectExpr(
        *(f"array(min({c}), max({c})) AS {c}" for c in int_cols)
    )


def read_footer_ranges(
    spark: SparkSession, path: str, schema: StructType
) -> dict[str, tuple[float, float]]:
    """Collect the ranges from `read_footer_min_max`, or return an empty dict if any row group lacks statistics."""
    try:
        min_max_df = read_footer_min_max(spark, path, schema)
        ranges = {} if min_max_df is None else min_max_df.first().asDict()
    except (Py4JJavaError, PySparkException):
        log.info(
            "Not every row group of %s has statistics, so its ranges will be scanned",
            path,
        )
        return {}
    return {
        name: (float(low), float(high))
        for name, (low, high) in ranges.items()
        if low is not None
    }


def _has_subdirectories(level: Location) -> bool:
    return (level / f"{_VISIBLE_GLOB}/{_VISIBLE_GLOB}").matches_anything()


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that `name` matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def _find_misinferred_numeric_partitions(
    level: Location, partition_cols: Sequence[str], schema: StructType
) -> Iterator[str]:
    types = {field.name.lower(): field.dataType for field in schema}
    for name in map(str.lower, partition_cols):
        level /= _VISIBLE_GLOB
        if isinstance(types.get(name), NumericType):
            pattern = (
                _DECIMAL_PATTERN
                if isinstance(types[name], DoubleType)
                else _INTEGER_PATTERN
            )
            if not all(
                re.fullmatch(f"[^=]+=({pattern}|{_NULL_PARTITION})", folder)
                for folder in level.matching_folders()
            ):
                yield name


def _with_folder_values(
    df: DataFrame, paths: Sequence[str], may_add: bool
) -> DataFrame:
    """Populate partition columns from each row's file path when the partition layout is inconsistent."""
    partition_cols = {
        name
        for path in paths
        for name in iter_partition_names(Location(df.sparkSession, path))
    }
    existing_cols = set(map(str.lower, df.columns))
    for name in sorted(
        name for name in partition_cols if may_add or name.lower() in existing_cols
    ):
        value = partition_value_expr(name, "_metadata.file_path")
        df = df.withColumn(
            name,
            F.expr(
                f"coalesce({quoted(name)}, {value})"
                if name.lower() in existing_cols
                else value
            ),
        )
    return df
