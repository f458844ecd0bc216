"""Read and write Parquet, TSV and CSV tables, inferring the format from the path's extension.

TSV is never quoted, as is usual in genomics; CSV follows RFC 4180. Empty fields are read as null.
Spark writes a directory of part files at the given path, and the readers accept such a directory,
a single file or a glob pattern.
"""

import re
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cnvlake.functions.sql import literal, quoted
from cnvlake.sources.files import Location
from cnvlake.sources.parquet import read_tree
from cnvlake.sources.store import exists, publish

# A job's input table: a DataFrame, or one or more paths.
Source = DataFrame | str | Sequence[str]

PARQUET_CODECS = ("zstd", "lz4", "snappy")

_FORMATS = {"tsv": "tsv", "csv": "csv", "parquet": "parquet", "parq": "parquet"}
# A newline cannot occur within a line, so using it as the quote character disables quoting.
UNQUOTED_TSV = {"sep": "\t", "quote": "\n"}
QUOTED_CSV = {"sep": ",", "quote": '"', "escape": '"'}
_DIALECTS = {"tsv": UNQUOTED_TSV, "csv": QUOTED_CSV}
_VERBATIM_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_NO_QUOTE_OPTIONS = {"comment": "\n", "escapeQuotes": False, "emptyValue": ""}
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group in memory, so partitioned writes use small row groups.
_MOST_OPEN_FILES = 32
_GROUP_BYTES_IN_TREES = 16 * 2**20
_TREE_WRITES = Counter()
_COUNTING = threading.Lock()


def get_extension(path: str) -> str:
    """Return the lowercase extension, ignoring a trailing `.gz`, or an empty string if there is none."""
    match = re.search(r"\.(\w+?)(\.gz)?/*$", path.lower())
    return match.group(1) if match else ""


def table_format(path: str) -> str:
    """Return `tsv`, `csv` or `parquet` based on the extension, or raise a ValueError if it is unsupported."""
    if get_extension(path) not in _FORMATS:
        raise ValueError(
            f"Cannot tell the format of {path}; use one of .{', .'.join(_FORMATS)}"
        )
    return _FORMATS[get_extension(path)]


def as_paths(source: str | Sequence[str]) -> list[str]:
    return [source] if isinstance(source, str) else list(source)


def _source_format(source: Source) -> str | None:
    return (
        None
        if isinstance(source, DataFrame)
        else _FORMATS.get(get_extension(as_paths(source)[0]), "tsv")
    )


def is_text(source: Source) -> bool:
    """Check whether a source is untyped delimited text (TSV or CSV)."""
    return _source_format(source) in ("tsv", "csv")


def is_tab_separated(source: Source) -> bool:
    """Check whether a source is TSV. Input files with an unknown extension are treated as TSV."""
    return _source_format(source) == "tsv"


def detect_format(spark: SparkSession, path: str) -> str:
    """Infer the format from the path's extension, then from a data file under it, defaulting to `tsv`."""
    if get_extension(path) not in _FORMATS:
        path = Location(spark, path).any_data_file() or path
    return _FORMATS.get(get_extension(path), "tsv")


def require_existing_paths(
    spark: SparkSession, source: str | Sequence[str]
) -> list[str]:
    """Return the source's paths, raising FileNotFoundError if any of them does not exist."""
    for path in as_paths(source):
        if not exists(spark, path):
            raise FileNotFoundError(f"Input not found: {path}")
    return as_paths(source)


def read_table(
    spark: SparkSession,
    source: Source,
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read a table in the format given by its extension. Without a `schema`, TSV and CSV columns are strings."""
    if isinstance(source, DataFrame):
        return source
    formats = {table_format(path) for path in as_paths(source)}
    if len(formats) != 1:
        raise ValueError(f"Expected paths of one format, got {source}")
    if formats == {"parquet"}:
        return read_parquet(spark, source, schema)
    return spark.read.options(**_DIALECTS[formats.pop()]).csv(
        require_existing_paths(spark, source), schema, header=header
    )


def read_parquet(
    spark: SparkSession,
    source: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a Parquet file, flat directory or nested directory tree, regardless of extension.

    `name=value` directories become columns. Without a `schema`, the file schemas are merged and columns
    missing from a file are null. Conflicting column types raise an error.
    """
    return read_tree(spark, require_existing_paths(spark, source), schema)


def write_table(
    rows: DataFrame,
    path: str,
    codec: str = "zstd",
    partition_by: Sequence[str] = (),
    header: bool = True,
    flatten: bool = False,
    gzip: bool = False,
) -> str | None:
    """Write a table in the format given by its extension. Text is gzipped if `gzip` is set or the path ends in `.gz`.

    `codec` sets the Parquet compression. In text formats, arrays are joined with commas. A tab or line break
    that the format cannot represent fails the job; `flatten` replaces it with a space instead, which suits
    manually entered values. An existing table at `path` is backed up, and the backup path is returned.
    """
    file_format = table_format(path)
    if file_format == "parquet":
        return write_parquet(rows, path, codec, partition_by)
    text_df = rows.selectExpr(
        *(_text_cell_expr(field, file_format, flatten) for field in rows.schema)
    )
    writer = text_df.write.partitionBy(*partition_by).options(
        header=header,
        **(
            FAST_GZIP
            if gzip or path.lower().rstrip("/").endswith(".gz")
            else {"compression": "none"}
        ),
        **_DIALECTS[file_format],
        **_VERBATIM_WRITE_OPTIONS,
        **(_NO_QUOTE_OPTIONS if file_format == "tsv" else {}),
    )
    return publish(rows.sparkSession, path, writer.csv)


def write_parquet(
    rows: DataFrame, path: str, codec: str = "zstd", partition_by: Sequence[str] = ()
) -> str | None:
    """Write a table as Parquet regardless of extension, and return the backup path of any previous data."""
    if codec not in PARQUET_CODECS:
        raise ValueError(
            f"Unknown Parquet codec {codec!r}; expected one of {', '.join(PARQUET_CODECS)}"
        )
    writer = rows.write.partitionBy(*partition_by).option("compression", codec)
    if not partition_by:
        return publish(rows.sparkSession, path, writer.parquet)
    with _concurrent_output_writers(rows.sparkSession):
        return publish(
            rows.sparkSession,
            path,
            writer.option("parquet.block.size", _GROUP_BYTES_IN_TREES).parquet,
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers to avoid a per-task sort by partition columns, unless already configured.

    The setting is session-wide, so it is reference-counted and unset when the last concurrent write finishes.
    """
    with _COUNTING:
        if (
            owns_setting := bool(_TREE_WRITES[spark])
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, _MOST_OPEN_FILES)
            _TREE_WRITES[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _COUNTING:
                _TREE_WRITES[spark] -= 1
                if not _TREE_WRITES[spark]:
                    del _TREE_WRITES[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)


def stored(rows: DataFrame, path: str, header: bool = True, **options) -> DataFrame:
    """Materialize a DataFrame with `write_table` and read it back from `path`."""
    write_table(rows, path, header=header, **options)
    array_fields = [
        field
        for field in rows.schema
        if isinstance(field.dataType, ArrayType) and is_text(path)
    ]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f in array_fields else f
            for f in rows.schema
        ]
    )
    array_cols = {
        f.name: F.split(quoted(f.name), ",").cast(f.dataType.simpleString())
        for f in array_fields
    }
    return read_table(rows.sparkSession, path, read_schema, header).withColumns(
        array_cols
    )


def _text_cell_expr(field: StructField, file_format: str, flatten: bool) -> str:
    name = quoted(field.name)
    if not isinstance(field.dataType, (StringType, ArrayType)):
        return name
    text = f"array_join({name}, ',')" if isinstance(field.dataType, ArrayType) else name
    separators = r"[\t\r\n]" if file_format == "tsv" else r"[\r\n]"
    if flatten:
        return f"regexp_replace({text}, r'{separators}', ' ') AS {name}"
    error_message = literal(
        f"Column {field.name} holds a tab or line break that {file_format} cannot store"
    )
    return f"if({text} RLIKE r'{separators}', raise_error({error_message}), {text}) AS {name}"
