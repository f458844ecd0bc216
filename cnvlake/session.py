"""Spark session setup and shared storage for intermediate results."""

import io
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvlake.sources.files import Location

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike Spark's default timestamp type, this one supports Parquet predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Calls compress to about a dozen bytes each and fan out in joins, so partitions should be much
# smaller than Spark's defaults.
SQL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_SETTING = "spark.cnvlake.maxBroadcastSize"
_MAX_DEFAULT_BROADCAST_SIZE = "256m"
_ARCHIVE_NAME = "cnvlake-code.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("cnvlake").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply any `SQL_DEFAULTS` not already set on the session. They affect performance, not results."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes.

    Unless overridden by `BROADCAST_SETTING`, this is 1/16 of the smallest heap, capped at 256 MB.
    """
    if configured_limit := spark.conf.get(BROADCAST_SETTING, None):
        return _parse_byte_size(configured_limit)
    memory_keys = [
        "spark.driver.memory",
        *([] if _is_local(spark) else ["spark.executor.memory"]),
    ]
    return min(
        _parse_byte_size(_MAX_DEFAULT_BROADCAST_SIZE),
        *(
            _parse_byte_size(spark.conf.get(key, "1g"), "m") // 16
            for key in memory_keys
        ),
    )


def _parse_byte_size(size: str, default_unit: str = "b") -> int:
    match = re.fullmatch(r"(\d+)([bkmgt]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"Expected a size such as 64m, got {size!r}")
    return int(match[1]) * 1024 ** "bkmgt".index(match[2] or default_unit)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="cnvlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{get_shared_dir(spark)}/work-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through shared storage, once per application.

    Does nothing if the package was loaded from an archive, as with `--py-files`, since executors already have it.
    """
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        with ZipFile(buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        archive_path = Location(spark, new_scratch_path(spark)) / _ARCHIVE_NAME
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(archive_path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_total(df: DataFrame, value_expr: str) -> tuple[DataFrame, int]:
    """Checkpoint `df` and sum the SQL expression `value_expr` in the same pass, returning both results."""
    observed = df.observe("total", F.expr(f"coalesce(sum({value_expr}), 0)"))
    checkpointed = checkpoint(observed)
    # An `Observation` would block on a listener event, which a busy application may drop.
    return checkpointed, observed._jdf.queryExecution().observedMetrics().apply(
        "total"
    ).getLong(0)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
