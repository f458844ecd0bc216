"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cnvlake.llm.arrays import lengths_to_offsets
from cnvlake.session import ship_package

CHUNK_BYTES = 2 << 20
_ROWS_PER_BATCH = 1024

# Task output: a mapping of column names to values, or an iterable of rows.
Result = Mapping[str, object] | Iterable[tuple]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def as_table(result: Result, schema: pa.Schema) -> pa.Table:
    if isinstance(result, Mapping):
        return pa.table(result, schema=schema)
    return pa.Table.from_struct_array(pa.array(list(result), pa.struct(schema)))


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Result],
    ddl: str,
    split_batch: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
        batch
    ],
) -> DataFrame:
    """Split each Arrow batch of `rows` with `split_batch` and apply `function` to each chunk.

    Generated rows are streamed in small batches, so the full result never has to fit in memory.
    """
    ship_package(rows.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(batches):
        for batch in batches:
            for chunk in split_batch(batch):
                result = function(chunk)
                for output_batch in (
                    [result]
                    if isinstance(result, Mapping)
                    else batched(result, _ROWS_PER_BATCH)
                ):
                    yield from as_table(output_batch, schema).to_batches()
        # Python workers are reused across tasks, and memory retained by their allocators counts against the executor.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, ddl)


def split_by_rows(
    max_rows: int,
) -> Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]:
    """Return a batch splitter for `map_batches` that yields chunks of at most `max_rows` rows."""
    return lambda batch: (
        batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
    )


def split_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, target_size: int
) -> Iterable[pa.RecordBatch]:
    """Split `batch` into contiguous chunks whose row `sizes` sum to about `target_size`."""
    _, starts, counts = np.unique(
        lengths_to_offsets(sizes.to_numpy())[:-1] // target_size,
        return_index=True,
        return_counts=True,
    )
    return map(batch.slice, starts, counts)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Result],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `map_batches` to whole documents in chunks of about `chunk_bytes` of `text`, which must be non-null."""
    return map_batches(
        rows,
        function,
        ddl,
        lambda batch: split_by_size(
            batch, pc.binary_length(batch["text"]), chunk_bytes
        ),
    )


def map_sorted_groups(
    rows: DataFrame,
    group_key: str,
    sort_key: str,
    function: Callable[[Iterator[dict]], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Stream the rows of each `group_key` through `function` in `sort_key` order, without materializing the group."""
    ship_package(rows.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(batches):
        records = (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        )
        results = (
            result
            for _, group in groupby(records, itemgetter(group_key))
            for result in function(group)
        )
        for output_batch in batched(results, _ROWS_PER_BATCH):
            yield from as_table(output_batch, schema).to_batches()

    return (
        rows.repartition(group_key)
        .sortWithinPartitions(group_key, sort_key)
        .mapInArrow(process_partition, ddl)
    )


def map_groups(
    rows: DataFrame, keys: list[str], function: Callable[[pa.Table], Result], ddl: str
) -> DataFrame:
    """Apply `function` to each group. The caller must ensure that group sizes are bounded."""
    ship_package(rows.sparkSession)
    schema = arrow_schema(ddl)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: as_table(function(group), schema), ddl
    )
