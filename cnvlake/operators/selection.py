"""Deterministic deduplication to one row per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import quoted


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's first row by `order_by` (ascending, nulls first), breaking ties on the other columns.

    Unlike `dropDuplicates`, this is deterministic. Partial aggregation runs before the shuffle,
    so skewed groups add no extra cost. The key columns come first in the result.
    """
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    sort_fields = ", ".join([*order_by, f"struct({value_cols}) AS _row"])
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"min(struct({sort_fields}))._row AS _row"))
        .select(*keys, "_row.*")
    )


def descending(column: str) -> list[str]:
    """Return expressions that sort a numeric column in descending order, with NaN first and nulls last."""
    return [f"{column} IS NULL", f"NOT isnan({column})", f"-{column}"]
