"""Helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as `agg` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals, for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def over(partition_by: Iterable[str], order_by: str, frame: str = "") -> str:
    """Build a window `OVER` clause from partition keys, an ordering and an optional frame."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array expression of the names whose condition is true, preserving input order."""
    items = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({items}))"


PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
