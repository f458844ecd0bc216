"""Infer a common type for each column across multiple inputs before casting any values."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.intervals import POSITIONS
from cnvlake.functions.parsing import is_number
from cnvlake.functions.sql import exprs, quoted
from cnvlake.session import checkpoint, checkpoint_with_total
from cnvlake.sources.headings import SourcePart, union_by_name, cast_columns
from cnvlake.sources.schemas import CALLS

_WHOLE, _FRACTIONAL, _TEXT = range(3)
_TYPE_BY_WIDTH = {_WHOLE: "bigint", _FRACTIONAL: "double", _TEXT: "string"}
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_FLOAT_TYPES = {"float", "double"}


def with_common_types(
    parts: Sequence[SourcePart],
    fixed_types: Mapping[str, str],
    keep_spelling: bool = False,
) -> list[DataFrame]:
    """Cast each part to common types, inferred in one pass over all text parts. Sample IDs remain strings.

    Columns in `fixed_types` must have the specified type. An extra text column listed in `schemas.CALL_EXTRAS`
    gets its declared type if every value can be cast; any other extra column becomes numeric if every value is
    a number. With `keep_spelling`, values that do not round-trip, such as `1.10`, are treated as non-numeric
    unless the column is floating-point in a typed part. Remaining conflicts between parts are resolved by
    widening numeric types and falling back to string otherwise.

    An unparseable position becomes null, which invalidates the call. Its raw value is preserved in an
    additional column such as `start_pos_text`.
    """
    observed_types = defaultdict(set)
    for name, data_type in (
        column for part in parts if not part.is_text for column in part.rows.dtypes
    ):
        observed_types[name.lower()] |= {data_type} - {"void"}

    type_widths = {}
    if text_dfs := [part.rows for part in parts if part.is_text]:
        raw_df = union_by_name(text_dfs)
        string_columns = [
            name.lower() for name, data_type in raw_df.dtypes if data_type == "string"
        ]
        columns_to_infer = [
            name
            for name in string_columns
            if name in POSITIONS
            or name not in fixed_types
            and CALLS.get(name) != "string"
        ]
        width_exprs = (
            _widest_type_sql(
                name, keep_spelling and not observed_types[name] & _FLOAT_TYPES
            )
            for name in columns_to_infer
        )
        type_widths = (
            dict(zip(columns_to_infer, raw_df.agg(*exprs(*width_exprs)).first()))
            if columns_to_infer
            else {}
        )
        for name in string_columns:
            observed_types[name] |= {
                _TYPE_BY_WIDTH.get(type_widths.get(name), CALLS.get(name))
            } - {None}

    target_types = {
        name: _common_supertype(candidates)
        for name, candidates in observed_types.items()
    } | dict(fixed_types)
    unparseable_columns = [name for name in POSITIONS if type_widths.get(name) == _TEXT]
    return [
        cast_columns(
            (
                _with_raw_text(part.rows, unparseable_columns)
                if part.is_text
                else _widen_types(part.rows, target_types, fixed_types)
            ),
            target_types,
        )
        for part in parts
    ]


def checkpoint_typed(raw_df: DataFrame) -> DataFrame:
    """Checkpoint all-string calls to shared storage, casting the columns declared in `schemas.CALLS`.

    This ensures numbers and timestamps are parsed only once. If any value fails to cast, the calls are
    checkpointed again as strings so that `with_common_types` can preserve the original text.
    """
    declared_types = {
        name: data_type
        for name in raw_df.columns
        if (data_type := CALLS.get(name.lower(), "string")) != "string"
    }
    typed_aliases = {name: quoted(f"_typed_{name}") for name in declared_types}
    cast_exprs = (
        f"try_cast({quoted(name)} AS {data_type}) AS {typed_aliases[name]}"
        for name, data_type in declared_types.items()
    )
    has_cast_failure = " OR ".join(
        f"{alias} IS NULL AND {quoted(name)} != 'NA'"
        for name, alias in typed_aliases.items()
    )
    select_exprs = (
        f"{typed_aliases.get(name, quoted(name))} AS {quoted(name)}"
        for name in raw_df.columns
    )
    flagged_df = raw_df.selectExpr("*", *cast_exprs).selectExpr(
        *select_exprs, f"int({has_cast_failure}) AS _misfit"
    )
    typed_df, n_failed_rows = checkpoint_with_total(flagged_df, "_misfit")
    return checkpoint(raw_df) if n_failed_rows else typed_df.drop("_misfit")


def _widest_type_sql(column: str, keep_spelling: bool) -> str:
    """Return SQL that infers the widest type in a string column. Values with leading zeros are IDs, not numbers."""
    name = quoted(column)
    if declared_type := CALLS.get(column):
        return f"max(if({name} != 'NA' AND try_cast({name} AS {declared_type}) IS NULL, {_TEXT}, NULL))"
    is_integer = rf"{name} RLIKE r'^-?\d{{1,18}}\z'"
    is_float = is_number(name)
    if keep_spelling:
        is_integer += f" AND string(try_cast({name} AS bigint)) = {name}"
        is_float += f" AND string(try_cast({name} AS double)) = {name}"
    return rf"""max(CASE WHEN {name} IS NULL OR {name} = 'NA' THEN NULL
                         WHEN {name} RLIKE r'^(0\d|\d{{19}})' THEN {_TEXT}
                         WHEN {is_integer} THEN {_WHOLE}
                         WHEN {is_float} THEN {_FRACTIONAL}
                         ELSE {_TEXT} END)"""


def _common_supertype(types: set[str]) -> str:
    if len(types) <= 1:
        return min(types, default="string")
    if types <= _INTEGER_TYPES:
        return "bigint"
    return "double" if types <= _INTEGER_TYPES | _FLOAT_TYPES else "string"


def _with_raw_text(df: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    for name in (name for name in position_columns if name in df.columns):
        parsed = F.col(name).try_cast("bigint")
        df = df.withColumns(
            {f"{name}_text": F.when(parsed.isNull(), F.col(name)), name: parsed}
        )
    return df


def _widen_types(
    df: DataFrame, target_types: Mapping[str, str], fixed_types: Mapping[str, str]
) -> DataFrame:
    """Widen typed columns to match the other parts. Fixed numeric columns are never cast, to avoid rounding."""
    columns_to_cast = (
        name for name, data_type in df.dtypes if data_type != target_types[name.lower()]
    )
    columns_to_cast = (
        name
        for name in columns_to_cast
        if fixed_types.get(name.lower(), "string") == "string"
    )
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast(target_types[name.lower()])
            for name in columns_to_cast
        }
    )
