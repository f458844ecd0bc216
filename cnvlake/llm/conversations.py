"""Fault detection and minimum-cost repair of role order in chat transcripts.

A normal-sized conversation is shuffled once and decoded in a single pass (`dialogue`). An oversized one is
split into parts of bounded size, which are repaired in parallel:

1. Decode each part from every possible entry state to get its entry-to-exit transition costs.
2. Run the same Viterbi search over these costs, a few numbers per part, to choose the boundary states.
3. Decode each part between its entry and exit states. The combined edits match those of a single pass.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import exprs, over
from cnvlake.llm import dialogue
from cnvlake.llm.dialogue import END, FAULTS, START, EditCosts, Decoder, Symbol
from cnvlake.llm.survivors import Transition, SurvivorPaths
from cnvlake.llm.tasks import map_batches, map_sorted_groups
from cnvlake.operators.lookup import Lookup
from cnvlake.session import checkpoint

PART_BYTES = 1 << 20
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_ROW_BYTES = 256
_ROW_SIZE_EXPR = f"(octet_length(text) + {_ROW_BYTES}L)"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
_MAX_COUNT = 2**63 - 1
_AUDIT_SCHEMA = ", ".join(f"{name} bigint" for name in COUNTS) + ", audit string"
_TURNS_TYPE = "array<struct<turn: bigint, role: string, text: string>>"
_NO_PREVIOUS = "CAST(NULL AS struct<turn: bigint, role: string>) AS previous"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair a table of `conv_id`, `turn`, `role` and `text`. Returns one row per conversation and `part`.

    Only conversations larger than `part_bytes` are split (`is_split`), and each part exceeds that limit by at most
    one row. Counts can be summed across parts, and `audit` and `turns` can be concatenated in `part` order.

    - `blank`, `duplicate`, `truncated`: the number of rows that contain only whitespace, repeat an earlier role
      and text, or do not end in `.`, `!` or `?`. Each row counts towards its first fault only. Blank and
      duplicate rows are always deleted.
    - `gaps`: the count of missing turn numbers.
    - `illegal`: the number of adjacent row pairs with an invalid role transition.
    - `audit` and `cost`: the minimum-cost edit sequence, encoded as the initials of Keep, Rerole, Delete and
      Insert, and its cost. Ties are broken lexicographically.
    - `turns`: the repaired conversation. Inserted turns have a null turn number and empty text.

    Rows are ordered by turn (nulls first), then by role and text; a repeated row is a duplicate. A null role or
    text is treated as a single space, and rows with a null `conv_id` form one conversation. Texts of any length are
    compared and kept in full. Other columns are ignored, whatever their names. Empty input returns no rows.
    """
    rows = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS key",
        "bigint(turn) AS turn",
        "coalesce(string(role), ' ') AS role",
        "coalesce(string(text), ' ') AS text",
    )
    sizes = rows.groupBy("key").agg(
        F.expr(f"count(*) > 1 AND sum({_ROW_SIZE_EXPR}) > {part_bytes} AS is_large")
    )
    large_keys = Lookup(sizes.where("is_large").select("key"), ["key"])

    def repair_parts(parts: DataFrame, is_split: bool) -> DataFrame:
        schema = f"conv_id bigint, part bigint, {_AUDIT_SCHEMA}, turns {_TURNS_TYPE}"
        return map_batches(parts, partial(_repair_batch, costs), schema).withColumn(
            "is_split", F.lit(is_split)
        )

    unsplit_rows = rows if large_keys.is_empty else large_keys.join(rows, "anti")
    unsplit_parts = _collect_parts(
        unsplit_rows.selectExpr("*", "0L AS position", "false AS is_repeat")
    )
    result = repair_parts(
        unsplit_parts.selectExpr(
            "*", f"{START} AS entry", f"{END} AS exit", _NO_PREVIOUS
        ),
        False,
    )
    if large_keys.is_empty:
        return result
    return result.union(
        repair_parts(
            _add_boundary_states(
                _split_large_conversations(large_keys.join(rows, "semi"), part_bytes),
                costs,
            ),
            True,
        )
    )


def repair_report(parts: DataFrame) -> DataFrame:
    """Aggregate `repair_conversations` output to one row per conversation: counts, `audit` and `repaired_sha256`.

    `repaired_sha256` is the digest of the repaired turns as `role:text` lines. Partial digests cannot be merged, so
    the parts of a split conversation are streamed through the hash in order.
    """
    lines = "transform(turns, turn -> concat(turn.role, ':', turn.text))"
    digest = rf"sha2(array_join({lines}, '\n'), 256) AS repaired_sha256"
    unsplit_report = parts.where("NOT is_split").selectExpr(
        "conv_id", *COUNTS, "audit", digest
    )
    split_parts = parts.where("is_split").selectExpr(
        "conv_id", "part", *COUNTS, "audit", f"{lines} AS lines"
    )
    schema = f"conv_id bigint, {_AUDIT_SCHEMA}, repaired_sha256 string"
    return unsplit_report.union(
        map_sorted_groups(
            split_parts, "conv_id", "part", _summarise_conversation, schema
        )
    )


def _collect_parts(rows: DataFrame, *split_cols: str) -> DataFrame:
    sorted_rows = (
        "sort_array(collect_list(struct(turn, role, text, is_repeat))) AS rows"
    )
    return (
        rows.groupBy("key", *split_cols)
        .agg(*exprs("min(position) AS part", sorted_rows))
        .drop(*split_cols)
    )


def _split_large_conversations(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Split large conversations into parts. Range partitioning distributes the rows even if they are identical.

    Rows are first bucketed by the maximum row count of a part, then each bucket is split by cumulative byte size.
    A few long texts therefore reduce the row count of their own parts only.
    """
    position_expr = "monotonically_increasing_id() AS position"
    ordered = rows.selectExpr("*", position_expr).orderBy(
        "key", "turn", "role", "text", "position"
    )
    content_hash = (
        "unhex(sha2(concat_ws(':', length(role), role, text), 256)) AS content"
    )
    ordered = checkpoint(
        ordered.selectExpr("* EXCEPT (position)", position_expr, content_hash)
    )
    occurrences = ordered.groupBy("key", "content").agg(
        *exprs("min(position) AS first", "max(position) AS last")
    )
    flagged = Lookup(
        occurrences.where("first < last").drop("last"), ["key", "content"]
    ).join(ordered, "left")
    bucket_expr = f"position DIV {max(part_bytes // _ROW_BYTES, 1)} AS stretch"
    flagged = flagged.selectExpr(
        "*", bucket_expr, "(position > first) IS TRUE AS is_repeat"
    )
    byte_offset = f"sum({_ROW_SIZE_EXPR}) {over(['key', 'stretch'], 'position')} - {_ROW_SIZE_EXPR}"
    return checkpoint(
        _collect_parts(
            flagged.selectExpr("*", f"({byte_offset}) DIV {part_bytes} AS cut"),
            "stretch",
            "cut",
        )
    )


def _add_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's `entry` and `exit` states on the best path, and the last row of the `previous` part."""
    schema = """conv_id bigint, part bigint, last struct<turn: bigint, role: string>,
             ways array<struct<entry: int, exit: int, cost: bigint>>"""
    window = over(["conv_id"], "part")
    part_costs = map_batches(parts, partial(_compute_transition_costs, costs), schema)
    part_costs = checkpoint(
        part_costs.selectExpr(
            "*",
            f"lag(last) {window} AS previous",
            f"lead(part) {window} IS NULL AS ends",
        )
    )
    states = map_sorted_groups(
        part_costs,
        "conv_id",
        "part",
        _find_best_path,
        "conv_id bigint, part bigint, entry int, exit int",
    )
    join_keys = ("struct(conv_id) AS key", "part")
    boundaries = states.selectExpr(*join_keys, "entry", "exit").join(
        part_costs.selectExpr(*join_keys, "previous"), ["key", "part"]
    )
    return Lookup(boundaries, ["key", "part"]).join(parts, may_be_skewed=False)


def _to_symbols(rows: list[dict]) -> tuple[Symbol, ...]:
    symbols, seen = [], set()
    for row in rows:
        content = (row["role"], row["text"])
        last_char = row["text"].rstrip(_WHITE_SPACE)[-1:]
        fault_flags = (
            not last_char,
            row["is_repeat"] or content in seen,
            last_char not in _SENTENCE_ENDS,
        )
        symbols.append(
            Symbol(
                row["role"][:1],
                next((fault for fault, flag in zip(FAULTS, fault_flags) if flag), None),
            )
        )
        seen.add(content)
    return tuple(symbols)


def _compute_transition_costs(
    costs: EditCosts, batch: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield each part's minimum cost per (entry, exit) state pair, in tie-break order within each entry state."""
    for key, part, rows in zip(
        batch["key"].to_pylist(), batch["part"].to_pylist(), batch["rows"]
    ):
        rows, transitions = rows.as_py(), []
        symbols = _to_symbols(rows)
        for entry_state in dialogue.OPEN_STATES:
            decoder = Decoder(costs, entry_state)
            list(decoder.read(symbols))
            open_costs = decoder.survivors.costs
            decoder.close()
            transitions += [
                (entry_state, *state_cost)
                for state_cost in (open_costs | decoder.survivors.costs).items()
            ]
        yield key["conv_id"], part, (rows[-1]["turn"], rows[-1]["role"]), transitions


def _find_best_path(parts: Iterator[dict]) -> Iterator[tuple]:
    def iter_transitions(part: dict, state: int) -> Iterator[Transition]:
        for rank, edge in enumerate(part["ways"]):
            if edge["entry"] == state and (edge["exit"] == END) == part["ends"]:
                yield Transition(
                    (rank, part["part"], state, edge["exit"]),
                    edge["exit"],
                    edge["cost"],
                )

    survivors = SurvivorPaths(START)
    for part in parts:
        for _, *step in survivors.advance(partial(iter_transitions, part)):
            yield part["conv_id"], *step


def _repair_batch(costs: EditCosts, batch: pa.RecordBatch) -> Iterator[tuple]:
    @lru_cache(256)
    def decode(
        symbols: tuple[Symbol, ...], entry_state: int, exit_state: int
    ) -> tuple[str, int]:
        decoder = Decoder(costs, entry_state)
        audit = "".join([*decoder.read(symbols), *decoder.close(exit_state)])
        return audit, decoder.survivors.costs[exit_state]

    for part in (record.as_py() for record in batch.to_struct_array()):
        rows, symbols = part["rows"], _to_symbols(part["rows"])
        audit, cost = decode(symbols, part["entry"], part["exit"])
        faults = Counter(symbol.fault for symbol in symbols)
        pairs = list(pairwise([part["previous"], *rows] if part["previous"] else rows))
        gaps = sum(
            max(curr["turn"] - prev["turn"] - 1, 0)
            for prev, curr in pairs
            if prev["turn"] is not None
        )
        illegal = sum(
            prev["role"][:1] + curr["role"][:1] not in dialogue.LEGAL_PAIRS
            for prev, curr in pairs
        )
        counts = (
            min(gaps, _MAX_COUNT),
            *(faults[fault] for fault in FAULTS),
            illegal,
            cost,
        )
        yield part["key"]["conv_id"], part["part"], *counts, audit, _apply_edits(
            rows, audit, part["entry"]
        )


def _apply_edits(rows: list[dict], audit: str, state: int) -> list[tuple]:
    turns, row_iter = [], iter(rows)
    for edit in audit:
        row = {"turn": None, "text": ""} if edit == dialogue.INSERT else next(row_iter)
        if edit != dialogue.DELETE:
            role = (
                row["role"] if edit == dialogue.KEEP else dialogue.expected_role(state)
            )
            state = dialogue.next_state(state, role[0])
            turns.append((row["turn"], role, row["text"]))
    return turns


def _summarise_conversation(parts: Iterator[dict]) -> Iterator[tuple]:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        counts.update({name: part[name] for name in COUNTS})
        audits.append(part["audit"])
        for line in part["lines"]:
            digest.update((separator + line).encode())
            separator = "\n"
    yield part["conv_id"], *(min(counts[name], _MAX_COUNT) for name in COUNTS), "".join(
        audits
    ), digest.hexdigest()
