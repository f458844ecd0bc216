"""Tests for conversation repair, checked against reference searches that store full paths. All turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

import pytest

from cnvlake.llm.conversations import repair_conversations, repair_report
from cnvlake.llm.dialogue import END, EditCosts, Decoder, Symbol
from tests.builders import row_multiset, make_df, explain_plan
from tests.llm.corpora import read_rows, with_colliding_columns

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
CHEAP_INSERTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)


def turns(spark, rows):
    df = make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)
    return with_colliding_columns(df).selectExpr(
        "*", "1 AS part", "2 AS position", "3 AS cost"
    )


def choices(symbol, costs):
    """Yield (edit, resulting role initial, cost) for each edit allowed on a row."""
    yield "D", "", costs.delete
    if symbol.fault in (None, "truncated"):
        penalty = costs.truncated if symbol.fault else 0
        yield "K", symbol.initial or "?", penalty
        yield from (("R", initial, penalty + costs.rerole) for initial in "ua")


def brute_force_repair(symbols, costs):
    insertions = [
        ("I" * len(roles), roles, len(roles) * costs.insert)
        for roles in ("", "u", "a", "ua", "au")
    ]
    steps = [
        step
        for symbol in symbols
        for step in (insertions, list(choices(symbol, costs)))
    ] + [insertions]
    repairs = (zip(*path) for path in product(*steps))
    return min(
        (sum(cost), "".join(edits))
        for edits, roles, cost in repairs
        if VALID_ROLE_PATTERN.fullmatch("".join(roles))
    )


def reference_repair(symbols, costs):
    """Return the cheapest repair as (cost, edits, role initials). Equivalent role prefixes share one `state`."""

    @cache
    def solve(pos, state, num_inserted):
        candidates = (
            [(0, "", "")]
            if pos == len(symbols) and VALID_ROLE_PATTERN.fullmatch(state)
            else []
        )
        insertions = [
            ("I", initial, costs.insert) for initial in "ua" if num_inserted < 2
        ]
        for edit, initial, cost in insertions + (
            list(choices(symbols[pos], costs)) if pos < len(symbols) else []
        ):
            if re.fullmatch("s?(ua)*u?", state + initial):
                next_state = re.sub("^(s|ua)u", "u", state + initial)
                if suffix := (
                    solve(pos, next_state, num_inserted + 1)
                    if edit == "I"
                    else solve(pos + 1, next_state, 0)
                ):
                    candidates.append(
                        (cost + suffix[0], edit + suffix[1], initial + suffix[2])
                    )
        return min(candidates, default=None)

    for pos, state in product(reversed(range(len(symbols))), ("", "s", "u", "ua")):
        solve(pos, state, 0)
    return solve(0, "", 0)


def reference_report(rows, costs=EditCosts()):
    conversations = defaultdict(list)
    report = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn, " " if role is None else role, " " if text is None else text)
        )
    for conv_id, conv_turns in conversations.items():
        conv_turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        symbols = []
        for pos, (_, role, text) in enumerate(conv_turns):
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = None
            if not non_whitespace:
                fault = "blank"
            elif any(prior_turn[1:] == (role, text) for prior_turn in conv_turns[:pos]):
                fault = "duplicate"
            elif non_whitespace[-1] not in ".!?":
                fault = "truncated"
            symbols.append(Symbol(role[:1], fault))
        cost, audit, initials = reference_repair(symbols, costs)
        lines, turn_iter = [], iter(conv_turns)
        for edit in audit:
            _, role, text = (None, None, "") if edit == "I" else next(turn_iter)
            if edit != "D":
                lines.append(
                    f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[initials[len(lines)]]}:{text}"
                )
        turn_numbers = {turn for turn, _, _ in conv_turns if turn is not None}
        gaps = (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(symbol.fault == name for symbol in symbols)
            for name in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            prev.initial + curr.initial not in ("su", "ua", "au")
            for prev, curr in pairwise(symbols)
        )
        report[
            conv_id,
            gaps,
            *fault_counts,
            illegal_transitions,
            cost,
            audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        ] += 1
    return report


def make_noisy_conversation(conv_id, length):
    rng = random.Random(conv_id)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [
        (
            conv_id,
            rng.choice([turn] * 6 + [turn + 1, None]),
            rng.choice(roles),
            rng.choice(
                [
                    f"Line {turn}.",
                    f"Zeile {turn}?\n",
                    f"{turn}! ",
                    f"cut {turn}",
                    "Again.",
                    " \x0b",
                    None,
                ]
            ),
        )
        for turn in range(length)
    ]


EDGE_CASE_TURNS = [
    (None, 0, "user", "No id?"),
    (None, 1, "assistant", "None."),
    (-1, None, None, None),
    (-2, -(2**63), "user", "🧬 " * 200_000 + "Long."),
    (-2, 2**63 - 1, "admin", "No-break space. "),
    (-3, 4, "system", "Alone."),
    *[(-4, 1, "user", "Same.")] * 40,
]


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS, EditCosts(1, 1, 1, 0)])
def test_decoder_matches_brute_force(costs):
    alphabet = [
        *(Symbol(initial, None) for initial in "suat"),
        Symbol("u", "blank"),
        Symbol("a", "truncated"),
    ]
    cases = [case for length in range(3) for case in product(alphabet, repeat=length)]
    for symbols in cases + random.Random(0).sample(
        list(product(alphabet, repeat=3)), 12
    ):
        decoder = Decoder(costs)
        audit = "".join([*decoder.read(symbols), *decoder.close()])
        assert (decoder.survivors.costs[END], audit) == brute_force_repair(
            symbols, costs
        )
        assert reference_repair(symbols, costs)[1] == audit


def test_decoder_emits_edits_incrementally():
    rng = random.Random(0)
    decoder = Decoder(EditCosts())
    num_emitted = 0
    max_unresolved = 0
    for turn in range(20_000):
        symbol = Symbol(
            "ua"[turn % 2] if rng.random() < 0.9 else "u",
            "blank" if rng.random() < 0.05 else None,
        )
        num_emitted += len(list(decoder.read([symbol])))
        max_unresolved = max(max_unresolved, decoder.survivors.unresolved)
    assert max_unresolved < 60 and num_emitted + decoder.survivors.unresolved == 20_000


@pytest.mark.parametrize(
    ("length", "audit"), [(3000, "KR" * 1500), (3001, "D" + "KR" * 1500)]
)
def test_last_row_can_break_tie_at_first_row(length, audit):
    decoder = Decoder(EditCosts())
    assert (
        "".join([*decoder.read([Symbol("u", None)] * length), *decoder.close()])
        == audit
    )


def test_repair_matches_reference_on_dataset_with_single_scan(spark, data_dir):
    report_df = repair_report(
        repair_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )
    assert row_multiset(report_df) == reference_report(
        tuple(row.values()) for row in read_rows(data_dir, "conversations")
    )
    assert explain_plan(report_df).count("Scan parquet") == 1


@pytest.mark.parametrize(
    ("costs", "part_bytes"),
    [(EditCosts(), 1 << 30), (EditCosts(), 1500), (CHEAP_INSERTS, 1)],
)
def test_result_is_independent_of_part_size(
    spark, small_tasks, no_broadcasts, costs, part_bytes
):
    rows = (
        [
            row
            for conv_id in range(60)
            for row in make_noisy_conversation(conv_id, conv_id % 12 + 1)
        ]
        + make_noisy_conversation(100, 300)
        + EDGE_CASE_TURNS
    )
    rows += [(101, turn, "user", f"Tie {turn}.") for turn in range(51)]
    parts_df = repair_conversations(turns(spark, rows), costs, part_bytes)
    assert row_multiset(repair_report(parts_df)) == reference_report(rows, costs)
    assert parts_df.selectExpr("max(length(replace(audit, 'I', '')))").first()[
        0
    ] <= max(part_bytes // 256, 1)


def test_oversized_turn_does_not_split_conversation_into_too_many_parts(spark):
    rows = make_noisy_conversation(1, 2000) + [(1, 700, "user", "Long. " * 20_000)]
    parts_df = repair_conversations(turns(spark, rows), part_bytes=50_000)
    assert row_multiset(repair_report(parts_df)) == reference_report(rows)
    assert 10 <= parts_df.count() <= 30


def test_returns_repaired_turns(spark):
    rows = [
        (1, 0, "assistant", "Hello."),
        (1, 2, "user", ""),
        (1, 3, "user", "Why?"),
        (1, 4, "user", "Because."),
    ]
    repaired = repair_conversations(
        turns(spark, rows), EditCosts(rerole=1, delete=9, insert=1)
    ).first()
    assert (repaired.audit, repaired.cost, repaired.gaps) == ("IKDKR", 11, 1)
    expected = [
        (None, "user", ""),
        (0, "assistant", "Hello."),
        (3, "user", "Why?"),
        (4, "assistant", "Because."),
    ]
    assert [tuple(turn) for turn in repaired.turns] == expected


def test_empty_table_returns_no_rows(spark):
    assert repair_report(repair_conversations(turns(spark, []))).collect() == []
