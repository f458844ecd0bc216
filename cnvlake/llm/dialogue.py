"""State machine for valid conversations, and minimum-cost edits to repair invalid ones.

The role initials of a valid conversation match `(s?(ua)+)?`: it is either empty, or an optional system
prompt followed by alternating user and assistant turns.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

from cnvlake.llm.survivors import Transition, SurvivorPaths

START, PROMPTED, ASKED, ANSWERED, END = range(5)
OPEN_STATES = (START, PROMPTED, ASKED, ANSWERED)
KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = frozenset({"su", "ua", "au"})


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free, but retaining a truncated row adds `truncated`."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "An insertion must cost something, and no cost may be negative"
            )


class Symbol(NamedTuple):
    """Decoder input for one row: its role initial and its fault, if any."""

    initial: str
    fault: str | None


def expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def next_state(state: int, role_initial: str) -> int | None:
    """Return the state after a turn by the given role, or None if the transition is invalid."""
    if (state, role_initial) == (START, "s"):
        return PROMPTED
    return (
        _state_after_expected_turn(state)
        if role_initial == expected_role(state)[0]
        else None
    )


class Decoder:
    """Streaming Viterbi decoder that emits the edits for a conversation, or for a segment starting in `state`.

    Ties between equal-cost repairs go to the lexicographically smallest edit string.
    """

    def __init__(self, costs: EditCosts, state: int = START):
        self._costs = costs
        self.survivors = SurvivorPaths(state)

    def read(self, symbols: Iterable[Symbol]) -> Iterator[str]:
        """Yield each row's edits as soon as no later row can change them."""
        for symbol in symbols:
            yield from self.survivors.advance(
                partial(_moves, self._costs, symbol), self._viable
            )

    def close(self, state: int = END) -> list[str]:
        """Return the remaining edits on the path to `state`. For `END`, include insertions for missing final turns."""

        def get_final_transitions(current_state: int) -> list[Transition]:
            missing_turns = (
                {PROMPTED: 2, ASKED: 1}.get(current_state, 0) if state == END else 0
            )
            return (
                [
                    Transition(
                        INSERT * missing_turns,
                        state,
                        missing_turns * self._costs.insert,
                    )
                ]
                if state in (current_state, END)
                else []
            )

        return self.survivors.advance(get_final_transitions)

    def _viable(self, costs: dict[int, int]) -> list[int]:
        """Return the states whose paths can still be optimal.

        A path with no user turn yet never merges with the others, so it must be pruned explicitly. At best, it
        saves one deletion over the `ANSWERED` path by keeping a later system prompt.
        """
        max_cost = costs.get(ANSWERED, float("inf")) + self._costs.delete
        return [
            state for state, cost in costs.items() if state == ASKED or cost <= max_cost
        ]


def _state_after_expected_turn(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


@lru_cache(4096)
def _moves(costs: EditCosts, symbol: Symbol, state: int) -> tuple[Transition, ...]:
    """Return all transitions from `state` for one row.

    At most one insertion precedes the row, since two would lead back to the same expected role.
    Each label ends with the row's own edit, so labels are prefix-free and comparing paths label by
    label is equivalent to comparing their full edit strings.
    """
    transitions = []
    for prefix, current_state, prefix_cost in (
        ("", state, 0),
        (INSERT, _state_after_expected_turn(state), costs.insert),
    ):
        transitions.append(
            Transition(prefix + DELETE, current_state, prefix_cost + costs.delete)
        )
        if symbol.fault in (BLANK, DUPLICATE):
            continue
        keep_cost = prefix_cost + (costs.truncated if symbol.fault == TRUNCATED else 0)
        transitions.append(
            Transition(
                prefix + REROLE,
                _state_after_expected_turn(current_state),
                keep_cost + costs.rerole,
            )
        )
        if (target_state := next_state(current_state, symbol.initial)) is not None:
            transitions.append(Transition(prefix + KEEP, target_state, keep_cost))
    return tuple(transitions)
