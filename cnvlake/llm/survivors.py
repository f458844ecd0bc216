"""The Viterbi algorithm with survivor coalescence (Šrámek et al. 2007, "On-line Viterbi Algorithm")."""

from collections import deque
from collections.abc import Callable, Iterable
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A transition to state `target`. Labels must be comparable and unique among a state's outgoing transitions."""

    label: Any
    target: int
    cost: int


class _Step:
    """A reference-counted node in the backpointer tree, retained while a survivor path or child node refers to it."""

    __slots__ = ("before", "label", "level", "references")

    def __init__(self, parent: "_Step | None", label: Any, level: list["_Step"]):
        self.before = parent
        self.label = label
        self.level = level
        self.references = 1
        level.append(self)
        if parent:
            parent.references += 1

    def release(self) -> None:
        node = self
        while node:
            node.references -= 1
            if node.references:
                return
            node.level.remove(node)
            node = node.before


class SurvivorPaths:
    """Track the minimum-cost path from `start` to each state, breaking ties by lexicographic label order.

    Paths share prefixes in a backpointer tree. Once the oldest level has a single node, that node is an
    ancestor of every survivor and cannot be changed by later input, so it is emitted and freed. Memory
    therefore scales with the unresolved suffixes rather than the input length.

    Labels are never finalized early. Survivors stay sorted by their full unresolved suffixes, so ties
    are broken correctly regardless of how long ago the paths diverged.
    """

    def __init__(self, start: int):
        self._paths: dict[int, tuple[int, _Step]] = {start: (0, _Step(None, None, []))}
        self._levels: deque[list[_Step]] = deque()

    @property
    def costs(self) -> dict[int, int]:
        """Survivor path costs keyed by state, in lexicographic label order."""
        return {state: cost for state, (cost, _) in self._paths.items()}

    @property
    def unresolved(self) -> int:
        """The number of steps for which the survivor paths have not yet coalesced."""
        return len(self._levels)

    def advance(
        self,
        get_transitions: Callable[[int], Iterable[Transition]],
        filter_states: Callable[[dict[int, int]], Iterable[int]] = list,
    ) -> list:
        """Extend the survivor paths by one step using `get_transitions` and return the newly finalized labels.

        `filter_states` receives the cost of each reached state and returns the states that may be on the best path.
        """
        best_by_state = {}
        parents = [node for _, node in self._paths.values()]
        for rank, (state, (cost, _)) in enumerate(self._paths.items()):
            for transition in get_transitions(state):
                candidate = cost + transition.cost, rank, transition.label
                best_by_state[transition.target] = min(
                    candidate, best_by_state.get(transition.target, candidate)
                )

        self._paths, level = {}, []
        for state in sorted(
            filter_states(
                {state: candidate[0] for state, candidate in best_by_state.items()}
            ),
            key=lambda s: best_by_state[s][1:],
        ):
            cost, rank, label = best_by_state[state]
            self._paths[state] = cost, _Step(parents[rank], label, level)
        self._levels.append(level)
        for parent in parents:
            parent.release()

        finalized_labels = []
        while self._levels and len(self._levels[0]) == 1:
            ancestor = self._levels.popleft().pop()
            ancestor.before = None
            finalized_labels.append(ancestor.label)
        return finalized_labels
