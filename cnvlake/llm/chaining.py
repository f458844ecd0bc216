"""Seed chaining and word-level alignment between two texts.

Positions are word offsets: `x` in the later text, `y` in its source.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Gap penalty per word, in either text, between consecutive matches in a chain.
GAP_COST = 0.05
# At this edit cost, a segment improves an alignment if it has more matching words than mismatches.
_BREAK_EVEN_EDIT_COST = 2


@dataclass(frozen=True)
class PassageConfig:
    """Settings for detecting passages of at least `min_words` words with an edit rate of at most `max_edit_rate`.

    A passage starts and ends with a shared seed or with mostly matching words, so unrelated adjacent text does
    not extend it. An `exhaustive` search compares all documents that share a seed, at quadratic cost.
    """

    min_words: int = 50
    max_edit_rate: float = 0.2
    exhaustive: bool = False

    def __post_init__(self):
        if not 0 < self.max_edit_rate < 0.5 or self.min_words < 2:
            raise ValueError(
                "Expected 0 < max_edit_rate < 0.5, and min_words of at least 2"
            )

    @cached_property
    def seed_words(self) -> int:
        """The largest k for which every passage has at least k intact k-mers. Each edit affects at most k of them."""
        return int((self.min_words + 1) / (self.min_words * self.max_edit_rate + 2))

    @cached_property
    def max_edits(self) -> int:
        """The maximum number of edits allowed in a minimum-length passage."""
        return int(self.min_words * self.max_edit_rate + 1e-9)

    def may_share_enough(self, is_shared: np.ndarray, k: int) -> np.ndarray:
        """Return whether each window of `min_words` could lie in a passage with enough shared k-mers.

        A passage of n words has n - k + 1 k-mers, of which edits affect at most k * `max_edit_rate` * n.
        The first axis of `is_shared` is the k-mer position.
        """
        prefix_sums = np.zeros((len(is_shared) + 1, *is_shared.shape[1:]))
        np.add.accumulate(is_shared - (1 - k * self.max_edit_rate), out=prefix_sums[1:])
        size = self.min_words - k + 1
        slack = (k - 1) * k * self.max_edit_rate + 1e-6
        return (
            np.maximum.accumulate(prefix_sums[::-1])[::-1][size:] + slack
            >= np.minimum.accumulate(prefix_sums)[:-size]
        )


class Match(NamedTuple):
    """A run of seeds on one diagonal. The first starts at (`x`, `y`) and the last starts `span` words later."""

    x: int
    y: int
    span: int


class Alignment(NamedTuple):
    x_start: int
    x_end: int
    y_start: int
    y_end: int
    edits: int


class _PassageBoundary(NamedTuple):
    """A candidate passage start or end next to an `anchor`, with the chain's cumulative `edits` at that position."""

    anchor: int
    x: int
    y: int
    edits: int


class PrefixMaximum:
    """A Fenwick tree that finds the highest-scoring item in a prefix in logarithmic time."""

    def __init__(self, size: int):
        self._tree = [(-float("inf"), -1)] * (size + 1)

    def offer(self, position: int, score: float, item: int) -> None:
        position += 1
        while position < len(self._tree):
            self._tree[position] = max(self._tree[position], (score, item))
            position += position & -position

    def best_before(self, position: int) -> tuple[float, int]:
        best = self._tree[0]
        while position:
            best = max(best, self._tree[position])
            position -= position & -position
        return best


def chain_scores(
    matches: Sequence[Match], seed_words: int
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the match's predecessor index (-1 if none).

    A chain advances in both texts. Its score is the number of matched words minus `GAP_COST` per word
    from one match's last seed to the next match. The penalty separates into one term per match, so a
    sweep along `x` finds each predecessor with one query of a Fenwick tree over `y`.
    """
    y_positions = sorted(
        {y for match in matches for y in (match.y, match.y + match.span)}
    )
    rank = {y: position for position, y in enumerate(y_positions)}
    start_events = [(match.x, False, index) for index, match in enumerate(matches)]
    end_events = [
        (match.x + match.span, True, index) for index, match in enumerate(matches)
    ]
    tree = PrefixMaximum(len(y_positions))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for _, is_end, index in sorted(start_events + end_events):
        x, y, span = matches[index]
        if is_end:
            tree.offer(
                rank[y + span], scores[index] + GAP_COST * (x + y + 2 * span), index
            )
        else:
            prefix_max, predecessor = tree.best_before(rank[y])
            carried_score = prefix_max - GAP_COST * (x + y)
            scores[index] = span + seed_words + max(carried_score, 0)
            predecessors[index] = predecessor if carried_score > 0 else -1
    return scores, predecessors


def best_chains(
    matches: Sequence[Match], seed_words: int, min_score: float
) -> Iterator[list[Match]]:
    """Yield disjoint chains scoring at least `min_score`, best first. Backtracking stops at an already used match."""
    scores, predecessors = chain_scores(matches, seed_words)
    used = set()
    for last in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain, index = [], last
        while index >= 0 and index not in used:
            used.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain and scores[last] - (scores[index] if index >= 0 else 0) >= min_score:
            yield chain[::-1]


def align_chain(
    words: list[int], source: list[int], chain: Sequence[Match], config: PassageConfig
) -> Iterator[Alignment]:
    """Yield the aligned passages along a chain.

    Gaps between anchors are aligned globally regardless of edit count, so matching segments on either side can
    offset a burst of edits. Open-ended extension is used beyond the outer anchors and into wide gaps.
    """
    anchors = list(_trim_overlapping_matches(words, source, chain, config.seed_words))
    starts, ends, edits = [], [], 0
    padded_anchors = [(0, 0, 0), *anchors, (len(words), len(source), 0)]
    for index, ((x, y, length), (next_x, next_y, _)) in enumerate(
        pairwise(padded_anchors)
    ):
        x, y = x + length, y + length
        gap = words[x:next_x], source[y:next_y]
        gap_edits = edit_distance(*gap) if 0 < index < len(anchors) else None
        if gap_edits is not None and gap_edits <= config.seed_words:
            gap = [], []
        if index > 0:
            ends += [
                _PassageBoundary(index - 1, x + dx, y + dy, edits + cost)
                for dx, dy, cost in _extend_alignment(*gap, config)
            ]
        edits += gap_edits or 0
        if index < len(anchors):
            left_extensions = _extend_alignment(gap[0][::-1], gap[1][::-1], config)[
                ::-1
            ]
            starts += [
                _PassageBoundary(index, next_x - dx, next_y - dy, edits - cost)
                for dx, dy, cost in left_extensions
            ]

    pending = [(starts, ends)]
    while pending:
        starts, ends = boundaries = pending.pop()
        if best := _best_passage(starts, ends, config):
            start, end = best
            yield Alignment(start.x, end.x, start.y, end.y, end.edits - start.edits)
            pending.append(
                [
                    [boundary for boundary in side if boundary.anchor < start.anchor]
                    for side in boundaries
                ]
            )
            pending.append(
                [
                    [boundary for boundary in side if boundary.anchor > end.anchor]
                    for side in boundaries
                ]
            )


def edit_distance(left: list[int], right: list[int]) -> int:
    """Return the Levenshtein distance, encoding each DP column as two bit vectors (Myers 1999)."""
    if left == right:
        return 0
    match_masks = defaultdict(int)
    for position, word in enumerate(left):
        match_masks[word] |= 1 << position
    v_pos = mask = (1 << len(left)) - 1
    v_neg = 0
    for word in right:
        equal = match_masks[word] | v_neg
        diag_zero = ((equal & v_pos) + v_pos ^ v_pos) | equal
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _trim_overlapping_matches(
    words: list[int], source: list[int], chain: Sequence[Match], seed_words: int
) -> Iterator[tuple]:
    """Yield (x, y, length) for each match, trimming overlap with the previous one and dropping hash collisions."""
    x_end = y_end = 0
    for x, y, span in chain:
        overlap = max(x_end - x, y_end - y, 0)
        x = x + overlap
        y = y + overlap
        length = span + seed_words - overlap
        if length > 0 and words[x : x + length] == source[y : y + length]:
            x_end, y_end = x + length, y + length
            yield x, y, length


def _best_passage(
    starts: list[_PassageBoundary], ends: list[_PassageBoundary], config: PassageConfig
) -> tuple[_PassageBoundary, _PassageBoundary] | None:
    """Return the boundaries of the valid passage with the highest alignment gain, or None if there is none."""

    def edit_slack(boundary: _PassageBoundary) -> float:
        return round(boundary.x * config.max_edit_rate - boundary.edits, 6)

    slacks = sorted(map(edit_slack, starts))
    tree = PrefixMaximum(len(starts))
    next_start = 0
    candidates = []
    for end in ends:
        while next_start < len(starts) and starts[next_start].anchor <= end.anchor:
            if (start := starts[next_start]).x > end.x - config.min_words:
                break
            tree.offer(
                bisect_left(slacks, edit_slack(start)),
                -_alignment_gain(start[1:]),
                len(starts) - next_start,
            )
            next_start += 1
        score, reverse_index = tree.best_before(bisect_right(slacks, edit_slack(end)))
        if reverse_index > 0:
            candidates.append(
                (score + _alignment_gain(end[1:]), starts[-reverse_index], end)
            )
    return max(candidates)[1:] if candidates else None


def _alignment_gain(end: tuple[int, int, int]) -> float:
    return (end[0] + end[1]) / 2 - _BREAK_EVEN_EDIT_COST * end[2]


def _max_extension_length(words: list[int], vocabulary: set[int]) -> int:
    """Return the length of the longest prefix with its last word and at least half of its words in `vocabulary`."""
    positions = [
        position for position, word in enumerate(words, start=1) if word in vocabulary
    ]
    return max(
        [
            position
            for count, position in enumerate(positions, start=1)
            if 2 * count >= position
        ],
        default=0,
    )


def _extend_alignment(
    words: list[int], source: list[int], config: PassageConfig
) -> list[tuple[int, int, int]]:
    """Extend an alignment from the start of both texts and return its candidate endpoints as (x, y, edits).

    An extension never ends in a segment that is mostly edits. The search stops when the score falls below the best
    by more than the edit budget of a minimum-length passage (X-drop). For each edit count, only the
    furthest-reaching point on each diagonal is tracked (Ukkonen 1985; Zhang et al. 2000).
    """
    if not words or not source:
        return [(0, 0, 0)]
    x_limit = _max_extension_length(words, set(source))
    y_limit = _max_extension_length(source, set(words))
    min_limit = min(x_limit, y_limit)
    edit_cost = 1 / config.max_edit_rate
    max_score_drop = config.min_words
    best_score = 0.0
    ends = []
    edits = 0
    wavefront = {0: 0}
    while wavefront and (
        not ends
        or _alignment_gain((min_limit, min_limit + edits, edits))
        >= _alignment_gain(ends[-1])
    ):
        next_wavefront: dict[int, int] = {}
        furthest, end = -1.0, None
        for diagonal, i in wavefront.items():
            limit = min(x_limit, y_limit + diagonal)
            if i > limit:
                continue
            while i < limit and words[i] == source[i - diagonal]:
                i += 1
            length = i - diagonal / 2
            score = length - edit_cost * edits
            if length > furthest:
                furthest = length
                end = (i, i - diagonal, edits)
                best_score = max(best_score, score)
            if score >= best_score - max_score_drop:
                for next_diagonal, next_i in (
                    (diagonal, i + 1),
                    (diagonal + 1, i + 1),
                    (diagonal - 1, i),
                ):
                    if next_i > next_wavefront.get(next_diagonal, -1):
                        next_wavefront[next_diagonal] = next_i
        if end and (not ends or _alignment_gain(end) >= _alignment_gain(ends[-1])):
            ends.append(end)
        wavefront, edits = next_wavefront, edits + 1
    return ends
