"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

Encoding is the shortest path through the composition of text, normaliser, lexicon and grammar. For a unigram
model, only the lexicon's weights matter. The scores of a BPE model are merge ranks, whose sum is not what BPE
minimises. For BPE, pieces therefore have zero weight, and the grammar assigns infinite weight to pairs of
adjacent pieces that merging would never produce. Exactly one path has finite weight (Berglund, Martens and
van der Merwe 2024, "Constructing a BPE Tokenization DFA").
"""

import math
import re
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from cnvlake.llm.arrays import lengths_to_offsets, from_lists, to_lists

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# This byte never occurs in valid UTF-8, so it can serve as the start-of-text symbol.
TEXT_START = b"\xff"
_START_SYMBOL = TEXT_START.decode(errors="surrogateescape")
# The normaliser copies all other symbols, so a run of them can take one arc.
_NORMALISER_INPUT = re.compile(f"[ {_START_SYMBOL}]|[^ {_START_SYMBOL}]+")
_FALLBACK_PENALTY = 10.0
# The first value outside the Unicode range separates the segments of a batch. No arc consumes it.
_SEPARATOR = 0x110000
# Number of slots in the grammar's cache of label pairs. A prime size distributes the keys evenly.
_GRAMMAR_SLOTS = 1_048_573

PieceType = ModelProto.SentencePiece.Type


def parse_model(content: bytes) -> ModelProto:
    """Parse a `.model` file, raising `ValueError` if it uses features that the transducers do not support."""
    model = ModelProto.FromString(content)
    unsupported = {
        "is neither unigram nor BPE": model.trainer_spec.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not model.trainer_spec.byte_fallback,
        "has a character map": bool(model.normalizer_spec.precompiled_charsmap),
        "leaves spaces unmarked": not model.normalizer_spec.escape_whitespaces,
        "marks the ends of words": model.trainer_spec.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": any(
            piece.type in (PieceType.USER_DEFINED, PieceType.UNUSED)
            for piece in model.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"Cannot compile a SentencePiece model that {' and '.join(reasons)}"
        )
    return model


class Normaliser:
    """A deterministic transducer that adds the leading space, escapes spaces, and optionally collapses them."""

    def __init__(self, spec: NormalizerSpec):
        prefix = SPACE_MARK if spec.add_dummy_prefix else ""
        # (state, input) -> (output, next state). An arc on None matches any other symbol and also copies it.
        self._arcs = {
            ("word", _START_SYMBOL): ("", "opening"),
            ("word", None): ("", "word"),
            ("opening", None): (prefix, "word"),
        }
        if spec.remove_extra_whitespaces:
            self._arcs |= {
                ("opening", " "): ("", "opening"),
                ("word", " "): ("", "gap"),
                ("gap", " "): ("", "gap"),
                ("gap", None): (SPACE_MARK, "word"),
            }
        else:
            self._arcs |= {
                ("opening", " "): (prefix + SPACE_MARK, "word"),
                ("word", " "): (SPACE_MARK, "word"),
            }

    def compose(self, symbols: str) -> str:
        """Run the transducer on `symbols` and return the normalised text."""
        state, outputs = "word", []
        for symbol in _NORMALISER_INPUT.findall(symbols):
            arc = self._arcs.get((state, symbol))
            output, state = arc or self._arcs[state, None]
            outputs.append(output if arc else output + symbol)
        return "".join(outputs)


class Arcs(NamedTuple):
    """Lattice arcs, each consuming the input from `start` to `end` and emitting a lexicon `label`."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray


class Lexicon:
    """A trie that maps characters to pieces, with byte fallback for out-of-vocabulary characters.

    A piece's label is its id. An out-of-vocabulary character's label is its code point plus the vocabulary size.
    """

    def __init__(self, model: ModelProto, is_weighted: bool):
        self.costs = {
            piece.piece: -piece.score
            for piece in model.pieces
            if piece.type == PieceType.NORMAL
        }
        self._texts = [
            piece.piece if piece.type == PieceType.NORMAL else ""
            for piece in model.pieces
        ]
        fallback_weight = max(self.costs.values()) + _FALLBACK_PENALTY
        self._weights = (
            np.array(
                [*(self.costs.get(text, 0.0) for text in self._texts), fallback_weight]
            )
            * is_weighted
        )
        self._byte_ids = {
            parse_byte_piece(piece.piece): label
            for label, piece in enumerate(model.pieces)
            if piece.type == PieceType.BYTE
        }
        transitions, final_labels = {}, {}
        for label, text in enumerate(self._texts):
            state = 0
            for symbol in text:
                state = transitions.setdefault(
                    _pack_pair(state, ord(symbol)), len(transitions) + 1
                )
            final_labels[state] = label
        self._moves, self._targets = np.array(sorted(transitions.items())).T.copy()
        self._exits = np.array(
            [final_labels.get(state, -1) for state in range(len(transitions) + 1)]
        )

    def compose(self, symbols: np.ndarray) -> Arcs:
        """Return the piece and byte fallback arcs from all positions at once. `symbols` must end with a separator."""
        start = np.flatnonzero(symbols != _SEPARATOR)
        end, state, arcs = start, np.zeros_like(start), []
        while len(start):
            keys = _pack_pair(state, symbols[end])
            transition_idx = self._moves[:-1].searchsorted(keys)
            is_match = self._moves[transition_idx] == keys
            start = start[is_match]
            end = end[is_match] + 1
            state = self._targets[transition_idx[is_match]]
            is_piece = self._exits[state] >= 0
            arcs.append(
                Arcs(start[is_piece], end[is_piece], self._exits[state[is_piece]])
            )
        needs_fallback = symbols != _SEPARATOR
        if arcs:
            needs_fallback[arcs[0].start] = False
        start = np.flatnonzero(needs_fallback)
        arcs.append(Arcs(start, start + 1, len(self._texts) + symbols[start]))
        return Arcs(*map(np.concatenate, zip(*arcs)))

    def weights(self, labels: np.ndarray) -> np.ndarray:
        return self._weights.take(labels, mode="clip")

    def text(self, label: int) -> str:
        return (
            self._texts[label]
            if label < len(self._texts)
            else chr(label - len(self._texts))
        )

    def ids(self, label: int) -> list[int]:
        return (
            [label]
            if label < len(self._texts)
            else [self._byte_ids[byte] for byte in self.text(label).encode()]
        )


class MergeGrammar:
    """An acceptor of the label sequences that BPE can produce. Its state is the last label; arcs are built lazily."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon, self._history = lexicon, lru_cache(maxsize=1 << 16)(self._merge)
        # Each cache slot holds a packed label pair, shifted left so the low bit can flag whether it is accepted.
        self._verdicts = np.full(_GRAMMAR_SLOTS, -1)

    def weights(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return zero where the label may follow the state, and infinity elsewhere."""
        pairs = _pack_pair(states, labels)
        entries = self._verdicts[pairs % _GRAMMAR_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, first_idx, inverse = np.unique(
                pairs[misses], return_index=True, return_inverse=True
            )
            is_accepted = map(
                self._accepts,
                states[misses[first_idx]].tolist(),
                labels[misses[first_idx]].tolist(),
            )
            new_entries = new_pairs << 1 | np.fromiter(is_accepted, bool)
            self._verdicts[new_pairs % _GRAMMAR_SLOTS], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return np.where(entries & 1, 0.0, math.inf)

    def _accepts(self, state: int, label: int) -> bool:
        """Replay both pieces' merges in rank order, rejecting the pair if a merge across the boundary comes first."""
        left = iter(self._history(state))
        right = iter(self._history(label))
        (left_rank, _, tail), (right_rank, head, _) = next(left), next(right)
        while True:
            boundary_rank = self._lexicon.costs.get(tail + head, math.inf)
            if tail and left_rank > boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right)
            elif left_rank < math.inf:
                left_rank, _, tail = next(left)
            else:
                return head == self._lexicon.text(label)

    def _merge(self, label: int) -> list[tuple[float, str, str]]:
        """Run BPE on a piece's characters and return (next merge rank, first part, last part) for each step."""
        parts = list(self._lexicon.text(label)) or [""]
        steps = []
        while True:
            ranks = [
                self._lexicon.costs.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            steps.append(
                (min_rank := min(ranks, default=math.inf), parts[0], parts[-1])
            )
            if min_rank == math.inf:
                return steps
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


class Cascade:
    """The compiled model. It is composed with a batch of segments at once, and only reachable states are built."""

    def __init__(self, model: ModelProto):
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._normaliser = Normaliser(model.normalizer_spec)
        self._lexicon = Lexicon(model, is_weighted=not is_bpe)
        self._grammar_weights = (
            MergeGrammar(self._lexicon).weights
            if is_bpe
            else lambda states, labels: 0.0
        )
        # The unknown piece has no text in the lexicon, so it serves as the grammar's start state.
        self._start_label = model.trainer_spec.unk_id

    def shortest_paths(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids on each segment's shortest path."""
        texts = [
            self._normaliser.compose(raw.decode(errors="surrogateescape"))
            for raw in segments.to_pylist()
        ]
        lengths = np.fromiter(map(len, texts), np.int64) + 1
        offsets = lengths_to_offsets(lengths)
        symbols = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        symbols[offsets[1:] - 1] = _SEPARATOR
        depth = np.arange(len(symbols)) - offsets[:-1].repeat(lengths)
        backpointer, last_label = self._relax(self._lexicon.compose(symbols), depth)

        is_on_path = np.zeros(len(symbols), bool)
        position = offsets[1:] - 1
        while len(position := position[depth[position] > 0]):
            is_on_path[position] = True
            position = backpointer[position]
        labels = pa.array(last_label[is_on_path]).dictionary_encode()
        outputs = pa.array(
            map(self._lexicon.ids, labels.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        ids, id_offsets = from_lists(outputs.take(labels.indices))
        return to_lists(ids, id_offsets[lengths_to_offsets(is_on_path)[offsets]])

    def _relax(self, arcs: Arcs, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and label of the last arc on the shortest path to each position.

        The lattice is acyclic, so its arcs are relaxed once, ordered by their `depth` within their
        segment. One state per position is enough, since the grammar allows one tokenization of each prefix.
        Ties are broken in favour of the path with the longest last arc.
        """
        distance = np.where(depth == 0, 0.0, math.inf)
        backpointer = np.zeros_like(depth)
        last_label = np.full_like(depth, self._start_label)
        order = np.argsort(
            depth[arcs.start].astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(depth[arcs.start]))):
            start, end, label = (column[order[lo:hi]] for column in arcs)
            cost = (
                distance[start]
                + self._lexicon.weights(label)
                + self._grammar_weights(last_label[start], label)
            )
            improved = np.flatnonzero(cost < distance[end])
            end = end[improved]
            distance[end], backpointer[end], last_label[end] = (
                cost[improved],
                start[improved],
                label[improved],
            )
        return backpointer, last_label

    def cut_table(self) -> np.ndarray:
        """Return a lookup table over pairs of adjacent input bytes that is true where no arc can span the pair.

        All paths pass through such a split point, so the segments on either side can be encoded independently.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        can_split[[ord(" "), ord(TEXT_START)], :] = False
        for left, right in {
            pair for piece in self._lexicon.costs for pair in pairwise(piece)
        }:
            for variant in (right, right.replace(SPACE_MARK, " ")):
                can_split[left.encode()[-1], variant.encode()[0]] = False
        return can_split


def parse_byte_piece(piece: str) -> int:
    """Return the value of a byte piece such as `<0x0A>`."""
    return int(piece[1:-1], 16)


def _pack_pair(high: np.ndarray | int, low: np.ndarray | int) -> np.ndarray | int:
    """Pack two states, labels or code points into one integer."""
    return high << 30 | low
