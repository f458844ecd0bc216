"""Count tokens per document field or section, tokenizing each full document once."""

import base64
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import quoted
from cnvlake.llm.arrays import lengths_to_offsets, concat_ranges
from cnvlake.llm.corpus import texts
from cnvlake.llm.tasks import map_texts
from cnvlake.llm.vocabulary import BroadcastTokenizer

ATTRIBUTION_RULES = ("largest_overlap", "first", "last")

# Pre-tokenization pattern for byte-level BPE vocabularies, written to avoid backtracking on long runs.
_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# Only non-trailing whitespace still backtracks. The pattern always splits before the last character of
# such a run, so a very long run can be split there in advance without changing the tokens.
_LONG_WHITESPACE_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_LENGTH},}}+(?!\Z)"
)
_PARAGRAPH_PATTERN = re.compile(r"\n*[^\n]+\n*|\n+")
_COUNTS_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)

Section = tuple[str | None, int, int]


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: Column | None = None,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Return one row per section: `doc_id`, `section`, `name`, `start`, `end`, `n_tokens`, `n_crossing`, `doc_tokens`.

    Tokens can cross section boundaries, so encoding sections separately would count tokens the model
    never sees. Instead, each full text is encoded once with the byte-level BPE in the tiktoken file
    `ranks_path`, and token character spans are joined to the sections. `n_crossing` counts tokens that
    lie only partly inside a section. `rule` assigns each such token to one of the sections it overlaps:
    the `first`, the `last`, or the one with the `largest_overlap` (ties go to the first). The join is
    local to each document, so it needs no shuffle.

    `sections` is an array of (name, start, end) in code points, with an exclusive end. It defaults to one
    section per paragraph, including trailing newlines. Sections are numbered from 0 by position and clipped
    to the text and to the end of the previous section. Sections with a null start or end are ignored.

    Tokens outside all sections go to an extra row with a null `section`, so `n_tokens` always sums
    to `doc_tokens`. A document without sections, such as a null or empty text, produces only that row.
    Rows with null IDs and duplicate rows are counted normally.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"Unknown rule {rule!r}; expected one of {', '.join(ATTRIBUTION_RULES)}"
        )
    tokenizer = BroadcastTokenizer(docs.sparkSession, ranks_path, OffsetTokenizer)

    def count_batch_tokens(batch):
        for doc in batch.to_pylist():
            text = doc["text"]
            doc_sections = (
                _clip_sections(doc["sections"], len(text))
                if "sections" in doc
                else _split_paragraphs(text)
            )
            starts, ends = tokenizer.get().token_spans(text)
            assigned_counts, crossing_counts = assign_tokens_to_sections(
                starts, ends, doc_sections, rule
            )
            for i, section in enumerate(doc_sections):
                yield doc["doc_id"], i, *section, assigned_counts[i], crossing_counts[
                    i
                ], len(starts)
            if (
                unassigned_count := len(starts) - sum(assigned_counts)
            ) or not doc_sections:
                yield doc["doc_id"], None, None, None, None, unassigned_count, 0, len(
                    starts
                )

    section_type = "array<struct<name: string, start: bigint, end: bigint>>"
    extra_cols = (
        [] if sections is None else [sections.cast(section_type).alias("sections")]
    )
    return map_texts(texts(docs, *extra_cols), count_batch_tokens, _COUNTS_SCHEMA)


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    ranks_path: str,
    separator: str = "\n",
    rule: str = "largest_overlap",
) -> DataFrame:
    """Apply `count_tokens` to `fields` concatenated into one training text. Null fields are treated as empty."""
    values = [F.expr(f"coalesce(string({quoted(field)}), '')") for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs = df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("fields"),
    )
    return count_tokens(docs, ranks_path, F.col("fields"), rule)


class OffsetTokenizer:
    """A byte-level BPE tokenizer that returns the character offsets of its tokens."""

    def __init__(self, rank_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A character split across tokens is in all their spans."""
        whitespace_runs = (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > _LONG_WHITESPACE_LENGTH
            else ()
        )
        chunk_spans = pairwise(
            [0, *(match.end() - 1 for match in whitespace_runs), len(text)]
        )
        token_ids = [
            self._encoding.encode_to_numpy(text[start:end], disallowed_special=())
            for start, end in chunk_spans
        ]
        byte_offsets = lengths_to_offsets(self._token_bytes[np.concatenate(token_ids)])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )


def assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, sections: list[Section], rule: str
) -> tuple[list[int], list[int]]:
    """Return the assigned and boundary-crossing token counts for each of the sorted, disjoint sections.

    Both inputs are sorted, so binary search finds each section's ranges of overlapping and fully contained
    tokens. Token-section pairs are built only for tokens that overlap a section without being contained in it.
    """
    section_starts, section_ends = (
        np.array([section[1:] for section in sections], np.int64).reshape(-1, 2).T
    )
    overlap_start = ends.searchsorted(section_starts, "right")
    overlap_end = np.where(
        section_starts < section_ends, starts.searchsorted(section_ends), overlap_start
    )
    contained_start = starts.searchsorted(section_starts).clip(
        overlap_start, overlap_end
    )
    contained_end = ends.searchsorted(section_ends, "right").clip(
        contained_start, overlap_end
    )
    assigned_counts = contained_end - contained_start
    crossing_counts = overlap_end - overlap_start - assigned_counts
    if crossing_counts.any():
        range_lengths = np.concatenate(
            [contained_start - overlap_start, overlap_end - contained_end]
        )
        token_indices = concat_ranges(
            np.concatenate([overlap_start, contained_end]), range_lengths
        )
        section = np.tile(np.arange(len(sections)), 2).repeat(range_lengths)
        overlap_lengths = np.minimum(
            ends[token_indices], section_ends[section]
        ) - np.maximum(starts[token_indices], section_starts[section])
        sort_key = {
            "largest_overlap": -overlap_lengths,
            "first": section,
            "last": -section,
        }[rule]
        order = np.lexsort((section, sort_key, token_indices))
        assigned_sections = section[order][
            np.unique(token_indices[order], return_index=True)[1]
        ]
        assigned_counts += np.bincount(assigned_sections, minlength=len(sections))
    return assigned_counts.tolist(), crossing_counts.tolist()


def _split_paragraphs(text: str) -> list[Section]:
    return [("paragraph", *match.span()) for match in _PARAGRAPH_PATTERN.finditer(text)]


def _clip_sections(
    sections: list[dict | None] | None, text_length: int
) -> list[Section]:
    valid_sections = (
        section
        for section in sections or ()
        if section and section["start"] is not None and section["end"] is not None
    )
    clipped, end = [], 0
    for section in sorted(
        valid_sections, key=lambda section: (section["start"], section["end"])
    ):
        start = min(max(section["start"], end), text_length)
        end = min(max(section["end"], start), text_length)
        clipped.append((section["name"], start, end))
    return clipped
