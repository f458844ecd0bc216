"""Detect and redact credentials, including those that can only be identified from related matches nearby."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.llm.corpus import texts, with_text
from cnvlake.llm.tasks import map_texts
from cnvlake.session import ship_package

PLACEHOLDER = "[REDACTED]"


class CredentialRule(NamedTuple):
    """Detection rule for one part of a credential.

    A rule with `complements` is weak: one of those rules must also match in the same scope.
    A `pattern` match counts only if it meets `min_length` and passes the `accepts` predicate.
    """

    name: str
    pattern: str
    min_length: int = 1
    complements: tuple[str, ...] = ()
    accepts: Callable[[re.Match], bool] = bool


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    linked_to: list[str]


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""[^\s"',;<>\[\]{}]"""
_URL_WORD = r"[^\s:/@\[\]]"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]{0,251}[A-Za-z0-9])?(?::[0-9]{1,5})?"
_ADDRESS = rf"(?:(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:[a-z+]{{2,16}}://)?|://)(?:[^\s/@;]{{1,200}}@)?({_HOST})"
_PLAIN_WORD_AFTER_NOUN = re.compile(
    r"""(?i:secret|token)["']?\x20*:\x20+["']?[^\W\d_]+[.!?:)]*"""
)


def _looks_random(found: re.Match) -> bool:
    """Check for the mixed case and character diversity that distinguish a generated key from a word or path."""
    value = found[0]
    return (
        min(sum(map(str.isupper, value)), sum(map(str.islower, value)))
        >= len(value) / 6
        and len(set(value)) >= 16
    )


def _is_prose(found: re.Match) -> bool:
    """Detect prose such as "The secret: patience". A config label would start its line or end a longer name."""
    prefix = found.string[max(found.start() - 2, 0) : found.start()]
    return (
        prefix[:1].isalpha()
        and prefix[1:] == " "
        and bool(_PLAIN_WORD_AFTER_NOUN.fullmatch(found[0]))
    )


def _is_web_link(found: re.Match) -> bool:
    """Check whether the match is an ordinary HTTP(S) URL with no label or login."""
    scheme = found.string[max(found.start() - 5, 0) : found.start()].lower()
    return (
        found[0].startswith("://")
        and "@" not in found[0]
        and scheme.endswith(("http", "https"))
    )


# The last matched group captures the value. Patterns must be compatible with both Python and RE2.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    CredentialRule("access", r"(AKIA[A-Z0-9]+)", 18),
    CredentialRule("hex", r"([0-9a-f]{16,})"),
    CredentialRule(
        "password",
        rf"(?i:password|passwd|passphrase|pwd|secret|token|(?:api|access|secret)_?key){_ASSIGNMENT}({_VALUE}+)"
        rf"|://{_URL_WORD}{{0,64}}:({_URL_WORD}{{1,128}})@",
        4,
        ("access", "account", "endpoint"),
        lambda found: not _is_prose(found),
    ),
    CredentialRule(
        "key",
        r"([A-Za-z0-9+/_-]{32,}={0,2})",
        32,
        ("access", "account", "endpoint", "link"),
        _looks_random,
    ),
    CredentialRule(
        "account",
        rf"(?i:user(?:_?name|_?id)?|login|(?:account|client|app|key)_?id){_ASSIGNMENT}({_VALUE}+)"
        rf"|://({_URL_WORD}{{1,64}}):{_URL_WORD}{{1,128}}@",
        2,
        ("assign", "hex", "password", "key"),
    ),
    CredentialRule(
        "endpoint",
        _ADDRESS,
        2,
        ("assign", "access", "password", "key"),
        lambda found: not _is_web_link(found),
    ),
    CredentialRule("link", _ADDRESS, 2, ("assign", "access", "key"), _is_web_link),
)
STRONG_KINDS = tuple(rule.name for rule in CREDENTIAL_RULES if not rule.complements)

_PREFILTER_PATTERN = "|".join(rule.pattern for rule in CREDENTIAL_RULES)
# A scope ends at a blank line, or before a section header such as `[production]`.
_SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|\[[\w .-]{1,64}\][ \t\r]*\n)")


def scan_secrets(
    docs: DataFrame, reach: int | None = None, with_labels: bool = False
) -> DataFrame:
    """Return `doc_id` and credential `spans` (`kind`, `start`, `end`, `linked_to`) for each input row.

    `STRONG_KINDS` are always reported. A short password, an unlabelled key, an account name or an
    endpoint is reported only if there is a complementary match in the same scope and, if `reach` is
    given, fewer than `reach` characters away; `linked_to` lists the kinds of those matches. A plain
    web link complements only strong or random-looking matches. Scopes never cross documents, so this
    interval join runs map-side, without a shuffle.

    An `assign` span covers the assigned value, which is what must be redacted. `with_labels` extends it to
    the whole assignment, including the label; other spans and links are unaffected.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in `CREDENTIAL_RULES` order.
    Null and empty texts have no spans, and texts are never truncated. Rows with null ids and duplicate rows
    are preserved. Other columns are ignored regardless of name. Empty input returns no rows.
    """

    def scan_batch(batch):
        spans = [
            find_credentials(text, reach, with_labels) if text else []
            for text in _prefilter_texts(batch["text"])
        ]
        return {"doc_id": batch["doc_id"], "spans": spans}

    span_type = (
        "struct<kind: string, start: bigint, end: bigint, linked_to: array<string>>"
    )
    return map_texts(
        texts(docs), scan_batch, f"doc_id bigint, spans array<{span_type}>"
    )


def redact_secrets(
    docs: DataFrame, reach: int | None = None, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each contiguous range of text flagged by `scan_secrets` with a single `placeholder`.

    All rows and columns are preserved, and null texts remain null.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _redact(text, reach, placeholder)
                for text in _prefilter_texts(column)
            ],
            pa.string(),
        )

    text = F.col("text").cast("string")
    redacted_df = docs.select(
        F.struct("*").alias("row"), F.coalesce(redact_udf(text), text).alias("text")
    )
    return redacted_df.select(
        with_text(F.col("row"), F.col("text"), docs.columns).alias("row")
    ).select("row.*")


def find_credentials(
    text: str, reach: int | None = None, with_labels: bool = False
) -> list[Finding]:
    """Return the credential spans in a single text, sorted by start offset."""
    spans_by_kind = {
        rule.name: _find_match_spans(text, rule) for rule in CREDENTIAL_RULES
    }
    scope_bounds = np.array(
        [0, *(found.end() for found in _SCOPE_BREAK.finditer(text)), len(text)]
    )
    findings = []
    for rule in CREDENTIAL_RULES:
        starts, ends = spans_by_kind[rule.name]
        if not rule.complements:
            if with_labels and len(starts):
                starts, ends = _find_match_spans(text, rule, whole=True)
            findings += [
                Finding(rule.name, start, end, [])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        elif len(starts):
            findings += _linked(
                rule, spans_by_kind, scope_bounds, len(text) if reach is None else reach
            )
    return sorted(findings, key=lambda finding: finding.start)


def _linked(
    rule: CredentialRule,
    spans_by_kind: dict[str, np.ndarray],
    scope_bounds: np.ndarray,
    reach: int,
) -> Iterator[Finding]:
    """Yield the matches of a weak rule that have a complementary match within `reach` in the same scope."""
    starts, ends = spans_by_kind[rule.name]
    scope_idx = np.searchsorted(scope_bounds, starts, "right")
    window = np.maximum(starts - reach, scope_bounds[scope_idx - 1]), np.minimum(
        ends + reach, scope_bounds[scope_idx]
    )
    # Another rule matching the same characters does not count as a complement.
    has_complement = np.array(
        [
            _count_overlaps(spans_by_kind[kind], *window)
            > _count_overlaps(spans_by_kind[kind], starts, ends)
            for kind in rule.complements
        ]
    )
    is_reported = np.any(
        [_encloses(spans_by_kind[kind], starts, ends) for kind in STRONG_KINDS], axis=0
    )
    for index in np.flatnonzero(has_complement.any(axis=0) & ~is_reported):
        linked_kinds = [
            kind
            for kind, is_near in zip(rule.complements, has_complement[:, index])
            if is_near
        ]
        yield Finding(rule.name, int(starts[index]), int(ends[index]), linked_kinds)


def _count_overlaps(
    spans: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the `spans` that overlap each interval. `spans` must be sorted and disjoint."""
    return np.searchsorted(spans[0], ends) - np.searchsorted(spans[1], starts, "right")


def _encloses(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.searchsorted(spans[0], starts, "right") > np.searchsorted(spans[1], ends)


def _find_match_spans(
    text: str, rule: CredentialRule, whole: bool = False
) -> np.ndarray:
    """Return the start and end offsets of the leftmost non-overlapping matches that pass the rule's checks."""
    spans = [
        found.span(0 if whole else found.lastindex)
        for found in re.finditer(rule.pattern, text, re.ASCII)
        if len(found[found.lastindex]) >= rule.min_length and rule.accepts(found)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T.copy()


def _prefilter_texts(column: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if a single linear-time scan shows that no pattern matches it."""
    may_match = pc.match_substring_regex(column, _PREFILTER_PATTERN).to_pylist()
    return (
        column[row].as_py() if is_candidate else None
        for row, is_candidate in enumerate(may_match)
    )


def _redact(text: str, reach: int | None, placeholder: str) -> str:
    segments, position = [], 0
    for _, start, end, _ in find_credentials(text, reach):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*segments, text[position:]])
