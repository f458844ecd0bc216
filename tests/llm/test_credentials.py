"""Tests for secret scanning. All credentials, accounts and hosts in this file are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from cnvlake.llm import queries
from cnvlake.llm.credentials import (
    CREDENTIAL_RULES,
    find_credentials,
    redact_secrets,
    scan_secrets,
)
from tests.builders import row_multiset, explain_plan
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, make_doc, read_texts

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "NotARealKey/qZx81VbT0pLm+WcY7hDs2GfJ5eUo"
HEX = "0123456789abcdef"
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}
EDGE_CASE_TEXTS = [
    f'🧬é PassWord\' = "{HEX}" and {HEX[1:]} and {FAKE_ACCESS_KEY[:17]}',
    f"token={FAKE_ACCESS_KEY} api_key:short,apikey=secret={HEX} ſecret=abcdefghijklm toKen=abcdefghijklm",
    f"secret=token:{'z' * 12} " + "lorem " * 100_000 + FAKE_ACCESS_KEY,
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, min_length)) in enumerate(STRONG_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = (sum(span[1] == order for span in spans) for order in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def link_slowly(text):
    """Compute the expected `spans` column by comparing every pair of candidate matches."""
    separators = re.finditer(r"\n(?=[ \t\r]*\n|\[\w+\]\n)", text)
    boundaries = [match.end() for match in separators]
    candidates = [
        (match.start(match.lastindex), order, match.end(match.lastindex), rule)
        for order, rule in enumerate(CREDENTIAL_RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= rule.min_length and rule.accepts(match)
    ]

    def is_reported(start, _, end, rule):
        if any(
            low <= start and end <= high
            for low, _, high, other_rule in candidates
            if other_rule.name in STRONG_PATTERNS
        ):
            return rule.name in STRONG_PATTERNS
        complements = (
            (low, high)
            for low, _, high, other_rule in candidates
            if other_rule.name in rule.complements
        )
        disjoint_starts = (
            low for low, high in complements if high <= start or end <= low
        )
        return any(
            all((low < boundary) == (start < boundary) for boundary in boundaries)
            for low in disjoint_starts
        )

    label_starts = {
        ("assign", match.start(1)): match.start()
        for match in re.finditer(STRONG_PATTERNS["assign"][0], text)
    }
    reported = (
        (label_starts.get((span[3].name, span[0]), span[0]), *span[1:])
        for span in candidates
        if is_reported(*span)
    )
    return ",".join(f"{span[3].name}:{span[0]}:{span[2]}" for span in sorted(reported))


def test_spans_match_pairwise_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET_KEY,
        HEX,
        "user=ann",
        "pwd: hunter2",
        "token=twelve-chars",
        "host: db.test",
        "https://web.test",
    ]
    fragments += ["redis://ann:pa55w@db.test", "a secret: patience", "some words"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " é\n", "\n \n", "\n[other]\n"])
            for _ in range(i % 9)
        )
        for i in range(600)
    ]
    make_corpus(spark, [make_doc(*row) for row in enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = dict(enumerate(map(link_slowly, texts)))
    assert (
        dict(
            queries.secret_scan(spark, str(tmp_path))
            .select("doc_id", "spans")
            .collect()
        )
        == expected
    )
    assert all(rule.name in str(expected) for rule in CREDENTIAL_RULES)


def test_strong_findings_match_reference_without_shuffle(spark, data_dir, tmp_path):
    rows = [
        make_doc(*row)
        for row in (*read_texts(data_dir).items(), *enumerate(EDGE_CASE_TEXTS))
    ] + EDGE_CASE_DOCS
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert row_multiset(result_df, *result_df.columns[:5]) == Counter(
        reference_scan(*row[:2]) for row in rows
    )
    assert "Exchange" not in explain_plan(result_df)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (FAKE_SECRET_KEY, []),
        ("password=hunter2", []),
        (
            "The secret: patience matters. Read more at https://news.example.test/story",
            [],
        ),
        ("Token: gratitude, says HTTP://news.example.test", []),
        ("User: Hello! Tell me your secret: Geduld.", []),
        (
            "host: db.test\n  token: abcd",
            [("endpoint", "db.test", "password"), ("password", "abcd", "endpoint")],
        ),
        (
            f"https://api.example.test {FAKE_SECRET_KEY}",
            [("link", "api.example.test", "key"), ("key", FAKE_SECRET_KEY, "link")],
        ),
        ("user=ann at https://db.example.test", []),
        (
            f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}",
            [("access", FAKE_ACCESS_KEY), ("key", FAKE_SECRET_KEY, "access")],
        ),
        (
            f"{FAKE_ACCESS_KEY}{' ' * 255}{FAKE_SECRET_KEY}",
            [("access", FAKE_ACCESS_KEY), ("key", FAKE_SECRET_KEY, "access")],
        ),
        (
            f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET_KEY}",
            [("access", FAKE_ACCESS_KEY), ("key", FAKE_SECRET_KEY, "access")],
        ),
        (
            f"{FAKE_SECRET_KEY}{' ' * 256}{FAKE_ACCESS_KEY}",
            [("key", FAKE_SECRET_KEY, "access"), ("access", FAKE_ACCESS_KEY)],
        ),
        (f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}", [("access", FAKE_ACCESS_KEY)]),
        ("user=ann\n[other]\npassword=hunter2", []),
        (
            f"{FAKE_ACCESS_KEY} some/long/path/that/is/no/key/at/all",
            [("access", FAKE_ACCESS_KEY)],
        ),
        (f"https://example.test/commit/{HEX}", [("hex", HEX)]),
        (
            "user: ann\npwd: hunter2",
            [("account", "ann", "password"), ("password", "hunter2", "account")],
        ),
        (
            "login=ann token=twelve-chars",
            [("account", "ann", "assign", "password"), ("assign", "twelve-chars")],
        ),
        (
            "postgres://ann:pa55w@db.example.test:5432/x",
            [
                ("account", "ann", "password"),
                ("password", "pa55w", "account", "endpoint"),
                ("endpoint", "db.example.test:5432", "password"),
            ],
        ),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else len(value),
)
def test_weak_matches_require_complement_in_same_scope(text, expected):
    assert [
        (kind, text[start:end], *linked)
        for kind, start, end, linked in find_credentials(text)
    ] == expected


def test_assignment_span_starts_at_label(spark, tmp_path):
    make_corpus(spark, [make_doc(1, f'🧬 Token = "{HEX}"')]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    row = queries.secret_scan(spark, str(tmp_path)).first()
    expected_spans = "assign:2:27,hex:11:27"
    assert row[:6] == (
        1,
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )


def test_reach_limits_distance_between_linked_matches():
    texts = [
        f"{FAKE_ACCESS_KEY}{' ' * 255}{FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET_KEY}",
        f"{FAKE_SECRET_KEY}{' ' * 256}{FAKE_ACCESS_KEY}",
    ]
    kinds = [
        [finding.kind for finding in find_credentials(text, reach=256)]
        for text in texts
    ]
    assert kinds == [["access", "key"], ["access"], ["access"]]


def test_redacts_secret_key_after_long_session_token(spark):
    # This credentials block is fake.
    template = "[default]\naws_access_key_id = {}\naws_session_token = {}\naws_secret_access_key = {}"
    redacted_df = redact_secrets(
        make_corpus(
            spark,
            [
                make_doc(
                    1,
                    template.format(
                        FAKE_ACCESS_KEY, "MadeUpToken" * 80, FAKE_SECRET_KEY
                    ),
                )
            ],
        )
    )
    assert redacted_df.first().text == template.format(*["[REDACTED]"] * 3)


def test_redacts_all_spans_and_rescan_finds_no_secrets(spark):
    redacted_df = redact_secrets(
        make_corpus(
            spark,
            [
                make_doc(1, f'{FAKE_ACCESS_KEY} é {FAKE_SECRET_KEY}, token = "{HEX}".'),
                *EDGE_CASE_DOCS,
            ],
        )
    )
    assert row_multiset(redacted_df) == row_multiset(
        make_corpus(
            spark,
            [
                make_doc(1, '[REDACTED] é [REDACTED], token = "[REDACTED]".'),
                *EDGE_CASE_DOCS,
            ],
        )
    )
    assert scan_secrets(redacted_df).where("size(spans) > 0").isEmpty()


def test_empty_corpus_returns_no_rows(spark):
    assert scan_secrets(make_corpus(spark, [])).collect() == []
