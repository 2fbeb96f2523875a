"""Tests for secret scanning and redaction. All credentials here are fake and grant no access."""

import hashlib
import random
import re

from platelens.llm import queries
from platelens.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpus import documents
from tests.support import collect_tuples

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET = "madeUp/Value0" * 3

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
STRONG_SECRET_PATTERNS = [
    ("assign", rf"""(?i)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 12),
    ("access", r"()(AKIA[A-Z0-9]+)", 18),
    ("hex", r"()([0-9a-f]+)", 16),
]

# Maps each input text to its expected findings as (kind, matched text, linked) tuples.
LINKING_CASES = {
    "user=bob": [],
    "pwd: hunter2": [],
    f"the word {FAKE_SECRET} alone": [],
    "user=bob at https://db.example.com/": [],
    "user=bob pwd: hunter2": [("login", "bob", True), ("passphrase", "hunter2", True)],
    "user=bob\n \npwd: hunter2": [],
    "user=bob\r\n[other]\r\npwd: hunter2": [],
    "user=bob"
    + " " * 252
    + "pwd=1234": [("login", "bob", True), ("passphrase", "1234", True)],
    "user=bob" + " " * 253 + "pwd=1234": [],
    f"🍜 {FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY, True),
        ("opaque", FAKE_SECRET, True),
    ],
    f"{FAKE_ACCESS_KEY}\n---\n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY, False)],
    "host: db.example.com:5432 token=notARealToken": [
        ("host", "db.example.com:5432", True),
        ("assign", "token=notARealToken", True),
    ],
    "postgres://bob:pw@db.example.com/shop": [
        ("url_login", "bob", True),
        ("url_password", "pw", True),
        ("url", "db.example.com/shop", True),
    ],
}


def find_strong_spans(text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(
            STRONG_SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[2]) >= min_length
    )
    return [span for *_, span in spans]


def test_strong_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_KEY",
        "paſſwd",
        "toKen",
        " = ",
        ":",
        '"',
        "AKIA",
        "A1" * 7,
        "é🍜",
    ]
    parts += ["c0ffee", "0123456789", "secret=", "\n", " ", "user=bob "]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(800)]
    texts += [None, "", "x" * 2_000_000 + FAKE_ACCESS_KEY]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    rows = sorted(collect_tuples(queries.secret_spans(spark, str(tmp_path))))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        expected, kinds = find_strong_spans(text), [
            kind for kind, *_ in STRONG_SECRET_PATTERNS
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in kinds
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.split(":")[0] in kinds
        ] == expected


def test_weak_matches_require_complementary_match_in_scope(spark):
    scanned_df = scan_secrets(
        documents(spark, [(None, text) for text in LINKING_CASES])
    )
    assert LINKING_CASES == {
        text: [(f["kind"], text[f["start"] : f["end"]], f["linked"]) for f in findings]
        for text, findings in collect_tuples(scanned_df, "text", "findings")
    }


def test_redaction_masks_only_secret_values(spark):
    rows = [
        (1, f'a token = "{"ab12" * 6}", {FAKE_ACCESS_KEY}.'),
        (2, None),
        (3, ""),
        (4, "ok"),
        (4, "ok"),
    ]
    input_df = documents(spark, rows)
    redacted_df = redact_secrets(input_df, mask="#").orderBy("doc_id")
    assert redacted_df.columns == input_df.columns
    assert collect_tuples(redacted_df, "doc_id", "text") == [
        (1, 'a token = "#", #.'),
        *rows[1:],
    ]
    assert collect_tuples(scan_secrets(documents(spark, []))) == []
