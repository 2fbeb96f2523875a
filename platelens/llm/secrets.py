"""Detect and redact credentials, including multi-part credentials.

A credential has up to three parts: an access *identifier*, a *secret* and an *endpoint*. Strong
patterns are always reported. Weak ones, such as a user name, a short password or a URL, are
common in harmless text. They are reported only if an interval join finds the complementary part
nearby and in the same scope: a secret for an identifier or endpoint, and either of those for a
secret. A scope ends at a blank line, a ``[section]`` header or a ``---`` line.

Scopes never span documents, so the join runs within each row and needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.llm.blocks import map_blocks
from platelens.llm.documents import text_or_empty

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 256


class _Rule(NamedTuple):
    """A detection rule whose pattern captures the value in its last group.

    ``cues`` is a prefilter: the rule only runs on texts containing one of these substrings.
    """

    kind: str
    role: str
    is_strong: bool
    least_length: int
    pattern: str
    cues: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_RULES = (
    _Rule(
        "assign",
        SECRET,
        True,
        12,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        (":", "="),
    ),
    _Rule("access", IDENTIFIER, True, 18, r"(AKIA[A-Z0-9]+)"),
    _Rule("hex", SECRET, True, 16, r"([0-9a-f]{16,})"),
    _Rule(
        "login",
        IDENTIFIER,
        False,
        2,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|account|key|app)_?id)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        (":", "="),
    ),
    _Rule(
        "url_login",
        IDENTIFIER,
        False,
        1,
        r"(?<=://)([^\s:/@]+)(?=:[^\s/@]+@)",
        ("://",),
    ),
    _Rule(
        "passphrase",
        SECRET,
        False,
        4,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api)?key)"
        rf"""{_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        (":", "="),
    ),
    _Rule(
        "url_password", SECRET, False, 1, r"(?<=://)[^\s:/@]*:([^\s/@]+)(?=@)", ("://",)
    ),
    _Rule(
        "opaque",
        SECRET,
        False,
        20,
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])([\w+/-]+=*)",
        tuple("0123456789"),
    ),
    _Rule("url", ENDPOINT, False, 3, r"""://(?:[^\s/@]*@)?([^\s"'<>,;?]+)"""),
    _Rule(
        "host",
        ENDPOINT,
        False,
        3,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?)(?!://)",
        (":", "="),
    ),
)

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, role: string, linked: boolean>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int32",
        "end": "int32",
        "role": "string",
        "linked": "bool",
    }
)


class _RuleMatch(NamedTuple):
    start: int
    order: int
    end: int
    value_start: int
    rule: _Rule


def scan_secrets(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Add or replace the ``findings`` column, an array of matches sorted by start offset.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``role``,
    and a ``linked`` flag that is set if a complementary part is within ``max_distance`` characters.
    The strong kinds ``assign``, ``access`` and ``hex`` span their full match and sort in that order
    when they share a start offset. Weak kinds span only their value.

    Each row is scanned independently and in full. Null or empty text has no findings.
    """

    def scan_block(texts: pa.Array) -> pa.Array:
        findings = [
            [
                (match.rule.kind, match.start, match.end, match.rule.role, is_linked)
                for match, is_linked in _iter_findings(text, max_distance)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

    return documents.withColumn(
        "findings", map_blocks(scan_block, _FINDINGS_SCHEMA, text_or_empty())
    )


def redact_secrets(
    documents: DataFrame,
    mask: str = "[REDACTED]",
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each finding's value in ``text`` with ``mask``, merging overlapping values.

    The key in an assignment is preserved, as are all rows, all other columns and null texts.
    """

    def redact_text(text: str) -> str:
        segments, cursor = [], 0
        for start, end in sorted(
            (m.value_start, m.end) for m, _ in _iter_findings(text, max_distance)
        ):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    def redact_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact_text(text) for text in texts.to_pylist()], pa.string()
        )

    return documents.withColumn(
        "text", map_blocks(redact_block, "string", F.col("text"))
    )


def _iter_findings(text: str, max_distance: int) -> Iterator[tuple[_RuleMatch, bool]]:
    """Yield ``(match, is_linked)`` for every strong match and every linked weak match."""
    candidates = _find_candidates(text)
    if not candidates:
        return
    separators = re.finditer(r"\n[ \t]*+(?:\[[^\]\n]*\]|---)?[ \t\r]*(?=\n)", text)
    scope_boundaries = [separator.start() for separator in separators]
    for _, group in groupby(
        candidates, lambda match: bisect_right(scope_boundaries, match.start)
    ):
        scope_matches = list(group)
        secret_bounds = _match_boundaries(
            [match for match in scope_matches if match.rule.role == SECRET]
        )
        non_secret_bounds = _match_boundaries(
            [match for match in scope_matches if match.rule.role != SECRET]
        )
        for match in scope_matches:
            starts, ends = (
                non_secret_bounds if match.rule.role == SECRET else secret_bounds
            )
            has_link_after = _any_between(starts, match.end, match.end + max_distance)
            is_linked = has_link_after or _any_between(
                ends, match.start - max_distance, match.start
            )
            if is_linked or match.rule.is_strong:
                yield match, is_linked


def _find_candidates(text: str) -> list[_RuleMatch]:
    """Return all rule matches sorted by start. Weak rules skip values an earlier rule matched."""
    candidates, seen_value_starts = [], set()
    for rule_index, rule in enumerate(_RULES):
        if not any(cue in text for cue in rule.cues):
            continue
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value_start, end = match.span(match.re.groups)
            if end - value_start >= rule.least_length and (
                rule.is_strong or value_start not in seen_value_starts
            ):
                start = match.start() if rule.is_strong else value_start
                candidates.append(_RuleMatch(start, rule_index, end, value_start, rule))
                seen_value_starts.add(value_start)
    return sorted(candidates)


def _match_boundaries(matches: list[_RuleMatch]) -> tuple[list[int], list[int]]:
    return [match.start for match in matches], sorted(match.end for match in matches)


def _any_between(sorted_values: list[int], low: int, high: int) -> bool:
    return bisect_left(sorted_values, low) < bisect_right(sorted_values, high)
