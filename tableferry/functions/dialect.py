"""Lightweight rewrites that make SQL from the source catalog compatible with Spark. Spark does all the parsing."""

from __future__ import annotations

import re
from collections.abc import Callable

BACKTICKED_PATTERN = r"`(?:[^`]|``)+`"
IDENTIFIER_PATTERN = rf"(?:{BACKTICKED_PATTERN}|\w+)"

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_CHARSET_INTRODUCER_PATTERN = r"(?<!\w)_[a-z0-9]+"
_FLAGS = re.IGNORECASE | re.DOTALL


def bare_name(name: str) -> str:
    """Remove backtick quoting from an identifier."""
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def _compile_outside_quotes(pattern: str) -> re.Pattern[str]:
    return re.compile(
        f"(?P<found>{pattern})|{_STRING_PATTERN}|{BACKTICKED_PATTERN}", _FLAGS
    )


def find(pattern: str, text: str) -> list[re.Match[str]]:
    """Return the matches of ``pattern`` that start outside string literals and backtick-quoted identifiers."""
    return [
        match
        for match in _compile_outside_quotes(pattern).finditer(text)
        if match["found"] is not None
    ]


def replace_outside_quotes(
    pattern: str, replacement: Callable[[re.Match[str]], str], text: str
) -> str:
    """Replace the matches of ``pattern`` that start outside string literals and backtick-quoted identifiers."""
    return _compile_outside_quotes(pattern).sub(
        lambda match: match[0] if match["found"] is None else replacement(match), text
    )


def split(pattern: str, text: str) -> list[str]:
    """Split ``text`` on ``pattern`` and trim each part, ignoring matches inside quotes or parentheses."""
    parts, start, depth = [], 0, 0
    for match in find(f"[()]|{pattern}", text):
        if match[0] in ("(", ")"):
            depth += 1 if match[0] == "(" else -1
        elif depth == 0:
            parts.append(text[start : match.start()].strip())
            start = match.end()
    return [*parts, text[start:].strip()]


def whole_match(pattern: str, text: str) -> re.Match[str] | None:
    """Match ``pattern`` against all of ``text``, ignoring case and allowing ``.`` to match newlines."""
    return re.fullmatch(pattern, text, _FLAGS)


def to_spark_sql(text: str) -> str:
    """Strip comments, trailing semicolons and character set introducers from source SQL."""
    # MySQL 8 adds an extra level of backslash escaping to check clauses, detectable right after an introducer.
    if find(rf"{_CHARSET_INTRODUCER_PATTERN}\\'", text):
        text = re.sub(r"\\(['\\])", r"\1", text)
    return (
        replace_outside_quotes(
            rf"{_COMMENT_PATTERN}|{_CHARSET_INTRODUCER_PATTERN}(?=')",
            lambda _: " ",
            text,
        )
        .strip()
        .rstrip(";")
    )


def column_names(condition: str) -> set[str]:
    """Extract the backtick-quoted column names from a condition."""
    return {bare_name(match[0]) for match in find(BACKTICKED_PATTERN, condition)}


def find_unqualified_names(text: str) -> set[str]:
    """Return the lowercased words and backtick-quoted identifiers that are not preceded by a dot."""
    return {
        bare_name(match[0]).lower()
        for match in find(rf"(?<![\w.]){IDENTIFIER_PATTERN}", text)
    }
