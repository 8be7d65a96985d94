"""Chat template column expressions for rendering turns, escaping control strings and parsing rendered text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker
    or ``reserved`` string. Escaping is lossless and prevents injection of turns or tokenizer special tokens.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "A control string needs two or more characters, and no backslash."
            )
        markers = self._controls[:3]
        has_nested_markers = sum(
            marker in other for marker in markers for other in markers
        ) > len(markers)
        suffixes = tuple(
            marker[i:] for marker in markers for i in range(1, len(marker))
        )
        if has_nested_markers or any(marker.startswith(suffixes) for marker in markers):
            raise ValueError(
                "The markers must differ, and none may hold another or end as another begins."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        control_pattern = "|".join(map(_regex_quote, self._controls))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text. Inverse of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render a complete turn."""
        return F.concat(self.header(role), self.escape(text), F.lit(self.turn_end))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered turns into an array of structs with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.text_start, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(rendered, _regex_quote(self.turn_end)), ""),
            parse_turn,
        )


def _regex_quote(control: str) -> str:
    return rf"\Q{control}\E"
