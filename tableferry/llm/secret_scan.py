"""Detects credentials in texts, including inside nested URL, Unicode, base64 and compressed encodings.

The scan is breadth-first from the original text. Each layer is scanned and its decodable content is queued, until
no new layers remain. Layers are deduplicated by content and source span to prevent cycles. Findings
are mapped back through their layers to offsets in the original text. The scan is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tableferry.llm.batches import decode_texts, map_texts
from tableferry.llm.decoders import (
    Span,
    base64_layers,
    decode_compressed_layers,
    unicode_layers,
    url_layers,
)

MAX_DECOMPRESSED_BYTES = 2**25

# Finding kind for a compressed stream that is too large to scan completely.
UNSCANNED = "unscanned"

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)


class Rule(NamedTuple):
    """Flags ``group`` of each leftmost, non-overlapping match as a secret if it has at least ``min_length`` characters.

    A finding spans only the secret. With ``whole_match`` it spans the full match, e.g. including the variable name.
    """

    kind: str
    pattern: re.Pattern
    min_length: int
    group: int = 0
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the spans of this rule's findings in ``text``, without decoding it."""
        for match in self.pattern.finditer(text):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span(0 if self.whole_match else self.group)


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

RULES = (
    Rule(
        "assign",
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        min_length=8,
        group=2,
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]+"), min_length=16),
    Rule("hex", re.compile("[0-9a-f]{32,}"), min_length=32),
)


class Finding(NamedTuple):
    """A secret's span in code points (end exclusive) and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


class _LayerOrigin(NamedTuple):
    """Records how a layer was decoded from its parent layer."""

    encoding: str
    locate: Callable[[int, int], Span]
    outer: _LayerOrigin | None


def find_secrets(
    text: Column | str,
    rules: Sequence[Rule] = RULES,
    max_unpacked_bytes: int = MAX_DECOMPRESSED_BYTES,
) -> Column:
    """Run ``scan`` on each full text and return an array of finding structs, empty for a null or empty text."""
    result_type = (
        "array<struct<kind string, start long, end long, layers array<string>>>"
    )
    return map_texts(text, partial(_scan_texts, rules, max_unpacked_bytes), result_type)


def _scan_texts(
    rules: Sequence[Rule], max_unpacked_bytes: int, texts: pa.BinaryArray
) -> pa.Array:
    return pa.array(
        [scan(text, rules, max_unpacked_bytes) for text in decode_texts(texts)],
        pa.list_(_FINDING_TYPE),
    )


def scan(
    text: str,
    rules: Sequence[Rule] = RULES,
    max_unpacked_bytes: int = MAX_DECOMPRESSED_BYTES,
) -> list[Finding]:
    """Return the secrets in one text, sorted by start offset, rule order and end offset.

    A plaintext secret has no layers. Findings are deduplicated by kind and span, keeping the one with fewest layers.
    Once a text has decompressed to ``max_unpacked_bytes``, its remaining streams are reported as ``UNSCANNED``, so a
    decompression bomb neither exhausts memory nor is reported as clean.
    """
    findings: dict[tuple, Finding] = {}
    for layer, origin, is_complete in _iter_layers(text, max_unpacked_bytes):
        spans = [] if is_complete else [(UNSCANNED, 0, len(layer))]
        spans += [(rule.kind, *span) for rule in rules for span in rule.spans(layer)]
        for kind, start, end in spans:
            finding = Finding(kind, *_map_to_original_span(origin, start, end))
            findings.setdefault(finding[:3], finding)
    kinds = [*(rule.kind for rule in rules), UNSCANNED]
    return sorted(
        findings.values(),
        key=lambda finding: (finding.start, kinds.index(finding.kind), finding.end),
    )


def _iter_layers(
    text: str, byte_budget: int
) -> Iterator[tuple[str, _LayerOrigin | None, bool]]:
    """Yield ``(layer, origin, is_complete)`` for the text and each distinct decoded layer, breadth-first."""
    worklist = deque([(text, None, True)])
    seen = set()
    while worklist:
        layer, origin, is_complete = worklist.popleft()
        yield layer, origin, is_complete
        decoded = (
            (inner, 0)
            for decode in (url_layers, unicode_layers, base64_layers)
            for inner in decode(layer)
        )
        # Compressed streams are binary, so they can only occur in a decoded layer.
        decompressed = (
            (inner, len(inner.text))
            for inner in decode_compressed_layers(
                layer if origin else "", lambda: byte_budget
            )
        )
        for inner, cost in chain(decoded, decompressed):
            inner_origin = _LayerOrigin(inner.encoding, inner.locate, origin)
            content_hash = xxhash.xxh3_128_intdigest(
                inner.text.encode(errors="surrogatepass")
            )
            dedup_key = (
                content_hash,
                *_map_to_original_span(inner_origin, 0, len(inner.text))[:2],
            )
            if dedup_key not in seen:
                seen.add(dedup_key)
                worklist.append((inner.text, inner_origin, cost <= byte_budget))
                byte_budget = max(byte_budget - cost, 0)


def _map_to_original_span(
    origin: _LayerOrigin | None, start: int, end: int
) -> tuple[int, int, tuple[str, ...]]:
    """Map a layer's span to the original text and return it with its encodings, outermost first."""
    encodings = []
    while origin:
        start, end = origin.locate(start, end)
        encodings.append(origin.encoding)
        origin = origin.outer
    return start, end, tuple(reversed(encodings))
