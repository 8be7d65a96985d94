"""Decoders that each remove one encoding layer from segments of a text and map decoded spans to source offsets.

Decoded bytes are stored as Latin-1 strings (one character per byte), so any ASCII content stays readable.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import sys
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Form encoding uses + for spaces, but base64 also contains +, so only decode it next to an encoded = or :.
_URL_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\+(?:(?=%3[AaDd])|(?<=%3[AaDd]\+))")
_UNICODE_ESCAPE = re.compile(
    r"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"|&#[Xx]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});|\\(?P<itself>[\\/\"'])"
)

# Standard or URL-safe base64, long enough for the shortest secret (14 bytes). Full-length lines may wrap.
_BASE64_RUN = re.compile(
    r"(?<![\w+/-])[\w+/-]{19,}(?:(?<=[\w+/]{60})\r?\n[\w+/]+)*", re.ASCII
)
_LINE_END = re.compile(r"\r?\n")
_STANDARD_ALPHABET = str.maketrans("-_", "+/")

# Magic bytes of each compression format.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<zstd>\x28\xb5\x2f\xfd)"
    r"|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
)

# Zstandard accepts no output size limit, so feed it chunks that expand to a few megabytes at most.
_DECOMPRESS_CHUNK_BYTES = 128


class DecodedLayer(NamedTuple):
    """The ``text`` decoded from one layer of ``encoding``. ``locate`` maps its spans back to the source text."""

    encoding: str
    text: str
    locate: Callable[[int, int], Span]


def url_layers(text: str) -> Iterator[DecodedLayer]:
    """URL-decode each line that contains percent escapes."""
    if "%" in text:
        yield from _unescape_lines("url", _URL_ESCAPE, text)


def unicode_layers(text: str) -> Iterator[DecodedLayer]:
    """Unescape each line that contains backslash escapes or numeric character references."""
    if "\\" in text or "&#" in text or "%u" in text:
        yield from _unescape_lines("unicode", _UNICODE_ESCAPE, text)


def base64_layers(text: str) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, since it may be prefixed by unrelated characters."""
    for match in _BASE64_RUN.finditer(text):
        if "\n" in match[0]:
            yield _substitute_with_offsets(
                "wrapped", _LINE_END, lambda _: "", text, *match.span()
            )
            continue
        encoded = match[0].translate(_STANDARD_ALPHABET)
        for offset in range(4):
            n_bytes = (len(encoded) - offset) * 3 // 4
            data = binascii.a2b_base64(
                encoded[offset:] + "A" * ((offset - len(encoded)) % 4)
            )[:n_bytes]
            yield DecodedLayer(
                "base64",
                data.decode("latin-1"),
                partial(_base64_span, match.start() + offset),
            )


def decode_compressed_layers(
    text: str, get_byte_limit: Callable[[], int]
) -> Iterator[DecodedLayer]:
    """Decompress each embedded stream, stopping at corrupt data or once output exceeds ``get_byte_limit()``.

    Every decoded span maps back to the entire compressed stream.
    """
    position = 0
    while match := _COMPRESSION_MAGIC.search(text, position):
        content, end, reached_eof = _decompress(
            match.lastgroup, text, match.start(), get_byte_limit()
        )
        if content:
            yield DecodedLayer(
                match.lastgroup,
                content.decode("latin-1"),
                lambda *_, span=(match.start(), end): span,
            )
        position = end if reached_eof else match.end()


def _decompress(
    encoding: str, text: str, position: int, max_bytes: int
) -> tuple[bytearray, int, bool]:
    """Decompress the stream at ``position``. Return the content, the stop offset and whether EOF was reached."""
    decompressor = {
        "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
        "zlib": zlib.decompressobj,
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
        "bzip2": bz2.BZ2Decompressor,
        "xz": partial(lzma.LZMADecompressor, memlimit=2**27),
    }[encoding]()
    content = bytearray()
    while position < len(text) and not decompressor.eof and len(content) <= max_bytes:
        chunk = text[position : position + _DECOMPRESS_CHUNK_BYTES].encode(
            "latin-1", "replace"
        )
        position += len(chunk)
        max_length_args = () if encoding == "zstd" else (max_bytes + 1 - len(content),)
        try:
            content += decompressor.decompress(chunk, *max_length_args)
        except (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
            return content, position, False
    return content, position - len(decompressor.unused_data), decompressor.eof


def _base64_span(origin: int, start: int, end: int) -> Span:
    return origin + start * 4 // 3, origin + (end * 4 + 2) // 3


def _unescape_lines(
    encoding: str, escape: re.Pattern, text: str
) -> Iterator[DecodedLayer]:
    end = 0
    while match := escape.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        line_end = text.find("\n", match.end())
        end = len(text) if line_end < 0 else line_end
        yield _substitute_with_offsets(
            encoding, escape, _decode_escape, text, start, end
        )


def _decode_escape(escape: re.Match) -> str:
    if escape.lastindex is None:
        return " "
    if escape.lastgroup == "itself":
        return escape["itself"]
    code_point = int(
        escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16
    )
    return (
        chr(code_point) if code_point <= sys.maxunicode else "\N{REPLACEMENT CHARACTER}"
    )


def _substitute_with_offsets(
    encoding: str,
    pattern: re.Pattern,
    replace: Callable[[re.Match], str],
    text: str,
    start: int,
    end: int,
) -> DecodedLayer:
    """Replace each match in ``text[start:end]``, mapping offsets relative to the end of the preceding replacement."""
    segments = []
    decoded_offsets = [0]
    source_offsets = [start]
    for match in pattern.finditer(text, start, end):
        segments.append(text[source_offsets[-1] : match.start()] + replace(match))
        decoded_offsets.append(decoded_offsets[-1] + len(segments[-1]))
        source_offsets.append(match.end())

    def to_source_offset(position: int) -> int:
        segment_index = bisect_right(decoded_offsets, position) - 1
        return source_offsets[segment_index] + position - decoded_offsets[segment_index]

    return DecodedLayer(
        encoding,
        "".join(segments) + text[source_offsets[-1] : end],
        lambda span_start, span_end: (
            to_source_offset(span_start),
            to_source_offset(span_end),
        ),
    )
