"""Extract per-line character and word features that apply to any space-delimited language."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.batches import (
    build_binary_array,
    changes,
    distinct,
    flatten_binary_array,
    offsets_to_group_ids,
    split_words,
    translate_bytes,
)

_SYMBOL, _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _WIDE, _CONTINUATION = range(9)

# A non-ASCII character is a UTF-8 lead byte (_WIDE) plus continuation bytes. Unlisted bytes are classed as symbols.
_BYTES_BY_CLASS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _SPACE: string.whitespace.encode(),
    _STOP: b".!?",
    _PAUSE: b",;:'\"()-",
    _WIDE: range(0xC0, 0x100),
    _CONTINUATION: range(0x80, 0xC0),
}
_BYTE_CLASSES = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _SYMBOL,
    )
    for byte in range(256)
)

_SHORT_WORD_BYTES = 3

# Column order of the feature matrix. Each feature ranges from 0 to about 1.
FEATURE_NAMES = (
    "constant",
    "length",
    "is_blank",
    "letters",
    "capitals",
    "digits",
    "symbols",
    "spaces",
    "stops",
    "pauses",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "begins_with_capital",
    "ends_with_stop",
    "repeats_a_line",
)


class LineFeatures(NamedTuple):
    """Per-line ``features`` and character ``lengths``, with the ``offsets`` that delimit each text's lines."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.BinaryArray) -> LineFeatures:
    """Split texts on line feeds and compute features for each line. An empty text counts as one empty line."""
    lines = pc.split_pattern(texts, b"\n")
    line_offsets = lines.offsets.to_numpy().astype(np.int64)
    data, offsets = flatten_binary_array(lines.flatten())
    n_lines = len(offsets) - 1
    n_classes = _CONTINUATION + 1

    classes = translate_bytes(data, _BYTE_CLASSES)
    counts = (
        np.bincount(
            offsets_to_group_ids(offsets) * n_classes + classes,
            minlength=n_lines * n_classes,
        )
        .reshape(-1, n_classes)
        .T
    )
    lengths = counts[:_CONTINUATION].sum(axis=0)
    ratios = counts / np.maximum(lengths, 1)
    boundary_classes = np.where(
        lengths > 0,
        np.append(classes, np.uint8(_SPACE))[[offsets[:-1], offsets[1:] - 1]],
        _SPACE,
    )
    columns = {
        "constant": np.ones(n_lines),
        "length": np.log1p(lengths) / 8,
        "is_blank": lengths == counts[_SPACE],
        "letters": ratios[_LOWER] + ratios[_UPPER] + ratios[_WIDE],
        # The square root spreads out small ratios, which are the most informative.
        "capitals": np.sqrt(ratios[_UPPER]),
        "digits": np.sqrt(ratios[_DIGIT]),
        "symbols": np.sqrt(ratios[_SYMBOL]),
        "spaces": np.sqrt(ratios[_SPACE]),
        "stops": np.sqrt(ratios[_STOP]),
        "pauses": np.sqrt(ratios[_PAUSE]),
        **_word_ratios(*split_words(data, offsets, classes != _SPACE)),
        "begins_with_capital": np.isin(boundary_classes[0], (_UPPER, _WIDE)),
        "ends_with_stop": boundary_classes[1] == _STOP,
        "repeats_a_line": _flag_duplicate_lines(
            build_binary_array(data, offsets), line_offsets
        )
        & (lengths > 0),
    }
    return LineFeatures(
        np.stack([columns[name] for name in FEATURE_NAMES], axis=1, dtype=np.float32),
        lengths,
        line_offsets,
    )


def _word_ratios(words: pa.Array, offsets: np.ndarray) -> dict[str, np.ndarray]:
    line_idx = offsets_to_group_ids(offsets)
    n_words = np.diff(offsets)
    line_word_keys = line_idx << 32 | words.dictionary_encode().indices.to_numpy()
    counts = {
        "short_words": np.bincount(
            line_idx,
            pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES,
            len(n_words),
        ),
        "stuttered_words": np.bincount(
            line_idx, ~changes(line_word_keys), len(n_words)
        ),
        "repeated_words": n_words
        - np.bincount(distinct(line_word_keys) >> 32, minlength=len(n_words)),
    }
    return {name: count / np.maximum(n_words, 1) for name, count in counts.items()}


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    text_line_keys = (
        offsets_to_group_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(text_line_keys, return_index=True)[1]] = False
    return is_duplicate
