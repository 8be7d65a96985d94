"""Executor-side array helpers for size-bounded batching, flat byte buffers and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2**20

BatchFunction = Callable[[pa.BinaryArray], pa.Array]


def to_utf8(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    text: Column | str,
    batch_fn: BatchFunction,
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to batches of complete texts, encoded with ``to_utf8``.

    Each batch holds at most ``max_bytes`` or a single text, so memory use is independent of partition size.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch) for batch in slice_by_bytes(texts, max_bytes)]
        )

    return F.arrow_udf(apply, result_type)(to_utf8(text))


def slice_by_bytes(values: pa.BinaryArray, max_bytes: int) -> Iterator[pa.BinaryArray]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = flatten_binary_array(values)[1]
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield values[start:stop]
        start = stop


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_texts(texts: pa.BinaryArray) -> list[str]:
    """Decode texts as UTF-8, substituting replacement characters for invalid bytes."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    extra_boundaries: np.ndarray | None = None,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the words (runs of bytes selected by ``word_mask``) and each text's offsets into the word array.

    Words are also split at text boundaries and before each position in ``extra_boundaries``.
    """
    is_boundary = np.append(True, ~word_mask)
    is_boundary[offsets] = True
    if extra_boundaries is not None:
        is_boundary[extra_boundaries] = True
    is_word_start = is_boundary[:-1] & word_mask
    word_bytes = data[word_mask]
    words = build_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand group offsets into a group index for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate half-open integer ranges into one array."""
    offsets = sizes_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. On millions of integers, sorting is faster than ``np.unique``'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def slice_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever any of the non-null ``keys`` changes, yielding (key values, slice) pairs."""
    for batch in batches:
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        starts = np.flatnonzero(
            np.any([changes(column) for column in key_columns], axis=0)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield tuple(column[start].item() for column in key_columns), batch[
                start:stop
            ]
