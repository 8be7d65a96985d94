"""Detect benchmark passages in training documents using suffix arrays over the training text (Lee et al., 2022).

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches it for every
suffix of every benchmark item. Documents are never shuffled. The benchmark is streamed from shared storage in blocks,
so neither side has to fit in memory. Words are compared by value rather than by hash, so all matches are exact.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. Null and empty texts
have no words. Matches never cross a document or item boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tableferry.llm.batches import (
    slice_by_bytes,
    distinct,
    flatten_binary_array,
    map_texts,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    split_words,
    translate_bytes,
    to_utf8,
)
from tableferry.llm.files import SideInput, side_input
from tableferry.llm.suffix_array import SuffixSearch, SuffixArray

WINDOW_WORDS = 10

# Building a suffix array takes about 20 times the shard size in memory. Prefer larger shards for a large
# benchmark, since the whole benchmark is searched once per shard.
SHARD_BYTES = 2**22

_FINDINGS_TYPE = (
    "struct<n_words long, n_hit long, spans array<struct<start long, end long>>, item_ids array<{}>, "
    "longest_match_start long, longest_match_words long>"
)

# Translation table that lowercases word bytes and maps separator bytes to zero.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def _words(texts: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_binary_array(texts)
    normalized = translate_bytes(data, _WORD_BYTES)
    return split_words(normalized, offsets, normalized != 0)


class _TokenizedTexts:
    """Texts encoded as a single sequence of word ids, with a sentinel after each text."""

    def __init__(
        self,
        word_ids: np.ndarray,
        word_offsets: np.ndarray,
        sentinels: np.ndarray | int,
    ):
        self.symbols = np.insert(word_ids, word_offsets[1:], sentinels)
        self.offsets = word_offsets + np.arange(len(word_offsets))
        self.n_words = np.diff(word_offsets)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word index within that text."""
        text_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return text_idx, positions - self.offsets[text_idx]


class _Shard:
    """Tokenized training documents and their suffix array."""

    def __init__(self, texts: pa.BinaryArray):
        words, offsets = _words(texts)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        # A unique sentinel per document breaks any tie between suffixes at the document boundary.
        self.docs = _TokenizedTexts(
            encoded.indices.to_numpy(),
            offsets,
            len(self._vocabulary) + np.arange(len(texts)),
        )
        self.suffixes = SuffixArray(self.docs.symbols)

    def in_own_words(self, texts: pa.BinaryArray) -> _TokenizedTexts:
        """Encode texts with this shard's vocabulary. Sentinels and out-of-vocabulary words map to -1."""
        words, offsets = _words(texts)
        encoded = words.dictionary_encode()
        # It is cheaper to build the hash table on the smaller vocabulary. Unmatched words go to the extra last slot.
        word_ids = np.full(len(encoded.dictionary) + 1, -1, np.int32)
        dictionary_idx = (
            pc.index_in(self._vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
        )
        word_ids[dictionary_idx] = np.arange(len(dictionary_idx))
        return _TokenizedTexts(word_ids[encoded.indices.to_numpy()], offsets, -1)


def detect_contamination(
    text: Column | str,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Return a struct column describing each text's overlap with a benchmark of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``n_words`` is the
    text's word count, and ``n_hit`` counts the words covered by a matching window. ``spans`` holds the runs of covered
    words as ``start`` and exclusive ``end``. ``item_ids`` lists the distinct ids of matching items in ascending order.
    Items with a null id count towards hits but are not listed. An empty benchmark produces no hits.

    The longest match is the longest passage, at least one window long, that the text shares with a single item. Ties
    go to the earliest match. If there is no match, its start is null and its length is 0.
    """
    id_type = benchmark.select("item_id").schema[0].dataType
    scan_fn = partial(
        _scan_shard,
        _benchmark_side_input(benchmark),
        to_arrow_type(id_type),
        window_words,
    )
    return map_texts(
        text, scan_fn, _FINDINGS_TYPE.format(id_type.simpleString()), shard_bytes
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the ``detect_contamination`` fields for every row, including duplicates."""
    findings_df = docs.select(
        "doc_id", detect_contamination("text", benchmark, window_words).alias("found")
    )
    return findings_df.select("doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns."""
    return docs.where(
        detect_contamination("text", benchmark, window_words)["n_hit"] == 0
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the longest exact corpus match of at least ``min_words`` for each suffix of each benchmark item.

    The suffix starts at word ``item_word`` of ``item_id``, and its match of ``n_words`` starts at word ``doc_word`` of
    ``doc_id``, both zero-based. Ties go to the smallest ``doc_id``, then to the earliest word. Documents with a null
    id are ignored, and items that share an id are aggregated together. If either input is empty, so is the result.
    """
    docs_df = docs.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    ).where("doc_id IS NOT NULL")
    id_type = benchmark.select("item_id").dtypes[0][1]
    search_fn = partial(
        _find_longest_in_shards,
        _benchmark_side_input(benchmark),
        max(min_words, 1),
        shard_bytes,
    )
    matches_df = docs_df.mapInArrow(
        search_fn,
        f"item_id {id_type}, item_word long, n_words long, doc_id long, doc_word long",
    )
    longest_df = matches_df.groupBy("item_id", "item_word").agg(
        F.expr("min(struct(-n_words, doc_id, doc_word, n_words)) AS best")
    )
    return longest_df.select(
        "item_id", "item_word", "best.n_words", "best.doc_id", "best.doc_word"
    )


def _benchmark_side_input(benchmark: DataFrame) -> SideInput:
    return side_input(
        benchmark.select("item_id", to_utf8("text").alias("text")).distinct()
    )


def _scan_shard(
    benchmark: SideInput, id_type: pa.DataType, window_words: int, texts: pa.BinaryArray
) -> pa.Array:
    shard = _Shard(texts)
    # Length in words of the longest match starting at each position, or zero if no window matches there.
    match_lengths = np.zeros(len(shard.docs.symbols), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for block in benchmark.blocks():
        items = shard.in_own_words(block["text"])
        search = shard.suffixes.search(items.symbols)
        for ranks, width, ids in _occurrences(
            search, items, block["item_id"], window_words
        ):
            starts = shard.suffixes.order[ranks]
            match_lengths[starts] = np.maximum(match_lengths[starts], width)
            for doc_idx in distinct(shard.docs.locate(starts)[0]).tolist():
                item_ids[doc_idx] |= ids
        starts = np.flatnonzero(match_lengths >= window_words)
        match_lengths[starts] = np.maximum(
            match_lengths[starts], search.longest_from(starts)
        )
    return _build_findings(
        shard.docs,
        match_lengths,
        pa.array([sorted(ids - {None}) for ids in item_ids], pa.list_(id_type)),
    )


def _build_findings(
    docs: _TokenizedTexts, match_lengths: np.ndarray, item_ids: pa.Array
) -> pa.Array:
    positions = np.arange(len(match_lengths))
    doc_starts = docs.offsets[:-1]
    is_hit = np.maximum.accumulate(positions + match_lengths) > positions
    doc_idx, span_bounds = docs.locate(np.flatnonzero(np.diff(is_hit, prepend=False)))
    spans = pa.StructArray.from_arrays(
        [span_bounds[::2], span_bounds[1::2]], ["start", "end"]
    )
    # Pack the length and the reversed position into one key so that ties go to the earliest match.
    longest, from_end = np.divmod(
        np.maximum.reduceat(
            match_lengths * len(match_lengths) + positions[::-1], doc_starts
        ),
        len(match_lengths),
    )
    fields = {
        "n_words": docs.n_words,
        "n_hit": np.diff(sizes_to_offsets(is_hit)[docs.offsets]),
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(doc_idx[::2], np.arange(len(docs.offsets))), spans
        ),
        "item_ids": item_ids,
        "longest_match_start": pa.array(
            positions[-1] - from_end - doc_starts, mask=longest == 0
        ),
        "longest_match_words": longest,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _occurrences(
    search: SuffixSearch, items: _TokenizedTexts, item_ids: pa.Array, window_words: int
) -> Iterator[tuple[np.ndarray, int, set]]:
    """Yield the ranks of suffixes that start with a window, grouped by window width and matching item ids.

    Identical windows share a suffix array range, which is expanded only once however many items contain them.
    """
    item_idx = offsets_to_group_ids(items.offsets)
    widths = np.minimum(items.n_words, window_words)[item_idx]
    matches = search.longest(widths)
    full_match_idx = np.flatnonzero((matches.length == widths) & (widths > 0))

    ids_by_window: dict[tuple, set] = {}
    windows = zip(*(field[full_match_idx].tolist() for field in matches), strict=True)
    for window, item_id in zip(
        windows, item_ids.take(item_idx[full_match_idx]).to_pylist(), strict=True
    ):
        ids_by_window.setdefault(window, set()).add(item_id)
    bounds_by_group: dict[tuple, list] = {}
    for (width, *bounds), ids in ids_by_window.items():
        bounds_by_group.setdefault((width, frozenset(ids)), []).append(bounds)
    for (width, ids), bounds in bounds_by_group.items():
        yield concat_ranges(*np.transpose(bounds)), width, ids


def _find_longest_in_shards(
    benchmark: SideInput,
    min_words: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Sort by id so that taking the first position of a match breaks ties by the smallest doc_id.
        sorted_batch = batch.sort_by("doc_id")
        row_offset = 0
        for texts in slice_by_bytes(sorted_batch["text"], shard_bytes):
            shard = _Shard(texts)
            for block in benchmark.blocks():
                items = shard.in_own_words(block["text"])
                matches = shard.suffixes.search(items.symbols).longest()
                starts = np.flatnonzero(matches.length >= min_words)
                item_idx, item_word = items.locate(starts)
                doc_idx, doc_word = shard.docs.locate(
                    _min_positions(
                        shard.suffixes, matches.low[starts], matches.high[starts]
                    )
                )
                ids = block["item_id"].take(item_idx), sorted_batch["doc_id"].take(
                    row_offset + doc_idx
                )
                columns = [ids[0], item_word, matches.length[starts], ids[1], doc_word]
                yield pa.record_batch(
                    columns, ["item_id", "item_word", "n_words", "doc_id", "doc_word"]
                )
            row_offset += len(texts)


def _min_positions(
    suffixes: SuffixArray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the smallest text position in each suffix array range."""
    bounds, inverse = np.unique(
        np.stack([low, high], axis=1), axis=0, return_inverse=True
    )
    return np.array(
        [suffixes.order[start:stop].min() for start, stop in bounds], np.int64
    )[inverse.ravel()]
