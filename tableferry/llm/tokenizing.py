"""Tokenize text with a ``tokenizers`` vocabulary file, without adding special tokens.

A lowercasing tokenizer with an end-of-word suffix encodes a word the same way regardless of context. For these
tokenizers, each distinct word is encoded once per task and cached, which yields the same token IDs several times faster.
"""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tableferry.llm.batches import (
    decode_texts,
    flatten_binary_array,
    map_texts,
    sizes_to_offsets,
    split_words,
    translate_bytes,
)

BATCH_BYTES = 2**21

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256

_SPACE, _LETTER, _PUNCTUATION, _OTHER = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else (
            _LETTER if byte.isalpha() else _PUNCTUATION if byte in b".,;:!?" else _OTHER
        )
    )
    for byte in (bytes([value]) for value in range(256))
)

# Detects whether a tokenizer is sensitive to case, whitespace or trailing punctuation.
_PROBE_TEXT = " The the\tTHE,  end.\n\nIt's 12.5; déjà vu?! (Over). a.b "


class Encoder:
    """Encodes batches of texts within a task. The tokenizer is broadcast, so each executor receives it once."""

    def __init__(self, tokenizer: Broadcast):
        self._tokenizer = tokenizer
        self._words = self._ids_of_words = pa.array([], pa.large_binary())
        vocabulary = tokenizer.value.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        suffix = getattr(tokenizer.value.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.n_ids, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_PROBE_TEXT.encode()])
        self.by_words = bool(suffix) and np.array_equal(
            self._encode_words(probe)[0], self._ids(_PROBE_TEXT)
        )

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        if self.by_words:
            return self._encode_words(texts)
        ids = [self._ids(text) for text in decode_texts(texts)]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def count(self, texts: pa.BinaryArray) -> pa.Array:
        """Return the token count of each text."""
        return pa.array(np.diff(self.encode(texts)[1]))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.value.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode_words(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary_array(texts)
        byte_classes = translate_bytes(data, _BYTE_CLASSES)
        punctuation_splits = (
            np.flatnonzero(
                (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _PUNCTUATION)
            )
            + 1
        )
        words, word_offsets = split_words(
            data, offsets, byte_classes != _SPACE, punctuation_splits
        )
        encoded = words.dictionary_encode()
        ids, id_offsets = flatten_binary_array(
            self._recall(encoded.dictionary).take(encoded.indices)
        )
        return ids.view(np.uint32), id_offsets[word_offsets] // 4

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's packed token IDs, cached in arrays because they use far less memory than a dict."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words = self._ids_of_words = self._words[:0]
        # Building the hash table on the smaller side is cheaper. The extra last slot absorbs unmatched cache entries.
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        ] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        new_ids = (
            self._learn(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids_of_words = pa.concat_arrays([self._ids_of_words, *new_ids])
        return self._ids_of_words.take(cache_indices[:-1])

    def _learn(self, new_words: pa.Array) -> pa.Array:
        """Encode alphabetic words in one call, splitting at end-of-word tokens. Encode other words individually."""
        words = decode_texts(new_words)
        alphabetic_ids = iter(
            self._ids_of_each([word for word in words if word.isalpha()])
        )
        packed = [
            next(alphabetic_ids) if word.isalpha() else self._ids(word).tobytes()
            for word in words
        ]
        return pa.array(packed, pa.large_binary())

    def _ids_of_each(self, words: list[str]) -> list[bytes]:
        ids = self._ids(" ".join(words))
        end_offsets = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
        # Normalization expands a few letters into multiple pieces, so fall back to encoding each word separately.
        if len(end_offsets) != len(words):
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]


def load_encoder(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> Encoder:
    """Load an encoder from a vocabulary file in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    tokenizer = Tokenizer.from_file(
        str(Path(folder or os.environ["TOKENIZER_DIR"], file_name))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Encoder(spark.sparkContext.broadcast(tokenizer))


def token_count(text: Column | str, encoder: Encoder) -> Column:
    """Return the token count of the full text, or zero if it is null or empty."""
    return map_texts(text, encoder.count, "long", BATCH_BYTES)
