import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm import token_store
from tableferry.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter, to_planes
from tableferry.llm.token_store import read_tokens, write_tokens
from tableferry.llm.tokenizing import load_encoder, token_count
from tests.helpers import to_multiset, values
from tests.llm.helpers import documents, fail_first_attempt, prose, with_extra_columns

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def reference_encoder(file_name):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file_name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def plain_ids():
    return reference_encoder(WORD_VOCABULARY)


@pytest.fixture(scope="module")
def encoder(spark):
    return load_encoder(spark, WORD_VOCABULARY)


def stream(rows, encode):
    offset = 0
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 1], "<u4")
        yield doc_id, offset, token_ids.tobytes()
        offset += len(token_ids)


def serialize_token_planes(token_ids, layout, max_token_id):
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout, max_token_id)
    writer.add(
        pa.array([7]), np.array([len(token_ids)]), np.array(token_ids, np.uint32)
    )
    writer.finish()
    return sink.getvalue().to_pybytes()


EDGE_CASE_FRAGMENTS = [
    "'s",
    ",!",
    "ΑΣ",
    "<|endoftext|>",
    *" \n\x1c\x85\xa0'.aZİǅ7\u0301",
]


@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    token_ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    assert encoder.by_words
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(plain_ids, texts))


@pytest.mark.parametrize(
    ("file_name", "layout"),
    [
        (WORD_VOCABULARY, PlaneLayout()),
        (BYTE_VOCABULARY, PlaneLayout(1, block_ids=1000)),
    ],
)
def test_edge_case_rows_are_stored_in_order_across_files(
    spark, tmp_path, file_name, layout
):
    rng = random.Random(0)
    rows = [(-5, None), (0, ""), (1, "a"), (1, "a"), (1, "b  B"), (2, prose(rng, 3000))]
    rows += [(doc_id, prose(rng)) for doc_id in range(3, 40)] + [
        (2**62, "é𝄞"),
        (None, "no id"),
    ]
    docs_df = with_extra_columns(
        documents(spark, rng.sample(rows, len(rows))), "start ids file_no n_tokens"
    )
    manifest_df = write_tokens(
        docs_df, str(tmp_path), load_encoder(spark, file_name), 1, layout, n_files=4
    )
    assert manifest_df.count() == 4
    assert to_multiset(read_tokens(spark, str(tmp_path))) == to_multiset(
        stream(rows, reference_encoder(file_name))
    )


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    token_ids = np.array([0x0102, 0x0304, 0x0001])
    assert [plane.tolist() for plane in to_planes(token_ids, 8, 2)] == [
        [2, 4, 1],
        [1, 3, 0],
    ]
    assert [plane.tolist() for plane in to_planes(token_ids, 1, 3)] == [
        [0b00100000],
        [0b10000000],
        [0b01000000],
    ]


@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1),
    st.sampled_from([1, 8]),
    st.integers(1, 20),
    st.data(),
)
@settings(deadline=None)
def test_reads_arbitrary_token_ranges(token_ids, plane_bits, ids_per_block, data):
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_planes(
                token_ids, PlaneLayout(plane_bits, ids_per_block), max(token_ids)
            )
        )
    )
    start, stop = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert reader.ids(start, stop).tolist() == token_ids[start:stop]


def test_detects_corruption_and_reads_intact_blocks():
    file_bytes = bytearray(
        serialize_token_planes(range(4000), PlaneLayout(block_ids=1000), 4000)
    )
    assert len(file_bytes) < 2000
    file_bytes[40] ^= 0xFF
    reader = PlaneReader(pa.BufferReader(file_bytes))
    assert reader.ids(1000, 4000).tolist() == list(range(1000, 4000))
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 10)
    with pytest.raises(ValueError, match="no whole file"):
        PlaneReader(pa.BufferReader(file_bytes[:-1]))


def test_ignores_file_from_failed_task_attempt(
    spark, tmp_path, encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(
        token_store, "_write_file", fail_first_attempt(token_store._write_file)
    )
    rows = [(1, "one"), (2, "two")]
    write_tokens(documents(spark, rows), str(tmp_path), encoder, 1, n_files=1)
    assert len(list(tmp_path.glob("*.planes"))) == 2
    assert to_multiset(read_tokens(spark, str(tmp_path))) == to_multiset(
        stream(rows, plain_ids)
    )


def test_token_count_matches_reference(spark, encoder, plain_ids):
    texts = [None, "", "Two words", "it's 12.5"]
    counts_df = (
        documents(spark, texts)
        .withColumn("n", token_count("text", encoder))
        .orderBy("doc_id")
    )
    assert values(counts_df, "n") == [len(plain_ids(text)) for text in texts]


def test_empty_input_writes_no_token_files(spark, tmp_path, encoder):
    assert write_tokens(documents(spark, []), str(tmp_path), encoder, 1).collect() == []
    assert read_tokens(spark, str(tmp_path)).collect() == []
