import random
import re
from itertools import groupby, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.execution import create_local_dataframe
from tableferry.llm import files
from tableferry.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tableferry.llm.suffix_array import SuffixArray
from tests.helpers import to_multiset, values
from tests.llm.helpers import (
    assert_matches_corpus_sql,
    documents,
    with_extra_columns,
    words,
)


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def common(left, right):
    return len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(left, right, strict=False)))
    )


def reference_findings(text, items, window):
    doc_words = reference_words(text)
    hit_positions = set()
    item_ids = set()
    longest = (None, 0)
    for start in range(len(doc_words)):
        for item_id, item_words in (
            (item_id, reference_words(item_text)) for item_id, item_text in items
        ):
            length = max(
                (
                    common(doc_words[start:], item_words[i:])
                    for i in range(len(item_words))
                ),
                default=0,
            )
            if length >= min(len(item_words), window) > 0:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
                longest = max(longest, (start, length), key=lambda match: match[1])
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(doc_words)), hit_positions.__contains__)
        if is_hit
    ]
    return (
        len(doc_words),
        len(hit_positions),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(item_ids - {None}),
        *longest,
    )


def make_repetitive_texts(seed, count, max_words):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aabc", k=rng.randint(0, max_words))) for _ in range(count)
    ]


@given(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(-1, 3), max_size=40)
)
@settings(deadline=None, max_examples=300)
def test_suffix_array_search_matches_brute_force(corpus, query):
    corpus, query = [*corpus, 9], [*query, *corpus[:20], -1]
    suffix_array = SuffixArray(np.array(corpus))
    assert suffix_array.order.tolist() == sorted(
        range(len(corpus)), key=lambda start: corpus[start:]
    )
    lengths = np.array(
        [
            [common(query[i:], corpus[j:]) for j in range(len(corpus))]
            for i in range(len(query))
        ]
    )
    search = suffix_array.search(np.array(query))
    for row, length, low, high in zip(lengths, *search.longest(), strict=True):
        assert length == row.max()
        assert (
            sorted(suffix_array.order[low:high])
            == np.flatnonzero(row == length).tolist()
        )
    assert (
        search.longest_from(np.arange(len(corpus))).tolist()
        == lengths.max(axis=0).tolist()
    )


@pytest.mark.parametrize("shard_bytes", [150, 2**22])
def test_detection_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    texts = make_repetitive_texts(0, 60, 40)
    items = [
        (i % 7, text)
        for i, text in enumerate(make_repetitive_texts(1, 12, 14))
        if len(text) > 6
    ]
    findings_col = detect_contamination("text", benchmark(spark, items), 6, shard_bytes)
    result = (
        documents(spark, texts)
        .select("doc_id", findings_col.alias("found"))
        .select("doc_id", "found.*")
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, *reference_findings(text, items, 6))
        for doc_id, text in enumerate(texts)
    )


def test_handles_benchmark_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(files, "_BLOCK_BYTES", 1)
    items = [(i, " ".join(words(random.Random(i), 10 + i % 50))) for i in range(700)]
    docs = documents(spark, [" | ".join(f"gap {text}" for _, text in items)])
    (result,) = find_contamination(docs, benchmark(spark, items)).collect()
    assert (
        result.n_words - result.n_hit,
        result.item_ids,
        result.longest_match_words,
    ) == (700, list(range(700)), 59)


def test_finds_longest_match_per_benchmark_suffix_across_shards(spark):
    texts = make_repetitive_texts(2, 40, 30)
    items = list(enumerate(make_repetitive_texts(3, 6, 20)))
    suffixes = [
        (doc_id, i, text.split()[i:])
        for doc_id, text in enumerate(texts)
        for i in range(len(text.split()))
    ]
    expected = []
    for item_id, item_text in items:
        for start in range(len(item_text.split())):
            matches = (
                (common(item_text.split()[start:], suffix), *location)
                for *location, suffix in suffixes
            )
            expected.append((item_id, start, *max(matches, key=lambda match: match[0])))
    result = find_longest_matches(
        documents(spark, texts), benchmark(spark, items), min_words=3, shard_bytes=200
    )
    assert to_multiset(result) == to_multiset(
        match for match in expected if match[2] >= 3
    )


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, "..."),
        (3, "Ärger, im-Büro"),
        (3, "Ärger, im-Büro"),
        (None, "no id"),
        (4, "end start"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "Ärger IM_büro!"),
        (3, "Ärger IM_büro!"),
        (4, "ärger im büro"),
        (None, "No ID"),
    ]
    rows += [(5, "the end"), (6, "start again")]
    docs = with_extra_columns(
        documents(spark, rows, partitions=1), "found n_hit n_words item_id spans"
    )
    benchmark_df = with_extra_columns(benchmark(spark, items), "doc_id found")
    expected = [(doc_id, *reference_findings(text, items, 10)) for doc_id, text in rows]
    assert to_multiset(find_contamination(docs, benchmark_df)) == to_multiset(expected)
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(
        docs.where("doc_id <> 3")
    )
    assert to_multiset(
        find_longest_matches(docs, benchmark_df, min_words=3)
    ) == to_multiset([(3, 0, 3, 3, 0)])


def test_handles_long_run_of_repeated_word(spark):
    docs = documents(spark, ["start " + "la " * 300_000 + "end"])
    (result,) = find_contamination(
        docs, benchmark(spark, [(1, "la " * 5000 + "end")])
    ).collect()
    assert result == (0, 300_002, 300_001, [(1, 300_002)], [1], 295_001, 5001)


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["some words"])
    items = benchmark(spark, [(1, "some words")])
    assert find_contamination(docs, items.limit(0)).collect() == [
        (0, 2, 0, [], [], None, 0)
    ]
    assert find_contamination(docs.limit(0), items).collect() == []
    assert find_longest_matches(docs.limit(0), items, 1).collect() == []
    assert find_longest_matches(docs, items.limit(0), 1).collect() == []
