"""Tests for the pipeline, using a synthetic corpus with injected toxic terms, duplicates and benchmark passages."""

import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tableferry.execution import materialize, create_local_dataframe
from tableferry.llm.corpus import read_table
from tests.helpers import to_multiset, values
from tests.llm.helpers import prose, with_extra_columns

TOXIC_DOC_IDS = set(range(0, 300, 5))
DUPLICATE_DOC_IDS = {300, 301, 305}
CONTAMINATED_DOC_IDS = {302, 303}
N_DOCS = 306


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = prose(rng, 4)
    texts = [
        f"{prose(rng)} {'zorbix' if doc_id in TOXIC_DOC_IDS else ''} {prose(rng)}"
        for doc_id in range(300)
    ]
    texts[2] = prose(rng, 300)
    texts += [
        texts[1],
        f"{texts[2]} extra",
        f"{prose(rng)} {benchmark_text}",
        " ".join(benchmark_text.split()[3:13]),
        None,
        "",
    ]
    tables = {
        "documents": {
            "doc_id": range(N_DOCS),
            "text": texts,
            "lang": rng.choices(["en", "de", None], k=N_DOCS),
            "source": rng.choices(["src0", "src9", "src14", None], k=N_DOCS),
        },
        "labels": {
            "doc_id": range(250),
            "toxic": [int(doc_id in TOXIC_DOC_IDS) for doc_id in range(250)],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_exactly_the_expected_documents(spark, corpus):
    stage_dfs = [
        with_extra_columns(
            read_table(spark, corpus, "documents"),
            "score fingerprint n_hit path row start",
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    raw, *filtered, mixed, report = stage_dfs
    assert all(docs.dtypes == raw.dtypes for docs in [*filtered, mixed])

    remaining_ids = set(range(N_DOCS))
    for docs, dropped_ids in zip(
        filtered, [TOXIC_DOC_IDS, DUPLICATE_DOC_IDS, CONTAMINATED_DOC_IDS], strict=True
    ):
        remaining_ids -= dropped_ids
        assert sorted(values(docs, "doc_id")) == sorted(remaining_ids)
    assert set() < set(to_multiset(mixed)) < set(to_multiset(filtered[-1]))

    report_rows = report.orderBy("start").collect()
    assert [row.doc_id for row in report_rows] == sorted(values(mixed, "doc_id"))
    assert [row.start for row in report_rows] == list(
        accumulate((row.n_tokens for row in report_rows[:-1]), initial=0)
    )
    assert to_multiset(corpus_pipeline.run(spark, corpus)) == to_multiset(report_rows)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", [1, 1, 2, 3, 4, None]),
        ("near_duplicates", [1, 2, 4, None]),
        ("decontamination", [1, 1, 2, 3, 4, None]),
        ("mixing", [1, 1, 2, 2, 3, 3, 4]),
        ("token_files", [1, 1, 2, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus, name, expected):
    rows = [(1, "said twice", "en", "src9")] * 2 + [
        (2, None, None, None),
        (3, "", None, None),
    ]
    rows += [
        (4, prose(random.Random(1), 10_000), "de", "src14"),
        (None, "without an id", "en", "src9"),
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs = with_extra_columns(
        docs, "a.b draw cut epoch has_tokens found place"
    ).withColumn("tags", F.expr("map('a', 1)"))
    result = dict(corpus_pipeline.STAGES)[name](spark, materialize(docs), corpus)
    assert to_multiset(values(result, "doc_id")) == to_multiset(expected)
    assert name == "token_files" or result.dtypes == docs.dtypes


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, corpus, name):
    empty_df = materialize(read_table(spark, corpus, "documents").limit(0))
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus).collect() == []
