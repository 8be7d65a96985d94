"""Convert raw documents into token files for training: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its output is materialized
to shared storage before the next stage starts, so losing an executor only recomputes work from one stage.

Every stage treats null text as empty, reads text without truncation, and returns an empty result for empty input. All
stages except the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import materialize, new_scratch_path
from tableferry.llm import settings
from tableferry.llm.corpus import read_table, read_training_labels
from tableferry.llm.decontamination import drop_contaminated
from tableferry.llm.mixing import mix_documents
from tableferry.llm.simhash import drop_near_duplicates
from tableferry.llm.token_store import (
    read_tokens,
    compute_token_checksums,
    write_tokens,
)
from tableferry.llm.tokenizing import load_encoder, token_count
from tableferry.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus's training labels and drop the documents it flags.

    Each row is classified on its text alone, including duplicate rows and rows with a null id.
    """
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Texts with no words form one group. Duplicate rows are kept once, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark.

    Each row is checked on its text alone, including duplicate rows and rows with a null id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for the training mixture. A document appears once per epoch that uses it.

    Duplicate rows count once, and rows with a null id are never sampled. A null language or source is a separate node.
    """
    n_tokens = token_count("text", load_encoder(spark, settings.TOKENIZER_FILE)) + 1
    return mix_documents(docs, settings.training_mixture(), n_tokens)


def store_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files to ``folder``, then read them back to report each document's position, size and checksum.

    Every row is written, including duplicates. Rows with a null id come last.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    write_tokens(
        docs, folder, load_encoder(spark, settings.TOKENIZER_FILE), settings.END_ID
    )
    return compute_token_checksums(read_tokens(spark, folder))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents and return the final stage's report."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
