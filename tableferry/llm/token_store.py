"""Stores a corpus as one stream of token ids in ascending ``doc_id`` order, split into files of compressed planes.

Texts are range-partitioned by id in one shuffle. Each task tokenizes its partition and writes one ``plane_file``.
Offsets are local to each file; the manifest records file order and sizes, so tasks run independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import collect_metadata, create_local_dataframe
from tableferry.llm.batches import build_binary_array, slice_by_bytes, changes, to_utf8
from tableferry.llm.files import (
    commit_manifest,
    create,
    make_folder,
    new_file_name,
    open_random_access,
    read_manifest,
)
from tableferry.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from tableferry.llm.tokenizing import BATCH_BYTES, Encoder

_IDS_PER_READ = 2**21


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
    n_files: int | None = None,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and write the ids. Return the manifest, one row per file.

    ``n_files`` defaults to the number of input partitions. A null or empty text is stored as just the end id.
    Duplicate rows are preserved; ties on id are ordered by text, and null ids come last. Other columns are
    ignored, and an empty input produces no data files.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8("text").alias("text")
    )
    sort_key = F.asc_nulls_last("doc_id")
    partitioned_df = rows.repartitionByRange(
        n_files or max(rows.rdd.getNumPartitions(), 1), sort_key
    )
    write_partition = partial(
        _write_file, make_folder(spark, folder), encoder, end_id, layout
    )
    schema = "file_no long, file_name string, n_docs long, n_tokens long"
    commit_manifest(
        partitioned_df.sortWithinPartitions(sort_key, "text").mapInArrow(
            write_partition, schema
        ),
        folder,
    )
    return read_manifest(spark, folder)


def _write_file(
    folder: str,
    encoder: Encoder,
    end_id: int,
    layout: PlaneLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = new_file_name(".planes")
    with create(f"{folder}/{file_name}") as file:
        writer = PlaneWriter(file, layout, max(encoder.n_ids - 1, end_id))
        for batch in chain([first_batch], batches):
            doc_ids = batch["doc_id"]
            for texts in slice_by_bytes(batch["text"], BATCH_BYTES):
                ids, offsets = encoder.encode(texts)
                writer.add(
                    doc_ids[: len(texts)],
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], end_id),
                )
                doc_ids = doc_ids[len(texts) :]
        footer = writer.finish()
    values = [TaskContext.get().partitionId(), file_name, footer.n_docs, footer.n_ids]
    yield pa.record_batch(
        [[value] for value in values], ["file_no", "file_name", "n_docs", "n_tokens"]
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, its ``start`` offset in the stream, and its ``ids`` as little-endian uint32.

    Collects one row per file to the driver, subject to a size limit, to compute each file's start offset.
    """
    files = sorted(
        collect_metadata(
            read_manifest(spark, folder).select("file_no", "path", "n_tokens")
        )
    )
    starts = accumulate((file.n_tokens for file in files), initial=0)
    rows = [
        (index, file.path, start)
        for index, (file, start) in enumerate(zip(files, starts, strict=False))
    ]
    tasks = create_local_dataframe(
        spark, rows, "place int, path string, start long"
    ).repartitionById(len(rows) or 1, "place")
    return tasks.mapInArrow(_read_files, "doc_id long, start long, ids binary")


def compute_token_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace the ``ids`` column of ``read_tokens`` output with ``n_tokens`` and ``ids_crc32``."""
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_info in (row for batch in batches for row in batch.to_pylist()):
        with open_random_access(file_info["path"]) as file:
            reader = PlaneReader(file)
            batch_starts = np.flatnonzero(
                changes(reader.doc_offsets[:-1] // _IDS_PER_READ)
            )
            for start, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
                offsets = reader.doc_offsets[start : stop + 1]
                ids = build_binary_array(
                    reader.ids(offsets[0], offsets[-1]), 4 * (offsets - offsets[0])
                )
                columns = [
                    reader.doc_ids[start:stop],
                    file_info["start"] + offsets[:-1],
                    ids.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])
