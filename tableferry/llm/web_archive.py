"""Web archives packaged as ZIP files: ``ZIP_STORED`` WARC members under ``archive/``, CDXJ indexes under ``indexes/``.

Packages are read in two steps, without extraction. ``read_index`` parses each package's central directory and indexes
into rows that can be filtered. ``read_records`` then fetches only the byte ranges of the remaining rows, distributing
large packages across multiple tasks.
"""

from __future__ import annotations

import gzip
import zipfile
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.llm.batches import to_utf8
from tableferry.llm.files import (
    commit_manifest,
    create,
    make_folder,
    new_file_name,
    open_random_access,
    read_manifest,
)
from tableferry.llm.warc_records import (
    Page,
    build_record,
    build_index_line,
    parse_index_line,
    parse_record,
    payload_digest,
)
from tableferry.llm.zip_ranges import (
    STORED,
    read_data_offset,
    iter_member_lines,
    members,
    read_range,
)
from tableferry.operators.lookup import Lookup, join_lookups, materialize_keys

PACKAGE_BYTES = 2**30

# Capped because each package's index is sorted in memory.
_RECORDS_PER_PACKAGE = 200_000

# Packages are distributed to tasks in splits, and reads of nearby records are coalesced into one request.
_SPLIT_BYTES = 2**24
_FETCH_BYTES = 2**20

_INDEX_BATCH_ROWS = 10_000

_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

_INDEX_SCHEMA = (
    "path string, offset long, length long, url string, mime string, digest string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each package's ``path`` and ``n_records``.

    The payload is the UTF-8 encoded HTML (empty if null), and ``captured_at`` is in UTC. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID gets a response record and the rest get revisit
    records. Duplicate rows each get a record of the same type. A page with a null ID always gets a response record,
    and a page without a URL gets a URN. Other columns are ignored, and empty input produces no packages.
    """
    spark = pages.sparkSession
    payloads = pages.select("page_id", "url", to_utf8("html").alias("payload"))
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    hashed = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = materialize_keys(
        hashed.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy(F.col("content").alias("key_0"))
        .agg(F.expr("min(struct(page_id, url)) AS first_page"), F.expr("count(*) AS n"))
        .where("n > 1")
    )
    records = join_lookups(
        hashed, {"original": Lookup(["content"], duplicates, "first_page")}
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(original.page_id < page_id, original, NULL) AS original",
    )
    write_partition = partial(
        _write_packages, make_folder(spark, folder), captured_at, package_bytes
    )
    commit_manifest(
        records.mapInArrow(write_partition, "file_name string, n_records long"), folder
    )
    return read_manifest(spark, folder).select("path", "n_records")


def _write_packages(
    folder: str,
    captured_at: datetime,
    package_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )
    for first_row in rows:
        name = new_file_name(".zip")
        with create(f"{folder}/{name}") as file, zipfile.ZipFile(file, "w") as package:
            index_lines = _write_package_records(
                package, chain([first_row], rows), captured_at, package_bytes
            )
            package.writestr(
                "indexes/index.cdxj", "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED
            )
        yield pa.record_batch({"file_name": [name], "n_records": [len(index_lines)]})


def _write_package_records(
    package: zipfile.ZipFile,
    rows: Iterator[list],
    captured_at: datetime,
    max_bytes: int,
) -> list[str]:
    """Write rows as WARC records until the package is full, and return their index lines."""
    index_lines, offset = [], 0
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
        for page_id, url, payload, original in rows:
            page, digest = Page(page_id, url), payload_digest(payload)
            record = build_record(
                page, payload, digest, captured_at, original and Page(**original)
            )
            length = member.write(gzip.compress(record, compresslevel=1, mtime=0))
            content_fields = {
                "mime": "warc/revisit" if original else "text/html",
                "digest": f"sha1:{digest}",
            }
            location_fields = {
                "filename": _WARC_NAME,
                "offset": offset,
                "length": length,
            }
            index_lines.append(
                build_index_line(
                    page.target, captured_at, **content_fields, **location_fields
                )
            )
            offset += length
            if offset >= max_bytes or len(index_lines) == _RECORDS_PER_PACKAGE:
                break
    return index_lines


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per record of the packages in ``path``, with its ``offset`` and ``length`` within the ZIP file.

    ``url``, ``mime`` and ``digest`` come from the index unchanged. Null paths are skipped and duplicates are read once.
    The job fails if a package is corrupt, has no index, or its WARC members aren't ``ZIP_STORED``.
    """
    n_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = (
        packages.select("path").dropna().repartition(n_partitions, "path").distinct()
    )
    return paths.mapInArrow(
        partial(_read_index_batches, _ddl_to_arrow_schema(_INDEX_SCHEMA)), _INDEX_SCHEMA
    )


def _read_index_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for path in batch["path"].to_pylist()
        for entry in _iter_index_entries(path)
    )
    while chunk := list(islice(entries, _INDEX_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _iter_index_entries(path: str) -> Iterator[dict]:
    with open_random_access(path) as file:
        directory = members(file)
        data_offsets = {
            member.name.removeprefix("archive/"): read_data_offset(file, member)
            for member in directory
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            member for member in directory if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ValueError(f"{path} has no index.")
        lines = (line for index in indexes for line in iter_member_lines(file, index))
        for entry in filter(None, map(parse_index_line, lines)):
            if entry["filename"] not in data_offsets:
                raise ValueError(
                    f"{path} has no stored member archive/{entry['filename']}."
                )
            offset = data_offsets[entry["filename"]] + int(entry["offset"])
            yield entry | {
                "path": path,
                "offset": offset,
                "length": int(entry["length"]),
            }


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows, verifying each against its digest.

    A revisit record has a null ``payload``. Its ``payload_bytes`` and ``payload_digest`` describe the original payload,
    and it references the response by page ID in ``refers_to`` and by record ID in ``refers_to_record``.
    """
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = index.select("path", "offset", "length").repartition(
        n_partitions, "path", F.expr(f"offset DIV {_SPLIT_BYTES}")
    )
    sorted_splits = splits.sortWithinPartitions("path", "offset")
    return sorted_splits.mapInArrow(
        partial(_read_record_batches, _ddl_to_arrow_schema(_RECORD_SCHEMA)),
        _RECORD_SCHEMA,
    )


def _read_record_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for path, package_entries in groupby(entries, lambda entry: entry["path"]):
        with open_random_access(path) as file:
            for _, fetch_group in groupby(
                package_entries, lambda entry: entry["offset"] // _FETCH_BYTES
            ):
                byte_ranges = [
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in fetch_group
                ]
                base_offset = byte_ranges[0][0]
                data = read_range(
                    file,
                    base_offset,
                    max(stop for _, stop in byte_ranges) - base_offset,
                )
                records = [
                    parse_record(data[start - base_offset : stop - base_offset])
                    for start, stop in byte_ranges
                ]
                yield pa.RecordBatch.from_pylist(
                    [record._asdict() for record in records], schema
                )


def _ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))
