import base64
import gzip
import hashlib
import io
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from tableferry.execution import create_local_dataframe
from tableferry.llm import web_archive
from tableferry.llm.warc_records import (
    Page,
    build_record,
    build_index_line,
    parse_record,
    payload_digest,
)
from tableferry.llm.web_archive import read_index, read_records, write_packages
from tableferry.llm.zip_ranges import (
    read_data_offset,
    iter_member_lines,
    members,
    read_range,
)
from tests.helpers import to_multiset, values
from tests.llm.helpers import (
    assert_matches_corpus_sql,
    fail_first_attempt,
    with_extra_columns,
)

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def make_zip_archive(contents, compression=zipfile.ZIP_STORED, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as package:
        package.comment = comment
        for name, data in contents.items():
            package.writestr(name, data)
    return buffer.getvalue()


def read_package_index(spark, tmp_path, package: bytes):
    (tmp_path / "foreign.wacz").write_bytes(package)
    paths = [(str(tmp_path / "foreign.wacz"),)] * 2 + [(None,)]
    return read_index(create_local_dataframe(spark, paths, "path string"))


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\nPK\x05\x06\x00"
    large_html = "<p>𝄞</p>" * 400_000
    rows = [
        (5, "http://a.example/", "same"),
        (2, None, "same"),
        (2, None, "same"),
        (None, "http://b.example", "same"),
    ]
    rows += [
        (-1, "", None),
        (7, "http://c.example/ü\r\nX: y", ""),
        (8, "no address", fake_boundary),
        (9, "http://d/", large_html),
    ]
    pages_df = with_extra_columns(
        pages(spark, rows), "payload content original key_0 path"
    )
    records_df = read_records(
        read_index(write_packages(pages_df, str(tmp_path), CAPTURED_AT))
    )
    actual_df = records_df.select(
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )

    def build_expected_row(page_id, text, refers_to=None):
        record_type, payload = (
            ("response", text.encode()) if refers_to is None else ("revisit", None)
        )
        return page_id, record_type, refers_to, len(text.encode()), sha1(text), payload

    responses = [
        (2, "same"),
        (2, "same"),
        (None, "same"),
        (-1, ""),
        (8, fake_boundary),
        (9, large_html),
    ]
    assert to_multiset(actual_df) == to_multiset(
        [
            build_expected_row(*page)
            for page in [*responses, (5, "same", 2), (7, "", -1)]
        ]
    )
    assert set(values(records_df, "refers_to_record")) - {None} <= set(
        values(records_df, "record_id")
    )


def test_respects_min_revisit_size_and_rolls_over_full_packages(spark, tmp_path):
    pages_df = pages(
        spark,
        [
            (page_id, None, "tiny" if page_id < 3 else "long enough")
            for page_id in range(6)
        ],
    )
    packages_df = write_packages(
        pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=5, package_bytes=1
    )
    assert values(packages_df, "n_records") == [1] * 6
    records_df = read_records(read_index(packages_df)).orderBy("page_id")
    assert values(records_df, "refers_to") == [None, None, None, None, 3, 3]


def test_packages_are_readable_with_zipfile_and_gzip(spark, tmp_path):
    write_packages(
        pages(spark, [(1, "https://www.a.example/x", "hello")]),
        str(tmp_path),
        CAPTURED_AT,
    )
    with zipfile.ZipFile(next(tmp_path.glob("*.zip"))) as package:
        assert package.testzip() is None
        assert (
            package.getinfo("archive/data.warc.gz").compress_type == zipfile.ZIP_STORED
        )
        assert gzip.decompress(package.read("archive/data.warc.gz")).endswith(
            b"\r\n\r\nhello\r\n\r\n"
        )
        assert package.read("indexes/index.cdxj").startswith(
            b"example,a)/x 20240506070809 {"
        )


def test_reads_only_byte_ranges_of_selected_records(spark, tmp_path):
    pages_df = pages(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", f"page {page_id}")
            for page_id in range(3)
        ],
    ).coalesce(1)
    index_df = read_index(write_packages(pages_df, str(tmp_path), CAPTURED_AT))
    corrupt_entry = index_df.where("url LIKE '%/1'").first()
    with Path(corrupt_entry.path.removeprefix("file:")).open("r+b") as file:
        file.seek(corrupt_entry.offset)
        file.write(bytes(corrupt_entry.length))
    assert sorted(
        values(read_records(index_df.where("url NOT LIKE '%/1'")), "payload")
    ) == [b"page 0", b"page 2"]
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_records(index_df).collect()


def test_reads_third_party_package_with_uncompressed_records_and_gzipped_index(
    spark, tmp_path
):
    contents = {}
    index_lines = ['!meta 0 {"format": "cdxj"}\n']
    for name in ("a.warc", "b.warc"):
        page = Page(None, f"http://{name}/")
        payload = name.encode()
        record = build_record(page, payload, payload_digest(payload), CAPTURED_AT, None)
        contents[f"archive/{name}"] = b"padding" + record
        index_lines.append(
            build_index_line(
                page.url,
                CAPTURED_AT,
                filename=name,
                offset="7",
                length=str(len(record)),
            )
        )
    contents["indexes/index.cdx.gz"] = b"".join(
        gzip.compress(line.encode()) for line in index_lines
    )
    records_df = read_records(
        read_package_index(spark, tmp_path, make_zip_archive(contents))
    )
    assert sorted(values(records_df, "payload")) == [b"a.warc", b"b.warc"]
    with pytest.raises(PythonException, match="no stored member"):
        read_package_index(
            spark, tmp_path, make_zip_archive(contents, zipfile.ZIP_DEFLATED)
        ).collect()
    with pytest.raises(PythonException, match="no index"):
        read_package_index(
            spark, tmp_path, make_zip_archive({"archive/a.warc": b""})
        ).collect()


@pytest.mark.parametrize("limit_of_32_bits", [2**31 - 1, 20], ids=["ZIP", "ZIP64"])
def test_reads_zip_members_by_offset(monkeypatch, limit_of_32_bits):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit_of_32_bits)
    contents = {"first": b"x" * 50, "empty": b"", "dir/größe": b"PK\x01\x02" * 30}
    package = make_zip_archive(contents, comment=b"PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in package) == (limit_of_32_bits == 20)
    file = pa.BufferReader(package)
    actual = {
        member.name: read_range(
            file, read_data_offset(file, member), member.stored_bytes
        )
        for member in members(file)
    }
    assert actual == contents


def test_streams_large_deflated_members_by_line():
    lines = [hashlib.sha256(bytes(i)).hexdigest().encode() for i in range(12_000)]
    file = pa.BufferReader(
        make_zip_archive({"index.cdxj": b"\n".join(lines)}, zipfile.ZIP_DEFLATED)
    )
    assert list(iter_member_lines(file, *members(file))) == lines


@pytest.mark.parametrize(
    "damage",
    [
        lambda _: b"",
        lambda data: data[:-3],
        lambda data: data.replace(b"PK\1", b"XX\1"),
    ],
)
def test_rejects_corrupt_zip_central_directory(damage):
    with pytest.raises(ValueError, match="ZIP"):
        members(pa.BufferReader(damage(make_zip_archive({"a": b"text"}))))


def test_rejects_payload_digest_mismatch():
    record = build_record(
        Page(1, None), b"right", payload_digest(b"right"), CAPTURED_AT, None
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"right", b"wrong"))


def test_ignores_packages_from_failed_task_attempt(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        web_archive, "_write_packages", fail_first_attempt(web_archive._write_packages)
    )
    packages_df = write_packages(
        pages(spark, [(1, None, "a"), (2, None, "b")]).coalesce(1),
        str(tmp_path),
        CAPTURED_AT,
    )
    assert len(list(tmp_path.glob("*.zip"))) == 2
    assert sorted(values(read_records(read_index(packages_df)), "page_id")) == [1, 2]


def test_empty_input_writes_no_packages_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        read_records(
            read_index(write_packages(pages(spark, []), str(tmp_path), CAPTURED_AT))
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_packages(pages(spark, []), str(tmp_path), CAPTURED_AT)
