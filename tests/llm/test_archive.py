"""Tests for WARC records, WARC files and the content-addressed archive. All pages are synthetic."""

import gzip

import pytest

from termwise.llm import warc
from termwise.llm.archive import Archive
from termwise.sources.scratch import create_literal_table
from tests.support import assert_same_rows

PAGE_COLUMNS = (
    "page_id long, url string, html string, payload int, address int, original int"
)


def make_warc_record(record_type, block, extra_headers=b""):
    return b"WARC/1.0\r\nwarc-type:  %s\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
        block,
    )


HTTP_CONTENT_TYPE_HEADER = b"Content-Type: application/http;msgtype=response\r\n"
BODY = b"\xff\x00\r\n\r\nWARC/1.0\r\n" + bytes(range(256))
EXTERNAL_WARC_RECORDS = [
    make_warc_record(b"warcinfo", b"software: none\r\n"),
    make_warc_record(
        b"response",
        b"HTTP/1.1 200 OK\r\nX-Odd: \xe9\r\n\r\n" + BODY,
        HTTP_CONTENT_TYPE_HEADER,
    ),
    make_warc_record(
        b"response",
        b"HTTP/1.1 404 Gone\r\n\r\n" + BODY,
        HTTP_CONTENT_TYPE_HEADER + b"WARC-Record-ID: <urn:x:1>\r\n",
    ),
    make_warc_record(b"resource", b""),
    make_warc_record(b"resource", b""),
]


def test_archive_round_trip_preserves_bytes_and_deduplicates_payloads(spark, tmp_path):
    (tmp_path / "in.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    records_df = warc.read_warc_files(spark, str(tmp_path / "in.warc.gz"))
    archive = Archive(spark, str(tmp_path / "kept"))
    archive.add(records_df)
    archive.add(records_df)
    assert archive.payloads().count() == 3

    warc.write_warc_files(archive.records(), str(tmp_path / "out"), records_per_file=1)
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("*.gz")
    ]
    assert sorted(filter(None, file_contents)) == sorted(EXTERNAL_WARC_RECORDS * 2)
    assert_same_rows(
        warc.read_warc_files(spark, str(tmp_path / "out")), archive.records()
    )


def test_handles_small_payloads_duplicate_rows_null_ids_and_column_name_collisions(
    spark, tmp_path
):
    pages = [
        *[(page_id, None, "long é") for page_id in (1, 1, 2, None)],
        (3, "c", "x"),
        (4, "d", "x"),
    ]
    records_df = warc.build_warc_records(
        create_literal_table(spark, [(*page, 0, 0, 0) for page in pages], PAGE_COLUMNS),
        min_revisit_bytes=2,
    )
    warc.write_warc_files(records_df, str(tmp_path / "files"), compress=False)
    index_df = warc.build_page_index(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    )
    expected_responses = [(2, 7, None), (None, 7, None), (3, 1, None), (4, 1, None)]
    assert_same_rows(
        index_df.select("page_id", "payload_bytes", "refers_to"),
        [(1, 7, 2), (1, 7, 2), *expected_responses],
    )


def test_raises_on_corrupt_payloads_and_truncated_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "kept"))
    archive.add(
        create_literal_table(
            spark, [("a", b"head", b"payload"), (None, None, None)], warc.RECORD_SCHEMA
        )
    )
    assert_same_rows(archive.records(), [("a", b"head", b"payload"), (None, None, b"")])

    # Simulate a corrupt archive and a truncated file.
    corrupt_archive = Archive(spark, str(tmp_path / "damaged"))
    archive.heads().write.parquet(f"{corrupt_archive.folder}/heads")
    archive.payloads().selectExpr("address", "X'00' AS payload").write.parquet(
        f"{corrupt_archive.folder}/payloads"
    )
    with pytest.raises(Exception, match="missing or damaged payload"):
        corrupt_archive.records().collect()
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC_RECORDS[1][:-20])
    with pytest.raises(Exception, match="does not end where"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
