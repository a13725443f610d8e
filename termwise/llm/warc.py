"""Build, read and write WARC 1.1 records as DataFrames.

Each record is a row of ``record_id``, ``head`` and ``payload``. ``head`` holds all bytes before the payload: the
WARC header and, if the record contains an HTTP message, the HTTP header. A revisit record has an empty payload.
"""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from termwise.llm.columns import text_or_empty
from termwise.llm.tables import stored
from termwise.operators.skew import lookup_join
from termwise.session import pickle_module_by_value

pickle_module_by_value(__name__)

RECORD_SCHEMA = "record_id string, head binary, payload binary"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)
PAGE_URN_PREFIX = "urn:page:"
BATCH_BYTES = 8 << 20


def build_warc_records(
    pages_df: DataFrame,
    captured_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a response
    record and the others become revisit records that refer to it. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and line breaks in a URL are percent-encoded. Duplicate rows produce duplicate
    records, a page with a null ID is always a response, and other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        content_address(payload).alias("address"),
    )
    grouped_by_hash = hashed_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "address"
    )
    duplicates_df = grouped_by_hash.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    joined_df = lookup_join(
        hashed_df, stored(duplicates_df.drop("pages")), ["address"], ["page_id"]
    )
    joined_df = joined_df.withColumn("sha1", sha1("payload"))

    is_revisit = coalesce(col("page_id") < col("original"), lit(False))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    record_id = _format_page_urn(col("page_id"))
    uri = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _format_page_urn(col("original"))),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + length(body),
    }
    head = concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return joined_df.select(
        record_id.alias("record_id"), head.alias("head"), body.alias("payload")
    )


def build_page_index(records_df: DataFrame) -> DataFrame:
    """Build an index of captured pages: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``.

    Size and SHA-1 are computed from the payload for responses and read from the headers for revisits.
    """
    hashed_df = records_df.select(
        "record_id",
        "head",
        length("payload").alias("bytes"),
        sha1("payload").alias("sha1"),
    )
    is_revisit = header_field("WARC-Type") == "revisit"
    declared_bytes = regexp_extract(
        col("head").cast("string"), r"(?is)\r\n\r\n.*\nContent-Length: *([0-9]+)", 1
    )
    declared_digest = substring_index(header_field("WARC-Payload-Digest"), ":", -1)
    return hashed_df.select(
        _parse_page_id(col("record_id")).alias("page_id"),
        when(is_revisit, declared_bytes.try_cast("long"))
        .otherwise(col("bytes"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1_base32(col("sha1")))
        .alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        _parse_page_id(header_field("WARC-Refers-To")).alias("refers_to"),
        header_field("WARC-Target-URI").alias("url"),
    )


def header_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    warc_header = substring_index(col("head").cast("string"), RECORD_END, 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        lit(""),
    )


def content_address(payload: Column) -> Column:
    """Return the payload's SHA-256. WARC's usual SHA-1 has known collisions, so it is not used to deduplicate."""
    return unhex(sha2(payload, 256))


def sha1_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32. Every ten hex digits map to eight base32 characters."""
    groups = [
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    letters = string.ascii_uppercase
    return translate(concat(*groups), string.digits + letters[:22], letters + "234567")


def write_warc_files(
    records_df: DataFrame,
    output_dir: str,
    records_per_file: int = 2_000,
    compress: bool = True,
) -> None:
    """Write the records verbatim to WARC files in a new directory. Each file is one gzip stream, or uncompressed."""
    options = {"lineSep": RECORD_END, "compression": "gzip" if compress else "none"}
    serialized_df = records_df.select(
        concat("head", coalesce("payload", lit(b""))).cast("string")
    )
    serialized_df.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, **options
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from WARC files that are uncompressed, gzipped per file or gzipped per record.

    A task holds one raw file in memory and parses it in batches. A malformed or truncated file fails the job.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_parse_files, RECORD_SCHEMA)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header from the non-null fields, including the terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_END))


def _format_page_urn(page_id: Column) -> Column:
    return concat(
        lit(f"<{PAGE_URN_PREFIX}"),
        coalesce(page_id.cast("string"), lit("unknown")),
        lit(">"),
    )


def _parse_page_id(urn: Column) -> Column:
    return regexp_extract(urn, rf"\A<{PAGE_URN_PREFIX}(-?[0-9]+)>", 1).try_cast("long")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"record_id": pa.string(), "head": pa.binary(), "payload": pa.binary()}
    )
    buffered_records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
            for record in _parse_records(
                gzip.GzipFile(fileobj=stream) if is_gzip else stream, path
            ):
                buffered_records.append(record)
                buffered_bytes += len(record["head"]) + len(record["payload"])
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_records, schema)
                    buffered_records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_records, schema)


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[dict[str, str | bytes | None]]:
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(b":") for line in lines)
        }
        if (
            not version.startswith(b"WARC/")
            or not fields.get(b"content-length", b"").isdigit()
        ):
            raise ValueError(f"{path} holds something that is no WARC record")
        block = stream.read(int(fields[b"content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{path} holds a record that does not end where its length says"
            )
        payload = block
        if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
            payload = block.partition(RECORD_END.encode())[2]
        record_id = fields.get(b"warc-record-id", b"").decode(errors="replace") or None
        yield {
            "record_id": record_id,
            "head": b"".join(lines) + block[: len(block) - len(payload)],
            "payload": payload,
        }
