"""Build and parse WARC record headers, and read and write WARC files.

A record is represented by its ``header`` (all bytes before the payload, including HTTP headers) and its
``payload``. A revisit record is header-only; its payload, if known, is that of the record it refers to.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    trim,
    when,
)

from pacemark.llm.workers import SLICE_BYTES, map_batches

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"

# Spark's ``conv`` emits base32hex digits, which must be translated to the RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_REVISIT_PATTERN = re.compile(rb"(?im)^warc-type:[ \t]*revisit\s")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^content-type:[ \t]*application/http")


def sha1_base32(sha1_col: str) -> Column:
    """Convert the hexadecimal SHA-1 in ``sha1_col`` to base32, the conventional WARC digest encoding."""
    chunks = [
        lpad(conv(substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(concat(*chunks), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def record_id(*key_cols: str) -> Column:
    """Return a record ID in the form of a name-based UUID derived from ``key_cols``."""
    digest = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_header(date: str) -> Column:
    """Build a page's header from ``page_id``, ``url``, ``record_id``, ``payload_bytes`` and ``payload_digest``.

    If the ``original`` struct (``page_id``, ``record_id``) is non-null, the record is a revisit that refers to it.
    """
    is_revisit = isnotnull("original")
    http_header = concat(
        lit(
            f"HTTP/1.1 200 OK{_LINE_END}Content-Type: text/html; charset=utf-8{_LINE_END}Content-Length: "
        ),
        col("payload_bytes").cast("string"),
        lit(_LINE_END * 2),
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _escaped_uri(),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Page-ID": col("original.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("payload_bytes")),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, returning null if it is missing or empty."""
    warc_header = substring_index(col("header").cast("string"), _LINE_END * 2, 1)
    return nullif(
        trim(
            regexp_extract(warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
        ),
        lit(""),
    )


def serialize_record() -> Column:
    """Serialize ``header`` and ``payload`` to the exact record bytes, excluding the two trailing CRLFs."""
    is_revisit = lower(header_field("WARC-Type")) == "revisit"
    return when(is_revisit, col("header")).otherwise(concat("header", "payload"))


def write_warc_files(
    records_df: DataFrame, output_dir: str, max_records_per_file: int = 20_000
) -> None:
    """Write ``header`` and ``payload`` rows as uncompressed WARC files to ``output_dir``, which must not exist.

    Spark's text writer preserves arbitrary bytes and commits each task's files only once. The files get a
    ``.txt`` extension.
    """
    serialized_df = records_df.select(serialize_record().cast("string"))
    serialized_df.write.option("maxRecordsPerFile", max_records_per_file).text(
        output_dir, lineSep=_RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``header`` and ``payload`` rows. A corrupt file fails the job.

    Each task holds one raw file in memory and decompresses it incrementally.
    """
    files_df = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(files_df, _parse_warc_batches, "header binary, payload binary")


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed stream."""
    while header := stream.readline():
        while not header.endswith(_RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"a WARC record doesn't end where its header says: {header[:200]!r}"
            )
        if _REVISIT_PATTERN.search(header):
            yield header + block, b""
        elif _HTTP_CONTENT_TYPE_PATTERN.search(header):
            http_header, separator, payload = block.partition(_RECORD_END)
            yield header + http_header + separator, payload
        else:
            yield header, block


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = io.BytesIO(content)
        for header, payload in parse_records(
            gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
        ):
            buffer.append({"header": header, "payload": payload})
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _escaped_uri() -> Column:
    """Return the ``url`` column with whitespace percent-encoded to prevent header injection."""
    uri = coalesce(nullif("url", lit("")), lit(_UNKNOWN_URI))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri
