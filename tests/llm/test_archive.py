import base64
import gzip
import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pacemark.llm import archive
from pacemark.llm.archive import archive_pages, archive_records, read_archive
from pacemark.llm.jobs import archived_pages
from pacemark.llm.warc import (
    header_field,
    parse_records,
    read_warc_files,
    serialize_record,
    write_warc_files,
)
from tests.llm.corpus import to_multiset, create_df

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Synthetic pages. One attempts to inject a WARC record through its HTML and a header field through its URL.
EDGE_CASE_PAGES = [
    (5, "http://example.com/a", "<p>é</p>"),
    (3, "http://example.com/b", "<p>é</p>"),
    (3, "http://example.com/b", "<p>é</p>"),
    (None, "http://example.com/c", "<p>é</p>"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://example.com/\r\nWARC-Refers-To-Page-ID: 1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (-1, "http://example.com/long", "<b>long</b>" * 100_000),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_warc_record(warc_type, content_type, block):
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block


def test_lowest_page_id_per_payload_is_the_response_record(spark, tmp_path):
    hot_payload_pages = [
        (100 + n, "http://example.com/404", "Not found") for n in range(400)
    ]
    create_df(spark, EDGE_CASE_PAGES + hot_payload_pages, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    refers_to = {5: 3, None: 3, 8: 7} | dict.fromkeys(range(101, 500), 100)
    assert to_multiset(
        archived_pages(spark, str(tmp_path), str(tmp_path / "archive"))
    ) == to_multiset(
        (
            n,
            len((html or "").encode()),
            digest(html),
            "revisit" if n in refers_to else "response",
            refers_to.get(n),
        )
        for n, _, html in set(EDGE_CASE_PAGES + hot_payload_pages)
    )
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 5
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_restored_pages_produce_valid_warc_files(spark, tmp_path):
    archive_pages(
        create_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA),
        str(tmp_path / "archive"),
        min_revisit_bytes=1,
    )
    records = read_archive(spark, str(tmp_path / "archive"))
    write_warc_files(records, str(tmp_path / "files"))
    parsed = read_warc_files(spark, str(tmp_path / "files"))
    assert to_multiset(parsed.select(serialize_record())) == to_multiset(
        records.select(serialize_record())
    )

    header_names = [
        "WARC-Page-ID",
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Payload-Digest",
        "WARC-Target-URI",
    ]
    by_page = {
        row[0]: row[1:]
        for row in parsed.select(*map(header_field, header_names), "payload").collect()
    }
    assert (
        by_page["5"][0] == "revisit"
        and by_page["5"][2] == by_page["3"][1]
        and by_page["5"][-1] == b""
    )
    assert by_page["3"][3:] == (
        f"sha1:{digest('<p>é</p>')}",
        "http://example.com/b",
        "<p>é</p>".encode(),
    )
    assert (
        by_page["7"][0] == by_page["8"][0] == "response"
        and by_page["7"][4] == "about:blank"
    )


def test_external_records_round_trip_exactly_without_shuffling_payloads(
    strained, tmp_path
):
    body = bytes(range(256))
    http_content_type = "application/http; msgtype=response"
    originals = [
        make_warc_record(
            "warcinfo", "application/warc-fields", b"software: made up\r\n"
        ),
        make_warc_record(
            "response",
            http_content_type,
            b"HTTP/1.1 200 OK\r\nDate: Monday\r\n\r\n" + body,
        ),
        make_warc_record(
            "response",
            http_content_type,
            b"HTTP/1.1 200 OK\r\nDate: Tuesday\r\n\r\n" + body,
        ),
        make_warc_record(
            "revisit", http_content_type, b"HTTP/1.1 304 Not Modified\r\n\r\n"
        ),
        *[make_warc_record("resource", "image/png", body)] * 2,
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in originals)
    )
    archive_records(
        read_warc_files(strained, str(tmp_path / "crawl.warc.gz")),
        str(tmp_path / "archive"),
    )
    restored = read_archive(strained, str(tmp_path / "archive"))
    assert to_multiset(restored.select(serialize_record())) == to_multiset(
        (record,) for record in originals
    )
    assert (
        pq.read_table(tmp_path / "archive" / "payloads")["payload"]
        .to_pylist()
        .count(body)
        == 1
    )
    assert "Bucketed: true" in restored._jdf.queryExecution().executedPlan().toString()


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    archive_pages(create_df(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA), str(tmp_path))
    (part_file,) = tmp_path.glob("payloads/part-*")
    pq.write_table(
        pq.read_table(part_file).set_column(
            1, "payload", pa.array([b"altered for this test"])
        ),
        part_file,
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or altered"):
        read_archive(spark, str(tmp_path)).collect()


def test_write_fails_on_payload_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda: lit(b"same"))
    with pytest.raises(Exception, match="payloads collide"):
        archive_records(
            spark.createDataFrame([(b"", b"a"), (b"", b"b")], ["header", "payload"]),
            str(tmp_path),
        )


@pytest.mark.parametrize(
    "damaged",
    [make_warc_record("resource", "text/plain", b"cut off")[:-2], b"no record\r\n\r\n"],
)
def test_rejects_malformed_warc_file(damaged):
    with pytest.raises(ValueError, match="WARC"):
        list(parse_records(io.BytesIO(damaged)))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
