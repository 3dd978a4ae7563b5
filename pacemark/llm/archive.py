"""A content-addressed archive of WARC records.

The archive directory contains two Parquet tables. ``payloads`` stores deduplicated payloads keyed by their
SHA-256 (``address``), and ``headers`` stores each record's exact header with its payload address. Joining
them reconstructs the records. Payloads are bucketed by address, so the join shuffles only the headers.

Digests are verified twice: on write, payloads that share an address must also match on an independent
hash, and on read, each payload must hash to its address.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
    xxhash64,
)

from pacemark.llm.rows import join_skewed
from pacemark.llm.warc import build_page_header, record_id, sha1_base32
from pacemark.operators.skew import get_shuffle_partitions
from pacemark.sources.files import HadoopFolder, stash

_MANIFEST_FILE = "archive.json"
_HEADERS_SCHEMA = "address binary, header binary"
_PAYLOADS_SCHEMA = "address binary, payload binary, records bigint"

# A payload is a hot key if its record count exceeds both this value and the average per bucket.
_HOT_PAYLOAD_MIN_RECORDS = 100


def archive_records(records: DataFrame, folder: str) -> None:
    """Archive ``header`` and ``payload`` rows, such as the output of ``read_warc_files``, in a new ``folder``.

    All rows are kept, including duplicates. Null headers and payloads are stored as empty.
    """
    records_df = records.selectExpr(
        "nvl(header, X'') AS header", "nvl(payload, X'') AS payload"
    )
    records_df = records_df.withColumn("address", _address())
    _write_archive(
        records_df.select("address", "header"),
        records_df.select("address", "payload"),
        folder,
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Archive one record per page in a new ``folder``, with capture time ``date`` and the UTF-8 HTML as payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest ``page_id`` becomes the response
    record and the rest become revisit records. Null ids sort last and are omitted from the header; ties are broken by
    record id. Null HTML is treated as empty and a null URL as ``about:blank``. Rows are deduplicated on id, URL and
    HTML. Empty input produces an empty archive.
    """
    pages_df = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(nvl(html, '')) AS payload"
    )
    pages_df = pages_df.withColumn("address", _address())
    metadata_df = stash(
        pages_df.selectExpr(
            "page_id",
            "url",
            "address",
            "length(payload) AS payload_bytes",
            "sha1(payload) AS sha1",
        )
        .distinct()
        .withColumns(
            {
                "record_id": record_id("page_id", "url", "address"),
                "payload_digest": sha1_base32("sha1"),
            }
        )
        .drop("sha1")
    )
    first_record = expr(
        "min(struct(page_id IS NULL AS unnamed, page_id, record_id)) AS first"
    )
    originals = (
        metadata_df.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("address")
        .agg(first_record, count("*").alias("pages"))
        .filter("pages > 1")
    )
    headers = (
        join_skewed(metadata_df, originals, "address", "left")
        .withColumn("original", expr("IF(first.record_id != record_id, first, NULL)"))
        .select("address", build_page_header(date).alias("header"))
    )
    _write_archive(headers, pages_df.select("address", "payload"), folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The ``header`` and full ``payload`` of every record. A missing or altered payload fails the job."""
    archive = HadoopFolder(spark, folder)
    num_buckets = json.loads(archive.read(_MANIFEST_FILE))["buckets"]
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(archive.path("headers"))
    with _temp_table_name(spark) as table:
        location = archive.uri("payloads").replace("\\", "\\\\").replace("'", "\\'")
        layout = f"USING parquet CLUSTERED BY (address) INTO {num_buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table} ({_PAYLOADS_SCHEMA}) {layout} LOCATION '{location}'"
        )
        bucketed_df = spark.table(table)

    # There are fewer hot payloads than buckets. Each would skew its bucket's task, so they use a
    # non-bucketed join, where adaptive query execution can split skewed partitions.
    hot_threshold = max(headers.count() // num_buckets, _HOT_PAYLOAD_MIN_RECORDS)
    hot_df = (
        spark.read.schema(_PAYLOADS_SCHEMA)
        .parquet(archive.path("payloads"))
        .filter(col("records") > hot_threshold)
    )
    hot_keys = broadcast(hot_df.select("address"))
    non_hot_df = (
        headers.join(hot_keys, "address", "anti")
        .hint("shuffle_hash")
        .join(bucketed_df, "address", "left")
    )
    records = non_hot_df.unionByName(headers.join(hot_df, "address"))
    is_valid = col("address") == _address()
    return records.select(
        "header",
        _payload_or_raise(is_valid, "payload is missing or altered").alias("payload"),
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    spark = headers.sparkSession
    archive = HadoopFolder(spark, folder)
    num_buckets = get_shuffle_partitions(spark)
    headers.write.parquet(archive.path("headers"), compression="zstd")
    deduplicated_df = (
        payloads.withColumn("check", xxhash64("payload"))
        .groupBy("address")
        .agg(
            first("payload").alias("payload"),
            expr("min(check) = max(check) AS same"),
            expr("count(*) AS n"),
        )
        .select(
            "address",
            _payload_or_raise(col("same"), "payloads collide").alias("payload"),
            col("n").alias("records"),
        )
    )
    with _temp_table_name(spark) as table:
        writer = deduplicated_df.write.bucketBy(num_buckets, "address")
        writer.saveAsTable(
            table, format="parquet", path=archive.uri("payloads"), compression="zstd"
        )
    archive.create(_MANIFEST_FILE, json.dumps({"buckets": num_buckets}).encode())


def _address() -> Column:
    return unhex(sha2("payload", 256))


def _payload_or_raise(condition: Column, error_message: str) -> Column:
    error = raise_error(concat(lit(f"{error_message} at address "), F.hex("address")))
    return when(condition, col("payload")).otherwise(error)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as Spark only supports bucketing on tables. Dropping it keeps the files."""
    name = f"pacemark_payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
