"""Read and write compact binary files of token ids, ordered by ``doc_id``.

Each token id is replaced by its corpus-wide frequency rank, so the most frequent tokens take one byte, and
the ranks are encoded with Stream VByte. The output folder contains:

``ranks.bin``
    Token ids in descending order of frequency, as little-endian unsigned 32-bit integers. Written last.
``tokens/from=<position>/part-*``
    Records, ordered by partition folder name. Each consists of a big-endian header, the control bytes, the data
    bytes and a line feed. The header holds the ``doc_id`` and global token offset (8 bytes each), followed by the
    token count and encoded byte length (4 bytes each).
"""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lpad, unhex

from pacemark.llm import vbyte
from pacemark.llm.splitters import KeyRanges, find_ranges, task_sized_parts
from pacemark.llm.tokens import ENCODE_SLICE_BYTES, TOKEN_DTYPE, Encoder
from pacemark.llm.workers import (
    SLICE_BYTES,
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    map_batches,
    text_slices,
    sanitized_text,
)
from pacemark.sources.files import HadoopFolder, stash

_RANKS, _RECORDS = "ranks.bin", "tokens"
_HEADER = struct.Struct(">qqII")
_RECORD_END = b"\n"
_NULL_DOC_ID = -(2**63)


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: str, file_tokens: int = 1 << 23
) -> None:
    """Tokenize each text in full and write the token ids to a new ``folder``.

    Each file holds whole documents whose start offsets are within ``file_tokens`` of each other. Frequency ties are
    broken by token id. Null or empty text is encoded as a single end-of-text token. Every row is written: rows with
    the same ``doc_id`` are ordered by their encoded bytes, and null ids come first, stored as the minimum 64-bit
    integer. Empty input produces a folder with no records.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        expr(f"nvl(bigint(doc_id), {_NULL_DOC_ID}L) AS key"), sanitized_text()
    )
    schema = "key bigint, count bigint, ids binary, tally array<bigint>"
    tokenized_df = stash(
        map_batches(texts_df, partial(_tokenize_and_count, encoder), schema),
        compression="zstd",
    )
    doc_tokens_df = tokenized_df.filter("key IS NOT NULL").drop("tally")
    ids_by_rank = _rank_by_frequency(tokenized_df)
    ranges = find_ranges(
        doc_tokens_df.selectExpr("key", "count AS size"),
        partial(task_sized_parts, spark),
    )

    schema = "key bigint, count bigint, coded binary, base bigint"
    cumulative_window = (
        "OVER (PARTITION BY base ORDER BY key, coded ROWS UNBOUNDED PRECEDING)"
    )
    header = [
        _to_big_endian("key", 8),
        _to_big_endian("start", 8),
        _to_big_endian("count", 4),
        _to_big_endian("length(coded)", 4),
    ]
    records_df = (
        map_batches(doc_tokens_df, partial(_encode_ranks, ids_by_rank, ranges), schema)
        .selectExpr("*", f"base + sum(count) {cumulative_window} - count AS start")
        .withColumn(
            "from",
            expr(
                f"format_string('%019d', greatest(base, start - start % {file_tokens}))"
            ),
        )
        .sortWithinPartitions("from", "start")
        .select("from", concat(*header, "coded").cast("string"))
    )
    # Spark's text writer passes arbitrary bytes through unchanged and commits each task's files only once.
    output_folder = HadoopFolder(spark, folder)
    records_df.write.partitionBy("from").text(
        output_folder.path(_RECORDS), lineSep=_RECORD_END.decode()
    )
    output_folder.create(_RANKS, ids_by_rank.tobytes())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and binary token ``ids``."""
    input_folder = HadoopFolder(spark, folder)
    ids_by_rank = np.frombuffer(input_folder.read(_RANKS), TOKEN_DTYPE)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["content"]):
            yield from decode_file(memoryview(file.as_buffer()), ids_by_rank)

    contents_df = spark.read.load(
        input_folder.path(_RECORDS), "binaryFile", recursiveFileLookup=True
    ).select("content")
    return map_batches(
        contents_df, decode_files, "doc_id bigint, start bigint, ids binary"
    )


def decode_file(
    content: bytes | memoryview, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Decode one file into batches with the ``read_token_files`` schema. Usable in a training loop without Spark."""
    records, position = [], 0
    while position < len(content):
        doc_id, start, count, size = _HEADER.unpack_from(content, position)
        end = position + _HEADER.size + size
        position = end + len(_RECORD_END)
        if bytes(content[end:position]) != _RECORD_END:
            raise ValueError(
                f"the record of document {doc_id} doesn't end where its header says"
            )
        records.append(
            (
                None if doc_id == _NULL_DOC_ID else doc_id,
                start,
                count,
                content[end - size : end],
            )
        )
    for chunk in bounded_slices(
        np.array([len(record[-1]) for record in records]), SLICE_BYTES
    ):
        doc_ids, starts, counts, payloads = zip(*records[chunk], strict=True)
        ids = [
            ids_by_rank.take(ranks).tobytes()
            for ranks in map(vbyte.decode, payloads, counts)
        ]
        yield pa.record_batch(
            {"doc_id": pa.array(doc_ids, pa.int64()), "start": starts, "ids": ids}
        )


def _tokenize_and_count(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``ids`` in the smallest dtype that fits, then a row of the task's token counts (``tally``)."""
    schema = pa.schema(
        {
            "key": pa.int64(),
            "count": pa.int64(),
            "ids": pa.binary(),
            "tally": pa.list_(pa.int64()),
        }
    )
    token_counts = np.zeros(0, np.int64)
    for batch in batches:
        for chunk in text_slices(batch["text"], ENCODE_SLICE_BYTES):
            data, offsets = flatten_bytes(encoder(batch["text"][chunk]))
            ids = data.view(TOKEN_DTYPE)
            offsets = offsets // TOKEN_DTYPE.itemsize
            prev_counts = token_counts
            token_counts = np.bincount(ids, minlength=len(token_counts))
            token_counts[: len(prev_counts)] += prev_counts
            packed_ids = to_binary_array(
                ids.astype(np.min_scalar_type(len(token_counts) - 1)), offsets
            )
            yield pa.record_batch(
                [
                    batch["key"][chunk],
                    np.diff(offsets),
                    packed_ids,
                    pa.nulls(len(packed_ids)),
                ],
                schema,
            )
    yield pa.record_batch([[None], [None], [None], [token_counts]], schema)


def _rank_by_frequency(tokenized_df: DataFrame) -> np.ndarray:
    """Collect the observed token ids, most frequent first. The result is bounded by the vocabulary size."""
    counts_df = tokenized_df.selectExpr("posexplode(tally) AS (id, count)").filter(
        "count > 0"
    )
    totals = counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return (
        totals.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype(TOKEN_DTYPE)
    )


def _encode_ranks(
    ids_by_rank: np.ndarray, ranges: KeyRanges, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """VByte-encode each document's ranks before the shuffle, and add its key range's token offset as ``base``."""
    rank_by_id = np.zeros(int(ids_by_rank.max(initial=0)) + 1, TOKEN_DTYPE)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    range_offsets = np.cumsum(ranges.sizes) - ranges.sizes
    for batch in batches:
        documents = zip(
            (ids.as_buffer() for ids in batch["ids"]),
            batch["count"].to_numpy(),
            strict=True,
        )
        payloads = [
            vbyte.encode(rank_by_id.take(np.frombuffer(ids, f"u{len(ids) // count}")))
            for ids, count in documents
        ]
        base_offsets = range_offsets[ranges.numbers(batch["key"].to_numpy())]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "count": batch["count"],
                "coded": payloads,
                "base": base_offsets,
            }
        )


def _to_big_endian(sql_expr: str, num_bytes: int) -> Column:
    return unhex(lpad(F.hex(expr(sql_expr)), 2 * num_bytes, "0"))
