"""Check corpus job reports on the sample tables against plain Python reference implementations."""

import base64
import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from pacemark.llm import __main__ as command_line
from pacemark.llm import jobs, recipe
from pacemark.llm.tokens import Encoder
from tests.llm.corpus import to_multiset, encode_with_reference_tokenizer


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def docs(source):
    return pq.read_table(f"{source}/documents.parquet").sort_by("doc_id").to_pylist()


def get_token_ids_by_document(docs, tokenizer):
    encoded = encode_with_reference_tokenizer(
        Encoder.load(tokenizer, recipe.EOS_TOKEN_ID), [doc["text"] for doc in docs]
    )
    return {doc["doc_id"]: ids for doc, ids in zip(docs, encoded, strict=True)}


def test_packed_pieces_cover_every_token_once_with_minimal_padding(spark, source, docs):
    expected = get_token_ids_by_document(docs, recipe.PACKING_TOKENIZER)
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    pieces = jobs.packed_pieces(spark, source).collect()
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_by_doc[piece.doc_id],
            len(ids) // 4,
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[4 * piece.start : 4 * (piece.start + piece.length)]
        )
        tokens_by_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_by_sequence[piece.sequence_id]
        tokens_by_sequence[piece.sequence_id] += piece.length
    assert tokens_by_doc == {doc_id: len(ids) // 4 for doc_id, ids in expected.items()}
    assert max(
        tokens_by_sequence.values()
    ) == 2048 and tokens_by_sequence.total() > 0.995 * 2048 * len(tokens_by_sequence)


def test_document_shards_are_balanced_with_contiguous_slots(spark, source, docs):
    rows = jobs.document_shards(spark, source).collect()
    rows_by_shard = defaultdict(list)
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_shard_size = sum(row.size for row in rows) / 8
    max_doc_size = max(row.size for row in rows)
    assert [
        sum(row.size for row in rows_by_shard[n]) for n in range(8)
    ] == pytest.approx([mean_shard_size] * 8, abs=max_doc_size)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )


def test_source_mix_meets_per_source_targets(spark, source, docs):
    rows = sorted(jobs.source_mix(spark, source).collect())
    sampled_words = Counter()
    targets = {}
    for doc, row in zip(docs, rows, strict=True):
        assert (
            row.size == len((doc["text"] or "").encode().split())
            and row.taken <= 2 * row.size
        )
        sampled_words[doc["source"]] += row.taken
        targets[doc["source"]] = row.target
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))


def test_archived_pages_marks_duplicate_payloads_as_revisits(spark, source):
    first_id_by_payload, expected = {}, []
    for page in pq.read_table(f"{source}/pages.parquet").sort_by("page_id").to_pylist():
        payload = (page["html"] or "").encode()
        page_id = page["page_id"]
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert to_multiset(jobs.archived_pages(spark, source)) == to_multiset(expected)


def test_cli_exports_tokens_and_writes_report(
    spark, source, docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "open_session", lambda settings: spark)
    args = ["exported_tokens", "--source", source, "--output", str(tmp_path / "out")]
    with pytest.raises(SystemExit):
        command_line.main(args)
    command_line.main([*args, "--files", str(tmp_path / "tokens")])
    encoded = get_token_ids_by_document(docs, recipe.EXPORT_TOKENIZER)
    offsets = accumulate((len(ids) // 4 for ids in encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), offsets)
    ]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out" / "exported_tokens"))
    ) == to_multiset(expected)
    assert (tmp_path / "tokens" / "ranks.bin").exists()
