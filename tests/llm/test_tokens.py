import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacemark.llm import recipe, tokens, vbyte
from pacemark.llm.token_files import decode_file, read_token_files, write_token_files
from pacemark.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.corpus import (
    to_multiset,
    create_df,
    encode_with_reference_tokenizer,
    generate_edge_case_documents,
    generate_documents,
)

FRAGMENTS = [
    *" \n\t\r.,'!-/\x00\x1c\x85  　́aZ9éΣİの日\U0001f600",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = np.random.default_rng(0)
    return [
        "".join(FRAGMENTS[i] for i in rng.integers(len(FRAGMENTS), size=size % 14))
        for size in range(count)
    ]


@pytest.mark.parametrize("file", [recipe.PACKING_TOKENIZER, recipe.EXPORT_TOKENIZER])
def test_cached_piece_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 50_000)
    encoder, texts = Encoder.load(file, 1), generate_edge_case_texts(12_000)
    actual = [
        ids
        for start in range(0, len(texts), 3000)
        for ids in encoder(pa.array(texts)[start : start + 3000])
    ]
    assert tokens._get_tokenizer(encoder.definition)._may_cut
    assert [ids.as_py() for ids in actual] == encode_with_reference_tokenizer(
        encoder, texts
    )
    texts = [text for _, text, _ in generate_documents(100)]
    assert encoder(pa.array(texts)).to_pylist() == encode_with_reference_tokenizer(
        encoder, texts
    )
    assert encoder(pa.array(["", ""])).to_pylist() == encode_with_reference_tokenizer(
        encoder, ["", ""]
    )


def test_add_prefix_space_falls_back_to_full_text_encoding():
    definition = json.loads(Encoder.load(recipe.PACKING_TOKENIZER, 1).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition), 1)
    texts = generate_edge_case_texts(200)
    assert encoder(pa.array(texts)).to_pylist() == encode_with_reference_tokenizer(
        encoder, texts
    )


def test_vbyte_stores_lengths_in_leading_control_bytes():
    values = np.array([5, 0x1234, 0x010000, 0xFFFFFFFF, 256], TOKEN_DTYPE)
    assert vbyte.encode(values) == bytes.fromhex(
        "e4 01  05 3412 000001 ffffffff 0001 00 00 00"
    )
    with pytest.raises(ValueError, match="don't hold 5 numbers"):
        vbyte.decode(vbyte.encode(values)[:-1], 5)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_vbyte_round_trip(numbers):
    assert (
        vbyte.decode(
            vbyte.encode(np.array(numbers, TOKEN_DTYPE)), len(numbers)
        ).tolist()
        == numbers
    )


def test_token_files_contain_all_documents_sorted_by_id(spark, tmp_path):
    docs = (generate_documents(400) + generate_edge_case_documents())[::-1]
    encoder = Encoder.load(recipe.EXPORT_TOKENIZER, 1)
    expected = encode_with_reference_tokenizer(encoder, [text for _, text, _ in docs])
    write_token_files(create_df(spark, docs), encoder, str(tmp_path), file_tokens=3000)
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        zip([doc[0] for doc in docs], expected, strict=True)
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc[0] for doc in docs if doc[0] is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [len(row.ids) // 4 for row in rows[:-1]]
    ).tolist()

    token_counts = Counter(np.frombuffer(b"".join(expected), TOKEN_DTYPE).tolist())
    ids_by_rank = np.fromfile(tmp_path / "ranks.bin", TOKEN_DTYPE)
    assert ids_by_rank.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )

    files = sorted(tmp_path.glob("tokens/*/part-*"))
    decoded = pa.Table.from_batches(
        batch for file in files for batch in decode_file(file.read_bytes(), ids_by_rank)
    )
    assert decoded.to_pylist() == [row.asDict() for row in rows]
    assert (
        len(files) > 30
        and sum(file.stat().st_size for file in files) < 1.6 * token_counts.total()
    )
    with pytest.raises(ValueError, match="doesn't end"):
        list(decode_file(files[0].read_bytes()[:-2], ids_by_rank))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_token_files(
        create_df(spark, []), Encoder.load(recipe.EXPORT_TOKENIZER, 1), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
