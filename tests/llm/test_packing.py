from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from pacemark.llm import recipe
from pacemark.llm.packing import (
    Piece,
    merge_leftovers,
    pack,
    pack_online,
    build_padded_sequences,
)
from pacemark.llm.tokens import Encoder
from tests.llm.corpus import (
    create_df,
    encode_with_reference_tokenizer,
    generate_edge_case_documents,
    generate_documents,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load(recipe.PACKING_TOKENIZER, 1)


def make_pieces(*lengths):
    return [
        Piece(doc_id, length, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_pack_online_uses_best_fit_and_evicts_fullest_window():
    windows = list(
        pack_online(
            make_pieces(6, 7, 2, 8, 4), capacity=10, open_windows=2, max_padding=10
        )
    )
    assert get_piece_lengths(windows) == [[7, 2], [6, 4], [8]]
    assert [window.leftover for window in windows] == [False, False, True]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    assert get_piece_lengths(
        pack_online(make_pieces(6, 6, 6), 10, open_windows=2, max_padding=1)
    ) == [[6, 4], [6, 2]]


def test_leftovers_are_merged_longest_first():
    assert get_piece_lengths(
        merge_leftovers(make_pieces(3, 6, 7, 6, 6), 10, max_padding=1)
    ) == [[7, 3], [6, 4], [6, 2]]


def test_every_token_is_packed_once_with_minimal_padding(spark, encoder):
    docs = generate_documents(300) + generate_edge_case_documents()
    packed_df = pack(
        create_df(spark, docs), encoder, capacity=256, open_windows=8, max_padding=4
    )
    pieces_by_sequence = defaultdict(list)
    pieces_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("offset").collect():
        pieces_by_sequence[piece.sequence_id].append(piece)
        pieces_by_doc[piece.doc_id, piece.doc_tokens].append(piece)

    expected = list(
        zip(
            [doc[0] for doc in docs],
            encode_with_reference_tokenizer(encoder, [doc[1] for doc in docs]),
            strict=True,
        )
    )
    assert pieces_by_doc.keys() == {(doc_id, len(ids) // 4) for doc_id, ids in expected}
    for doc_id, ids in expected:
        coverage = np.zeros(len(ids) // 4, int)
        for piece in pieces_by_doc[doc_id, len(coverage)]:
            assert piece.ids == ids[4 * piece.start : 4 * (piece.start + piece.length)]
            coverage[piece.start : piece.start + piece.length] += 1
        assert (coverage == expected.count((doc_id, ids))).all()

    sequences = build_padded_sequences(packed_df, capacity=256, pad_id=7).collect()
    assert len(sequences) == len(pieces_by_sequence)
    for sequence in sequences:
        pieces = pieces_by_sequence[sequence.sequence_id]
        assert [piece.offset for piece in pieces] == [
            0,
            *accumulate(sequence.lengths[:-1]),
        ]
        assert sequence.ids == b"".join(piece.ids for piece in pieces) + b"\7\0\0\0" * (
            256 - sum(sequence.lengths)
        )
    assert sum(sum(sequence.lengths) < 256 - 4 for sequence in sequences) <= 1


def test_documents_within_capacity_are_not_split_when_padding_is_unlimited(
    spark, encoder
):
    pieces = pack(
        create_df(spark, generate_documents(100, longest=50)),
        encoder,
        256,
        4,
        max_padding=256,
    ).collect()
    assert len(pieces) == 100 and all(
        piece.length == piece.doc_tokens for piece in pieces
    )


def test_empty_input_produces_no_pieces(spark, encoder):
    assert pack(create_df(spark, []), encoder).collect() == []
