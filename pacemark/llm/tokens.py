"""Encode texts as token IDs using a Hugging Face ``tokenizers`` definition file.

Most tokenization time is spent on repeated words. Texts are therefore split at positions that no token
can span, and only pieces missing from the worker's cache are passed to the underlying tokenizer.
"""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pacemark.llm.workers import (
    to_binary_array,
    flatten_bytes,
    read_vocabulary,
    text_slices,
)

# Token IDs are serialized as binary values; read them with ``numpy.frombuffer(ids, TOKEN_DTYPE)``.
TOKEN_DTYPE = np.dtype("<u4")

# Large enough that most words in a slice are duplicates.
ENCODE_SLICE_BYTES = 4 << 20

_MEMORY_BYTES = 48 << 20
_TOKENIZER_CALL_BYTES = 16 << 10
_WORDS_PER_LINE = 64

# UTF-8 leading bytes that never start a whitespace character.
_IS_VISIBLE_START_BYTE = np.zeros(256, bool)
_IS_VISIBLE_START_BYTE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
    True
)

# The representation of a space in byte-level vocabularies.
_LEADING_SPACE = "Ġ"

_PROBE_TEXT = "It's a test,  isn't it?\n\n Yes. (See no.12 and 345) \t été à Zürich-Ost!! x/y\nend "


@dataclass(frozen=True)
class Encoder:
    """Encodes each text as token IDs, omitting the tokenizer's BOS/EOS tokens and appending ``end_id``."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, path: str, end_id: int) -> "Encoder":
        """Load a tokenizer JSON file. Its content is serialized with the tasks, so executors don't need the file."""
        return cls(read_vocabulary(path), end_id)

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = _get_tokenizer(self.definition).encode(texts)
        return to_binary_array(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        ).cast(pa.binary())


class _CachingTokenizer:
    def __init__(self, definition: str):
        # Spark already runs one task per core, so avoid oversubscribing the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        vocabulary = self._library.get_vocab()
        suffix = getattr(self._library.model, "end_of_word_suffix", None)
        self._opens_word, self._closes_word = np.zeros(
            (2, max(vocabulary.values()) + 1), bool
        )
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_LEADING_SPACE)
            ]
        ] = True
        self._closes_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        empty_array = pa.array([], pa.large_binary())
        self._memory = pa.table({"piece": empty_array, "ids": empty_array})
        # Fall back to whole texts if the tokenizer encodes isolated pieces differently, e.g. by adding a prefix space.
        added_token_probes = [
            f"a {token.content} b"
            for token in self._library.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *added_token_probes])
        self._may_cut = np.array_equal(
            self._by_pieces(probes)[0], self._by_library(probes)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        return self._by_pieces(texts) if self._may_cut else self._by_library(texts)

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        ids, piece_offsets = flatten_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            piece_offsets[np.searchsorted(split_points, offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of distinct pieces, encoding and caching any cache misses.

        A full cache evicts its newer half, because the older half holds the most common words.
        """
        piece_indices = pc.index_in(self._memory["piece"], pieces)
        hits = piece_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        is_word = pc.match_substring_regex(
            pieces.take(misses).cast(pa.large_string()), r"^ \pL+$"
        ).to_numpy(False)
        words = pieces.take(misses[is_word])
        non_words = pieces.take(misses[~is_word])
        new_pieces = pa.concat_arrays([words, non_words])
        new_ids = pa.concat_arrays(
            [
                to_binary_array(*self._by_lines(words)),
                to_binary_array(*self._by_library(non_words)),
            ]
        )
        ids = pa.concat_arrays(
            [*self._memory["ids"].filter(piece_indices.is_valid()).chunks, new_ids]
        )
        self._memory = pa.concat_tables(
            [self._memory, pa.table({"piece": new_pieces, "ids": new_ids})]
        )
        while self._memory.nbytes > _MEMORY_BYTES:
            self._memory = self._memory[: len(self._memory) // 2]
        return ids.take(
            np.argsort(np.concatenate([hits, misses[is_word], misses[~is_word]]))
        )

    def _by_lines(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words in concatenated batches, which is twice as fast as encoding them individually.

        Falls back to individual encoding if word boundaries can't be recovered from the tokens.
        """
        data, offsets = flatten_bytes(words)
        ids, _ = self._by_library(
            to_binary_array(data, np.append(offsets[:-1:_WORDS_PER_LINE], offsets[-1]))
        )
        word_ends = (
            np.flatnonzero(
                np.append(self._opens_word[ids[1:]] | self._closes_word[ids[:-1]], True)
            )
            + 1
        )
        return (
            (ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._by_library(words)
        )

    def _by_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.large_string())
        ids, lengths = [np.empty(0, TOKEN_DTYPE)], [0]
        for batch_slice in text_slices(texts, _TOKENIZER_CALL_BYTES):
            strings = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encoded = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), np.cumsum(lengths)


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> _CachingTokenizer:
    return _CachingTokenizer(definition)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets between texts, before a word's leading space, and between a letter and punctuation."""
    is_split = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = (prev_bytes | 0x20) - ord("a") < 26
    is_split[1:-1] = is_letter & (next_bytes < ord("0"))
    space_indices = np.flatnonzero((prev_bytes == ord(" ")) & ~is_split[:-2])
    is_split[space_indices] = _IS_VISIBLE_START_BYTE[next_bytes[space_indices]]
    is_split[offsets] = True
    return np.flatnonzero(is_split)
