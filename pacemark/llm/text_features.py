"""Vectorized feature hashing on the raw bytes of whole texts, with no per-word loop.

Word and stem features capture a text's topic in any language. Token shapes, such as ``Aa,`` for ``Well,``, and
the rate of consecutively repeated words indicate whether the text is prose.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pacemark.llm.workers import flatten_bytes, splitmix64_hash

BUCKET_BITS = 20

_STEM_BYTES = (4, 6)

# A word's feature approaches saturation at about one occurrence per this many words.
_WORDS_PER_OCCURRENCE = 150

# Scale factors for the shape and repeat features, relative to a word feature's maximum of one.
_SHAPE_RANGE, _REPEAT_RANGE = 2, 4

_SPACE = ord(" ")
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_CHAR_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPE_TABLE[ord("a") : ord("z") + 1] = _CHAR_SHAPE_TABLE[0x80:] = ord("a")
_CHAR_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_CHAR_SHAPE_TABLE[ord("\t") : ord("\r") + 1] = _SPACE
_IS_WORD_BYTE = np.isin(_CHAR_SHAPE_TABLE, list(b"Aa0"))


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Return a sparse matrix with one row per text and one column per hash bucket. Blank texts have no entries."""
    data, offsets = flatten_bytes(texts)
    data = np.append(np.insert(data, offsets[1:], _SPACE), np.full(8, _SPACE, np.uint8))
    offsets = offsets + np.arange(len(offsets))
    feature_groups = [
        *_extract_word_features(data, offsets),
        _extract_shape_features(data, offsets),
    ]
    return SparseFeatures(*map(np.concatenate, zip(*feature_groups, strict=True)))


def _extract_word_features(
    data: np.ndarray, offsets: np.ndarray
) -> list[SparseFeatures]:
    lowercased = _LOWERCASE_TABLE.take(data)
    starts, lengths = _find_runs(_IS_WORD_BYTE.take(data))
    rows, words_per_text = _map_runs_to_texts(starts, offsets)
    prefixes = _read_prefixes(lowercased, starts, lengths)
    suffixes = _read_prefixes(lowercased, starts + np.maximum(lengths - 8, 0), lengths)
    word_hashes = splitmix64_hash(prefixes) + suffixes + lengths.astype(np.uint64)
    term_counts = [_count_hashed_keys(0, rows, word_hashes)]
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(lengths > stem_length)
        term_counts.append(
            _count_hashed_keys(
                stem_length,
                rows[long_words],
                _read_prefixes(lowercased, starts[long_words], stem_length),
            )
        )
    repeat_rows = rows[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
    ]
    repeat_counts = _count_hashed_keys(
        1, repeat_rows, np.zeros(len(repeat_rows), np.uint64)
    )
    length_norms = 1 + words_per_text / _WORDS_PER_OCCURRENCE
    return [
        *(
            counts._replace(values=np.tanh(counts.values / length_norms[counts.rows]))
            for counts in term_counts
        ),
        repeat_counts._replace(
            values=_REPEAT_RANGE
            * repeat_counts.values
            / words_per_text[repeat_counts.rows]
        ),
    ]


def _extract_shape_features(data: np.ndarray, offsets: np.ndarray) -> SparseFeatures:
    shapes = _CHAR_SHAPE_TABLE.take(data)
    transitions = np.flatnonzero(np.append(True, shapes[1:] != shapes[:-1]))
    shapes = np.append(shapes[transitions], data[-8:])
    starts, lengths = _find_runs(shapes != _SPACE)
    rows, tokens_per_text = _map_runs_to_texts(transitions[starts], offsets)
    counts = _count_hashed_keys(2, rows, _read_prefixes(shapes, starts, lengths))
    return counts._replace(
        values=_SHAPE_RANGE * np.sqrt(counts.values / tokens_per_text[counts.rows])
    )


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _map_runs_to_texts(
    starts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the text in which each run starts, and the number of runs per text."""
    runs_per_text = np.diff(np.searchsorted(starts, offsets))
    return np.repeat(np.arange(len(runs_per_text)), runs_per_text), runs_per_text


def _read_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a uint64. ``data`` must end with eight bytes of padding."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return windows[starts] << (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)


def _count_hashed_keys(salt: int, rows: np.ndarray, keys: np.ndarray) -> SparseFeatures:
    buckets = (splitmix64_hash(keys + salt) >> 64 - BUCKET_BITS).view(np.int64)
    entries, counts = np.unique(rows << BUCKET_BITS | buckets, return_counts=True)
    return SparseFeatures(
        entries >> BUCKET_BITS, entries & (1 << BUCKET_BITS) - 1, counts
    )
