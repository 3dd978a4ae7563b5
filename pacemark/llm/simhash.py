"""SimHash near-duplicate detection using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. Each fingerprint is
indexed under its (position, byte) pairs, and only pairs that share at least ``8 - d`` posting lists are
compared bit by bit.

One posting list holds 1/256 of the corpus, so the index is partitioned by a pair's first matching positions.
A cell is a bucket of fingerprints that match at those key positions, and a task counts matches at the later
positions within each cell. Larger corpora and denser clusters use more key positions, which never changes
which pairs are found.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    sort_array,
)
from xxhash import xxh64_intdigest

from pacemark.llm.forest import UnionFind
from pacemark.llm.rows import join_skewed, row_key, distinct_keyed_rows
from pacemark.llm.workers import bounded_slices, concat_ranges, map_batches, map_texts
from pacemark.operators.graphs import connected_components
from pacemark.sources.files import stash

_FINGERPRINT_BYTES = 8
_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_ENTRIES_PER_INDEX = 1 << 16
_HITS_PER_CHUNK = 1 << 19


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the minimum id in its group.

    Fingerprints are linked if their Hamming distance is at most ``max_distance`` (0 to 3), and groups are the
    connected components. Cells with more than ``cell_rows`` fingerprints are subdivided without affecting the result.

    Null or blank text has fingerprint zero and is linked like any other. Every row is returned, including
    duplicates, and sharing an id does not link rows. A group whose ids are all null has a null ``component_id``.
    Empty input returns no rows.
    """
    members_df = stash(_assign_groups(docs, shingle_words, max_distance, cell_rows))
    component_ids_df = members_df.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_skewed(members_df, component_ids_df, "group").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 4096,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``find_simhash_groups`` group, retaining all columns.

    The row with the minimum ``doc_id`` is kept. Null ids sort last, and ties are broken by row hash.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance, cell_rows)
    canonical_keys_df = members_df.groupBy("group").agg(F.min("key").alias("key"))
    return distinct_keyed_rows(docs).join(canonical_keys_df, "key").select("row.*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLES_PER_CHUNK
    ):
        bits = np.unpackbits(np.fromiter(hashes, "<u8", len(hashes)).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, cell_rows: int = 4096
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within ``max_distance``."""
    if not 0 <= max_distance <= 3:
        raise ValueError(f"max_distance must be from 0 to 3, got {max_distance}")
    min_matches = _FINGERPRINT_BYTES - max_distance
    distinct_df = stash(fingerprints.select("fingerprint").distinct())
    num_distinct = distinct_df.count()
    depth = next(
        (
            depth
            for depth in range(1, min_matches)
            if 4 * num_distinct <= cell_rows * 256**depth
        ),
        min_matches,
    )
    entries_df = _subdivide_cells(
        distinct_df.withColumn("mask", lit(0).cast("bigint")), 0, depth, max_distance
    )

    # Key oversized cells on all guaranteed matching positions, which caps each at 256 ** max_distance values.
    oversized_df = stash(
        entries_df.groupBy("mask", "cell").count().filter(col("count") > cell_rows)
    )
    if not oversized_df.isEmpty():
        subdivided_df = _subdivide_cells(
            entries_df.join(oversized_df, ["mask", "cell"], "semi"),
            depth,
            min_matches,
            max_distance,
        )
        entries_df = entries_df.join(
            oversized_df, ["mask", "cell"], "anti"
        ).unionByName(subdivided_df)
    cells_df = entries_df.groupBy("mask", "cell").agg(
        sort_array(collect_list("fingerprint")).alias("members")
    )
    return map_batches(
        cells_df.filter("size(members) > 1"),
        partial(_link_cells, max_distance),
        "a bigint, b bigint",
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, the minimum fingerprint in its component."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    fingerprints_df = stash(
        docs.select(
            row_key(),
            map_texts(docs, compute_fingerprints, "bigint").alias("fingerprint"),
        )
    )
    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance, cell_rows)
    )
    joined_df = join_skewed(
        fingerprints_df,
        components_df.selectExpr("node AS fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return joined_df.select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def _subdivide_cells(
    entries_df: DataFrame, depth: int, target_depth: int, max_distance: int
) -> DataFrame:
    """Replicate entries from cells keyed on ``depth`` positions to all their subcells keyed on ``target_depth``.

    A near-duplicate pair's first ``target_depth`` matching positions are among the first ``target_depth + max_distance``.
    """
    masks_by_prefix: dict[tuple[int, ...], list[Column]] = {}
    for positions in combinations(range(target_depth + max_distance), target_depth):
        masks_by_prefix.setdefault(positions[:depth], []).append(_byte_mask(positions))
    child_masks = map_from_arrays(
        array(*map(_byte_mask, masks_by_prefix)),
        array(*map(array, masks_by_prefix.values())),
    )
    exploded_df = entries_df.select(
        "fingerprint", explode(child_masks[col("mask")]).alias("mask")
    )
    return exploded_df.selectExpr("fingerprint", "mask", "fingerprint & mask AS cell")


def _byte_mask(positions: tuple[int, ...]) -> Column:
    mask_bytes = bytes(
        0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES)
    )
    return lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("bigint")


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in bounded_slices(
            batch["members"].value_lengths().to_numpy(), _ENTRIES_PER_INDEX
        ):
            members = batch["members"][chunk]
            cell_ids = np.repeat(
                np.arange(len(members)), members.value_lengths().to_numpy()
            )
            fingerprints = members.flatten().to_numpy()
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            union_find = UnionFind(len(nodes))
            masks = batch["mask"][chunk].to_numpy()[cell_ids]
            for left, right in _find_candidate_pairs(
                fingerprints, cell_ids, masks, _FINGERPRINT_BYTES - max_distance
            ):
                is_match = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                union_find.link(
                    node_indices[left[is_match]], node_indices[right[is_match]]
                )
            is_non_root = nodes != nodes[union_find.leaders]
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[union_find.leaders[is_non_root]]}
            )


def _find_candidate_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, masks: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-cell index pairs with at least ``min_matches`` matching bytes across key and later positions."""
    masks = masks.view(np.uint64)
    num_key_bytes = np.bitwise_count(masks) // 8
    inverted_index = []
    for position in range(_FINGERPRINT_BYTES):
        # If the cell key alone has enough matches, index its last position so every pair in the cell is generated.
        remaining_masks = masks >> 8 * position
        is_indexed = (remaining_masks == 0) | (remaining_masks == 0xFF) & (
            num_key_bytes == min_matches
        )
        terms = cell_ids << 8 | fingerprints >> 8 * position & 0xFF
        postings = np.argsort(terms, kind="stable")
        starts = np.searchsorted(terms[postings], terms)
        inverted_index.append(
            (postings, starts, (np.argsort(postings) - starts) * is_indexed)
        )

    indices = np.arange(len(fingerprints))
    for chunk in bounded_slices(
        sum(num_preceding for _, _, num_preceding in inverted_index), _HITS_PER_CHUNK
    ):
        hits = [
            np.repeat(indices[chunk], num_preceding[chunk]) * len(fingerprints)
            + postings[concat_ranges(starts[chunk], num_preceding[chunk])]
            for postings, starts, num_preceding in inverted_index
        ]
        pairs, hit_counts = np.unique(np.concatenate(hits), return_counts=True)
        left, right = np.divmod(pairs, len(fingerprints))
        is_candidate = num_key_bytes[left] + hit_counts >= min_matches
        yield left[is_candidate], right[is_candidate]
