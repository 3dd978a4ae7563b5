"""Near-duplicate embedding detection using an exact pigeonhole similarity join on subspaces.

Unit vectors with cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``. If their
coordinates are split into equal blocks, at least one block is within an equal share of that distance. Each block is
range-joined with that share as its threshold, and candidates are verified on the original vectors, so there are no
false negatives. A random rotation first spreads the differences between unrelated vectors over all blocks.

Each block's subspace is partitioned into bounding boxes with equal vector counts, and a vector is replicated only to
boxes within the threshold. Rotated coordinates are quantized to integers, and the threshold is widened to cover the
rounding error. All tasks therefore agree exactly on the first block in which a pair is within the threshold, and the
pair is counted only in that block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, size, transform, xxhash64

from pacemark.llm.forest import UnionFind
from pacemark.llm.rows import join_skewed
from pacemark.llm.vectors import as_matrix, group_by_tile, deduplicate_vectors
from pacemark.llm.workers import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    splitmix64_hash,
)
from pacemark.operators.graphs import connected_components
from pacemark.sources.files import stash

# Norm of a rotated vector before rounding. At this scale, dot products are exact in single precision.
_QUANTIZATION_SCALE = 1024

# Maximum number of coordinates sampled to fit the boxes. Boxes affect load balancing only, never the result.
_SAMPLE_COORDINATES = 1 << 23
_SAMPLES_PER_BOX = 64
_TILE_COORDINATES = 1 << 22

# Distances are computed in chunks of one k-d tree leaf by up to _PARTNER_ROWS other vectors.
_LEAF_ROWS, _PARTNER_ROWS = 256, 2048


def find_embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_dims: int = 8,
    tile_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least ``min_cosine`` and return one row per ``vec_id``.

    ``n_links`` is the number of direct neighbors, ``component_id`` is the minimum id in the connected component, and
    ``kept`` flags the vector with that id. Each task holds about two tiles of ``tile_rows`` vectors, by default four
    million coordinates each. ``tile_rows``, ``block_dims`` and the rotation ``seed`` do not affect the result.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Short vectors are
    zero-padded. Identical vectors are always linked and are deduplicated before the join. Rows with a null id are
    dropped, and the minimum finite vector is used for duplicate ids. Empty input returns no rows.
    """
    if (
        not -1 <= min_cosine <= 1
        or block_dims < 1
        or tile_rows is not None
        and tile_rows < 1
    ):
        raise ValueError(
            "min_cosine must be from -1 to 1, and block_dims and tile_rows must be positive"
        )
    # Sorts and joins compare the hash first, so full vectors are compared only when hashes are equal.
    hashed_df = stash(
        deduplicate_vectors(vectors).withColumn(
            "hash", xxhash64(transform("embedding", lambda x: x + 0))
        )
    )
    distinct_df = stash(
        hashed_df.filter("exists(embedding, x -> x != 0)")
        .groupBy("hash", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    num_vectors, max_dims = distinct_df.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    space = _Subspaces(-(-(max_dims or 1) // block_dims), block_dims, min_cosine)
    tile_rows = tile_rows or max(_TILE_COORDINATES // space.width, _LEAF_ROWS)
    matches_df = stash(
        _similarity_join(distinct_df, num_vectors, space, tile_rows, seed)
    )

    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        matches_df.selectExpr("node AS a", "leader AS b")
    )
    nodes_df = distinct_df.join(
        degrees_df.join(components_df, "node"), "node", "left"
    ).filter("copies > 1 OR links > 0")
    return join_skewed(hashed_df, nodes_df, ["hash", "embedding"], "left").selectExpr(
        "vec_id",
        "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "coalesce(component, node, vec_id) = vec_id AS kept",
    )


@dataclass(frozen=True)
class _Subspaces:
    blocks: int
    dims: int
    min_cosine: float

    @property
    def width(self) -> int:
        return self.blocks * self.dims

    @property
    def budget(self) -> int:
        """Per-block squared distance threshold, allowing a rounding error of up to one per coordinate difference."""
        return (
            int(
                (
                    _QUANTIZATION_SCALE
                    * np.sqrt((2 - 2 * self.min_cosine) / self.blocks)
                    + np.sqrt(self.dims)
                )
                ** 2
            )
            + 1
        )

    def points(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack quantized rotated coordinates into an array of shape (blocks, dims, vectors)."""
        coordinates = _unpack_matrix(codes, "i", self.width).T.astype(
            np.float32, order="C"
        )
        return coordinates.reshape(self.blocks, self.dims, len(codes))


@dataclass(frozen=True)
class _BoundingBox:
    """A subspace region with inclusive bounds, hash-partitioned into ``tiles`` tiles starting at ``first_tile``."""

    lower: np.ndarray
    upper: np.ndarray
    first_tile: int
    tiles: int


def _similarity_join(
    distinct_df: DataFrame,
    num_vectors: int,
    space: _Subspaces,
    tile_rows: int,
    seed: int,
) -> DataFrame:
    """Return each matched ``node`` per tile pair, with its local degree (``links``) and union-find root (``leader``)."""
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(space.width, space.width))
    ).Q
    schema = "node bigint, copies bigint, vector binary, code binary"
    quantized_df = stash(
        map_batches(distinct_df, partial(_rotate_and_quantize, rotation), schema)
    )

    sample_rows = max(
        1,
        min(
            4 * _SAMPLES_PER_BOX * (1 + num_vectors // tile_rows),
            _SAMPLE_COORDINATES // space.width,
        ),
    )
    sample_df = quantized_df.filter(
        pmod(xxhash64("node"), lit(1 + num_vectors // sample_rows)) == 0
    )
    sample = space.points(sample_df.select("code").toArrow()["code"])
    boxes = [_fit_boxes(points, num_vectors, tile_rows) for points in sample]

    schema = f"{quantized_df.schema.toDDL()}, block int, tile int, other int"
    routed_df = map_batches(
        quantized_df, partial(_route_to_tiles, space, boxes), schema
    ).selectExpr(
        "* EXCEPT (other)",
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
    )
    num_tiles = sum(box.tiles for block_boxes in boxes for box in block_boxes)
    tile_pairs = group_by_tile(
        routed_df,
        num_tiles * (1 + num_tiles // space.blocks // 4),
        "block",
        "low_tile",
        "high_tile",
    )
    return tile_pairs.applyInArrow(
        lambda table: _join_tiles(space, table),
        "node bigint, links bigint, leader bigint",
    )


def _to_scaled_doubles(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which preserves cosines and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1], out=vectors
    )


def _rotate_and_quantize(
    rotation: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        embeddings = as_matrix(batch["embedding"], len(rotation))
        vectors = _to_scaled_doubles(embeddings)
        codes = np.rint(
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ rotation
            * _QUANTIZATION_SCALE
        ).astype(np.int16)
        packed = {
            "vector": _pack_matrix(
                embeddings if embeddings.dtype == np.float32 else vectors
            ),
            "code": _pack_matrix(codes),
        }
        yield pa.record_batch(
            {"node": batch["node"], "copies": batch["copies"], **packed}
        )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to binary, which Spark copies in bulk rather than element by element as it does arrays."""
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def _unpack_matrix(
    rows: pa.Array | pa.ChunkedArray, dtype_kind: str, width: int
) -> np.ndarray:
    """Deserialize ``_pack_matrix`` rows into a matrix of the given NumPy dtype kind."""
    if not len(rows):
        return np.empty((0, width), dtype_kind)
    data, _ = flatten_bytes(
        rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    )
    return data.view(f"{dtype_kind}{len(data) // (len(rows) * width)}").reshape(
        len(rows), width
    )


def _kd_tree_leaves(
    points: np.ndarray, leaf_size: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the point indices and bounds of each k-d tree leaf.

    Nodes are split at the median until they hold at most ``leaf_size`` points or only identical ones.
    """
    unbounded = np.full((len(points), 1), np.inf, np.float32)
    stack = [(np.arange(points.shape[1]), -unbounded, unbounded)]
    while stack:
        indices, lower, upper = stack.pop()
        node_points = points[:, indices]
        if len(indices) <= leaf_size or not np.ptp(node_points, axis=1).any():
            yield indices, lower, upper
            continue
        axis = np.ptp(node_points, axis=1).argmax()
        pivot = min(np.floor(np.median(node_points[axis])), node_points[axis].max() - 1)
        left_upper = upper.copy()
        right_lower = lower.copy()
        left_upper[axis], right_lower[axis] = pivot, pivot + 1
        stack += [
            (indices[node_points[axis] <= pivot], lower, left_upper),
            (indices[node_points[axis] > pivot], right_lower, upper),
        ]


def _fit_boxes(
    sample: np.ndarray, num_vectors: int, tile_rows: int
) -> list[_BoundingBox]:
    samples_per_tile = tile_rows * max(sample.shape[1], 1) / max(num_vectors, 1)
    boxes, first_tile = [], 0
    for indices, lower, upper in _kd_tree_leaves(
        sample, max(samples_per_tile, _SAMPLES_PER_BOX)
    ):
        boxes.append(
            _BoundingBox(
                lower,
                upper,
                first_tile,
                max(1, int(np.ceil(len(indices) / samples_per_tile))),
            )
        )
        first_tile += boxes[-1].tiles
    return boxes


def _squared_distances_to_box(
    points: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    deltas = points - np.minimum(np.maximum(points, lower), upper)
    return np.einsum("ij,ij->j", deltas, deltas)


def _route_to_tiles(
    space: _Subspaces,
    boxes: list[list[_BoundingBox]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replicate each vector once per block and ``other`` tile within the threshold, including its own ``tile``."""
    for batch in batches:
        node_hashes = splitmix64_hash(batch["node"].to_numpy().view(np.uint64))
        for block, points in enumerate(space.points(batch["code"])):
            tile_ids = np.empty(len(batch), np.int32)
            for box in boxes[block]:
                in_box = ((box.lower <= points) & (points <= box.upper)).all(axis=0)
                tile_ids[in_box] = box.first_tile + node_hashes[in_box] % box.tiles
            tiled_batch = batch.append_column(
                "block", np.full_like(tile_ids, block)
            ).append_column("tile", tile_ids)
            for box in boxes[block]:
                nearby_rows = tiled_batch.filter(
                    _squared_distances_to_box(points, box.lower, box.upper)
                    <= space.budget
                )
                for other_tile in (
                    range(box.first_tile, box.first_tile + box.tiles)
                    if len(nearby_rows)
                    else ()
                ):
                    yield nearby_rows.append_column(
                        "other", np.full(len(nearby_rows), other_tile, np.int32)
                    )


def _join_tiles(space: _Subspaces, table: pa.Table) -> pa.Table:
    block, low_tile, high_tile = (
        table[name][0].as_py() for name in ("block", "low_tile", "high_tile")
    )
    nodes, copies, tile_ids = (
        table[name].to_numpy() for name in ("node", "copies", "tile")
    )
    points = space.points(table["code"])
    vectors = _to_scaled_doubles(_unpack_matrix(table["vector"], "f", space.width))
    sq_norms = np.einsum("bij,bij->bj", points, points)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    degrees = np.zeros(len(table), np.int64)
    union_find = UnionFind(len(table))
    right_indices = (
        None if low_tile == high_tile else np.flatnonzero(tile_ids == high_tile)
    )
    for pairs in _range_join(
        points[block], np.flatnonzero(tile_ids == low_tile), right_indices, space.budget
    ):
        left, right = pairs.ends()
        pairs.keep(
            pairs.products(vectors) / (norms[left] * norms[right]) >= space.min_cosine
        )
        for prev_block in range(block):
            left, right = pairs.ends()
            if not len(left):
                break
            sq_distances = (
                sq_norms[prev_block, left]
                + sq_norms[prev_block, right]
                - 2 * pairs.products(points[prev_block].T)
            )
            pairs.keep(sq_distances > space.budget)
        left, right = pairs.ends()
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        union_find.link(left, right)
    return pa.table(
        {"node": nodes, "links": degrees, "leader": nodes[union_find.leaders]}
    ).filter(degrees > 0)


@dataclass
class _CandidatePairs:
    """Candidate index pairs ``(lefts[i], rights[j])``."""

    lefts: np.ndarray
    rights: np.ndarray
    i: np.ndarray
    j: np.ndarray

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        return self.lefts[self.i], self.rights[self.j]

    def keep(self, mask: np.ndarray) -> None:
        self.i, self.j = self.i[mask], self.j[mask]

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Return each pair's dot product. In dense clusters, a matrix product is cheaper than gathering each pair."""
        if len(self.i) > 4 * (len(self.lefts) + len(self.rights)):
            return (vectors[self.lefts] @ vectors[self.rights].T)[self.i, self.j]
        left, right = self.ends()
        return np.einsum("ij,ij->i", vectors[left], vectors[right])


def _range_join(
    points: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray | None,
    max_sq_distance: int,
) -> Iterator[_CandidatePairs]:
    """Yield all left-right pairs within ``max_sq_distance``. Self-join the left side if ``right_indices`` is None."""
    leaves = [
        left_indices[indices[start : start + _LEAF_ROWS]]
        for indices, _, _ in _kd_tree_leaves(points[:, left_indices], _LEAF_ROWS)
        for start in range(0, len(indices), _LEAF_ROWS)
    ]
    is_self_join = right_indices is None
    probe_indices = np.concatenate(leaves) if is_self_join else right_indices
    probe_points = np.ascontiguousarray(points[:, probe_indices])
    # Append two coordinates so that the dot product of a left and a right point is their squared distance.
    sq_norms = np.einsum("ij,ij->j", points, points)
    ones = np.ones(points.shape[1], np.float32)
    left_augmented = np.column_stack([-2 * points.T, sq_norms, ones])
    right_augmented = np.column_stack([points.T, ones, sq_norms])
    for leaf in leaves:
        lower = points[:, leaf].min(axis=1, keepdims=True)
        upper = points[:, leaf].max(axis=1, keepdims=True)
        candidates = probe_indices[
            _squared_distances_to_box(probe_points, lower, upper) <= max_sq_distance
        ]
        for start in range(0, len(candidates), _PARTNER_ROWS):
            chunk = candidates[start : start + _PARTNER_ROWS]
            matches = np.flatnonzero(
                left_augmented[leaf] @ right_augmented[chunk].T <= max_sq_distance
            )
            pairs = _CandidatePairs(leaf, chunk, *np.divmod(matches, len(chunk)))
            if is_self_join and start == 0:
                # ``candidates`` holds this leaf first, then only later leaves, so i < j drops self and mirrored pairs.
                pairs.keep(pairs.i < pairs.j)
            yield pairs
        if is_self_join:
            probe_indices = probe_indices[len(leaf) :]
            probe_points = probe_points[:, len(leaf) :]
