"""Exact top-k search by inner product using MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds its value for every vector in a shard. Each term's score
contribution has a known upper bound. Terms whose combined bounds can't beat the current k-th best score are
non-essential: only essential lists are traversed, and the rest are probed for the remaining candidates.
Each (query block, shard) pair is searched in one task, and the per-shard results are merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, transform

from pacemark.llm.vectors import (
    as_matrix,
    group_by_tile,
    is_finite,
    deduplicate_vectors,
)
from pacemark.llm.workers import ship_package
from pacemark.sources.files import stash

# Essential terms are recomputed after each chunk of a shard. Chunks grow as the threshold stabilizes.
_INITIAL_CHUNK_SIZE = 256
_CHUNK_GROWTH_FACTOR = 8

_INT64_INFO = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` with each component as ``floor(scale * x)``, dropping non-finite vectors."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_finite()).select("vec_id", quantized.alias("embedding"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``; see ``quantize``. With ``skip_own``, the vector with the
    query's own id is excluded. Each task holds about ``shard_rows`` vectors and ``block_rows`` queries.

    Ties are broken by lowest ``vec_id``, and all vectors are returned if there are fewer than ``k``. Rows with a null
    id, vector or component are ignored, and duplicate ids keep the smallest vector. Short vectors are zero-padded.
    Scores saturate at the int64 limits. If either input is empty, so is the result.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    blocks = 1 + queries.count() // block_rows
    shards = 1 + vectors.count() // shard_rows

    def to_tiles(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partition = f"int(pmod(xxhash64(vec_id), {num_partitions}))"
        replica = f"explode(sequence(0, {num_replicas - 1}))"
        tiled_df = df.selectExpr(
            "*", f"{partition} AS {partition_col}", f"{replica} AS {replica_col}"
        )
        return group_by_tile(tiled_df, blocks * shards, "block", "shard")

    ship_package(vectors.sparkSession)
    search = partial(_search_tile, k, skip_own)
    cogrouped = to_tiles(queries, "block", blocks, "shard", shards).cogroup(
        to_tiles(vectors, "shard", shards, "block", blocks)
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        cogrouped.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .selectExpr("query_id", rank, "vec_id", "score")
        .filter(col("rank") <= k)
    )


class IndexShard:
    """Posting lists for one shard of vectors. The vectors are dense, so each list has an entry for every vector."""

    def __init__(self, vectors: np.ndarray):
        self.size = len(vectors)
        self.postings = np.ascontiguousarray(vectors.T)
        self.highest, self.lowest = self.postings.max(
            axis=1, initial=0
        ), self.postings.min(axis=1, initial=0)

    def search(self, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors by descending score, breaking ties by lowest index."""
        upper_bounds = np.maximum(weights * self.highest, weights * self.lowest)
        terms = np.flatnonzero(weights)
        terms = terms[np.argsort(upper_bounds[terms])]
        cum_bounds = np.cumsum(upper_bounds[terms])
        best_rows = np.empty(0, np.int64)
        best_scores = np.empty(0, weights.dtype)
        start = 0
        while start < self.size:
            stop = min(
                max(start * _CHUNK_GROWTH_FACTOR, _INITIAL_CHUNK_SIZE), self.size
            )
            threshold = best_scores[-1] if len(best_rows) == k else -np.inf
            num_nonessential = np.count_nonzero(cum_bounds <= threshold)
            essential = terms[num_nonessential:]
            rows = np.arange(start, stop)
            scores = weights[essential] @ self.postings[essential, start:stop]
            for term, max_gain in zip(
                terms[:num_nonessential][::-1],
                cum_bounds[:num_nonessential][::-1],
                strict=True,
            ):
                candidates = np.flatnonzero(scores > threshold - max_gain)
                rows = rows[candidates]
                scores = scores[candidates]
                if not len(rows):
                    break
                scores += weights[term] * self.postings[term][rows]
            above_threshold = scores > threshold
            rows = np.append(best_rows, rows[above_threshold])
            scores = np.append(best_scores, scores[above_threshold])
            order = np.argsort(-scores, kind="stable")[:k]
            best_rows = rows[order]
            best_scores = scores[order]
            start = stop
        return best_rows, best_scores


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    if vectors.select("embedding").dtypes[0][1] not in {
        f"array<{size}int>" for size in ("tiny", "small", "", "big")
    }:
        raise TypeError(
            "embedding must be an array of whole numbers; quantize it first"
        )
    return stash(deduplicate_vectors(vectors).filter("embedding IS NOT NULL"))


def _search_tile(
    k: int, skip_own: bool, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    results = []
    if len(queries) and len(vectors):
        vectors = vectors.sort_by("vec_id")
        ids = vectors["vec_id"].to_numpy()
        matrix = as_matrix(vectors["embedding"])
        weights = as_matrix(queries["embedding"], matrix.shape[1])
        # float64 represents integers exactly up to 2 ** 53. Fall back to Python ints for larger scores.
        score_bound = np.abs(weights.astype(float)).sum(axis=1).max() * np.abs(
            matrix.astype(float)
        ).max(initial=0)
        dtype = np.float64 if score_bound < 2**51 else object
        shard = IndexShard(matrix.astype(dtype))
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), weights.astype(dtype), strict=True
        ):
            for row, score in zip(*shard.search(query, k + skip_own), strict=True):
                if not (skip_own and ids[row] == query_id):
                    results.append(
                        (
                            query_id,
                            ids[row],
                            min(max(int(score), _INT64_INFO.min), _INT64_INFO.max),
                        )
                    )
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 3).T),
        ["query_id", "vec_id", "score"],
    )
