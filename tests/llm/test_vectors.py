from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from pacemark.llm.maxscore import IndexShard, quantize, top_k
from pacemark.llm.subspace import find_embedding_groups
from tests.llm.corpus import to_multiset, create_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
INTEGER_VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.int64())}
)


def create_vector_df(spark, matrix, schema=VECTOR_SCHEMA):
    return create_df(spark, list(enumerate(matrix.tolist())), schema)


@pytest.mark.parametrize(
    ("low", "high", "density"), [(-100, 100, 1), (-1, 2, 1), (0, 50, 0.1), (-9, 0, 0.5)]
)
def test_shard_search_matches_brute_force(low, high, density):
    rng = np.random.default_rng(0)
    vectors = rng.integers(low, high, (3000, 24)) * (rng.random((3000, 24)) < density)
    shard = IndexShard(vectors.astype(float))
    for query in [*vectors[:40], *-vectors[:10], np.zeros(24)]:
        indices, scores = shard.search(query.astype(float), 7)
        assert (
            indices.tolist()
            == np.argsort(-(vectors @ query), kind="stable")[:7].tolist()
        )
        assert scores.tolist() == (vectors[indices] @ query).tolist()


def test_top_k_is_exact_across_shards(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, (1500, 12))
    matrix[::3] = matrix[0]
    vectors_df = create_vector_df(spark, matrix, INTEGER_VECTOR_SCHEMA)
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -1000)
    neighbors_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        5,
        skip_own=True,
        shard_rows=400,
        block_rows=30,
    )
    assert to_multiset(neighbors_df) == to_multiset(
        (query_id, rank, neighbor_id, scores[query_id, neighbor_id])
        for query_id in range(0, 1500, 20)
        for rank, neighbor_id in enumerate(
            np.argsort(-scores[query_id], kind="stable")[:5], 1
        )
    )


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (1, [2.0, 0.0]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, -1e15, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [nan, 1.0]),
        (7, [inf, 1.0]),
        (8, [None, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = quantize(create_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA))
    assert to_multiset(
        top_k(vectors_df.filter("vec_id IN (1, 5, 6)"), vectors_df, 9, skip_own=True)
    ) == to_multiset([(1, 1, 4, 256 * 10**15), (1, 2, 2, 256 * 128), (1, 3, 3, 0)])
    assert to_multiset(
        top_k(vectors_df.filter("vec_id = 4"), vectors_df, 1)
    ) == to_multiset([(4, 1, 4, 2**63 - 1)])
    assert (
        top_k(vectors_df, vectors_df.limit(0), 3).collect()
        == top_k(vectors_df.limit(0), vectors_df, 3).collect()
        == []
    )
    with pytest.raises(TypeError, match="quantize"):
        top_k(vectors_df, create_df(spark, valid_rows, VECTOR_SCHEMA), 3)


@pytest.mark.parametrize(
    ("min_cosine", "block_dims", "tile_rows"),
    [(0.9, 8, 16_384), (0.9, 4, 250), (0.6, 7, 500)],
)
def test_link_counts_and_groups_match_brute_force(
    spark, min_cosine, block_dims, tile_rows
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(1200, 30))
    matrix[300:700] = (
        matrix[rng.integers(300, size=400)]
        + rng.uniform(0.3, 0.6, (400, 1)) * matrix[300:700]
    )
    matrix[700:1100] = matrix[0] + 1e-6 * matrix[700:1100]
    matrix[1100:] = matrix[rng.integers(295, 305, size=100)] * rng.choice(
        [1, 1, 3], (100, 1)
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency, component_ids = unit_vectors @ unit_vectors.T >= min_cosine, np.arange(
        1200
    )
    while (
        (propagated_ids := np.where(adjacency, component_ids, 1200).min(axis=1))
        != component_ids
    ).any():
        component_ids = propagated_ids
    groups_df = find_embedding_groups(
        create_vector_df(spark, matrix), min_cosine, block_dims, tile_rows
    )
    assert to_multiset(groups_df) == to_multiset(
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(1200)
    )


def test_dense_float32_cluster_links_are_counted_across_chunks(spark):
    rng = np.random.default_rng(3)
    matrix = np.concatenate(
        [1 + 0.01 * rng.normal(size=(2500, 16)), [[0.0, 1.0] * 8, [-0.0, 1.0] * 8]]
    )
    groups_df = find_embedding_groups(
        create_vector_df(
            spark,
            matrix,
            VECTOR_SCHEMA.set(1, pa.field("embedding", pa.list_(pa.float32()))),
        )
    )
    assert to_multiset(groups_df.select("n_links", "component_id")) == {
        (2499, 0): 2500,
        (1, 2500): 2,
    }


def test_grouping_handles_edge_case_vectors(spark):
    at_threshold = [(1, [1.0]), (1, [1.0]), (2, [9.0, 3.0, 3.0, 1.0])]
    extreme_magnitudes = [(3, [0.0, 1e300]), (4, [0.0, 1e-300])]
    singletons = [
        (5, None),
        (6, [nan]),
        (7, [inf]),
        (8, [1.0, None]),
        (9, []),
        (10, [0.0]),
        (11, [0.0]),
        (12, [-1.0]),
    ]
    groups_df = find_embedding_groups(
        create_df(
            spark,
            [*at_threshold, *extreme_magnitudes, *singletons, (None, [1.0])],
            VECTOR_SCHEMA,
        )
    )
    expected_pairs = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert to_multiset(groups_df) == to_multiset(
        expected_pairs + [(n, 0, n, True) for n, _ in singletons]
    )
    assert find_embedding_groups(create_df(spark, [], VECTOR_SCHEMA)).collect() == []
