"""Graph algorithms whose number of iterations is logarithmic in the path length."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pacemark.operators.frames import union
from pacemark.operators.skew import lookup_join
from pacemark.sources.files import materialize, stash

# Session config: the number of edges a task processes in memory at a time.
LINKS_PER_CHUNK_CONF = "spark.pacemark.linksPerChunk"

_DEFAULT_LINKS_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)`` between strings or integers. Self-loops are
    allowed. Return each ``node`` with its component's smallest node as ``component`` and node count as ``size``.

    Each iteration contracts the graph: tasks run union-find on chunks of edges, each node takes the
    lowest-hash leader across its chunks, and only edges between different leaders are kept, until they
    fit in one chunk. The hash is reseeded in each iteration, so long chains contract as fast as
    star graphs do.
    """
    chunk_size = int(
        edges.sparkSession.conf.get(LINKS_PER_CHUNK_CONF, str(_DEFAULT_LINKS_PER_CHUNK))
    )
    # A retried task must see the same chunks, so persist the edges first to fix their order.
    edges, leader_maps = stash(edges), []
    while (num_chunks := -(-edges.count() // chunk_size)) > 1:
        iteration = len(leader_maps)
        local_components = materialize(
            _find_local_components(
                edges.coalesce(num_chunks), chunk_size, iteration
            ).selectExpr(
                "node",
                "piece",
                f"min_by(offered, struct(xxhash64(offered, {iteration}), offered))"
                " OVER (PARTITION BY node) AS leader",
            )
        )
        leader_maps.append(local_components.select("node", "leader").distinct())
        # A node has one row per chunk and a local component is confined to one chunk, so neither window is skewed.
        edges = stash(
            local_components.select("piece", "leader")
            .distinct()
            .selectExpr("leader AS a", "min(leader) OVER (PARTITION BY piece) AS b")
            .where("a != b")
            .distinct()
        )

    labels = stash(
        _find_local_components(
            edges.coalesce(1), chunk_size, len(leader_maps)
        ).selectExpr("node", "offered AS leader")
    )
    for leader_map in reversed(leader_maps):
        parent_labels = labels.selectExpr("node AS leader", "leader AS top")
        joined = lookup_join(leader_map, parent_labels, ["leader"], ["node"], "left")
        labels = materialize(joined.selectExpr("node", "nvl(top, leader) AS leader"))
    components = labels.groupBy("leader").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return lookup_join(labels, components, ["leader"], ["node"]).drop("leader")


def _find_local_components(edges: DataFrame, chunk_size: int, seed: int) -> DataFrame:
    """Per chunk of edges, return each node's component id (``piece``) and its lowest-hash member (``offered``)."""

    # These are closures, so that executors don't need this package installed.
    def union_find(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
        hashes, row_ids = np.empty((2, len(nodes)), np.int64)
        hashes[endpoints] = np.concatenate([chunk["draw_a"], chunk["draw_b"]])
        row_ids[endpoints] = np.tile(chunk["row"], 2)
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = nodes[hash_order]
        row_ids = row_ids[hash_order]
        return pd.DataFrame(
            {"node": nodes, "offered": nodes[parent], "piece": row_ids[parent]}
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield union_find(pd.concat(buffer))
                buffer = []
        if buffer:
            yield union_find(pd.concat(buffer))

    # Cast strings to binary, because pandas treats strings that differ only after a NUL as equal.
    node_type = dict(edges.dtypes)["a"]
    udf_type = "binary" if node_type == "string" else node_type
    return (
        edges.selectExpr(
            f"{udf_type}(a) AS a",
            f"{udf_type}(b) AS b",
            f"xxhash64(a, {seed}) AS draw_a",
            f"xxhash64(b, {seed}) AS draw_b",
            "monotonically_increasing_id() AS row",
        )
        .mapInPandas(
            process_partition, f"node {udf_type}, offered {udf_type}, piece bigint"
        )
        .selectExpr(
            f"{node_type}(node) AS node", f"{node_type}(offered) AS offered", "piece"
        )
    )


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its ``root`` and ``depth`` by pointer jumping along ``parent``.

    A root is a node that has no row, no parent, or itself as parent. Both results are null for a
    path that leads into a cycle. Each iteration doubles the jump length, and once an iteration
    resolves no new nodes, all remaining paths must lead into cycles.
    """
    # A checkpoint would inherit the join's size estimate, which squares with every iteration.
    state = stash(
        pointers.selectExpr(
            "node",
            "parent",
            "nvl(parent, node) AS root",
            "int(nvl(parent != node, false)) AS depth",
            "nvl(parent = node, true) AS ended",
        )
    )
    unresolved_count = state.where("NOT ended").count()
    while unresolved_count:
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, ended) AS ahead"
        )
        advanced = lookup_join(
            state.where("NOT ended"), ancestors, ["root"], ["node"], "left"
        ).selectExpr(
            "node",
            "parent",
            "nvl(ahead.root, root) AS root",
            "depth + nvl(ahead.depth, 0) AS depth",
            "nvl(ahead.ended, true) AS ended",
        )
        state = stash(union(state.where("ended"), advanced).hint("rebalance"))
        previous_count = unresolved_count
        unresolved_count = state.where("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return state.selectExpr(
        "node",
        "parent",
        "IF(ended, root, NULL) AS root",
        "IF(ended, depth, NULL) AS depth",
    )
