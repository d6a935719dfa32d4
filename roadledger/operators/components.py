"""Connected components of a graph of any size.

A graph too large for one task is reduced by randomized contraction (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020): every node merges into the neighbour with the
lowest hash. Each iteration removes a constant fraction of the nodes in expectation, regardless of topology,
so even a long path needs only O(log n) iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.scratch import write_scratch_table

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the undirected edge list ``a, b``.

    Each component is identified by one of its nodes. Isolated nodes must be passed as self-loops.
    The result is materialized as a scratch table.
    """
    edges, edge_count = write_scratch_table(_deduplicate_edges(edges))
    node_mappings = []
    while edge_count > EDGES_PER_TASK:
        node_mapping, _ = write_scratch_table(
            _find_min_hash_neighbours(edges, seed=len(node_mappings))
        )
        node_mappings.append(node_mapping)
        edges, edge_count = write_scratch_table(_contract_edges(edges, node_mapping))
    labels, _ = write_scratch_table(_label_components_in_memory(edges))
    for node_mapping in reversed(node_mappings):
        # A target with no remaining edges is a fully contracted component, so it becomes the component ID.
        joined_df = node_mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels, _ = write_scratch_table(
            joined_df.selectExpr("node", "coalesce(component, target) AS component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, target``, where ``target`` has the lowest hash among the node and its neighbours."""
    min_endpoint = f"least(struct(xxhash64({seed}, a), a AS node), struct(xxhash64({seed}, b), b AS node))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS lower_end"
    )
    return endpoints.groupBy("node").agg(F.expr("min(lower_end).node AS target"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Map each endpoint to its target, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(node_mapping.toDF(endpoint, f"target_{endpoint}"), endpoint)
    return _deduplicate_edges(
        edges.selectExpr("target_a AS a", "target_b AS b").filter("a <> b")
    )


def _label_components_in_memory(edges: DataFrame) -> DataFrame:
    """Label a graph of at most ``EDGES_PER_TASK`` edges in memory, using tree hooking and path compression."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_components(batches):
        if not (batches := list(batches)):
            return
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in batches]
        ).dictionary_encode()
        nodes, (a, b) = endpoints.dictionary, np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(nodes))
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
