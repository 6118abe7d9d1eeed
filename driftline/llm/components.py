"""Connected components of a graph with 64-bit node ids, using randomised contraction.

Each round merges every node into the neighbour that comes first in a new random ordering, which removes a constant
fraction of the nodes regardless of graph topology (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). The only per-node aggregate is a minimum, so there is no limit on node degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from driftline.operators.skew import salted_join
from driftline.sources.workspace import materialize, materialize_and_count

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node` and `root` for each endpoint of the edges (`a`, `b`), with one root per connected component.

    The graph is contracted until at most `links_per_task` edges remain, which are then resolved in a single task.
    Self-loops are ignored.
    """
    edges, n_edges = materialize_and_count(edges.select("a", "b").filter("a != b"))
    node_mappings = []
    while n_edges > links_per_task:
        node_mappings.append(
            materialize(_pick_min_hash_neighbours(edges, seed=len(node_mappings)))
        )
        edges, n_edges = materialize_and_count(
            _contract_graph(edges, node_mappings[-1])
        )

    roots = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_local_components, "node bigint, root bigint"
        )
    )
    for node_mapping in reversed(node_mappings):
        joined = salted_join(
            node_mapping,
            roots.withColumnRenamed("node", "into"),
            ["into"],
            "node",
            "left",
        )
        roots = materialize(
            joined.select("node", coalesce("root", "into").alias("root"))
        )
    return roots


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's local component."""
    nodes, endpoints = np.unique(np.stack((a, b)), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return nodes, nodes[parents]


def _pick_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return adjacency.groupBy("node").agg(
        min_by("neighbour", xxhash64(lit(seed), "neighbour")).alias("into")
    )


def _contract_graph(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for join_key, other_col in ("ab", "ba"):
        joined = salted_join(
            edges,
            node_mapping.withColumnRenamed("node", join_key),
            [join_key],
            other_col,
        )
        edges = joined.select(col("into").alias(join_key), other_col)
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(local_roots(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["node", "root"],
        )
