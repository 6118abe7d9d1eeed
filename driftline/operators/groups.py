"""Group symbols by the connected components of the link graph.

This uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). The number of iterations is logarithmic in path length, and no step collects all of a
symbol's neighbours in one task. Between iterations, each task contracts its own edges locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftline.operators.skew import salted_join
from driftline.sources.workspace import materialize


def find_connected_components(symbols: DataFrame, links: DataFrame) -> DataFrame:
    """Label each distinct `symbol` with its component's minimum symbol and size.

    `links` is an edge list with columns `symbol_a` and `symbol_b`.
    """
    edge_exprs = (
        "greatest(symbol_a, symbol_b) AS symbol",
        "least(symbol_a, symbol_b) AS neighbour",
    )
    edges = materialize(
        _contract_edges_per_batch(links.selectExpr(*edge_exprs).distinct())
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _contract_edges_per_batch(_small_star(materialize(_large_star(edges))))
        )

    labelled = symbols.join(edges, "symbol", "left").selectExpr(
        "symbol", "coalesce(neighbour, symbol) AS group_symbol"
    )
    component_sizes = edges.groupBy(col("neighbour").alias("group_symbol")).agg(
        expr("count(*) + 1 AS size")
    )
    labelled_with_sizes = salted_join(
        labelled, component_sizes, ["group_symbol"], "symbol", "left"
    )
    return labelled_with_sizes.selectExpr(
        "symbol", "group_symbol", "coalesce(size, 1) AS group_size"
    )


def _contract_edges_per_batch(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch's edges with direct edges to the minimum symbol of each batch-local component."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, endpoints = np.unique(
                [column.to_numpy(zero_copy_only=False) for column in batch],
                return_inverse=True,
            )
            parents = np.arange(len(symbols))
            while not np.array_equal(*parents[endpoints]):
                np.minimum.at(
                    parents,
                    parents[endpoints].max(axis=0),
                    parents[endpoints].min(axis=0),
                )
                parents = parents[parents]
            non_root_mask = parents != np.arange(len(symbols))
            yield pa.record_batch(
                [symbols[non_root_mask], symbols[parents[non_root_mask]]], batch.schema
            )

    return edges.mapInArrow(
        contract_batches, "symbol string, neighbour string"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, symbol, neighbour, neighbour, symbol) AS (symbol, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    min_neighbours = adjacency.groupBy("symbol").agg(
        expr("min(neighbour) AS least_neighbour")
    )
    return salted_join(edges, min_neighbours, ["symbol"], "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each symbol's larger neighbours to the minimum of its neighbourhood, including itself."""
    adjacency = _symmetrize_edges(edges)
    larger_neighbours = _with_min_neighbour(
        adjacency.filter("neighbour > symbol"), adjacency
    )
    return larger_neighbours.selectExpr(
        "neighbour AS symbol", "least(symbol, least_neighbour) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each symbol and its smaller neighbours to its minimum neighbour."""
    source_expr = "IF(neighbour = least_neighbour, symbol, neighbour) AS symbol"
    return (
        _with_min_neighbour(edges, edges)
        .selectExpr(source_expr, "least_neighbour AS neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every symbol with a smaller neighbour has exactly one neighbour."""
    is_unconverged = expr("count(*) > 1 AND bool_or(neighbour < symbol) AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("symbol")
        .agg(is_unconverged)
        .filter("unsettled")
        .isEmpty()
    )
