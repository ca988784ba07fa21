"""Connected components using large-star/small-star (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairweather.functions.expressions import named_columns
from fairweather.operators.arrays import as_numpy, rebatch_as_tables
from fairweather.operators.joins import join_summary
from fairweather.sources.scratch import IterationMaterializer


def connected_components(edges: DataFrame, batch_size: int = 500_000) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves get no row.

    ``edges`` has two integer columns. The number of iterations grows logarithmically with the longest path.
    Each iteration is materialized to shared storage and releases the previous one. To reduce the number of
    iterations, each task first contracts batches of ``batch_size`` edges into stars locally.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, rebatch_as_tables(batches, batch_size))

    materializer = IterationMaterializer()
    pairs = edges.toDF("a", "b").where("a <> b")
    links = pairs.select(
        *named_columns(node="bigint(greatest(a, b))", root="bigint(least(a, b))")
    ).distinct()
    while True:
        links = materializer.store(links)
        coalesced = links.coalesce(max(1, math.ceil(links.count() / batch_size)))
        links = materializer.store(
            coalesced.mapInArrow(contract_partition, links.schema)
        )
        if _is_star_forest(links):
            return links.distinct()
        links = _small_star(materializer.store(_large_star(links)))


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = (
        links.groupBy("node")
        .agg(*named_columns(least="min(root)"))
        .toDF("root", "least")
    )
    return (
        join_summary(links, min_roots, ["root"], "left")
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots = links.groupBy("node").agg(*named_columns(least="min(root)"))
    relinked = join_summary(links, min_roots, ["node"]).select(
        *named_columns(node="IF(root = least, node, root)", root="least")
    )
    return relinked.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    bounds = (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(*named_columns(least="min(neighbour)", greatest="max(neighbour)"))
    )
    return bounds.where("least < node AND least < greatest").isEmpty()


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Link each non-root node directly to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(
        np.stack([as_numpy(links, "node"), as_numpy(links, "root")]),
        return_inverse=True,
    )
    src, dst = endpoints.reshape(2, len(links))
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})
