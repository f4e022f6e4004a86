"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges always point from a ``node`` to a smaller ``root``. Each step preserves connectivity while redirecting edges
towards the minimum node of each component. Between steps, each task also contracts its own edges locally.
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.scaling.joins import look_up
from wattmend.sources.scratch import stage

EDGE_SCHEMA = "node long, root long"


def compute_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the minimum of its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    node_indices = np.arange(len(nodes))
    roots = node_indices.copy()
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return pa.record_batch(
        {
            "node": nodes[roots != node_indices],
            "root": nodes[roots[roots != node_indices]],
        }
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` of an edge list (two long columns) with the minimum node of its component as ``root``.

    Nodes that only have self-loops are omitted. Adjacency lists are never collected: the minimum neighbour is
    aggregated and joined back with :func:`look_up`. Edges are materialised at each step to truncate the lineage.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
            for batch in batches
        )

    links = links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )
    for step in cycle([_small_star, _large_star]):
        links = stage(
            links.where("node != root")
            .distinct()
            .mapInArrow(contract_edges, EDGE_SCHEMA),
            "links",
        )
        # A node has converged once it is a leaf with exactly one root, or a root with no outgoing edge.
        candidate_roots_df = links.union(links.select("root", "root"))
        nodes_df = candidate_roots_df.groupBy("node").agg(
            F.expr("min(root) AS least"), F.expr("min(root) < max(root) AS unsettled")
        )
        node_count, unconverged_count = nodes_df.agg(
            F.count("*"), F.count_if("unsettled")
        ).first()
        if not unconverged_count:
            return nodes_df.selectExpr("node", "least AS root")
        links = step(links, nodes_df.select("node", "least"), node_count)


def _small_star(links: DataFrame, least: DataFrame, count: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = look_up(
        links, least, ["node"], table_rows=count, spread_by="root", how="inner"
    )
    return joined_df.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _large_star(links: DataFrame, least: DataFrame, count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_by_root_df = least.withColumnRenamed("node", "root")
    joined_df = look_up(
        links, min_by_root_df, ["root"], table_rows=count, spread_by="node", how="inner"
    )
    return joined_df.selectExpr("node", "least AS root")
