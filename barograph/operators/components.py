"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.session import (
    MAX_ROWS_PER_TASK,
    materialize,
    register_pickle_by_value,
    choose_task_count,
)


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Label the endpoints of ``edges`` (bigint ``node`` and ``other``) with their ``component``.

    A component's label is one of its node ids. Nodes with no edge to another node are omitted.

    Each iteration finds the components within each range partition and picks a leader for each by
    random priority. Every node is mapped to its leader with the lowest priority value, and
    self-loops are dropped. As in randomised contraction (Bögeholz, Brand and Todor, 2020), this
    removes a constant fraction of the nodes of any graph, and nearly all of them when adjacent
    nodes have close ids. The final pass has at most a few thousand edges, so it runs in one task.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while (
        num_tasks := choose_task_count(
            edges.sparkSession, edges.count(), edges_per_task
        )
    ) > 1:
        partitioned_edges = edges.repartitionByRange(num_tasks, "node", "other")
        leaders = materialize(
            _find_local_leaders(partitioned_edges, seed=len(mappings))
        )
        mapping = leaders.groupBy("node").agg(
            F.min_by("leader", "draw").alias("renamed")
        )
        mappings.append(mapping)
        edges = leaders.select("node", F.col("leader").alias("other"))
        for endpoint in ("node", "other"):
            mapped_edges = edges.join(
                mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = (
                mapped_edges.drop(endpoint)
                .withColumnRenamed("renamed", endpoint)
                .distinct()
            )
        edges = _deduplicate_edges(edges)

    labels = _find_local_leaders(edges.coalesce(1), seed=0).select(
        "node", F.col("leader").alias("component")
    )
    for mapping in reversed(mappings):
        labelled = mapping.join(
            labels.withColumnRenamed("node", "renamed"), "renamed", "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "renamed").alias("component")
        )
    return labels


def with_component(
    df: DataFrame, edges: DataFrame, edges_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = df.join(connected_components(edges, edges_per_task), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return materialize(
        edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``'s per-partition ``leader`` and that leader's priority (``draw``)."""

    def select_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_arrays = [batch.to_numpy() for batch in batches]
        if edge_arrays:
            nodes, endpoints = np.unique(
                np.concatenate(edge_arrays), return_inverse=True
            )
            priorities = pd.util.hash_array(nodes + seed * 2**32).view(np.int64)
            roots = union_find_roots(endpoints.reshape(-1, 2), len(nodes))
            by_component = pd.Series(priorities).groupby(roots)
            leaders = by_component.transform("idxmin")
            yield pd.DataFrame(
                {"node": nodes, "leader": nodes[leaders], "draw": priorities[leaders]}
            )

    register_pickle_by_value(__name__)
    return edges.mapInPandas(select_leaders, "node bigint, leader bigint, draw bigint")


def union_find_roots(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node id in each node's component. Nodes are numbered from 0.

    Uses vectorised union-find: link each root to its smallest adjacent root, then compress paths.
    """
    parent = np.arange(node_count)
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return parent
