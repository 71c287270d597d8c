"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from airtally.llm.arrays import mix64
from airtally.llm.runtime import Columns, map_stream
from airtally.llm.storage import store, store_aggregate
from airtally.sources.scratch import release_materialized

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with the id of its connected `component`.

    Each iteration splits the edges into partitions of about `edges_per_task` and finds the
    components within each. Every node is merged into the lowest-ranked node it is connected to in
    any partition, and the contracted graph feeds the next iteration. Ranks are reseeded each time,
    so even a path graph shrinks by a constant factor. The edges of a high-degree node are
    distributed like any others, which avoids skew.
    """
    merge_mappings = []
    edges = store_aggregate(edges.select("a", "b").distinct(), "edges")
    while True:
        num_partitions = math.ceil(edges.count() / edges_per_task)
        local_labels = map_stream(
            (
                edges.repartition(num_partitions, "a", "b")
                if num_partitions > 1
                else edges.coalesce(1)
            ),
            partial(_find_local_components, seed=len(merge_mappings)),
            "node long, component long, rank long",
        )
        if num_partitions <= 1:
            break
        min_rank_labels = local_labels.groupBy("node").agg(
            min_by("component", "rank").alias("component")
        )
        merge_mappings.append(store(min_rank_labels, "merges"))
        previous_df = edges
        edges = store_aggregate(_contract_edges(edges, merge_mappings[-1]), "edges")
        release_materialized(previous_df)

    labels = store(local_labels.drop("rank"), "components")
    release_materialized(edges)
    for mapping in reversed(merge_mappings):
        resolved = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
        previous_df = labels
        labels = store(resolved, "components")
        release_materialized(previous_df, mapping)
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = ("new_a", "new_b")
    contracted = edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return contracted.where("a != b").distinct()


def _find_local_components(
    slices: Iterator[pa.RecordBatch], seed: int
) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in slices
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    ranks, first_indices, node_indices = np.unique(
        mix64(mix64(endpoints) + np.uint64(seed)).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    a, b = node_indices.reshape(2, -1)
    parent = np.arange(len(ranks))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    nodes = endpoints[first_indices]
    yield {"node": nodes, "component": nodes[parent], "rank": ranks[parent]}
