"""Distributed connected components for graphs too large for a single task.

In each pass, tasks label the local components of their own batch of edges. When batches assign
conflicting labels to a node, edges between those labels form a contracted graph for the next pass.
Labels are chosen by a new random ranking each pass, so even long chains shrink geometrically.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from backtrail.llm.batches import Batches, map_batches
from backtrail.llm.words import mix64
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize

_PROPOSALS_SCHEMA = "node long, name long, rank long"


def connected_components(
    edges_df: DataFrame, links_per_task: int = 10_000
) -> DataFrame:
    """Return ``node, component`` for each endpoint of the ``node, other`` edges.

    Each component is labelled with one of its nodes. Small batches merge few nodes, so the task
    count shrinks with the graph to target at least ``links_per_task`` edges per task.
    """
    edges_df = materialize(edges_df)
    components_df = edges_df.limit(0)
    for pass_no in itertools.count():
        num_tasks = math.ceil(2 * edges_df.count() / links_per_task)
        if num_tasks == 0:
            return components_df.toDF("node", "component")
        bidirectional_df = edges_df.union(edges_df.select("other", "node"))
        # Range partitioning co-locates a node's edges unless there are too many for one task.
        partitioned_df = bidirectional_df.repartitionByRange("node", "other").coalesce(
            num_tasks
        )
        merge_fn = partial(_merge_batches, pass_no=pass_no)
        proposals_df = materialize(
            map_batches(
                partitioned_df.sortWithinPartitions("node"), merge_fn, _PROPOSALS_SCHEMA
            )
        )
        labels_df = proposals_df.groupBy("node").agg(
            min_by("name", "rank").alias("chosen")
        )
        label_lookup = LookupTable(materialize(labels_df.coalesce(num_tasks)), ["node"])
        if pass_no == 0:
            components_df = label_lookup.table
        else:
            relabelled_df = label_lookup.join_to(
                components_df.toDF("member", "node"), "left"
            )
            components_df = materialize(
                relabelled_df.select("member", coalesce("chosen", "node"))
            )
        conflicts_df = label_lookup.join_to(proposals_df).filter(
            col("name") != col("chosen")
        )
        edges_df = (
            conflicts_df.select("name", "chosen").distinct().toDF("node", "other")
        )
        edges_df = materialize(edges_df.coalesce(num_tasks))


def _merge_batches(batches: Batches, pass_no: int) -> Iterator[dict]:
    for batch in batches:
        endpoints = np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        ranks = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(pass_no)).view(
            np.int64
        )
        node_idx, root_idx = _local_components(ranks)
        endpoints = endpoints.ravel()
        ranks = ranks.ravel()
        yield {
            "node": endpoints[node_idx],
            "name": endpoints[root_idx],
            "rank": ranks[root_idx],
        }


def build_spanning_forest(endpoints: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce a 2 x N edge array to one edge per non-root node, preserving connectivity."""
    node_idx, root_idx = _local_components(endpoints)
    non_root = node_idx != root_idx
    return {
        "node": endpoints.ravel()[node_idx[non_root]],
        "other": endpoints.ravel()[root_idx[non_root]],
    }


def _local_components(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices into ``endpoints`` of each node and of its component's minimum node."""
    _, node_idx, inverse = np.unique(
        endpoints.ravel(), return_index=True, return_inverse=True
    )
    active_edges = inverse.reshape(endpoints.shape)
    root = np.arange(len(node_idx))
    while active_edges.size:
        np.minimum.at(root, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        active_edges = root[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    return node_idx, node_idx[root]
