"""Connected components, computed by recursively contracting size-bounded graph partitions."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ovenroute.llm.frames import attach
from ovenroute.llm.ragged import mix64
from ovenroute.llm.tasks import map_partitions
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import Workspace

LINKS_PER_TASK = 1_000_000


def connected_components(
    workspace: Workspace,
    edges: DataFrame,
    edge_count: int,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return each node ``id`` in ``edges`` with its smallest reachable id as ``component``.

    ``edges`` is a materialized table of ``edge_count`` rows with columns ``a`` and ``b``. Each task
    contracts the components of its partition to leader nodes. A node in two partitions connects its
    leaders in the next, smaller graph. Leaders are chosen by hash, so even a long chain takes
    O(log n) rounds, and a high-degree node's edges are split across as many tasks as needed.
    """
    if edge_count <= links_per_task:
        return _contract_links(edges.repartition(1), None).selectExpr(
            "id", "leader AS component"
        )
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    partitioned = symmetric_edges.repartitionByRange(
        -(-2 * edge_count // links_per_task), "a", "b"
    )
    # Each node has at most one row per task, so window partitions stay small.
    contracted = workspace.store(
        _contract_links(partitioned, edge_count).selectExpr(
            "id",
            "leader",
            "min(IF(at_home, leader, NULL)) OVER (PARTITION BY id) AS home_leader",
        )
    )
    leader_edges = contracted.filter("leader <> home_leader").selectExpr(
        "least(leader, home_leader) AS a", "greatest(leader, home_leader) AS b"
    )
    next_edges, metrics = workspace.store_measuring(
        leader_edges.distinct(), links="count(*)"
    )
    leader_roots = connected_components(
        workspace, next_edges, metrics["links"], links_per_task
    )
    node_leaders = contracted.selectExpr("id", "home_leader AS leader").distinct()
    joined = attach(
        workspace, node_leaders, leader_roots.toDF("leader", "top"), "leader", "left"
    )
    node_roots = workspace.store(
        joined.selectExpr("id", "coalesce(top, leader) AS top")
    )
    component_ids = summarise(node_roots, "top", component="min(id)")
    return attach(workspace, node_roots, component_ids, "top").select("id", "component")


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the lowest node reachable via edges ``a``-``b``."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
    return parents


def _contract_links(edges: DataFrame, seed: int | None) -> DataFrame:
    schema = "id BIGINT, leader BIGINT, at_home BOOLEAN"
    return map_partitions(
        edges.select("a", "b"), partial(_contract_partition, seed), schema
    )


def _contract_partition(
    seed: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Pick each local component's leader by lowest hash, or by lowest id if ``seed`` is None."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    sort_keys = endpoints if seed is None else mix64(endpoints ^ seed)
    _, first_idx, node_idx = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    ids, (a, b) = endpoints[first_idx], node_idx.reshape(2, -1)
    yield {
        "id": ids,
        "leader": ids[label_components(len(ids), a, b)],
        "at_home": np.bincount(a, minlength=len(ids)) > 0,
    }
