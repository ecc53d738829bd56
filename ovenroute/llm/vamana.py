"""A Vamana graph index (Subramanya et al., 2019) over one shard of unit vectors.

The graph is a boolean adjacency matrix. All operations are vectorised over nodes or queries.
"""

from dataclasses import dataclass

import numpy as np

BATCH_SIZE = 128

_UNVISITED = np.float32(-2)
_PAIRS_PER_STEP = 1024


@dataclass(frozen=True)
class GraphSettings:
    """The maximum out-degree after pruning, the search beam width, and the pruning slack factor."""

    degree: int = 12
    beam: int = 12
    alpha: float = 1.2


def find_medoid(points: np.ndarray) -> int:
    return int((points @ points.mean(axis=0)).argmax())


def paired_dots(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
):
    """Return the dot product of ``left[row]`` and ``right[column]`` for each (row, column) pair."""
    dots = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        dots[chunk] = np.einsum(
            "pd,pd->p", left.take(rows[chunk], 0), right.take(columns[chunk], 0)
        )
    return dots


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the graph from random initial edges. For each node, search from the medoid, prune the
    visited nodes to select its out-edges, and add the reverse edges."""
    n_nodes, medoid = len(points), find_medoid(points)
    rng = np.random.default_rng(0)
    graph = np.zeros((n_nodes, n_nodes), bool)
    np.put_along_axis(
        graph, rng.integers(n_nodes, size=(n_nodes, settings.degree)), True, axis=1
    )
    for nodes in np.array_split(rng.permutation(n_nodes), -(-n_nodes // BATCH_SIZE)):
        entry_points = np.full((len(nodes), 1), medoid)
        visited_cosines = greedy_search(
            points, graph, points[nodes], entry_points, settings.beam
        )
        graph[nodes] = robust_prune(
            points, nodes, graph[nodes], settings, visited_cosines
        )
        graph[:, nodes] |= graph[nodes].T
        high_degree = np.flatnonzero(
            np.count_nonzero(graph, axis=1) > 2 * settings.degree
        )
        graph[high_degree] = robust_prune(
            points, high_degree, graph[high_degree], settings
        )
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    edges: np.ndarray,
    settings: GraphSettings,
    cosines: np.ndarray | None = None,
) -> np.ndarray:
    """Select new out-edges for ``nodes`` from their current ``edges`` and a search's ``cosines``.

    Each step keeps the nearest candidate and discards those at least ``alpha`` times closer to it
    than to the node. This gives edges in diverse directions, including some long-range ones.
    """
    cosines = np.full(edges.shape, _UNVISITED) if cosines is None else cosines
    rows, columns = np.nonzero(edges)
    cosines[rows, columns] = paired_dots(points, nodes[rows], points, columns)
    all_rows = np.arange(len(nodes))
    cosines[all_rows, nodes] = _UNVISITED
    candidates = _top_k_indices(cosines, 3 * settings.degree)
    node_cosines = np.take_along_axis(cosines, candidates, axis=1)
    vectors = points[candidates]
    pruned = np.zeros_like(edges)
    for _ in range(settings.degree):
        nearest = node_cosines.argmax(axis=1)
        pruned[all_rows, candidates[all_rows, nearest]] |= (
            node_cosines[all_rows, nearest] > _UNVISITED
        )
        neighbour_cosines = np.einsum("ncd,nd->nc", vectors, vectors[all_rows, nearest])
        node_cosines[
            settings.alpha**2 * (1 - neighbour_cosines) <= 1 - node_cosines
        ] = _UNVISITED
        node_cosines[all_rows, nearest] = _UNVISITED
    return pruned


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_cosine: float = np.inf,
) -> np.ndarray:
    """Return each query's cosine similarity to every visited node, or -2 for unvisited nodes.

    Each beam search starts at ``entry_points`` and ends once its top ``beam`` nodes are expanded.
    While at least half of those reach ``min_cosine``, the beam width doubles and the search
    continues, which supports range queries with any number of results.
    """
    n_nodes = len(points)
    # Bit-packed adjacency matrix, with an empty sentinel row for beam slots with no node to expand.
    adjacency = np.pad(np.packbits(graph, axis=1), ((0, 1), (0, 0)))
    cosines = np.full((len(queries), n_nodes), _UNVISITED)
    expanded = np.zeros(cosines.shape, bool)
    frontier = np.zeros(cosines.shape, bool)
    np.put_along_axis(frontier, entry_points, True, axis=1)
    active = np.arange(len(queries))
    while len(active):
        rows, nodes = np.divmod(
            np.flatnonzero(frontier & (cosines[active] == _UNVISITED)), n_nodes
        )
        cosines[active[rows], nodes] = paired_dots(queries, active[rows], points, nodes)
        top_k = active[:, None], _top_k_indices(cosines[active], beam)
        to_expand = ~expanded[top_k] & (cosines[top_k] > _UNVISITED)
        expanded[top_k] |= to_expand
        is_active = to_expand.any(axis=1)
        active = active[is_active]
        beam_nodes = np.where(to_expand, top_k[1], n_nodes)[is_active]
        if not len(active) and beam < n_nodes:
            active = np.flatnonzero(
                2 * np.count_nonzero(cosines >= min_cosine, axis=1) >= beam
            )
            beam = 2 * beam
            beam_nodes = np.empty((len(active), 0), int)
        packed_frontier = np.zeros((len(active), adjacency.shape[1]), np.uint8)
        for slot_nodes in beam_nodes.T:
            packed_frontier |= adjacency[slot_nodes]
        frontier = np.unpackbits(packed_frontier, axis=1, count=n_nodes).view(bool)
    return cosines


def _top_k_indices(cosines: np.ndarray, k: int) -> np.ndarray:
    k = min(k, cosines.shape[1])
    return np.argpartition(-cosines, k - 1, axis=1)[:, :k]
