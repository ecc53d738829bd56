"""Find connected components of similar items without comparing all pairs in large components.

The input is a set of candidate buckets such that every similar pair shares at least one bucket.

The first pass co-locates each item with its likely matches in tiles of bounded size, connecting
most of a duplicate cluster in linear time. The second pass is exact: in every bucket that still
spans multiple components, it compares all cross-component pairs, unless the first pass placed the
whole bucket in one tile. Within a tile, items that are already connected are not compared, and
only links that merge two components are emitted.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm.components import connected_components, label_components
from ovenroute.llm.frames import attach
from ovenroute.llm.ragged import parent_indices, concat_ranges
from ovenroute.llm.tasks import map_runs
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import Workspace

BLOCK_BYTES = 4 << 20

# Fixed overhead added to each item's content size, which also bounds the item count per block.
_ITEM_BYTES = 4096
_TILE_KEYS = ("cell", "probing_block", "indexed_block")
_PAIRS_PER_BATCH = 1 << 19

# Takes a batch of items and each tile's row slice; returns the ids ``a`` and ``b`` of each link.
TileLinker = Callable[[pa.RecordBatch, list[slice]], dict]
# Takes two arrays of row indices into a batch; returns a boolean mask of the similar pairs.
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Tile:
    """A unit of work within a task, comparing the ``probing`` items with the ``indexed`` items."""

    def __init__(
        self,
        items: pa.RecordBatch,
        probing: np.ndarray,
        indexed: np.ndarray,
        groups: np.ndarray,
    ):
        self.items = items
        self.probing = np.flatnonzero(probing)
        self.indexed = np.flatnonzero(indexed)
        self.groups = groups.copy()
        self.links: list[tuple[int, int]] = []
        self._settled = np.zeros(len(items), bool)

    def strangers(self, item: int, probes: np.ndarray) -> np.ndarray:
        """Return the ``probes`` that still need to be compared with the indexed ``item``.

        Marks ``item`` as processed, so call this only once per item.
        """
        self._settled[item] = True
        return probes[
            (self.groups[probes] != self.groups[item]) & ~self._settled[probes]
        ]

    def connects(self, item: int, other: int) -> bool:
        return self.groups[item] == self.groups[other]

    def link(self, item: int, other: int) -> None:
        if not self.connects(item, other):
            self.links.append((item, other))
            self.groups[self.groups == self.groups[other]] = self.groups[item]


def find_similar_groups(
    workspace: Workspace,
    postings: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    link_tiles: TileLinker,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``id`` and ``component`` (smallest connected id) of every linked item.

    ``postings`` has one row per ``id`` and ``bucket``, with the item's ``size``, its content size
    in ``bytes``, and ``largest_partner``, the maximum size of a match whose first shared bucket is
    this one. ``fetch_contents`` maps a DataFrame of ids to the contents ``link_tiles`` compares.
    """
    postings = workspace.store(
        postings.withColumn("bytes", F.col("bytes") + _ITEM_BYTES)
    )
    buckets = summarise(
        postings,
        "bucket",
        items="count(*)",
        first_id="min(id)",
        least_size="min(size)",
        most_size="max(largest_partner)",
        ends_fit="max(size) <= min_by(largest_partner, size)",
    )
    # Hash collisions produce two-item buckets, most of which fail the size filter.
    buckets = buckets.filter("items > 2 OR items = 2 AND ends_fit").drop(
        "items", "ends_fit"
    )
    postings = attach(workspace, postings, buckets, "bucket").filter(
        "size <= most_size AND largest_partner >= least_size"
    )
    members = workspace.store(
        summarise(postings, "id", cell="min(first_id)", bytes="max(bytes)")
    )
    contents = workspace.store(fetch_contents(members.select("id")))

    def find_links(tiles: DataFrame) -> tuple[DataFrame, int]:
        tile_contents = contents.join(tiles.hint("shuffle_hash"), "id")
        tile_links = map_runs(
            tile_contents, _TILE_KEYS, link_tiles, "a BIGINT, b BIGINT"
        )
        links, metrics = workspace.store_measuring(tile_links, links="count(*)")
        return links, metrics["links"]

    ring_tiles = _build_ring_tiles(workspace, members, block_bytes)
    links, link_count = find_links(ring_tiles)
    groups = workspace.store(connected_components(workspace, links, link_count))
    unresolved = _find_unresolved_cells(workspace, postings, groups, ring_tiles)
    stored_unresolved, metrics = workspace.store_measuring(unresolved, rows="count(*)")
    if not metrics["rows"]:
        return groups
    new_links, new_link_count = find_links(
        _build_all_pair_tiles(workspace, stored_unresolved, block_bytes)
    )
    if not new_link_count:
        return groups
    return connected_components(
        workspace, links.union(new_links), link_count + new_link_count
    )


def link_tile_by_tile(
    link_tile: Callable[[Tile], None], items: pa.RecordBatch, tiles: list[slice]
) -> dict:
    """Run ``link_tile`` on each of the ``tiles`` and collect the resulting links."""
    ids, *tile_columns = (
        np.asarray(items[name]) for name in ("id", "probing", "indexed", "component")
    )
    links = []
    for rows in tiles:
        tile = Tile(items[rows], *(column[rows] for column in tile_columns))
        if len(tile.groups) > 1 and len(tile.probing) and len(tile.indexed):
            link_tile(tile)
            links += [(rows.start + a, rows.start + b) for a, b in tile.links]
    a, b = ids[np.array(links, np.int64).reshape(-1, 2).T]
    return {"a": a, "b": b}


def link_in_bulk(
    judge_of: Callable[[pa.RecordBatch], SimilarityPredicate],
    items: pa.RecordBatch,
    tiles: list[slice],
) -> dict:
    """Link similar items in all ``tiles`` using vectorized comparisons.

    The returned links produce the same components as the full set of similar pairs.

    Each item is compared with one candidate first, then with progressively larger batches until
    none remain. A duplicate cluster is therefore connected early and its remaining pairs skipped.
    When several pairs span the same two components, one is evaluated first, and the rest only if
    the components are still separate. If there is a ``first_tile`` column, items with the same
    value have already been compared and are not compared again.
    """
    tile_ids = parent_indices(
        np.array([rows.stop - rows.start for rows in tiles], np.int64)
    )
    if not len(tile_ids):
        return {"a": [], "b": []}
    items = items[: len(tile_ids)]
    are_similar = judge_of(items)
    component_ids, initial_labels = np.unique(items["component"], return_inverse=True)
    roots = np.arange(len(component_ids))
    first_tiles = (
        np.asarray(items["first_tile"])
        if "first_tile" in items.schema.names
        else initial_labels
    )

    probing = np.asarray(items["probing"])
    probes, pending = np.flatnonzero(probing), np.flatnonzero(items["indexed"])
    cursors, ends = (
        tile_ids[probes].searchsorted(tile_ids[pending], side)
        for side in ("left", "right")
    )
    # In a block self-join, each item only needs to be compared with the items after it.
    cursors = np.where(probing[pending], probes.searchsorted(pending, "right"), cursors)
    probes_per_item, deferred = 1, np.empty((2, 0), np.int64)
    while len(pending) or deferred.size:
        counts, groups = (
            np.minimum(ends - cursors, probes_per_item),
            roots[initial_labels],
        )
        pairs = np.stack(
            [np.repeat(pending, counts), probes[concat_ranges(cursors, counts)]]
        )
        pairs = pairs.compress(first_tiles[pairs[0]] != first_tiles[pairs[1]], axis=1)
        pairs, backlog = (
            x.compress(groups[x[0]] != groups[x[1]], axis=1) for x in (pairs, deferred)
        )
        low = np.minimum(*groups[pairs])
        high = np.maximum(*groups[pairs])
        first_indices = np.unique(low * len(component_ids) + high, return_index=True)[1]
        pairs, deferred = np.hstack([backlog, pairs[:, first_indices]]), np.delete(
            pairs, first_indices, axis=1
        )
        roots = label_components(
            len(component_ids), *groups[pairs[:, are_similar(*pairs)]]
        )[roots]
        has_more = cursors + counts < ends
        pending, cursors, ends = (
            pending[has_more],
            (cursors + counts)[has_more],
            ends[has_more],
        )
        probes_per_item = min(
            32 * probes_per_item, _PAIRS_PER_BATCH // (len(pending) + 1) + 1
        )
    is_merged = component_ids[roots] != component_ids
    return {"a": component_ids[is_merged], "b": component_ids[roots[is_merged]]}


def _build_ring_tiles(
    workspace: Workspace, members: DataFrame, block_bytes: int
) -> DataFrame:
    """Build one tile for each small cell and a ring of overlapping tiles for each large cell."""
    block_counts = summarise(
        members, "cell", blocks=f"ceil(sum(bytes) / {block_bytes})"
    )
    with_counts = attach(
        workspace, members, block_counts.filter("blocks > 1"), "cell", "left"
    ).fillna({"blocks": 1})
    block_sql = "pmod(xxhash64(id), blocks)"
    return with_counts.selectExpr(
        *("id", "cell", "id AS component", "true AS probing", "true AS indexed"),
        f"explode(array_distinct(array({block_sql}, ({block_sql} + 1) % blocks))) AS probing_block",
    ).withColumn("indexed_block", F.col("probing_block"))


def _find_unresolved_cells(
    workspace: Workspace, postings: DataFrame, groups: DataFrame, ring_tiles: DataFrame
) -> DataFrame:
    """Assign the items of each multi-component bucket to a cell keyed by its largest component.

    Buckets with the same largest component share a cell, so an item is shuffled there only once.
    Buckets whose items all have the same ``first_tile`` in ``ring_tiles`` are already resolved and
    are excluded.
    """
    groups_with_sizes = attach(
        workspace,
        groups,
        summarise(groups, "component", members="count(*)"),
        "component",
    )
    first_tiles = summarise(
        ring_tiles, "id", first_tile="min(xxhash64(cell, probing_block))"
    )
    item_metadata = first_tiles.join(
        groups_with_sizes.hint("shuffle_hash"), "id", "left"
    )
    labeled = attach(workspace, postings, item_metadata, "id", "left").selectExpr(
        "id",
        "bucket",
        "bytes",
        "coalesce(component, id) AS component",
        "members",
        "first_tile",
    )
    buckets = summarise(
        labeled,
        "bucket",
        cell="max(struct(members, component)).component",
        is_divided="min(component) < max(component) AND min(first_tile) < max(first_tile)",
    )
    unresolved = attach(workspace, labeled, buckets.filter("is_divided"), "bucket")
    return unresolved.select(
        "cell", "id", "component", "bytes", "first_tile"
    ).distinct()


def _build_all_pair_tiles(
    workspace: Workspace, members: DataFrame, block_bytes: int
) -> DataFrame:
    """Build a tile per block pair in a cell, unless both belong to the cell's largest component."""
    cells = summarise(
        members,
        "cell",
        outer_blocks=f"ceil(sum(IF(component = cell, 0, bytes)) / {block_bytes})",
        inner_blocks=f"ceil(sum(IF(component = cell, bytes, 0)) / {block_bytes})",
    )
    block_pairs = attach(workspace, members, cells, "cell").selectExpr(
        *("id", "cell", "component", "first_tile"),
        """IF(component = cell, outer_blocks + pmod(xxhash64(id), inner_blocks),
              pmod(xxhash64(id), outer_blocks)) AS own""",
        "explode(sequence(0, outer_blocks - 1 + IF(component = cell, 0, inner_blocks))) AS other",
    )
    return block_pairs.selectExpr(
        *("id", "cell", "component", "first_tile"),
        *("own <= other AS probing", "own >= other AS indexed"),
        *(
            "least(own, other) AS probing_block",
            "greatest(own, other) AS indexed_block",
        ),
    )
