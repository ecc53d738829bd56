"""Near-duplicate detection for embeddings, using a Vamana graph index with robust pruning.

Each vector is assigned to its few nearest clusters. A graph is built for each cluster shard, and a
vector's edges are merged across shards. Each shard is then searched from its medoid for all vectors
in its cluster, and candidates are verified in double precision. A pair is counted only in the first
cluster containing both vectors. Tasks emit link counts and component leaders, never the pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm import vamana
from ovenroute.llm.clusters import Clustering, resize_vectors
from ovenroute.llm.components import connected_components, label_components
from ovenroute.llm.frames import attach, bounded_sample, deduplicate_by_key
from ovenroute.llm.ragged import find_in_sorted
from ovenroute.llm.tasks import map_groups, map_partitions
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import Workspace, materialize

_ROWS_PER_STEP = 2048
# The search runs in single precision, so candidates this close to the threshold are also verified.
_COSINE_TOLERANCE = 1e-4

_DIGEST_SQL = """IF(
    forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0),
    concat_ws(':', xxhash64(1, embedding), xxhash64(2, embedding)),
    NULL
)"""


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index and auditing its recall.

    Each vector is assigned to ``overlap`` clusters, fitted on up to ``fit_sample`` vectors. Shards
    hold up to roughly ``shard_size`` vectors. The audit runs a brute-force search for about
    ``audit_sample`` vectors at a time, until ``audit_linked`` have a link outside the cores or none
    remain. If recall is below ``least_recall``, overlap and beam width are doubled and the index
    is rebuilt, up to a total of ``attempts`` builds.
    """

    overlap: int = 3
    shard_size: int = 1500
    graph: vamana.GraphSettings = vamana.GraphSettings()
    fit_sample: int = 10_000
    audit_sample: int = 1_000
    least_recall: float = 0.9
    attempts: int = 3
    audit_linked: int = 50


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold``, and keep each component's lowest id.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id), ``kept`` and the
    index's ``audited_recall``. Every link meets the threshold. Raises ``RuntimeError`` if the
    target recall is not reached. Recall is null if the index has no links to find: exact duplicates
    and vectors in the same core are linked without it.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked, nor
    are vectors of different dimensions. Exact duplicates always link. Rows with a null id are
    dropped, and duplicate ids keep only their greatest vector. Empty input gives an empty result.
    """
    input_df = embeddings.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding")
    rows = deduplicate_by_key(input_df, "vec_id", "embedding").withColumn(
        "digest", F.expr(_DIGEST_SQL)
    )
    with Workspace(rows.sparkSession) as workspace:
        points, metrics = workspace.store_measuring(
            summarise(
                rows.filter("digest IS NOT NULL"),
                *("digest", "embedding"),
                id="min(vec_id)",
                copies="count(*)",
            ),
            points="count(*)",
        )
        for _ in range(settings.attempts):
            clustering = _fit_clusters(points, metrics["points"], threshold, settings)
            linked = workspace.store(
                _find_linked_points(workspace, points, clustering, threshold, settings)
            )
            labelled = attach(workspace, points, linked, "id", "left").fillna(
                {"n_links": 0}
            )
            recall = _estimate_recall(
                labelled, metrics["points"], clustering, threshold, settings
            )
            if recall is None or recall >= settings.least_recall:
                return materialize(
                    _build_dedup_results(workspace, rows, labelled, recall)
                )
            graph_settings = replace(settings.graph, beam=2 * settings.graph.beam)
            settings = replace(
                settings, overlap=2 * settings.overlap, graph=graph_settings
            )
    raise RuntimeError(f"the index finds only {recall:.1%} of the audited links")


def _build_dedup_results(
    workspace: Workspace, rows: DataFrame, labelled: DataFrame, recall: float | None
) -> DataFrame:
    components = labelled.selectExpr(
        "digest",
        "n_links + copies - 1 AS n_links",
        "coalesce(component, id) AS component",
    )
    return attach(
        workspace, rows, components.filter("n_links > 0"), "digest", "left"
    ).select(
        "vec_id",
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component, vec_id) AS component_id"),
        F.expr("coalesce(component, vec_id) = vec_id AS kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _find_linked_points(
    workspace: Workspace,
    points: DataFrame,
    clustering: Clustering,
    threshold: float,
    settings: IndexSettings,
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component`` for each distinct vector that has a link."""
    assigned = workspace.store(
        map_partitions(
            points.select("id", "copies", "embedding"),
            partial(_assign_cells, clustering, settings.overlap),
            f"id BIGINT, copies BIGINT, embedding {dict(points.dtypes)['embedding']},"
            "core BIGINT, cells ARRAY<BIGINT>",
        )
    )
    members = _shards(workspace, assigned, settings.shard_size)
    edges = map_groups(
        members.select("cell", "shard", "id", "embedding"),
        ["cell", "shard"],
        partial(_build_shard, settings.graph),
        "id BIGINT, edges ARRAY<BIGINT>",
    )
    graph = summarise(edges, "id", edges="array_distinct(flatten(collect_list(edges)))")
    shard_count_sql = "outer_shards + IF(shard < outer_shards, core_shards, 0)"
    tiles = members.join(graph, "id").selectExpr(
        "cell",
        *assigned.columns,
        "edges",
        "shard",
        f"explode(sequence(0, {shard_count_sql} - 1)) AS other",
    )
    matches = map_groups(
        tiles.withColumns(
            {
                "asking": F.least("shard", "other"),
                "searched": F.greatest("shard", "other"),
            }
        ),
        ["cell", "asking", "searched"],
        partial(_search_tile, threshold, settings.graph.beam),
        "id BIGINT, n_links BIGINT, leader BIGINT",
    )
    if len(clustering.cores):
        matches = matches.union(_compute_core_links(workspace, assigned))
    matches, metrics = workspace.store_measuring(matches, rows="count(*)")
    links = matches.selectExpr("id AS a", "leader AS b")
    components = connected_components(workspace, links, metrics["rows"])
    return summarise(matches, "id", n_links="sum(n_links)").join(components, "id")


def _fit_clusters(
    points: DataFrame, num_points: int, threshold: float, settings: IndexSettings
) -> Clustering:
    sample = bounded_sample(
        points.select("id", "embedding"), num_points, settings.fit_sample, "id"
    )
    blocks = [vectors for _, vectors in _batch_by_dimension(sample.to_batches())] or [
        np.ones((1, 1))
    ]
    dimensions = max(blocks, key=len).shape[1]
    return Clustering.fit(
        np.concatenate([resize_vectors(vectors, dimensions) for vectors in blocks]),
        cells=2 * num_points * settings.overlap // settings.shard_size + 1,
        threshold=threshold,
        core_share=settings.shard_size / max(num_points, 1),
    )


def _shards(workspace: Workspace, assigned: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per vector and cell, with the vector's shard in that cell.

    Members of a cell's largest core go in the last shards, which need not search each other.
    """
    members = assigned.withColumn("cell", F.explode("cells"))
    shard_counts = summarise(
        summarise(members, "cell", "core", size="count(*)"),
        "cell",
        size="sum(size)",
        main="max(IF(core >= 0, struct(size, core), NULL))",
    ).selectExpr(
        "cell",
        "main.core AS main_core",
        f"coalesce(ceil(main.size / {shard_size}), 0) AS core_shards",
        f"greatest(ceil((size - coalesce(main.size, 0)) / {shard_size}), 1) AS outer_shards",
    )
    shard_sql = """IF(core = main_core, outer_shards + pmod(xxhash64(id, cell), core_shards),
                  pmod(xxhash64(id, cell), outer_shards))"""
    return attach(workspace, members, shard_counts, "cell").withColumn(
        "shard", F.expr(shard_sql)
    )


def _compute_core_links(workspace: Workspace, assigned: DataFrame) -> DataFrame:
    members = assigned.filter("core >= 0").select("id", "core", "copies")
    cores = summarise(members, "core", total="sum(copies)", leader="min(id)")
    return attach(workspace, members, cores, "core").selectExpr(
        "id", "total - copies", "leader"
    )


def _estimate_recall(
    labelled: DataFrame,
    num_points: int,
    clustering: Clustering,
    threshold: float,
    settings: IndexSettings,
) -> float | None:
    """Return the lower of micro- and macro-averaged recall over the sampled vectors' links outside
    the cores, or ``None`` if no vector has such a link."""
    num_buckets = -(-num_points // settings.audit_sample)
    found_counts = []
    true_counts = []
    for bucket in range(num_buckets):
        # Salt the hash so this sample is independent of the one used to fit the clusters.
        sample = labelled.filter(f"pmod(xxhash64(1, id), {num_buckets}) = {bucket}")
        probes = sample.select("id", "n_links", "embedding").toArrow().combine_chunks()
        partial_counts = map_partitions(
            labelled.select("id", "copies", "embedding"),
            partial(_count_true_links, probes, clustering, threshold),
            "id BIGINT, inside BIGINT, outside BIGINT",
        )
        totals = summarise(
            partial_counts, "id", inside="sum(inside)", outside="sum(outside)"
        )
        reported_counts = dict(
            zip(probes["id"].to_pylist(), probes["n_links"].to_pylist())
        )
        for probe_id, core_links, non_core_links in sorted(
            totals.filter("outside > 0").collect()
        ):
            found_counts.append(reported_counts[probe_id] - core_links)
            true_counts.append(non_core_links)
        if len(true_counts) >= settings.audit_linked:
            break
    return (
        float(
            min(
                np.divide(found_counts, true_counts).mean(),
                sum(found_counts) / sum(true_counts),
            )
        )
        if true_counts
        else None
    )


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = np.array(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        len(rows), -1
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-bounded batches of a single embedding dimension, each with its unit vectors."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            chunk = batch.slice(start, _ROWS_PER_STEP)
            lengths = chunk["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = chunk.filter(lengths == length)
                yield rows, _unit_vectors(rows)


def _assign_cells(
    clustering: Clustering, overlap: int, batches: Iterator[pa.RecordBatch]
):
    for rows, vectors in _batch_by_dimension(batches):
        cells = np.sort(clustering.cells_of(vectors, overlap)) + (
            vectors.shape[1] << 40
        )
        input_columns = {name: rows[name] for name in rows.schema.names}
        yield {
            **input_columns,
            "core": clustering.cores_of(vectors),
            "cells": list(cells),
        }


def _build_shard(settings: vamana.GraphSettings, shard: pa.Table) -> dict:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    graph = vamana.build_graph(_unit_vectors(shard).astype(np.float32), settings)
    return {"id": ids, "edges": [ids[edges] for edges in graph]}


def _search_tile(threshold: float, beam: int, tile: pa.Table) -> dict:
    """Query a shard with its own or another shard's vectors, and aggregate the verified links."""
    tile = tile.sort_by("id")
    ids, copies, cores = (tile[name].to_numpy() for name in ("id", "copies", "core"))
    vectors = _unit_vectors(tile)
    a, b = _find_candidate_pairs(
        tile, vectors.astype(np.float32), threshold - _COSINE_TOLERANCE, beam
    )

    should_count = (cores[a] != cores[b]) | (cores[a] < 0)
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    for cells_a in cells.T:
        earlier_cells = np.where(cells_a < tile["cell"][0].as_py(), cells_a, -1)[a]
        for cells_b in cells.T:
            should_count &= earlier_cells != cells_b[b]
    a, b = a[should_count], b[should_count]
    verified = vamana.paired_dots(vectors, a, vectors, b) >= threshold
    a, b = a[verified], b[verified]

    n_links = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    linked = np.flatnonzero(n_links)
    leaders = label_components(len(tile), a, b)[linked]
    return {
        "id": ids[linked],
        "n_links": n_links[linked].astype(np.int64),
        "leader": ids[leaders],
    }


def _find_candidate_pairs(
    tile: pa.Table, vectors: np.ndarray, min_cosine: float, beam: int
):
    """Return the distinct row index pairs that graph search finds at or above ``min_cosine``."""
    shards = tile["shard"].to_numpy()
    query_idx = np.flatnonzero(shards == tile["asking"][0].as_py())
    target_idx = np.flatnonzero(shards == tile["searched"][0].as_py())
    if not len(target_idx):
        return target_idx, target_idx
    points = vectors[target_idx]
    graph = _merge_shard_graphs(tile.select(["id", "edges"]).take(target_idx))
    medoid = vamana.find_medoid(points)
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for start in range(0, len(query_idx), vamana.BATCH_SIZE):
        queries = query_idx[start : start + vamana.BATCH_SIZE]
        # A query that is in the graph also uses its own node as an entry point.
        nodes = find_in_sorted(target_idx, queries)
        entry_points = np.stack(
            [np.full(len(nodes), medoid), np.where(nodes >= 0, nodes, medoid)], axis=1
        )
        cosines = vamana.greedy_search(
            points, graph, vectors[queries], entry_points, beam, min_cosine
        )
        is_candidate[np.ix_(queries, target_idx)] = cosines >= min_cosine
    return np.nonzero(np.triu(is_candidate | is_candidate.T, 1))


def _merge_shard_graphs(nodes: pa.Table) -> np.ndarray:
    """Build the adjacency matrix of ``nodes`` from all shards, symmetrized for reachability."""
    sources = pc.list_parent_indices(nodes["edges"]).to_numpy()
    targets = find_in_sorted(
        nodes["id"].to_numpy(), pc.list_flatten(nodes["edges"]).to_numpy()
    )
    graph = np.zeros((len(nodes), len(nodes)), bool)
    graph[sources[targets >= 0], targets[targets >= 0]] = True
    return graph | graph.T


def _count_true_links(
    probes: pa.Table,
    clustering: Clustering,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
):
    """Count each probe's same-core (``inside``) and other (``outside``) links by brute force."""
    probe_blocks = [
        (
            rows["id"].to_numpy(),
            unit_vectors,
            clustering.cores_of(unit_vectors)[:, None],
        )
        for rows, unit_vectors in _batch_by_dimension(probes.to_batches())
    ]
    for rows, vectors in _batch_by_dimension(batches):
        copies = rows["copies"].to_numpy()
        for ids, queries, cores in probe_blocks:
            if queries.shape[1] == vectors.shape[1]:
                linked = (queries @ vectors.T >= threshold) & (
                    ids[:, None] != rows["id"].to_numpy()
                )
                same_core = (cores >= 0) & (cores == clustering.cores_of(vectors))
                has_links = linked.any(axis=1)
                core_links, non_core_links = (
                    (linked & mask)[has_links] @ copies
                    for mask in (same_core, ~same_core)
                )
                yield {
                    "id": ids[has_links],
                    "inside": core_links,
                    "outside": non_core_links,
                }
