"""Tests for embedding deduplication, checked against brute-force cosine similarity."""

from dataclasses import replace

import numpy as np
import pytest

from ovenroute.llm import embeddings, frames, vamana
from ovenroute.llm.clusters import Clustering
from tests.llm.corpora import reference_connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, id STRING, digest STRING"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_vectors() -> np.ndarray:
    """Generate singletons, near-threshold pairs, a loose cluster, a large tight one and duplicates."""
    rng = np.random.default_rng(7)
    base = rng.normal(size=(500, 32))
    near_threshold = base[:150] + 0.3 * rng.normal(size=(150, 32))
    loose_cluster = base[200] + 0.22 * rng.normal(size=(80, 32))
    tight_cluster = base[201] + 0.11 * rng.normal(size=(400, 32))
    duplicates = tight_cluster[:9], base[-9:], 2 * base[:3]
    vectors = np.concatenate(
        [base, near_threshold, loose_cluster, tight_cluster, *duplicates]
    )
    return rng.permutation(vectors).astype(np.float32)


def table(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


@pytest.mark.parametrize("shard_size", [1500, 100])
def test_dedup_has_high_recall_and_no_false_positives(spark, monkeypatch, shard_size):
    if shard_size < 1500:
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    vectors = make_clustered_vectors()
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    expected_degrees = adjacency.sum(axis=1) - 1
    expected_groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    settings = embeddings.IndexSettings(shard_size=shard_size, attempts=1)
    result_df = embeddings.dedup_embeddings(
        table(spark, enumerate(vectors.tolist())), 0.95, settings
    )
    ids, degrees, groups, is_kept, recalls = map(
        np.array, zip(*sorted(result_df.collect()))
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.99 * expected_degrees.sum()
    assert all(
        expected_groups[group] == expected_groups[vec_id]
        for vec_id, group in zip(ids, groups)
    )
    assert np.mean(groups == list(expected_groups.values())) >= 0.99
    assert np.array_equal(is_kept, ids == groups) and recalls[0] >= 0.95


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (21, [3e38, 1e-40]),
        (22, [1.0, 0.0, 0.0]),
        (23, [2.0, 0.0, 0.1]),
        (24, [1.0, -0.0]),
    ]
    result_df = embeddings.dedup_embeddings(table(spark, rows)).drop(
        "kept", "audited_recall"
    )
    assert sorted(result_df.collect()) == [
        *((n, 0, n) for n in range(12)),
        *[(20, 2, 20), (21, 2, 20), (22, 1, 22), (23, 1, 22), (24, 2, 20)],
    ]


def test_raises_when_index_fails_recall_audit(spark):
    settings = embeddings.IndexSettings(
        overlap=1, shard_size=40, least_recall=0.999, attempts=1
    )
    df = table(spark, enumerate(make_clustered_vectors().tolist()))
    with pytest.raises(RuntimeError, match="audited links"):
        embeddings.dedup_embeddings(df, 0.95, replace(settings, fit_sample=100))


def test_recall_is_null_without_similar_pairs(spark):
    result_df = embeddings.dedup_embeddings(table(spark, enumerate(np.eye(8).tolist())))
    assert [row.audited_recall for row in result_df.collect()] == [None] * 8


def test_large_cluster_does_not_mask_missed_edge_in_recall_audit(spark):
    rng = np.random.default_rng(10)
    base = rng.normal(size=(200, 32))
    tight_cluster = base[0] + 0.01 * rng.normal(size=(100, 32))
    vectors = l2_normalize(np.concatenate([tight_cluster, base[1:], base[1:2] + 0.01]))
    clustering = Clustering.fit(vectors, cells=4, threshold=0.95, core_share=0.1)
    rows = [(n, 1, vector, 99 * (n < 100)) for n, vector in enumerate(vectors.tolist())]
    schema = "id BIGINT, copies BIGINT, embedding ARRAY<DOUBLE>, n_links BIGINT"
    df = spark.createDataFrame(rows, schema)
    settings = embeddings.IndexSettings(audit_sample=100)
    assert (
        embeddings._estimate_recall(
            df.coalesce(2), len(rows), clustering, 0.95, settings
        )
        == 0
    )


def test_robust_prune_drops_occluded_neighbors():
    angles = np.radians([0, 10, 20, -30])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    mask = vamana.robust_prune(
        points, np.array([0]), np.ones((1, 4), bool), vamana.GraphSettings()
    )
    assert mask.tolist() == [[False, True, False, True]]


def test_search_from_medoid_finds_near_duplicates_without_visiting_most_nodes():
    rng = np.random.default_rng(8)
    points = l2_normalize(rng.normal(size=(1500, 16))).astype(np.float32)
    graph = vamana.build_graph(points, vamana.GraphSettings())
    queries = l2_normalize(points[:100] + 0.05 * rng.normal(size=(100, 16))).astype(
        np.float32
    )
    entry_points = np.full((100, 1), vamana.find_medoid(points))
    similarities = vamana.greedy_search(points, graph, queries, entry_points, beam=12)
    assert np.mean(similarities.argmax(axis=1) == np.arange(100)) >= 0.95
    assert np.mean(similarities > -2) < 0.4


def test_multiple_codebooks_yield_many_cells_and_colocate_near_duplicates():
    rng = np.random.default_rng(9)
    vectors = l2_normalize(rng.normal(size=(4000, 32)))
    clustering = Clustering.fit(
        vectors[:2000], cells=2500, threshold=0.95, core_share=0.1
    )
    duplicates = l2_normalize(vectors + 0.02 * rng.normal(size=vectors.shape))
    cells = clustering.cells_of(vectors, 3)
    duplicate_cells = clustering.cells_of(duplicates, 3)
    assert len(clustering.codebooks) == 2 and len(np.unique(cells)) > 2000
    assert (cells[:, :, None] == duplicate_cells[:, None]).any(
        axis=(1, 2)
    ).mean() >= 0.95
