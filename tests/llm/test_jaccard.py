"""Tests for the Jaccard similarity join and its helpers, checked against brute force."""

from fractions import Fraction
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest

from ovenroute.llm import frames, jaccard, linking, shared_keys
from ovenroute.llm.components import connected_components
from ovenroute.sources.scratch import Workspace
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    reference_connected_components,
    split_words,
)


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in sorted(rows, key=lambda row: row[1] or ""):
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    shingles.pop(None, None)
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and overlap >= Fraction(threshold) * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Generate near-threshold clusters, a chain of edits, a shared passage and exact ties."""
    rng, texts = Random(4), []
    for length in (12, 40, 90, 200, 400):
        base = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 30))
            for _ in range(50)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    passage = generate_text(rng, 100)
    texts += [
        f"{passage} {generate_text(rng, suffix_length)}" for suffix_length in range(40)
    ]
    texts += [" ".join(f"w{n}" for n in range(length)) for length in (20, 23, 24, 100)]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 12))) for _ in range(60)]
    rng.shuffle(texts)
    return [*enumerate(texts), (3, "another text for this id"), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "size, threshold, block_bytes", [(4, "0.85", 1 << 22), (5, "0.8", 40_000)]
)
def test_jaccard_groups_match_brute_force(
    spark, monkeypatch, size, threshold, block_bytes
):
    if block_bytes < 1 << 22:
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(shared_keys, "_PROBED_SHARE", 0.25)
        shared_keys_with_small_shards = partial(
            shared_keys.shared_keys, keys_per_shard=5_000
        )
        monkeypatch.setattr(jaccard, "shared_keys", shared_keys_with_small_shards)
    rows = make_near_duplicate_rows()
    groups_df = jaccard.jaccard_groups(
        make_documents_df(spark, rows), size, float(threshold), block_bytes
    )
    assert sorted(groups_df.collect()) == brute_force_clusters(rows, size, threshold)


def test_large_near_duplicate_cluster_scales_linearly_with_bounded_tiles(
    spark, monkeypatch
):
    rng = Random(5)
    tile_sizes = []
    original_map_runs = linking.map_runs

    def record_tile_sizes(df, keys, *args):
        tile_sizes.extend(row["count"] for row in df.groupBy(*keys).count().collect())
        return original_map_runs(df, keys, *args)

    monkeypatch.setattr(linking, "map_runs", record_tile_sizes)
    base = generate_text(rng, 150)
    rows = [(n, apply_random_edits(rng, base, n % 3 > 0)) for n in range(3000)]
    groups_df = jaccard.jaccard_groups(
        make_documents_df(spark, rows), block_bytes=300_000
    )
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert max(tile_sizes) < 200 and sum(tile_sizes) <= 2 * 2001


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [(9, "A b"), (2, "a B"), (2, "a B"), (3, None), (4, None), (None, "c")]
    df = make_documents_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(df)
    assert sorted(deduplicated_df.collect()) == sorted(
        df.filter("doc_id < 9").distinct().collect()
    )


def test_connected_components_match_reference_when_edges_span_many_tasks(spark):
    chain = np.random.default_rng(0).permutation(1500).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((9000, n) for n in range(5000, 6000)),
        (-1, -2),
        (-9, -9),
    ]
    with Workspace(spark) as workspace:
        edges_df = workspace.store(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
        actual = connected_components(
            workspace, edges_df, len(edges), links_per_task=300
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(
        reference_connected_components(nodes, edges).items()
    )
