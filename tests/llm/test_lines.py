"""Tests for line deduplication, checked against brute-force pairwise comparison."""

import re
from itertools import combinations, product
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ovenroute.llm import editing, frames, lines, linking, shared_keys
from ovenroute.llm.editing import edit_distance, within_edits
from ovenroute.llm.ragged import from_binary, mix64
from ovenroute.llm.simhash import hash_multipliers, compute_simhashes
from ovenroute.sources.scratch import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    reference_connected_components,
)


@settings(deadline=None, database=None, max_examples=500, derandomize=True)
@given(st.text("abé😀", max_size=90), st.text("abé😀", max_size=90))
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert edit_distance(left, right) == row[-1]


@settings(deadline=None, database=None, max_examples=500, derandomize=True)
@given(st.text("ab ", max_size=60), st.text("ab ", max_size=60))
def test_within_edits_agrees_with_edit_distance(left, right):
    distance = edit_distance(left, right)
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


@pytest.mark.parametrize(
    "letters", ["ab ", "abcdefghé😀", list(map(chr, range(0x4E00, 0x5E00)))]
)
def test_pairs_within_edits_is_vectorized_and_exact(monkeypatch, letters):
    rng, texts = Random(3), []
    for _ in range(400):
        original = edited = "".join(rng.choices(letters, k=rng.randint(0, 260)))
        for _ in range(rng.randint(0, 6)):
            pos = rng.randint(0, len(edited))
            replacement = rng.choices(letters, k=rng.randint(0, 25))
            edited = (
                edited[:pos] + "".join(replacement) + edited[pos + rng.randint(0, 25) :]
            )
        texts += [original, edited]
    distances = np.repeat(list(map(edit_distance, texts[::2], texts[1::2])), 99)
    left_indices = np.arange(0, 800, 2).repeat(99)
    limits = distances + np.tile([-1, 0, 1], 400 * 33)
    monkeypatch.setattr(editing, "within_edits", scalar_spy := Mock(wraps=within_edits))
    within_limit = editing.pairs_within_edits(
        texts, left_indices, left_indices + 1, limits
    )
    assert np.array_equal(within_limit, distances <= limits)
    assert scalar_spy.call_count < len(left_indices) / 100


@pytest.mark.parametrize("are_copies", [False, True])
def test_dissimilar_pairs_are_compared_once_and_duplicates_link_in_linear_time(
    are_copies,
):
    ids, compared = np.arange(300), []
    columns = {
        "component": ids,
        "probing": ids < 240,
        "indexed": (ids < 200) | (ids >= 240),
    }

    def are_similar(left, right):
        compared.extend(zip(np.minimum(left, right), np.maximum(left, right)))
        return np.full(len(left), are_copies)

    tiles = [slice(0, 200), slice(200, 290)]
    edges = linking.link_in_bulk(lambda _: are_similar, pa.record_batch(columns), tiles)
    if are_copies:
        components = reference_connected_components(
            range(290), zip(edges["a"], edges["b"])
        )
        assert list(components.values()) == [0] * 200 + [200] * 90
        assert sum(right_index < 200 for _, right_index in compared) == 199
    else:
        cross_pairs = product(range(200, 240), range(240, 290))
        assert sorted(compared) == [
            *combinations(range(200), 2),
            *cross_pairs,
        ] and not len(edges["a"])


def test_duplicate_components_merge_without_comparing_all_pairs():
    ids, compared = np.arange(30), []
    columns = {"component": ids // 10, "probing": ids < 20, "indexed": ids >= 20}

    def are_similar(left, right):
        compared.extend(right[right >= 10])
        return right >= 10

    edges = linking.link_in_bulk(
        lambda _: are_similar, pa.record_batch(columns), [slice(0, 30)]
    )
    assert list(zip(edges["a"], edges["b"])) == [(2, 1)] and len(compared) == 1


def test_pairs_rejected_in_first_pass_are_not_compared_again(spark):
    buckets = {7: [1, 2, 3], 8: [4, 5, 6], 9: [5, 6, 7]}
    rows = [(item, bucket) for bucket, items in buckets.items() for item in items]
    postings_df = spark.createDataFrame(rows, "id BIGINT, bucket BIGINT").selectExpr(
        "*", "9 AS size", "9 AS bytes", "9 AS largest_partner"
    )
    comparisons = spark.sparkContext.accumulator(0)

    def link_tiles(items, tiles):
        def are_similar(left, _):
            comparisons.add(len(left))
            return np.zeros(len(left), bool)

        return linking.link_in_bulk(lambda _: are_similar, items, tiles)

    with Workspace(spark) as workspace:
        assert linking.find_similar_groups(
            workspace, postings_df, lambda df: df, link_tiles
        ).isEmpty()
    assert comparisons.value == len(
        {pair for items in buckets.values() for pair in combinations(items, 2)}
    )


def test_edit_distance_is_exact_within_limit_for_long_texts():
    rng = Random(2)
    for _ in range(150):
        original = edited = "".join(rng.choices("abc ", k=rng.randint(100, 700)))
        for _ in range(rng.randint(1, 8)):
            pos = rng.randint(0, len(edited))
            replacement = rng.choices("abd", k=rng.randint(0, 70))
            edited = (
                edited[:pos] + "".join(replacement) + edited[pos + rng.randint(0, 70) :]
            )
        row = offsets = np.arange(len(edited) + 1)
        edited_chars = np.array([*edited], "U1")
        for i, char in enumerate(original, 1):
            row = np.append(
                i, np.minimum(row[:-1] + (edited_chars != char), row[1:] + 1)
            )
            row = np.minimum.accumulate(row - offsets) + offsets
        distance = int(row[-1])
        for limit in (None, distance, distance + 1, 2 * distance):
            assert edit_distance(original, edited, limit) == distance
        for limit in (distance // 2, distance - 1):
            assert edit_distance(original, edited, limit) > limit


def test_simhash_is_weighted_majority_of_sampled_features():
    rng = np.random.default_rng(0)
    counts = np.array([1, 31, 32, 5000, 2] + [3, 9] * 2500)
    features = mix64(np.arange(counts.sum()))
    weights = rng.integers(1, 9, counts.sum())
    products = features[:, None] * hash_multipliers(3)
    hashes = (products ^ products >> np.uint64(32)).view("<u4").astype(int)
    expected = []
    for indices in np.split(np.arange(counts.sum()), np.cumsum(counts)[:-1]):
        expected.append([])
        for block in range(5):
            sampled = (
                indices if block < 2 else indices[hashes[indices, block] >= 1 << 31]
            )
            bit_sums = weights[sampled] @ (
                2 * (hashes[sampled, block, None] >> np.arange(32) & 1) - 1
            )
            is_valid = block < 2 or weights[sampled].sum() >= max(
                20, weights[indices].sum() / 3
            )
            expected[-1].append(
                (bit_sums > 0) @ (1 << np.arange(32)) if is_valid else expected[-1][0]
            )
    assert np.array_equal(
        compute_simhashes(features, weights, counts, blocks=5), expected
    )


def compute_simhash_blocks(texts: list[str]) -> np.ndarray:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return from_binary(lines.fingerprint_lines(12, batch)["simhash"], np.uint32)[
        0
    ].reshape(-1, 12)


@pytest.mark.parametrize("words, least_share", [(10, 0.8), (30, 0.93), (100, 0.98)])
def test_simhash_blocks_collide_for_one_word_edits_but_not_unrelated_lines(
    words, least_share
):
    rng = Random(words)
    originals = [generate_text(rng, words) for _ in range(1000)]
    blocks = compute_simhash_blocks(originals)
    edited_blocks = compute_simhash_blocks(
        [apply_random_edits(rng, line, 1) for line in originals]
    )
    collisions = (blocks[:, None] == edited_blocks).any(axis=2)
    assert collisions.diagonal().mean() >= least_share
    assert collisions.sum() == collisions.trace()


def test_line_size_equals_normalized_length():
    batch = pa.record_batch(
        {"doc_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS}
    )
    lowercased = "\n".join(filter(None, pc.utf8_lower(batch["text"]).to_pylist()))
    normalized = filter(None, map(lines.line_form, lowercased.split("\n")))
    assert lines.fingerprint_lines(12, batch)["size"].tolist() == list(
        map(len, normalized)
    )


def test_length_filter_prunes_pairs_before_fetching_contents(spark):
    rows = [
        (1, 7, 80),
        (2, 7, 100),
        (3, 8, 80),
        (4, 8, 101),
        (5, 9, 9),
        (6, 9, 80),
        (7, 9, 80),
    ]
    postings_df = spark.createDataFrame(
        rows, "id BIGINT, bucket BIGINT, size INT"
    ).selectExpr("*", "size AS bytes", "size * 5 DIV 4 AS largest_partner")
    fetched_ids = []

    def fetch_contents(ids_df):
        fetched_ids.extend(row.id for row in ids_df.collect())
        return ids_df

    with Workspace(spark) as workspace:
        linking.find_similar_groups(
            workspace, postings_df, fetch_contents, lambda *_: {"a": [], "b": []}
        )
    assert sorted(fetched_ids) == [1, 2, 5, 6, 7]


@pytest.mark.parametrize(
    "ids, width",
    [(np.arange(500) + 2**40, 1), (mix64(np.arange(500)).view(np.int64), 8)],
)
def test_packed_keys_and_ids_round_trip_with_minimal_id_width(ids, width):
    keys = mix64(np.arange(5000))
    empty_common_keys = Mock(value=np.empty((2, 0), np.uint64))
    batch = pa.record_batch({"id": ids})
    packed = pa.table(
        shared_keys._partition_keys(lambda _: (keys, 10), empty_common_keys, 7, batch)
    )
    assert sorted(zip(*shared_keys._unpack_keys(packed))) == sorted(
        zip(keys % 2**31, ids.repeat(10))
    )
    assert pc.sum(pc.binary_length(packed["gaps"])).as_py() == width * len(keys)


def brute_force_deduplicate(rows: list[tuple]) -> dict[int, str | None]:
    texts = {doc_id: text for doc_id, text in rows if doc_id is not None}
    normalized = {
        (doc_id, line_index): " ".join(words)
        for doc_id, text in texts.items()
        for line_index, line in enumerate((text or "").lower().split("\n"))
        if (words := re.findall("[0-9a-z\x80-\U0010ffff]+", line))
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(normalized.items(), 2)
        if 5 * abs(len(left) - len(right)) <= max(len(left), len(right))
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    dropped = {
        key
        for key, first in reference_connected_components(normalized, edges).items()
        if key != first
    }
    return {
        doc_id: text
        and "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in dropped
        )
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("block_bytes", [1 << 22, 30_000])
def test_dedup_keeps_first_line_per_connected_component(
    spark, monkeypatch, block_bytes
):
    if block_bytes < 1 << 22:
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = Random(6)
    bases = [generate_text(rng, num_words) for num_words in (3, 20, 60, 60, 150)]
    variants = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 3))
        for _ in range(300)
    ]
    variants += [" ".join(sorted(base.split())) for base in bases]
    variants += [generate_text(rng, 30) for _ in range(100)] + ["", "---", " "] * 5
    rng.shuffle(variants)
    rows = [
        (90 - n, "\n".join(variants[n::80])) for n in range(80)
    ] + make_edge_case_rows()
    result = lines.dedup_lines(
        make_documents_df(spark, rows), block_bytes=block_bytes
    ).collect()
    assert sorted((row.doc_id, row.text) for row in result) == sorted(
        brute_force_deduplicate(rows).items()
    )
    assert sum(row.n_removed for row in result) > 150


def test_dedup_near_threshold_has_high_recall_and_no_false_positives(spark):
    rng, texts = Random(11), []
    for num_words in (8, 15, 30, 60) * 25:
        original = edited = generate_text(rng, num_words)
        while 5 * edit_distance(
            original, candidate := apply_random_edits(rng, edited, 1)
        ) <= len(original):
            edited = candidate
        texts += [original, edited]
    rows = list(enumerate(texts))
    expected = {
        doc_id for doc_id, text in brute_force_deduplicate(rows).items() if not text
    }
    result = lines.dedup_lines(make_documents_df(spark, rows)).collect()
    removed = {row.doc_id for row in result if row.n_removed}
    assert len(expected) == 100 and removed <= expected and len(removed) >= 97


def test_dedup_ignores_case_and_punctuation_and_preserves_columns(spark):
    df = make_documents_df(
        spark, [(2, "Éric, ok!\n\nnew"), (1, "éric ok\nold\n--\nOLD"), (3, "new.")]
    )
    result_df = lines.drop_duplicate_lines(df)
    assert result_df.columns == df.columns
    assert [row.text for row in sorted(result_df.collect())] == [
        "éric ok\nold\n--",
        "\nnew",
        "",
    ]
