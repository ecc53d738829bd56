"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

Prefix filtering generates the candidates: similar documents must share one of their rarest
shingles. Candidates are co-located in a task and joined there using a count-vector R-tree.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ovenroute.llm.count_tree import CountTree
from ovenroute.llm.frames import attach, select_ids_and_texts, deduplicate_by_key
from ovenroute.llm.linking import (
    BLOCK_BYTES,
    Tile,
    link_tile_by_tile,
    find_similar_groups,
)
from ovenroute.llm.ragged import (
    GOLDEN_RATIO_64,
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    to_binary,
)
from ovenroute.llm.shared_keys import shared_keys
from ovenroute.llm.tasks import map_batches
from ovenroute.llm.words import NON_SPACE, Words, compute_digests
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import Workspace, materialize


def jaccard_groups(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    in its component.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    distinct shingles of ``words`` words, as 64-bit hashes; a shorter text is a single shingle. Two
    documents are linked if their similarity is at least ``threshold``. There are no false
    negatives, regardless of component size or text length.

    Null or blank texts match nothing. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the greatest text. Empty input produces empty output.
    """
    texts = deduplicate_by_key(select_ids_and_texts(documents), "doc_id", "text")
    return _compute_groups(texts, words, threshold, block_bytes)


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each :func:`jaccard_groups` component, with all columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    groups = _compute_groups(
        select_ids_and_texts(documents), words, threshold, BLOCK_BYTES
    )
    duplicate_ids = groups.filter("doc_id <> component_id").select("doc_id")
    rows = documents.selectExpr("doc_id", "struct(*) AS whole")
    return attach(
        Workspace(rows.sparkSession), rows, duplicate_ids, "doc_id", "anti"
    ).select("whole.*")


def shingle_sets(words: int, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``text``'s sorted, distinct shingle hashes, flattened, and the count per text."""
    tokens = Words.of(batch["text"], NON_SPACE, lower_ascii=True)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded_offsets = lengths_to_offsets(tokens.counts + words)
    padded = np.zeros(padded_offsets[-1] + words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], tokens.counts)] = tokens.hashes()
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(words):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(tokens.counts - words + 1, tokens.counts > 0)
    shingles = mix64(window_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices, _ = find_runs(shingles, parent_indices(counts))
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, offsets)
    )


def _compute_groups(
    texts: DataFrame, words: int, threshold: float, block_bytes: int
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = texts.withColumnRenamed("doc_id", "id")
    with Workspace(texts.sparkSession) as workspace:
        sets, metrics = workspace.store_measuring(
            map_batches(
                texts,
                partial(_summarize_shingle_sets, words),
                "id BIGINT, size BIGINT, digest BINARY",
            ),
            shingles="coalesce(sum(size), 0)",
        )
        # Deduplicate identical sets so that only the one with the smallest id enters the join.
        digest_groups = summarise(
            sets.filter("size > 0"), "digest", first_id="min(id)", copies="count(*)"
        )
        sets = attach(
            workspace, sets, digest_groups.filter("copies > 1"), "digest", "left"
        ).selectExpr("id", "size", "coalesce(first_id, id) AS original")

        def fetch_shingle_sets(ids: DataFrame) -> DataFrame:
            selected_texts = attach(workspace, texts, ids, "id", "semi")
            return map_batches(
                selected_texts,
                partial(_pack_shingle_sets, words),
                "id BIGINT, shingles BINARY",
            )

        shared = shared_keys(texts, partial(shingle_sets, words), metrics["shingles"])
        postings = _select_prefix_buckets(
            shared, sets.filter("id = original"), min_similarity
        )
        link_tiles = partial(link_tile_by_tile, partial(_join_tile, min_similarity))
        groups = find_similar_groups(
            workspace, postings, fetch_shingle_sets, link_tiles, block_bytes
        )
        labeled = attach(
            workspace, sets, groups.toDF("original", "component"), "original", "left"
        )
        result = labeled.selectExpr("id", "size", "coalesce(component, original)")
        return materialize(result.toDF("doc_id", "n_shingles", "component_id"))


def _select_prefix_buckets(
    shared: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Apply the prefix filter: keep buckets that could be the first a set shares with a match.

    With buckets ordered rarest first, the overlap of two sets is bounded by the number of shingles
    each has from their first shared bucket onward. A mostly unique document therefore gets no
    buckets, and a widely quoted passage only pairs up documents that contain little else.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    with_sizes = shared.join(sets.select("id", "size").hint("shuffle_hash"), "id")
    remaining_sql = "sum(keys) OVER (PARTITION BY id ORDER BY commonness DESC, bucket)"
    return (
        with_sizes.selectExpr("id", "bucket", "size", f"{remaining_sql} AS remaining")
        .filter(f"remaining * {denominator} >= size * {numerator}")
        .selectExpr(
            *("id", "bucket", "size", "8 * size AS bytes"),
            f"remaining * {numerator + denominator} DIV {numerator} - size AS largest_partner",
        )
        .distinct()
    )


def _summarize_shingle_sets(words: int, batch: pa.RecordBatch) -> dict:
    shingles, sizes = shingle_sets(words, batch)
    return {
        "id": batch["id"],
        "size": sizes,
        "digest": compute_digests(shingles, sizes),
    }


def _pack_shingle_sets(words: int, batch: pa.RecordBatch) -> dict:
    return {"id": batch["id"], "shingles": to_binary(*shingle_sets(words, batch))}


def _join_tile(threshold: Fraction, tile: Tile) -> None:
    CountTree(*from_binary(tile.items["shingles"], np.uint64), tile.indexed).join(
        tile, threshold
    )
