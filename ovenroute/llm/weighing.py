"""Sum the feature weights of each text against a weight table of any size.

The most frequent keys are looked up in a broadcast cache. All others are packed at ten bytes each
and shuffled to their shard of the table. Matched weights are shuffled back to their slice of texts.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm import frames
from ovenroute.llm.ragged import (
    GOLDEN_RATIO_64,
    from_binary,
    find_runs,
    mix64,
    segment_sums,
    to_binary,
)
from ovenroute.llm.tasks import (
    map_batches,
    map_groups,
    map_numbered_groups,
    map_partitions,
    slice_batches,
)
from ovenroute.sources.scratch import Workspace

# Maps a batch of texts to the row index and signed 64-bit key of each feature occurrence.
FeatureExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

KEYS_PER_SHARD = 1_500_000

_SLOT_BITS = 19
# Row indices within a slice must fit in two bytes.
_SLICE_ROWS = 1 << 16
# Shuffle block kinds: keys and weights, keys and row indices, or a slice's ids and partial sums.
_WEIGHTS, _USES, _TEXTS = range(3)
_SHUFFLE_BLOCK_SCHEMA = (
    "shard INT, kind TINYINT, slice BIGINT, keys BINARY, values BINARY"
)
_LOOKUP_RESULT_SCHEMA = "slice BIGINT, kind TINYINT, keys BINARY, values BINARY"


def weigh_texts(
    work: Workspace,
    texts: DataFrame,
    uses_of: FeatureExtractor,
    weights: DataFrame,
    key_count: int,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return ``text_id`` and ``weight`` rows that sum to the total feature weight of each id.

    ``weights`` maps each ``key`` to an INT ``weight``; missing keys default to 0. Its ``uses``
    column, null for rare keys, only determines whether a key is broadcast or shuffled.
    ``key_count`` is the approximate number of keys across both tables. ``carried`` holds partial
    sums from :func:`weigh_slices` to add to the result.
    """
    sums = weigh_slices(work, texts, uses_of, weights, key_count, carried)
    return map_batches(sums, _unpack_weight_sums, "text_id BIGINT, weight BIGINT")


def weigh_slices(
    work: Workspace,
    texts: DataFrame,
    uses_of: FeatureExtractor,
    weights: DataFrame,
    key_count: int,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Materialize the sums of :func:`weigh_texts` as one row per slice, for use in a later pass."""
    # Frequent keys often have weight 0. Cache those too, or their occurrences would be shuffled.
    weight_cache = texts.sparkSession.sparkContext.broadcast(
        _build_weight_cache(weights)
    )
    nonzero_weights = weights.filter("weight <> 0").select("key", "weight")
    shard_count = key_count // KEYS_PER_SHARD + 1
    # Sort so that a retried task produces the same slices.
    sorted_texts = texts.sortWithinPartitions("text_id").withColumn(
        "part", F.spark_partition_id()
    )
    blocks = map_partitions(
        sorted_texts,
        partial(_ask, uses_of, weight_cache, shard_count),
        _SHUFFLE_BLOCK_SCHEMA,
    ).union(
        map_partitions(
            nonzero_weights, partial(_offer, shard_count), _SHUFFLE_BLOCK_SCHEMA
        )
    )
    lookup_results = map_numbered_groups(
        blocks, "shard", shard_count, _lookup_shard_weights, _LOOKUP_RESULT_SCHEMA
    )
    if carried is not None:
        lookup_results = lookup_results.union(carried)
    sums = work.store(
        map_groups(lookup_results, ["slice"], _add_up, _LOOKUP_RESULT_SCHEMA)
    )
    weight_cache.destroy()
    return sums


def _hash_to_slots(keys: np.ndarray, bits: int = _SLOT_BITS) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - bits)).view(
        np.int64
    )


def _build_weight_cache(weights: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build a direct-mapped cache holding the most frequent key and its weight for each slot."""
    top_weights = (
        weights.filter("uses > 0").orderBy(F.desc("uses")).limit(frames.BROADCAST_ROWS)
    )
    entries = top_weights.select("key", "weight").toArrow()
    slots, first_indices = np.unique(
        _hash_to_slots(entries["key"].to_numpy()), return_index=True
    )
    keys = np.zeros(1 << _SLOT_BITS, np.int64)
    values = np.zeros(1 << _SLOT_BITS, np.int32)
    # An empty slot must hold a key that hashes to another slot, to avoid false cache hits.
    keys[0] = 1
    keys[slots], values[slots] = (
        column.to_numpy()[first_indices] for column in entries.columns
    )
    return keys, values


def _parcels(
    shard_count: int, kind: int, name: int, keys: np.ndarray, values: np.ndarray
) -> dict:
    shard_ids = (_hash_to_slots(keys, 32) * shard_count >> 32).astype(
        np.min_scalar_type(shard_count)
    )
    if kind == _TEXTS:
        shard_ids[:] = name % shard_count
    order = np.argsort(shard_ids, kind="stable")
    starts, lengths = find_runs(shard_ids[order])
    return {
        "shard": shard_ids[order[starts]].astype(np.int32),
        "kind": np.full(len(starts), kind, np.int8),
        "slice": np.full(len(starts), name, np.int64),
        "keys": to_binary(keys[order], lengths),
        "values": to_binary(values[order], lengths),
    }


def _offer(shard_count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield _parcels(
            shard_count, _WEIGHTS, 0, *(column.to_numpy() for column in batch.columns)
        )


def _ask(
    uses_of: FeatureExtractor,
    common: Broadcast,
    shard_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    cached_keys, cached_weights = common.value
    bounded_batches = (
        b.slice(offset, _SLICE_ROWS)
        for b in batches
        for offset in range(0, len(b), _SLICE_ROWS)
    )
    for batch in slice_batches(bounded_batches):
        text_ids, (row_indices, keys) = batch["text_id"].to_numpy(), uses_of(batch)
        positions = np.arange(len(text_ids)) + batch["part"][0].as_py() * _SLICE_ROWS
        slice_id = int(mix64(text_ids + positions).view(np.int64).sum())
        slots = _hash_to_slots(keys)
        sums = np.zeros(len(text_ids), np.int64)
        is_cached = cached_keys[slots] == keys
        np.add.at(
            sums,
            row_indices,
            np.multiply(cached_weights[slots], is_cached, dtype=np.int64),
        )
        cache_misses = np.flatnonzero(~is_cached)
        yield _parcels(shard_count, _TEXTS, slice_id, text_ids, sums)
        yield _parcels(
            shard_count,
            _USES,
            slice_id,
            keys[cache_misses],
            row_indices[cache_misses].astype(np.uint16),
        )


def _filter_by_kind(blocks: pa.Table, kind: int) -> pa.Table:
    return blocks.filter(pc.equal(blocks["kind"], kind))


def _lookup_shard_weights(shard: pa.Table) -> dict:
    """Resolve ``_USES`` blocks to row indices and weights, and pass ``_TEXTS`` blocks through."""
    weight_blocks, occurrence_blocks, text_blocks = (
        _filter_by_kind(shard, kind) for kind in (_WEIGHTS, _USES, _TEXTS)
    )
    keys, counts = from_binary(occurrence_blocks["keys"], np.int64)
    weight_indices = pc.index_in(
        keys, pa.array(from_binary(weight_blocks["keys"], np.int64)[0])
    )
    is_matched = np.asarray(weight_indices.is_valid())
    matched_weights = from_binary(weight_blocks["values"], np.int32)[0][
        weight_indices.drop_null().to_numpy()
    ]
    row_indices = from_binary(occurrence_blocks["values"], np.uint16)[0][is_matched]
    counts = segment_sums(is_matched, counts)
    lookup_results = {
        "slice": occurrence_blocks["slice"].chunks,
        "kind": occurrence_blocks["kind"].chunks,
        "keys": [to_binary(row_indices, counts)],
        "values": [to_binary(matched_weights, counts)],
    }
    return {
        name: pa.chunked_array(
            [*chunks, *text_blocks[name].chunks], text_blocks[name].type
        )
        for name, chunks in lookup_results.items()
    }


def _add_up(answers: pa.Table) -> dict:
    """Reduce lookup results to one block of ids and sums. Slices share an id only if their text ids match."""
    occurrence_blocks = _filter_by_kind(answers, _USES)
    text_blocks = _filter_by_kind(answers, _TEXTS)
    sums = (
        from_binary(text_blocks["values"], np.int64)[0]
        .reshape(len(text_blocks), -1)
        .sum(axis=0)
    )
    matched_weights = from_binary(occurrence_blocks["values"], np.int32)[0].astype(
        np.int64
    )
    np.add.at(
        sums, from_binary(occurrence_blocks["keys"], np.uint16)[0], matched_weights
    )
    first_block = {name: text_blocks[name][:1] for name in ("slice", "kind", "keys")}
    return {**first_block, "values": [sums.tobytes()]}


def _unpack_weight_sums(sums: pa.RecordBatch) -> dict:
    text_ids, weights = (
        from_binary(sums[name], np.int64)[0] for name in ("keys", "values")
    )
    return {"text_id": text_ids, "weight": weights}
