"""An inverted index restricted to keys shared by multiple items.

Most shingles and fingerprint blocks occur only once. They are shuffled in packed binary form, at a
few bytes each, and dropped after the shuffle without ever being materialised as rows.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm.ragged import (
    find_in_sorted,
    from_binary,
    lengths_to_offsets,
    find_runs,
    mix64,
    segment_sums,
    to_binary,
)
from ovenroute.llm.tasks import map_batches, map_numbered_groups

# Maps a batch of items to a flat array of uint64 keys and the number of keys per item.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

KEYS_PER_SHARD = 1_500_000

_PROBED_SHARE = 0.01
_MIN_COMMON_KEY_HITS = 10
_MAX_COMMON_KEYS = 500_000
_COMMON_RANK_OFFSET = 1 << 31
_PREFILTER_SLOTS = 1 << 18


def shared_keys(
    items: DataFrame,
    keys_of: KeyExtractor,
    key_count: int,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Return ``id``, ``bucket``, ``commonness`` and ``keys`` for the keys shared between items.

    A bucket groups keys that occur in the same set of items. ``keys`` is the number of the item's
    keys that the row represents; an item may have several rows per bucket. ``commonness`` is
    constant per bucket and increases with its item count. Items that share a key always share a
    bucket. Keys are truncated within a shard, so about 0.1% collide with an unrelated key.

    ``items`` must have a unique ``id``, and ``key_count`` is its total number of keys. Hot keys are
    found by sampling and spread across all shards, which affects routing but not which items match.
    """
    common = items.sparkSession.sparkContext.broadcast(
        _find_common_keys(items, keys_of)
    )
    shard_count = key_count // keys_per_shard + 1
    shard_fn = partial(_partition_keys, keys_of, common, shard_count)
    postings = map_batches(
        items, shard_fn, "shard INT, keys BINARY, first_id BIGINT, gaps BINARY"
    )
    schema = "id BIGINT, bucket BIGINT, commonness BIGINT, keys BIGINT"
    return map_numbered_groups(
        postings, "shard", shard_count, _build_inverted_index, schema
    )


def _find_common_keys(
    items: DataFrame, keys_of: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot keys (about 1,000+ items) and their ranks by ascending frequency."""
    sampled_keys = map_batches(
        items.sample(_PROBED_SHARE, seed=0),
        lambda batch: {"key": keys_of(batch)[0].view(np.int64)},
        "key BIGINT",
    )
    key_counts = (
        sampled_keys.groupBy("key").count().filter(f"count >= {_MIN_COMMON_KEY_HITS}")
    )
    top_keys = (
        key_counts.orderBy(F.desc("count"), "key").limit(_MAX_COMMON_KEYS).toArrow()
    )
    keys = top_keys["key"].to_numpy().view(np.uint64)[::-1]
    ranks = np.argsort(keys)
    return keys[ranks], ranks


def _partition_keys(
    keys_of: KeyExtractor, common: Broadcast, shard_count: int, batch: pa.RecordBatch
) -> dict:
    keys, counts = keys_of(batch)
    ids = np.repeat(batch["id"].to_numpy(), counts)
    shards = (keys >> np.uint64(31)) % np.uint64(shard_count)
    short_keys = keys.astype(np.uint32) & np.uint32(_COMMON_RANK_OFFSET - 1)

    common_keys, ranks = common.value
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[common_keys % np.uint64(_PREFILTER_SLOTS)] = True
    candidates = np.flatnonzero(prefilter[short_keys & np.uint32(_PREFILTER_SLOTS - 1)])
    positions = find_in_sorted(common_keys, keys[candidates])
    common_indices = candidates[positions >= 0]
    shards[common_indices] = mix64(ids[common_indices]) % np.uint64(shard_count)
    short_keys[common_indices] = _COMMON_RANK_OFFSET + ranks[positions[positions >= 0]]

    shards = shards.astype(np.min_scalar_type(shard_count))
    order = np.argsort(shards, kind="stable")
    starts, lengths = find_runs(shards[order])
    # Delta-encode the ids, using the smallest integer type that fits the largest delta.
    ids = ids[order]
    deltas = np.diff(ids, prepend=0).view(np.uint64)
    deltas[starts] = 0
    return {
        "shard": shards[order[starts]].astype(np.int32),
        "keys": to_binary(short_keys[order], lengths),
        "first_id": ids[starts],
        "gaps": to_binary(
            deltas.astype(np.min_scalar_type(deltas.max(initial=0))), lengths
        ),
    }


def _unpack_keys(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed postings into parallel arrays of keys and item ids."""
    keys, counts = from_binary(postings["keys"], np.uint32)
    deltas = [
        np.frombuffer(packed, f"u{len(packed) // count}")
        for packed, count in zip(postings["gaps"].to_pylist(), counts.tolist())
    ]
    prefix_sums = np.cumsum(np.concatenate(deltas), dtype=np.uint64).view(np.int64)
    bases = (
        postings["first_id"].to_numpy() - prefix_sums[lengths_to_offsets(counts)[:-1]]
    )
    return keys, prefix_sums + np.repeat(bases, counts)


def _build_inverted_index(shard: pa.Table) -> dict:
    keys, ids = _unpack_keys(shard)
    # Pack the key and its index into one integer, since sort is much faster than argsort.
    packed = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
    keys, order = packed >> 31, packed & (1 << 31) - 1
    starts, id_counts = find_runs(keys)
    keys = keys[starts]
    is_shared = (id_counts > 1) | (keys >= _COMMON_RANK_OFFSET)
    ids = ids[order[np.repeat(is_shared, id_counts)]]
    keys = keys[is_shared]
    id_counts = id_counts[is_shared]

    is_common = keys >= _COMMON_RANK_OFFSET
    buckets = np.where(
        is_common, keys, segment_sums(mix64(~mix64(ids)), id_counts)
    ).view(np.int64)
    commonness = np.where(is_common, keys, id_counts)
    # Emit rows only for the first key in each bucket, along with the bucket's key count.
    _, first_indices, bucket_sizes = np.unique(
        buckets, return_index=True, return_counts=True
    )
    key_counts = np.zeros(len(keys), np.int64)
    key_counts[first_indices] = bucket_sizes
    row_counts = id_counts * (key_counts > 0)
    return {
        "id": ids[np.repeat(key_counts > 0, id_counts)],
        "bucket": np.repeat(buckets, row_counts),
        "commonness": np.repeat(commonness, row_counts),
        "keys": np.repeat(key_counts, row_counts),
    }
