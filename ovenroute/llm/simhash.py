"""Vectorised SimHash (Charikar, 2002) over lists of weighted features.

If every feature contributed to every bit, changing one word in ten would flip bits in nearly all
blocks. Most blocks are therefore sparse projections that use about half the features. This confines
flipped bits to some of the blocks, which tolerates one or two changed words. To tolerate a fixed
fraction of changed words, narrow blocks sample only a few features, regardless of list length.
"""

import numpy as np

from ovenroute.llm.ragged import lengths_to_offsets, concat_ranges, mix64, segment_sums

MAX_WEIGHT = 8

# Number of leading blocks that use every feature.
_FULL_BLOCKS = 2
# Minimum active weight for a sparse block, which also needs a third of the total weight.
# Otherwise common words would dominate it.
_QUORUM = 20
# Index of a block's most significant bit after unpacking its little-endian bytes.
_HIGHEST_BIT = 24
# Target weight of the features sampled for a narrow block, capped at half the total weight.
_NARROW_QUORUM = 22

# Votes are first summed as bytes, eight per machine word, in segments too short to overflow.
_SEGMENT_SIZE = 16
_SEGMENTS_PER_STEP = 96
_LISTS_PER_STEP = 4096
_SAMPLE_KEYS_PER_STEP = 1 << 18


def compute_simhashes(
    features: np.ndarray, weights: np.ndarray, counts: np.ndarray, blocks: int
):
    """Compute a fingerprint of ``blocks`` 32-bit blocks for each list of feature hashes.

    Each bit is a weighted majority vote, with weights from 1 to ``MAX_WEIGHT``. A feature is active
    in a sparse block if its most significant bit there is set, so the vote count for that bit is
    the block's active weight. Blocks with too little active weight fall back to the first block.
    """
    offsets = lengths_to_offsets(counts)
    fingerprints = np.empty((len(counts), blocks), np.uint32)
    for start in range(0, len(counts), _LISTS_PER_STEP):
        rows = slice(start, min(start + _LISTS_PER_STEP, len(counts)))
        span = slice(offsets[rows.start], offsets[rows.stop])
        votes = _count_bit_votes(features[span], weights[span], counts[rows], blocks)
        total_weights = segment_sums(weights[span], counts[rows])[:, None]
        active_weights = votes[:, :, _HIGHEST_BIT].copy()
        active_weights[:, :_FULL_BLOCKS] = total_weights
        hashes = (
            np.packbits(votes > active_weights[:, :, None] // 2)
            .view("<u4")
            .reshape(-1, blocks)
        )
        has_min_weight = (active_weights >= _QUORUM) & (
            3 * active_weights >= total_weights
        )
        has_min_weight[:, :_FULL_BLOCKS] = True
        fingerprints[rows] = np.where(has_min_weight, hashes, hashes[:, :1])
    return fingerprints


def compute_narrow_blocks(
    features: np.ndarray, weights: np.ndarray, counts: np.ndarray, blocks: int
):
    """Compute ``blocks`` 32-bit blocks per list, each from a small sample of its features.

    Features are sampled, favouring higher weights, until the target weight is reached. Such small
    samples only give equal blocks if identical, so sample keys are hashed instead of summing votes.
    """
    targets = np.minimum(
        _NARROW_QUORUM, (segment_sums(weights, counts) + 1) // 2
    ).astype(np.int32)
    features = features.astype(np.uint32)
    weights = weights.astype(np.uint32)
    key_scales = (MAX_WEIGHT / weights).astype(np.float32) ** 2
    fingerprints = np.empty((len(counts), blocks), np.uint32)
    multipliers = hash_multipliers(blocks).astype(np.uint32)
    # Pad lists of similar length by repeating their last feature, which does not affect the result.
    alignment = 1 << np.maximum(np.log2(counts).astype(np.int64) - 2, 0)
    widths = -(-counts // alignment) * alignment
    starts = lengths_to_offsets(counts)
    for width in np.unique(widths):
        group_rows = np.flatnonzero(widths == width)
        batch_size = _SAMPLE_KEYS_PER_STEP // (width * blocks + 1) + 1
        for rows in np.array_split(group_rows, -(-len(group_rows) // batch_size)):
            indices = starts[rows] + np.minimum(
                np.arange(width)[:, None], counts[rows] - 1
            )
            indices = indices.reshape(-1, 1)
            keys = (features[indices] * multipliers).astype(np.float32)
            keys *= key_scales[indices]
            # Positive floats sort like their bit patterns. Store the weight in the low four bits.
            keys = keys.view(np.uint32)
            keys &= np.uint32(0xFFFFFFF0)
            keys |= weights[indices]
            hashes = _hash_sampled_features(
                keys.reshape(width, -1), np.repeat(targets[rows], blocks)
            )
            fingerprints[rows] = hashes.reshape(len(rows), blocks)
    return fingerprints


def hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each used to derive 64 more bits from a feature hash."""
    return mix64(np.arange(1, count + 1)) | np.uint64(1)


def _hash_sampled_features(keys: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Hash each column's smallest sample ``keys`` until their total weight reaches ``remaining``."""
    hashes, sums, key_offsets = np.zeros((3, len(remaining)), np.uint32)
    columns = np.arange(len(remaining))
    while len(columns):
        min_keys = keys.min(axis=0)
        sampled = key_offsets + min_keys
        sums += _mix32(sampled) * (remaining > 0)
        remaining = remaining - (sampled & 0xF).view(np.int32)
        if 3 * np.count_nonzero(remaining > 0) < len(columns):
            hashes[columns], active = sums, np.flatnonzero(remaining > 0)
            keys, columns, min_keys, sampled, sums, remaining = (
                x.take(active, axis=-1)
                for x in (keys, columns, min_keys, sampled, sums, remaining)
            )
        # Keys that were already sampled underflow to large values, so they sort last.
        keys -= min_keys + np.uint32(1)
        key_offsets = sampled + np.uint32(1)
    return hashes


def _mix32(values: np.ndarray) -> np.ndarray:
    """Hash 32-bit integers with the bijective MurmurHash3 finaliser."""
    mixed = values ^ values >> np.uint32(16)
    mixed *= np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(13)
    mixed *= np.uint32(0xC2B2AE35)
    return mixed ^ mixed >> np.uint32(16)


def _count_bit_votes(
    features: np.ndarray, weights: np.ndarray, counts: np.ndarray, blocks: int
):
    num_words = -(-blocks // 2)
    offsets = lengths_to_offsets(-(-counts // _SEGMENT_SIZE))
    positions = concat_ranges(_SEGMENT_SIZE * offsets[:-1], counts)
    padded = np.zeros((2, offsets[-1] * _SEGMENT_SIZE), np.uint64)
    padded[0][positions], padded[1][positions] = features, weights
    features, weights = padded.reshape(2, -1, _SEGMENT_SIZE)

    multipliers = np.tile(
        hash_multipliers(num_words), _SEGMENTS_PER_STEP * _SEGMENT_SIZE
    )
    full_mask = -(
        np.arange(2 * len(multipliers)) % (2 * num_words) < _FULL_BLOCKS
    ).astype(np.int32)
    partial_sums = np.zeros((len(features), 8 * num_words), np.uint64)
    for start in range(0, len(features), _SEGMENTS_PER_STEP):
        batch = slice(start, start + _SEGMENTS_PER_STEP)
        bits = np.repeat(features[batch], num_words)
        bits *= multipliers[: len(bits)]
        bits ^= bits >> np.uint64(32)
        block_bits = bits.view(np.int32)
        block_bits &= block_bits >> 31 | full_mask[: len(block_bits)]
        votes = (
            np.unpackbits(bits.view(np.uint8))
            .view(np.uint64)
            .reshape(-1, _SEGMENT_SIZE, 8 * num_words)
        )
        np.einsum("sfw,sf->sw", votes, weights[batch], out=partial_sums[batch])

    # Reduce the partial sums, batching lists with the same number of segments.
    partial_sums = partial_sums.view(np.uint8)
    segment_counts = np.diff(offsets)
    totals = np.empty((len(counts), 64 * num_words), np.uint32)
    for n in np.unique(segment_counts):
        rows = np.flatnonzero(segment_counts == n)
        totals[rows] = partial_sums[offsets[rows] + np.arange(n)[:, None]].sum(
            0, dtype=np.uint32
        )
    return totals.reshape(len(counts), -1, 32)[:, :blocks]
