"""Simple-8b integer compression (Anh and Moffat, 2010): bit-packs integers into 64-bit words.

The top four bits of a word are a selector that defines the layout of the 60-bit payload; the first
value is in the lowest bits. Values that overflow 60 bits are escaped: a single-value word of all
ones is followed by two single-value words holding the high and low 32 bits. Words never cross block
boundaries, so each block can be decoded independently.
"""

import numpy as np

from ovenroute.llm.ragged import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

_PAYLOAD_BITS = np.uint64(60)
_HALF_BITS = np.uint64(32)
_SINGLE = np.uint64(15 << 60)
_ESCAPE = np.uint64((1 << 60) - 1)
_NO_VALUE_SENTINEL = 255


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned ``values``, returning the packed words and the word count of each block."""
    values = values.astype(np.uint64, copy=False)
    clipped = np.minimum(values, _ESCAPE)
    best_selectors = _densest_selectors(clipped)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        value_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            packed |= clipped[value_starts + slot] << np.uint64(slot * width)
        words[word_indices] = packed

    escaped = np.flatnonzero(words == _SINGLE | _ESCAPE)
    oversized = values[starts[escaped]]
    halves = np.stack(
        [oversized >> _HALF_BITS, oversized & np.uint64(0xFFFFFFFF)], axis=1
    ).ravel()
    block_ids = np.concatenate([starts, np.repeat(starts[escaped], 2)]) // BLOCK_VALUES
    return np.insert(words, np.repeat(escaped + 1, 2), halves | _SINGLE), np.bincount(
        block_ids
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the packed words of any number of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for word_indices, count, width in _group_by_selector(selectors):
        starts = offsets[word_indices]
        packed = words[word_indices]
        mask = np.uint64((1 << width) - 1)
        for slot in range(count):
            values[starts + slot] = (packed >> np.uint64(slot * width)) & mask

    escaped = offsets[:-1][words == _SINGLE | _ESCAPE]
    if not len(escaped):
        return values
    values[escaped] = values[escaped + 1] << _HALF_BITS | values[escaped + 2]
    return np.delete(values, np.concatenate([escaped + 1, escaped + 2]))


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, values per word, bit width) for each used selector of nonzero width."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        if WIDTHS[selector]:
            yield np.flatnonzero(selectors == selector), COUNTS[selector], int(
                WIDTHS[selector]
            )


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    n_blocks = -(-len(values) // BLOCK_VALUES)
    bit_widths = np.full(n_blocks * BLOCK_VALUES, _NO_VALUE_SENTINEL, np.uint8)
    bit_widths[: len(values)] = np.frexp(values.astype(np.float64))[1]
    bit_widths = bit_widths.reshape(n_blocks, BLOCK_VALUES)
    lookahead = np.pad(
        bit_widths, ((0, 0), (0, COUNTS[0])), constant_values=_NO_VALUE_SENTINEL
    )
    best_selectors = np.full(bit_widths.shape, len(COUNTS) - 1, np.uint8)
    # If a selector fits at a position, every less dense selector also fits.
    for selector in reversed(range(len(COUNTS) - 1)):
        for offset in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                bit_widths, lookahead[:, offset : offset + BLOCK_VALUES], out=bit_widths
            )
        fits = bit_widths <= int(WIDTHS[selector])
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
