"""Levenshtein edit distance for single text pairs and vectorized batches of pairs."""

from collections.abc import Iterable
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ovenroute.llm.ragged import lengths_to_offsets

# Word offsets to try in each text when realigning after a mismatch, smallest first.
_SKIPS = sorted(product(range(5), repeat=2), key=max)[1:]
_TRIGRAM_BUCKETS = 8192

# Number of distance matrix rows that fit in one machine word.
_STRIP_HEIGHT = 64
# Small batches are filled with shorter pairs, which is cheaper than batching those separately.
_LEAST_PAIRS, _MOST_PAIRS = 2048, 8192
_CELLS_PER_STEP = 1 << 21
# Fall back to per-pair checks once the band has more than this many columns per remaining pair.
_COLUMNS_PER_PAIR = 12


def pairs_within_edits(
    texts: list[str], left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Evaluate :func:`within_edits` for each pair of indices into ``texts``, with per-pair limits.

    Pairs with similar limits run as a vectorized batch, unless too few to justify the overhead.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    shorter, longer = np.where(
        lengths[left] <= lengths[right], [left, right], [right, left]
    )
    candidates = np.flatnonzero(lengths[longer] - lengths[shorter] <= limits)
    candidates = candidates[np.argsort(limits[candidates], kind="stable")]
    within_limit = np.zeros(len(limits), bool)
    widths = limits[candidates] + _STRIP_HEIGHT
    end = len(candidates)
    while end:
        width = int(widths[end - 1])
        bucket_size = end - widths.searchsorted(width * 7 // 10)
        capacity = min(_MOST_PAIRS, _CELLS_PER_STEP // width, end)
        if 3 * min(bucket_size, capacity) < width:
            pairs = candidates[end - bucket_size : end]
            within_limit[pairs] = [
                within_edits(texts[left[i]], texts[right[i]], int(limits[i]))
                for i in pairs
            ]
        else:
            pairs = candidates[
                end - min(max(bucket_size, _LEAST_PAIRS), capacity) : end
            ]
            within_limit[pairs] = _check_banded_distances(
                texts, shorter[pairs], longer[pairs], limits[pairs]
            )
        end -= len(pairs)
    return within_limit


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``. Cheap bounds resolve most cases."""
    if abs(len(one) - len(other)) > limit:
        return False
    upper_bound = _word_alignment_upper_bound(one.split(" "), other.split(" "), limit)
    if upper_bound <= limit:
        return True
    return (
        _trigram_lower_bound(one, other) <= limit
        and edit_distance(one, other, limit) <= limit
    )


def edit_distance(one: str, other: str, limit: int | None = None) -> int:
    """Return the character-level Levenshtein distance between two texts.

    Uses the bit-parallel algorithm of Myers (1999) after stripping the common prefix and suffix.
    Only the band of each distance matrix column that is reachable within the limit is stored, as
    bit vectors of vertical deltas starting from ``base_distance``.
    If the distance is known to exceed ``limit``, exits early with some value above ``limit``.
    """
    common_length = _common_prefix_length(one, other)
    one = one[common_length:][::-1]
    other = other[common_length:][::-1]
    common_length = _common_prefix_length(one, other)
    shorter, longer = sorted((one[common_length:], other[common_length:]), key=len)
    length_diff = len(longer) - len(shorter)
    limit = len(longer) if limit is None else limit
    if length_diff > limit:
        return length_diff

    codes = _code_points(longer)
    match_masks = {
        char: int.from_bytes(
            np.packbits(codes == ord(char), bitorder="little"), "little"
        )
        for char in set(shorter)
    }
    slack = (limit - length_diff) // 2
    distance = length_diff
    top_row = base_distance = mask = v_pos = v_neg = 0
    for start in range(0, len(shorter), _STRIP_HEIGHT):
        strip = shorter[start : start + _STRIP_HEIGHT]
        shift = max(start - slack, 0) - top_row
        base_distance += _sum_vertical_deltas(v_pos, v_neg, shift) + len(strip)
        top_row += shift
        target_row = start + len(strip) + length_diff - top_row
        prev_mask, mask = (
            mask >> shift,
            (1 << min(target_row + slack, len(longer) - top_row)) - 1,
        )
        v_pos = v_pos >> shift | mask ^ prev_mask
        v_neg = v_neg >> shift
        band_matches = {
            char: match_masks[char] >> top_row & mask for char in set(strip)
        }
        for match in map(band_matches.get, strip):
            diag_zero = (((match & v_pos) + v_pos) ^ v_pos) | match | v_neg
            h_pos = (v_neg | mask ^ (diag_zero | v_pos)) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | mask ^ (diag_zero | h_pos)) & mask
            v_neg = diag_zero & h_pos & mask
        # Distances never decrease along the final cell's diagonal, so it is safe to exit early.
        distance = base_distance + _sum_vertical_deltas(v_pos, v_neg, target_row)
        if distance > limit:
            break
    return distance


def _sum_vertical_deltas(v_pos: int, v_neg: int, rows: int) -> int:
    """Sum the vertical deltas in the first ``rows`` rows of a column."""
    mask = (1 << rows) - 1
    return (v_pos & mask).bit_count() - (v_neg & mask).bit_count()


def _check_banded_distances(
    texts: list[str], shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check all pairs against their limits one matrix strip at a time, dropping resolved pairs.

    Only the diagonal band that is reachable within the limit is computed (Ukkonen, 1985). Its
    latest row is stored as the leftmost value (``base_distances``) and the ``deltas`` from there.
    """
    text_ids, inverse = np.unique(
        np.concatenate([shorter, longer]), return_inverse=True
    )
    shorter, longer = inverse.reshape(2, -1)
    width = int(limits.max()) + _STRIP_HEIGHT
    chars, starts, lengths = _encode_texts([texts[i] for i in text_ids], width)
    alphabet_size = int(chars.max()) + 1
    if len(text_ids) * alphabet_size > _CELLS_PER_STEP and len(limits) > 1:
        halves = (
            np.array_split(arr, 2)
            for arr in (text_ids[shorter], text_ids[longer], limits)
        )
        return np.concatenate(
            [_check_banded_distances(texts, *half) for half in zip(*halves)]
        )

    length_diffs = lengths[longer] - lengths[shorter]
    base_distances = (limits - length_diffs) // 2
    target_cols, band_starts = (
        base_distances + length_diffs,
        starts[longer] - base_distances,
    )
    deltas = np.where(
        np.arange(width - _STRIP_HEIGHT)[:, None] < base_distances,
        np.int8(-1),
        np.int8(1),
    )
    pairs, within_limit, offset = np.arange(len(limits)), np.zeros(len(limits), bool), 0
    while len(pairs):
        if offset and _COLUMNS_PER_PAIR * len(pairs) < len(deltas) + _STRIP_HEIGHT:
            remaining = zip(text_ids[shorter], text_ids[longer[pairs]], limits.tolist())
            within_limit[pairs] = [
                within_edits(texts[a], texts[b], limit) for a, b, limit in remaining
            ]
            break
        deltas = np.vstack([deltas, np.ones((_STRIP_HEIGHT, len(pairs)), np.int8)])
        patterns, pattern_idx = np.unique(shorter, return_inverse=True)
        match_masks = np.zeros(len(patterns) * alphabet_size, np.uint64)
        pattern_offsets, pair_offsets = (
            np.arange(len(patterns)) * alphabet_size,
            pattern_idx * alphabet_size,
        )
        for bit, row in enumerate(
            sliding_window_view(chars, _STRIP_HEIGHT)[starts[patterns] + offset].T
        ):
            match_masks[pattern_offsets + row] |= np.uint64(1 << bit)
        columns = sliding_window_view(chars, len(deltas))[band_starts + offset].T.copy()
        _advance_strip(
            deltas, (match_masks.take(pair_offsets + column) for column in columns)
        )
        offset += _STRIP_HEIGHT

        # Along the final cell's diagonal, distances never decrease and grow by at most 1 per row.
        before_target = np.arange(len(deltas), dtype=np.int16)[:, None] < (
            target_cols + _STRIP_HEIGHT
        ).astype("i2")
        distances = (
            base_distances
            + _STRIP_HEIGHT
            + (deltas * before_target).sum(0, dtype=np.int16)
        )
        is_accepted = distances + np.maximum(lengths[shorter] - offset, 0) <= limits
        within_limit[pairs[is_accepted]] = True
        base_distances = (
            base_distances
            + _STRIP_HEIGHT
            + deltas[:_STRIP_HEIGHT].sum(0, dtype=np.int8)
        )
        active = np.flatnonzero(~is_accepted & (distances <= limits))
        pairs, shorter, limits, base_distances, target_cols, band_starts = (
            arr[active]
            for arr in (
                pairs,
                shorter,
                limits,
                base_distances,
                target_cols,
                band_starts,
            )
        )
        deltas = deltas[_STRIP_HEIGHT : _STRIP_HEIGHT + limits.max(initial=0)].take(
            active, axis=1
        )
    return within_limit


def _advance_strip(deltas: np.ndarray, match_masks: Iterable[np.ndarray]) -> None:
    """Advance the horizontal ``deltas`` in place from the top of a strip to its bottom.

    ``match_masks`` has one bitmask per column and pair, marking the rows with the same character.
    """
    high_bit = np.uint64(1 << _STRIP_HEIGHT - 1)
    pos_carries, neg_carries = deltas > 0, deltas < 0
    v_neg = np.zeros(deltas.shape[1], np.uint64)
    v_pos = ~v_neg
    for pos_carry, neg_carry, match in zip(pos_carries, neg_carries, match_masks):
        match |= neg_carry
        diag_zero = match & v_pos
        diag_zero += v_pos
        diag_zero ^= v_pos
        diag_zero |= match
        diag_zero |= v_neg
        h_pos = ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        h_pos |= v_neg
        pos_carry_out = h_pos >= high_bit
        neg_carry_out = h_neg >= high_bit
        h_pos += h_pos
        h_pos |= pos_carry
        h_neg += h_neg
        h_neg |= neg_carry
        pos_carry[:], neg_carry[:] = pos_carry_out, neg_carry_out
        v_pos = ~(diag_zero | h_pos)
        v_neg = diag_zero & h_pos
        v_pos |= h_neg
    np.subtract(pos_carries.view(np.int8), neg_carries.view(np.int8), out=deltas)


def _encode_texts(
    texts: list[str], margin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one array of dictionary-encoded characters, plus each text's offset and length.

    Every text is followed by the same padding, since a common suffix does not affect edit distance.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = _code_points(
        (" " * _STRIP_HEIGHT).join([" " * margin, *texts, " " * margin])
    )
    is_present = np.zeros(codes.max() + 1, bool)
    is_present[codes] = True
    char_ids = np.cumsum(is_present) - 1
    chars = char_ids.astype(np.min_scalar_type(char_ids[-1]))[codes]
    return (
        chars,
        margin + _STRIP_HEIGHT + lengths_to_offsets(lengths + _STRIP_HEIGHT)[:-1],
        lengths,
    )


def _word_alignment_upper_bound(one: list[str], other: list[str], limit: int) -> int:
    """Return an upper bound from greedy word alignment. Results above ``limit`` are not bounds."""

    def replacement_cost(*spans: list[str]) -> int:
        return max(sum(map(len, words)) + len(words) for words in spans)

    i = j = edits = 0
    while i < len(one) and j < len(other) and edits <= limit:
        a = b = 1
        if one[i] != other[j]:
            matching_skips = (
                (a, b)
                for a, b in _SKIPS
                if one[i + a : i + a + 2] == other[j + b : j + b + 2]
            )
            a, b = next(matching_skips, (1, 1))
            edits += replacement_cost(one[i : i + a], other[j : j + b])
        i, j = i + a, j + b
    return edits + replacement_cost(one[i:], other[j:])


def _trigram_lower_bound(one: str, other: str) -> int:
    """Return a lower bound on edit distance, as an edit changes at most three trigrams per text."""

    def count_trigrams(text: str) -> np.ndarray:
        codes = _code_points(text)
        buckets = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) % _TRIGRAM_BUCKETS
        return np.bincount(buckets, minlength=_TRIGRAM_BUCKETS)

    overlap = int(np.minimum(count_trigrams(one), count_trigrams(other)).sum())
    return (max(len(one), len(other)) - overlap) // 3


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _common_prefix_length(one: str, other: str) -> int:
    length = min(len(one), len(other))
    mismatches = _code_points(one[:length]) != _code_points(other[:length])
    return int(mismatches.argmax()) if mismatches.any() else length
