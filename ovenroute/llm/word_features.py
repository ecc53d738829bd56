"""Word-level features for the entity tagger: word shape, context and surrounding punctuation."""

import numpy as np
import pyarrow as pa

from ovenroute.llm.ragged import (
    find_in_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from ovenroute.llm.words import ALPHANUMERIC, Words, hash_ranges

# Common English, French, German and Spanish given names.
GIVEN_NAMES = """
    Alice Andrew Anthony Barbara Charles Christopher Daniel David Elizabeth Emily Emma George James
    Jane Jennifer Jessica John Joseph Karen Linda Mary Matthew Michael Richard Robert Sarah William
    Alain Antoine Camille Catherine François Isabelle Jacques Jean Marie Nathalie Paul Pierre Sophie
    Andreas Anna Hans Julia Jürgen Katharina Klaus Monika Peter Sabine Stefan Thomas Ursula Wolfgang
    Alejandro Ana Carlos Carmen Elena Isabel Javier José Juan Laura Lucía Luis Manuel Maria Miguel
""".split()

_LOWER, _UPPER, _DIGIT, _CAPITALISED = 1, 2, 4, 8
_LINE_FEED = 1
_PUNCTUATION_FLAGS = {
    b"\n": _LINE_FEED,
    b".!?": 2,
    b":=": 4,
    b",;": 8,
    b"-_/'\"": 16,
    b" \t\r": 0,
}
_OTHER_PUNCTUATION_FLAG = 32
_LENGTH_CLASS = np.digitize(range(17), [3, 7, 16]).astype(np.uint8) << 4
# Shapes and gaps are both six-bit values.
_PAIR_CARDINALITY = 64 * 64

_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
_PAIR_FEATURES = 7
_MIN_DOCUMENT_FREQUENCY = 8
# Words are similar if they share a case-insensitive prefix of this many bytes.
_SIMILARITY_BYTES = 6


def _classify_byte(byte: int) -> int:
    char = bytes([byte])
    if ALPHANUMERIC[byte]:
        return _UPPER if char.isupper() else _DIGIT if char.isdigit() else _LOWER
    return next(
        (flag for chars, flag in _PUNCTUATION_FLAGS.items() if char in chars),
        _OTHER_PUNCTUATION_FLAG,
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_GIVEN_NAME_HASHES = np.sort(
    Words.of(pa.array(GIVEN_NAMES), ALPHANUMERIC, lower_ascii=True).hashes()
)


class WordFeatures:
    """Word features for a batch of texts. ``gaps`` is a bitmask of the punctuation before each word."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words.of(texts, ALPHANUMERIC)
        self._lowered = words.data.lower()
        self._hashes = hash_ranges(self._lowered, words.starts, words.ends)
        self._owners = parent_indices(words.counts)

        data = np.frombuffer(words.data, np.uint8)
        byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
        bounds = np.stack([words.starts, words.ends], axis=1).ravel()
        word_flags, gaps_after = (
            np.bitwise_or.reduceat(byte_classes, bounds).reshape(-1, 2).T
        )
        gaps_after[lengths_to_offsets(words.counts)[1:][words.counts > 0] - 1] = (
            _LINE_FEED
        )
        has_accented_capital = (data[words.starts] == 0xC3) & (
            data[words.starts + 1] < 0x9F
        )
        is_capitalised = (byte_classes[words.starts] == _UPPER) | has_accented_capital
        length_class = _LENGTH_CLASS[
            np.minimum(words.ends - words.starts, len(_LENGTH_CLASS) - 1)
        ]
        self._shapes = (
            word_flags | length_class | is_capitalised * np.uint8(_CAPITALISED)
        ).astype(np.int32)
        self.gaps = np.roll(gaps_after, 1).astype(np.int32)
        self.begins_line = self.gaps & _LINE_FEED > 0

    def common_words(self) -> np.ndarray:
        """Return the sorted hashes of words that meet the minimum document frequency."""
        _, first_occurrences = np.unique(
            self._hashes + mix64(self._owners), return_index=True
        )
        hashes, document_frequencies = np.unique(
            self._hashes[first_occurrences], return_counts=True
        )
        return hashes[document_frequencies >= _MIN_DOCUMENT_FREQUENCY]

    @staticmethod
    def feature_count(vocabulary: np.ndarray) -> int:
        return _PAIR_FEATURES * _PAIR_CARDINALITY + 2 * len(_CONTEXT_OFFSETS) * (
            len(vocabulary) + 1
        )

    def features(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return feature indices, with one row per feature template and one column per word."""
        encoded = pa.array(self._hashes).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        inverse_indices = encoded.indices.to_numpy()
        vocabulary_ids = (
            find_in_sorted(vocabulary, unique_hashes).astype(np.int32) + 1
        )[inverse_indices]
        is_given_name = (find_in_sorted(_GIVEN_NAME_HASHES, unique_hashes) >= 0)[
            inverse_indices
        ]
        shapes = self._shapes
        gaps_before = self.gaps
        gaps_after = np.roll(self.gaps, -1)
        pairs = (
            (shapes, gaps_before),
            (shapes, gaps_after),
            (shapes, self._shifted(shapes, -1)),
            (shapes, self._shifted(shapes, 1)),
            (gaps_before, self._shifted(gaps_before, -1)),
            (gaps_before, self._name_parts(is_given_name)),
            divmod(self._digit_groups(), 64),
        )
        rows = [
            i * _PAIR_CARDINALITY + 64 * left + right
            for i, (left, right) in enumerate(pairs)
        ]
        # Context words carry a different signal for entity candidates, so use separate features.
        is_candidate = shapes & (_CAPITALISED | _DIGIT) > 0
        for i, offset in enumerate(_CONTEXT_OFFSETS):
            base_index = _PAIR_FEATURES * _PAIR_CARDINALITY + 2 * i * (
                len(vocabulary) + 1
            )
            rows.append(
                base_index + 2 * self._shifted(vocabulary_ids, offset) + is_candidate
            )
        return np.stack(rows)

    def mentions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of candidate entity words and keys that group similar words per text."""
        starts = self._words.starts
        ends = self._words.ends
        candidates = np.flatnonzero(
            (self._shapes & (_CAPITALISED | _DIGIT) > 0) & (ends - starts > 2)
        )
        starts = starts[candidates]
        ends = ends[candidates]
        prefix_ends = np.minimum(ends, starts + _SIMILARITY_BYTES)
        ends = np.where(self._shapes[candidates] & _DIGIT, ends, prefix_ends)
        return candidates, hash_ranges(self._lowered, starts, ends) + mix64(
            self._owners[candidates]
        )

    def words_within(self, text_index: int, text: str, start: int, end: int) -> slice:
        """Return the slice of words starting in a code point range of the ``text`` at ``text_index``."""
        byte_offsets = [
            self._words.text_starts[text_index] + len(text[:offset].encode())
            for offset in (start, end)
        ]
        return slice(*np.searchsorted(self._words.starts, byte_offsets))

    def locate(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[list, list, list]:
        """Return the text index and the start and end code point offsets of each word span."""
        words = self._words
        text_indices = self._owners[first_indices]
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                words.text_starts[text_indices],
                words.starts[first_indices],
                words.ends[last_indices],
            )
        )
        return (
            text_indices.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )

    def _name_parts(self, is_given_name: np.ndarray) -> np.ndarray:
        """Return 1 for a given name followed by a space and a capitalised word, 2 for that word, else 0."""
        is_capitalised = self._shapes & _CAPITALISED > 0
        is_name_start = (
            is_given_name
            & is_capitalised
            & self._shifted(is_capitalised & (self.gaps == 0), 1)
        )
        return is_name_start + np.int32(2) * self._shifted(is_name_start, -1)

    def _digit_groups(self) -> np.ndarray:
        """Encode in base 5 the lengths of each number of up to four digits and the two words on
        either side. Words that are not such numbers count as 0. This distinguishes ids from dates.
        """
        lengths = self._words.ends - self._words.starts
        is_number = (self._shapes & (_LOWER | _UPPER) == 0) & (lengths < 5)
        digit_counts = np.where(is_number, lengths, 0).astype(np.int16)
        patterns = sum(
            self._shifted(digit_counts, offset) * 5**i
            for i, offset in enumerate(range(-2, 3))
        )
        return (patterns * is_number).astype(np.int32)

    def _shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` words from each word, or 0 if that falls outside its text."""
        shifted = np.roll(values, -offset)
        text_offsets = lengths_to_offsets(self._words.counts)
        pad_lengths = np.minimum(self._words.counts, abs(offset))
        shifted[
            concat_ranges(
                text_offsets[:-1] if offset < 0 else text_offsets[1:] - pad_lengths,
                pad_lengths,
            )
        ] = 0
        return shifted
