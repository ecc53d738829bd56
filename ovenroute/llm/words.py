"""Vectorized tokenization and hashing of text batches, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ovenroute.llm.ragged import (
    GOLDEN_RATIO_64,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
    to_binary,
)

# Lookup tables that flag which byte values are word characters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_PUNCTUATION_TO_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else 0x20 for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as byte ranges of ``data``.

    ``data`` holds the UTF-8 texts, each followed by a line feed. ``text_starts`` holds the byte
    offset of each text, and ``counts`` its word count.
    """

    data: bytes
    text_starts: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes, lower_ascii: bool = False
    ) -> "Words":
        """Tokenize texts into maximal runs of ``word_bytes``. Null texts are treated as empty."""
        binary_texts = texts.fill_null("").cast(pa.binary())
        content, sizes = from_binary(
            pc.binary_join_element_wise(binary_texts, b"", b"\n"), np.uint8
        )
        data = content.tobytes().lower() if lower_ascii else content.tobytes()
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        offsets = lengths_to_offsets(sizes)
        return cls(
            data, offsets[:-1], np.diff(np.searchsorted(starts, offsets)), starts, ends
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def beginnings(self) -> np.ndarray:
        """Return each word's prefix of up to eight bytes as a little-endian integer."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return (
            uint64_view[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )


def split_words(text: bytes) -> list[bytes]:
    """Split a single text into ``ALPHANUMERIC`` words."""
    return text.translate(_PUNCTUATION_TO_SPACES).split()


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    chunk_indices = concat_ranges(1, tail_counts)
    offsets = np.repeat(starts[long_ranges], tail_counts) + 8 * chunk_indices
    tail_chunks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_ranges], tail_counts) - offsets, 8)
        ]
    )
    hashes[long_ranges] += segment_sums(
        _hash_with_positions(mix64(tail_chunks), chunk_indices), tail_counts
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def compute_digests(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest per list of hashes, wide enough to avoid collisions in a corpus."""
    positional_hashes = _hash_with_positions(hashes, concat_ranges(1, lengths))
    halves = np.stack(
        [
            segment_sums(positional_hashes, lengths),
            segment_sums(mix64(positional_hashes), lengths),
        ],
        axis=1,
    )
    return to_binary(halves.ravel(), np.full(len(lengths), 2))


def _hash_with_positions(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Mix each hash with its position so that the sum of the hashes is order-sensitive."""
    return mix64(hashes + positions.view(np.uint64) * GOLDEN_RATIO_64)
