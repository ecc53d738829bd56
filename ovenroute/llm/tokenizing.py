"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from ovenroute.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    segment_sums,
    to_binary,
)

# Larger slices contain more duplicate words and need fewer scans of the word cache.
SLICE_BYTES = 4 << 20

_REMEMBERED_WORDS = 1_000_000
_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 256
# A Unicode non-character, added as its own token so that many words can be encoded as one text.
_SEPARATOR = "\uffff"

# Bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_START = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_MAY_BEGIN_WORD = bytes(byte in b" \n.,;:!?#$%&*" for byte in range(256))
_PROBE_TEXT = "It's one of the  12 345 tests, isn't it?\n\n\nIn a café:\t (a.b) .\nNo! \u00a0 end  "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the end-of-document token id appended to every document.

    No other special tokens are added. A special token's literal text in the input is encoded as
    that token (the library default) unless ``specials_as_text`` is set.
    """

    definition: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        directory: str | None = None,
        specials_as_text: bool = False,
    ) -> "Vocabulary":
        """Load a file from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, specials_as_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the count per text. Nulls are treated as empty."""
        ids, counts = _get_encoder(self.definition, self.specials_as_text).encode(
            texts.fill_null("")
        )
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


class WordEncoder:
    """Caches token ids per word while producing the same output as tokenizing whole texts.

    If a tokenizer splits on spaces and punctuation before merging, encoding a text is equivalent to
    encoding each word with its leading space. This is checked on a probe text, with a fallback to
    encoding whole texts if the results differ.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.binary())
        self._separating = Tokenizer.from_str(tokenizer.to_str())
        self._separating.encode_special_tokens = tokenizer.encode_special_tokens
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._separating.token_to_id(_SEPARATOR)
        self._cuts_words = True
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._cuts_words = probe_ids.tolist() == _encode_text(tokenizer, _PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = self._cut(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._entries_of(encoded.dictionary)
        ids, lengths = from_binary(
            self._ids.take(cache_indices).take(encoded.indices), np.uint32
        )
        return ids, segment_sums(lengths, word_counts)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before whitespace that precedes a visible character, and before punctuation that
        follows a letter. Return the words and the word count per text."""
        data, sizes = from_binary(texts, np.uint8)
        offsets = lengths_to_offsets(sizes)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            positions = np.flatnonzero(
                np.frombuffer(data[:-1].tobytes().translate(_MAY_BEGIN_WORD), bool)
            )
            after_letter = _IS_LETTER[data[positions - 1]]
            before_visible = _IS_NON_SPACE_START[data[positions + 1]]
            is_boundary[positions] = np.where(
                data[positions] <= 0x20, before_visible, after_letter
            )
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, np.diff(boundaries)), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses."""
        while len(self._words) > _REMEMBERED_WORDS or self._words.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since words seen first tend to be the most frequent.
            self._words = self._words[: len(self._words) * 3 // 4]
            self._ids = self._ids[: len(self._words)]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        delimited_ids = array("I")
        for start in range(0, len(texts), _WORDS_PER_CALL):
            delimited_ids.fromlist(self._ask(texts[start : start + _WORDS_PER_CALL]))
        ids = np.array(delimited_ids, np.uint32)
        ends = np.flatnonzero(ids == self._separator_id)
        ids_per_word = to_binary(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids_per_word])

    def _ask(self, words: list[str]) -> list[int]:
        """Tokenize ``words``, appending the separator id after each word."""
        joined = _SEPARATOR.join([*words, ""])
        if joined.count(_SEPARATOR) == len(words):
            return _encode_text(self._separating, joined)
        return [
            token_id
            for word in words
            for token_id in (*_encode_text(self._tokenizer, word), self._separator_id)
        ]


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str, specials_as_text: bool) -> WordEncoder:
    """Return the worker's encoder, cached across tasks. Single-threaded, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return WordEncoder(tokenizer)
