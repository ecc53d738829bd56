"""The token file format. A file has four sections of little-endian 64-bit words:

ids        Simple-8b blocks of 1024 token ids; only the last block may be shorter
offsets    the word offset of each block, followed by the end offset of the last block
documents  Simple-8b: all token counts, then all doc id validity flags, then all doc id deltas
trailer    the block count, the length of "documents" in words, and the file signature
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ovenroute.llm import simple8b
from ovenroute.llm.ragged import lengths_to_offsets, find_runs
from ovenroute.llm.simple8b import BLOCK_VALUES

_SIGNATURE = int.from_bytes(b"S8BIDS01", "little")
_TRAILER_WORDS = 3
_IDS_PER_READ = 1 << 20


class TokenFileWriter:
    """Appends documents to an open stream. Call :meth:`finish` to complete the file."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._pending = np.empty(0, np.uint32)
        self._block_words = []
        self._doc_ids = []
        self._counts = []
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        # Copy the doc ids so that their source batch, including its texts, can be freed.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._counts.append(token_counts)
        self.n_tokens += len(ids)
        pending = np.concatenate([self._pending, ids])
        aligned_length = len(pending) // BLOCK_VALUES * BLOCK_VALUES
        self._write_blocks(pending[:aligned_length])
        self._pending = pending[aligned_length:]

    def finish(self) -> None:
        self._write_blocks(self._pending)
        offsets = lengths_to_offsets(np.concatenate(self._block_words))
        doc_ids = pa.concat_arrays(self._doc_ids)
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        id_deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
        doc_table, _ = simple8b.encode(
            np.concatenate([*self._counts, has_id, id_deltas])
        )
        trailer = np.array([len(offsets) - 1, len(doc_table), _SIGNATURE])
        for section in (offsets, doc_table, trailer):
            self._write(section)

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, words_per_block = simple8b.encode(ids)
        self._block_words.append(words_per_block)
        self._write(words)

    def _write(self, words: np.ndarray) -> None:
        self._stream.write(words.astype("<u8", copy=False).tobytes())


class TokenFileReader:
    """Provides random access to a file's token ids, decoding only the blocks needed."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_start = file.size() // 8 - _TRAILER_WORDS
        trailer = (
            self._words(trailer_start, _TRAILER_WORDS).tolist()
            if trailer_start >= 0
            else [None]
        )
        if trailer[-1] != _SIGNATURE:
            raise ValueError("not a complete token file")
        n_blocks, table_words, _ = trailer
        self._offsets = self._words(
            trailer_start - table_words - n_blocks - 1, n_blocks + 1
        ).astype(np.int64)
        doc_table = simple8b.decode(
            self._words(trailer_start - table_words, table_words)
        ).astype(np.int64)
        self.counts, has_id, id_deltas = doc_table.reshape(3, -1)
        self.doc_ids = pa.array(np.cumsum(id_deltas), mask=has_id == 0)
        self.starts = lengths_to_offsets(self.counts)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``, relative to the start of the file."""
        first_block, offset = divmod(start, BLOCK_VALUES)
        start_word, end_word = self._offsets[[first_block, -(-end // BLOCK_VALUES)]]
        values = simple8b.decode(self._words(start_word, end_word - start_word))
        return values[offset : offset + end - start].astype("<u4")

    def stretches(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield all documents in batches of a few hundred, as (document slice, token ids)."""
        for start_doc, n_docs in zip(*find_runs(self.starts[:-1] // _IDS_PER_READ)):
            end_doc = start_doc + n_docs
            yield slice(start_doc, end_doc), self.ids(
                self.starts[start_doc], self.starts[end_doc]
            )

    def _words(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, 8 * offset), "<u8")
