"""Sequence packing for training data. Only documents longer than one sequence are split."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ovenroute.llm.frames import select_ids_and_texts, select_salted_texts
from ovenroute.llm.ragged import from_binary, parent_indices, concat_ranges, to_binary
from ovenroute.llm.tasks import map_numbered_groups, map_partitions, slice_batches
from ovenroute.llm.tokenizing import SLICE_BYTES, Vocabulary
from ovenroute.operators.grouping import summarise

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_ROW_BYTES = 100
_ROWS_PER_BATCH = 512


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    pool_bytes: int = 24 << 20,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, its ``start`` in the document, ``length``,
    ``ids`` (little-endian uint32), ``sequence_id`` and the ``offset`` in that sequence. Pieces are
    hash-partitioned into pools of about ``pool_bytes`` of text, and each pool is packed by
    :func:`assign_bins`. About one sequence in 2,000 per pool is left partially filled.

    Null or empty text produces only the end token. Duplicate rows and rows with a null id are also
    packed, and salting spreads heavily duplicated rows across all pools. Pieces of equal length
    are placed in id order. Empty input returns an empty DataFrame.
    """
    texts = select_ids_and_texts(documents)
    size = texts.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES})"
    ).first()[0]
    num_pools = (size or 0) // pool_bytes + 1
    # Token ids fit in 16 bits for most vocabularies, which halves the shuffle size.
    vocab_ids = Tokenizer.from_str(vocabulary.definition).get_vocab().values()
    id_type = np.min_scalar_type(max(vocabulary.end_id, *vocab_ids))
    split_fn = partial(_split_into_pieces, vocabulary, capacity, id_type)
    pieces = map_partitions(
        select_salted_texts(texts), split_fn, f"{_PIECE_SCHEMA}, salt BIGINT"
    )
    pool = F.expr(f"int(pmod(xxhash64(doc_id, piece, ids) ^ salt, {num_pools}))")
    return map_numbered_groups(
        pieces.withColumn("pool", pool).drop("salt"),
        "pool",
        num_pools,
        partial(_pack_pool, capacity, id_type),
        f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return summarise(
        pieces, "sequence_id", length="sum(length)", parts=parts
    ).selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )


def assign_bins(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin index and its offset within that bin.

    A bin holds at most two items larger than a third of the capacity, so these are paired first:
    the longest remaining item is matched with the longest one that still fits. The smaller items
    are then placed using best-fit decreasing.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def add_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    longest_first = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    unmatched, free_space = _SizeIndex(), _SizeIndex()
    for item in reversed(longest_first):
        if 3 * lengths[item] > capacity:
            unmatched.put(lengths[item], item)
    while (item := unmatched.take_at_most(capacity)) is not None:
        new_bin = add_to_bin(item, None)
        if (
            paired_item := unmatched.take_at_most(capacity - lengths[item])
        ) is not None:
            add_to_bin(paired_item, new_bin)
        free_space.put(capacity - bin_loads[new_bin], new_bin)
    for item in longest_first:
        if 3 * lengths[item] <= capacity:
            best_bin = add_to_bin(item, free_space.take_at_least(lengths[item]))
            free_space.put(capacity - bin_loads[best_bin], best_bin)
    return bins, offsets


class _SizeIndex:
    """Sorted multimap from size to integer values, with removal by floor or ceiling lookup."""

    def __init__(self):
        self._sizes: list[int] = []
        self._shelves: dict[int, list[int]] = defaultdict(list)

    def put(self, size: int, value: int) -> None:
        if not self._shelves[size]:
            insort(self._sizes, size)
        self._shelves[size].append(value)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        bucket = self._shelves[self._sizes[index]]
        if len(bucket) == 1:
            del self._sizes[index]
        return bucket.pop()


def _split_into_pieces(
    vocabulary: Vocabulary,
    capacity: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for batch in slice_batches(batches, SLICE_BYTES):
        ids, counts = vocabulary.encode(batch["text"])
        piece_counts = -(-counts // capacity)
        rows = parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(counts[rows] - piece_indices * capacity, capacity)
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary(ids.astype(id_type), lengths),
            "salt": batch["salt"].take(rows),
        }


def _pack_pool(capacity: int, id_type: np.dtype, pool: pa.Table) -> dict:
    sort_keys = [(name, "ascending") for name in ("doc_id", "piece", "ids")]
    order = pc.sort_indices(pool, sort_keys).to_numpy()
    bins, offsets = np.empty((2, len(pool)), np.int64)
    bins[order], offsets[order] = assign_bins(
        pool["length"].to_numpy()[order].tolist(), capacity
    )
    id_chunks = (
        from_binary(batch["ids"], id_type) for batch in pool.to_batches(_ROWS_PER_BATCH)
    )
    return {
        **{name: pool[name] for name in ("doc_id", "piece", "start", "length")},
        "ids": pa.chunked_array(
            [to_binary(ids.astype("<u4"), sizes) for ids, sizes in id_chunks]
        ),
        "sequence_id": (pool["pool"][0].as_py() << 32) + bins,
        "offset": offsets,
    }
