"""Exact bigram counts for two classes of texts.

Bigram occurrences are packed into binary blocks and shuffled by history (the preceding word). To
handle skew, a hot history is salted across all shards by word, and a hot bigram by the next word.

The counts stay packed in blocks for a second shuffle by word. There a hot word is salted by
history, so the partial counts of a hot bigram still land in the same shard.

Throughout, ``busy`` and ``busy_bigrams`` list the hot keys, and ``share`` is a pass index.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm.ragged import (
    from_binary,
    parent_indices,
    find_runs,
    segment_sums,
    to_binary,
)
from ovenroute.llm.tasks import map_batches, map_numbered_groups
from ovenroute.llm.words import ALPHANUMERIC, Words, hash_ranges
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import busy_keys
from ovenroute.sources.scratch import Workspace

USES_PER_SHARD = 700_000

# Bucket (``lot``) by the first four bytes so a word is in the same pass as its stems and bigrams.
NUM_BUCKETS = 8
BUCKET_SQL = f"(start & {2**32 - 1}) % 251 % {NUM_BUCKETS} AS lot"

# XXH64 constants and the seed that Spark uses.
_XXHASH_PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)
_START = np.uint64(0x27D4EB2F165667C5 + 8)
_SEED = np.uint64(42)

_OWN = ("n0", "n1", "seen0", "seen1")
_TOTALS = ("all0", "all1", "kinds0", "kinds1")
_CONTEXT_COLUMNS = ["history", "word", "next"]
# A block holds bigrams and their counts or, if ``history`` is null, words and their features.
_SHUFFLE_BLOCK_SCHEMA = "shard INT, history BINARY, word BINARY, values BINARY"
_TOTALS_SCHEMA = (
    "key BIGINT, bigrams BIGINT, n0 BIGINT, n1 BIGINT, kinds0 BIGINT, kinds1 BIGINT"
)


class BigramCounts:
    """Counts per (``history``, ``word``) pair, from examples with ``text`` and ``toxic`` columns.

    Each of the ``passes`` shuffles a subset of the roughly ``word_count`` occurrences.
    """

    def __init__(
        self, workspace: Workspace, examples: DataFrame, word_count: int, passes: int
    ):
        sample_df = map_batches(
            examples.sample(0.1, seed=0),
            _extract_sample_keys,
            "history BIGINT, key BIGINT",
        )
        hot_keys = [
            busy_keys(sample_df, key, word_count // 10) for key in sample_df.columns
        ]
        shard_count = word_count // passes // USES_PER_SHARD + 1
        self._shards, self._busy, self._busy_bigrams = shard_count, *hot_keys

        def count_pass(share: int) -> DataFrame:
            packed_schema = (
                "shard INT, history BINARY, word BINARY, next BINARY, marks BINARY"
            )
            occurrences_df = map_batches(
                examples,
                partial(_partition_bigrams, passes, share, shard_count, *hot_keys),
                packed_schema,
            )
            count_fn = partial(_count_shard, passes, shard_count, *hot_keys)
            blocks_df = map_numbered_groups(
                occurrences_df,
                "shard",
                shard_count,
                count_fn,
                f"{_SHUFFLE_BLOCK_SCHEMA}, share INT",
            )
            return workspace.store(blocks_df, partition_by="share")

        def aggregate_pass(share: int) -> DataFrame:
            sum_fn = partial(_add_up, *hot_keys)
            schema = f"{_TOTALS_SCHEMA}, is_history BOOLEAN"
            return workspace.store(
                map_numbered_groups(
                    self._share(share), "shard", shard_count, sum_fn, schema
                )
            )

        self._parcels = reduce(DataFrame.union, map(count_pass, range(passes)))
        self._sums = reduce(DataFrame.union, map(aggregate_pass, range(passes)))
        histories_df = self._sums.filter("is_history").withColumnRenamed(
            "key", "history"
        )
        measures = expand_by_class(busy_all="sum(n#)", busy_kinds="sum(kinds#)")
        self._busy_totals = workspace.store(
            summarise(histories_df, "history", **measures)
        )

    def words(self) -> DataFrame:
        """Count each word's occurrences and distinct histories (overall and per class)."""
        partial_sums_df = self._sums.filter("NOT is_history").withColumnRenamed(
            "key", "word"
        )
        measures = {"bigrams": "sum(bigrams)", "uses": "sum(n0 + n1)"}
        return summarise(
            partial_sums_df, "word", **measures, **expand_by_class(seen="sum(kinds#)")
        )

    def beside(self, share: int, words: DataFrame) -> DataFrame:
        """Join bigram counts on ``word`` to ``words``, whose buckets must be in pass ``share``.

        For each class, ``n#`` counts a bigram's occurrences and ``seen#`` the distinct words that
        follow it. ``all#`` and ``kinds#`` are the same counts for its history.
        """
        feature_types = dict(words.drop("word").dtypes)
        word_blocks_df = map_batches(
            words,
            partial(_offer, self._shards, self._busy, [*feature_types]),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        column_types = (
            dict.fromkeys(("history", "word", *_OWN, *_TOTALS), "BIGINT")
            | feature_types
        )
        schema = ", ".join(map(" ".join, column_types.items()))
        join_fn = partial(_join_shard, self._busy, self._busy_bigrams, [*feature_types])
        blocks_df = self._share(share).union(word_blocks_df)
        counts_df = map_numbered_groups(
            blocks_df, "shard", self._shards, join_fn, schema
        )
        history_totals = {name: F.coalesce(f"busy_{name}", name) for name in _TOTALS}
        return counts_df.join(
            F.broadcast(self._busy_totals), "history", "left"
        ).withColumns(history_totals)

    def _share(self, share: int) -> DataFrame:
        return self._parcels.filter(f"share = {share}").drop("share")


def expand_by_class(**templates: str) -> dict[str, str]:
    """Expand each SQL template per class, appending the label to its name and replacing ``#``."""
    return {
        name + c: sql.replace("#", c) for name, sql in templates.items() for c in "01"
    }


def tokenize_batch(batch: pa.RecordBatch) -> Words:
    return Words.of(pc.utf8_lower(batch["text"]), ALPHANUMERIC)


def assign_buckets(prefixes: np.ndarray) -> np.ndarray:
    """Return the bucket of each word prefix, matching ``BUCKET_SQL``."""
    prefix32 = prefixes.astype(np.uint32)
    # In NumPy, division by a constant is much faster than modulo.
    return prefix32 - prefix32 // np.uint32(251) * np.uint32(251) & np.uint32(
        NUM_BUCKETS - 1
    )


def get_hashes_at_offset(
    words: Words, rows: np.ndarray, places: np.ndarray, step: int
) -> np.ndarray:
    """Hash the word at offset ``step`` from each index in ``places``; 0 if outside that text."""
    indices = np.clip(places + step, 0, len(rows) - 1)
    hashes = hash_ranges(words.data, words.starts[indices], words.ends[indices]).view(
        np.int64
    )
    return hashes * ((indices == places + step) & (rows[indices] == rows[places]))


def hash_bigrams(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each bigram, matching Spark SQL's ``xxhash64(history, word)``."""
    hashes = _SEED
    for column in (histories, words):
        lane = column.view(np.uint64) * _XXHASH_PRIMES[1]
        hashes = (
            hashes + _START
            ^ (lane << np.uint64(31) | lane >> np.uint64(33)) * _XXHASH_PRIMES[0]
        )
        hashes = (hashes << np.uint64(27) | hashes >> np.uint64(37)) * _XXHASH_PRIMES[
            0
        ] + _XXHASH_PRIMES[3]
        hashes = (hashes ^ hashes >> np.uint64(33)) * _XXHASH_PRIMES[1]
        hashes = (hashes ^ hashes >> np.uint64(29)) * _XXHASH_PRIMES[2]
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _get_context_hashes(words: Words) -> tuple[np.ndarray, ...]:
    """Return each word's row index and the previous, current and next word hashes (0 if absent)."""
    rows = parent_indices(words.counts)
    hashes = words.hashes().view(np.int64)
    prev_hashes = np.roll(hashes, 1)
    next_hashes = np.roll(hashes, -1)
    row_starts = find_runs(rows)[0]
    prev_hashes[row_starts] = next_hashes[row_starts - 1] = 0
    return rows, prev_hashes, hashes, next_hashes


def _extract_sample_keys(batch: pa.RecordBatch) -> dict:
    _, prev_hashes, hashes, _ = _get_context_hashes(tokenize_batch(batch))
    return {"history": prev_hashes, "key": hash_bigrams(prev_hashes, hashes)}


def _is_in(hashes: np.ndarray, listed: list) -> np.ndarray:
    return np.asarray(pc.is_in(hashes, pa.array(listed, pa.int64())))


def _get_skew_masks(
    busy: list, busy_bigrams: list, histories: np.ndarray, words: np.ndarray
) -> tuple:
    """Return two salting masks: bigrams with a hot history, and those that are also hot keys."""
    is_hot_history = _is_in(histories, busy)
    is_hot_bigram = is_hot_history.copy()
    keys = hash_bigrams(histories[is_hot_history], words[is_hot_history])
    is_hot_bigram[is_hot_history] = _is_in(keys, busy_bigrams)
    return is_hot_history, is_hot_bigram


def _partition_bigrams(
    passes: int,
    share: int,
    shard_count: int,
    busy: list,
    busy_bigrams: list,
    batch: pa.RecordBatch,
) -> dict:
    words = tokenize_batch(batch)
    occurrences = _get_context_hashes(words)
    selected = np.flatnonzero(occurrences[1].astype(np.uint16) % passes == share)
    rows, prev_hashes, hashes, next_hashes = (
        column[selected] for column in occurrences
    )
    toxic = batch["toxic"].to_numpy()[rows]
    is_hot_history, is_hot_bigram = _get_skew_masks(
        busy, busy_bigrams, prev_hashes, hashes
    )
    shard_ids = (
        prev_hashes + 2 * hashes * is_hot_history + 4 * next_hashes * is_hot_bigram
        >> 16
    ) % shard_count

    # Combine identical occurrences map-side. ``marks`` bit-packs their count, bucket and class.
    sort_keys = (
        (prev_hashes >> 52 & 0xFFF) << 28 | hashes + 3 * next_hashes & 0xFFFFFFE | toxic
    )
    order = np.argsort(shard_ids << 40 | sort_keys)
    run_starts, counts = find_runs(
        prev_hashes[order], hashes[order], next_hashes[order], toxic[order]
    )
    order = order[run_starts]
    packed_counts = (
        counts << 4
        | assign_buckets(words.beginnings()[selected[order]]) << 1
        | toxic[order]
    )
    starts, lengths = find_runs(shard_ids[order])
    return {
        "shard": shard_ids[order[starts]].astype(np.int32),
        "history": to_binary(prev_hashes[order], lengths),
        "word": to_binary(hashes[order], lengths),
        "next": to_binary(next_hashes[order], lengths),
        "marks": to_binary(packed_counts.astype(np.uint32), lengths),
    }


def _count_shard(
    passes: int, shard_count: int, busy: list, busy_bigrams: list, shard: pa.Table
) -> dict:
    packed_counts = from_binary(shard["marks"], np.uint32)[0].astype(np.int64)
    occurrences = {
        name: from_binary(shard[name], np.int64)[0] for name in _CONTEXT_COLUMNS
    }
    occurrences |= {
        f"n{c}": (packed_counts >> 4) * (packed_counts & 1 == c) for c in (0, 1)
    }
    contexts = _sum_by_keys(
        occurrences | {"lot": packed_counts >> 1 & NUM_BUCKETS - 1},
        [*_CONTEXT_COLUMNS, "lot"],
    )
    del contexts["next"]
    contexts |= {f"seen{c}": np.sign(contexts[f"n{c}"]) for c in "01"}
    counts = _sum_by_keys(contexts, ["history", "word", "lot"])

    order = np.argsort(counts["history"])
    counts = {name: column[order] for name, column in counts.items()}
    histories = counts["history"]
    words = counts["word"]
    run_starts, lengths = find_runs(histories)
    is_unsalted = ~_is_in(histories[run_starts], busy)
    for c in "01":
        for name, measure in (
            ("all", counts[f"n{c}"]),
            ("kinds", np.sign(counts[f"n{c}"])),
        ):
            counts[name + c] = np.repeat(
                segment_sums(measure, lengths) * is_unsalted, lengths
            )

    columns = [counts[name] for name in (*_OWN, *_TOTALS)]
    min_dtype = np.min_scalar_type(max(column.max() for column in columns))
    values = np.stack(columns, axis=1, dtype=min_dtype, casting="unsafe")
    shard_ids = (words + 2 * histories * _is_in(words, busy) >> 16) % shard_count
    blocks = _parcels(
        counts["lot"] % passes * shard_count + shard_ids, words, values, histories
    )
    pass_ids, shard_ids = np.divmod(blocks["shard"], shard_count)
    return blocks | {"share": pass_ids, "shard": shard_ids}


def _parcels(
    shard_ids: np.ndarray,
    words: np.ndarray,
    values: np.ndarray,
    histories: np.ndarray | None = None,
) -> dict:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    starts, lengths = find_runs(shard_ids[order])
    history = (
        pa.nulls(len(starts))
        if histories is None
        else to_binary(histories[order], lengths)
    )
    return {
        "shard": shard_ids[order[starts]].astype(np.int32),
        "history": history,
        "word": to_binary(words[order], lengths),
        "values": to_binary(
            values.take(order, axis=0).ravel(), lengths * values.shape[1]
        ),
    }


def _unpack_counts(
    busy: list, busy_bigrams: list, blocks: pa.Table
) -> dict[str, np.ndarray]:
    """Deserialize a shard's blocks and merge the partial counts of each hot bigram."""
    names = (*_OWN, *_TOTALS)
    words, lengths = from_binary(blocks["word"], np.int64)
    values = [
        np.frombuffer(packed, f"u{len(packed) // length // len(names)}")
        for packed, length in zip(blocks["values"].to_pylist(), lengths.tolist())
    ]
    rows = np.concatenate([np.empty(0, np.uint8), *values]).reshape(-1, len(names))
    counts = dict(zip(names, rows.T.astype(np.int64, order="C")))
    counts |= {"history": from_binary(blocks["history"], np.int64)[0], "word": words}
    is_hot_bigram = _get_skew_masks(busy, busy_bigrams, counts["history"], words)[1]
    if not is_hot_bigram.any():
        return counts
    merged = _sum_by_keys(
        {name: column[is_hot_bigram] for name, column in counts.items()},
        ["history", "word"],
    )
    return {
        name: np.concatenate([column[~is_hot_bigram], merged[name]])
        for name, column in counts.items()
    }


def _add_up(busy: list, busy_bigrams: list, shard: pa.Table) -> dict:
    """Compute the shard's partial sums per word and per hot history."""
    counts = _unpack_counts(busy, busy_bigrams, shard)
    measures = {
        "bigrams": np.ones_like(counts["word"]),
        "n0": counts["n0"],
        "n1": counts["n1"],
    }
    measures |= {f"kinds{c}": np.sign(counts[f"n{c}"]) for c in "01"}
    word_sums = _sum_by_keys(measures | {"key": counts["word"]}, ["key"])
    measures["key"], hot_indices = counts["history"], np.flatnonzero(
        _is_in(counts["history"], busy)
    )
    history_sums = _sum_by_keys(
        {name: column[hot_indices] for name, column in measures.items()}, ["key"]
    )
    sums = {
        name: np.concatenate([word_sums[name], history_sums[name]])
        for name in word_sums
    }
    return sums | {"is_history": np.arange(len(sums["key"])) >= len(word_sums["key"])}


def _offer(
    shard_count: int, busy: list, names: list[str], batch: pa.RecordBatch
) -> dict:
    """Pack each word's features into its shard's block, replicating hot words to all shards."""
    words = batch["word"].to_numpy()
    is_hot = _is_in(words, busy)
    rows = np.concatenate(
        [np.flatnonzero(~is_hot), np.flatnonzero(is_hot).repeat(shard_count)]
    )
    shard_ids = (
        np.where(is_hot[rows], np.arange(len(rows)), words[rows] >> 16) % shard_count
    )
    values = np.stack(
        [batch[name].to_numpy() for name in names], axis=1, dtype=np.float64
    )
    return _parcels(shard_ids, words[rows], values[rows])


def _join_shard(
    busy: list, busy_bigrams: list, names: list[str], shard: pa.Table
) -> dict:
    word_blocks = shard.filter(shard["history"].is_null())
    counts = _unpack_counts(
        busy, busy_bigrams, shard.filter(shard["history"].is_valid())
    )
    match_indices = pc.index_in(
        counts["word"], pa.array(from_binary(word_blocks["word"], np.int64)[0])
    )
    if match_indices.null_count:
        counts = {
            name: column[np.asarray(match_indices.is_valid())]
            for name, column in counts.items()
        }
    values = from_binary(word_blocks["values"], np.float64)[0].reshape(-1, len(names))
    return counts | dict(
        zip(names, values.T.take(match_indices.drop_null().to_numpy(), axis=1))
    )


def _sum_by_keys(
    columns: dict[str, np.ndarray], keys: list[str]
) -> dict[str, np.ndarray]:
    """Group by ``keys`` and sum all other columns."""
    aggregations = [(name, "sum") for name in columns if name not in keys]
    grouped = (
        pa.table(columns).group_by(keys, use_threads=False).aggregate(aggregations)
    )
    return {
        name.removesuffix("_sum"): grouped[name].to_numpy()
        for name in grouped.column_names
    }
