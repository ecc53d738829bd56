"""Kneser-Ney bigram models for two classes of texts, stored as tables over the full vocabulary.

With smoothing alone, noise from many ordinary words would outweigh the signal from a few toxic
ones. Each log-likelihood ratio is therefore shrunk towards its parent's, more so when evidence is
weak: a bigram towards its word, a word towards its stems, and the shortest stem towards 0.

A key's weight is its increment over its parent, so a text's log ratio is the sum of the weights of
its stems, words and bigrams.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm.bigram_counts import (
    BUCKET_SQL,
    NUM_BUCKETS,
    BigramCounts,
    hash_bigrams,
    expand_by_class,
    get_hashes_at_offset,
    assign_buckets,
    tokenize_batch,
)
from ovenroute.llm.ragged import parent_indices
from ovenroute.llm.tasks import map_batches
from ovenroute.llm.weighing import weigh_slices, weigh_texts
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import hint_sort_merge
from ovenroute.sources.scratch import Workspace

# Larger corpora are shuffled in multiple passes, each freeing its disk space before the next.
WORDS_PER_PASS = 15_000_000

_DISCOUNT = 0.75
_STEM_BYTES = (4, 5, 6, 7, 8)
# An expression is toxic if its true rate in toxic texts is at least this multiple of its rate in
# ordinary texts.
_TOXIC_RATE_RATIO = 5
# Prior odds against being toxic, for a word or stem and for a bigram.
_WORD_ODDS = 1_000
_BIGRAM_ODDS = 100_000
# Ratios are summed as fixed-point multiples of this unit, so results do not depend on row order.
_WEIGHT_UNIT = 1e-7
# A key is rare unless it occurs at least three times and at least once per this many words.
_RARE_WORD_CORPUS_SIZE = 16_000_000


@dataclass(frozen=True)
class BigramModels:
    """Tables of the toxic-to-ordinary log-likelihood ``ratio`` and its derived ``weight``,
    by ``key``, for every observed bigram, word and stem."""

    bigrams: DataFrame
    expressions: DataFrame

    @classmethod
    def learn(cls, examples: DataFrame, word_count: int) -> "BigramModels":
        """Fit the models by counting bigrams, words and stems in rows of ``text`` and ``toxic``.

        Each class's discounted bigram counts back off to its continuation counts (the number of
        distinct histories of a word), which back off to the continuation counts of both classes.

        Evidence is the exact number of distinct words preceding a word or following a bigram, so
        words from a heavily duplicated document are not mistaken for toxic ones. The estimated
        ``word_count`` only affects how the work is partitioned.
        """
        passes = _get_num_passes(word_count)
        model_workspace = Workspace(examples.sparkSession, "zstd")
        frequency_sql = f"IF(uses >= {max(3, word_count // _RARE_WORD_CORPUS_SIZE)}, uses, NULL) AS uses"

        def store_weights(df: DataFrame, share: int, num_passes: int) -> DataFrame:
            stored_df = model_workspace.store(
                df.selectExpr("key", "ratio", "weight", "lot", frequency_sql)
            )
            return stored_df.withColumns(
                {"share": F.lit(share), "shares": F.lit(num_passes)}
            )

        with Workspace(examples.sparkSession, "zstd") as workspace:
            counts = BigramCounts(workspace, examples, word_count, passes)
            with Workspace(examples.sparkSession, "zstd") as temp_workspace:
                words, total = _count_words(temp_workspace, examples, counts)
                stems_df = _compute_stem_weights(temp_workspace, words, total)
                word_probs_df = _with_class_probabilities(words, total).selectExpr(
                    "*", "word AS key", "start AS parent"
                )
                words = workspace.store(_shrink_to_parent(word_probs_df, stems_df))
                expressions_df = store_weights(words.union(stems_df), 0, 1)

            backoff_df = words.selectExpr(
                "key AS word", "lot", "p0", "p1", "level AS below"
            )
            ordinary_prob, toxic_prob = (
                _smoothed_probability_sql(f"n{c}", f"all{c}", f"kinds{c}", f"p{c}")
                for c in "01"
            )

            def compute_bigram_weights(share: int) -> DataFrame:
                joined_df = counts.beside(
                    share, backoff_df.filter(f"lot % {passes} = {share}")
                )
                bigrams_df = joined_df.selectExpr(
                    *(
                        "xxhash64(history, word) AS key",
                        "below",
                        "lot",
                        "n0 + n1 AS uses",
                    ),
                    f"float(ln({toxic_prob} / {ordinary_prob})) AS ratio",
                    _toxic_posterior_sql(total["seen0"], total["seen1"], _BIGRAM_ODDS),
                )
                return store_weights(_apply_shrinkage(bigrams_df), share, passes)

            return cls(
                reduce(DataFrame.union, map(compute_bigram_weights, range(passes))),
                expressions_df,
            )

    def log_ratios(
        self, workspace: Workspace, texts_df: DataFrame, word_count: int
    ) -> DataFrame:
        """Return the ``log_ratio`` per ``text_id``. ``word_count`` is the total over all texts.

        Unseen words and bigrams have no evidence, so they back off to their parent level.
        """
        weights_df = self.bigrams.union(self.expressions)
        sums_df = None
        # Only rare keys are shuffled here, so a pass fits twice as many words as a counting pass.
        passes = max(_get_num_passes(word_count) // 2, 1)
        key_count = (word_count + weights_df.count()) // passes
        for share in range(passes):
            # The first predicate is constant-folded, so tables for other buckets are never read.
            pass_weights_df = weights_df.filter(
                f"share % {passes} = {share} % shares AND lot % {passes} = {share}"
            )
            score_fn = weigh_texts if share == passes - 1 else weigh_slices
            sums_df = score_fn(
                workspace,
                texts_df,
                partial(_extract_feature_keys, passes, share),
                pass_weights_df,
                key_count,
                sums_df,
            )
        return summarise(sums_df, "text_id", log_ratio=f"sum(weight) * {_WEIGHT_UNIT}")


def _get_num_passes(word_count: int) -> int:
    return min(1 << (word_count // WORDS_PER_PASS).bit_length(), NUM_BUCKETS)


def _count_words(
    workspace: Workspace, examples: DataFrame, counts: BigramCounts
) -> tuple[DataFrame, dict]:
    """Return each ``word`` with its prefix (``start``) and continuation counts, plus the totals."""
    words = counts.words().withColumn("shared", F.col("bigrams") + 1).drop("bigrams")
    vocabulary_df = map_batches(
        examples.select("text"), _extract_vocabulary, "word BIGINT, start BIGINT"
    )
    words, total = workspace.store_measuring(
        summarise(vocabulary_df, "word", start="min(start)").join(
            hint_sort_merge(words), "word"
        ),
        shared="coalesce(sum(shared), 1)",
        **expand_by_class(seen="coalesce(sum(seen#), 0)", kinds="count_if(seen# > 0)"),
    )
    discounted_exprs = expand_by_class(left=f"greatest(seen# - {_DISCOUNT}D, 0)")
    return (
        words.withColumns(
            {name: F.expr(sql) for name, sql in discounted_exprs.items()}
        ),
        total,
    )


def _compute_stem_weights(
    workspace: Workspace, words: DataFrame, total: dict
) -> DataFrame:
    """Compute stem weights, shrinking each towards the next shorter stem. ``key`` holds its bytes.

    A stem's probability is the sum of its words' probabilities, derived from exact count sums.
    """

    def prefix_sql(size: str) -> str:
        return f"start & shiftrightunsigned(-1L, 64 - 8 * ({size}))"

    prefixes_df = (
        words.withColumn("size", F.expr(f"explode(array{_STEM_BYTES})"))
        .filter(f"({prefix_sql('size - 1')}) <> start")
        .withColumn("start", F.expr(prefix_sql("size")))
    )
    measures = {"shared": "sum(shared)", "uses": "sum(uses)"}
    measures |= expand_by_class(seen="sum(seen#)", left="sum(left#)")
    stems_df = _with_class_probabilities(
        workspace.store(summarise(prefixes_df, "size", "start", **measures)), total
    ).selectExpr("*", "start AS key", f"{prefix_sql('size - 1')} AS parent")
    level_dfs = [None]
    for size in _STEM_BYTES:
        level_dfs.append(
            workspace.store(
                _shrink_to_parent(stems_df.filter(f"size = {size}"), level_dfs[-1])
            )
        )
    return reduce(DataFrame.union, level_dfs[1:])


def _with_class_probabilities(counts_df: DataFrame, total: dict) -> DataFrame:
    """Add class probabilities ``p0`` and ``p1``, their log ``ratio`` and the posterior ``trust``."""
    pooled_prob = f"shared / {total['shared']}"
    prob_exprs = []
    for c in "01":
        class_prob = _smoothed_probability_sql(
            f"left{c} + {_DISCOUNT}D",
            total[f"seen{c}"],
            total[f"kinds{c}"],
            pooled_prob,
        )
        prob_exprs.append(f"{class_prob} AS p{c}")
    posterior_sql = _toxic_posterior_sql(total["seen0"], total["seen1"], _WORD_ODDS)
    return counts_df.selectExpr(
        "*", *prob_exprs, posterior_sql, BUCKET_SQL, "float(ln(p1 / p0)) AS ratio"
    )


def _shrink_to_parent(scored_df: DataFrame, stems_df: DataFrame | None) -> DataFrame:
    """Shrink word or stem ratios towards their ``parent`` in ``stems_df``, or 0 if it is absent."""
    parent_level = F.lit(0.0)
    if stems_df is not None:
        parents_df = stems_df.selectExpr("key AS parent", "level AS below")
        scored_df = scored_df.join(hint_sort_merge(parents_df), "parent", "left")
        parent_level = F.coalesce("below", parent_level)
    shrunk_df = _apply_shrinkage(scored_df.withColumn("below", parent_level))
    return shrunk_df.select(
        "key", "ratio", "weight", "lot", "uses", "level", "p0", "p1"
    )


def _apply_shrinkage(scored_df: DataFrame) -> DataFrame:
    """Add ``level`` (``ratio`` shrunk towards ``below``) and ``weight`` (its fixed-point delta)."""
    return scored_df.selectExpr(
        "*",
        "below + trust * (ratio - below) AS level",
        f"int(bigint(level / {_WEIGHT_UNIT}) - bigint(below / {_WEIGHT_UNIT})) AS weight",
    )


def _smoothed_probability_sql(
    count: str, total: str | int, kinds: str | int, backoff_prob: str
) -> str:
    """Return SQL for an absolute-discounted probability, interpolated with ``backoff_prob``."""
    mass = (
        f"greatest({count} - {_DISCOUNT}D, 0) + {_DISCOUNT}D * {kinds} * {backoff_prob}"
    )
    return f"coalesce(try_divide({mass}, {total}), {backoff_prob})"


def _toxic_posterior_sql(ordinary: int, toxic: int, prior_odds: int) -> str:
    """Return SQL for the posterior probability that an expression is toxic, given ``seen0``,
    ``seen1`` and the class sizes. It is 0 if either class is empty, leaving nothing to compare.
    """
    if not ordinary or not toxic:
        return "float(0) AS trust"
    base_rate = toxic / (ordinary + toxic)
    min_toxic_rate = _TOXIC_RATE_RATIO * toxic / (ordinary + _TOXIC_RATE_RATIO * toxic)
    rate_sql = f"greatest(seen1 / (seen0 + seen1), {min_toxic_rate}D)"
    log_likelihood_ratio = f"seen1 * ln({rate_sql} / {base_rate}D) + coalesce(seen0 * ln((1 - {rate_sql}) / {1 - base_rate}D), 0)"
    return f"float(1 / (1 + {prior_odds} * exp(-({log_likelihood_ratio})))) AS trust"


def _extract_feature_keys(
    passes: int, share: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys for one pass's words, their stems and the bigrams they end."""
    words = tokenize_batch(batch)
    row_indices, prefixes = parent_indices(words.counts), words.beginnings()
    selected = np.flatnonzero(assign_buckets(prefixes) & passes - 1 == share)
    prev_hashes, hashes = (
        get_hashes_at_offset(words, row_indices, selected, offset) for offset in (-1, 0)
    )
    row_indices, prefixes = row_indices[selected], prefixes[selected]
    rows = [row_indices, row_indices]
    keys = [hash_bigrams(prev_hashes, hashes), hashes]
    for size in _STEM_BYTES:
        long_enough = np.flatnonzero(prefixes >> np.uint64(8 * size - 8) > 0)
        row_indices, prefixes = row_indices[long_enough], prefixes[long_enough]
        rows.append(row_indices)
        keys.append((prefixes & np.uint64(256**size - 1)).view(np.int64))
    return np.concatenate(rows), np.concatenate(keys)


def _extract_vocabulary(batch: pa.RecordBatch) -> dict:
    words = tokenize_batch(batch)
    encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
    prefixes = np.empty(len(encoded.dictionary), np.int64)
    prefixes[encoded.indices.to_numpy()] = words.beginnings().view(np.int64)
    return {"word": encoded.dictionary, "start": prefixes}
