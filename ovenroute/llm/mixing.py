"""Mix sources to target weights using capped water-filling.

Each row gets a sample key (``lot``), a seeded hash of its id and text. Sampling uses only sizes and
sample keys, and produces one compact plan row per source that determines each document's copy count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm.frames import WORDS_SQL, attach
from ovenroute.operators.grouping import with_running_totals, summarise
from ovenroute.sources.scratch import Workspace, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Null-safe join key that sorts sources by code point, nulls last.
_SOURCE_KEY = "coalesce(concat('0', source), '1')"
_SAMPLE_KEY_BITS = 62

# Greedily select each sample key in `lots` whose size fits the remaining quota (`room`). The sample
# is all keys below `cut` plus those in `later`. The smallest skipped entry is also added if that
# brings the total closer to the quota.
_SAMPLE_SQL = """aggregate(
    lots,
    CAST(struct(room, NULL, array(), NULL) AS STRUCT<
        room: DOUBLE, cut: BIGINT, later: ARRAY<BIGINT>, shortest: STRUCT<size: BIGINT, lot: BIGINT>
    >),
    (draw, next) -> IF(
        next.size <= draw.room,
        named_struct(
            'room', draw.room - next.size,
            'cut', draw.cut,
            'later', IF(draw.cut IS NULL, draw.later, array_append(draw.later, next.lot)),
            'shortest', draw.shortest
        ),
        named_struct(
            'room', draw.room,
            'cut', coalesce(draw.cut, next.lot),
            'later', draw.later,
            'shortest', least(draw.shortest, named_struct('size', next.size, 'lot', next.lot))
        )
    ),
    draw -> named_struct(
        'cut', draw.cut,
        'later', IF(
            draw.shortest.size < 2 * draw.room,
            array_append(draw.later, draw.shortest.lot),
            draw.later
        )
    )
)"""
_COPIES_SQL = (
    "epochs + IF(lot < cut OR lot <= last_lot AND array_contains(later, lot), 1, 0)"
)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    budget: float = 1.0,
    seed: int = 0,
    stratum_rows: int = 10_000,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    ``budget`` times the total word count is allocated across sources by weight. ``weights`` is
    either a mapping from source to weight (0 if omitted) or a sequence cycled over the sources in
    code point order, nulls last. Each source is capped at ``max_epochs`` times its word count; see
    :func:`allocate_targets`. Every document gets one copy per full epoch of its source, and a
    seeded sample gets one more to fill the fractional epoch. Sampling selects whole strata of about
    ``stratum_rows`` rows and scans only two row by row, so no task holds all of a large source.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies``, and ``taken`` (size times copies). The result is deterministic for a given input and
    seed, regardless of partitioning. Null is treated as its own source. A null or empty text has
    size 0 and no copies. Duplicate rows and rows with a null id all count; rows with the same
    source, id and text are sampled together. Empty input produces empty output.
    """
    doc_sizes = materialize(_with_word_counts(documents, seed, "doc_id", "source"))
    with_plan = _with_sampling_plan(
        doc_sizes, doc_sizes, weights, max_epochs, budget, stratum_rows
    )
    return with_plan.withColumn(
        "copies", F.expr(f"IF(size > 0, {_COPIES_SQL}, 0)")
    ).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    budget: float = 1.0,
    seed: int = 0,
    stratum_rows: int = 10_000,
) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, according to :func:`plan_mix`.

    The documents are read twice, and only shuffled if there are too many sources to broadcast.
    """
    nonblank_docs = documents.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rows = _with_sample_keys(nonblank_docs, seed, "struct(*) AS whole")
    with Workspace(documents.sparkSession) as workspace:
        doc_sizes = workspace.store(_with_word_counts(documents, seed))
        with_plan = _with_sampling_plan(
            rows, doc_sizes, weights, max_epochs, budget, stratum_rows
        )
    return with_plan.selectExpr(
        "whole", f"explode(array_repeat(0, {_COPIES_SQL}))"
    ).select("whole.*")


def allocate_targets(sources: DataFrame, max_epochs: int, budget: float) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    The water-filling level is the number of words allocated per unit of weight. Sources that would
    exceed their cap are clamped and the excess is redistributed to the rest, until no more sources
    are clamped. If every source is clamped, the mix falls short of its budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, prev_unclamped_count = 0.0, None
    while True:
        is_clamped = cap <= F.col("weight") * level
        totals = summarise(
            sources,
            left=F.sum("source_size") * float(budget)
            - F.sum(F.when(is_clamped, cap).otherwise(0)),
            free_weight=F.sum(F.when(~is_clamped, F.col("weight"))),
            free=F.count_if(~is_clamped),
        ).first()
        if not totals.free_weight or totals.free == prev_unclamped_count:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = max(level, totals.left / totals.free_weight)
        prev_unclamped_count = totals.free


def _with_sample_keys(documents: DataFrame, seed: int, *select_exprs: str) -> DataFrame:
    sample_key_sql = (
        f"shiftrightunsigned(xxhash64({seed:d}, doc_id, text), {64 - _SAMPLE_KEY_BITS})"
    )
    return documents.selectExpr(
        *select_exprs, f"{_SOURCE_KEY} AS source_key", f"{sample_key_sql} AS lot"
    )


def _with_word_counts(documents: DataFrame, seed: int, *select_exprs: str) -> DataFrame:
    return _with_sample_keys(
        documents, seed, *select_exprs, f"CAST(size({WORDS_SQL}) AS BIGINT) AS size"
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if is_mapping:
        keys = ["1" if source is None else f"0{source}" for source in weights]
        mapped_weight = F.try_element_at(
            F.map_from_arrays(F.lit(keys), F.lit(values)), "source_key"
        )
        return sources.withColumn("weight", F.coalesce(mapped_weight, F.lit(0.0)))
    ranked = with_running_totals(
        sources.withColumn("sources", F.lit(1)), ["source_key"], ["sources"]
    )
    weight_index = ((F.col("sources_so_far") - 1) % len(values)).cast("int")
    return ranked.select(
        *sources.columns, F.get(F.lit(values), weight_index).alias("weight")
    )


def _with_sampling_plan(
    rows: DataFrame,
    doc_sizes: DataFrame,
    weights: Weights,
    max_epochs: int,
    budget: float,
    stratum_rows: int,
) -> DataFrame:
    """Join ``rows`` with their source's statistics, number of full ``epochs`` and sampled keys."""
    if stratum_rows < 1:
        raise ValueError("stratum_rows must be positive")
    with Workspace(doc_sizes.sparkSession) as workspace:
        width_sql = f"{1 << _SAMPLE_KEY_BITS} DIV ceil(count(*) / {stratum_rows:d}) + 1"
        sources = workspace.store(
            summarise(doc_sizes, "source_key", source_size="sum(size)", width=width_sql)
        )
        targets = allocate_targets(
            workspace.store(_with_source_weights(sources, weights)), max_epochs, budget
        )
        targets = targets.withColumn(
            "epochs", F.expr("int(target / greatest(source_size, 1))")
        )
        quotas = targets.selectExpr(
            "source_key", "width", "target - epochs * source_size AS quota"
        )
        samples = _sample_to_quota(
            workspace, doc_sizes.filter("size > 0"), quotas.filter("quota > 0")
        )
        plan = targets.join(samples, "source_key", "left")
        return attach(Workspace(doc_sizes.sparkSession), rows, plan, "source_key")


def _sample_to_quota(
    workspace: Workspace, doc_sizes: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Select sample keys to fill each source's word ``quota``: all below ``cut``, plus ``later``.

    A stratum is a range of ``width`` sample keys. Running totals identify the stratum where the
    quota is reached, and rows from that stratum and the next fill the remainder.
    """
    with_quotas = attach(workspace, doc_sizes, quotas, "source_key")
    stratum_start = F.expr("lot - lot % width AS low")
    strata = summarise(
        with_quotas, "source_key", "width", "quota", stratum_start, words="sum(size)"
    )
    remaining_quota = F.expr(
        "quota - (sum(words) OVER (PARTITION BY source_key ORDER BY low) - words)"
    )
    boundary_strata = strata.withColumn("room", remaining_quota).filter(
        "room >= 0 AND room < words"
    )
    candidates = attach(workspace, doc_sizes, boundary_strata, "source_key").filter(
        "lot >= low AND (lot - low) DIV width < 2"
    )
    key_sizes = summarise(candidates, "source_key", "room", "lot", size="sum(size)")
    sorted_keys_sql = "sort_array(collect_list(struct(lot, size)))"
    keys_by_source = summarise(key_sizes, "source_key", "room", lots=sorted_keys_sql)
    samples = keys_by_source.selectExpr("source_key", f"inline(array({_SAMPLE_SQL}))")
    return samples.withColumn("last_lot", F.array_max("later"))
