"""DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import busy_keys, join_lookup
from ovenroute.sources.scratch import Workspace

# Split `text` into words on ASCII whitespace.
WORDS_SQL = r"array_remove(split(coalesce(text, ''), r'[\x20\x09-\x0D]+'), '')"

BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 16 << 20

_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_WORD_SATURATION_KEYS = 32


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )


def select_salted_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, plus a ``salt`` to spread skewed ids across partitions.

    The salt is 0 unless thousands of rows share the id or have a null id. Those rows all get
    distinct salts, even exact duplicates: they are counted, then exploded with sequence numbers
    across many tasks. Salts are therefore independent of row order and stable across task retries.
    """
    texts = select_ids_and_texts(documents)
    unsalted = texts.withColumn("salt", F.lit(0).cast("long"))
    hot_keys = busy_keys(texts, "doc_id")
    if not hot_keys:
        return unsalted
    is_hot_key = F.col("doc_id").isNull() | F.col("doc_id").isin(set(hot_keys) - {None})
    duplicate_counts = summarise(
        texts.filter(is_hot_key), "doc_id", "text", copies="count(*)"
    )
    blocks = duplicate_counts.withColumn(
        "step", F.expr("ceil(sqrt(copies))")
    ).withColumn("first", F.expr("explode(sequence(1, copies, step))"))
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = blocks.repartition(num_partitions, "doc_id", "text", "first").withColumn(
        "copy", F.expr("explode(sequence(first, least(first + step - 1, copies)))")
    )
    salted = numbered.selectExpr("doc_id", "text", "xxhash64(text, copy)")
    return unsalted.filter(~is_hot_key).union(salted)


def let(body: str, /, **values: str) -> str:
    """Build SQL that binds named ``values`` in ``body``. Each may reference earlier bindings.

    Each value is evaluated once per row. A regular column could be inlined into a lambda by the
    optimizer, and then be re-evaluated for every array element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def attach(
    workspace: Workspace,
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that is unique on ``key``, materializing the lookup once.

    A small lookup is broadcast. Otherwise the rows are shuffled, except for those with hot keys
    and, in an inner or semi join, unmatched rows that a Bloom filter removes first.
    """
    stored_lookup, metrics = workspace.store_measuring(
        lookup, rows="count(*)", bytes="sum(octet_length(CAST(struct(*) AS STRING)))"
    )
    if metrics["rows"] <= BROADCAST_ROWS and (metrics["bytes"] or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(stored_lookup), key, how)
    if (
        how in ("inner", "semi")
        and metrics["rows"] <= _BLOOM_FILTER_WORDS * _BLOOM_WORD_SATURATION_KEYS
    ):
        rows = apply_bloom_filter(rows, stored_lookup, key)
    return join_lookup(rows, stored_lookup, key, how)


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``lookup``, plus false positives, without shuffling them.

    Uses a fixed-size blocked Bloom filter, in which each key sets three bits of one word.
    """
    hash_sql = f"xxhash64(CAST({key} AS {dict(rows.dtypes)[key]}))"
    word_idx = F.expr(f"pmod({hash_sql}, {_BLOOM_FILTER_WORDS})")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = summarise(
        lookup, word_idx.alias("filter_word"), filter_bits=f"bit_or({mask_sql})"
    )
    might_contain = (word_idx == F.col("filter_word")) & F.expr(
        f"(~filter_bits & ({mask_sql})) = 0"
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")


def deduplicate_by_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null ``key``, and keep the row with the greatest ``order_by`` per key.

    Duplicates are detected from the key column alone, and only duplicate rows are compared.
    """
    non_null = rows.filter(F.col(key).isNotNull())
    duplicate_keys = summarise(
        non_null, F.col(key).alias("id"), rows="count(*)"
    ).filter("rows > 1")
    if not duplicate_keys.count():
        return non_null
    packed = non_null.selectExpr(
        f"{key} AS id", f"{order_by} AS content", "struct(*) AS whole"
    )
    flagged = attach(Workspace(rows.sparkSession), packed, duplicate_keys, "id", "left")
    deduplicated = summarise(
        flagged.filter("rows IS NOT NULL"),
        "id",
        whole="max_by(whole, struct(content, CAST(whole AS STRING)))",
    )
    return (
        flagged.filter("rows IS NULL")
        .select("whole.*")
        .union(deduplicated.select("whole.*"))
    )


def bounded_sample(rows: DataFrame, row_count: int, size: int, lot: str) -> pa.Table:
    """Sample at most ``size`` of the ``row_count`` rows by hashing the SQL expressions ``lot``."""
    sample_key = F.expr(f"shiftrightunsigned(xxhash64({lot}), 11) / {1 << 53}")
    return (
        rows.filter(sample_key < 2 * size / max(row_count, 1))
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )
