"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenroute.operators.grouping import summarise

SMALL_ROWS = 50_000
MAX_BROADCAST_BYTES = 8 << 20

# A key that appears 50 times in a 1% sample has about 5,000 rows in the full table.
_PROBED_SHARE = 0.01
_HOT_KEY_MIN_HITS = 50
_MAX_HOT_KEYS = 1_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within both the row and byte limits for a broadcast."""
    row_sizes = df.selectExpr("octet_length(CAST(struct(*) AS STRING))").take(
        SMALL_ROWS + 1
    )
    return (
        len(row_sizes) <= SMALL_ROWS
        and sum(size for (size,) in row_sizes) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that grows with order volume.

    Spark often greatly underestimates the size of a narrow projection of compressed files, and
    would otherwise broadcast millions of rows that are already partitioned by the join key.
    """
    return df.hint("merge")


def busy_keys(rows: DataFrame, key: str, row_count: int | None = None) -> list:
    """Return the hot keys: values of ``key`` with thousands of rows, most frequent first.

    The list is estimated by sampling one column and may include null. It only affects the execution
    strategy, never the results. Sampling is skipped if ``row_count`` is known to be small, since no
    key in such a table can overload a task.
    """
    if row_count is not None and row_count <= SMALL_ROWS:
        return []
    sample_counts = rows.select(key).sample(_PROBED_SHARE, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts.filter(f"count >= {_HOT_KEY_MIN_HITS}").orderBy(
        F.desc("count")
    )
    return [row[key] for row in hot_key_counts.take(_MAX_HOT_KEYS)]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    busy: list | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size that has at most one row per ``key``.

    Use this when the rows cannot be pre-aggregated by the join key. Hot keys use a broadcast join
    against their own lookup rows to avoid a shuffle; all other keys use a sort-merge join. Pass the
    hot keys as ``busy`` if the result of :func:`busy_keys` is already known or cheaper to compute
    from another table. ``how`` must be an inner join or any kind of left join.
    """
    busy = busy_keys(rows, key) if busy is None else busy
    if not busy:
        return rows.join(hint_sort_merge(lookup), key, how)
    hot_rows, other_rows = split_hot_keys(rows, key, busy)
    hot_joined = hot_rows.join(F.broadcast(lookup.filter(_is_in(key, busy))), key, how)
    return other_rows.join(hint_sort_merge(lookup), key, how).unionByName(hot_joined)


def join_with_auto_broadcast(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join ``lookup`` if it is small enough; otherwise use :func:`join_lookup`."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return join_lookup(rows, lookup, key, how)


def with_group_totals(
    rows: DataFrame, key: str, busy: list, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates computed per ``key`` to every row. The key must not be null.

    Regular keys use a window, which costs one shuffle. A window would send all rows of a hot key to
    one task, so the hot keys in ``busy`` are aggregated separately and joined back by broadcast.
    """
    window_exprs = {
        name: F.expr(f"{sql} OVER (PARTITION BY {key})")
        for name, sql in aggregates.items()
    }
    if not busy:
        return rows.withColumns(window_exprs)
    hot_rows, other_rows = split_hot_keys(rows, key, busy)
    hot_joined = hot_rows.join(F.broadcast(summarise(hot_rows, key, **aggregates)), key)
    return other_rows.withColumns(window_exprs).unionByName(hot_joined)


def _is_in(key: str, values: list) -> Column:
    return F.col(key).isin([value for value in values if value is not None])


def split_hot_keys(
    rows: DataFrame, key: str, busy: list
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a hot or null key and the rest."""
    is_hot_or_null = _is_in(key, busy) | F.col(key).isNull()
    return rows.filter(is_hot_or_null), rows.filter(~is_hot_or_null)
