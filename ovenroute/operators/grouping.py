"""Aggregation, repartitioning and window helpers for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenroute.sources.scratch import materialize

ROWS_PER_TASK = 400_000

_MAX_ARRAY_LENGTH = 4096


def summarise(
    rows: DataFrame, /, *keys: str | Column, **aggregates: str | Column
) -> DataFrame:
    """Group by ``keys`` and compute named aggregates, each a SQL expression or a Column."""
    agg_exprs = [
        F.expr(f"{value} AS {name}") if isinstance(value, str) else value.alias(name)
        for name, value in aggregates.items()
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def repartition_by_row_count(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``row_count``.

    Spark's shuffle partitions are either fixed in number or sized by compressed bytes. Narrow rows
    need many times that much memory once they are sorted, expanded and grouped.
    """
    spark = rows.sparkSession
    num_partitions = -(-row_count // ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(key)
    return rows.repartition(max(num_partitions, shuffle_partitions), key)


def aggregate_to_orders(lines: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Aggregate order lines to one row per order id, including any extra aggregates.

    Conflicts between an order's lines resolve to the earliest time and smallest customer id.
    ``line_count`` counts all lines and ``pizza_count`` those with a pizza id. Partial aggregation
    emits one row per order per task regardless of order size, and the result is already
    partitioned for a join with the runs.
    """
    return summarise(
        lines.filter("order_id IS NOT NULL"),
        "order_id",
        customer_id="min(customer_id)",
        order_time="min(order_time)",
        line_count="count(*)",
        pizza_count="count(pizza_id)",
        **extra_aggregates,
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far``, the inclusive running total of each column sorted by ``order``.

    A global window would sort the whole table in one task. Instead, the table is range-partitioned,
    and each partition is summed in parallel and offset by the totals of the preceding partitions.
    ``order`` should be unique, so that a partition boundary can fall anywhere.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = partitioned.withColumns(
        {f"{name}_inside": F.sum(name).over(window) for name in columns}
    )
    offsets = summarise(
        partitioned, "range", **{name: f"sum({name})" for name in columns}
    ).selectExpr(
        "range",
        *(
            f"sum({name}) OVER (ORDER BY range) - {name} AS {name}_before"
            for name in columns
        ),
    )
    return partial_sums.join(offsets.hint("shuffle_hash"), "range").selectExpr(
        *rows.columns,
        *(f"{name}_before + {name}_inside AS {name}_so_far" for name in columns),
    )


def explode_range(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Explode each row over the integers ``first`` to ``last`` inclusive, as column ``name``.

    The range is chunked first, so that a mistyped year cannot produce one huge array.
    """
    chunks = rows.withColumn(
        "piece_start",
        F.expr(f"explode(sequence({first}, {last}, {_MAX_ARRAY_LENGTH}))"),
    )
    chunk_sql = (
        f"sequence(piece_start, least(piece_start + {_MAX_ARRAY_LENGTH - 1}, {last}))"
    )
    return chunks.withColumn(name, F.expr(f"explode({chunk_sql})")).drop("piece_start")
