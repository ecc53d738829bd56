"""Streaming sales aggregations by time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.decimals import MONEY_TYPE
from ovenroute.functions.times import hour_start
from ovenroute.operators.cleaning import clean_lines
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import broadcast_if_small
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import (
    BIGINT,
    DATE,
    TIMESTAMP_NTZ,
    TOTAL_DECIMAL,
    build_schema,
)
from ovenroute.sources.scratch import cached
from ovenroute.sources.stored import StoredTable, partition_by_month
from ovenroute.streaming.job import StreamingJob

# The state store holds one row per window and menu item, regardless of order volume. Each state
# partition writes a file per micro-batch, so use far fewer partitions than for a large join.
STATE_PARTITIONS = 8


class PeriodCounts(StreamingJob):
    """A streaming aggregation that upserts changed rows into a table after each micro-batch.

    Rows hold cumulative counts rather than deltas, so replaying a batch is idempotent. The state
    store uses the session's shuffle partition count; see ``session.with_shuffle_partitions``.
    """

    output_mode = "update"
    keys: list[str]
    table: StoredTable

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            batch_partitions = self.table.partitions_of(updates_df)
            existing_df = self.table.read(batch_partitions)
            joined_df = existing_df.alias("old").join(
                updates_df.alias("new"), self.keys, "full"
            )
            metric_cols = [name for name in batch_df.columns if name not in self.keys]
            upsert_exprs = (
                f"coalesce(new.{name}, old.{name}) AS {name}" for name in metric_cols
            )
            self.table.replace_partitions(
                batch_partitions, joined_df.selectExpr(*self.keys, *upsert_exprs)
            )

    def read(self) -> DataFrame:
        return self.table.read()


class HourlySales(PeriodCounts):
    """Aggregates quantity and menu value by clock hour and pizza, including cancelled orders."""

    keys = ["hour_start", "pizza_id"]

    def __init__(self, namespace: Namespace, prices: DataFrame):
        super().__init__(namespace)
        schema = build_schema(
            hour_start=TIMESTAMP_NTZ,
            pizza_id=BIGINT,
            pizzas=BIGINT,
            menu_value=TOTAL_DECIMAL,
        )
        self.table = namespace.table(
            "hourly_sales", schema, partition_by_month("hour_start")
        )
        self.prices = broadcast_if_small(prices)

    def prepare(self, stream: DataFrame) -> DataFrame:
        counts = summarise(
            stream.filter("order_time IS NOT NULL AND pizza_id IS NOT NULL"),
            hour_start("order_time").alias("hour_start"),
            "pizza_id",
            pizzas="count(*)",
        )
        return counts.join(self.prices, "pizza_id", "left").selectExpr(
            *self.keys,
            "pizzas",
            f"CAST(pizzas * coalesce(price, 0) AS {MONEY_TYPE}) AS menu_value",
        )


class ExtraTrends(PeriodCounts):
    """Counts extras and exclusions per topping in ``days``-day windows starting each midnight."""

    keys = ["period_start", "topping_id"]

    def __init__(self, namespace: Namespace, toppings: DataFrame, days: int = 7):
        super().__init__(namespace)
        schema = build_schema(
            period_start=DATE, topping_id=BIGINT, added=BIGINT, excluded=BIGINT
        )
        self.table = namespace.table(
            "extra_trends", schema, partition_by_month("period_start")
        )
        self.toppings = broadcast_if_small(toppings.select("topping_id"))
        self.days = days

    def prepare(self, stream: DataFrame) -> DataFrame:
        exploded_toppings = clean_lines(stream).selectExpr(
            "order_time",
            "size(extra_ids) AS extra_count",
            "posexplode(concat(extra_ids, exclusion_ids)) AS (position, topping_id)",
        )
        counts = summarise(
            exploded_toppings.join(self.toppings, "topping_id"),
            F.window("order_time", f"{self.days:d} days", "1 day"),
            "topping_id",
            added="count_if(position < extra_count)",
            excluded="count_if(position >= extra_count)",
        )
        return counts.selectExpr(
            "date(window.start) AS period_start", "topping_id", "added", "excluded"
        )
