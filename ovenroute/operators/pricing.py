"""Revenue, courier pay and profit.

An order earns revenue, and its courier is paid, once its run has a distance, even if it was
cancelled in transit. A pizza without a price earns nothing. All amounts are exact decimals.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.decimals import MONEY_TYPE, PAY_TYPE
from ovenroute.functions.runs import (
    HAS_DISTANCE,
    KM_RATE,
    IS_PICKED_UP,
    IS_NOT_CANCELLED,
    courier_pay,
)
from ovenroute.functions.times import month_start
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import (
    join_lookup,
    join_with_auto_broadcast,
    hint_sort_merge,
)

# The pizza labels that get their own revenue column, and the fee per extra topping.
LABELS = ("meat", "veg")
EXTRA_FEE = Decimal("1")


def with_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join each line to its pizza's ``label`` and price in ``cents``.

    Integer cents are as exact as decimals, and Spark sums them several times faster.
    """
    prices_in_cents = prices.selectExpr(
        "pizza_id", "label", "bigint(100 * price) AS cents"
    )
    return join_with_auto_broadcast(lines, prices_in_cents, "pizza_id", "left")


def with_charges(lines: DataFrame, prices: DataFrame, extra_fee: Decimal) -> DataFrame:
    """Apply :func:`with_prices` and add ``extra_fee`` for each id in a priced pizza's extras."""
    charge = F.expr(f"cents + {to_cents(extra_fee)}L * size(extra_ids)")
    return with_prices(lines, prices).withColumn("cents", charge)


def cents_to_amount_sql(cents_sql: str) -> str:
    """Return SQL that converts cents to a decimal amount, treating null as 0."""
    return f"CAST(coalesce({cents_sql}, 0) * 0.01BD AS {MONEY_TYPE})"


def to_cents(amount: Decimal) -> int:
    cents = 100 * Decimal(str(amount))
    if cents != int(cents):
        raise ValueError(f"{amount} is not a whole number of cents")
    return int(cents)


def _aggregate_revenue(
    priced_lines: DataFrame, runs: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return one row with revenue per label, total revenue and the ``kilometres`` driven."""
    if not all(label.isidentifier() for label in labels):
        raise ValueError(
            f"labels become column names and must be plain words: {list(labels)}"
        )
    order_aggs = {
        f"total_earned_{label}": f"sum(cents) FILTER (WHERE label = '{label}')"
        for label in labels
    }
    order_aggs["total_earned"] = "sum(cents)"
    billable_runs = runs.filter(HAS_DISTANCE).join(
        hint_sort_merge(aggregate_to_orders(priced_lines, **order_aggs)),
        "order_id",
        "left",
    )
    total_aggs = {name: cents_to_amount_sql(f"sum({name})") for name in order_aggs}
    return summarise(billable_runs, **total_aggs, kilometres="sum(distance)")


def revenue(
    lines: DataFrame, runs: DataFrame, prices: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return revenue at menu prices, for each of ``labels`` and for all pizzas."""
    return _aggregate_revenue(with_prices(lines, prices), runs, labels).drop(
        "kilometres"
    )


def revenue_with_extras(
    lines: DataFrame,
    runs: DataFrame,
    prices: DataFrame,
    labels: Sequence[str] = LABELS,
    extra_fee: Decimal = EXTRA_FEE,
) -> DataFrame:
    """Return revenue with ``extra_fee`` charged for each id in a priced pizza's extras."""
    return _aggregate_revenue(
        with_charges(lines, prices, extra_fee), runs, labels
    ).drop("kilometres")


def net_profit(
    lines: DataFrame,
    runs: DataFrame,
    prices: DataFrame,
    labels: Sequence[str] = LABELS,
    km_rate: Decimal = KM_RATE,
) -> DataFrame:
    """Return revenue at menu prices, courier pay (including runs without lines) and net profit."""
    profit = F.expr(f"CAST(total_earned - total_paid_to_runners AS {PAY_TYPE})")
    return (
        _aggregate_revenue(with_prices(lines, prices), runs, labels)
        .withColumn("total_paid_to_runners", courier_pay("kilometres", km_rate))
        .withColumn("remaining_amount", profit)
        .drop("kilometres")
    )


def daily_profit(
    lines: DataFrame,
    runs: DataFrame,
    prices: DataFrame,
    extra_fee: Decimal = EXTRA_FEE,
    km_rate: Decimal = KM_RATE,
) -> DataFrame:
    """Return revenue, extra fees, courier pay, profit and cumulative profit per pickup date.

    Runs without a pickup time are accumulated last. The running total is over one row per date.
    """
    orders = aggregate_to_orders(
        with_prices(lines, prices).filter("cents IS NOT NULL"),
        cents="sum(cents)",
        extra_count="sum(size(extra_ids))",
    )
    daily_totals = summarise(
        runs.filter(HAS_DISTANCE).join(hint_sort_merge(orders), "order_id", "left"),
        F.expr("date(pickup_time) AS pickup_date"),
        runs="count(*)",
        earned=cents_to_amount_sql("sum(cents)"),
        extra_fees=cents_to_amount_sql(f"{to_cents(extra_fee)} * sum(extra_count)"),
        runner_pay=courier_pay("sum(distance)", km_rate),
    )
    cumulative_profit_sql = "sum(profit) OVER (ORDER BY pickup_date NULLS LAST)"
    return daily_totals.withColumn(
        "profit", F.expr(f"CAST(earned + extra_fees - runner_pay AS {PAY_TYPE})")
    ).withColumn(
        "profit_to_date", F.expr(f"CAST({cumulative_profit_sql} AS {PAY_TYPE})")
    )


def revenue_rollup(lines: DataFrame, runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Roll up revenue by order month, label and pizza; ``level`` names each grouping level."""
    order_month = month_start("order_time").alias("order_month")
    billable_lines = join_lookup(lines, runs.filter(HAS_DISTANCE), "order_id")
    monthly_sales = summarise(billable_lines, order_month, "pizza_id", sold="count(*)")
    priced_sales = with_prices(monthly_sales, prices).filter("cents IS NOT NULL")
    rollup = priced_sales.rollup("order_month", "label", "pizza_id").agg(
        F.expr(
            "array('pizza', 'label', 'month', 'total')[bit_count(grouping_id())] AS level"
        ),
        F.expr("sum(sold) AS pizzas"),
        F.expr(f"{cents_to_amount_sql('sum(sold * cents)')} AS earned"),
    )
    return rollup.select(
        "level", "order_month", "label", "pizza_id", "pizzas", "earned"
    )


def revenue_reconciliation(
    lines: DataFrame, runs: DataFrame, prices: DataFrame
) -> DataFrame:
    """Break down the menu value of all lines by outcome: ``earned``, or the reason it was not.

    The ``earned`` row matches the total from :func:`revenue`. ``no_distance`` needs follow-up:
    those orders were not cancelled, and earn nothing only because their distance cannot be parsed.
    """
    orders = summarise(
        with_prices(lines, prices),
        "order_id",
        pizzas="count(*)",
        unpriced_pizzas="count_if(cents IS NULL)",
        cents="sum(cents)",
    )
    outcome_sql = f"""CASE WHEN order_id IS NULL THEN 'no_order_id'
                       WHEN cancellation IS NULL THEN 'no_run'
                       WHEN {HAS_DISTANCE} THEN 'earned'
                       WHEN {IS_NOT_CANCELLED} THEN 'no_distance'
                       ELSE 'cancelled' END AS outcome"""
    return summarise(
        orders.join(hint_sort_merge(runs), "order_id", "left"),
        F.expr(outcome_sql),
        pizzas="sum(pizzas)",
        unpriced_pizzas="sum(unpriced_pizzas)",
        menu_value=cents_to_amount_sql("sum(cents)"),
    )


def order_facts(
    lines: DataFrame, runs: DataFrame, prices: DataFrame, km_rate: Decimal = KM_RATE
) -> DataFrame:
    """Return one row per order that has lines or a run, with size, status, times and amounts."""
    return build_order_facts(aggregate_priced_orders(lines, prices), runs, km_rate)


def aggregate_priced_orders(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order, with its menu value in ``cents``."""
    return aggregate_to_orders(with_prices(lines, prices), cents="sum(cents)")


def build_order_facts(
    orders: DataFrame, runs: DataFrame, km_rate: Decimal = KM_RATE
) -> DataFrame:
    """Build :func:`order_facts` from the output of :func:`aggregate_priced_orders`."""
    return (
        orders.join(runs, "order_id", "full")
        .selectExpr(
            "order_id",
            "customer_id",
            "order_time",
            "coalesce(line_count, 0) AS pizzas",
            "runner_id",
            "pickup_time",
            "distance",
            "duration",
            # Cleaned runs never have a null cancellation, so null means there is no matching run.
            f"""CASE WHEN cancellation IS NULL THEN 'unassigned'
                     WHEN NOT {IS_NOT_CANCELLED} THEN 'cancelled'
                     WHEN {IS_PICKED_UP} THEN 'picked_up'
                     ELSE 'open' END AS status""",
            cents_to_amount_sql(f"IF({HAS_DISTANCE}, cents, 0)") + " AS earned",
        )
        .withColumn("runner_pay", courier_pay("distance", km_rate))
    )
