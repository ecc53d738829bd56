"""The marks that customers give their deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import (
    HAS_DISTANCE,
    HAS_DURATION,
    IS_NOT_CANCELLED,
    speed_kmh,
)
from ovenroute.functions.times import minutes_between
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import join_lookup, hint_sort_merge

MIN_RATING = 1
MAX_RATING = 5


def aggregate_ratings_by_order(ratings: DataFrame) -> DataFrame:
    """One row for each order with a mark in range; a mark given twice counts once.

    ``marks`` counts the different marks and ``mark_total`` adds them up. They are gathered as the
    bits of ``mark_bits``, which takes one shuffle on ``order_id`` that later joins reuse.
    """
    in_range = ratings.filter(
        f"order_id IS NOT NULL AND rating BETWEEN {MIN_RATING} AND {MAX_RATING}"
    )
    total = " + ".join(
        f"{mark} * getbit(mark_bits, {mark})"
        for mark in range(MIN_RATING, MAX_RATING + 1)
    )
    return summarise(
        in_range, "order_id", mark_bits="bit_or(shiftleft(1, rating))"
    ).selectExpr("*", "bit_count(mark_bits) AS marks", f"{total} AS mark_total")


def get_rated_runs(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """The uncancelled runs, once for each different mark in range, given as ``rating``."""
    marked = runs.filter(IS_NOT_CANCELLED).join(
        hint_sort_merge(aggregate_ratings_by_order(ratings)), "order_id"
    )
    return (
        marked.withColumn(
            "rating", F.expr(f"explode(sequence({MIN_RATING}, {MAX_RATING}))")
        )
        .filter("getbit(mark_bits, rating) = 1")
        .drop("mark_bits", "marks", "mark_total")
    )


def order_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """The valid ratings: each different mark from 1 to 5 of each order with an uncancelled run."""
    return get_rated_runs(ratings, runs).select("order_id", "rating")


def validate_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Each different mark with its ``outcome``: ``stored`` if it is valid, or else why not."""
    outcome = f"""CASE WHEN order_id IS NULL OR rating IS NULL THEN 'incomplete'
                       WHEN rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING} THEN 'out_of_range'
                       WHEN ratable IS NULL THEN 'no_run'
                       WHEN ratable THEN 'stored'
                       ELSE 'cancelled' END AS outcome"""
    statuses = runs.selectExpr("order_id", f"{IS_NOT_CANCELLED} AS ratable")
    joined = join_lookup(ratings, statuses, "order_id", "left")
    return joined.selectExpr("order_id", "rating", outcome).distinct()


def delivery_report(lines: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Customer, courier, mark, times, speed and size of every rated run with a distance."""
    deliveries = get_rated_runs(ratings, runs.filter(HAS_DISTANCE)).join(
        hint_sort_merge(aggregate_to_orders(lines)), "order_id"
    )
    # The order id in the sort key lets the sort split a customer with very many orders.
    return deliveries.orderBy("customer_id", "order_id", "rating").select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        minutes_between("order_time", "pickup_time").alias("time_difference"),
        "duration",
        speed_kmh(places=1).alias("avg_speed"),
        F.expr("pizza_count AS pizzas_ordered"),
    )


def rating_by_wait(
    lines: DataFrame, runs: DataFrame, ratings: DataFrame, band_minutes: int = 10
) -> DataFrame:
    """The mean mark, and the share of marks of 1 or 2, by minutes from order to door."""
    waits = (
        get_rated_runs(ratings, runs.filter(HAS_DURATION))
        .join(hint_sort_merge(aggregate_to_orders(lines)), "order_id")
        .filter("pickup_time > order_time")
        .withColumn("prep_time", minutes_between("order_time", "pickup_time"))
    )
    return summarise(
        waits,
        F.expr(
            f"(prep_time + duration) div {band_minutes:d} * {band_minutes:d} AS wait_from"
        ),
        marks="count(*)",
        mean_rating="avg(rating)",
        low_share="count_if(rating <= 2) / count(*)",
    )
