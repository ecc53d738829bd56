"""Tests for the reports and their parameters, using small inputs and hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ovenroute.operators import (
    baskets,
    cleaning,
    couriers,
    customers,
    deliveries,
    ingredients,
    kitchen,
    orders,
    pricing,
    ratings,
    tickets,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import MENU_TABLES, make_timestamp, line, run


def test_clean_lines_is_idempotent(tables):
    data = tables(
        customer_orders=[line(1, extras="07, x,2"), line(None, exclusions="null")]
    )
    assert collect_sorted_rows(cleaning.clean_lines(data.lines)) == collect_sorted_rows(
        data.lines
    )


def test_run_cancelled_after_pickup_is_successful_but_not_delivered(tables):
    data = tables(
        customer_orders=[line(1)],
        runner_orders=[run(1, cancellation="Not at home")] * 2,
    )
    assert collect_sorted_rows(orders.successful_orders(data.runs)) == [(1,)]
    assert collect_sorted_rows(orders.delivered_by_product(data.lines, data.runs)) == []


def test_largest_delivered_order_breaks_ties_by_lowest_order_id(tables):
    data = tables(
        customer_orders=[line(3), line(3), line(2), line(2), line(1)],
        runner_orders=[run(1), run(2), run(3)],
    )
    largest_df = orders.largest_delivered_order(data.lines, data.runs, top=2)
    assert [tuple(row) for row in largest_df.collect()] == [(2, 2), (3, 2)]


def test_pickup_time_is_weighted_by_pizza_and_by_order(tables):
    data = tables(
        customer_orders=[line(1), line(1), line(1), line(2), line(3)],
        runner_orders=[
            run(1, pickup=make_timestamp(10)),
            run(2, pickup=make_timestamp(20)),
            run(3, runner=2, pickup=None),
        ],
    )
    assert collect_sorted_rows(
        deliveries.runner_pickup_time(data.lines, data.runs)
    ) == [
        (1, "12.50 Minutes", Decimal(15)),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    ("durations", "spread"),
    [
        (["9", "40", "109"], "100 Minutes"),
        (["8", "20.5"], "12.5 Minutes"),
        (["7"], "0 Minutes"),
    ],
)
def test_durations_are_compared_as_numbers(tables, durations, spread):
    data = tables(
        runner_orders=[run(n, duration=text) for n, text in enumerate(durations)]
    )
    assert collect_sorted_rows(deliveries.delivery_time_spread(data.runs)) == [
        (spread,)
    ]


def test_delivery_speed_rounds_half_up(tables):
    data = tables(
        runner_orders=[run(1, distance="2.3", duration="80"), run(2, duration="0")]
    )
    assert collect_sorted_rows(deliveries.delivery_speed(data.runs)) == [
        (1, 1, "1.73 km/h"),
        (1, 2, None),
    ]


def test_unformatted_reports_return_numeric_values(tables):
    data = tables(
        customer_orders=[line(1)], runner_orders=[run(1), run(2, duration="7.5")]
    )
    pickup_df = deliveries.runner_pickup_time(data.lines, data.runs, formatted=False)
    assert collect_sorted_rows(pickup_df) == [(1, 10, 10)]
    assert collect_sorted_rows(
        deliveries.delivery_time_spread(data.runs, formatted=False)
    ) == [(12.5,)]
    speeds_df = deliveries.delivery_speed(data.runs, formatted=False)
    assert collect_sorted_rows(speeds_df) == [(1, 1, 15), (1, 2, 40)]


def test_speed_outliers_use_lower_median(tables):
    distances = ["4", "5", "10", "11", "20", "21"]
    runs = [run(n, distance=km, duration="60") for n, km in enumerate(distances)]
    data = tables(runner_orders=runs)
    assert collect_sorted_rows(deliveries.speed_outliers(data.runs, factor=2)) == [
        (0, 1, 4, 10, "slow"),
        (5, 1, 21, 10, "fast"),
    ]


def test_overlaps_exclude_adjacent_runs_and_include_month_long_run(tables):
    data = tables(
        runner_orders=[
            run(1, pickup=make_timestamp(0), duration="10"),
            run(2, pickup=make_timestamp(10), duration="10.01"),
            run(3, pickup=make_timestamp(20), duration="50000"),
            run(4, pickup=make_timestamp(50_000)),
            run(5, pickup=make_timestamp(10), runner=2),
        ]
    )
    overlaps_df = couriers.runner_overlapping_deliveries(data.runs)
    assert [row[2] for row in collect_sorted_rows(overlaps_df)] == [0, 1, 2, 1, 0]


def test_signup_weeks_align_to_anchor_date(tables):
    data = tables(runners=[(1, date(2021, 1, 3)), (2, date(2021, 1, 4))])
    assert collect_sorted_rows(
        couriers.weekly_signups(data.runners, anchor=date(2021, 1, 4))
    ) == [
        (date(2020, 12, 28), 1),
        (date(2021, 1, 4), 1),
    ]


def test_backlog_forward_fills_empty_hours_and_nets_simultaneous_events(tables):
    data = tables(
        customer_orders=[
            line(1, time=make_timestamp(0)),
            line(2, time=make_timestamp(5)),
            line(3, time=make_timestamp(30)),
        ],
        runner_orders=[
            run(1, pickup=make_timestamp(180)),
            run(2, pickup=make_timestamp(30)),
            run(3, pickup=make_timestamp(60)),
        ],
    )
    assert collect_sorted_rows(kitchen.kitchen_backlog(data.lines, data.runs)) == [
        (make_timestamp(0), 3, 2),
        (make_timestamp(60), 0, 1),
        (make_timestamp(120), 0, 1),
    ]


def test_backlog_includes_every_hour_of_multi_year_wait(tables):
    data = tables(
        customer_orders=[line(1)],
        runner_orders=[run(1, pickup=make_timestamp(60 * 20_000))],
    )
    assert kitchen.kitchen_backlog(data.lines, data.runs).distinct().count() == 20_000


def test_regression_correlation_is_null_for_constant_prep_time(tables):
    data = tables(
        customer_orders=[line(1), line(2), line(2)], runner_orders=[run(1), run(2)]
    )
    assert collect_sorted_rows(kitchen.prep_time_regression(data.lines, data.runs)) == [
        (2, 10.0, 0.0, None)
    ]


def test_regression_coefficients_are_null_for_constant_order_size(tables):
    data = tables(
        customer_orders=[line(1), line(2)],
        runner_orders=[run(1), run(2, pickup=make_timestamp(5))],
    )
    assert collect_sorted_rows(kitchen.prep_time_regression(data.lines, data.runs)) == [
        (2, None, None, None)
    ]


def test_longest_order_gap_can_span_months(tables):
    times = [
        make_timestamp(0),
        make_timestamp(1),
        make_timestamp(1) + timedelta(days=90),
        None,
    ]
    data = tables(
        customer_orders=[line(n, pizza=2 - n % 2, time=t) for n, t in enumerate(times)]
    )
    (summary,) = customers.customer_summary(
        data.lines, data.runs, data.prices
    ).collect()
    assert (summary.orders, summary.longest_gap_seconds) == (4, 90 * 86_400)
    assert summary.favourite_pizza_id == 1


def test_order_gap_is_zero_for_equal_timestamps_and_null_for_missing_timestamps(tables):
    undated_lines = [line(3, customer=2, time=None), line(4, customer=2, time=None)]
    data = tables(customer_orders=[line(1), line(2), *undated_lines])
    summary_df = customers.customer_summary(data.lines, data.runs, data.prices)
    assert collect_sorted_rows(
        summary_df.select("customer_id", "longest_gap_seconds")
    ) == [(1, 0), (2, None)]


def test_tickets_count_identical_labels_and_skip_unknown_toppings(tables):
    customized_line = line(1, exclusions="2, 99", extras="3,1,1")
    data = tables(
        customer_orders=[line(1), customized_line, line(1, extras="5")], **MENU_TABLES
    )
    assert collect_sorted_rows(
        tickets.order_tickets(data.lines, data.names, data.toppings)
    ) == [
        (
            1,
            3,
            "2 x Harbour; 1 x Harbour - Exclude Basil - Extra Leek, charred, Olive, Olive",
        )
    ]


def test_excluded_topping_can_be_added_as_extra(tables):
    data = tables(
        customer_orders=[line(1, exclusions="2,3", extras="2, 1, 4")], **MENU_TABLES
    )
    assert collect_sorted_rows(
        ingredients.line_ingredient_lists(data.lines, data.recipes, data.toppings)
    ) == [(1, 1, "Basil, 2xOlive, Olive", 4)]


def test_frequent_itemsets_respect_max_size(tables):
    all_extras = ",".join(map(str, range(40)))
    data = tables(
        customer_orders=[line(n, extras=all_extras) for n in range(3)],
        pizza_toppings=[(n, f"Topping {n}") for n in range(40)],
    )
    itemsets_df = baskets.frequent_extra_sets(data.lines, data.toppings, max_size=3)
    assert collect_sorted_rows(itemsets_df.groupBy("set_size", "pizzas").count()) == [
        (2, 3, 780),
        (3, 3, 9880),
    ]


def test_min_support_is_inclusive(tables):
    lines = (
        [line(1, extras="1,2")] * 7
        + [line(1, extras="3")] * 93
        + [line(1, extras="99")] * 50
    )
    data = tables(customer_orders=lines, **MENU_TABLES)
    itemsets_df = baskets.frequent_extra_sets(
        data.lines, data.toppings, min_support=0.07
    )
    assert collect_sorted_rows(itemsets_df) == [("1,2", 2, 7, 0.07)]


def test_run_without_lines_incurs_runner_pay_but_earns_no_revenue(tables):
    data = tables(
        customer_orders=[line(1), line(1, pizza=2)],
        runner_orders=[run(1, distance="10"), run(2, distance="0.05")],
        **MENU_TABLES,
    )
    profit_df = pricing.net_profit(
        data.lines, data.runs, data.prices, ["veg"], Decimal("0.5")
    )
    assert profit_df.columns[0] == "total_earned_veg"
    assert collect_sorted_rows(profit_df) == [
        (10, 22, Decimal("5.025"), Decimal("16.975"))
    ]


def test_extras_on_unpriced_pizza_are_not_charged(tables):
    lines = [line(1, extras="1,1,99"), line(1, pizza=5, extras="1")]
    data = tables(customer_orders=lines, runner_orders=[run(1)], **MENU_TABLES)
    revenue_df = pricing.revenue_with_extras(
        data.lines, data.runs, data.prices, extra_fee=Decimal("0.5")
    )
    assert collect_sorted_rows(revenue_df) == [(Decimal("13.5"), 0, Decimal("13.5"))]


def test_only_in_range_ratings_on_uncancelled_runs_are_valid(tables):
    data = tables(
        runner_orders=[run(1), run(2, cancellation=" ")],
        ratings=[(1, 5), (1, 5), (1, 1), (1, 6), (1, None), (2, 4), (3, 4), (None, 4)],
    )
    assert collect_sorted_rows(ratings.order_ratings(data.ratings, data.runs)) == [
        (1, 1),
        (1, 5),
    ]
