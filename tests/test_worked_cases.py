"""Tests for reports against hand-computed results and expected scan and shuffle counts."""

from datetime import date
from decimal import Decimal

import pytest

from ovenroute.queries import all_queries
from tests.comparing import collect_sorted_rows
from tests.made_up import make_timestamp, make_change, make_deletion, line, run

PRICES = [(1, "meat", Decimal(12)), (3, "veg", Decimal(10))]
MINUTES_PER_DAY = 24 * 60


def collect_query_result(query_name: str, dataset) -> list[tuple]:
    return collect_sorted_rows(all_queries()[query_name](dataset.spark, dataset.folder))


def test_correction_impact(tables):
    changes = [
        make_deletion(1, make_timestamp(60), 1),
        make_change(2, make_timestamp(60), run(2, distance="8")),
        make_change(3, make_timestamp(50), run(2, cancellation="outdated")),
        make_change(4, make_timestamp(60), run(3, runner=7)),
        make_change(5, make_timestamp(60), run(9, distance="2")),
    ]
    dataset = tables(
        runner_orders=[run(1), run(2), run(3)], runner_order_changes=changes
    )
    assert collect_query_result("correction_impact", dataset) == [
        ("added", 1, 2, Decimal("0.6")),
        ("deleted", 1, -5, Decimal("-1.5")),
        ("reassigned", 1, 0, 0),
        ("remeasured", 1, 3, Decimal("0.9")),
    ]


def test_revenue_reconciliation(tables):
    lines = [line(1), line(1, pizza=99), line(2, pizza=3), line(3), line(4), line(None)]
    dataset = tables(
        customer_orders=lines,
        runner_orders=[
            run(1),
            run(2, distance="?"),
            run(3, distance=None, cancellation="no"),
        ],
        pizza_prices=PRICES,
    )
    assert collect_query_result("revenue_reconciliation", dataset) == [
        ("cancelled", 1, 0, 12),
        ("earned", 2, 1, 12),
        ("no_distance", 1, 0, 10),
        ("no_order_id", 1, 0, 12),
        ("no_run", 1, 0, 12),
    ]


def test_runner_speed_trend(tables):
    # 15 km/h, then 30 km/h ten days later, plus one run with an implausible speed.
    runs = [
        run(1),
        run(2, pickup=make_timestamp(10 * MINUTES_PER_DAY), duration="10"),
        run(3, duration="1"),
        run(4, 2),
    ]
    assert collect_query_result("runner_speed_trend", tables(runner_orders=runs)) == [
        (1, 2, 22.5, pytest.approx(45)),
        (2, 1, 15, None),
    ]


def test_runner_shift_summary(tables):
    runs = [
        run(order_id, pickup=make_timestamp(minutes))
        for order_id, minutes in enumerate([0, 120, 180, 301, 331])
    ]
    assert collect_query_result("runner_shift_summary", tables(runner_orders=runs)) == [
        (1, 2, 2.5, 3.5, 3)
    ]


def test_order_receipts(tables):
    lines = [line(1, extras="7, 8")] * 2 + [
        line(1, pizza=3),
        line(1, pizza=99),
        line(2),
    ]
    dataset = tables(
        customer_orders=lines,
        runner_orders=[run(1), run(2, distance=None)],
        pizza_names=[(1, "Harbour"), (3, "Meadow")],
        pizza_toppings=[(7, "Leek")],
        pizza_prices=PRICES,
    )
    assert collect_query_result("order_receipts", dataset) == [
        (1, 1, "Harbour", "Meat Lovers - Extra Leek", 2, 28, 38),
        (1, 3, "Meadow", "Meadow", 1, 10, 38),
        (1, 99, None, None, 1, 0, 38),
    ]


def test_weekly_scenario_report(tables):
    dataset = tables(
        customer_orders=[line(2, extras="7"), line(2, pizza=3)],
        runner_orders=[run(1), run(2, distance="60")],
        pizza_prices=PRICES,
    )
    assert collect_query_result("weekly_scenario_report", dataset) == [
        ("standard", date(2021, 5, 28), 2, 1, 23, 19.5, 3.5, [2]),
        ("trial", date(2021, 5, 31), 2, 2, 23.5, 29.25, -5.75, [2, 1]),
    ]


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("customer_summary", 3, 6),
        ("delivered_by_product", 2, 3),
        ("delivery_time_spread", 1, 0),
        ("order_receipts", 4, 2),
        ("revenue_rollup", 3, 4),
        ("speed_outliers", 2, 1),
    ],
)
def test_report_plans_have_expected_scan_and_shuffle_counts(
    spark, sample_dir, name, scans, shuffles
):
    plan = (
        all_queries()[name](spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
