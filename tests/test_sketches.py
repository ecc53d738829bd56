"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ovenroute.dataset import Dataset
from ovenroute.operators import sketches
from ovenroute.operators.cleaning import clean_lines


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data(request, spark) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


def test_distinct_counts_are_within_five_percent(data):
    ids_by_period = defaultdict(list)
    for row in data.lines.filter("order_time IS NOT NULL").collect():
        day = row.order_time.date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            ids_by_period[period].append((row.customer_id, row.order_id))
    estimates = sketches.approx_distinct_customers(data.lines).collect()
    assert Counter(row[:2] for row in estimates) == Counter(ids_by_period.keys())
    for row in estimates:
        for estimate, values in zip(row[2:], zip(*ids_by_period[row[:2]])):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_quantiles_are_observed_durations_within_rank_tolerance(data):
    durations_by_hour = defaultdict(list)
    uncancelled_df = data.runs.filter("cancellation = ''")
    for row in uncancelled_df.dropna(subset=["pickup_time", "duration"]).collect():
        durations_by_hour[row.pickup_time.hour].append(row.duration)
    estimates = sketches.approx_duration_quantiles(data.runs).collect()
    assert {row.pickup_hour: row.runs for row in estimates} == {
        h: len(d) for h, d in durations_by_hour.items()
    }
    for row in estimates:
        durations = sorted(durations_by_hour[row.pickup_hour])
        tolerance = 0.002 * row.runs + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.runs <= max_rank + tolerance
            )


def assert_finds_popular_variants(lines_df) -> None:
    def format_ids(ids: list[int]) -> str:
        return ",".join(map(str, sorted(set(ids))))

    exact_counts = Counter(
        (row.pizza_id, format_ids(row.exclusion_ids), format_ids(row.extra_ids))
        for row in lines_df.collect()
        if row.pizza_id is not None and row.exclusion_ids + row.extra_ids
    )
    total = exact_counts.total()
    estimates = {
        row[:3]: row.pizzas
        for row in sketches.approx_popular_variants(lines_df).collect()
    }
    assert {
        variant for variant, n in exact_counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for variant, estimate in estimates.items():
        assert exact_counts[variant] >= 0.001 * total
        assert abs(estimate - exact_counts[variant]) <= 0.001 * total


def test_finds_popular_variants(data):
    assert_finds_popular_variants(data.lines)


def test_finds_popular_variants_when_cardinality_exceeds_sketch_capacity(spark):
    extras_expr = "string(CASE WHEN id % 500 < 3 THEN id % 500 WHEN id % 1100 = 9 THEN 9 ELSE id END)"
    lines_df = spark.range(150_000, numPartitions=3).selectExpr(
        "1L AS pizza_id", "'' AS exclusions", f"{extras_expr} AS extras"
    )
    assert_finds_popular_variants(clean_lines(lines_df))
