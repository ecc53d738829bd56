"""Tests for the models: accuracy on held-out data, data leakage and edge cases."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenroute.dataset import Dataset
from ovenroute.models import (
    cancellations,
    churn,
    demand,
    durations,
    fair_ratings,
    marks,
    purchasing,
    tastes,
)
from ovenroute.operators.grouping import aggregate_to_orders
from ovenroute.operators.ratings import get_rated_runs
from ovenroute.plans.parallel import run_concurrently
from ovenroute.queries import expected_sql, models
from ovenroute.queries.models import CUTOFF, NEXT_WEEK
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.made_up import MENU_TABLES, line, run

START = datetime(CUTOFF.year, CUTOFF.month, CUTOFF.day)
CUTOFF_TIME = f"TIMESTAMP_NTZ'{CUTOFF}'"


@pytest.fixture
def sample(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture
def awkward(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def columns(df, *names: str) -> np.ndarray:
    return np.array(df.select(*names).collect(), dtype=float).T


def collect_rows_per_input(spark, query, inputs) -> list[list[tuple]]:
    """Run ``query`` on all inputs concurrently and return the sorted rows of each result."""
    return run_concurrently(
        spark, [lambda item=item: collect_sorted_rows(query(item)) for item in inputs]
    )


def test_duration_model_beats_median_baseline(sample):
    predictions_df = models.delivery_duration_model(sample.spark, sample.folder)
    actual, predicted = columns(predictions_df, "duration", "predicted_minutes")
    valid_runs_df = sample.runs.filter(
        "cancellation = '' AND distance > 0 AND duration > 0"
    )
    median = np.median(
        columns(valid_runs_df.filter(f"pickup_time < {CUTOFF_TIME}"), "duration")
    )
    assert len(actual) == valid_runs_df.filter(f"pickup_time >= {CUTOFF_TIME}").count()
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_duration_model_does_not_leak_holdout_durations(awkward):
    perturbed_duration = F.expr(
        f"IF(pickup_time >= {CUTOFF_TIME}, duration * 2, duration)"
    )
    baseline_rows, perturbed_rows = collect_rows_per_input(
        awkward.spark,
        lambda runs_df: durations.predict_durations(runs_df, CUTOFF).drop("duration"),
        [awkward.runs, awkward.runs.withColumn("duration", perturbed_duration)],
    )
    assert baseline_rows and all(0 < minutes < np.inf for _, minutes in baseline_rows)
    assert_same_rows(baseline_rows, perturbed_rows)


def test_cancellation_risk_ranks_orders_and_is_calibrated(sample):
    scored_df = models.cancellation_risk_model(sample.spark, sample.folder)
    cancelled, risk = columns(scored_df, "cancelled", "risk")
    roc_auc = (
        np.sign(risk[cancelled == 1, None] - risk[cancelled == 0]).mean() + 1
    ) / 2
    assert roc_auc >= 0.63
    assert risk.mean() == pytest.approx(cancelled.mean(), abs=0.02)


def test_cancellation_model_does_not_leak_holdout_runs(awkward):
    baseline_rows = collect_sorted_rows(
        cancellations.predict_cancellations(awkward.lines, awkward.runs, CUTOFF)
    )
    is_scored = F.col("order_id").isin([row[0] for row in baseline_rows])
    perturbed_df = awkward.runs.withColumn(
        "cancellation", F.when(is_scored, "Storm").otherwise(F.col("cancellation"))
    )
    perturbed_rows = collect_sorted_rows(
        cancellations.predict_cancellations(awkward.lines, perturbed_df, CUTOFF)
    )
    assert baseline_rows and all(0 <= row[2] <= 1 for row in baseline_rows)
    assert_same_rows(
        [row[::2] for row in baseline_rows], [row[::2] for row in perturbed_rows]
    )


def test_rating_model_beats_constant_baseline(sample):
    rated_df = models.rating_model(sample.spark, sample.folder).filter(
        "actual_rating IS NOT NULL"
    )
    actual, predicted = columns(rated_df, "actual_rating", "predicted_rating")
    assert np.sqrt(np.mean((actual - predicted) ** 2)) <= 0.9 * actual.std()


def test_rating_model_does_not_leak_holdout_ratings(awkward):
    baseline_rows = collect_sorted_rows(
        marks.predict_ratings(awkward.lines, awkward.runs, awkward.ratings, CUTOFF)
    )
    train_df = awkward.ratings.filter(
        ~F.col("order_id").isin([row[0] for row in baseline_rows])
    )
    train_only_rows = collect_sorted_rows(
        marks.predict_ratings(awkward.lines, awkward.runs, train_df, CUTOFF)
    )
    assert baseline_rows and all(1 <= row[2] <= 5 for row in baseline_rows)
    assert_same_rows(
        [row[::2] for row in baseline_rows], [row[::2] for row in train_only_rows]
    )


def test_demand_forecast_halves_mean_baseline_error(sample):
    result_df = models.hourly_demand_forecast(sample.spark, sample.folder)
    hours, actual, forecast = zip(*collect_sorted_rows(result_df))
    hourly_counts = Counter(
        row.order_time.replace(minute=0, second=0)
        for row in sample.lines.select("order_time").dropna().collect()
    )
    assert list(hours) == [START + timedelta(hours=n) for n in range(672)]
    assert list(actual) == [hourly_counts[hour] for hour in hours]
    history_hours = (START - min(hourly_counts)) / timedelta(hours=1)
    mean = sum(n for hour, n in hourly_counts.items() if hour < START) / history_hours
    mae = np.abs(np.subtract(actual, forecast)).mean()
    assert mae <= 0.5 * np.abs(np.subtract(actual, mean)).mean()


def test_demand_forecast_is_robust_to_mistyped_year(sample, tables):
    outlier_df = tables(customer_orders=[line(1, time=datetime(1970, 6, 1))]).lines
    baseline, perturbed = (
        columns(
            demand.forecast_hourly_demand(lines_df, CUTOFF),
            "actual_pizzas",
            "forecast_pizzas",
        )
        for lines_df in (sample.lines, sample.lines.union(outlier_df))
    )
    assert (
        np.abs(np.subtract(*perturbed)).mean()
        <= 1.1 * np.abs(np.subtract(*baseline)).mean()
    )


def test_demand_forecast_captures_trend_and_hourly_seasonality(tables):
    days = [
        START - timedelta(days=days_ago) + timedelta(hours=19)
        for days_ago in range(1, 141)
    ]
    lines = [line(1, time=day) for day in days for _ in range(300 - (START - day).days)]
    rows = collect_sorted_rows(
        demand.forecast_hourly_demand(tables(customer_orders=lines).lines, CUTOFF)
    )
    for hour, _, forecast in rows:
        expected = 301 + (hour - START).days if hour.hour == 19 else 0
        assert forecast == pytest.approx(expected, rel=0.02)


def test_demand_forecast_stays_bounded_with_spike_before_cutoff(tables):
    lines = [line(1)] + [line(2, time=START - timedelta(minutes=30))] * 100_000
    forecast_df = demand.forecast_hourly_demand(
        tables(customer_orders=lines).lines, CUTOFF
    )
    assert all(0 <= row.forecast_pizzas <= 100_000 for row in forecast_df.collect())


def test_forecast_and_recommendations_do_not_leak_holdout_lines(awkward):
    train_df = awkward.lines.filter(f"order_time < {CUTOFF_TIME}")
    for model in (
        lambda lines_df: demand.forecast_hourly_demand(lines_df, CUTOFF).drop(
            "actual_pizzas"
        ),
        lambda lines_df: tastes.recommend_pizzas(lines_df, awkward.names, CUTOFF),
    ):
        assert_same_rows(
            *collect_rows_per_input(awkward.spark, model, [awkward.lines, train_df])
        )


def test_segments_are_compact_and_non_empty(sample):
    segments = collect_sorted_rows(
        models.customer_taste_segments(sample.spark, sample.folder)
    )
    pizza_counts = defaultdict(Counter)
    for row in (
        sample.lines.join(sample.names, "pizza_id")
        .dropna(subset="customer_id")
        .collect()
    ):
        pizza_counts[row.customer_id][row.pizza_id] += 1
    totals = {
        customer: counts.total()
        for customer, counts in pizza_counts.items()
        if counts.total() >= 5
    }
    assert {customer: n for customer, n, _ in segments} == totals

    pizza_ids = [row.pizza_id for row in sample.names.collect()]
    profiles = np.array(
        [
            [pizza_counts[customer][p] / n for p in pizza_ids]
            for customer, n, _ in segments
        ]
    )
    labels = np.array([row[2] for row in segments])
    assert set(labels) == set(range(5))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.85 * total_sum_of_squares


def test_recommendations_beat_popularity_baseline(sample):
    history, holdout_pairs = defaultdict(set), set()
    menu_lines_df = sample.lines.join(sample.names, "pizza_id")
    for row in menu_lines_df.dropna(subset=["customer_id", "order_time"]).collect():
        if row.order_time < START:
            history[row.customer_id].add(row.pizza_id)
        else:
            holdout_pairs.add((row.customer_id, row.pizza_id))
    customer_counts = Counter(pizza for pizzas in history.values() for pizza in pizzas)
    popular = sorted(
        (row.pizza_id for row in sample.names.collect()),
        key=lambda p: (-customer_counts[p], p),
    )
    baseline = {
        customer: [p for p in popular if p not in seen][:3]
        for customer, seen in history.items()
    }

    recommended = defaultdict(list)
    result_df = models.pizza_recommendations(sample.spark, sample.folder)
    for customer, rank, pizza in collect_sorted_rows(result_df):
        assert pizza not in history[customer] and pizza not in recommended[customer]
        recommended[customer].append(pizza)
        assert rank == len(recommended[customer])
    assert all(
        len(recommended[customer]) == len(pizzas)
        for customer, pizzas in baseline.items()
    )

    def count_hits(recommendations: dict) -> int:
        return sum(
            (customer, p) in holdout_pairs
            for customer, pizzas in recommendations.items()
            for p in pizzas
        )

    assert count_hits(recommended) >= 1.15 * count_hits(baseline)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_adjusted_ratings_match_closed_form_solution(request, dataset):
    data = request.getfixturevalue(dataset)
    rated_df = get_rated_runs(data.ratings, data.runs).join(
        aggregate_to_orders(data.lines), "order_id"
    )
    rated_df = rated_df.dropna(subset=["runner_id", "customer_id"])
    runner, customer, rating = columns(rated_df, "runner_id", "customer_id", "rating")
    runners, counts = np.unique(runner, return_counts=True)
    customers = np.unique(customer)
    bias_indices = np.searchsorted(runners, runner), len(runners) + np.searchsorted(
        customers, customer
    )
    matrix = 5 * np.eye(len(runners) + len(customers))
    rhs = np.zeros(len(matrix))
    for row_indices in bias_indices:
        np.add.at(rhs, row_indices, rating - rating.mean())
        for col_indices in bias_indices:
            np.add.at(matrix, (row_indices, col_indices), 1)
    expected = rating.mean() + np.linalg.solve(matrix, rhs)[: len(runners)]

    result = np.array(
        collect_sorted_rows(models.adjusted_runner_ratings(data.spark, data.folder))
    )
    np.testing.assert_allclose(result.T, [runners, counts, expected], rtol=0, atol=1e-9)


def test_adjusted_ratings_match_on_large_data_code_paths(awkward, monkeypatch):
    baseline_rows = collect_sorted_rows(
        models.adjusted_runner_ratings(awkward.spark, awkward.folder)
    )
    monkeypatch.setattr(fair_ratings, "SMALL_ROWS", 0)
    monkeypatch.setattr(fair_ratings, "busy_keys", lambda *args: [1])
    assert_same_rows(
        collect_sorted_rows(
            models.adjusted_runner_ratings(awkward.spark, awkward.folder)
        ),
        baseline_rows,
    )


@pytest.mark.parametrize(
    "kind",
    [durations.DurationModel, cancellations.CancellationModel, marks.RatingModel],
)
def test_save_and_load_preserves_predictions(spark, namespace, kind):
    train_df = spark.range(1, 40).selectExpr(
        *(f"id % 3 AS {name}" for name in ("runner_id", "customer_id")),
        *(f"{CUTOFF_TIME} AS {name}" for name in ("order_time", "pickup_time")),
        *(f"id AS {name}" for name in ("distance", "line_count", "wait_minutes")),
        *(f"1 + id % 5 AS {name}" for name in ("duration", "actual_rating")),
        "id % 6 = 0 AS cancelled",
    )
    model = kind.fit(train_df)
    model.save(namespace)
    assert collect_sorted_rows(
        kind.load(namespace).predict(train_df)
    ) == collect_sorted_rows(model.predict(train_df))


SCORING_MODELS = [
    models.delivery_duration_model,
    models.cancellation_risk_model,
    models.rating_model,
]


def test_no_history_yields_empty_predictions_and_zero_forecast(spark, tables):
    after_cutoff = START + timedelta(days=1)
    data = tables(
        customer_orders=[line(1, time=START)],
        runner_orders=[run(1, pickup=after_cutoff)],
        **MENU_TABLES,
    )
    taste_models = [models.pizza_recommendations, models.customer_taste_segments]
    queries = [*SCORING_MODELS, *taste_models, models.adjusted_runner_ratings]
    assert not any(
        collect_rows_per_input(spark, lambda model: model(spark, data.folder), queries)
    )
    forecast = collect_sorted_rows(models.hourly_demand_forecast(spark, data.folder))
    assert [row[1:] for row in forecast] == [(1, 0.0)] + [(0, 0.0)] * 671


def test_single_training_example_yields_finite_predictions(spark, tables):
    data = tables(
        customer_orders=[line(1)] * 5 + [line(2, customer=None, time=START)],
        runner_orders=[run(1), run(2, runner=None, pickup=START + timedelta(hours=1))],
        ratings=[(1, 5)],
        **MENU_TABLES,
    )
    queries = [
        *SCORING_MODELS,
        models.hourly_demand_forecast,
        models.customer_taste_segments,
    ]
    for rows in collect_rows_per_input(
        spark, lambda model: model(spark, data.folder), queries
    ):
        predictions = [row[-1] for row in rows]
        assert predictions and np.isfinite(predictions).all() and min(predictions) >= 0


def test_segmentation_and_recommendations_handle_large_menu(tables):
    names = [(pizza, f"Pizza {pizza}") for pizza in range(5000)]
    # Ten groups of six pizzas, with 30 customers each. Every customer orders five of their six.
    lines = [
        line(n, n, n % 10 * 500 + (n // 10 + k) % 6)
        for n in range(300)
        for k in range(5)
    ]
    data = tables(customer_orders=lines, pizza_names=names)
    segments = collect_sorted_rows(tastes.segment_customers(data.lines, data.names))
    assert [(customer, pizza_count) for customer, pizza_count, _ in segments] == [
        (n, 5) for n in range(300)
    ]
    assert all(segments[n][2] == segments[n + 60][2] for n in range(240))
    top_ranked_df = tastes.recommend_pizzas(data.lines, data.names, CUTOFF).filter(
        "place = 1"
    )
    assert collect_sorted_rows(top_ranked_df) == [
        (n, 1, n % 10 * 500 + (n // 10 + 5) % 6) for n in range(300)
    ]


def test_recommendations_account_for_weakest_item_affinity(tables):
    # Pizza 61 has the weakest co-occurrence with each of pizzas 0-60 and is less popular than 62.
    histories = [range(61)] * 9 + [range(62)] + [[62]] * 10
    lines = [
        line(n, n, pizza) for n, pizzas in enumerate(histories) for pizza in pizzas
    ]
    data = tables(
        customer_orders=lines, pizza_names=[(n, f"Pizza {n}") for n in range(63)]
    )
    recommended_df = tastes.recommend_pizzas(data.lines, data.names, CUTOFF).filter(
        "customer_id = 0"
    )
    assert collect_sorted_rows(recommended_df) == [(0, 1, 61), (0, 2, 62)]


def test_churn_risk_ranks_customers_and_is_calibrated(sample):
    scored_df = models.customer_churn_model(sample.spark, sample.folder)
    churned, risk = columns(scored_df, "churned", "risk")
    assert (
        np.sign(risk[churned == 1, None] - risk[churned == 0]).mean() + 1
    ) / 2 >= 0.8
    assert risk.mean() == pytest.approx(churned.mean(), abs=0.07)
    reference_sql = f"""
        SELECT customer_id, max(order_time) FILTER (order_time < '{CUTOFF}') AS last_order,
               NOT bool_or(order_time >= '{CUTOFF}' AND order_time < DATE '{CUTOFF}' + 28)
        FROM customer_orders WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING last_order IS NOT NULL"""
    with connect_duckdb(sample.folder) as connection:
        assert_same_rows(
            collect_sorted_rows(scored_df.drop("risk")),
            connection.sql(reference_sql).fetchall(),
        )


def test_churn_model_does_not_leak_holdout_lines(sample):
    baseline_rows, train_only_rows = collect_rows_per_input(
        sample.spark,
        lambda lines_df: churn.predict_churn(lines_df, CUTOFF).select(
            "customer_id", F.round("risk", 6)
        ),
        [sample.lines, sample.lines.filter(f"order_time < {CUTOFF_TIME}")],
    )
    assert baseline_rows == train_only_rows


def test_churn_model_scores_customers_with_short_history(tables):
    for days in (1, 100):
        data = tables(customer_orders=[line(1, time=START - timedelta(days=days))])
        ((_, _, churned, risk),) = collect_sorted_rows(
            churn.predict_churn(data.lines, CUTOFF)
        )
        assert churned and 0 <= risk <= 1


def test_topping_forecast_tracks_usage_and_beats_mean_baseline(sample):
    usage = (
        connect_duckdb(sample.folder)
        .execute(expected_sql("weekly_ingredient_usage"))
        .fetchall()
    )
    portions = {(week, topping): count for week, topping, _, count, _ in usage}
    rows = collect_sorted_rows(
        models.topping_demand_forecast(sample.spark, sample.folder)
    )
    assert len(rows) == 5 * sample.toppings.count()
    total = error = baseline_error = 0
    for week, topping, _, actual, forecast in rows:
        assert actual == (
            portions.get((week, topping), 0) if week < NEXT_WEEK else None
        )
        if actual is not None:
            prior_weeks = {
                usage_week for usage_week, _ in portions if usage_week < week
            }
            mean = sum(
                portions.get((usage_week, topping), 0) for usage_week in prior_weeks
            ) / len(prior_weeks)
            total = total + actual
            error = error + abs(actual - forecast)
            baseline_error += abs(actual - mean)
    assert error <= min(0.13 * total, baseline_error)


def test_topping_forecast_uses_only_prior_weeks(spark, tables):
    usage_rows = [
        (NEXT_WEEK - timedelta(weeks=2), 1, 10),
        (NEXT_WEEK, 1, 999),
        (NEXT_WEEK, 2, 999),
    ]
    usage_df = spark.createDataFrame(
        usage_rows, "week_start DATE, topping_id BIGINT, portions BIGINT"
    )
    result_df = purchasing.forecast_portions(
        usage_df, tables(**MENU_TABLES).toppings, NEXT_WEEK
    )
    assert collect_sorted_rows(result_df.filter("forecast_portions > 0")) == [
        (NEXT_WEEK - timedelta(weeks=1), 1, "Olive", 0, pytest.approx(10)),
        (NEXT_WEEK, 1, "Olive", None, pytest.approx(10)),
    ]
