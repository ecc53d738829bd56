"""Prediction and clustering queries.

Predictive models are trained on data before ``cutoff`` and score data on or after it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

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
from ovenroute.operators.ingredients import weekly_ingredient_usage

CUTOFF = date(2022, 3, 1)
NEXT_WEEK = date(2022, 4, 1)


def delivery_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the duration of each delivery in minutes."""
    return durations.predict_durations(Dataset(spark, data_dir).brief_runs, cutoff)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order."""
    data = Dataset(spark, data_dir)
    return cancellations.predict_cancellations(data.lines, data.brief_runs, cutoff)


def rating_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the rating of each delivery, including unrated deliveries."""
    data = Dataset(spark, data_dir)
    return marks.predict_ratings(data.lines, data.brief_runs, data.ratings, cutoff)


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast hourly pizza demand over a four-week horizon."""
    return demand.forecast_hourly_demand(Dataset(spark, data_dir).lines, cutoff)


def pizza_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """For each customer, recommend three pizzas they have not ordered before."""
    data = Dataset(spark, data_dir)
    return tastes.recommend_pizzas(data.lines, data.names, cutoff)


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of churn (no orders for four weeks)."""
    return churn.predict_churn(Dataset(spark, data_dir).lines, cutoff)


def topping_demand_forecast(
    spark: SparkSession, data_dir: str, next_week: date = NEXT_WEEK
) -> DataFrame:
    """Forecast next week's portions per topping, with a backtest on the previous four weeks."""
    data = Dataset(spark, data_dir)
    usage = weekly_ingredient_usage(
        data.lines, data.runs, data.recipes, data.toppings, next_week
    )
    return purchasing.forecast_portions(usage, data.toppings, next_week)


def customer_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments based on the pizzas they order."""
    data = Dataset(spark, data_dir)
    return tastes.segment_customers(data.lines, data.names)


def adjusted_runner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's rating, adjusted for customer rating bias."""
    data = Dataset(spark, data_dir)
    return fair_ratings.adjusted_runner_ratings(
        data.lines, data.brief_runs, data.ratings
    )
