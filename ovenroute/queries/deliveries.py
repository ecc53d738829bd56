"""Kitchen, delivery and courier reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ovenroute.dataset import Dataset
from ovenroute.functions.times import WEEK_ANCHOR
from ovenroute.operators import (
    couriers,
    deliveries,
    kitchen,
    ratings,
    shifts,
    sketches,
    territories,
)
from ovenroute.operators.cleaning import clean_runs


def order_prep_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pizza count and minutes to pickup for each order."""
    data = Dataset(spark, data_dir)
    return kitchen.order_prep_time(data.lines, data.runs)


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average minutes to pickup by order size."""
    data = Dataset(spark, data_dir)
    return kitchen.prep_time_by_size(data.lines, data.runs)


def prep_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of minutes to pickup on order size."""
    data = Dataset(spark, data_dir)
    return kitchen.prep_time_regression(data.lines, data.runs)


def kitchen_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of orders awaiting pickup in each hour."""
    data = Dataset(spark, data_dir)
    return kitchen.kitchen_backlog(data.lines, data.runs)


def runner_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average minutes from order to pickup per courier."""
    data = Dataset(spark, data_dir)
    return deliveries.runner_pickup_time(data.lines, data.runs)


def customer_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delivery distance in kilometres per customer."""
    data = Dataset(spark, data_dir)
    return deliveries.customer_avg_distance(data.lines, data.runs)


def delivery_time_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the maximum and minimum delivery durations."""
    return deliveries.delivery_time_spread(Dataset(spark, data_dir).run_records)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each delivery with a recorded duration."""
    return deliveries.delivery_speed(Dataset(spark, data_dir).runs)


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose speed is an outlier for their courier."""
    return deliveries.speed_outliers(Dataset(spark, data_dir).runs)


def cancellations_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by reason and identify the party named in each reason."""
    cancelled = (
        Dataset(spark, data_dir).raw("runner_orders").filter("cancellation <> ''")
    )
    return deliveries.cancellations_by_party(clean_runs(cancelled))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery duration quantiles by hour of day."""
    return sketches.approx_duration_quantiles(Dataset(spark, data_dir).brief_runs)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rated delivery with its customer, courier, times, speed and order size."""
    data = Dataset(spark, data_dir)
    return ratings.delivery_report(data.lines, data.brief_runs, data.ratings)


def rating_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating by minutes from order to delivery."""
    data = Dataset(spark, data_dir)
    return ratings.rating_by_wait(data.lines, data.brief_runs, data.ratings)


def weekly_signups(
    spark: SparkSession, data_dir: str, anchor: date = WEEK_ANCHOR
) -> DataFrame:
    """Count courier registrations per week."""
    return couriers.weekly_signups(Dataset(spark, data_dir).runners, anchor)


def runner_activation(
    spark: SparkSession, data_dir: str, anchor: date = WEEK_ANCHOR
) -> DataFrame:
    """Report courier activations and time to first run for each weekly signup cohort."""
    data = Dataset(spark, data_dir)
    return couriers.runner_activation(data.runners, data.run_records, anchor)


def runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each courier's runs that were not cancelled."""
    return couriers.runner_success_rate(Dataset(spark, data_dir).brief_runs)


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise activity and ratings for every registered courier."""
    data = Dataset(spark, data_dir)
    return couriers.runner_scorecard(data.runners, data.brief_runs, data.ratings)


def runner_overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivery, count the overlapping deliveries by the same courier."""
    return couriers.runner_overlapping_deliveries(Dataset(spark, data_dir).runs)


def delivery_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group couriers into connected components linked by shared regular customers."""
    data = Dataset(spark, data_dir)
    return territories.delivery_territories(data.lines, data.runs)


def runner_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery speed trend for each courier."""
    return couriers.runner_speed_trend(Dataset(spark, data_dir).brief_runs)


def runner_shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise shift count and duration per courier."""
    return shifts.runner_shift_summary(Dataset(spark, data_dir).runs)
