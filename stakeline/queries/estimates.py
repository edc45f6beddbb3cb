"""Approximate aggregations computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import sketches
from stakeline.plans import derived
from stakeline.queries.dataset import table
from stakeline.session import new_scratch_folder


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per country by day, week and month from stored daily sketches."""
    daily_sketches = derived.write_user_sketches(
        table(spark, data_dir, "live_bets"), new_scratch_folder(spark)
    )
    return sketches.active_users(daily_sketches.read())


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of stakes per sport and channel."""
    return sketches.estimate_stake_quantiles(table(spark, data_dir, "live_bets"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag per day."""
    return sketches.estimate_ingest_lag(table(spark, data_dir, "live_bets"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the games and users that account for at least 1% of traffic."""
    return sketches.find_hot_keys(table(spark, data_dir, "live_bets"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings and distinct values in each column of the landing table."""
    return sketches.column_profile(table(spark, data_dir, "live_bets"))
