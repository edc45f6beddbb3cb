"""Bet totals that can be re-aggregated across time buckets, incremental loads and micro-batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.schemas import MONEY

# Averages are not additive, so ``odds_sum`` is kept to recompute ``avg_odds`` on rollup.
TOTALS = {
    "bets": "bigint",
    "stake": MONEY,
    "payout": MONEY,
    "odds_sum": "double",
    "avg_odds": "double",
}
TOTALLED_COLUMNS = ("stake_amount", "payout", "odds")


def totals_by(bets: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate bets into ``TOTALS`` by ``keys``. Input columns of unused totals are pruned."""
    return bets.groupBy(*keys).agg(
        F.count("*").alias("bets"),
        F.sum("stake_amount").alias("stake"),
        F.sum("payout").alias("payout"),
        F.sum("odds").alias("odds_sum"),
        (F.sum("odds") / F.count("*")).alias("avg_odds"),
    )


def add_up(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up partial ``TOTALS`` into one row per group."""
    return totals.groupBy(*keys).agg(
        F.sum("bets").alias("bets"),
        F.sum("stake").alias("stake"),
        F.sum("payout").alias("payout"),
        F.sum("odds_sum").alias("odds_sum"),
        (F.sum("odds_sum") / F.sum("bets")).alias("avg_odds"),
    )


def event_period(unit: str, alias: str) -> Column:
    """Truncate ``event_ts`` to a calendar ``unit``, such as minute or hour, named ``alias``."""
    return F.date_trunc(unit, "event_ts").alias(alias)
