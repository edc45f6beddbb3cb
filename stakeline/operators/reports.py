"""Operational reports over landed bets. Duplicates and all statuses are included unless noted."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions.times import filter_recent
from stakeline.operators.dedupe import latest_per_bet
from stakeline.operators.relational import SortOrder, top_rows
from stakeline.operators.totals import event_period, totals_by

HOT_WINDOW = timedelta(minutes=10)
VERIFICATION_WINDOW = timedelta(minutes=15)
COUNTRY_WINDOW = timedelta(days=1)
FACTS_WINDOW = timedelta(hours=6)
FACT_GAMES = 5


def hot_window(
    bets: DataFrame, now: datetime | None = None, lookback: timedelta = HOT_WINDOW
) -> DataFrame:
    """Aggregate recent bet count, stake, payout and average odds by minute and game.

    Results are sorted by minute, then bet count, both descending.
    """
    minute_totals = totals_by(
        filter_recent(bets, lookback, now), event_period("minute", "minute"), "game_id"
    )
    return minute_totals.drop("odds_sum").orderBy(F.desc("minute"), F.desc("bets"))


def verification_window(
    bets: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = VERIFICATION_WINDOW,
) -> DataFrame:
    """Return the ``hot_window`` report without odds, to verify ingestion after startup."""
    return hot_window(bets, now, lookback).drop("avg_odds")


def by_country(
    bets: DataFrame, now: datetime | None = None, lookback: timedelta = COUNTRY_WINDOW
) -> DataFrame:
    """Aggregate recent bet count and stake by raw country value, highest stake first."""
    country_totals = totals_by(filter_recent(bets, lookback, now), "country")
    return country_totals.select("country", "bets", "stake").orderBy(F.desc("stake"))


def aggregate_recent_games(
    bets: DataFrame, now: datetime | None = None, lookback: timedelta = FACTS_WINDOW
) -> DataFrame:
    """Aggregate recent bet count, stake and average odds by game."""
    game_totals = totals_by(filter_recent(bets, lookback, now), "game_id")
    return game_totals.select("game_id", "bets", "stake", "avg_odds")


def highest_stake_first() -> SortOrder:
    """Return the sort order for all game rankings: stake descending, then ``game_id`` ascending."""
    return F.desc("stake"), "game_id"


def top_games(
    bets: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = FACTS_WINDOW,
    k: int = FACT_GAMES,
) -> DataFrame:
    """Return the top ``k`` games by recent stake, used as facts when generating answers."""
    ranked_games = top_rows(
        aggregate_recent_games(bets, now, lookback), highest_stake_first(), k
    )
    return ranked_games.select("game_id", "place", "bets", "stake", "avg_odds")


def minute_series(bets: DataFrame) -> DataFrame:
    """Aggregate bet count and stake by minute, in chronological order."""
    minute_totals = totals_by(bets, event_period("minute", "minute"))
    return minute_totals.select("minute", "bets", "stake").orderBy("minute")


def open_exposure(bets: DataFrame) -> DataFrame:
    """Aggregate stake and expected payout by game for bets whose latest status is 'placed'."""
    open_bets = latest_per_bet(bets).where("status = 'placed'")
    return open_bets.groupBy("game_id").agg(
        F.count("*").alias("open_bets"),
        F.count_distinct("user_id").alias("users"),
        F.sum("stake_amount").alias("open_stake"),
        F.sum("payout").alias("open_payout"),
        F.max("payout").alias("largest_payout"),
    )
