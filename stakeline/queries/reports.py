"""Queries for operational reports and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import reports
from stakeline.queries.dataset import AS_OF, NOW, table
from stakeline.queries.landing import CURRENT_BETS_SQL


def hot_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live totals per minute and game for the last ten minutes."""
    return reports.hot_window(table(spark, data_dir, "live_bets"), AS_OF)


HOT_WINDOW_SQL = f"""
SELECT date_trunc('minute', event_ts) AS minute, game_id, count(*) AS bets,
    sum(stake_amount) AS stake, sum(payout) AS payout, avg(odds) AS avg_odds
FROM live_bets
WHERE event_ts >= {NOW} - INTERVAL 10 MINUTE
GROUP BY ALL
ORDER BY minute DESC, bets DESC
"""


def verification_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per minute and game for the last fifteen minutes to verify ingestion."""
    return reports.verification_window(table(spark, data_dir, "live_bets"), AS_OF)


VERIFICATION_WINDOW_SQL = f"""
SELECT date_trunc('minute', event_ts) AS minute, game_id, count(*) AS bets,
    sum(stake_amount) AS stake, sum(payout) AS payout
FROM live_bets
WHERE event_ts >= {NOW} - INTERVAL 15 MINUTE
GROUP BY ALL
ORDER BY minute DESC, bets DESC
"""


def country_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bet count and total stake per country for the last 24 hours."""
    return reports.by_country(table(spark, data_dir, "live_bets"), AS_OF)


COUNTRY_BREAKDOWN_SQL = f"""
SELECT country, count(*) AS bets, sum(stake_amount) AS stake
FROM live_bets
WHERE event_ts >= {NOW} - INTERVAL 24 HOUR
GROUP BY ALL
ORDER BY stake DESC
"""


def recent_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five games by total stake in the last six hours."""
    return reports.top_games(table(spark, data_dir, "live_bets"), AS_OF)


RECENT_FACTS_SQL = f"""
SELECT game_id, row_number() OVER (ORDER BY sum(stake_amount) DESC, game_id)::INT AS place,
    count(*) AS bets, sum(stake_amount) AS stake, avg(odds) AS avg_odds
FROM live_bets
WHERE event_ts >= {NOW} - INTERVAL 6 HOUR
GROUP BY game_id
QUALIFY place <= 5
"""


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bet count and total stake per minute over the full history."""
    return reports.minute_series(table(spark, data_dir, "live_bets"))


MINUTE_SERIES_SQL = """
SELECT date_trunc('minute', event_ts) AS minute, count(*) AS bets, sum(stake_amount) AS stake
FROM live_bets
GROUP BY ALL
ORDER BY minute
"""


def open_exposure_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stake and expected payout of open bets per game for risk reporting."""
    return reports.open_exposure(table(spark, data_dir, "live_bets"))


OPEN_EXPOSURE_BY_GAME_SQL = f"""
SELECT game_id, count(*) AS open_bets, count(DISTINCT user_id) AS users,
    sum(stake_amount) AS open_stake, sum(payout) AS open_payout, max(payout) AS largest_payout
FROM ({CURRENT_BETS_SQL})
WHERE status = 'placed'
GROUP BY ALL
"""
