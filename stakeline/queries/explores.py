"""Semantic layer queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.operators import reports, saved_explores, semantic
from stakeline.operators.semantic import MEASURES, Explore, explore
from stakeline.queries.dataset import AS_OF, NOW, table
from stakeline.queries.reports import RECENT_FACTS_SQL

_MEASURES_SQL = """count(*) AS bets_count, sum(stake_amount) AS total_stake,
    sum(payout) AS total_payout, avg(odds) AS avg_odds"""


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four measures over the whole table."""
    return explore(table(spark, data_dir, "live_bets"), Explore())


SCORECARD_SQL = f"SELECT {_MEASURES_SQL} FROM live_bets"


def game_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four measures per game and country."""
    return explore(table(spark, data_dir, "live_bets"), Explore(["game_id", "country"]))


GAME_COUNTRY_TABLE_SQL = (
    f"SELECT game_id, country, {_MEASURES_SQL} FROM live_bets GROUP BY ALL"
)


def explore_sport_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four measures per sport and status."""
    return explore(table(spark, data_dir, "live_bets"), Explore(["sport", "status"]))


EXPLORE_SPORT_STATUS_SQL = (
    f"SELECT sport, status, {_MEASURES_SQL} FROM live_bets GROUP BY ALL"
)


def explore_channel_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel trends by hour, day, week and month."""
    return semantic.calendar_trends(table(spark, data_dir, "live_bets"), "channel")


EXPLORE_CHANNEL_PERIODS_SQL = " UNION ALL ".join(
    f"""SELECT '{time_frame}' AS time_frame, date_trunc('{unit}', event_ts) AS period, channel,
        {_MEASURES_SQL} FROM live_bets GROUP BY ALL"""
    for time_frame, unit in {
        "hour": "hour",
        "date": "day",
        "week": "week",
        "month": "month",
    }.items()
)


def explore_user_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly measures per user for marketing."""
    monthly = explore(
        table(spark, data_dir, "live_bets"), Explore(["user_id"], time_frame="month")
    )
    return monthly.selectExpr("user_id", "to_date(period) AS month_start", *MEASURES)


EXPLORE_USER_MONTHS_SQL = f"""
SELECT user_id, date_trunc('month', event_ts)::DATE AS month_start, {_MEASURES_SQL}
FROM live_bets
GROUP BY ALL
"""


def explore_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by total stake on placed bets in the last seven days."""
    request = Explore(
        ["user_id"], filters={"status": ["placed"]}, since=AS_OF - timedelta(days=7)
    )
    bets_with_user = table(spark, data_dir, "live_bets").where("user_id IS NOT NULL")
    top_users = explore(bets_with_user, request, order=["total_stake:desc"], limit=100)
    return top_users.select("user_id", "place", *MEASURES)


EXPLORE_TOP_USERS_SQL = f"""
SELECT user_id, row_number() OVER (ORDER BY sum(stake_amount) DESC, user_id)::INT AS place,
    {_MEASURES_SQL}
FROM live_bets
WHERE event_ts >= {NOW} - INTERVAL 168 HOUR AND user_id IS NOT NULL AND status = 'placed'
GROUP BY user_id
QUALIFY place <= 100
"""


def explore_bet_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bets on the top game of the last six hours."""
    bets = table(spark, data_dir, "live_bets")
    top_game_id = reports.top_games(bets, AS_OF, k=1).select("game_id").scalar()
    columns = [
        "bet_id",
        "user_id",
        "game_id",
        "status",
        "stake_amount",
        "odds",
        "payout",
    ]
    return semantic.drill_down(bets.where(F.col("game_id") == top_game_id), columns)


EXPLORE_BET_DETAIL_SQL = f"""
SELECT event_ts AS event_raw, date_trunc('second', event_ts) AS event_time,
    date_trunc('hour', event_ts) AS event_hour, event_ts::DATE AS event_date,
    date_trunc('week', event_ts)::DATE AS event_week,
    date_trunc('month', event_ts)::DATE AS event_month,
    bet_id, user_id, game_id, status, stake_amount, odds, payout
FROM live_bets
WHERE game_id = (SELECT game_id FROM ({RECENT_FACTS_SQL}) WHERE place = 1)
"""

_FILTER_DIMENSIONS = ("game_id", "sport", "country", "channel", "status")


def explore_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dimension values that populate dashboard filters."""
    return semantic.filter_values(
        table(spark, data_dir, "live_bets"), _FILTER_DIMENSIONS
    )


EXPLORE_FILTER_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension_name, {name} AS dimension_value, count(*) AS bets_count,
        max(event_ts) AS last_event_ts FROM live_bets WHERE {name} IS NOT NULL GROUP BY ALL"""
    for name in _FILTER_DIMENSIONS
)


def run_saved_explores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved explores and return their rows. Invalid explores are logged and skipped."""
    definitions = table(spark, data_dir, "saved_explores")
    return saved_explores.run_saved(table(spark, data_dir, "live_bets"), definitions)


_PASSES_FILTERS_SQL = " AND ".join(
    f"""(NOT list_contains(filtered, '{name}')
        OR list_contains([f.wanted FOR f IN filters IF f.dimension_name = '{name}'], b.{name}))"""
    for name in semantic.DIMENSIONS
)
_ASKED_DIMENSIONS_SQL = ", ".join(
    f"if(list_contains(dimensions, '{name}'), b.{name}, NULL) AS {name}"
    for name in semantic.DIMENSIONS
)


def saved_explores_sql(bets: str) -> str:
    """Build SQL that runs all valid saved explores over the ``bets`` table or subquery."""
    return f"""
WITH listed AS (
    SELECT explore_id, time_frame, since_ts, filters, coalesce(dimension_names, []) AS dimensions,
        coalesce(measure_names, []) AS measures,
        [f.dimension_name FOR f IN coalesce(filters, [])] AS filtered
    FROM saved_explores
), valid AS (
    FROM listed
    WHERE coalesce(time_frame, 'raw') IN ('raw', 'time', 'hour', 'date', 'week', 'month')
        AND [n FOR n IN dimensions || filtered IF n IS NULL OR n NOT IN {semantic.DIMENSIONS}] = []
        AND [n FOR n IN measures IF n IS NULL OR n NOT IN {tuple(MEASURES)}] = []
), matched AS (
    SELECT explore_id, measures, event_ts, stake_amount, payout, odds, {_ASKED_DIMENSIONS_SQL},
        CASE time_frame WHEN 'raw' THEN event_ts WHEN 'time' THEN date_trunc('second', event_ts)
            WHEN 'date' THEN date_trunc('day', event_ts)
            ELSE date_trunc(time_frame, event_ts) END AS period
    FROM valid LEFT JOIN {bets} b
        ON (since_ts IS NULL OR event_ts >= since_ts) AND {_PASSES_FILTERS_SQL}
    WHERE event_ts IS NOT NULL OR (time_frame IS NULL AND dimensions = [])
)
SELECT explore_id, period, {", ".join(semantic.DIMENSIONS)},
    if('bets_count' IN any_value(measures), count(event_ts), NULL) AS bets_count,
    if('total_stake' IN any_value(measures), sum(stake_amount), NULL) AS total_stake,
    if('total_payout' IN any_value(measures), sum(payout), NULL) AS total_payout,
    if('avg_odds' IN any_value(measures), avg(odds), NULL) AS avg_odds
FROM matched
GROUP BY ALL
"""


RUN_SAVED_EXPLORES_SQL = saved_explores_sql("live_bets")


def explore_order_and_limit(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` rows of each saved explore, ranked by its first measure."""
    definitions = table(spark, data_dir, "saved_explores")
    return saved_explores.run_saved(
        table(spark, data_dir, "live_bets"), definitions, limit
    )


EXPLORE_ORDER_AND_LIMIT_SQL = f"""
SELECT explore_id, row_number() OVER (
    PARTITION BY explore_id
    ORDER BY CASE measure_names[1] WHEN 'bets_count' THEN bets_count
            WHEN 'total_stake' THEN total_stake WHEN 'total_payout' THEN total_payout END DESC,
        CASE measure_names[1] WHEN 'avg_odds' THEN round(avg_odds, 6) END DESC,
        period, {", ".join(semantic.DIMENSIONS)})::INT AS place,
    answered.* EXCLUDE (explore_id)
FROM ({RUN_SAVED_EXPLORES_SQL}) answered JOIN saved_explores USING (explore_id)
QUALIFY place <= 20
"""
