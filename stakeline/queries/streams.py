"""Streaming queries. Each processes all available input and returns its serving table."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stakeline.functions.times import RunSchedule
from stakeline.plans import derived
from stakeline.queries.dataset import AS_OF, FIRST_BET_DAY, NOW, location, stream, table
from stakeline.queries.ingest import ASSESSED_SQL, STREAM_INGEST_BETS_SQL
from stakeline.queries.landing import LATEST_PER_BET_SQL
from stakeline.queries.nightly import VERDICT_SQL, run_times_sql
from stakeline.schemas import BETS, TableSpec
from stakeline.session import new_scratch_folder
from stakeline.sources.tables import read_table
from stakeline.streaming import monitoring, serving
from stakeline.streaming.closed_minutes import ClosedMinutes, start_watermarked_minutes
from stakeline.streaming.dedupe import start_dedupe
from stakeline.streaming.ingest import start_current_bets

HOURLY_CHECKS = RunSchedule(
    datetime.combine(FIRST_BET_DAY, AS_OF.time(), UTC), AS_OF, timedelta(hours=1)
)

_GAME_MINUTES_SQL = """
SELECT date_trunc('minute', event_ts) AS minute, game_id, count(*) AS bets,
    sum(stake_amount) AS stake, sum(payout) AS payout, avg(odds) AS avg_odds
FROM live_bets"""


def _new_target_and_state_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = new_scratch_folder(spark)
    return f"{scratch_dir}/target", f"{scratch_dir}/state"


def _read_serving_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return read_table(spark, path, spec).select(*spec.columns).drop("odds_sum")


def stream_hot_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per minute and game, including arbitrarily late rows."""
    target_path, state_path = _new_target_and_state_paths(spark)
    serving.start_hot_window(
        stream(spark, data_dir, "live_bets"), target_path, state_path
    ).awaitTermination()
    return _read_serving_table(spark, target_path, serving.GAME_MINUTES)


STREAM_HOT_WINDOW_SQL = f"{_GAME_MINUTES_SQL} GROUP BY ALL"


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final totals for closed one-minute windows, excluding late rows."""
    output_dir, state_path = _new_target_and_state_paths(spark)
    closed_minutes = ClosedMinutes.under(spark, output_dir)
    closed_minutes.start(
        location(data_dir, "live_bets"), state_path, AS_OF
    ).awaitTermination()
    closed_minutes.close(AS_OF)
    return _read_serving_table(
        spark, closed_minutes.published.path, serving.GAME_MINUTES
    )


STREAM_CLOSED_MINUTES_SQL = f"""{_GAME_MINUTES_SQL}
WHERE coalesce(load_ts, event_ts) < minute + INTERVAL 11 MINUTE
    AND minute + INTERVAL 11 MINUTE <= {NOW}
GROUP BY ALL
"""


def stream_watermarked_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute totals of on-time events for windows closed by a ten-minute watermark."""
    target_path, state_path = _new_target_and_state_paths(spark)
    bets_path = location(data_dir, "live_bets")
    quarantine_path = new_scratch_folder(spark)
    start_watermarked_minutes(
        spark, bets_path, target_path, quarantine_path, state_path, AS_OF
    ).awaitTermination()
    return _read_serving_table(spark, target_path, serving.GAME_MINUTES)


# The watermark starts at the Unix epoch, so earlier events are late even in the first micro-batch.
_TIMELY_SQL = f"""epoch(event_ts) >= 0 AND event_ts <= least(load_ts, {NOW})
    AND coalesce(load_ts, event_ts) < date_trunc('minute', event_ts) + INTERVAL 11 MINUTE"""
STREAM_WATERMARKED_MINUTES_SQL = f"""{_GAME_MINUTES_SQL}
WHERE {_TIMELY_SQL}
    AND minute + INTERVAL 11 MINUTE <= (SELECT max(event_ts) FROM live_bets WHERE {_TIMELY_SQL})
GROUP BY ALL
"""


def stream_dedupe_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bet stream by idempotency key."""
    target_path, state_path = _new_target_and_state_paths(spark)
    start_dedupe(
        stream(spark, data_dir, "live_bets"), target_path, state_path
    ).awaitTermination()
    return _read_serving_table(spark, target_path, BETS)


def stream_upsert_current_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current bets table from the landing table, then upsert the feed into it."""
    target_path, state_path = _new_target_and_state_paths(spark)
    derived.write_current_bets(table(spark, data_dir, "live_bets"), target_path)
    deliveries = stream(spark, data_dir, "bet_messages")
    start_current_bets(
        deliveries, target_path, new_scratch_folder(spark), state_path
    ).awaitTermination()
    return _read_serving_table(spark, target_path, BETS)


STREAM_UPSERT_CURRENT_BETS_SQL = f"""
FROM (FROM live_bets UNION ALL ({STREAM_INGEST_BETS_SQL})) {LATEST_PER_BET_SQL}
"""


def stream_messages_to_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw feed into hourly country totals, deduplicating by message ID."""
    target_path, state_path = _new_target_and_state_paths(spark)
    feed_path = location(data_dir, "bet_messages")
    serving.start_country_totals(
        spark, feed_path, target_path, state_path
    ).awaitTermination()
    return _read_serving_table(spark, target_path, serving.COUNTRY_HOURS).drop(
        "avg_odds"
    )


STREAM_MESSAGES_TO_COUNTRY_TOTALS_SQL = f"""
WITH {ASSESSED_SQL},
firsts AS (
    FROM assessed
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_ts, delivery_id) = 1
)
SELECT date_trunc('hour', event_ts) AS event_hour, country, count(*) AS bets,
    sum(stake_amount) AS stake, sum(payout) AS payout
FROM firsts
WHERE reason IS NULL
GROUP BY ALL
"""


def stream_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five games by stake in each six-hour window, sliding hourly."""
    target_path, state_path = _new_target_and_state_paths(spark)
    bets = stream(spark, data_dir, "live_bets")
    serving.start_top_games(
        bets, target_path, new_scratch_folder(spark), state_path
    ).awaitTermination()
    return _read_serving_table(spark, target_path, serving.GAME_RANKINGS)


STREAM_TOP_GAMES_SQL = """
WITH windowed AS (
    SELECT *, date_trunc('hour', event_ts) + to_hours(unnest(range(1, 7))) AS window_end
    FROM live_bets
)
SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY sum(stake_amount) DESC, game_id)::INT
        AS place,
    game_id, count(*) AS bets, sum(stake_amount) AS stake, avg(odds) AS avg_odds
FROM windowed
GROUP BY window_end, game_id
QUALIFY place <= 5
"""


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute delivery counts, reject counts and latency for the feed."""
    target_path, state_path = _new_target_and_state_paths(spark)
    deliveries = stream(spark, data_dir, "bet_messages")
    monitoring.start_feed_health(deliveries, target_path, state_path).awaitTermination()
    return _read_serving_table(spark, target_path, monitoring.FEED_HEALTH)


STREAM_INGEST_HEALTH_SQL = f"""
WITH {ASSESSED_SQL}
SELECT date_trunc('minute', received_ts) AS minute, count(*) AS deliveries,
    count(*) - count(reason) AS accepted, count(reason) AS rejected,
    rejected / deliveries AS reject_rate,
    count(*) FILTER (received_ts > publish_ts + INTERVAL 20 SECOND) AS overdue,
    max(epoch_us(received_ts) - epoch_us(publish_ts)) AS max_wait_micros
FROM assessed
GROUP BY minute
"""


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the freshness and null-key checks for every hour, including hours with no events."""
    target_path, state_path = _new_target_and_state_paths(spark)
    bets = stream(spark, data_dir, "live_bets")
    monitoring.start_quality_monitor(
        bets, target_path, state_path, HOURLY_CHECKS
    ).awaitTermination()
    return _read_serving_table(spark, target_path, monitoring.CHECK_LOG)


STREAM_DQ_MONITOR_SQL = f"""
SELECT run_ts AS ts, count(event_ts) AS recent_rows,
    count(event_ts) FILTER (bet_id IS NULL OR user_id IS NULL) AS null_key_rows, {VERDICT_SQL}
FROM {run_times_sql(HOURLY_CHECKS)}
LEFT JOIN live_bets ON event_ts >= run_ts - INTERVAL 2 HOUR AND event_ts < run_ts
GROUP BY run_ts
"""
