"""Nightly snapshot, data quality and alert jobs, and their historical replays."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stakeline.functions.times import RunSchedule
from stakeline.operators import alerts, quality, snapshots
from stakeline.plans import full_run, nightly
from stakeline.queries.backfill import BACKFILL_LOAD_SQL, restore_backfill
from stakeline.queries.dataset import (
    AS_OF,
    FIRST_BET_DAY,
    FIRST_LOG_DAY,
    NOW,
    location,
    table,
    create_working_copy,
)
from stakeline.queries.ingest import STREAM_INGEST_BETS_SQL
from stakeline.schemas import BET_COLUMNS
from stakeline.session import new_scratch_folder

_DAY = timedelta(days=1)
SNAPSHOT_RUNS = RunSchedule.daily(
    FIRST_BET_DAY + _DAY, AS_OF.date(), snapshots.SNAPSHOT_TIME
)
ALERT_RUNS = RunSchedule.daily(FIRST_LOG_DAY, AS_OF.date(), alerts.ALERT_TIME)


def run_times_sql(schedule: RunSchedule) -> str:
    """Return a SQL table expression with one ``run_ts`` row per scheduled run."""
    return f"""generate_series(TIMESTAMPTZ '{schedule.first}', TIMESTAMPTZ '{schedule.last}',
        to_seconds({schedule.step.total_seconds()})) runs(run_ts)"""


VERDICT_SQL = """if(recent_rows = 0 OR null_key_rows > 0, 'WARN', 'OK') AS status,
    if(recent_rows = 0, ['no_recent_data'], []) || if(null_key_rows > 0, ['null_keys'], [])
        AS findings"""

_MESSAGE_SQL = """if(status = 'OK', NULL,
    '*DQ WARNING*: status=' || coalesce(status, 'None') || ', findings=[' || coalesce(
        array_to_string([coalesce('''' || f || '''', 'None') FOR f IN findings], ', '), '') || ']'
    ) AS message"""

IN_SNAPSHOT_SQL = (
    "coalesce(load_ts, event_ts) <= run_ts AND event_ts >= run_ts - INTERVAL 24 HOUR"
)


def _dq_checks_sql(bets_table: str) -> str:
    return f"""
SELECT {NOW} AS ts, {VERDICT_SQL}, *
FROM (
    SELECT count(*) FILTER (event_ts >= {NOW} - INTERVAL 2 HOUR) AS recent_rows,
        count(*) FILTER (bet_id IS NULL OR user_id IS NULL) AS null_key_rows,
        count(*) FILTER (event_ts >= {NOW} - INTERVAL 24 HOUR) AS snapshot_rows,
        coalesce(sum(stake_amount) FILTER (event_ts >= {NOW} - INTERVAL 24 HOUR), 0)
            AS snapshot_stake
    FROM {bets_table})
"""


def _alert_sql(log_table: str) -> str:
    return f"""
SELECT * REPLACE (coalesce(findings, []) AS findings)
FROM (
    SELECT ts, status, findings, {_MESSAGE_SQL}
    FROM {log_table}
    WHERE ts >= TIMESTAMPTZ '{ALERT_RUNS.last}' - INTERVAL 24 HOUR
    ORDER BY ts DESC, message
    LIMIT 1)
WHERE message IS NOT NULL
"""


def daily_snapshot_and_dq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly snapshot and data quality checks; return the new log entry and metrics."""
    dq_log = create_working_copy(spark, data_dir, "dq_log")
    landing_path = location(data_dir, "live_bets")
    return nightly.snapshot_and_check(
        spark, landing_path, new_scratch_folder(spark), dq_log.path, AS_OF
    )


DAILY_SNAPSHOT_AND_DQ_SQL = _dq_checks_sql("live_bets")


def dq_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and return the nightly alert if the latest data quality result requires one."""
    scratch_dir = new_scratch_folder(spark)
    log_path = location(data_dir, "dq_log")
    return nightly.raise_alert(
        spark, log_path, ALERT_RUNS.last, f"{scratch_dir}/chat", f"{scratch_dir}/cards"
    )


DQ_ALERT_SQL = _alert_sql("dq_log")


def daily_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table after the previous nightly run, the current run and its retry."""
    bets = table(spark, data_dir, "live_bets")
    target_path = new_scratch_folder(spark)
    nightly.take_snapshot(
        snapshots.get_bets_as_of(bets, AS_OF - _DAY), target_path, AS_OF - _DAY
    )
    nightly.take_snapshot(bets, target_path, AS_OF)
    snapshot_table = nightly.take_snapshot(bets, target_path, AS_OF)
    return snapshot_table.read().select("snapshot_ts", "snapshot_date", *BET_COLUMNS)


DAILY_SNAPSHOT_ROWS_SQL = f"""
SELECT run_ts AS snapshot_ts, run_ts::DATE AS snapshot_date, live_bets.*
FROM {run_times_sql(RunSchedule(AS_OF - _DAY, AS_OF))}
JOIN live_bets ON event_ts >= run_ts - INTERVAL 24 HOUR
WHERE run_ts = {NOW} OR coalesce(load_ts, event_ts) <= run_ts
"""


def snapshot_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all nightly snapshots and return a summary of each."""
    bets = table(spark, data_dir, "live_bets")
    snapshot_table = nightly.rebuild_snapshots(
        bets, new_scratch_folder(spark), SNAPSHOT_RUNS
    )
    return snapshots.describe_snapshots(snapshot_table.read(), SNAPSHOT_RUNS)


SNAPSHOT_CATCH_UP_SQL = f"""
SELECT run_ts AS snapshot_ts, count(event_ts) AS snapshot_rows, count(DISTINCT game_id) AS games,
    coalesce(sum(stake_amount), 0) AS stake
FROM {run_times_sql(SNAPSHOT_RUNS)} LEFT JOIN live_bets ON {IN_SNAPSHOT_SQL}
GROUP BY ALL
"""


def snapshot_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving bets that missed every nightly snapshot."""
    return snapshots.find_missed_rows(
        table(spark, data_dir, "live_bets"), SNAPSHOT_RUNS
    )


SNAPSHOT_MISSED_ROWS_SQL = f"""
WITH nights AS (FROM {run_times_sql(SNAPSHOT_RUNS)})
SELECT *,
    (SELECT min(run_ts) FROM nights WHERE run_ts >= coalesce(load_ts, event_ts)) AS first_run_ts
FROM live_bets
WHERE coalesce(load_ts, event_ts) <= {NOW} AND NOT EXISTS (FROM nights WHERE {IN_SNAPSHOT_SQL})
"""


def dq_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the data quality checks as of each past nightly run."""
    return quality.replay_checks(table(spark, data_dir, "live_bets"), SNAPSHOT_RUNS)


DQ_HISTORY_REPLAY_SQL = f"""
SELECT run_ts AS ts, count(*) FILTER (event_ts >= run_ts - INTERVAL 2 HOUR) AS recent_rows,
    count(event_ts) FILTER (bet_id IS NULL OR user_id IS NULL) AS null_key_rows, {VERDICT_SQL}
FROM {run_times_sql(SNAPSHOT_RUNS)} LEFT JOIN live_bets ON coalesce(load_ts, event_ts) <= run_ts
GROUP BY run_ts
"""


def dq_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert job and return each run's outcome: ``alert``, ``quiet`` or ``no_result``."""
    return alerts.replay_alerts(table(spark, data_dir, "dq_log"), ALERT_RUNS)


DQ_ALERT_HISTORY_SQL = f"""
SELECT run_ts, ts AS log_ts,
    CASE WHEN ts IS NULL THEN 'no_result' WHEN status = 'OK' THEN 'quiet'
        ELSE 'alert' END AS outcome,
    message
FROM {run_times_sql(ALERT_RUNS)}
LEFT JOIN (SELECT *, {_MESSAGE_SQL} FROM dq_log) ON ts BETWEEN run_ts - INTERVAL 24 HOUR AND run_ts
QUALIFY row_number() OVER (PARTITION BY run_ts ORDER BY ts DESC, message) = 1
"""


def dq_schema_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily violations of the schema's documented value constraints."""
    return quality.count_schema_violations(table(spark, data_dir, "live_bets"))


DQ_SCHEMA_RULES_SQL = " UNION ALL ".join(
    f"""SELECT event_ts::DATE AS event_date, '{rule}' AS rule, count({column}) AS checked,
        count({column}) FILTER ({violation_sql}) AS failed FROM live_bets GROUP BY ALL"""
    for rule, column, violation_sql in [
        ("country_format", "country", "NOT regexp_full_match(country, '[A-Z]{2}')"),
        ("channel_domain", "channel", "channel NOT IN ('web', 'mobile', 'retail')"),
        ("status_domain", "status", "status NOT IN ('placed', 'settled', 'void')"),
        ("odds_range", "odds", "odds < 1 OR NOT isfinite(odds)"),
        (
            "payout_product",
            "payout",
            "NOT isfinite(odds) OR round(abs(payout - stake_amount * odds), 9) > 0.005",
        ),
    ]
)


def freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours with no events, overall and per country."""
    return quality.find_event_gaps(table(spark, data_dir, "live_bets"), AS_OF)


FRESHNESS_GAPS_SQL = f"""
WITH series AS (
    SELECT 'all' AS scope, NULL AS country, event_ts FROM live_bets
    UNION
    SELECT 'country', country, event_ts FROM live_bets WHERE country IS NOT NULL
)
SELECT scope, country, event_ts AS gap_start,
    lead(event_ts, 1, {NOW}) OVER (PARTITION BY scope, country ORDER BY event_ts) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM series
WHERE event_ts <= {NOW}
QUALIFY gap_end > gap_start + INTERVAL 2 HOUR
"""


def ingest_to_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on top of the existing bets and summarize each stage's output."""
    locations = full_run.Locations.under(new_scratch_folder(spark))
    backfill_dir = new_scratch_folder(spark)
    create_working_copy(spark, data_dir, "live_bets", locations.landing)
    create_working_copy(spark, data_dir, "dq_log", locations.quality_log)
    patterns = restore_backfill(spark, data_dir, backfill_dir)
    return full_run.run_all(
        spark,
        location(data_dir, "bet_messages"),
        backfill_dir,
        locations,
        AS_OF,
        patterns,
    )


INGEST_TO_ALERT_RUN_SQL = f"""
WITH streamed AS ({STREAM_INGEST_BETS_SQL}),
backfilled AS ({BACKFILL_LOAD_SQL}),
landing AS (FROM live_bets UNION ALL FROM streamed UNION ALL FROM backfilled),
checked AS ({_dq_checks_sql("landing")}),
extended_log AS (FROM dq_log UNION ALL SELECT ts, status, findings FROM checked)
SELECT ts, (SELECT count(*) FROM streamed) AS streamed_rows,
    (SELECT count(*) FROM bet_messages) - (SELECT count(*) FROM streamed) AS rejected_rows,
    (SELECT count(*) FROM backfilled) AS backfilled_rows,
    (SELECT count(*) FROM landing) AS landing_rows,
    snapshot_rows, status, findings,
    (SELECT message FROM ({_alert_sql("extended_log")})) AS message
FROM checked
"""
