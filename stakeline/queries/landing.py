"""Landing table maintenance, deduplication and the impact of duplicates on metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.operators import dedupe, semantic
from stakeline.plans import derived, landing
from stakeline.queries.dataset import AS_OF, table, create_working_copy
from stakeline.schemas import BET_COLUMNS
from stakeline.session import new_scratch_folder
from stakeline.sources.tables import IdempotencyKey


def landing_table_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite bets by event date, clustered by game and user, and summarize each partition."""
    bets = table(spark, data_dir, "live_bets")
    return landing.describe_days(
        landing.rewrite_into_layout(bets, new_scratch_folder(spark)).read()
    )


def dedupe_by_ingest_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bets by idempotency key (``ingest_id``)."""
    deduped_table = derived.write_deduplicated(
        table(spark, data_dir, "live_bets"), new_scratch_folder(spark)
    )
    return deduped_table.read().select(*BET_COLUMNS)


FIRST_LANDED_SQL = """
QUALIFY ingest_id IS NULL OR row_number() OVER (
    PARTITION BY ingest_id
    ORDER BY load_ts, event_ts, bet_id, user_id, game_id, sport, country, channel, stake_amount,
        odds, payout, status) = 1
"""
DEDUPE_BY_INGEST_ID_SQL = f"FROM live_bets {FIRST_LANDED_SQL}"


def dedupe_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bets by event content, including redeliveries with a new idempotency key."""
    bets = table(spark, data_dir, "live_bets")
    return (
        derived.write_distinct_events(bets, new_scratch_folder(spark))
        .read()
        .select(*BET_COLUMNS)
    )


DEDUPE_BY_EVENT_SQL = """
FROM live_bets
QUALIFY row_number() OVER (
    PARTITION BY event_ts, bet_id, user_id, game_id, sport, country, channel, stake_amount, odds,
        payout, status
    ORDER BY load_ts, ingest_id) = 1
"""


def current_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each bet."""
    current_table = derived.write_current_bets(
        table(spark, data_dir, "live_bets"), new_scratch_folder(spark)
    )
    return current_table.read().select(*BET_COLUMNS)


LATEST_PER_BET_SQL = """
WHERE bet_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bet_id
    ORDER BY event_ts DESC, load_ts DESC, user_id DESC, game_id DESC, sport DESC, country DESC,
        channel DESC, stake_amount DESC, odds DESC, payout DESC, status DESC, ingest_id DESC) = 1
"""
CURRENT_BETS_SQL = f"FROM live_bets {LATEST_PER_BET_SQL}"


def bet_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bet's status history (SCD Type 2), with one row per validity interval."""
    bets = table(spark, data_dir, "live_bets")
    return derived.write_status_history(bets, new_scratch_folder(spark)).read()


BET_STATUS_HISTORY_SQL = f"""
WITH counted AS (
    FROM live_bets {LATEST_PER_BET_SQL.replace("BY bet_id", "BY bet_id, event_ts")}
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY bet_id ORDER BY event_ts)
        - row_number() OVER (PARTITION BY bet_id, status ORDER BY event_ts) AS run
    FROM counted
), spells AS (
    SELECT bet_id, status, min(event_ts) AS valid_from,
        arg_max(struct_pack(game_id, stake_amount, payout), event_ts) AS latest
    FROM runs
    GROUP BY bet_id, status, run
)
SELECT bet_id, (row_number() OVER own)::INT AS spell_no, status, valid_from,
    lead(valid_from) OVER own AS valid_to, latest.*
FROM spells
WINDOW own AS (PARTITION BY bet_id ORDER BY valid_from)
"""


def duplicate_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate deliveries inflate each day's reported metrics."""
    return dedupe.compute_duplicate_impact(table(spark, data_dir, "live_bets"))


DUPLICATE_OVERSTATEMENT_SQL = """
WITH events AS (
    SELECT * EXCLUDE (ingest_id, load_ts), count(*) AS copies, sum(stake_amount) AS landed_stake,
        count(DISTINCT ingest_id) + count(*) - count(ingest_id) - 1 AS uncaught
    FROM live_bets
    GROUP BY ALL
)
SELECT event_ts::DATE AS event_date, sum(copies)::BIGINT AS landed_rows,
    count(*) AS distinct_events, sum(landed_stake) - sum(stake_amount) AS surplus_stake,
    sum(uncaught)::BIGINT AS uncaught_rows
FROM events
GROUP BY ALL
"""


def bet_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bet IDs that violate the declared primary key."""
    return dedupe.find_key_conflicts(table(spark, data_dir, "live_bets"))


BET_KEY_CONFLICTS_SQL = """
SELECT bet_id,
    if(count(DISTINCT user_id) > 1, ['user_id'], [])
        || if(count(DISTINCT game_id) > 1, ['game_id'], [])
        || if(count(DISTINCT stake_amount) > 1, ['stake_amount'], [])
        || if(count(DISTINCT odds) > 1, ['odds'], []) AS conflicts,
    count(*) AS landed_rows, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM live_bets
WHERE bet_id IS NOT NULL
GROUP BY bet_id
HAVING len(conflicts) > 0
"""


def quarantine_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move landing rows with a null bet or user ID to quarantine and return them."""
    working_copy = create_working_copy(spark, data_dir, "live_bets")
    return landing.quarantine_null_keys(
        spark, working_copy.path, new_scratch_folder(spark)
    )


QUARANTINE_NULL_KEYS_SQL = """
SELECT *, CASE WHEN bet_id IS NULL AND user_id IS NULL THEN 'both_null'
    WHEN bet_id IS NULL THEN 'null_bet_id' ELSE 'null_user_id' END AS reason
FROM live_bets
WHERE bet_id IS NULL OR user_id IS NULL
"""


def daily_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals from historical data, then merge the last two nightly loads in turn."""
    bets = table(spark, data_dir, "live_bets")
    target_path = new_scratch_folder(spark)
    load_ts = F.col("load_ts")
    first_cutoff, second_cutoff = (
        times.timestamp_literal(AS_OF - timedelta(days=days)) for days in (2, 1)
    )
    batch_filters = (
        load_ts.isNull() | (load_ts < first_cutoff),
        (load_ts >= first_cutoff) & (load_ts < second_cutoff),
        load_ts >= second_cutoff,
    )
    for batch_id, batch_filter in enumerate(batch_filters):
        totals = derived.update_daily_totals(
            bets.where(batch_filter), target_path, IdempotencyKey("loads", batch_id)
        )
    return semantic.as_measures(totals.read())


DAILY_TOTALS_INCREMENTAL_SQL = """
SELECT event_ts::DATE AS event_date, sport, country, channel, status, count(*) AS bets_count,
    sum(stake_amount) AS total_stake, sum(payout) AS total_payout, avg(odds) AS avg_odds
FROM live_bets
GROUP BY ALL
"""
