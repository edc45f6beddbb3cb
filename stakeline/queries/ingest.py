"""Ingestion and audit queries for the message feed."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import feed_audit, reports
from stakeline.operators.ingest import REJECTS
from stakeline.plans.landing import replay_dead_letters
from stakeline.queries.dataset import AS_OF, NOW, stream, table, create_working_copy
from stakeline.schemas import BET_COLUMNS, BETS, REQUIRED_BET_COLUMNS
from stakeline.session import new_scratch_folder
from stakeline.sources.tables import Table
from stakeline.streaming.ingest import start_ingest

BET_COLUMNS_SQL = ", ".join(BET_COLUMNS)
_REQUIRED_KEYS_SQL = "'bet_id', 'user_id', 'game_id', 'stake_amount', 'odds'"

# Requires a preceding "texts" CTE (record_id, text). Defines "shapes" (the error, if the text is
# not a JSON object) and "members" (each top-level key with its value cast to every target type).
JSON_MEMBERS_SQL = r"""
shapes AS (
    SELECT *, CASE WHEN text IS NULL THEN 'bad_utf8'
        WHEN NOT json_valid(text) OR regexp_matches(
            regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN 'malformed'
        WHEN json_type(text) != 'OBJECT' THEN 'not_object' END AS unreadable
    FROM texts
), pairs AS (
    SELECT record_id, key, type, type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        value ->> '$' AS word
    FROM shapes, json_each(if(unreadable IS NULL, text, '{}'))
    QUALIFY row_number() OVER (PARTITION BY record_id, key ORDER BY id DESC) = 1
), members AS (
    SELECT *,
        if(type IN ('VARCHAR', 'BIGINT', 'UBIGINT'), word, NULL) AS as_text,
        if(regexp_full_match(word, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(word AS DOUBLE)), try_cast(word AS DOUBLE), NULL) AS as_double,
        if(as_double IS NULL, NULL, try_cast(word AS DECIMAL(38, 9))) AS as_money,
        CASE WHEN is_number AND as_double >= -62135596800 AND as_double < 253402300800
                THEN make_timestamptz((word::DECIMAL(28, 6) * 1000000)::BIGINT)
            WHEN regexp_full_match(word, '\d{4}-\d\d-\d\d'
                || '([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z| UTC|[+-]\d\d:\d\d)?)?')
                THEN try_cast(word AS TIMESTAMPTZ) END AS as_time,
        type = 'NULL' OR CASE WHEN key IN ('event_ts', 'load_ts') THEN as_time IS NOT NULL
            WHEN key IN ('stake_amount', 'payout') THEN as_money IS NOT NULL
            WHEN key = 'odds' THEN as_double IS NOT NULL
            ELSE as_text IS NOT NULL END AS converts
    FROM pairs
)"""

_VALUE_COLUMN_BY_TYPE = {
    "string": "as_text",
    "double": "as_double",
    "timestamp": "as_time",
}
GIVEN_VALUES_SQL = ", ".join(
    f"max({_VALUE_COLUMN_BY_TYPE.get(sql_type, 'as_money')}) FILTER (key = '{name}') AS {name}"
    for name, sql_type in BETS.columns.items()
)


def _validated_deliveries_sql(members: str = "members") -> str:
    """Build CTEs ending in "assessed", which holds each delivery's reject reason and enriched bet."""
    return f"""
texts AS (SELECT delivery_id AS record_id, try(decode(payload)) AS text FROM bet_messages),
{JSON_MEMBERS_SQL},
given AS (
    SELECT record_id AS delivery_id, {GIVEN_VALUES_SQL}, list(key) AS keys,
        max(as_double) FILTER (key = 'stake_amount') AS stake_double,
        max(word) FILTER (key = 'event_ts' AND type = 'BOOLEAN') AS event_flag,
        bool_or(key = 'event_ts' AND is_number AND as_time IS NULL) AS out_of_range,
        CASE WHEN unreadable IS NOT NULL THEN unreadable
            WHEN count(*) FILTER (key IN ({_REQUIRED_KEYS_SQL})) < 5 THEN 'missing_key'
            WHEN bool_or(key NOT IN {BET_COLUMNS}) THEN 'unknown_field'
            WHEN bool_or(type = 'NULL' AND key IN ('event_ts', {_REQUIRED_KEYS_SQL}))
                THEN 'null_required'
            WHEN NOT bool_and(converts OR key = 'event_ts' AND (is_number OR type = 'BOOLEAN'))
                THEN 'bad_value' END AS reason
    FROM shapes LEFT JOIN {members} USING (record_id)
    GROUP BY record_id, unreadable
), assessed AS (
    SELECT * REPLACE (
        coalesce(event_ts, to_timestamp(event_flag::BOOLEAN::INT), received_ts) AS event_ts,
        if('sport' IN keys, sport, 'football') AS sport,
        if('country' IN keys, country, 'PL') AS country,
        if('channel' IN keys, channel, 'web') AS channel,
        if('status' IN keys, status, 'placed') AS status,
        if('payout' IN keys, payout, try_cast((stake_double * odds)::VARCHAR AS DECIMAL(38, 9)))
            AS payout,
        if('ingest_id' IN keys, ingest_id, bet_id || ':' || floor(epoch(received_ts))::BIGINT)
            AS ingest_id,
        if('load_ts' IN keys, load_ts, received_ts) AS load_ts)
    FROM given JOIN bet_messages USING (delivery_id)
)"""


ASSESSED_SQL = _validated_deliveries_sql()


def ingest_into(
    landing: Table,
    data_dir: str,
    errors_path: str | None = None,
    dead_letters: str | None = None,
) -> Table:
    """Stream the whole feed into ``landing`` and return the errors table."""
    spark = landing.spark
    errors_path = errors_path or new_scratch_folder(spark)
    checkpoint_dir = new_scratch_folder(spark)
    deliveries = stream(spark, data_dir, "bet_messages")
    start_ingest(
        deliveries, landing.path, errors_path, checkpoint_dir, dead_letters
    ).awaitTermination()
    return Table.open(spark, errors_path, REJECTS)


def stream_ingest_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty landing table and return that table."""
    landing = Table.create(spark, new_scratch_folder(spark), BETS)
    ingest_into(landing, data_dir)
    return landing.read().select(*BET_COLUMNS)


STREAM_INGEST_BETS_SQL = f"""
WITH {ASSESSED_SQL}
SELECT {BET_COLUMNS_SQL} FROM assessed WHERE reason IS NULL
"""


def stream_ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the rejected deliveries with their reject reasons."""
    landing = Table.create(spark, new_scratch_folder(spark), BETS)
    errors = ingest_into(landing, data_dir, dead_letters=new_scratch_folder(spark))
    return errors.read().select(*REJECTS.columns)


STREAM_INGEST_DEAD_LETTERS_SQL = f"""
WITH {ASSESSED_SQL}
SELECT delivery_id, message_id, reason, payload, received_ts AS load_ts
FROM assessed
WHERE reason IS NOT NULL
"""


def ingest_then_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a copy of the landing table, then run the verification report."""
    landing = create_working_copy(spark, data_dir, "live_bets")
    ingest_into(landing, data_dir)
    return reports.verification_window(landing.read(), AS_OF)


INGEST_THEN_VERIFY_SQL = f"""
SELECT date_trunc('minute', event_ts) AS minute, game_id, count(*) AS bets,
    sum(stake_amount) AS stake, sum(payout) AS payout
FROM (FROM live_bets UNION ALL ({STREAM_INGEST_BETS_SQL}))
WHERE event_ts >= {NOW} - INTERVAL 15 MINUTE
GROUP BY ALL
ORDER BY minute DESC, bets DESC
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, then replay the messages that were rejected for unknown keys."""
    landing = Table.create(spark, new_scratch_folder(spark), BETS)
    errors = ingest_into(landing, data_dir)
    return replay_dead_letters(
        spark, errors.path, landing.path, new_scratch_folder(spark)
    )


DEAD_LETTER_REPLAY_SQL = f"""
WITH {_validated_deliveries_sql(f"(FROM members WHERE key IN {BET_COLUMNS})")},
dropped AS (
    SELECT record_id AS delivery_id, list(key ORDER BY key) AS dropped_keys
    FROM members
    WHERE key NOT IN {BET_COLUMNS}
    GROUP BY ALL
)
SELECT delivery_id, {BET_COLUMNS_SQL}, dropped_keys
FROM assessed JOIN dropped USING (delivery_id)
WHERE reason IS NULL
"""


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected deliveries by reason and field so that producers know what to fix."""
    return feed_audit.summarize_reject_causes(table(spark, data_dir, "bet_messages"))


DEAD_LETTER_CAUSES_SQL = f"""
WITH {ASSESSED_SQL},
causes AS (
    SELECT delivery_id, key AS field
    FROM assessed JOIN members ON record_id = delivery_id
    WHERE CASE reason WHEN 'unknown_field' THEN key NOT IN {BET_COLUMNS}
        WHEN 'null_required' THEN type = 'NULL' AND key IN {REQUIRED_BET_COLUMNS}
        WHEN 'bad_value' THEN NOT (converts OR key = 'event_ts' AND (is_number OR type = 'BOOLEAN'))
        END
    UNION ALL
    SELECT delivery_id,
        unnest([name FOR name IN [{_REQUIRED_KEYS_SQL}] IF NOT list_contains(keys, name)])
    FROM assessed
    WHERE reason = 'missing_key'
)
SELECT reason, field, count(*) AS deliveries, min(received_ts) AS first_seen,
    max(received_ts) AS last_seen, min(delivery_id) AS example_delivery_id
FROM assessed LEFT JOIN causes USING (delivery_id)
WHERE reason IS NOT NULL
GROUP BY ALL
"""


def redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize broker redelivery counts and delays per hour."""
    return feed_audit.summarize_redeliveries(table(spark, data_dir, "bet_messages"))


REDELIVERY_PROFILE_SQL = """
WITH timed AS (
    SELECT message_id, min(received_ts) OVER (PARTITION BY message_id) AS first_ts,
        epoch_us(received_ts) - epoch_us(first_ts) AS delay,
        row_number() OVER (PARTITION BY message_id) AS attempt
    FROM bet_messages
)
SELECT date_trunc('hour', first_ts) AS received_hour, count(DISTINCT message_id) AS messages,
    count(*) FILTER (attempt = 2) AS redelivered,
    count(*) FILTER (attempt > 1) AS surplus_deliveries,
    count(DISTINCT message_id) FILTER (delay > 600000000) AS outlasting,
    max(delay) AS max_span_micros
FROM timed
GROUP BY ALL
"""


def ingest_enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values defaulted or replaced during ingestion and sum the affected stake."""
    return feed_audit.count_enrichments(table(spark, data_dir, "bet_messages"))


INGEST_ENRICHMENT_AUDIT_SQL = f"""
WITH {ASSESSED_SQL},
rules AS (
    SELECT received_ts, stake_amount, unnest(list_append(
        [{{'rule': name || '_default', 'applies': name NOT IN keys}} FOR name IN [
            'sport', 'country', 'channel', 'status', 'event_ts', 'load_ts', 'ingest_id', 'payout']],
        {{'rule': 'event_ts_out_of_range', 'applies': out_of_range}}), recursive := true)
    FROM assessed
    WHERE reason IS NULL
)
SELECT received_ts::DATE AS received_date, rule, count(*) AS accepted,
    count(*) FILTER (applies) AS affected,
    coalesce(sum(stake_amount) FILTER (applies), 0) AS affected_stake
FROM rules
GROUP BY ALL
"""


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the feed to detect schema drift."""
    return feed_audit.profile_fields(table(spark, data_dir, "bet_messages"))


MESSAGE_FIELD_PROFILE_SQL = f"""
WITH {ASSESSED_SQL}
SELECT key AS field,
    CASE WHEN is_number THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END AS json_type,
    key IN {BET_COLUMNS} AS in_schema,
    count(*) AS deliveries, min(received_ts) AS first_seen, max(received_ts) AS last_seen
FROM members JOIN bet_messages ON record_id = delivery_id
GROUP BY ALL
"""


def reconcile_messages_with_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the landing table, marking bets as landed, missing or mismatched."""
    deliveries = table(spark, data_dir, "bet_messages")
    bets = table(spark, data_dir, "live_bets")
    return feed_audit.reconcile(deliveries, bets)


RECONCILE_MESSAGES_WITH_LANDING_SQL = f"""
WITH sent AS (
    SELECT bet_id, (SELECT count(*) FROM live_bets b WHERE b.bet_id = m.bet_id) AS landed_rows,
        EXISTS (
            FROM live_bets b
            WHERE b.bet_id = m.bet_id AND b.user_id = m.user_id AND b.game_id = m.game_id
                AND b.stake_amount = m.stake_amount AND b.odds = m.odds
                AND b.status IS NOT DISTINCT FROM m.status) AS found
    FROM ({STREAM_INGEST_BETS_SQL}) m
)
SELECT bet_id, count(*) AS deliveries, landed_rows,
    CASE WHEN landed_rows = 0 THEN 'missing' WHEN bool_and(found) THEN 'landed'
        ELSE 'differs' END AS verdict
FROM sent
GROUP BY bet_id, landed_rows
"""
