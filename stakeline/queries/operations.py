"""Operations on shared tables: SQL publishing, concurrent maintenance, erasure and restore."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators.ingest import REJECTS
from stakeline.plans import backfill, erasure, landing, maintenance, nightly
from stakeline.plans.full_run import Locations
from stakeline.queries.backfill import BACKFILL_LOAD_SQL, restore_backfill
from stakeline.queries.dataset import location, table, create_working_copy
from stakeline.queries.ingest import (
    STREAM_INGEST_BETS_SQL,
    STREAM_INGEST_DEAD_LETTERS_SQL,
    ingest_into,
)
from stakeline.queries.landing import FIRST_LANDED_SQL
from stakeline.queries.nightly import IN_SNAPSHOT_SQL, SNAPSHOT_RUNS, run_times_sql
from stakeline.schemas import BET_COLUMNS, BETS
from stakeline.session import checkpointed, new_scratch_folder
from stakeline.sources.tables import Table, publish

EXAMPLE_USERS = ("user_1000", "user_1001")

_SUMS_SQL = "count(*) AS bets, sum(stake_amount) AS stake, sum(payout) AS payout"
_STAGES_SQL = {
    "imported": "FROM live_bets",
    "streamed": f"FROM imported UNION ALL ({STREAM_INGEST_BETS_SQL})",
    "backfilled": f"FROM streamed UNION ALL ({BACKFILL_LOAD_SQL})",
    "quarantined": "FROM backfilled WHERE bet_id IS NOT NULL AND user_id IS NOT NULL",
    "deduplicated": f"FROM quarantined {FIRST_LANDED_SQL}",
    "compacted": "FROM deduplicated",
}
_WITH_STAGES_SQL = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, query in _STAGES_SQL.items()
)


def publish_sql_tables(
    spark: SparkSession,
    data_dir: str,
    name: str = "landed_bets",
    errors_name: str = "bet_errors",
) -> DataFrame:
    """Publish the tables to Spark SQL and query the daily bet totals after each pipeline stage."""
    bets = create_working_copy(spark, data_dir, "live_bets")
    backfill_dir = new_scratch_folder(spark)
    errors = Table.create(spark, new_scratch_folder(spark), REJECTS)
    publish(spark, name, bets.path)
    publish(spark, errors_name, errors.path)
    patterns = restore_backfill(spark, data_dir, backfill_dir)
    stages = {
        "imported": lambda: None,
        "streamed": lambda: ingest_into(bets, data_dir, errors.path),
        "backfilled": lambda: backfill.load_files(
            spark, backfill_dir, bets.path, patterns
        ),
        "quarantined": lambda: landing.quarantine_null_keys(
            spark, bets.path, new_scratch_folder(spark)
        ),
        "deduplicated": lambda: landing.drop_redeliveries(spark, bets.path),
        "compacted": lambda: landing.compact(spark, bets.path),
    }
    daily_totals_sql = f"""SELECT :stage AS stage, date(event_ts) AS event_date, {_SUMS_SQL}
        FROM IDENTIFIER(:name) GROUP BY date(event_ts)"""
    stage_totals = []
    for stage, run_stage in stages.items():
        run_stage()
        stage_totals.append(
            checkpointed(spark.sql(daily_totals_sql, {"stage": stage, "name": name}))
        )
    return reduce(DataFrame.unionByName, stage_totals)


PUBLISH_SQL_TABLES_SQL = _WITH_STAGES_SQL + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, event_ts::DATE AS event_date, {_SUMS_SQL}
        FROM {stage} GROUP BY ALL""" for stage in _STAGES_SQL
)


def ingest_during_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, backfill and compaction concurrently and return the hourly country totals."""
    locations = Locations.under(new_scratch_folder(spark))
    backfill_dir = new_scratch_folder(spark)
    create_working_copy(spark, data_dir, "live_bets", locations.landing)
    feed_path = location(data_dir, "bet_messages")
    patterns = restore_backfill(spark, data_dir, backfill_dir)
    totals = maintenance.run_jobs_concurrently(
        spark, feed_path, backfill_dir, locations, "backfill", patterns
    )
    return totals.read().select("event_hour", "country", "bets", "stake", "payout")


INGEST_DURING_MAINTENANCE_SQL = f"""{_WITH_STAGES_SQL}
SELECT date_trunc('hour', event_ts) AS event_hour, country, {_SUMS_SQL} FROM backfilled GROUP BY ALL
"""


def _build_snapshots(spark: SparkSession, data_dir: str) -> Table:
    bets = table(spark, data_dir, "live_bets")
    return nightly.rebuild_snapshots(bets, new_scratch_folder(spark), SNAPSHOT_RUNS)


def erase_users(
    spark: SparkSession, data_dir: str, user_ids: tuple[str, ...] = EXAMPLE_USERS
) -> DataFrame:
    """Erase users from copies of the bets, snapshots and rejects, and return audit row counts."""
    errors = ingest_into(Table.create(spark, new_scratch_folder(spark), BETS), data_dir)
    bets = create_working_copy(spark, data_dir, "live_bets")
    snapshots = _build_snapshots(spark, data_dir)
    return erasure.erase_users(spark, user_ids, bets.path, snapshots.path, errors.path)


ERASE_USERS_SQL = rf"""
SELECT table_name, ts::DATE AS day, count(*) AS rows_before,
    count(*) FILTER (erased) AS erased_rows, rows_before - erased_rows AS rows_after
FROM (
    SELECT 'landing' AS table_name, event_ts AS ts, user_id IN {EXAMPLE_USERS} AS erased
    FROM live_bets
    UNION ALL
    SELECT 'snapshots', run_ts, user_id IN {EXAMPLE_USERS}
    FROM {run_times_sql(SNAPSHOT_RUNS)} JOIN live_bets ON {IN_SNAPSHOT_SQL}
    UNION ALL
    SELECT 'errors', load_ts, regexp_matches(
        regexp_replace(payload::TEXT, '\\x..', ' ', 'g'), '\b({"|".join(EXAMPLE_USERS)})\b')
    FROM ({STREAM_INGEST_DEAD_LETTERS_SQL}))
GROUP BY table_name, day
"""


def restore_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing table using only the nightly snapshots."""
    restored_table = nightly.restore_landing(
        spark, _build_snapshots(spark, data_dir).path, new_scratch_folder(spark)
    )
    return restored_table.read().select(*BET_COLUMNS)


RESTORE_FROM_SNAPSHOTS_SQL = f"""
FROM live_bets WHERE EXISTS (FROM {run_times_sql(SNAPSHOT_RUNS)} WHERE {IN_SNAPSHOT_SQL})
"""
