"""Backfill queries over the files stored as rows in ``backfill_lines``. Each folder is one load."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators.backfill import (
    parse_lines,
    assign_loads_by_folder,
    compute_restated_totals,
    filter_valid_loads,
)
from stakeline.plans import backfill
from stakeline.queries.dataset import table, create_working_copy
from stakeline.queries.ingest import BET_COLUMNS_SQL, GIVEN_VALUES_SQL, JSON_MEMBERS_SQL
from stakeline.schemas import BET_COLUMNS, BETS, REQUIRED_BET_COLUMNS
from stakeline.session import checkpointed, new_scratch_folder
from stakeline.sources.line_files import restore_files
from stakeline.sources.tables import read_table

_JUDGED_LINES_SQL = rf"""
texts AS (
    SELECT struct_pack(file_path, line_no) AS record_id, line_text AS text
    FROM backfill_lines
    WHERE ends_with(file_path, '.json') AND regexp_matches(line_text, '[^ \t-\r]')
),
{JSON_MEMBERS_SQL},
judged AS (
    SELECT record_id.file_path, record_id.line_no,
        regexp_extract(record_id.file_path, '^(.*)/', 1) AS folder, {GIVEN_VALUES_SQL},
        CASE WHEN unreadable IS NOT NULL THEN unreadable
            WHEN count(*) FILTER (key IN {REQUIRED_BET_COLUMNS}) < 6 THEN 'missing_key'
            WHEN bool_or(key NOT IN {BET_COLUMNS}) THEN 'unknown_field'
            WHEN bool_or(type = 'NULL' AND key IN {REQUIRED_BET_COLUMNS}) THEN 'null_required'
            WHEN NOT bool_and(converts) THEN 'bad_value' END AS reason
    FROM shapes LEFT JOIN members USING (record_id)
    GROUP BY record_id, unreadable
), loaded AS (
    FROM judged WHERE folder NOT IN (SELECT folder FROM judged WHERE reason IS NOT NULL)
)"""


def restore_backfill(spark: SparkSession, data_dir: str, base_dir: str) -> list[str]:
    """Write the backfill files under ``base_dir`` and return one glob pattern per load folder."""
    folders = restore_files(table(spark, data_dir, "backfill_lines"), base_dir)
    return [f"{folder}/*.json" for folder in folders]


def _read_backfill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_loads_by_folder(table(spark, data_dir, "backfill_lines"))


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into an empty landing table and return that table."""
    base_dir = new_scratch_folder(spark)
    target = new_scratch_folder(spark)
    backfill.load_files(
        spark, base_dir, target, restore_backfill(spark, data_dir, base_dir)
    )
    return read_table(spark, target, BETS).select(*BET_COLUMNS)


BACKFILL_LOAD_SQL = f"WITH {_JUDGED_LINES_SQL} SELECT {BET_COLUMNS_SQL} FROM loaded"


def backfill_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that would fail its load, with the reason, without loading any data."""
    invalid_lines = backfill.validate_lines(
        _read_backfill_lines(spark, data_dir), new_scratch_folder(spark)
    )
    return invalid_lines.selectExpr("file_path", "line_no", "load AS folder", "reason")


BACKFILL_VALIDATE_SQL = f"""
WITH {_JUDGED_LINES_SQL}
SELECT file_path, line_no, folder, reason FROM judged WHERE reason IS NOT NULL
"""


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and merge the files into a copy of the landing table; return the inserted rows."""
    landing = create_working_copy(spark, data_dir, "live_bets")
    return backfill.merge_lines(_read_backfill_lines(spark, data_dir), landing.path)


BACKFILL_MERGE_SQL = f"""
WITH {_JUDGED_LINES_SQL}
SELECT file_path, line_no, {BET_COLUMNS_SQL}
FROM loaded l
WHERE NOT EXISTS (FROM live_bets b WHERE b.ingest_id = l.ingest_id)
    AND (ingest_id IS NOT NULL
        OR NOT EXISTS (FROM live_bets b WHERE b.bet_id = l.bet_id AND b.event_ts = l.event_ts))
QUALIFY row_number() OVER (
    PARTITION BY ingest_id, if(ingest_id IS NULL, struct_pack(bet_id, event_ts), NULL)
    ORDER BY file_path, line_no) = 1
"""


def backfill_restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the daily country totals before and after the backfill."""
    columns = "load", "reason", "event_ts", "country", "stake_amount", "ingest_id"
    parsed_lines = checkpointed(
        parse_lines(_read_backfill_lines(spark, data_dir)).select(*columns)
    )
    return compute_restated_totals(
        filter_valid_loads(parsed_lines), table(spark, data_dir, "live_bets")
    )


BACKFILL_RESTATED_TOTALS_SQL = f"""
WITH {_JUDGED_LINES_SQL},
added AS (
    SELECT event_ts::DATE AS event_date, country, count(*) AS bets, sum(stake_amount) AS stake,
        count(*) FILTER (ingest_id IN (SELECT ingest_id FROM live_bets)) AS already_landed
    FROM loaded
    GROUP BY ALL
), reported AS (
    SELECT event_ts::DATE AS event_date, country, count(*) AS bets, sum(stake_amount) AS stake
    FROM live_bets
    GROUP BY ALL
)
SELECT a.event_date, a.country, coalesce(r.bets, 0) AS bets_before,
    coalesce(r.stake, 0) AS stake_before, bets_before + a.bets AS bets_after,
    stake_before + a.stake AS stake_after, already_landed
FROM added a LEFT JOIN reported r
    ON a.event_date = r.event_date AND a.country IS NOT DISTINCT FROM r.country
"""
