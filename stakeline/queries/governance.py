"""Queries that apply row-level security, column masking and pseudonymization to bets."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import governance, saved_explores
from stakeline.plans import derived
from stakeline.queries.dataset import AS_OF, NOW, table
from stakeline.queries.explores import saved_explores_sql
from stakeline.schemas import BET_COLUMNS
from stakeline.session import new_scratch_folder

EXAMPLE_READER = "analyst_central"
# Production deployments should pass their own secret salt.
EXAMPLE_SALT = "example-salt"


def row_policy(
    spark: SparkSession, data_dir: str, reader: str = EXAMPLE_READER
) -> DataFrame:
    """Filter bets to the countries granted to ``reader`` and register the ``granted_rows`` view."""
    bets = table(spark, data_dir, "live_bets")
    grants = table(spark, data_dir, "row_grants")
    view = governance.create_reader_view("granted_rows", bets, reader, grants, None)
    return view.select(*BET_COLUMNS)


_GRANTED_ROWS_SQL = f"""
country IN (SELECT country FROM row_grants WHERE principal = '{EXAMPLE_READER}')
"""
ROW_POLICY_SQL = f"FROM live_bets WHERE {_GRANTED_ROWS_SQL}"


def column_policy(
    spark: SparkSession, data_dir: str, reader: str = EXAMPLE_READER
) -> DataFrame:
    """Mask sensitive columns not granted to ``reader`` and register the ``granted_columns`` view."""
    bets = table(spark, data_dir, "live_bets")
    grants = table(spark, data_dir, "column_grants")
    view = governance.create_reader_view("granted_columns", bets, reader, None, grants)
    return view.select(*BET_COLUMNS)


COLUMN_POLICY_SQL = f"""
WITH granted AS (SELECT column_name FROM column_grants WHERE principal = '{EXAMPLE_READER}')
SELECT * REPLACE (
    if('user_id' IN (FROM granted), user_id, NULL) AS user_id,
    if('stake_amount' IN (FROM granted), stake_amount, NULL) AS stake_amount,
    if('payout' IN (FROM granted), payout, NULL) AS payout)
FROM live_bets
"""


def pseudonymize_users(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Write and return a copy of the bets with user IDs replaced by salted hashes."""
    bets = table(spark, data_dir, "live_bets")
    pseudonymized = derived.write_pseudonymized(bets, new_scratch_folder(spark), salt)
    return pseudonymized.read().select(*BET_COLUMNS)


PSEUDONYMIZE_USERS_SQL = f"""
SELECT * REPLACE (sha256('{EXAMPLE_SALT}' || user_id) AS user_id) FROM live_bets
"""


def governed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each reader's daily country report, restricted by their row and column grants."""
    tables = (
        table(spark, data_dir, name)
        for name in ("live_bets", "row_grants", "column_grants")
    )
    return governance.build_country_reports(*tables, AS_OF)


GOVERNED_REPORT_SQL = f"""
WITH readers AS (
    SELECT DISTINCT principal, country,
        (SELECT list(column_name ORDER BY column_name) FROM column_grants c
            WHERE c.principal = r.principal) AS granted
    FROM row_grants r
)
SELECT principal, country, count(*) AS bets,
    if('user_id' IN granted, count(DISTINCT user_id), NULL) AS users,
    if('stake_amount' IN granted, sum(stake_amount), NULL) AS stake,
    if('payout' IN granted, sum(payout), NULL) AS payout
FROM readers JOIN live_bets USING (country)
WHERE event_ts >= {NOW} - INTERVAL 24 HOUR
GROUP BY principal, country, granted
"""


def governed_explores(
    spark: SparkSession, data_dir: str, reader: str = EXAMPLE_READER
) -> DataFrame:
    """Run all saved explores with the row and column policies for ``reader`` applied."""
    grants = (table(spark, data_dir, name) for name in ("row_grants", "column_grants"))
    bets = table(spark, data_dir, "live_bets")
    view = governance.create_reader_view("granted_bets", bets, reader, *grants)
    return saved_explores.run_saved(view, table(spark, data_dir, "saved_explores"))


GOVERNED_EXPLORES_SQL = saved_explores_sql(
    f"({COLUMN_POLICY_SQL} WHERE {_GRANTED_ROWS_SQL})"
)
