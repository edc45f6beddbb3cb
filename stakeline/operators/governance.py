"""Access control: row-level security, column masking and user id pseudonymization.

Grants require an exact match, and access is denied by default.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.functions.times import filter_recent
from stakeline.operators.reports import COUNTRY_WINDOW

RESTRICTED_COLUMNS = ("user_id", "stake_amount", "payout")


def apply_row_policy(
    bets: DataFrame, row_grants: DataFrame, principal: str
) -> DataFrame:
    """Filter bets to the countries granted to ``principal``."""
    granted_countries = row_grants.where(F.col("principal") == principal).select(
        "country"
    )
    return bets.join(granted_countries, "country", "left_semi").select(bets.columns)


def apply_column_policy(
    bets: DataFrame, column_grants: DataFrame, principal: str
) -> DataFrame:
    """Mask each restricted column with nulls unless ``principal`` has a grant for it.

    Grants are resolved eagerly, so masked columns are never read.
    """
    principal_grants = column_grants.where(F.col("principal") == principal)
    grant_flags = principal_grants.select(*map(_grant_flag, RESTRICTED_COLUMNS)).first()
    masked = [name for name in RESTRICTED_COLUMNS if not grant_flags[f"sees_{name}"]]
    return bets.withColumns(
        {name: F.lit(None).cast(bets.schema[name].dataType) for name in masked}
    )


def create_reader_view(
    view_name: str,
    bets: DataFrame,
    principal: str,
    row_grants: DataFrame | None,
    column_grants: DataFrame | None,
) -> DataFrame:
    """Register the data that ``principal`` may access as a temp view that any report can read.

    The view keeps the table's schema for every principal. A grants table of None skips that policy.
    """
    if row_grants is not None:
        bets = apply_row_policy(bets, row_grants, principal)
    if column_grants is not None:
        bets = apply_column_policy(bets, column_grants, principal)
    bets.createOrReplaceTempView(view_name)
    return bets.sparkSession.table(view_name)


def pseudonymize(bets: DataFrame, salt: str, column: str = "user_id") -> DataFrame:
    """Replace ids with deterministic salted SHA-256 hashes, preserving per-user aggregates."""
    if not salt:
        raise ValueError("Without a salt, anyone could recompute the pseudonyms")
    return bets.withColumn(column, F.sha2(F.concat(F.lit(salt), F.col(column)), 256))


def build_country_reports(
    bets: DataFrame,
    row_grants: DataFrame,
    column_grants: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = COUNTRY_WINDOW,
) -> DataFrame:
    """Build each principal's country report with row and column policies applied.

    Bets are aggregated once, and policies apply to the totals rather than to each principal's rows.
    """
    country_totals = (
        filter_recent(bets, lookback, now)
        .groupBy("country")
        .agg(
            F.count("*").alias("bets"),
            F.count_distinct("user_id").alias("users"),
            F.sum("stake_amount").alias("stake"),
            F.sum("payout").alias("payout"),
        )
    )
    grant_flags = map(_grant_flag, RESTRICTED_COLUMNS)
    permissions = (
        row_grants.select("principal", "country")
        .distinct()
        .join(column_grants.groupBy("principal").agg(*grant_flags), "principal", "left")
    )
    return permissions.join(country_totals, "country").selectExpr(
        "principal",
        "country",
        "bets",
        "if(sees_user_id, users, NULL) AS users",
        "if(sees_stake_amount, stake, NULL) AS stake",
        "if(sees_payout, payout, NULL) AS payout",
    )


def _grant_flag(column: str) -> Column:
    return F.bool_or(F.col("column_name") == column).alias(f"sees_{column}")
