"""Erase users from the landing table, the snapshots and the raw rejected messages."""

import logging
import re
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.operators.ingest import REJECTS
from stakeline.operators.snapshots import SNAPSHOTS
from stakeline.schemas import BETS
from stakeline.session import checkpointed
from stakeline.sources.tables import Table

log = logging.getLogger(__name__)


def erase_users(
    spark: SparkSession,
    users: tuple[str, ...],
    landing: str,
    snapshot_table: str,
    errors: str,
) -> DataFrame:
    """Delete all rows for the given users, and report row counts per table and day.

    Only files with matching rows are rewritten, and a rerun completes an interrupted erasure.
    Logs a warning for each directory the table owner must still purge: superseded files from
    earlier runs, and stream inboxes.

    Returns ``table_name``, ``day``, ``rows_before``, ``erased_rows`` and ``rows_after``, which is
    counted by rereading the table.
    """
    matches_user = F.col("user_id").isin(list(users))
    targets = {
        "landing": (Table.open(spark, landing, BETS), matches_user),
        "snapshots": (Table.open(spark, snapshot_table, SNAPSHOTS), matches_user),
        "errors": (
            Table.open(spark, errors, REJECTS),
            contains_any_user_id(F.col("payload"), users),
        ),
    }
    reports = (
        _erase(table, predicate).select(F.lit(name).alias("table_name"), "*")
        for name, (table, predicate) in targets.items()
    )
    return reduce(DataFrame.unionByName, reports)


def contains_any_user_id(payload: Column, users: Collection[str]) -> Column:
    """Whether the payload contains a user id with no adjacent ASCII letter, digit or underscore."""
    # Latin-1 maps each byte to a distinct character, so payloads need not be valid text.
    text = F.decode(payload, "ISO-8859-1")
    ids = {user.encode().decode("latin-1") for user in users}
    # Nearly all ids are a single token, so use a set lookup, which scales to any number of ids.
    token_ids = {user for user in ids if re.fullmatch(r"\w+", user, re.ASCII)}
    has_match = F.exists(
        F.split(text, r"\W+"), lambda token: token.isin(sorted(token_ids))
    )
    if other_ids := sorted(ids - token_ids - {""}):
        has_match |= text.rlike(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, other_ids))})(?!\w)"
        )
    return has_match


def _erase(table: Table, predicate: Column) -> DataFrame:
    day = F.col(table.layout.partition).alias("day")
    count_exprs = F.count("*").alias("rows_before"), F.count_if(predicate).alias(
        "erased_rows"
    )
    counts_before = checkpointed(table.read().groupBy(day).agg(*count_exprs))
    if affected_days := [
        row.day for row in counts_before.where("erased_rows > 0").collect()
    ]:
        table.delete(predicate, affected_days)
    for folder in table.outside_copies():
        log.warning("%s may still hold erased rows of %s; clear it", folder, table.path)
    counts_after = table.read().groupBy(day).agg(F.count("*").alias("rows_after"))
    return counts_before.join(counts_after, "day", "left").fillna(0)
