"""Tables derived from the landing table for analysts and dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.operators import dedupe, governance, history, sketches
from stakeline.operators.totals import TOTALS, totals_by
from stakeline.schemas import BETS, TableSpec
from stakeline.sources.streams import read_stream
from stakeline.sources.tables import Table, IdempotencyKey, write_table
from stakeline.streaming.batches import start_batches
from stakeline.streaming.serving import merge_totals

DAILY_KEYS = {
    "event_date": "date",
    "sport": "string",
    "country": "string",
    "channel": "string",
    "status": "string",
}
DAILY_TOTALS = TableSpec({**DAILY_KEYS, **TOTALS}, partition="event_date")


def write_deduplicated(
    bets: DataFrame, target: str, keys: Sequence[str] = ("ingest_id",)
) -> Table:
    """Write the bets deduplicated by ``keys`` to remove redeliveries."""
    return write_table(dedupe.deduplicate_by_key(bets, keys), target, BETS)


def write_distinct_events(bets: DataFrame, target: str) -> Table:
    """Write one row per bet event, even if its duplicates have different idempotency keys."""
    return write_table(dedupe.deduplicate_events(bets), target, BETS)


def write_current_bets(bets: DataFrame, target: str) -> Table:
    """Write the latest state of each bet, so that ``bet_id`` is the table's primary key."""
    return write_table(dedupe.latest_per_bet(bets), target, BETS)


def write_pseudonymized(bets: DataFrame, target: str, salt: str) -> Table:
    """Write a pseudonymized copy of the bets that contains neither raw user ids nor the salt."""
    return write_table(governance.pseudonymize(bets, salt), target, BETS)


def write_user_sketches(bets: DataFrame, target: str) -> Table:
    """Write the daily user sketches that ``sketches.active_users`` rolls up to longer periods."""
    return write_table(sketches.daily_user_sketches(bets), target, sketches.DAILY_USERS)


def write_status_history(bets: DataFrame, target: str) -> Table:
    """Write each bet's status intervals with their start and end times."""
    return write_table(
        history.build_status_intervals(bets), target, history.STATUS_INTERVALS
    )


def update_daily_totals(new_bets: DataFrame, target: str, key: IdempotencyKey) -> Table:
    """Merge new bets into the daily totals. Late-arriving rows count toward their event date.

    ``key`` is committed together with the change, so reapplying a batch is a no-op.
    """
    table = Table.create(new_bets.sparkSession, target, DAILY_TOTALS)
    dated_bets = new_bets.withColumn("event_date", F.to_date("event_ts"))
    merge_totals(table, totals_by(dated_bets, *DAILY_KEYS), key)
    return table


def catch_up_daily_totals(
    spark: SparkSession, landing: str, target: str, state_dir: str
) -> Table:
    """Merge all rows landed since the last call with ``state_dir``, regardless of load time."""

    def merge_batch(batch: DataFrame, key: IdempotencyKey) -> None:
        update_daily_totals(batch, target, key)

    start_batches(
        read_stream(spark, landing, BETS, state_dir), state_dir, merge_batch
    ).awaitTermination()
    return Table.create(spark, target, DAILY_TOTALS)
