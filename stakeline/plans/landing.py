"""Landing table maintenance: compaction, quarantine and dead-letter replay."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.operators import dedupe, ingest, quality
from stakeline.operators.ingest import REJECTS
from stakeline.operators.relational import split_duplicate_candidates
from stakeline.schemas import BETS, TableSpec
from stakeline.session import checkpointed
from stakeline.sources.tables import ROWS_PER_FILE, Table, IdempotencyKey

QUARANTINE = TableSpec(
    {**BETS.columns, "reason": "string", "move": "string"}, partition="move"
)

RECOVERED = TableSpec(
    {"delivery_id": "bigint", **BETS.columns, "dropped_keys": "array<string>"}
)


def compact(
    spark: SparkSession,
    landing: str,
    days: Collection[date] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> Table:
    """Compact small ingest files, clustering the given days (default: all) by game and user.

    Ingest can run concurrently, and readers see the old files until the new ones are complete.
    """
    table = Table.open(spark, landing, BETS)
    table.cluster(days, rows_per_file)
    return table


def rewrite_into_layout(
    bets: DataFrame, target: str, rows_per_file: int = ROWS_PER_FILE
) -> Table:
    """Overwrite ``target`` with a compacted landing table built from bets in any layout."""
    table = Table.create(bets.sparkSession, target, BETS)
    table.cluster(rows_per_file=rows_per_file, rows=bets)
    return table


def drop_redeliveries(spark: SparkSession, landing: str) -> None:
    """Deduplicate the landing table in place, keeping one row per idempotency key.

    Only duplicate candidates are shuffled. The remaining rows are already partitioned by day, so
    they are copied directly to the new files.
    """

    def deduplicate(bets: DataFrame) -> DataFrame:
        candidates, unique_rows = split_duplicate_candidates(bets, "ingest_id")
        return unique_rows.unionByName(
            dedupe.deduplicate_by_key(candidates).hint("rebalance", BETS.partition)
        )

    Table.open(spark, landing, BETS).rewrite(deduplicate, shuffle=False)


def describe_days(landing_df: DataFrame) -> DataFrame:
    """Return bet statistics and file counts per event date for a landing table scan."""
    game_stats = (
        landing_df.withColumn("file", F.input_file_name())
        .groupBy("event_date", "file", "game_id")
        .agg(
            F.count("*").alias("bets"),
            F.sum("stake_amount").alias("stake"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    return game_stats.groupBy("event_date").agg(
        F.sum("bets").alias("bets"),
        F.sum("stake").alias("stake"),
        F.count_distinct("game_id").alias("games"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.count_distinct("file").alias("files"),
    )


def quarantine_null_keys(
    spark: SparkSession, landing: str, quarantine: str
) -> DataFrame:
    """Move rows with a null bet or user id to the ``quarantine`` table, and return its contents.

    Rows are copied before they are deleted. If a run fails in between, the retry reuses the move id
    and overwrites the same partition, so no row is lost or duplicated.
    """
    table = Table.open(spark, landing, BETS)
    quarantine_table = Table.create(spark, quarantine, QUARANTINE)

    # Concurrent ingest may add more null-key rows during a move, so repeat until none remain.
    while days := table.partitions_of(table.read().where(quality.NULL_KEY)):
        _quarantine_null_keys(table, quarantine_table, days)
    return quarantine_table.read().drop("move")


def _quarantine_null_keys(
    table: Table, quarantine_table: Table, days: list[date]
) -> None:
    key = IdempotencyKey("quarantine", table.last_applied("quarantine") + 1)
    move_id = f"{table.id}-{key.number}"

    def move_to_quarantine(bets: DataFrame) -> DataFrame:
        quarantine_table.replace(
            quality.null_key_rows(bets).withColumn("move", F.lit(move_id)), [move_id]
        )
        return bets.where(f"NOT {quality.NULL_KEY}")

    def find_null_key_rows(bets: DataFrame) -> DataFrame:
        return bets.where(quality.NULL_KEY)

    table.rewrite(
        move_to_quarantine, days, key, shuffle=False, affected=find_null_key_rows
    )


def replay_dead_letters(
    spark: SparkSession, errors: str, landing: str, journal: str
) -> DataFrame:
    """Reingest messages that were rejected only for unknown fields, dropping those fields.

    Recovered deliveries are removed from the errors table; the rest remain with an updated reason.
    The ``journal`` table acts as a write-ahead log of recovered deliveries for the landing and
    errors writes, so a rerun completes an interrupted replay without duplicating bets.

    Returns the recovered deliveries with the keys dropped from each.
    """
    errors_table = Table.open(spark, errors, REJECTS)
    landing_table = Table.open(spark, landing, BETS)
    journal_table = Table.create(spark, journal, RECOVERED)
    writer = f"replay-{errors_table.id}"
    key = IdempotencyKey(writer, errors_table.last_applied(writer) + 1)
    is_replayable = "reason = 'unknown_field'"

    def replay(rejects: DataFrame) -> DataFrame:
        deliveries = rejects.where(is_replayable).selectExpr(
            "delivery_id", "message_id", "payload", "load_ts AS received_ts"
        )
        revalidated = checkpointed(
            ingest.validate_and_enrich(deliveries, drop_unknown=True)
        )
        journal_table.append(ingest.accepted(revalidated), key)
        recovered = journal_table.read_appended(key)
        landing_table.append(recovered, key)
        remaining = revalidated.join(recovered, "delivery_id", "left_anti")
        unrecovered = ingest.rejected(remaining.fillna({"reason": "unknown_field"}))
        return (
            rejects.where(f"NOT {is_replayable}")
            .select(*REJECTS.columns)
            .unionByName(unrecovered)
        )

    errors_table.rewrite(
        replay,
        errors_table.partitions_of(errors_table.read().where(is_replayable)),
        key,
    )
    return journal_table.read_appended(key)
