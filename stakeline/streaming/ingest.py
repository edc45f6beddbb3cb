"""Ingest the message feed, either as event rows or as one current row per bet."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakeline.operators import dedupe, ingest
from stakeline.operators.ingest import REJECTS
from stakeline.schemas import BET_COLUMNS, BETS, DELIVERIES, MONEY, TableSpec
from stakeline.session import cached
from stakeline.sources.streams import BROKER_POSITION, deliveries_from_broker
from stakeline.sources.tables import Table, IdempotencyKey
from stakeline.streaming.batches import start_batches

BROKER_REJECTS = replace(REJECTS, columns={**REJECTS.columns, **BROKER_POSITION})
BROKER_PROGRESS = TableSpec(
    {
        "topic_partition": "int",
        "first_offset": "bigint",
        "last_offset": "bigint",
        "landed": "bigint",
        "rejected": "bigint",
        "stake": MONEY,
    }
)


def start_ingest(
    deliveries: DataFrame,
    landing: str,
    errors: str,
    state: str,
    dead_letters: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid deliveries to the landing table and invalid ones to the errors table.

    The landing table must already exist with the bets schema, so that a wrong path fails the job
    instead of creating a second table. Redeliveries and late events are ingested like any other.

    Args:
        dead_letters: a dead-letter table that also receives each rejected delivery unchanged. It
            has the same schema as the feed, so it can be replayed in a later run.
    """
    spark = deliveries.sparkSession
    landing_table = Table.open(spark, landing, BETS)
    rejects_table = Table.create(spark, errors, REJECTS)
    dead_letter_table = (
        Table.create(spark, dead_letters, DELIVERIES) if dead_letters else None
    )

    def write_batch(batch: DataFrame, key: IdempotencyKey) -> None:
        with cached(
            ingest.drop_valid_payloads(ingest.validate_and_enrich(batch))
        ) as validated:
            landing_table.append(ingest.accepted(validated), key)
            rejects_table.append(ingest.rejected(validated), key)
            if dead_letter_table:
                dead_letter_table.append(validated.where("reason IS NOT NULL"), key)

    return start_batches(deliveries, state, write_batch, every)


def start_broker_ingest(
    records: DataFrame,
    landing: str,
    errors: str,
    progress: str,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest broker records like ``start_ingest``, processing each partition and offset once.

    Rejected records keep their topic position. The ``progress`` table tracks each partition's
    consumed offset range, landed and rejected counts, and total stake.
    """
    spark = records.sparkSession
    landing_table = Table.open(spark, landing, BETS)
    rejects_table = Table.create(spark, errors, BROKER_REJECTS)
    progress_table = Table.create(spark, progress, BROKER_PROGRESS)

    def write_batch(batch: DataFrame, key: IdempotencyKey) -> None:
        with cached(
            ingest.drop_valid_payloads(ingest.validate_and_enrich(batch))
        ) as validated:
            landing_table.append(ingest.accepted(validated), key)
            rejects_table.append(ingest.rejected(validated, *BROKER_POSITION), key)
            record_metrics = validated.selectExpr(
                "topic_partition",
                "topic_offset AS first_offset",
                "topic_offset AS last_offset",
                "bigint(reason IS NULL) AS landed",
                "bigint(reason IS NOT NULL) AS rejected",
                "if(reason IS NULL, stake_amount, 0) AS stake",
            )
            progress_table.merge(
                _aggregate_progress(record_metrics),
                ["topic_partition"],
                _aggregate_progress,
                key,
            )

    return start_batches(deliveries_from_broker(records), state, write_batch, every)


def start_current_bets(
    deliveries: DataFrame,
    target: str,
    errors: str,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one row per bet into ``target``, so settlements and voids replace earlier states."""
    target_table = Table.create(deliveries.sparkSession, target, BETS)
    rejects_table = Table.create(deliveries.sparkSession, errors, REJECTS)

    def upsert(batch: DataFrame, key: IdempotencyKey) -> None:
        with cached(
            ingest.drop_valid_payloads(ingest.validate_and_enrich(batch))
        ) as validated:
            upsert_bets(target_table, ingest.accepted(validated), key)
            rejects_table.append(ingest.rejected(validated), key)

    return start_batches(deliveries, state, upsert, every)


def upsert_bets(target_table: Table, bets: DataFrame, key: IdempotencyKey) -> None:
    """Merge ``bets`` into a table of current bets.

    New bets only add files. Existing bets are located by scanning the ID column, and only their
    files are rewritten. An old row is removed before its replacement is added, so readers never
    see a duplicate bet.
    """
    latest_bets = dedupe.latest_per_bet(bets.select(*BET_COLUMNS))
    target_table.merge(latest_bets, ["bet_id"], dedupe.latest_per_bet, key)


def _aggregate_progress(counts: DataFrame) -> DataFrame:
    return counts.groupBy("topic_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        *(F.sum(name).alias(name) for name in ("landed", "rejected", "stake")),
    )
