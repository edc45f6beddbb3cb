"""Streaming jobs that maintain serving tables for dashboards.

Each micro-batch is aggregated and added to the stored totals, so the table is the only state.
There is no watermark, late rows are always counted, and memory use doesn't grow with history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakeline.functions.times import HOUR
from stakeline.operators import ingest
from stakeline.operators.relational import top_per_key
from stakeline.operators.reports import FACT_GAMES, FACTS_WINDOW, highest_stake_first
from stakeline.operators.totals import (
    TOTALLED_COLUMNS,
    TOTALS,
    add_up,
    event_period,
    totals_by,
)
from stakeline.schemas import DELIVERIES, MONEY, TableSpec
from stakeline.session import cached
from stakeline.sources.streams import BATCH_BYTES
from stakeline.sources.tables import Table, IdempotencyKey
from stakeline.streaming.batches import start_batches, start_stateful
from stakeline.streaming.dedupe import DELIVERY_ORDER, keep_first_deliveries
from stakeline.streaming.ordering import read_in_order


def _build_totals_spec(period: str, dimension: str) -> TableSpec:
    columns = {period: "timestamp", dimension: "string", **TOTALS}
    return TableSpec(columns, partition="event_date", day_of=period, order=(period,))


GAME_MINUTES = _build_totals_spec("minute", "game_id")
GAME_HOURS = _build_totals_spec("event_hour", "game_id")
COUNTRY_HOURS = _build_totals_spec("event_hour", "country")
GAME_RANKINGS = TableSpec(
    {
        "window_end": "timestamp",
        "place": "int",
        "game_id": "string",
        "bets": "bigint",
        "stake": MONEY,
        "avg_odds": "double",
    }
)

_GAME_COLUMNS = ("event_ts", "game_id", *TOTALLED_COLUMNS)
_COUNTRY_COLUMNS = ("event_ts", "country", *TOTALLED_COLUMNS)


def merge_totals(table: Table, totals: DataFrame, key: IdempotencyKey) -> None:
    """Add ``totals`` to the stored totals with the same grouping keys."""
    group_columns = [name for name in totals.columns if name not in TOTALS]
    table.merge(
        totals, group_columns, lambda combined: add_up(combined, *group_columns), key
    )


def start_hot_window(
    bets: DataFrame, target: str, state: str, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per minute and game, updating past minutes when late rows arrive."""
    table = Table.create(bets.sparkSession, target, GAME_MINUTES)

    def upsert(batch: DataFrame, key: IdempotencyKey) -> None:
        merge_totals(
            table, totals_by(batch, event_period("minute", "minute"), "game_id"), key
        )

    return start_batches(bets.select(*_GAME_COLUMNS), state, upsert, every)


def start_country_dashboard(
    bets: DataFrame, target: str, state: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly country totals over all ingested rows."""
    table = Table.create(bets.sparkSession, target, COUNTRY_HOURS)

    def upsert(batch: DataFrame, key: IdempotencyKey) -> None:
        merge_totals(table, _aggregate_country_hours(batch), key)

    return start_batches(bets.select(*_COUNTRY_COLUMNS), state, upsert, every)


def start_country_totals(
    spark: SparkSession,
    feed: str,
    target: str,
    state: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Maintain hourly country totals from the first delivery of each message in the raw feed."""
    table = Table.create(spark, target, COUNTRY_HOURS)
    deliveries = read_in_order(
        spark, feed, DELIVERIES, DELIVERY_ORDER, state, every, batch_bytes
    )
    required_columns = "message_id", *DELIVERY_ORDER, "reason", *_COUNTRY_COLUMNS
    messages = keep_first_deliveries(
        ingest.validate_and_enrich(deliveries).select(*required_columns)
    )

    def upsert(batch: DataFrame, key: IdempotencyKey) -> None:
        merge_totals(table, _aggregate_country_hours(ingest.accepted(batch)), key)

    return start_stateful(messages, state, table, upsert, every, mode="update")


def start_top_games(
    bets: DataFrame,
    target: str,
    hourly_target: str,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top games by stake for each six-hour sliding window ending on the hour.

    A late row can move any game into a ranking, so the ``hourly_target`` table stores totals for
    all games, and each window affected by a batch is re-ranked from its six hours of totals.
    """
    hourly_table = Table.create(bets.sparkSession, hourly_target, GAME_HOURS)
    rankings_table = Table.create(bets.sparkSession, target, GAME_RANKINGS)

    def update_rankings(batch: DataFrame, key: IdempotencyKey) -> None:
        with cached(
            totals_by(batch, event_period("hour", "event_hour"), "game_id")
        ) as batch_totals:
            merge_totals(hourly_table, batch_totals, key)
            affected_windows = _explode_windows(
                batch_totals.select("event_hour").distinct()
            ).select("window_end")
            partitions = hourly_table.partitions_of(
                _get_window_boundary_hours(affected_windows)
            )
            new_rankings = _rank_top_games(
                _explode_windows(hourly_table.read(partitions)).join(
                    affected_windows, "window_end", "left_semi"
                )
            )
            rankings_table.rewrite(
                lambda existing: existing.join(
                    affected_windows, "window_end", "left_anti"
                ).unionByName(new_rankings),
                key=key,
            )

    return start_batches(bets.select(*_GAME_COLUMNS), state, update_rankings, every)


def _aggregate_country_hours(bets: DataFrame) -> DataFrame:
    return totals_by(bets, event_period("hour", "event_hour"), "country")


def _explode_windows(hourly_df: DataFrame) -> DataFrame:
    """Explode each hourly row into one row per sliding window that contains its hour."""
    hour_start = F.col("event_hour")
    window_ends = F.sequence(hour_start + HOUR, hour_start + FACTS_WINDOW, F.lit(HOUR))
    return hourly_df.withColumn("window_end", F.explode(window_ends))


def _get_window_boundary_hours(windows: DataFrame) -> DataFrame:
    """Return the first and last hour of each window."""
    end = F.col("window_end")
    return windows.select(
        F.explode(F.array(end - FACTS_WINDOW, end - HOUR)).alias("event_hour")
    )


def _rank_top_games(windowed_totals: DataFrame) -> DataFrame:
    game_totals = add_up(windowed_totals, "window_end", "game_id")
    top_games = top_per_key(
        game_totals, ["window_end"], highest_stake_first(), FACT_GAMES
    )
    return top_games.select(*GAME_RANKINGS.columns)
